"""Merging a vendor's next delivery, which corrects and repeats older rows, into the stored tables."""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.ingest import rejection_reason
from tessera.sources.staging import current_version, scan_table, stage_table

# The stored table that each delivered one belongs to.
DELIVERED_TABLES: dict[str, str] = {
    "new_prices": "crsp_monthly",
    "new_reports": "comp_quarter",
    "new_links": "ccm_linking_table",
}

# What identifies a row of a stored table, so that a delivered line can correct it.
KEYS: dict[str, tuple[str, ...]] = {
    "crsp_monthly": ("permno", "date"),
    "comp_quarter": ("gvkey", "datadate"),
    "ccm_linking_table": ("gvkey", "lpermno", "linkdt"),
}

OPEN_END = dt.date(9999, 12, 31)


def mend_lines(lines: DataFrame) -> DataFrame:
    """Undo known damage of delivered lines: company keys get back their leading zeros, and open ends are NULL."""
    mended = {}
    if "gvkey" in lines.columns:
        key = F.trim("gvkey")
        mended["gvkey"] = F.when(key.rlike("^[0-9]{1,5}$"), F.lpad(key, 6, "0")).otherwise(key)
    if "linkenddt" in lines.columns:
        mended["linkenddt"] = F.when(F.col("linkenddt") != F.lit(OPEN_END), F.col("linkenddt"))
    return lines.withColumns(mended) if mended else lines


def _key(table: str) -> Column:
    """A row's key as one value; unlike single columns, NULLs in it equal each other."""
    return F.struct(*KEYS[table])


def _content(df: DataFrame, columns: Sequence[str]) -> Column:
    """128 bits that stand for a row's values, with NaN as NULL and texts as they are."""
    values = []
    for name in columns:
        value = F.col(name)
        if df.schema[name].dataType.typeName() in ("double", "float"):
            value = F.nanvl(value, F.lit(None))
        # A hash passes NULLs over, so that they have to be marked.
        values += [value, value.isNull()]
    return F.struct(F.xxhash64(F.lit(1), *values).alias("a"), F.xxhash64(F.lit(2), *reversed(values)).alias("b"))


def judge_lines(stored: DataFrame, lines: DataFrame, table: str) -> DataFrame:
    """The mended lines with their ``outcome``, and the ``reason`` why a line is rejected.

    ``rejected``: the line breaks a validation rule. ``superseded``: a later
    line has the same key. ``new``: no stored row has the key. ``repeat``: all
    stored rows of the key equal the line. ``correction``: any other.

    Of the stored table only keys and hashes of rows are compared, and only
    where the delivery has the key.
    """
    kinds = {f.name: f.dataType for f in stored.schema.fields}
    lines = mend_lines(lines).select("line", *(F.col(c).cast(kind) for c, kind in kinds.items()))
    lines = lines.withColumn("reason", rejection_reason(lines, table))
    good = lines.where(F.col("reason").isNull()).select(_key(table).alias("key"), "line", _content(lines, stored.columns).alias("content"))
    latest = good.groupBy("key").agg(F.max_by(F.struct("line", "content"), "line").alias("latest")).select("key", "latest.*")
    held = stored.select(_key(table).alias("key"), _content(stored, stored.columns).alias("stored_content"))
    same = F.coalesce(F.bool_and(F.col("content") == F.col("stored_content")), F.lit(False))
    compared = held.join(latest, "key").groupBy("line").agg(same.alias("same"))
    judged = latest.select("line").join(compared, "line", "left").select(
        F.col("line").alias("judged_line"), F.when(F.col("same"), "repeat").when(~F.col("same"), "correction").otherwise("new").alias("judgement")
    )
    outcome = F.when(F.col("reason").isNotNull(), "rejected").otherwise(F.coalesce("judgement", F.lit("superseded")))
    found = lines.join(judged, F.col("line") == F.col("judged_line"), "left")
    return found.withColumn("outcome", outcome).select(*lines.columns, "outcome")


def apply_lines(stored: DataFrame, judged: DataFrame, table: str) -> DataFrame:
    """The stored table with new lines added and all rows of a corrected key replaced by the one line."""
    corrected = judged.where("outcome = 'correction'").select(_key(table).alias("key"))
    untouched = stored.withColumn("key", _key(table)).join(corrected, "key", "left_anti").select(*stored.columns)
    return untouched.unionByName(judged.where("outcome IN ('new', 'correction')").select(*stored.columns))


def merge_delivery(
    spark: SparkSession, stored: Mapping[str, DataFrame], delivered: Mapping[str, DataFrame], root: str, delivery: str
) -> DataFrame:
    """Merge the delivered tables into the stored ones and say what became of every line.

    The merged tables are staged under ``root`` with their usual names, the
    judged lines with the delivery's names, and rejected lines once more under
    ``root/quarantine``. A table staged there before is merged further;
    otherwise the one in ``stored`` is the start.

    ``delivery`` names the delivery. After a stop, a rerun under the same name
    goes on where it stopped: every line is merged once and keeps its outcome.
    Merging the same lines again under another name changes no stored row.

    Returns ``table`` (the delivery's), ``line`` and ``outcome``, as
    :func:`judge_lines` states them.
    """
    parts = []
    for name, lines in delivered.items():
        table = DELIVERED_TABLES[name]
        merged, judged = (current_version(spark, root, t) for t in (table, name))
        base = scan_table(spark, root, table) if merged else stored[table]
        done = {"delivery": delivery}
        if judged is None or judged[1].get("delivery") != delivery:
            stage_table(judge_lines(base, lines, table), root, name, done)
        rows = scan_table(spark, root, name)
        if merged is None or merged[1].get("delivery") != delivery:
            stage_table(rows.where("outcome = 'rejected'").drop("outcome"), f"{root}/quarantine", name, done)
            stage_table(apply_lines(base, rows, table), root, table, done)
        parts.append(rows.select(F.lit(name).alias("table"), "line", "outcome"))
    return functools.reduce(DataFrame.unionByName, parts)
