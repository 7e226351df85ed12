"""Ingest: validate, type and stage the eight source tables.

A rerun is safe at any point: each table's manifest records the source it
was staged from and how, and a table whose current committed version
matches is left alone, while any table without one (never staged, or left
half-written by a stopped run) is staged afresh as a new version.
"""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import schemas
from tessera.sources.readers import nan_to_null, type_columns
from tessera.sources.staging import current_version, scan_table, stage_table

# Columns each source table must always fill.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "crsp_monthly": ("permno", "date"),
    "crsp_headings": ("permno",),
    "crsp_hist_codes": ("permno", "date"),
    "comp_quarter": ("gvkey", "datadate"),
    "comp_bank_quarter": ("gvkey",),
    "comp_annual": ("gvkey", "datadate", "indfmt"),
    "ccm_linking_table": ("gvkey", "linktype"),
    "comp_current_sic": ("gvkey",),
}

# Validity intervals whose start must not follow their end.
INTERVALS: dict[str, tuple[str, str]] = {
    "crsp_headings": ("begdat", "enddat"),
    "ccm_linking_table": ("linkdt", "linkenddt"),
}

EARLIEST_DATE = dt.date(1900, 1, 1)
LATEST_DATE = dt.date(2100, 12, 31)


def staged_form(df: DataFrame, table: str, dedupe: bool = False) -> DataFrame:
    """A source table as staged: listed columns, checked types, NaN as NULL."""
    out = nan_to_null(type_columns(df, table))
    return out.dropDuplicates() if dedupe else out


def staging_summary(spark: SparkSession, root: str, tables: Sequence[str]) -> DataFrame:
    """One row per staged table read back: name, row count, column count."""
    parts = []
    for t in tables:
        df = scan_table(spark, root, t)
        parts.append(
            df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(t).alias("table"), "rows", F.lit(len(df.columns)).cast("int").alias("columns")
            )
        )
    return functools.reduce(DataFrame.unionByName, parts)


def ingest_sources(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    stage_root: str,
    dedupe: bool = False,
    fingerprints: Mapping[str, object] | None = None,
) -> DataFrame:
    """Stage every source table under its name and return the staging summary.

    ``fingerprints`` identifies each source's content (for file sources,
    :func:`tessera.sources.staging.file_fingerprint`); a table whose current
    version was staged from the same fingerprint with the same options is
    not staged again. Without a fingerprint a table is always restaged.
    Fails on a missing listed column before anything is written.
    """
    staged = {t: staged_form(df, t, dedupe) for t, df in sources.items()}
    for table, df in staged.items():
        meta = {"dedupe": dedupe, "source": None if fingerprints is None else fingerprints.get(table)}
        cur = current_version(spark, stage_root, table)
        if (
            cur is not None
            and meta["source"] is not None
            and cur[1].get("source") == meta["source"]
            and cur[1].get("dedupe") == dedupe
            and cur[1].get("columns") == [[f.name, f.dataType.simpleString()] for f in df.schema.fields]
        ):
            continue
        stage_table(df, stage_root, table, meta)
    return staging_summary(spark, stage_root, list(staged))


def validate_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Per source table and listed column: expected type, presence, NULL and NaN counts.

    One aggregation per table computes every column's counts in a single
    scan; the results are unpivoted to one row per (table, column).
    """
    parts = []
    for table, df in sources.items():
        listed = schemas.EXTRACT_COLUMNS[table]
        if listed is None:
            listed = tuple(
                (c, schemas.PRICE_COLUMN_TYPES.get(c, df.schema[c].dataType.simpleString())) for c in df.columns
            )
        aggs: list[Column] = [F.count(F.lit(1)).alias("__rows")]
        for i, (c, kind) in enumerate(listed):
            if c not in df.columns:
                continue
            aggs.append(F.count(F.when(F.col(c).isNull(), 1)).alias(f"n{i}"))
            if df.schema[c].dataType.typeName() in ("double", "float"):
                aggs.append(F.count(F.when(F.isnan(c), 1)).alias(f"x{i}"))
        counts = df.agg(*aggs)
        entries = []
        for i, (c, kind) in enumerate(listed):
            present = c in df.columns
            nulls = F.col(f"n{i}") if present else F.col("__rows")
            nans = F.col(f"x{i}") if present and f"x{i}" in counts.columns else F.lit(0).cast("bigint")
            entries.append(
                F.struct(
                    F.lit(c).alias("column"), F.lit(kind).alias("expected"), F.lit(present).alias("present"),
                    nulls.cast("bigint").alias("null_rows"), nans.cast("bigint").alias("nan_rows"),
                )
            )
        parts.append(
            counts.select(F.explode(F.array(*entries)).alias("e")).select(
                F.lit(table).alias("table"), "e.column", "e.expected", "e.present", "e.null_rows", "e.nan_rows"
            )
        )
    return functools.reduce(DataFrame.unionByName, parts)


def rejection_reason(df: DataFrame, table: str, earliest: dt.date = EARLIEST_DATE, latest: dt.date = LATEST_DATE) -> Column:
    """The first validation rule a row breaks, or NULL for a valid row.

    Dates must lie between ``earliest`` and ``latest``, except the end of a
    validity interval, for which vendors also write a date far ahead.
    """
    rules: list[tuple[Column, str]] = []
    for c in REQUIRED_COLUMNS.get(table, ()):
        rules.append((F.col(c).isNull(), f"missing_{c}"))
    if "gvkey" in df.columns:
        rules.append((~F.col("gvkey").rlike(r"^[0-9]{6}$"), "malformed_gvkey"))
    for c in df.columns:
        if df.schema[c].dataType.typeName() == "date":
            open_end = c == INTERVALS.get(table, ("", ""))[1]
            plausible = F.col(c) >= F.lit(earliest) if open_end else F.col(c).between(F.lit(earliest), F.lit(latest))
            rules.append((~plausible, f"implausible_{c}"))
    if table in INTERVALS:
        lo, hi = INTERVALS[table]
        rules.append((F.col(lo) > F.col(hi), "reversed_interval"))
    expr = None
    for cond, reason in rules:
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return F.lit(None).cast("string") if expr is None else expr


def quarantine_bad_rows(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    stage_root: str,
    quarantine_root: str,
    earliest: dt.date = EARLIEST_DATE,
    latest: dt.date = LATEST_DATE,
) -> DataFrame:
    """Stage rows that pass validation; set the others aside with their reason.

    Each table is typed as for staging, every row gets the first rule it
    breaks (missing key, malformed company key, implausible date, reversed
    validity interval), valid rows are staged under ``stage_root`` and the
    rejected ones, with a ``reason`` column, under ``quarantine_root``.
    Returns per table the staged and quarantined row counts.
    """
    parts = []
    for table, df in sources.items():
        typed = staged_form(df, table)
        flagged = typed.withColumn("reason", rejection_reason(typed, table, earliest, latest))
        stage_table(flagged.where(F.col("reason").isNull()).drop("reason"), stage_root, table)
        stage_table(flagged.where(F.col("reason").isNotNull()), quarantine_root, table)
        good = scan_table(spark, stage_root, table).agg(F.count(F.lit(1)).alias("staged_rows"))
        bad = scan_table(spark, quarantine_root, table).agg(F.count(F.lit(1)).alias("quarantined_rows"))
        named = F.lit(table).alias("table")
        parts.append(good.select(named, "staged_rows").join(bad.select(named, "quarantined_rows"), "table"))
    return functools.reduce(DataFrame.unionByName, parts)
