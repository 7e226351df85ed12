"""Find documents whose whole texts are equal."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.large_groups import join_groups
from tessera.llm.row_keys import ROW_KEY, with_row_keys
from tessera.llm.text_columns import lower_ascii
from tessera.session import scratch_path

PREFIX_CHARS = 256
# Up to so many beginnings, of a few dozen bytes each, are sent to all tasks.
MAX_BROADCAST_STARTS = 2_000_000


def text_hash(text: Column) -> Column:
    """SHA-256 of the text with A-Z lower-cased, in UTF-8; null counts as empty."""
    return F.sha2(lower_ascii(text), 256)


def _stored(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    path = scratch_path(spark, name)
    rows.write.parquet(path)
    return spark.read.parquet(path)


def _decide(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """For stored rows (``ROW_KEY``, id, text): the key, ``keep_id``, ``group_size`` and ``kept`` of those whose text another row repeats."""
    shape = [
        F.octet_length(F.coalesce("text", F.lit(""))).alias("length"),
        F.xxhash64(lower_ascii(F.substring("text", 1, PREFIX_CHARS))).alias("prefix"),
    ]
    shapes = _stored(spark, rows.select(ROW_KEY, *shape), "text-shapes")
    total = shapes.count()

    starts = shapes.groupBy("length", "prefix").agg(F.count("*").alias("members"))
    same_length = starts.groupBy("length").agg(F.sum("members").alias("texts")).filter("texts > 1").select("length")
    same_start = _stored(spark, starts.join(same_length, "length", "left_semi").filter("members > 1"), "text-starts")
    if same_start.count() <= MAX_BROADCAST_STARTS:
        # The texts are hashed where they are read, and none is shuffled.
        starts = F.broadcast(same_start.select("length", "prefix"))
        suspects = rows.select(ROW_KEY, "id", "text", *shape).join(starts, ["length", "prefix"], "left_semi")
    else:
        suspects = rows.join(join_groups(shapes, same_start, ["length", "prefix"], "members", total).select(ROW_KEY), ROW_KEY, "left_semi")
    hashes = _stored(spark, suspects.select(ROW_KEY, "id", text_hash(F.col("text")).alias("hash")), "text-hashes")
    groups = hashes.groupBy("hash").agg(F.max(F.struct("id", ROW_KEY)).alias("last"), F.count("*").alias("group_size")).filter("group_size > 1")
    groups = _stored(spark, groups.select("hash", "group_size", F.col("last.id").alias("keep_id"), F.col(f"last.{ROW_KEY}").alias("keep_row")), "text-groups")
    return join_groups(hashes.select(ROW_KEY, "hash"), groups, ["hash"], "group_size", total).select(
        ROW_KEY, "keep_id", "group_size", (F.col(ROW_KEY) == F.col("keep_row")).alias("kept")
    )


def find_exact_copies(
    spark: SparkSession,
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Group documents whose texts are equal once A-Z is lower-cased, null counting as empty.

    Refined step by step: only texts that share their length with another are
    compared by a hash of their beginning, and only those that share this too
    are hashed in full. Groups are counted before they are shuffled, and the
    rows of large ones are never brought together, so a text that a third of
    all rows repeat is as cheap as any other.

    Returns one row per input row: the id, ``keep_id`` (the largest id of the
    group), ``group_size``, ``kept`` (whether this is the row that stays) and
    the columns named in ``carry``.
    Exactly one row of each group stays, also where several have the largest
    id. A null id is the smallest. An empty table gives an empty result; other
    columns are not read.
    """
    carried = [F.col(c).alias(f"carried{i}") for i, c in enumerate(carry)]
    rows = with_row_keys(spark, documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), *carried))
    found = F.col("group_size").isNotNull()
    return rows.drop("text").join(_decide(spark, rows), ROW_KEY, "left").select(
        F.col("id").alias(id_column),
        F.when(found, F.col("keep_id")).otherwise(F.col("id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce("kept", F.lit(True)).alias("kept"),
        *(F.col(f"carried{i}").alias(c) for i, c in enumerate(carry)),
    )


def drop_exact_copies(spark: SparkSession, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without those whose text another one repeats; of equal texts one row with the largest id stays."""
    rows = with_row_keys(spark, documents)
    dropped = _decide(spark, rows.select(ROW_KEY, F.col(id_column).alias("id"), F.col(text_column).alias("text"))).filter("NOT kept")
    return rows.join(dropped.select(ROW_KEY), ROW_KEY, "left_anti").select(*documents.columns)
