"""A key for every row of a table whose ids may be null or repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import scratch_path

ROW_KEY = "__row"


def with_row_keys(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """The rows with a number of their own each in ``ROW_KEY``.

    They are written to the shared folder once, so that every later read finds
    the same numbers.
    """
    path = scratch_path(spark, "keyed-rows")
    rows.withColumn(ROW_KEY, F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)
