"""Exact ranks within groups that are too large for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_STEPS = 8
_SMALLEST = 1100  # Above minus the binary logarithm of the smallest positive double.


def _band(value: Column) -> Column:
    """A whole number that never falls as the value grows, about 9% of a value wide."""
    size = F.floor((F.log2(F.abs(value)) + _SMALLEST) * _STEPS)
    return F.when(value == 0, F.lit(0)).otherwise(F.signum(value) * size).cast("int")


def count_smaller(df: DataFrame, group: str, value: str, smaller: str = "smaller", total: str = "total") -> DataFrame:
    """Add how many rows of the same group have a smaller value, and how many rows the group has.

    Rows are ranked within bands of similar values, and the counts of lower
    bands are added, so a group is spread over as many tasks as it has bands.
    Equal values get equal counts. The group and the value must not be NULL or
    NaN. ``df`` is read twice: store it first if it is costly.
    """
    banded = df.withColumn("__band", _band(F.col(value)))
    in_group = Window.partitionBy("__group")
    lower = in_group.orderBy("__in").rowsBetween(Window.unboundedPreceding, -1)
    bands = (
        banded.groupBy(F.col(group).alias("__group"), F.col("__band").alias("__in"))
        .agg(F.count("*").alias("__rows"))
        .select("__group", "__in", F.coalesce(F.sum("__rows").over(lower), F.lit(0)).alias("__lower"), F.sum("__rows").over(in_group).alias(total))
    )
    rank = F.rank().over(Window.partitionBy(group, "__band").orderBy(value))
    return (
        banded.join(bands, (F.col(group) == F.col("__group")) & (F.col("__band") == F.col("__in")))
        .withColumn(smaller, F.col("__lower") + rank - 1)
        .select(*df.columns, smaller, total)
    )
