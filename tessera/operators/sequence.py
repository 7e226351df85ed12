"""Numbering rows within a group without sorting a hot group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_rows(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    name: str = "row_number",
) -> DataFrame:
    """Add a 1-based row number per group in ``order_by`` order (NULLs first).

    Rows are numbered among those that share the group and the first order
    column, and the group's row count at earlier values of that column is
    added. So a group holding a large share of all rows is spread over tasks
    by its first order column (for prices, the date), and a window over the
    whole group only sees one row per value of it. Rows equal in the group and
    every order column may swap numbers. Other columns have no influence.
    """
    partition_by, order_by = list(partition_by), list(order_by)
    first = order_by[0]
    # A struct is never NULL, so NULL groups and values join like any other.
    part = F.struct(*[F.col(c) for c in dict.fromkeys([*partition_by, first])])
    within = Window.partitionBy("__slice").orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
    earlier = (
        Window.partitionBy(*[F.col("__at")[c] for c in partition_by])
        .orderBy(F.col("__at")[first].asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        df.groupBy(part.alias("__at")).count().select("__at", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("__offset"))
    )
    numbered = df.withColumn("__slice", part).withColumn("__in_slice", F.row_number().over(within))
    return numbered.join(offsets, F.col("__slice") == F.col("__at")).select(
        *[df[c] for c in df.columns], (F.col("__offset") + F.col("__in_slice")).cast("int").alias(name)
    )
