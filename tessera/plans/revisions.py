"""What a delivery changes in the point-in-time panel, with the panel of either state kept."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.links import as_links, repair_link_history
from tessera.plans.timing import point_in_time_quarterly_panel
from tessera.sources.readers import prepared_source
from tessera.sources.staging import scan_table, stage_table

PANEL = "point_in_time_panel"


def known_panel(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Each price row with its one company's latest report announced before the month, as these tables know it."""
    typed = {name: prepared_source(df, name) for name, df in tables.items()}
    typed["ccm_linking_table"] = as_links(repair_link_history(typed["ccm_linking_table"]))
    return point_in_time_quarterly_panel(typed, price_columns=["prc", "ret"])


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """The distinct rows that occur a different number of times, with their number ``before`` and ``after``; NULLs are equal."""
    columns, one, none = before.columns, F.lit(1).cast("long"), F.lit(0).cast("long")
    both = before.select("*", one.alias("before"), none.alias("after")).unionByName(after.select("*", none.alias("before"), one.alias("after")))
    return both.groupBy(*columns).agg(F.sum("before").alias("before"), F.sum("after").alias("after")).where("before != after")


def panel_revisions(spark: SparkSession, before: Mapping[str, DataFrame], after: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Build the panel from the tables before and after a delivery and return the rows that changed.

    Both panels stay readable: ``root`` holds them as two versions of the table
    ``point_in_time_panel``, the later one current.
    """
    paths = [stage_table(known_panel(tables), root, PANEL, {"state": state}) for state, tables in (("before", before), ("after", after))]
    return changed_rows(spark.read.parquet(paths[0]), scan_table(spark, root, PANEL))
