"""Company accounts restated so that periods can be compared."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Items reported from the start of the fiscal year, and what their figures per period are called.
YEAR_TO_DATE_ITEMS: dict[str, str] = {"capxy": "capx", "prstkcy": "prstkc", "aqcy": "aqc", "dvy": "dv"}


def quarterly_cash_flows(quarterly: DataFrame, items: Mapping[str, str] = YEAR_TO_DATE_ITEMS) -> DataFrame:
    """Each item's figure for the single quarter and for the four quarters up to it.

    One row per company, fiscal year and quarter. Differing versions of a
    figure count by their mean, repeated ones once. A quarter's figure is NULL
    if it or the one before it in the fiscal year is missing; a trailing year's
    is NULL unless all four quarters are there.
    """
    number = F.col("fyearq") * 4 + F.col("fqtr")
    rows = (
        quarterly.where("fyearq IS NOT NULL AND fqtr BETWEEN 1 AND 4")
        .groupBy("gvkey", "fyearq", "fqtr")
        .agg(*[F.expr(f"avg(DISTINCT nanvl({item}, CAST(NULL AS DOUBLE)))").alias(item) for item in items])
    )
    by_quarter = Window.partitionBy("gvkey").orderBy(number)
    before, year = by_quarter.rangeBetween(-1, -1), by_quarter.rangeBetween(-3, 0)
    single = {
        f"{name}_quarter": F.when(F.col("fqtr") == 1, F.col(item)).otherwise(F.col(item) - F.first(item).over(before)) for item, name in items.items()
    }
    rows = rows.withColumns(single)
    trailing = {
        f"{name}_year": F.when(F.count(f"{name}_quarter").over(year) == 4, F.sum(f"{name}_quarter").over(year)) for name in items.values()
    }
    columns = [f"{name}_{period}" for name in items.values() for period in ("quarter", "year")]
    return rows.withColumns(trailing).select("gvkey", "fyearq", "fqtr", *columns)
