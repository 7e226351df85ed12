"""Monthly valuation, profitability and leverage ratios from accounts already announced."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera import schemas
from tessera.functions.calendar import month_start
from tessera.operators.asof import latest_before_month
from tessera.plans.returns import month_number
from tessera.sources.readers import is_missing

BALANCE_ITEMS = ("ceqq", "atq", "ltq")
YEAR_ITEMS = ("ibq", "revtq")


def _mean_of_versions(item: str) -> Column:
    versions = F.collect_set(F.when(~is_missing(item), F.col(item)))
    return (F.aggregate(versions, F.lit(0.0), lambda total, x: total + x) / F.nullif(F.size(versions), F.lit(0))).alias(item)


def company_quarters(quarterly: DataFrame) -> DataFrame:
    """One row per company and month of a quarter's end, with its figures, first announcement and year sums.

    Differing versions of a figure count by their mean, repeated ones once.
    ``year_ibq`` and ``year_revtq`` add the quarters 3, 6 and 9 months before,
    and are NULL if one lacks the figure. ``year_announced`` is when the last of
    the four was announced, NULL if one never was.
    """
    versions = quarterly.select("gvkey", month_start("datadate").alias("quarter"), "rdq", *BALANCE_ITEMS, *YEAR_ITEMS).distinct()
    quarters = versions.groupBy("gvkey", "quarter").agg(F.min("rdq").alias("announced"), *map(_mean_of_versions, (*BALANCE_ITEMS, *YEAR_ITEMS)))
    by_month = Window.partitionBy("gvkey").orderBy(month_number("quarter"))

    def four(column: str) -> list[Column]:
        return [F.first(column).over(by_month.rangeBetween(-back, -back)) for back in (0, 3, 6, 9)]

    dates = four("announced")
    all_announced = F.when(F.array_position(F.array(*[d.isNull() for d in dates]), True) == 0, F.greatest(*dates))
    sums = {f"year_{item}": sum(four(item)[1:], F.col(item)) for item in YEAR_ITEMS}
    return quarters.withColumns({"year_announced": all_announced, **sums})


def financial_ratios(
    months: DataFrame, quarterly: DataFrame, start: dt.date = schemas.SAMPLE_START, end: dt.date = schemas.SAMPLE_END
) -> DataFrame:
    """Ratios of each security-month and linked company, from the latest quarter announced before the month.

    A quarter that was announced after a later one never becomes the latest. A
    ratio is NULL if a part is missing or its divisor isn't above 0. Year
    figures need four quarters, all announced before the month.
    """
    quarters = company_quarters(quarterly)
    so_far = F.max("quarter").over(Window.partitionBy("gvkey").orderBy("announced"))
    newest = quarters.where("announced IS NOT NULL").withColumn("newest", so_far).where("quarter = newest")
    figures = ["quarter", *BALANCE_ITEMS, "year_announced", *(f"year_{i}" for i in YEAR_ITEMS)]
    latest = latest_before_month(newest, "gvkey", "announced", figures, start, end, tie_break=[F.col("quarter")])
    companies = months.where("cap > 0").select("permno", "month", "cap", F.explode("gvkeys").alias("gvkey"))
    rows = companies.join(latest, (F.col("gvkey") == F.col("as_of_key")) & (F.col("month") == F.col("as_of_month")))

    def ratio(name: str, part: str, whole: str) -> Column:
        known = F.col("year_announced") < F.col("month") if part.startswith("year_") else F.lit(True)
        return F.when(known & (F.col(whole) > 0), F.col(part) / F.col(whole)).alias(name)

    return rows.select(
        "permno",
        "month",
        "gvkey",
        "quarter",
        ratio("book_to_market", "ceqq", "cap"),
        ratio("earnings_yield", "year_ibq", "cap"),
        ratio("sales_yield", "year_revtq", "cap"),
        ratio("return_on_equity", "year_ibq", "ceqq"),
        ratio("return_on_assets", "year_ibq", "atq"),
        ratio("leverage", "ltq", "atq"),
    )
