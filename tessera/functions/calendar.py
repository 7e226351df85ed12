"""Calendar keys used to align tables by period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def month_start(column: str | Column) -> Column:
    """First day of the date's month: two dates share a month exactly when equal."""
    c = F.col(column) if isinstance(column, str) else column
    return F.trunc(c, "month")


def year_start(column: str | Column) -> Column:
    """First day of the date's calendar year."""
    c = F.col(column) if isinstance(column, str) else column
    return F.trunc(c, "year")


def calendar_keys(df: DataFrame, date: str = "date") -> DataFrame:
    """Add calendar ``year``, ``month`` (number, ignores the year) and ``month_start``."""
    return df.withColumns(
        {
            "year": F.year(date).cast("int"),
            "month": F.month(date).cast("int"),
            "month_start": month_start(date),
        }
    )
