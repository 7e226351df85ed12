"""Row filters and de-duplication."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.readers import is_missing


def filter_date_range(df: DataFrame, start: dt.date, end: dt.date, column: str = "date") -> DataFrame:
    """Rows dated from ``start`` to ``end``, both included; pushed to the scan."""
    return df.where(F.col(column).between(F.lit(start), F.lit(end)))


def filter_complete_rows(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Rows where every listed column is present; NaN counts as missing."""
    cond = None
    for c in columns:
        floating = df.schema[c].dataType.typeName() in ("double", "float")
        ok = ~is_missing(c) if floating else F.col(c).isNotNull()
        cond = ok if cond is None else cond & ok
    return df if cond is None else df.where(cond)


def filter_on_date(df: DataFrame, day: dt.date, column: str = "date") -> DataFrame:
    """The cross-section recorded exactly on ``day``."""
    return df.where(F.col(column) == F.lit(day))


def filter_link_types(df: DataFrame, accepted: Iterable[str], column: str = "linktype") -> DataFrame:
    """Rows whose link type is exactly one of ``accepted``; NULL is dropped."""
    return df.where(F.col(column).isin(*accepted))


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Whole-row distinct, NULLs equal; partial aggregation collapses repeats map-side."""
    return df.dropDuplicates()


def distinct_identifiers(df: DataFrame, columns: Iterable[str] = ("ticker", "cusip", "date")) -> DataFrame:
    """Each distinct combination of the listed columns."""
    return df.select(*columns).distinct()
