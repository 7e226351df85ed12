"""Recoding category letters to integer codes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera import schemas


def exchange_code(column: str | Column, keep_null: bool = False) -> Column:
    """Integer code of a primary-exchange letter.

    Exactly ``N`` is 1, ``A`` 2 and ``Q`` 3; every other value is 4. A
    missing letter is also 4 unless ``keep_null`` is set, in which case it
    stays NULL. Comparison is exact: ``n`` and ``Q `` are 4.
    """
    c = F.col(column) if isinstance(column, str) else column
    expr = None
    for letter, code in schemas.EXCHANGE_CODES:
        expr = (F.when(c == letter, F.lit(code)) if expr is None else expr.when(c == letter, F.lit(code)))
    if keep_null:
        expr = expr.when(c.isNull(), F.lit(None))
    return expr.otherwise(F.lit(schemas.OTHER_EXCHANGE_CODE)).cast("int")


def status_code(column: str | Column) -> Column:
    """Company status: exactly ``A`` is 1, ``I`` 0, anything else NULL."""
    c = F.col(column) if isinstance(column, str) else column
    expr = None
    for letter, code in schemas.STATUS_CODES:
        expr = (F.when(c == letter, F.lit(code)) if expr is None else expr.when(c == letter, F.lit(code)))
    return expr.cast("int")


def encode_exchange(df: DataFrame, columns=("primexch", "hprimexc"), keep_null: bool = False) -> DataFrame:
    """Replace exchange-letter columns by their integer codes, in place."""
    return df.withColumns({c: exchange_code(c, keep_null) for c in columns if c in df.columns})


def encode_company_status(df: DataFrame, column: str = "costat") -> DataFrame:
    """Replace the company status letter by its code, in place."""
    return df.withColumn(column, status_code(column))
