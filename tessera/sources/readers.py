"""Reading source tables: files, JDBC extracts, typing and NaN handling."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tessera import schemas


class MissingColumnError(ValueError):
    """A listed column is absent from a source table."""


def table_path(root: str, name: str) -> str:
    """Location of a delivered source table: one Parquet dataset per table."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet", **options) -> DataFrame:
    """Open a delivered source table lazily, all columns, nothing altered."""
    path = table_path(root, name) if fmt == "parquet" else f"{root.rstrip('/')}/{name}"
    return spark.read.format(fmt).options(**options).load(path)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    columns: Iterable[str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Extract a database table, optionally as parallel key ranges.

    With ``partition_column`` each executor reads one range of that numeric
    column; Spark's ranges are half-open and the first and last are
    unbounded, so no row is lost or read twice whatever the bounds.
    Column pruning reaches the database query.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    df = reader.load()
    if columns is not None:
        df = df.select(*columns)
    return df


def extract_table(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Keep the listed columns of a table, in the listed order; all rows."""
    if columns is None:
        return df
    columns = list(columns)
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnError(f"missing columns: {missing}")
    return df.select(*columns)


def nan_to_null(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Turn NaN into NULL in floating-point columns (all of them by default).

    Spark's ``IS NOT NULL`` and null-skipping aggregates treat NaN as a
    value, so NaN is normalised to NULL once, at ingest.
    """
    floating = {f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))}
    targets = floating if columns is None else floating & set(columns)
    if not targets:
        return df
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast(df.schema[c].dataType)) for c in targets})


def is_missing(column: str | Column) -> Column:
    """True where a value is NULL or, for floating point, NaN."""
    c = F.col(column) if isinstance(column, str) else column
    return c.isNull() | F.isnan(c)


def type_columns(df: DataFrame, table: str, strict: bool = True) -> DataFrame:
    """Select a source table's listed columns and cast them to their types.

    Fails with :class:`MissingColumnError` when a listed column is absent.
    With ``strict``, a column whose type differs from the expected one and
    cannot be widened safely also fails; otherwise it is cast.
    """
    listed = schemas.EXTRACT_COLUMNS[table]
    if listed is None:
        listed = tuple((c, schemas.PRICE_COLUMN_TYPES.get(c, df.schema[c].dataType.simpleString())) for c in df.columns)
    missing = [c for c, _ in listed if c not in df.columns]
    if missing:
        raise MissingColumnError(f"{table}: missing columns {missing}")
    out = []
    for name, kind in listed:
        actual = df.schema[name].dataType.simpleString()
        if actual == kind:
            out.append(F.col(name))
            continue
        if strict and not _safe_widening(actual, kind):
            raise TypeError(f"{table}.{name}: expected {kind}, found {actual}")
        out.append(F.col(name).cast(kind).alias(name))
    return df.select(*out)


_WIDENINGS = {
    ("tinyint", "int"), ("smallint", "int"), ("tinyint", "bigint"), ("smallint", "bigint"),
    ("int", "bigint"), ("float", "double"), ("int", "double"), ("bigint", "double"),
    ("timestamp_ntz", "date"), ("timestamp", "date"),
}


def _safe_widening(actual: str, expected: str) -> bool:
    return (actual, expected) in _WIDENINGS or actual.startswith("decimal") and expected == "double"


def prepared_source(df: DataFrame, table: str) -> DataFrame:
    """A source table as the panel reads it: listed columns, typed, NaN as NULL."""
    return nan_to_null(type_columns(df, table))


def load_sources(spark: SparkSession, root: str, tables: Iterable[str] = schemas.SOURCE_TABLES) -> dict[str, DataFrame]:
    """Open the delivered source tables under ``root``, prepared for the panel."""
    return {t: prepared_source(read_table(spark, root, t), t) for t in tables}


def load_raw(spark: SparkSession, root: str, tables: Iterable[str] = schemas.SOURCE_TABLES) -> dict[str, DataFrame]:
    """Open the delivered source tables under ``root`` as they are."""
    return {t: read_table(spark, root, t) for t in tables}
