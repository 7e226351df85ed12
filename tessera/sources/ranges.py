"""Tables staged in ranges of one column: opened in part, and compared without reading equal parts.

The bounds come from a quantile sketch, so ranges hold about the same number
of rows however the values are spread. A version's manifest has, for every
range, the number of rows and a digest of them. Later versions keep the bounds
of the first one, so that equal digests tell which ranges did not change.
"""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources import staging

_FOLDER = "staged_range"
_EPOCH = dt.date(1970, 1, 1)


def even_bounds(values: DataFrame, ranges: int) -> list:
    """Ascending values that split a column into at most ``ranges`` ranges of about equal size.

    ``values`` has one column: dates, whole numbers, or texts of digits of one
    length. A value is the first one of its range. One value is never split, so
    a value with more rows than a range's share makes its range larger, and
    fewer ranges are left. NULLs and other texts have no influence. The sketch
    is merged from those of all tasks; only the bounds reach the caller.
    """
    (field,) = values.schema.fields
    column = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.DateType):
        number = F.unix_date(column)
    elif isinstance(field.dataType, T.StringType):
        number = F.when(column.rlike("^[0-9]{1,18}$"), column).cast("bigint")
    elif isinstance(field.dataType, T.IntegralType):
        number = column
    else:
        raise TypeError(f"can't split {field.name} of type {field.dataType.simpleString()} into ranges")
    if ranges < 2:
        return []
    quantiles = F.percentile_approx(number, [i / ranges for i in range(1, ranges)], max(10_000, 100 * ranges))
    found, width = values.agg(quantiles, F.max(F.length(column.cast("string")))).first()
    bounds = sorted(set(found or []))
    if isinstance(field.dataType, T.DateType):
        return [_EPOCH + dt.timedelta(days=b) for b in bounds]
    if isinstance(field.dataType, T.StringType):
        return [str(b).zfill(width) for b in bounds]
    return bounds


def _range_number(column: Column, bounds: Sequence) -> Column:
    """How many bounds a value has reached; NULL has reached none."""
    if not bounds:
        return F.lit(0)
    return F.size(F.filter(F.array(*map(F.lit, bounds)), lambda bound: bound <= column))


def _digests(table: DataFrame, columns: Sequence[str]) -> dict[str, list]:
    """By range: the number of rows and sums of two hashes of each, which don't depend on the rows' order."""
    # A hash passes NULLs over, so that they have to be marked.
    values = [v for c in columns for v in (F.col(f"`{c}`"), F.col(f"`{c}`").isNull())]
    sums = [F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(20,0)")).cast("string") for seed in (1, 2)]
    return {str(r[0]): [r[1], r[2], r[3]] for r in table.groupBy(_FOLDER).agg(F.count("*"), *sums).collect()}


def stage_in_ranges(df: DataFrame, root: str, name: str, column: str, ranges: int = 64, metadata: Mapping[str, object] | None = None) -> str:
    """Stage ``df`` as :func:`staging.stage_table` does, in ranges of ``column``; returns the version's path.

    A table staged before in ranges of the same column keeps its bounds, and
    ``ranges`` is ignored. Rows of one range may fill several files: they are
    dealt by all their values, so that a very frequent value needs no single task.
    A scan of the whole table has the range's number as its last column.
    """
    if _FOLDER in df.columns:
        raise ValueError(f"{_FOLDER} is the name of the ranges' folders")
    spark = df.sparkSession
    earlier = staging.current_version(spark, root, name)
    if earlier and earlier[1].get("ranges", {}).get("column") == column:
        texts = earlier[1]["ranges"]["bounds"]
    else:
        texts = [str(b) for b in even_bounds(df.select(column), ranges)]
    bounds = [F.lit(t).cast(df.schema[column].dataType) for t in texts]
    placed = df.withColumn(_FOLDER, _range_number(F.col(column), bounds))
    dealt = placed.repartitionByRange(_FOLDER, F.xxhash64(*df.columns))
    return staging.stage_table(
        dealt,
        root,
        name,
        metadata,
        partition_by=[_FOLDER],
        summarize=lambda written: {"ranges": {"column": column, "bounds": texts, "digests": _digests(written, df.columns)}},
    )


def _open(spark: SparkSession, version: tuple[str, dict], numbers: Sequence[int]) -> DataFrame:
    """The rows of some ranges; no other folder is listed or read."""
    path, manifest = version
    schema = T.StructType.fromDDL(", ".join(f"`{c}` {kind}" for c, kind in manifest["columns"] if c != _FOLDER))
    held = [f"{path}/{_FOLDER}={n}" for n in numbers if str(n) in manifest["ranges"]["digests"]]
    return spark.read.schema(schema).parquet(*held) if held else spark.createDataFrame([], schema)


def scan_between(spark: SparkSession, root: str, name: str, low, high) -> DataFrame:
    """Rows of the current version whose range column is between two values, both included, from the files that can hold them."""
    version = staging.current_version(spark, root, name)
    if version is None or "ranges" not in version[1]:
        raise FileNotFoundError(f"no version of {name!r} in ranges under {root}")
    column, texts = version[1]["ranges"]["column"], version[1]["ranges"]["bounds"]
    kind = type(low)
    bounds = [kind.fromisoformat(t) if isinstance(low, dt.date) else kind(t) for t in texts]
    first, last = (sum(b <= value for b in bounds) for value in (low, high))
    return _open(spark, version, range(first, last + 1)).where(F.col(column).between(low, high))


def changed_ranges(old: dict, new: dict) -> list[int]:
    """Numbers of the ranges whose rows differ, from two manifests with the same bounds."""
    before, after = old["ranges"]["digests"], new["ranges"]["digests"]
    return sorted(int(n) for n in before.keys() | after.keys() if before.get(n) != after.get(n))


def version_differences(spark: SparkSession, old: tuple[str, dict], new: tuple[str, dict]) -> DataFrame:
    """Rows that one of two versions, given by path and manifest, has more often than the other.

    Returns the columns, ``change`` (``added`` or ``removed``) and ``times``,
    how many more of the row there are. NaN equals NaN and NULL equals NULL.
    Only ranges with different digests are read, and equal rows are counted
    where they are read. Versions must have the same columns and bounds.
    """
    if old[1]["columns"] != new[1]["columns"] or any(old[1]["ranges"][k] != new[1]["ranges"][k] for k in ("column", "bounds")):
        raise ValueError("the versions differ in their columns or ranges")
    numbers = changed_ranges(old[1], new[1])
    sides = [_open(spark, version, numbers).withColumn("__step", F.lit(step)) for version, step in ((old, -1), (new, 1))]
    both = functools.reduce(DataFrame.unionAll, sides)
    columns = [c for c in both.columns if c != "__step"]
    balance = F.col("__balance")
    return (
        both.groupBy(*columns)
        .agg(F.sum("__step").alias("__balance"))
        .where(balance != 0)
        .select(*columns, F.when(balance > 0, "added").otherwise("removed").alias("change"), F.abs(balance).alias("times"))
    )
