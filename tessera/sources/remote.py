"""Extracting the vendor's database into staged tables, every table in parallel slices.

A slice is a condition on one column, which the database evaluates. The
slices of a table cover every row exactly once: they are half-open ranges
without outer bounds, and the first one also takes the rows without a value.
Where the ranges begin only affects how evenly the rows are spread: the slicing
column is read first, by itself, and split into ranges of even size.
"""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import schemas
from tessera.sources import ingest, staging
from tessera.sources.ranges import even_bounds
from tessera.sources.readers import extract_table

# Column that each table is sliced by. Company keys are six-digit text.
SLICE_COLUMNS: dict[str, str] = {
    "crsp_monthly": "date",
    "crsp_headings": "begdat",
    "crsp_hist_codes": "date",
    "comp_quarter": "datadate",
    "comp_bank_quarter": "gvkey",
    "comp_annual": "datadate",
    "ccm_linking_table": "gvkey",
    "comp_current_sic": "gvkey",
}
LARGEST_COMPANY_KEY = 400_000

# Opens a remote table, named library.table, as one partition per condition.
SliceReader = Callable[[str, Sequence[str]], DataFrame]


def slice_conditions(column: str, slices: int, start: dt.date = schemas.SAMPLE_START, end: dt.date = schemas.SAMPLE_END) -> list[str]:
    """Conditions for slices of even width, for a column whose values are not known yet."""
    return conditions_between(column, _even_widths(column, slices, start, end))


def _even_widths(column: str, slices: int, start: dt.date = schemas.SAMPLE_START, end: dt.date = schemas.SAMPLE_END) -> list[dt.date | str]:
    if column == "gvkey":
        return [f"{LARGEST_COMPANY_KEY * i // slices:06d}" for i in range(1, slices)]
    return [start + (end - start) * i / slices for i in range(1, slices)]


def conditions_between(column: str, values: Sequence[dt.date | str]) -> list[str]:
    """SQL conditions of which every row meets exactly one, whatever its value; ``values`` begin all slices but the first."""
    bounds = [f"DATE '{v}'" if isinstance(v, dt.date) else f"'{v}'" for v in values]
    if not bounds:
        return ["1 = 1"]
    between = [f"{column} >= {low} AND {column} < {high}" for low, high in zip(bounds, bounds[1:])]
    return [f"{column} < {bounds[0]} OR {column} IS NULL", *between, f"{column} >= {bounds[-1]}"]


def jdbc_reader(spark: SparkSession, url: str, properties: Mapping[str, str]) -> SliceReader:
    """Read slices over JDBC, each by its own query; ``properties`` hold the driver, user and so on."""
    return lambda remote, conditions: spark.read.jdbc(url, remote, predicates=list(conditions), properties=dict(properties))


def folder_reader(spark: SparkSession, paths: Mapping[str, str]) -> SliceReader:
    """Read slices from Parquet copies of the remote tables, given the path of each."""

    def read(remote: str, conditions: Sequence[str]) -> DataFrame:
        table = spark.read.parquet(paths[remote])
        return functools.reduce(DataFrame.unionAll, [table.where(c) for c in conditions])

    return read


def extract_remote_sources(spark: SparkSession, read: SliceReader, stage_root: str, slices: int = 8) -> DataFrame:
    """Pull all source tables into ``stage_root``, each replacing the copy staged before.

    The column that a table is sliced by is read twice, the first time to find
    slices of even size. Columns are pruned to the listed ones before the data
    is read. Returns one row per table: its remote name, staged name, columns,
    rows and slices.
    """
    parts = []
    for table, names in schemas.REMOTE_NAMES.items():
        remote, column = ".".join(names), SLICE_COLUMNS[table]
        values = read(remote, slice_conditions(column, slices)).select(column)
        bounds = even_bounds(values, slices)
        # Where one value holds several slices' rows, bounds of even width make up the number.
        spare = [b for b in _even_widths(column, slices) if b not in bounds]
        conditions = conditions_between(column, sorted([*bounds, *spare[: slices - 1 - len(bounds)]]))
        listed = schemas.EXTRACT_COLUMNS[table]
        rows = extract_table(read(remote, conditions), None if listed is None else [c for c, _ in listed])
        staging.stage_table(ingest.staged_form(rows, table), stage_root, table, {"source": remote})
        staged = staging.scan_table(spark, stage_root, table)
        parts.append(
            staged.agg(F.count("*").alias("rows")).select(
                F.lit(remote).alias("remote"),
                F.lit(table).alias("table"),
                F.lit(len(staged.columns)).cast("int").alias("columns"),
                "rows",
                F.lit(len(conditions)).cast("int").alias("slices"),
            )
        )
    return functools.reduce(DataFrame.unionAll, parts)
