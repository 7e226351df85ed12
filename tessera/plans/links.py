"""The history of which company a security belonged to, from links that overlap or are reversed."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera import schemas
from tessera.sources.delivery import OPEN_END

# Days as numbers; these lie before and after all dates.
_ALWAYS, _FOREVER = -(10**8), 10**8


def company_spells(links: Iterable[tuple[int, int, str]]) -> Iterator[tuple[str, int, int]]:
    """Runs of days (company, first, last) from links (start, end, company) in order of start, then falling company.

    A link takes over from all before it while it lasts. So only links that
    outlast every later one are kept in mind, the latest on top.
    """
    waiting: list[tuple[int, str]] = []
    day, run = _ALWAYS, None
    for start, end, company in _ended(links):
        while waiting and day < start:
            last, owner = waiting[-1]
            if last >= day:
                until = min(last, start - 1)
                if run and run[0] == owner and run[2] == day - 1:
                    run = (owner, run[1], until)
                else:
                    if run:
                        yield run
                    run = (owner, day, until)
                day = until + 1
            if last < day:
                waiting.pop()
        day = start
        while waiting and waiting[-1][0] <= end:
            waiting.pop()
        waiting.append((end, company))
    if run:
        yield run


def _ended(links: Iterable[tuple[int, int, str]]) -> Iterator[tuple[int, int, str]]:
    """The links, and one after all days that closes the last run."""
    yield from links
    yield _FOREVER + 1, _FOREVER + 1, ""


def repair_link_history(links: DataFrame) -> DataFrame:
    """One company a day for each security: ``permno``, ``gvkey``, ``linkdt`` and ``linkenddt``, NULL where open.

    Accepted links count from ``linkdt`` to ``linkenddt``, both included; NULL
    bounds and ends of 9999-12-31 are open, and a reversed link covers no day.
    Of the links that cover a day, the one that began last counts, then the
    smallest company key. Each run of days with one company is one row, as
    long as possible, so a security's rows never share a day.

    Links go through each task in order of security and start. Only the links
    that may still come to count are held, never all of a security's.
    """
    day = F.unix_date
    end = F.when(F.col("linkenddt") != F.lit(OPEN_END), F.col("linkenddt"))
    usable = (
        links.where(F.col("lpermno").isNotNull() & F.col("gvkey").isNotNull() & F.col("linktype").isin(*schemas.ACCEPTED_LINK_TYPES))
        .select(
            F.col("lpermno").cast("long").alias("permno"),
            F.coalesce(day("linkdt"), F.lit(_ALWAYS)).alias("start"),
            F.coalesce(day(end), F.lit(_FOREVER)).alias("end"),
            "gvkey",
        )
        .where("start <= end")
        .groupBy("permno", "start", "gvkey")
        .agg(F.max("end").alias("end"))
        .select("permno", "start", "end", "gvkey")
    )

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        found: list[tuple] = []
        for permno, held in itertools.groupby(rows, key=lambda r: r[0]):
            for company, first, last in company_spells(r[1:] for r in held):
                found.append((permno, company, None if first == _ALWAYS else first, None if last == _FOREVER else last))
                if len(found) == 10_000:
                    yield _batch(found)
                    found = []
        yield _batch(found)

    in_order = usable.repartition("permno").sortWithinPartitions("permno", "start", F.desc("gvkey"))
    return in_order.mapInArrow(sweep, "permno long, gvkey string, linkdt date, linkenddt date")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"permno": pa.int64(), "gvkey": pa.string(), "linkdt": pa.int32(), "linkenddt": pa.int32()}
    columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds.values())]
    return pa.RecordBatch.from_arrays([*columns[:2], *(c.cast(pa.date32()) for c in columns[2:])], names=list(kinds))


def as_links(history: DataFrame) -> DataFrame:
    """A repaired history in the form of a link table, for plans that read one."""
    accepted = F.lit(schemas.ACCEPTED_LINK_TYPES[0]).alias("linktype")
    return history.select("gvkey", F.col("permno").alias("lpermno"), "linkdt", "linkenddt", accepted)
