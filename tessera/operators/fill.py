"""Per-security forward fill and the announcement-month timing of accounts.

Scale design. A running "last known value" per security is a window over
``partitionBy(security).orderBy(...)``. Run on the raw rows, one security
holding a large share of all rows would be sorted in a single task. The
fill result of a row depends only on the row's partition key, order
columns and fill columns, and rows equal in all of those get equal
results whatever their order. So the window runs on the *distinct* fill
inputs instead: the distinct is a partial (map-side) aggregate, which
collapses a hot security's many same-key rows before any shuffle, and the
rows left per security are bounded by its distinct dated records (for the
panel: its months times the reports matched in each month), not by how
many price rows it has. The filled values are then joined back on the
full key with null-safe equality, where adaptive execution splits any hot
join key on the big side. The lag sends equal figures of a security and
year once for all the rows that show them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera import schemas
from tessera.functions.calendar import year_start

_KEY = "__pre_"
_ROW = "__row_hash"


def _window(partition_by: Sequence[str], order_cols: Sequence[str]):
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _join_back(df: DataFrame, filled: DataFrame, key_cols: Sequence[str], replaced: Sequence[str]) -> DataFrame:
    """Attach ``filled`` (keyed by ``__pre_<key>``) to every row of ``df``.

    Rows are shuffled and sorted on one hash of the key columns. The columns
    themselves are compared after that, as structs that are neither smaller nor
    larger, which NULLs pass and Spark doesn't turn into further join keys.
    """
    own = F.struct(*[F.col(c).alias(f"k{i}") for i, c in enumerate(key_cols)])
    other = F.struct(*[F.col(_KEY + c).alias(f"k{i}") for i, c in enumerate(key_cols)])
    same_hash = F.xxhash64(*key_cols) == F.xxhash64(*[_KEY + c for c in key_cols])
    cond = same_hash & (own <= other) & (own >= other)
    renamed = filled.select(
        *[F.col(_KEY + c) for c in key_cols], *[F.col(c).alias("__new_" + c) for c in replaced]
    )
    joined = df.join(renamed, cond, "inner")
    return joined.select(
        *[F.col("__new_" + c).alias(c) if c in replaced else F.col(c) for c in df.columns]
    )


def _distinct_inputs(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """One row per distinct fill input, key columns kept under ``__pre_`` names."""
    return df.select(*[F.col(c).alias(_KEY + c) for c in key_cols]).distinct()


def _fill_by_segment(
    d: DataFrame, partition_by: Sequence[str], order: Sequence[str], columns: Sequence[str], segment: Callable[[Column], Column]
) -> DataFrame:
    """Fill distinct inputs within segments, then from the last values of earlier segments of the partition."""
    # A struct is never NULL, so NULL keys and segments join like any other.
    place = F.struct(*[F.col(_KEY + c).alias(f"k{i}") for i, c in enumerate(partition_by)], segment(F.col(_KEY + order[0])).alias("segment"))
    placed = d.withColumn("__place", place)
    position = F.struct(*[F.col(_KEY + c) for c in order])
    ends = placed.groupBy(F.col("__place").alias("__end")).agg(
        *[F.max_by(_KEY + c, F.when(F.col(_KEY + c).isNotNull(), position)).alias("__last_" + c) for c in columns]
    )
    earlier = (
        Window.partitionBy(*[F.col("__end")[f"k{i}"] for i in range(len(partition_by))])
        .orderBy(F.col("__end")["segment"].asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried = ends.select("__end", *[F.last("__last_" + c, ignorenulls=True).over(earlier).alias("__carried_" + c) for c in columns])
    within = _window(["__place"], [_KEY + c for c in order])
    filled = placed.withColumns({c: F.last(_KEY + c, ignorenulls=True).over(within) for c in columns})
    return filled.join(carried, F.col("__place") == F.col("__end")).select(
        *[c for c in d.columns], *[F.coalesce(c, "__carried_" + c).alias(c) for c in columns]
    )


def forward_fill(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    segment: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Replace each NULL in ``columns`` by the last non-NULL value of its partition.

    Rows are ordered by ``order_by`` ascending with NULLs first, on the
    given values; fill columns not among the order columns break remaining
    ties. Values never cross partitions and never expire, and every input row
    is kept. Filled values count in the order of tied rows, so filling the
    result again may change it.

    ``segment`` maps the first order column to something that never falls as
    it grows, such as its year. Each segment of a partition is then filled by
    itself, and the last values of earlier segments are carried into it, so a
    partition with very many distinct rows is spread over tasks. The result is
    the same.
    """
    order = list(order_by) + [c for c in columns if c not in order_by]
    key_cols = list(dict.fromkeys(list(partition_by) + order))
    d = _distinct_inputs(df, key_cols)
    if segment is None:
        w = _window([_KEY + c for c in partition_by], [_KEY + c for c in order])
        filled = d.select(
            *[F.col(_KEY + c) for c in key_cols],
            *[F.last(_KEY + c, ignorenulls=True).over(w).alias(c) for c in columns],
        )
    else:
        filled = _fill_by_segment(d, list(partition_by), order, columns, segment)
    return _join_back(df, filled, key_cols, list(columns))


def announcement_mask(date: str | Column, rdq: str | Column, match_year: bool = False) -> Column:
    """True on rows in the announcement month of ``rdq``.

    Compares month numbers only, so the anniversaries of a stale report's
    month are hit too; ``match_year`` also requires the same year. A NULL
    ``rdq`` gives NULL, which masks nothing.
    """
    d = F.col(date) if isinstance(date, str) else date
    r = F.col(rdq) if isinstance(rdq, str) else rdq
    cond = F.month(d) == F.month(r)
    if match_year:
        cond = cond & (F.year(d) == F.year(r))
    return cond


def mask_announcement_month(
    df: DataFrame,
    columns: Sequence[str],
    date: str = "date",
    rdq: str = "rdq",
    exempt: Sequence[str] = schemas.MASK_EXEMPT,
    match_year: bool = False,
) -> DataFrame:
    """Blank ``columns`` (except ``exempt``) on rows in their report's announcement month."""
    cond = announcement_mask(date, rdq, match_year)
    return df.withColumns(
        {c: F.when(cond, F.lit(None)).otherwise(F.col(c)) for c in columns if c not in exempt}
    )


def timing_order(columns: Sequence[str], date: str = "date", company: str = "gvkey", rdq: str = "rdq") -> list[str]:
    """Row order of the timing step: date, company, announcement date, then the rest."""
    head = [c for c in (company, rdq) if c in columns]
    return [date] + head + [c for c in columns if c not in head]


def lag_fundamentals(
    panel: DataFrame,
    columns: Sequence[str] = schemas.QUARTERLY_COLUMNS,
    key: str = "permno",
    date: str = "date",
    rdq: str = "rdq",
    company: str = "gvkey",
    exempt: Sequence[str] = schemas.MASK_EXEMPT,
    match_year: bool = False,
    inputs: DataFrame | None = None,
    match: Sequence[str] = (),
    extend: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Carry quarterly figures forward so a report shows only after its month.

    Per security, in :func:`timing_order` on the values before filling:
    fill every column forward, blank the non-exempt columns on rows whose
    month number equals that of the filled ``rdq``, and fill forward again.
    Only ``columns`` are replaced; every other column keeps its value and
    every row is kept. Consequences of this timing rule, kept on purpose:

    * an announcement row shows the new ``rdq``/``datadate`` beside the
      previous figures; the company key is blanked there too (so it is NULL
      when a security's first row is an announcement);
    * figures never expire and may mix quarters column by column, and carry
      across a change of linked company;
    * with announcements in consecutive months the first report survives
      only in columns the second leaves NULL; reports whose month has no
      price row never appear. This is not an as-of join.

    ``inputs``, when given, is a narrower DataFrame whose distinct
    (``key``, ``date``, ``columns``) rows are exactly those of ``panel``;
    the fill then runs on it instead of on ``panel`` itself. It should hold few
    repeats. Both then have the columns ``match``, which tell the different
    rows of one ``key`` and ``date`` apart, so the values before filling
    needn't travel with the panel's rows. Without ``inputs`` a hash of
    ``columns`` does this.

    ``extend`` may add columns that depend on a security's lagged figures and
    the calendar year. It gets one row for each of these, with the figures as
    ``lagged_<column>`` and the first day of the year as ``year_start``.
    """
    columns = list(columns)
    order = timing_order(columns, date, company, rdq)
    if inputs is None:
        match = [_ROW]
        panel = panel.withColumn(_ROW, F.xxhash64(*columns))
        inputs = panel.select(key, *order, _ROW).distinct()
    d = inputs.select(
        *[F.col(c).alias(_KEY + c) for c in [key] + order],
        F.struct(F.col(date).alias("date"), *[F.col(c).alias(f"m{i}") for i, c in enumerate(match)]).alias("__row_key"),
    )
    w = _window([_KEY + key], [_KEY + c for c in order])
    first = d.select("*", *[F.last(_KEY + c, ignorenulls=True).over(w).alias(c) for c in columns])
    cond = announcement_mask(F.col(_KEY + date), F.col(rdq), match_year)
    masked = {c: F.col(c) if c in exempt else F.when(cond, F.lit(None)).otherwise(F.col(c)) for c in columns}
    second = first.select(
        F.col(_KEY + key), F.col(_KEY + date), "__row_key",
        *[F.last(masked[c], ignorenulls=True).over(w).alias(c) for c in columns],
    )
    return _attach_lagged(panel, second, key, date, match, columns, exempt, extend).drop(_ROW)


def _attach_lagged(
    panel: DataFrame,
    lagged: DataFrame,
    key: str,
    date: str,
    match: Sequence[str],
    columns: Sequence[str],
    exempt: Sequence[str],
    extend: Callable[[DataFrame], DataFrame] | None,
) -> DataFrame:
    """Replace ``columns`` of every panel row by the lagged values of its fill input.

    A security shows the same figures for months, so each set of figures is
    sent once per security and year, with the rows that show it and their own
    values of the few exempt columns.
    """
    own = [c for c in columns if c in exempt]
    shared = [c for c in columns if c not in exempt]
    shown = F.struct("__row_key", *[F.col(c).alias("own_" + c) for c in own])
    figures = (
        lagged.groupBy(
            F.col(_KEY + key).alias("__key"), year_start(_KEY + date).alias("year_start"), *[F.col(c).alias("lagged_" + c) for c in shared]
        )
        .agg(F.collect_set(shown).alias("__shown"))
        .withColumn("__row_keys", F.col("__shown.__row_key"))
    )
    extended = extend(figures) if extend else figures
    added = [c for c in extended.columns if c not in figures.columns]
    row_key = F.struct(F.col(date).alias("date"), *[F.col(c).alias(f"m{i}") for i, c in enumerate(match)])
    rows = panel.withColumn("__own_key", row_key).drop(*columns)
    same_year = F.col(key).eqNullSafe(F.col("__key")) & year_start(date).eqNullSafe(F.col("year_start"))
    joined = rows.join(extended, same_year & F.array_contains("__row_keys", F.col("__own_key")), "inner")
    place = F.array_position("__row_keys", F.col("__own_key")).cast("int") - 1
    return joined.withColumn("__own", F.col("__shown")[place]).select(
        *[F.col("__own")["own_" + c].alias(c) if c in own else F.col("lagged_" + c).alias(c) if c in shared else F.col(c) for c in panel.columns],
        *added,
    )
