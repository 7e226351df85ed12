"""Join shapes of the panel: interval, calendar-period and keyed lookups.

Every join here has an equality key, so Spark plans a hash or sort-merge
join (never a nested loop) and the interval or period test is either part
of the key or a residual condition. No broadcast is forced: Spark
broadcasts a side only when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` (statically from file sizes, or at
runtime under adaptive execution) and shuffles both sides otherwise, where
adaptive skew handling splits hot keys on the preserved side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tessera.functions.calendar import month_start, year_start

_SALT_PREFIX = "\u0000"


def equi_join(
    left: DataFrame,
    right: DataFrame,
    left_keys: Sequence[str | Column],
    right_keys: Sequence[str | Column],
    how: str = "left",
    condition: Column | None = None,
    salt_null_keys: Sequence[str] | None = None,
) -> DataFrame:
    """Join on pairs of key expressions plus an optional residual condition.

    Key expressions are materialised as columns first so both sides are
    partitioned on them. Right-side columns other than keys must not clash
    with left-side names (prune and rename the right side before joining);
    right key columns are dropped from the result.

    ``salt_null_keys`` names left-side columns used to spread rows whose
    string key is NULL over all partitions of a left join: such rows can
    never match, but without salting they would all hash to one task.
    """
    left_cols = list(left.columns)
    lk_names, rk_names = [], []
    lefts, rights = {}, {}
    for i, (lk, rk) in enumerate(zip(left_keys, right_keys)):
        lname, rname = f"__lk{i}", f"__rk{i}"
        lexpr = F.col(lk) if isinstance(lk, str) else lk
        rexpr = F.col(rk) if isinstance(rk, str) else rk
        lefts[lname] = lexpr
        rights[rname] = rexpr
        lk_names.append(lname)
        rk_names.append(rname)
    guard = None
    if salt_null_keys and how == "left":
        salt = F.concat(F.lit(_SALT_PREFIX), F.xxhash64(*salt_null_keys).cast("string"))
        left_probe = left.withColumns(lefts)
        for i, name in enumerate(lk_names):
            if isinstance(left_probe.schema[name].dataType, StringType):
                flag = f"__lkok{i}"
                lefts = {flag: lefts[name].isNotNull(), **lefts}
                guard = F.col(flag) if guard is None else guard & F.col(flag)
                lefts[name] = F.coalesce(lefts[name], salt)
    l = left.withColumns(lefts)
    r = right.withColumns(rights).drop(*[c for c in right_keys if isinstance(c, str)])
    clash = [c for c in r.columns if c in left_cols]
    if clash:
        raise ValueError(f"right-side columns clash with left-side names: {clash}")
    cond = None
    for a, b in zip(lk_names, rk_names):
        eq = F.col(a) == F.col(b)
        cond = eq if cond is None else cond & eq
    if condition is not None:
        cond = cond & condition
    if guard is not None:
        cond = cond & guard
    joined = l.join(r, cond, how)
    keep = left_cols + [c for c in r.columns if c not in rk_names]
    return joined.select(*keep)


def interval_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    point: str,
    lower: str,
    upper: str,
    how: str = "inner",
    open_ended: bool = False,
) -> DataFrame:
    """Join rows whose ``point`` lies in the right row's ``[lower, upper]``.

    Both bounds are inclusive. With ``open_ended`` a NULL bound sets no
    limit on that side; otherwise a NULL bound fails the test, so an inner
    join drops the row and a left join keeps it unmatched.
    """
    ge = F.col(point) >= F.col(lower)
    le = F.col(point) <= F.col(upper)
    if open_ended:
        ge, le = F.coalesce(ge, F.lit(True)), F.coalesce(le, F.lit(True))
    return equi_join(left, right, [left_key], [right_key], how=how, condition=ge & le)


def period_start(column: str, unit: str) -> Column:
    """First day of the calendar ``unit`` ("month" or "year") of a date."""
    if unit == "month":
        return month_start(column)
    if unit == "year":
        return year_start(column)
    raise ValueError(f"unknown period unit {unit!r}")


def period_join(
    left: DataFrame,
    right: DataFrame,
    left_keys: Sequence[str],
    right_keys: Sequence[str],
    left_date: str,
    right_date: str,
    unit: str = "month",
    how: str = "left",
    salt_null_keys: Sequence[str] | None = None,
) -> DataFrame:
    """Join on keys plus the same calendar month (or year) of two dates.

    The period start is part of the equality key, so the shuffle spreads one
    company's rows over its periods. A NULL date never matches.
    """
    return equi_join(
        left,
        right,
        list(left_keys) + [period_start(left_date, unit)],
        list(right_keys) + [period_start(right_date, unit)],
        how=how,
        salt_null_keys=salt_null_keys,
    )


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    left_keys: Sequence[str],
    right_keys: Sequence[str],
    how: str = "left",
    salt_null_keys: Sequence[str] | None = None,
) -> DataFrame:
    """Keyed lookup with no time condition."""
    return equi_join(left, right, left_keys, right_keys, how=how, salt_null_keys=salt_null_keys)
