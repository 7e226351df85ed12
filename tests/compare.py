"""Multiset comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = (
    "crsp_monthly", "crsp_headings", "crsp_hist_codes", "comp_quarter",
    "comp_bank_quarter", "comp_annual", "ccm_linking_table", "comp_current_sic",
    "new_prices", "new_reports", "new_links",
)


def duck_rows(root: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        # Sums of many large values differ in their last digits with the order of adding.
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.12g}")
    if isinstance(v, dt.datetime):
        return v.date()
    if isinstance(v, bool):
        return v
    return v


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def normalise(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def _close(a, b) -> bool:
    """Whether rows differ only in last digits that fall on either side of a rounding step."""
    return all(x == y or (isinstance(x, float) and isinstance(y, float) and math.isclose(x, y, rel_tol=1e-11, abs_tol=1.1e-6)) for x, y in zip(a, b))


def diff(spark_df, root: str, sql: str) -> str | None:
    """None when equal as multisets (columns by name), else a short description."""
    cols, expected = duck_rows(root, sql)
    if sorted(cols) != sorted(spark_df.columns):
        return f"columns differ: spark {spark_df.columns} vs sql {cols}"
    got = spark_rows(spark_df.select(*cols))
    a, b = normalise(got), normalise(expected)
    if a == b:
        return None
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a, only_b = ca - cb, cb - ca
    left, right = (sorted(c.elements(), key=_key) for c in (only_a, only_b))
    if len(left) == len(right) and all(map(_close, left, right)):
        return None
    return (
        f"rows spark={len(a)} sql={len(b)}; only in spark {sum(only_a.values())}: {list(only_a)[:2]}; "
        f"only in sql {sum(only_b.values())}: {list(only_b)[:2]}"
    )
