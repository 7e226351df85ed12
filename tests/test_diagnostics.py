"""Data checks against brute-force readings of their rules."""

import datetime as dt
import itertools
from collections import Counter

from tessera.plans import diagnostics as diag

D = dt.date

LINK_SCHEMA = (
    "gvkey string, lpermno bigint, lpermco bigint, linkprim string, liid string, "
    "linktype string, linkdt date, linkenddt date"
)


def _brute_overlaps(rows):
    acc = [r for r in rows if r[1] is not None and r[5] in ("LU", "LC", "LS")]

    def key(r):
        s, g, e = r[6], r[0], r[7]
        return (s is not None, s or D(1, 1, 1), g is not None, g or "", e is None, e or D(1, 1, 1))

    out = []
    for x, y in itertools.combinations(acc, 2):
        if x[1] != y[1]:
            continue
        a, b = sorted((x, y), key=key)
        starts = [d for d in (a[6], b[6]) if d is not None]
        ends = [d for d in (a[7], b[7]) if d is not None]
        start, end = (max(starts) if starts else None), (min(ends) if ends else None)
        valid = all(r[6] is None or r[7] is None or r[6] <= r[7] for r in (a, b))
        if valid and (start is None or end is None or start <= end):
            out.append((a[1], a[0], b[0], start, end))
    return Counter(out)


def test_link_overlaps_matches_all_pairs(spark):
    # Made-up link spells: repeated rows, open ends, a backwards spell, a NULL
    # company, spells touching on one day and spells a year apart.
    rows = [
        ("A", 1, 10, "P", "01", "LU", D(1990, 1, 1), D(1995, 6, 30)),
        ("A", 1, 10, "P", "01", "LU", D(1990, 1, 1), D(1995, 6, 30)),
        ("A", 1, 10, "P", "01", "LU", D(1990, 1, 1), D(1995, 6, 30)),
        ("B", 1, 10, "C", "01", "LC", D(1995, 6, 30), None),
        ("C", 1, 10, "C", "02", "LS", None, D(1989, 12, 31)),
        ("D", 1, 10, "C", "02", "LS", None, None),
        (None, 1, 10, "C", "02", "LU", D(1993, 3, 3), D(1993, 3, 3)),
        ("E", 1, 10, "C", "02", "LU", D(2001, 1, 1), D(1999, 1, 1)),
        ("F", 1, 10, "C", "02", "LX", D(1990, 1, 1), None),
        ("G", 2, 20, "P", "01", "LU", D(2000, 1, 1), D(2000, 12, 31)),
        ("H", 2, 20, "P", "01", "LU", D(2001, 1, 1), D(2001, 12, 31)),
        ("I", 3, 30, "P", "01", "LU", None, None),
        ("J", 3, 30, "P", "01", "LC", None, None),
        ("K", None, None, "P", "01", "LU", D(1990, 1, 1), None),
    ]
    got = Counter(tuple(r) for r in diag.link_overlaps(spark.createDataFrame(rows, LINK_SCHEMA)).collect())
    assert got == _brute_overlaps(rows)
    assert sum(got.values()) > 10
