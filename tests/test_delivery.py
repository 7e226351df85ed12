"""Deliveries merged into small made-up tables, and the link history and panel that follow from them."""

import datetime as dt
import random

import pytest

from tessera.plans.links import repair_link_history
from tessera.plans.revisions import PANEL, panel_revisions
from tessera.sources import delivery
from tessera.sources.delivery import merge_delivery
from tessera.sources.staging import list_versions, scan_table

D = dt.date
PRICES = "permno long, date date, cusip string, ret double, prc double"
LINKS = "gvkey string, lpermno long, linkdt date, linkenddt date, linktype string"
NAN = float("nan")
DAY, NEXT = D(2001, 1, 31), D(2001, 2, 28)

STORED = [(1, DAY, "a", 0.1, 5.0), (1, DAY, "a", 0.1, 5.0), (2, DAY, "b", NAN, 5.0), (3, DAY, "c", 0.3, 5.0), (3, DAY, "c", 0.4, 5.0), (4, DAY, None, None, 0.5), (5, DAY, "e", 0.5, 5.0)]
DELIVERED = [
    (1, 1, DAY, "a", 0.1, 5.0, "repeat"),
    (2, 2, DAY, "b", None, 5.0, "repeat"),  # NaN and NULL are both missing
    (3, 3, DAY, "c", 0.3, 5.0, "correction"),  # one of two stored rows differs
    (4, 4, DAY, None, 0.5, None, "correction"),  # the same values in other columns
    (5, 5, DAY, "e ", 0.5, 5.0, "correction"),
    (6, 6, DAY, "f", 0.6, 5.0, "superseded"),
    (7, 6, DAY, "f", 0.7, 5.0, "new"),
    (8, None, DAY, "g", 0.8, 5.0, "rejected"),
    (9, 6, D(1066, 1, 1), "f", 0.9, 5.0, "rejected"),
    (10, 1, NEXT, "a", 0.1, 5.0, "new"),
]


def _prices(spark):
    stored = spark.createDataFrame(STORED, PRICES)
    return {"crsp_monthly": stored}, {"new_prices": spark.createDataFrame([r[:-1] for r in DELIVERED], f"line long, {PRICES}")}


def _rows(df):
    return sorted((tuple(None if x != x else x for x in r) for r in df.collect()), key=str)


def test_every_line_gets_its_outcome_and_merges_once(spark, tmp_path):
    stored, lines = _prices(spark)
    found = merge_delivery(spark, stored, lines, str(tmp_path), "first")
    assert sorted(map(tuple, found.collect())) == [("new_prices", r[0], r[-1]) for r in sorted(DELIVERED)]
    merged = _rows(scan_table(spark, str(tmp_path), "crsp_monthly"))
    taken = [r[1:-1] for r in DELIVERED if r[-1] in ("new", "correction")]
    assert merged == sorted(((*r[:3], None if r[3] != r[3] else r[3], r[4]) for r in [*STORED[:3], *taken]), key=str)
    rejected = scan_table(spark, f"{tmp_path}/quarantine", "new_prices").select("line", "reason").collect()
    assert sorted(map(tuple, rejected)) == [(8, "missing_permno"), (9, "implausible_date")]

    again = merge_delivery(spark, stored, lines, str(tmp_path), "second")
    assert {r["outcome"] for r in again.collect()} == {"repeat", "superseded", "rejected"}
    assert _rows(scan_table(spark, str(tmp_path), "crsp_monthly")) == merged


def test_a_rerun_after_a_stop_keeps_the_outcomes(spark, tmp_path, monkeypatch):
    stored, lines = _prices(spark)
    with monkeypatch.context() as patch:
        patch.setattr(delivery, "apply_lines", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            merge_delivery(spark, stored, lines, str(tmp_path), "first")
    for _ in range(2):
        found = merge_delivery(spark, stored, lines, str(tmp_path), "first")
        assert sorted(map(tuple, found.collect())) == [("new_prices", r[0], r[-1]) for r in sorted(DELIVERED)]
    assert len(list_versions(spark, str(tmp_path), "crsp_monthly")) == 1


def test_damaged_links_are_mended_and_null_keys_match(spark, tmp_path):
    stored = [("000990", 7, None, None, "LC"), ("000991", None, DAY, None, "NR"), ("000992", 8, DAY, NEXT, "LC")]
    lines = [
        (1, "990", 7, None, D(9999, 12, 31), "LC", "repeat"),
        (2, "991 ", None, DAY, None, "NU", "correction"),
        (3, "992", 8, NEXT, DAY, "LC", "rejected"),
        (4, None, 8, DAY, NEXT, "LC", "rejected"),
        (5, "99x", 8, DAY, NEXT, "LC", "rejected"),
    ]
    tables = {"ccm_linking_table": spark.createDataFrame(stored, LINKS)}, {"new_links": spark.createDataFrame([r[:-1] for r in lines], f"line long, {LINKS}")}
    found = merge_delivery(spark, *tables, str(tmp_path), "first")
    assert [r["outcome"] for r in found.orderBy("line").collect()] == [r[-1] for r in lines]
    assert sorted(map(tuple, scan_table(spark, str(tmp_path), "ccm_linking_table").collect())) == [stored[0], ("000991", None, DAY, None, "NU"), stored[2]]


def test_link_history_equals_a_day_by_day_reading(spark):
    rng, start = random.Random(9), D(2000, 1, 1)

    def day(i):
        return start + dt.timedelta(i)

    rows = []
    for permno in range(40):
        for _ in range(rng.randint(1, 9)):
            first, last = rng.randint(0, 40), rng.randint(0, 40)
            end = rng.choice([day(last)] * 5 + [None, D(9999, 12, 31)])
            rows.append((f"{rng.randint(1, 4):06d}", rng.choice([permno] * 9 + [None]), rng.choice([day(first)] * 6 + [None]), end, rng.choice(["LC", "LU", "LS", "LC", "NR", "lc"])))
    rows += rows[:50]
    want = {}
    for permno in range(40):
        # Day -1 stands for all before the first date, and day 50 for all after the last.
        for i in range(-1, 51):
            covering = [
                (r[2] is not None and (r[2] - start).days, r[0]) for r in rows
                if r[1] == permno and r[4] in ("LC", "LU", "LS") and (r[2] is None or r[2] <= day(i)) and (r[3] is None or day(i) <= r[3])
            ]
            covering = [(-10**6 if c[0] is False else c[0], c[1]) for c in covering]
            if covering:
                want[permno, i] = min(covering, key=lambda c: (-c[0], c[1]))[1]
    found = repair_link_history(spark.createDataFrame(rows, LINKS).repartition(3)).collect()
    got = {}
    for r in found:
        for i in range(-1, 51):
            if (r["linkdt"] is None or r["linkdt"] <= day(i)) and (r["linkenddt"] is None or day(i) <= r["linkenddt"]):
                assert (r["permno"], i) not in got
                got[r["permno"], i] = r["gvkey"]
    assert got == want
    # Runs are as long as possible.
    ends = {(r["permno"], r["gvkey"], r["linkenddt"] and r["linkenddt"] + dt.timedelta(1)) for r in found if r["linkenddt"]}
    assert not ends & {(r["permno"], r["gvkey"], r["linkdt"]) for r in found}


def test_panel_revisions_show_old_and_new_rows(spark, sf001, tmp_path):
    """Two months of one security: its second return and the report that both show are corrected."""
    from tessera.sources.readers import load_raw

    march = D(2001, 3, 30)
    shape = load_raw(spark, sf001, ["crsp_monthly", "crsp_headings", "comp_quarter", "ccm_linking_table"])

    def table(name, rows):
        columns = list(rows[0])
        known = spark.createDataFrame([tuple(r.values()) for r in rows], ", ".join(f"{c} {shape[name].schema[c].dataType.simpleString()}" for c in columns))
        return shape[name].limit(0).unionByName(known, allowMissingColumns=True)

    def state(ret, atq, niq=1.0):
        return {
            "crsp_monthly": table("crsp_monthly", [{"permno": 1, "date": NEXT, "prc": 2.0, "ret": 0.1}, {"permno": 1, "date": march, "prc": 2.0, "ret": ret}]),
            "crsp_headings": table("crsp_headings", [{"permno": 1, "begdat": DAY, "enddat": march}]),
            "comp_quarter": table("comp_quarter", [{"gvkey": "000001", "datadate": D(2000, 12, 31), "rdq": D(2001, 2, 5), "atq": atq, "niq": n} for n in (None, niq)]),
            "ccm_linking_table": table("ccm_linking_table", [{"gvkey": g, "lpermno": 1, "linktype": "LC"} for g in ("000002", "000001")]),
        }

    def row(date, ret, atq, *times):
        report = (D(2001, 2, 5), D(2000, 12, 31), atq, 1.0) if atq else (None,) * 4
        return (1, date, 2.0, ret, "000001", *report, *times)

    found = panel_revisions(spark, state(0.2, 50.0), state(0.3, 50.0), str(tmp_path))
    assert sorted(map(tuple, found.collect())) == [row(march, 0.2, 50.0, 1, 0), row(march, 0.3, 50.0, 0, 1)]
    found = panel_revisions(spark, state(0.2, 50.0), state(0.2, 60.0), str(tmp_path))
    assert sorted(map(tuple, found.collect())) == [row(march, 0.2, 50.0, 1, 0), row(march, 0.2, 60.0, 0, 1)]
    kept = [spark.read.parquet(path).collect() for path, _ in list_versions(spark, str(tmp_path), PANEL)]
    assert [sorted(map(tuple, rows))[1] for rows in kept[:2]] == [row(march, 0.2, 50.0), row(march, 0.3, 50.0)]
    assert panel_revisions(spark, state(0.2, 50.0), state(0.2, 50.0), str(tmp_path)).count() == 0
