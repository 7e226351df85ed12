"""Fill, lag, numbering and as-of lookups against brute-force versions."""

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType
from tessera.operators.fill import forward_fill, lag_fundamentals
from tessera.operators.sequence import number_rows

SCHEMA = StructType(
    [
        StructField("permno", LongType()),
        StructField("date", DateType()),
        StructField("gvkey", StringType()),
        StructField("rdq", DateType()),
        StructField("atq", DoubleType()),
        StructField("niq", DoubleType()),
    ]
)
COLS = ["rdq", "atq", "niq", "gvkey"]

dates = st.sampled_from([dt.date(2000, m, 28) for m in range(1, 13)] + [dt.date(2001, 3, 28), dt.date(2001, 4, 28)])
maybe_date = st.one_of(st.none(), dates)
maybe_num = st.one_of(st.none(), st.sampled_from([1.0, 2.0, -3.5, 0.0]))
row = st.tuples(
    st.sampled_from([1, 2, 3]), dates, st.one_of(st.none(), st.sampled_from(["A", "B"])), maybe_date, maybe_num, maybe_num
)
rows = st.lists(row, min_size=1, max_size=25)


def _nf(v):
    return (v is not None, v)


def brute_lag(data, exempt=("rdq",), match_year=False):
    """Row-by-row reading of the timing rule, per security in timing order."""
    groups = defaultdict(list)
    for r in data:
        groups[r[0]].append(r)
    out = []
    for permno, rs in groups.items():
        rs = sorted(rs, key=lambda r: (r[1], _nf(r[2]), _nf(r[3]), _nf(r[4]), _nf(r[5])))
        idx = {"gvkey": 2, "rdq": 3, "atq": 4, "niq": 5}
        last = {c: None for c in idx}
        first = []
        for r in rs:
            vals = {}
            for c, i in idx.items():
                if r[i] is not None:
                    last[c] = r[i]
                vals[c] = last[c]
            first.append((r, vals))
        last = {c: None for c in idx}
        for r, vals in first:
            masked = dict(vals)
            rdq = vals["rdq"]
            if rdq is not None and r[1].month == rdq.month and (not match_year or r[1].year == rdq.year):
                for c in idx:
                    if c not in exempt:
                        masked[c] = None
            res = {}
            for c in idx:
                if masked[c] is not None:
                    last[c] = masked[c]
                res[c] = last[c]
            out.append((permno, r[1], res["gvkey"], res["rdq"], res["atq"], res["niq"]))
    return sorted(out, key=lambda t: tuple(_nf(v) for v in t))


def _collect(df):
    return sorted(
        [(r.permno, r.date, r.gvkey, r.rdq, r.atq, r.niq) for r in df.collect()],
        key=lambda t: tuple(_nf(v) for v in t),
    )


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows, st.booleans())
def test_lag_matches_brute_force(spark, data, match_year):
    df = spark.createDataFrame(data, SCHEMA).repartition(4)
    got = _collect(lag_fundamentals(df, COLS, match_year=match_year))
    assert got == brute_lag(data, match_year=match_year)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows)
def test_forward_fill_idempotent_and_local(spark, data):
    # A column that isn't filled numbers the rows, so the second fill sees them in the first one's order.
    data = [(*row[:-1], float(i)) for i, row in enumerate(data)]
    df = spark.createDataFrame(data, SCHEMA)
    order = ["date", "niq"]
    once = forward_fill(df, ["permno"], order, ["gvkey", "atq"])
    twice = forward_fill(once, ["permno"], order, ["gvkey", "atq"])
    assert once.count() == len(data)
    assert _collect(once) == _collect(twice)
    # A security's values come only from its own rows.
    own = {(r[0], r[2]) for r in data if r[2] is not None}
    assert all((r.permno, r.gvkey) in own for r in once.collect() if r.gvkey is not None)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows)
def test_number_rows_matches_sorting(spark, data):
    df = spark.createDataFrame(data, SCHEMA).repartition(3)
    out = number_rows(df, ["permno"], ["date", "atq", "niq", "gvkey", "rdq"]).collect()
    by = defaultdict(list)
    for r in out:
        by[r.permno].append(r)
    for permno, rs in by.items():
        assert sorted(r.row_number for r in rs) == list(range(1, len(rs) + 1))
        ordered = sorted(rs, key=lambda r: r.row_number)
        keys = [(r.date, _nf(r.atq), _nf(r.niq), _nf(r.gvkey), _nf(r.rdq)) for r in ordered]
        assert keys == sorted(keys)


def test_number_rows_spreads_a_hot_group(spark):
    # One security holds most rows, some in one month; NULL keys and repeats included.
    data = [(1, dt.date(2000, 1 + i % 12, 28), float(i % 50)) for i in range(600)]
    data += [(1, dt.date(2000, 5, 28), None)] * 3 + [(None, dt.date(2000, 1, 28), 1.0), (None, None, None)]
    data += [(2, dt.date(2001, 1, 28), 2.0), (2, None, 0.0)]
    df = spark.createDataFrame(data, "permno bigint, date date, atq double").repartition(5)
    numbered = number_rows(df, ["permno"], ["date", "atq"])
    out = numbered.collect()
    assert len(out) == len(data)
    by = defaultdict(list)
    for r in out:
        by[r.permno].append(r)
    for permno, rs in by.items():
        assert sorted(r.row_number for r in rs) == list(range(1, len(rs) + 1))
        keys = [(_nf(r.date), _nf(r.atq)) for r in sorted(rs, key=lambda r: r.row_number)]
        assert keys == sorted(keys)
    # The rows are dealt by security and date, never by security alone.
    plan = numbered._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(__slice" in plan


def test_number_rows_is_exact_with_extra_columns(spark):
    n = 300_000
    df = spark.range(n).selectExpr(
        "if(id % 3 = 0, 1, id % 1000) AS permno", "date_add(DATE'1990-01-31', int(id * 7919 % 9000)) AS date",
        "id * 31 % 977 AS atq", "repeat(string(id), 3) AS note",
    )
    out = number_rows(df, ["permno"], ["date", "atq"])
    wrong = out.groupBy("permno").agg(F.count("*").alias("n"), F.countDistinct("row_number").alias("d"), F.max("row_number").alias("m"))
    assert wrong.filter("n <> d OR n <> m").count() == 0
    assert out.columns == [*df.columns, "row_number"]
