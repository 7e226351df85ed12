"""Boundaries, NULLs and row multiplication of the panel's operators."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.functions.recode import exchange_code, status_code
from tessera.operators import filters
from tessera.operators.joins import interval_join, period_join
from tessera.plans import panel as P

D = dt.date


def test_date_window_inclusive(spark):
    df = spark.createDataFrame(
        [(D(1971, 1, 1),), (D(2018, 12, 31),), (D(1970, 12, 31),), (D(2019, 1, 1),)], "date date"
    )
    kept = {r.date for r in filters.filter_date_range(df, D(1971, 1, 1), D(2018, 12, 31)).collect()}
    assert kept == {D(1971, 1, 1), D(2018, 12, 31)}


def test_complete_rows_treat_nan_as_missing(spark):
    df = spark.createDataFrame(
        [(1, 0.1, -5.0), (2, None, 1.0), (3, float("nan"), 1.0), (4, 0.2, None), (5, 0.0, 0.0)],
        "id int, ret double, prc double",
    )
    kept = sorted(r.id for r in filters.filter_complete_rows(df, ["ret", "prc"]).collect())
    assert kept == [1, 5]


def test_listing_interval_bounds(spark):
    prices = spark.createDataFrame(
        [(1, D(2000, 1, 31)), (1, D(2000, 12, 31)), (1, D(2001, 1, 31)), (2, D(2000, 6, 30)), (3, D(2000, 6, 30))],
        "permno bigint, date date",
    )
    heads = spark.createDataFrame(
        [(1, D(2000, 1, 31), D(2000, 12, 31), 10, "N"), (2, None, D(2001, 1, 1), 11, "A")],
        "permno bigint, begdat date, enddat date, hshrcd int, hprimexc string",
    )
    out = P.join_listing(prices, heads).collect()
    assert sorted((r.permno, r.date) for r in out) == [(1, D(2000, 1, 31)), (1, D(2000, 12, 31))]


def test_link_join_open_ends_and_overlaps(spark):
    prices = spark.createDataFrame([(1, D(2000, 6, 30)), (2, D(2000, 6, 30)), (3, D(2000, 6, 30))], "permno bigint, date date")
    links = spark.createDataFrame(
        [
            ("000001", 1, None, None, "LC"),
            ("000002", 1, D(2000, 6, 30), D(2000, 6, 30), "LU"),
            ("000003", 2, D(2000, 7, 1), None, "LC"),
            ("000004", None, None, None, "NR"),
        ],
        "gvkey string, lpermno bigint, linkdt date, linkenddt date, linktype string",
    )
    out = P.join_links(prices, links).collect()
    got = sorted((r.permno, r.gvkey or "") for r in out)
    assert got == [(1, "000001"), (1, "000002"), (2, ""), (3, "")]


def test_same_month_join_matches_later_day_and_not_null(spark):
    panel = spark.createDataFrame([(1, D(2000, 4, 28), "000001"), (2, D(2000, 4, 28), None)], "permno bigint, date date, gvkey string")
    reports = spark.createDataFrame(
        [("000001", D(2000, 4, 30), 1.0), ("000001", None, 2.0), ("000001", D(2000, 5, 1), 3.0)],
        "qg string, rdq date, atq double",
    )
    out = period_join(panel, reports, ["gvkey"], ["qg"], "date", "rdq", salt_null_keys=["permno", "date"]).collect()
    got = sorted((r.permno, r.atq) for r in out)
    assert got == [(1, 1.0), (2, None)]


def test_exchange_and_status_codes(spark):
    df = spark.createDataFrame([("N",), ("A",), ("Q",), ("X",), ("n",), ("Q ",), (None,)], "c string")
    got = [r.v for r in df.select(exchange_code("c").alias("v")).collect()]
    assert got == [1, 2, 3, 4, 4, 4, 4]
    kept = [r.v for r in df.select(exchange_code("c", keep_null=True).alias("v")).collect()]
    assert kept == [1, 2, 3, 4, 4, 4, None]
    s = spark.createDataFrame([("A",), ("I",), ("Z",), (None,)], "c string")
    assert [r.v for r in s.select(status_code("c").alias("v")).collect()] == [1, 0, None, None]


def test_link_types_exact(spark):
    df = spark.createDataFrame([("LU",), ("LC",), ("LS",), ("NR",), (None,), ("lc",), ("LC ",)], "linktype string")
    assert sorted(r.linktype for r in filters.filter_link_types(df, ["LU", "LC", "LS"]).collect()) == ["LC", "LS", "LU"]


def test_snapshot_rules(spark):
    codes = spark.createDataFrame(
        [
            ("ABC", "00012345", D(2018, 12, 31)),
            ("ABC", "00012345", D(2018, 12, 31)),
            (None, "00099999", D(2018, 12, 31)),
            ("XYZ", None, D(2018, 12, 31)),
            ("OLD", "00011111", D(2018, 12, 30)),
            ("ABC ", "00012345", D(2018, 12, 31)),
        ],
        "ticker string, cusip string, date date",
    )
    got = sorted((r.ticker or "", r.cusip) for r in P.identifier_snapshot(codes).collect())
    assert got == [("", "00099999"), ("ABC", "00012345"), ("ABC ", "00012345")]


def test_equi_join_rejects_clashing_columns(spark):
    a = spark.createDataFrame([(1, 2)], "k int, v int")
    b = spark.createDataFrame([(1, 3)], "k2 int, v int")
    with pytest.raises(ValueError):
        interval_join(a, b.withColumn("lo", F.lit(0)).withColumn("hi", F.lit(5)), "k", "k2", "v", "lo", "hi")
