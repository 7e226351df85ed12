"""Ratios, return forecasts and name matches on small made-up tables."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from tessera import jobs
from tessera.operators.names import best_name_matches
from tessera.plans import forecasts, ratios


def _quarters(spark, rows):
    schema = "gvkey string, datadate date, rdq date, ceqq double, atq double, ltq double, ibq double, revtq double"
    return spark.createDataFrame([(k, dt.date(*d), r and dt.date(*r), *x) for k, d, r, *x in rows], schema)


def _ratio_rows(spark, quarters, *months):
    rows = [(1, dt.date(2001, m, 1), 100.0, ["a"]) for m in months]
    table = spark.createDataFrame(rows, "permno long, month date, cap double, gvkeys array<string>")
    return {r["month"].month: r for r in ratios.financial_ratios(table, quarters).collect()}


def test_ratios_use_quarters_once_they_are_announced(spark):
    figures = (50.0, 200.0, 80.0, 5.0, 10.0)
    quarters = _quarters(
        spark,
        [
            ("a", (2000, 3, 31), (2000, 5, 1), *figures),
            ("a", (2000, 6, 30), (2000, 8, 1), *figures),
            ("a", (2000, 9, 30), (2001, 3, 10), *figures),  # late, after the next quarter
            ("a", (2000, 12, 31), (2001, 2, 1), 40.0, 200.0, None, 7.0, 10.0),
            ("a", (2000, 12, 31), (2001, 2, 20), 60.0, 0.0, None, 7.0, float("nan")),  # another version
            ("a", (2000, 12, 31), (2001, 2, 20), 60.0, 0.0, None, 7.0, float("nan")),
            ("a", (2001, 3, 31), None, *figures),  # never announced
        ],
    )
    found = _ratio_rows(spark, quarters, 2, 3, 4)
    assert found[2]["quarter"] == dt.date(2000, 6, 1) and found[2]["leverage"] == 0.4  # announced on the first is too late
    assert found[3]["quarter"] == dt.date(2000, 12, 1) and found[3]["book_to_market"] == 0.5
    assert found[3]["earnings_yield"] is None  # the third quarter isn't known yet
    assert found[4]["quarter"] == dt.date(2000, 12, 1) and found[4]["earnings_yield"] == 0.22
    assert found[4]["return_on_assets"] == 0.22 and found[4]["sales_yield"] == 0.4 and found[4]["leverage"] is None


def _inputs(spark, seed=3, months=40, securities=30):
    random = np.random.default_rng(seed)
    rows = []
    for m in range(months):
        for s in range(securities):
            size, value, momentum = (float(x) for x in random.normal(size=3))
            rows.append((s, dt.date(2000 + m // 12, 1 + m % 12, 1), 0.5 * value + float(random.normal()), size, value, momentum, 1.0, float(s % 2)))
    return spark.createDataFrame(rows, "permno long, month date, ret double, " + ", ".join(f"{i} double" for i in forecasts.INPUTS))


def test_models_equal_a_fit_on_all_earlier_rows(spark):
    inputs = _inputs(spark)
    models = {r["first_month"]: r for r in forecasts.fit_yearly_models(spark, inputs).collect()}
    assert sorted(models) == [dt.date(2000, 5, 1), dt.date(2001, 1, 1), dt.date(2002, 1, 1), dt.date(2003, 1, 1)]
    for month, model in models.items():
        earlier = inputs.where(F.col("month") < F.lit(month)).toPandas()
        x, y = earlier[["size", "value", "momentum", "has_momentum"]].to_numpy(), earlier["ret"].to_numpy()
        spread = (x - x.mean(0)) / x.std(0)
        # Rows of the assumption that a slope is 0 stand below the data.
        padded = np.vstack([spread, np.eye(4) * forecasts.PRIOR_ROWS**0.5])
        slopes = np.linalg.lstsq(padded, np.concatenate([y - y.mean(), np.zeros(4)]), rcond=None)[0] / x.std(0)
        assert np.allclose([model["on_size"], model["on_value"], model["on_momentum"], model["on_has_momentum"]], slopes)
        assert model["on_has_value"] == 0 and np.isclose(model["intercept"], y.mean() - slopes @ x.mean(0))


def test_later_months_change_no_forecast(spark):
    inputs = _inputs(spark)
    changed = inputs.withColumn("ret", F.when(F.col("month") >= "2001-06-01", F.lit(99.0)).otherwise(F.col("ret")))
    before = [
        forecasts.forecast_returns(rows, forecasts.fit_yearly_models(spark, rows)).where("month <= '2001-06-01'").select("permno", "month", "forecast")
        for rows in (inputs, changed)
    ]
    assert sorted(before[0].collect()) == sorted(before[1].collect()) and before[0].count() == 14 * 30


def test_forecasts_without_rows(spark):
    none = _inputs(spark, months=1, securities=5)
    assert forecasts.forecast_returns(none, forecasts.fit_yearly_models(spark, none)).count() == 0


def test_forecasts_are_no_worse_than_the_mean_of_earlier_returns(spark, sf001):
    rows = jobs.return_forecasts(spark, sf001).toPandas()
    assert not rows.duplicated(["permno", "month"]).any() and np.isfinite(rows["forecast"]).all()
    months = rows.groupby("month")["ret"].agg(["sum", "count"]).cumsum().shift()
    later = rows[rows["month"] > rows["month"].min()]
    mean = later["month"].map(months["sum"] / months["count"])
    assert ((later["ret"] - later["forecast"]) ** 2).mean() <= 1.1 * ((later["ret"] - mean) ** 2).mean()


def test_names_match_whatever_their_case_order_and_accents(spark):
    left = spark.createDataFrame(
        [(1, "CAFÉ ORBIS, Inc."), (2, "Zenit Zenit Inc"), (3, None), (4, "Inc"), (5, " -- "), (6, "Nobody Inc"), (7, "Twin Inc")], "id long, name string"
    )
    right = spark.createDataFrame(
        [("a", "orbis inc café"), ("b", "inc zenit"), ("c", "Inc. Twin"), ("d", "TWIN INC"), ("e", "inc"), ("f", "Straße inc")], "key string, other string"
    )
    found = best_name_matches(left, right, "name", "other").collect()
    assert sorted((r["id"], r["key"]) for r in found) == [(1, "a"), (2, "b"), (7, "c"), (7, "d")]
    assert all(abs(r["score"] - 1) < 1e-9 for r in found)
    assert best_name_matches(left, right.limit(0), "name", "other").count() == 0
