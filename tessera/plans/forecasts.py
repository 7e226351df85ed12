"""Forecasts of monthly returns from size, value and momentum, learned from earlier months only.

A linear model is fitted anew for each calendar year. The data are read once:
every month is summed up by the products of its inputs and returns, and a
year's fit follows from the sums of the months before it. So the fits cost the
same however many securities there are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.returns import momentum

# A model forecasts no month that has fewer earlier security-months than this.
MIN_EARLIER_ROWS = 100
# The weight of the assumption that inputs don't matter, in security-months.
PRIOR_ROWS = 1000
INPUTS = ("size", "value", "momentum", "has_value", "has_momentum")


def forecast_inputs(months: DataFrame, valued: DataFrame) -> DataFrame:
    """The inputs of each security-month with a capitalisation in the month before.

    ``size`` is the log of that capitalisation, ``value`` the log of book
    equity over it, ``momentum`` the log growth over the months 12 to 2
    before, at the least that of a loss of 99.9%. A missing one is 0, and its
    ``has_`` column too.
    """
    rows = months.where("previous_cap > 0").select("permno", "month", "ret", "previous_cap")
    rows = rows.join(valued.select("permno", "month", "book_to_market"), ["permno", "month"], "left").join(momentum(months), ["permno", "month"], "left")
    logs = {
        "size": F.log("previous_cap"),
        "value": F.coalesce(F.log("book_to_market"), F.lit(0.0)),
        "has_value": F.col("book_to_market").isNotNull().cast("double"),
        "has_momentum": F.col("momentum").isNotNull().cast("double"),
        "momentum": F.coalesce(F.log(F.greatest(1 + F.col("momentum"), F.lit(0.001))), F.lit(0.0)),
    }
    return rows.select("permno", "month", "ret", *(logs[name].alias(name) for name in INPUTS))


def _fit(sums: np.ndarray) -> np.ndarray:
    """Intercept and slopes from the summed products of (1, inputs, return); slopes shrink towards 0 where rows are few."""
    rows, means = sums[0, 0], sums[0] / sums[0, 0]
    spread = sums / rows - np.outer(means, means)
    scale = np.sqrt(np.maximum(np.diag(spread)[1:-1], 0))
    used = np.flatnonzero(scale > 1e-6 * (1 + np.abs(means[1:-1])))
    slopes = np.zeros(len(scale))
    if len(used):
        inputs = spread[1:-1, 1:-1][np.ix_(used, used)] / np.outer(scale[used], scale[used])
        slopes[used] = np.linalg.solve(inputs + np.eye(len(used)) * PRIOR_ROWS / rows, spread[1:-1, -1][used] / scale[used]) / scale[used]
    return np.concatenate([[means[-1] - slopes @ means[1:-1]], slopes])


def fit_yearly_models(spark: SparkSession, inputs: DataFrame) -> DataFrame:
    """One linear model per calendar year, with the first and last month that it serves.

    Each learns from all rows before its first month, the year's first one
    with enough earlier rows. Only one row of sums per month comes to the
    driver.
    """
    terms = [F.lit(1.0), *map(F.col, INPUTS), F.col("ret")]
    places = [(i, j) for i in range(len(terms)) for j in range(i, len(terms))]
    months = inputs.groupBy("month").agg(*[F.sum(terms[i] * terms[j]).alias(f"sum_{i}_{j}") for i, j in places]).orderBy("month").collect()
    earlier, models = np.zeros((len(terms), len(terms))), {}
    for row in months:
        month = row["month"]
        if earlier[0, 0] >= MIN_EARLIER_ROWS:
            first, _, weights = models.get(month.year) or (month, month, _fit(earlier).tolist())
            models[month.year] = (first, month, weights)
        for (i, j), value in zip(places, row[1:], strict=True):
            earlier[i, j] += value
            earlier[j, i] = earlier[i, j]
    columns = ", ".join(f"{name} double" for name in ("intercept", *(f"on_{i}" for i in INPUTS)))
    return spark.createDataFrame([(first, last, *weights) for first, last, weights in models.values()], f"first_month date, last_month date, {columns}")


def forecast_returns(inputs: DataFrame, models: DataFrame) -> DataFrame:
    """Each security-month's return and its forecast by the model that serves the month; months without a model have no rows."""
    served = F.col("month").between(F.col("first_month"), F.col("last_month"))
    forecast = sum((F.col(name) * F.col(f"on_{name}") for name in INPUTS), F.col("intercept"))
    # There is one model a year.
    return inputs.join(F.broadcast(models), (F.year("month") == F.year("first_month")) & served).select("permno", "month", "ret", forecast.alias("forecast"))
