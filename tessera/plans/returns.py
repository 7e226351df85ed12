"""Return studies on the panel's securities: size deciles, factors, predictors, betas, earnings drift.

All of them start from security-months: one row per security and calendar
month with its return and market capitalisation, in which repeated and
differing versions of a price row are already settled. Nothing here uses a
figure before the month in which it was known.
"""

from __future__ import annotations

import datetime as dt
import functools
import operator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera import schemas
from tessera.functions.calendar import month_start
from tessera.operators.asof import latest_before_month
from tessera.operators.joins import interval_join
from tessera.operators.ranking import count_smaller
from tessera.plans.timing import accepted_link_rows
from tessera.sources.readers import is_missing

# The studies' usual windows, in months or securities.
BETA_MONTHS, BETA_MIN_MONTHS = 60, 24
DRIFT_MONTHS = 6
REGRESSION_MIN_SECURITIES = 10


def month_number(month: str | Column) -> Column:
    """Months since year 0, so that windows can count calendar months."""
    return F.year(month) * 12 + F.month(month)


def security_months(tables, start: dt.date = schemas.SAMPLE_START, end: dt.date = schemas.SAMPLE_END) -> DataFrame:
    """One row per linked security and month: ``ret``, ``cap``, ``previous_cap`` and the linked companies.

    ``ret`` and ``cap`` (price times shares) are means over the month's
    distinct versions of (price, return, shares), so repeated rows and several
    links change nothing. ``previous_cap`` is that of the calendar month
    before, NULL if the security has no such month.
    """
    rows = accepted_link_rows(tables, start, end, columns=("ret", "prc", "shrout"))
    versions = rows.groupBy("permno", month_start("date").alias("month"), "prc", "ret", "shrout").agg(F.collect_set("gvkey").alias("gvkeys"))
    months = versions.groupBy("permno", "month").agg(
        F.avg("ret").alias("ret"),
        F.avg(F.when(~is_missing("shrout"), F.abs("prc") * F.col("shrout"))).alias("cap"),
        F.array_distinct(F.flatten(F.collect_set("gvkeys"))).alias("gvkeys"),
    )
    by_month = Window.partitionBy("permno").orderBy("month")
    follows = F.lag("month").over(by_month) == F.add_months("month", -1)
    return months.withColumn("previous_cap", F.when(follows, F.lag("cap").over(by_month)))


def _weighted(value: str, weight: str, where: Column | None = None) -> Column:
    """Weighted mean of the rows that meet the condition; NULL if none does."""
    where = F.lit(True) if where is None else where
    return F.sum(F.when(where, F.col(value) * F.col(weight))) / F.sum(F.when(where, F.col(weight)))


def returns_by_size(months: DataFrame) -> DataFrame:
    """Monthly value-weighted returns of the deciles by market capitalisation at the end of the month before."""
    ranked = count_smaller(months.where("previous_cap > 0").select("month", "ret", "previous_cap"), "month", "previous_cap")
    decile = (1 + F.floor(10 * F.col("smaller") / F.col("total"))).cast("int")
    return ranked.groupBy("month", decile.alias("decile")).agg(
        F.count("*").alias("securities"), F.sum("previous_cap").alias("cap"), _weighted("ret", "previous_cap").alias("ret")
    )


def with_book_equity(
    months: DataFrame, quarterly: DataFrame, start: dt.date = schemas.SAMPLE_START, end: dt.date = schemas.SAMPLE_END
) -> DataFrame:
    """Security-months with capitalisation and ``book`` equity above 0, the latest announced before the month.

    If a security is linked to several companies, the latest announcement of
    any of them counts, then the latest quarter, then the largest figure.
    """
    figures = ["rdq", "datadate", "ceqq"]
    reports = quarterly.select("gvkey", *figures).where(~is_missing("ceqq"))
    latest = latest_before_month(reports, "gvkey", "rdq", figures, start, end, tie_break=[F.col("datadate"), F.col("ceqq")])
    companies = months.where("previous_cap > 0").select("permno", "month", "ret", "previous_cap", F.explode("gvkeys").alias("gvkey"))
    return (
        companies.join(latest, (F.col("gvkey") == F.col("as_of_key")) & (F.col("month") == F.col("as_of_month")))
        .groupBy("permno", "month", "ret", "previous_cap")
        .agg(F.max(F.struct(*figures))["ceqq"].alias("book"))
        .where("book > 0")
        .withColumn("book_to_market", F.col("book") / F.col("previous_cap"))
    )


def size_value_factors(valued: DataFrame) -> DataFrame:
    """Monthly market, size and value returns from the rows of :func:`with_book_equity`.

    Securities are parted at the median of size and at the 30th and 70th
    percentile of book-to-market. A factor that lacks one of its groups is NULL.
    """
    ranked = count_smaller(valued, "month", "previous_cap", "smaller_cap", "securities").drop("securities")
    ranked = count_smaller(ranked, "month", "book_to_market", "smaller_value", "securities")
    is_small = 2 * F.col("smaller_cap") < F.col("securities")
    place, count = 10 * F.col("smaller_value"), F.col("securities")
    styles = {"growth": place < 3 * count, "neutral": (place >= 3 * count) & (place < 7 * count), "value": place >= 7 * count}
    groups = {
        f"{size}_{style}": _weighted("ret", "previous_cap", in_size & in_style)
        for size, in_size in (("small", is_small), ("big", ~is_small))
        for style, in_style in styles.items()
    }
    returns = ranked.groupBy("month").agg(
        F.count("*").alias("securities"), _weighted("ret", "previous_cap").alias("market"), *[g.alias(name) for name, g in groups.items()]
    )
    return returns.selectExpr(
        "month",
        "securities",
        "market",
        "(small_growth + small_neutral + small_value) / 3 - (big_growth + big_neutral + big_value) / 3 AS smb",
        "(small_value + big_value) / 2 - (small_growth + big_growth) / 2 AS hml",
    )


def rolling_market_beta(months: DataFrame, window: int = BETA_MONTHS, at_least: int = BETA_MIN_MONTHS) -> DataFrame:
    """Each security's slope on the market return over the calendar months up to each of its months.

    The market is the mean return weighted by the capitalisation of the month
    before. Missing months shorten the sample; they never stretch the window.
    """
    market = months.where("previous_cap > 0").groupBy(F.col("month").alias("market_month")).agg(_weighted("ret", "previous_cap").alias("market"))
    rows = months.select("permno", "month", "ret").join(market, F.col("month") == F.col("market_month"), "left")
    recent = Window.partitionBy("permno").orderBy(month_number("month")).rangeBetween(1 - window, 0)
    moves = F.max("market").over(recent) > F.min("market").over(recent)
    slope = F.covar_pop("ret", "market").over(recent) / F.var_pop("market").over(recent)
    return (
        rows.withColumn("months", F.count("market").over(recent).cast("int"))
        .withColumn("beta", F.when(moves, slope))
        .where(F.col("months") >= at_least)
        .select("permno", "month", "months", "beta")
    )


def momentum(months: DataFrame) -> DataFrame:
    """Each security-month's return over the months 12 to 2 before, where all of these eleven are known."""
    earlier = Window.partitionBy("permno").orderBy(month_number("month")).rangeBetween(-12, -2)
    return (
        months.select("permno", "month", (F.product(1 + F.col("ret")).over(earlier) - 1).alias("momentum"), F.count("ret").over(earlier).alias("known"))
        .where("known = 11")
        .drop("known")
    )


def with_momentum(valued: DataFrame, months: DataFrame) -> DataFrame:
    """Add the return over the months 12 to 2 before; rows that lack one of these eleven are left out."""
    return valued.join(momentum(months), ["permno", "month"])


def _determinant(m: list[list[Column]]) -> Column:
    (a, b, c), (d, e, f), (g, h, i) = m
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def return_predictor_regressions(valued: DataFrame, at_least: int = REGRESSION_MIN_SECURITIES) -> DataFrame:
    """Mean monthly slopes of returns on size, value and momentum, with their t statistics.

    ``valued`` holds the rows of :func:`with_momentum`. Each month's least
    squares fit follows from its means and covariances, which Spark aggregates
    in part before the shuffle. Months whose predictors depend on each other
    linearly are skipped. Returns four rows, the intercept's included.
    """
    terms = ("size", "value", "momentum")
    rows = valued.select("month", "ret", F.log("previous_cap").alias("size"), F.log("book_to_market").alias("value"), "momentum")
    pairs = [(a, b) for i, a in enumerate(terms) for b in (*terms[i:], "ret")]
    moments = (
        rows.groupBy("month")
        .agg(F.count("*").alias("n"), *[F.avg(t).alias(t) for t in (*terms, "ret")], *[F.covar_pop(a, b).alias(f"{a}_{b}") for a, b in pairs])
        .where(F.col("n") >= at_least)
    )

    def spread(a: str, b: str) -> Column:
        return F.col(f"{a}_{b}" if (a, b) in pairs else f"{b}_{a}")

    matrix = [[spread(a, b) for b in terms] for a in terms]
    scale = functools.reduce(operator.mul, (spread(t, t) for t in terms))
    solved = moments.withColumn("whole", _determinant(matrix)).where(F.col("whole") > 1e-12 * scale)
    for i, term in enumerate(terms):
        replaced = [[spread(t, "ret") if j == i else cell for j, cell in enumerate(row)] for t, row in zip(terms, matrix)]
        solved = solved.withColumn(f"on_{term}", _determinant(replaced) / F.col("whole"))
    fitted = functools.reduce(operator.add, (F.col(f"on_{t}") * F.col(t) for t in terms))
    solved = solved.withColumn("on_intercept", F.col("ret") - fitted)
    names = ("intercept", *terms)
    summary = solved.agg(
        F.count("*").alias("months"), *[F.avg(f"on_{t}").alias(f"mean_{t}") for t in names], *[F.stddev_samp(f"on_{t}").alias(f"sd_{t}") for t in names]
    )
    each = F.array(*[F.struct(F.lit(t).alias("term"), F.col(f"mean_{t}").alias("slope"), F.col(f"sd_{t}").alias("sd")) for t in names])
    t_stat = F.when((F.col("months") > 1) & (F.col("each.sd") > 0), F.col("each.slope") / (F.col("each.sd") / F.sqrt("months")))
    return summary.select("months", F.explode(each).alias("each")).select("each.term", "months", "each.slope", t_stat.alias("t_stat"))


def earnings_surprises(quarterly: DataFrame) -> DataFrame:
    """Earnings less those of a year before, per company quarter, with the first announcement date.

    Differing versions of a figure count by their mean, repeated ones once.
    """
    earnings = quarterly.groupBy("gvkey", month_start("datadate").alias("quarter")).agg(
        F.expr("avg(DISTINCT nanvl(ibq, CAST(NULL AS DOUBLE)))").alias("earnings"), F.min("rdq").alias("announced")
    )
    year_before = Window.partitionBy("gvkey").orderBy(month_number("quarter")).rangeBetween(-12, -12)
    surprise = F.col("earnings") - F.first("earnings").over(year_before)
    return earnings.withColumn("surprise", surprise).where("surprise IS NOT NULL AND announced IS NOT NULL").select("gvkey", "quarter", "announced", "surprise")


def surprise_events(quarterly: DataFrame, links: DataFrame, months: DataFrame) -> DataFrame:
    """Earnings surprises of linked securities over their capitalisation before the announcement month."""
    accepted = links.where(F.col("linktype").isin(*schemas.ACCEPTED_LINK_TYPES) & F.col("lpermno").isNotNull())
    spells = accepted.select("gvkey", F.col("lpermno").alias("permno"), "linkdt", "linkenddt")
    linked = interval_join(earnings_surprises(quarterly), spells, "gvkey", "gvkey", "announced", "linkdt", "linkenddt", open_ended=True)
    events = linked.select("gvkey", "quarter", "permno", month_start("announced").alias("event_month"), "surprise").distinct()
    caps = months.where("cap > 0").select("permno", F.add_months("month", 1).alias("event_month"), "cap")
    return events.join(caps, ["permno", "event_month"]).select("permno", "event_month", (F.col("surprise") / F.col("cap")).alias("surprise"))


def earnings_surprise_drift(events: DataFrame, months: DataFrame, horizon: int = DRIFT_MONTHS) -> DataFrame:
    """Mean return of each quintile of surprises, 1 to ``horizon`` months after the announcement month."""
    ranked = count_smaller(events, "event_month", "surprise")
    quintile = (1 + F.floor(5 * F.col("smaller") / F.col("total"))).cast("int")
    ahead = ranked.select("permno", "event_month", quintile.alias("quintile"), F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    return (
        ahead.withColumn("month", F.add_months("event_month", F.col("horizon")))
        .join(months.select("permno", "month", "ret"), ["permno", "month"])
        .groupBy("quintile", "horizon")
        .agg(F.count("*").alias("events"), F.avg("ret").alias("ret"))
    )
