"""Data checks over the source tables and the panel.

Each function takes DataFrames and returns a small report DataFrame; all
are aggregations or joins that Spark distributes, with partial
(map-side) aggregation before every shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera import schemas
from tessera.functions.calendar import month_start
from tessera.operators.filters import filter_on_date
from tessera.plans.panel import join_links, join_listing, sample_prices
from tessera.sources.readers import nan_to_null


def _accepted_links(links: DataFrame, accepted: Sequence[str] = schemas.ACCEPTED_LINK_TYPES) -> DataFrame:
    return links.where(F.col("lpermno").isNotNull() & F.col("linktype").isin(*accepted))


def bank_rdq_mismatch(quarterly: DataFrame, bank: DataFrame) -> DataFrame:
    """Bank quarters whose announcement month differs from the main report's.

    Pairs share company and ``datadate``; listed when the two announcement
    months differ or exactly one is missing.
    """
    b = bank.select("gvkey", "datadate", F.col("rdq").alias("bank_rdq")).distinct()
    q = quarterly.select(
        F.col("gvkey").alias("__q_gvkey"), F.col("datadate").alias("__q_datadate"), F.col("rdq").alias("report_rdq")
    ).distinct()
    pairs = b.join(q, (F.col("gvkey") == F.col("__q_gvkey")) & (F.col("datadate") == F.col("__q_datadate")))
    same = month_start("bank_rdq").eqNullSafe(month_start("report_rdq"))
    return pairs.where(~same).select("gvkey", "datadate", "bank_rdq", "report_rdq").distinct()


def annual_format_repeats(annual: DataFrame) -> DataFrame:
    """Company years delivered under two or more industry formats."""
    return (
        annual.groupBy("gvkey", F.year("datadate").cast("int").alias("year"))
        .agg(F.countDistinct("indfmt").alias("formats"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("formats") >= 2)
    )


def panel_skeleton(tables, start: dt.date = schemas.SAMPLE_START, end: dt.date = schemas.SAMPLE_END) -> DataFrame:
    """Sample prices inside their listing period, mapped to every covering link."""
    panel = sample_prices(tables["crsp_monthly"].select("permno", "date", "ret", "prc"), start, end)
    panel = join_listing(panel, tables["crsp_headings"])
    return join_links(panel, tables["ccm_linking_table"])


def lost_reports(tables, start: dt.date = schemas.SAMPLE_START, end: dt.date = schemas.SAMPLE_END) -> DataFrame:
    """Announced reports that reach no merged price row.

    A report is reached when a merged row's link company equals the
    report's and its date lies in the report's announcement month; only
    those (company, month) pairs are needed, so they are taken distinct
    from the price-listing-link skeleton and anti-joined.
    """
    reached = (
        panel_skeleton(tables, start, end)
        .where(F.col("gvkey").isNotNull())
        .select(F.col("gvkey").alias("__r_gvkey"), month_start("date").alias("__r_month"))
        .distinct()
    )
    reports = tables["comp_quarter"].where(F.col("rdq").isNotNull()).select("gvkey", "datadate", "rdq").distinct()
    return reports.join(
        reached,
        (F.col("gvkey") == F.col("__r_gvkey")) & (month_start("rdq") == F.col("__r_month")),
        "left_anti",
    )


def identifier_history(codes: DataFrame) -> DataFrame:
    """Each security's (ticker, cusip) combinations with first and last date."""
    return codes.groupBy("permno", "ticker", "cusip").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("records")
    )


def cusip_ticker_conflicts(codes: DataFrame, day: dt.date = schemas.SNAPSHOT_DATE) -> DataFrame:
    """CUSIPs with two or more distinct tickers on ``day``."""
    snap = filter_on_date(codes, day).where(F.col("cusip").isNotNull())
    return snap.groupBy("cusip").agg(F.countDistinct("ticker").alias("tickers")).where(F.col("tickers") >= 2)


def unlinked_securities(headings: DataFrame, links: DataFrame) -> DataFrame:
    """Securities with a header but no accepted link to any company."""
    linked = _accepted_links(links).select(F.col("lpermno").alias("__permno")).distinct()
    return headings.join(linked, F.col("permno") == F.col("__permno"), "left_anti").select("permno", "permco")


def prices_outside_listing(
    prices: DataFrame, headings: DataFrame, start: dt.date = schemas.SAMPLE_START, end: dt.date = schemas.SAMPLE_END
) -> DataFrame:
    """Sample price rows the listing-period join drops, with the reason."""
    p = sample_prices(prices.select("permno", "date", "ret", "prc"), start, end)
    h = headings.select(F.col("permno").alias("__h_permno"), "begdat", "enddat")
    joined = p.join(h, F.col("permno") == F.col("__h_permno"), "left")
    inside = F.coalesce((F.col("date") >= F.col("begdat")) & (F.col("date") <= F.col("enddat")), F.lit(False))
    reason = (
        F.when(F.col("__h_permno").isNull(), F.lit("no_header"))
        .when(F.col("begdat").isNull() | F.col("enddat").isNull(), F.lit("null_bound"))
        .when(F.col("date") < F.col("begdat"), F.lit("before_start"))
        .otherwise(F.lit("after_end"))
    )
    return joined.where(~inside).select("permno", "date", "begdat", "enddat", reason.alias("reason"))


def latest_report_per_company(quarterly: DataFrame) -> DataFrame:
    """Each company's latest ``datadate``, its row count and latest ``rdq``."""
    per_date = quarterly.groupBy("gvkey", "datadate").agg(
        F.count(F.lit(1)).alias("rows_at_date"), F.max("rdq").alias("rdq")
    )
    latest = per_date.groupBy("gvkey").agg(
        F.max_by(F.struct("datadate", "rows_at_date", "rdq"), F.col("datadate")).alias("s")
    )
    return latest.select("gvkey", "s.datadate", "s.rows_at_date", "s.rdq")


def late_announcements(quarterly: DataFrame, days: int = 365) -> DataFrame:
    """Reports announced more than ``days`` days after their quarter end."""
    late = F.datediff("rdq", "datadate")
    return (
        quarterly.where(F.col("rdq").isNotNull() & (late > days))
        .select("gvkey", "datadate", "rdq", late.cast("int").alias("days_late"))
        .distinct()
    )


def _versions(df: DataFrame, keys: Sequence[str], min_rows: int | None, min_versions: int | None) -> DataFrame:
    clean = nan_to_null(df)
    out = clean.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct(F.struct(*clean.columns)).alias("versions")
    )
    if min_rows is not None:
        out = out.where(F.col("rows") >= min_rows)
    if min_versions is not None:
        out = out.where(F.col("versions") >= min_versions)
    return out


def restated_reports(quarterly: DataFrame) -> DataFrame:
    """Company quarters delivered in more than one differing version (NaN as NULL)."""
    return _versions(quarterly, ["gvkey", "datadate"], None, 2)


def price_key_repeats(prices: DataFrame) -> DataFrame:
    """Security months held more than once, with the number of differing versions."""
    return _versions(prices, ["permno", "date"], 2, None)


def unlinked_companies(quarterly: DataFrame, links: DataFrame) -> DataFrame:
    """Companies with reports but no accepted link to any security."""
    linked = _accepted_links(links).select(F.col("gvkey").alias("__gvkey")).distinct()
    reports = quarterly.groupBy("gvkey").agg(F.count(F.lit(1)).alias("reports"))
    return reports.join(linked, F.col("gvkey") == F.col("__gvkey"), "left_anti")


def _spell_order_key(prefix: str):
    """Sort key of a spell: start (NULL first), company, end (NULL last)."""
    s, g, e = (F.col(prefix + c) for c in ("linkdt", "gvkey", "linkenddt"))
    filler = F.lit("0001-01-01").cast("date")
    return F.struct(
        s.isNotNull(), F.coalesce(s, filler),
        g.isNotNull(), F.coalesce(g, F.lit("")),
        e.isNull(), F.coalesce(e, filler),
    )


def link_overlaps(links: DataFrame) -> DataFrame:
    """Pairs of accepted spells of one security whose validity periods share a day.

    One row per unordered pair of different spell rows; ``first_*`` is the
    spell earlier by start (NULL first), company, then end (NULL last). A
    NULL bound is unbounded; the overlap runs from the later start to the
    earlier end.

    This is a range join binned by calendar year, not a self-join per
    security. Identical rows are counted once per security (a partial
    aggregate), and pairs among identical rows are produced from that
    count. Each distinct spell is expanded to the years it covers, with
    unbounded ends closed at the security's earliest and latest recorded
    date. Spells are then equi-joined on (security, year). A pair is kept
    only in the year where its overlap starts, so it is found exactly once.
    Its output row is repeated once for each combination of the two
    spells' copies. A security with many spells is spread over its years.
    Only spells that share a year are ever compared.
    """
    acc = _accepted_links(links)
    spells = acc.groupBy("lpermno", "gvkey", "linkdt", "linkenddt").agg(F.count(F.lit(1)).alias("copies"))
    spells = spells.where(F.coalesce(F.col("linkdt") <= F.col("linkenddt"), F.lit(True)))
    bounds = acc.groupBy(F.col("lpermno").alias("__b_lpermno")).agg(
        F.least(F.min("linkdt"), F.min("linkenddt")).alias("__lo"),
        F.greatest(F.max("linkdt"), F.max("linkenddt")).alias("__hi"),
    )
    spells = spells.join(bounds, F.col("lpermno") == F.col("__b_lpermno")).drop("__b_lpermno")
    anchor = F.lit(dt.date(1900, 1, 1))
    first_year = F.year(F.coalesce("linkdt", "__lo", anchor))
    last_year = F.year(F.coalesce("linkenddt", "__hi", anchor))
    binned = spells.withColumn("year", F.explode(F.sequence(first_year, last_year)))
    a = binned.select(*[F.col(c).alias("a_" + c) for c in binned.columns])
    b = binned.select(*[F.col(c).alias("b_" + c) for c in binned.columns])
    start = F.greatest("a_linkdt", "b_linkdt")
    end = F.least("a_linkenddt", "b_linkenddt")
    cross = a.join(
        b,
        (F.col("a_lpermno") == F.col("b_lpermno"))
        & (F.col("a_year") == F.col("b_year"))
        & (_spell_order_key("a_") < _spell_order_key("b_"))
        & F.coalesce(start <= end, F.lit(True))
        & (F.col("a_year") == F.year(F.coalesce(start, F.col("a___lo"), anchor))),
    ).select(
        F.col("a_lpermno").alias("lpermno"),
        F.col("a_gvkey").alias("first_gvkey"),
        F.col("b_gvkey").alias("second_gvkey"),
        start.alias("overlap_start"),
        end.alias("overlap_end"),
        (F.col("a_copies") * F.col("b_copies")).alias("__n"),
    )
    same = spells.where(F.col("copies") > 1).select(
        "lpermno",
        F.col("gvkey").alias("first_gvkey"),
        F.col("gvkey").alias("second_gvkey"),
        F.col("linkdt").alias("overlap_start"),
        F.col("linkenddt").alias("overlap_end"),
        (F.col("copies") * (F.col("copies") - 1) / 2).cast("long").alias("__n"),
    )
    pairs = cross.unionByName(same)
    return pairs.withColumn("__i", F.explode(F.sequence(F.lit(1), F.col("__n").cast("int")))).drop("__n", "__i")


def ticker_changes(codes: DataFrame) -> DataFrame:
    """Dates on which each security's ticker first appears or changes."""
    d = codes.where(F.col("ticker").isNotNull()).select("permno", "date", "ticker").distinct()
    w = Window.partitionBy("permno").orderBy("date", "ticker")
    prev = d.withColumn("previous_ticker", F.lag("ticker").over(w))
    return prev.where(F.col("previous_ticker").isNull() | (F.col("ticker") != F.col("previous_ticker")))


def panel_duplicate_keys(merged: DataFrame) -> DataFrame:
    """Security-months that occur more than once in the merged panel."""
    return merged.groupBy("permno", "date").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def lookahead_annual_rows(merged: DataFrame) -> DataFrame:
    """Merged rows holding annual accounts whose fiscal year ends after the price date."""
    return merged.where(F.col("datadate_annual") > F.col("date")).select(
        "permno", "date", "gvkey", "rdq", "datadate_annual", "indfmt_annual"
    )


def unlinked_price_rows(merged: DataFrame, accepted: Sequence[str] = schemas.ACCEPTED_LINK_TYPES) -> DataFrame:
    """Merged rows the cleaning drops because no accepted link covers them."""
    ok = F.coalesce(F.col("linktype").isin(*accepted), F.lit(False))
    return merged.where(~ok).select("permno", "date", "gvkey", "linktype")


def announcement_rows(merged: DataFrame, accepted: Sequence[str] = schemas.ACCEPTED_LINK_TYPES) -> DataFrame:
    """Accepted-link rows on which a quarterly report matched, with their items."""
    return merged.where(F.col("linktype").isin(*accepted) & F.col("rdq").isNotNull()).select(
        "permno", "date", "gvkey", "rdq", "datadate", "atq", "dptcq", "datadate_annual", "sicc"
    )


def panel_coverage_by_month(clean: DataFrame) -> DataFrame:
    """Per calendar month: panel rows, distinct securities, rows with lagged assets."""
    return clean.groupBy(month_start("date").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("permno").alias("securities"),
        F.count("atq").alias("with_assets"),
    )


def approx_distinct_securities_by_month(
    prices: DataFrame, start: dt.date = schemas.SAMPLE_START, end: dt.date = schemas.SAMPLE_END, rsd: float = 0.01
) -> DataFrame:
    """Estimated distinct securities with a usable price per month (HyperLogLog++)."""
    p = sample_prices(prices.select("permno", "date", "ret", "prc"), start, end)
    return p.groupBy(month_start("date").alias("month")).agg(
        F.approx_count_distinct("permno", rsd).cast("double").alias("securities")
    )


def approx_return_quantiles(
    prices: DataFrame, start: dt.date = schemas.SAMPLE_START, end: dt.date = schemas.SAMPLE_END, accuracy: int = 10000
) -> DataFrame:
    """Per calendar year: return count and approximate quartiles (rank error 1/accuracy)."""
    p = prices.where(F.col("date").between(F.lit(start), F.lit(end)) & F.col("ret").isNotNull() & ~F.isnan("ret"))
    q = p.groupBy(F.year("date").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("ret", [0.25, 0.5, 0.75], accuracy).alias("q"),
    )
    return q.select("year", "rows", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"))


def identifier_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Ticker and CUSIP pairs of securities recorded in both snapshots that only the ``old`` or only the ``new`` one has."""
    pair = F.struct("ticker", "cusip")
    sides = [codes.select("permno", pair.alias("pair"), F.lit(side).alias("side")) for codes, side in ((old, "old"), (new, "new"))]
    seen = sides[0].unionAll(sides[1]).groupBy("permno").agg(
        *[F.collect_set(F.when(F.col("side") == side, F.col("pair"))).alias(side) for side in ("old", "new")]
    ).where((F.size("old") > 0) & (F.size("new") > 0))
    changes = [
        seen.select("permno", F.explode(F.array_except(has, lacks)).alias("pair"), F.lit(change).alias("change"))
        for has, lacks, change in (("old", "new", "ended"), ("new", "old", "started"))
    ]
    return changes[0].unionAll(changes[1]).select("permno", "pair.ticker", "pair.cusip", "change")
