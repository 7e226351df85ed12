"""The monthly security panel: merge, clean, and identifier snapshots.

Inputs are a mapping from table name to DataFrame, as returned by
:func:`tessera.sources.readers.load_sources` or by reading staged tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera import schemas
from tessera.functions.recode import encode_company_status, encode_exchange
from tessera.operators.fill import lag_fundamentals
from tessera.operators.filters import (
    filter_complete_rows,
    filter_date_range,
    filter_link_types,
    filter_on_date,
)
from tessera.operators.joins import equi_join, interval_join, lookup_join, period_join

Tables = Mapping[str, DataFrame]
_REPORT = "__report"


def sample_prices(prices: DataFrame, start: dt.date = schemas.SAMPLE_START, end: dt.date = schemas.SAMPLE_END) -> DataFrame:
    """Price rows in the sample window with both return and price present."""
    return filter_complete_rows(filter_date_range(prices, start, end), ["ret", "prc"])


def join_listing(prices: DataFrame, headings: DataFrame) -> DataFrame:
    """Inner interval join: keep prices inside their security's listing period."""
    h = headings.select("permno", "begdat", "enddat", "hshrcd", "hprimexc")
    return interval_join(prices, h, "permno", "permno", "date", "begdat", "enddat", how="inner")


def join_codes(panel: DataFrame, codes: DataFrame) -> DataFrame:
    """Left join of the dated codes recorded on exactly the price date."""
    c = codes.select("permno", "date", "shrcd", "siccd", "exchcd", "primexch")
    return equi_join(panel, c, ["permno", "date"], ["permno", "date"], how="left")


def join_links(panel: DataFrame, links: DataFrame) -> DataFrame:
    """Left interval join to link spells; a NULL link bound is open."""
    k = links.select("lpermno", "gvkey", "linkdt", "linkenddt", "linktype")
    return interval_join(panel, k, "permno", "lpermno", "date", "linkdt", "linkenddt", how="left", open_ended=True)


def quarterly_reports(
    quarterly: DataFrame, columns: Sequence[str] = schemas.MERGED_QUARTERLY_COLUMNS, report_key: str | None = None
) -> DataFrame:
    """The report columns the panel carries, keyed by company as ``__q_gvkey``.

    ``report_key`` names a further column, a hash that tells a company's reports apart.
    """
    key = [F.xxhash64(*columns).alias(report_key)] if report_key else []
    return quarterly.select(F.col("gvkey").alias("__q_gvkey"), *columns, *key)


def enriched_reports(
    quarterly: DataFrame,
    bank: DataFrame,
    annual: DataFrame | None,
    company: DataFrame,
    columns: Sequence[str] = schemas.MERGED_QUARTERLY_COLUMNS,
    report_key: str | None = None,
) -> DataFrame:
    """Quarterly reports with their bank, annual and industry items attached.

    The bank, annual and industry joins are keyed on the *report's*
    company and the price row's month or year. A price row matches a report
    only when its date shares the report's ``rdq`` year and month, so the
    three joins can be evaluated once per report, on ``rdq``, instead of on
    every panel row: the panel then needs one join instead of four, and the
    rows without a report (most of the panel) never enter these shuffles.
    Annual accounts are matched by calendar year of ``datadate``, so a row
    may hold accounts for a fiscal year that ends later (look-ahead).
    With ``annual`` None the annual columns are left NULL.
    """
    q = quarterly_reports(quarterly, columns, report_key)
    b = bank.select(F.col("gvkey").alias("__b_gvkey"), "dptcq", F.col("rdq").alias("__b_rdq"))
    q = period_join(q, b, ["__q_gvkey"], ["__b_gvkey"], "rdq", "__b_rdq", unit="month").drop("__b_rdq")
    if annual is None:
        types = dict(schemas.EXTRACT_COLUMNS["comp_annual"])
        q = q.withColumns(
            {c + schemas.ANNUAL_SUFFIX: F.lit(None).cast(types[c]) for c in schemas.ANNUAL_COLUMNS}
        )
    else:
        a = annual.select(
            F.col("gvkey").alias("__a_gvkey"),
            *[F.col(c).alias(c + schemas.ANNUAL_SUFFIX) for c in schemas.ANNUAL_COLUMNS],
        )
        q = period_join(q, a, ["__q_gvkey"], ["__a_gvkey"], "rdq", "datadate" + schemas.ANNUAL_SUFFIX, unit="year")
    s = company.select(F.col("gvkey").alias("__s_gvkey"), F.col("sic").alias("sicc"))
    return lookup_join(q, s, ["__q_gvkey"], ["__s_gvkey"])


def merge_panel(
    tables: Tables,
    start: dt.date = schemas.SAMPLE_START,
    end: dt.date = schemas.SAMPLE_END,
    quarterly_columns: Sequence[str] = schemas.MERGED_QUARTERLY_COLUMNS,
    attach_annual: bool = True,
    report_key: str | None = None,
) -> DataFrame:
    """Join filtered monthly prices to headers, codes, links and accounts.

    One lazy plan: sample prices, inner listing-interval join, left join of
    codes on the exact date, left open-ended link join, then one left join
    of the enriched reports (see :func:`enriched_reports`) on the link's
    company and the same calendar month of date and ``rdq``. Every match
    multiplies rows; nothing is de-duplicated. Columns: every price column,
    then the 81 merged columns of :func:`tessera.schemas.merged_panel_columns`.
    With ``attach_annual`` off the annual columns stay NULL (for callers that
    attach annual accounts with their own timing). ``report_key`` names a last
    column that tells a company's reports apart (see :func:`quarterly_reports`).
    """
    prices = tables["crsp_monthly"]
    price_cols = list(prices.columns)
    panel = sample_prices(prices, start, end)
    panel = join_listing(panel, tables["crsp_headings"])
    panel = join_links(panel, tables["ccm_linking_table"])
    panel = join_codes(panel, tables["crsp_hist_codes"])
    reports = enriched_reports(
        tables["comp_quarter"], tables["comp_bank_quarter"], tables["comp_annual"] if attach_annual else None,
        tables["comp_current_sic"], quarterly_columns, report_key,
    )
    panel = period_join(
        panel, reports, ["gvkey"], ["__q_gvkey"], "date", "rdq", unit="month",
        salt_null_keys=["permno", "date"],
    )
    return panel.select(*schemas.merged_panel_columns(price_cols, quarterly_columns), *([report_key] if report_key else []))


def accepted_links(panel: DataFrame, accepted: Sequence[str] = schemas.ACCEPTED_LINK_TYPES) -> DataFrame:
    """Panel rows whose link type is accepted; unlinked rows are dropped."""
    return filter_link_types(panel, accepted)


def drop_helper_columns(panel: DataFrame, columns: Sequence[str] = schemas.HELPER_COLUMNS) -> DataFrame:
    """Remove the listing, link and annual-format helper columns."""
    return panel.drop(*columns)


def clean_panel(
    merged: DataFrame,
    quarterly_columns: Sequence[str] = schemas.QUARTERLY_COLUMNS,
    keep_null_exchange: bool = False,
    match_year: bool = False,
    exempt: Sequence[str] = schemas.MASK_EXEMPT,
    accepted: Sequence[str] = schemas.ACCEPTED_LINK_TYPES,
    work_path: str | None = None,
    fill_inputs: DataFrame | None = None,
    extend: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Recode, keep accepted links and lag the quarterly figures.

    Steps, in order: exchange letters to codes (missing is 4 unless
    ``keep_null_exchange``), accepted link types only, company status to
    1/0/NULL, helper columns dropped, then :func:`lag_fundamentals` over the
    quarterly columns. Bank, annual, industry and dated-code columns are
    not lagged: they stay as matched. Column order follows
    :func:`tessera.schemas.clean_panel_columns`.

    The lag reads its input twice (its distinct fill inputs, then every row
    to attach the result). With ``work_path`` (a new folder in shared
    storage) the accepted, recoded panel is written there once as Parquet
    and both reads scan it, the first one only its key columns, instead of
    evaluating the merge twice; this also cuts the lineage, so a lost
    executor's work is recovered from the written table. This writes
    eagerly. Alternatively ``fill_inputs`` (see :func:`lag_inputs`) gives
    the lag its distinct inputs from a narrow plan of their own; ``merged``
    then needs the report key that they have. Columns that ``extend`` adds to
    the lagged figures (see :func:`lag_fundamentals`) come last.
    """
    price_cols = [c for c in merged.columns if c not in {*schemas.merged_panel_columns([]), _REPORT}]
    df = encode_exchange(merged, ("primexch", "hprimexc"), keep_null=keep_null_exchange)
    df = accepted_links(df, accepted)
    df = encode_company_status(df, "costat")
    df = drop_helper_columns(df)
    if work_path is not None:
        df.write.mode("errorifexists").parquet(work_path)
        df = df.sparkSession.read.parquet(work_path)
    match = [] if fill_inputs is None else ["gvkey", _REPORT]
    lagged = lag_fundamentals(
        df, quarterly_columns, exempt=exempt, match_year=match_year, inputs=fill_inputs, match=match, extend=extend
    )
    added = [c for c in lagged.columns if c not in df.columns]
    return lagged.select(*schemas.clean_panel_columns(price_cols, quarterly_columns), *added)


def lag_inputs(
    tables: Tables,
    start: dt.date = schemas.SAMPLE_START,
    end: dt.date = schemas.SAMPLE_END,
    accepted: Sequence[str] = schemas.ACCEPTED_LINK_TYPES,
) -> DataFrame:
    """The cleaned panel's fill inputs from a narrow plan: no codes, bank, annual or industry.

    Those four joins only repeat rows (they never drop one nor change a
    quarterly value), so the distinct (security, date, quarterly values)
    rows of sample prices, listing, accepted links and same-month reports
    are exactly those of the accepted panel. Only the price keys, the link
    company and the report columns are read. Repeated price keys are removed
    before the reports join them, while the rows are narrow.
    """
    p = sample_prices(tables["crsp_monthly"].select("permno", "date", "ret", "prc"), start, end)
    p = join_listing(p, tables["crsp_headings"].select("permno", "begdat", "enddat", "hshrcd", "hprimexc"))
    links = filter_link_types(tables["ccm_linking_table"], accepted).where(F.col("lpermno").isNotNull())
    p = interval_join(
        p.select("permno", "date"),
        links.select("lpermno", "gvkey", "linkdt", "linkenddt"),
        "permno", "lpermno", "date", "linkdt", "linkenddt", how="inner", open_ended=True,
    )
    p = period_join(p.select("permno", "date", "gvkey").distinct(), quarterly_reports(tables["comp_quarter"], report_key=_REPORT),
                    ["gvkey"], ["__q_gvkey"], "date", "rdq", unit="month")
    return encode_company_status(p, "costat")


def build_clean_panel(
    tables: Tables,
    start: dt.date = schemas.SAMPLE_START,
    end: dt.date = schemas.SAMPLE_END,
    attach_annual: bool = True,
    **options,
) -> DataFrame:
    """Merge and clean in one lazy plan, the lag fed by :func:`lag_inputs`.

    The full merge is evaluated once (for the rows that receive the lagged
    figures) and the lag's distinct inputs come from the narrow plan, so
    nothing is written in between. ``options`` go to :func:`clean_panel`.
    """
    accepted = options.get("accepted", schemas.ACCEPTED_LINK_TYPES)
    merged = merge_panel(tables, start, end, attach_annual=attach_annual, report_key=_REPORT)
    return clean_panel(merged, fill_inputs=lag_inputs(tables, start, end, accepted), **options)


def identifier_snapshot(codes: DataFrame, day: dt.date = schemas.SNAPSHOT_DATE) -> DataFrame:
    """Distinct (ticker, cusip, date) recorded exactly on ``day``, CUSIP required.

    A NULL ticker is kept. The CUSIP test runs before the distinct (same
    result, and it reaches the scan).
    """
    day_rows = filter_on_date(codes, day).where(F.col("cusip").isNotNull())
    return day_rows.select("ticker", "cusip", "date").distinct()
