"""Runnable jobs over a folder of delivered source tables.

Every function takes a session and the folder holding the eight source
tables (``<root>/<table>.parquet``) and returns a lazy DataFrame; jobs
that write (staging, exports) do so under the session's shared work area
(``spark.checkpoint.dir``) and return what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import schemas
from tessera.functions.calendar import calendar_keys as _calendar_keys
from tessera.functions.recode import exchange_code, status_code
from tessera.operators import filters
from tessera.operators.fill import forward_fill as _forward_fill
from tessera.operators.fill import mask_announcement_month as _mask
from tessera.operators.joins import interval_join, period_join, lookup_join, equi_join
from tessera.operators.names import best_name_matches
from tessera.operators.sequence import number_rows
from tessera.plans import diagnostics as diag
from tessera.plans import panel as P
from tessera.plans import accounts, forecasts, links, ratios, returns, revisions, timing
from tessera.session import scratch_path
from tessera.sources import delivery, export, ingest, ranges, remote, staging
from tessera.sources.readers import load_raw, load_sources, read_table, table_path

CUSTOM_WINDOW = (dt.date(1990, 1, 1), dt.date(2009, 12, 31))
CUSTOM_SNAPSHOT_DATE = dt.date(2000, 6, 30)


def _raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# ---- sources and sinks -------------------------------------------------------

def extract_table(spark: SparkSession, root: str) -> DataFrame:
    """The quarterly accounts with the 59 quarterly columns, in list order."""
    from tessera.sources.readers import extract_table as extract

    return extract(_raw(spark, root, "comp_quarter"), schemas.QUARTERLY_COLUMNS)


def scan_table(spark: SparkSession, root: str) -> DataFrame:
    """The monthly price table opened by name, all rows and columns as stored."""
    return _raw(spark, root, "crsp_monthly")


def stage_table(spark: SparkSession, root: str) -> DataFrame:
    """Stage the dated codes twice under one name; return the current version."""
    work = scratch_path(spark, "stage")
    codes = _raw(spark, root, "crsp_hist_codes")
    staging.stage_table(codes, work, "crsp_hist_codes")
    staging.stage_table(codes, work, "crsp_hist_codes")
    return staging.scan_table(spark, work, "crsp_hist_codes")


def ingest_sources(spark: SparkSession, root: str) -> DataFrame:
    """Validate, type and stage the eight tables; return the staging summary."""
    raw = load_raw(spark, root)
    prints = {t: staging.file_fingerprint(spark, df) for t, df in raw.items()}
    return ingest.ingest_sources(spark, raw, scratch_path(spark, "ingest"), fingerprints=prints)


def extract_remote_sources(spark: SparkSession, root: str) -> DataFrame:
    """Pull the eight tables by their remote names, in slices, from the copies in the folder."""
    paths = {".".join(names): table_path(root, table) for table, names in schemas.REMOTE_NAMES.items()}
    return remote.extract_remote_sources(spark, remote.folder_reader(spark, paths), scratch_path(spark, "remote"))


def ingest_sources_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """As :func:`ingest_sources`, removing whole-row repeats before staging."""
    raw = load_raw(spark, root)
    prints = {t: staging.file_fingerprint(spark, df) for t, df in raw.items()}
    return ingest.ingest_sources(spark, raw, scratch_path(spark, "ingest"), dedupe=True, fingerprints=prints)


def validate_sources(spark: SparkSession, root: str) -> DataFrame:
    """Presence, expected type, NULL and NaN counts of every listed column."""
    return ingest.validate_sources(load_raw(spark, root))


def quarantine_bad_rows(spark: SparkSession, root: str) -> DataFrame:
    """Stage valid rows, quarantine the rest; per-table counts."""
    work = scratch_path(spark, "quarantine")
    return ingest.quarantine_bad_rows(spark, load_raw(spark, root), f"{work}/staged", f"{work}/quarantine")


def export_panel_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the cleaned panel as CSV and return it read back."""
    clean = clean_panel(spark, root)
    path = export.export_csv(clean, scratch_path(spark, "panel-csv"))
    return export.read_csv(spark, path, clean.schema)


def export_identifier_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the end-date identifier snapshot as CSV and return it read back."""
    snap = identifier_snapshot(spark, root)
    path = export.export_csv(snap, scratch_path(spark, "tickers-csv"))
    return export.read_csv(spark, path, snap.schema)


def write_panel_partitioned(spark: SparkSession, root: str) -> DataFrame:
    """Write the cleaned panel partitioned by calendar year; read it back."""
    path = export.write_partitioned_by_year(clean_panel(spark, root), scratch_path(spark, "panel-by-year"))
    return spark.read.parquet(path)


def build_datasets(spark: SparkSession, root: str) -> DataFrame:
    """The whole job: stage the sources, build both exports from the staged tables.

    Returns one row per export with its path and the rows read back.
    """
    from tessera.plans.build import build_datasets as build

    raw = load_raw(spark, root)
    prints = {t: staging.file_fingerprint(spark, df) for t, df in raw.items()}
    return build(spark, raw, scratch_path(spark, "build"), stage=True, fingerprints=prints)


def replace_exports(spark: SparkSession, root: str) -> DataFrame:
    """Build both exports for an earlier window, then for the whole sample in their place; what the folder then holds."""
    from tessera.plans.build import build_datasets as build

    sources, folder = load_raw(spark, root), scratch_path(spark, "exports")
    exports = export.ExportFolder(spark, folder, compression="gzip")
    build(spark, sources, folder, end=CUSTOM_WINDOW[1], snapshot_date=CUSTOM_SNAPSHOT_DATE, exports=exports)
    build(spark, sources, folder, exports=exports)
    return exports.summary()


# ---- deliveries ------------------------------------------------------------------

def _merge_delivery(spark: SparkSession, root: str, names, work: str) -> DataFrame:
    stored = load_raw(spark, root, [delivery.DELIVERED_TABLES[n] for n in names])
    return delivery.merge_delivery(spark, stored, load_raw(spark, root, names), work, "next")


def merge_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Merge the delivered prices, reports and links into the stored ones; the outcome of every line."""
    return _merge_delivery(spark, root, list(delivery.DELIVERED_TABLES), scratch_path(spark, "merged"))


def repair_link_history(spark: SparkSession, root: str) -> DataFrame:
    """One company a day for each security, from the links with those of the delivery merged in."""
    work = scratch_path(spark, "merged")
    _merge_delivery(spark, root, ["new_links"], work)
    return links.repair_link_history(staging.scan_table(spark, work, "ccm_linking_table"))


def delivery_changes(spark: SparkSession, root: str) -> DataFrame:
    """Price rows that merging the delivery adds to the stored table or removes from it, from the ranges of dates that it touches."""
    work = scratch_path(spark, "merged")
    _merge_delivery(spark, root, ["new_prices"], work)
    prices = [_raw(spark, root, "crsp_monthly"), staging.scan_table(spark, work, "crsp_monthly")]
    for rows in prices:
        ranges.stage_in_ranges(rows, f"{work}/ranges", "crsp_monthly", "date")
    old, new = staging.list_versions(spark, f"{work}/ranges", "crsp_monthly")
    return ranges.version_differences(spark, old, new)


def panel_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the point-in-time panel that the delivery changes."""
    work = scratch_path(spark, "merged")
    _merge_delivery(spark, root, list(delivery.DELIVERED_TABLES), work)
    before = load_raw(spark, root, ["crsp_monthly", "crsp_headings", "comp_quarter", "ccm_linking_table"])
    after = before | {t: staging.scan_table(spark, work, t) for t in delivery.DELIVERED_TABLES.values()}
    return revisions.panel_revisions(spark, before, after, work)


# ---- filters, recodes and keys ----------------------------------------------

def filter_date_range(spark: SparkSession, root: str) -> DataFrame:
    """Monthly price rows inside the sample window, both ends included."""
    return filters.filter_date_range(_raw(spark, root, "crsp_monthly"), schemas.SAMPLE_START, schemas.SAMPLE_END)


def filter_complete_rows(spark: SparkSession, root: str) -> DataFrame:
    """Monthly price rows with both return and price present (NaN is missing)."""
    return filters.filter_complete_rows(_raw(spark, root, "crsp_monthly"), ["ret", "prc"])


def filter_on_date(spark: SparkSession, root: str) -> DataFrame:
    """Dated code rows recorded exactly on the end date."""
    return filters.filter_on_date(_raw(spark, root, "crsp_hist_codes"), schemas.SNAPSHOT_DATE)


def filter_link_types(spark: SparkSession, root: str) -> DataFrame:
    """Link spells of the accepted kinds."""
    return filters.filter_link_types(_raw(spark, root, "ccm_linking_table"), schemas.ACCEPTED_LINK_TYPES)


def distinct_identifiers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (ticker, cusip, date) over all dated code rows."""
    return filters.distinct_identifiers(_raw(spark, root, "crsp_hist_codes"))


def dedupe_rows(spark: SparkSession, root: str) -> DataFrame:
    """The dated codes with whole-row repeats removed."""
    return filters.dedupe_rows(_raw(spark, root, "crsp_hist_codes"))


def encode_exchange(spark: SparkSession, root: str) -> DataFrame:
    """Exchange letter with its integer code; missing is coded 4."""
    c = _raw(spark, root, "crsp_hist_codes")
    return c.select("permno", "date", "primexch", exchange_code("primexch").alias("primexch_code"))


def encode_exchange_keep_null(spark: SparkSession, root: str) -> DataFrame:
    """Exchange letter with its integer code; missing stays missing."""
    c = _raw(spark, root, "crsp_hist_codes")
    return c.select("permno", "date", "primexch", exchange_code("primexch", keep_null=True).alias("primexch_code"))


def encode_company_status(spark: SparkSession, root: str) -> DataFrame:
    """Company status letter with its 1/0/NULL code."""
    q = _raw(spark, root, "comp_quarter")
    return q.select("gvkey", "datadate", "costat", status_code("costat").alias("costat_code"))


def calendar_keys(spark: SparkSession, root: str) -> DataFrame:
    """Calendar year, month number and month start of each price row."""
    return _calendar_keys(_raw(spark, root, "crsp_monthly").select("permno", "date"))


def sort_panel(spark: SparkSession, root: str) -> DataFrame:
    """Number each security's sample price rows in the timing step's order."""
    p = P.sample_prices(_raw(spark, root, "crsp_monthly"))
    order = ["date", "prc", "ret", "retx", "vol", "shrout", "bidlo", "askhi", "cfacpr", "cusip", "permco", "hexcd", "hsiccd"]
    return number_rows(p, ["permno"], order).select("permno", "date", "prc", "ret", "row_number")


def forward_fill(spark: SparkSession, root: str) -> DataFrame:
    """Each security's dated codes with missing values filled from earlier rows."""
    codes = _raw(spark, root, "crsp_hist_codes")
    order = ["date", "shrcd", "siccd", "exchcd", "primexch", "ticker", "cusip", "ncusip", "comnam"]
    cols = ["shrcd", "exchcd", "primexch", "ticker", "cusip"]
    return _forward_fill(codes, ["permno"], order, cols, segment=F.year).select("permno", "date", *cols)


# ---- joins -----------------------------------------------------------------

def join_listing_interval(spark: SparkSession, root: str) -> DataFrame:
    """Every price row inside its security's listing period, with header codes."""
    return P.join_listing(_raw(spark, root, "crsp_monthly"), _raw(spark, root, "crsp_headings"))


def join_historical_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every price row with the codes recorded on exactly its date."""
    return P.join_codes(_raw(spark, root, "crsp_monthly"), _raw(spark, root, "crsp_hist_codes"))


def join_link_history(spark: SparkSession, root: str) -> DataFrame:
    """Every price row mapped to each link spell covering its date."""
    return P.join_links(_raw(spark, root, "crsp_monthly"), _raw(spark, root, "ccm_linking_table"))


def _linked_reports(spark: SparkSession, root: str) -> DataFrame:
    prices = _raw(spark, root, "crsp_monthly").select("permno", "date", "ret", "prc")
    linked = P.join_links(prices, _raw(spark, root, "ccm_linking_table"))
    q = _raw(spark, root, "comp_quarter").select(
        F.col("gvkey").alias("__q_gvkey"), "datadate", "fyearq", "fqtr", "rdq", "atq", "niq", "costat"
    )
    return period_join(linked, q, ["gvkey"], ["__q_gvkey"], "date", "rdq", unit="month", salt_null_keys=["permno", "date"])


def join_quarterly_reports(spark: SparkSession, root: str) -> DataFrame:
    """Every linked price row with the reports announced in its month."""
    return _linked_reports(spark, root).select(
        "permno", "date", "ret", "prc", "gvkey", "datadate", "fyearq", "fqtr", "rdq", "atq", "niq", "costat"
    )


def _report_company(spark: SparkSession, root: str) -> DataFrame:
    """Linked price rows with the matched report's company kept as ``__rep``."""
    prices = _raw(spark, root, "crsp_monthly").select("permno", "date")
    linked = P.join_links(prices, _raw(spark, root, "ccm_linking_table"))
    q = _raw(spark, root, "comp_quarter").select(F.col("gvkey").alias("__rep"), F.col("gvkey").alias("__q_gvkey"), "rdq")
    return period_join(linked, q, ["gvkey"], ["__q_gvkey"], "date", "rdq", unit="month", salt_null_keys=["permno", "date"])


def join_bank_reports(spark: SparkSession, root: str) -> DataFrame:
    """Bank deposits announced in the row's month, keyed on the report's company."""
    b = _raw(spark, root, "comp_bank_quarter").select(F.col("gvkey").alias("__b_gvkey"), "dptcq", F.col("rdq").alias("__b_rdq"))
    out = period_join(_report_company(spark, root), b, ["__rep"], ["__b_gvkey"], "date", "__b_rdq",
                      unit="month", salt_null_keys=["permno", "date"])
    return out.select("permno", "date", "gvkey", "rdq", "dptcq")


def join_annual_reports(spark: SparkSession, root: str) -> DataFrame:
    """Annual accounts of the row's calendar year, keyed on the report's company."""
    a = _raw(spark, root, "comp_annual").select(
        F.col("gvkey").alias("__a_gvkey"), F.col("datadate").alias("datadate_annual"),
        F.col("indfmt").alias("indfmt_annual"), F.col("capx").alias("capx_annual"),
    )
    out = period_join(_report_company(spark, root), a, ["__rep"], ["__a_gvkey"], "date", "datadate_annual",
                      unit="year", salt_null_keys=["permno", "date"])
    return out.select("permno", "date", "gvkey", "rdq", "datadate_annual", "indfmt_annual", "capx_annual")


def join_current_industry(spark: SparkSession, root: str) -> DataFrame:
    """The report company's current industry code, with no time condition."""
    s = _raw(spark, root, "comp_current_sic").select(F.col("gvkey").alias("__s_gvkey"), F.col("sic").alias("sicc"))
    out = lookup_join(_report_company(spark, root), s, ["__rep"], ["__s_gvkey"], salt_null_keys=["permno", "date"])
    return out.select("permno", "date", "gvkey", "rdq", "sicc")


# ---- the panel ----------------------------------------------------------------

def merge_panel(spark: SparkSession, root: str) -> DataFrame:
    """The merged monthly panel over the sample window."""
    return P.merge_panel(load_sources(spark, root))


def _clean(spark: SparkSession, root: str, start=schemas.SAMPLE_START, end=schemas.SAMPLE_END, **options) -> DataFrame:
    return P.build_clean_panel(load_sources(spark, root), start, end, **options)


def clean_panel(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned monthly panel with lagged quarterly figures."""
    return _clean(spark, root)


def clean_panel_custom_window(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned panel over a caller-chosen window, here 1990 to 2009."""
    start, end = CUSTOM_WINDOW
    return _clean(spark, root, start, end)


def lag_fundamentals(spark: SparkSession, root: str) -> DataFrame:
    """Quarterly figures of accepted-link rows, shown only after their announcement month."""
    return _clean(spark, root)


def lag_fundamentals_match_year(spark: SparkSession, root: str) -> DataFrame:
    """As :func:`lag_fundamentals`, masking only the announcement month of the same year."""
    return _clean(spark, root, match_year=True)


def lag_fundamentals_gvkey_exempt(spark: SparkSession, root: str) -> DataFrame:
    """As :func:`lag_fundamentals`, with the company key exempt from the mask."""
    return _clean(spark, root, exempt=schemas.MASK_EXEMPT + ("gvkey",))


def lag_fundamentals_all_masked(spark: SparkSession, root: str) -> DataFrame:
    """As :func:`lag_fundamentals`, with every quarterly column masked, dates included."""
    return _clean(spark, root, exempt=())


def drop_helper_columns(spark: SparkSession, root: str) -> DataFrame:
    """Accepted-link merged rows without the listing, link and format helpers."""
    return P.drop_helper_columns(P.accepted_links(merge_panel(spark, root)))


def mask_announcement_month(spark: SparkSession, root: str) -> DataFrame:
    """Accepted-link merged rows with report figures blanked in the announcement month."""
    rows = P.accepted_links(merge_panel(spark, root)).select(
        "permno", "date", "rdq", "datadate", "gvkey", "fyearq", "fqtr", "atq", "niq", "costat"
    )
    return _mask(rows, ["gvkey", "fyearq", "fqtr", "atq", "niq", "costat"])


def panel_cross_section(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned panel's rows on the end date (filtered after the lag)."""
    return filters.filter_on_date(clean_panel(spark, root), schemas.SAMPLE_END)


def identifier_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ticker and CUSIP pairs recorded on the end date."""
    return P.identifier_snapshot(_raw(spark, root, "crsp_hist_codes"))


def identifier_snapshot_any_date(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ticker and CUSIP pairs recorded on a caller-chosen date."""
    return P.identifier_snapshot(_raw(spark, root, "crsp_hist_codes"), CUSTOM_SNAPSHOT_DATE)


def identifier_changes(spark: SparkSession, root: str) -> DataFrame:
    """Identifiers that securities had on only one of the two snapshot dates, from the files that hold these dates."""
    work = scratch_path(spark, "codes")
    ranges.stage_in_ranges(_raw(spark, root, "crsp_hist_codes"), work, "crsp_hist_codes", "date")
    old, new = (ranges.scan_between(spark, work, "crsp_hist_codes", day, day) for day in (CUSTOM_SNAPSHOT_DATE, schemas.SAMPLE_END))
    return diag.identifier_changes(old, new)


def point_in_time_quarterly_panel(spark: SparkSession, root: str) -> DataFrame:
    """Linked price rows with the latest report announced before their month."""
    return timing.point_in_time_quarterly_panel(load_sources(spark, root))


def annual_timing_aligned(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned panel with annual accounts attached once public."""
    return timing.annual_timing_aligned(load_sources(spark, root))


# ---- return and accounts studies -----------------------------------------------

def _stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write an intermediate table that is read several times and open it again."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _security_months(tables) -> DataFrame:
    return _stored(returns.security_months(tables), "security-months")


def panel_returns_by_size(spark: SparkSession, root: str) -> DataFrame:
    """Monthly value-weighted returns by market-capitalisation decile."""
    return returns.returns_by_size(_security_months(load_raw(spark, root)))


def size_value_factors(spark: SparkSession, root: str) -> DataFrame:
    """Monthly market, size and value factor returns, from book equity already announced."""
    tables = load_raw(spark, root)
    valued = returns.with_book_equity(_security_months(tables), tables["comp_quarter"])
    return returns.size_value_factors(_stored(valued, "valued-months"))


def return_predictor_regressions(spark: SparkSession, root: str) -> DataFrame:
    """Whether size, value and momentum predict returns: means of monthly cross-sectional slopes."""
    tables = load_raw(spark, root)
    months = _security_months(tables)
    valued = returns.with_book_equity(months, tables["comp_quarter"])
    return returns.return_predictor_regressions(returns.with_momentum(valued, months))


def rolling_market_beta(spark: SparkSession, root: str) -> DataFrame:
    """Each security's market beta from its last sixty months of returns, for every month."""
    return returns.rolling_market_beta(_security_months(load_raw(spark, root)))


def earnings_surprise_drift(spark: SparkSession, root: str) -> DataFrame:
    """Returns in the six months after earnings announcements, by size of the surprise."""
    tables = load_raw(spark, root)
    months = _security_months(tables)
    events = returns.surprise_events(tables["comp_quarter"], tables["ccm_linking_table"], months)
    return returns.earnings_surprise_drift(_stored(events, "surprises"), months)


def financial_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Monthly valuation, profitability and leverage ratios, from accounts already announced."""
    tables = load_raw(spark, root)
    return ratios.financial_ratios(_security_months(tables), tables["comp_quarter"])


def return_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Forecasts of monthly returns by yearly models, which are kept with the months they serve."""
    tables = load_raw(spark, root)
    months = _security_months(tables)
    inputs = _stored(forecasts.forecast_inputs(months, returns.with_book_equity(months, tables["comp_quarter"])), "forecast-inputs")
    return forecasts.forecast_returns(inputs, _stored(forecasts.fit_yearly_models(spark, inputs), "return-models"))


def quarterly_cash_flows(spark: SparkSession, root: str) -> DataFrame:
    """Single-quarter and trailing-year cash flow items from the year-to-date ones."""
    return accounts.quarterly_cash_flows(_raw(spark, root, "comp_quarter"))


# ---- data checks -------------------------------------------------------------

def bank_rdq_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return diag.bank_rdq_mismatch(_raw(spark, root, "comp_quarter"), _raw(spark, root, "comp_bank_quarter"))


def annual_format_repeats(spark: SparkSession, root: str) -> DataFrame:
    return diag.annual_format_repeats(_raw(spark, root, "comp_annual"))


def lost_reports(spark: SparkSession, root: str) -> DataFrame:
    return diag.lost_reports(load_sources(spark, root))


def identifier_history(spark: SparkSession, root: str) -> DataFrame:
    return diag.identifier_history(_raw(spark, root, "crsp_hist_codes"))


def cusip_ticker_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return diag.cusip_ticker_conflicts(_raw(spark, root, "crsp_hist_codes"))


def unlinked_securities(spark: SparkSession, root: str) -> DataFrame:
    return diag.unlinked_securities(_raw(spark, root, "crsp_headings"), _raw(spark, root, "ccm_linking_table"))


def suggest_missing_links(spark: SparkSession, root: str) -> DataFrame:
    """The companies whose names are most like those of securities without an accepted link."""
    headings = _raw(spark, root, "crsp_headings")
    unlinked = diag.unlinked_securities(headings, _raw(spark, root, "ccm_linking_table")).select("permno")
    securities = headings.select("permno", "hcomnam").join(unlinked, "permno", "left_semi")
    matches = best_name_matches(securities, _raw(spark, root, "comp_current_sic").select("gvkey", "conm"), "hcomnam", "conm")
    return matches.select("permno", "gvkey", "hcomnam", "conm", "score")


def prices_outside_listing(spark: SparkSession, root: str) -> DataFrame:
    return diag.prices_outside_listing(_raw(spark, root, "crsp_monthly"), _raw(spark, root, "crsp_headings"))


def latest_report_per_company(spark: SparkSession, root: str) -> DataFrame:
    return diag.latest_report_per_company(_raw(spark, root, "comp_quarter"))


def late_announcements(spark: SparkSession, root: str) -> DataFrame:
    return diag.late_announcements(_raw(spark, root, "comp_quarter"))


def restated_reports(spark: SparkSession, root: str) -> DataFrame:
    return diag.restated_reports(_raw(spark, root, "comp_quarter"))


def price_key_repeats(spark: SparkSession, root: str) -> DataFrame:
    return diag.price_key_repeats(_raw(spark, root, "crsp_monthly"))


def unlinked_companies(spark: SparkSession, root: str) -> DataFrame:
    return diag.unlinked_companies(_raw(spark, root, "comp_quarter"), _raw(spark, root, "ccm_linking_table"))


def link_overlaps(spark: SparkSession, root: str) -> DataFrame:
    return diag.link_overlaps(_raw(spark, root, "ccm_linking_table"))


def ticker_changes(spark: SparkSession, root: str) -> DataFrame:
    return diag.ticker_changes(_raw(spark, root, "crsp_hist_codes"))


def panel_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return diag.panel_duplicate_keys(merge_panel(spark, root))


def lookahead_annual_rows(spark: SparkSession, root: str) -> DataFrame:
    return diag.lookahead_annual_rows(merge_panel(spark, root))


def unlinked_price_rows(spark: SparkSession, root: str) -> DataFrame:
    return diag.unlinked_price_rows(merge_panel(spark, root))


def announcement_rows(spark: SparkSession, root: str) -> DataFrame:
    return diag.announcement_rows(merge_panel(spark, root))


def panel_coverage_by_month(spark: SparkSession, root: str) -> DataFrame:
    return diag.panel_coverage_by_month(clean_panel(spark, root))


def approx_distinct_securities_by_month(spark: SparkSession, root: str) -> DataFrame:
    return diag.approx_distinct_securities_by_month(_raw(spark, root, "crsp_monthly"))


def approx_return_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return diag.approx_return_quantiles(_raw(spark, root, "crsp_monthly"))


def project_panel(spark: SparkSession, root: str) -> DataFrame:
    """Origin, output name and type of every merged panel column."""
    from tessera.plans.lineage import panel_lineage

    return panel_lineage(spark, merge_panel(spark, root), _raw(spark, root, "crsp_monthly").columns)


# ---- streams -------------------------------------------------------------------

def stream_stage_prices(spark: SparkSession, root: str) -> DataFrame:
    """Stage the monthly price file as a stream; return the staged rows."""
    from tessera.streaming.jobs import stage_price_stream, table_pattern

    work = scratch_path(spark, "price-stream")
    schema = _raw(spark, root, "crsp_monthly").schema
    return stage_price_stream(
        spark, table_pattern(root, "crsp_monthly"), schema, f"{work}/table", f"{work}/checkpoint"
    )


def stream_identifier_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Maintain the end-date identifier snapshot from a stream of dated codes."""
    from tessera.streaming.jobs import identifier_snapshot_stream, table_pattern

    work = scratch_path(spark, "snapshot-stream")
    schema = _raw(spark, root, "crsp_hist_codes").schema
    return identifier_snapshot_stream(
        spark, table_pattern(root, "crsp_hist_codes"), schema, f"{work}/table", f"{work}/checkpoint"
    )


def stream_clean_panel(spark: SparkSession, root: str) -> DataFrame:
    """Maintain the cleaned panel while monthly prices arrive as a stream."""
    from tessera.streaming.jobs import clean_panel_stream, table_pattern

    work = scratch_path(spark, "panel-stream")
    tables = load_sources(spark, root)
    schema = _raw(spark, root, "crsp_monthly").schema
    return clean_panel_stream(
        spark, table_pattern(root, "crsp_monthly"), schema, tables, f"{work}/staged", f"{work}/checkpoint"
    )


def stream_announcement_returns(spark: SparkSession, root: str) -> DataFrame:
    """Returns in and after each announcement's month, prices and reports both arriving as streams."""
    from tessera.streaming.announcements import announcement_returns_stream
    from tessera.streaming.jobs import table_pattern

    work = scratch_path(spark, "announcement-stream")
    sides = []
    for table in ("crsp_monthly", "comp_quarter"):
        sides += [table_pattern(root, table), _raw(spark, root, table).schema]
    return announcement_returns_stream(spark, *sides, _raw(spark, root, "ccm_linking_table"), f"{work}/table", f"{work}/checkpoint")
