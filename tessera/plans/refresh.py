"""Incremental refresh of a stored cleaned panel."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.plans.panel import build_clean_panel


def affected_securities(
    links: DataFrame, new_prices: DataFrame | None, new_reports: DataFrame | None
) -> DataFrame:
    """Securities whose panel rows may change: new prices, or a new report of a linked company."""
    parts = []
    if new_prices is not None:
        parts.append(new_prices.select(F.col("permno").alias("__affected")))
    if new_reports is not None:
        companies = new_reports.select(F.col("gvkey").alias("__company")).distinct()
        parts.append(
            links.join(companies, F.col("gvkey") == F.col("__company"), "left_semi")
            .where(F.col("lpermno").isNotNull())
            .select(F.col("lpermno").alias("__affected"))
        )
    if not parts:
        raise ValueError("nothing new to refresh")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def refresh_panel(
    stored: DataFrame | None,
    tables: Mapping[str, DataFrame],
    new_prices: DataFrame | None,
    new_reports: DataFrame | None,
    **clean_options,
) -> DataFrame:
    """The cleaned panel over ``tables`` (already holding the new rows), built incrementally.

    Every panel row derives from one price row and is lagged within its
    security, so only securities with new price rows, or linked to a
    company with a new report, can change. Their rows are rebuilt from the
    updated tables (the price scan is restricted to them) and replace
    their old rows in ``stored``; all other stored rows are kept as they
    are. Equal to a full rebuild over ``tables``. The affected securities, one
    number each, are broadcast, so that the wide stored rows aren't shuffled.
    """
    affected = F.broadcast(affected_securities(tables["ccm_linking_table"], new_prices, new_reports))
    prices = tables["crsp_monthly"].join(affected, F.col("permno") == F.col("__affected"), "left_semi")
    rebuilt = build_clean_panel({**tables, "crsp_monthly": prices}, **clean_options)
    if stored is None:
        return rebuilt
    kept = stored.join(affected, F.col("permno") == F.col("__affected"), "left_anti")
    return kept.unionByName(rebuilt)
