"""What the lag of the cleaned panel reads."""

from __future__ import annotations

from tessera.plans.panel import lag_inputs
from tessera.sources.readers import load_sources


def test_repeated_prices_do_not_repeat_the_reports_they_match(spark, sf0001):
    tables = load_sources(spark, sf0001)
    prices = tables["crsp_monthly"]
    assert lag_inputs({**tables, "crsp_monthly": prices.union(prices)}).count() == lag_inputs(tables).count() > 0
