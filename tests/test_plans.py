"""Physical plan shape of the panel jobs."""

from tessera.plans import panel as P
from tessera.sources.readers import load_sources


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_price_scan(spark, sf0001):
    merged = P.merge_panel(load_sources(spark, sf0001))
    plan = _plan(merged)
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,1971-01-01), LessThanOrEqual(date,2018-12-31)" in plan
