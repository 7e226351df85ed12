"""The panel's wide figures travel once, not with every row that shows them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tessera.operators.fill import lag_fundamentals


def test_equal_figures_of_a_security_and_year_are_sent_once(spark):
    rows = [(1, dt.date(2001, m, 28), dt.date(2001, 1, 15) if m == 1 else None, 5.0 if m == 1 else None, "A") for m in range(1, 13)]
    panel = spark.createDataFrame(rows * 3, "permno bigint, date date, rdq date, atq double, gvkey string")
    seen = []

    def count_rows(figures):
        seen.append(figures.count())
        return figures.withColumn("year", F.year("year_start"))

    out = lag_fundamentals(panel, ["rdq", "atq", "gvkey"], exempt=("rdq", "gvkey"), extend=count_rows).collect()
    assert len(out) == 36 and {r["year"] for r in out} == {2001}
    # The figures are hidden in the announcement month only.
    assert {(r["date"].month == 1, r["atq"], r["rdq"]) for r in out} == {(True, None, dt.date(2001, 1, 15)), (False, 5.0, dt.date(2001, 1, 15))}
    assert seen == [2]
