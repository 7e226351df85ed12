"""The announcement timing on hand-traced rows.

Input is a panel after the joins and the link filter; expected values were
traced by hand from the timing rule (fill, mask the announcement month,
fill again).
"""

import datetime as dt

from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType

from tessera.operators.fill import lag_fundamentals

D = dt.date
# permno, date, gvkey, rdq, atq, niq -> out_gvkey, out_rdq, out_atq, out_niq
CASES = [
    (1, D(2000, 1, 31), "A", None, None, None, "A", None, None, None),
    (1, D(2000, 2, 29), "A", D(2000, 2, 10), 100.0, 10.0, "A", D(2000, 2, 10), None, None),
    (1, D(2000, 3, 31), "A", None, None, None, "A", D(2000, 2, 10), 100.0, 10.0),
    (1, D(2000, 5, 31), "A", D(2000, 5, 9), 110.0, None, "A", D(2000, 5, 9), 100.0, 10.0),
    (1, D(2000, 6, 30), "A", None, None, None, "A", D(2000, 5, 9), 110.0, 10.0),
    (2, D(2000, 1, 31), "B", D(2000, 1, 20), 200.0, 20.0, None, D(2000, 1, 20), None, None),
    (2, D(2000, 2, 29), "B", D(2000, 2, 15), 210.0, 21.0, None, D(2000, 2, 15), None, None),
    (2, D(2000, 3, 31), "B", None, None, None, "B", D(2000, 2, 15), 210.0, 21.0),
    (3, D(2000, 1, 31), "C", D(2000, 1, 10), 300.0, 30.0, None, D(2000, 1, 10), None, None),
    (3, D(2000, 2, 29), "C", None, None, None, "C", D(2000, 1, 10), 300.0, 30.0),
    (3, D(2000, 4, 30), "C", D(2000, 4, 12), 310.0, 31.0, "C", D(2000, 4, 12), 300.0, 30.0),
    (3, D(2001, 4, 30), "C", None, None, None, "C", D(2000, 4, 12), 300.0, 30.0),
    (3, D(2001, 5, 31), "C", None, None, None, "C", D(2000, 4, 12), 310.0, 31.0),
    (4, D(2000, 1, 31), "D", D(2000, 1, 10), 400.0, 40.0, None, D(2000, 1, 10), None, None),
    (4, D(2000, 2, 29), "D", None, None, None, "D", D(2000, 1, 10), 400.0, 40.0),
    (4, D(2000, 3, 31), "E", None, None, None, "E", D(2000, 1, 10), 400.0, 40.0),
    (4, D(2000, 4, 30), "F", D(2000, 4, 5), 600.0, 60.0, "E", D(2000, 4, 5), 400.0, 40.0),
    (4, D(2000, 5, 31), "F", None, None, None, "F", D(2000, 4, 5), 600.0, 60.0),
    (5, D(2000, 1, 31), "G", None, None, None, "G", None, None, None),
    (5, D(2000, 2, 29), "G", D(2000, 2, 3), 500.0, 50.0, "G", D(2000, 2, 3), None, None),
    (5, D(2000, 2, 29), "G", D(2000, 2, 25), 510.0, None, "G", D(2000, 2, 25), None, None),
    (5, D(2000, 3, 31), "G", None, None, None, "G", D(2000, 2, 25), 510.0, 50.0),
]

SCHEMA = StructType(
    [
        StructField("permno", LongType()),
        StructField("date", DateType()),
        StructField("gvkey", StringType()),
        StructField("rdq", DateType()),
        StructField("atq", DoubleType()),
        StructField("niq", DoubleType()),
    ]
)


def test_golden_timing(spark):
    rows = [c[:6] for c in CASES]
    # Shuffle the input order: the result must not depend on it.
    df = spark.createDataFrame(rows[::-1], SCHEMA).repartition(3)
    out = lag_fundamentals(df, ["rdq", "atq", "niq", "gvkey"])
    got = sorted(
        (r.permno, r.date, r.gvkey, r.rdq, r.atq, r.niq, r.date == r.date) for r in out.collect()
    )
    expected = sorted((c[0], c[1], c[6], c[7], c[8], c[9], True) for c in CASES)
    assert [g[:6] for g in got] == [e[:6] for e in expected]


def test_year_aware_mask_changes_anniversary(spark):
    df = spark.createDataFrame([c[:6] for c in CASES if c[0] == 3], SCHEMA)
    out = lag_fundamentals(df, ["rdq", "atq", "niq", "gvkey"], match_year=True)
    anniversary = [r for r in out.collect() if r.date == D(2001, 4, 30)][0]
    assert anniversary.atq == 310.0 and anniversary.niq == 31.0


def test_gvkey_exempt_keeps_company(spark):
    df = spark.createDataFrame([c[:6] for c in CASES if c[0] == 2], SCHEMA)
    out = lag_fundamentals(df, ["rdq", "atq", "niq", "gvkey"], exempt=("rdq", "datadate", "gvkey"))
    assert {r.gvkey for r in out.collect()} == {"B"}
