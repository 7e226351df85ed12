"""Slices of remote tables, ranks in bands, and accounts attached once public."""

import datetime as dt

from pyspark.sql import functions as F

from tessera import schemas
from tessera.operators.ranking import count_smaller
from tessera.sources import remote


def test_every_row_is_in_exactly_one_slice(spark):
    rows = spark.createDataFrame(
        [(None, None), ("", dt.date(1066, 1, 1)), ("000001", dt.date(1971, 1, 1)), ("50000", dt.date(2000, 2, 29)), ("999999", dt.date(9999, 12, 31)), ("x", dt.date(2018, 12, 31))],
        "gvkey string, date date",
    )
    for column in ("gvkey", "date"):
        for slices in (1, 2, 7):
            conditions = remote.slice_conditions(column, slices)
            assert len(conditions) == slices
            hits = sum(F.coalesce(F.expr(f"({c})"), F.lit(False)).cast("int") for c in conditions)
            assert rows.where(hits != 1).count() == 0


def test_remote_tables_replace_their_staged_copies(spark, sf0001, tmp_path):
    asked = {}
    paths = {".".join(n): f"{sf0001}/{t}.parquet" for t, n in schemas.REMOTE_NAMES.items()}
    read = remote.folder_reader(spark, paths)

    def recording(name, conditions):
        asked[name] = conditions
        return read(name, conditions)

    for slices in (2, 3):
        summary = remote.extract_remote_sources(spark, recording, str(tmp_path), slices).collect()
    assert set(asked) == set(paths) and {len(c) for c in asked.values()} == {3}
    for row in summary:
        assert row["rows"] == spark.read.parquet(paths[row["remote"]]).count()


def test_ranks_in_bands_equal_plain_ranks(spark):
    values = [0.0, -0.0, 1e-300, -1e-300, 1.0, 1.0, 1.05, -2.0, -2.1, -2.1, 1e300, 3.5, 7.25, 0.5]
    rows = spark.createDataFrame([(g, v * (g + 1)) for g in (0, 1) for v in values], "g int, v double")
    for row in count_smaller(rows, "g", "v").collect():
        group = [v * (row["g"] + 1) for v in values]
        assert (row["smaller"], row["total"]) == (sum(v < row["v"] for v in group), len(values))
