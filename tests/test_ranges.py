"""Ranges of even size, tables opened in part, differences of versions, and filling in segments."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.operators.fill import forward_fill
from tessera.sources import ranges, remote, staging


def _days(spark, counts):
    """One row per day and repetition, with a number that tells the rows apart."""
    rows = [(dt.date(2000, 1, 1) + dt.timedelta(days=d), i, None if i % 3 else float(d)) for d, n in enumerate(counts) for i in range(n)]
    return spark.createDataFrame(rows, "date date, number int, value double")


def test_slices_of_skewed_keys_are_of_even_size(spark):
    # Row counts that halve from day to day spread over decades of dates.
    days = spark.range(20_000).select(F.date_add(F.lit(dt.date(1962, 1, 1)), F.floor(F.pow(F.col("id") / 20_000, 6) * 20_000).cast("int")).alias("date"))
    days = days.where("date > '1962-03-01'")
    keys = spark.range(5_000).select(F.lpad(F.floor(F.pow(F.col("id") / 5_000, 4) * 90_000).cast("string"), 6, "0").alias("gvkey")).where("gvkey > '000100'")
    for table, column in ((days, "date"), (keys, "gvkey")):
        conditions = remote.conditions_between(column, ranges.even_bounds(table, 8))
        sizes = [table.where(c).count() for c in conditions]
        assert len(sizes) == 8 and sum(sizes) == table.count()
        assert max(sizes) <= 2 * sum(sizes) / len(sizes)


def test_bounds_of_odd_columns(spark):
    empty = spark.createDataFrame([], "date date")
    assert ranges.even_bounds(empty, 5) == []
    one = spark.createDataFrame([("000007",)] * 9 + [(None,), ("x",)], "gvkey string")
    assert ranges.even_bounds(one, 5) == ["000007"] and ranges.even_bounds(one, 1) == []
    with pytest.raises(TypeError):
        ranges.even_bounds(spark.createDataFrame([(1.5,)], "x double"), 2)


def test_only_files_that_can_hold_the_dates_are_opened(spark, tmp_path):
    table = _days(spark, [5] * 60).unionAll(spark.createDataFrame([(None, 1, None)], "date date, number int, value double"))
    ranges.stage_in_ranges(table, str(tmp_path), "days", "date", 10)
    day = dt.date(2000, 1, 20)
    found = ranges.scan_between(spark, str(tmp_path), "days", day, day)
    everything = staging.scan_table(spark, str(tmp_path), "days")
    assert everything.count() == 301 and found.columns == table.columns
    assert sorted(r["number"] for r in found.collect()) == [0, 1, 2, 3, 4]
    folders = {f.rsplit("/", 2)[1] for f in found.inputFiles()}
    assert len(folders) == 1 and len({f.rsplit("/", 2)[1] for f in everything.inputFiles()}) == 10
    before = dt.date(1990, 1, 1)
    assert ranges.scan_between(spark, str(tmp_path), "days", before, before).count() == 0


def test_differences_are_those_of_whole_tables_from_changed_ranges_only(spark, tmp_path):
    old = _days(spark, [4] * 40).unionAll(_days(spark, [2]))
    changed = dt.date(2000, 1, 3)
    nan = F.when((F.col("date") == changed) & (F.col("number") == 1), F.lit(float("nan"))).otherwise(F.col("value"))
    new = old.withColumn("value", nan).where("NOT (date = '2000-01-01' AND number = 0)")
    new = new.unionAll(spark.createDataFrame([(None, None, None)] * 2, "date date, number int, value double"))
    for table in (old, new):
        ranges.stage_in_ranges(table, str(tmp_path), "days", "date", 8)
    versions = staging.list_versions(spark, str(tmp_path), "days")
    found = ranges.version_differences(spark, *versions)
    for change, expected in (("added", new.exceptAll(old)), ("removed", old.exceptAll(new))):
        rows = found.where(F.col("change") == change).select(*old.columns, F.explode(F.sequence(F.lit(1), F.col("times").cast("int")))).drop("col")
        assert expected.count() and sorted(map(str, rows.collect())) == sorted(map(str, expected.collect()))
    assert ranges.changed_ranges(versions[0][1], versions[1][1]) == [0]
    assert all("staged_range=0/" in f for f in found.inputFiles())
    assert ranges.version_differences(spark, versions[1], versions[1]).count() == 0


def test_a_value_that_moves_to_another_column_is_a_difference(spark, tmp_path):
    for row in ((1, None, 5), (1, 5, None)):
        ranges.stage_in_ranges(spark.createDataFrame([row], "id int, a int, b int"), str(tmp_path), "t", "id", 4)
    assert ranges.version_differences(spark, *staging.list_versions(spark, str(tmp_path), "t")).count() == 2


def test_filling_in_segments_changes_no_result(spark):
    rows = [(g, d and dt.date(1999 + d % 4, 1 + d % 12, 1), n, "x" * (n % 3) if n % 4 == 0 else None, float(n) if n % 5 == 0 else None)
            for g in (None, 1, 2) for d in (None, *range(1, 30)) for n in range(d or 2, (d or 2) + 3)]
    table = spark.createDataFrame(rows, "g int, date date, n int, a string, b double")
    plain, parted = (forward_fill(table, ["g"], ["date", "n"], ["a", "b"], segment=s) for s in (None, F.year))
    assert plain.count() == parted.count() == len(rows)
    assert plain.exceptAll(parted).count() == 0
