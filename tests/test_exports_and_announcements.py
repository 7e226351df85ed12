"""Exports that replace older ones, and a stream of prices joined with a stream of reports; rows are made up."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tessera import jobs
from tessera.sources import export
from tessera.sources.export import ExportFolder, read_csv
from tessera.streaming.announcements import announcement_returns_stream

D = dt.date
SNAPSHOT = "ticker string, cusip string, date date"


def test_a_new_export_replaces_only_what_the_same_run_wrote(spark, tmp_path, monkeypatch):
    first = spark.createDataFrame([('a"b', "1,\n2", D(2000, 1, 1))], SNAPSHOT)
    second = spark.createDataFrame([(None, "3", D(2001, 1, 1)), ("", "4", D(2002, 1, 1))], SNAPSHOT)
    earlier = ExportFolder(spark, f"{tmp_path}/old").write("identifiers", first)
    exports = ExportFolder(spark, str(tmp_path))
    old = exports.write("identifiers", first)
    assert [tuple(r) for r in exports.read("identifiers").collect()] == [tuple(first.first())]

    def stop(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(export, "export_csv", stop)
        with pytest.raises(OSError):
            exports.write("identifiers", second)
    assert os.path.exists(f"{old}/_SUCCESS")

    new = exports.write("identifiers", second)
    assert (os.path.exists(old), os.path.exists(new), os.path.exists(earlier)) == (False, True, True)
    assert [tuple(r) for r in exports.summary().collect()] == [("identifiers", 2, 3, D(2001, 1, 1), D(2002, 1, 1))]
    assert read_csv(spark, new, second.schema).exceptAll(second).count() == 0


def test_both_exports_are_replaced_by_the_later_window(spark, sf0001):
    found = {r["export"]: tuple(r)[1:] for r in jobs.replace_exports(spark, sf0001).collect()}
    panel = jobs.clean_panel(spark, sf0001).agg(F.count("*"), F.min("date"), F.max("date")).first()
    names = jobs.identifier_snapshot(spark, sf0001).count()
    last = D(2018, 12, 31)
    assert found == {"panel": (panel[0], 89, *panel[1:]), "identifiers": (names, 3, last if names else None, last if names else None)}


def test_pairs_appear_whichever_side_comes_first(spark, tmp_path):
    prices = "permno long, date date, ret double, prc double"
    reports = "gvkey string, datadate date, rdq date, atq double"
    links = spark.createDataFrame(
        [("g", 1, None, None, "LC"), ("g", 1, None, D(2001, 2, 15), "LU"), ("h", 1, None, None, "LX"), ("g", 2, D(2001, 3, 1), None, "LS")],
        "gvkey string, lpermno long, linkdt date, linkenddt date, linktype string",
    )
    quarter, told = D(2000, 12, 31), D(2001, 1, 20)
    batches = [
        ("prices", [(1, D(2001, 1, 31), 0.1, 1.0), (1, D(2001, 3, 30), 0.3, 1.0), (1, D(2001, 2, 28), float("nan"), 1.0)]),
        ("reports", [("g", quarter, told, 5.0), ("h", quarter, told, 5.0), ("g", quarter, None, 5.0)]),
        ("prices", [(1, D(2001, 2, 28), 0.2, 1.0), (1, D(2001, 2, 28), 0.2, 2.0), (1, D(2001, 1, 31), 0.1, 1.0), (2, D(2001, 2, 28), 0.9, 1.0)]),
        ("reports", [("g", quarter, told, 6.0), ("g", quarter, D(2001, 3, 1), 5.0)]),
        ("prices", [(1, D(2001, 2, 28), 0.25, 1.0), (2, D(2001, 4, 30), 0.4, 1.0)]),
    ]
    shapes = {"prices": spark.createDataFrame([], prices).schema, "reports": spark.createDataFrame([], reports).schema}
    for kind in shapes:
        (tmp_path / kind).mkdir()
    first = {("g", quarter, told, 1, D(2001, 1, 31), 0.1, 0)}
    second = first | {("g", quarter, told, 1, D(2001, 2, 28), 0.2, 1)}
    late = ("g", quarter, D(2001, 3, 1))
    third = second | {(*late, 1, D(2001, 3, 30), 0.3, 0)}
    wanted = [set(), first, second, third, third | {("g", quarter, told, 1, D(2001, 2, 28), 0.25, 1), (*late, 2, D(2001, 4, 30), 0.4, 1)}]
    # Each run stops when it has read all that is there, and the next goes on from its checkpoint.
    for i, ((kind, rows), want) in enumerate(zip(batches, wanted, strict=True)):
        spark.createDataFrame(rows, shapes[kind]).coalesce(1).write.parquet(f"{tmp_path}/{kind}/{i}")
        sources = [x for k in ("prices", "reports") for x in (f"{tmp_path}/{k}/*", shapes[k])]
        if i:
            found = announcement_returns_stream(spark, *sources, links, f"{tmp_path}/table", f"{tmp_path}/checkpoint").collect()
            assert len(found) == len(want) and {tuple(r) for r in found} == want
