"""Compressed exports hold the same rows as plain ones."""

from __future__ import annotations

import datetime as dt
import gzip
from pathlib import Path

from tessera.sources.export import ExportFolder


def test_compressed_exports_are_csv_with_a_header_and_read_back(spark, tmp_path):
    rows = spark.createDataFrame([('a"b', "1,\n2", dt.date(2000, 1, 1)), (None, "", dt.date(2001, 1, 1))], "ticker string, cusip string, date date")
    exports = ExportFolder(spark, str(tmp_path), compression="gzip")
    path = exports.write("identifiers", rows)
    assert sorted(exports.read("identifiers").collect(), key=str) == sorted(rows.collect(), key=str)
    parts = list(Path(path).glob("part-*"))
    assert parts and all(gzip.open(p, "rt").readline() == "ticker,cusip,date\n" for p in parts)
