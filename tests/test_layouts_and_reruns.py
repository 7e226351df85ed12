"""Jobs over tables stored as one file or as a folder of part files, and jobs that run again."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tessera import jobs
from tessera.plans.build import build_datasets
from tessera.sources import export
from tessera.sources.ingest import rejection_reason
from tessera.sources.readers import load_raw
from tessera.streaming import jobs as streaming


@pytest.fixture(scope="module")
def part_files(spark, sf0001, tmp_path_factory) -> str:
    """The smallest tables, two of them as folders of part files."""
    root = tmp_path_factory.mktemp("tables")
    for name in os.listdir(sf0001):
        if name in ("crsp_monthly.parquet", "crsp_hist_codes.parquet"):
            spark.read.parquet(f"{sf0001}/{name}").repartition(3).write.parquet(str(root / name))
        else:
            os.symlink(f"{sf0001}/{name}", root / name)
    return str(root)


def same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_streams_read_whole_tables_in_either_layout(spark, sf0001, part_files):
    prices = spark.read.parquet(f"{sf0001}/crsp_monthly.parquet").count()
    codes = jobs.identifier_snapshot(spark, sf0001)
    for root in (sf0001, part_files):
        assert jobs.stream_stage_prices(spark, root).count() == prices > 0
        assert same_rows(jobs.stream_identifier_snapshot(spark, root).select(codes.columns), codes)


def test_panel_stream_equals_batch_on_part_files(spark, sf0001, part_files):
    panel = jobs.clean_panel(spark, sf0001)
    assert same_rows(jobs.stream_clean_panel(spark, part_files).select(panel.columns), panel)


def test_stream_that_runs_out_of_time_fails(spark, sf0001, tmp_path):
    schema = spark.read.parquet(f"{sf0001}/crsp_monthly.parquet").schema
    source = streaming.table_pattern(sf0001, "crsp_monthly")
    with pytest.raises(TimeoutError):
        streaming.stage_price_stream(spark, source, schema, str(tmp_path / "t"), str(tmp_path / "c"), timeout_s=0.001)


def test_build_runs_again_and_in_parts(spark, sf0001, tmp_path):
    raw, out = load_raw(spark, sf0001), str(tmp_path)
    runs = [build_datasets(spark, raw, out, build_panel=False).collect() for _ in range(2)]
    assert runs[0][0]["rows"] == runs[1][0]["rows"] == jobs.identifier_snapshot(spark, sf0001).count()
    assert runs[0][0]["path"] < runs[1][0]["path"]
    staged = build_datasets(spark, raw, out, stage=True, build_panel=False, build_snapshot=False)
    assert {r["export"] for r in staged.collect()} == set(raw)
    with pytest.raises(ValueError):
        build_datasets(spark, raw, out, build_panel=False, build_snapshot=False)


def test_csv_keeps_line_breaks(spark, tmp_path):
    rows = spark.createDataFrame([("a\nb", 1), ('"\r\n,', 2), ("\n", 3), (None, 4)], "name string, k int")
    assert same_rows(export.read_csv(spark, export.export_csv(rows, str(tmp_path / "out")), rows.schema), rows)


def test_a_large_year_is_written_by_several_tasks(spark, tmp_path):
    rows = spark.range(400_000).select("id", F.rand(1).alias("x"), F.lit(dt.date(2001, 5, 31)).alias("date"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "1m")
    try:
        path = export.write_partitioned_by_year(rows.repartition(8), str(tmp_path / "years"))
    finally:
        spark.conf.unset(size)
    assert len([f for f in os.listdir(f"{path}/year=2001") if f.endswith(".parquet")]) > 1
    assert spark.read.parquet(path).count() == 400_000


def test_each_validation_rule_rejects_its_row(spark):
    # Made-up links: one bad row per rule, and open ends that must stay.
    day = dt.date(2000, 1, 31)
    links = [
        ("000001", "LC", day, dt.date(9999, 12, 31), None),
        ("000001", "LC", None, None, None),
        (None, "LC", day, day, "missing_gvkey"),
        ("000001", None, day, day, "missing_linktype"),
        ("12", "LC", day, day, "malformed_gvkey"),
        ("000001", "LC", dt.date(1066, 10, 14), day, "implausible_linkdt"),
        ("000001", "LC", day, dt.date(1999, 1, 1), "reversed_interval"),
    ]
    table = spark.createDataFrame(links, "gvkey string, linktype string, linkdt date, linkenddt date, want string")
    found = table.select("want", rejection_reason(table.drop("want"), "ccm_linking_table").alias("got"))
    assert found.filter("NOT want <=> got").collect() == []
