"""Round trips: staging, CSV export, partitioned writes, JDBC extracts, ingest."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from tessera.sources import export, ingest, staging
from tessera.sources.readers import MissingColumnError, read_jdbc, read_table


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_stage_replaces_and_never_doubles(spark, tmp_path):
    root = str(tmp_path / "stage")
    a = spark.createDataFrame([(1, "007"), (1, "007"), (2, None)], "k bigint, cusip string")
    b = spark.createDataFrame([(3, "x")], "k bigint, cusip string")
    staging.stage_table(a, root, "t")
    staging.stage_table(a, root, "t")
    assert _rows(staging.scan_table(spark, root, "t")) == _rows(a)
    staging.stage_table(b, root, "t")
    assert _rows(staging.scan_table(spark, root, "t")) == [(3, "x")]
    assert len(staging.stale_versions(spark, root, "t")) == 2


def test_uncommitted_version_is_invisible(spark, tmp_path):
    root = str(tmp_path / "stage")
    good = spark.createDataFrame([(1,)], "k bigint")
    staging.stage_table(good, root, "t")
    # Made-up leftover of a job stopped before committing: data files, no manifest.
    spark.createDataFrame([(9,), (9,)], "k bigint").write.parquet(f"{root}/t/version-99999999999999999999-stopped")
    assert _rows(staging.scan_table(spark, root, "t")) == [(1,)]
    assert staging.unfinished_versions(spark, root, "t") == [f"{root}/t/version-99999999999999999999-stopped"]


def test_csv_round_trip_keeps_text(spark, tmp_path):
    df = spark.createDataFrame(
        [("00012345", ' say "hi" ', dt.date(2018, 12, 31), 1.5), (None, "", dt.date(2000, 1, 31), None), ("0", "a,b", None, -2.0)],
        "cusip string, name string, date date, x double",
    )
    path = export.export_csv(df, str(tmp_path / "out"))
    back = export.read_csv(spark, path, df.schema)
    assert _rows(back) == _rows(df)
    header = open([os.path.join(path, f) for f in sorted(os.listdir(path)) if f.endswith(".csv")][0]).readline()
    assert header.strip() == "cusip,name,date,x"


def test_partitioned_write_by_year(spark, tmp_path):
    df = spark.createDataFrame([(1, dt.date(2000, 1, 31)), (2, dt.date(2001, 5, 31))], "k int, date date")
    path = export.write_partitioned_by_year(df, str(tmp_path / "p"))
    assert sorted(os.listdir(path))[-2:] == ["year=2000", "year=2001"]
    back = spark.read.parquet(path).where(F.col("year") == 2001)
    assert [r.k for r in back.collect()] == [2]


def test_jdbc_parallel_ranges_lose_nothing(spark):
    url = f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true"
    data = spark.createDataFrame([(i, f"{i:06d}") for i in range(1, 101)] + [(None, "nokey")], "id bigint, gvkey string")
    data.write.format("jdbc").option("url", url).option("dbtable", "LINKS").option(
        "driver", "org.apache.derby.iapi.jdbc.AutoloadedDriver"
    ).save()
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    back = read_jdbc(spark, url, "LINKS", ["GVKEY", "ID"], "ID", 10, 60, 7, props)
    assert back.rdd.getNumPartitions() == 7
    assert sorted((r.GVKEY for r in back.collect())) == sorted(r.gvkey for r in data.collect())


def test_ingest_fails_on_missing_column(spark, tmp_path):
    heads = spark.createDataFrame([(1, 10)], "permno bigint, hshrcd int")
    with pytest.raises(MissingColumnError):
        ingest.ingest_sources(spark, {"crsp_headings": heads}, str(tmp_path / "s"))


def test_ingest_nan_to_null_and_rerun_skips(spark, tmp_path, sf0001):
    raw = {"comp_bank_quarter": read_table(spark, sf0001, "comp_bank_quarter")}
    bank = raw["comp_bank_quarter"].withColumn("dptcq", F.lit(float("nan")))
    root = str(tmp_path / "s")
    prints = {"comp_bank_quarter": ["made-up fingerprint for the test"]}
    first = ingest.ingest_sources(spark, {"comp_bank_quarter": bank}, root, fingerprints=prints).collect()
    staged = staging.scan_table(spark, root, "comp_bank_quarter")
    assert staged.columns == ["gvkey", "dptcq", "rdq"]
    assert staged.where(F.col("dptcq").isNotNull()).count() == 0
    ingest.ingest_sources(spark, {"comp_bank_quarter": bank}, root, fingerprints=prints)
    assert len(staging.list_versions(spark, root, "comp_bank_quarter")) == 1
    assert first[0]["rows"] == bank.count()


class _Context:
    def __init__(self, master):
        self.master = master
        self.folder = None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder

    def getConf(self):
        return {}


class _Conf:
    def get(self, key, default=None):
        return default


class _Session:
    def __init__(self, master):
        self.sparkContext = _Context(master)
        self.conf = _Conf()


def test_work_area_needs_a_shared_folder_on_a_cluster():
    from tessera.session import checkpoint_root

    with pytest.raises(RuntimeError):
        checkpoint_root(_Session("spark://cluster:7077"))
    local = _Session("local[2]")
    assert checkpoint_root(local) == local.sparkContext.folder
    shared = _Session("yarn")
    shared.sparkContext.folder = "hdfs://shared/checkpoints/"
    assert checkpoint_root(shared) == "hdfs://shared/checkpoints"
