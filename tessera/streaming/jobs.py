"""Structured Streaming versions of staging, the snapshot and the panel.

Sources are file streams: the Parquet files of a table's folder, or a single
file named by a pattern (:func:`table_pattern` gives one that fits both). Every
query runs with a checkpoint, so a stopped job restarted on the same
checkpoint resumes after the last committed batch: nothing is lost or
repeated. ``available_now`` processes what has landed and stops, which is
how a scheduled refresh runs; leave it off to run continuously.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera import schemas
from tessera.plans.panel import identifier_snapshot
from tessera.plans.refresh import refresh_panel
from tessera.sources import staging
from tessera.sources.readers import nan_to_null


def table_pattern(root: str, table: str) -> str:
    """A path pattern for a stream over a table, whether it is one Parquet file or a folder of part files.

    Spark takes a plain path for a folder; a pattern may match either.
    """
    return f"{root}/{{{table}}}.parquet"


def _reader(spark: SparkSession, schema: StructType, max_files: int | None):
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader


def _run(writer, available_now: bool, timeout_s: float | None):
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        if timeout_s is None:
            query.awaitTermination()
        elif not query.awaitTermination(timeout_s):
            query.stop()
            raise TimeoutError(f"the stream did not finish within {timeout_s} s; rerun it on the same checkpoint to go on")
    return query


def stage_price_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    timeout_s: float | None = None,
) -> DataFrame:
    """Append arriving price rows, NaN turned into NULL, to a staged table.

    The file sink records each committed batch in its metadata log, so a
    batch replayed after a restart is never written twice, and readers of
    ``table_path`` see only committed batches. Returns the staged table.
    """
    reader = _reader(spark, schema, max_files_per_trigger)
    rows = nan_to_null(reader.parquet(source))
    writer = rows.writeStream.format("parquet").option("path", table_path).option("checkpointLocation", checkpoint)
    _run(writer.outputMode("append"), available_now, timeout_s)
    return spark.read.schema(nan_to_null(spark.createDataFrame([], schema)).schema).parquet(table_path)


def identifier_snapshot_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    table_path: str,
    checkpoint: str,
    day: dt.date = schemas.SNAPSHOT_DATE,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    timeout_s: float | None = None,
) -> DataFrame:
    """Maintain the distinct (ticker, cusip, date) snapshot of ``day`` from a code stream.

    Streaming de-duplication keeps the triples already emitted in the
    checkpointed state store, so a row delivered again, in the same batch
    or a later one, adds nothing. The state holds one entry per distinct
    triple of a single day.
    """
    reader = _reader(spark, schema, max_files_per_trigger)
    snap = identifier_snapshot(reader.parquet(source), day)
    writer = snap.writeStream.format("parquet").option("path", table_path).option("checkpointLocation", checkpoint)
    _run(writer.outputMode("append"), available_now, timeout_s)
    return spark.read.parquet(table_path)


def clean_panel_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    fixed_tables: Mapping[str, DataFrame],
    stage_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    timeout_s: float | None = None,
) -> DataFrame:
    """Keep the cleaned panel current while price rows arrive.

    Each micro-batch is staged as its own committed table version
    (``prices-batch-<id>``; a replayed batch whose version is committed is
    skipped), then the panel rows of the securities in the batch are
    rebuilt from all staged prices and the fixed tables, merged into the
    current panel and published as its next version. Other securities'
    rows are unchanged, since the panel is built security by security.
    Returns the current panel.
    """
    reader = _reader(spark, schema, max_files_per_trigger)
    stream = nan_to_null(reader.parquet(source))
    price_schema = nan_to_null(spark.createDataFrame([], schema)).schema

    def staged_prices() -> DataFrame:
        paths = []
        for name in batch_tables():
            cur = staging.current_version(spark, stage_root, name)
            if cur is not None:
                paths.append(cur[0])
        return spark.read.schema(price_schema).parquet(*paths) if paths else spark.createDataFrame([], price_schema)

    def batch_tables() -> list[str]:
        fs_root = f"{stage_root.rstrip('/')}"
        names = []
        fs, p = staging._jvm_fs(spark, fs_root)
        if fs.exists(p):
            for st in fs.listStatus(p):
                n = st.getPath().getName()
                if n.startswith("prices-batch-"):
                    names.append(n)
        return sorted(names)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        name = f"prices-batch-{batch_id:012d}"
        if staging.current_version(spark, stage_root, name) is None:
            staging.stage_table(batch, stage_root, name)
        new_rows = staging.scan_table(spark, stage_root, name)
        prices = staged_prices()
        tables = {**fixed_tables, "crsp_monthly": prices}
        cur = staging.current_version(spark, stage_root, "clean_panel")
        if cur is not None and cur[1].get("through_batch", -1) >= batch_id:
            return
        stored = staging.scan_table(spark, stage_root, "clean_panel") if cur is not None else None
        panel = refresh_panel(stored, tables, new_rows, None)
        staging.stage_table(panel, stage_root, "clean_panel", {"through_batch": batch_id})

    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    _run(writer, available_now, timeout_s)
    return staging.scan_table(spark, stage_root, "clean_panel")
