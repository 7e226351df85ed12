"""Staged tables: named Parquet datasets replaced atomically.

A staged table ``name`` under ``root`` is a folder of versions,
``root/name/version-<time>-<id>/``. A version is written in full by one
Spark job and only then committed by writing its small manifest
(``_MANIFEST.json``, ignored by Parquet readers). Readers open the newest
committed version, so they never see a half-written table, and a version
left by a stopped job simply stays uncommitted: the next staging run writes
a fresh version and commits it. Nothing is deleted; superseded versions
can be listed with :func:`stale_versions` and removed by an operator.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

MANIFEST = "_MANIFEST.json"
_PREFIX = "version-"


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _jvm_fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _jvm_fs(spark, path)
    tmp = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path + f".{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, p):
        raise OSError(f"could not commit {path}")


def list_versions(spark: SparkSession, root: str, name: str) -> list[tuple[str, dict | None]]:
    """All versions of a staged table, oldest first, with their manifest if committed."""
    base = f"{root.rstrip('/')}/{name}"
    fs, p = _jvm_fs(spark, base)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        child = status.getPath().getName()
        if not status.isDirectory() or not child.startswith(_PREFIX):
            continue
        text = _read_text(spark, f"{base}/{child}/{MANIFEST}")
        manifest = None
        if text:
            try:
                manifest = json.loads(text)
            except ValueError:
                manifest = None
        out.append((f"{base}/{child}", manifest))
    return sorted(out)


def current_version(spark: SparkSession, root: str, name: str) -> tuple[str, dict] | None:
    """Path and manifest of the newest committed version, or None."""
    committed = [(path, m) for path, m in list_versions(spark, root, name) if m is not None]
    return committed[-1] if committed else None


def unfinished_versions(spark: SparkSession, root: str, name: str) -> list[str]:
    """Versions left uncommitted, e.g. by a job stopped while writing."""
    return [path for path, m in list_versions(spark, root, name) if m is None]


def stale_versions(spark: SparkSession, root: str, name: str) -> list[str]:
    """Versions no reader will open again: uncommitted or superseded."""
    cur = current_version(spark, root, name)
    return [path for path, _ in list_versions(spark, root, name) if cur is None or path != cur[0]]


def stage_table(
    df: DataFrame,
    root: str,
    name: str,
    metadata: Mapping[str, object] | None = None,
    partition_by: Sequence[str] = (),
    summarize: Callable[[DataFrame], Mapping[str, object]] | None = None,
) -> str:
    """Store ``df`` as the new current version of table ``name``; returns its path.

    The data is written by one Spark job into a fresh version folder; the
    manifest written afterwards commits it, replacing the previous version
    for every later reader. ``metadata`` (e.g. a source fingerprint) is kept
    in the manifest, and so is what ``summarize`` makes of the written table
    before it is committed.
    """
    version = f"{_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"
    path = f"{root.rstrip('/')}/{name}/{version}"
    df.write.mode("errorifexists").parquet(path, partitionBy=list(partition_by) or None)
    summary = summarize(df.sparkSession.read.parquet(path)) if summarize else {}
    manifest = {
        "table": name,
        "version": version,
        "columns": [[f.name, f.dataType.simpleString()] for f in df.schema.fields],
        **(dict(metadata) if metadata else {}),
        **summary,
    }
    _write_text(df.sparkSession, f"{path}/{MANIFEST}", json.dumps(manifest, sort_keys=True))
    return path


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Open the current committed version of a staged table lazily."""
    cur = current_version(spark, root, name)
    if cur is None:
        raise FileNotFoundError(f"no committed version of table {name!r} under {root}")
    return spark.read.parquet(cur[0])


def file_fingerprint(spark: SparkSession, df: DataFrame) -> list[list[object]]:
    """Input files of a file-based DataFrame with their sizes and modification times."""
    out = []
    for f in sorted(df.inputFiles()):
        fs, p = _jvm_fs(spark, f)
        st = fs.getFileStatus(p)
        out.append([f, int(st.getLen()), int(st.getModificationTime())])
    return out
