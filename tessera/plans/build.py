"""The whole job: stage the sources, build the panel and the snapshot, export both."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import schemas
from tessera.plans.panel import build_clean_panel, identifier_snapshot
from tessera.sources import export, ingest, staging


def build_datasets(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    out_root: str,
    stage: bool = False,
    build_panel: bool = True,
    build_snapshot: bool = True,
    fingerprints: Mapping[str, object] | None = None,
    start: dt.date = schemas.SAMPLE_START,
    end: dt.date = schemas.SAMPLE_END,
    snapshot_date: dt.date = schemas.SNAPSHOT_DATE,
    exports: export.ExportFolder | None = None,
) -> DataFrame:
    """Run the chosen steps and return one row per export: name, path, rows read back.

    With ``stage`` the sources are first staged under ``out_root/staged``
    (skipping tables already staged from the same source) and both exports
    are built from the staged copies; otherwise straight from ``sources``.
    Staging alone returns one row per staged table instead.

    Every run writes to new folders, ``out_root/panel_csv/<run>`` and
    ``out_root/tickers_csv/<run>``, so a rerun leaves older exports and their
    readers alone. Runs are named by time: the last folder with a ``_SUCCESS``
    file is the newest complete export. With ``exports``, both exports go into
    that folder instead, as ``panel`` and ``identifiers``, and replace those it
    wrote before. Raises ValueError if no step is chosen.
    """
    if not (stage or build_panel or build_snapshot):
        raise ValueError("choose at least one of stage, build_panel and build_snapshot")
    run = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}"
    if stage:
        staged_root = f"{out_root}/staged"
        staged = ingest.ingest_sources(spark, sources, staged_root, fingerprints=fingerprints)
        if not (build_panel or build_snapshot):
            return staged.select(F.col("table").alias("export"), F.concat(F.lit(f"{staged_root}/"), "table").alias("path"), "rows")
        tables = {t: staging.scan_table(spark, staged_root, t) for t in sources}
    else:
        tables = {t: ingest.staged_form(df, t) for t, df in sources.items()}
    parts = []
    if build_panel:
        panel = build_clean_panel(tables, start, end)
        path = exports.write("panel", panel) if exports else export.export_csv(panel, f"{out_root}/panel_csv/{run}")
        parts.append(_summary(spark, "panel", path, panel))
    if build_snapshot:
        snap = identifier_snapshot(tables["crsp_hist_codes"], snapshot_date)
        path = exports.write("identifiers", snap) if exports else export.export_csv(snap, f"{out_root}/tickers_csv/{run}")
        parts.append(_summary(spark, "tickers", path, snap))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _summary(spark: SparkSession, name: str, path: str, df: DataFrame) -> DataFrame:
    back = export.read_csv(spark, path, df.schema)
    return back.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("export"), F.lit(path).alias("path"), "rows"
    )
