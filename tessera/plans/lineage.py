"""Where each merged panel column comes from."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tessera import schemas


def merged_column_origins(price_columns: Sequence[str]) -> list[tuple[str, str, str]]:
    """(output name, source table, source column) for every merged panel column."""
    out = [(c, "crsp_monthly", c) for c in price_columns]
    out += [(c, "crsp_headings", c) for c in ("begdat", "enddat", "hshrcd", "hprimexc")]
    out += [(c, "crsp_hist_codes", c) for c in ("shrcd", "siccd", "exchcd", "primexch")]
    out += [(c, "ccm_linking_table", c) for c in ("gvkey", "linkdt", "linkenddt", "linktype")]
    out += [(c, "comp_quarter", c) for c in schemas.MERGED_QUARTERLY_COLUMNS]
    out += [("dptcq", "comp_bank_quarter", "dptcq")]
    out += [(c + schemas.ANNUAL_SUFFIX, "comp_annual", c) for c in schemas.ANNUAL_COLUMNS]
    out += [("sicc", "comp_current_sic", "sic")]
    return out


def panel_lineage(spark: SparkSession, merged: DataFrame, price_columns: Sequence[str]) -> DataFrame:
    """One row per merged column: name, source table and column, Spark type."""
    types = {f.name: f.dataType.simpleString() for f in merged.schema.fields}
    rows = [(n, t, c, types[n]) for n, t, c in merged_column_origins(price_columns)]
    if [r[0] for r in rows] != merged.columns:
        raise ValueError("merged panel columns differ from their documented origins")
    schema = StructType([StructField(n, StringType(), False) for n in ("name", "source_table", "source_column", "type")])
    return spark.createDataFrame(rows, schema)
