"""Returns in and after an announcement's month, from streams of prices and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera import schemas
from tessera.functions.calendar import month_start
from tessera.operators.joins import interval_join
from tessera.sources.readers import nan_to_null
from tessera.streaming.jobs import _reader, _run

ANNOUNCEMENT_RETURNS = "gvkey string, datadate date, rdq date, permno long, date date, ret double, months int"


def announcement_returns_stream(
    spark: SparkSession,
    price_source: str,
    price_schema: StructType,
    report_source: str,
    report_schema: StructType,
    links: DataFrame,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    timeout_s: float | None = None,
) -> DataFrame:
    """Pair every announced report with the returns of its company's securities in that month and the next.

    A pair is written as soon as both sides have arrived, whichever came first
    and however much later the other came; so the state keeps both sides for
    good, a few values for each. Repeated rows add nothing. A run on the same
    checkpoint goes on after the last finished batch. Links are read afresh by
    each run. Returns the pairs, ``months`` being 0 in the announcement's month
    and 1 in the next.
    """
    prices = nan_to_null(_reader(spark, price_schema, max_files_per_trigger).parquet(price_source).select("permno", "date", "ret"))
    accepted = links.where(F.col("linktype").isin(*schemas.ACCEPTED_LINK_TYPES)).select("lpermno", "gvkey", "linkdt", "linkenddt")
    linked = interval_join(prices.where("ret IS NOT NULL"), accepted, "permno", "lpermno", "date", "linkdt", "linkenddt", how="inner", open_ended=True)
    linked = linked.select(F.col("gvkey").alias("company"), month_start("date").alias("return_month"), "permno", "date", "ret")

    reports = _reader(spark, report_schema, max_files_per_trigger).parquet(report_source).where("rdq IS NOT NULL")
    reports = reports.select("gvkey", "datadate", "rdq", F.explode(F.array(F.lit(0), F.lit(1))).alias("months"))
    reports = reports.withColumn("month", F.add_months(month_start("rdq"), F.col("months")))

    pairs = linked.join(reports, (F.col("company") == F.col("gvkey")) & (F.col("return_month") == F.col("month")))
    pairs = pairs.select("gvkey", "datadate", "rdq", "permno", "date", "ret", "months").dropDuplicates()
    writer = pairs.writeStream.format("parquet").option("path", table_path).option("checkpointLocation", checkpoint)
    _run(writer.outputMode("append"), available_now, timeout_s)
    return spark.read.schema(ANNOUNCEMENT_RETURNS).parquet(table_path)
