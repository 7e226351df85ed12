"""Writing results: CSV exports and calendar-partitioned tables."""

from __future__ import annotations

import functools
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# CSV dialect of the exports: header row, RFC 4180 quoting (a quote inside a
# value is doubled), spaces kept, missing values as empty fields and empty
# strings as a quoted empty field, ISO dates.
CSV_OPTIONS: dict[str, str] = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
}


_MISSING_MARKER = "\u0000"
# A file whose values may hold line breaks is read by one task, so it must not grow with the data.
MAX_FILE_ROWS = 1_000_000


def export_csv(df: DataFrame, path: str, compression: str = "none") -> str:
    """Write ``df`` as one CSV dataset (a folder of part files) with a header.

    Spark writes in parallel, one part file per partition; no index column
    is added. The folder must not exist yet. With ``compression``, such as
    ``gzip``, each part file is compressed; Spark and pandas read it as it is.
    """
    df.write.mode("errorifexists").options(**CSV_OPTIONS, maxRecordsPerFile=MAX_FILE_ROWS, compression=compression).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an exported CSV dataset back with its original schema."""
    # An unquoted empty field is missing; a quoted one is an empty string.
    # The reader maps unquoted empty fields to ``nullValue`` before turning
    # that value into NULL, so it gets a marker no real field can equal.
    opts = {**CSV_OPTIONS, "emptyValue": "", "nullValue": _MISSING_MARKER, "multiLine": "true"}
    return spark.read.options(**opts).schema(schema).csv(path)


def write_partitioned_by_year(df: DataFrame, path: str, date: str = "date", column: str = "year") -> str:
    """Write ``df`` as Parquet partitioned by the calendar year of ``date``.

    Rows are clustered by year before writing so each task writes few
    files, and Spark splits large years over several tasks; readers
    filtering on the year prune whole folders.
    """
    with_year = df.withColumn(column, F.year(date).cast("int"))
    with_year.hint("rebalance", column).write.mode("errorifexists").partitionBy(column).parquet(path)
    return path


class ExportFolder:
    """Named CSV exports in one folder, each of which a newer one replaces.

    An export is written in full beside the older one, which goes only then.
    So whenever a run stops, the folder holds a whole export: the newest with a
    ``_SUCCESS`` file. Only exports that this object wrote are ever removed;
    those of earlier runs stay for their readers. For a while the folder holds
    two exports, so it may keep them compressed (see :func:`export_csv`).
    """

    def __init__(self, spark: SparkSession, folder: str, compression: str = "none"):
        self._spark, self._folder, self._compression = spark, folder.rstrip("/"), compression
        self._written: dict[str, tuple[str, StructType]] = {}

    def write(self, name: str, df: DataFrame) -> str:
        """Write the export, remove the one it replaces, and return the new one's path."""
        path = export_csv(df, f"{self._folder}/{name}/{time.time_ns():020d}-{uuid.uuid4().hex[:12]}", self._compression)
        old = self._written.get(name)
        self._written[name] = path, df.schema
        if old:
            place = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(old[0])
            place.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)
        return path

    def read(self, name: str) -> DataFrame:
        """All that the folder now holds of the export."""
        return read_csv(self._spark, f"{self._folder}/{name}/*", self._written[name][1])

    def summary(self) -> DataFrame:
        """One row per export as read back: ``export``, ``rows``, ``columns``, ``first_date`` and ``last_date``."""
        parts = []
        for name in self._written:
            held = self.read(name)
            width = F.lit(len(held.columns)).alias("columns")
            counted = held.agg(F.count("*").alias("rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))
            parts.append(counted.select(F.lit(name).alias("export"), "rows", width, "first_date", "last_date"))
        return functools.reduce(DataFrame.unionByName, parts)
