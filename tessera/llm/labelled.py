"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STEPS = 1_000_000


class NothingToLearnError(ValueError):
    """The labelled documents, if any, all have one label. ``share`` is that of label 1 among them, or 0.5 without any."""

    def __init__(self, labels: set[int]):
        super().__init__("documents of both labels are needed")
        self.share = sum(labels) / len(labels) if labels else 0.5


def fold(id_column: Column, folds: int) -> Column:
    """The fold of a row: the CRC-32 of its id, written as text, modulo ``folds``; null ids are in fold 0."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % folds, F.lit(0))


def sample_per_label(rows: DataFrame, most: int, id_column: str = "id") -> DataFrame:
    """About ``most`` rows at most of each value of ``label``, chosen by a hash of the id; null labels are left out.

    There must be few distinct labels: their counts are read on the driver.
    """
    rows = rows.filter(F.col("label").isNotNull())
    rate = F.lit(0)
    for label, count in rows.groupBy("label").count().collect():
        rate = F.when(F.col("label") == label, F.lit(min(_STEPS, _STEPS * most // count))).otherwise(rate)
    return rows.filter(F.pmod(F.xxhash64(id_column), F.lit(_STEPS)) < rate)
