"""Toxicity scores: boosted trees over dense features of a text, calibrated by isotonic regression."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from tessera.llm.arrow_text import text_slices
from tessera.llm.labelled import NothingToLearnError, fold, sample_per_label
from tessera.llm.toxic_features import EDGES, FEATURES, text_features, word_terms
from tessera.session import scratch_path


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: dict[str, float]
    trees: GBTClassificationModel
    calibration: IsotonicRegressionModel


def learn_lexicon(rows: DataFrame, most: int = 500, least_share: float = 0.02) -> dict[str, float]:
    """Words and word beginnings that toxic texts use far more often, with the logarithm of how much.

    A term counts once per text and must be in ``least_share`` of the toxic
    texts, at least 5, and be ten times as frequent there. Tasks count their
    terms before they are shuffled; at most ``most`` terms reach the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = (Counter(), Counter())
        for batch in text_slices(batches):
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist(), strict=True):
                words = {w.strip(EDGES) for w in (text or "").lower().split()} - {""}
                seen[label].update({t for w in words for t in word_terms(w)})
        for label, terms in enumerate(seen):
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(terms), pa.string()), pa.array(list(terms.values()), pa.int64()), pa.array([label] * len(terms), pa.int32())],
                names=["term", "texts", "label"],
            )

    totals = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    share = [F.sum(F.when(F.col("label") == x, F.col("texts")).otherwise(0)) for x in (0, 1)]
    weight = F.log((F.col("toxic") / max(toxic, 1)) / ((F.col("clean") + 0.5) / max(clean, 1)))
    found = (
        rows.mapInArrow(count, "term string, texts long, label int")
        .groupBy("term")
        .agg(share[0].alias("clean"), share[1].alias("toxic"))
        .filter(F.col("toxic") >= max(5, least_share * toxic))
        .withColumn("weight", weight)
        .filter(F.col("weight") > float(np.log(10)))
        .orderBy(F.desc(F.col("weight") * F.col("toxic")), "term")
        .limit(most)
    )
    return {r["term"]: r["weight"] for r in found.collect()}


def _with_features(rows: DataFrame, lexicon: dict[str, float], *keep: str) -> DataFrame:
    """The columns ``keep`` and the array ``features`` of every row's text."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = text_features(batch.column("text"), lexicon)
            ends = pa.array(np.arange(len(found) + 1) * len(FEATURES), pa.int32())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.ListArray.from_arrays(ends, pa.array(found.ravel()))], names=[*keep, "features"])

    schema = StructType([StructField(c, rows.schema[c].dataType) for c in keep]).add("features", ArrayType(DoubleType()))
    return rows.select(*dict.fromkeys([*keep, "text"])).mapInArrow(measure, schema)


def fit(
    spark: SparkSession,
    documents: DataFrame,
    labels: DataFrame,
    most_per_label: int = 8000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Fit on at most about ``most_per_label`` labelled documents of each label, 0 and 1.

    A fifth of them, by a hash of the id, calibrates the trees' scores and
    trains nothing else. Null labels and unlabelled documents are left out.
    Raises NothingToLearnError if a label has no documents.
    """
    chosen = sample_per_label(labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")), most_per_label)
    path = scratch_path(spark, "toxicity-texts")
    documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(chosen), "id").withColumn(
        "part", fold(F.concat(F.lit("part"), F.col("id").cast("string")), 5)
    ).write.parquet(path)
    rows = spark.read.parquet(path)
    found = {r["label"] for r in rows.select("label").distinct().collect()}
    if found != {0, 1}:
        raise NothingToLearnError(found)
    lexicon = learn_lexicon(rows.filter("part > 0").select("text", "label"))
    path = scratch_path(spark, "toxicity-features")
    _with_features(rows, lexicon, "label", "part").write.parquet(path)
    points = spark.read.parquet(path).coalesce(2).select("label", "part", array_to_vector("features").alias("features"))
    trees = GBTClassifier(maxIter=15, maxDepth=4, stepSize=0.3, minInstancesPerNode=5, seed=1).fit(points.filter("part > 0"))
    scored = trees.transform(points.filter("part = 0")).select("label", vector_to_array("probability")[1].alias("raw"))
    calibration = IsotonicRegression(labelCol="label", featuresCol="raw", predictionCol="score").fit(scored)
    return ToxicityModel(lexicon, trees, calibration)


def _scored(model: ToxicityModel, rows: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` and the ``score`` of every row's text."""
    points = _with_features(rows, model.lexicon, *keep).select(*keep, array_to_vector("features").alias("features"))
    raw = model.trees.transform(points).select(*keep, vector_to_array("probability")[1].alias("raw"))
    return model.calibration.transform(raw).select(*keep, F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")).alias("score"))


def score(model: ToxicityModel, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id and ``score`` (0 to 1: how likely the text is toxic) of every whole text.

    Null and empty texts have features of zero and get the score of harmless
    ones. Rows are scored one by one, so repeated ids and null ids do no harm.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return _scored(model, rows, "id").withColumnRenamed("id", id_column)


def drop_toxic(model: ToxicityModel, documents: DataFrame, threshold: float = 0.5, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents that score below ``threshold``; each row is judged by its own text, whatever its id."""
    # Neutral names, as the models add columns of their own.
    names = ["text" if c == text_column else f"column{i}" for i, c in enumerate(documents.columns)]
    kept = _scored(model, documents.toDF(*names), *names).filter(F.col("score") < threshold)
    return kept.drop("score").toDF(*documents.columns)
