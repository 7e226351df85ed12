"""Quality scores: random-indexing word vectors, pooled per document, and a small neural network."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.arrow_text import hash_words, mix, text_slices
from tessera.llm.labelled import NothingToLearnError, fold, sample_per_label
from tessera.session import scratch_path

DIMENSIONS = 48
_NONZERO = 4
_REACH = 2


@dataclass(frozen=True)
class QualityModel:
    words: dict[str, int]
    vectors: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
    temperature: float


def split_tokens(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Words, numbers and signs of each text: their numbers in a list of distinct ones, the list, and where each text starts."""
    spaced = pc.replace_substring_regex(pc.fill_null(texts, ""), r"([^\pL\pM0-9\s]+)", r" \1 ")
    parts = pc.ascii_split_whitespace(spaced)
    values = parts.flatten()
    filled = pc.greater(pc.binary_length(values), 0).to_numpy(zero_copy_only=False)
    before = np.concatenate([[0], np.cumsum(filled)])
    coded = values.filter(pa.array(filled)).dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary, before[parts.offsets.to_numpy()]


def _shapes(words: pa.Array) -> pa.Array:
    """What stands for a rare word: its case and length, or that it is a number or sign."""
    kinds = ((r"^\p{Lu}{2,}$", "<AA>"), (r"^\p{Lu}", "<Aa>"), (r"^\pL{12,}", "<long>"), (r"^\pL", "<aa>"), (r"^[0-9]", "<0>"))
    out = pa.array(["<sign>"] * len(words), pa.string())
    for pattern, name in reversed(kinds):
        out = pc.if_else(pc.match_substring_regex(words, pattern), name, out)
    return out


SHAPES = ("<AA>", "<Aa>", "<long>", "<aa>", "<0>", "<sign>")


def _number(words: pa.Array, known: pa.Array) -> np.ndarray:
    found = pc.index_in(words, known)
    return pc.coalesce(found, pc.index_in(_shapes(words), known)).to_numpy(zero_copy_only=False).astype(np.int64)


def index_vectors(words: list[str]) -> np.ndarray:
    """A fixed sparse vector per word: four places of +1 or -1 that its hash picks."""
    out = np.zeros((len(words), DIMENSIONS), np.float32)
    state = hash_words(pa.array(words, pa.string()))
    for _ in range(_NONZERO):
        state = mix(state + np.uint64(0x9E3779B97F4A7C15))
        out[np.arange(len(words)), (state % np.uint64(DIMENSIONS)).astype(np.int64)] += np.where(state >> np.uint64(63), 1, -1)
    return out


def _count_words(rows: DataFrame, most: int, least: int = 20) -> list[str]:
    """The ``most`` most frequent words in at least ``least`` texts, after the shapes that stand for all others."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in text_slices(batches):
            order, words, offsets = split_tokens(batch.column("text"))
            owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
            texts = np.bincount(np.unique(owner * len(words) + order) % len(words), minlength=len(words)) if len(words) else []
            seen.update(dict(zip(words.to_numpy(zero_copy_only=False).tolist(), map(int, texts), strict=True)))
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], names=["word", "texts"])

    counts = rows.mapInArrow(count, "word string, texts long").groupBy("word").agg(F.sum("texts").alias("texts"))
    top = counts.filter(F.col("texts") >= least).orderBy(F.desc("texts"), "word").limit(most)
    return [*SHAPES, *(r["word"] for r in top.collect())]


def _context_vectors(rows: DataFrame, words: list[str]) -> np.ndarray:
    """The sum of the index vectors of all neighbours that each word has, scaled to length one."""
    index, known = index_vectors(words), pa.array(words)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(words), DIMENSIONS), np.float32)
        for batch in text_slices(batches):
            order, distinct, offsets = split_tokens(batch.column("text"))
            if not len(order):
                continue
            token = _number(distinct, known)[order]
            owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
            for step in range(1, _REACH + 1):
                same = owner[step:] == owner[:-step]
                a, b = token[:-step][same], token[step:][same]
                pairs, times = np.unique(np.concatenate([a * len(words) + b, b * len(words) + a]), return_counts=True)
                np.add.at(total, pairs // len(words), index[pairs % len(words)] * times[:, None].astype(np.float32))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["total"])

    parts = rows.coalesce(8).mapInArrow(gather, "total binary").collect()
    total = sum(np.frombuffer(r["total"], np.float32).reshape(-1, DIMENSIONS).astype(np.float64) for r in parts)
    # Frequent words dominate every context; what is left without the common part tells words apart.
    total = total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-9)
    total = total - total.mean(axis=0) + 0.5 * index / np.sqrt(_NONZERO)
    return (total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pool(texts: pa.Array, words: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Per text: the mean of its words' vectors, the mean product of neighbours' vectors, and the share of distinct words."""
    order, distinct, offsets = split_tokens(texts)
    out = np.zeros((len(texts), 2 * DIMENSIONS + 2), np.float32)
    if not len(order):
        return out
    own = vectors[_number(distinct, words)]
    count = np.diff(offsets)
    some = np.flatnonzero(count)
    owner = np.repeat(np.arange(len(count)), count)
    pairs, times = np.unique(owner * len(distinct) + order, return_counts=True)
    text, word = pairs // len(distinct), pairs % len(distinct)
    starts = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]]))
    size = count[some][:, None]
    out[some, :DIMENSIONS] = np.add.reduceat(own[word] * times[:, None].astype(np.float32), starts) / size
    once = np.diff(np.append(starts, len(text)))
    out[some, DIMENSIONS : 2 * DIMENSIONS] = np.add.reduceat(own[word], starts) / once[:, None]
    out[some, -2] = once / count[some]
    out[some, -1] = np.log1p(count[some])
    return out


def _forward(layers: tuple, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(points @ layers[0] + layers[1], 0)
    return hidden, hidden @ layers[2] + layers[3]


def train_network(points: np.ndarray, labels: np.ndarray, hidden: int = 32, rounds: int = 40, seed: int = 1) -> tuple:
    """Two layers, fitted by Adam to the cross-entropy with a small weight decay."""
    rng = np.random.default_rng(seed)
    layers = [rng.normal(0, np.sqrt(2 / points.shape[1]), (points.shape[1], hidden)), np.zeros(hidden), rng.normal(0, np.sqrt(1 / hidden), hidden), np.zeros(())]
    first, second, step = [np.zeros_like(x) for x in layers], [np.zeros_like(x) for x in layers], 0
    for _ in range(rounds):
        for rows in np.array_split(rng.permutation(len(points)), max(1, len(points) // 256)):
            x, step = points[rows], step + 1
            active, out = _forward(tuple(layers), x)
            error = (1 / (1 + np.exp(-np.clip(out, -30, 30))) - labels[rows]) / len(rows)
            back = np.outer(error, layers[2]) * (active > 0)
            for i, slope in enumerate((x.T @ back + 1e-4 * layers[0], back.sum(0), active.T @ error + 1e-4 * layers[2], error.sum())):
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope**2
                layers[i] = layers[i] - 0.003 * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return tuple(layers)


def fit_temperature(out: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the network's outputs that makes held-back labels likeliest."""
    choices = np.geomspace(0.25, 8, 60)
    loss = [np.mean(np.logaddexp(0, np.where(labels > 0, -out, out) / t)) for t in choices]
    return float(choices[int(np.argmin(loss))])


def fit(
    spark: SparkSession,
    documents: DataFrame,
    labels: DataFrame,
    most_per_label: int = 6000,
    most_words: int = 6000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Fit on at most about ``most_per_label`` labelled documents of each label, 0 and 1.

    Word vectors, network and temperature all come from this sample; the last
    from a fifth of it that trains nothing else. Labels weigh as often as they
    occur among all labelled rows. Raises NothingToLearnError if a label has no
    documents.
    """
    rows = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label"))
    totals = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    path = scratch_path(spark, "quality-texts")
    documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(sample_per_label(rows, most_per_label)), "id").write.parquet(path)
    sample = spark.read.parquet(path)
    labelled = {r["label"] for r in sample.select("label").distinct().collect()}
    if labelled != {0, 1}:
        raise NothingToLearnError(labelled)
    words = _count_words(sample.select("text"), most_words)
    vectors = _context_vectors(sample.select("text"), words)
    known = pa.array(words)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = [x.tobytes() for x in pool(batch.column("text"), known, vectors)]
            yield pa.RecordBatch.from_arrays([batch.column("label"), batch.column("part"), pa.array(found, pa.binary())], names=["label", "part", "point"])

    part = fold(F.concat(F.lit("part"), F.col("id").cast("string")), 5).cast("int").alias("part")
    found = sample.select("text", "label", part).mapInArrow(describe, "label int, part int, point binary").toPandas().sort_values(["point", "label"])
    points = np.frombuffer(b"".join(found["point"]), np.float32).reshape(len(found), -1).astype(np.float64)
    label, held = found["label"].to_numpy(np.float64), found["part"].to_numpy() == 0
    mean, spread = points.mean(0), points.std(0) + 1e-6
    points = (points - mean) / spread
    layers = train_network(points[~held], label[~held])
    # The sample holds more of the rarer label than all labelled rows do.
    odds = np.log(totals[1] / totals[0]) - np.log(label.sum() / (len(label) - label.sum()))
    out = _forward(layers, points[held])[1] if held.any() else np.zeros(0)
    temperature = fit_temperature(out, label[held]) if held.any() else 1.0
    layers = (*layers[:3], layers[3] + odds * temperature)
    return QualityModel(dict(zip(words, range(len(words)), strict=True)), vectors, mean, spread, layers, temperature)


def score(model: QualityModel, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id and ``score`` (0 to 1: how likely the quality is good) of every whole text.

    Null and empty texts are scored as texts without words. Rows are scored
    one by one, so repeated ids and null ids do no harm.
    """
    id_type = documents.schema[id_column].dataType.simpleString()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(list(model.words))
        for batch in text_slices(batches):
            points = (pool(batch.column("text"), known, model.vectors) - model.mean) / model.spread
            out = _forward(model.layers, points)[1] / model.temperature
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(1 / (1 + np.exp(-np.clip(out, -30, 30))))], names=["id", "score"])

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(measure, f"id {id_type}, score double").withColumnRenamed("id", id_column)
