"""Language identification with a string kernel: which character n-grams two texts have in common."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.arrow_text import text_slices
from tessera.llm.labelled import NothingToLearnError, sample_per_label

BITS = 14
LENGTHS = (1, 2, 3)
UNKNOWN = "und"
_ROWS = 256


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray


def presence(texts: pa.Array) -> np.ndarray:
    """Which hashed n-grams of one to three letters occur in each text (one float per place).

    Case is ignored, and everything between two words counts as one space.
    """
    plain = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\pL\pM]+", " ")
    sizes = pc.utf8_length(plain).to_numpy(zero_copy_only=False).astype(np.int64)
    codes = np.frombuffer("".join(plain.to_pylist()).encode("utf-32-le"), np.uint32)
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)
    out = np.zeros((len(texts), 1 << BITS), np.float32)
    state = np.zeros(len(codes), np.uint32)
    for length in range(1, max(LENGTHS) + 1):
        end = len(codes) - length + 1
        if end <= 0:
            break
        state = (state[:end] ^ codes[length - 1 :]) * np.uint32(0x9E3779B1)
        state ^= state >> np.uint32(15)
        inside = owner[:end] == owner[length - 1 :]
        out[owner[:end][inside], (state * np.uint32(0x85EBCA6B) >> np.uint32(32 - BITS))[inside]] = 1
    return out


def kernel(rows: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """The common n-grams of each pair, over the geometric mean of how many either has."""
    norm = np.sqrt(np.maximum(rows.sum(1), 1))[:, None] * np.sqrt(np.maximum(landmarks.sum(1), 1))
    return (rows @ landmarks.T) / norm


def fit(
    spark: SparkSession,
    documents: DataFrame,
    most_per_language: int = 600,
    landmarks_per_language: int = 32,
    ridge: float = 0.01,
    text_column: str = "text",
    language_column: str = "lang",
    id_column: str = "doc_id",
) -> LanguageModel:
    """Fit on at most about ``most_per_language`` documents of each non-null language.

    Nyström landmarks, some documents of each language, stand for the whole
    kernel; one ridge regression per language tells it from all others.
    Raises NothingToLearnError if no document has a language.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(language_column).alias("label"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            for start in range(0, batch.num_rows, _ROWS):
                part = batch.slice(start, _ROWS)
                packed = [np.packbits(x > 0).tobytes() for x in presence(part.column("text"))]
                yield pa.RecordBatch.from_arrays([part.column("label"), pa.array(packed, pa.binary())], names=["label", "grams"])

    sample = sample_per_label(rows, most_per_language).mapInArrow(describe, "label string, grams binary").toPandas().sort_values(["label", "grams"])
    if not len(sample):
        raise NothingToLearnError(set())
    grams = np.unpackbits(np.frombuffer(b"".join(sample["grams"]), np.uint8).reshape(len(sample), -1), axis=1).astype(np.float32)
    languages, label = np.unique(sample["label"].to_numpy(str), return_inverse=True)
    rng = np.random.default_rng(1)
    chosen = np.concatenate([rng.permutation(np.flatnonzero(label == k))[:landmarks_per_language] for k in range(len(languages))])
    landmarks = grams[chosen]
    between, among = kernel(grams, landmarks).astype(np.float64), kernel(landmarks, landmarks).astype(np.float64)
    target = np.where(label[:, None] == np.arange(len(languages)), 1.0, -1.0)
    share = 1 / np.bincount(label)[label][:, None]
    weights = np.linalg.solve(between.T @ (share * between) + ridge * among + 1e-6 * np.eye(len(chosen)), between.T @ (share * target))
    return LanguageModel(languages.tolist(), landmarks, weights.astype(np.float32))


def predict(model: LanguageModel, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id, ``lang_pred`` and ``score`` (0 to 1) of every whole text.

    ``und`` with score 0 if the text is null or has no letter.
    """
    id_type = documents.schema[id_column].dataType.simpleString()
    names = np.array([*model.languages, UNKNOWN])

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            for start in range(0, batch.num_rows, _ROWS):
                part = batch.slice(start, _ROWS)
                out = kernel(presence(part.column("text")), model.landmarks) @ model.weights
                letters = pc.fill_null(pc.match_substring_regex(part.column("text"), r"\pL"), False).to_numpy(zero_copy_only=False)
                best = np.where(letters, out.argmax(1), len(model.languages))
                likely = np.exp(4 * (out - out.max(1, keepdims=True)))
                score = np.where(letters, 1 / likely.sum(1), 0.0).astype(np.float64)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(names[best].tolist(), pa.string()), pa.array(score)], names=["id", "lang_pred", "score"])

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(classify, f"id {id_type}, lang_pred string, score double").withColumnRenamed("id", id_column)
