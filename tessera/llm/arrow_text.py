"""Helpers for operators that read whole texts as Arrow batches inside tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

SLICE_BYTES = 4 << 20
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Jobs that run inside send at most ``rows`` whole texts at a time to Python.

    Each batch is held by Spark and by the Python process, twice while the next
    one arrives, so batches of Spark's usual size take a large part of an
    executor's memory. A smaller setting stays, and the old one comes back.
    """
    before = int(spark.conf.get(BATCH_ROWS))
    spark.conf.set(BATCH_ROWS, min(before, rows) if before > 0 else rows)
    try:
        yield
    finally:
        spark.conf.set(BATCH_ROWS, before)


def return_memory() -> None:
    """Give freed memory back to the machine. Python processes serve many tasks and would keep it while they wait for the next one."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def text_slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice holds at most ``max_bytes`` of text, or one longer document; memory is returned after the last."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, end - start)
            start = end
    return_memory()


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Words between ASCII white space, over all rows of ``texts`` (null: no words).

    Returns the number of each word in a list of distinct words, that list,
    and the position of each row's first word, with the total at the end.
    """
    parts = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    values = parts.flatten()
    filled = pc.greater(pc.binary_length(values), 0).to_numpy(zero_copy_only=False)
    before = np.concatenate([[0], np.cumsum(filled)])
    offsets = before[parts.offsets.to_numpy() - parts.offsets[0].as_py()] if len(parts) else np.zeros(1, np.int64)
    coded = values.filter(pa.array(filled)).dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary, offsets.astype(np.int64)


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash per word, the same in every task."""
    return np.fromiter((xxhash.xxh3_64_intdigest(w) for w in words.cast(pa.binary()).to_pylist()), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that nearby inputs give unrelated outputs."""
    out = values ^ (values >> np.uint64(30))
    out = out * np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(27)
    out *= np.uint64(0x94D049BB133111EB)
    return out ^ (out >> np.uint64(31))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every run of ``width`` neighbouring values."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = mix(hashes[:n])
    for i in range(1, width):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + n])
    return out
