"""Quality rules: repeated lines and words, symbols, and how well a text compresses."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.arrow_text import mix, split_words, text_slices, window_hashes

# From this many bytes on, the compressed size must be between these shares of the text's size. Prose stays well
# inside; the same few words again and again fall below, keys and encoded data rise above. Short texts prove little.
BANDS = ((0, 0.0, 9.0), (256, 0.25, 0.95), (1024, 0.20, 0.75), (4096, 0.17, 0.72), (16384, 0.15, 0.70))
CHUNK_BYTES = 4096
CHUNK_BAND = (0.17, 0.75)
BAD_CHUNKS = 0.2
WINDOW = 5


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def repeated_words(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per text, the words inside a run of five words that occurs there more than once."""
    count = np.diff(offsets)
    owner = np.repeat(np.arange(len(count)), count)
    windows = window_hashes(words.astype(np.uint64), WINDOW)
    inside = np.flatnonzero(owner[: len(windows)] == owner[WINDOW - 1 :]) if len(windows) else np.zeros(0, np.int64)
    _, which, times = np.unique(mix(windows[inside] ^ mix(owner[inside].astype(np.uint64))), return_inverse=True, return_counts=True)
    starts = inside[times[which] > 1]
    cover = np.zeros(len(words) + 1, np.int64)
    cover[starts] += 1
    cover[starts + WINDOW] -= 1
    return _sums(np.cumsum(cover)[:-1] > 0, offsets)


def repeated_lines(texts: pa.Array) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line."""
    parts = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    coded = parts.flatten().dictionary_encode()
    filled = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(coded.dictionary)), 0).to_numpy(zero_copy_only=False)
    line = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), np.diff(parts.offsets.to_numpy()))
    line, owner = line[filled[line]], owner[filled[line]]
    distinct = np.unique(owner * (len(filled) + 1) + line) // (len(filled) + 1)
    return np.bincount(owner, minlength=len(texts)) - np.bincount(distinct, minlength=len(texts))


def compresses_normally(text: bytes, compressor: zstandard.ZstdCompressor, bands: Sequence[tuple[int, float, float]] = BANDS) -> tuple[float, bool]:
    """The whole text's compression ratio, and whether it and the chunks of most of the text are inside their bands.

    The last chunk may be shorter than the others and then has the band of its length.
    """
    if not text:
        return 1.0, True
    ratio = len(compressor.compress(text)) / len(text)

    def band(size: int) -> tuple[float, float]:
        return next(b[1:] for b in reversed(bands) if size >= b[0])

    low, high = band(len(text))
    if not low <= ratio <= high:
        return ratio, False
    bad = 0
    for start in range(0, len(text), CHUNK_BYTES) if len(text) > CHUNK_BYTES else ():
        chunk = text[start : start + CHUNK_BYTES]
        low, high = CHUNK_BAND if len(chunk) == CHUNK_BYTES else band(len(chunk))
        if not low <= len(compressor.compress(chunk)) / len(chunk) <= high:
            bad += len(chunk)
    return ratio, bad <= BAD_CHUNKS * len(text)


def apply_quality_rules(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Measure every whole text and tell which documents to keep.

    Returns one row per input row: the id, ``n_words``, ``word_chars``,
    ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed`` (fewer than 10 words, or over a fifth of them repeated),
    ``kept`` and ``ratio`` (compressed by original size; 1 for empty texts).
    Kept are documents that pass the base rules and compress as prose of their
    length does, as a whole and, if longer than one chunk, in chunks that make
    up at least four fifths of the text. A null text counts as empty and isn't kept. Other columns are not read.
    """
    id_type = documents.schema[id_column].dataType.simpleString()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=3)
        for batch in text_slices(batches):
            texts = pc.fill_null(batch.column("text"), "")
            order, words, offsets = split_words(texts)
            n_words = np.diff(offsets)
            chars = _sums(pc.utf8_length(words).to_numpy(zero_copy_only=False)[order], offsets)
            again = repeated_words(order, offsets)
            failed = (n_words < 10) | (100 * again > 20 * n_words)
            ratio, normal = zip(*(compresses_normally(t, compressor) for t in texts.cast(pa.binary()).to_pylist()), strict=True)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    *(pa.array(x, pa.int64()) for x in (n_words, chars, pc.count_substring_regex(texts, "[#*$%&|<>]"), repeated_lines(texts), again)),
                    pa.array(failed),
                    pa.array(~failed & np.array(normal)),
                    pa.array(ratio, pa.float64()),
                ],
                names=["id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "ratio"],
            )

    schema = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, ratio double"
    found = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(measure, f"id {id_type}, {schema}")
    return found.withColumnRenamed("id", id_column)
