"""Pack documents into fixed-length training sequences with as little room left as possible."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm.arrow_text import small_batches, text_slices
from tessera.llm.tokens import ENCODED_BYTES, read_tokenizer, text_encoder
from tessera.session import scratch_path


def fullest_combination(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How often to take each length so that one sequence is as full as can be.

    The longest length left is always taken, since it gets harder to place
    the longer it waits. Which sums the rest can reach is a bitset, extended
    by one length at a time from the longest down and kept per step, so the
    winning combination can be read back from it.
    """
    longest = max(counts)
    room = capacity - longest
    reached, mask, steps = 1, (1 << (room + 1)) - 1, []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, take = min(counts[length] - (length == longest), room // length), 1
        while left > 0:
            take = min(take, left)
            steps.append((length, take, reached))
            reached |= (reached << (take * length)) & mask
            left, take = left - take, take * 2
        if reached >> room & 1:
            break
    rest = reached.bit_length() - 1
    chosen = {longest: 1}
    for length, take, before in reversed(steps):
        if not before >> rest & 1:
            chosen[length] = chosen.get(length, 0) + take
            rest -= take * length
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Assign all pieces, given only how many there are of each length.

    Each combination found is used as often as the counts allow, so the work
    depends on the number of distinct lengths and not on the number of
    pieces. Returns rows (length, first, per, sequence, offset): pieces of
    this length numbered from ``first`` on go into the sequences from
    ``sequence`` on, ``per`` into each, side by side from ``offset``.
    """
    left = {length: count for length, count in counts.items() if count}
    used = dict.fromkeys(left, 0)
    rows, sequence = [], 0
    while left:
        chosen = fullest_combination(left, capacity)
        times = min(left[length] // per for length, per in chosen.items())
        offset = 0
        for length, per in chosen.items():
            rows.append((length, used[length], per, sequence, offset))
            offset += per * length
            used[length] += per * times
            left[length] -= per * times
            if not left[length]:
                del left[length]
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def _cut_documents(documents: DataFrame, tokenizer: str, capacity: int, end_id: int, id_column: str, text_column: str) -> DataFrame:
    """One row per piece, with its number among the pieces of its length that the same task cut."""
    id_type = documents.schema[id_column].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with text_encoder(tokenizer) as encoder:
            seen = np.zeros(capacity + 1, np.int64)
            task = TaskContext.get().partitionId()
            for batch in text_slices(batches, "text", ENCODED_BYTES):
                ids, offsets = encoder.encode(batch.column("text"))
                sizes = np.diff(offsets) + 1
                pieces = -(-sizes // capacity)
                row = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(sizes[row] - start, capacity)
                data = np.insert(ids, offsets[1:], end_id).astype("<u4").view(np.uint8).data
                begin = (offsets[:-1] + np.arange(len(sizes)))[row] + start
                crc = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(begin.tolist(), (begin + length).tolist(), strict=True)]
                order = np.argsort(length, kind="stable")
                run = length[order]
                nth = np.empty(len(run), np.int64)
                nth[order] = np.arange(len(run)) - np.searchsorted(run, run) + seen[run]
                seen += np.bincount(length, minlength=capacity + 1)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").take(pa.array(row)),
                        pa.array(piece, pa.int32()),
                        pa.array(start),
                        pa.array(length),
                        pa.array(crc, pa.int64()),
                        pa.array(np.full(len(row), task), pa.int32()),
                        pa.array(nth),
                    ],
                    names=["id", "piece", "start", "length", "ids_crc32", "task", "nth"],
                )

    schema = f"id {id_type}, piece int, start long, length long, ids_crc32 long, task int, nth long"
    return documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(cut, schema)


def pack_documents(
    spark: SparkSession,
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Place every document's token ids, ended by ``end_id``, in sequences of at most ``capacity`` ids.

    Minimum bin slack: sequence by sequence, subset sums over the lengths
    still unplaced find the fullest possible combination. A document that is
    longer than a sequence is cut into full pieces and a rest; no other is
    cut. Only the number of pieces per length reaches the driver, which is at
    most ``capacity`` numbers at any data size.

    Returns one row per piece: the id, ``piece`` (from 0), ``start`` (ids of
    the document before it), ``length``, ``ids_crc32`` (of the ids as
    little-endian unsigned 32-bit integers), ``sequence_id`` and ``offset``
    (its place there; a sequence has no gaps). A null or empty text is one
    piece holding the end id. Repeated rows and null ids are documents like
    any other; an empty table gives an empty result; other columns are not
    read.
    """
    path = scratch_path(spark, "pieces")
    with small_batches(spark):
        _cut_documents(documents, read_tokenizer(tokenizer_path), capacity, end_id, id_column, text_column).write.parquet(path)
    pieces = spark.read.parquet(path)

    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan = plan_sequences(counts, capacity)
    keys = plan[:, 0] << 44 | plan[:, 1]
    columns = ["id", "piece", "start", "length", "ids_crc32"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = (batch.column(c).to_numpy() for c in ("length", "number"))
            found = plan[np.searchsorted(keys, length << 44 | number, side="right") - 1]
            turn, slot = np.divmod(number - found[:, 1], found[:, 2])
            kept = [batch.column(c) for c in columns]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(found[:, 3] + turn), pa.array(found[:, 4] + slot * found[:, 0])], names=[*columns, "sequence_id", "offset"])

    # Pieces of one length are numbered throughout by adding what earlier tasks cut of it.
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        pieces.groupBy("length", "task")
        .count()
        .select("length", "task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    )
    return (
        pieces.join(before, ["length", "task"])
        .select(*columns, (F.col("before") + F.col("nth")).alias("number"))
        .mapInArrow(place, f"id {pieces.schema['id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
        .withColumnRenamed("id", id_column)
    )
