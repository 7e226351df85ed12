"""Token ids on shared storage as directly addressable codes.

A file holds the ids of a run of documents. Every id is split into 8-bit
chunks, lowest first. Level 0 has the first chunk of every id; level k has
chunk k of those ids that need it, in the same order. A bitmap per level marks
the ids that go on, and a directory of bit counts tells where in the next
level they do. So any id can be read by a few small reads at known places,
with nothing else decoded, and small ids take fewer bytes.

Layout, little-endian: the magic bytes, then 64-bit counts (documents, levels,
values per level), then the document ids, where each document starts (one more
than there are documents), and per level its chunks, bitmap and directory.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm.arrow_text import small_batches, text_slices
from tessera.llm.tokens import ENCODED_BYTES, read_tokenizer, text_encoder

MAGIC = b"DACODES1"
BLOCK_BITS = 512
FILES_PER_TASK = 8
NULL_ID = np.iinfo(np.int64).min


def encode_file(doc_ids: np.ndarray, starts: np.ndarray, ids: np.ndarray) -> bytes:
    """The bytes of one file; ``starts`` has one more entry than ``doc_ids``."""
    counts, body, rest = [], [], ids.astype(np.uint32)
    while len(rest) or not counts:
        goes_on = rest > 0xFF
        bits = np.packbits(goes_on, bitorder="little")
        ones = np.add.reduceat(goes_on, np.arange(0, len(rest), BLOCK_BITS), dtype=np.uint64) if len(rest) else np.zeros(0, np.uint64)
        body += [(rest & 0xFF).astype(np.uint8).tobytes(), bits.tobytes(), (np.cumsum(ones, dtype=np.uint64) - ones).astype("<u8").tobytes()]
        counts.append(len(rest))
        rest = rest[goes_on] >> 8
    head = np.array([len(doc_ids), len(counts), *counts], "<u8").tobytes()
    return b"".join([MAGIC, head, doc_ids.astype("<i8").tobytes(), starts.astype("<u8").tobytes(), *body])


class TokenFile:
    """Random access to a file of codes; ``source`` is any Arrow file opened for random reads."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        if source.read_at(8, 0) != MAGIC:
            raise ValueError("not a file of directly addressable codes")
        self.documents, levels = self._numbers(8, 2, "<u8").tolist()
        self.counts = self._numbers(24, levels, "<u8").tolist()
        self._index = 24 + 8 * levels
        at = self._index + 8 * (2 * self.documents + 1)
        self._levels = []
        for count in self.counts:
            self._levels.append((at, at + count, at + count + -(-count // 8)))
            at += count + -(-count // 8) + 8 * -(-count // BLOCK_BITS)

    def _numbers(self, at: int, count: int, kind: str) -> np.ndarray:
        return np.frombuffer(self._source.read_at(count * np.dtype(kind).itemsize, at), kind)

    def __len__(self) -> int:
        return self.counts[0]

    def __getitem__(self, place: int) -> int:
        """The id at ``place``, found without decoding any other."""
        if not 0 <= place < len(self):
            raise IndexError(place)
        value = 0
        for level, (chunks, bits, directory) in enumerate(self._levels):
            value |= self._source.read_at(1, chunks + place)[0] << (8 * level)
            block = place // BLOCK_BITS
            word = int.from_bytes(self._source.read_at(place // 8 - block * BLOCK_BITS // 8 + 1, bits + block * BLOCK_BITS // 8), "little")
            inside = place % BLOCK_BITS
            if not word >> inside & 1:
                break
            place = int(self._numbers(directory + 8 * block, 1, "<u8")[0]) + (word & ((1 << inside) - 1)).bit_count()
        return value

    def index(self) -> tuple[np.ndarray, np.ndarray]:
        """The document ids, and where each document starts, with the total at the end."""
        return self._numbers(self._index, self.documents, "<i8"), self._numbers(self._index + 8 * self.documents, self.documents + 1, "<u8").astype(np.int64)

    def ids(self) -> np.ndarray:
        """All ids of the file."""
        rest = np.zeros(0, np.uint32)
        for count, (chunks, bits, _) in zip(reversed(self.counts), reversed(self._levels), strict=True):
            values = self._numbers(chunks, count, "u1").astype(np.uint32)
            goes_on = np.unpackbits(self._numbers(bits, -(-count // 8), "u1"), count=count, bitorder="little").astype(bool)
            values[goes_on] |= rest << np.uint32(8)
            rest = values
        return rest


def _open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    if folder.startswith("file:/") and not folder.startswith("file://"):
        folder = "file://" + folder.removeprefix("file:")
    return fs.FileSystem.from_uri(folder)


def write_token_store(
    spark: SparkSession,
    documents: DataFrame,
    tokenizer_path: str,
    folder: str,
    end_id: int = 2,
    file_ids: int = 8_000_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Encode every whole text, append ``end_id`` and write the ids in ascending order of integer document ids.

    ``folder`` must be new, and on storage that all executors share and that
    ``pyarrow.fs`` can write. A file is closed at ``file_ids`` ids or at the
    end of a task. The table ``folder/files`` names the files in order, and
    only those of tasks that succeeded: what a lost or repeated task left
    behind is never read.

    A null or empty text is its end id alone. Null document ids come first.
    Rows that share an id are stored one after the other, in order of text.
    """
    tokenizer = read_tokenizer(tokenizer_path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with text_encoder(tokenizer) as encoder:
            store, root = _open_folder(folder)
            store.create_dir(f"{root}/codes")
            task, part, held, size = TaskContext.get().partitionId(), 0, [], 0

            def close() -> pa.RecordBatch:
                doc_ids, counts, ids = (np.concatenate(x) for x in zip(*held, strict=True))
                name = f"{task:06d}-{part:04d}-{uuid.uuid4().hex}"
                with store.open_output_stream(f"{root}/codes/{name}") as out:
                    out.write(encode_file(doc_ids, np.concatenate([[0], np.cumsum(counts)]), ids))
                return pa.RecordBatch.from_pydict({"name": [name], "task": pa.array([task], pa.int32()), "part": pa.array([part], pa.int32()), "ids": [len(ids)]})

            for batch in text_slices(batches, "text", ENCODED_BYTES):
                ids, offsets = encoder.encode(batch.column("text"))
                doc_ids = batch.column("id").fill_null(NULL_ID).to_numpy(zero_copy_only=False)
                held.append((doc_ids, np.diff(offsets) + 1, np.insert(ids, offsets[1:], end_id)))
                size += len(held[-1][2])
                if size >= file_ids:
                    yield close()
                    part, held, size = part + 1, [], 0
            if held:
                yield close()

    coded = (
        documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id", "text")
        .mapInArrow(write, "name string, task int, part int, ids long")
    )
    with small_batches(spark):
        coded.write.parquet(f"{folder}/files")


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files back: one row per document with ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``.

    The checksum is that of the ids as little-endian unsigned 32-bit integers.
    """
    files = spark.read.parquet(f"{folder}/files")
    earlier = Window.orderBy("task", "part").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("name", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("before"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open_folder(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(f"{root}/codes/{row['name']}") as source:
                    codes = TokenFile(source)
                    doc_ids, starts = codes.index()
                    data = codes.ids().astype("<u4").view(np.uint8).data
                crc = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(doc_ids.astype(np.int64), mask=doc_ids == NULL_ID),
                        pa.array(starts[:-1] + row["before"]),
                        pa.array(np.diff(starts)),
                        pa.array(crc, pa.int64()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    tasks = max(spark.sparkContext.defaultParallelism, files.count() // FILES_PER_TASK)
    return files.repartition(tasks, "name").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
