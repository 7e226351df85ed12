"""Compress vectors to short codes: one codebook entry for each of a vector's parts."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.metric_trees import MetricTree
from tessera.session import scratch_path

BLOCK_VECTORS = 4096


def _whole_numbers(vectors: DataFrame, id_column: str, vector_column: str, label_column: str, scale: int) -> DataFrame:
    """Usable vectors as ``id``, ``label`` and ``numbers``, each component times ``scale`` and rounded down."""
    component = F.col("vector")
    finite = F.forall(component, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        vectors.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"), F.col(vector_column).cast("array<double>").alias("vector"))
        .filter(F.coalesce(finite, F.lit(False)))
        .select("id", "label", F.transform("vector", lambda x: F.floor(x * scale)).alias("numbers"))
    )


def _plant_trees(numbers: DataFrame, parts: int) -> DataFrame:
    """Blocks of vectors: their ids and labels, and a tree over each part of them."""
    kinds = {f.name: f.dataType.simpleString() for f in numbers.schema}

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(held: pa.Table) -> pa.RecordBatch:
            held = held.combine_chunks()
            ids, labels, values = (held.column(c).chunk(0) for c in ("id", "label", "numbers"))
            points = values.flatten().to_numpy(zero_copy_only=False).reshape(len(held), parts, -1)
            trees = [MetricTree.build(points[:, part]).to_bytes() for part in range(parts)]
            whole = pa.array([0, len(held)], pa.int32())
            lists = [pa.ListArray.from_arrays(whole, x) for x in (ids, labels)]
            return pa.RecordBatch.from_arrays([*lists, pa.array([trees], pa.list_(pa.binary()))], names=["ids", "labels", "trees"])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_VECTORS):
                held.append(batch.slice(start, BLOCK_VECTORS))
                if sum(b.num_rows for b in held) >= BLOCK_VECTORS:
                    yield block(pa.Table.from_batches(held))
                    held = []
        if sum(b.num_rows for b in held):
            yield block(pa.Table.from_batches(held))

    return numbers.mapInArrow(plant, f"ids array<{kinds['id']}>, labels array<{kinds['label']}>, trees array<binary>")


def _totals(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """For each part and entry, the sum of the vectors' parts nearest to it, and last their number."""
    parts, entries, width = codebooks.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for trees in batch.column("trees"):
                for part, tree in enumerate(trees):
                    sums, counts = MetricTree.from_bytes(tree.as_py()).totals(codebooks[part])
                    total[part, :, :width] += sums
                    total[part, :, width] += counts
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells, pa.int64()), pa.array(total.ravel()[cells])], names=["cell", "value"])

    # As many rows come back as the codebooks have numbers, however many vectors there are.
    total = np.zeros(parts * entries * (width + 1), np.int64)
    for row in blocks.select("trees").mapInArrow(add, "cell long, value long").groupBy("cell").agg(F.sum("value").alias("value")).collect():
        total[row["cell"]] = row["value"]
    return total.reshape(parts, entries, width + 1)


def _refine(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Replace each entry by the mean, rounded down, of the parts nearest to it; an unused entry stays."""
    total = _totals(blocks, codebooks)
    counts = total[:, :, -1:]
    return np.where(counts > 0, total[:, :, :-1] // np.maximum(counts, 1), codebooks)


def _encode(blocks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    kinds = {f.name: f.dataType.elementType.simpleString() for f in blocks.schema if f.name != "trees"}
    digits = np.array([f"{i:02x}" for i in range(codebooks.shape[1])], object)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, trees in enumerate(batch.column("trees")):
                found = [MetricTree.from_bytes(tree.as_py()).assign(codebooks[part]) for part, tree in enumerate(trees)]
                codes = reduce(np.add, (digits[entry] for entry, _ in found))
                error = sum(error for _, error in found)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("ids")[i].values, batch.column("labels")[i].values, pa.array(codes, pa.string()), pa.array(error, pa.int64())],
                    names=["id", "label", "code", "error"],
                )

    return blocks.mapInArrow(encode, f"id {kinds['ids']}, label {kinds['labels']}, code string, error long")


def compress_vectors(
    spark: SparkSession,
    vectors: DataFrame,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> tuple[DataFrame, np.ndarray]:
    """Learn a codebook for each part of the vectors and give every vector its code.

    Vectors are cut into ``parts`` equal parts of whole numbers (components
    times ``scale``, rounded down). The parts of the vectors with the smallest
    ids are the first entries. Each round replaces every entry by the mean of
    the parts nearest to it; of equally near entries the first counts. All
    vectors take part, and the result is the same however they are stored.

    Metric trees over blocks of vectors are built once and kept in the shared
    folder. A round reads them, and settles whole balls at once where one entry
    is nearest throughout.

    Returns the codes and the codebooks (part, entry, position). The codes have
    one row per usable vector: its id, ``code`` (two hexadecimal digits a part),
    ``error`` (the squared distance from vector to entries) and ``label_error``,
    the errors summed over all vectors of the same label, null being one.
    Vectors that are null or have null or non-finite components are left out.
    Rows that share an id each count; those with a null id come last among the
    first entries. With fewer vectors than ``entries``, codebooks are shorter;
    without any, they and the result are empty. Vectors must have one length,
    a multiple of ``parts``, and components below 100,000. Other columns aren't
    read.
    """
    numbers = _whole_numbers(vectors, id_column, vector_column, label_column, scale)
    first = numbers.orderBy(F.col("id").asc_nulls_last(), "numbers").limit(entries).select("numbers").collect()
    blocks_path, codes_path = scratch_path(spark, "vector-trees"), scratch_path(spark, "vector-codes")
    _plant_trees(numbers, parts).write.parquet(blocks_path)
    blocks = spark.read.parquet(blocks_path)
    codebooks = np.array([r["numbers"] for r in first], np.int64).reshape(len(first), parts, -1 if first else 0).transpose(1, 0, 2)
    for _ in range(rounds if first else 0):
        codebooks = _refine(blocks, codebooks)

    _encode(blocks, codebooks).write.parquet(codes_path)
    codes = spark.read.parquet(codes_path)
    totals = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    found = codes.join(totals, F.col("label").eqNullSafe(F.col("of")))
    return found.select(F.col("id").alias(id_column), "code", "error", "label_error"), codebooks


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all entries' numbers by part, entry and position, joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
