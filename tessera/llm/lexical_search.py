"""Find the documents whose terms match a text best, over an index that is built once and kept."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm.array_bytes import pack_arrays, unpack_arrays
from tessera.llm.arrow_text import hash_words, split_words, text_slices
from tessera.llm.impact_treap import ImpactTreap, Top
from tessera.llm.row_keys import ROW_KEY, with_row_keys

# A term is a run of ASCII letters, ASCII digits and characters beyond ASCII.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_TERM_BYTES = bytes(ord(chr(i).lower()) if chr(i).isalnum() else 32 for i in range(128)) + bytes(range(128, 256))
BLOCK_BYTES = 8 << 20
QUERY_BYTES = 4 << 20
_NO_ID = np.iinfo(np.int64).max


def split_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The terms of all rows as numbers in a list of distinct ones, hashes of that list, and where each row's terms start."""
    texts = pc.fill_null(texts, "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int32)
    folded = data[int(offsets[0]) : int(offsets[-1])].to_pybytes().translate(_TERM_BYTES) if data else b""
    folded = pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets - offsets[0]), pa.py_buffer(folded))
    terms, words, starts = split_words(folded)
    return terms, hash_words(words), starts


def _index_block(ids: np.ndarray, texts: pa.Array, documents: int, length: int) -> tuple[bytes, bytes] | None:
    """The terms and the impacts of some documents. Frequent terms and documents of like length lie together, so that cells tell more."""
    terms, hashes, starts = split_terms(texts)
    if not len(terms):
        return None
    lengths = np.diff(starts)
    pairs, often = np.unique(np.repeat(np.arange(len(lengths)), lengths) * len(hashes) + terms, return_counts=True)
    document, term = np.divmod(pairs, len(hashes))
    holders = np.bincount(term, minlength=len(hashes))
    by_holders, by_length = np.argsort(-holders, kind="stable"), np.argsort(lengths, kind="stable")
    row, column = np.argsort(by_holders), np.argsort(by_length)
    weight = 75 + 25 * lengths[document] * documents // length
    impacts = 1_000_000_000 * often // (1000 * often + 12 * weight)
    vocabulary = pack_arrays({"terms": hashes[by_holders], "holders": holders[by_holders].astype(np.int32)})
    return vocabulary, pack_arrays({"ids": ids[by_length], "treap": np.frombuffer(ImpactTreap.build(row[term], column[document], impacts), np.uint8)})


def build_index(spark: SparkSession, documents: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Index every whole text in the new folder ``path``, on storage that all executors share.

    The index has one row per block of documents: the block's terms with the
    number of documents that hold them, and a treap of impacts. An impact is a
    term's share in a document's score before the term's own weight, and grows
    with its number there, less so in long documents. Ids are whole numbers.
    Null and empty texts and texts without terms can't be found. Terms are told
    apart by 64-bit hashes. Other columns aren't read.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    terms = F.coalesce(F.regexp_count("text", F.lit(TERM_PATTERN)), F.lit(0)).cast("long")
    count, length = texts.select(terms.alias("terms")).agg(F.count_if(F.col("terms") > 0), F.coalesce(F.sum("terms"), F.lit(0))).first()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=BLOCK_BYTES):
            ids = batch.column("id").fill_null(_NO_ID).to_numpy(zero_copy_only=False)
            if block := _index_block(ids, batch.column("text"), count, length):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([count]), *(pa.array([x], pa.binary()) for x in block)], names=["documents", "vocabulary", "impacts"]
                )

    texts.mapInArrow(index, "documents long, vocabulary binary, impacts binary").write.parquet(path)


def _find_terms(vocabulary: dict[str, np.ndarray], wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the sorted ``wanted`` terms a block has, and their rows in it."""
    place = np.minimum(np.searchsorted(wanted, vocabulary["terms"]), len(wanted) - 1)
    rows = np.flatnonzero(wanted[place] == vocabulary["terms"])
    return place[rows], rows


def _term_weights(blocks: DataFrame, wanted: np.ndarray) -> np.ndarray:
    """How much each term counts: the more, the fewer of all documents hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for data in batch.column("vocabulary"):
                vocabulary = unpack_arrays(data.as_py())
                place, rows = _find_terms(vocabulary, wanted)
                total[place] += vocabulary["holders"][rows]
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["term", "holders"])

    first = blocks.select("documents").first()
    documents = first["documents"] if first else 0
    holders = np.zeros(len(wanted), np.int64)
    # At most one row comes back for each term of the queries in hand.
    for row in blocks.select("vocabulary").mapInArrow(count, "term long, holders long").groupBy("term").agg(F.sum("holders").alias("holders")).collect():
        holders[row["term"]] = row["holders"]
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)


def _search_blocks(blocks: DataFrame, keys: list[int], texts: list[str | None], limit: int) -> DataFrame:
    """The best documents that each task finds for each query, as query key, id and score."""
    terms, hashes, starts = split_terms(pa.array(texts, pa.string()))
    by_hash = np.argsort(hashes)
    wanted, place = hashes[by_hash], np.argsort(by_hash)
    weights = _term_weights(blocks, wanted) if len(wanted) else np.zeros(0, np.int64)
    queries = []
    for key, start, end in zip(keys, starts[:-1].tolist(), starts[1:].tolist(), strict=True):
        found, often = np.unique(place[terms[start:end]], return_counts=True)
        counts = weights[found] > 0
        if counts.any():
            queries.append((key, found[counts], (weights[found] * often)[counts]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tops = [Top(limit) for _ in queries]
        for batch in batches:
            for data, vocabulary in zip(batch.column("impacts"), batch.column("vocabulary"), strict=True):
                row_of = np.full(len(wanted), -1)
                place, rows = _find_terms(unpack_arrays(vocabulary.as_py()), wanted)
                row_of[place] = rows
                block = unpack_arrays(data.as_py())
                treap = ImpactTreap.load(block["treap"].tobytes())
                for top, (_, found, weight) in zip(tops, queries, strict=True):
                    rows = row_of[found]
                    if (rows >= 0).any():
                        treap.best(rows[rows >= 0], weight[rows >= 0], top, block["ids"])
        ids = np.concatenate([t.ids for t in tops])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.repeat([q[0] for q in queries], [len(t.ids) for t in tops]), pa.int64()),
                pa.array(ids, pa.int64(), mask=ids == _NO_ID),
                pa.array(np.concatenate([t.scores for t in tops]), pa.int64()),
            ],
            names=[ROW_KEY, "id", "score"],
        )

    searched = blocks.select("vocabulary", "impacts") if queries else blocks.select("vocabulary", "impacts").limit(0)
    return searched.mapInArrow(search if queries else lambda _: iter(()), f"{ROW_KEY} long, id long, score long")


def search_index(
    spark: SparkSession, path: str, queries: DataFrame, limit: int = 20, query_id_column: str = "item_id", text_column: str = "text", id_column: str = "doc_id"
) -> DataFrame:
    """The ``limit`` documents with the highest scores above 0 for each query, of equal scores those with the smallest ids.

    A document's score adds up the impacts of the query's terms in it, each
    times the term's weight, repeated terms as often as they occur. Every
    document is considered and the result is exact. Queries are taken in
    parts of a few megabytes, so that any number of them fits into a task; each
    part reads the index once. Every row of ``queries`` is one query, also if
    its id is null or repeated; those without known terms have no result.

    Returns the query's id, ``rank`` from 1, the document's id and ``score``.
    """
    blocks = spark.read.parquet(path)
    asked = with_row_keys(spark, queries.select(F.col(query_id_column).alias("query"), F.col(text_column).alias("text")))
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // QUERY_BYTES
    found = []
    for part in range(parts):
        rows = asked.filter(F.pmod(F.xxhash64(ROW_KEY), F.lit(parts)) == part).select(ROW_KEY, "text").collect()
        found.append(_search_blocks(blocks, [r[ROW_KEY] for r in rows], [r["text"] for r in rows], limit))
    best_first = Window.partitionBy(ROW_KEY).orderBy(F.desc("score"), F.asc_nulls_last("id"))
    ranked = reduce(DataFrame.unionAll, found).withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= limit)
    return ranked.join(asked.select(ROW_KEY, "query"), ROW_KEY).select(F.col("query").alias(query_id_column), "rank", F.col("id").alias(id_column), "score")
