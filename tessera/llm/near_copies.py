"""Link documents whose sets of word shingles are nearly equal.

Keys bring together the sets that can link at all. Of the sets with one key,
each is first compared with one other, which finds most groups at the cost of
one comparison a set. Then only sets of different groups are left to compare.
Short sketches rule out nearly all pairs that don't link; the rest are compared
exactly. Two kinds of keys are in use:

* Small sets list subsets of fixed size: the set itself and the set without
  one of its shingles. Two small sets that link share one of these.
* Large sets are found by scanning inverted lists. A set is in the lists of its
  rarest shingles only, as many as suffice for linked sets to meet in one. So a
  passage that a third of all documents quote brings no two of them together.
  A list is scanned in order of size and parted where the next set is too large
  to link with the one before.

The boundary between small and large is where the keys and the list entries
to scan come to the lowest cost on the data at hand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm.arrow_text import hash_words, mix, small_batches, split_words, text_slices, window_hashes
from tessera.llm.components import connected_components
from tessera.llm.row_keys import ROW_KEY, with_row_keys
from tessera.session import scratch_path

BLOCK_SETS = 512
_FIRST_TRIES = 8
_MERGING_ROUNDS = 3
_TABLE_BITS = 22
# Text to take sets from at a time: the arrays for a slice take many times its size.
_SLICE_BYTES = 1 << 20
# About 40 bytes each.
_MAX_BROADCAST_ROWS = 2_000_000


def largest_small_set(percent: int) -> int:
    """Up to this size, linked sets differ by at most one shingle on either side."""
    size = 1
    while all(
        100 * common < percent * (a + b - common)
        for a in range(1, size + 2)
        for b in (size + 1,)
        for common in range(min(a, b) + 1)
        if max(a, b) - common > 1
    ):
        size += 1
    return size


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit hashes, and where each set starts.

    A-Z counts as lower case. A text of fewer words has all of them as its one
    shingle; a text without words has none.
    """
    order, words, offsets = split_words(pc.ascii_lower(texts))
    hashes = mix(hash_words(words))[order] if len(words) else np.zeros(0, np.uint64)
    shingles = window_hashes(hashes, width)
    sets = []
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        if end - start >= width:
            sets.append(np.unique(shingles[start : end - width + 1]))
        else:
            sets.append(window_hashes(hashes[start:end], end - start) + np.uint64(end - start) if end > start else hashes[:0])
    return np.concatenate(sets) if sets else hashes[:0], np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)


def shingle_levels(documents: DataFrame, width: int) -> np.ndarray:
    """How frequent shingles are, as eighths of an octave, in a table of fixed size.

    All shingles of all documents are counted, many in one place of the table.
    Where frequencies differ little from chance, so do the levels; any order of
    the shingles is right, and this one keeps frequent ones out of the lists.
    """
    size, chunk = 1 << _TABLE_BITS, 1 << 16

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.uint32)
        for batch in text_slices(batches, max_bytes=_SLICE_BYTES):
            values, _ = shingle_sets(batch.column("text"), width)
            np.add.at(total, (values >> np.uint64(64 - _TABLE_BITS)).astype(np.int64), np.uint32(1))
        # The four bytes of a count lie apart, so that the many zeros compress well.
        pack = zstandard.ZstdCompressor(level=1).compress
        data = [pack(np.ascontiguousarray(x.view(np.uint8).reshape(-1, 4).T).tobytes()) for x in total.reshape(-1, chunk)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(data)), pa.int32()), pa.array(data, pa.binary())], names=["chunk", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack, totals = zstandard.ZstdDecompressor().decompress, {}
        for batch in batches:
            for number, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                counts = np.ascontiguousarray(np.frombuffer(unpack(data), np.uint8).reshape(4, -1).T).view(np.uint32).ravel()
                totals[number] = totals.get(number, 0) + counts.astype(np.float64)
        levels = [np.minimum(8 * np.log2(1 + x), 255).astype(np.uint8).tobytes() for x in totals.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array(levels, pa.binary())], names=["chunk", "levels"])

    parts = documents.select("text").mapInArrow(count, "chunk int, counts binary").repartition("chunk")
    levels = np.zeros((size // chunk, chunk), np.uint8)
    for row in parts.mapInArrow(add, "chunk int, levels binary").collect():
        levels[row["chunk"]] = np.frombuffer(row["levels"], np.uint8)
    return levels.ravel()


def _list_keys(values: np.ndarray, offsets: np.ndarray, percent: int, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The inverted lists that each set is in, with the number of each key's set.

    Linked sets have at least ``percent`` per cent of the larger one in common,
    so they meet among the first shingles, in any order, that exceed the rest
    by one.
    """
    level = levels[(values >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)].astype(np.uint64)
    ranks = level << np.uint64(56) | values >> np.uint64(8)
    sizes = np.diff(offsets)
    first = np.where(sizes > 0, sizes - -(-sizes * percent // 100) + 1, 0)
    rarest = [np.partition(ranks[a : a + n], k - 1)[:k] for a, n, k in zip(offsets.tolist(), sizes.tolist(), first.tolist()) if n]
    keys = mix(np.concatenate(rarest)).view(np.int64) if rarest else np.zeros(0, np.int64)
    return keys, np.repeat(np.arange(len(sizes)), first)


def _subset_keys(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of small sets, with the number of each key's set: the whole set, and the set without each shingle in turn."""
    sizes = np.diff(offsets)
    mixed = mix(values)
    row = np.repeat(np.arange(len(sizes)), sizes)
    total = np.zeros(len(sizes), np.uint64)
    np.add.at(total, row, mixed)
    some = np.flatnonzero(sizes)
    return mix(np.concatenate([total[some], total[row] - mixed])).view(np.int64), np.concatenate([some, row])


def _nodes(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A hash of each whole set."""
    node = np.zeros(len(offsets) - 1, np.uint64)
    np.add.at(node, np.repeat(np.arange(len(node)), np.diff(offsets)), mix(values ^ np.uint64(0x5851F42D4C957F2D)))
    return node.view(np.int64)


def _sketches(values: np.ndarray, offsets: np.ndarray, use: np.ndarray) -> list[bytes | None]:
    """For each set in ``use``, bits that each of its shingles flips one of; there are at least twice as many bits as shingles.

    Two sets differ by at least as many shingles as their sketches do by bits.
    """
    out: list[bytes | None] = [None] * len(use)
    for i in np.flatnonzero(use).tolist():
        held = values[offsets[i] : offsets[i + 1]]
        bits = max(256, 2 << (len(held) - 1).bit_length())
        flips = np.bincount((held & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
        out[i] = np.packbits((flips & 1).astype(np.uint8), bitorder="little").tobytes()
    return out


def _fewest_differences(sketches: list[bytes], others: list[bytes]) -> np.ndarray:
    """The least number of shingles that two sets with these sketches differ by, for each set of the first list and each of the second."""
    out = np.zeros((len(sketches), len(others)), np.int64)
    lengths = [np.array([len(x) for x in side]) for side in (sketches, others)]

    def folded(side: list[bytes], some: np.ndarray, length: int) -> np.ndarray:
        return np.array([np.bitwise_xor.reduce(np.frombuffer(side[i], np.uint64).reshape(-1, length // 8), axis=0) for i in some])

    for length in np.unique(np.concatenate(lengths)).tolist():
        # The shorter sketch of a pair sets the number of bits to compare.
        long, exact = ([np.flatnonzero(test(n, length)) for n in lengths] for test in (np.greater_equal, np.equal))
        for rows, columns in ((exact[0], long[1]), (np.setdiff1d(long[0], exact[0]), exact[1])):
            if len(rows) and len(columns):
                right = folded(others, columns, length)
                for i, row in zip(rows.tolist(), folded(sketches, rows, length), strict=True):
                    out[i, columns] = np.bitwise_count(right ^ row).sum(axis=1)
    return out


def _choose(values: np.ndarray, offsets: np.ndarray, use: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same sets, with those not in ``use`` made empty."""
    sizes = np.diff(offsets)
    return values[np.repeat(use, sizes)], np.concatenate([[0], np.cumsum(np.where(use, sizes, 0))])


def _lists(keys: np.ndarray, rows: np.ndarray, count: int) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=count))])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys[np.argsort(rows, kind="stable")]))


def _describe_sets(documents: DataFrame, width: int, percent: int, levels: Broadcast) -> DataFrame:
    """One row per document: its row key and id, the set's size, a hash of the whole set, its sketch, and its keys of both kinds.

    Of equal sets in one task only the first has keys and a sketch, and only small sets have subsets.
    """
    largest = largest_small_set(percent)
    id_type = documents.schema["id"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in text_slices(batches, max_bytes=_SLICE_BYTES):
            values, offsets = shingle_sets(batch.column("text"), width)
            sizes, nodes = np.diff(offsets), _nodes(values, offsets)
            new = np.array([not (n in seen or seen.add(n)) for n in nodes.tolist()], bool)
            subsets = _subset_keys(*_choose(values, offsets, new & (sizes <= largest)))
            lists = _list_keys(*_choose(values, offsets, new), percent, levels.value)
            sketches = pa.array(_sketches(values, offsets, new & (sizes > 0)), pa.binary())
            keys = [_lists(*subsets, len(sizes)), _lists(*lists, len(sizes))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(ROW_KEY), batch.column("id"), pa.array(sizes), pa.array(nodes), sketches, *keys],
                names=[ROW_KEY, "id", "size", "node", "sketch", "subsets", "lists"],
            )

    return documents.mapInArrow(
        describe, f"{ROW_KEY} long, id {id_type}, size long, node long, sketch binary, subsets array<long>, lists array<long>"
    )


def _boundary(sets: DataFrame, largest: int) -> int:
    """The size up to which listing subsets costs less than scanning inverted lists.

    A set costs its keys plus, per key, the entries of that key's list.
    """
    small = sets.filter(F.col("size").between(1, largest))
    every = Window.partitionBy("kind", "key")
    costs = (
        small.select("size", F.explode("subsets").alias("key"), F.lit("subsets").alias("kind"))
        .union(small.select("size", F.explode("lists").alias("key"), F.lit("lists").alias("kind")))
        .groupBy("kind", "key", "size")
        .count()
        .withColumn("cost", F.col("count") * (1 + F.sum("count").over(every)))
        .groupBy("kind", "size")
        .agg(F.sum("cost").alias("cost"))
        .collect()
    )
    cost = {(r["kind"], r["size"]): r["cost"] for r in costs}
    total = {
        limit: sum(cost.get(("subsets" if size <= limit else "lists", size), 0) for size in range(1, largest + 1)) for limit in range(largest + 1)
    }
    return min(total, key=total.get)


def _scan_lists(entries: DataFrame, percent: int) -> DataFrame:
    """Deal the different sets (key, size, node) of each list to the first of them that is large enough, as (key, first, node).

    Where a set is too large to link with the one before it in order of size,
    it can't link with any earlier one, and the list starts afresh. Lists of
    one set, which are most, have no rows.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key, last_size, last_node = None, 0, None
        for batch in batches:
            if not batch.num_rows:
                continue
            key, size, node = (batch.column(c).to_numpy() for c in ("key", "size", "node"))
            starts = np.concatenate([[True], (key[1:] != key[:-1]) | (100 * size[:-1] < percent * size[1:])])
            starts = np.flatnonzero(starts)
            first = node[starts]
            if key[0] == last_key and 100 * last_size >= percent * size[0]:
                first = np.concatenate([[last_node], first[1:]])
            last_key, last_size, last_node = key[-1], size[-1], first[-1]
            first = np.repeat(first, np.diff(np.append(starts, len(key))))
            differ = first != node
            yield pa.RecordBatch.from_arrays([pa.array(x[differ]) for x in (key, first, node)], names=["key", "first", "node"])

    return entries.repartition("key").sortWithinPartitions("key", "size").mapInArrow(scan, "key long, first long, node long")


def _may_link(distance: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of together these sizes can link if they differ by ``distance`` shingles."""
    return (100 + percent) * distance <= (100 - percent) * sizes


def _closest_pairs(lists: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pair each set with the first one of the lists that it shares most often, unless sketches rule out a link."""
    shared = lists.groupBy(F.col("first").alias("a"), F.col("node").alias("b")).agg(F.count("*").alias("shared"))
    closest = shared.groupBy("b").agg(F.max_by("a", F.struct("shared", "a")).alias("a"))
    sides = [nodes.select(F.col("node").alias(x), *(F.col(c).alias(f"{c}_{x}") for c in ("row", "size", "sketch"))) for x in "ab"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketches = zip(batch.column("sketch_a").to_pylist(), batch.column("sketch_b").to_pylist(), strict=True)
            distance = np.array([_fewest_differences([a], [b])[0, 0] for a, b in sketches], np.int64)
            yield batch.select(["a", "b", "row_a", "row_b"]).filter(pa.array(_may_link(distance, batch.column("size").to_numpy(), percent)))

    joined = closest.join(sides[0], "a").join(sides[1], "b").withColumn("size", F.col("size_a") + F.col("size_b"))
    return joined.select("a", "b", "row_a", "row_b", "size", "sketch_a", "sketch_b").mapInArrow(compare, "a long, b long, row_a long, row_b long")


def _pairs_between_groups(lists: DataFrame, groups: DataFrame, nodes: DataFrame, percent: int, closest: bool = False) -> DataFrame:
    """The pairs of sets that share a list (key, first, node) but not yet a group, and whose sketches allow a link.

    Lists with the same sets, like those of a passage that many texts quote,
    are taken once. Their sketches are compared in blocks, so no task holds a
    long list. With ``closest``, each group has only its most similar pair in
    each block. Returns (a, b, row_a, row_b, group, group_b, distance).
    """
    members = lists.union(lists.select("key", "first", "first").distinct()).join(groups, "node", "left")
    members = members.withColumn("group", F.coalesce("component", "node")).drop("component").distinct()
    content = (F.count("*").alias("sets"), F.sum(F.xxhash64("node").cast("decimal(20,0)")).alias("content"))
    mixed = members.groupBy("key", "first").agg(F.min("group").alias("low"), F.max("group").alias("high"), *content).filter("low < high")
    mixed = mixed.groupBy("sets", "content").agg(F.min(F.struct("key", "first")).alias("list"))
    mixed = mixed.select("list.*", F.ceil(F.col("sets") / BLOCK_SETS).cast("int").alias("blocks"))
    held = members.join(mixed, ["key", "first"]).withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    held = held.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).join(nodes, "node")
    place = ["key", "first", "upper", "lower"]
    held = held.withColumns({"upper": F.least("block", "other"), "lower": F.greatest("block", "other")})
    held = held.select(*place, "block", "node", "group", "row", "size", "sketch")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs(rows: list[tuple]) -> tuple[np.ndarray, ...]:
            node, group, row, size = np.array([r[5:9] for r in rows], np.int64).T
            split = sum(r[4] == rows[0][2] for r in rows) if rows[0][2] != rows[0][3] else 0
            first, second = (slice(split), slice(split, None)) if split else (slice(None), slice(None))
            sketches = [r[9] for r in rows]
            distance = _fewest_differences(sketches[first], sketches[second])
            possible = _may_link(distance, size[first][:, None] + size[second][None], percent) & (group[first][:, None] != group[second][None])
            a, b = np.nonzero(possible if split else np.triu(possible, 1))
            found, b = distance[a, b], b + split
            if closest:
                order = np.argsort(found, kind="stable")
                # Of either side's groups, where each comes first.
                first_of = [np.unique(group[x][order], return_index=True)[1] for x in (a, b)]
                best = order[np.unique(np.concatenate(first_of))]
                a, b, found = a[best], b[best], found[best]
            a, b = np.where(group[a] < group[b], a, b), np.where(group[a] < group[b], b, a)
            return node[a], node[b], row[a], row[b], group[a], group[b], found

        def batch_of(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], names=columns)

        waiting: list[tuple] = []
        for batch in batches:
            found = []
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if waiting and row[:4] != waiting[0][:4]:
                    found.append(pairs(waiting))
                    waiting = []
                waiting.append(row)
            if found:
                yield batch_of(found)
        if waiting:
            yield batch_of([pairs(waiting)])

    columns = ["a", "b", "row_a", "row_b", "group", "group_b", "distance"]
    in_order = held.repartition(*place).sortWithinPartitions(*place, "block")
    return in_order.mapInArrow(compare, ", ".join(f"{c} long" for c in columns)).distinct()


def _confirm_links(pairs: DataFrame, rows: DataFrame, width: int, percent: int) -> DataFrame:
    """Of the stored pairs (a, b, row_a, row_b), those whose whole sets link.

    The texts of all sets paired with one set ``a`` come together with its own,
    in blocks if there are many.
    """
    blocks = pairs.groupBy("a").agg(F.ceil(F.count("*") / BLOCK_SETS).alias("blocks"))
    placed = pairs.join(blocks, "a").withColumn("block", F.pmod(F.xxhash64("b"), F.col("blocks")))
    centres = placed.select("a", "block", F.col("a").alias("node"), F.col("row_a").alias("row")).distinct()
    wanted = centres.union(placed.select("a", "block", "b", "row_b"))
    if wanted.count() <= _MAX_BROADCAST_ROWS:
        # Only the texts that are asked for leave their tasks.
        wanted = F.broadcast(wanted)
    texts = rows.select("text", F.col(ROW_KEY).alias("row")).join(wanted, "row").select("a", "block", "node", "text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre = np.zeros(0, np.uint64)
        for batch in text_slices(batches, max_bytes=_SLICE_BYTES):
            values, offsets = shingle_sets(batch.column("text"), width)
            a, node = (batch.column(c).to_numpy() for c in ("a", "node"))
            linked = np.zeros(len(a), bool)
            for i, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
                held = values[start:end]
                if a[i] == node[i]:
                    centre = held
                    continue
                common = int((centre[np.minimum(np.searchsorted(centre, held), len(centre) - 1)] == held).sum())
                linked[i] = 100 * common >= percent * (len(centre) + len(held) - common)
            yield pa.RecordBatch.from_arrays([pa.array(a[linked]), pa.array(node[linked])], names=["a", "b"])

    in_order = texts.repartition("a", "block").sortWithinPartitions("a", "block", F.col("node") != F.col("a"))
    return in_order.mapInArrow(compare, "a long, b long")


def _written(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """The rows, written to the shared folder and read back, so that joins can split the hot keys of what was a group."""
    path = scratch_path(spark, name)
    rows.write.parquet(path)
    return spark.read.parquet(path)


def _written_from_texts(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """As :func:`_written`, for rows that Python makes from whole texts."""
    with small_batches(spark):
        return _written(spark, rows, name)


def _link_sets(spark: SparkSession, rows: DataFrame, sets: DataFrame, lists: DataFrame, width: int, percent: int) -> DataFrame:
    """Group the sets that share lists by their links, as (node, component) for each set with a link."""
    # One document stands for each set; its text gives the shingles once more.
    first_row = F.min_by(F.struct("size", "sketch"), ROW_KEY)
    nodes = sets.filter("sketch IS NOT NULL").groupBy("node").agg(F.min(ROW_KEY).alias("row"), first_row.alias("of")).select("node", "row", "of.*")
    nodes = _written(spark, nodes, "distinct-sets")

    closest = _written(spark, _closest_pairs(lists, nodes, percent), "pairs")
    links = _written_from_texts(spark, _confirm_links(closest, rows, width, percent), "found-links")
    components = connected_components(spark, links)

    # Groups grow together by their most similar pairs, so that large ones don't meet in pieces below.
    for _ in range(_MERGING_ROUNDS):
        pairs = _written(spark, _pairs_between_groups(lists, components, nodes, percent, closest=True), "pairs")
        found = _written_from_texts(spark, _confirm_links(pairs.select("a", "b", "row_a", "row_b"), rows, width, percent), "found-links")
        if found.isEmpty():
            break
        links = links.union(found)
        components = connected_components(spark, links)

    # Two groups need one link. The most similar pairs are tried first, then ever more of those that are left.
    pairs = _written(spark, _pairs_between_groups(lists, components, nodes, percent), "pairs")
    tries = _FIRST_TRIES
    while not pairs.isEmpty():
        in_turn = Window.partitionBy("group", "group_b").orderBy("distance", "a", "b")
        ranked = _written(spark, pairs.withColumn("turn", F.row_number().over(in_turn)), "pairs")
        found = _written_from_texts(spark, _confirm_links(ranked.filter(F.col("turn") <= tries).drop("turn"), rows, width, percent), "found-links")
        if not found.isEmpty():
            links = links.union(found)
            components = connected_components(spark, links)
        left = ranked.filter(F.col("turn") > tries).drop("turn", "group", "group_b")
        for node, name in (("a", "x"), ("b", "y")):
            of = components.select(F.col("node").alias(node), F.col("component").alias(name))
            left = left.join(of, node, "left").withColumn(name, F.coalesce(name, node))
        left = left.filter("x != y").withColumn("group", F.least("x", "y")).withColumn("group_b", F.greatest("x", "y")).drop("x", "y")
        pairs, tries = _written(spark, left, "pairs"), tries * _FIRST_TRIES
    return components


def _group_rows(spark: SparkSession, rows: DataFrame, width: int, percent: int) -> DataFrame:
    """For stored rows (``ROW_KEY``, id, text): key and id, the set's ``size``, ``component_id``, and whether the row is the one of its group that is ``kept``."""
    with small_batches(spark):
        levels = spark.sparkContext.broadcast(shingle_levels(rows, width))
    sets = _written_from_texts(spark, _describe_sets(rows, width, percent, levels), "shingle-sets")
    limit = _boundary(sets, largest_small_set(percent))

    size = F.col("size")
    subsets = sets.filter(size.between(1, limit)).select(F.explode("subsets").alias("key"), F.lit(0).cast("long").alias("size"), "node")
    lists = sets.filter(size * 100 >= percent * (limit + 1)).select(F.explode("lists").alias("key"), "size", "node")
    lists = _written(spark, _scan_lists(lists.union(subsets), percent), "lists")
    components = _link_sets(spark, rows, sets, lists, width, percent)

    labelled = sets.select(ROW_KEY, "id", "size", "node").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = F.min(F.struct(F.col("id").isNull().alias("unknown"), "id", ROW_KEY)).alias("first")
    groups = labelled.filter("size > 0").groupBy(F.col("component").alias("group")).agg(smallest, F.count("*").alias("members")).filter("members > 1")
    groups = _written(spark, groups.select("group", F.col("first.id").alias("first"), F.col(f"first.{ROW_KEY}").alias("first_row")), "groups")
    in_group = (F.col("component") == F.col("group")) & (F.col("size") > 0)
    return labelled.join(groups, in_group, "left").select(
        ROW_KEY, "id", "size", F.coalesce("first", "id").alias("component_id"), F.coalesce(F.col(ROW_KEY) == F.col("first_row"), F.lit(True)).alias("kept")
    )


def near_copy_groups(
    spark: SparkSession,
    documents: DataFrame,
    width: int = 5,
    percent: int = 80,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group documents that are linked, directly or through others.

    Documents link when their sets of ``width``-word shingles have at least
    ``percent`` per cent of their union in common. No link between different
    sets is missed and none is dropped. Documents with equal sets count as one
    throughout, so copies cost no comparisons. A family of many different sets
    is compared in blocks of bounded size, spread over tasks.

    Returns one row per input row: the id, ``n_shingles`` and ``component_id``,
    the smallest id of the group. A text of fewer words than ``width`` has one
    shingle, all of it; null texts and texts without words have none and are
    alone. A null id is never the smallest unless the group has no other.
    Other columns are not read. Sets and shingles are told apart by 64-bit
    hashes.
    """
    rows = with_row_keys(spark, documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")))
    return _group_rows(spark, rows, width, percent).select(F.col("id").alias(id_column), F.col("size").alias("n_shingles"), "component_id")


def drop_near_copies(
    spark: SparkSession,
    documents: DataFrame,
    width: int = 5,
    percent: int = 80,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The documents with one row of each group of near copies, one with the smallest id; options as for :func:`near_copy_groups`."""
    rows = with_row_keys(spark, documents)
    groups = _group_rows(spark, rows.select(ROW_KEY, F.col(id_column).alias("id"), F.col(text_column).alias("text")), width, percent)
    return rows.join(groups.filter("NOT kept").select(ROW_KEY), ROW_KEY, "left_anti").select(*documents.columns)
