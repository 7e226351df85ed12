import hashlib
import math
import random

import numpy as np
import pytest

from tessera.llm import jobs, metric_trees, vector_codes
from tessera.llm.metric_trees import MetricTree
from tessera.llm.vector_codes import codebook_digest, compress_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, id int, code int, error double"


def brute_force(rows, parts, entries, rounds):
    """Compare every part with every entry, in Python's whole numbers."""
    kept = [r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    kept = sorted(kept, key=lambda r: (r[0], r[1]))
    vectors = [[math.floor(4096 * x) for x in r[1]] for r in kept]
    size = len(vectors[0]) // parts
    cut = [[v[p * size : (p + 1) * size] for v in vectors] for p in range(parts)]

    def square(a, b):
        return sum((x - y) ** 2 for x, y in zip(a, b, strict=True))

    codes, errors, books = [""] * len(kept), [0] * len(kept), []
    for values in cut:
        book = values[:entries]
        for turn in range(rounds + 1):
            nearest = [min(range(len(book)), key=lambda i, v=v: (square(v, book[i]), i)) for v in values]
            if turn < rounds:
                groups = [[v for v, n in zip(values, nearest, strict=True) if n == i] for i in range(len(book))]
                book = [[sum(c) // len(g) for c in zip(*g, strict=True)] if g else e for g, e in zip(groups, book, strict=True)]
        books += [x for e in book for x in e]
        codes = [c + f"{n:02x}" for c, n in zip(codes, nearest, strict=True)]
        errors = [e + square(v, book[n]) for e, v, n in zip(errors, values, nearest, strict=True)]
    labels = {}
    for row, error in zip(kept, errors, strict=True):
        labels[row[2]] = labels.get(row[2], 0) + error
    digest = hashlib.sha256(",".join(map(str, books)).encode()).hexdigest()
    return sorted((r[0], c, e, labels[r[2]]) for r, c, e in zip(kept, codes, errors, strict=True)), digest


def made_vectors(seed, count, width):
    rng = random.Random(seed)
    centres = [[rng.uniform(-1, 1) for _ in range(width)] for _ in range(9)]
    rows = [(i, np.float32([c + rng.gauss(0, 0.1) for c in rng.choice(centres)]).tolist(), rng.choice([1, 2, None])) for i in range(count)]
    same, coarse = rows[3][1], [0.0, 0.5, 1.0]
    rows += [(count + i, same, 5) for i in range(count // 3)]
    # Points on a coarse grid are often as near to one entry as to another.
    rows += [(-i, [rng.choice(coarse) for _ in range(width)], None) for i in range(1, count // 2)]
    rows += [(10**6, None, 1), (10**6 + 1, [None] * width, 1), (-(10**6), [math.nan] + same[1:], 1), (-(10**7), [math.inf] + same[1:], 1)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize(("width", "parts", "entries", "block"), [(16, 8, 16, 4096), (6, 2, 5, 50), (4, 1, 16, 7)])
def test_codes_equal_brute_force(spark, monkeypatch, width, parts, entries, block):
    monkeypatch.setattr(vector_codes, "BLOCK_VECTORS", block)
    monkeypatch.setattr(metric_trees, "LEAF_POINTS", 4)
    rows = made_vectors(width, 150, width)
    table = spark.createDataFrame([(*r, 1, 2, 0.5) for r in rows], SCHEMA).repartition(3)
    found, codebooks = compress_vectors(spark, table, parts, entries)
    expected, digest = brute_force(rows, parts, entries, 6)
    assert sorted(map(tuple, found.collect())) == expected
    assert codebook_digest(codebooks) == digest


def test_tree_assigns_as_all_distances_do(monkeypatch):
    monkeypatch.setattr(metric_trees, "LEAF_POINTS", 8)
    rng = np.random.default_rng(1)
    points = np.concatenate([rng.integers(0, 4, (500, 3)), rng.integers(-(10**6), 10**6, (500, 3)), np.full((300, 3), 7)])
    tree = MetricTree.from_bytes(MetricTree.build(points).to_bytes())
    entries = np.concatenate([rng.integers(0, 4, (6, 3)), [[7, 7, 7], [7, 7, 7]], points[500:504]])
    square = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
    nearest, error = tree.assign(entries)
    assert (nearest == square.argmin(axis=1)).all() and (error == square.min(axis=1)).all()
    sums, counts = tree.totals(entries)
    assert all((sums[i] == points[nearest == i].sum(axis=0)).all() and counts[i] == (nearest == i).sum() for i in range(len(entries)))
    # A ball far from the border between two entries is settled without its points.
    owned, _, looked_at, _ = tree._owners(np.array([[7, 7, 7], [10**7, 0, 0]]))
    assert owned.tolist() == [0] and not len(looked_at)


def test_few_vectors_and_none(spark):
    few = spark.createDataFrame([(1, [0.5, 1.0], 1), (1, [0.5, 1.0], 1), (None, [0.25, 0.0], None)], "vec_id long, embedding array<double>, label int")
    found, codebooks = compress_vectors(spark, few, parts=2)
    assert codebooks.shape == (2, 3, 1)
    assert sorted(found.collect(), key=str) == [(1, "0000", 0, 0), (1, "0000", 0, 0), (None, "0202", 0, 0)]
    found, codebooks = compress_vectors(spark, few.filter("false"))
    assert found.count() == 0 and codebooks.size == 0


def test_job_gives_every_row_the_digest(spark, tmp_path):
    rows = made_vectors(3, 60, 8)
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    expected, digest = brute_force(rows, 8, 16, 6)
    assert sorted(map(tuple, jobs.vector_code_table(spark, str(tmp_path)).collect())) == [(*r, digest) for r in expected]
