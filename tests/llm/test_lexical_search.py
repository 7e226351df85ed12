import math
import random
import re
import string
from collections import Counter

import numpy as np
import pytest

from tessera.llm import impact_treap, jobs, lexical_search
from tessera.llm.impact_treap import ImpactTreap, Top
from tessera.llm.lexical_search import TERM_PATTERN, build_index, search_index
from tessera.session import scratch_path

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def terms_of(text):
    return re.findall(TERM_PATTERN, (text or "").translate(LOWER))


def brute_force(documents, queries, limit):
    """Score every document for every query, in Python's whole numbers."""
    held = [(i, Counter(terms_of(text))) for i, text in documents]
    held = [(i, c) for i, c in held if c]
    total, length = len(held), sum(sum(c.values()) for _, c in held)
    holders = Counter(t for _, c in held for t in c)
    out = []
    for query, text in queries:
        scores = []
        for i, counts in held:
            m = 100 - 25 + (25 * sum(counts.values()) * total) // length
            score = 0
            for term in terms_of(text):
                if tf := counts[term]:
                    w = math.floor(1000 * math.log((2 * total + 2) / (2 * holders[term] + 1)))
                    score += w * (1_000_000_000 * tf // (1000 * tf + 12 * m))
            if score > 0:
                scores.append((-score, i is None, i))
        out += [(query, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scores)[:limit], 1)]
    return out


@pytest.mark.parametrize(("limit", "block", "query_bytes", "batch"), [(20, 8 << 20, 4 << 20, 512), (3, 2000, 100, 4)])
def test_ranks_equal_brute_force(spark, monkeypatch, documents, rows, limit, block, query_bytes, batch):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block)
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", query_bytes)
    monkeypatch.setattr(impact_treap, "_BATCH", batch)
    rng = random.Random(8)
    texts = [" ".join(rng.choice(r[1].split() or ["-"]) for _ in range(9)) for r in rng.choices([r for r in rows if r[1]], k=12)]
    queries = list(enumerate([*texts, "the THE the über.", "nowhere", "", None, "!?", "É é", rows[3][1]]))
    path = scratch_path(spark, "index")
    build_index(spark, documents, path)
    table = spark.createDataFrame([(*q, 1, 2) for q in queries], "item_id long, text string, rank int, score int")
    found = search_index(spark, path, table, limit)
    assert sorted(map(tuple, found.collect())) == sorted(brute_force([r[:2] for r in rows], queries, limit))


def test_repeated_and_missing_ids(spark):
    documents = [(3, "a b"), (3, "a b"), (None, "a b"), (1, "a b"), (2, None), (4, "c"), (5, "d e f")]
    queries = [(7, "A"), (7, "A"), (None, "c c")]
    path = scratch_path(spark, "index")
    build_index(spark, spark.createDataFrame(documents, "doc_id int, text string"), path)
    found = search_index(spark, path, spark.createDataFrame(queries, "item_id int, text string")).collect()
    assert sorted(map(tuple, found), key=str) == sorted(brute_force(documents, queries, 20), key=str)


def test_far_ranges_are_not_looked_at(monkeypatch):
    """Made-up impacts: one document stands out, and few cells are read to find it."""
    monkeypatch.setattr(impact_treap, "_BATCH", 1)
    rows, columns = (x.ravel() for x in np.meshgrid(np.arange(4), np.arange(1024)))
    impacts = np.where(columns == 700, 900, 10 + columns % 7)
    treap, steps = ImpactTreap.load(ImpactTreap.build(rows, columns, impacts)), []
    top = Top(1)
    offer = top.offer
    top.offer = lambda scores, ids: (steps.append(len(ids)), offer(scores, ids))
    treap.best(np.arange(4), np.array([1, 2, 3, 4]), top, np.arange(1024))
    assert (top.scores.tolist(), top.ids.tolist(), sum(steps)) == ([9000], [700], 2)


def test_job_and_empty_tables(spark, documents, no_documents, rows, tmp_path):
    queries = [(1, "river stone"), (2, "light")]
    table = spark.createDataFrame(queries, "item_id long, text string")
    for folder, docs, items in (("full", documents, table), ("empty", no_documents, table), ("unasked", documents, table.limit(0))):
        docs.write.parquet(f"{tmp_path}/{folder}/documents.parquet")
        items.write.parquet(f"{tmp_path}/{folder}/benchmark.parquet")
    assert sorted(map(tuple, jobs.benchmark_matches(spark, f"{tmp_path}/full").collect())) == brute_force([r[:2] for r in rows], queries, 20)
    assert jobs.benchmark_matches(spark, f"{tmp_path}/empty").count() == jobs.benchmark_matches(spark, f"{tmp_path}/unasked").count() == 0
