import hashlib
import re
import string
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tessera.llm import jobs, large_groups
from tessera.llm.exact_copies import drop_exact_copies, find_exact_copies, text_hash
from tessera.llm.large_groups import join_groups
from tessera.llm.mixing import count_copies, mix_documents

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def test_equal_texts_keep_the_largest_id(spark, documents, rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[(text or "").translate(LOWER)].append(doc_id)
    want = {i: (max(ids), len(ids), i == max(ids)) for ids in groups.values() for i in ids}
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in find_exact_copies(spark, documents).collect()}
    assert got == want
    kept = drop_exact_copies(spark, documents)
    assert kept.columns == documents.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(max(ids) for ids in groups.values())


def test_texts_that_differ_late_are_no_copies(spark):
    table = spark.createDataFrame([(1, "a" * 5000 + "b"), (2, "a" * 5000 + "c"), (3, "A" * 5000 + "B")], "doc_id long, text string")
    assert {r["doc_id"]: r["keep_id"] for r in find_exact_copies(spark, table).collect()} == {1: 3, 2: 2, 3: 3}


def test_large_and_small_groups_join_alike(spark, monkeypatch):
    rows = spark.createDataFrame([(i, min(i % 7, 3)) for i in range(70)], "id long, k long")
    groups = rows.groupBy("k").agg(F.count("*").alias("members")).where("k > 0")
    want = sorted(map(tuple, rows.join(groups, "k").collect()))
    for most in (1, 5, 10_000):
        monkeypatch.setattr(large_groups, "MAX_LARGE_GROUPS", most)
        assert sorted(map(tuple, join_groups(rows, groups, ["k"], "members", 70).select("k", "id", "members").collect())) == want


def test_text_hash(documents, rows):
    got = {r[0]: r[1] for r in documents.select("doc_id", text_hash(F.col("text"))).collect()}
    assert got == {i: hashlib.sha256((t or "").translate(LOWER).encode()).hexdigest() for i, t, *_ in rows}


def test_odd_tables_for_copies(spark, no_documents, null_id_documents, clashing_documents):
    assert find_exact_copies(spark, no_documents).collect() == []
    assert find_exact_copies(spark, null_id_documents).count() == null_id_documents.count()
    assert drop_exact_copies(spark, clashing_documents).columns == clashing_documents.columns


def test_one_row_of_each_text_stays_whatever_the_ids(spark):
    # Made-up texts: a row delivered twice, copies without an id, and texts that only share a null or repeated id.
    rows = [(1, "one"), (1, "one"), (None, "two"), (None, "two"), (None, "three"), (4, "four"), (4, "five"), (3, "five"), (None, "four")]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    want = [(1, "one"), (4, "five"), (4, "four"), (None, "three"), (None, "two")]
    assert sorted(map(tuple, drop_exact_copies(spark, table).collect()), key=str) == sorted(want, key=str)
    found = find_exact_copies(spark, table).collect()
    assert len(found) == len(rows) and sum(r["kept"] for r in found) == len(want)


def test_hashes_stay_with_their_rows(spark, null_id_documents, tmp_path):
    null_id_documents.write.parquet(str(tmp_path / "documents.parquet"))
    want = null_id_documents.select("doc_id", text_hash(F.col("text"))).collect()
    got = jobs.exact_duplicates(spark, str(tmp_path)).select("doc_id", "text_sha256").collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, want), key=str)


def expected_targets(sizes: dict) -> dict:
    """Share by weight, cut off at the limits, and share again until none is above."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    fixed = {}
    while True:
        free = [s for s in names if s not in fixed]
        rest = sum(sizes.values()) - sum(fixed.values())
        target = fixed | {s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
        above = {s: 3.0 * sizes[s] for s in free if target[s] > 3 * sizes[s]}
        if not above:
            return target
        fixed |= above


def test_mix_meets_its_targets(documents, rows):
    mix = F.col("mix")
    got = count_copies(documents).select("doc_id", "source", mix["size"], mix["source_size"], mix["target"], mix["copies"]).collect()
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, *_ in rows}
    sizes, taken = defaultdict(int), defaultdict(int)
    for doc_id, _, _, source, _ in rows:
        sizes[source] += size[doc_id]
    targets = expected_targets(sizes)
    assert len(got) == len(rows)
    for doc_id, source, words, source_size, target, copies in map(tuple, got):
        assert (words, source_size) == (size[doc_id], sizes[source])
        assert target == pytest.approx(targets[source])
        assert 0 <= copies <= 3
        taken[source] += copies * words
    largest = defaultdict(int)
    for doc_id, _, _, source, _ in rows:
        largest[source] = max(largest[source], size[doc_id])
    for source, words in taken.items():
        assert abs(words - targets[source]) <= 0.2 * targets[source] + largest[source]
    again = count_copies(documents.repartition(3)).select("doc_id", mix["copies"]).collect()
    assert dict(map(tuple, again)) == {r[0]: r[5] for r in got}


def test_copies_equal_a_walk_along_each_source(documents):
    """With the documents in the order of the draw, each is taken once per whole number that its step passes."""
    mix = F.col("mix")
    hashed = F.pmod(F.xxhash64("doc_id", mix["size"], F.lit(0)), F.lit(256))
    offset = F.pmod(F.xxhash64(F.when(F.col("source").isNull(), "").otherwise(F.concat(F.lit("="), "source")), F.lit(0)), F.lit(1 << 20)) / (1 << 20)
    band = F.floor(F.log2(mix["size"] + 1) * 8)
    drawn = count_copies(documents).select("source", band.alias("band"), hashed.alias("hashed"), "mix.*", "doc_id", offset.alias("offset")).collect()
    places = {}
    for r in sorted(drawn, key=lambda r: (r["band"], r["hashed"], r["size"], r["doc_id"])):
        place = places[r["source"]] = places.get(r["source"], 0) + 1
        rate = r["target"] / r["source_size"] if r["source_size"] else 0
        assert r["copies"] == int(place * rate + r["offset"]) - int((place - 1) * rate + r["offset"])


def test_mixing_job_equals_the_operator(spark, documents, tmp_path):
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: (r["size"], r["source_size"], r["target"], r["taken"]) for r in jobs.source_mix(spark, str(tmp_path)).collect()}
    mix = F.col("mix")
    rows = count_copies(documents).select("doc_id", mix["size"], mix["source_size"], mix["target"], mix["copies"] * mix["size"]).collect()
    assert got == {r[0]: tuple(r[1:]) for r in rows} and len(rows) == documents.count()


def test_mixed_documents_are_repeated(documents):
    copies = {r[0]: r[1] for r in count_copies(documents).select("doc_id", "mix.copies").collect()}
    mixed = mix_documents(documents)
    assert mixed.columns == documents.columns
    assert {r["doc_id"]: r["count"] for r in mixed.groupBy("doc_id").count().collect()} == {i: n for i, n in copies.items() if n}


def test_odd_tables_for_mixing(no_documents, null_id_documents, clashing_documents):
    assert count_copies(no_documents).collect() == []
    assert count_copies(null_id_documents).count() == null_id_documents.count()
    assert mix_documents(clashing_documents).columns == clashing_documents.columns
