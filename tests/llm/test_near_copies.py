import random
import re
import string

import numpy as np
import pytest

from tessera.llm import near_copies
from tessera.llm.components import connected_components
from tessera.llm.near_copies import drop_near_copies, largest_small_set, near_copy_groups

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force(rows, width, percent):
    """Compare every pair of shingle sets and follow the links."""
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[doc_id] = {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                group[y] = x
    return {i: (len(s), root(i)) for i, s in sets.items()}


def made_copies(seed: int) -> list[tuple]:
    """Random word strings (made up) with copies that have a few words changed, added or left out."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(3000)]
    rows = []
    passage = rng.choices(words, k=60)
    for _ in range(60):
        text = rng.choices(words, k=rng.choice([1, 2, 3, 5, 8, 11, 12, 15, 21, 22, 40, 90, 400]))
        if rng.random() < 0.4:
            text += passage
        for _ in range(rng.choice([1, 1, 2, 9])):
            copy = list(text)
            for _ in range(rng.choice([0, 1, 1, 2, len(copy) // 60])):
                at = rng.randrange(len(copy))
                copy[at : at + rng.randint(0, 1)] = rng.choices(words, k=rng.randint(0, 1))
                copy = copy or ["w"]
            rows.append((len(rows), " ".join(copy)))
    return rows


@pytest.mark.parametrize(("width", "percent", "block"), [(3, 90, 512), (5, 80, 4), (1, 90, 7), (1, 80, 512)])
def test_groups_equal_brute_force(spark, monkeypatch, width, percent, block):
    monkeypatch.setattr(near_copies, "BLOCK_SETS", block)
    rows = made_copies(width * percent) + [(5000, None), (5001, ""), (5002, " \n"), (5003, "W1 w2"), (5004, "w1\tW2")]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_copy_groups(spark, table, width, percent).collect()}
    want = brute_force(rows, width, percent)
    assert len({c for _, c in want.values()}) < len(rows) - 50
    assert got == want


@pytest.mark.parametrize("percent", [80, 90, 95])
def test_linked_sets_have_a_key_in_common(percent):
    rng = np.random.default_rng(percent)
    for trial in range(3000):
        common = int(rng.integers(1, 150))
        most = common * (100 - percent) // percent
        left = int(rng.integers(0, most + 1))
        pool = rng.integers(0, 1 << 63, common + most, dtype=np.int64).astype(np.uint64) * np.uint64(2)
        a, b = pool[: common + left], np.concatenate([pool[:common], pool[common + left :]])
        values, offsets = np.concatenate([a, b]), np.array([0, len(a), len(a) + len(b)])
        levels = rng.integers(0, 3, 1 << near_copies._TABLE_BITS).astype(np.uint8) if trial % 100 == 0 else levels
        kinds = [near_copies._list_keys(values, offsets, percent, levels)]
        if max(len(a), len(b)) <= largest_small_set(percent):
            kinds.append(near_copies._subset_keys(values, offsets))
        for keys, rows in kinds:
            assert set(keys[rows == 0].tolist()) & set(keys[rows == 1].tolist())


def test_lists_part_where_sizes_differ_too_much(spark):
    entries = [(1, 10, 7), (1, 11, 8), (1, 13, 9), (1, 14, 9), (1, 20, 10), (1, 21, 11), (2, 10, 12)]
    table = spark.createDataFrame(entries, "key long, size long, node long")
    links = {tuple(r) for r in near_copies._scan_lists(table, 80).collect()}
    assert links == {(1, 7, 8), (1, 7, 9), (1, 10, 11)}


def test_sketches_never_differ_by_more_bits_than_their_sets_by_shingles():
    rng = np.random.default_rng(4)
    pool = rng.integers(0, 1 << 63, 900, dtype=np.int64).astype(np.uint64)
    sets = [np.unique(rng.choice(pool[: rng.integers(1, 900)], rng.integers(1, 2000))) for _ in range(60)] + [pool[:40], pool[:41]]
    sketches = near_copies._sketches(np.concatenate(sets), np.cumsum([0, *map(len, sets)]), np.ones(len(sets), bool))
    found = near_copies._fewest_differences(sketches, sketches[10:])
    apart = np.array([[len(np.setxor1d(a, b)) for b in sets[10:]] for a in sets])
    assert (found <= apart).all() and (found[apart > 0] > 0).mean() > 0.9 and found[-1, -2] == 1


def test_levels_count_every_document(spark):
    rows = [(f"alpha beta gamma {i}",) for i in range(300)]
    levels = near_copies.shingle_levels(spark.createDataFrame(rows, "text string").repartition(3), 3)
    assert sorted(levels[levels > 0].tolist())[-2:] == [8, int(8 * np.log2(301))]


def test_components_of_long_paths(spark):
    rng = random.Random(2)
    names = rng.sample(range(10_000), 300)
    links = [(names[i], names[i + 1]) for i in range(299) if i % 100 != 99] + [(5, 5)]
    got = {r["node"]: r["component"] for r in connected_components(spark, spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: min(names[i : i + 100]) for i in (0, 100, 200) for n in names[i : i + 100]}


def test_odd_tables(spark, documents, rows, no_documents, null_id_documents, clashing_documents):
    assert near_copy_groups(spark, no_documents).collect() == []
    assert near_copy_groups(spark, null_id_documents).count() == null_id_documents.count()
    kept = drop_near_copies(spark, clashing_documents)
    assert kept.columns == clashing_documents.columns
    want = brute_force([r[:2] for r in rows], 5, 80)
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(i for i, (_, first) in want.items() if i == first)


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    # Made-up texts; b and c each have a near copy, and rows of different groups share an id or have none.
    a, b, c = (" ".join(f"{x}{i}" for i in range(60)) for x in "abc")
    rows = [(1, a), (1, a), (None, b), (None, b + " end"), (None, "alone in its group of words"), (2, c), (1, c + " end"), (None, c), (2, None), (2, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [tuple(r) for r in drop_near_copies(spark, table).collect()]
    assert sorted((i, (t or "-")[0]) for i, t in kept if i) == [(1, "a"), (1, "c"), (2, "-"), (2, "-")]
    assert sorted(t[:2] for i, t in kept if i is None) == ["al", "b0"]
