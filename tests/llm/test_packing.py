import itertools
import random
import subprocess
import sys
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm import packing
from tessera.llm.arrow_text import BATCH_ROWS
from tessera.llm.packing import fullest_combination, pack_documents, plan_sequences
from tessera.llm.tokens import default_tokenizer

CAPACITY = 128


def check_pieces(got, rows, end_id=0):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    pieces = {(r["doc_id"], r["piece"]): r for r in got}
    assert len(pieces) == len(got)
    for doc_id, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [end_id]
        for piece, start in enumerate(range(0, len(ids), CAPACITY)):
            row = pieces.pop((doc_id, piece))
            part = ids[start : start + CAPACITY]
            assert (row["start"], row["length"]) == (start, len(part))
            assert row["ids_crc32"] == zlib.crc32(np.array(part, "<u4").tobytes())
    assert not pieces
    by_sequence = {}
    for row in got:
        by_sequence.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= CAPACITY
    return len(by_sequence)


def first_fit_decreasing(lengths):
    room = []
    for length in sorted(lengths, reverse=True):
        at = next((i for i, left in enumerate(room) if left >= length), None)
        if at is None:
            room.append(CAPACITY - length)
        else:
            room[at] -= length
    return len(room)


def test_every_document_is_placed_once_in_about_as_few_sequences_as_first_fit(spark, documents, rows):
    got = pack_documents(spark, documents, default_tokenizer(), CAPACITY).collect()
    assert check_pieces(got, rows) <= 1.02 * first_fit_decreasing(r["length"] for r in got)


def test_other_columns_empty_tables_and_repeated_rows(spark, documents, clashing_documents, no_documents, null_id_documents):
    assert pack_documents(spark, clashing_documents, default_tokenizer(), CAPACITY).count() == pack_documents(spark, documents, default_tokenizer(), CAPACITY).count()
    assert pack_documents(spark, no_documents, default_tokenizer(), CAPACITY).collect() == []
    got = pack_documents(spark, null_id_documents, default_tokenizer(), CAPACITY).collect()
    assert sum(r["piece"] == 0 for r in got) == null_id_documents.count()


@pytest.mark.parametrize("seed", range(30))
def test_combination_is_as_full_as_any_with_the_longest_piece(seed):
    rng = random.Random(seed)
    lengths = [rng.randint(1, 60) for _ in range(9)]
    counts = {n: lengths.count(n) for n in lengths}
    chosen = fullest_combination(counts, 60)
    assert all(counts[n] >= k for n, k in chosen.items()) and chosen[max(lengths)]
    rest = sorted(lengths)[:-1]
    best = max(sum(c) for k in range(9) for c in itertools.combinations(rest, k) if sum(c) + max(lengths) <= 60)
    assert sum(n * k for n, k in chosen.items()) == best + max(lengths)


def test_plan_uses_every_piece_once():
    rng = random.Random(1)
    counts = {n: rng.randint(1, 500) for n in rng.sample(range(1, 300), 120)}
    filled, placed = {}, {}
    plan = plan_sequences(counts, 300)
    for i, (length, first, per, sequence, _) in enumerate(plan.tolist()):
        assert first == placed.get(length, 0)
        more = i + 1 < len(plan) and plan[i + 1][0] == length
        last = plan[i + 1][1] if more else counts[length]
        placed[length] = last
        for number in range(first, last):
            place = sequence + (number - first) // per
            filled[place] = filled.get(place, 0) + length
    assert placed == counts
    assert max(filled.values()) <= 300
    assert len(filled) >= sum(n * k for n, k in counts.items()) / 300


def test_few_texts_at_a_time_are_sent_to_python(spark, monkeypatch):
    def slices(batches, *_):
        for batch in batches:
            assert batch.num_rows <= 1000
            yield batch

    monkeypatch.setattr(packing, "text_slices", slices)
    before = spark.conf.get(BATCH_ROWS)
    documents = spark.range(2500).coalesce(1).selectExpr("id AS doc_id", "'some words' AS text")
    assert pack_documents(spark, documents, default_tokenizer(), CAPACITY).count() == 2500
    assert spark.conf.get(BATCH_ROWS) == before


@pytest.mark.parametrize("module", ["packing", "toxic_features", "near_copies"])
def test_what_tasks_import_leaves_pandas_out(module):
    code = f"import sys, tessera.llm.{module}; sys.exit('pandas' in sys.modules)"
    assert subprocess.run([sys.executable, "-c", code], check=False, env={"PYTHONPATH": ":".join(sys.path)}).returncode == 0
