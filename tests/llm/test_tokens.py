import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import fs
from tokenizers import Tokenizer

from tessera.llm.token_store import TokenFile, encode_file, read_token_store, write_token_store
from tessera.llm.tokens import TextEncoder, default_tokenizer, read_tokenizer, text_encoder
from tessera.session import scratch_path

LETTERS = "abcZÉéß.,!?'’19 \t\ń <|endoftext|>İſΣς漢字🙂-_#%\x1c\x85​"


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_by_word_equals_whole_text(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    whole, encoder = Tokenizer.from_file(path), TextEncoder(read_tokenizer(path))
    assert encoder.by_word == name.startswith("word")
    rng = random.Random(3)
    texts = ["".join(rng.choice(LETTERS) for _ in range(rng.randint(0, 30))) for _ in range(3000)]
    texts += ["<|endoftext|>.", "<|ENDOFTEXT|>", "it's. don't's 's.", None, "", "The THE the. Größe GRÖSSE"]
    ids, offsets = encoder.encode(pa.array(texts))
    for i, text in enumerate(texts):
        assert ids[offsets[i] : offsets[i + 1]].tolist() == whole.encode(text or "", add_special_tokens=False).ids


def test_plain_words_go_to_the_model_directly():
    whole, encoder = Tokenizer.from_file(default_tokenizer()), TextEncoder(read_tokenizer(default_tokenizer()))
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefghijklmnopqrstuvwxyzßàéîöøüÿABCZÄÉØÞ") for _ in range(rng.randint(1, 300 if i % 100 == 0 else 15))) for i in range(5000)]
    encoder._tokenizer = None
    ids, _ = encoder.encode(pa.array([" ".join(words)]))
    assert ids.tolist() == whole.encode(" ".join(words), add_special_tokens=False).ids


@pytest.mark.parametrize("high", [1, 200, 256, 50_000, 1 << 24, 1 << 32])
def test_random_access_equals_what_was_written(high):
    rng = np.random.default_rng(high)
    ids = rng.integers(0, high, 3000, dtype=np.uint64).astype(np.uint32)
    codes = TokenFile(pa.BufferReader(encode_file(np.array([5, 9]), np.array([0, 1000, 3000]), ids)))
    assert codes.ids().tolist() == ids.tolist()
    assert [codes[i] for i in range(3000)] == ids.tolist()
    assert [x.tolist() for x in codes.index()] == [[5, 9], [0, 1000, 3000]]
    with pytest.raises(IndexError):
        codes[3000]


def test_no_ids():
    codes = TokenFile(pa.BufferReader(encode_file(np.zeros(0, np.int64), np.zeros(1, np.int64), np.zeros(0, np.uint32))))
    assert len(codes) == 0 and codes.ids().tolist() == []


def test_documents_are_read_back_in_order(spark, documents, rows):
    folder = scratch_path(spark, "codes")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_token_store(spark, documents, default_tokenizer(), folder)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    tokenizer, start = Tokenizer.from_file(default_tokenizer()), 0
    got = sorted(read_token_store(spark, folder).collect())
    assert len(got) == len(rows)
    for (doc_id, text, *_), row in zip(sorted(rows, key=lambda r: r[0]), got, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    names = [r["name"] for r in spark.read.parquet(f"{folder}/files").collect()]
    assert len(names) > 3
    store, root = fs.FileSystem.from_uri(folder if "://" in folder else folder.replace("file:", "file://"))
    assert {os.path.basename(x.path) for x in store.get_file_info(fs.FileSelector(f"{root}/codes"))} == set(names)


def test_odd_tables(spark, no_documents, null_id_documents, clashing_documents):
    for table in (no_documents, null_id_documents, clashing_documents):
        folder = scratch_path(spark, "codes")
        write_token_store(spark, table, default_tokenizer(), folder)
        got = read_token_store(spark, folder).collect()
        assert sorted(str(r["doc_id"]) for r in got) == sorted(str(r["doc_id"]) for r in table.select("doc_id").collect())


def test_no_words_are_kept_after_a_task():
    vocabulary = read_tokenizer(default_tokenizer())
    with text_encoder(vocabulary) as encoder:
        before = encoder.encode(pa.array(["some words, to be forgotten"]))[0]
        assert len(encoder._slots) > 4
    with text_encoder(vocabulary) as again:
        assert again is encoder and len(again._slots) == 1
        assert again.encode(pa.array(["some words, to be forgotten"]))[0].tolist() == before.tolist()
