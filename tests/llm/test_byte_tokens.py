import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import jobs
from tessera.llm.byte_tokens import byte_encoding, decoded_bytes, default_ranks, encode_text, read_ranks, safe_pieces, token_ids

LETTERS = "ab Z9é,.'s'll \t\n\r\x0b\x1c\x85\xa0　漢字。、한🙂-_½²ß<|endoftext|>"


@pytest.fixture(scope="module")
def encoding():
    return byte_encoding(read_ranks(default_ranks()))


@pytest.mark.parametrize("characters", [1, 2, 7])
def test_pieces_have_the_ids_of_the_whole_text(encoding, monkeypatch, characters):
    rng = random.Random(characters)
    cut = 0
    for _ in range(3000):
        text = "".join(rng.choice(LETTERS) for _ in range(rng.randint(0, 25)))
        pieces = list(safe_pieces(text, characters))
        cut += len(pieces) > 1
        assert "".join(pieces) == text
        assert [i for p in pieces for i in encoding.encode_ordinary(p)] == encoding.encode_ordinary(text)
    assert cut > 1000


@pytest.mark.parametrize("text", ["x" * 200_000, " " * 200_000 + "x", "word, " * 50_000, "漢字。" * 50_000, "-" * 150_000])
def test_long_texts_are_encoded_whole(encoding, text):
    ids = np.frombuffer(encode_text(encoding, text), "<u4").tolist()
    assert ids == encoding.encode_ordinary(text)
    assert encoding.decode_bytes(ids) == text.encode()


def test_columns_round_trip(spark, clashing_documents):
    path = default_ranks()
    coded = clashing_documents.withColumn("ids", token_ids(F.col("text"), path))
    rows = coded.withColumn("back", decoded_bytes(F.col("ids"), path)).collect()
    assert len(rows) == clashing_documents.count()
    assert all(bytes(r["back"]) == (r["text"] or "").encode() for r in rows)
    odd = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text, CAST(NULL AS BINARY) AS none")
    row = odd.select(decoded_bytes(token_ids(F.col("text"), path), path).alias("back"), decoded_bytes(F.col("none"), path).alias("none")).first()
    assert (bytes(row["back"]).decode(), row["none"]) == ("a�b", None)


def test_job_returns_digests(spark, documents, no_documents, rows, encoding, tmp_path):
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: tuple(r)[1:] for r in jobs.byte_tokens(spark, str(tmp_path)).collect()}
    assert len(found) == len(rows)
    for doc_id, text, *_ in rows:
        ids = encoding.encode_ordinary(text or "")
        data = np.array(ids, "<u4").tobytes()
        assert found[doc_id] == (len(ids), hashlib.sha256(data).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest())
    no_documents.write.parquet(f"{tmp_path}/empty/documents.parquet")
    assert jobs.byte_tokens(spark, f"{tmp_path}/empty").count() == 0
