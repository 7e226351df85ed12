import base64
import random
import re
import time
from collections import Counter

import pytest
import zstandard

from tessera.llm.compression import apply_quality_rules, compresses_normally
from tessera.llm.personal_data import find_identifiers, find_personal_data, personal_data_spans, write_spans

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(int(x) for i, d in enumerate(reversed(digits)) for x in str(int(d) * (1 + i % 2))) % 10 == 0


def stated_patterns(text):
    def good(kind, match):
        digits = re.sub("[^0-9]", "", match)
        return {
            "email": True,
            "ip": kind == "ip" and max(map(int, match.split("."))) <= 255,
            "card": 16 <= len(digits) <= 19 and luhn(digits),
            "phone": 8 <= len(digits) <= 15,
        }[kind]

    return [[m.span() for m in re.finditer(p, text) if good(k, m[0])] for k, p in PLAIN.items()]


def test_plain_identifiers_equal_the_stated_patterns():
    # Random strings of the characters that matter; no real identifiers.
    rng = random.Random(4)
    found = Counter()
    for letters in ("a.@-% b", "12.. 0", "0123456789 -", "+1 (2).-3", "a@b.c1+2 -."):
        for _ in range(8000):
            text = "".join(rng.choices(letters, k=rng.randint(0, 40)))
            got = find_identifiers(text)
            assert got == stated_patterns(text), text
            found.update(k for k, spans in zip(PLAIN, got, strict=True) if spans)
    assert min(found[k] for k in PLAIN) > 50


@pytest.mark.parametrize(
    ("text", "kind", "part"),
    [
        ("write to jane.doe (at) example (dot) org now", "email", "jane.doe (at) example (dot) org"),
        ("it is jane at example dot org", "email", "jane at example dot org"),
        ("mail jane@example[.]org today", "email", "jane@example[.]org"),
        ("mail jane@example (dot) org today", "email", "jane@example (dot) org"),
        ("mail jane at example[.]org today", "email", "jane at example[.]org"),
        ("host 192[.]168[.]0[.]1 is up", "ip", "192[.]168[.]0[.]1"),
        ("host 192 dot 168 dot 0 dot 1 is up", "ip", "192 dot 168 dot 0 dot 1"),
        ("jаne@exаmple.org", "email", "jаne@exаmple.org"),
        ("call +１ ５５５ ０１０ ９９９９", "phone", "+１ ５５５ ０１０ ９９９９"),
        ("card four one one one one one one one one one one one one one one one ok", "card", "four one one one one one one one one one one one one one one one"),
    ],
)
def test_disguised_identifiers_keep_their_place(text, kind, part):
    # Made-up identifiers in common disguises.
    _, spans = personal_data_spans(text)
    start = text.index(part)
    assert write_spans(spans) == f"{kind}:{start}:{start + len(part)}"


def test_disguised_identifier_around_a_plain_one():
    # Made-up addresses; a Cyrillic letter or a disguised dot hides a part of each.
    for text, plain in (("jаne@example.org", (2, 16)), ("jane@mail.example[.]org", (0, 17))):
        base, spans = personal_data_spans(text)
        assert base[0] == [plain]
        assert spans == [sorted([plain, (0, len(text))]), [], [], []]


def test_disguises_count_whatever_else_the_text_says():
    # Made-up identifiers.
    number = "+1 5 five 5 0 1 0 9 9 9 9"
    for rest in ("", " pick one or two of them", " of the two at home dot and one"):
        assert personal_data_spans(number + rest)[1] == [[], [], [], [(0, len(number))]]
    for address in ("jane at mail.example[.]org", "jane at mail dot example dot org", "jane at example (dot) museum"):
        assert personal_data_spans(f"{address}, or so")[1] == [[(0, len(address))], [], [], []]


def test_many_addresses_take_no_longer():
    text = "é jаne " + " ".join(f"user{i}@example{i}.org" for i in range(16_000))
    start = time.process_time()
    assert len(personal_data_spans(text)[1][0]) == 16_000
    assert time.process_time() - start < 1


def test_plain_prose_has_none():
    for text in ("I live at home dot and then", "We met at noon and put a dot on it.", "Look at example.com for one or two ideas", "Привет, как дела? 12 345", "²³ ½ é ß … １２"):
        assert personal_data_spans(text)[1] == [[], [], [], []]


def test_very_long_texts_take_no_longer():
    start = time.process_time()
    for text in ("1" * 200_000, "a" * 200_000 + "@", "1." * 100_000, "+1" * 100_000, "a@" * 100_000, "one " * 50_000):
        personal_data_spans(text)
    assert time.process_time() - start < 20


def test_personal_data_of_odd_tables(documents, no_documents, null_id_documents, clashing_documents):
    assert find_personal_data(no_documents).collect() == []
    assert find_personal_data(null_id_documents).count() == null_id_documents.count()
    assert find_personal_data(clashing_documents).count() == documents.count()


def measured(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(runs)
    again = {i + k for i, r in enumerate(runs) if times[r] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)


def test_rules_equal_brute_force(spark, documents, rows):
    more = [(900, "a b c d e f a b c d e g\n\nx\nx\n x\nx # <", None, None, None), (901, "word " * 300, None, None, None)]
    table = documents.union(spark.createDataFrame(more, documents.schema))
    texts = {r[0]: r[1] for r in [*rows, *more]}
    for row in apply_quality_rules(table).collect():
        want = measured(texts.pop(row["doc_id"]))
        assert tuple(row)[1:6] == want
        assert row["base_failed"] == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert not (row["base_failed"] and row["kept"])
    assert not texts


def test_compression_bands(spark):
    rng = random.Random(1)
    words = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(2000)]
    prose = " ".join(rng.choices(words, k=3000))
    noise = " ".join("".join(map(chr, rng.choices(range(0x100, 0x2000), k=12))) for _ in range(800))
    few = " ".join(rng.choices(["aa", "bb"], k=3000))
    table = spark.createDataFrame([(1, prose), (2, noise), (3, few), (4, prose + " " + few * 3)], "doc_id long, text string")
    assert {r["doc_id"]: r["kept"] for r in apply_quality_rules(table).collect()} == {1: True, 2: False, 3: False, 4: False}


def test_every_chunk_counts():
    # Made-up prose and encoded data.
    rng = random.Random(3)
    words = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(600)]
    prose = " ".join(rng.choices(words, k=4000)).encode()
    encoded = base64.b64encode(rng.randbytes(6000))
    compressor = zstandard.ZstdCompressor(level=3)
    for good, bad in ((4096, 3904), (8192, 4000), (4096, 1500), (4000, 4000)):
        ratio, normal = compresses_normally(prose[:good] + encoded[:bad], compressor)
        assert 0.17 <= ratio <= 0.72 and not normal, (good, bad)
        assert compresses_normally(prose[: good + bad], compressor)[1]
    assert compresses_normally(prose[:16384] + encoded[:2000], compressor)[1]


def test_rules_on_odd_tables(documents, no_documents, null_id_documents, clashing_documents):
    assert apply_quality_rules(no_documents).collect() == []
    assert apply_quality_rules(null_id_documents).count() == null_id_documents.count()
    assert apply_quality_rules(clashing_documents).count() == documents.count()
