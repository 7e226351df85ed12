"""Small document tables with odd rows, made up for the tests."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Clash with names that operators use inside or return.
CLASHING = "id long, length int, size double, key string, count int, hash string, piece string, mix int"
WORDS = "the of and to a River stone, winter. LIGHT über café it's 42 x-ray ... maß".split()


def made_text(rng: random.Random, words: int) -> str:
    return "".join(rng.choice(WORDS) + rng.choice([" ", " ", " ", "\n", "  ", "\t"]) for _ in range(words))


def odd_rows() -> list[tuple]:
    rng = random.Random(5)
    texts = [made_text(rng, rng.randint(1, 120)) for _ in range(60)]
    texts += [None, None, "", "", " \n ", "a", "A", "É", "é", texts[0], texts[0].upper(), texts[1], made_text(rng, 9000), "x" * 50_000]
    texts += [texts[0]] * 30
    rows = [(i, t, rng.choice(["en", "de", None]), rng.choice(["b", "a", "", None, "Z", "é"]), None) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    return rows


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    return odd_rows()


@pytest.fixture(scope="session")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def clashing_documents(spark, documents):
    extra = ", ".join(f"CAST(NULL AS {kind}) AS {name}" for name, kind in (c.split() for c in CLASHING.split(", ")))
    return documents.selectExpr("*", *extra.split(", "))


@pytest.fixture(scope="session")
def null_id_documents(spark, documents):
    """Repeated rows, some without an id."""
    return documents.unionByName(documents.limit(20)).selectExpr("nullif(doc_id, 7) AS doc_id", "text", "lang", "source", "n_chars")
