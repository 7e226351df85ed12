"""Match names of two tables by the words they have in common, rare words counting most."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from pyspark.sql.window import Window

# Scores this close count as equal.
SCORE_TOLERANCE = 1e-9


@F.pandas_udf(StringType())
def caseless(names: pd.Series) -> pd.Series:
    """Names without differences in case or in how accents are encoded."""

    def plain(name: str | None) -> str | None:
        return name if name is None else unicodedata.normalize("NFC", unicodedata.normalize("NFD", name).casefold())

    return names.map(plain, na_action="ignore")


def name_words(name: Column) -> Column:
    """The different words of a name, in order: runs of letters and digits of any script."""
    return F.array_sort(F.array_distinct(F.regexp_extract_all(caseless(name), F.lit(r"([\p{L}\p{Nd}]+)"), F.lit(1))))


def _total(words: str) -> Column:
    return F.aggregate(words, F.lit(0.0), lambda total, word: total + word["weight"])


def _weighted(word_sets: DataFrame, weights: DataFrame, unseen: Column, at_least: float) -> DataFrame:
    """Per set its weighted words, their ``total``, and the ``keys`` among which two sets that match have one in common.

    Words are taken from the rarest on. A match shares at least ``at_least`` of
    either set's total, so its first common word stands where that much is left.
    """
    words = word_sets.select("words", F.explode("words").alias("word")).join(weights, "word", "left")
    word = F.struct(F.coalesce("weight", unseen).alias("weight"), "word")
    weighted = words.groupBy("words").agg(F.sort_array(F.collect_list(word), asc=False).alias("weighted"))
    weighted = weighted.withColumn("total", _total("weighted")).where("total > 0")

    def is_key(_: Column, place: Column) -> Column:
        left = _total(F.slice("weighted", place + 1, F.size("weighted")))
        return left >= at_least * F.col("total") - SCORE_TOLERANCE

    return weighted.withColumn("keys", F.transform(F.filter("weighted", is_key), lambda w: w["word"]))


def best_name_matches(left: DataFrame, right: DataFrame, left_name: str, right_name: str, at_least: float = 0.5) -> DataFrame:
    """Each left row with the right rows whose name is most like its own, and their ``score``.

    The score is the weight of the words that both names have over the weight
    of those that either has. A word weighs ln((n + 1) / (c + 1)) if c of the n
    right rows have it, so a word that all of them have counts nothing. Rows
    whose best score is below ``at_least`` (above 0), or whose name is missing
    or has no word that counts, are left out. Right rows that tie all stay.

    Each different set of words is compared once, however many rows have it,
    and only with sets that share one of its rarest words. The two tables may
    have no column name in common.
    """
    ours, theirs = (table.withColumn("words", name_words(F.col(name))) for table, name in ((left, left_name), (right, right_name)))
    sets = theirs.groupBy("words").agg(F.count("*").alias("rows"))
    n = right.count()
    counts = sets.select("rows", F.explode("words").alias("word")).groupBy("word").agg(F.sum("rows").alias("c"))
    weights = counts.select("word", F.log((n + 1) / (F.col("c") + 1)).alias("weight"))
    unseen = F.log(F.lit(n + 1.0))

    def side(table: DataFrame, name: str) -> DataFrame:
        described = _weighted(table.select("words").distinct(), weights, unseen, at_least)
        return described.select(*(F.col(c).alias(f"{name}_{c}") for c in described.columns))

    a, b = side(ours, "a"), side(theirs, "b")
    candidates = a.withColumn("key", F.explode("a_keys")).join(b.withColumn("key", F.explode("b_keys")), "key")
    least, most = F.least("a_total", "b_total"), F.greatest("a_total", "b_total")
    first_common = F.array_intersect("a_keys", "b_keys")[0] == F.col("key")
    common = _total(F.array_intersect("a_weighted", "b_weighted"))
    scored = (
        candidates.where((least >= at_least * most - SCORE_TOLERANCE) & first_common)
        .withColumn("common", common)
        .withColumn("score", F.col("common") / (F.col("a_total") + F.col("b_total") - F.col("common")))
        .where(F.col("score") >= at_least - SCORE_TOLERANCE)
    )
    best = F.max("score").over(Window.partitionBy("a_words"))
    chosen = scored.withColumn("best", best).where(F.col("score") >= F.col("best") - SCORE_TOLERANCE).select("a_words", "b_words", "score")
    matched = ours.join(chosen, ours["words"] == F.col("a_words")).drop("words", "a_words")
    return matched.join(theirs, F.col("b_words") == theirs["words"]).select(*left.columns, *right.columns, "score")
