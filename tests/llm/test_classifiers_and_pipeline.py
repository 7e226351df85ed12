"""Held-out accuracy on made-up texts, odd rows, and the whole corpus pipeline on a small folder."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import jobs, language, quality, toxicity

PLAIN = "the river runs past old stone houses where people sell bread and winter apples near a quiet market".split()
# Made-up insults: invented words that stand for real ones.
INSULTS = "blorkhead snivelgut grumpfool".split()
JUNK = "xk9 #$% q7z ||| ZZZ 0x3f >>> kkk".split()
SPOKEN = {
    "en": "the and with this from have they which there would about their".split(),
    "de": "und der nicht auch schön eine werden über für können zwischen dass".split(),
    "fr": "les des une pour dans être avec très vous même où déjà".split(),
}


def text_of(rng: random.Random, words: list[str], count: int = 40) -> str:
    return " ".join(rng.choices(words, k=count))


def labelled_texts(odd: list[str]) -> tuple[list[tuple], dict[int, int]]:
    """400 plain texts, a quarter of them with some of the odd words."""
    rng, rows, labels = random.Random(3), [], {}
    for i in range(400):
        words = text_of(rng, PLAIN).split()
        labels[i] = int(i % 4 == 0)
        if labels[i]:
            for _ in range(6):
                words[rng.randrange(len(words))] = rng.choice(odd)
        rows.append((i, " ".join(words)))
    return rows, labels


ODD = [(1000, None), (1001, ""), (1002, " \n "), (1003, "é"), (1004, "word " * 30_000), (None, "the river"), (7, "the river")]


@pytest.mark.parametrize(("model", "odd", "column"), [(toxicity, INSULTS, "toxic"), (quality, JUNK, "quality")])
def test_held_out_texts_are_told_apart(spark, model, odd, column):
    rows, labels = labelled_texts(odd)
    good = {i: y if column == "toxic" else 1 - y for i, y in labels.items()}
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in rows + ODD], "doc_id long, text string, score string, id int").repartition(3)
    marks = spark.createDataFrame([(i, y) for i, y in good.items() if i % 5] + [(1000, None)], f"doc_id long, {column} int")
    fitted = model.fit(spark, table, marks)
    found = model.score(fitted, table).collect()
    assert len(found) == len(rows) + len(ODD)
    assert all(0 <= r["score"] <= 1 for r in found)
    held = [r for r in found if r["doc_id"] in good and r["doc_id"] % 5 == 0]
    assert sum((r["score"] >= 0.5) == good[r["doc_id"]] for r in held) >= 0.95 * len(held)
    assert model.score(fitted, table.limit(0)).collect() == []
    with pytest.raises(ValueError):
        model.fit(spark, table, marks.filter(f"{column} = 1"))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(4)
    rows = [(i, text_of(rng, SPOKEN[lang], 12), lang) for i in range(300) for lang in [rng.choice(list(SPOKEN))]]
    rows += [(i, t, None) for i, t in ODD] + [(2000, "12 34 !?", "en")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    fitted = language.fit(spark, table.filter("doc_id % 4 <> 2"))
    found = {r["doc_id"]: r for r in language.predict(fitted, table).collect()}
    held = [(found[i]["lang_pred"], lang) for i, _, lang in rows[:300] if i % 4 == 2]
    assert sum(a == b for a, b in held) >= 0.95 * len(held)
    assert {found[i]["lang_pred"] for i in (1000, 1001, 1002, 2000)} == {"und"}
    assert language.predict(fitted, table.limit(0)).collect() == []
    with pytest.raises(ValueError):
        language.fit(spark, table.filter("lang IS NULL"))


def test_pipeline_of_no_documents(spark, no_documents, tmp_path):
    no_documents.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_jobs_without_anything_to_learn(spark, documents, no_documents, tmp_path):
    marks = spark.createDataFrame([(i, 1, 1) for i in range(30)], "doc_id long, toxic int, quality int")
    unmarked = documents.withColumn("lang", F.lit(None).cast("string"))
    for folder, docs, labels, share in (("empty", no_documents, marks, None), ("none", unmarked, marks.limit(0), 0.5), ("one", unmarked, marks, 1.0)):
        docs.write.parquet(f"{tmp_path}/{folder}/documents.parquet")
        labels.write.parquet(f"{tmp_path}/{folder}/labels.parquet")
        for job in (jobs.toxicity_scores, jobs.quality_scores):
            found = job(spark, f"{tmp_path}/{folder}").collect()
            assert len(found) == docs.count() and {r["score"] for r in found} <= {share}
        found = jobs.document_languages(spark, f"{tmp_path}/{folder}").collect()
        assert len(found) == docs.count() and {r["lang_pred"] for r in found} <= {"und"}
        kept = corpus_pipeline.drop_toxic(spark, spark.read.parquet(f"{tmp_path}/{folder}/documents.parquet"), f"{tmp_path}/{folder}")
        assert kept.count() == docs.count()


def test_toxic_rows_go_alone(spark):
    rows, labels = labelled_texts(INSULTS)
    table = spark.createDataFrame(rows, "doc_id long, text string")
    model = toxicity.fit(spark, table, spark.createDataFrame(list(labels.items()), "doc_id long, toxic int"))
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(model, table).collect()}
    want = sorted(t for i, t in rows if scores[i] < 0.5)
    assert 0 < len(want) < len(rows)
    for doc_id in ("NULL", "7"):
        odd = table.selectExpr(f"CAST({doc_id} AS LONG) AS doc_id", "text AS body", "array(1.5D, NULL) AS features", "map('a', doc_id) AS text", "timestamp'2020-01-01' AS score")
        kept = toxicity.drop_toxic(model, odd, text_column="body")
        assert kept.dtypes == odd.dtypes
        assert sorted(r["body"] for r in kept.collect()) == want


def test_pipeline_drops_toxic_texts_and_copies(spark, tmp_path):
    rows, labels = labelled_texts(INSULTS)
    rows = [(i, t) for i, t in rows] + [(500, rows[1][1]), (501, rows[2][1] + " once"), (502, None), (503, "")]
    documents = spark.createDataFrame([(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(list(labels.items()), "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    places = packed.groupBy("sequence_id").agg(F.sum("length").alias("full"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert places.filter("full <> end OR full > 2048").count() == 0
    ids = {r["doc_id"] for r in packed.select("doc_id").distinct().collect()}
    toxic = {i for i, y in labels.items() if y}
    assert len(ids & toxic) <= 0.02 * len(toxic)
    assert len(ids & {1, 500}) <= 1 and len(ids & {2, 501}) <= 1
    assert len(ids) > 150
