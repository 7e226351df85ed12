"""One job per corpus operator: each reads the tables of a folder and returns its result."""

from __future__ import annotations

from types import ModuleType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import exact_copies, language, lexical_search, mixing, near_copies, packing, quality, token_store, toxicity
from tessera.llm.byte_tokens import decoded_bytes, default_ranks, token_ids
from tessera.llm.compression import apply_quality_rules
from tessera.llm.labelled import NothingToLearnError, fold
from tessera.llm.personal_data import find_personal_data
from tessera.llm.text_columns import count_words
from tessera.llm.tokens import default_tokenizer
from tessera.llm.vector_codes import codebook_digest, compress_vectors
from tessera.session import scratch_path


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def pack_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place all documents' tokens in as few 2048-token sequences as possible."""
    return packing.pack_documents(spark, _documents(spark, sf_dir), default_tokenizer(), capacity=2048, end_id=0)


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tell for each document which of the equal texts stays, with the text's hash."""
    documents = _documents(spark, sf_dir).select("doc_id", "text", exact_copies.text_hash(F.col("text")).alias("text_sha256"))
    return exact_copies.find_exact_copies(spark, documents, carry=["text_sha256"])


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tell how many words the mix takes of each document, sources weighing 5, 2 and 1 in turn."""
    path = scratch_path(spark, "sizes")
    _documents(spark, sf_dir).select("doc_id", "source", count_words(F.col("text")).alias("size")).write.parquet(path)
    mix = F.col("mix")
    return mixing.count_copies(spark.read.parquet(path), size_column="size").select(
        "doc_id",
        mix["size"].alias("size"),
        mix["source_size"].alias("source_size"),
        mix["target"].alias("target"),
        (mix["copies"] * mix["size"]).alias("taken"),
    )


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents' token ids as directly addressable files and read each document back."""
    folder = scratch_path(spark, "token-codes")
    token_store.write_token_store(spark, _documents(spark, sf_dir), default_tokenizer(), folder, end_id=2)
    return token_store.read_token_store(spark, folder)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents that share nine tenths of their three-word shingles."""
    return near_copies.near_copy_groups(spark, _documents(spark, sf_dir), width=3, percent=90)


def _held_out(folds: int, remainder: int) -> Column:
    return fold(F.col("doc_id"), folds) == remainder


def _scores(classifier: ModuleType, spark: SparkSession, documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The id and score of every document; with labels of one kind, or none, all documents get the same score."""
    try:
        return classifier.score(classifier.fit(spark, documents, labels), documents)
    except NothingToLearnError as error:
        return documents.select("doc_id", F.lit(error.share).alias("score"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents for toxicity; a fifth of them is held out of the fit."""
    documents = _documents(spark, sf_dir)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(~_held_out(5, 0)).select("doc_id", "toxic")
    scores = _scores(toxicity, spark, documents, labels)
    return scores.select("doc_id", _held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents for quality; a fifth of them is held out of the fit."""
    documents = _documents(spark, sf_dir)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(~_held_out(5, 0)).select("doc_id", "quality")
    scores = _scores(quality, spark, documents, labels)
    return scores.select("doc_id", _held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of all documents; a quarter of them is held out of the fit."""
    documents = _documents(spark, sf_dir)
    try:
        found = language.predict(language.fit(spark, documents.filter(~_held_out(4, 2))), documents)
    except NothingToLearnError:
        found = documents.select("doc_id", F.lit(language.UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return found.select("doc_id", _held_out(4, 2).alias("held_out"), "lang_pred", "score")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the spans of personal data in all documents."""
    found = find_personal_data(_documents(spark, sf_dir))
    return found.withColumn("base_sha256", F.sha2(F.col("base_spans"), 256)).select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"
    )


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure all documents and tell which of them the quality rules keep."""
    return apply_quality_rules(_documents(spark, sf_dir))


def byte_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode all documents with a byte-level vocabulary, decode them again, and give digests of both."""
    coded = _documents(spark, sf_dir).select("doc_id", token_ids(F.col("text"), default_ranks()).alias("ids"))
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decoded_bytes(F.col("ids"), default_ranks()), 256).alias("decoded_sha256"),
    )


def vector_code_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compress all embeddings to eight-part codes, with their errors and a digest of the codebooks."""
    codes, codebooks = compress_vectors(spark, spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return codes.withColumn("codebooks_sha256", F.lit(codebook_digest(codebooks)))


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all documents for each benchmark item and return the best twenty."""
    path = scratch_path(spark, "lexical-index")
    lexical_search.build_index(spark, _documents(spark, sf_dir), path)
    return lexical_search.search_index(spark, path, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), limit=20)
