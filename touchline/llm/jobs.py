"""Jobs over the tables of a data folder: ``job(spark, data_dir) -> DataFrame``, one row per document or page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import caps, decontaminate, discriminant, html_text, jaccard, licences, pieces, rules, secrets, sharding, token_counts
from touchline.llm.store import stored
from touchline.sources.tables import table_path

TOKEN_MODEL = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
TOKEN_LIMIT = 2048


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes; equal texts stay together."""
    rows = sharding.balanced_shards(_table(spark, data_dir, "documents"), 8)
    return rows.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document: five-word shingles, Jaccard similarity of 0.75 or more."""
    return jaccard.near_duplicates(_table(spark, data_dir, "documents").select("doc_id", "text"))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of the labels."""
    rows = stored(discriminant.with_statistics(_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text"), "statistics")
    model = discriminant.fit_discriminant(rows, _table(spark, data_dir, "labels"))
    return discriminant.with_score(rows, model).select(
        "doc_id", discriminant.held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact token counts of every document, and whether they exceed a context of 2048."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    docs = docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    return token_counts.count_tokens(docs, TOKEN_MODEL).select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and the verdict of fixed and learned rules."""
    return rules.judged(_table(spark, data_dir, "documents").select("doc_id", "text"), _table(spark, data_dir, "labels"))


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and from which items."""
    found = decontaminate.benchmark_hits(_table(spark, data_dir, "documents").select("doc_id", "text"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.col("_n_words").alias("n_words"), F.col("_n_hit").alias("n_hit"), F.size("_items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "_items"), 256).alias("items_sha256"), decontaminate.contaminated().alias("contaminated"))


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = html_text.extract_main_text(_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as sentence pieces with merge dropout, decoded again to prove that nothing is lost."""
    coded = pieces.encode_pieces(_table(spark, data_dir, "documents").select("doc_id", "text"), PIECE_MODEL, proof="lossless")
    return coded.select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces", "lossless")


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds credentials or other secrets."""
    docs = secrets.with_secrets(_table(spark, data_dir, "documents").select("doc_id", "text"))
    count = lambda rank: F.size(F.filter("secrets", lambda s: s["rank"] == rank)).cast("long")
    return docs.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                       F.sha2(secrets.listed(F.filter("secrets", lambda s: s["rank"] < 3)), 256).alias("base_sha256"), secrets.listed(F.col("secrets")).alias("spans"))


def scan_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    found = licences.find_licences(_table(spark, data_dir, "documents").select("doc_id", "text"))
    part = lambda name: F.col(f"licences.{name}")
    return found.select("doc_id", part("n_words"), part("n_phrases").alias("n_base"), part("first_phrase").alias("first_word"), part("last_phrase").alias("last_word"),
                        F.array_join(part("phrase_labels"), ",").alias("base_labels"), F.array_join(part("labels"), ",").alias("labels"), part("score"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every embedding among those with its label: cosine of 0.93 or more."""
    return caps.near_duplicate_vectors(_table(spark, data_dir, "embeddings"))
