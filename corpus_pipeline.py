"""From raw documents to training pieces, in stages that are each written before the next one starts.

    python -c "from corpus_pipeline import run; run(spark, 'DATA_DIR').write.parquet('OUT')"

Every stage takes (spark, docs, data_dir) and returns the documents that it keeps, with the columns
of the documents table; the last one returns their pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import decontaminate, discriminant, jaccard, pieces, secrets
from touchline.llm.jobs import PIECE_MODEL
from touchline.llm.store import stored
from touchline.sources.tables import table_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below 0.5."""
    rows = discriminant.with_statistics(docs, into="_statistics")
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    model = discriminant.fit_discriminant(rows.select("doc_id", "_statistics"), labels, column="_statistics")
    return discriminant.with_score(rows, model, "_statistics", "_score").filter("_score >= 0.5").select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return jaccard.one_per_group(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    return decontaminate.benchmark_hits(docs, benchmark).filter(~decontaminate.contaminated()).select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace the values of secrets inside texts; every document stays."""
    rows = secrets.with_secrets(docs, into="_secrets")
    rows = rows.withColumn("text", secrets.redacted(F.col("text"), F.col("_secrets")))
    return rows.withColumn("n_chars", F.when(F.size("_secrets") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of every document, in place of its text."""
    return pieces.encode_pieces(docs, PIECE_MODEL).drop("text").withColumn("n_pieces", F.size("pieces").cast("long"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("secret scan", mask_secrets),
    ("piece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; each stage's result is written and read again."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
