"""Readers of the project's tables, always with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import schemas
from touchline.functions import outcome


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the project's Parquet tables with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def clean_matches(raw: DataFrame) -> DataFrame:
    """One row per match_id (repeated rows are identical copies), with ``played`` and ``outcome``.

    Nothing else is filtered: fixtures and half-scored matches stay.
    """
    return (raw.dropDuplicates(["match_id"])
            .withColumn("played", F.col("home_score").isNotNull() & F.col("away_score").isNotNull())
            .withColumn("outcome", outcome()))


def read_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean matches table: distinct match_id, every column kept, plus played/outcome."""
    return clean_matches(read_table(spark, data_dir, "match_results"))


def played(matches: DataFrame) -> DataFrame:
    """History rows: matches with both scores."""
    return matches.filter(F.col("home_score").isNotNull() & F.col("away_score").isNotNull())


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct played matches (both scores present)."""
    raw = read_table(spark, data_dir, "match_results")
    return played(raw).dropDuplicates(["match_id"])


def clean_rankings(raw: DataFrame) -> DataFrame:
    """One ranking row per (team_name, rank_date): the highest snapshot_id (latest correction) wins.

    Uses ``max_by`` in a hash aggregate, so partial aggregation happens before the shuffle.
    """
    latest = F.max_by(F.struct("rank", "points", "confederation"), F.col("snapshot_id"))
    return (raw.groupBy("team_name", "rank_date")
            .agg(F.max("snapshot_id").alias("seq"), latest.alias("w"))
            .select("team_name", "rank_date", F.col("w.rank").alias("team_rank"), "seq",
                    F.col("w.points").alias("points"), F.col("w.confederation").alias("confederation")))


def read_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_rankings(read_table(spark, data_dir, "rank_snapshots"))
