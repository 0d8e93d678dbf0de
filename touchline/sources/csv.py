"""CSV archives: header normalisation, tolerant typing and stacking of differently shaped files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Header spellings seen in result and ranking files, and the column each one means.
HEADER_NAMES = {
    "date": "match_date",
    "Date": "match_date",
    "home_team": "home_team",
    "Home Team": "home_team",
    "away_team": "away_team",
    "Away Team": "away_team",
    "home_score": "home_score",
    "Home Score": "home_score",
    "away_score": "away_score",
    "Away Score": "away_score",
    "tournament": "tournament",
    "Tournament": "tournament",
    "neutral": "neutral",
    "Neutral": "neutral",
    "country_full": "team_name",
    "rank_date": "rank_date",
    "rank": "rank",
}

RESULT_TYPES = {"match_date": "date", "home_score": "int", "away_score": "int", "neutral": "boolean"}
RANKING_TYPES = {"rank_date": "date", "rank": "double"}


def normalize_columns(df: DataFrame, mapping: dict = HEADER_NAMES) -> DataFrame:
    """Rename known header spellings; columns that are absent are simply not renamed."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns and k != v})


def coerce_types(df: DataFrame, types: dict) -> DataFrame:
    """Cast text columns; unreadable numbers and dates become null instead of failing."""
    out = df
    for col, kind in types.items():
        if col in out.columns:
            text = F.trim(F.col(col).cast("string"))
            value = F.try_to_date(text) if kind == "date" else text.try_cast(kind)
            out = out.withColumn(col, value)
    return out


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Header CSV read as text (no inference), so every column is typed explicitly afterwards."""
    return spark.read.option("header", True).option("inferSchema", False).csv(path)


def read_results_csv(spark: SparkSession, path: str) -> DataFrame:
    """A results CSV with normalised headers and typed columns."""
    return coerce_types(normalize_columns(read_csv(spark, path)), RESULT_TYPES)


def read_rankings_csv(spark: SparkSession, path: str) -> DataFrame:
    """A rankings CSV: country and date columns renamed, date and rank typed."""
    return coerce_types(normalize_columns(read_csv(spark, path)), RANKING_TYPES)


def combine_sources(frames: dict[str, DataFrame]) -> DataFrame:
    """Stack differently shaped tables by column name (missing columns null), keeping duplicates and provenance."""
    tagged = [normalize_columns(df).withColumn("source_file", F.lit(name)) for name, df in frames.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)
