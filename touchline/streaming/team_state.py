"""Pre-match team features (Elo, form, head-to-head, rates) kept current as results arrive.

State: the distinct played matches and the rating history (pre/post Elo per
match), both partitioned by year, plus the features table. A micro-batch
appends its new results and finds the earliest (date, id) it touches.
Everything from that point on is recomputed: the Elo fold resumes from each
team's stored rating just before that point (team state), the bounded
windows read the stored history for context, and the affected year
partitions are overwritten. In-order arrivals touch only the latest year; a
late result repairs the years after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import schemas
from touchline.operators import features, ratings, temporal
from touchline.session import ensure_checkpoint_dir
from touchline.sources.tables import played
from touchline.streaming import common

OUTPUT = ["match_id", "home_elo", "away_elo", "home_form", "away_form", "home_h2h_wins", "away_h2h_wins",
          "home_goal_rate_diff", "away_goal_rate_diff", "home_win_rate", "away_win_rate"]


def _team_ratings_before(elo: DataFrame, hist: DataFrame, first_year: int) -> DataFrame:
    """Each team's rating after its last match in the years before ``first_year``."""
    before = elo.filter(F.col("year") < first_year).join(
        hist.select("match_id", "home_team", "away_team", "match_date"), "match_id")
    sides = before.select("match_date", "match_id", F.inline(F.array(
        F.struct(F.col("home_team").alias("team"), F.col("home_elo_post").alias("rating")),
        F.struct(F.col("away_team").alias("team"), F.col("away_elo_post").alias("rating")))))
    return sides.groupBy("team").agg(F.max_by("rating", F.struct("match_date", "match_id")).alias("rating"))


def start(spark: SparkSession, source: str, state: str, files_per_trigger: int | None = None,
          checkpoint: str | None = None) -> str:
    """Run the stream over ``source`` until caught up; returns the features table path."""
    hist_path, elo_path, feat_path = f"{state}/history", f"{state}/elo", f"{state}/features"
    ensure_checkpoint_dir(spark)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        arrived = played(batch).dropDuplicates(["match_id"]).withColumn("year", F.year("match_date"))
        fresh = common.append_new(spark, arrived, hist_path, "match_id", "year")
        fresh.unpersist()
        first = arrived.agg(F.min("year")).first()[0]
        if first is None:
            return
        hist = spark.read.parquet(hist_path)
        affected = hist.filter(F.col("year") >= first)
        initial = None
        if common.table_exists(spark, elo_path):
            initial = _team_ratings_before(spark.read.parquet(elo_path), hist, first)
        elo = ratings.elo_history(affected, initial=initial)
        # The new ratings are read from and written to the same table: cut the
        # lineage (a reliable checkpoint on shared storage) before replacing.
        elo = elo.join(affected.select("match_id", "year"), "match_id").checkpoint()
        common.replace_partitions(elo, elo_path, "year")
        # Bounded windows over the stored history; only affected years are written.
        form = temporal.rolling_form(temporal.team_appearances(hist), 5, temporal.PRIOR_ROW)
        form_m = temporal.sides_to_match(form, ["form_points", "goal_rate_diff", "win_rate"])
        h2h = temporal.h2h_wins(hist)
        out = (affected.select("match_id", "year").join(elo.select("match_id", F.col("home_elo_pre").alias("home_elo"),
                                                                    F.col("away_elo_pre").alias("away_elo")), "match_id")
               .join(form_m, "match_id").join(h2h, "match_id")
               .select("match_id", "year", "home_elo", "away_elo",
                       F.col("home_form_points").alias("home_form"), F.col("away_form_points").alias("away_form"),
                       "home_h2h_wins", "away_h2h_wins", "home_goal_rate_diff", "away_goal_rate_diff",
                       "home_win_rate", "away_win_rate"))
        common.replace_partitions(out, feat_path, "year")

    stream = common.file_stream(spark, source, schemas.MATCH_RESULTS, files_per_trigger)
    common.run_available(stream, handle, checkpoint or f"{state}/checkpoint")
    return feat_path


def team_features(spark: SparkSession, state: str) -> DataFrame:
    return spark.read.parquet(f"{state}/features").select(*OUTPUT)


def batch_twin(history: DataFrame) -> DataFrame:
    """The same features computed in one batch pass (what the stream must converge to)."""
    raw = features.rated_raw(history)
    return raw.select(*OUTPUT)

