"""Jobs over match history: ingest, labels, point-in-time features, ratings and team state.

Every job has the form ``job(spark, data_dir) -> DataFrame`` and reads the
project's Parquet tables from ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions import outcome, tournament_importance as importance_expr
from touchline.functions.outcomes import encode_outcome
from touchline.operators import features, ratings, strengths, temporal
from touchline.plans.store import save_table
from touchline.sources.tables import read_history, read_matches, read_rankings, read_table


def _year_chunk(d):
    """Time chunk of the skew-safe windows: the calendar year."""
    return F.year(d)


def ingest_match_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean matches table: one row per match_id, with ``played`` and the ``outcome`` name."""
    return read_matches(spark, data_dir).select(
        "match_id", "match_date", "home_team", "away_team", "home_score", "away_score",
        "tournament", "neutral", "played", "outcome")


def ingest_rank_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ranking row per (team_name, rank_date); the latest correction (highest snapshot_id) wins."""
    return read_rankings(spark, data_dir)


def asof_team_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every match with each side's rank from its latest snapshot strictly before the match date."""
    m = temporal.attach_asof_rank(read_matches(spark, data_dir), read_rankings(spark, data_dir))
    return m.select("match_id", "match_date", "home_team", "away_team",
                    "home_rank", "home_rank_date", "away_rank", "away_rank_date")


def team_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two team rows per played match: goals for and against, opponent, outcome and points."""
    app = temporal.team_appearances(read_history(spark, data_dir))
    return app.select("match_id", "is_home", "match_date", "team", "opponent", "goals_for",
                      "goals_against", "outcome", "points")


def _form(spark: SparkSession, data_dir: str, mode: str) -> DataFrame:
    app = temporal.team_appearances(read_history(spark, data_dir))
    # Windowed per (team, year) with a halo of earlier matches: a very busy team spreads over many tasks.
    return temporal.rolling_form(app, 5, mode, chunk=_year_chunk).select(
        "match_id", "is_home", "team", "matches_found", "form_points", "goal_diff_avg",
        "goal_rate_diff", "win_rate")


def team_recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form over each side's previous five matches on strictly earlier dates."""
    return _form(spark, data_dir, temporal.STRICT_DATE)


def team_recent_form_prior_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form over each side's previous five matches, same-day earlier matches included."""
    return _form(spark, data_dir, temporal.PRIOR_ROW)


def h2h_points_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head-to-head points gap over the last five strictly earlier meetings, both readings."""
    return temporal.h2h_points(read_history(spark, data_dir), 5, temporal.STRICT_DATE, chunk=_year_chunk)


def h2h_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """All earlier wins of each side over the other."""
    return temporal.h2h_wins(read_history(spark, data_dir))


def venue_goal_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean goals in the last five matches at the same venue role, without and with the match itself."""
    hist = read_history(spark, data_dir)
    excl = temporal.venue_goal_avg(hist, 5, include_current=False, chunk=_year_chunk)
    incl = temporal.venue_goal_avg(hist, 5, include_current=True, chunk=_year_chunk).select(
        "match_id", F.col("home_avg_goals").alias("home_avg_goals_incl"),
        F.col("away_avg_goals").alias("away_avg_goals_incl"))
    return excl.join(incl, "match_id")


def ranked_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship training table over ranked played matches (form and h2h from ranked history)."""
    return features.ranked_features(read_matches(spark, data_dir), read_rankings(spark, data_dir), "ranked")


def ranked_feature_table_all_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship features computed the serving way: form and h2h from all played matches."""
    f = features.ranked_features(read_matches(spark, data_dir), read_rankings(spark, data_dir), "all")
    return f.drop("match_date", "home_team", "away_team")


def fixture_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship pre-match features of every unplayed fixture, as of its date."""
    return features.fixture_features(read_matches(spark, data_dir), read_rankings(spark, data_dir))


def rated_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten standardised pre-match features (Elo with home advantage, form, h2h wins, rates)."""
    scaled, stats = features.rated_features(read_history(spark, data_dir))
    save_table(stats, spark, "rated_feature_table", data_dir, "scaler")
    return scaled


def symmetric_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six standardised venue-free features (Elo without home advantage, side averages, h2h total)."""
    scaled, stats = features.symmetric_features(read_history(spark, data_dir))
    save_table(stats, spark, "symmetric_feature_table", data_dir, "scaler")
    return scaled


def identity_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team ids, venue goal averages, recency weight, goal difference and label per played match."""
    table, vocab = features.identity_features(read_history(spark, data_dir))
    save_table(vocab, spark, "identity_feature_table", data_dir, "vocabulary")
    return table


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequential Elo (k 20, start 1500, home advantage 100): both ratings before and after each match.

    With the session setting ``touchline.elo.pools=components`` the teams are
    first split into connected components and each component is folded in
    parallel (same ratings; useful when the history holds disjoint leagues).
    """
    hist = read_history(spark, data_dir)
    if spark.conf.get("touchline.elo.pools", "single") == "components":
        pools = ratings.team_pools(hist).withColumnRenamed("team", "home_team")
        return ratings.elo_history(hist.join(pools, "home_team"), pool="pool")
    return ratings.elo_history(hist)


ELO_GRID_K = (10, 20, 30, 40)
ELO_GRID_HOME_ADV = (0, 50, 100)


def elo_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final team ratings and predictive log loss for each (k, home advantage) setting."""
    grid = spark.createDataFrame([(k, h) for k in ELO_GRID_K for h in ELO_GRID_HOME_ADV], "k INT, home_adv INT")
    return ratings.elo_sweep(read_history(spark, data_dir), grid)


def latest_team_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's serving state: last match, post-match Elo, form over its last five, latest rank."""
    hist = read_history(spark, data_dir)
    elo = ratings.elo_history(hist)
    app = temporal.team_appearances(hist).join(elo, "match_id")
    app = app.withColumn("elo", F.when(F.col("is_home"), F.col("home_elo_post")).otherwise(F.col("away_elo_post")))
    w = Window.partitionBy("team").orderBy("match_date", "match_id").rowsBetween(-4, 0)
    app = app.withColumn("form_points", F.sum("points").over(w).cast("int"))
    order = F.struct("match_date", "match_id")
    last = app.groupBy("team").agg(F.max_by(F.struct("match_id", "match_date", "elo", "form_points"), order).alias("s"))
    rk = read_rankings(spark, data_dir)
    latest_rank = rk.groupBy("team_name").agg(
        F.max_by(F.struct(F.col("team_rank").alias("rank"), "rank_date"), F.struct("rank_date", "seq")).alias("r"))
    out = last.join(latest_rank, last["team"] == latest_rank["team_name"], "left")
    return out.select("team", F.col("s.match_id").alias("last_match_id"), F.col("s.match_date").alias("last_match_date"),
                      F.col("s.elo").alias("elo"), F.col("s.form_points").alias("form_points"),
                      F.col("r.rank").alias("rank"), F.col("r.rank_date").alias("rank_date"))


def team_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every team name with its match count, first and last match date, and whether it is ranked."""
    m = read_matches(spark, data_dir)
    sides = m.select("match_id", "match_date", F.explode(F.array("home_team", "away_team")).alias("team"))
    cat = (sides.filter(F.col("team").isNotNull()).groupBy("team")
           .agg(F.count_distinct("match_id").alias("n_matches"), F.min("match_date").alias("first_date"),
                F.max("match_date").alias("last_date")))
    ranked = read_table(spark, data_dir, "rank_snapshots").select(F.col("team_name").alias("team")).distinct()
    flagged = ranked.withColumn("ranked", F.lit(True))
    return (cat.join(flagged, "team", "left")
            .select("team", "n_matches", "first_date", "last_date",
                    F.coalesce("ranked", F.lit(False)).alias("ranked")))


def chronological_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Played matches numbered 1..n in (match_date, match_id) order.

    The numbering is a global order; it is computed from per-date counts (a
    small aggregate) plus a row_number within each date, so no single task
    sorts the whole history.
    """
    hist = read_history(spark, data_dir)
    numbered = temporal.chronological_numbering(hist)
    return numbered.select("row_no", "match_id", "match_date", "home_team", "away_team", "home_score", "away_score")


def match_outcome_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each match's outcome in every encoding; all null when a score is missing."""
    m = read_matches(spark, data_dir)
    o = outcome()
    return m.select("match_id", o.alias("outcome"),
                    encode_outcome(o, "text_label").alias("text_label"),
                    encode_outcome(o, "tree_label").cast("int").alias("tree_label"),
                    encode_outcome(o, "neural_label").cast("int").alias("neural_label"),
                    encode_outcome(o, "account_label").alias("account_label"))


def match_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model targets per played match: draw flag, winner side, goal difference, neutral flag."""
    h = read_history(spark, data_dir)
    return h.select(
        "match_id",
        (F.col("home_score") == F.col("away_score")).cast("int").alias("is_draw"),
        F.when(F.col("home_score") > F.col("away_score"), "home")
        .when(F.col("home_score") < F.col("away_score"), "away").alias("winner"),
        (F.col("home_score") - F.col("away_score")).cast("int").alias("goal_diff"),
        F.coalesce(F.col("neutral"), F.lit(False)).cast("int").alias("is_neutral"))


def tournament_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance 1..4 of each tournament name, with its distinct match count."""
    m = read_matches(spark, data_dir)
    return (m.groupBy("tournament").agg(F.count(F.lit(1)).alias("n_matches"))
            .select("tournament", importance_expr("tournament").alias("importance"), "n_matches"))


def history_before_cutoff(spark: SparkSession, data_dir: str, cutoff: str = "2026-01-01",
                          first_year: int = 1990, teams: list[str] | None = None) -> DataFrame:
    """Played matches from ``first_year`` and strictly before ``cutoff`` (pushed into the scan).

    ``teams`` keeps only matches involving one of them, on either side.
    """
    h = read_history(spark, data_dir)
    h = h.filter((F.col("match_date") >= F.lit(f"{first_year}-01-01").cast("date"))
                 & (F.col("match_date") < F.lit(cutoff).cast("date")))
    if teams is not None:
        h = h.filter(F.col("home_team").isin(teams) | F.col("away_team").isin(teams))
    return h


def recency_weights(spark: SparkSession, data_dir: str, first_year: int = 1990) -> DataFrame:
    """Played matches from ``first_year`` with a text outcome and a linear recency coefficient."""
    h = read_history(spark, data_dir).filter(F.col("match_date") >= F.lit(f"{first_year}-01-01").cast("date"))
    w = features.recency_coefficient(h, first_year=first_year)
    return w.select("match_id", "match_date", "home_team", "away_team", "home_score", "away_score",
                    encode_outcome(outcome(), "text_label").alias("resultat"), "coefficient")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome class counts of the flagship table, balanced weights and the home-win/draw ratio."""
    ft = ranked_feature_table(spark, data_dir)
    counts = ft.groupBy("result").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.agg(F.sum("n").alias("_total"),
                        F.sum(F.when(F.col("result") == 1, F.col("n"))).alias("_home"),
                        F.sum(F.when(F.col("result") == 0, F.col("n"))).alias("_draw"))
    return (counts.crossJoin(F.broadcast(totals))
            .select("result", "n", (F.col("n") / F.col("_total")).alias("share"),
                    (F.col("_total") / (F.lit(3.0) * F.col("n"))).alias("balanced_weight"),
                    F.when(F.col("_draw") > 0, F.col("_home") / F.col("_draw")).alias("draw_ratio")))


def encode_team_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stable alphabetical team ids from played history; -1 for names never in a played match."""
    m = read_matches(spark, data_dir)
    vocab = features.team_vocabulary(m.filter(F.col("played")))
    save_table(vocab, spark, "encode_team_ids", data_dir, "vocabulary")
    names = m.select(F.explode(F.array("home_team", "away_team")).alias("team")).filter(
        F.col("team").isNotNull()).distinct()
    return (names.join(vocab, "team", "left")
            .select("team", F.coalesce("team_id", F.lit(-1)).cast("int").alias("team_id"),
                    F.col("team_id").isNotNull().alias("in_history")))


def team_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """The independent pools of teams in every week of the played history."""
    return ratings.weekly_pools(read_history(spark, data_dir))


def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every team's strength before each year, from all earlier results together."""
    return strengths.yearly_strengths(read_history(spark, data_dir))
