"""Feature tables: point-in-time features for training and serving outcome models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions import tournament_importance
from touchline.functions.outcomes import encode_outcome, outcome
from touchline.operators import ratings, scaling, temporal
from touchline.sources.tables import played

RANKED_FEATURES = [
    "home_team_rank", "away_team_rank", "home_team_form", "away_team_form", "home_goal_diff",
    "away_goal_diff", "tournament_importance", "is_neutral", "h2h_points_diff",
]
RATED_FEATURES = [
    "home_elo", "away_elo", "home_form", "away_form", "home_h2h_wins", "away_h2h_wins",
    "home_goal_rate_diff", "away_goal_rate_diff", "home_win_rate", "away_win_rate",
]
SYMMETRIC_FEATURES = ["home_elo", "away_elo", "avg_form", "avg_goal_rate_diff", "avg_win_rate", "h2h_total"]
IDENTITY_FEATURES = ["home_id", "away_id", "home_venue_avg", "away_venue_avg"]


def _context(df: DataFrame) -> DataFrame:
    return (df.withColumn("tournament_importance", tournament_importance("tournament"))
            .withColumn("is_neutral", F.coalesce(F.col("neutral"), F.lit(False)).cast("int")))


def ranked_matches(matches: DataFrame, rankings: DataFrame) -> DataFrame:
    """Played matches where both sides have an as-of rank (the flagship rows and history)."""
    with_rank = temporal.attach_asof_rank(played(matches), rankings)
    return with_rank.filter(F.col("home_rank").isNotNull() & F.col("away_rank").isNotNull())


def ranked_features(matches: DataFrame, rankings: DataFrame, history: str = "ranked") -> DataFrame:
    """The flagship training table: ranks, form, goal difference, head-to-head, context and labels.

    ``history="ranked"`` computes form and head-to-head over the ranked rows
    only (the training reading); ``"all"`` over every played match (serving).
    Form windows see only matches on strictly earlier dates.

    One linear plan: as-of ranks, then the pair window, then the team window
    carrying the match columns, folded back to one row per match; no branch
    of the plan is computed twice.
    """
    base = temporal.attach_asof_rank(played(matches), rankings)
    if history == "ranked":
        base = base.filter(F.col("home_rank").isNotNull() & F.col("away_rank").isNotNull())
    base = _context(base)
    carry = ("home_team", "away_team", "home_rank", "away_rank", "tournament_importance", "is_neutral",
             "home_score", "away_score")
    h2h = temporal.h2h_points(base, 5, temporal.STRICT_DATE, keep=carry)
    app = temporal.team_appearances(h2h, extra=("h2h_points_diff", *carry))
    form = temporal.rolling_form(app, 5, temporal.STRICT_DATE, keep=("h2h_points_diff", *carry))
    out = temporal.sides_to_match(form, ["form_points", "goal_diff_avg"], carry=("match_date", "h2h_points_diff", *carry))
    if history != "ranked":
        out = out.filter(F.col("home_rank").isNotNull() & F.col("away_rank").isNotNull())
    return out.select(
        "match_id", "match_date", "home_team", "away_team",
        F.col("home_rank").alias("home_team_rank"), F.col("away_rank").alias("away_team_rank"),
        F.col("home_form_points").alias("home_team_form"), F.col("away_form_points").alias("away_team_form"),
        F.col("home_goal_diff_avg").alias("home_goal_diff"), F.col("away_goal_diff_avg").alias("away_goal_diff"),
        "tournament_importance", "is_neutral", "h2h_points_diff",
        (F.col("home_score") - F.col("away_score")).cast("int").alias("goal_diff"),
        encode_outcome(outcome(), "tree_label").cast("int").alias("result"))


def team_post_state(hist: DataFrame, n: int = 5) -> DataFrame:
    """Each team's state just after each history match: form over its last ``n`` matches, that one included."""
    app = temporal.team_appearances(hist)
    w = Window.partitionBy("team").orderBy("match_date", "match_id").rowsBetween(-(n - 1), 0)
    gd = F.col("goals_for") - F.col("goals_against")
    cnt = F.count(F.lit(1)).over(w)
    return app.select(
        "team", "match_id", "match_date",
        F.sum("points").over(w).cast("int").alias("form"),
        (F.sum(gd).over(w) / cnt).alias("goal_diff"),
        (F.sum(gd).over(w) / F.lit(float(n))).alias("goal_rate"))


def pair_post_state(hist: DataFrame, n: int = 5) -> DataFrame:
    """Each pair's head-to-head net (lower-named team's wins minus losses) over its last ``n`` meetings."""
    lo = F.least("home_team", "away_team")
    hi = F.greatest("home_team", "away_team")
    sign = (F.when(F.col("home_score") > F.col("away_score"), 1)
            .when(F.col("home_score") < F.col("away_score"), -1).otherwise(0))
    lo_sign = F.when(F.col("home_team") == lo, sign).otherwise(-sign)
    t = hist.select("match_id", "match_date", lo.alias("_lo"), hi.alias("_hi"), lo_sign.alias("_s"))
    w = Window.partitionBy("_lo", "_hi").orderBy("match_date", "match_id").rowsBetween(-(n - 1), 0)
    return t.select(F.concat_ws("\u0000", "_lo", "_hi").alias("pair"), "match_id", "match_date",
                    F.sum("_s").over(w).alias("lo_net"))


def fixture_features(matches: DataFrame, rankings: DataFrame, fixtures: DataFrame | None = None) -> DataFrame:
    """Flagship features of unplayed fixtures as of their date, from ranked history.

    Each side takes its team's post-match state at the last history match
    dated strictly before the fixture (an as-of join), which equals the
    training-time window for a played match. The fixture row travels through
    both as-of joins, so the plan has no join back.
    """
    if fixtures is None:
        base = temporal.attach_asof_rank(matches, rankings)
        hist = base.filter(F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
                           & F.col("home_rank").isNotNull() & F.col("away_rank").isNotNull())
        fx = base.filter(F.col("home_score").isNull() | F.col("away_score").isNull())
    else:
        hist = ranked_matches(matches, rankings)
        fx = temporal.attach_asof_rank(
            fixtures.drop("home_rank", "away_rank", "home_rank_date", "away_rank_date"), rankings)
    fx = _context(fx)
    keep = ["match_id", "match_date", "home_team", "away_team", "home_rank", "away_rank", "tournament_importance",
            "is_neutral"]
    probes = fx.select("match_id", "match_date", F.struct(*keep).alias("_fx"), F.inline(F.array(
        F.struct(F.lit(True).alias("is_home"), F.col("home_team").alias("team")),
        F.struct(F.lit(False).alias("is_home"), F.col("away_team").alias("team")))))
    team_state = temporal.asof_last(probes, team_post_state(hist), key="team", probe_time="match_date",
                                    fact_time="match_date", payload=["form", "goal_diff"], fact_seq="match_id")
    sides = temporal.sides_to_match(team_state, ["form", "goal_diff"], carry=("_fx",))
    lo = F.least("_fx.home_team", "_fx.away_team")
    pair_probe = sides.select("*", F.col("_fx.match_date").alias("match_date"),
                              F.concat_ws("\u0000", lo, F.greatest("_fx.home_team", "_fx.away_team")).alias("pair"),
                              (F.col("_fx.home_team") == lo).alias("home_is_lo"))
    pair = temporal.asof_last(pair_probe, pair_post_state(hist), key="pair", probe_time="match_date",
                              fact_time="match_date", payload=["lo_net"], fact_seq="match_id")
    h2h = F.coalesce(F.when(F.col("home_is_lo"), F.col("lo_net")).otherwise(-F.col("lo_net")), F.lit(0))
    return pair.select(
        "match_id", "_fx.match_date", "_fx.home_team", "_fx.away_team",
        F.col("_fx.home_rank").alias("home_team_rank"), F.col("_fx.away_rank").alias("away_team_rank"),
        F.coalesce("home_form", F.lit(0)).cast("int").alias("home_team_form"),
        F.coalesce("away_form", F.lit(0)).cast("int").alias("away_team_form"),
        F.coalesce("home_goal_diff", F.lit(0.0)).alias("home_goal_diff"),
        F.coalesce("away_goal_diff", F.lit(0.0)).alias("away_goal_diff"),
        "_fx.tournament_importance", "_fx.is_neutral", (F.lit(3) * h2h).cast("int").alias("h2h_points_diff"))


def rated_raw(hist: DataFrame, home_adv: float = 100.0) -> DataFrame:
    """Unscaled rated features: pre-match Elo, and prior-row form, h2h wins, goal rate, win rate."""
    elo = ratings.elo_history(hist, home_adv=home_adv).select(
        "match_id", F.col("home_elo_pre").alias("home_elo"), F.col("away_elo_pre").alias("away_elo"))
    form = temporal.rolling_form(temporal.team_appearances(hist), 5, temporal.PRIOR_ROW)
    form_m = temporal.sides_to_match(form, ["form_points", "goal_rate_diff", "win_rate"])
    h2h = temporal.h2h_wins(hist)
    base = hist.select("match_id", "match_date", encode_outcome(outcome(), "neural_label").cast("int").alias("result"))
    out = base.join(elo, "match_id").join(form_m, "match_id").join(h2h, "match_id")
    return out.select(
        "match_id", "match_date", "home_elo", "away_elo",
        F.col("home_form_points").alias("home_form"), F.col("away_form_points").alias("away_form"),
        "home_h2h_wins", "away_h2h_wins", "home_goal_rate_diff", "away_goal_rate_diff",
        "home_win_rate", "away_win_rate", "result")


def rated_features(hist: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ten standardised rated features per played match, and the scaling statistics.

    The unscaled table is read twice (statistics, then scaling) and holds an
    Elo fold, so it is cached rather than recomputed.
    """
    raw = rated_raw(hist, home_adv=100.0).cache()
    scaled, stats = scaling.standardize(raw, RATED_FEATURES)
    return scaled.select("match_id", *[F.col(c).cast("double").alias(c) for c in RATED_FEATURES], "result"), stats


def symmetric_features(hist: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Six standardised venue-free features per played match, and the scaling statistics."""
    raw = rated_raw(hist, home_adv=0.0).cache()
    sym = raw.select(
        "match_id", "home_elo", "away_elo",
        ((F.col("home_form") + F.col("away_form")) / 2.0).alias("avg_form"),
        ((F.col("home_goal_rate_diff") + F.col("away_goal_rate_diff")) / 2.0).alias("avg_goal_rate_diff"),
        ((F.col("home_win_rate") + F.col("away_win_rate")) / 2.0).alias("avg_win_rate"),
        (F.col("home_h2h_wins") + F.col("away_h2h_wins")).cast("double").alias("h2h_total"),
        "result")
    scaled, stats = scaling.standardize(sym, SYMMETRIC_FEATURES)
    return scaled.select("match_id", *SYMMETRIC_FEATURES, "result"), stats


def team_vocabulary(hist: DataFrame) -> DataFrame:
    """Alphabetical (Unicode code point) ids of every team in the history, from 0.

    Spark orders strings by their UTF-8 bytes, which is code point order. The
    distinct team list is tiny next to the history (teams are bounded by the
    number of national sides and clubs), so one global ``row_number`` over it is cheap.
    """
    names = hist.select(F.explode(F.array("home_team", "away_team")).alias("team")).distinct()
    w = Window.orderBy("team")
    return names.select("team", (F.row_number().over(w) - 1).cast("int").alias("team_id"))


def recency_coefficient(df: DataFrame, date_col: str = "match_date", first_year: int = 1990) -> DataFrame:
    """(year - first_year) / (latest year - first_year); 1 everywhere when the latest year is first_year."""
    latest = df.agg(F.max(F.year(date_col)).alias("_maxy"))
    y = F.year(date_col)
    coef = F.when(F.col("_maxy") == first_year, F.lit(1.0)).otherwise(
        (y - first_year).cast("double") / (F.col("_maxy") - first_year))
    return df.crossJoin(F.broadcast(latest)).withColumn("coefficient", coef).drop("_maxy")


def identity_features(hist: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Team ids, leak-free venue goal averages, recency weight, goal difference and label."""
    vocab = team_vocabulary(hist)
    venue = temporal.venue_goal_avg(hist, 5, include_current=False)
    base = recency_coefficient(hist)
    # AQE broadcasts the vocabulary when its measured size is under the broadcast threshold.
    out = (base.join(vocab.select(F.col("team").alias("home_team"), F.col("team_id").alias("home_id")), "home_team")
           .join(vocab.select(F.col("team").alias("away_team"), F.col("team_id").alias("away_id")), "away_team")
           .join(venue, "match_id"))
    return out.select(
        "match_id", "home_id", "away_id",
        F.col("home_avg_goals").alias("home_venue_avg"), F.col("away_avg_goals").alias("away_venue_avg"),
        F.col("coefficient").alias("weight"),
        (F.col("home_score") - F.col("away_score")).cast("int").alias("goal_diff"),
        encode_outcome(outcome(), "neural_label").cast("int").alias("result")), vocab


def rated_serving(hist: DataFrame, fixtures: DataFrame, home_adv: float = 100.0) -> DataFrame:
    """Unscaled rated features of fixtures, as of their date, from each team's and pair's post-match state.

    Each side takes its team state after its last history match dated
    strictly before the fixture: Elo after that match, and form, goal rate and
    win rate over its last five matches up to it; the pair takes its cumulative
    head-to-head wins. All are as-of joins, so no history is replayed.
    """
    elo = ratings.elo_history(hist, home_adv=home_adv)
    app = temporal.team_appearances(hist).join(elo, "match_id")
    w = Window.partitionBy("team").orderBy("match_date", "match_id").rowsBetween(-4, 0)
    gd = F.col("goals_for") - F.col("goals_against")
    state = app.select(
        "team", "match_id", "match_date",
        F.when(F.col("is_home"), F.col("home_elo_post")).otherwise(F.col("away_elo_post")).alias("elo"),
        F.sum("points").over(w).alias("form"), (F.sum(gd).over(w) / 5.0).alias("goal_rate_diff"),
        F.avg((F.col("goals_for") > F.col("goals_against")).cast("double")).over(w).alias("win_rate"))
    probes = fixtures.select("match_id", "match_date", F.inline(F.array(
        F.struct(F.lit(True).alias("is_home"), F.col("home_team").alias("team")),
        F.struct(F.lit(False).alias("is_home"), F.col("away_team").alias("team")))))
    cols = ["elo", "form", "goal_rate_diff", "win_rate"]
    sides = temporal.sides_to_match(
        temporal.asof_last(probes, state, key="team", probe_time="match_date", fact_time="match_date",
                           payload=cols, fact_seq="match_id"), cols)
    lo, hi = F.least("home_team", "away_team"), F.greatest("home_team", "away_team")
    lo_won = F.when(F.col("home_team") == lo, F.col("home_score") > F.col("away_score")).otherwise(
        F.col("away_score") > F.col("home_score")).cast("int")
    hi_won = F.when(F.col("home_team") == lo, F.col("away_score") > F.col("home_score")).otherwise(
        F.col("home_score") > F.col("away_score")).cast("int")
    wp = Window.partitionBy("pair").orderBy("match_date", "match_id").rowsBetween(Window.unboundedPreceding, 0)
    pairs = hist.withColumn("pair", F.concat_ws("\u0000", lo, hi)).select(
        "pair", "match_id", "match_date", F.sum(lo_won).over(wp).alias("lo_wins"), F.sum(hi_won).over(wp).alias("hi_wins"))
    pprobe = fixtures.select("match_id", "match_date", F.concat_ws("\u0000", lo, hi).alias("pair"),
                             (F.col("home_team") == lo).alias("home_is_lo"))
    pair = temporal.asof_last(pprobe, pairs, key="pair", probe_time="match_date", fact_time="match_date",
                              payload=["lo_wins", "hi_wins"], fact_seq="match_id").select(
        "match_id",
        F.coalesce(F.when(F.col("home_is_lo"), F.col("lo_wins")).otherwise(F.col("hi_wins")), F.lit(0)).alias("home_h2h_wins"),
        F.coalesce(F.when(F.col("home_is_lo"), F.col("hi_wins")).otherwise(F.col("lo_wins")), F.lit(0)).alias("away_h2h_wins"))
    out = fixtures.select("match_id").join(sides, "match_id", "left").join(pair, "match_id", "left")
    return out.select(
        "match_id",
        F.coalesce("home_elo", F.lit(1500.0)).alias("home_elo"), F.coalesce("away_elo", F.lit(1500.0)).alias("away_elo"),
        F.coalesce("home_form", F.lit(0)).alias("home_form"), F.coalesce("away_form", F.lit(0)).alias("away_form"),
        "home_h2h_wins", "away_h2h_wins",
        F.coalesce("home_goal_rate_diff", F.lit(0.0)).alias("home_goal_rate_diff"),
        F.coalesce("away_goal_rate_diff", F.lit(0.0)).alias("away_goal_rate_diff"),
        F.coalesce("home_win_rate", F.lit(0.0)).alias("home_win_rate"),
        F.coalesce("away_win_rate", F.lit(0.0)).alias("away_win_rate"))
