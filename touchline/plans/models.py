"""Model jobs: splits, scaling, outcome classifiers, margin regression, tuning, policies and serving.

``fit_outcome_model`` fits and saves the boosted model that the serving jobs load; they fit it
themselves if it isn't there yet. ``train_outcome_model``, the two tuning jobs,
``cross_validated_accuracy`` and ``model_comparison`` fit thousands of trees: plan hours for them.

Fitted models are saved under the session's shared ``spark.checkpoint.dir``, in a folder named after
the job and a digest of the data folder.
"""

from __future__ import annotations

import math
import random
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import MultilayerPerceptronClassificationModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions import outcome
from touchline.functions.probability import margin_call, margin_probabilities
from touchline.operators import boosting, features, markets, metrics, models, scaling, splits, temporal
from touchline.operators.models import NEURAL_LABELS, TREE_LABELS, BoostParams
from touchline.plans import history
from touchline.plans.markets import (
    combine_result_sources,
    implied_probabilities,
    known_team_fixtures,
    latest_market_odds,
    parse_result_lines,
)
from touchline.plans.store import artifact_dir, save_table
from touchline.streaming.common import table_exists
from touchline.sources.tables import read_history, read_matches, read_rankings

CV_BEST = BoostParams(trees=668, rate=0.01, depth=3, row_sampling=0.66, feature_sampling=0.94, min_gain=0.12)
DEFAULT_BOOST = BoostParams(trees=200, rate=0.05, depth=4)


def model_dir(spark: SparkSession, name: str, data_dir: str) -> str:
    return artifact_dir(spark, name, data_dir)


def _flagship(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.ranked_feature_table(spark, data_dir)


def _with_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.stratified_split(_flagship(spark, data_dir), "match_id", "result", 0.2, 42).cache()


def _actual(label_map: dict) -> F.Column:
    inv = {v: k for k, v in label_map.items()}
    expr = None
    for value, name in inv.items():
        expr = F.when(F.col("result") == value, name) if expr is None else expr.when(F.col("result") == value, name)
    return expr


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship rows assigned to train or test: 80/20 stratified by result, seed 42."""
    return splits.stratified_split(_flagship(spark, data_dir), "match_id", "result").select("match_id", "result",
                                                                                           "split")


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Played matches in (date, id) order: the first 80% train, the rest test."""
    return splits.chronological_split(read_history(spark, data_dir)).select("match_id", "row_no", "split")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship features standardised with statistics of the chronological training rows only."""
    ft = splits.chronological_split(_flagship(spark, data_dir))
    z, stats = scaling.standardize(ft, features.RANKED_FEATURES, fit_rows=ft.filter(F.col("split") == "train"),
                                   prefix="z_")
    save_table(stats, spark, "standardize_features", data_dir, "scaler")
    return z.select("match_id", "split", *[f"z_{c}" for c in features.RANKED_FEATURES])


def _weighted_draws(train: DataFrame) -> DataFrame:
    """Draw rows weighted by home-wins / draws of the training rows; other rows weight 1."""
    ratio = train.agg((F.count(F.when(F.col("result") == 1, 1)) /
                       F.greatest(F.count(F.when(F.col("result") == 0, 1)), F.lit(1))).alias("_ratio"))
    return (train.crossJoin(F.broadcast(ratio))
            .withColumn("weight", F.when(F.col("result") == 0, F.col("_ratio")).otherwise(F.lit(1.0))).drop("_ratio"))


def _cv_accuracy(train: DataFrame, params: BoostParams, k: int = 3, weight: str | None = None) -> list[tuple]:
    folded = splits.stratified_folds(train, "match_id", "result", k, 42).cache()

    def one(fold: int):
        fit = folded.filter(F.col("fold") != fold)
        held = folded.filter(F.col("fold") == fold)
        m = models.fit_boosted(fit, features.RANKED_FEATURES, params, weight=weight)
        scored = models.add_pick(m.transform(held)).withColumn("actual", _actual(TREE_LABELS))
        row = metrics.accuracy(scored).first()
        return fold + 1, row["rows"], row["accuracy"]

    with ThreadPoolExecutor(max_workers=k) as pool:
        return list(pool.map(one, range(k)))


def cross_validated_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """3-fold stratified cross-validated accuracy of the previous best boosted configuration."""
    ft = _flagship(spark, data_dir).cache()
    rows = _cv_accuracy(ft, CV_BEST)
    total = sum(r[1] for r in rows)
    mean = sum(r[2] for r in rows) / len(rows)
    return spark.createDataFrame([(0, total, mean)] + rows, "fold INT, rows BIGINT, accuracy DOUBLE")


def _candidates() -> list[BoostParams]:
    return models.sample_grid(models.SEARCH_GRID, 50, seed=42)


def random_search_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random search over the boosted grid: each candidate scored by 3-fold accuracy; the best is refit and saved."""
    train = _with_split(spark, data_dir).filter(F.col("split") == "train")
    train = _weighted_draws(train).cache()
    cands = _candidates()

    def score(i_p):
        i, p = i_p
        accs = _cv_accuracy(train, p, weight="weight")
        return i + 1, p, sum(a[2] for a in accs) / len(accs)

    with ThreadPoolExecutor(max_workers=4) as pool:
        scored = list(pool.map(score, enumerate(cands)))
    best = max(scored, key=lambda r: (r[2], -r[0]))
    model = models.fit_boosted(train, features.RANKED_FEATURES, best[1], weight="weight")
    model.save(model_dir(spark, "random_search_best", data_dir))
    rows = [(i, p.trees, p.rate, p.depth, p.row_sampling, p.feature_sampling, p.min_gain, acc, i == best[0])
            for i, p, acc in scored]
    return spark.createDataFrame(rows, "candidate INT, trees INT, rate DOUBLE, depth INT, row_sampling DOUBLE, "
                                       "feature_sampling DOUBLE, min_gain DOUBLE, mean_accuracy DOUBLE, "
                                       "is_best BOOLEAN")


def _train_outcome(spark: SparkSession, data_dir: str):
    """Tune by random search on the training rows, refit the best, save it; return model and split rows."""
    data = _with_split(spark, data_dir)
    train = _weighted_draws(data.filter(F.col("split") == "train")).cache()
    cands = _candidates()

    def score(p):
        accs = _cv_accuracy(train, p, weight="weight")
        return sum(a[2] for a in accs) / len(accs)

    with ThreadPoolExecutor(max_workers=4) as pool:
        accs = list(pool.map(score, cands))
    best = cands[max(range(len(cands)), key=lambda i: (accs[i], -i))]
    model = models.fit_boosted(train, features.RANKED_FEATURES, best, weight="weight")
    model.save(model_dir(spark, "outcome_model", data_dir))
    return model, data


def train_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune, fit and save the three-class boosted model; classification report on the stratified holdout."""
    model, data = _train_outcome(spark, data_dir)
    test = models.add_pick(model.transform(data.filter(F.col("split") == "test"))).withColumn(
        "actual", _actual(TREE_LABELS))
    return metrics.classification_report(test, "actual", "pick")


def _fit_outcome(spark: SparkSession, data_dir: str, data: DataFrame) -> models.BoostedOutcomeModel:
    train = _weighted_draws(data.filter(F.col("split") == "train")).cache()
    model = models.fit_boosted(train, features.RANKED_FEATURES, DEFAULT_BOOST, weight="weight")
    model.save(model_dir(spark, "outcome_model", data_dir))
    return model


def fit_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the serving model: 200 trees per outcome, rate 0.05, depth 4, draws weighted.

    Returns its classification report on the stratified holdout.
    """
    data = _with_split(spark, data_dir)
    scored = _fit_outcome(spark, data_dir, data).transform(data.filter(F.col("split") == "test"))
    return metrics.classification_report(models.add_pick(scored).withColumn("actual", _actual(TREE_LABELS)), "actual", "pick")


def _serving_model(spark: SparkSession, data_dir: str) -> models.BoostedOutcomeModel:
    """The saved outcome model; fitted first if no model has been saved."""
    path = model_dir(spark, "outcome_model", data_dir)
    if table_exists(spark, f"{path}/trees"):
        return models.BoostedOutcomeModel.load(path)
    return _fit_outcome(spark, data_dir, _with_split(spark, data_dir))


def predict_fixture_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every unplayed fixture with the saved model; fixtures with an unranked side are refused."""
    model = _serving_model(spark, data_dir)
    fx = history.fixture_features(spark, data_dir)
    ranked = F.col("home_team_rank").isNotNull() & F.col("away_team_rank").isNotNull()
    scored = models.add_pick(model.transform(fx.filter(ranked)))
    ok = scored.select("match_id", F.lit("ok").alias("status"), "p_home", "p_draw", "p_away", "pick", "confidence")
    refused = fx.filter(~ranked).select(
        "match_id", F.lit("unranked").alias("status"), *[F.lit(None).cast("double").alias(c) for c in
                                                          ("p_home", "p_draw", "p_away")],
        F.lit(None).cast("string").alias("pick"), F.lit(None).cast("double").alias("confidence"))
    return ok.unionByName(refused)


def _forest_probs(train: DataFrame, test: DataFrame, trees: int = 200, prefix: str = "p_") -> DataFrame:
    w = models.balanced_weights(train)
    rf = models.fit_forest(w, features.RANKED_FEATURES, trees=trees, min_rows_per_leaf=10, weight="weight")
    return models.class_probabilities(rf, test, features.RANKED_FEATURES, TREE_LABELS, prefix)


def random_forest_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced random forest (200 trees, 10 rows per leaf) on the flagship features; holdout predictions."""
    data = _with_split(spark, data_dir)
    probs = _forest_probs(data.filter(F.col("split") == "train"), data.filter(F.col("split") == "test"))
    return (models.add_pick(probs).withColumn("actual", _actual(TREE_LABELS))
            .select("match_id", "p_home", "p_draw", "p_away", "pick", "actual"))


def soft_vote_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-weight mean of boosted and forest probabilities on the stratified holdout."""
    data = _with_split(spark, data_dir)
    train, test = data.filter(F.col("split") == "train"), data.filter(F.col("split") == "test")
    boosted = models.fit_boosted(train, features.RANKED_FEATURES, DEFAULT_BOOST)
    b = boosted.transform(test, prefix="b_").select("match_id", "result", "b_home", "b_draw", "b_away")
    f = _forest_probs(train, test, prefix="f_").select("match_id", "f_home", "f_draw", "f_away")
    j = b.join(f, "match_id")
    for o in ("home", "draw", "away"):
        j = j.withColumn(f"p_{o}", (F.col(f"b_{o}") + F.col(f"f_{o}")) / 2.0)
    return (models.add_pick(j).withColumn("actual", _actual(TREE_LABELS))
            .select("match_id", "b_home", "b_draw", "b_away", "f_home", "f_draw", "f_away", "p_home", "p_draw",
                    "p_away", "pick", "actual"))


def two_stage_outcomes(spark: SparkSession, data_dir: str, draw_cut: float = 0.5,
                       serving_cut: float = 0.40) -> DataFrame:
    """Stage 1: a balanced forest detects draws; stage 2: a booster trained on decisive matches picks the winner."""
    data = _with_split(spark, data_dir).withColumn("is_draw", (F.col("result") == 0).cast("int"))
    train, test = data.filter(F.col("split") == "train"), data.filter(F.col("split") == "test")
    w = models.balanced_weights(train, "is_draw")
    rf = models.fit_forest(w, features.RANKED_FEATURES, label="is_draw", trees=100, weight="weight")
    s1 = models.class_probabilities(rf, test, features.RANKED_FEATURES, {"draw1": 1}, prefix="p_")
    decisive = train.filter(F.col("result") != 0).withColumn("home_win", (F.col("result") == 1).cast("double"))
    trees = boosting.fit_trees(decisive, features.RANKED_FEATURES, ["home_win"], DEFAULT_BOOST)
    s2 = s1.withColumn("p_home2", boosting.chance(boosting.scored(trees, features.RANKED_FEATURES)[0]))
    winner = F.when(F.col("p_home2") >= 0.5, "home").otherwise("away")
    return s2.select("match_id", "p_draw1", "p_home2",
                     F.when(F.col("p_draw1") > draw_cut, "draw").otherwise(winner).alias("pick"),
                     F.when(F.col("p_draw1") > serving_cut, "draw").otherwise(winner).alias("pick_serving"),
                     _actual(TREE_LABELS).alias("actual"))


def margin_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted regression of the goal margin; MAE/RMSE; outcome calls and normal-model probabilities."""
    data = _with_split(spark, data_dir)
    train, test = data.filter(F.col("split") == "train"), data.filter(F.col("split") == "test")
    pred = test.withColumn("margin", models.fit_margin_regressor(train, features.RANKED_FEATURES, trees=300))
    err = metrics.regression_metrics(pred, "goal_diff", "margin")
    j = pred.crossJoin(F.broadcast(err))
    p_home, p_draw, p_away = margin_probabilities(F.col("margin"), F.col("rmse"))
    return j.select("match_id", "goal_diff", "margin", margin_call(F.col("margin")).alias("call"),
                    p_home.alias("p_home"), p_draw.alias("p_draw"), p_away.alias("p_away"), "mae", "rmse")


def _identity_split(spark: SparkSession, data_dir: str):
    hist = read_history(spark, data_dir)
    table, vocab = features.identity_features(hist)
    order = hist.select("match_id", "match_date")
    t = splits.chronological_split(table.join(order, "match_id"))
    train = t.filter(F.col("split") == "train")
    z, stats = scaling.standardize(t, features.IDENTITY_FEATURES, fit_rows=train)
    return z.cache(), stats, vocab


def mlp_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed-forward network (64, 32) on scaled team-identity features; chronological holdout predictions."""
    z, stats, vocab = _identity_split(spark, data_dir)
    net = models.fit_network(z.filter(F.col("split") == "train"), features.IDENTITY_FEATURES, [64, 32], "result",
                             max_iter=500)
    base = model_dir(spark, "mlp_outcomes", data_dir)
    net.write().overwrite().save(f"{base}/network")
    stats.write.mode("overwrite").parquet(f"{base}/scaler")
    vocab.write.mode("overwrite").parquet(f"{base}/vocabulary")
    probs = models.class_probabilities(net, z.filter(F.col("split") == "test"), features.IDENTITY_FEATURES,
                                       NEURAL_LABELS)
    return (models.add_pick(probs).withColumn("actual", _actual(NEURAL_LABELS))
            .select("match_id", "p_home", "p_draw", "p_away", "pick", "actual"))


def _rated_split(spark: SparkSession, data_dir: str) -> DataFrame:
    hist = read_history(spark, data_dir)
    rated, _ = features.rated_features(hist)
    return splits.chronological_split(rated.join(hist.select("match_id", "match_date"), "match_id")).cache()


def _reward(action: F.Column, actual: F.Column) -> F.Column:
    return F.when(action == actual, F.lit(2.0)).otherwise(F.lit(-1.0))


def _saved_network(spark: SparkSession, path: str, train: DataFrame, columns: list[str], hidden: list[int]):
    """The network saved at ``path``; fitted for 500 iterations and saved there first if there is none."""
    if not table_exists(spark, path):
        models.fit_network(train, columns, hidden, "result", max_iter=500).write().overwrite().save(path)
    return MultilayerPerceptronClassificationModel.load(path)


def reward_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policy network (128, 128, 64) on rated features; each match is one decision rewarded +2 / -1.

    Actions never change later matches, so the reward-maximising action is
    the most probable outcome: the network is fitted as a classifier and acts
    by argmax.
    """
    data = _rated_split(spark, data_dir)
    net = models.fit_network(data.filter(F.col("split") == "train"), features.RATED_FEATURES, [128, 128, 64],
                             "result", max_iter=500)
    net.write().overwrite().save(f"{model_dir(spark, 'reward_policy', data_dir)}/network")
    scored = net.transform(models.assemble(data.filter(F.col("split") == "test"), features.RATED_FEATURES))
    return scored.select("match_id", F.col("_pred").cast("int").alias("action"), F.col("result").alias("actual"),
                         _reward(F.col("_pred").cast("int"), F.col("result")).alias("reward"))


def policy_reward_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned and majority policies on the chronological last 20%: accuracy, reward, weighted reward."""
    data = _rated_split(spark, data_dir)
    train = data.filter(F.col("split") == "train")
    test = data.filter(F.col("split") == "test")
    majority = (train.groupBy("result").count().orderBy(F.desc("count"), "result").limit(1)
                .select(F.col("result").alias("_maj")))
    weights = features.recency_coefficient(read_history(spark, data_dir)).select("match_id", "coefficient")
    net = _saved_network(spark, f"{model_dir(spark, 'reward_policy', data_dir)}/network", train, features.RATED_FEATURES, [128, 128, 64])
    learned = net.transform(models.assemble(test, features.RATED_FEATURES)).select(
        "match_id", "result", F.col("_pred").cast("int").alias("action"))
    maj = test.crossJoin(F.broadcast(majority)).select("match_id", "result", F.col("_maj").alias("action"))

    def summary(df: DataFrame, name: str) -> DataFrame:
        d = df.join(weights, "match_id", "left")
        hit = F.col("action") == F.col("result")
        return d.agg(F.lit(name).alias("policy"), F.count(F.lit(1)).alias("matches"),
                     F.avg(hit.cast("double")).alias("accuracy"),
                     F.sum(_reward(F.col("action"), F.col("result"))).alias("total_reward"),
                     F.sum(F.when(hit, F.col("coefficient")).otherwise(F.lit(0.0))).alias("weighted_reward"))

    return summary(learned, "learned").unionByName(summary(maj, "majority"))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of each outcome model and the majority baseline on one stratified holdout."""
    data = _with_split(spark, data_dir)
    train, test = data.filter(F.col("split") == "train"), data.filter(F.col("split") == "test")
    maj_label = (train.groupBy("result").count().orderBy(F.desc("count"), "result").limit(1)
                 .select(F.col("result").alias("_maj")))
    majority = test.crossJoin(F.broadcast(maj_label)).select(
        "match_id", (F.col("_maj") == F.col("result")).alias("hit"))
    boosted_model, _ = _train_outcome(spark, data_dir)
    boosted = models.add_pick(boosted_model.transform(test)).select(
        "match_id", (F.col("pick") == _actual(TREE_LABELS)).alias("hit"))
    forest = random_forest_outcomes(spark, data_dir).select("match_id", (F.col("pick") == F.col("actual")).alias("hit"))
    vote = soft_vote_outcomes(spark, data_dir).select("match_id", (F.col("pick") == F.col("actual")).alias("hit"))
    stage = two_stage_outcomes(spark, data_dir).select("match_id", (F.col("pick") == F.col("actual")).alias("hit"))
    parts = [("majority", majority), ("boosted", boosted), ("forest", forest), ("soft_vote", vote),
             ("two_stage", stage)]
    out = None
    for name, df in parts:
        row = df.agg(F.lit(name).alias("model"), F.count(F.lit(1)).alias("rows"),
                     F.avg(F.col("hit").cast("double")).alias("accuracy"))
        out = row if out is None else out.unionByName(row)
    return out


def blend_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model and market probabilities blended half and half, by outcome name and in the positional reading."""
    pred = predict_fixture_outcomes(spark, data_dir).filter(F.col("status") == "ok").select(
        "match_id", F.col("p_home").alias("m_home"), F.col("p_draw").alias("m_draw"), F.col("p_away").alias("m_away"))
    return markets.blend(pred, implied_probabilities(spark, data_dir))


def model_scoreline_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top six scorelines of each scored fixture from model probabilities and recent goal rates."""
    pred = predict_fixture_outcomes(spark, data_dir).filter(F.col("status") == "ok")
    m = read_matches(spark, data_dir)
    fx = m.select("match_id", "match_date", "home_team", "away_team").join(
        pred.select("match_id", "p_home", "p_draw", "p_away"), "match_id")
    rates = markets.goal_rates_asof(m, fx)
    lam = markets.scoreline_lambdas(fx.join(rates, "match_id", "left").fillna(0.0, ["home_g", "away_g"]))
    return markets.top_scorelines(lam)


def betting_bot_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bot: odds board, aliases, ranked fixtures only, model and market blended, staked and settled."""
    odds = latest_market_odds(spark, data_dir)
    ok = known_team_fixtures(spark, data_dir).filter(F.col("status") == "ok")
    fx = (read_matches(spark, data_dir).join(ok.select("match_id", F.col("home_team").alias("_h"),
                                                        F.col("away_team").alias("_a")), "match_id")
          .withColumn("home_team", F.col("_h")).withColumn("away_team", F.col("_a")).drop("_h", "_a"))
    feats = features.fixture_features(read_matches(spark, data_dir), read_rankings(spark, data_dir), fixtures=fx)
    model = _serving_model(spark, data_dir)
    pred = model.transform(feats).select("match_id", F.col("p_home").alias("m_home"),
                                         F.col("p_draw").alias("m_draw"), F.col("p_away").alias("m_away"))
    blended = markets.blend(pred, markets.implied_probabilities(odds)).select(
        "match_id", "b_home", "b_draw", "b_away")
    priced = blended.join(odds.select("match_id", *markets.ODDS), "match_id")
    bets = markets.backtest(priced, read_matches(spark, data_dir), prefix="b_")
    return bets.drop("match_date")


def replay_recent_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay good result lines through the team-identity network; accuracy on lines with known teams."""
    z, stats, vocab = _identity_split(spark, data_dir)
    net = _saved_network(spark, f"{model_dir(spark, 'mlp_outcomes', data_dir)}/network", z.filter(F.col("split") == "train"),
                         features.IDENTITY_FEATURES, [64, 32])
    lines = parse_result_lines(spark, data_dir).filter(F.col("reject_reason").isNull())
    hv = vocab.select(F.col("team").alias("home_team"), F.col("team_id").alias("home_id"))
    av = vocab.select(F.col("team").alias("away_team"), F.col("team_id").alias("away_id"))
    known = lines.join(hv, "home_team").join(av, "away_team")
    hist = read_history(spark, data_dir)
    venue = _venue_asof(hist, known)
    feats = known.join(venue, "line_id", "left").fillna(0.0, ["home_venue_avg", "away_venue_avg"])
    feats = scaling.apply_standardizer(feats, stats, features.IDENTITY_FEATURES)
    probs = models.class_probabilities(net, feats.withColumnRenamed("line_id", "match_id"),
                                       features.IDENTITY_FEATURES, NEURAL_LABELS)
    scored = models.add_pick(probs).withColumn("actual", outcome())
    counts = lines.agg(F.count(F.lit(1)).alias("lines"))
    per = scored.groupBy("actual").agg(F.count(F.lit(1)).alias("n"))
    stats_row = scored.agg(F.count(F.lit(1)).alias("known"),
                           F.avg((F.col("pick") == F.col("actual")).cast("double")).alias("accuracy"),
                           F.count(F.when(F.col("actual") == "draw", 1)).alias("draws"))
    share = per.agg(F.max("n").alias("_max"))
    return (counts.crossJoin(stats_row).crossJoin(share)
            .select("lines", "known", "accuracy", (F.col("_max") / F.col("known")).alias("majority_share"),
                    "draws"))


def _venue_asof(hist: DataFrame, lines: DataFrame) -> DataFrame:
    """Each line's venue goal averages over the last five history matches in that role before its date."""
    wh = Window.partitionBy("home_team").orderBy("match_date", "match_id").rowsBetween(-4, 0)
    wa = Window.partitionBy("away_team").orderBy("match_date", "match_id").rowsBetween(-4, 0)
    hs = hist.select("home_team", "match_date", "match_id", F.avg("home_score").over(wh).alias("v"))
    as_ = hist.select("away_team", "match_date", "match_id", F.avg("away_score").over(wa).alias("v"))
    hp = temporal.asof_last(lines.select("line_id", "home_team", "match_date"), hs, key="home_team",
                            probe_time="match_date", fact_time="match_date", payload=["v"], fact_seq="match_id")
    ap = temporal.asof_last(lines.select("line_id", "away_team", "match_date"), as_, key="away_team",
                            probe_time="match_date", fact_time="match_date", payload=["v"], fact_seq="match_id")
    return (hp.select("line_id", F.col("v").alias("home_venue_avg"))
            .join(ap.select("line_id", F.col("v").alias("away_venue_avg")), "line_id"))


def _narrow(ranges: dict, centre: BoostParams, keep: float = 0.8) -> dict:
    """Shrink every range to ``keep`` of its width, centred (within bounds) on the best point so far."""
    out = {}
    for k, (lo, hi) in ranges.items():
        c = min(max(getattr(centre, k), lo), hi)
        half = (hi - lo) * keep / 2
        a, b = max(lo, c - half), min(hi, c + half)
        out[k] = (int(round(a)), int(round(b))) if isinstance(lo, int) else (a, b)
    return out


def range_search_tuning(spark: SparkSession, data_dir: str, target: float = 0.58, max_trials: int = 2000,
                        batch: int = 4, seed: int = 42) -> DataFrame:
    """Adaptive search over integer, uniform and log ranges, in seeded batches that narrow around the best.

    Stops at ``target`` mean 3-fold accuracy or ``max_trials``; the best is
    promoted only when strictly better than the incumbent configuration.
    """
    ft = _flagship(spark, data_dir).cache()
    rng = random.Random(seed)
    ranges = {"trees": (100, 1000), "depth": (2, 8), "rate": (0.005, 0.3), "row_sampling": (0.5, 1.0),
              "feature_sampling": (0.5, 1.0), "min_gain": (0.0, 0.5)}
    incumbent = sum(a[2] for a in _cv_accuracy(ft, CV_BEST)) / 3
    trials, best = [], (incumbent, CV_BEST)
    while len(trials) < max_trials and best[0] < target:
        lo = ranges
        batch_params = []
        for _ in range(min(batch, max_trials - len(trials))):
            p = BoostParams(
                trees=rng.randint(*lo["trees"]), depth=rng.randint(*lo["depth"]),
                rate=math.exp(rng.uniform(math.log(lo["rate"][0]), math.log(lo["rate"][1]))),
                row_sampling=rng.uniform(*lo["row_sampling"]), feature_sampling=rng.uniform(*lo["feature_sampling"]),
                min_gain=rng.uniform(*lo["min_gain"]))
            batch_params.append(p)
        with ThreadPoolExecutor(max_workers=batch) as pool:
            accs = list(pool.map(lambda p: sum(a[2] for a in _cv_accuracy(ft, p)) / 3, batch_params))
        for p, a in zip(batch_params, accs):
            trials.append((len(trials) + 1, p, a))
            if a > best[0]:
                best = (a, p)
        ranges = _narrow(ranges, best[1])
    rows = [(i, p.trees, p.depth, p.rate, p.row_sampling, p.feature_sampling, p.min_gain, a,
             p == best[1] and a > incumbent) for i, p, a in trials]
    return spark.createDataFrame(rows, "trial INT, trees INT, depth INT, rate DOUBLE, row_sampling DOUBLE, "
                                       "feature_sampling DOUBLE, min_gain DOUBLE, mean_accuracy DOUBLE, "
                                       "promoted BOOLEAN")


def policy_experiment_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end: stack archive and result lines, rate teams, train and evaluate the policy, forecast fixtures.

    The stacked sources are de-duplicated on (date, teams, score) before rating
    (a match present in both sources counts once); line rows get a stable id
    from that key. The policy is trained on the first 80% in time, evaluated
    on the rest, then applied to every unplayed fixture of the archive, whose
    six most likely scorelines are returned with the policy's probabilities.
    """
    stacked = combine_result_sources(spark, data_dir)
    key = ["match_date", "home_team", "away_team", "home_score", "away_score"]
    hist = (stacked.filter(F.col("home_score").isNotNull() & F.col("away_score").isNotNull())
            .dropDuplicates(key)
            .withColumn("match_id", F.coalesce("match_id", F.xxhash64(*key)))).cache()
    raw = features.rated_raw(hist)
    data = splits.chronological_split(raw)
    train = data.filter(F.col("split") == "train")
    z, stats = scaling.standardize(data, features.RATED_FEATURES, fit_rows=train)
    net = models.fit_network(z.filter(F.col("split") == "train"), features.RATED_FEATURES, [128, 128, 64],
                             "result", max_iter=500)
    base = model_dir(spark, "policy_experiment", data_dir)
    net.write().overwrite().save(f"{base}/policy")
    stats.write.mode("overwrite").parquet(f"{base}/scaler")
    evaluation = net.transform(models.assemble(z.filter(F.col("split") == "test"), features.RATED_FEATURES)).agg(
        F.avg((F.col("_pred").cast("int") == F.col("result")).cast("double")).alias("test_accuracy"),
        F.sum(_reward(F.col("_pred").cast("int"), F.col("result"))).alias("test_reward"))
    m = read_matches(spark, data_dir)
    fixtures = m.filter(F.col("home_score").isNull() | F.col("away_score").isNull()).select(
        "match_id", "match_date", "home_team", "away_team")
    serving = scaling.apply_standardizer(features.rated_serving(hist, fixtures), stats, features.RATED_FEATURES)
    probs = models.class_probabilities(net, serving, features.RATED_FEATURES, NEURAL_LABELS)
    fx = fixtures.join(probs.select("match_id", "p_home", "p_draw", "p_away"), "match_id")
    rates = markets.goal_rates_asof(hist, fx)
    lam = markets.scoreline_lambdas(fx.join(rates, "match_id", "left").fillna(0.0, ["home_g", "away_g"]))
    top = markets.top_scorelines(lam)
    return (fx.select("match_id", "p_home", "p_draw", "p_away").join(top, "match_id")
            .crossJoin(F.broadcast(evaluation)))
