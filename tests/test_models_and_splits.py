"""Splits, scaling and models: the laws they must satisfy and the pass marks of the learned ones."""

import pytest
from pyspark.sql import functions as F

from touchline.operators import features, splits
from touchline.plans import JOBS
from touchline.sources.tables import read_matches, read_rankings


def test_stratified_split_counts_and_determinism(spark, sf001):
    s = JOBS["stratified_split"](spark, sf001)
    per = {r.result: (r.n, r.t) for r in s.groupBy("result").agg(
        F.count(F.lit(1)).alias("n"), F.sum((F.col("split") == "test").cast("int")).alias("t")).collect()}
    for n, t in per.values():
        assert abs(t - round(0.2 * n)) <= 1
    total = sum(n for n, _ in per.values())
    assert abs(sum(t for _, t in per.values()) - 0.2 * total) <= 2
    again = splits.stratified_split(JOBS["ranked_feature_table"](spark, sf001).repartition(5), "match_id", "result")
    a = {r.match_id: r.split for r in s.collect()}
    b = {r.match_id: r.split for r in again.collect()}
    assert a == b


def test_folds_cut_each_class_into_thirds(spark, sf001):
    f = splits.stratified_folds(JOBS["ranked_feature_table"](spark, sf001), "match_id", "result", 3)
    sizes = {}
    for r in f.groupBy("result", "fold").count().collect():
        sizes.setdefault(r.result, []).append(r["count"])
    for counts in sizes.values():
        assert len(counts) == 3 and max(counts) - min(counts) <= 1


def test_chronological_split_orders_train_before_test(spark, sf001):
    c = JOBS["chronological_split"](spark, sf001).join(
        read_matches(spark, sf001).select("match_id", "match_date"), "match_id")
    rows = c.collect()
    n = len(rows)
    assert sorted(r.row_no for r in rows) == list(range(1, n + 1))
    assert sum(r.split == "train" for r in rows) == int(0.8 * n)
    last_train = max((r.match_date, r.match_id) for r in rows if r.split == "train")
    first_test = min((r.match_date, r.match_id) for r in rows if r.split == "test")
    assert last_train < first_test


def test_standardize_uses_training_rows_only(spark, sf001):
    z = JOBS["standardize_features"](spark, sf001)
    stats = z.filter("split = 'train'").agg(*[F.avg(f"z_{c}").alias(c) for c in features.RANKED_FEATURES],
                                            *[F.stddev_pop(f"z_{c}").alias(f"s_{c}") for c in features.RANKED_FEATURES]
                                            ).first()
    for c in features.RANKED_FEATURES:
        assert stats[c] == pytest.approx(0.0, abs=1e-9)
        assert stats[f"s_{c}"] == pytest.approx(1.0, abs=1e-9) or stats[f"s_{c}"] == pytest.approx(0.0)


def test_serving_features_equal_training_rows_for_played_matches(spark, sf001):
    m = read_matches(spark, sf001)
    train = JOBS["ranked_feature_table"](spark, sf001).drop("goal_diff", "result")
    played = m.filter(F.col("played")).select("match_id", "match_date", "home_team", "away_team", "tournament",
                                              "neutral")
    served = features.fixture_features(m, read_rankings(spark, sf001), fixtures=played)
    both = served.join(train, "match_id")
    assert both.count() == train.count()
    for c in train.columns:
        if c != "match_id":
            assert both.filter(~served[c].eqNullSafe(train[c])).count() == 0, c


def _accuracy(df, pick="pick", actual="actual"):
    rows = df.collect()
    return sum(r[pick] == r[actual] for r in rows) / len(rows), rows


def _majority_share(rows, actual="actual"):
    counts = {}
    for r in rows:
        counts[r[actual]] = counts.get(r[actual], 0) + 1
    return max(counts.values()) / len(rows)


def test_forest_beats_majority_and_probabilities_sum_to_one(spark, sf001):
    acc, rows = _accuracy(JOBS["random_forest_outcomes"](spark, sf001))
    assert acc >= _majority_share(rows)
    for r in rows:
        assert r.p_home + r.p_draw + r.p_away == pytest.approx(1.0, abs=1e-6)


def test_margin_forecast_beats_the_spread_of_margins(spark, sf001):
    rows = JOBS["margin_forecast"](spark, sf001).collect()
    mean = sum(r.goal_diff for r in rows) / len(rows)
    sd = (sum((r.goal_diff - mean) ** 2 for r in rows) / len(rows)) ** 0.5
    assert rows[0].rmse < sd
    for r in rows:
        assert r.p_home + r.p_draw + r.p_away == pytest.approx(1.0, abs=1e-9)


def test_fixture_predictions_are_probabilities(spark, sf001):
    rows = JOBS["predict_fixture_outcomes"](spark, sf001).collect()
    assert rows
    for r in rows:
        if r.status == "ok":
            assert r.p_home + r.p_draw + r.p_away == pytest.approx(1.0, abs=1e-6)
            assert r.confidence == max(r.p_home, r.p_draw, r.p_away)
        else:
            assert r.status == "unranked" and r.pick is None
