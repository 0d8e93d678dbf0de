"""Plan shape: no row-at-a-time Python, no cartesian products or nested-loop joins in the main jobs."""

import pytest

from touchline.plans import JOBS

MAIN = ["ranked_feature_table", "fixture_features", "settle_tickets", "extract_page_results", "market_backtest",
        "account_balance_history", "team_recent_form"]


@pytest.mark.parametrize("name", MAIN)
def test_plan_has_no_row_python_or_cartesian_joins(spark, sf001, name):
    df = JOBS[name](spark, sf001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_scans_prune_columns_and_push_filters(spark, sf001):
    df = JOBS["history_before_cutoff"](spark, sf001).select("match_id")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(home_score), IsNotNull(away_score)" in plan
    team = JOBS["team_catalog"](spark, sf001)
    tplan = team._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<team_name:string>" in tplan
