"""Named jobs, each ``job(spark, data_dir) -> DataFrame`` over the project's Parquet tables.

``JOBS`` maps every job name to its function (used by the command line);
``duckdb_sql(name)`` returns the independent DuckDB statement that states
what a deterministic job returns, where one exists (``sql/NAME.sql``).
"""

from __future__ import annotations

from importlib import resources

from touchline.plans import history, markets, models, tickets

JOBS = {
    name: getattr(history, name)
    for name in [
        "ingest_match_results", "ingest_rank_snapshots", "asof_team_rank", "team_appearances",
        "team_recent_form", "team_recent_form_prior_row", "h2h_points_diff", "h2h_wins", "venue_goal_avg",
        "ranked_feature_table", "ranked_feature_table_all_history", "fixture_features",
        "rated_feature_table", "symmetric_feature_table", "identity_feature_table", "elo_ratings",
        "elo_parameter_sweep", "latest_team_state", "team_catalog", "chronological_history",
        "match_outcome_labels", "match_targets", "tournament_importance", "history_before_cutoff",
        "recency_weights", "class_weights", "encode_team_ids", "team_pools", "team_strength_ratings",
    ]
}
JOBS.update({
    name: getattr(markets, name)
    for name in [
        "extract_odds_cards", "latest_market_odds", "implied_probabilities", "pick_outcome", "odds_movement",
        "market_scoreline_grid", "top_scorelines", "market_backtest", "backtest_summary",
        "market_favourite_report", "resolve_team_aliases", "known_team_fixtures", "extract_page_results",
        "parse_result_lines", "combine_result_sources", "harvest_page_results", "refresh_match_archive",
    ]
})
JOBS.update({
    name: getattr(tickets, name)
    for name in [
        "ingest_bet_tickets", "ingest_ledger_entries", "final_scores", "account_balance_history",
        "account_statement", "dedupe_ticket_legs", "price_tickets", "validate_tickets", "grade_legs",
        "settle_tickets", "refund_legs", "ticket_history", "ticket_settlement_run", "export_ticket_history_json",
        "settlement_ledger_reconciliation", "remove_tickets", "account_books",
    ]
})


JOBS.update({
    name: getattr(models, name)
    for name in [
        "stratified_split", "chronological_split", "standardize_features", "fit_outcome_model", "train_outcome_model",
        "predict_fixture_outcomes", "random_forest_outcomes", "soft_vote_outcomes", "two_stage_outcomes",
        "margin_forecast", "mlp_outcomes", "reward_policy", "policy_reward_eval", "cross_validated_accuracy",
        "random_search_tuning", "range_search_tuning", "model_comparison", "blend_probabilities",
        "model_scoreline_forecast", "betting_bot_run", "replay_recent_results", "policy_experiment_run",
    ]
})


def duckdb_sql(name: str) -> str | None:
    """The DuckDB statement for job ``name`` over views named after the tables, or None."""
    path = resources.files("touchline.plans").joinpath("sql", f"{name}.sql")
    return path.read_text(encoding="utf-8") if path.is_file() else None


def duckdb_sql_all() -> dict[str, str]:
    out = {}
    for name in JOBS:
        sql = duckdb_sql(name)
        if sql is not None:
            out[name] = sql
    return out
