"""Outcome labels, points and tournament importance as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ordered importance rules: the first case-sensitive substring hit wins;
# anything else (null included) scores 1.
TOURNAMENT_RULES = (
    (("FIFA World Cup",), 4),
    (("UEFA Euro", "Copa América"), 3),
    (("qualification",), 2),
)

# The same outcome in each encoding the project uses: names, text labels,
# tree-model labels, neural/policy labels and account-page labels.
ENCODINGS = {
    "outcome": ("home", "draw", "away"),
    "text_label": ("HomeWin", "Draw", "AwayWin"),
    "tree_label": (1, 0, 2),
    "neural_label": (0, 1, 2),
    "account_label": ("1", "N", "2"),
}


def outcome(home_score: Column | str = "home_score", away_score: Column | str = "away_score") -> Column:
    """'home', 'draw' or 'away' from the two scores; null when either is missing."""
    h, a = F.col(home_score) if isinstance(home_score, str) else home_score, (
        F.col(away_score) if isinstance(away_score, str) else away_score)
    return (F.when(h.isNull() | a.isNull(), F.lit(None).cast("string"))
            .when(h > a, "home").when(h == a, "draw").otherwise("away"))


def encode_outcome(outcome_col: Column, encoding: str) -> Column:
    """Map an outcome name to one of the ENCODINGS; null stays null."""
    home, draw, away = ENCODINGS[encoding]
    return (F.when(outcome_col == "home", F.lit(home))
            .when(outcome_col == "draw", F.lit(draw))
            .when(outcome_col == "away", F.lit(away)))


def points_for(goals_for: Column, goals_against: Column) -> Column:
    """League points of one side: 3 for a win, 1 for a draw, 0 for a loss."""
    return F.when(goals_for > goals_against, 3).when(goals_for == goals_against, 1).otherwise(0)


def tournament_importance(tournament: Column | str = "tournament", rules=TOURNAMENT_RULES) -> Column:
    """Importance 1..4 of a tournament name by ordered, case-sensitive substring rules."""
    t = F.col(tournament) if isinstance(tournament, str) else tournament
    expr = None
    for needles, score in rules:
        cond = None
        for needle in needles:
            hit = F.coalesce(t.contains(needle), F.lit(False))
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, F.lit(score)) if expr is None else expr.when(cond, F.lit(score))
    return expr.otherwise(F.lit(1)).cast("int")
