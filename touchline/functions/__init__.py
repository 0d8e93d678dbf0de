"""Column expressions shared by the operators: labels, text parsing and probability helpers."""

from touchline.functions.outcomes import TOURNAMENT_RULES, outcome, points_for, tournament_importance
from touchline.functions.parsing import parse_decimal_text, parse_score_pair, strip_ws

__all__ = [
    "TOURNAMENT_RULES",
    "outcome",
    "parse_decimal_text",
    "parse_score_pair",
    "points_for",
    "strip_ws",
    "tournament_importance",
]
