"""Parsing of the dirty text fields: prices, amounts and score predictions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A price or amount: digits with an optional point and fraction.
DECIMAL_TEXT = r"^[0-9]+(\.[0-9]+)?$"
# A ledger amount: digits with an optional point and at most two fraction digits.
MONEY_TEXT = r"^[0-9]+(\.[0-9]{1,2})?$"
# A score: digits, optional spaces, a separator, optional spaces, digits.
SCORE_HYPHEN = r"^([0-9]+) *- *([0-9]+)$"


def strip_ws(text: Column) -> Column:
    """Remove leading and trailing white space (Unicode-aware, not only ASCII spaces)."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def parse_decimal_text(text: Column, target: str = "double", pattern: str = DECIMAL_TEXT) -> Column:
    """Trim and read a number written as digits with an optional fraction; null when unreadable."""
    trimmed = strip_ws(text)
    return F.when(trimmed.rlike(pattern), trimmed.try_cast(target))


def parse_score_pair(text: Column, pattern: str = SCORE_HYPHEN, kind: str = "int") -> tuple[Column, Column]:
    """Trimmed 'h-a' text as two numbers (null when malformed or too large for ``kind``)."""
    trimmed = strip_ws(text)
    ok = F.coalesce(trimmed.rlike(pattern), F.lit(False))
    home = F.when(ok, F.regexp_extract(trimmed, pattern, 1).try_cast(kind))
    away = F.when(ok, F.regexp_extract(trimmed, pattern, 2).try_cast(kind))
    return home, away


def leg_status(prediction: Column, real_home: Column, real_away: Column) -> Column:
    """A selection's grade against a final score: invalid, pending, win, refund (right outcome) or loss."""
    home, away = parse_score_pair(prediction, kind="decimal(38,0)")
    same_outcome = F.signum(home - away) == F.signum(real_home - real_away)
    return (F.when(home.isNull() | away.isNull(), "invalid").when(real_home.isNull(), "pending")
            .when((home == real_home) & (away == real_away), "win").when(same_outcome, "refund").otherwise("loss"))
