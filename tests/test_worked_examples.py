"""Hand-worked examples of the formulas, on small rows built here."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from touchline.functions import tournament_importance
from touchline.operators import bankroll, features, temporal
from touchline.sources.accounts import ticket_legs
from touchline import schemas

D = dt.date


@pytest.fixture(scope="module")
def three_meetings(spark):
    # A 2-0 B, B 0-1 A, B 1-1 A on successive days, then A at home to B (score unknown: 0-0 placeholder
    # row used only as the probe whose "before" state is read).
    rows = [(1, D(2020, 1, 1), "A", "B", 2, 0), (2, D(2020, 1, 2), "B", "A", 0, 1),
            (3, D(2020, 1, 3), "B", "A", 1, 1), (4, D(2020, 1, 4), "A", "B", 0, 0)]
    return spark.createDataFrame(rows, "match_id BIGINT, match_date DATE, home_team STRING, away_team STRING, "
                                       "home_score INT, away_score INT")


def test_form_goal_diff_and_win_rate(three_meetings):
    f = temporal.rolling_form(temporal.team_appearances(three_meetings), 5, temporal.STRICT_DATE)
    a = f.filter("match_id = 4 AND team = 'A'").first()
    b = f.filter("match_id = 4 AND team = 'B'").first()
    assert (a.form_points, b.form_points) == (7, 1)
    assert a.goal_diff_avg == pytest.approx(1.0)
    assert a.goal_rate_diff == pytest.approx(0.6)
    assert a.win_rate == pytest.approx(2 / 3)


def test_head_to_head(three_meetings):
    h = temporal.h2h_points(three_meetings, 5, temporal.STRICT_DATE).filter("match_id = 4").first()
    assert (h.h2h_points_diff, h.h2h_points_diff_host, h.h2h_meetings) == (6, -1, 3)
    w = temporal.h2h_wins(three_meetings).filter("match_id = 4").first()
    assert (w.home_h2h_wins, w.away_h2h_wins) == (2, 0)


def test_same_day_matches_are_hidden_only_in_strict_mode(spark):
    rows = [(1, D(2020, 1, 1), "A", "B", 3, 0), (2, D(2020, 1, 1), "A", "C", 1, 0), (3, D(2020, 1, 2), "A", "B", 0, 0)]
    h = spark.createDataFrame(rows, "match_id BIGINT, match_date DATE, home_team STRING, away_team STRING, "
                                    "home_score INT, away_score INT")
    app = temporal.team_appearances(h)
    strict = temporal.rolling_form(app, 5, temporal.STRICT_DATE).filter("match_id = 2 AND team = 'A'").first()
    prior = temporal.rolling_form(app, 5, temporal.PRIOR_ROW).filter("match_id = 2 AND team = 'A'").first()
    assert (strict.matches_found, prior.matches_found) == (0, 1)


def test_recency_coefficient(spark):
    df = spark.createDataFrame([(D(1990, 5, 1),), (D(2000, 5, 1),), (D(2010, 5, 1),)], "match_date DATE")
    got = sorted(r.coefficient for r in features.recency_coefficient(df).collect())
    assert got == [0.0, 0.5, 1.0]
    only = spark.createDataFrame([(D(1990, 5, 1),)], "match_date DATE")
    assert features.recency_coefficient(only).first().coefficient == 1.0


def test_tournament_importance(spark):
    df = spark.createDataFrame([("FIFA World Cup qualification",), ("Asian Cup qualification",),
                                ("Qualification Match",), (None,), ("Copa América",)], "tournament STRING")
    got = [r.i for r in df.select(tournament_importance("tournament").alias("i")).collect()]
    assert got == [4, 2, 1, 1, 3]


def test_bankroll_guard(spark):
    # Balance 10: lose a stake of 6, skip a second stake of 6, then win 4 at odds 2.
    bets = spark.createDataFrame(
        [(1, 6.0, True, 0.0), (2, 6.0, True, 12.0), (3, 4.0, True, 8.0)],
        "seq INT, stake DOUBLE, settled BOOLEAN, payout_if_placed DOUBLE")
    out = bankroll.guarded_bankroll(bets, ["seq"], opening=10.0).orderBy("seq").collect()
    assert [r.balance_after for r in out] == [4.0, 4.0, 8.0]
    assert [r.status for r in out] == ["lost", "skipped", "won"]


@pytest.mark.parametrize("opening", [5.0, 60.0, 100_000.0])
def test_bankroll_equals_a_plain_loop(spark, opening):
    """From always short of funds to never; two strategies, several bets a day, open bets."""
    draw = random.Random(7)
    rows = [(s, d, n, round(draw.uniform(1, 9), 2), draw.random() < 0.9, draw.choice([0.0, 0.0, 11.5])) for s in "ab" for d in range(12) for n in range(draw.randint(1, 9))]
    expected, balance = {}, {"a": opening, "b": opening}
    for s, d, n, stake, settled, win in rows:
        status, paid = "skipped", 0.0
        if stake <= balance[s]:
            paid = win if settled else 0.0
            status = "open" if not settled else "won" if win else "lost"
            balance[s] += paid - stake
        expected[s, d, n] = (status, paid, pytest.approx(balance[s], abs=1e-6))
    bets = spark.createDataFrame(rows, "name STRING, day INT, seq INT, stake DOUBLE, settled BOOLEAN, payout_if_placed DOUBLE")
    out = bankroll.guarded_bankroll(bets, ["day", "seq"], opening, "name").collect()
    assert {(r.name, r.day, r.seq): (r.status, r.payout, r.balance_after) for r in out} == expected
    assert len(out) == len(rows)


def _tickets(spark, rows):
    return spark.createDataFrame(rows, schemas.BET_TICKETS)


def test_legs_flatten_with_empty_ticket(spark):
    t = _tickets(spark, [(1, 1, dt.datetime(2025, 1, 1), "x", 5.0, []),
                         (2, 1, dt.datetime(2025, 1, 1), "x", 5.0, [(7, "H", "A", " 2.5 ", " 2 - 1 ")])])
    rows = {r.ticket_id: r for r in ticket_legs(t).collect()}
    assert rows[1].leg_no == 0 and rows[1].match_id is None
    assert rows[2].odd == Decimal("2.50") and (rows[2].predicted_home, rows[2].predicted_away) == (2, 1)


def test_latest_ranking_correction_wins_even_when_its_rank_is_null(spark):
    from touchline.sources.tables import clean_rankings
    snaps = spark.createDataFrame(
        [(1, "A", D(2020, 1, 1), 5.0, 1.0, "X"), (2, "A", D(2020, 2, 1), 3.0, 1.0, "X"),
         (3, "A", D(2020, 2, 1), None, 1.0, "X"), (4, "B", D(2020, 2, 1), 7.0, 1.0, "X"),
         (5, "B", D(2020, 3, 1), 6.0, 1.0, "X")], schemas.RANK_SNAPSHOTS)
    matches = spark.createDataFrame([(10, D(2020, 3, 1), "A", "B")],
                                    "match_id BIGINT, match_date DATE, home_team STRING, away_team STRING")
    r = temporal.attach_asof_rank(matches, clean_rankings(snaps)).first()
    # A's latest snapshot before the match is the null-rank correction: no fallback to older ranks.
    assert r.home_rank is None and r.home_rank_date == D(2020, 2, 1)
    # B's snapshot on the match day is invisible.
    assert r.away_rank == 7.0 and r.away_rank_date == D(2020, 2, 1)


def test_history_cutoff_keeps_matches_of_given_teams(spark, sf001):
    from touchline.plans.history import history_before_cutoff
    rows = history_before_cutoff(spark, sf001, teams=["Briikie"]).collect()
    assert rows and all("Briikie" in (r.home_team, r.away_team) for r in rows)
    assert all(r.match_date < D(2026, 1, 1) for r in rows)
