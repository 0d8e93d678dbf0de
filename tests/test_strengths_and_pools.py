"""Strengths against the equations that define them, pools against a plain union of opponents."""

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest

from touchline.operators import strengths

SCHEMA = "match_id bigint, match_date date, home_team string, away_team string, home_score int, away_score int"


def made_up_history(n: int = 500, teams: int = 40, regions: str = "ABC"):
    rng = random.Random(6)
    rows = [(0, dt.date(2001, 5, 1), "A", "B", 1, 0)]
    for k in range(1, n):
        region = rng.choice(regions)  # teams mostly meet in their region
        home, away = (f"{region if rng.random() < 0.95 else 'A'}{rng.randrange(teams // 3)}é" for _ in range(2))
        rows.append((k, dt.date(2002, 1, 1) + dt.timedelta(days=rng.randrange(900)), home, away, rng.randint(0, 3), rng.randint(0, 2)))
    return rows


def test_strengths_fulfil_their_equations(spark):
    rows = made_up_history()
    found = defaultdict(dict)
    for r in strengths.yearly_strengths(spark.createDataFrame(rows, SCHEMA)).collect():
        found[r.year][r.team_name] = r
    assert sorted(found) == [2002, 2003, 2004, 2005]
    assert found[2002]["A"].rating == pytest.approx(1631.384, abs=1e-3) and found[2002]["B"].rating == pytest.approx(1368.616, abs=1e-3)
    for year, teams in found.items():
        s = {name: 10 ** ((r.rating - 1500) / 400) for name, r in teams.items()}
        expected, matches, points = {name: x / (x + 1) for name, x in s.items()}, defaultdict(int), defaultdict(float)
        for _, day, home, away, a, b in rows:
            if day.year < year and home != away:
                for team, other, won in ((home, away, (a > b) + (a == b) / 2), (away, home, (b > a) + (a == b) / 2)):
                    expected[team] += s[team] / (s[team] + s[other])
                    matches[team] += 1
                    points[team] += won
        assert set(teams) == set(matches) and sum(x / (x + 1) for x in s.values()) == pytest.approx(len(s) / 2, abs=0.01)
        for name, r in teams.items():
            assert (r.matches, r.points) == (matches[name], points[name])
            assert expected[name] == pytest.approx(points[name] + 0.5, rel=2e-3)


def test_a_block_agrees_with_the_whole():
    """With the others' final strengths given, a block of teams gets its own."""
    rows = [r for r in made_up_history() if r[2] != r[3]]
    code = {name: k for k, name in enumerate(sorted({t for r in rows for t in r[2:4]}))}
    team, other = (np.array([code[r[k]] for r in rows for k in pair]) for pair in ((2, 3), (3, 2)))
    won = np.array([x for r in rows for x in ((r[4] > r[5]) + (r[4] == r[5]) / 2, (r[5] > r[4]) + (r[4] == r[5]) / 2)])
    one, n = np.ones(len(team)), len(code)
    whole = strengths.solved(team, other, 0 * one, one, np.bincount(team, won), np.zeros(n))
    mine = team < n // 2
    block = strengths.solved(team[mine], np.where(other[mine] < n // 2, other[mine], -1), whole[other[mine]], one[mine], np.bincount(team[mine], won[mine]), np.zeros(n // 2))
    assert block == pytest.approx(whole[:n // 2], abs=1e-6)


def test_no_matches_no_strengths(spark):
    assert strengths.yearly_strengths(spark.createDataFrame([(1, dt.date(2001, 1, 1), "A", "A", 1, 0)], SCHEMA)).count() == 0


def test_many_teams_of_few_pairs_exchange_nothing(spark):
    rows = [(k, dt.date(2001, 5, 1), f"A{k}", f"B{k}", 1, 0) for k in range(4000)]
    spark.sparkContext.setJobGroup("strengths", "")
    try:
        found = strengths.yearly_strengths(spark.createDataFrame(rows, SCHEMA))
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("strengths")) < 20
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert {round(r.rating, 3) for r in found.select("rating").distinct().collect()} == {1631.384, 1368.616}
