"""Team strengths from all results at once, without replaying them match by match.

A team's strength s explains its results best if its points equal what it should expect: s / (s + t) from each match
against a team of strength t. Half a point from a draw with an outsider of strength 1 keeps every strength finite and
fixes the scale. The equations of all teams hold together, so they are solved together.

Only the number of meetings of each pair counts, not the matches. Teams are dealt into blocks. Each block is solved
exactly against the others' last strengths, and the blocks exchange strengths until these stand still. Between the exchanges, each
pool of teams that have met, directly or through others, is moved by one factor towards the level that its solution must have.
Years whose pairs fit in one block are done at once, without exchanges.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.ratings import team_pools
from touchline.session import ensure_checkpoint_dir

# Pairs that one task solves, each counted from both sides.
PAIRS_PER_BLOCK = 4_000_000
# Logarithms of strengths that move less than this between two exchanges stand still; a rating is then right to about 0.1.
STILL = 1e-4
# A dozen steps are enough from any start.
NEWTON_STEPS = 100
ELO_SCALE = 400 / np.log(10)


def _chance(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def _conjugate_gradients(times, diagonal: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x with times(x) = b, for a symmetric positive matrix with this diagonal."""
    x, rest = np.zeros_like(b), b.copy()
    scaled = rest / diagonal
    step, size = scaled.copy(), rest @ scaled
    for _ in range(10 * len(b) + 10):
        if np.abs(rest).max() <= 1e-11 * (1 + np.abs(b).max()):
            break
        moved = times(step)
        by = size / (step @ moved)
        x, rest = x + by * step, rest - by * moved
        scaled = rest / diagonal
        size, last = rest @ scaled, size
        step = scaled + size / last * step
    return x


def solved(team: np.ndarray, opponent: np.ndarray, outside: np.ndarray, matches: np.ndarray, points: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The logarithms of the strengths of teams 0, 1, ... by Newton's method.

    Row k: ``team[k]`` met ``opponent[k]``, or with -1 a team outside the block of logarithm ``outside[k]``, ``matches[k]`` times.
    """
    x, inner = start.copy(), opponent >= 0
    sums = lambda values, rows=slice(None): np.bincount(team[rows], values, minlength=len(x))
    for _ in range(NEWTON_STEPS):
        chance, own = _chance(x[team] - np.where(inner, x[opponent], outside)), _chance(x)
        missing = points + 0.5 - own - sums(matches * chance)
        weight = matches * chance * (1 - chance)
        diagonal = own * (1 - own) + sums(weight)
        change = _conjugate_gradients(lambda v: diagonal * v - sums(weight[inner] * v[opponent[inner]], inner), diagonal, missing)
        x += change / max(1.0, np.abs(change).max())
        if np.abs(change).max() < 1e-8:
            return x
    raise ArithmeticError("the strengths of a block of teams don't settle")


def _solve_block(rows: pa.Table) -> pa.Table:
    rows = rows.combine_chunks()
    names = rows.column("team").chunk(0).dictionary_encode()
    team, known = names.indices.to_numpy(), names.dictionary
    inside = rows.column("inside").to_numpy(zero_copy_only=False)
    place = rows.column("opponent").chunk(0).dictionary_encode()
    at = {name: k for k, name in enumerate(known.to_pylist())}
    opponent = np.array([at.get(name, -1) for name in place.dictionary.to_pylist()])[place.indices.to_numpy()]
    matches, points = rows.column("matches").to_numpy(), np.bincount(team, rows.column("points").to_numpy())
    before = np.zeros(len(known))
    before[team] = rows.column("strength").to_numpy()
    found = solved(team, np.where(inside, opponent, -1), rows.column("other_strength").to_numpy(), matches, points, before)
    return pa.table({"year": pa.array([rows.column("year")[0].as_py()] * len(known), pa.int32()), "team": known, "strength": found, "before": before})


def yearly_strengths(history: DataFrame, teams_per_block: int | None = None) -> DataFrame:
    """year, team_name, matches, points and rating of every team before each year, from all of its earlier matches.

    Years run from the one after the first match to the one after the last. rating is 1500 + 400 log10(strength).
    Matches of a team against itself don't count. An empty history gives no rows. Without ``teams_per_block``, the number
    of pairs that have met decides into how many blocks the teams are dealt.
    """
    ensure_checkpoint_dir(history.sparkSession)
    played = history.filter("home_team != away_team").withColumn("year", F.year("match_date"))
    pair = F.struct(F.least("home_team", "away_team"), F.greatest("home_team", "away_team"))
    last, n_teams, n_pairs = played.select(F.max("year"), F.approx_count_distinct("home_team") + F.approx_count_distinct("away_team"), 2 * F.approx_count_distinct(pair)).first()
    won = F.when(F.col("home_score") > F.col("away_score"), 1.0).when(F.col("home_score") == F.col("away_score"), 0.5).otherwise(0.0)
    side = lambda team, other, points: F.struct(F.col(team).alias("team"), F.col(other).alias("opponent"), points.alias("points"))
    sides = played.select("year", F.inline(F.array(side("home_team", "away_team", won), side("away_team", "home_team", 1 - won))))
    pairs = sides.groupBy("year", "team", "opponent").agg(F.count("*").alias("matches"), F.sum("points").alias("points"))
    later = pairs.withColumn("year", F.explode(F.sequence(F.col("year") + 1, F.lit((last or 0) + 1))))
    blocks = 1 + ((n_teams or 0) // teams_per_block if teams_per_block else (n_pairs or 0) // PAIRS_PER_BLOCK)
    block = lambda name: F.pmod(F.xxhash64(name), F.lit(blocks)).cast("int")
    met = (later.groupBy("year", "team", "opponent").agg(F.sum("matches").alias("matches"), F.sum("points").alias("points"))
           .withColumns({"block": block("team"), "inside": block("team") == block("opponent")}).checkpoint())
    strengths = met.select("year", "team").distinct().withColumn("strength", F.lit(0.0))
    if blocks > 1:
        pools = team_pools(met.select("year", F.col("team").alias("home_team"), F.col("opponent").alias("away_team")), "year")
    while True:
        own, others = strengths.select("year", "team", "strength"), strengths.select("year", F.col("team").alias("opponent"), F.col("strength").alias("other_strength"))
        # Merged, since strengths grow with the teams and broadcasts would pass them through the driver in every exchange.
        rows = met.join(own.hint("merge"), ["year", "team"]).join(others.hint("merge"), ["year", "opponent"])
        strengths = (rows.groupBy("year", "block").applyInArrow(_solve_block, "year int, team string, strength double, before double")).checkpoint()
        if blocks == 1 or strengths.filter(F.abs(F.col("strength") - F.col("before")) > STILL).isEmpty():
            break
        chance = 1 / (1 + F.exp(-F.col("strength")))
        strengths = strengths.join(pools.hint("merge"), ["year", "team"])
        level = strengths.groupBy("year", "pool").agg((F.sum(0.5 - chance) / F.sum(chance * (1 - chance))).alias("shift"))  # the chances sum to half the teams
        strengths = strengths.join(level.hint("merge"), ["year", "pool"]).withColumn("strength", F.col("strength") + F.col("shift"))
    totals = met.groupBy("year", "team").agg(F.sum("matches").alias("matches"), F.sum("points").alias("points"))
    return totals.join(strengths.hint("merge"), ["year", "team"]).select("year", F.col("team").alias("team_name"), "matches", "points", (1500 + ELO_SCALE * F.col("strength")).alias("rating"))
