"""Point-in-time operators over match history: as-of joins, rolling team windows, head-to-head.

All of them are window functions over a key that is bounded by the football
calendar (a team, or a pair of teams): a team plays at most a few dozen matches
a year, so one window partition never holds more than a few thousand rows,
however many teams or years the data covers. Growth in data means more teams,
which means more partitions, not larger ones.

"Earlier" has two readings:

* ``strict_date``: only matches on strictly earlier dates count. Computed with a
  row frame over (date, match_id), then every row of a (key, date) group takes
  the value of the group's first row, whose frame holds only earlier dates.
* ``prior_row``: every row earlier in (date, match_id) order counts, so earlier
  matches of the same day are visible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions import points_for

STRICT_DATE = "strict_date"
PRIOR_ROW = "prior_row"


def team_appearances(history: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Each played match from both sides: two rows with goals for/against, outcome and points."""
    def side(is_home: bool) -> Column:
        team, opp = ("home_team", "away_team") if is_home else ("away_team", "home_team")
        gf, ga = ("home_score", "away_score") if is_home else ("away_score", "home_score")
        return F.struct(
            F.lit(is_home).alias("is_home"), F.col(team).alias("team"), F.col(opp).alias("opponent"),
            F.col(gf).alias("goals_for"), F.col(ga).alias("goals_against"))

    rows = history.select("match_id", "match_date", *extra,
                          F.inline(F.array(side(True), side(False))))
    return (rows.withColumn("outcome", F.when(F.col("goals_for") > F.col("goals_against"), "win")
                            .when(F.col("goals_for") == F.col("goals_against"), "draw").otherwise("loss"))
            .withColumn("points", points_for(F.col("goals_for"), F.col("goals_against")).cast("int")))


def _first_of_day(col: Column, keys: list[str]) -> Column:
    """Value of the first row (by match_id) of the same key and date: hides same-day matches."""
    return F.first(col).over(Window.partitionBy(*keys, "match_date").orderBy("match_id"))


def rolling_form(appearances: DataFrame, n: int = 5, mode: str = STRICT_DATE, keep: tuple[str, ...] = (),
                 chunk=None) -> DataFrame:
    """Form windows of each team row over its previous ``n`` matches (either venue).

    Returns match_id, is_home, team, matches_found, form_points, goal_diff_avg,
    goal_rate_diff and win_rate (plus the ``keep`` columns); all 0 when there
    is no earlier match. ``goal_diff_avg`` divides by the matches found,
    ``goal_rate_diff`` by ``n``.

    ``chunk`` (a function of the date, such as its year) splits each team's
    rows into time chunks windowed separately, each preceded by a halo of the
    team's last ``n`` rows before the chunk, so one team holding a large share
    of all rows spreads over many tasks with the same results.
    """
    t = appearances.select(
        "match_id", "is_home", "team", "match_date", *keep,
        F.col("points").cast("int").alias("_pv"),
        (F.col("goals_for") - F.col("goals_against")).alias("_gv"),
        (F.col("goals_for") > F.col("goals_against")).cast("int").alias("_wv"),
        F.lit(False).alias("_halo"))
    keys = ["team"]
    if chunk is not None:
        t = t.withColumn("_c", chunk(F.col("match_date")))
        t = t.unionByName(_halo_rows(t, n, ["_pv", "_gv", "_wv"]), allowMissingColumns=True)
        keys = ["team", "_c"]
    w = Window.partitionBy(*keys).orderBy("match_date", "match_id").rowsBetween(-n, -1)
    stats = t.select(
        "match_id", "is_home", "team", "match_date", "_halo", *keys[1:], *keep,
        F.count(F.lit(1)).over(w).alias("_n"),
        F.coalesce(F.sum("_pv").over(w), F.lit(0)).alias("_pts"),
        F.coalesce(F.sum("_gv").over(w), F.lit(0)).alias("_gd"),
        F.coalesce(F.sum("_wv").over(w), F.lit(0)).alias("_wins"))
    if mode == STRICT_DATE:
        stats = stats.select("match_id", "is_home", "team", "match_date", "_halo", *keep,
                             *[_first_of_day(F.col(c), keys).alias(c) for c in ("_n", "_pts", "_gd", "_wins")])
    found = F.col("_n").cast("int")
    return stats.filter(~F.col("_halo")).select(
        "match_id", "is_home", "team", "match_date", *keep,
        found.alias("matches_found"),
        F.col("_pts").cast("int").alias("form_points"),
        F.when(found > 0, F.col("_gd") / found).otherwise(F.lit(0.0)).alias("goal_diff_avg"),
        (F.col("_gd") / F.lit(float(n))).alias("goal_rate_diff"),
        F.when(found > 0, F.col("_wins") / found).otherwise(F.lit(0.0)).alias("win_rate"))


def _halo_rows(t: DataFrame, n: int, values: list[str], keys: tuple[str, ...] = ("team",)) -> DataFrame:
    """For each (key, chunk), the key's last ``n`` rows before the chunk, tagged with that chunk.

    They are the last ``n`` among the tails (last ``n`` rows) of the key's
    earlier chunks, and a tail row can only be needed by the next ``n``
    chunks of its key (each chunk in between holds at least one row), so
    only small tables are joined.
    """
    keys = list(keys)
    newest = Window.partitionBy(*keys, "_c").orderBy(F.desc("match_date"), F.desc("match_id"))
    tail = (t.filter(~F.col("_halo")).select(*keys, "_c", "match_date", "match_id", *values)
            .withColumn("_r", F.row_number().over(newest)).filter(F.col("_r") <= n).drop("_r"))
    per_key = Window.partitionBy(*keys).orderBy("_c")
    nxt = (t.select(*keys, "_c").distinct()
           .select(*keys, "_c", F.array(*[F.lead("_c", i).over(per_key) for i in range(1, n + 1)]).alias("_next")))
    halo = (tail.join(nxt, [*keys, "_c"])
            .select(*keys, F.explode(F.filter("_next", lambda x: x.isNotNull())).alias("_c"), "match_date",
                    "match_id", *values))
    return (halo.withColumn("_r", F.row_number().over(newest)).filter(F.col("_r") <= n).drop("_r")
            .withColumn("_halo", F.lit(True)))


def _pair_keys(history: DataFrame) -> DataFrame:
    lo = F.least("home_team", "away_team")
    hi = F.greatest("home_team", "away_team")
    return history.withColumn("_lo", lo).withColumn("_hi", hi).withColumn(
        "_home_is_lo", F.col("home_team") == F.col("_lo"))


def h2h_points(history: DataFrame, n: int = 5, mode: str = STRICT_DATE, keep: tuple[str, ...] = (),
               chunk=None) -> DataFrame:
    """Head-to-head points gap over the pair's last ``n`` earlier meetings, either venue.

    ``h2h_points_diff`` = 3 x (wins - losses) of this match's home team.
    ``h2h_points_diff_host`` is the host-credited reading: per meeting +3 if its
    host won, -3 if it lost, and for a draw +1 if this match's home team hosted
    it, else -1. ``chunk`` splits each pair's meetings into time chunks with a
    halo of earlier meetings (see ``rolling_form``).
    """
    t = _pair_keys(history)
    # +1 when the meeting's host won, -1 when it lost; then seen from the lower-named team.
    host_sign = (F.when(F.col("home_score") > F.col("away_score"), 1)
                 .when(F.col("home_score") < F.col("away_score"), -1).otherwise(0))
    draw = F.col("home_score") == F.col("away_score")
    carry = [c for c in keep if c not in ("match_id", "match_date")]
    values = ["_ls", "_hs", "_dl", "_dh"]
    t = t.select("match_id", "match_date", "_lo", "_hi", "_home_is_lo", *carry,
                 F.when(F.col("_home_is_lo"), host_sign).otherwise(-host_sign).alias("_ls"),
                 host_sign.alias("_hs"),
                 (draw & F.col("_home_is_lo")).cast("int").alias("_dl"),
                 (draw & ~F.col("_home_is_lo")).cast("int").alias("_dh"),
                 F.lit(False).alias("_halo"))
    keys = ["_lo", "_hi"]
    if chunk is not None:
        t = t.withColumn("_c", chunk(F.col("match_date")))
        t = t.unionByName(_halo_rows(t, n, values, ("_lo", "_hi")), allowMissingColumns=True)
        keys = ["_lo", "_hi", "_c"]
    w = Window.partitionBy(*keys).orderBy("match_date", "match_id").rowsBetween(-n, -1)
    sums = {
        "_cnt": F.count(F.lit(1)).over(w),
        "_lo_net": F.sum("_ls").over(w),
        "_host_net": F.sum("_hs").over(w),
        "_draw_lo_host": F.sum("_dl").over(w),
        "_draw_hi_host": F.sum("_dh").over(w),
    }
    stats = t.select("match_id", "match_date", "_home_is_lo", "_halo", *keys, *carry,
                     *[F.coalesce(v, F.lit(0)).alias(k) for k, v in sums.items()])
    if mode == STRICT_DATE:
        stats = stats.select("match_id", "match_date", "_home_is_lo", "_halo", *carry,
                             *[_first_of_day(F.col(k), keys).alias(k) for k in sums])
    stats = stats.filter(~F.col("_halo"))
    home_net = F.when(F.col("_home_is_lo"), F.col("_lo_net")).otherwise(-F.col("_lo_net"))
    draws = F.when(F.col("_home_is_lo"), F.col("_draw_lo_host") - F.col("_draw_hi_host")).otherwise(
        F.col("_draw_hi_host") - F.col("_draw_lo_host"))
    return stats.select(
        "match_id", *([c for c in ("match_date",) if keep] + carry),
        F.col("_cnt").cast("int").alias("h2h_meetings"),
        (F.lit(3) * home_net).cast("int").alias("h2h_points_diff"),
        (F.lit(3) * F.col("_host_net") + draws).cast("int").alias("h2h_points_diff_host"))


def h2h_wins(history: DataFrame) -> DataFrame:
    """All earlier wins of each side over the other (either venue), earlier in (date, match_id) order.

    A year's meetings are counted by themselves and start from the totals of the pair's earlier
    years, so a pair that meets very often spreads over many tasks.
    """
    home_won = F.coalesce(F.col("home_score") > F.col("away_score"), F.lit(False))
    away_won = F.coalesce(F.col("home_score") < F.col("away_score"), F.lit(False))
    t = _pair_keys(history).select(
        "match_id", "match_date", "_lo", "_hi", "_home_is_lo", F.year("match_date").alias("_year"),
        F.when(F.col("_home_is_lo"), home_won).otherwise(away_won).cast("int").alias("_lo_won"),
        F.when(F.col("_home_is_lo"), away_won).otherwise(home_won).cast("int").alias("_hi_won"))
    keys = ["_lo", "_hi", "_year"]
    before = (Window.unboundedPreceding, -1)
    in_year = Window.partitionBy(*keys).orderBy("match_date", "match_id").rowsBetween(*before)
    years = Window.partitionBy("_lo", "_hi").orderBy("_year").rowsBetween(*before)
    earlier = t.groupBy(*keys).agg(F.sum("_lo_won").alias("_l"), F.sum("_hi_won").alias("_h")).select(
        *keys, F.sum("_l").over(years).alias("_lo_earlier"), F.sum("_h").over(years).alias("_hi_earlier"))
    counted = t.select("match_id", "_home_is_lo", *keys, F.sum("_lo_won").over(in_year).alias("_lo_now"),
                       F.sum("_hi_won").over(in_year).alias("_hi_now")).join(earlier, keys, "left")
    lo_w, hi_w = (F.coalesce(f"_{x}_now", F.lit(0)) + F.coalesce(f"_{x}_earlier", F.lit(0)) for x in ("lo", "hi"))
    return counted.select(
        "match_id",
        F.when(F.col("_home_is_lo"), lo_w).otherwise(hi_w).cast("int").alias("home_h2h_wins"),
        F.when(F.col("_home_is_lo"), hi_w).otherwise(lo_w).cast("int").alias("away_h2h_wins"))


def venue_goal_avg(history: DataFrame, n: int = 5, include_current: bool = False, chunk=None) -> DataFrame:
    """Mean goals of each side over its last ``n`` matches in the same venue role.

    Earlier means earlier in (date, match_id) order. With ``include_current`` the
    frame ends at the match itself (a leaky reading kept for comparison).
    ``chunk`` splits each team's rows into time chunks with a halo of earlier
    rows (see ``rolling_form``).
    """
    lo, hi = (-(n - 1), 0) if include_current else (-n, -1)

    def side(team_col: str, goals_col: str, out: str) -> DataFrame:
        t = history.select("match_id", "match_date", F.col(team_col).alias("team"),
                           F.col(goals_col).cast("double").alias("_g"), F.lit(False).alias("_halo"))
        keys = ["team"]
        if chunk is not None:
            t = t.withColumn("_c", chunk(F.col("match_date")))
            t = t.unionByName(_halo_rows(t, n, ["_g"]), allowMissingColumns=True)
            keys = ["team", "_c"]
        w = Window.partitionBy(*keys).orderBy("match_date", "match_id").rowsBetween(lo, hi)
        return (t.select("match_id", "_halo", F.coalesce(F.avg("_g").over(w), F.lit(0.0)).alias(out))
                .filter(~F.col("_halo")).drop("_halo"))

    return side("home_team", "home_score", "home_avg_goals").join(
        side("away_team", "away_score", "away_avg_goals"), "match_id")


def sides_to_match(team_rows: DataFrame, columns: list[str], prefixes=("home_", "away_"),
                   carry: tuple[str, ...] = ()) -> DataFrame:
    """Fold two side rows (is_home true/false) back into one row per match_id.

    ``carry`` columns hold the same value on both side rows and are kept once.
    """
    aggs = [F.first(c).alias(c) for c in carry]
    for c in columns:
        aggs.append(F.max_by(F.col(c), F.col("is_home").cast("int")).alias(prefixes[0] + c))
        aggs.append(F.min_by(F.col(c), F.col("is_home").cast("int")).alias(prefixes[1] + c))
    return team_rows.groupBy("match_id").agg(*aggs)


def asof_last(probes: DataFrame, facts: DataFrame, key: str, probe_time: str, fact_time: str,
              payload: list[str], fact_seq: str | None = None, fact_key: str | None = None,
              chunk=None) -> DataFrame:
    """Backward as-of join: each probe gets the latest fact of its key dated strictly before it.

    Probes and facts are unioned and ordered by (time, kind, seq) within the key,
    with probes sorted before facts of the same time so those stay invisible.
    The payload travels as one struct, so ``last(ignorenulls)`` never mixes two
    facts, and a fact whose fields are null still wins (no fallback to older
    facts). Returns the probe columns plus the payload columns.

    ``chunk`` (a function from the time column to a coarser time, such as its
    month) splits a hot key: the window runs per (key, chunk), and each chunk
    starts from a carry-in, the latest fact of the key's earlier chunks, taken
    from a small table of one row per (key, chunk). One key holding a large
    share of all rows is then spread over as many tasks as it has chunks.
    """
    probe_cols = probes.columns
    pay = F.struct(*[F.col(c) for c in payload])
    pay_type = facts.select(pay.alias("x")).schema["x"].dataType
    seq = F.col(fact_seq) if fact_seq else F.lit(0).cast("long")
    p = probes.select(F.struct(*[F.col(c) for c in probe_cols]).alias("_probe"),
                      F.col(key).alias("_k"), F.col(probe_time).alias("_t"),
                      F.lit(0).alias("_kind"), F.lit(None).cast("long").alias("_seq"),
                      F.lit(None).cast(pay_type).alias("_pay"))
    f = facts.select(F.lit(None).cast(p.schema["_probe"].dataType).alias("_probe"),
                     F.col(fact_key or key).alias("_k"), F.col(fact_time).alias("_t"),
                     F.lit(1).alias("_kind"), seq.alias("_seq"), pay.alias("_pay"))
    both = p.unionByName(f)
    keys = ["_k"]
    if chunk is not None:
        both = both.withColumn("_c", chunk(F.col("_t")))
        last_in_chunk = (both.groupBy("_k", "_c")
                         .agg(F.max_by("_pay", F.when(F.col("_kind") == 1, F.struct("_t", "_seq"))).alias("_last")))
        wc = Window.partitionBy("_k").orderBy("_c").rowsBetween(Window.unboundedPreceding, -1)
        carry = last_in_chunk.select("_k", "_c", F.last("_last", ignorenulls=True).over(wc).alias("_pay"))
        seeds = carry.filter(F.col("_pay").isNotNull()).select(
            F.lit(None).cast(p.schema["_probe"].dataType).alias("_probe"), "_k",
            F.lit(None).cast(p.schema["_t"].dataType).alias("_t"), F.lit(-1).alias("_kind"),
            F.lit(None).cast("long").alias("_seq"), "_pay", "_c")
        both = both.unionByName(seeds)
        keys = ["_k", "_c"]
    w = (Window.partitionBy(*keys).orderBy(F.col("_t").asc_nulls_first(), "_kind", "_seq")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    joined = both.withColumn("_pay", F.last("_pay", ignorenulls=True).over(w))
    return joined.filter(F.col("_kind") == 0).select("_probe.*", *[F.col("_pay")[c].alias(c) for c in payload])


def attach_asof_rank(matches: DataFrame, rankings: DataFrame) -> DataFrame:
    """Add home_rank, home_rank_date, away_rank, away_rank_date to every match.

    A side's rank comes from its exact team_name's latest snapshot strictly
    before match_date (``rankings`` holds one row per team and date, the latest
    correction); null when none, or when that snapshot's rank is null.
    """
    cols = matches.columns
    probes = matches.select("match_id", "match_date", F.struct(*cols).alias("_m"),
                            F.inline(F.array(
                                F.struct(F.lit(True).alias("is_home"), F.col("home_team").alias("team")),
                                F.struct(F.lit(False).alias("is_home"), F.col("away_team").alias("team")))))
    ranked = asof_last(probes, rankings.select("team_name", "rank_date", F.col("team_rank").alias("rank"), "seq"),
                       key="team", probe_time="match_date", fact_time="rank_date",
                       payload=["rank", "rank_date"], fact_seq="seq", fact_key="team_name")
    per_match = sides_to_match(ranked, ["rank", "rank_date"], carry=("_m",))
    return per_match.select(*[F.col("_m")[c].alias(c) for c in cols],
                            "home_rank", "home_rank_date", "away_rank", "away_rank_date")


def chronological_numbering(df: DataFrame, date_col: str = "match_date", id_col: str = "match_id") -> DataFrame:
    """Add ``row_no`` (1..n) in (date, id) order without a global single-partition window.

    Rows per date are counted with a hash aggregate; a running sum over the
    small per-date table (one row per calendar day) gives each date's offset;
    a row_number within each date finishes the numbering.
    """
    per_date = df.groupBy(date_col).agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = per_date.select(
        date_col, (F.sum("_cnt").over(Window.orderBy(date_col).rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_off"))
    within = F.row_number().over(Window.partitionBy(date_col).orderBy(id_col))
    return (df.withColumn("_rn", within).join(offsets, date_col)
            .withColumn("row_no", (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_rn")).cast("long"))
            .drop("_rn", "_off"))
