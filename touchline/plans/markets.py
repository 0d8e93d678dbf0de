"""Jobs over odds pages, results pages and result lines: extraction, market prices and backtests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions import outcome
from touchline.functions.parsing import strip_ws
from touchline.operators import archive, markets, metrics, temporal
from touchline.sources import accounts, pages
from touchline.sources.tables import read_matches, read_rankings, read_table


def _cards(spark: SparkSession, data_dir: str) -> DataFrame:
    # Identical repeated pages count once; only their cards are shuffled to find them.
    return pages.extract_odds_cards(read_table(spark, data_dir, "odds_pages")).dropDuplicates(["page_id", "card_no"])


def extract_odds_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every odds card of the stored bookmaker pages as a board row."""
    return _cards(spark, data_dir)


def latest_market_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per match, the most recently fetched valid card (the current market price)."""
    return markets.latest_odds(_cards(spark, data_dir))


def implied_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome probabilities from the current odds, bookmaker margin removed."""
    return markets.implied_probabilities(latest_market_odds(spark, data_dir))


def pick_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most probable outcome per priced match, ties to draw, then home, then away."""
    return markets.with_pick(implied_probabilities(spark, data_dir)).select("match_id", "pick", "confidence")


def odds_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening versus closing price per match and whether the favourite changed."""
    return markets.odds_movement(_cards(spark, data_dir))


def _priced_fixture_lambdas(spark: SparkSession, data_dir: str) -> DataFrame:
    m = read_matches(spark, data_dir)
    probs = implied_probabilities(spark, data_dir)
    fixtures = (m.filter(F.col("home_score").isNull() | F.col("away_score").isNull())
                .select("match_id", "match_date", "home_team", "away_team").join(probs, "match_id"))
    rates = markets.goal_rates_asof(m, fixtures)
    joined = fixtures.join(rates, "match_id", "left").fillna(0.0, ["home_g", "away_g"])
    return markets.scoreline_lambdas(joined)


def market_scoreline_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every scoreline 0-0..5-5 for each priced fixture (independent Poisson goals)."""
    return markets.scoreline_grid(_priced_fixture_lambdas(spark, data_dir))


def top_scorelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six most likely scorelines of each priced fixture."""
    return markets.top_scorelines(_priced_fixture_lambdas(spark, data_dir))


def _market_priced(spark: SparkSession, data_dir: str) -> DataFrame:
    return markets.implied_probabilities(latest_market_odds(spark, data_dir), markets.ODDS)


def market_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bet log of the bot's staking on market probabilities, with the funds guard."""
    bets = markets.backtest(_market_priced(spark, data_dir), read_matches(spark, data_dir))
    return bets.drop("match_date")


def backtest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row bankroll summary of the market backtest."""
    bets = markets.backtest(_market_priced(spark, data_dir), read_matches(spark, data_dir))
    return markets.backtest_summary(bets)


def market_favourite_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classification report of the market favourite against actual outcomes."""
    picks = markets.with_pick(implied_probabilities(spark, data_dir))
    m = read_matches(spark, data_dir).select("match_id", outcome().alias("actual")).filter(F.col("actual").isNotNull())
    return metrics.classification_report(picks.join(m, "match_id"), "actual", "pick")


def _aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return (read_table(spark, data_dir, "team_aliases")
            .select(strip_ws(F.col("alias")).alias("alias"), "team_name").dropDuplicates(["alias"]))


def resolve_names(names: DataFrame, aliases: DataFrame, name_col: str = "name") -> DataFrame:
    """Resolve names through the alias list (exact match after trimming); unknown names pass through."""
    a = aliases.select(F.col("alias").alias("_alias"), F.col("team_name").alias("_team"))
    j = names.join(a, F.col(name_col) == F.col("_alias"), "left")
    return j.select(*names.columns, F.coalesce(F.col("_team"), F.col(name_col)).alias("team"),
                    F.col("_alias").isNotNull().alias("via_alias"))


def resolve_team_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every card name, its canonical team, whether an alias matched, and whether it ever played."""
    cards = _cards(spark, data_dir)
    names = cards.select(F.explode(F.array("home", "away")).alias("name")).filter(F.col("name").isNotNull()).distinct()
    resolved = resolve_names(names, _aliases(spark, data_dir))
    m = read_table(spark, data_dir, "match_results")
    known = m.select(F.explode(F.array("home_team", "away_team")).alias("team")).distinct().withColumn(
        "known", F.lit(True))
    return (resolved.join(known, "team", "left")
            .select("name", "team", "via_alias", F.coalesce("known", F.lit(False)).alias("known")))


def known_team_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current odds-board fixtures split into those with both teams ranked before kickoff and rejects."""
    cards = markets.valid_cards(_cards(spark, data_dir))
    order = F.struct("fetched_at", "page_id", "card_no")
    latest = cards.groupBy("match_id").agg(F.max_by(F.struct("home", "away"), order).alias("c"))
    m = read_matches(spark, data_dir).select("match_id", "match_date")
    fx = latest.join(m, "match_id").select("match_id", "match_date", F.col("c.home").alias("home"),
                                           F.col("c.away").alias("away"))
    aliases = _aliases(spark, data_dir)
    fx = resolve_names(fx, aliases, "home").withColumnRenamed("team", "home_team").drop("via_alias")
    fx = resolve_names(fx, aliases, "away").withColumnRenamed("team", "away_team").drop("via_alias")
    ranked = temporal.attach_asof_rank(fx.select("match_id", "match_date", "home_team", "away_team"),
                                       read_rankings(spark, data_dir))
    h, a = F.col("home_rank").isNotNull(), F.col("away_rank").isNotNull()
    status = (F.when(h & a, "ok").when(a, "unranked_home").when(h, "unranked_away").otherwise("unranked_both"))
    return ranked.select("match_id", "match_date", "home_team", "away_team", status.alias("status"))


def extract_page_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to one hundred date and scoreline rows per stored results page."""
    return pages.extract_page_results(read_table(spark, data_dir, "result_pages"))


def parse_result_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed result lines with a reject reason for malformed ones (blank lines skipped)."""
    return pages.parse_result_lines(read_table(spark, data_dir, "result_lines"))


def combine_result_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results archive and good parsed lines stacked by column name, duplicates and provenance kept."""
    archive = read_table(spark, data_dir, "match_results").withColumn("source", F.lit("archive"))
    lines = (parse_result_lines(spark, data_dir).filter(F.col("reject_reason").isNull()).drop("reject_reason")
             .withColumn("source", F.lit("lines")))
    cols = ["source", "match_id", "line_id", "match_date", "home_team", "away_team", "home_score", "away_score",
            "tournament", "neutral"]
    return archive.unionByName(lines, allowMissingColumns=True).select(*cols)


def harvest_page_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dated result on the stored results pages, and whether the archive lacks, confirms or contradicts it."""
    return archive.compare_results(pages.harvest_results(read_table(spark, data_dir, "result_pages")), read_matches(spark, data_dir))


def refresh_match_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The results archive with scores from user reports and result lines where it has none, and new matches from the lines."""
    lines = parse_result_lines(spark, data_dir).filter(F.col("reject_reason").isNull())
    return archive.refreshed(read_matches(spark, data_dir), accounts.final_scores(read_table(spark, data_dir, "score_reports")), lines)
