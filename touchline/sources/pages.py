"""Extraction from stored web pages and text files, row by row.

A page is one row; everything found in it is computed inside that row, so extraction needs no shuffle and
scales with the number of pages. Odds cards have one fixed form, which a regular expression finds; results
pages nest their elements and are read by ``results_html``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.parsing import DECIMAL_TEXT, strip_ws
from touchline.sources.results_html import read_pages

# An odds card: an opening div whose class is "card match-row", then data-id,
# data-home, data-away and data-odds, single spaces apart, double-quoted; case-insensitive.
ODDS_CARD = (r'(?i)<div class="card match-row" data-id="([^"]*)" data-home="([^"]*)"'
             r' data-away="([^"]*)" data-odds="([^"]*)"')


def extract_odds_cards(pages: DataFrame) -> DataFrame:
    """One row per odds card: page_id, fetched_at, card_no, match_id, home, away and three prices.

    Prices are kept only when data-odds splits on commas into exactly three
    trimmed decimal numbers above zero; otherwise all three are null.
    """
    cards = pages.select("page_id", "fetched_at",
                         F.posexplode(F.regexp_extract_all("html", F.lit(ODDS_CARD), 0)).alias("pos", "card"))
    parts = F.transform(F.split(F.regexp_extract("card", ODDS_CARD, 4), ","), lambda x: strip_ws(x))
    ok = (F.size(parts) == 3) & F.forall(
        parts, lambda x: x.rlike(DECIMAL_TEXT) & (x.try_cast("double") > F.lit(0.0)))

    def price(i: int):
        return F.when(ok, parts[i].try_cast("double"))

    return cards.select(
        "page_id", "fetched_at", (F.col("pos") + 1).cast("int").alias("card_no"),
        F.regexp_extract("card", ODDS_CARD, 1).try_cast("bigint").alias("match_id"),
        strip_ws(F.regexp_extract("card", ODDS_CARD, 2)).alias("home"),
        strip_ws(F.regexp_extract("card", ODDS_CARD, 3)).alias("away"),
        price(0).alias("odds_home"), price(1).alias("odds_draw"), price(2).alias("odds_away"))


def extract_page_results(pages: DataFrame, limit: int = 100) -> DataFrame:
    """Up to ``limit`` (date_label, scoreline) rows per results page, topped up from scoreboards.

    Matches give '<home> <h>-<a> <away>' with the text of the last date or time before them, else 'unknown'.
    Scoreboards follow with their text.
    """
    row = lambda label, line: F.struct(label.alias("date_label"), line.alias("scoreline"))
    lines = F.transform(F.filter("matches", lambda m: m["home_score"].isNotNull()), lambda m: row(F.coalesce(m["label"], F.lit("unknown")), F.concat(
        m["home"], F.lit(" "), m["home_score"], F.lit("-"), m["away_score"], F.lit(" "), m["away"])))
    rows = F.slice(F.concat(lines, F.transform("boards", lambda text: row(F.lit("unknown"), text))), 1, limit)
    return (read_pages(pages).select("page_id", F.posexplode(rows).alias("pos", "r"))
            .select("page_id", (F.col("pos") + 1).cast("int").alias("row_no"), "r.date_label", "r.scoreline"))


def harvest_results(pages: DataFrame) -> DataFrame:
    """Every dated match on the results pages: date, teams, score, and how many pages and scores show it.

    A block's own time gives day and month ('dd.MM.'). Pages list newest first, so its year makes the date the latest
    one not after the dated block above, or for the first not after the day the page was fetched. Each match takes
    its score from the page fetched last, then the highest page_id, then the topmost block.
    """
    def dated(acc, match):
        day, month = (F.regexp_extract(match["time"], r"^([0-9]{2})\.([0-9]{2})\.", k) for k in (1, 2))
        # A day of February 29 may lie up to eight years back.
        dates = F.transform(F.sequence(F.lit(0), F.lit(8)), lambda back: F.try_to_date(
            F.concat_ws("-", (F.year(acc["before"]) - back).cast("string"), month, day), "yyyy-MM-dd"))
        date = F.when(day != "", F.array_max(F.filter(dates, lambda d: d <= acc["before"])))
        found = F.struct(date.alias("match_date"), match.alias("match"))
        return F.struct(F.coalesce(date, acc["before"]).alias("before"), F.when(date.isNull(), acc["found"]).otherwise(F.concat(acc["found"], F.array(found))).alias("found"))

    rows = read_pages(pages)
    kind = rows.schema["matches"].dataType.elementType.simpleString()
    start = F.struct(F.to_date("fetched_at").alias("before"), F.array().cast(f"array<struct<match_date: date, match: {kind}>>").alias("found"))
    shown = (rows.select("page_id", "fetched_at", F.posexplode(F.aggregate("matches", start, dated, lambda acc: acc["found"])).alias("pos", "m"))
             .filter("m.match.home_score IS NOT NULL"))
    score = F.struct(F.col("m.match.home_score").try_cast("int").alias("home_score"), F.col("m.match.away_score").try_cast("int").alias("away_score"))
    return (shown.select("page_id", "m.match_date", F.col("m.match.home").alias("home_team"), F.col("m.match.away").alias("away_team"), score.alias("score"),
                         F.struct("fetched_at", "page_id", -F.col("pos")).alias("order"))
            .groupBy("match_date", "home_team", "away_team")
            .agg(F.max_by("score", "order").alias("score"), F.count_distinct("page_id").alias("n_pages"), F.count_distinct("score").alias("n_scores"))
            .select("match_date", "home_team", "away_team", "score.home_score", "score.away_score", "n_pages", "n_scores"))


SCORE_TEXT = "^([0-9]+) *[-\u2013] *([0-9]+)$"


def parse_result_lines(lines: DataFrame) -> DataFrame:
    """Parse 'dd/MM/yyyy<TAB>Home vs. Away<TAB>h-a' lines; blank lines vanish, bad ones keep a reason.

    The reason is the first failing check among 'fields', 'date', 'teams' and
    'score'; a rejected row has all parsed columns null.
    """
    fields = F.split(F.col("line"), "\t")
    t = lines.filter(strip_ws(F.col("line")) != "").select(
        "line_id", F.size(fields).alias("_n"), strip_ws(fields[0]).alias("_f1"),
        strip_ws(F.try_element_at(fields, F.lit(2))).alias("_f2"),
        strip_ws(F.try_element_at(fields, F.lit(3))).alias("_f3"))
    t = (t.withColumn("_sep", F.locate(" vs. ", F.col("_f2")))
         .withColumn("_date", F.when(F.col("_f1").rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"),
                                     F.try_to_date(F.col("_f1"), "dd/MM/yyyy")))
         .withColumn("_home", strip_ws(F.when(F.col("_sep") > 0, F.expr("substring(_f2, 1, _sep - 1)"))))
         .withColumn("_away", strip_ws(F.when(F.col("_sep") > 0, F.expr("substring(_f2, _sep + 5)")))))
    reason = (F.when(F.col("_n") != 3, "fields")
              .when(F.col("_date").isNull(), "date")
              .when(F.col("_home").isNull() | (F.col("_home") == "") | (F.col("_away") == ""), "teams")
              .when(~F.coalesce(F.col("_f3").rlike(SCORE_TEXT), F.lit(False)), "score"))
    t = t.withColumn("reject_reason", reason)
    good = F.col("reject_reason").isNull()
    return t.select(
        "line_id",
        F.when(good, F.col("_date")).alias("match_date"),
        F.when(good, F.col("_home")).alias("home_team"),
        F.when(good, F.col("_away")).alias("away_team"),
        F.when(good, F.regexp_extract("_f3", SCORE_TEXT, 1).try_cast("int")).alias("home_score"),
        F.when(good, F.regexp_extract("_f3", SCORE_TEXT, 2).try_cast("int")).alias("away_score"),
        "reject_reason")
