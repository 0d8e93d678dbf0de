"""Explicit schemas of every input table, so that no job infers types from data."""

from pyspark.sql import types as T

MATCH_RESULTS = T.StructType([
    T.StructField("match_id", T.LongType()),
    T.StructField("match_date", T.DateType()),
    T.StructField("home_team", T.StringType()),
    T.StructField("away_team", T.StringType()),
    T.StructField("home_score", T.IntegerType()),
    T.StructField("away_score", T.IntegerType()),
    T.StructField("tournament", T.StringType()),
    T.StructField("neutral", T.BooleanType()),
])

RANK_SNAPSHOTS = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("team_name", T.StringType()),
    T.StructField("rank_date", T.DateType()),
    T.StructField("rank", T.DoubleType()),
    T.StructField("points", T.DoubleType()),
    T.StructField("confederation", T.StringType()),
])

TEAM_ALIASES = T.StructType([
    T.StructField("alias", T.StringType()),
    T.StructField("team_name", T.StringType()),
])

_PAGE_FIELDS = [
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("html", T.StringType()),
]
ODDS_PAGES = T.StructType(list(_PAGE_FIELDS))
RESULT_PAGES = T.StructType(list(_PAGE_FIELDS))

RESULT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("line", T.StringType()),
])

TICKET_LEG = T.StructType([
    T.StructField("match_id", T.LongType()),
    T.StructField("home", T.StringType()),
    T.StructField("away", T.StringType()),
    T.StructField("odd", T.StringType()),
    T.StructField("prediction", T.StringType()),
])

BET_TICKETS = T.StructType([
    T.StructField("ticket_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("placed_at", T.TimestampNTZType()),
    T.StructField("bet_date", T.StringType()),
    T.StructField("stake", T.DoubleType()),
    T.StructField("legs", T.ArrayType(TICKET_LEG)),
])

SCORE_REPORTS = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("match_id", T.LongType()),
    T.StructField("home_score", T.IntegerType()),
    T.StructField("away_score", T.IntegerType()),
    T.StructField("reported_at", T.TimestampNTZType()),
])

LEDGER_ENTRIES = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("entry_at", T.TimestampNTZType()),
    T.StructField("entry_type", T.StringType()),
    T.StructField("amount", T.StringType()),
    T.StructField("ticket_id", T.LongType()),
])

TICKET_REMOVALS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("ticket_id", T.LongType()),
    T.StructField("leg_no", T.IntegerType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])

TABLES = {
    "match_results": MATCH_RESULTS,
    "rank_snapshots": RANK_SNAPSHOTS,
    "team_aliases": TEAM_ALIASES,
    "odds_pages": ODDS_PAGES,
    "result_pages": RESULT_PAGES,
    "result_lines": RESULT_LINES,
    "bet_tickets": BET_TICKETS,
    "score_reports": SCORE_REPORTS,
    "ledger_entries": LEDGER_ENTRIES,
    "ticket_removals": TICKET_REMOVALS,
}

MONEY = T.DecimalType(18, 2)
PRICE = T.DecimalType(8, 2)
POTENTIAL = T.DecimalType(22, 2)
