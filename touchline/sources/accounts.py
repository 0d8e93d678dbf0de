"""Ingest of the betting site's exports: tickets with nested legs, ledger entries, score reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.parsing import MONEY_TEXT, parse_decimal_text, parse_score_pair, strip_ws
from touchline.schemas import MONEY, PRICE

# Ledger entry types as written by the site, and the kinds they map to.
ENTRY_KINDS = {
    "crédit": "credit",
    "pari": "stake",
    "gain": "payout",
    "remboursement": "refund",
    "réinitialisation": "reset",
}


def distinct_tickets(raw: DataFrame) -> DataFrame:
    """Tickets exported twice are identical rows: keep one per ticket_id."""
    return raw.dropDuplicates(["ticket_id"])


def ticket_legs(tickets: DataFrame) -> DataFrame:
    """One row per leg (leg_no from 1), or one row with leg_no 0 for a ticket without legs."""
    pred_h, pred_a = parse_score_pair(F.col("leg.prediction"))
    return (tickets.select("ticket_id", "account_id", "placed_at", "stake",
                           F.posexplode_outer("legs").alias("pos", "leg"))
            .select("ticket_id", F.coalesce(F.col("pos") + 1, F.lit(0)).cast("int").alias("leg_no"),
                    "account_id", "placed_at", "stake",
                    F.col("leg.match_id").alias("match_id"), F.col("leg.home").alias("home"),
                    F.col("leg.away").alias("away"), F.col("leg.odd").alias("odd_text"),
                    parse_decimal_text(F.col("leg.odd"), target=PRICE.simpleString()).alias("odd"),
                    pred_h.alias("predicted_home"), pred_a.alias("predicted_away")))


def kept_legs_array(legs_col: str = "legs") -> F.Column:
    """The legs of a ticket keeping only the first leg per match (null-safe), each with its leg_no.

    Computed inside the ticket's row with higher-order functions: no shuffle.
    """
    numbered = F.transform(F.col(legs_col), lambda leg, i: F.struct(
        (i + 1).cast("int").alias("leg_no"), leg["match_id"].alias("match_id"), leg["home"].alias("home"),
        leg["away"].alias("away"), leg["odd"].alias("odd_text"), leg["prediction"].alias("prediction")))
    # Inside a lambda, the numbered legs are worked out once and not again for every leg.
    return F.get(F.transform(F.array(numbered), lambda all_legs: F.filter(all_legs, lambda x: ~F.exists(
        F.slice(all_legs, 1, x["leg_no"] - 1), lambda y: y["match_id"].eqNullSafe(x["match_id"])))), F.lit(0))


def ledger_entries(raw: DataFrame) -> DataFrame:
    """Normalised ledger: kind from the entry type, parsed amount, validity flag (invalid rows stay)."""
    key = F.lower(strip_ws(F.col("entry_type")))
    kind = None
    for written, name in ENTRY_KINDS.items():
        kind = F.when(key == written, F.lit(name)) if kind is None else kind.when(key == written, F.lit(name))
    amount = parse_decimal_text(F.col("amount"), target=MONEY.simpleString(), pattern=MONEY_TEXT)
    return (raw.dropDuplicates(["entry_id"])
            .select("entry_id", "account_id", "entry_at", "ticket_id", kind.alias("kind"),
                    amount.alias("amount_value"))
            .withColumn("valid", F.col("kind").isNotNull() & F.col("amount_value").isNotNull()))


def final_scores(reports: DataFrame) -> DataFrame:
    """Per match, the valid report (both scores >= 0) with the latest reported_at, then highest report_id.

    ``max_by`` in a hash aggregate, so partial aggregation runs before the shuffle.
    """
    valid = (F.col("home_score") >= 0) & (F.col("away_score") >= 0)
    best = F.max_by(F.struct("home_score", "away_score", "report_id", "reported_at"),
                    F.when(valid, F.struct("reported_at", "report_id")))
    agg = reports.groupBy("match_id").agg(
        best.alias("b"), F.count(F.lit(1)).alias("n_reports"), F.max(valid.cast("int")).alias("_any"))
    return agg.filter(F.col("_any") == 1).select(
        "match_id", F.col("b.home_score").alias("home_score"), F.col("b.away_score").alias("away_score"),
        F.col("b.report_id").alias("report_id"), F.col("b.reported_at").alias("reported_at"), "n_reports")


ACCOUNT_EXPORT = (
    "balance DOUBLE, history ARRAY<STRUCT<date: STRING, stake: DOUBLE, potential: DOUBLE, "
    "selections: ARRAY<STRUCT<id: STRING, home: STRING, away: STRING, odd: STRING>>>>"
)


def read_account_exports(spark, path: str, opening_balance: float = 1000.0) -> DataFrame:
    """Account JSON exports (one nested document per file or line) as one row per selection.

    A missing balance defaults to ``opening_balance`` and a missing history to
    no tickets; each ticket keeps its position (newest first as exported) and
    each selection its position on the ticket.
    """
    docs = (spark.read.schema(ACCOUNT_EXPORT).option("multiLine", True).json(path)
            .withColumn("account_file", F.input_file_name()))
    docs = docs.select("account_file", F.coalesce("balance", F.lit(opening_balance)).alias("balance"),
                       F.posexplode_outer(F.coalesce("history", F.array())).alias("ticket_pos", "t"))
    return docs.select("account_file", "balance", "ticket_pos", F.col("t.date").alias("bet_date"),
                       F.col("t.stake").alias("stake"), F.col("t.potential").alias("potential"),
                       F.posexplode_outer("t.selections").alias("selection_pos", "s")).select(
        "account_file", "balance", "ticket_pos", "bet_date", "stake", "potential", "selection_pos",
        F.col("s.id").alias("match_id_text"), F.col("s.home").alias("home"), F.col("s.away").alias("away"),
        F.col("s.odd").alias("odd_text"))
