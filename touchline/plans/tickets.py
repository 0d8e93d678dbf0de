"""Jobs over the betting site's exports: tickets, legs, score reports and account ledgers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import books, ledger, tickets
from touchline.sources import accounts, sinks
from touchline.sources.tables import read_table


def _tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.distinct_tickets(read_table(spark, data_dir, "bet_tickets"))


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.ledger_entries(read_table(spark, data_dir, "ledger_entries"))


def ingest_bet_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets flattened to legs with parsed prices and predicted scores (leg_no 0 for empty tickets)."""
    return accounts.ticket_legs(_tickets(spark, data_dir))


def ingest_ledger_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised ledger entries with kind, parsed amount and a validity flag."""
    return _ledger(spark, data_dir).select("entry_id", "account_id", "entry_at", "ticket_id", "kind",
                                           "amount_value", "valid")


def final_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each match's final score: the latest valid user report (corrections win, negatives refused)."""
    return accounts.final_scores(read_table(spark, data_dir, "score_reports"))


def account_balance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running balance per account: credits add, covered stakes subtract, resets set the balance."""
    return ledger.balance_history(_ledger(spark, data_dir))


def account_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final balance and applied totals per account, with reset, skipped and invalid counts."""
    return ledger.statements(account_balance_history(spark, data_dir))


def dedupe_ticket_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One leg per match on each ticket: the first selected."""
    return tickets.kept_legs(_tickets(spark, data_dir))


def price_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Potential return of every ticket: stake x product of kept odds, to the cent."""
    return tickets.price(_tickets(spark, data_dir))


def validate_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each ticket with the first failing check as its reason."""
    return tickets.validate(_tickets(spark, data_dir), _ledger(spark, data_dir))


def grade_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every kept leg graded against the final score of its match."""
    g = tickets.grade(tickets.kept_legs(_tickets(spark, data_dir)), final_scores(spark, data_dir))
    return g.drop("reported_at")


def _settled(spark: SparkSession, data_dir: str) -> DataFrame:
    return tickets.settle_all(_tickets(spark, data_dir), _ledger(spark, data_dir), final_scores(spark, data_dir))


def settle_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticket status (rejected, pending, lost, won) and payout, paid once at full potential."""
    return _settled(spark, data_dir).drop("settled_at")


def refund_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alternative policy: each refund-graded leg of an accepted ticket returns stake / legs."""
    t = _tickets(spark, data_dir)
    verdicts = tickets.validate(t, _ledger(spark, data_dir))
    graded = tickets.grade(tickets.kept_legs(t), final_scores(spark, data_dir))
    return tickets.refunds(verdicts, graded, t)


def ticket_history(spark: SparkSession, data_dir: str, leg_status: str = "all") -> DataFrame:
    """Each ticket with a one-line summary of its kept selections and its settlement status.

    ``leg_status`` filters as the results screen does: 'all'; a leg grade
    ('win', 'refund', 'loss', 'pending') keeps tickets with at least one such
    leg; 'unpaid' keeps tickets not settled as won.
    """
    t = tickets.with_kept_legs(_tickets(spark, data_dir))
    if leg_status not in ("all", "unpaid"):
        graded = tickets.grade(tickets.kept_legs(_tickets(spark, data_dir)), final_scores(spark, data_dir))
        t = t.join(graded.filter(F.col("status") == leg_status).select("ticket_id").distinct(), "ticket_id", "left_semi")
    summary = F.array_join(F.transform("kept", lambda x: F.concat(
        x["home"], F.lit(" vs "), x["away"], F.lit(" ("), x["odd_text"], F.lit(")"))), ", ")
    s = settle_tickets(spark, data_dir).select("ticket_id", "status")
    return (t.select("ticket_id", "account_id", "placed_at", "bet_date", "stake",
                     F.size("kept").cast("int").alias("n_legs"), summary.alias("summary"))
            .join(s, "ticket_id")
            .filter(F.lit(leg_status != "unpaid") | (F.col("status") != "won"))
            .select("ticket_id", "account_id", "placed_at", "bet_date", "stake", "n_legs", "status", "summary"))


def ticket_settlement_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payout ledger entries of the settlement job: one per won ticket."""
    s = _settled(spark, data_dir).filter(F.col("status") == "won")
    return s.select("ticket_id", "account_id", F.lit("payout").alias("kind"), F.col("payout").alias("amount"),
                    F.col("settled_at").alias("entry_at"))


def export_ticket_history_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's bet history as one nested document, newest ticket first."""
    t = _tickets(spark, data_dir)
    selections = F.transform("legs", lambda x: F.struct(
        x["match_id"].cast("string").alias("id"), x["home"].alias("home"), x["away"].alias("away"),
        x["odd"].alias("odd")))
    item = F.struct(F.col("placed_at").alias("k1"), F.col("ticket_id").alias("k2"),
                    F.col("bet_date").alias("date"), F.col("stake").alias("stake"), selections.alias("selections"))
    docs = t.groupBy("account_id").agg(F.sort_array(F.collect_list(item), asc=False).alias("h"))
    return docs.select("account_id", F.transform("h", lambda x: F.struct(
        x["date"].alias("date"), x["stake"].alias("stake"), x["selections"].alias("selections"))).alias("history"))


def run_settlement(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """The settlement job with its outputs: settled tickets and verdicts written, payouts appended once.

    Writes ``out_dir/settled_tickets`` (every ticket with status, payout and
    reject reason) and appends to ``out_dir/payout_entries`` only the won
    tickets not paid there before, so a rerun adds nothing. Returns the
    entries appended by this run.
    """
    t = _tickets(spark, data_dir)
    entries = _ledger(spark, data_dir)
    settled = tickets.settle_all(t, entries, final_scores(spark, data_dir))
    verdicts = tickets.validate(t, entries).select("ticket_id", "reject_reason")
    sinks.write_parquet(settled.join(verdicts, "ticket_id"), f"{out_dir}/settled_tickets")
    entries = spark.read.parquet(f"{out_dir}/settled_tickets").filter(F.col("status") == "won").select(
        "ticket_id", "account_id", F.lit("payout").alias("kind"), F.col("payout").alias("amount"),
        F.col("settled_at").alias("entry_at"))
    return sinks.append_once(spark, entries, f"{out_dir}/payout_entries", "ticket_id")


def settlement_ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticket, payouts the ledger recorded against the payout settlement computes.

    One row per ticket that is won by settlement or has payout entries in the
    ledger: recorded (sum of valid 'payout' entries for the ticket), computed
    (settlement payout, 0 unless won), difference (recorded - computed) and a
    verdict: 'match', 'underpaid', 'overpaid', 'unrecorded' (won but nothing
    recorded) or 'unexpected' (recorded but not won).
    """
    entries = _ledger(spark, data_dir).filter((F.col("kind") == "payout") & F.col("valid")
                                             & F.col("ticket_id").isNotNull())
    recorded = entries.groupBy("ticket_id").agg(F.sum("amount_value").alias("recorded"),
                                                F.first("account_id").alias("_acct"))
    computed = _settled(spark, data_dir).select("ticket_id", "account_id", "status", F.col("payout").alias("computed"))
    j = computed.join(recorded, "ticket_id", "full")
    rec = F.coalesce(F.col("recorded"), F.lit(0).cast("decimal(28,2)"))
    comp = F.coalesce(F.col("computed"), F.lit(0).cast("decimal(22,2)"))
    diff = (rec - comp).cast("decimal(28,2)")
    verdict = (F.when(F.col("recorded").isNull(), "unrecorded")
               .when(F.coalesce(F.col("status"), F.lit("")) != "won", "unexpected")
               .when(diff == 0, "match").when(diff < 0, "underpaid").otherwise("overpaid"))
    return (j.filter((F.col("status") == "won") | F.col("recorded").isNotNull())
            .select("ticket_id", F.coalesce("account_id", "_acct").alias("account_id"),
                    rec.cast("decimal(28,2)").alias("recorded"), comp.cast("decimal(28,2)").alias("computed"),
                    diff.alias("difference"), verdict.alias("verdict")))


def remove_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets left after removal requests, repriced where a selection was dropped.

    A request without a leg_no deletes its ticket and returns no stake. One with a leg_no drops that
    selection if it came no later than the ticket was placed. Requests for unknown tickets or positions
    change nothing, and repeated requests count once.
    """
    t = _tickets(spark, data_dir)
    asked = read_table(spark, data_dir, "ticket_removals")
    placed = t.select("ticket_id", "placed_at", F.size("legs").alias("_n"))
    drops = (asked.filter("leg_no is not null").join(placed, "ticket_id")
             .filter((F.col("requested_at") <= F.col("placed_at")) & F.col("leg_no").between(F.lit(1), F.col("_n"))))
    return tickets.apply_removals(t, asked.filter("leg_no is null"), drops.select("ticket_id", "leg_no"))


def _booked(rows: DataFrame) -> DataFrame:
    return rows.filter("booked").select("kind", "ref_id", "account_id", F.col("at").alias("booked_at"), "amount", "balance_after")


def _books(spark: SparkSession, data_dir: str) -> DataFrame:
    return books.account_books(_tickets(spark, data_dir), _ledger(spark, data_dir), final_scores(spark, data_dir))


def account_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every booked credit, reset, stake and payout with the account's balance after it."""
    return _booked(_books(spark, data_dir))


def run_account_books(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """The books with their outputs, in ``out_dir``; returns the booked events.

    Writes ``refused_tickets`` (with the reason) and ``closing_balances``, and appends stakes and payouts that
    aren't there yet to ``ledger``, so a rerun adds nothing.
    """
    rows = _books(spark, data_dir)
    booked = _booked(rows)
    refused = rows.filter("kind = 'stake' AND NOT booked").select(F.col("ref_id").alias("ticket_id"), "account_id", F.col("at").alias("placed_at"), "reason")
    sinks.write_parquet(refused, f"{out_dir}/refused_tickets")
    sinks.write_parquet(books.closing_balances(rows), f"{out_dir}/closing_balances")
    sinks.append_once(spark, booked.filter("kind IN ('stake', 'payout')"), f"{out_dir}/ledger", ["kind", "ref_id"])
    return booked
