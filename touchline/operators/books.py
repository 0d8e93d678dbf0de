"""Account books with feedback: a payout exists only if its ticket's stake was accepted earlier.

An account's events are folded in time order: credits and resets, each ticket's stake when it is placed,
and the payout that a winning ticket would bring. A stake is accepted if the balance covers it, and a
payout is booked if its stake was. A reset sets the balance, so the events between two resets are a
segment of their own and segments are folded in parallel, however busy an account is.

Only payouts whose stake lies in an earlier segment need that segment's decision. The first pass takes
these stakes as accepted; passes repeat with the decisions of the last one until none of them changes. An
account's first segment is right from the start and each pass settles at least one more.
"""

from __future__ import annotations

import decimal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators import temporal, tickets
from touchline.session import ensure_checkpoint_dir

AMOUNT = "decimal(38,6)"
OPENING = 1000
# The order of events at one time.
LEDGER, STAKE, PAYOUT = range(3)
EVENT = ["kind", "ref_id", "account_id", "at", "rank", "amount", "segment", "reason", "accepted"]


def priced_tickets(placed: DataFrame, scores: DataFrame) -> DataFrame:
    """Per ticket: stake_used, potential, why it is refused whatever the balance, and when it pays if it does.

    ``reason``: 'no_legs', 'bad_prediction', 'bad_price' (no potential) or 'bad_stake'; null if only funds matter.
    """
    rows = tickets.with_kept_legs(placed).select(
        "ticket_id", "account_id", "placed_at", "kept", tickets.stake_used().alias("stake_used"), tickets.potential_of(tickets.stake_used()).alias("potential"))
    legs = rows.select("ticket_id", F.explode("kept").alias("leg")).select("ticket_id", "leg.leg_no", "leg.match_id", "leg.prediction")
    graded = tickets.grade(legs, scores).groupBy("ticket_id").agg(
        F.bool_and(F.col("status").isin("win", "refund")).alias("good"), F.bool_or(F.col("status") == "invalid").alias("invalid"), F.max("reported_at").alias("scored_at"))
    reason = (F.when(F.size("kept") == 0, "no_legs").when(F.coalesce("invalid", F.lit(False)), "bad_prediction")
              .when(F.col("potential").isNull(), "bad_price").when(F.col("stake_used") <= 0, "bad_stake"))
    return rows.join(graded, "ticket_id", "left").select(
        "ticket_id", "account_id", "placed_at", "stake_used", "potential", reason.alias("reason"),
        F.when(reason.isNull() & F.col("good"), F.greatest("scored_at", "placed_at")).alias("paid_at"))


def _events(priced: DataFrame, entries: DataFrame) -> DataFrame:
    """All events of all accounts, with the segment that each belongs to: the id of the last reset before it."""
    def event(kind, ref_id: str, at: str, rank: int, amount, reason=None) -> list:
        return [kind.alias("kind"), F.col(ref_id).alias("ref_id"), "account_id", F.col(at).alias("at"), F.lit(rank).alias("rank"),
                amount.cast(AMOUNT).alias("amount"), (F.lit(None).cast("string") if reason is None else reason).alias("reason")]

    resets = F.when(F.col("kind") == "reset", F.coalesce("amount_value", F.lit(OPENING)))
    booked = entries.filter((F.col("kind") == "reset") | ((F.col("kind") == "credit") & F.col("amount_value").isNotNull()))
    rows = (booked.select(*event(F.col("kind"), "entry_id", "entry_at", LEDGER, F.coalesce(resets, "amount_value")))
            .unionByName(priced.select(*event(F.lit("stake"), "ticket_id", "placed_at", STAKE, F.col("stake_used"), F.col("reason"))))
            .unionByName(priced.filter("paid_at is not null").select(*event(F.lit("payout"), "ticket_id", "paid_at", PAYOUT, F.col("potential"))))
            .withColumn("place", F.struct("at", "rank", "ref_id")))
    marks = rows.filter("kind = 'reset'").select("account_id", "place", F.col("ref_id").alias("segment"))
    rows = temporal.asof_last(rows, marks, key="account_id", probe_time="place", fact_time="place", payload=["segment"], chunk=lambda p: F.date_trunc("month", p["at"]))
    return rows.withColumn("segment", F.when(F.col("kind") == "reset", F.col("ref_id")).otherwise(F.col("segment"))).drop("place")


def _folded(events: DataFrame) -> DataFrame:
    """Every event with its balance afterwards, whether it was booked, and for a payout whether its stake is in another segment.

    ``accepted``: for payouts, what to assume of a stake in another segment.
    """
    def fold(batches):
        place, balance, stakes = None, decimal.Decimal(OPENING), {}
        with decimal.localcontext() as exact:
            exact.prec = 60
            for batch in batches:
                columns = {name: batch.column(name).to_pylist() for name in EVENT}
                after, booked, elsewhere, reasons = [], [], [], []
                for kind, ref_id, account, _, _, amount, segment, reason, accepted in zip(*columns.values(), strict=True):
                    if place != (account, segment):
                        place, balance, stakes = (account, segment), decimal.Decimal(OPENING), {}
                    far = False
                    if kind == "reset":
                        balance, done = amount, True
                    elif kind == "credit":
                        balance, done = balance + amount, True
                    elif kind == "stake":
                        reason = reason or ("no_funds" if amount > balance else None)
                        done = reason is None
                        balance -= amount if done else 0
                        stakes[ref_id] = done
                    else:
                        far = ref_id not in stakes
                        done = accepted if far else stakes.pop(ref_id)
                        balance += amount if done else 0
                    after.append(balance)
                    booked.append(done)
                    elsewhere.append(far)
                    reasons.append(reason)
                kept = [batch.column(name) for name in EVENT[:6]]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(after, pa.decimal128(38, 6)), pa.array(booked), pa.array(elsewhere), pa.array(reasons, pa.string())], names)

    kinds = dict(events.dtypes)
    names = [*EVENT[:6], "balance_after", "booked", "elsewhere", "reason"]
    schema = ", ".join([*(f"`{name}` {kinds[name]}" for name in EVENT[:6]), f"balance_after {AMOUNT}", "booked boolean", "elsewhere boolean", "reason string"])
    keys = ["account_id", "segment"]
    return events.select(*EVENT).repartition(*keys).sortWithinPartitions(*keys, "at", "rank", "ref_id").mapInArrow(fold, schema)


def account_books(placed: DataFrame, entries: DataFrame, scores: DataFrame) -> DataFrame:
    """Every event of every account, booked or not: kind, ref_id, account_id, at, amount, balance_after, booked, reason.

    ``placed``: distinct tickets; ``entries``: normalised ledger entries, of which credits and resets count;
    ``scores``: final scores. An account opens at 1000. Refused tickets keep their reason.
    """
    ensure_checkpoint_dir(placed.sparkSession)
    events = _events(priced_tickets(placed, scores), entries).checkpoint()
    books = _folded(events.withColumn("accepted", F.lit(True))).checkpoint()
    while True:
        stakes = books.filter("kind = 'stake'").select("ref_id", F.lit("payout").alias("kind"), F.col("booked").alias("accepted"))
        far = books.filter("elsewhere").join(stakes, ["kind", "ref_id"])
        if far.filter("booked != accepted").isEmpty():
            return books
        books = _folded(events.join(stakes, ["kind", "ref_id"], "left")).checkpoint()


def closing_balances(books: DataFrame) -> DataFrame:
    """Each account's balance after its last event."""
    return books.groupBy("account_id").agg(F.max_by("balance_after", F.struct("at", "rank", "ref_id")).alias("balance"))
