"""The account books against a plain loop over every account's events."""

import datetime as dt
import random
from decimal import Decimal

from touchline.operators import books
from touchline.plans import tickets as jobs

LEGS = "array<struct<match_id: bigint, home: string, away: string, odd: string, prediction: string>>"
DAY = dt.datetime(2026, 1, 1)


def made_up_site(seed: int):
    """Invented tickets, ledger entries and scores of a few accounts, with many resets and tickets that pay after one."""
    rng = random.Random(seed)
    at = lambda: DAY + dt.timedelta(hours=rng.randint(0, 1500))
    scores = [(m, rng.randint(0, 2), rng.randint(0, 2), at()) for m in range(60)]
    placed = []
    for t in range(500):
        picks = [(rng.randint(0, 70), "a", "b", rng.choice(["1.5", "2.25", "3", "N/A"]), f"{rng.randint(0, 2)}-{rng.randint(0, 2)}" if rng.random() < 0.97 else "x") for _ in range(rng.choice([0, 1, 1, 1, 2]))]
        placed.append((t, rng.choice([1, 1, 1, 2, 3]), at(), rng.choice([None, 0.0, -5.0, 50.0, 300.0, 900.5, 33.333333]), picks))
    entries = [(e, rng.choice([1, 1, 2, 4]), at(), rng.choice(["credit", "credit", "reset", "stake", None]), rng.choice([None, Decimal("10.50"), Decimal("700.00")])) for e in range(60)]
    return placed, entries, scores


def plain_books(placed, entries, scores):
    final = {m: (h, a, at) for m, h, a, at in scores}
    sign = lambda h, a: (h > a) - (h < a)
    events, accepted = [], set()
    for e, account, at, kind, amount in entries:
        if kind == "reset" or (kind == "credit" and amount is not None):
            events.append((at, 0, e, account, kind, Decimal(1000) if amount is None else amount, True))
    for t, account, at, stake, legs in placed:
        kept = list({leg[0]: leg for leg in reversed(legs)}.values())
        potential = stake_used = Decimal(str(stake or 0))
        for leg in kept:
            potential *= Decimal(leg[3]) if leg[3] != "N/A" else 1
        potential = potential.quantize(Decimal("0.01"), "ROUND_HALF_UP")
        called = [tuple(map(int, leg[4].split("-"))) if leg[4] != "x" else None for leg in kept]
        events.append((at, 1, t, account, "stake", stake_used, bool(kept) and None not in called and stake_used > 0))
        good = kept and None not in called and all(leg[0] in final and sign(*score) == sign(*final[leg[0]][:2]) for leg, score in zip(kept, called, strict=True))
        if good:
            events.append((max(at, *(final[leg[0]][2] for leg in kept)), 2, t, account, "payout", potential, True))
    out, balance = {}, {}
    for at, _, ref, account, kind, amount, fine in sorted(events):
        now = balance.get(account, Decimal(1000))
        if kind == "stake" and (not fine or amount > now) or kind == "payout" and ref not in accepted:
            continue
        if kind == "stake":
            accepted.add(ref)
        balance[account] = now = amount if kind == "reset" else now - amount if kind == "stake" else now + amount
        out[kind, ref] = account, at, amount, now
    return out, balance


def test_books_equal_a_plain_loop(spark):
    for seed in (1, 2):
        placed, entries, scores = made_up_site(seed)
        frames = (spark.createDataFrame(placed, f"ticket_id bigint, account_id bigint, placed_at timestamp_ntz, stake double, legs {LEGS}"),
                  spark.createDataFrame(entries, "entry_id bigint, account_id bigint, entry_at timestamp_ntz, kind string, amount_value decimal(18,2)"),
                  spark.createDataFrame(scores, "match_id bigint, home_score int, away_score int, reported_at timestamp_ntz"))
        found = books.account_books(*frames)
        want, balance = plain_books(placed, entries, scores)
        assert {(r.kind, r.ref_id): (r.account_id, r["at"], r.amount, r.balance_after) for r in found.filter("booked").collect()} == want
        assert {r.account_id: r.balance for r in books.closing_balances(found).collect() if r.account_id in balance} == balance
        refused = {r.reason for r in found.filter("kind = 'stake' AND NOT booked").collect()}
        assert refused == {"no_legs", "bad_prediction", "bad_stake", "no_funds"}
        assert found.filter("elsewhere").count() > 5


def test_reruns_add_nothing(spark, odd_dir, tmp_path):
    first = jobs.run_account_books(spark, odd_dir, str(tmp_path)).count()
    read = lambda name: spark.read.parquet(str(tmp_path / name))
    rows = read("ledger").count()
    assert jobs.run_account_books(spark, odd_dir, str(tmp_path)).count() == first > rows == read("ledger").count() == read("ledger").select("kind", "ref_id").distinct().count() > 0
    assert read("refused_tickets").filter("reason is null").count() == 0
    assert read("closing_balances").count() == read("closing_balances").select("account_id").distinct().count()
