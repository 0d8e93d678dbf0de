"""Settlement and pricing at the edges, removal requests, and tables that jobs publish. All tickets are made up."""

import datetime as dt
import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from touchline.plans import published
from touchline.plans import tickets as jobs
from touchline.sources import sinks

AT = dt.datetime(2026, 1, 5, 12)


def ticket(number, stake, odds, prediction="0-3"):
    legs = [(k, "A", "B", odd, prediction) for k, odd in enumerate(odds, 1)]
    return number, 7, AT, "05/01/2026 12:00:00", stake, legs


def test_removals_against_plain_python(spark, odd_dir):
    read = lambda name: pq.read_table(os.path.join(odd_dir, f"{name}.parquet")).to_pylist()
    gone, drops = set(), {}
    for r in read("ticket_removals"):
        if r["leg_no"] is None:
            gone.add(r["ticket_id"])
        else:
            drops.setdefault(r["ticket_id"], []).append((r["leg_no"], r["requested_at"]))
    want = {}
    for t in read("bet_tickets"):
        if t["ticket_id"] is not None and t["ticket_id"] not in gone:
            dropped = {n for n, at in drops.get(t["ticket_id"], []) if at is not None and t["placed_at"] is not None and at <= t["placed_at"]}
            want[t["ticket_id"]] = len({leg["match_id"] for k, leg in enumerate(t["legs"] or [], 1) if k not in dropped})
    found = {r.ticket_id: r.n_legs for r in jobs.remove_tickets(spark, odd_dir).collect() if r.ticket_id is not None}
    assert found == want


def test_published_tables_are_stored(spark, sf001):
    for job in (published.recency_weights, published.final_scores):
        rows = job(spark, sf001)
        files = rows.inputFiles()
        assert files and all("/published/" + job.__name__ in f for f in files)
    first, again = (published.ticket_settlement_run(spark, sf001) for _ in range(2))
    assert first.count() == again.count() == again.select("ticket_id").distinct().count() > 0


def test_writers_keep_spaces_and_nulls(spark, tmp_path):
    rows = spark.createDataFrame([(" A ", None)], "name string, stake double")
    sinks.write_csv(rows, str(tmp_path / "csv"))
    sinks.write_json_documents(rows, str(tmp_path / "json"))
    assert " A " in "".join(p.read_text() for p in (tmp_path / "csv").glob("*.csv"))
    assert '"stake":null' in "".join(p.read_text() for p in (tmp_path / "json").glob("*.json"))
