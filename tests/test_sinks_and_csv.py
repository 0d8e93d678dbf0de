"""Round trips through the writers and readers, append-once payouts, and tolerant CSV ingest."""

import os
import tempfile

from pyspark.sql import functions as F

from tests.compare import rows_of_spark
from touchline.plans import JOBS
from touchline.plans.tickets import run_settlement
from touchline.sources import csv, sinks
from touchline.sources.accounts import read_account_exports


def test_feature_table_csv_round_trip(spark, sf001):
    out = tempfile.mkdtemp(prefix="features-csv-")
    ft = JOBS["ranked_feature_table"](spark, sf001)
    sinks.write_csv(ft, out)
    back = spark.read.option("header", True).schema(ft.schema).csv(out)
    assert sorted(rows_of_spark(back)) == sorted(rows_of_spark(ft))


def test_history_json_round_trip(spark, sf001):
    out = tempfile.mkdtemp(prefix="history-json-")
    docs = JOBS["export_ticket_history_json"](spark, sf001)
    sinks.write_json_documents(docs, out)
    back = spark.read.schema(docs.schema).json(out)
    assert sorted(rows_of_spark(back)) == sorted(rows_of_spark(docs))


def test_settlement_appends_each_payout_once(spark, sf001):
    out = tempfile.mkdtemp(prefix="settlement-")
    first = run_settlement(spark, sf001, out).count()
    second = run_settlement(spark, sf001, out).count()
    stored = spark.read.parquet(os.path.join(out, "payout_entries"))
    assert first > 0 and second == 0
    assert stored.count() == first == stored.select("ticket_id").distinct().count()


def test_csv_headers_and_bad_values(spark):
    folder = tempfile.mkdtemp(prefix="results-csv-")
    # Made-up rows: a second file spelling its headers differently, an impossible date, a non-numeric score.
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8") as f:
        f.write("date,home_team,away_team,home_score,away_score,tournament,neutral\n")
        f.write("2020-01-05,Noviéago,Briikie,2,1,Friendly,False\n2020-02-31,A,B,1,1,Friendly,True\n")
    with open(os.path.join(folder, "b.csv"), "w", encoding="utf-8") as f:
        f.write("Date,Home Team,Away Team,Home Score,Away Score\n2021-03-01,C,D,x,0\n")
    a = csv.read_results_csv(spark, os.path.join(folder, "a.csv"))
    b = csv.read_results_csv(spark, os.path.join(folder, "b.csv"))
    both = {r.home_team: r for r in csv.combine_sources({"a.csv": a, "b.csv": b}).collect()}
    assert len(both) == 3
    assert both["Noviéago"].match_date is not None and both["A"].match_date is None
    assert both["C"].home_score is None and both["C"].away_score == 0 and both["C"].tournament is None
    assert both["C"].source_file == "b.csv"


def test_account_export_round_trip_with_defaults(spark):
    folder = tempfile.mkdtemp(prefix="accounts-")
    # Made-up account exports: one full document, one without balance or history.
    with open(os.path.join(folder, "a.json"), "w", encoding="utf-8") as f:
        f.write('{"balance": 250, "history": [{"date": "01/02/2025 10:00:00", "stake": 1000, "potential": 86745.75,'
                ' "selections": [{"id": "1", "home": "A", "away": "B", "odd": "4.1"},'
                ' {"id": "2", "home": "C", "away": "D", "odd": "3.5"}]}]}')
    with open(os.path.join(folder, "b.json"), "w", encoding="utf-8") as f:
        f.write("{}")
    rows = sorted(((r.balance, r.selection_pos, r.odd_text) for r in read_account_exports(spark, folder).collect()),
                  key=str)
    assert rows == sorted([(250.0, 0, "4.1"), (250.0, 1, "3.5"), (1000.0, None, None)], key=str)
