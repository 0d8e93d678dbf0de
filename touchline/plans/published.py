"""Jobs whose table other systems read: each run writes it to shared storage and returns the stored rows.

Every run of a job over one data folder gets a folder of its own beside the earlier ones, under
``spark.checkpoint.dir``, with the rows as Parquet and, for tables that are exchanged as text, as CSV with a header
or JSON beside it. ``latest_rows`` reads the last run that was completed, so readers never see half a table.
The row returned is the row stored, so nothing is computed twice.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.plans import history, markets, models, tickets
from touchline.plans.store import artifact_dir
from touchline.sources import sinks

Job = Callable[[SparkSession, str], DataFrame]


def _runs_of(spark: SparkSession, name: str, data_dir: str) -> str:
    return artifact_dir(spark, f"published/{name}", data_dir)


def latest_rows(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """The table of job ``name`` over ``data_dir`` as its last complete run wrote it."""
    runs = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_runs_of(spark, name, data_dir))
    files = runs.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = files.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(runs, "*/rows/_SUCCESS")) or []
    if not len(done):
        raise FileNotFoundError(f"{name} has no complete run over {data_dir}")
    return spark.read.parquet(max(str(f.getPath().getParent()) for f in done))


def published(job: Job, text_writer: Callable[[DataFrame, str], None] | None = None) -> Job:
    """``job`` with its table written; ``text_writer`` adds a copy in an exchange format."""
    @wraps(job)
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        folder = f"{_runs_of(spark, job.__name__, data_dir)}/{time.time_ns():020d}-{uuid.uuid4().hex}"
        rows = job(spark, data_dir)
        sinks.write_parquet(rows, f"{folder}/rows")
        stored = spark.read.schema(rows.schema).parquet(f"{folder}/rows")
        if text_writer:
            text_writer(stored, f"{folder}/text")
        return stored
    return run


ingest_match_results = published(history.ingest_match_results)
ingest_rank_snapshots = published(history.ingest_rank_snapshots)
ranked_feature_table = published(history.ranked_feature_table, sinks.write_csv)
recency_weights = published(history.recency_weights, sinks.write_csv)
elo_ratings = published(history.elo_ratings)
rated_feature_table = published(history.rated_feature_table)
symmetric_feature_table = published(history.symmetric_feature_table)
extract_odds_cards = published(markets.extract_odds_cards)
extract_page_results = published(markets.extract_page_results)
harvest_page_results = published(markets.harvest_page_results)
refresh_match_archive = published(markets.refresh_match_archive)
parse_result_lines = published(markets.parse_result_lines)
combine_result_sources = published(markets.combine_result_sources, sinks.write_csv)
market_backtest = published(markets.market_backtest)
backtest_summary = published(markets.backtest_summary)
ingest_bet_tickets = published(tickets.ingest_bet_tickets)
ingest_ledger_entries = published(tickets.ingest_ledger_entries)
final_scores = published(tickets.final_scores)
account_statement = published(tickets.account_statement)
export_ticket_history_json = published(tickets.export_ticket_history_json, sinks.write_json_documents)
predict_fixture_outcomes = published(models.predict_fixture_outcomes)
betting_bot_run = published(models.betting_bot_run)
fit_outcome_model = published(models.fit_outcome_model)


def ticket_settlement_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settle all tickets, append the payouts not made before, and return every payout entry of the book."""
    book = artifact_dir(spark, "settlement", data_dir)
    tickets.run_settlement(spark, data_dir, book)
    return spark.read.parquet(f"{book}/payout_entries").select("ticket_id", "account_id", F.col("kind"), "amount", "entry_at")


def account_books_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep every account's books: debit accepted tickets, credit won ones once, and carry the balance through."""
    return tickets.run_account_books(spark, data_dir, artifact_dir(spark, "books", data_dir))
