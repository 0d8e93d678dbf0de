"""Account balances and statements kept current as ledger entries arrive, late ones included.

State: the distinct normalised entries, partitioned by account bucket, and the
statements table, partitioned the same way. A micro-batch appends its new
entries, then replays the ledgers of every account in the buckets it touched
(in (entry_at, entry_id) order, so a late entry lands in its place) and
overwrites exactly those statement partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import schemas
from touchline.operators import ledger
from touchline.sources import accounts
from touchline.streaming import common


def start(spark: SparkSession, source: str, state: str, files_per_trigger: int | None = None,
          checkpoint: str | None = None) -> str:
    """Run the stream over ``source`` until caught up; returns the statements table path."""
    entries_path, statements_path = f"{state}/entries", f"{state}/statements"

    def handle(batch: DataFrame, epoch_id: int) -> None:
        arrived = accounts.ledger_entries(batch).withColumn("bucket", common.bucket_of("account_id"))
        fresh = common.append_new(spark, arrived, entries_path, "entry_id", "bucket")
        fresh.unpersist()
        touched = arrived.select("bucket").distinct()
        stored = spark.read.parquet(entries_path).join(F.broadcast(touched), "bucket")
        history = ledger.balance_history(stored.drop("bucket"))
        statements = ledger.statements(history).withColumn("bucket", common.bucket_of("account_id"))
        common.replace_partitions(statements, statements_path, "bucket")

    stream = common.file_stream(spark, source, schemas.LEDGER_ENTRIES, files_per_trigger)
    common.run_available(stream, handle, checkpoint or f"{state}/checkpoint")
    return statements_path


def statements(spark: SparkSession, state: str) -> DataFrame:
    """Current statements kept by the stream."""
    return spark.read.parquet(f"{state}/statements").drop("bucket")
