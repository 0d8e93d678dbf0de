"""Structured Streaming twins of the incremental jobs.

Each stream reads its table as a file stream and runs ``foreachBatch``. State
lives in Parquet tables under one state folder on shared storage, never in
executor memory: every micro-batch appends its arrivals de-duplicated by key
(an anti-join against what is stored), then recomputes only the affected keys
or time range with the same batch operators and replaces those rows. Late
and repeated arrivals therefore leave the stored result equal to the batch
result, and a micro-batch replayed after a failure or restart rewrites the
same rows (idempotent) instead of adding to them.
"""
