"""touchline: football results, rankings, odds and betting-ledger analytics on Spark.

Every job is a plain function from DataFrames to DataFrames, declared with the
DataFrame API so that Catalyst prunes columns, pushes filters into the Parquet
scans and plans the shuffles. Python runs on executors only for true
recurrences (Elo ratings, bankrolls short of funds, ledgers), and there as
Arrow-batched ``mapInPandas`` folds over sorted partitions.

Modules:

* ``sources``   -- readers with explicit schemas, text and HTML extraction, sinks
* ``functions`` -- Column expressions (labels, parsing, probability helpers)
* ``operators`` -- reusable DataFrame operators (as-of joins, windows, Elo, ...)
* ``plans``     -- named jobs of the form ``job(spark, data_dir) -> DataFrame``
* ``streaming`` -- Structured Streaming twins of the incremental jobs
"""

__version__ = "0.1.0"
