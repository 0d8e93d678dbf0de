"""Writers: tables with a header, one JSON document per key, and append-once ledgers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.session import ensure_checkpoint_dir


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """A header CSV (the format feature tables and weighted histories are exchanged in); spaces around values stay."""
    (df.write.mode(mode).option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Parquet between stages (typed, columnar, prunable)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_json_documents(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """One UTF-8 JSON document per row (for example one account's nested bet history per line)."""
    df.write.mode(mode).option("encoding", "UTF-8").option("ignoreNullFields", False).json(path)


def append_once(spark: SparkSession, df: DataFrame, path: str, key: str | list[str]) -> DataFrame:
    """Append only the rows whose ``key`` (one or several columns) is not stored yet; returns what was appended.

    Rerunning a job on the same inputs therefore appends nothing the second time.
    """
    ensure_checkpoint_dir(spark)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    exists = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)
    new = df.join(spark.read.parquet(path).select(key), key, "left_anti") if exists else df
    new = new.checkpoint()
    new.write.mode("append").parquet(path)
    return new
