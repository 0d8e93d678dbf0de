"""Reproducible splits: stratified by outcome (exact counts) and chronological.

A stratified split needs each row's rank inside its class in a seeded hash
order. A window over the class would put a whole class (a third of the data)
in one task, so the rank is computed in two levels instead: rows are counted
per (class, hash bucket) with 4096 buckets ordered by the hash's top bits, a
running sum over that small table (3 x 4096 rows, broadcast) gives each
bucket's offset, and a row_number inside each (class, bucket) partition -- a
few thousandths of a class -- finishes the rank. The result depends only on
the key and the seed, not on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators import temporal

BUCKET_BITS = 12


def stratified_rank(df: DataFrame, key: str, label: str, seed: int = 42) -> DataFrame:
    """Add ``class_rank`` (0-based rank within the label in seeded hash order) and ``class_size``."""
    h = F.xxhash64(F.col(key), F.lit(seed))
    t = df.withColumn("_h", h).withColumn("_b", F.shiftrightunsigned(F.col("_h"), 64 - BUCKET_BITS))
    counts = t.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_cnt"))
    w = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(label, "_b", F.coalesce(F.sum("_cnt").over(w), F.lit(0)).alias("_off"),
                            F.sum("_cnt").over(Window.partitionBy(label)).alias("class_size"))
    within = F.row_number().over(Window.partitionBy(label, "_b").orderBy("_h", key)) - 1
    return (t.join(F.broadcast(offsets), [label, "_b"])
            .withColumn("class_rank", (F.col("_off") + within).cast("long"))
            .drop("_h", "_b", "_off"))


def stratified_split(df: DataFrame, key: str, label: str, test_fraction: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """Add ``split`` ('train' or 'test'): per class the round(fraction x n) first rows in hash order test."""
    r = stratified_rank(df, key, label, seed)
    n_test = F.round(F.col("class_size") * F.lit(test_fraction))
    return (r.withColumn("split", F.when(F.col("class_rank") < n_test, "test").otherwise("train"))
            .drop("class_rank", "class_size"))


def stratified_folds(df: DataFrame, key: str, label: str, k: int = 3, seed: int = 42) -> DataFrame:
    """Add ``fold`` (0..k-1): each class cut into k near-equal parts in seeded hash order."""
    r = stratified_rank(df, key, label, seed)
    return (r.withColumn("fold", F.floor(F.col("class_rank") * F.lit(k) / F.col("class_size")).cast("int"))
            .drop("class_rank", "class_size"))


def chronological_split(df: DataFrame, train_fraction: float = 0.8, date_col: str = "match_date",
                        id_col: str = "match_id") -> DataFrame:
    """Add ``row_no`` in (date, id) order and ``split``: the first floor(fraction x n) rows train."""
    numbered = temporal.chronological_numbering(df, date_col, id_col)
    total = df.agg(F.count(F.lit(1)).alias("_n"))
    cut = F.floor(F.col("_n") * F.lit(train_fraction))
    return (numbered.crossJoin(F.broadcast(total))
            .withColumn("split", F.when(F.col("row_no") <= cut, "train").otherwise("test")).drop("_n"))
