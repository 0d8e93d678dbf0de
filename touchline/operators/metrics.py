"""Evaluation metrics as single-pass aggregates (partial aggregation, one tiny shuffle)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABELS = ("home", "draw", "away")


def classification_report(df: DataFrame, truth: str = "actual", pred: str = "pick",
                          labels=LABELS) -> DataFrame:
    """Per-class precision, recall, F1 and support, macro and weighted means, and accuracy.

    A zero denominator gives 0. Returns label, precision, recall, f1, support, accuracy.
    """
    t, p = F.col(truth), F.col(pred)
    aggs = [F.count(F.lit(1)).alias("_n"), F.count(F.when(t == p, 1)).alias("_correct")]
    for lab in labels:
        aggs += [F.count(F.when((t == lab) & (p == lab), 1)).alias(f"tp_{lab}"),
                 F.count(F.when(p == lab, 1)).alias(f"pred_{lab}"),
                 F.count(F.when(t == lab, 1)).alias(f"sup_{lab}")]
    c = df.agg(*aggs)

    def ratio(a, b):
        return F.when(b > 0, a / b).otherwise(F.lit(0.0))

    rows = []
    for lab in labels:
        prec = ratio(F.col(f"tp_{lab}"), F.col(f"pred_{lab}"))
        rec = ratio(F.col(f"tp_{lab}"), F.col(f"sup_{lab}"))
        f1 = ratio(2.0 * prec * rec, prec + rec)
        rows.append((lab, prec, rec, f1, F.col(f"sup_{lab}")))
    k = float(len(labels))
    macro = ("macro avg", sum((r[1] for r in rows), F.lit(0.0)) / k, sum((r[2] for r in rows), F.lit(0.0)) / k,
             sum((r[3] for r in rows), F.lit(0.0)) / k, F.col("_n"))

    def weighted(i):
        return ratio(sum((r[i] * r[4] for r in rows), F.lit(0.0)), F.col("_n"))

    wavg = ("weighted avg", weighted(1), weighted(2), weighted(3), F.col("_n"))
    structs = [F.struct(F.lit(r[0]).alias("label"), r[1].cast("double").alias("precision"),
                        r[2].cast("double").alias("recall"), r[3].cast("double").alias("f1"),
                        r[4].cast("long").alias("support")) for r in rows + [macro, wavg]]
    acc = ratio(F.col("_correct"), F.col("_n"))
    return c.select(F.inline(F.array(*structs)), acc.alias("accuracy"))


def accuracy(df: DataFrame, truth: str = "actual", pred: str = "pick") -> DataFrame:
    """One row: rows scored and share of correct picks."""
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  F.avg((F.col(truth) == F.col(pred)).cast("double")).alias("accuracy"))


def regression_metrics(df: DataFrame, truth: str, pred: str) -> DataFrame:
    """One row: MAE and RMSE."""
    e = F.col(pred) - F.col(truth)
    return df.agg(F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse"))
