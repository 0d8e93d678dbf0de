"""Funds-guarded bankroll: bets in order, each skipped when its stake exceeds the balance.

While the balance covers every stake it is a running sum: each day's bets are summed by themselves,
and the totals of the days, one row each, give every day its opening balance. Only from the first
day on which a stake may exceed the balance does each balance depend on every earlier decision.
Those bets are sorted by Spark and folded by ``mapInPandas``, which keeps one balance per strategy
in memory and streams the bets.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A stake this close to the balance is left to the fold, which adds in the order of the bets.
MARGIN = 1e-6


def guarded_bankroll(bets: DataFrame, order: list[str], opening: float = 1000.0,
                     strategy: str | None = None) -> DataFrame:
    """Apply bets in ``order`` to a bankroll opened at ``opening``, per strategy.

    ``bets`` needs ``stake`` (double), ``settled`` (boolean: a score is known)
    and ``payout_if_placed`` (double, 0 on a miss). Each bet: skipped when the
    stake exceeds the balance; otherwise the stake is debited and, when
    settled, the payout credited. Adds ``status`` ('skipped', 'won', 'lost',
    'open'), ``payout`` and ``balance_after``.

    The first column of ``order`` cuts the bets into days: it should have few
    values, as a date has. All of ``order`` together should be unique per strategy.
    """
    paid = F.when(F.col("settled"), F.col("payout_if_placed")).otherwise(F.lit(0.0))
    in_day = Window.partitionBy("_strategy", "_day").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = (bets.withColumns({"_strategy": F.col(strategy) if strategy else F.lit(0), "_day": F.col(order[0]), "_paid": paid})
            .withColumn("_change", F.sum(F.col("_paid") - F.col("stake")).over(in_day)))
    opened = _opening_balances(rows, float(opening))
    rows = rows.join(opened, rows["_strategy"].eqNullSafe(opened["_of"]) & rows["_day"].eqNullSafe(opened["_on"]))

    status = F.when(F.col("settled"), F.when(F.col("_paid") > 0, "won").otherwise("lost")).otherwise("open")
    covered = rows.filter("_covered").select(
        *bets.columns, status.alias("status"), F.col("_paid").alias("payout"), (F.col("_opening") + F.col("_change")).alias("balance_after"))
    return covered.unionAll(_folded(rows.filter("NOT _covered").select(*bets.columns, "_strategy", "_opening"), order))


def _opening_balances(rows: DataFrame, opening: float) -> DataFrame:
    """(_of, _on, _opening, _covered) per strategy and day.

    _covered: no stake exceeds the balance up to the end of the day. For later days, _opening is the
    balance before the first of them.
    """
    days = rows.groupBy(F.col("_strategy").alias("_of"), F.col("_day").alias("_on")).agg(
        F.sum(F.col("_paid") - F.col("stake")).alias("_net"), F.max(F.col("_paid") - F.col("_change")).alias("_need"))
    until = Window.partitionBy("_of").orderBy("_on")
    before = until.rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_opening", F.lit(opening) + F.coalesce(F.sum("_net").over(before), F.lit(0.0)))
    days = days.withColumn("_short", F.when(F.col("_need") + MARGIN > F.col("_opening"), F.col("_opening")))
    first = F.first("_short", ignorenulls=True).over(until.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return days.select("_of", "_on", F.coalesce(first, "_opening").alias("_opening"), first.isNull().alias("_covered"))


def _folded(bets: DataFrame, order: list[str]) -> DataFrame:
    """The bets one by one, from the balance ``_opening`` of their strategy."""
    schema = T.StructType([*bets.schema.fields, T.StructField("status", T.StringType()), T.StructField("payout", T.DoubleType()),
                           T.StructField("balance_after", T.DoubleType())])

    def fold(batches):
        balances: dict = {}
        for pdf in batches:
            n = len(pdf)
            status = np.empty(n, dtype=object)
            paid = np.zeros(n)
            after = np.empty(n)
            strat = pdf["_strategy"].to_numpy()
            opening = pdf["_opening"].to_numpy(dtype=float)
            stake = pdf["stake"].to_numpy(dtype=float)
            settled = pdf["settled"].to_numpy(dtype=bool)
            win = pdf["payout_if_placed"].to_numpy(dtype=float)
            for i in range(n):
                b = balances.get(strat[i], opening[i])
                if stake[i] > b:
                    status[i] = "skipped"
                else:
                    b -= stake[i]
                    if settled[i]:
                        paid[i] = win[i]
                        b += win[i]
                        status[i] = "won" if win[i] > 0 else "lost"
                    else:
                        status[i] = "open"
                balances[strat[i]] = b
                after[i] = b
            yield pdf.assign(status=status, payout=paid, balance_after=after)

    folded = bets.repartition("_strategy").sortWithinPartitions("_strategy", *order).mapInPandas(fold, schema)
    return folded.drop("_strategy", "_opening")
