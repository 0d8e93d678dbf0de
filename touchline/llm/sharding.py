"""Shards of nearly equal size from an ordered row of groups that must stay whole.

The groups (equal texts) stand in the order of their hash. The smallest capacity is sought at which
greedy filling needs no more than the given number of shards, and the row is cut there. Sizes are
summed once; every greedy step then looks up how far a shard of some capacity reaches, for many
candidate capacities at a time, and reads only the few hash ranges in which their ends fall.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.store import stored

RANGE_BITS = 12
CANDIDATES = 32
SLOT_BUCKETS = 1024


class _Row:
    """The ordered groups: total sizes by hash range here, the groups themselves in a stored table."""

    def __init__(self, sizes: DataFrame):
        """``sizes``: (group long, size long), one row or more per group."""
        span = F.shiftright("group", 64 - RANGE_BITS) + (1 << (RANGE_BITS - 1))
        groups = sizes.groupBy("group").agg(F.sum("size").alias("size")).withColumn("span", span)
        inside = Window.partitionBy("span").orderBy("group").rowsBetween(Window.unboundedPreceding, 0)
        self.groups = stored(groups.withColumn("end", F.sum("size").over(inside)).sortWithinPartitions("span", "group"), "groups")
        spans = self.groups.groupBy("span").agg(F.sum("size"), F.max("size")).collect()  # 2 ** RANGE_BITS rows at most
        totals = {r[0]: r[1] for r in spans}
        self.largest = max((r[2] for r in spans), default=0)
        self.starts = [0]
        for k in range(1 << RANGE_BITS):
            self.starts.append(self.starts[-1] + totals.get(k, 0))
        self.total = self.starts[-1]

    def ends(self, limits: list[int]) -> list[tuple[int, int | None]]:
        """For each limit, the last group that ends at or before it: (its end, the group); (its range's start, None) if none does there."""
        spans = [min(bisect_right(self.starts, x), 1 << RANGE_BITS) - 1 for x in limits]
        wanted = sorted({(s, x - self.starts[s]) for s, x in zip(spans, limits, strict=True)})
        asked = F.array([F.struct(F.lit(s).alias("span"), F.lit(x).cast("long").alias("limit")) for s, x in wanted])
        hits = self.groups.filter(F.col("span").isin([s for s, _ in wanted])).select("span", "group", "end", F.explode(F.filter(
            asked, lambda a: (a["span"] == F.col("span")) & (a["limit"] >= F.col("end")))).alias("a"))
        found = {(r[0], r[1]): r[2] for r in hits.groupBy("span", "a.limit").agg(F.max(F.struct("end", "group"))).collect()}
        out = []
        for s, x in zip(spans, limits, strict=True):
            hit = found.get((s, x - self.starts[s]))
            out.append((self.starts[s] + hit[0], hit[1]) if hit else (self.starts[s], None))
        return out

    def fill(self, capacities: list[int], shards: int) -> list[list[tuple[int, int | None]]]:
        """Greedy cuts for each capacity: where shards 0 to ``shards`` - 2 end."""
        cuts = [[(0, None)] for _ in capacities]
        for _ in range(shards - 1):
            for cut, end in zip(cuts, self.ends([min(cut[-1][0] + c, self.total) for cut, c in zip(cuts, capacities, strict=True)]), strict=True):
                cut.append(end)
        return [cut[1:] for cut in cuts]


def smallest_capacity(row: _Row, shards: int) -> tuple[int, list[tuple[int, int | None]]]:
    """The smallest capacity at which ``shards`` shards hold all groups, and the greedy cuts at it."""
    low = max(row.largest, -(-row.total // shards))
    high = row.largest + -(-row.total // shards)  # always enough
    while True:
        step = max(1, -(-(high - low) // (CANDIDATES - 1)))
        tried = sorted({min(high, low + k * step) for k in range(CANDIDATES)})
        cuts = row.fill(tried, shards)
        works = bisect_left([row.total - cut[-1][0] <= c for cut, c in zip(cuts, tried, strict=True)], True) if shards > 1 else 0
        if works == 0 or tried[works] - tried[works - 1] == 1:
            return tried[works], cuts[works]
        low, high = tried[works - 1] + 1, tried[works]


def shard_of(group: str, row: _Row, cuts: list[tuple[int, int | None]]) -> Column:
    """The shard of a group: the number of cuts before it."""
    shard = F.lit(0)
    for end, last in cuts:
        if end == 0:
            shard += 1  # an empty shard before the first group
        elif last is None:  # the cut lies between two ranges
            span = bisect_left(row.starts, end)
            shard += (F.shiftright(group, 64 - RANGE_BITS) + (1 << (RANGE_BITS - 1)) >= span).cast("int")
        else:
            shard += (F.col(group) > last).cast("int")
    return shard.cast("int")


def balanced_shards(docs: DataFrame, shards: int = 8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, size, text_crc32, shard, slot) for every row of ``docs``.

    size is the text's UTF-8 bytes plus 1 (a null text has none, and all null texts form one group).
    Equal texts share a shard, whatever their number. slot counts from 0 in each shard without gaps.
    Repeated rows get slots of their own; an empty table gives no rows.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = stored(docs.select(F.col(key), (F.octet_length(content) + 1).cast("long").alias("size"), F.crc32(content).alias("text_crc32"),
                              F.xxhash64(F.col(text)).alias("group")), "sizes")
    row = _Row(rows.select("group", "size"))
    _, cuts = smallest_capacity(row, shards)
    placed = (rows.withColumn("shard", shard_of("group", row, cuts))
              .withColumn("bucket", F.pmod(F.xxhash64(key, "group"), F.lit(SLOT_BUCKETS)).cast("int")))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    first = placed.groupBy("shard", "bucket").agg(F.count("*").alias("n")).select(
        "shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))  # shards * SLOT_BUCKETS rows at most
    inside = Window.partitionBy("shard", "bucket").orderBy(key, "group")
    return (placed.withColumn("place", F.row_number().over(inside) - 1).join(F.broadcast(first), ["shard", "bucket"])
            .select(key, "size", "text_crc32", "shard", (F.col("first") + F.col("place")).alias("slot")))
