"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.store import stored


def _contract(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of each node to the smallest node around it.

    ``edges`` has a > b. The large star moves the larger neighbours of a node, the small star moves
    the smaller ones and the node itself; neither changes which nodes are connected.
    """
    around = edges.select(F.col("a").alias("node"), F.col("b").alias("other"))
    if larger:
        around = around.unionAll(edges.select(F.col("b"), F.col("a")))
    least = around.groupBy("node").agg(F.min("other").alias("least"))
    least = least.withColumn("least", F.least("node", "least"))
    moved = around.join(least, "node").filter(F.col("other") > F.col("node") if larger else F.col("other") != F.col("least"))
    moved = moved.select(F.col("other").alias("a"), F.col("least").alias("b"))
    if not larger:
        moved = moved.unionAll(least.select(F.col("node"), F.col("least")))
    return moved.filter("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b: any order, repeats allowed).

    The component is its smallest node. Rounds go on until nothing changes; their number grows with
    the logarithm of the longest chain. Rows with a null end are ignored; no edges give no rows.
    """
    edges = stored(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        edges = stored(_contract(_contract(edges, True), False), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    found = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found.unionAll(edges.select(F.col("b"), F.col("b")).distinct())
