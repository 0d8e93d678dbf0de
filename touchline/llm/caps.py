"""Near-duplicate vectors by spherical-cap filters on a structured random product code.

A filter is a direction; a vector falls into it if their inner product exceeds a threshold, that is, if
the vector lies in the cap around the direction. Close vectors share caps much more often than distant
ones. The directions are all sums of one word of each half of a product code: a random rotation cuts a
vector into two halves, each half is compared with its own few words, and all exceeding sums are listed
from these without looking at the other directions. Vectors are joined on their filters, and every pair
that meets is verified by its cosine in double precision.

The code grows with the number of vectors that may link, so that filters stay small. Equal vectors are
one node with a weight. A crowded filter is dealt into blocks, and each pair of blocks is a task of its
own. Links are counted where they are found, at the first filter that both vectors share; no list of
pairs leaves a task, only each vector's count and one link to its group.
"""

from __future__ import annotations

from functools import cache
from math import ceil, log2, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.components import connected_components
from touchline.llm.store import stored

# Filters that a vector exceeds on average, and at least.
LISTED = 8
LEAST = 4
# Vectors with one label in one filter, about; so many or a few more are compared without filters.
PER_FILTER = 200
# Vectors of one block of a crowded filter, and rows compared at a time.
PER_BLOCK = 20_000
ROWS = 1024


@cache
def _code(size: int, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """For vectors of ``size`` numbers: a rotation, the words of both halves, and the threshold.

    The threshold is where a random direction exceeds ``LISTED`` filters on average.
    """
    rng = np.random.default_rng((size, words))
    unit = lambda rows, width: (lambda x: x / np.linalg.norm(x, axis=1)[:, None])(rng.standard_normal((rows, width)))
    rotation = np.linalg.qr(rng.standard_normal((size, size)))[0]
    first, second = unit(words, size // 2), unit(words, size - size // 2)
    probes = unit(max(8, min(2000, 20_000_000 // words ** 2)), size)
    sums = (probes[:, :size // 2] @ first.T)[:, :, None] + (probes[:, size // 2:] @ second.T)[:, None, :]
    return rotation, first, second, float(np.quantile(sums, 1 - min(1, LISTED / words ** 2)))


def listed_filters(vectors: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, filter) of each filter that a unit vector exceeds, by row and filter.

    A vector that exceeds fewer than ``LEAST`` filters gets its best ones.
    """
    if words == 1:
        return np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
    rotation, first, second, threshold = _code(vectors.shape[1], words)
    turned = vectors @ rotation
    half = vectors.shape[1] // 2
    a, b = turned[:, :half] @ first.T, turned[:, half:] @ second.T
    best = np.partition(a, -LEAST)[:, -LEAST:, None] + np.partition(b, -LEAST)[:, None, -LEAST:]
    bound = np.minimum(threshold, np.partition(best.reshape(len(vectors), -1), -LEAST)[:, -LEAST] - 1e-12)
    row, word = np.nonzero(a + b.max(axis=1)[:, None] >= bound[:, None])
    at, other = np.nonzero(a[row, word][:, None] + b[row] >= bound[row][:, None])
    return row[at], word[at] * words + other


def _unit_vectors(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    values = values / np.abs(values).max(axis=1)[:, None]
    return values / np.linalg.norm(values, axis=1)[:, None]


def _entries(nodes: DataFrame, words: int, vector: str, slim: bool) -> DataFrame:
    """One row per node and first word of its filters: (label, size, word) and, unless slim, node, copies, all filters and vector."""
    rest = [] if slim else ["node", "copies", "filters", vector]

    def run(batches):
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                row, found = listed_filters(_unit_vectors(part.column(vector)), words if size >= 4 else 1)
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(part) + 1)), pa.int32()), pa.array(found, pa.int64()))
                copies = np.unique(np.stack([row, found // words]), axis=1)
                part = part.append_column("filters", lists).take(pa.array(copies[0]))
                yield part.append_column("word", pa.array(copies[1], pa.int64())).select(names)

    names = ["label", "size", "word", *rest]
    kinds = {**dict(nodes.dtypes), "word": "long", "filters": "array<long>"}
    return nodes.mapInArrow(run, ", ".join(f"{name} {kinds[name]}" for name in names))


def _earlier(filters: np.ndarray, now: int, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Whether the vectors ``rows`` and ``columns`` share a filter before ``now``; -1 fills ``filters``."""
    def members(which: np.ndarray) -> np.ndarray:
        has = np.zeros((len(which), len(known) + 1), np.float32)
        at = np.searchsorted(known, filters[which])
        np.put_along_axis(has, np.where((filters[which] >= 0) & (filters[which] < now), at, len(known)), 1, axis=1)
        return has[:, :-1]

    known = np.unique(filters[np.concatenate([rows, columns])])
    known = known[(known >= 0) & (known < now)]
    return members(rows) @ members(columns).T > 0


def _join(parent: np.ndarray, linked: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Connect the groups of all linked pairs of vectors (a[i], b[j]), one link of each row at a time."""
    while True:
        x, y = _roots(parent, a), _roots(parent, b)
        apart = linked & (x[:, None] != y[None, :])
        some = apart.any(axis=1)
        if not some.any():
            return
        x, y = x[some], y[apart[some].argmax(axis=1)]
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))


def _roots(parent: np.ndarray, at: np.ndarray) -> np.ndarray:
    while (parent[at] != at).any():
        at = parent[at]
    return at


def _links(words: int, cosine: float, vector: str):
    """For the vectors that share a first word (or for two blocks of them): each linked vector's number of links, and its group's first vector."""
    def run(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        _, first = np.unique(rows.column("node").chunk(0).dictionary_encode().indices, return_index=True)
        rows = rows.take(pa.array(first)).combine_chunks()  # rows that repeat with their key
        lists, word = rows.column("filters").chunk(0), rows.column("word")[0].as_py()
        block, copies = rows.column("block").to_numpy(), rows.column("copies").to_numpy()
        split = rows.column("low")[0].as_py() != rows.column("high")[0].as_py()
        lengths, flat = lists.value_lengths().to_numpy(), lists.flatten().to_numpy()
        owner = np.repeat(np.arange(len(rows)), lengths)
        filters = np.full((len(rows), lengths.max()), -1)
        filters[owner, np.arange(len(owner)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = flat
        here = np.flatnonzero(flat // words == word)
        here = here[np.argsort(flat[here], kind="stable")]
        owner, flat = owner[here], flat[here]
        begins = np.flatnonzero(np.diff(flat, prepend=-1))
        x = _unit_vectors(rows.column(vector).chunk(0))
        links, parent = np.zeros(len(rows), np.int64), np.arange(len(rows))
        for begin, end in zip(begins.tolist(), [*begins[1:].tolist(), len(flat)], strict=True):
            members = owner[begin:end]
            left, right = (members[block[members] == b] for b in (block.min(), block.max())) if split else (members, members)
            for k in range(0, len(left) if len(right) else 0, ROWS):
                part = left[k:k + ROWS]
                linked = (x[part] @ x[right].T >= cosine) & (part[:, None] != right[None, :])
                some, others = linked.any(axis=1), linked.any(axis=0)
                if some.any():
                    a, b = part[some], right[others]
                    fresh = linked[some][:, others] & ~_earlier(filters, flat[begin], a, b)
                    links[a] += fresh @ copies[b]
                    if split:
                        links[b] += copies[a] @ fresh
                    _join(parent, fresh, a, b)
        found, node = np.flatnonzero(links), rows.column("node")
        return pa.table({"node": node.take(pa.array(found)), "links": links[found], "first": node.take(pa.array(_roots(parent, found)))})

    return run


def linked_nodes(nodes: DataFrame, cosine: float, vector: str) -> DataFrame:
    """(node, links, first): partial numbers of links of every linked node, and links that connect its group."""
    most = nodes.groupBy("label", "size").count().agg(F.max("count")).first()[0] or 0
    words = 2 ** max(0, ceil(log2(sqrt(most * LISTED / PER_FILTER)))) if most > 2 * PER_FILTER else 1
    place = ["label", "size", "word"]
    crowded = (_entries(nodes, words, vector, slim=True).groupBy(*place).agg(F.ceil(F.count("*") / PER_BLOCK).cast("int").alias("blocks"))
               .filter("blocks > 1"))  # at most one row for every PER_BLOCK entries
    dealt = (_entries(nodes, words, vector, slim=False).join(F.broadcast(crowded), place, "left")
             .withColumn("blocks", F.coalesce("blocks", F.lit(1))).withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    pairs = dealt.select(*place, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "copies", "filters", vector)
    return pairs.groupBy(*place, "low", "high").applyInArrow(_links(words, cosine, vector), "node binary, links long, first binary")


def _usable(vector: Column) -> Column:
    """Whether a vector has a direction: finite numbers, not all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_duplicate_vectors(rows: DataFrame, cosine: float = 0.93, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """(key, n_links, component_id, kept) for every row: which vectors nearly repeat others with the same label.

    Two rows link if their labels are equal and the cosine of their vectors is ``cosine`` or more.
    n_links counts the other rows linked directly, component_id is the smallest key that links reach, and
    kept marks the row with this key. Rows without a label or a direction (null, empty or zero vectors, null or non-finite numbers), and
    vectors of other lengths, link with nothing. Repeated rows count as rows. An empty table gives no rows.
    """
    digest = F.concat(*(F.lpad(F.hex(F.xxhash64(*parts)), 16, "0") for parts in ((label, vector), (F.lit(1), vector, label))))
    own = rows.select(F.col(key).alias("key"), F.col(label).alias("label"), F.col(vector).alias("vector"),
                      F.when(F.col(label).isNotNull() & _usable(F.col(vector)), F.unhex(digest)).alias("node"))
    classes = own.filter("node is not null").groupBy("node").agg(F.count("*").alias("copies"), F.min("key").alias("lowest"))
    repeated = classes.filter("copies > 1")
    nodes = (own.filter("node is not null").join(repeated, "node", "left").filter("lowest is null or key <=> lowest")
             .select("label", F.size("vector").alias("size"), "node", F.coalesce("copies", F.lit(1)).alias("copies"), "vector"))
    found = stored(linked_nodes(nodes, cosine, "vector"), "vector-links")
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("first").alias("b")))
    named = (classes.join(groups, "node", "left").join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
             .filter("copies > 1 or component is not null").withColumn("component", F.coalesce("component", "node")))
    least = named.groupBy("component").agg(F.min("lowest").alias("component_id"))
    ids = named.join(least, "component").select("node", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return (own.select("key", "node").join(ids, "node", "left")
            .select(F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "key").alias("component_id"))
            .withColumn("kept", F.col(key).eqNullSafe(F.col("component_id"))))
