"""Exact Jaccard self-join of documents on word n-grams, for near-duplicate detection.

Prefix filtering with a rare-first order: two sets with a high Jaccard similarity must share an
n-gram among the rarest few of each. An n-gram that only one set has cannot be shared, so the sets
whose rarest few are all unique are done as soon as n-grams are counted. The others are joined on
their prefix n-grams under length, positional and suffix bounds, and each pair is verified once.

Documents with equal n-gram sets form one class from the start. In rounds, each set is first
compared with the few hubs of its n-gram lists; then only pairs that are not yet
connected are compared. Large groups of near copies therefore cost a number of comparisons that grows
with their size, not with its square, and no link between different components can be missed.

Every link joins two sets of one component. To count all links, a component's sets are dealt into
blocks, each pair of blocks goes to a task of its own, and all pairs of sets in it are compared exactly:
near copies share most n-grams, so only the few that a set lacks or has besides are counted pair by pair.

N-grams are 48-bit hashes in 64-bit numbers. Between the counting steps they travel in packed
pieces: columns of sorted numbers with their bytes transposed, which compress well.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.components import connected_components
from touchline.llm.store import stored
from touchline.llm.words import NOT_BLANK, blocks, mix, run_hashes, split_words

KEPT_BITS = np.uint64(0xFFFFFFFFFFFF0000)
CELLS = 16
# N-grams that one counting task holds, and that one packed group of pieces holds.
GRAMS_PER_RANGE = 1_500_000
GRAMS_PER_PIECE = 1_000_000
# Orders in which lists choose their hubs. Comparing with hubs ends when fewer than one comparison in ``WORTH`` finds a link.
HUBS = 16
WORTH = 30
# Pairs for each entry of the lists: what may be left to verify, and what may be looked at under the bounds; the latter in one list, too.
VERIFIED_PER_ENTRY = 4
LOOKS_PER_ENTRY = 200
LOOKS_PER_LIST = 4_000_000
# Sets and n-grams in one block of a component, about.
SETS_PER_BLOCK = 4000
GRAMS_PER_BLOCK = 2_500_000
# N-grams whose membership one matrix holds, the longest list whose pairs are counted one by one, and how many of these at a time.
GRAMS_PER_MATRIX = 4096
SHORT_LIST = 100
PAIRS = 4_000_000


@dataclass(frozen=True)
class Similarity:
    """Documents link when ``100 * intersection >= percent * union`` of their sets of ``words``-grams."""

    words: int = 5
    percent: int = 75


def _pack(values: np.ndarray) -> bytes:
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def _unpack(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind).ravel()


def _gram_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-grams of each text; a text of fewer words is one n-gram."""
    for block in blocks(texts):
        words = split_words(block, NOT_BLANK)
        grams = run_hashes(words.hashes, size) & KEPT_BITS
        for begin, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
            if end - begin >= size:
                yield np.unique(grams[begin:end - size + 1])
            elif end > begin:
                yield run_hashes(words.hashes[begin:end], end - begin) & KEPT_BITS
            else:
                yield np.zeros(0, np.uint64)


def _set_id(grams: np.ndarray) -> int:
    """A 63-bit id of a set."""
    return int(mix(np.array([mix(grams).sum() + np.uint64(len(grams))]))[0] >> np.uint64(1)) if len(grams) else -1


def gram_sets(docs: DataFrame, rule: Similarity, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` of every row with n_shingles and set_id (null for texts without words)."""
    def run(batches):
        for batch in batches:
            sets = [(len(g), _set_id(g)) for g in _gram_sets(batch.column(len(keep)), rule.words)]
            ids = pa.array([x if n else None for n, x in sets], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], pa.array([n for n, _ in sets], pa.int64()), ids], names)

    rows = docs.select(*keep, F.col(text).alias("_text"))
    names = [*keep, "n_shingles", "set_id"]
    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1]]
    return rows.mapInArrow(run, ", ".join([*kinds, "n_shingles long", "set_id long"]))


def _postings(docs: DataFrame, rule: Similarity, text: str, ranges: int) -> DataFrame:
    """Packed (n-gram, set) pairs of all documents, by range of n-gram hashes."""
    width = (1 << 64) // ranges + 1

    def pieces(sets: dict[int, np.ndarray]):
        grams = np.concatenate(list(sets.values()))
        members = np.repeat(np.arange(len(sets), dtype=np.uint32), [len(g) for g in sets.values()])
        order = np.argsort(grams)
        grams, members = grams[order], members[order]
        ids = np.fromiter(sets, np.int64, len(sets))
        sizes = np.array([len(g) for g in sets.values()], np.uint32)
        cuts = np.searchsorted(grams, np.array([min(k * width, (1 << 64) - 1) for k in range(ranges + 1)], np.uint64))
        cuts[-1] = len(grams)
        for k in range(ranges):
            mine = slice(cuts[k], cuts[k + 1])
            if cuts[k] < cuts[k + 1]:
                here, local = np.unique(members[mine], return_inverse=True)
                yield k, _pack(grams[mine]), _pack(local.astype(np.uint32)), _pack(ids[here]), _pack(sizes[here])

    def run(batches):
        sets, held = {}, 0
        for batch in batches:
            for grams in _gram_sets(batch.column(0), rule.words):
                if len(grams) and (key := _set_id(grams)) not in sets:
                    sets[key] = grams
                    held += len(grams)
                if held >= GRAMS_PER_PIECE:
                    yield from _rows(pieces(sets), schema)
                    sets, held = {}, 0
        if sets:
            yield from _rows(pieces(sets), schema)

    schema = pa.schema([("part", pa.int32()), ("grams", pa.binary()), ("members", pa.binary()), ("sets", pa.binary()), ("sizes", pa.binary())])
    return docs.select(text).mapInArrow(run, "part int, grams binary, members binary, sets binary, sizes binary")


def _rows(rows, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Record batches of a few packed rows each."""
    for row in rows:
        yield pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, schema, strict=True)], schema=schema)


def _count(parts: int):
    """For a range of n-grams: those that several sets have, with the number of sets, packed by range of set ids."""
    width = -(-(1 << 63) // parts) if parts > 1 else (1 << 63) - 1

    def run(pieces: pa.Table) -> pa.Table:
        grams, sets, sizes = [], [], []
        for piece in pieces.select(["grams", "members", "sets", "sizes"]).to_pylist():
            members = _unpack(piece["members"], np.uint32)
            grams.append(_unpack(piece["grams"], np.uint64))
            sets.append(_unpack(piece["sets"], np.int64)[members])
            sizes.append(_unpack(piece["sizes"], np.uint32)[members])
        grams, sets, sizes = np.concatenate(grams), np.concatenate(sets), np.concatenate(sizes)
        order = np.argsort(grams)
        grams, sets, sizes = grams[order], sets[order], sizes[order]
        same = grams[1:] == grams[:-1]
        shared = np.append(same, False) | np.insert(same, 0, False)
        grams, sets, sizes = grams[shared], sets[shared], sizes[shared]
        order = np.lexsort((sets, grams))  # a set of many copies comes from several tasks
        grams, sets, sizes = grams[order], sets[order], sizes[order]
        first = np.ones(len(grams), bool)
        first[1:] = (grams[1:] != grams[:-1]) | (sets[1:] != sets[:-1])
        grams, sets, sizes = grams[first], sets[first], sizes[first]
        _, which, count = np.unique(grams, return_inverse=True, return_counts=True)
        count = count[which].astype(np.uint32)
        order = np.argsort(sets)
        order = order[count[order] > 1]
        part = sets[order] // width
        cuts = np.searchsorted(part, np.arange(parts + 1))
        rows = [(k, *(_pack(x[order[cuts[k]:cuts[k + 1]]]) for x in (sets, grams, count, sizes))) for k in range(parts) if cuts[k] < cuts[k + 1]]
        return pa.table([pa.array(x, f.type) for x, f in zip(zip(*rows, strict=True), schema, strict=True)] if rows else [[]] * 5, schema=schema)

    schema = pa.schema([("part", pa.int32()), ("sets", pa.binary()), ("grams", pa.binary()), ("counts", pa.binary()), ("sizes", pa.binary())])
    return run


def _prefixes(percent: int):
    """For a range of sets: those with a shared n-gram in their prefix, with their shared n-grams, rarest first."""
    def run(pieces: pa.Table) -> pa.Table:
        columns = [np.concatenate([_unpack(x.as_py(), kind) for x in pieces.column(name)]) for name, kind in
                   (("sets", np.int64), ("counts", np.uint32), ("grams", np.uint64), ("sizes", np.uint32))]
        order = np.lexsort((columns[2], columns[1], columns[0]))
        sets, _, grams, sizes = (x[order] for x in columns)
        ids, begin, shared = np.unique(sets, return_index=True, return_counts=True)
        size = sizes[begin].astype(np.int64)
        unique = size - shared
        prefix = size + (-percent * size // 100) + 1 - unique  # shared n-grams in the prefix; the unique ones come first
        grams = grams.view(np.int64)
        rows = [(int(ids[i]), int(size[i]), int(unique[i]), int(prefix[i]), g := grams[begin[i]:begin[i] + shared[i]],
                 np.bincount((g.view(np.uint64) >> np.uint64(60)).astype(np.int64), minlength=CELLS)) for i in np.flatnonzero(prefix > 0)]
        return pa.table([pa.array(x, f.type) for x, f in zip(zip(*rows, strict=True), schema, strict=True)] if rows else [[]] * 6, schema=schema)

    schema = pa.schema([("set_id", pa.int64()), ("size", pa.int64()), ("alone", pa.int64()), ("prefix", pa.int64()),
                        ("grams", pa.list_(pa.int64())), ("cells", pa.list_(pa.int32()))])
    return run


def _may_link(a: str, b: str, percent: int) -> Column:
    """Length, positional and suffix bounds on the n-grams that two sets can share.

    After the matching n-gram, neither set has more left than its later positions, and in each of
    ``CELLS`` equal ranges of hashes they share no more than the smaller count.
    """
    x, y = (lambda c: F.col(f"{a}.{c}")), (lambda c: F.col(f"{b}.{c}"))
    left = F.least(x("size") - x("place"), y("size") - y("place"))
    cells = sum((F.least(x("cells")[i], y("cells")[i]) for i in range(CELLS)), F.lit(0))
    needed = percent * (x("size") + y("size"))
    return ((100 * F.least(x("size"), y("size")) >= percent * F.greatest(x("size"), y("size")))
            & ((100 + percent) * left >= needed) & ((100 + percent) * cells >= needed))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose similarity, counted exactly, is high enough."""
    side = lambda name: sets.select(F.col("set_id").alias(name), F.col("size").alias(f"{name}_size"), F.col("grams").alias(f"{name}_grams"))
    both = F.size(F.array_intersect("a_grams", "b_grams"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .filter((100 + percent) * both >= percent * (F.col("a_size") + F.col("b_size"))).select("a", "b"))


def _shared_sets(docs: DataFrame, rule: Similarity, text: str, n_grams: int | None = None) -> DataFrame:
    """The sets that may link with others, with those of their n-grams that other sets have too.

    ``n_grams``: the number of n-grams of all documents, if known; it sets the number of tasks.
    """
    if n_grams is None:
        n_grams = gram_sets(docs, rule, text, ()).agg(F.sum("n_shingles")).first()[0] or 0
    parts = 1 + n_grams // GRAMS_PER_RANGE
    shared = _postings(docs, rule, text, parts).groupBy("part").applyInArrow(
        _count(parts), "part int, sets binary, grams binary, counts binary, sizes binary")
    return stored(shared.groupBy("part").applyInArrow(
        _prefixes(rule.percent), "set_id long, size long, alone long, prefix long, grams array<long>, cells array<int>"), "sets")


def similar_sets(docs: DataFrame, rule: Similarity = Similarity(), text: str = "text") -> DataFrame:
    """Links (a, b) between set ids that connect every component of similar sets; not all links inside it."""
    return _connecting_links(_shared_sets(docs, rule, text), rule)


def _connecting_links(sets: DataFrame, rule: Similarity) -> DataFrame:
    lists = stored(sets.select("set_id", "size", "alone", "cells", F.posexplode(F.slice("grams", F.lit(1), F.col("prefix").cast("int"))).alias("at", "gram"))
                   .select("gram", "set_id", "size", "cells", (F.col("alone") + F.col("at")).alias("place")), "lists")

    links = sets.sparkSession.createDataFrame([], "a long, b long")
    known = sets.sparkSession.createDataFrame([], "node long, component long")
    n_entries = lists.count()
    for turn in count():
        mixed = stored(_mixed_lists(lists, known), "mixed")
        if _few_pairs_left(mixed, n_entries, rule.percent):
            break
        pairs = stored(_hub_pairs(mixed, rule.percent, turn), "pairs")
        found = stored(_verified(pairs, sets, rule.percent), "links")
        links, n_found = links.unionAll(found), found.count()
        if n_found:
            known = _joined_components(known, found)
        if WORTH * n_found <= pairs.count():
            mixed = stored(_mixed_lists(lists, known), "mixed") if n_found else mixed
            break

    return links.unionAll(_verified(_crossing_pairs(mixed, rule.percent).distinct(), sets, rule.percent))


def _joined_components(known: DataFrame, links: DataFrame) -> DataFrame:
    """``known`` (node, component) with further links: only the components that these touch are joined."""
    side = lambda name: known.select(F.col("node").alias(name), F.col("component").alias(f"{name}_component"))
    between = links.join(side("a"), "a", "left").join(side("b"), "b", "left")
    ends = between.select(F.coalesce("a_component", "a").alias("a"), F.coalesce("b_component", "b").alias("b"))
    joined = connected_components(ends).select(F.col("node").alias("component"), F.col("component").alias("now"))
    moved = known.join(joined, "component", "left").select("node", F.coalesce("now", "component").alias("component"))
    new = joined.join(known.select("component"), "component", "left_anti").select(F.col("component").alias("node"), F.col("now").alias("component"))
    return stored(moved.unionAll(new), "components")


def _mixed_lists(lists: DataFrame, known: DataFrame) -> DataFrame:
    """(gram, component, member): the lists whose members aren't all connected yet."""
    known = known.withColumnRenamed("node", "set_id")
    named = lists.join(known, "set_id", "left").select("gram", F.coalesce("component", "set_id").alias("component"), F.struct("set_id", "size", "place", "cells").alias("member"))
    mixed = named.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    return named.join(mixed.select("gram"), "gram", "left_semi")


def _crossing_pairs(mixed: DataFrame, percent: int) -> DataFrame:
    """All pairs (a, b) of sets of different components that share a list and may link, once for each such list."""
    x, y = (mixed.select("gram", F.col("component").alias(f"{name}_component"), F.col("member").alias(name)) for name in ("x", "y"))
    return (x.join(y, "gram").filter((F.col("x_component") < F.col("y_component")) & _may_link("x", "y", percent))
            .select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b")))


def _few_pairs_left(mixed: DataFrame, n_entries: int, percent: int) -> bool:
    """Whether comparing all pairs between components now costs in proportion to the lists' ``n_entries``."""
    n = F.col("n").cast("double")
    parts = mixed.groupBy("gram", "component").agg(F.count("*").alias("n"))
    looks = parts.groupBy("gram").agg(((F.sum(n) * F.sum(n) - F.sum(n * n)) / 2).alias("looks"))
    total, most = looks.agg(F.sum("looks"), F.max("looks")).first()
    if (total or 0) > LOOKS_PER_ENTRY * n_entries or (most or 0) > LOOKS_PER_LIST:
        return False
    return _crossing_pairs(mixed, percent).count() <= VERIFIED_PER_ENTRY * n_entries


def _hub_pairs(mixed: DataFrame, percent: int, turn: int) -> DataFrame:
    """Pairs (a, b) of a hub and a set of another component that meets it in a list.

    A list's hub is its first member in one of ``HUBS`` orders, which change with every turn. A set
    thus meets few hubs, however many others are in its lists, and new ones in the next turn.
    """
    order = F.struct(F.xxhash64("member.set_id", F.pmod(F.xxhash64("gram"), F.lit(HUBS)), F.lit(turn)).alias("order"), "component", "member")
    hubs = mixed.groupBy("gram").agg(F.min(order).alias("hub")).select("gram", F.col("hub.component").alias("hub_component"), F.col("hub.member").alias("hub"))
    return (mixed.join(hubs, "gram").filter((F.col("hub_component") != F.col("component")) & _may_link("hub", "member", percent))
            .select(F.col("hub.set_id").alias("a"), F.col("member.set_id").alias("b")).distinct())


def _shared_grams(owner: np.ndarray, gram: np.ndarray, left: np.ndarray, right: np.ndarray, n: int) -> np.ndarray:
    """The number of n-grams that each of the sets ``left`` shares with each of the sets ``right``; set owner[k] has gram[k].

    For an n-gram that most of the ``n`` sets have, the sets without it are listed: two sets share it unless one is listed.
    """
    members = np.bincount(gram)
    often = 2 * members > n
    common = np.flatnonzero(often)
    lacks = np.ones((n, len(common)), bool)
    mine = often[gram]
    lacks[owner[mine], np.searchsorted(common, gram[mine])] = False
    lacking, which = np.nonzero(lacks)
    less = np.bincount(lacking, minlength=n)
    owner, gram = np.concatenate([owner[~mine], lacking]), np.concatenate([gram[~mine], common[which]])
    order = np.argsort(gram, kind="stable")
    owner, gram = owner[order], gram[order]
    both = (len(common) - less[left][:, None] - less[right][None, :]).astype(np.int32)

    length = np.bincount(gram, minlength=len(members))
    column = np.cumsum(length > SHORT_LIST) - 1
    long = length[gram] > SHORT_LIST
    listed, at = owner[long], column[gram[long]]
    for low in range(0, int(at[-1]) + 1 if len(at) else 0, GRAMS_PER_MATRIX):
        here = slice(*np.searchsorted(at, (low, low + GRAMS_PER_MATRIX)))
        has = np.zeros((n, min(GRAMS_PER_MATRIX, int(at[-1]) + 1 - low)), np.float32)
        has[listed[here], at[here] - low] = 1
        both += (has[left] @ has[right].T).astype(np.int32)

    row, position = np.full(n, -1), np.full(n, -1)
    row[left], position[right] = np.arange(len(left)), np.arange(len(right))
    owner, gram = owner[~long], gram[~long]
    size = length[gram]
    first = np.searchsorted(gram, gram)
    cuts = np.searchsorted(np.cumsum(size), np.arange(PAIRS, int(size.sum()) + PAIRS, PAIRS), side="left") + 1
    for low, high in zip([0, *cuts.tolist()], cuts.tolist(), strict=False):
        n_pairs = size[low:high]
        other = np.repeat(first[low:high] - np.cumsum(n_pairs) + n_pairs, n_pairs) + np.arange(n_pairs.sum())
        x, y = row[np.repeat(owner[low:high], n_pairs)], position[owner[other]]
        inside = (x >= 0) & (y >= 0)
        both += np.bincount(x[inside] * len(right) + y[inside], minlength=both.size).reshape(both.shape).astype(np.int32)
    return both


def _links_within(percent: int):
    """For a pair of blocks (or one block with itself): the documents that each set links with in the other block."""
    def run(rows: pa.Table) -> pa.Table:
        ids, block, size, copies = (rows.column(name).to_numpy() for name in ("set_id", "block", "size", "copies"))
        lists = rows.column("grams").combine_chunks()
        owner = np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy())
        _, gram = np.unique(lists.flatten().to_numpy(), return_inverse=True)
        left = np.flatnonzero(block == block.min())
        right = np.flatnonzero(block == block.max())
        both = _shared_grams(owner, gram, left, right, len(ids))
        linked = (100 + percent) * both.astype(np.int64) >= percent * (size[left][:, None] + size[right][None, :])
        linked &= ids[left][:, None] != ids[right][None, :]
        found = np.zeros(len(ids), np.int64)
        found[left] = linked @ copies[right]
        if block[left[0]] != block[right[0]]:
            found[right] = copies[left] @ linked
        return pa.table({"set_id": ids, "links": found})

    return run


def _link_counts(sets: DataFrame, groups: DataFrame, rule: Similarity) -> DataFrame:
    """(set_id, links): the documents of other sets that each set links with.

    ``groups`` has set_id, component and copies (the documents of a set). All pairs of a component's
    sets are compared once. A large component is dealt into blocks, so that no task holds all of it.
    """
    members = sets.select("set_id", "size", "grams").join(groups, "set_id")
    needed = F.ceil(F.greatest(F.count("*") / SETS_PER_BLOCK, F.sum("size") / GRAMS_PER_BLOCK)).cast("int")
    large = members.groupBy("component").agg(needed.alias("blocks")).filter("blocks > 1")
    dealt = members.join(F.broadcast(large), "component", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks").cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = dealt.select("component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "set_id", "size", "copies", "grams")
    return (pairs.groupBy("component", "low", "high").applyInArrow(_links_within(rule.percent), "set_id long, links long")
            .groupBy("set_id").agg(F.sum("links").alias("links")))


def _grouped(docs: DataFrame, rule: Similarity, key: str, text: str, keep: tuple[str, ...]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Rows with their set_id; the classes of rows with equal sets (set_id, lowest, copies, component); the sets that may link."""
    rows = stored(gram_sets(docs, rule, text, (key, *keep)), "documents")
    sets = _shared_sets(docs, rule, text, rows.agg(F.sum("n_shingles")).first()[0] or 0)
    known = connected_components(_connecting_links(sets, rule)).withColumnRenamed("node", "set_id")
    classes = rows.filter("set_id is not null").groupBy("set_id").agg(F.min(key).alias("lowest"), F.count("*").alias("copies"))
    return rows, stored(classes.join(known, "set_id", "left"), "classes"), sets


def near_duplicates(docs: DataFrame, rule: Similarity = Similarity(), key: str = "doc_id", text: str = "text",
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """(key, n_shingles, component_id, group_id, n_links) and columns ``keep`` for every row of ``docs``.

    component_id is the smallest key that links reach; group_id numbers the components themselves,
    also where keys repeat. n_links is the number of other rows that are similar enough to the row
    itself. Rows without words (null or blank text) link with nothing: their group_id is null and their
    component_id their own key. Null keys are ignored where a component has others. Rows with equal
    keys stay separate rows. An empty table gives no rows.
    """
    rows, classes, sets = _grouped(docs, rule, key, text, keep)
    links = _link_counts(sets, classes.filter("component is not null").select("set_id", "component", "copies"), rule)
    named = classes.withColumn("component", F.coalesce("component", "set_id"))
    least = named.groupBy("component").agg(F.min("lowest").alias("component_id"))
    ids = named.join(least, "component").join(links, "set_id", "left").select(
        "set_id", "component_id", F.col("component").alias("group_id"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return (rows.join(ids, "set_id", "left")
            .select(key, "n_shingles", F.when(F.col("set_id").isNull(), F.col(key)).otherwise(F.col("component_id")).alias("component_id"), "group_id",
                    F.coalesce("n_links", F.lit(0)).alias("n_links"), *keep))


def one_per_group(docs: DataFrame, rule: Similarity = Similarity(), key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each near-duplicate group, that with the smallest key; rows without words all stay.

    Of rows that repeat key and text, one stays.
    """
    wordy = F.coalesce(F.col(text).rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    rows = docs.filter(wordy).withColumn("_row", F.xxhash64(key, text))
    marked, classes, _ = _grouped(rows.select(key, text, "_row"), rule, key, text, ("_row",))
    groups = marked.join(classes.select("set_id", F.coalesce("component", "set_id").alias("group_id")), "set_id")
    first = groups.groupBy("group_id").agg(F.min(F.struct(key, "_row")).alias("first")).select("first._row")
    copies = Window.partitionBy("_row").orderBy("_row")
    kept = rows.join(first, "_row").withColumn("_copy", F.row_number().over(copies)).filter("_copy = 1")
    return kept.select(*docs.columns).unionByName(docs.filter(~wordy))
