"""Benchmark passages in documents: exact containment of item-sized word windows.

A prefix-filtered set join. Every benchmark window must occur whole, so one of its shingles is
enough as its prefix: the rarest, by its count over all documents. Document shingles are looked up
among those few prefix shingles; a hit fixes where the window would begin, the document's ends bound
it (position and length), and the window's words are then compared by hash.

Benchmark windows are taken in blocks of bounded size. Each block is one pass over the documents,
and all passes run in one stage without a shuffle, so a text is read once however many there are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.words import LETTERS_DIGITS, Block, blocks, mix, run_hashes, split_words

WINDOW = 13
SHINGLE = 3
# Benchmark texts of one block together have at most this many characters, or are a single text.
BLOCK_CHARS = 8_000_000

_SLOTS = 1 << 20


class Lookup:
    """Finds 64-bit values in a fixed sorted set; a bit table first sorts out nearly all others."""

    def __init__(self, values: np.ndarray):
        self.values = np.unique(values)
        self.seen = np.zeros(_SLOTS, bool)
        self.seen[self.values & np.uint64(_SLOTS - 1)] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``values`` of members, and their ranks in the set."""
        at = np.flatnonzero(self.seen[values & np.uint64(_SLOTS - 1)])
        if not len(at) or not len(self.values):
            return at[:0], at[:0]
        rank = np.minimum(np.searchsorted(self.values, values[at]), len(self.values) - 1)
        hit = self.values[rank] == values[at]
        return at[hit], rank[hit]


def _windows(texts: list[str]) -> list[tuple[int, int, np.ndarray]]:
    """(item, length, word hashes) of every window of the items."""
    found = []
    for block in blocks(pa.array(texts, pa.large_string()), 1 << 40):
        words = split_words(block, LETTERS_DIGITS)
        for item, (begin, end) in enumerate(zip(words.bounds[:-1], words.bounds[1:], strict=True)):
            size = min(WINDOW, end - begin)
            found += [(item, size, words.hashes[k:k + size]) for k in range(begin, end - size + 1) if size]
    return found


def _shingles(hashes: np.ndarray) -> np.ndarray:
    return run_hashes(hashes, min(SHINGLE, len(hashes)))


def _counts(docs: DataFrame, text: str, shingles: Lookup, sizes: list[int]) -> np.ndarray:
    """How often each of the shingles occurs in all documents."""
    def run(batches):
        total = np.zeros(len(shingles.values), np.int64)
        for batch in batches:
            for block in blocks(batch.column(0)):
                words = split_words(block, LETTERS_DIGITS)
                for size in sizes:
                    total += np.bincount(shingles.find(run_hashes(words.hashes, size))[1], minlength=len(total))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["rank", "n"])

    out = np.zeros(len(shingles.values), np.int64)
    for rank, n in docs.select(text).mapInArrow(run, "rank long, n long").groupBy("rank").agg(F.sum("n")).collect():
        out[rank] = n
    return out


class _Items:
    """The windows of one block of benchmark items, found by their rarest shingle."""

    def __init__(self, docs: DataFrame, text: str, items: list[tuple[str, str]]):
        self.names = [name for name, _ in items]
        windows = _windows([x for _, x in items])
        shingles = [_shingles(w) for _, _, w in windows]
        self.sizes = sorted({min(SHINGLE, size) for _, size, _ in windows})
        known = Lookup(np.concatenate(shingles) if shingles else np.zeros(0, np.uint64))
        counts = _counts(docs, text, known, self.sizes) if windows else np.zeros(0, np.int64)
        rows = []
        for (item, size, words), s in zip(windows, shingles, strict=True):
            place = int(np.argmin(counts[np.searchsorted(known.values, s)]))
            rows.append((s[place], run_hashes(words, size)[0], place, size, item))
        rows.sort()
        kinds = (np.uint64, np.uint64, np.int64, np.int64, np.int64)
        self.prefix, self.whole, self.place, self.size, self.item = (np.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds))
        self.lookup = Lookup(self.prefix)
        self.first = np.append(np.searchsorted(self.prefix, self.lookup.values), len(self.prefix))

    def mark(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Words per text, and for every occurrence: text, first word in the text, length, item."""
        words = split_words(block, LETTERS_DIGITS)
        found = [np.zeros((4, 0), np.int64)]
        for size in self.sizes:
            at, rank = self.lookup.find(run_hashes(words.hashes, size))
            many = self.first[rank + 1] - self.first[rank]
            at = np.repeat(at, many)
            row = np.repeat(self.first[rank] - np.cumsum(many) + many, many) + np.arange(len(at))
            right = np.minimum(SHINGLE, self.size[row]) == size
            at, row = at[right], row[right]
            text = np.searchsorted(words.bounds, at, side="right") - 1
            start = at - self.place[row]
            fits = (start >= words.bounds[text]) & (start + self.size[row] <= words.bounds[text + 1])
            start, row, text = start[fits], row[fits], text[fits]
            for length in np.unique(self.size[row]):
                mine = self.size[row] == length
                begin = start[mine]
                whole = np.full(len(begin), length, np.uint64)
                for k in range(length):
                    whole = whole * np.uint64(0x9E3779B97F4A7C15) + words.hashes[begin + k]
                same = mix(whole) == self.whole[row[mine]]
                found.append(np.stack([text[mine][same], begin[same] - words.bounds[text[mine][same]], np.full(same.sum(), length), self.item[row[mine][same]]]))
        return words.counts, *np.concatenate(found, axis=1)


def _pass(items: _Items, columns: list[str]):
    """One pass: adds the block's occurrences to the columns n_words, hits and items."""
    def run(batches):
        for batch in batches:
            n_words, hits, names = [], [], []
            for block in blocks(batch.column("_text")):
                counts, text, start, size, item = items.mark(block)
                n_words += counts.tolist()
                order = np.argsort(text, kind="stable")
                cuts = np.searchsorted(text[order], np.arange(len(counts) + 1))
                for k in range(len(counts)):
                    mine = order[cuts[k]:cuts[k + 1]]
                    spans = np.unique(np.stack([start[mine], start[mine] + size[mine]], axis=1), axis=0) if len(mine) else mine
                    hits.append(spans.ravel())
                    names.append(sorted({items.names[i] for i in item[mine]}))
            old = {name: batch.column(name).to_pylist() for name in ("hits", "items")}
            hits = [np.concatenate([a, b]).astype(np.int64) if len(b) else a for a, b in zip(old["hits"], hits, strict=True)]
            names = [sorted({*a, *b}) for a, b in zip(old["items"], names, strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(n_words, pa.int64()),
                                              pa.array(hits, pa.list_(pa.int64())), pa.array(names, pa.list_(pa.string()))],
                                             [*columns, "n_words", "hits", "items"])
    return run


def _covered(batches):
    """n_hit: the words inside any of a text's hits."""
    for batch in batches:
        total = []
        for spans in batch.column("hits").to_pylist():
            end = n = 0
            for begin, stop in sorted(zip(spans[::2], spans[1::2], strict=True)):
                n += max(0, stop - max(begin, end))
                end = max(end, stop)
            total.append(n)
        at = batch.schema.get_field_index("hits")
        yield batch.set_column(at, "n_hit", pa.array(total, pa.int64()))


def benchmark_blocks(benchmark: DataFrame, item: str = "item_id", text: str = "text"):
    """The benchmark's (item, text) pairs as lists of bounded size, streamed from Spark."""
    held, size = [], 0
    for row in benchmark.filter(F.length(text) > 0).select(F.col(item).cast("string"), text).distinct().toLocalIterator():
        held.append((row[0] if row[0] is not None else "", row[1]))
        size += len(row[1])
        if size >= BLOCK_CHARS:
            yield held
            held, size = [], 0
    yield held


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with _n_words, _n_hit (words inside any occurrence of a window) and _items (sorted item ids).

    A window is 13 consecutive words of an item; a shorter item is one window, an item without words
    none. Null texts have no words. Items with equal ids count once; a null id reads as an empty one.
    Without benchmark rows nothing is hit. Columns of ``docs`` with any other names stay as they are.
    """
    own = docs.columns
    codes = [f"_{k}" for k in range(len(own))]
    rows = docs.select(*(F.col(f"`{c}`").alias(x) for c, x in zip(own, codes, strict=True)), F.col(f"`{text}`").alias("_text"),
                       F.lit(0).cast("long").alias("n_words"), F.array().cast("array<long>").alias("hits"), F.array().cast("array<string>").alias("items"))
    for block in benchmark_blocks(benchmark):
        rows = rows.mapInArrow(_pass(_Items(docs, text, block), [*codes, "_text"]), rows.schema)
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.drop("_text").schema.fields).replace("hits array<bigint>", "n_hit long")
    rows = rows.drop("_text").mapInArrow(_covered, kinds)
    return rows.select(*(F.col(x).alias(c) for c, x in zip(own, codes, strict=True)),
                       F.col("n_words").alias("_n_words"), F.col("n_hit").alias("_n_hit"), F.col("items").alias("_items"))


def contaminated() -> Column:
    """True for ``benchmark_hits`` rows of which a twentieth of the words or more is benchmark text."""
    return (F.col("_n_hit") > 0) & (20 * F.col("_n_hit") >= F.col("_n_words"))
