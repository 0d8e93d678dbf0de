"""Periodic runs in texts: stretches of words that repeat with a fixed period, at least three times over.

A run of period q holds equal words q places apart. It therefore covers neighbouring points of the grid
0, q, 2q, ... on which words are equal too, and all periods' grids together have only n log n points.
From each such pair of points, the run reaches as far as the texts behind and before them agree. These
common extensions are looked up: every difference of positions is that of two positions of a small
difference cover, so only the suffixes at covered positions are sorted; after comparing a few words two
positions are both covered, and the rest of their extension is the least common prefix between their
places in sorted order, which a sparse table of minima gives at once.

Every text is searched whole, and texts are handled in blocks inside Arrow batches.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrow import with_computed
from touchline.llm.words import NOT_BLANK, blocks, split_words

SHORTEST = 24
REPEATS = 3
# Every number modulo CYCLE is the difference of two members of COVER.
CYCLE = 13
COVER = (0, 1, 3, 9)
RUN = "struct<start: long, length: long, period: long>"

_covered = np.isin(np.arange(CYCLE), COVER)
# By two remainders: how many words on both positions are covered.
_AHEAD = np.array([[next(h for h in range(CYCLE) if _covered[(a + h) % CYCLE] and _covered[(b + h) % CYCLE]) for b in range(CYCLE)] for a in range(CYCLE)])


class Extensions:
    """How far a sequence agrees with itself from any two positions on."""

    def __init__(self, words: np.ndarray):
        kinds, codes = np.unique(words, return_inverse=True)
        self.words = np.concatenate([codes, np.full(2 * CYCLE, -1)])
        places = np.arange(len(words))
        sample = places[_covered[places % CYCLE]]
        self.index = np.full(len(words) + 2 * CYCLE, -1)
        self.index[sample] = np.arange(len(sample))
        levels = [self._ranked_cycles(sample, int(len(kinds) + 1).bit_length())]
        while levels[-1].max(initial=-1) + 1 < len(sample):
            rank, step = levels[-1], CYCLE << (len(levels) - 1)
            _, joined = np.unique(rank * (len(sample) + 1) + self._rank_at(rank, sample + step) + 1, return_inverse=True)
            levels.append(joined)
        self.rank = levels[-1]
        order = np.argsort(self.rank)
        a, b = sample[order[:-1]], sample[order[1:]]
        common = np.zeros(len(a), np.int32)
        for level in range(len(levels) - 2, -1, -1):
            x = self._rank_at(levels[level], a + common)
            common += np.where((x >= 0) & (x == self._rank_at(levels[level], b + common)), CYCLE << level, 0).astype(np.int32)
        common += self._direct(a + common, b + common, np.full(len(a), CYCLE)).astype(np.int32)
        self.least = [common]
        while 2 << (len(self.least) - 1) <= len(common):
            last, step = self.least[-1], 1 << (len(self.least) - 1)
            self.least.append(np.minimum(last[:-step], last[step:]))

    def _ranked_cycles(self, sample: np.ndarray, bits: int) -> np.ndarray:
        """The rank of the CYCLE words at each sampled position among all of these."""
        each = 62 // bits
        keys = []
        for first in range(0, CYCLE, each):
            key = np.zeros(len(sample), np.int64)
            for k in range(first, min(CYCLE, first + each)):
                key = (key << bits) + self.words[sample + k] + 1
            keys.append(key)
        order = np.lexsort(keys[::-1])
        new = np.zeros(len(sample), bool)
        for key in keys:
            new[1:] |= key[order[1:]] != key[order[:-1]]
        rank = np.empty(len(sample), np.int64)
        rank[order] = np.cumsum(new)
        return rank

    def _rank_at(self, rank: np.ndarray, places: np.ndarray) -> np.ndarray:
        """The rank of sampled positions, -1 beyond the end."""
        at = self.index[np.minimum(places, len(self.index) - 1)]
        return np.where(at >= 0, rank[at], -1)

    def _direct(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many words agree from a and b on, up to ``limit`` (CYCLE at most)."""
        found, going = np.zeros(len(a), np.int64), np.ones(len(a), bool)
        for k in range(int(limit.max(initial=0))):
            going &= (k < limit) & (self.words[a + k] == self.words[b + k])
            found += going
        return found

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The number of words that agree from a[k] and b[k] on; a and b differ."""
        ahead = _AHEAD[a % CYCLE, b % CYCLE]
        found = self._direct(a, b, ahead)
        on = np.flatnonzero((found == ahead) & (np.maximum(a, b) + ahead < len(self.words) - 2 * CYCLE))
        x, y = (self.rank[self.index[v[on] + ahead[on]]] for v in (a, b))
        low, high = np.minimum(x, y), np.maximum(x, y)
        level = np.frexp((high - low).astype(float))[1] - 1
        for k in np.unique(level):
            here = level == k
            found[on[here]] += np.minimum(self.least[k][low[here]], self.least[k][high[here] - (1 << k)])
        return found


def _grid_points(words: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """(position, period) of the grid points with as many equal neighbours as a run of the period has at least."""
    places, periods = [], []
    for period in range(1, longest // REPEATS + 1):
        grid = words[::period]
        same = grid[1:] == grid[:-1]
        points = (max(SHORTEST, REPEATS * period) - period) // period
        for _ in range(points - 1):
            same = same[1:] & same[:len(same) - 1]
            if not same.any():
                break
        else:
            found = np.flatnonzero(same)
            places.append(found * period)
            periods.append(np.full(len(found), period))
    return (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (places, periods))


def find_runs(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, start, length, period) of the runs of all texts, by text, start and period.

    Text i has the word codes ``words[bounds[i]:bounds[i + 1]]``; codes below the number of texts aren't used by words.
    """
    counts = np.diff(bounds)
    text_of = np.repeat(np.arange(len(counts)), counts + 1)
    begins = bounds[:-1] + np.arange(len(counts))
    ended = np.empty(len(words) + len(counts), words.dtype)  # each text with an end of its own, so that no run leaves it
    ends = begins + counts
    inside = np.ones(len(ended), bool)
    inside[ends] = False
    ended[ends], ended[inside] = np.arange(len(counts)), words
    place, period = _grid_points(ended, int(counts.max(initial=0)))
    within = text_of[place] == text_of[place + period]
    place, period = place[within], period[within]
    if not len(place):
        return (np.zeros(0, np.int64),) * 4
    some = np.unique(text_of[place])  # extensions are needed in these texts only
    part = np.isin(text_of, some)
    moved = np.cumsum(part) - 1
    ended, place = ended[part], moved[place]
    begins = moved[begins]
    n = len(ended)
    ahead = Extensions(ended)(place, place + period)
    back = np.zeros(len(place), np.int64)
    later = place > 0
    back[later] = Extensions(ended[::-1])(n - place[later], n - place[later] - period[later])
    start, length = place - back, period + ahead + back
    long = length >= np.maximum(SHORTEST, REPEATS * period)
    start, length, period = start[long], length[long], period[long]
    order = np.lexsort((period, length, start))  # multiples of a period find the same run again
    start, length, period = start[order], length[order], period[order]
    first = np.ones(len(start), bool)
    first[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, period = start[first], length[first], period[first]
    order = np.lexsort((period, start))
    start, length, period = start[order], length[order], period[order]
    text = text_of[part][start]
    return text, start - begins[text], length, period


def _collapsed(text: bytes, starts: list[int], lengths: list[int], periods: list[int]) -> bytes:
    """The text's words, one space apart, with one period of each run."""
    words = text.split()
    if starts:
        kept = np.ones(len(words), bool)
        for start, length, period in zip(starts, lengths, periods, strict=True):
            kept[start + period:start + length] = False
        words = [words[k] for k in np.flatnonzero(kept).tolist()]
    return b" ".join(words)


def _searched(texts: pa.Array) -> list[pa.Array]:
    raw = texts.cast(pa.large_string()).fill_null("").cast(pa.large_binary())
    sizes, found, collapsed = [], [], []
    for block in blocks(texts):
        words = split_words(block, NOT_BLANK, cased=True)
        text, *run = find_runs(words.hashes, words.bounds)
        cuts = np.searchsorted(text, np.arange(block.last - block.first + 1)).tolist()
        lists = [x.tolist() for x in run]
        collapsed += [_collapsed(raw[block.first + k].as_py(), *(x[a:b] for x in lists)) for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
        sizes += [words.counts, np.diff(cuts)]
        found.append(run)
    offsets = np.concatenate([[0], *sizes[1::2]]).cumsum()
    parts = [pa.array(np.concatenate([run[k] for run in found] or [np.zeros(0, np.int64)]).astype(np.int64)) for k in range(3)]
    runs = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(parts, ["start", "length", "period"]))
    return [pa.array(np.concatenate([np.zeros(0, np.int64), *sizes[::2]]), pa.int64()), runs, pa.array(collapsed, pa.binary()).cast(pa.string())]


def with_runs(docs: DataFrame, text: str = "text", runs: str = "runs", collapsed: str = "collapsed", n_words: str = "n_words") -> DataFrame:
    """``docs`` with the periodic runs of ``text``, the text without their repetitions, and its number of words.

    Words lie between white space. A run is a stretch of at least 24 words and three periods that can't be extended,
    given by its first word (from 0), its length and its smallest period; runs are sorted by start and period.
    The collapsed text keeps one period of each run and has one space between words. Null and empty texts have no
    words and no runs. Columns of these names are replaced; all others stay.
    """
    return with_computed(docs, text, {n_words: "long", runs: f"array<{RUN}>", collapsed: "string"}, lambda: _searched)


def strongest(runs: Column) -> Column:
    """The run with the most repetitions, the first of several; null without runs."""
    better = lambda best, run: F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)
    return F.aggregate(runs, F.lit(None).cast(RUN), better)
