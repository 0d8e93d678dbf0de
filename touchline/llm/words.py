"""Words of Arrow text columns as 64-bit hashes, found with whole-array arithmetic.

A block is a run of neighbouring texts of about ``BLOCK_BYTES`` bytes. Words are maximal runs of
non-separator bytes, with A-Z read as a-z unless case is kept; UTF-8 keeps every ASCII separator a single byte, so
byte runs and character runs are the same. Every separator set used here is ASCII.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (an invertible map)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _lower(byte: np.ndarray) -> np.ndarray:
    return np.where((byte >= 65) & (byte <= 90), byte + 32, byte)


_BYTE_CODES = mix((_lower(np.arange(256)).astype(np.uint64) + np.uint64(1)) * _ODD) | np.uint64(1)
_CASED_CODES = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _ODD) | np.uint64(1)

# True for bytes that belong to words.
NOT_BLANK = np.ones(256, dtype=bool)
NOT_BLANK[[0x20, *range(0x09, 0x0E)]] = False
LETTERS_DIGITS = np.zeros(256, dtype=bool)
LETTERS_DIGITS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_powers = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


def _power(kind: str, n: int) -> np.ndarray:
    """Powers 0..n-1 of an odd base ("up") or of its inverse modulo 2**64 ("down")."""
    if len(_powers[kind]) < n:
        base = 0xD6E8FEB86659FD93
        steps = np.full(n, base if kind == "up" else pow(base, -1, 1 << 64), dtype=np.uint64)
        steps[0] = 1
        _powers[kind] = np.multiply.accumulate(steps)
    return _powers[kind][:n]


@dataclass
class Block:
    """Texts ``first`` to ``last`` (exclusive) of a record batch: ``data[offsets[i]:offsets[i + 1]]`` each."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


@dataclass
class Words:
    """Words of a block: hash, first byte, end byte; text i has words ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks; a longer text is a block of its own. A null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + n + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1)
        last = min(last, n)
        yield Block(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def split_words(block: Block, in_word: np.ndarray, cased: bool = False) -> Words:
    """The words of every text of a block, equal words with equal hashes.

    A text longer than a few blocks is read in parts that end between words, so that little more than its words is held.
    """
    if len(block.data) <= 4 * BLOCK_BYTES:
        return _split(block.data, block.offsets, in_word, cased)
    found, first, n = [], 0, len(block.data)
    while first < n:
        last = min(n, first + BLOCK_BYTES)
        while last < n and in_word[block.data[last - 1]]:
            gap = np.flatnonzero(~in_word[block.data[last:last + BLOCK_BYTES]])
            last = last + int(gap[0]) + 1 if len(gap) else min(n, last + BLOCK_BYTES)
        edges = block.offsets[(block.offsets > first) & (block.offsets < last)] - first
        part = _split(block.data[first:last], np.array([0, *edges, last - first]), in_word, cased)
        found.append((part.hashes, part.starts + first, part.ends + first))
        first = last
    hashes, starts, ends = (np.concatenate(x) for x in zip(*found, strict=True))
    return Words(hashes, starts, ends, np.searchsorted(starts, block.offsets))


def _split(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray, cased: bool) -> Words:
    n = len(data)
    inside = np.zeros(n + 1, dtype=bool)
    inside[:n] = in_word[data]
    before = np.zeros(n + 1, dtype=bool)
    before[1:] = inside[:n]
    edge = offsets[:-1]
    starts_at = inside & ~before
    ends_at = before & ~inside
    starts_at[edge] = inside[edge]
    ends_at[edge] = before[edge]
    starts, ends = np.flatnonzero(starts_at), np.flatnonzero(ends_at)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum((_CASED_CODES if cased else _BYTE_CODES)[data] * _power("up", max(n, 1))[:n], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * _power("down", n + 1)[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` consecutive words (of the whole block: texts aren't kept apart)."""
    n = max(0, len(hashes) - size + 1)
    total = np.full(n, size, dtype=np.uint64)
    for k in range(size):
        total *= _ODD
        total += hashes[k:k + n]
    return mix(total)


def runs_inside(words: Words, size: int) -> np.ndarray:
    """Positions at which a run of ``size`` words lies inside one text."""
    left = np.repeat(words.bounds[1:], words.counts) - np.arange(len(words.hashes))
    return np.flatnonzero(left >= size)
