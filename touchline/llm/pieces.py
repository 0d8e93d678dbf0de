"""SentencePiece encoding with seeded merge dropout, and lossless decoding.

A merge-type (BPE) vocabulary joins neighbouring symbols in the order of its scores. Each candidate
merge that the agenda brings up is skipped if its keyed hash, of the seed, the text, the place in the
text and the candidate's number, is below the dropout rate. So one text gets other segmentations under
other seeds, always the same one under the same seed, and a word varies from place to place.

No piece of such a vocabulary runs across white space except runs of spaces, so a text is encoded
unit by unit (spaces and the word behind them). The hashes of all candidates of many units are computed
at once; the agenda then runs once for each different unit and set of skipped candidates among them, side
by side for all short units: each step takes the next candidate of every unit. Long texts are encoded in parts that end between units, so memory doesn't grow with a text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from hashlib import blake2b
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.llm.arrow import with_computed
from touchline.llm.words import mix

SPACE = "▁"
UNIT = re.compile(" *[^ \t\n]+| +|[\t\n]+")
WORD_END = re.compile("(?<=[^ \t\n])(?=[ \t\n])")
# Characters encoded at a time, about.
PART = 400_000
# Symbols of the longest unit whose skipped candidates fit in 64 bits. A unit of n symbols has fewer than 3n candidates.
SHORT = 21
# Units merged side by side; few enough for a processor's cache.
ROWS = 2_000
NO_MERGE = 2 ** 31 - 1
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Pieces:
    """A SentencePiece vocabulary with byte fallback."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.rank: dict[str, float] = {}
        self.ids: dict[str, int] = {}
        self.bytes = [b""] * len(model)
        self.byte_ids = [0] * 256
        for k in range(len(model)):
            piece = model.id_to_piece(k)
            if model.is_byte(k):
                self.byte_ids[int(piece[1:-1], 16)] = k
                self.bytes[k] = bytes([int(piece[1:-1], 16)])
            elif not (model.is_control(k) or model.is_unknown(k) or model.is_unused(k)):
                if re.search(f"[^{SPACE}]{SPACE}|[\t\n]", piece):
                    raise ValueError(f"{path}: the piece {piece!r} runs across white space")
                self.rank[piece], self.ids[piece] = -model.get_score(k), k
                self.bytes[k] = piece.replace(SPACE, " ").encode()
        self._tabulate()

    def _tabulate(self) -> None:
        """The merges as arrays: for each pair of symbols, the piece that they make and its place in the order of merging."""
        scores = {score: place for place, score in enumerate(sorted(set(self.rank.values())))}
        self.width = len(self.bytes)
        self.pairs, self.places, self.made = np.array(sorted(
            (self.ids[p[:k]] * self.width + self.ids[p[k:]], scores[score], self.ids[p])
            for p, score in self.rank.items() for k in range(1, len(p)) if p[:k] in self.ids and p[k:] in self.ids)).T.copy()
        self.symbol = np.full(0x110000, -1, np.int32)  # of characters; -1 for those that only their bytes can write
        for piece, k in self.ids.items():
            if len(piece) == 1:
                self.symbol[ord(piece)] = k
        self.symbol[ord(" ")], self.symbol[ord(SPACE)] = self.symbol[ord(SPACE)], -1

    def _place(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """When two symbols merge, NO_MERGE if never."""
        key = left.astype(np.int64) * self.width + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[at] == key) & (left >= 0) & (right >= 0), self.places[at], NO_MERGE)

    def _side_by_side(self, symbols: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``segment`` for many units of known characters, a row of symbols each (-1 behind the last).

        Gives all piece ids, their number for each unit, and how many candidates came up for each.
        """
        n, size = symbols.shape
        symbols = np.hstack([symbols, np.full((n, 2), -1, symbols.dtype)])  # nothing behind the end, and in front
        after, before = np.tile(np.arange(1, size + 3, dtype=np.int32), (n, 1)), np.tile(np.arange(-1, size + 1, dtype=np.int32), (n, 1))
        after[:, size:] = size
        before[:, 0] = size + 1
        agenda = np.full((n, size + 2), NO_MERGE, np.int32)
        agenda[:, :size] = self._place(symbols[:, :size], symbols[:, 1:size + 1])
        met, row = np.zeros(n, np.int64), np.arange(n)
        while len(row):
            at = agenda[row].argmin(axis=1)
            going = agenda[row, at] < NO_MERGE
            row, at = row[going], at[going]
            skip = (bits[row] >> met[row].astype(np.uint64) & np.uint64(1)).astype(bool)
            met[row] += 1
            agenda[row[skip], at[skip]] = NO_MERGE
            r, i = row[~skip], at[~skip]
            j = after[r, i]
            k, h = after[r, j], before[r, i]
            pair = np.searchsorted(self.pairs, symbols[r, i].astype(np.int64) * self.width + symbols[r, j])
            symbols[r, i], symbols[r, j] = self.made[pair], -1
            after[r, i], before[r, k] = k, i
            agenda[r, j] = NO_MERGE
            agenda[r, i] = self._place(symbols[r, i], symbols[r, k])
            agenda[r, h] = self._place(symbols[r, h], symbols[r, i])
        kept = symbols >= 0
        return symbols[kept], kept.sum(axis=1), met

    def segments(self, units: list[str], bits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``segment`` for many units with the candidates ``bits`` to skip: all piece ids, their numbers and the candidates met."""
        size = np.fromiter(map(len, units), np.int64, len(units))
        code = self.symbol[np.frombuffer("".join(units).encode("utf-32-le", "surrogatepass"), np.uint32)]
        begin = np.cumsum(size) - size
        plain = (size <= SHORT) & (np.add.reduceat(code < 0, begin) == 0) if len(units) else np.zeros(0, bool)
        counts, met, flat, owner = np.zeros(len(units), np.int64), np.zeros(len(units), np.int64), [], []
        order = np.flatnonzero(plain)
        order = order[np.argsort(size[order], kind="stable")]
        for first in range(0, len(order), ROWS):
            rows = order[first:first + ROWS]
            columns = np.arange(size[rows[-1]])
            inside = columns < size[rows][:, None]
            symbols = np.where(inside, code[np.minimum(begin[rows][:, None] + columns, len(code) - 1)], -1)
            found, counts[rows], met[rows] = self._side_by_side(symbols, bits[rows])
            flat.append(found)
            owner.append(np.repeat(rows, counts[rows]))
        for k in np.flatnonzero(~plain).tolist():
            ids, met[k] = self.segment(units[k], int(bits[k]))
            counts[k] = len(ids)
            flat.append(np.array(ids, np.int32))
            owner.append(np.full(len(ids), k))
        if not flat:
            return np.zeros(0, np.int32), counts, met
        return np.concatenate(flat)[np.argsort(np.concatenate(owner), kind="stable")], counts, met

    def segment(self, unit: str, skipped: int = 0) -> tuple[list[int], int]:
        """The piece ids of one unit, and how many candidate merges came up. ``skipped`` has a bit for each to skip."""
        symbols = [SPACE if c == " " else "" if c == SPACE else c for c in unit]  # a literal SPACE goes by its bytes
        size, rank = len(symbols), self.rank
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        agenda = [(r, i, len(a), len(b)) for i, (a, b) in enumerate(zip(symbols, symbols[1:], strict=False)) if a and b and (r := rank.get(a + b)) is not None]
        heapify(agenda)
        met = 0
        while agenda:
            _, i, left, right = heappop(agenda)
            j = after[i]
            if j >= size or len(symbols[i]) != left or len(symbols[j]) != right or not left:
                continue  # one of the two has merged since
            met += 1
            if skipped and skipped >> (met - 1) & 1:
                continue
            symbols[i] += symbols[j]
            symbols[j] = ""
            after[i] = k = after[j]
            if k < size:
                before[k] = i
                if symbols[k] and (r := rank.get(symbols[i] + symbols[k])) is not None:
                    heappush(agenda, (r, i, left + right, len(symbols[k])))
            if (h := before[i]) >= 0 and symbols[h] and (r := rank.get(symbols[h] + symbols[i])) is not None:
                heappush(agenda, (r, h, len(symbols[h]), left + right))
        out, i = [], 0
        while i < size:
            if symbols[i] in self.ids:
                out.append(self.ids[symbols[i]])
            else:
                out += [self.byte_ids[b] for b in (symbols[i] or SPACE).encode()]
            i = after[i]
        return out, met

    def encode_parts(self, parts: list[tuple[int, str]], dropout: float) -> list[np.ndarray]:
        """The ids of each (key, part of a text); the key decides on dropout."""
        lists = [UNIT.findall(part) for _, part in parts]
        counts = np.array([len(units) for units in lists])
        codes = {unit: k for k, unit in enumerate(dict.fromkeys(u for units in lists for u in units))}
        unit = np.fromiter((codes[u] for units in lists for u in units), np.int64, counts.sum())
        names, chosen = list(codes), unit
        flat, lengths, met = self.segments(names, np.zeros(len(names), np.uint64))
        if dropout and len(unit):
            size = np.array(list(map(len, names)))
            candidates = (3 * size)[unit]
            first = np.cumsum(candidates) - candidates
            of_part = np.repeat(np.array([key for key, _ in parts], np.uint64), counts)
            begin = np.repeat(first[np.minimum(np.cumsum(counts) - counts, len(first) - 1)], counts)
            limit = np.uint64(min(dropout * 2.0 ** 64, 2.0 ** 64 - 2048))
            base = of_part + (first - begin).astype(np.uint64) * _STEP

            def skips(at: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
                """(unit, candidate) of the skipped ones among the first n[k] candidates of the units at[k]."""
                which = np.repeat(np.arange(len(at)), n)
                number = np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n)
                low = mix(base[at][which] + number.astype(np.uint64) * _STEP) < limit
                return which[low], number[low]

            hit = np.unique(skips(np.arange(len(unit)), met[unit])[0])  # all others merge as without dropout
            long = size[unit[hit]] > SHORT
            short = hit[~long]
            bits = np.zeros(len(short), np.uint64)
            which, number = skips(short, candidates[short])
            np.bitwise_or.at(bits, which, np.uint64(1) << number.astype(np.uint64))
            # Most units meet few candidates more than without dropout, so the first bits decide.
            seen = np.minimum(met[unit[short]] + 2, 63)
            early = bits & ((np.uint64(1) << seen.astype(np.uint64)) - np.uint64(1))
            kinds, kind = np.unique(np.stack([unit[short].astype(np.uint64), early]), axis=1, return_inverse=True)
            some = self.segments([names[k] for k in kinds[0].tolist()], kinds[1])
            rest = np.flatnonzero(some[2][kind] > seen)
            more = self.segments([names[k] for k in unit[short[rest]].tolist()], bits[rest])
            chosen = unit.copy()
            chosen[short] = len(names) + kind
            chosen[short[rest]] = len(names) + len(some[1]) + np.arange(len(rest))
            chosen[hit[long]] = len(names) + len(some[1]) + len(rest) + np.arange(long.sum())
            last = []
            for at in hit[long].tolist():
                flags = np.zeros(candidates[at], bool)
                flags[skips(np.array([at]), candidates[at:at + 1])[1]] = True
                last.append(self.segment(names[unit[at]], int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little"))[0])
            flat = np.concatenate([flat, some[0], more[0], *(np.array(ids, np.int32) for ids in last)])
            lengths = np.concatenate([lengths, some[1], more[1], np.array([len(ids) for ids in last], np.int64)])
        n = lengths[chosen]
        source = np.repeat((np.cumsum(lengths) - lengths)[chosen] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        ends = np.concatenate([[0], np.cumsum(n)])[np.concatenate([[0], np.cumsum(counts)])]
        ids = flat[source]
        return [ids[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]

    def encode(self, texts: list[str], seed: int = 0, dropout: float = 0.0) -> pa.Array:
        """The ids of every text, as lists."""
        found: list[np.ndarray] = []
        lengths = np.zeros(len(texts), np.int64)
        held, owners, size = [], [], 0

        def flush() -> None:
            ids = self.encode_parts(held, dropout)
            np.add.at(lengths, owners, [len(x) for x in ids])
            found.extend(ids)
            held.clear()
            owners.clear()

        for k, text in enumerate(texts):
            key = int.from_bytes(blake2b(text.encode(), digest_size=8, key=seed.to_bytes(8, "little")).digest(), "little")
            for part in _parts(" " + text if text else ""):
                held.append((key, part))
                owners.append(k)
                key = (key * 6364136223846793005 + 1442695040888963407) % (1 << 64)  # another one for the next part
                size += len(part)
                if size >= PART:
                    flush()
                    size = 0
        if held:
            flush()
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *found])))

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes.__getitem__, ids))[1:].decode()


def _parts(text: str) -> Iterator[str]:
    """A text in parts of about PART characters that end behind a word."""
    first = 0
    while first < len(text):
        end = WORD_END.search(text, first + PART)
        last = end.start() if end else len(text)
        yield text[first:last]
        first = last


_models: dict[str, Pieces] = {}


def _model(path: str) -> Pieces:
    if path not in _models:
        _models[path] = Pieces(path)
    return _models[path]


def _path(model: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], model)


def encode_pieces(docs: DataFrame, model: str, seed: int = 0, dropout: float = 0.1, folder: str | None = None,
                  text: str = "text", into: str = "pieces", proof: str | None = None) -> DataFrame:
    """``docs`` with the piece ids of ``text`` in the array column ``into`` (replacing one of that name).

    ``model`` is a SentencePiece file of merge type with byte fallback and no normalisation, in
    ``folder`` or else in the folder that each executor's TOKENIZER_DIR names. ``dropout`` 0 gives the
    library's own segmentation. A word's segmentation differs from place to place. Null and empty texts have no pieces.
    With ``proof``, a boolean column of this name says whether the pieces, decoded again, give the text.
    """
    def compute():
        pieces = _model(_path(model, folder))

        def run(column: pa.Array) -> list:
            texts = [x or "" for x in column.to_pylist()]
            found = pieces.encode(texts, seed, dropout)
            if not proof:
                return [found]
            ids, ends = found.flatten().to_numpy().tolist(), found.offsets.to_pylist()
            return [found, pa.array([pieces.decode(ids[a:b]) == x for a, b, x in zip(ends, ends[1:], texts, strict=False)], pa.bool_())]
        return run

    return with_computed(docs, text, {into: "array<int>", **({proof: "boolean"} if proof else {})}, compute)


def decode_pieces(rows: DataFrame, model: str, folder: str | None = None, pieces: str = "pieces", into: str = "text") -> DataFrame:
    """``rows`` with the text of the array column ``pieces`` in ``into``: exactly the text that was encoded.

    No pieces or a null array give an empty text.
    """
    def compute():
        table = _model(_path(model, folder))
        return lambda ids: [pa.array([table.decode(x or []) for x in ids.to_pylist()], pa.string())]

    return with_computed(rows, pieces, {into: "string"}, compute)
