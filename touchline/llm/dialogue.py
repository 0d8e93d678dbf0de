"""Cheapest repair of conversations into alternating turns, by a parallel Viterbi search.

A repaired conversation is empty, or a user's and an assistant's turn again and again, with a system turn
in front if there is one. Every turn is kept, given the other role or deleted, and empty turns are
inserted, at the least cost. What the rest of a conversation costs, by the state in which it is
entered, follows backwards from its end.

Turns are sorted over all tasks, so a long conversation lies in several chunks. Each chunk starts as if
the conversation ended behind it. Where it doesn't, the chunk is searched again from the costs that the
chunk behind it found, until these differ from the ones used before by a constant only: then no choice changes any more,
which takes a pass or two, since a few turns wipe out where a search began. The edits are
read off forwards, from the state in which the chunk before leaves a conversation.

Only turn numbers, roles and faults take part in the search. Texts move once, to be written behind the
edits of their turns.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cache
from hashlib import sha256
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.store import stored

BLANKS = " \t\n\x0b\x0c\r"
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
# States: nothing yet, after the system's, a user's or an assistant's turn. A conversation may end in the first and the last.
FOLLOWS = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
NEXT_ROLE = ("user", "user", "assistant", "user")
NEXT_STATE = (2, 2, 3, 2)
# Texts of one turn number and role are taken in the order of their first characters, then of a hash.
HEAD = 40
PLACE = ("key", "turn", "role", "head", "hash", "other_hash")
SENT = ("key", "turn", "role", "text", "copies", "initial", "blank", "unusable", "truncated", "edits", "closing")
ROWS = 5000


def _relaxed(costs: list[float]) -> tuple[float, ...]:
    """Costs by state, once inserted turns may come first; 0 for the cheapest."""
    for _ in range(2):
        costs = [min(cost, INSERT + costs[NEXT_STATE[state]]) for state, cost in enumerate(costs)]
    return tuple(cost - min(costs) for cost in costs)


AT_END = _relaxed([0, inf, inf, 0])


@cache
def _step(after: tuple[float, ...], initial: str, unusable: bool, truncated: bool) -> tuple[tuple[float, ...], tuple[tuple[str, int], ...]]:
    """Before a turn: the costs by state and, by state, the edits up to this turn and the state behind it.

    ``after``: the costs behind the turn. Of equally cheap edits the least letters win: D, I, K, R.
    """
    def choices(state: int):
        yield DELETE + after[state], "D", state
        if not unusable:
            if state in FOLLOWS.get(initial, ()):
                yield TRUNCATED * truncated + after[FOLLOWS[initial][state]], "K", FOLLOWS[initial][state]
            yield REROLE + TRUNCATED * truncated + after[NEXT_STATE[state]], "R", NEXT_STATE[state]

    best = [min(choices(state)) for state in range(4)]
    costs = [cost for cost, _, _ in best]
    for _ in range(2):
        costs = [min(cost, INSERT + costs[NEXT_STATE[state]]) for state, cost in enumerate(costs)]

    def edits(state: int) -> tuple[str, int]:
        cost, letter, behind = best[state]
        insert = INSERT + costs[NEXT_STATE[state]] == costs[state]
        if cost > costs[state] or (insert and letter > "I"):
            letters, behind = edits(NEXT_STATE[state])
            return "I" + letters, behind
        return letter, behind

    return tuple(cost - min(costs) for cost in costs), tuple(map(edits, range(4)))


def _searched(turns: list[tuple[str, bool, bool]], after: tuple[float, ...]):
    """The costs before the first of ``turns`` (initial, unusable, truncated), and the edits by state of every turn."""
    moves = []
    for turn in reversed(turns):
        after, edits = _step(after, *turn)
        moves.append(edits)
    return after, moves[::-1]


def _walked(moves, state: int) -> tuple[list[str], int]:
    letters = []
    for edits in moves:
        found, state = edits[state]
        letters.append(found)
    return letters, state


def _whole_groups(batches, group):
    """The rows of ``batches`` in tables that don't cut a run of rows with equal ``group(batch)``, with these values."""
    held, before = [], []
    for batch in batches:
        groups = group(batch)
        last = len(groups)
        while last and groups[last - 1] == groups[-1]:
            last -= 1
        if before and (last or before[-1] != groups[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, last)]), before + groups[:last]
            held, before = [], []
        elif last:
            yield pa.Table.from_batches([batch.slice(0, last)]), groups[:last]
        held.append(batch.slice(last))
        before += groups[last:]
    if before:
        yield pa.Table.from_batches(held), before


def _with_edits(turns: DataFrame, known: dict) -> DataFrame:
    """``turns``, sorted by key and position, with their edits; the first row of each piece also has costs and exits.

    A piece is what one chunk holds of a conversation. ``known`` has, by key and chunk, those that aren't whole
    conversations, at most two for each chunk: the costs behind the piece, whether it is the last, the state before it.
    costs: by state, what the rest costs from the piece on; exits: in which state the piece ends.
    """
    kinds = {**dict(turns.dtypes), "edits": "string", "closing": "string", "costs": "array<int>", "exits": "array<int>"}
    own = turns.columns

    def piece(batch: pa.RecordBatch) -> list[tuple]:
        return list(zip(batch.column("key").to_pylist(), (at >> 33 for at in batch.column("at").to_pylist()), strict=True))

    def run(batches):
        for rows, places in _whole_groups((b for b in batches if len(b)), piece):
            faults = list(zip(*(rows.column(name).to_pylist() for name in ("initial", "unusable", "truncated")), strict=True))
            letters, closing, costs, exits = [], [None] * len(rows), [None] * len(rows), [None] * len(rows)
            first = 0
            while first < len(rows):
                end = first + 1
                while end < len(rows) and places[end] == places[first]:
                    end += 1
                after, last, state = known.get(places[first], (AT_END, True, 0))
                before, moves = _searched(faults[first:end], after)
                found, state = _walked(moves, state)
                letters += found
                closing[end - 1] = "I" * (3 - state) if last and state else ""
                costs[first], exits[first] = list(map(int, before)), [_walked(moves, start)[1] for start in range(4)]
                first = end
            yield pa.RecordBatch.from_arrays([*(rows.column(name).combine_chunks() for name in own), pa.array(letters, pa.string()), pa.array(closing, pa.string()),
                                              pa.array(costs, pa.list_(pa.int32())), pa.array(exits, pa.list_(pa.int32()))], list(kinds))

    return turns.mapInArrow(run, ", ".join(f"`{name}` {kind}" for name, kind in kinds.items()))


def _known(pieces: dict) -> dict:
    """What ``_with_edits`` has to know, from the pieces {key: {chunk: (costs, exits)}} of cut conversations."""
    known = {}
    for key, parts in pieces.items():
        state, chunks = 0, sorted(parts)
        for chunk, behind in zip(chunks, [*chunks[1:], None], strict=True):
            known[key, chunk] = AT_END if behind is None else tuple(parts[behind][0]), behind is None, state
            state = parts[chunk][1][state]
    return known


def _with_all_edits(turns: DataFrame) -> DataFrame:
    """All distinct turns with their edits, however many chunks a conversation lies in."""
    place = [F.col(name).asc_nulls_first() for name in PLACE]
    ordered = turns.repartitionByRange(*place).sortWithinPartitions(*place).withColumn("at", F.monotonically_increasing_id())
    done = stored(_with_edits(ordered, {}), "turns")
    chunk = F.shiftright("at", 33)
    first = done.filter("costs is not null").select("key", chunk.alias("chunk"), "costs", "exits")
    several = first.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select(F.col("key").alias("cut"))
    several = stored(several, "cut")  # at most one for each chunk
    is_cut = F.col("key").eqNullSafe(F.col("cut"))
    pieces: dict = {}
    for r in first.join(F.broadcast(several), is_cut, "left_semi").collect():
        pieces.setdefault(r.key, {})[r.chunk] = r.costs, r.exits
    if not pieces:
        return done
    cut = done.join(F.broadcast(several), is_cut, "left_semi").select(*ordered.columns)
    search = lambda rows: _with_edits(rows.repartition("key", chunk).sortWithinPartitions("key", "at"), _known(pieces))
    behind = {place: AT_END for place in _known(pieces)}
    while stale := [place for place, (costs, _, _) in _known(pieces).items() if costs != behind[place]]:
        behind = {place: costs for place, (costs, _, _) in _known(pieces).items()}
        for r in search(cut.filter(chunk.isin([c for _, c in stale]))).filter("costs is not null").select("key", chunk.alias("chunk"), "costs", "exits").collect():
            pieces[r.key][r.chunk] = r.costs, r.exits
    return done.join(F.broadcast(several), is_cut, "left_anti").unionByName(search(cut))


def _turns(rows: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """The given turns under fixed names, with their place in the conversation."""
    filled = rows.select(F.col(key).alias("key"), F.col(turn).alias("turn"), F.coalesce(role, F.lit(" ")).alias("role"), F.coalesce(text, F.lit(" ")).alias("text"))
    return filled.withColumns({"head": F.substring("text", 1, HEAD), "hash": F.xxhash64("role", "text"), "other_hash": F.xxhash64(F.lit(1), "text", "role")})


def _distinct_turns(turns: DataFrame) -> DataFrame:
    """Equal turns as one row with their number, and their faults."""
    end = F.rtrim("text", F.lit(BLANKS))
    marked = turns.withColumns({"blank": end == "", "open": ~F.substring(end, -1, 1).isin(".", "!", "?")})
    once = marked.groupBy(*PLACE).agg(F.count("*").alias("copies"), F.any_value("blank").alias("blank"), F.any_value("open").alias("open"))
    again = once.groupBy("key", "hash", "other_hash").agg(F.count("*").alias("n"), F.min(F.struct(F.col("turn").isNotNull(), "turn")).alias("earliest")).filter("n > 1")
    same = F.col("key").eqNullSafe(F.col("_key")) & (F.col("hash") == F.col("_hash")) & (F.col("other_hash") == F.col("_other"))
    joined = once.join(again.select(F.col("key").alias("_key"), F.col("hash").alias("_hash"), F.col("other_hash").alias("_other"), F.col("earliest.turn").alias("_turn"), "n"), same, "left")
    repeated = F.col("n").isNotNull() & ~F.col("turn").eqNullSafe(F.col("_turn"))
    return joined.select(*PLACE, "copies", "blank", F.substring("role", 1, 1).alias("initial"), (F.col("blank") | repeated).alias("unusable"), F.col("open").alias("truncated"))


@dataclass
class Conversation:
    """A conversation under repair."""

    key: object
    counts: dict = field(default_factory=lambda: dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0))
    first: int | None = None
    last: int | None = None
    distinct: int = 0
    initial: str | None = None
    state: int = 0
    audit: list = field(default_factory=list)

    def met(self, turn, initial: str, copies: int, blank: bool, unusable: bool, truncated: bool) -> None:
        """Count a turn's faults."""
        counts = self.counts
        if blank:
            counts["blank"] += copies
        else:
            counts["duplicate"] += copies - (not unusable)
            counts["truncated"] += truncated and not unusable
        counts["illegal"] += copies - 1 + (self.initial is not None and self.initial + initial not in ("su", "ua", "au"))
        self.initial = initial
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.distinct = turn, self.distinct + 1

    def edited(self, letters: str, initial: str, truncated: bool):
        """Carry out edits; gives the role of each turn that stays or comes, None for its own, and whether it is inserted."""
        self.audit.append(letters)
        for letter in letters:
            if letter == "D":
                self.counts["cost"] += DELETE
                continue
            self.counts["cost"] += (INSERT if letter == "I" else TRUNCATED * truncated + REROLE * (letter == "R"))
            yield (None if letter == "K" else NEXT_ROLE[self.state]), letter == "I"
            self.state = FOLLOWS[initial][self.state] if letter == "K" else NEXT_STATE[self.state]


def _repaired(batches):
    """(conversation, role, text) of every turn of the repaired conversations, and (conversation, None, None) behind the last."""
    now, waiting = None, None
    for batch in batches:
        for key, turn, role, text, copies, initial, blank, unusable, truncated, edits, closing in zip(*(batch.column(name).to_pylist() for name in SENT), strict=True):
            if now is None or key != now.key:
                if now:
                    yield now, None, None
                now = Conversation(key)
            if copies is None:  # a text behind the edits of its turn
                if waiting:
                    for new_role, inserted in waiting:
                        yield (now, new_role, "") if inserted else (now, new_role or role, text)
                    waiting = None
                    for new_role, _ in now.edited("D" * (more - 1) + ending, initial="", truncated=False):
                        yield now, new_role, ""
                continue
            now.met(turn, initial, copies, blank, unusable, truncated)
            waiting, more, ending = now.edited(edits, initial, truncated), copies, closing or ""
    if now:
        yield now, None, None


def _sent(rows: DataFrame, names: tuple[str, str, str, str]) -> DataFrame:
    """Every distinct turn's edits, with its texts right behind them, conversation by conversation."""
    turns = _turns(rows, *names)
    edits = _with_all_edits(_distinct_turns(turns)).withColumn("text", F.lit(None).cast("string"))
    both = edits.select(*PLACE, *SENT[3:]).unionByName(turns.select(*PLACE, "text"), allowMissingColumns=True)
    order = [F.col(name).asc_nulls_first() for name in PLACE]
    return both.repartition("key").sortWithinPartitions(*order, F.col("copies").asc_nulls_last()).select(*SENT)


def repaired_turns(rows: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The turns of all repaired conversations: key, position (from 0), role and text. Inserted turns have an empty text.

    ``rows``: turns in any order, ordered by turn number (null first), then role and text. A null role or text is a
    space, a null key a conversation of its own. Blank turns and repetitions of earlier ones are always deleted. A
    conversation of which nothing stays has no rows here, and an empty table gives none.
    """
    def run(batches):
        found, before, position = [], None, 0
        for now, new_role, new_text in _repaired(batches):
            position = position if now is before else 0
            before = now
            if new_role is not None:
                found.append((now.key, position, new_role, new_text))
                position += 1
            if len(found) >= ROWS:
                yield _batch(found, schema)
                found = []
        if found:
            yield _batch(found, schema)

    sent = _sent(rows, (key, turn, role, text))
    schema = [key, "position", role, text]
    return sent.mapInArrow(run, f"`{key}` {dict(sent.dtypes)['key']}, position long, `{role}` string, `{text}` string")


def repaired_conversations(rows: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation of ``rows``: what was wrong with it, the cheapest repair, and a digest of the result.

    gaps: missing turn numbers; blank, duplicate and truncated: turns by their first fault; illegal: neighbours whose
    roles can't follow each other; cost and audit: the cheapest edits, of equally cheap ones the least letters (D delete,
    I insert, K keep, R other role); repaired_sha256: of the repaired turns as role:text, one per line. See
    ``repaired_turns`` for the order of turns, nulls and empty tables.
    """
    def run(batches):
        found, digest = [], None
        for now, new_role, new_text in _repaired(batches):
            if new_role is not None:
                line = f"{new_role}:{new_text}".encode()
                if digest:
                    digest.update(b"\n" + line)
                else:
                    digest = sha256(line)
                continue
            gaps = 0 if now.first is None else now.last - now.first + 1 - now.distinct
            counts = now.counts
            found.append((now.key, gaps, counts["blank"], counts["duplicate"], counts["truncated"], counts["illegal"], counts["cost"], "".join(now.audit),
                          (digest or sha256()).hexdigest()))
            digest = None
            if len(found) >= ROWS:
                yield _batch(found, schema)
                found = []
        if found:
            yield _batch(found, schema)

    sent = _sent(rows, (key, turn, role, text))
    schema = [key, "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    return sent.mapInArrow(run, f"`{key}` {dict(sent.dtypes)['key']}, " + ", ".join(f"{name} long" for name in schema[1:7]) + ", audit string, repaired_sha256 string")


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], names)
