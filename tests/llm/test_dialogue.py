import random
from functools import cache
from hashlib import sha256

import pytest

from touchline.llm import dialogue
from touchline.llm.dialogue import repaired_conversations, repaired_turns

BLANKS = " \t\n\x0b\x0c\r"
SCHEMA = "conv_id long, turn long, role string, text string, edits string, n int"


def plain_repair(rows):
    """Every sequence of edits is weighed; the cheapest with the least letters wins. ``rows``: (turn, role, text)."""
    rows = sorted(((t, r or " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, faults, counts = set(), [], dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    for _, role, text in rows:
        end = text.rstrip(BLANKS)
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else None
        seen.add((role, text))
        faults.append(fault)
        if fault:
            counts[fault] += 1

    allowed = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}

    @cache
    def best(i, state, inserted):
        found = [(0, "", ())] if i == len(rows) and state in ("", "a") else []
        def add(cost, letter, key, turn, i):
            rest = best(i, key, inserted + 1 if letter == "I" else 0)
            if rest:
                found.append((cost + rest[0], letter + rest[1], turn + rest[2]))
        if inserted < 3:
            for role in ("user", "assistant"):
                if (state, role[0]) in allowed:
                    add(3, "I", role[0], ((role, ""),), i)
        if i < len(rows):
            _, role, text = rows[i]
            add(4, "D", state, (), i + 1)
            if faults[i] not in ("blank", "duplicate"):
                more = 3 * (faults[i] == "truncated")
                if (state, role[:1]) in allowed:
                    add(more, "K", role[:1], ((role, text),), i + 1)
                for other in ("user", "assistant"):
                    if (state, other[0]) in allowed:
                        add(more + 3, "R", other[0], ((other, text),), i + 1)
        return min(found) if found else None

    for i in range(len(rows), 0, -1):  # from the end, so that no call goes deep
        for state in ("", "s", "u", "a"):
            best(i, state, 0)
    cost, audit, turns = best(0, "", 0)
    numbers = [t for t, _, _ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
    return (gaps, *counts.values(), illegal, cost, audit, sha256("\n".join(f"{r}:{t}" for r, t in turns).encode()).hexdigest()), list(turns)


def conversations():
    """Made-up chats with every fault, in and out of order, and one long enough for several chunks."""
    rng = random.Random(3)
    texts = ["Hello.", "How are you?", "Fine!", "no end", "", " \n", None, "More. ", "Well", "a.b", "ß漢.", *(f"Number {k}." for k in range(20))]
    turn = lambda k: (rng.choice([k, k, k, k + 1, None]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None, ""]), rng.choice(texts))
    chats = {c: [turn(k) for k in range(rng.randint(1, 9))] for c in range(250)}
    chats[900] = [(k, ("user", "assistant")[k % 2] if rng.random() < 0.8 else "user", f"Sentence {k}" + "." * (rng.random() < 0.9)) for k in range(300)]
    chats[903] = [(k, "user" if k % 3 else "assistant", f"Turn {k}.") for k in range(900)]
    chats[901] = [(1, "user", "Again.")] * 200 + [(k, "assistant", "Same.") for k in range(50)]
    chats[902] = [(None, None, None)]
    return chats


@pytest.mark.parametrize("joined", ["true", "false"])
def test_repairs_are_the_cheapest_with_the_least_letters(spark, monkeypatch, joined):
    """In one chunk, and in eight chunks that cut the long conversations."""
    cut = []
    known = dialogue._known
    monkeypatch.setattr(dialogue, "_known", lambda pieces: cut.append(max(map(len, pieces.values()))) or known(pieces))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", joined)
    chats = conversations()
    rows = [(c, *t, "own", 1) for c, turns in chats.items() for t in turns]
    random.Random(5).shuffle(rows)
    frame = spark.createDataFrame(rows, SCHEMA)
    found = {r.conv_id: tuple(r)[1:] for r in repaired_conversations(frame).collect()}
    written = {}
    for r in repaired_turns(frame).orderBy("conv_id", "position").collect():
        written.setdefault(r.conv_id, []).append((r.role, r.text))
    assert set(found) == set(chats)
    for c, turns in chats.items():
        expected, repaired = plain_repair(turns)
        assert found[c] == expected, c
        assert written.get(c, []) == repaired
    assert len({len(a[6]) for a in found.values()}) > 5 and (joined == "true" or max(cut) > 2)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_no_conversations_and_no_id(spark):
    assert repaired_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
    one = repaired_conversations(spark.createDataFrame([(None, 1, "user", "Hi.", "", 1), (None, 2, "assistant", "Yes.", "", 1)], SCHEMA)).collect()
    assert [(r.conv_id, r.cost, r.audit) for r in one] == [(None, 0, "KK")]
