"""Plain restatements of what the corpus operators find, and the small documents that tests build."""

import random
import re
from collections import defaultdict

LOWER = {i: i + 32 for i in range(65, 91)}
WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, _source int, score string, _0 string"

_rng = random.Random(7)
VOCABULARY = ["".join(_rng.choices("abcdefghijklmnoprstuvé", k=_rng.randint(2, 9))) for _ in range(400)]


def prose(seed: int, n: int = 80) -> str:
    rng = random.Random(seed)
    words = rng.choices(VOCABULARY, k=n)
    return " ".join(w.capitalize() if rng.random() < 0.1 else w for w in words)


def edited(text: str, seed: int, changes: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for k in rng.sample(range(len(words)), changes):
        words[k] = rng.choice(VOCABULARY)
    return " ".join(words)


def documents() -> list[tuple[int | None, str | None]]:
    """Prose, copies, near copies in chains and groups, repeated rows, null keys, nulls, blanks, very short and very long texts."""
    base, chain = prose(1), prose(2, 120)
    rows = [(k, prose(100 + k, 30 + k)) for k in range(40)]
    rows += [(100 + k, edited(base, k, k % 4)) for k in range(40)]
    for k in range(6):
        rows.append((200 + k, chain))
        chain = edited(chain, k, 2)
    rows += [(300, None), (301, ""), (302, " \n\t "), (303, "One two"), (304, "one\ttwo"), (305, "one"), (306, prose(5, 20_000)), (None, prose(6)), (307, base.upper())]
    return rows + rows[:3] + [(308, "x" * 50_000), (309, "naïve 漢字   𝒳 ▁ \x1c\x85 end")]


def frame(spark, rows):
    """Documents with extra columns whose names operators may use inside."""
    return spark.createDataFrame([(i, t, "en", 1, "own", "zero") for i, t in rows], SCHEMA)


def shingles(text: str | None) -> set:
    words = WORD.findall((text or "").translate(LOWER))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(rows) -> list[int]:
    """The number of each row's component of similar texts, by comparing all pairs."""
    sets, label = [shingles(t) for _, t in rows], list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and 100 * both >= 75 * (len(a) + len(sets[j]) - both) and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    return label


def benchmark_hits(text: str | None, items) -> tuple[int, int, list[str]]:
    """Words, words inside any window of an item, and the items found."""
    words, hit, found = TERM.findall((text or "").translate(LOWER)), set(), set()
    for item, passage in items:
        terms = TERM.findall((passage or "").translate(LOWER))
        n = min(13, len(terms))
        windows = {tuple(terms[i:i + n]) for i in range(len(terms) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i:i + n]) in windows:
                found.add(str(item))
                hit |= set(range(i, i + n))
    return len(words), len(hit), sorted(found)


def repeated_words(text: str | None) -> int:
    words, places = WORD.findall(text or ""), defaultdict(list)
    for i in range(len(words) - 2):
        places[tuple(words[i:i + 3])].append(i)
    return len({i + k for p in places.values() if len(p) > 1 for i in p for k in range(3)})
