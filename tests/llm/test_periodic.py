import random

import numpy as np
from pyspark.sql import functions as F

from tests.llm.plain import frame
from touchline.llm.periodic import Extensions, strongest, with_runs


def plain_runs(words):
    """(start, length, period) by walking over the words for every period."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i > start and i + q - start >= max(24, 3 * q):
                found.setdefault((start, i + q - start), q)
            i += i == start
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def texts():
    rng, out = random.Random(2), []
    for k in range(150):
        letters = "abcDEfgh"[:rng.choice([1, 2, 3, 8])]
        words = rng.choices(letters, k=rng.choice([0, 1, 23, 24, 40]))
        for _ in range(rng.randint(0, 3)):
            words += (rng.choices(letters + "ü", k=rng.randint(1, 30)) * 60)[:rng.randint(1, 200)]
        out.append(rng.choice([" ", "\n ", "\t"]).join(words))
    # texts of one word only, so that words of different texts are equal at many distances
    out += [" ".join(["same"] * n) for n in (1, 5, 3, 23, 2, 8)] * 9 + [" ".join(rng.choices(["same", "other"], k=90)) for _ in range(40)]
    return [*out, None, "", " \n", "x " * 5000, " ".join(map(str, range(3000))) + " a b" * 12]


def test_runs_equal_a_walk_over_all_periods(spark):
    rows = list(enumerate(texts()))
    found = with_runs(frame(spark, rows)).withColumn("best", strongest(F.col("runs"))).collect()
    assert len(found) == len(rows) and found[0].score == "own"
    for r in found:
        words = (rows[r.doc_id][1] or "").split()
        runs = plain_runs(words)
        repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert r.n_words == len(words) and [tuple(x) for x in r.runs] == runs
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in repeated)
        assert (r.best and tuple(r.best)) == (max(runs, key=lambda x: (x[1] / x[2], -x[0], -x[2])) if runs else None)
    assert with_runs(frame(spark, [])).count() == 0


def test_common_extensions():
    rng = np.random.default_rng(4)
    words = np.concatenate([np.tile(rng.integers(0, 3, 17), 9), rng.integers(0, 2, 150), [7]])
    a, b = (x.ravel() for x in np.meshgrid(np.arange(len(words)), np.arange(len(words))))
    a, b = a[a != b], b[a != b]
    plain = [next(k for k in range(len(words)) if max(x, y) + k == len(words) or words[x + k] != words[y + k]) for x, y in zip(a, b, strict=True)]
    assert Extensions(words)(a, b).tolist() == plain
