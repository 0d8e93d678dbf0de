import math
import random

import numpy as np

from touchline.llm import caps

SCHEMA = "vec_id long, embedding array<float>, label int, node string, copies int"


def vectors():
    """Groups of near copies, exact copies, chains, other lengths, and vectors without a direction."""
    rng = np.random.default_rng(1)
    rows = [(v, k % 3) for k, v in enumerate(rng.standard_normal((1500, 24)))]
    hub = rng.standard_normal(24)
    rows += [(hub + 0.25 * rng.standard_normal(24), 0) for _ in range(150)]
    rows += [(hub, 0)] * 40 + [(3 * hub, 0)] * 3 + [(hub, 1), (hub, None)]
    step = rng.standard_normal(24)
    for _ in range(12):
        rows.append((step, 2))
        step = step + 0.3 * rng.standard_normal(24)
    rows += [(v, 0) for v in ([1.0, 0.0], [1.0, 0.1], [2.0], [0.5], [], None, [0.0] * 24, [math.nan] * 24, [math.inf, *[0.0] * 23], [None, *[1.0] * 23])]
    return [(k, None if v is None else [None if x is None else float(np.float32(x)) for x in v], label, "own", 1) for k, (v, label) in enumerate(rows)]


def compared(rows):
    """(n_links, component_id) of every row, by all pairs."""
    usable = {r[0]: (r[2], np.array(r[1])) for r in rows if r[1] and r[2] is not None and all(x is not None and math.isfinite(x) for x in r[1]) and any(r[1])}
    links, group = dict.fromkeys((r[0] for r in rows), 0), {r[0]: r[0] for r in rows}
    root = lambda k: k if group[k] == k else root(group[k])
    ids = sorted(usable)
    for i in ids:
        label, a = usable[i]
        for j in ids[:ids.index(i)]:
            other, b = usable[j]
            if label == other and len(a) == len(b) and a @ b >= 0.93 * math.sqrt((a @ a) * (b @ b)):
                links[i] += 1
                links[j] += 1
                x, y = root(i), root(j)
                group[max(x, y)] = min(x, y)
    return {k: (links[k], root(k)) for k in links}


def test_links_and_groups_equal_all_pairs(spark, monkeypatch):
    rows = vectors()
    plain = compared(rows)
    random.Random(1).shuffle(rows)
    frame = spark.createDataFrame(rows, SCHEMA)
    for per_filter, per_block in ((caps.PER_FILTER, caps.PER_BLOCK), (20, 60)):  # few filters, then many and crowded ones
        monkeypatch.setattr(caps, "PER_FILTER", per_filter)
        monkeypatch.setattr(caps, "PER_BLOCK", per_block)
        found = {r.vec_id: r for r in caps.near_duplicate_vectors(frame).collect()}
        assert set(found) == set(plain)
        assert all(r.n_links <= plain[k][0] and r.kept == (r.component_id == k) for k, r in found.items())
        assert sum(r.n_links for r in found.values()) >= 0.99 * sum(n for n, _ in plain.values())
        assert np.mean([found[k].component_id == group for k, (_, group) in plain.items()]) >= 0.99
        assert all((found[k].n_links, found[k].component_id) == (n, group) for k, (n, group) in plain.items() if not n)


def test_repeated_rows_and_empty_tables(spark):
    rows = [(None, [1.0, 2.0], 1, "", 1), (5, [1.0, 2.0], 1, "", 1), (5, [1.0, 2.0], 1, "", 1), (7, [0.0, 1.0], 1, "", 1)]
    found = sorted((r.vec_id or 0, r.n_links, r.component_id) for r in caps.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect())
    assert found == [(0, 2, 5), (5, 2, 5), (5, 2, 5), (7, 0, 7)]
    assert caps.near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_every_vector_gets_filters():
    x = np.random.default_rng(2).standard_normal((500, 32))
    row, found = caps.listed_filters(x / np.linalg.norm(x, axis=1)[:, None], 32)
    assert np.bincount(row).min() >= caps.LEAST and len(np.unique(np.stack([row, found]), axis=1)[0]) == len(row)
