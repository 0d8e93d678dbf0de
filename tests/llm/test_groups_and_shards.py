from itertools import product

from pyspark.sql import functions as F

from tests.llm.plain import components, documents, frame, shingles
from touchline.llm import jaccard, sharding
from touchline.llm.components import connected_components


def test_near_duplicates_equal_all_pairs(spark):
    rows = documents()
    found = {(r.doc_id, r.crc): (r.n_shingles, r.component_id, r.n_links) for r in
             jaccard.near_duplicates(frame(spark, rows).withColumn("crc", F.crc32("text")), keep=("crc",)).collect()}
    label = components(rows)
    keys = {(i, r.crc): n for n, ((i, _), r) in enumerate(zip(rows, frame(spark, rows).select(F.crc32("text").alias("crc")).collect(), strict=True))}
    assert set(found) == set(keys)
    for key, n in keys.items():
        same = [i for (i, t), x in zip(rows, label, strict=True) if x == label[n] and i is not None]
        assert found[key][0] == len(shingles(rows[n][1]))
        assert found[key][1] == (min(same) if same else None)
        mine, others = shingles(rows[n][1]), [shingles(t) for k, (_, t) in enumerate(rows) if k != n]
        assert found[key][2] == sum(bool(mine & x) and 100 * len(mine & x) >= 75 * len(mine | x) for x in others)


def test_every_link_inside_a_group_counts(spark, monkeypatch):
    rows = documents()
    docs = jaccard.gram_sets(frame(spark, rows), jaccard.Similarity(), keep=("doc_id", "text")).filter("set_id is not null").cache()
    plain = {r.set_id: shingles(r.text) for r in docs.collect()}
    copies = {r.set_id: r["count"] for r in docs.groupBy("set_id").count().collect()}
    similar = lambda a, b: 100 * len(a & b) >= 75 * len(a | b)
    links = {i: sum(copies[j] for j, b in plain.items() if i != j and similar(a, b)) for i, a in plain.items()}
    groups = docs.groupBy("set_id").agg(F.lit(1).alias("component"), F.count("*").alias("copies"))
    sets = jaccard._shared_sets(docs, jaccard.Similarity(), "text")
    for size in (jaccard.SETS_PER_BLOCK, 7):  # one block, then several
        monkeypatch.setattr(jaccard, "SETS_PER_BLOCK", size)
        found = {r.set_id: r.links for r in jaccard._link_counts(sets, groups, jaccard.Similarity()).collect()}
        assert {i: found.get(i, 0) for i in links} == links and max(links.values()) > 10


def test_one_document_of_each_group_stays(spark):
    rows = documents()
    kept = jaccard.one_per_group(frame(spark, rows)).collect()
    wordless = sum(not shingles(t) for _, t in rows)
    assert len(kept) == wordless + len({x for x, (_, t) in zip(components(rows), rows, strict=True) if shingles(t)})
    assert kept[0].score == "own" and jaccard.one_per_group(frame(spark, [])).count() == 0


def test_links_join_sets_of_equal_components(spark):
    rows = documents()
    docs = frame(spark, rows)
    sets = {r.set_id: r.group_id for r in jaccard.gram_sets(docs, jaccard.Similarity(), keep=("doc_id", "text")).join(
        jaccard.near_duplicates(docs, keep=("text",)).select("text", "group_id").distinct(), "text").collect()}
    links = jaccard.similar_sets(docs).collect()
    assert links and all(sets[x.a] == sets[x.b] for x in links)


def test_components_of_long_chains(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7), (200, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys([*range(61), 200], 0), 100: 100, 101: 100}


def least_capacity(sizes, shards):
    """By trying every capacity."""
    for capacity in range(max(sizes), sum(sizes) + 1):
        used, room = 1, capacity
        for size in sizes:
            if size > room:
                used, room = used + 1, capacity
            room -= size
        if used <= shards:
            return capacity


def test_shards_have_the_smallest_capacity(spark):
    rows = documents()
    for shards, part in product((1, 3, 8), (rows, rows[:2])):
        placed = sharding.balanced_shards(frame(spark, part), shards)
        sizes = placed.groupBy("shard").agg(F.sum("size"), F.count("*"), F.min("slot"), F.max("slot"), F.count_distinct("slot")).collect()
        groups = frame(spark, part).groupBy(F.xxhash64("text").alias("g")).agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1).alias("n")).orderBy("g").collect()
        assert max(r[1] for r in sizes) <= least_capacity([r.n for r in groups], shards)
        assert all(r[3] == 0 and r[4] == r[2] - 1 and r[5] == r[2] for r in sizes)
        assert sum(r[2] for r in sizes) == len(part)
    assert sharding.balanced_shards(frame(spark, [])).count() == 0


def test_equal_texts_share_a_shard(spark):
    placed = sharding.balanced_shards(frame(spark, [(k, f"text {k % 9}") for k in range(90)] + [(None, None)] * 5), 4)
    assert placed.filter("doc_id is not null").groupBy("text_crc32").agg(F.count_distinct("shard").alias("n")).filter("n > 1").count() == 0
    assert placed.count() == 95
