"""Properties: the as-of join against a plain search, with and without chunking; partitioning independence."""

import datetime as dt
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from touchline.operators import features, temporal
from touchline.sources.tables import read_matches, read_rankings

DAY0 = dt.date(2020, 1, 1)

rows = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 90),
                          st.one_of(st.none(), st.integers(0, 9))), min_size=1, max_size=40)


def plain_asof(probes, facts):
    out = {}
    for pid, (k, t) in enumerate(probes):
        best = None
        for seq, (fk, ft, v) in enumerate(facts):
            if fk == k and ft < t and (best is None or (ft, seq) > best[0]):
                best = ((ft, seq), v, True)
        out[pid] = (best[1], True) if best else (None, False)
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(facts=rows, probe_times=st.lists(st.tuples(st.sampled_from(["a", "b", "c", "d"]), st.integers(0, 90)),
                                        min_size=1, max_size=30))
def test_asof_matches_plain_search(spark, facts, probe_times):
    f = spark.createDataFrame([(k, DAY0 + dt.timedelta(days=t), v, i) for i, (k, t, v) in enumerate(facts)],
                              "k STRING, t DATE, v INT, seq BIGINT").withColumn("found", F.lit(True))
    p = spark.createDataFrame([(i, k, DAY0 + dt.timedelta(days=t)) for i, (k, t) in enumerate(probe_times)],
                              "pid BIGINT, k STRING, t DATE")
    want = plain_asof(probe_times, facts)
    for chunk in (None, lambda c: F.date_trunc("month", c)):
        got = {r.pid: (r.v, bool(r.found)) for r in temporal.asof_last(
            p, f, key="k", probe_time="t", fact_time="t", payload=["v", "found"], fact_seq="seq", chunk=chunk).collect()}
        assert got == want


def test_flagship_does_not_depend_on_partitioning_or_row_order(spark, sf001):
    m, r = read_matches(spark, sf001), read_rankings(spark, sf001)
    a = sorted(features.ranked_features(m, r).collect())
    shuffled_m = m.withColumn("_o", F.rand(seed=random.randint(0, 99))).repartition(7).orderBy("_o").drop("_o")
    b = sorted(features.ranked_features(shuffled_m, r.repartition(3)).collect())
    assert a == b


@pytest.mark.parametrize("mode", [temporal.STRICT_DATE, temporal.PRIOR_ROW])
def test_chunked_form_windows_equal_plain_ones(spark, sf001, mode):
    from touchline.sources.tables import read_history
    app = temporal.team_appearances(read_history(spark, sf001))
    plain = sorted(temporal.rolling_form(app, 5, mode).collect())
    monthly = sorted(temporal.rolling_form(app, 5, mode, chunk=lambda d: F.date_trunc("month", d)).collect())
    assert plain == monthly
