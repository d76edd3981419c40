"""Properties of the scale helpers on random inputs, and laws of the pair jobs on real tables."""

from __future__ import annotations

import itertools
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from linkprep.operators.joins import pair_join
from linkprep.operators.ordering import ordered_index
from linkprep.plans import matching

keys = st.one_of(st.none(), st.sampled_from(["a", "b", "c", "hot", ""]))
rows = st.lists(st.tuples(keys, st.integers(min_value=0, max_value=5)), max_size=40)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(left=rows, right=rows, bound=st.integers(min_value=1, max_value=30))
def test_pair_join_equals_brute_force(spark, left, right, bound):
    ldf = spark.createDataFrame(left, "k string, a int")
    rdf = spark.createDataFrame(right, "k string, b int")
    got = Counter(tuple(r) for r in pair_join(ldf, rdf, ["k"], ["a"], ["b"], max_pairs_per_task=bound).select("k", "a", "b").collect())
    want = Counter((k, a, b) for (k, a), (k2, b) in itertools.product(left, right) if k is not None and k == k2)
    assert got == want


@SETTINGS
@given(
    values=st.sets(st.tuples(st.sampled_from(["f", "g"]), st.text(alphabet="ab-_ Z1é", max_size=4)), max_size=40),
    buckets=st.integers(min_value=1, max_value=6),
)
def test_ordered_index_numbers_each_group_densely(spark, values, buckets):
    df = spark.createDataFrame(sorted(values), "feature string, value string")
    got = {(r.feature, r.value): r.code for r in ordered_index(df, ["value"], ["feature"], name="code", buckets=buckets).collect()}
    want = {}
    for f in {f for f, _ in values}:
        for i, v in enumerate(sorted(v for g, v in values if g == f)):
            want[(f, v)] = i
    assert got == want


def test_positive_and_non_matching_pairs_partition_known_products(spark, odd_dir):
    devices = spark.read.parquet(f"{odd_dir}/devices.parquet")
    cookies = spark.read.parquet(f"{odd_dir}/cookies.parquet")
    known = "handle IS NOT NULL AND handle <> '-1'"
    n_dev = devices.where(known).select("device_id").distinct().count()
    n_ck = cookies.where(known).select("cookie_id").distinct().count()
    n_pos = matching.positive_pairs(spark, odd_dir).count()
    from linkprep.operators import pairs

    n_neg = pairs.negative_pairs(devices, cookies, limit=n_dev * n_ck).count()
    assert n_pos + n_neg == n_dev * n_ck


def test_samples_do_not_change_with_partitioning(spark, odd_dir):
    from linkprep.operators import pairs

    devices = spark.read.parquet(f"{odd_dir}/devices.parquet")
    cookies = spark.read.parquet(f"{odd_dir}/cookies.parquet")
    a = pairs.negative_pairs_sampled(devices, cookies).collect()
    b = pairs.negative_pairs_sampled(devices.repartition(13), cookies.repartition(5)).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)
