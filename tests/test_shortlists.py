"""Shortlists equal those from comparing every device with every cookie, on made-up observations."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from linkprep.plans import shortlists
from table_checks import rows_of


@pytest.mark.parametrize("busy_ids,k", [(0, 3), (6, 3), (30, 5), (10**6, 5)])
def test_best_cookies_equal_brute_force(spark, busy_ids, k):
    rng = random.Random(busy_ids)
    # Four gateways that most entities use, and many small IPs.
    seen = {(f"g{i}", e) for e in range(150) for i in range(4) if rng.random() < 0.5} | {("g0", e) for e in range(150)}
    seen |= {(f"ip{rng.randrange(60)}", rng.randrange(150)) for _ in range(160)}
    on_ip = defaultdict(set)
    for ip, e in seen:
        on_ip[ip].add(e)
    name = lambda e: f"id_{e}"
    weight = {ip: math.log(150 / len(es)) for ip, es in on_ip.items()}
    want = []
    for d in range(50):
        shared = {c: [ip for ip in on_ip if {d, c} <= on_ip[ip]] for c in range(50, 150)}
        ranked = sorted((-round(sum(weight[ip] for ip in ips), 9), name(c), len(ips)) for c, ips in shared.items() if ips)
        want += [(name(d), c, i + 1, n, round(-e, 6) + 0.0) for i, (e, c, n) in enumerate(ranked[:k])]

    ids = spark.createDataFrame([(ip, name(e)) for ip, e in seen], "ip string, id string")
    evidence = spark.createDataFrame([(ip, len(es), weight[ip]) for ip, es in on_ip.items()], "ip string, n_ids long, weight double")
    devices = spark.createDataFrame([(name(e),) for e in range(50)], "device_id string")
    cookies = spark.createDataFrame([(name(e),) for e in range(50, 150)], "cookie_id string")
    got = shortlists.shortlists(devices, cookies, ids, evidence, k, busy_ids).collect()
    assert sorted((*r[:4], round(r.evidence, 6) + 0.0) for r in got) == sorted(want)


@pytest.mark.parametrize("busy_ids", [2, 100])
def test_observations_are_read_once_whatever_the_ids(spark, busy_ids):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(value):
        read.add(1)
        return value

    # "b" is a device and a cookie, IDs are repeated or NULL, and "z" is neither kind.
    rows = [("x", "a"), ("x", "b"), ("x", "c"), ("y", "b"), ("y", None), ("y", "z")]
    ids = spark.createDataFrame(rows, "ip string, id string").withColumn("id", counted.asNondeterministic()("id"))
    evidence = spark.createDataFrame([("x", 3, 1.0), ("y", 2, 2.0)], "ip string, n_ids long, weight double")
    devices = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "device_id string")
    cookies = spark.createDataFrame([("b",), ("c",), ("c",), (None,)], "cookie_id string")
    got = shortlists.shortlists(devices, cookies, ids, evidence, 5, busy_ids).collect()
    assert sorted(map(tuple, got)) == [("a", "b", 1, 1, 1.0), ("a", "c", 2, 1, 1.0), ("b", "b", 1, 2, 3.0), ("b", "c", 2, 1, 1.0)]
    assert read.value == len(rows)


def test_query_devices_come_from_a_table(spark, odd_dir, scratch):
    everything = shortlists.rank_candidate_cookies(spark, odd_dir)
    chosen = [r.device_id for r in everything.select("device_id").distinct().orderBy("device_id").limit(2).collect()]
    path = f"{scratch}/queries"
    spark.createDataFrame([(d,) for d in [*chosen, chosen[0], "id_none"]], "device_id string").write.parquet(path)
    got = shortlists.rank_candidate_cookies(spark, odd_dir, path)
    assert rows_of(got) == rows_of(everything.where(everything["device_id"].isin(chosen)))
