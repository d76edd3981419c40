"""Matching by shared IPs, against a plain comparison of every device with every cookie."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkprep.operators import model
from linkprep.plans import ip_matching, matching


@pytest.fixture(scope="module")
def plain(spark, odd_dir):
    """Per ID its IPs, per IP its evidence, and the country of each device."""
    rows = spark.read.parquet(f"{odd_dir}/id_ips.parquet").toPandas()
    ids_of = rows.groupby("ip")["device_or_cookie_id"].nunique()
    total = rows["device_or_cookie_id"].nunique()
    ips = defaultdict(set)
    for i, kind, ip in zip(rows.device_or_cookie_id, rows.device_or_cookie_indicator, rows.ip):
        ips[i, kind].add(ip)
    devices = spark.read.parquet(f"{odd_dir}/devices.parquet").toPandas()
    return ips, {ip: math.log(total / n) for ip, n in ids_of.items()}, dict(zip(devices.device_id, devices.country))


def features(plain, device_id, cookie_id, cookie_country):
    ips, evidence, countries = plain
    shared = ips[device_id, 0] & ips[cookie_id, 1]
    country = countries[device_id]
    return shared, [1.0, sum(evidence[ip] for ip in shared), float(country is not None and country == cookie_country)]


def test_weights_minimise_the_penalised_loss(spark, odd_dir, plain):
    labelled = matching.training_pairs(spark, odd_dir).toPandas()
    x = np.array([features(plain, d, c, k)[1] for d, c, k in zip(labelled.device_id, labelled.cookie_id, labelled.country)])
    y = labelled.flag.to_numpy(float)
    w = np.array(model.weights_of(ip_matching.match_weights(spark, odd_dir)))
    slope = x.T @ (1 / (1 + np.exp(-x @ w)) - y) / len(y) + 0.01 * w
    assert np.abs(slope).max() < 1e-8


def test_classes_on_a_gateway_are_not_compared_with_each_other(spark):
    """Every class is on the gateway and on an IP of its own, which it shares with one class of the other side."""
    n = 400
    busy = F.array(*(F.struct(ip.alias("ip"), F.lit(w).alias("weight")) for ip, w in ((F.lit("gateway"), 0.5), (F.format_string("ip%03d", "id"), 3.0))))
    numbers, country = spark.range(n), F.concat(F.lit("country_"), F.col("id") % 3)
    devices = numbers.select(F.format_string("d%03d", "id").alias("class_id"), country.alias("country"), busy.alias("busy_ips"))
    cookies = numbers.select(F.format_string("c%03d", "id").alias("cookie_id"), country.alias("cookie_country"), busy.alias("cookie_busy_ips"))
    found = {(r.class_id[1:], r.cookie_id[1:]) for r in ip_matching._class_candidates(devices, cookies, 50).collect()}
    assert {(f"{i:03d}", f"{i:03d}") for i in range(n)} <= found
    assert len(found) <= 4 * n


def test_query_devices_come_from_a_table(spark, odd_dir, scratch):
    everything = {r.device_id: r for r in ip_matching.match_ownerless_devices(spark, odd_dir).collect()}
    chosen = sorted(everything)[:3]
    # "id_none" is made up and no device.
    path = f"{scratch}/queries"
    spark.createDataFrame([(d,) for d in [*chosen, chosen[0], "id_none"]], "device_id string").write.parquet(path)
    got = ip_matching.match_ownerless_devices(spark, odd_dir, path).collect()
    assert {r.device_id: r for r in got} == {d: everything[d] for d in chosen} and len(got) == 3
