"""Classes of entities with equal IPs hold exactly the pairs that share an IP, busy ones included."""

from __future__ import annotations

from collections import defaultdict

import pytest

from linkprep.plans import ip_classes
from table_checks import assert_matches_sql, duck

SEEN = "SELECT DISTINCT device_or_cookie_id AS id, device_or_cookie_indicator AS ind, ip FROM id_ips WHERE ip IS NOT NULL AND id IS NOT NULL AND ind IS NOT NULL"


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_classes_are_equal_sets_of_ips(spark, request, which):
    data_dir = request.getfixturevalue(which)
    ips = defaultdict(set)
    for entity, kind, ip in duck(data_dir).execute(SEEN).fetchall():
        ips[entity, kind].add(ip)
    want = defaultdict(set)
    for entity, its in ips.items():
        want[frozenset(its)].add(entity)
    got = defaultdict(set)
    for r in ip_classes.shared_ip_classes(spark, data_dir).collect():
        assert r.n_ips == len(ips[r[0], r[1]])
        got[r.class_id].add((r[0], r[1]))
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, want.values()))
    assert max(map(len, got.values())) > 1


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_partners_equal_all_pairs(spark, request, which):
    data_dir = request.getfixturevalue(which)
    # Three entities on the busiest IP and three others.
    busy = f"(SELECT ip FROM ({SEEN}) GROUP BY ip ORDER BY count(*) DESC, ip LIMIT 1)"
    chosen = f"(SELECT id FROM ({SEEN}) WHERE ip = {busy} ORDER BY id LIMIT 3) UNION (SELECT id FROM ({SEEN}) WHERE ip <> {busy} ORDER BY id DESC LIMIT 3)"
    ids = duck(data_dir).execute(chosen).fetchall()
    got = ip_classes.shared_ip_partners(spark, data_dir, spark.createDataFrame(ids, "id string"))
    sql = f"""WITH s AS ({SEEN}) SELECT a.ip, a.id AS id_a, a.ind AS indicator_a, b.id AS id_b, b.ind AS indicator_b
              FROM s a JOIN s b ON a.ip = b.ip AND a.id <> b.id WHERE a.id IN ({chosen})"""
    assert assert_matches_sql(got, data_dir, sql) > 0
