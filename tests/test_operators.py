"""Operators on small hand-made tables, checked against brute force."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from table_checks import rows_of
from linkprep.functions.columns import sample_hash, strip_id_prefix, utc_day
from linkprep.operators import encoding, entities, pairs, profiles
from linkprep.operators.joins import pair_join
from linkprep.operators.ordering import ordered_index
from linkprep.operators.tables import delete_where, insert_rows, update_where
from linkprep.sources.tables import ANONYMOUS

# Small device and cookie tables; handles, IDs and categories are made up for the tests.
DEVICES = [
    ("h1", "id_1", "devtype_2", "devos_1", "country_1"),
    ("h1", "id_2", "devtype_4", "devos_10", "country_2"),
    ("h2", "id_3", "devtype_2", "devos_1", "country_1"),
    ("-1", "id_4", "-1", "-1", "country_1"),
    ("h3", "id_5", "devtype_9", "devos_2", "country_3"),
    (None, "id_6", None, "devos_2", "country_1"),
    ("h1", "id_1", "devtype_2", "devos_1", "country_1"),
]
COOKIES = [
    ("h1", "id_11", "os_1", "browser_1", "country_1"),
    ("h1", "id_12", "os_2", "browser_10", "country_1"),
    ("h2", "id_13", "os_1", "-1", "country_2"),
    ("-1", "id_14", "-1", "-1", "country_1"),
    ("-1", "id_15", "os_2", "browser_1", "country_3"),
    ("h-10", "id_16", "os_1", "browser_2", "country_1"),
    (None, "id_17", "", None, "country_1 "),
    ("h1", "id_11", "os_1", "browser_1", "country_1"),
]


@pytest.fixture()
def devices(spark):
    df = spark.createDataFrame(DEVICES, "handle string, device_id string, device_type string, device_os string, country string")
    return df.select("*", *[F.lit("0").alias(a) for a in ANONYMOUS])


@pytest.fixture()
def cookies(spark):
    df = spark.createDataFrame(
        COOKIES, "handle string, cookie_id string, computer_os_type string, browser_version string, country string"
    )
    return df.select("*", *[F.lit("0").alias(a) for a in ANONYMOUS])


def known(h):
    return h is not None and h != "-1"


def test_known_and_unknown_partition_the_rows(cookies):
    k = entities.known_owner(cookies).count()
    u = entities.unknown_owner(cookies).count()
    assert (k, u) == (5, 3)
    assert k + u == cookies.count()
    # The substring test also catches 'h-10'.
    assert {r.cookie_id for r in entities.containing(cookies, "handle", "-1").collect()} == {"id_14", "id_15", "id_16"}


def test_outside_domain_ignores_null_and_is_exact(spark):
    df = spark.createDataFrame([("devtype_1",), ("DEVTYPE_3",), (None,), ("-1",), ("devtype_9",)], "device_type string")
    got = {r[0] for r in entities.outside_domain(df, "device_type", ["-1", "devtype_1"]).collect()}
    assert got == {"DEVTYPE_3", "devtype_9"}


def test_positive_and_negative_pairs_partition_known_products(devices, cookies):
    dev = {r[1]: r[0] for r in DEVICES if known(r[0])}
    ck = {r[1]: r[0] for r in COOKIES if known(r[0])}
    pos = {(d, c) for d, c in itertools.product(dev, ck) if dev[d] == ck[c]}
    neg = {(d, c) for d, c in itertools.product(dev, ck) if dev[d] != ck[c]}
    got_pos = {(r.device_id, r.cookie_id) for r in pairs.positive_pairs(devices, cookies).collect()}
    got_neg = [(r.device_id, r.cookie_id) for r in pairs.negative_pairs(devices, cookies, limit=1000).collect()]
    assert got_pos == pos
    assert sorted(got_neg) == sorted(neg)


@pytest.mark.parametrize("limit", [1, 2, 3, 5, 7, 100])
def test_negative_pairs_first_n_in_id_order(devices, cookies, limit):
    dev = {r[1]: r[0] for r in DEVICES if known(r[0])}
    ck = {r[1]: r[0] for r in COOKIES if known(r[0])}
    brute = sorted((d, c) for d, c in itertools.product(dev, ck) if dev[d] != ck[c])[:limit]
    got = sorted((r.device_id, r.cookie_id) for r in pairs.negative_pairs(devices, cookies, limit).collect())
    assert got == brute


def test_count_non_matching_pairs_equals_brute_force(devices, cookies):
    dev = {r[1]: r[0] for r in DEVICES if r[0] is not None}
    ck = {r[1]: r[0] for r in COOKIES if r[0] is not None}
    brute = sum(1 for d, c in itertools.product(dev, ck) if dev[d] != ck[c])
    assert pairs.count_non_matching_pairs(devices, cookies).first().n == brute


def test_handle_pair_counts_sum_to_positive_pairs(devices, cookies):
    counts = pairs.handle_pair_counts(devices, cookies)
    total = counts.agg(F.sum("n_pairs")).first()[0]
    assert total == pairs.positive_pairs(devices, cookies).count()
    assert {r.handle: (r.n_devices, r.n_cookies) for r in counts.collect()} == {
        "h1": (2, 2), "h2": (1, 1), "h3": (1, 0), "h-10": (0, 1)
    }


def test_candidate_pairs_for_a_given_device(devices, cookies):
    got = pairs.candidate_pairs(devices, cookies, device_id="id_4")
    assert {r.cookie_id for r in got.collect()} == {"id_14", "id_15", "id_17"}
    assert {r.device_id for r in got.collect()} == {"id_4"}


def test_hash_sample_does_not_depend_on_partitioning(spark):
    df = spark.range(5000).select(F.concat(F.lit("id_"), F.col("id").cast("string")).alias("k"))
    a = rows_of(pairs.hash_sample(df, "k", 10, 40, 42))
    b = rows_of(pairs.hash_sample(df.repartition(7), "k", 10, 40, 42))
    assert a == b and len(a) == 40
    # The hash is the first 8 hex digits of md5('42:' + key).
    import hashlib

    key = "id_7"
    want = int(hashlib.md5(f"42:{key}".encode()).hexdigest()[:8], 16)
    assert spark.range(1).select(sample_hash(F.lit(key))).first()[0] == want


def test_pair_join_salts_hot_keys_without_changing_rows(spark):
    # One hot key with 40 x 30 pairs, two ordinary keys and an unmatched one.
    left = [("hot", f"l{i}") for i in range(40)] + [("a", "l_a"), ("b", "l_b1"), ("b", "l_b2"), ("x", "l_x")]
    right = [("hot", f"r{i}") for i in range(30)] + [("a", "r_a1"), ("a", "r_a2"), ("b", "r_b")]
    ldf = spark.createDataFrame(left, "k string, lid string")
    rdf = spark.createDataFrame(right, "k string, rid string")
    brute = sorted((k, a, b) for k, a in left for k2, b in right if k == k2)
    got = pair_join(ldf, rdf, ["k"], ["lid"], ["rid"], max_pairs_per_task=50)
    assert sorted(tuple(r) for r in got.select("k", "lid", "rid").collect()) == brute


@pytest.mark.parametrize("buckets", [1, 3, 8])
def test_ordered_index_is_dense_per_group(spark, buckets):
    rows = [(f"f{i % 3}", f"v{i:04d}") for i in range(300)]
    df = spark.createDataFrame(rows, "feature string, value string")
    got = ordered_index(df, ["value"], partition_by=["feature"], name="code", buckets=buckets)
    want = {}
    for f in sorted({r[0] for r in rows}):
        for i, v in enumerate(sorted(v for g, v in rows if g == f)):
            want[(f, v)] = i
    assert {(r.feature, r.value): r.code for r in got.collect()} == want


def test_ordered_index_prefix_sums(spark):
    rows = [(f"d{i:03d}", (i * 7) % 5) for i in range(100)]
    df = spark.createDataFrame(rows, "id string, w long")
    got = {r.id: r.before for r in ordered_index(df, ["id"], weight=F.col("w"), name="before", buckets=4).collect()}
    running, want = 0, {}
    for i, w in sorted(rows):
        want[i] = running
        running += w
    assert got == want


def test_value_order_is_code_point_order(spark):
    values = ["b", "B", "a", "", "-1", "ä", "country_1 ", "country_1", "Z"]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "c string")
    d = encoding.fit_dictionary(encoding.stack_columns(df, ["c"]))
    got = [r.value for r in d.orderBy("code").collect()]
    assert got == sorted(values)


def test_frequency_index_ties_by_value(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,), ("",)], "x string")
    idx = encoding.frequency_index(encoding.stack_columns(df, ["x"], null_as_blank=True))
    assert [(r.value, r.n) for r in idx.orderBy("index").collect()] == [("", 2), ("c", 2), ("a", 1), ("b", 1)]


def test_encode_columns_nulls_and_unseen(spark):
    d = spark.createDataFrame([("f", "a", 0), ("f", "b", 1)], "feature string, value string, code long")
    df = spark.createDataFrame([("a",), ("b",), (None,)], "f string")
    got = [r.f for r in encoding.encode_columns(df, d, {"f": "f"}).orderBy("f").collect()]
    assert sorted(got) == [0, 1, 2]
    unseen = spark.createDataFrame([("z",)], "f string")
    assert encoding.encode_columns(unseen, d, {"f": "f"}, on_unseen="keep").first().f == 2
    with pytest.raises(Exception):
        encoding.encode_columns(unseen, d, {"f": "f"}).collect()


def test_extend_dictionary_keeps_codes(spark):
    base = spark.createDataFrame([("f", "m", 0), ("f", "q", 1)], "feature string, value string, code long")
    new = spark.createDataFrame([("f", "a"), ("f", "q"), ("f", "z"), ("g", "x")], "feature string, value string")
    got = {(r.feature, r.value): (r.code, r.is_new) for r in encoding.extend_dictionary(base, new).collect()}
    assert got == {
        ("f", "m"): (0, False), ("f", "q"): (1, False), ("f", "a"): (2, True), ("f", "z"): (3, True), ("g", "x"): (0, True)
    }


def test_one_hot_keeps_every_category(spark):
    df = spark.createDataFrame([(1,), (None,), (0,)], "code int")
    got = [r.v for r in df.select(encoding.one_hot(F.col("code"), 3).alias("v")).collect()]
    assert got == [[0, 1, 0], None, [1, 0, 0]]


def test_frequency_positions_put_null_first_among_ties(spark):
    df = spark.createDataFrame([("a",), (None,), ("b",), ("b",)], "t string")
    got = [tuple(r) for r in profiles.frequency_positions(df, "t").orderBy("position").collect()]
    assert got == [(0, None, 1), (1, "a", 1), (2, "b", 2)]


def test_min_max_compare_numbers(spark):
    df = spark.createDataFrame([("x", 0, "ip", 9), ("y", 1, "ip", 100), ("z", 1, "ip2", None)],
                               "device_or_cookie_id string, device_or_cookie_indicator int, ip string, ip_freq_count long")
    p = profiles.id_ip_profile(df).first()
    assert (p.min_freq, p.max_freq, p.n_devices, p.n_cookies, p.n_ips) == (9, 100, 1, 2, 2)


def test_refresh_steps_keep_null_rows_until_updated(spark):
    base = spark.createDataFrame([("p", 1), ("n", 0)], "k string, flag int")
    new = spark.createDataFrame([("m",)], "k string")
    t = insert_rows(base, new)
    t = delete_where(t, F.col("flag") == 0)
    t = update_where(t, {"flag": F.lit(0)}, F.col("flag").isNull())
    assert rows_of(t) == [("m", 0), ("p", 1)]


def test_strip_id_prefix_only_at_start(spark):
    df = spark.createDataFrame([("id_12",), ("x_id_1",), ("id_",), (None,)], "v string")
    assert [r[0] for r in df.select(strip_id_prefix("v")).collect()] == ["12", "x_id_1", "", None]


def test_utc_day_ignores_session_time_zone(spark):
    import datetime

    instant = datetime.datetime(2024, 5, 6, 23, 30, tzinfo=datetime.timezone.utc)
    df = spark.createDataFrame([(instant,)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        day = df.select(utc_day("t")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert str(day) == "2024-05-06"


def test_encode_columns_without_broadcast_gives_the_same_codes(spark, monkeypatch):
    d = spark.createDataFrame([("f", "a", 0), ("f", "b", 1)], "feature string, value string, code long")
    df = spark.createDataFrame([("a",), ("b",), (None,), ("b",)], "f string")
    broadcast = sorted(r.f for r in encoding.encode_columns(df, d, {"f": "f"}).collect())
    monkeypatch.setattr(encoding, "BROADCAST_BYTES", 0)
    shuffled = sorted(r.f for r in encoding.encode_columns(df, d, {"f": "f"}).collect())
    assert broadcast == shuffled == [0, 1, 1, 2]


def test_large_dictionary_with_a_dominant_value(spark, monkeypatch):
    rows = [(i, "top") for i in range(300)] + [(300, "rare"), (301, None), (302, "other")]
    df = spark.createDataFrame(rows, "id int, f string")
    d = spark.createDataFrame([("f", v, i) for i, v in enumerate(["other", "rare", "top"])], "feature string, value string, code long")
    monkeypatch.setattr(encoding, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(encoding, "FREQUENT_VALUES", 1)
    for null_as_blank, on_unseen, null in [(False, "error", 3), (True, "null", None)]:
        got = encoding.encode_columns(df, d, {"f": "f"}, null_as_blank=null_as_blank, on_unseen=on_unseen)
        assert got.columns == ["id", "f"]
        want = {i: {"top": 2, "rare": 1, "other": 0, None: null}[v] for i, v in rows}
        assert got.count() == len(rows) and {r.id: r.f for r in got.collect()} == want


def test_insert_by_position_casts_to_the_target(spark):
    from linkprep.operators.tables import insert_by_position

    target = spark.createDataFrame([], "device_id string, flag int")
    rows = spark.createDataFrame([("id_1", "1"), ("id_2", "0")], "a string, b string")
    out = insert_by_position(target, rows)
    assert out.schema == target.schema
    assert rows_of(out) == [("id_1", 1), ("id_2", 0)]


def test_update_from_lookup_takes_the_first_donor_row(spark):
    from linkprep.operators.tables import update_from_lookup

    df = spark.createDataFrame([(None, "x"), ("id_9", "y")], "device_id string, device_type string")
    donor = spark.createDataFrame([("id_5", "t5"), ("id_3", "t3")], "id string, t string")
    got = update_from_lookup(df, donor, {"device_id": "id", "device_type": "t"}, F.col("device_id").isNull(), ["id"])
    assert rows_of(got) == [("id_3", "t3"), ("id_9", "y")]
    empty = donor.where("false")
    got = update_from_lookup(df, empty, {"device_id": "id", "device_type": "t"}, F.col("device_id").isNull(), ["id"])
    assert rows_of(got) == [("id_9", "y"), (None, None)]


def test_null_safe_comparisons(spark):
    from linkprep.functions.columns import is_equal, is_not_equal

    df = spark.createDataFrame([(0,), (1,), (None,)], "flag int")
    assert [r[0] for r in df.select(is_equal("flag", 0)).collect()] == [True, False, False]
    assert [r[0] for r in df.select(is_not_equal("flag", 1)).collect()] == [True, False, True]


def test_field_slices(spark):
    from linkprep.functions.columns import field, field_slice, last_field

    df = spark.createDataFrame([("1.5,x,,7",), ("oops,y",)], "line string").select(F.split("line", ",", -1).alias("f"))
    got = df.select(
        field("f", 3).alias("b"), last_field("f").alias("c"),
        field_slice("f", 1).alias("d"), field_slice("f", 1, -1).alias("e"),
    ).collect()
    assert [tuple(r) for r in got] == [("7", "7", ["x", "", "7"], ["x", ""]), (None, "y", ["y"], [])]


def test_literal_handle_join_pairs_unknown_owners(devices, cookies):
    plain = pairs.wide_pairs(devices, cookies).count()
    literal = pairs.wide_pairs(devices, cookies, match_unknown=True).count()
    # One '-1' device and two '-1' cookies add two pairs.
    assert (plain, literal) == (5, 7)


def test_lookup_codes(spark):
    d = spark.createDataFrame([("f", "a", 0), ("f", "b", 1), ("g", "a", 0)], "feature string, value string, code long")
    assert rows_of(encoding.lookup_codes(d, "f", ["b"])) == [("b", 1)]
    assert encoding.lookup_codes(d, "f").count() == encoding.dictionary_sizes(d)["f"] == 2
