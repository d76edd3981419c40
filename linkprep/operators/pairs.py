"""Device-cookie pair generation and pair counts.

Positive pairs share a known owner; negative pairs have different known
owners; candidate pairs join an ownerless device to ownerless cookies. Every
operator first keeps one row per ID (repeated rows are delivered copies).

Pair tables grow with the product of their inputs, so nothing here forms a
full cross product of two unbounded tables:

* matching pairs use ``pair_join``, which salts owners with huge products;
* counts of non-matching pairs come from per-owner counts, never from pairs;
* the first ``n`` non-matching pairs are found by a running sum of each
  device's partner count over devices in ID order, so only the few devices
  needed are paired;
* sampled pairs cross two samples whose sizes are capped by definition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkprep.functions.columns import is_known, sample_hash
from linkprep.operators.entities import known_owner, one_per_id, unknown_owner
from linkprep.operators.joins import BROADCAST_ROWS, MAX_PAIRS_PER_TASK, bounded_broadcast, pair_join
from linkprep.operators.ordering import ordered_index
from linkprep.sources.tables import ANONYMOUS

DEVICE_SIDE = ["handle", "device_id", "device_type", "device_os"]
COOKIE_SIDE = ["cookie_id", "computer_os_type", "browser_version", "country"]
POSITIVE_COLUMNS = [*DEVICE_SIDE, *COOKIE_SIDE]
NEGATIVE_COLUMNS = [*DEVICE_SIDE, "cookie_handle", *COOKIE_SIDE]
CANDIDATE_COLUMNS = ["device_id", "device_type", "device_os", *COOKIE_SIDE]


def known_devices(devices: DataFrame, columns=DEVICE_SIDE) -> DataFrame:
    return one_per_id(known_owner(devices).select(*columns), "device_id")


def known_cookies(cookies: DataFrame, columns=("handle", *COOKIE_SIDE)) -> DataFrame:
    return one_per_id(known_owner(cookies).select(*columns), "cookie_id")


def positive_pairs(devices: DataFrame, cookies: DataFrame, max_pairs_per_task: int = MAX_PAIRS_PER_TASK) -> DataFrame:
    """Every (device, cookie) with the same known handle; ``country`` is the cookie's.

    Owners with more than ``max_pairs_per_task`` pairs are salted over several tasks.
    """
    d = known_devices(devices)
    c = known_cookies(cookies)
    counted = known_owner(devices), known_owner(cookies)
    joined = pair_join(d, c, ["handle"], ["device_id"], ["cookie_id"], max_pairs_per_task, counted=counted)
    return joined.select(*POSITIVE_COLUMNS)


def positive_pairs_same_country(
    devices: DataFrame, cookies: DataFrame, max_pairs_per_task: int = MAX_PAIRS_PER_TASK
) -> DataFrame:
    """Matching pairs whose device and cookie report the same (non-NULL, exact) country."""
    d = known_devices(devices, ["handle", "device_id", "country"])
    c = known_cookies(cookies, ["handle", "cookie_id", "country"])
    counted = known_owner(devices), known_owner(cookies)
    joined = pair_join(d, c, ["handle", "country"], ["device_id"], ["cookie_id"], max_pairs_per_task, counted=counted)
    return joined.select("handle", "device_id", "cookie_id")


def wide_pairs(
    devices: DataFrame,
    cookies: DataFrame,
    max_pairs_per_task: int = MAX_PAIRS_PER_TASK,
    match_unknown: bool = False,
) -> DataFrame:
    """Matching pairs with all eleven columns of both sides; cookie columns are renamed.

    With ``match_unknown`` the missing marker matches itself, as in a plain
    join on the handle column: every ownerless device pairs with every
    ownerless cookie (NULL handles still match nothing).
    """
    keep = (lambda df: df.where(F.col("handle").isNotNull())) if match_unknown else known_owner
    d = one_per_id(keep(devices), "device_id")
    c = one_per_id(keep(cookies), "cookie_id").select(
        F.col("handle").alias("cookie_handle"),
        "cookie_id",
        "computer_os_type",
        "browser_version",
        F.col("country").alias("cookie_country"),
        *[F.col(a).alias(f"{a}_ck") for a in ANONYMOUS],
    )
    right = c.withColumn("handle", F.col("cookie_handle"))
    counted = keep(devices), keep(cookies)
    joined = pair_join(d, right, ["handle"], ["device_id"], ["cookie_id"], max_pairs_per_task, counted=counted)
    return joined.select(*d.columns, *c.columns)


def _cookie_partner_side(cookies: DataFrame) -> DataFrame:
    return known_cookies(cookies).withColumnRenamed("handle", "cookie_handle").select(
        "cookie_handle", *COOKIE_SIDE
    )


def negative_pairs(devices: DataFrame, cookies: DataFrame, limit: int = 2_000_000) -> DataFrame:
    """The first ``limit`` pairs with different known handles, in (device_id, cookie_id) order.

    A known device with handle ``h`` has ``N - n(h)`` partners, where ``N`` is
    the number of known cookies and ``n(h)`` those with handle ``h``. A running
    sum of partner counts in device order (``ordered_index``) selects the
    devices whose partners all fall within the limit, plus at most one device
    whose partners are cut: that device takes its first partners in cookie
    order, numbered again with ``ordered_index``. No global sort of pairs.
    """
    d = known_devices(devices)
    c = _cookie_partner_side(cookies).checkpoint()  # read by the counts and by every join below
    n_cookies = c.count()
    per_handle = c.groupBy("cookie_handle").agg(F.count(F.lit(1)).alias("_same"))
    partners = (
        d.join(per_handle, d.handle == per_handle.cookie_handle, "left")
        .select(*DEVICE_SIDE, (F.lit(n_cookies) - F.coalesce("_same", F.lit(0))).alias("_partners"))
        .where(F.col("_partners") > 0)
    )
    ranked = ordered_index(partners, ["device_id"], weight=F.col("_partners"), name="_before")
    chosen = ranked.where(F.col("_before") < F.lit(limit)).checkpoint(eager=True)
    whole = chosen.where(F.col("_before") + F.col("_partners") <= F.lit(limit)).drop("_before", "_partners")
    cut = chosen.where(F.col("_before") + F.col("_partners") > F.lit(limit)).take(1)

    # Pair the owners of the chosen devices with their partner cookies first: with H owners
    # that is H x N comparisons and at most ``limit`` rows (each owner has a chosen device
    # taking all its partners), then attach the devices by an equi-join on the owner.
    owners = whole.select(F.col("handle").alias("_owner")).distinct()
    partners = c.crossJoin(bounded_broadcast(owners, BROADCAST_ROWS, materialize=False)).where(
        F.col("cookie_handle") != F.col("_owner")
    )
    devices_by_owner = bounded_broadcast(whole, BROADCAST_ROWS, materialize=False)
    out = partners.join(devices_by_owner, devices_by_owner.handle == partners._owner).select(*NEGATIVE_COLUMNS)
    if cut:
        last = cut[0]
        need = limit - last["_before"]
        others = c.where(F.col("cookie_handle") != F.lit(last["handle"]))
        first = ordered_index(others, ["cookie_id"], name="_pos").where(F.col("_pos") < F.lit(need))
        device = F.broadcast(chosen.where(F.col("device_id") == F.lit(last["device_id"])).select(*DEVICE_SIDE))
        out = out.unionByName(device.crossJoin(first.drop("_pos")).select(*NEGATIVE_COLUMNS))
    return out


def hash_sample(df: DataFrame, key: str, one_in: int, cap: int | None, seed: int) -> DataFrame:
    """Rows whose ``sample_hash(key)`` is divisible by ``one_in``; with ``cap``, the first
    ``cap`` of them by (hash, key). The same rows on every run and partitioning."""
    h = sample_hash(key, seed)
    sampled = df.withColumn("_h", h).where(F.col("_h") % F.lit(one_in) == 0)
    if cap is not None:
        sampled = sampled.orderBy("_h", key).limit(cap)
    return sampled.drop("_h")


def negative_pairs_sampled(
    devices: DataFrame,
    cookies: DataFrame,
    one_in: int = 100,
    n_devices: int = 200,
    n_cookies: int = 1_000,
    seed: int = 42,
) -> DataFrame:
    """Pairs with different known handles between a capped 1-in-``one_in`` device sample
    and a capped cookie sample. Both samples are bounded, so crossing them is cheap."""
    d = hash_sample(known_devices(devices), "device_id", one_in, n_devices, seed)
    c = hash_sample(_cookie_partner_side(cookies), "cookie_id", one_in, n_cookies, seed)
    return (
        d.crossJoin(F.broadcast(c))
        .where(F.col("handle") != F.col("cookie_handle"))
        .select(*NEGATIVE_COLUMNS)
    )


def query_device(devices: DataFrame, device_id: str | None = None, seed: int = 42) -> DataFrame:
    """The ownerless device to match: ``device_id`` if given, else the one with the smallest
    sample hash (ties by ID). At most one row."""
    owners = one_per_id(unknown_owner(devices).select("device_id", "device_type", "device_os"), "device_id")
    if device_id is not None:
        return owners.where(F.col("device_id") == F.lit(device_id)).limit(1)
    return owners.orderBy(sample_hash("device_id", seed), "device_id").limit(1)


def candidate_pairs(
    devices: DataFrame,
    cookies: DataFrame,
    device_id: str | None = None,
    one_in: int | None = None,
    seed: int = 42,
) -> DataFrame:
    """The query device paired with every ownerless cookie, or a 1-in-``one_in`` hash sample of them."""
    q = query_device(devices, device_id, seed)
    ck = one_per_id(unknown_owner(cookies).select(*COOKIE_SIDE), "cookie_id")
    if one_in is not None:
        ck = hash_sample(ck, "cookie_id", one_in, None, seed)
    return ck.crossJoin(F.broadcast(q)).select(*CANDIDATE_COLUMNS)


def ids_per_handle(df: DataFrame, id_col: str, name: str, known_only: bool = True) -> DataFrame:
    """Distinct IDs per handle (a two-level aggregate: no separate dedupe shuffle)."""
    rows = df.where(is_known("handle")) if known_only else df.where(F.col("handle").isNotNull())
    return rows.groupBy("handle").agg(F.countDistinct(id_col).alias(name))


def handle_pair_counts(devices: DataFrame, cookies: DataFrame) -> DataFrame:
    """Per known handle: devices, cookies and matching pairs (their product)."""
    nd = ids_per_handle(devices, "device_id", "n_devices")
    nc = ids_per_handle(cookies, "cookie_id", "n_cookies")
    n_dev = F.coalesce("n_devices", F.lit(0)).cast("long")
    n_ck = F.coalesce("n_cookies", F.lit(0)).cast("long")
    return nd.join(nc, "handle", "full_outer").select(
        "handle", n_dev.alias("n_devices"), n_ck.alias("n_cookies"), (n_dev * n_ck).alias("n_pairs")
    )


def count_non_matching_pairs(devices: DataFrame, cookies: DataFrame) -> DataFrame:
    """Number of (device, cookie) pairs with different non-NULL handles, '-1' an ordinary value.

    Equals ``N_devices * N_cookies - sum_h n_devices(h) * n_cookies(h)``.
    """
    nd = ids_per_handle(devices, "device_id", "nd", known_only=False)
    nc = ids_per_handle(cookies, "cookie_id", "nc", known_only=False)
    d: Column = F.coalesce("nd", F.lit(0)).cast("long")
    c: Column = F.coalesce("nc", F.lit(0)).cast("long")
    return nd.join(nc, "handle", "full_outer").agg(
        (F.coalesce(F.sum(d), F.lit(0)) * F.coalesce(F.sum(c), F.lit(0)) - F.coalesce(F.sum(d * c), F.lit(0))).alias("n")
    )
