"""Shortlists of candidate cookies: the best ones for every ownerless device at once.

A cookie is a candidate for a device if both were seen on an IP. Its evidence is the sum of
``ln(N / n)`` over the IPs they share (``N`` IDs in all, ``n`` on that IP). A gateway IP joins a large
share of all devices to a large share of all cookies, so those pairs are never listed.

Pairs are formed on IPs with at most ``BUSY_IDS`` IDs. A cookie that shares only busy IPs
with a device is found by the set of them: its evidence is at most that of every cookie on all
of these IPs, and ties go to the smallest ID, so only the first ``k`` cookies of a set
of IPs can make the shortlist through it. Sets are grown one IP at a time and only while they
are busy themselves; a set with few IDs lists its pairs.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkprep.operators.joins import bounded_broadcast
from linkprep.plans.ip_matching import BUSY_IDS, grown_sets, ip_evidence
from linkprep.plans.matching import ownerless_cookies, ownerless_devices
from linkprep.plans.observations import stored_ids_on_ips
from linkprep.sources.store import Stages
from linkprep.sources.tables import table_path

SHORTLIST = 20
# Sums of evidence this close count as equal.
TIE = 1e-9
# Pairs on busy IPs that a task lists, on average; it holds them in memory to drop repeats.
PAIRS_PER_TASK = 100_000


def _through_busy_ips(devices: DataFrame, cookies: DataFrame, k: int, busy_ids: int) -> DataFrame:
    """``device_id``, ``cookie_id``: all pairs that only share busy IPs and may be on a shortlist of ``k``.

    Both tables have an ``id`` and the sorted list of its ``busy`` IPs.
    """
    start = {"ips": F.array().cast("array<string>"), "at": F.lit(-1)}
    d, c = (grown_sets(t.withColumns(start)).checkpoint() for t in (devices, cookies))
    found = None
    while True:
        sizes = c.groupBy("ips").agg(F.count(F.lit(1)).alias("cookies"))
        sizes = sizes.join(d.groupBy("ips").agg(F.count(F.lit(1)).alias("devices")), "ips")
        sizes = sizes.withColumn("large", F.col("cookies") + F.col("devices") > busy_ids).checkpoint()
        first = F.row_number().over(Window.partitionBy("ips").orderBy("id"))
        few = c.join(sizes.where("not large"), "ips", "left_semi").select("ips", "id")
        best = c.join(sizes.where("large"), "ips", "left_semi").select("ips", "id", first.alias("_first")).where(F.col("_first") <= k)
        listed = few.unionByName(best.drop("_first")).groupBy("ips").agg(F.collect_list("id").alias("cookie_ids"))
        # A device has many pairs, so their number decides how many tasks share the few devices.
        n_listed = F.when(F.col("large"), F.least("cookies", F.lit(k))).otherwise(F.col("cookies"))
        n_pairs = sizes.agg(F.sum(F.col("devices") * n_listed)).first()[0] or 0
        spread = d.repartition(math.ceil(n_pairs / PAIRS_PER_TASK) or 1, "id")
        pairs = spread.join(bounded_broadcast(listed), "ips").select(F.col("id").alias("device_id"), F.explode("cookie_ids").alias("cookie_id"))
        found = pairs if found is None else found.unionByName(pairs)
        further = sizes.where(F.col("large") & (F.col("cookies") > k)).select("ips")
        if further.isEmpty():
            return found.distinct()
        d, c = (grown_sets(t.join(further, "ips", "left_semi")).checkpoint() for t in (d, c))


def shortlists(
    devices: DataFrame, cookies: DataFrame, ids: DataFrame, evidence: DataFrame, k: int = SHORTLIST, busy_ids: int = BUSY_IDS
) -> DataFrame:
    """Per ``device_id`` its ``k`` cookies with the most evidence, with ``rank``, ``n_shared_ips`` and ``evidence``.

    ``ids`` has a row per ``ip`` and ``id``, ``evidence`` the ``weight`` and ``n_ids`` of each IP.
    """
    device_ids = devices.select(F.col("device_id").alias("id"), F.lit(True).alias("is_device")).distinct()
    cookie_ids = cookies.select(F.col("cookie_id").alias("id"), F.lit(False).alias("is_device")).distinct()
    busy_ips = bounded_broadcast(evidence.where(F.col("n_ids") > busy_ids).select("ip", F.col("weight").alias("busy_weight")))
    # The lists of busy IPs and the pairs on other IPs both start from these rows.
    seen = ids.select("ip", "id").join(device_ids.union(cookie_ids), "id").join(busy_ips, "ip", "left").checkpoint()
    device_ips, cookie_ips = seen.where("is_device"), seen.where("not is_device")
    item = F.struct("ip", F.col("busy_weight").alias("weight"))
    lists = [
        t.where("busy_weight is not null").groupBy("id").agg(F.sort_array(F.collect_list(item)).alias("busy")).checkpoint()
        for t in (device_ips, cookie_ips)
    ]
    rare = (
        device_ips.where("busy_weight is null")
        .select("ip", F.col("id").alias("device_id"))
        .join(evidence.select("ip", "weight"), "ip")
        .join(cookie_ips.where("busy_weight is null").select("ip", F.col("id").alias("cookie_id")), "ip")
        .groupBy("device_id", "cookie_id")
        .agg(F.sum("weight").alias("weight"), F.count(F.lit(1)).alias("n"))
    )
    busy = _through_busy_ips(*(t.select("id", F.col("busy.ip").alias("busy")) for t in lists), k, busy_ids)
    pairs = rare.unionByName(busy.select("*", F.lit(0.0).alias("weight"), F.lit(0).cast("long").alias("n")))
    pairs = pairs.groupBy("device_id", "cookie_id").agg(F.sum("weight").alias("weight"), F.sum("n").alias("n"))

    for key, t in zip(("device_id", "cookie_id"), lists):
        pairs = pairs.join(t.select(F.col("id").alias(key), F.col("busy").alias(f"{key}_busy")), key, "left")
    none = F.array().cast("array<struct<ip:string,weight:double>>")
    shared = F.coalesce(F.array_intersect("device_id_busy", "cookie_id_busy"), none)
    scored = pairs.select(
        "device_id",
        "cookie_id",
        (F.col("n") + F.size(shared)).alias("n_shared_ips"),
        (F.col("weight") + F.aggregate(shared, F.lit(0.0), lambda total, x: total + x["weight"])).alias("evidence"),
    )
    # Evidence falls from level to level; within one, all values tie.
    by_evidence = Window.partitionBy("device_id").orderBy(F.desc("evidence"))
    falls = F.coalesce((F.lag("evidence").over(by_evidence) - F.col("evidence") > TIE).cast("int"), F.lit(0))
    levels = scored.withColumn("_falls", falls).withColumn("_level", F.sum("_falls").over(by_evidence))
    rank = F.row_number().over(Window.partitionBy("device_id").orderBy("_level", "cookie_id"))
    return levels.withColumn("rank", rank).where(F.col("rank") <= k).select("device_id", "cookie_id", "rank", "n_shared_ips", "evidence")


RANK_CANDIDATE_COOKIES_SQL = """
WITH d AS (SELECT DISTINCT device_id, device_type, device_os FROM devices WHERE handle IS NULL OR handle = '-1'),
c AS (SELECT DISTINCT cookie_id, computer_os_type, browser_version, country FROM cookies WHERE handle IS NULL OR handle = '-1'),
o AS (SELECT DISTINCT device_or_cookie_id AS id, ip FROM id_ips),
w AS (SELECT ip, ln((SELECT count(DISTINCT id) FROM o) / count(*)) AS weight FROM o GROUP BY ip),
s AS (SELECT d.device_id, c.cookie_id, count(*) AS n_shared_ips, sum(weight) AS evidence
      FROM d JOIN o a ON a.id = d.device_id JOIN o b ON b.ip = a.ip JOIN c ON c.cookie_id = b.id JOIN w ON w.ip = a.ip GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY device_id ORDER BY round(evidence, 9) DESC, cookie_id) AS INTEGER) AS rank FROM s)
SELECT device_id, device_type, device_os, cookie_id, computer_os_type, browser_version, country, rank, n_shared_ips, evidence
FROM r JOIN d USING (device_id) JOIN c USING (cookie_id) WHERE rank <= 20
"""


def rank_candidate_cookies(spark: SparkSession, data_dir: str, query_table: str | None = None, k: int = SHORTLIST) -> DataFrame:
    """The ``k`` best ownerless cookies of each query device, by the IPs they share; stored.

    ``query_table`` is the path of a Parquet table whose ``device_id`` column lists the query
    devices, by default all ownerless ones. Devices that share no IP with an ownerless cookie have no row.
    """
    tables = [table_path(data_dir, t) for t in ("devices", "cookies", "id_ips")]
    st = Stages(spark, "candidate_shortlists", [*tables, *([query_table] if query_table else [])], {"k": k})
    devices = ownerless_devices(spark, data_dir).select("device_id", "device_type", "device_os")
    if query_table is not None:
        devices = devices.join(spark.read.parquet(query_table).select("device_id").distinct(), "device_id", "left_semi")
    cookies = ownerless_cookies(spark, data_dir).select("cookie_id", "computer_os_type", "browser_version", "country")
    ids, _ = stored_ids_on_ips(spark, data_dir)

    def build() -> DataFrame:
        best = shortlists(devices, cookies, ids, ip_evidence(spark, data_dir), k)
        described = best.join(devices, "device_id").join(cookies, "cookie_id")
        return described.select(*devices.columns, *cookies.columns, "rank", "n_shared_ips", "evidence")

    return st.table("shortlists", build)
