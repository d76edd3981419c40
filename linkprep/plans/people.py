"""Owner-level jobs: who probably owns a device, and one profile per known owner.

Both work from distinct (entity, IP) rows, so repeated observations change
nothing. Every count is aggregated per owner and IP before IPs or owners are
compared, so a gateway IP or a pooled account stays a short list of counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkprep.functions.columns import MISSING, is_known
from linkprep.operators.entities import known_owner, one_per_id
from linkprep.plans.common import load
from linkprep.plans.observations import ID, IND, cookie_side, device_side, stored_ids_on_ips

_KNOWN = "handle IS NOT NULL AND handle <> '-1'"


def _largest(amount: str, name: str) -> Column:
    """The ``name`` with the largest ``amount``; ties go to the smallest text."""
    return F.min(F.struct((-F.col(amount)).alias("amount"), F.col(name).alias("name"))).getField("name")


LIKELY_DEVICE_OWNERS_SQL = f"""
WITH dev AS (SELECT DISTINCT device_id, handle FROM devices),
ck AS (SELECT DISTINCT cookie_id, handle FROM cookies),
cip AS (SELECT DISTINCT o.ip, ck.cookie_id, ck.handle FROM id_ips o JOIN ck ON ck.cookie_id = o.device_or_cookie_id
        WHERE o.device_or_cookie_indicator = 1 AND o.ip IS NOT NULL),
total AS (SELECT ip, count(*) AS n FROM cip GROUP BY ip),
own AS (SELECT ip, handle, count(*) AS n FROM cip WHERE {_KNOWN} GROUP BY ip, handle),
dip AS (SELECT DISTINCT device_or_cookie_id AS device_id, ip FROM id_ips WHERE device_or_cookie_indicator = 0),
ranked AS (SELECT dip.device_id, own.handle AS likely_handle, own.n / total.n AS share, own.n AS n_cookies,
                  row_number() OVER (PARTITION BY dip.device_id ORDER BY own.n / total.n DESC, own.n DESC, own.handle) AS r
           FROM dip JOIN own ON own.ip = dip.ip JOIN total ON total.ip = dip.ip)
SELECT dev.device_id, dev.handle, r.likely_handle, r.share, r.n_cookies
FROM dev LEFT JOIN ranked r ON r.device_id = dev.device_id AND r.r = 1
"""


def likely_device_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every device the known owner who holds the largest share of the cookies on one of its IPs.

    Within one IP the largest share is the largest number of cookies, so each
    IP is first reduced to its leading owner, and a device compares only the
    leaders of its IPs. Ties go to more cookies, then to the smallest handle.
    Devices without a known owner's cookie on their IPs get NULL.
    """
    devices, cookies = load(spark, data_dir, "devices", "cookies")
    ids, _ = stored_ids_on_ips(spark, data_dir)
    per_owner = (
        cookie_side(ids)
        .join(one_per_id(cookies.select("cookie_id", "handle"), "cookie_id"), "cookie_id")
        .groupBy("ip", "handle")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    leader = F.min(F.when(is_known("handle"), F.struct((-F.col("_n")).alias("n"), F.col("handle").alias("owner"))))
    leaders = (
        per_owner.groupBy("ip")
        .agg(F.sum("_n").alias("_total"), leader.alias("_leader"))
        .where(F.col("_leader").isNotNull())
        .select("ip", (F.col("_leader.n") / F.col("_total")).alias("share"), "_leader.n", "_leader.owner")
    )
    best = device_side(ids).join(leaders, "ip").groupBy("device_id").agg(F.min(F.struct("share", "n", "owner")).alias("_best"))
    return (
        one_per_id(devices.select("device_id", "handle"), "device_id")
        .join(best, "device_id", "left")
        .select(
            "device_id",
            "handle",
            F.col("_best.owner").alias("likely_handle"),
            (-F.col("_best.share")).alias("share"),
            (-F.col("_best.n")).alias("n_cookies"),
        )
    )


PERSON_PROFILES_SQL = f"""
WITH ent AS (SELECT DISTINCT handle, device_id AS id, 0 AS ind, country FROM devices WHERE {_KNOWN}
             UNION ALL SELECT DISTINCT handle, cookie_id, 1, country FROM cookies WHERE {_KNOWN}),
size AS (SELECT handle, count(*) FILTER (ind = 0) AS n_devices, count(*) FILTER (ind = 1) AS n_cookies,
                count(DISTINCT country) FILTER (country <> '-1') AS n_countries FROM ent GROUP BY handle),
ips AS (SELECT e.handle, o.ip, count(DISTINCT e.id) AS n FROM ent e
        JOIN id_ips o ON o.device_or_cookie_id = e.id AND o.device_or_cookie_indicator = e.ind
        WHERE o.ip IS NOT NULL GROUP BY e.handle, o.ip),
ip AS (SELECT handle, count(*) AS n_ips, first(ip ORDER BY n DESC, ip) AS home_ip FROM ips GROUP BY handle),
props AS (SELECT device_or_cookie_id AS id, device_or_cookie_indicator AS ind, property_id,
                 max(coalesce(property_freq_count, 0)) AS freq
          FROM id_properties WHERE property_id <> '-1' GROUP BY ALL),
links AS (SELECT DISTINCT property_id, category_id FROM property_categories WHERE category_id IS NOT NULL),
cats AS (SELECT e.handle, l.category_id, sum(p.freq) AS freq FROM ent e JOIN props p ON p.id = e.id AND p.ind = e.ind
         JOIN links l ON l.property_id = p.property_id GROUP BY e.handle, l.category_id),
cat AS (SELECT handle, count(*) AS n_categories, first(category_id ORDER BY freq DESC, category_id) AS top_category
        FROM cats GROUP BY handle)
SELECT s.handle, s.n_devices, s.n_cookies, s.n_countries, coalesce(ip.n_ips, 0) AS n_ips, ip.home_ip,
       coalesce(cat.n_categories, 0) AS n_categories, cat.top_category
FROM size s LEFT JOIN ip ON ip.handle = s.handle LEFT JOIN cat ON cat.handle = s.handle
"""


def person_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per known owner: devices, cookies, countries, IPs, home IP and main interest.

    The home IP is where most of the owner's devices and cookies were seen. An
    entity's interest in a property is its largest stated frequency and counts
    in full for each of the property's categories. Ties go to the smallest text.
    """
    devices, cookies, props, cats = load(spark, data_dir, "devices", "cookies", "id_properties", "property_categories")

    def owned(df: DataFrame, id_col: str, indicator: int) -> DataFrame:
        rows = known_owner(df).select("handle", F.col(id_col).alias("id"), F.lit(indicator).alias("ind"), "country")
        return one_per_id(rows, "id")

    entities = owned(devices, "device_id", 0).unionByName(owned(cookies, "cookie_id", 1))
    owners = entities.select("handle", "id", "ind")
    sizes = entities.groupBy("handle").agg(
        F.count_if(F.col("ind") == 0).alias("n_devices"),
        F.count_if(F.col("ind") == 1).alias("n_cookies"),
        F.countDistinct(F.when(F.col("country") != MISSING, F.col("country"))).alias("n_countries"),
    )

    ids, _ = stored_ids_on_ips(spark, data_dir)
    seen = F.when(F.col("ind") == 0, F.col("is_device")).otherwise(F.col("is_cookie")) == 1
    ips = owners.join(ids, "id").where(seen).groupBy("handle", "ip").agg(F.count(F.lit(1)).alias("_n"))
    homes = ips.groupBy("handle").agg(F.count(F.lit(1)).alias("n_ips"), _largest("_n", "ip").alias("home_ip"))

    interest = (
        props.where(F.col("property_id") != MISSING)
        .groupBy(F.col(ID).alias("id"), F.col(IND).alias("ind"), "property_id")
        .agg(F.max(F.coalesce("property_freq_count", F.lit(0))).alias("_freq"))
    )
    links = cats.where(F.col("category_id").isNotNull()).select("property_id", "category_id").distinct()
    by_category = (
        owners.join(interest, ["id", "ind"])
        .groupBy("handle", "property_id")
        .agg(F.sum("_freq").alias("_freq"))
        .join(links, "property_id")
        .groupBy("handle", "category_id")
        .agg(F.sum("_freq").alias("_freq"))
    )
    interests = by_category.groupBy("handle").agg(
        F.count(F.lit(1)).alias("n_categories"), _largest("_freq", "category_id").alias("top_category")
    )
    return (
        sizes.join(homes, "handle", "left")
        .join(interests, "handle", "left")
        .select(
            "handle", "n_devices", "n_cookies", "n_countries",
            F.coalesce("n_ips", F.lit(0)).alias("n_ips"), "home_ip",
            F.coalesce("n_categories", F.lit(0)).alias("n_categories"), "top_category",
        )
    )
