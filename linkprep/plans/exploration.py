"""Exploration jobs: profiles of the entity, IP, property and click tables.

Each job returns a small report table computed in one aggregate query. The
``*_SQL`` constants state the same reports in SQL over the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkprep.operators import profiles
from linkprep.operators.joins import bounded_broadcast
from linkprep.plans.common import load
from linkprep.sources import files
from linkprep.sources.tables import SCHEMAS

PROFILE_DEVICES_SQL = """
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE handle IS NOT NULL AND handle <> '-1') AS n_known_rows,
       count(DISTINCT device_id) AS n_device_ids, count(DISTINCT device_type) AS n_device_types,
       count(DISTINCT device_os) AS n_device_os, count(DISTINCT country) AS n_countries,
       count(*) FILTER (WHERE handle IS NULL OR handle = '-1') AS n_missing,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE 100.0 * count(*) FILTER (WHERE handle IS NULL OR handle = '-1') / count(*) END::DOUBLE AS pct_missing
FROM devices
"""


def profile_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row profile of the device table."""
    (devices,) = load(spark, data_dir, "devices")
    return profiles.owner_profile(
        devices, "device_id", {"n_device_types": "device_type", "n_device_os": "device_os", "n_countries": "country"}
    )


PROFILE_COOKIES_SQL = """
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE handle IS NOT NULL AND handle <> '-1') AS n_known_rows,
       count(DISTINCT cookie_id) AS n_cookie_ids, count(DISTINCT computer_os_type) AS n_computer_os_types,
       count(DISTINCT browser_version) AS n_browser_versions, count(DISTINCT country) AS n_countries,
       count(*) FILTER (WHERE handle IS NULL OR handle = '-1') AS n_missing,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE 100.0 * count(*) FILTER (WHERE handle IS NULL OR handle = '-1') / count(*) END::DOUBLE AS pct_missing
FROM cookies
"""


def profile_cookies(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row profile of the cookie table."""
    (cookies,) = load(spark, data_dir, "cookies")
    return profiles.owner_profile(
        cookies,
        "cookie_id",
        {"n_computer_os_types": "computer_os_type", "n_browser_versions": "browser_version", "n_countries": "country"},
    )


PROFILE_ID_IPS_SQL = """
SELECT count(*) AS n_rows,
       count(DISTINCT device_or_cookie_id) FILTER (WHERE device_or_cookie_indicator = 0) AS n_devices,
       count(DISTINCT device_or_cookie_id) FILTER (WHERE device_or_cookie_indicator = 1) AS n_cookies,
       count(DISTINCT ip) AS n_ips, min(ip_freq_count) AS min_freq, max(ip_freq_count) AS max_freq
FROM id_ips
"""


def profile_id_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row profile of IP observations; frequencies compared as numbers."""
    (id_ips,) = load(spark, data_dir, "id_ips")
    return profiles.id_ip_profile(id_ips)


PROFILE_PROPERTIES_SQL = """
SELECT count(DISTINCT property_id) AS n_properties, count(DISTINCT category_id) AS n_categories
FROM property_categories
"""


def profile_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct properties and categories in the property catalogue."""
    (cats,) = load(spark, data_dir, "property_categories")
    return cats.agg(F.countDistinct("property_id").alias("n_properties"), F.countDistinct("category_id").alias("n_categories"))


def _bar_sql(table: str, column: str) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY n, value ASC NULLS FIRST) - 1 AS INTEGER) AS position, value, n
FROM (SELECT {column} AS value, count(*) AS n FROM {table} GROUP BY {column})
"""


DEVICE_TYPE_BAR_DATA_SQL = _bar_sql("devices", "device_type")
COOKIE_OS_BAR_DATA_SQL = _bar_sql("cookies", "computer_os_type")


def device_type_bar_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per device type from rarest to most common: the data behind the device-type chart."""
    (devices,) = load(spark, data_dir, "devices")
    return profiles.frequency_positions(devices, "device_type")


def cookie_os_bar_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per cookie operating system from rarest to most common."""
    (cookies,) = load(spark, data_dir, "cookies")
    return profiles.frequency_positions(cookies, "computer_os_type")


ID_IP_COUNTS_BY_KIND_SQL = """
SELECT device_or_cookie_indicator, sum(n)::BIGINT AS n_rows, count(*) AS n_distinct_rows,
       count(DISTINCT device_or_cookie_id) AS n_distinct_ids
FROM (SELECT *, count(*) AS n FROM id_ips GROUP BY ALL)
GROUP BY device_or_cookie_indicator
"""


def id_ip_counts_by_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct whole rows and distinct IDs of IP observations, per entity kind."""
    (id_ips,) = load(spark, data_dir, "id_ips")
    return profiles.counts_by_kind(id_ips)


IP_ENTITY_COUNTS_SQL = """
SELECT ip, count(*) AS n_rows, count(DISTINCT device_or_cookie_id) AS n_entities,
       count(DISTINCT device_or_cookie_id) FILTER (WHERE device_or_cookie_indicator = 0) AS n_devices,
       count(DISTINCT device_or_cookie_id) FILTER (WHERE device_or_cookie_indicator = 1) AS n_cookies,
       coalesce(sum(ip_freq_count), 0)::BIGINT AS total_freq
FROM id_ips WHERE ip IS NOT NULL GROUP BY ip
"""


def ip_entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per IP: rows, entities, devices, cookies and summed frequency, to find busy IPs before pairing."""
    (id_ips,) = load(spark, data_dir, "id_ips")
    return profiles.ip_entity_counts(id_ips)


PROFILE_CLICKS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null,
       {"count(*) FILTER (WHERE " + c + " = '')" if t == "string" else "CAST(0 AS BIGINT)"} AS n_blank,
       count(DISTINCT {c}) AS n_distinct,
       {"CAST(max(length(" + c + ")) AS INTEGER)" if t == "string" else "CAST(NULL AS INTEGER)"} AS max_length
FROM ad_clicks"""
    for c, t in [(f.name, f.dataType.simpleString()) for f in SCHEMAS["ad_clicks"].fields]
)


def profile_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per click-log column: rows, NULLs, blanks, distinct values and longest text."""
    (clicks,) = load(spark, data_dir, "ad_clicks")
    return profiles.column_profile(clicks)


UNKNOWN_PROPERTY_ROWS_SQL = """
SELECT device_or_cookie_indicator, property_id, property_freq_count, count(*) AS n_rows
FROM id_properties WHERE device_or_cookie_id = '-1'
GROUP BY device_or_cookie_indicator, property_id, property_freq_count
"""


def unknown_property_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Property observations whose entity ID is the missing marker, with how often each occurs."""
    (props,) = load(spark, data_dir, "id_properties")
    return (
        props.where(F.col("device_or_cookie_id") == "-1")
        .groupBy("device_or_cookie_indicator", "property_id", "property_freq_count")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def describe_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns and types of each loaded entity and click table, in table order."""
    rows = []
    for name in SCHEMAS:
        (df,) = load(spark, data_dir, name)
        rows += [(name, *column) for column in files.describe_schema(df)]
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string")


# Approximate reports: bounded-memory sketches, each within a stated error.

APPROX_DISTINCT_COLUMNS = {
    "devices": ["device_id", "handle"],
    "cookies": ["cookie_id", "handle"],
    "id_ips": ["device_or_cookie_id", "ip"],
    "id_properties": ["property_id"],
    "ad_clicks": ["ip_num", "user_agent"],
}


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimates (about 1% error) of distinct IDs, owners, IPs, properties and clickers."""
    out = None
    for table, columns in APPROX_DISTINCT_COLUMNS.items():
        (df,) = load(spark, data_dir, table)
        part = profiles.approx_distinct(df, table, columns)
        out = part if out is None else out.unionByName(part)
    return out


QUANTILES = [0.01, 0.25, 0.5, 0.75, 0.99]


def approx_ip_freq_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles of how often an entity is seen on an IP, rank error about 1e-4."""
    (id_ips,) = load(spark, data_dir, "id_ips")
    return profiles.approx_quantiles(id_ips, "ip_freq_count", QUANTILES)


def approx_top_ips(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """IPs carrying at least 1% of all IP observations, with their row counts."""
    (id_ips,) = load(spark, data_dir, "id_ips")
    return profiles.heavy_hitters(id_ips, "ip", share)


ENTITY_CATEGORY_COUNTS_SQL = """
WITH links AS (SELECT DISTINCT property_id, category_id FROM property_categories)
SELECT p.device_or_cookie_id, p.device_or_cookie_indicator, l.category_id,
       count(*) AS n_rows, coalesce(sum(p.property_freq_count), 0)::BIGINT AS total_freq
FROM id_properties p JOIN links l ON p.property_id = l.property_id
WHERE p.device_or_cookie_id <> '-1'
GROUP BY p.device_or_cookie_id, p.device_or_cookie_indicator, l.category_id
"""


def entity_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per entity and property category: property observations in that category and their
    summed frequency, a behaviour profile of each device or cookie for matching.

    Observations of the missing-marker entity are left out; a property in
    several categories counts once in each, and uncategorised properties in
    none. The catalogue is joined by broadcast when its size allows, so the
    most popular properties never gather in one shuffle task.
    """
    props, cats = load(spark, data_dir, "id_properties", "property_categories")
    links = bounded_broadcast(cats.select("property_id", "category_id").distinct())
    return (
        props.where(F.col("device_or_cookie_id") != "-1")
        .join(links, "property_id")
        .groupBy("device_or_cookie_id", "device_or_cookie_indicator", "category_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.coalesce(F.sum("property_freq_count"), F.lit(0)).cast("long").alias("total_freq"),
        )
    )
