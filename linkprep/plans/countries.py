"""Fills in missing countries of devices and cookies from the entities seen on the same IPs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkprep.functions.columns import is_missing
from linkprep.operators.entities import one_per_id
from linkprep.operators.joins import pair_join
from linkprep.plans.common import load, stages
from linkprep.plans.observations import cookie_side, device_side, stored_ids_on_ips

# Sums of shares this close count as equal.
TIE = 1e-9

FILL_MISSING_COUNTRIES_SQL = f"""
WITH e AS (SELECT DISTINCT device_id AS id, 0 AS ind, country FROM devices UNION ALL SELECT DISTINCT cookie_id, 1, country FROM cookies),
o AS (SELECT DISTINCT device_or_cookie_id AS id, device_or_cookie_indicator AS ind, ip FROM id_ips WHERE ip IS NOT NULL),
n AS (SELECT ip, country, count(*) AS n FROM e JOIN o USING (id, ind) WHERE country NOT IN ('', '-1') GROUP BY ALL),
s AS (SELECT ip, country, n / sum(n) OVER (PARTITION BY ip) AS share FROM n),
t AS (SELECT id, ind, s.country, sum(share) AS total FROM e JOIN o USING (id, ind) JOIN s USING (ip)
      WHERE e.country IS NULL OR e.country IN ('', '-1') GROUP BY ALL),
f AS (SELECT id, ind, min(country) AS filled FROM (SELECT *, max(total) OVER (PARTITION BY id, ind) AS top FROM t)
      WHERE total >= top - {TIE} GROUP BY ALL)
SELECT id AS device_or_cookie_id, CAST(ind AS INTEGER) AS device_or_cookie_indicator, country,
       CASE WHEN country IS NULL OR country IN ('', '-1') THEN filled ELSE country END AS filled_country
FROM e LEFT JOIN f USING (id, ind)
"""


def likely_countries(entities: DataFrame, on_ips: DataFrame) -> DataFrame:
    """``kind``, ``id`` and ``likely_country`` of every entity without a country whose IPs have one.

    ``entities`` has one row per ``kind`` and ``id`` with its ``country`` (NULL if missing),
    ``on_ips`` one per ``kind``, ``id`` and ``ip``. Every IP votes with the shares of its
    countries. A carrier's gateway is first reduced to one row per country, so its many
    entities meet a short list; they are spread over several tasks.
    """
    # Entities with a country are counted, the others keep a row each, so both come from one join.
    own_row = {c: F.when(F.col("country").isNull(), F.col(c)) for c in ("kind", "id")}
    seen = on_ips.join(entities, ["kind", "id"]).withColumns(own_row)
    seen = seen.groupBy("ip", "country", "kind", "id").agg(F.count(F.lit(1)).alias("_n")).checkpoint()
    counts, unknown = seen.where(F.col("country").isNotNull()), seen.where(F.col("country").isNull()).select("kind", "id", "ip")
    share = F.col("_n") / F.sum("_n").over(Window.partitionBy("ip"))
    shares = counts.select("ip", F.col("country").alias("likely_country"), share.alias("_share"))
    votes = (
        pair_join(unknown, shares, ["ip"], ["kind", "id"], ["likely_country"], counted=(unknown, counts))
        .groupBy("kind", "id", "likely_country")
        .agg(F.sum("_share").alias("_votes"))
    )
    most = F.max("_votes").over(Window.partitionBy("kind", "id"))
    best = votes.withColumn("_most", most).where(F.col("_votes") >= F.col("_most") - TIE)
    return best.groupBy("kind", "id").agg(F.min("likely_country").alias("likely_country"))


def fill_missing_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every device and cookie with its country, or where that is missing the likeliest one by its IPs.

    Stores the device and the cookie table with their columns and ``filled_country``, and
    returns the countries of both. Only delivered countries vote, never filled ones.
    """
    st = stages(spark, "filled_countries", data_dir, ["devices", "cookies", "id_ips"])
    tables = {
        kind: one_per_id(table, key)
        for (kind, key), table in zip(((0, "device_id"), (1, "cookie_id")), load(spark, data_dir, "devices", "cookies"))
    }
    country = F.when(~is_missing("country") & (F.col("country") != ""), F.col("country"))

    def build() -> DataFrame:
        ids, _ = stored_ids_on_ips(spark, data_dir)
        # Only IDs and countries are compared here, not whole rows.
        devices, cookies = load(spark, data_dir, "devices", "cookies")
        columns = F.lit(0).alias("kind"), F.col("device_id").alias("id"), country.alias("country")
        entities = one_per_id(devices.select(*columns).union(cookies.select(F.lit(1), "cookie_id", country)), "id")
        on_ips = device_side(ids).select(F.lit(0).alias("kind"), F.col("device_id").alias("id"), "ip")
        return likely_countries(entities, on_ips.union(cookie_side(ids).select(F.lit(1), "cookie_id", "ip")))

    likely = st.table("likely", build)

    def filled(kind: int, name: str, key: str) -> DataFrame:
        found = likely.where(F.col("kind") == kind).select(F.col("id").alias(key), "likely_country")
        joined = tables[kind].join(found, key, "left").withColumn("filled_country", F.coalesce(country, "likely_country"))
        stored = st.table(name, lambda: joined.select(*tables[kind].columns, "filled_country"))
        return stored.select(
            F.col(key).alias("device_or_cookie_id"), F.lit(kind).alias("device_or_cookie_indicator"), "country", "filled_country"
        )

    return filled(0, "devices", "device_id").unionByName(filled(1, "cookies", "cookie_id"))
