"""Who shares an IP with whom, without listing the pairs.

On an IP with ``n`` entities there are ``n * n`` pairs, so a carrier's gateway has too many to store.
Most of its entities were seen on the same IPs, though. Entities with equal sets of IPs form a class; the members
of every class and the IPs of every class say the same as all pairs and take no more rows than the
observations. ``shared_ip_partners`` lists the pairs of chosen entities from them, busy IPs included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkprep.operators.joins import bounded_broadcast, pair_join
from linkprep.plans.common import load, stages
from linkprep.plans.observations import ID, IND


def class_members(seen: DataFrame) -> DataFrame:
    """``id``, ``ind``, ``class_id`` and ``n_ips`` of every entity in the distinct rows ``id``, ``ind``, ``ip``.

    The class is named after a 128-bit hash of the set of IPs, added up in any order: no set is ever
    gathered, and a class that holds a third of all entities needs no join.
    """
    halves = [F.hex(F.bit_xor(F.xxhash64(F.lit(seed), "ip"))) for seed in (0, 1)]
    n_ips = F.count(F.lit(1))
    return seen.groupBy("id", "ind").agg(F.concat_ws("-", n_ips, *halves).alias("class_id"), n_ips.alias("n_ips"))


def stored_ip_classes(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The stored members (see ``class_members``) and the ``class_id``, ``ip`` rows of all classes."""
    (id_ips,) = load(spark, data_dir, "id_ips")
    st = stages(spark, "ip_classes", data_dir, ["id_ips"])
    seen = id_ips.select(F.col(ID).alias("id"), F.col(IND).alias("ind"), "ip").dropna().distinct()
    members = st.table("members", lambda: class_members(seen))

    def ips() -> DataFrame:
        one_each = members.groupBy("class_id").agg(F.min(F.struct("id", "ind")).alias("_one")).select("class_id", "_one.*")
        return seen.join(one_each, ["id", "ind"]).select("class_id", "ip")

    return members, st.table("ips", ips)


def shared_ip_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every device and cookie with its class: entities of one class were seen on exactly the same IPs."""
    members, _ = stored_ip_classes(spark, data_dir)
    return members.select(F.col("id").alias(ID), F.col("ind").alias(IND), "class_id", "n_ips")


def shared_ip_partners(spark: SparkSession, data_dir: str, entities: DataFrame) -> DataFrame:
    """All entities that share an IP with those whose IDs the first column of ``entities`` lists.

    One row per common ``ip`` and pair of different IDs, with the indicators of both.
    """
    members, ips = stored_ip_classes(spark, data_dir)
    chosen = members.join(bounded_broadcast(entities.toDF("id").distinct()), "id", "left_semi")
    on_ips = chosen.select(F.col("id").alias("id_a"), F.col("ind").alias("indicator_a"), "class_id").join(ips, "class_id").drop("class_id")
    classes = pair_join(on_ips, ips, ["ip"], ["id_a", "indicator_a"], ["class_id"])
    others = members.select(F.col("id").alias("id_b"), F.col("ind").alias("indicator_b"), "class_id")
    pairs = pair_join(classes, others, ["class_id"], ["ip", "id_a", "indicator_a"], ["id_b", "indicator_b"])
    return pairs.where("id_a <> id_b").select("ip", "id_a", "indicator_a", "id_b", "indicator_b")
