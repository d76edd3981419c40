"""Matches ownerless devices to ownerless cookies by shared IPs and country.

A device and a cookie are compared by their shared evidence, the sum of
``ln(N / n)`` over the IPs both were seen on (``N`` IDs in all, ``n`` on that
IP), and by whether their countries are equal. A logistic model fitted on the
labelled pairs weighs the two.

A gateway IP joins a large share of all devices to a large share of all
cookies, so its pairs are never listed. Pairs are formed on IPs with at most
``BUSY_IDS`` IDs and get the evidence of busy IPs added. Cookies that share
only busy IPs with a device all score alike when they have the same busy IPs
and country, so one cookie, the smallest, stands for each such class, and
devices are grouped in the same way. This loses no match: where the class's
cookie also shares other IPs with the device, it is scored among the pairs too,
and higher.

Classes are too many to be compared with each other on a gateway IP as well. They meet
by the set of busy IPs they share: a cookie on all IPs of a set scores at least as much as
one that shares just this set with the device, so the smallest cookie of the device's country
and the smallest of another one are enough. Sets grow one IP at a time, and only
while many classes of cookies have them; a set with few lists them all.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkprep.functions.columns import sigmoid
from linkprep.operators import model
from linkprep.operators.entities import one_per_id
from linkprep.plans.common import load
from linkprep.plans.matching import ownerless_cookies, ownerless_devices, training_pairs
from linkprep.plans.observations import ID, cookie_side, device_side, stored_ids_on_ips
from linkprep.plans.pair_features import shared_items
from linkprep.sources.store import Stages
from linkprep.sources.tables import table_path

# IPs with more IDs than this are compared by classes of entities instead of pair by pair.
BUSY_IDS = 1000
# A set of busy IPs with at most this many classes of cookies lists them all.
FEW_CLASSES = 50
# Scores this close count as equal.
TIE = 1e-6
# The model minimises mean log-loss plus half of this times the squared weights.
PENALTY = 0.01
FEATURES = ["intercept", "shared_evidence", "same_country"]


def _same(a: Column, b: Column) -> Column:
    return F.coalesce((a == b).cast("double"), F.lit(0.0))


def ip_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(ip, n_ids, weight)``: what sharing an IP says, ``ln(N / n)``."""
    (id_ips,) = load(spark, data_dir, "id_ips")
    total = id_ips.agg(F.countDistinct(ID)).first()[0]
    _, sizes = stored_ids_on_ips(spark, data_dir)
    return sizes.withColumn("weight", F.log(F.lit(float(total)) / F.col("n_ids")))


def match_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's weights, fitted on all labelled pairs; stored."""
    labelled = training_pairs(spark, data_dir)
    (devices,) = load(spark, data_dir, "devices")

    def build() -> DataFrame:
        ids, _ = stored_ids_on_ips(spark, data_dir)
        on_ips = device_side(ids).join(ip_evidence(spark, data_dir).select("ip", "weight"), "ip")
        shared = shared_items(labelled, on_ips, cookie_side(ids), "ip", "_n")
        country = one_per_id(devices.select("device_id", F.col("country").alias("_country")), "device_id")
        rows = (
            labelled.join(shared, ["device_id", "cookie_id"], "left")
            .join(country, "device_id", "left")
            .select(
                F.lit(1.0).alias("intercept"),
                F.coalesce("_weight", F.lit(0.0)).alias("shared_evidence"),
                _same(F.col("_country"), F.col("country")).alias("same_country"),
                "flag",
            )
        )
        return model.train_newton(rows, FEATURES, "flag", PENALTY)

    return ip_matching_stages(spark, data_dir).table("weights", build)


def ip_matching_stages(spark: SparkSession, data_dir: str, *more_inputs: str) -> Stages:
    tables = [table_path(data_dir, t) for t in ("devices", "cookies", "id_ips")]
    return Stages(spark, "ip_matching", [*tables, *more_inputs])


def _with_busy_ips(entities: DataFrame, on_ips: DataFrame, key: str) -> DataFrame:
    """``entities`` with the sorted list of their busy IPs and those IPs' weights."""
    busy = on_ips.where("busy").groupBy(key).agg(F.sort_array(F.collect_set(F.struct("ip", "weight"))).alias("busy_ips"))
    return entities.join(busy, key, "left").withColumn(
        "busy_ips", F.coalesce("busy_ips", F.array().cast("array<struct<ip:string,weight:double>>"))
    )


def grown_sets(sets: DataFrame) -> DataFrame:
    """Every set of IPs (``ips``) with one more of the entity's ``busy`` IPs behind its last, the one ``at`` that place."""
    after = F.explode(F.when(F.col("at") + 1 < F.size("busy"), F.sequence(F.col("at") + 1, F.size("busy") - 1)))
    grown = sets.withColumn("at", after)
    return grown.withColumn("ips", F.concat("ips", F.array(F.col("busy")[F.col("at")])))


def _class_candidates(devices: DataFrame, cookies: DataFrame, few: int) -> DataFrame:
    """The classes of cookies among which each class of devices has its best one, with the columns of both.

    ``devices`` and ``cookies`` hold one row per class: ``class_id`` or ``cookie_id``, the country and the busy IPs.
    """

    def sets_of(classes: DataFrame, busy_ips: str) -> DataFrame:
        start = {"busy": F.col(f"{busy_ips}.ip"), "ips": F.array().cast("array<string>"), "at": F.lit(-1)}
        return grown_sets(classes.withColumns(start)).checkpoint()

    d, c = sets_of(devices, "busy_ips"), sets_of(cookies, "cookie_busy_ips")
    cookie = F.struct("cookie_id", "cookie_country", "cookie_busy_ips").alias("_cookie")
    by_id = F.row_number().over(Window.partitionBy("ips").orderBy("_cookie.cookie_id"))
    found = []
    while True:
        sizes = c.groupBy("ips").agg(F.count(F.lit(1)).alias("n")).join(d.select("ips").distinct(), "ips", "left_semi").checkpoint()
        many = sizes.where(F.col("n") > few).select("ips")
        listed = c.join(sizes.where(F.col("n") <= few), "ips", "left_semi").select("ips", cookie)
        first = c.join(many, "ips", "left_semi").groupBy("ips", "cookie_country").agg(F.min(cookie).alias("_cookie")).checkpoint()
        # Of the smallest cookies of two countries, one is from another country than the device.
        others = first.withColumn("_rank", by_id).where(F.col("_rank") <= 2).select("ips", "_cookie")
        own = first.select("ips", F.col("cookie_country").alias("country"), "_cookie")
        for joined in (d.join(listed.unionByName(others), "ips"), d.join(own, ["ips", "country"])):
            found.append(joined.select(*devices.columns, "_cookie.*"))
        if many.isEmpty():
            return reduce(DataFrame.unionByName, found)
        d, c = (grown_sets(t.join(many, "ips", "left_semi")).checkpoint() for t in (d, c))


def best_matches(
    devices: DataFrame,
    cookies: DataFrame,
    ids: DataFrame,
    evidence: DataFrame,
    weights: list[float],
    busy_ids: int = BUSY_IDS,
    few_classes: int = FEW_CLASSES,
) -> DataFrame:
    """Per device of ``devices`` the cookie of ``cookies`` with the highest score among those that
    share an IP with it; both tables hold one row per ID with its ``country``.

    Scores within ``TIE`` of the highest are ties and go to the smallest cookie
    ID. Devices without a candidate get NULL.
    """
    base, per_evidence, per_country = weights
    # Were shared IPs evidence against a match, a class's cookie would not bound its score; compare all pairs then.
    busy = (F.col("n_ids") > busy_ids) & F.lit(per_evidence > 0)
    ip_weights = evidence.select("ip", "weight", busy.alias("busy"))
    device_ips = device_side(ids).join(devices.select("device_id"), "device_id").join(ip_weights, "ip")
    cookie_ips = cookie_side(ids).join(cookies.select("cookie_id"), "cookie_id").join(ip_weights, "ip")
    d = _with_busy_ips(devices.select("device_id", "country"), device_ips, "device_id")
    c = _with_busy_ips(cookies.select("cookie_id", "country"), cookie_ips, "cookie_id")
    c = c.select("cookie_id", F.col("country").alias("cookie_country"), F.col("busy_ips").alias("cookie_busy_ips"))

    shared_busy = F.aggregate(F.array_intersect("busy_ips", "cookie_busy_ips"), F.lit(0.0), lambda s, x: s + x["weight"])

    def score(shared: Column) -> Column:
        same = _same(F.col("country"), F.col("cookie_country"))
        return (F.lit(base) + F.lit(per_evidence) * shared + F.lit(per_country) * same).alias("score")

    pairs = (
        device_ips.where("not busy")
        .join(cookie_ips.where("not busy").select("ip", "cookie_id"), "ip")
        .groupBy("device_id", "cookie_id")
        .agg(F.sum("weight").alias("_rare"))
        .join(d, "device_id")
        .join(c, "cookie_id")
        .select("device_id", "cookie_id", score(F.col("_rare") + shared_busy))
    )

    device_classes = d.where(F.size("busy_ips") > 0).groupBy("busy_ips", "country").agg(F.min("device_id").alias("class_id"))
    cookie_classes = (
        c.where(F.size("cookie_busy_ips") > 0)
        .groupBy("cookie_busy_ips", "cookie_country")
        .agg(F.min("cookie_id").alias("cookie_id"))
    )
    class_scores = (
        _class_candidates(device_classes, cookie_classes, few_classes)
        .select("class_id", "cookie_id", score(shared_busy))
        .groupBy("class_id", "score")
        .agg(F.min("cookie_id").alias("cookie_id"))
    )
    named = device_classes.select("class_id", F.col("busy_ips").alias("_ips"), F.col("country").alias("_country"))
    members = d.join(named, (F.col("busy_ips") == F.col("_ips")) & F.col("country").eqNullSafe(F.col("_country")))
    by_class = members.select("device_id", "class_id").join(_near_best(class_scores, "class_id"), "class_id")

    candidates = _near_best(pairs, "device_id").unionByName(by_class.select("device_id", "cookie_id", "score"))
    best = _near_best(candidates, "device_id").groupBy("device_id").agg(F.min(F.struct("cookie_id", "score")).alias("_best"))
    probability = sigmoid(F.col("_best.score"))
    return devices.join(best, "device_id", "left").select(
        "device_id",
        F.col("_best.cookie_id").alias("cookie_id"),
        probability.alias("probability"),
        (probability > 0.5).cast("int").alias("prediction"),
    )


def _near_best(scored: DataFrame, key: str) -> DataFrame:
    """Rows whose score ties with the highest of their ``key``."""
    top = F.max("score").over(Window.partitionBy(key))
    return scored.withColumn("_top", top).where(F.col("score") >= F.col("_top") - TIE).drop("_top")


def match_ownerless_devices(spark: SparkSession, data_dir: str, query_table: str | None = None) -> DataFrame:
    """The most likely ownerless cookie of each query device, with its match probability; stored.

    ``query_table`` is the path of a Parquet table whose ``device_id`` column
    lists the query devices; without it all ownerless devices are matched.
    Listed IDs that are no ownerless device are left out.
    """
    weights = model.weights_of(match_weights(spark, data_dir))
    ids, _ = stored_ids_on_ips(spark, data_dir)
    devices = ownerless_devices(spark, data_dir).select("device_id", "country")
    st = ip_matching_stages(spark, data_dir)
    if query_table is not None:
        queries = spark.read.parquet(query_table).select("device_id").distinct()
        devices = devices.join(queries, "device_id", "left_semi")
        st = ip_matching_stages(spark, data_dir, query_table)
    cookies = ownerless_cookies(spark, data_dir).select("cookie_id", "country")
    return st.table("matches", lambda: best_matches(devices, cookies, ids, ip_evidence(spark, data_dir), weights))
