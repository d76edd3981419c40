"""Pair features that compare a device with a cookie, and a match model on them.

The code-based match model sees five categories as magnitudes and nothing
that relates the device to the cookie. Here each labelled pair gets:

* ``n_shared_ips``: IPs both were seen on,
* ``shared_ip_weight``: the same, each IP counted as one over the number of its
  entities, so a gateway that everyone uses says little,
* ``shared_categories``: property categories both were seen in,
* ``same_country``: 1 when the device's and the cookie's country are equal.

Features are computed only for the given pairs: each pair is joined to its
device's IPs and categories and then to the cookie's by an equi-join on
(cookie, item), so the work grows with the pairs and their entities' items, not
with all pairs that share an IP.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkprep.functions.columns import sample_hash, strip_id_prefix
from linkprep.operators import model
from linkprep.operators.entities import one_per_id
from linkprep.operators.joins import pair_join
from linkprep.plans.common import load
from linkprep.plans.exploration import entity_category_counts
from linkprep.plans.matching import TRAINING_PAIRS_SQL, matching_stages, training_pairs
from linkprep.plans.model import FEATURES
from linkprep.plans.encoding import encode_training_pairs
from linkprep.plans.observations import cookie_side, device_side, stored_ids_on_ips

PAIR_FEATURES = ["n_shared_ips", "log_shared_ips", "shared_ip_weight", "shared_categories", "same_country"]


def shared_rows(
    pairs: DataFrame, device_items: DataFrame, cookie_items: DataFrame, item: list[str], counted: DataFrame | None = None
) -> DataFrame:
    """One row per pair of ``pairs`` and item (equal in the columns ``item``) that both entities have.

    A device in many pairs with many items (a pooled account) multiplies its
    rows, so the first join salts such devices over several tasks. ``counted``
    is a cheaper table with as many rows per device as ``device_items``.
    """
    ids = pairs.select("device_id", "cookie_id")
    cheaper = None if counted is None else (ids, counted)
    per_device = pair_join(ids, device_items, ["device_id"], ["cookie_id"], item, counted=cheaper)
    # IDs begin alike, which makes them slow to sort; their hash in front settles nearly every comparison.
    key = F.xxhash64("cookie_id", *item)
    return per_device.withColumn("_key", key).join(cookie_items.withColumn("_key", key), ["_key", "cookie_id", *item]).drop("_key")


def shared_items(pairs: DataFrame, device_items: DataFrame, cookie_items: DataFrame, item: str, name: str) -> DataFrame:
    """Per (device_id, cookie_id) of ``pairs``: the number of ``item`` values both entities have, and
    the sum of their ``weight`` (as ``_weight``) when the device's items have one."""
    both = shared_rows(pairs, device_items, cookie_items, [item])
    weight = [F.sum("weight").alias("_weight")] if "weight" in device_items.columns else []
    return both.groupBy("device_id", "cookie_id").agg(F.count(F.lit(1)).alias(name), *weight)


def pair_features(spark: SparkSession, data_dir: str, pairs: DataFrame) -> DataFrame:
    """``pairs`` (with device_id, cookie_id and the cookie's country) with the pair features added."""
    (devices,) = load(spark, data_dir, "devices")
    ids, sizes = stored_ids_on_ips(spark, data_dir)
    weights = sizes.select("ip", (1 / F.col("n_ids")).alias("weight"))
    cats = entity_category_counts(spark, data_dir).select(
        F.col("device_or_cookie_id").alias("id"), F.col("device_or_cookie_indicator").alias("ind"), "category_id"
    )

    def items(ips: DataFrame, indicator: int, key: str) -> DataFrame:
        """IPs and categories of the devices or cookies in one table."""
        categories = cats.where(F.col("ind") == indicator).select(
            F.col("id").alias(key), F.lit(False).alias("is_ip"), F.col("category_id").alias("item")
        )
        return ips.withColumn("is_ip", F.lit(True)).withColumnRenamed("ip", "item").unionByName(categories, allowMissingColumns=True)

    dev_ips = device_side(ids)
    shared = shared_rows(
        pairs,
        items(dev_ips.join(weights, "ip"), 0, "device_id"),
        items(cookie_side(ids), 1, "cookie_id"),
        ["is_ip", "item"],
        counted=items(dev_ips, 0, "device_id"),
    )
    pair = F.xxhash64("device_id", "cookie_id")
    found = shared.groupBy(pair.alias("_pair"), "device_id", "cookie_id").agg(
        F.count_if("is_ip").alias("_ips"), F.sum("weight").alias("_weight"), F.count_if(~F.col("is_ip")).alias("_categories")
    )
    dev_country = one_per_id(devices.select("device_id", F.col("country").alias("_device_country")), "device_id")
    out = pairs.withColumn("_pair", pair).join(found, ["_pair", "device_id", "cookie_id"], "left").join(dev_country, "device_id", "left")
    shared_ips = F.coalesce("_ips", F.lit(0)).cast("double")
    return out.select(
        *pairs.columns,
        shared_ips.alias("n_shared_ips"),
        F.log1p(shared_ips).alias("log_shared_ips"),
        F.coalesce("_weight", F.lit(0.0)).alias("shared_ip_weight"),
        F.coalesce("_categories", F.lit(0)).cast("double").alias("shared_categories"),
        F.coalesce((F.col("_device_country") == F.col("country")).cast("double"), F.lit(0.0)).alias("same_country"),
    )


TRAINING_PAIR_FEATURES_SQL = f"""
WITH tp AS ({TRAINING_PAIRS_SQL}),
ent AS (SELECT DISTINCT ip, device_or_cookie_id AS id, device_or_cookie_indicator AS ind FROM id_ips WHERE ip IS NOT NULL),
ipw AS (SELECT ip, 1.0 / count(DISTINCT id) AS weight FROM ent GROUP BY ip),
ips AS (SELECT tp.device_id, tp.cookie_id, count(*) AS n, sum(ipw.weight) AS w
        FROM tp JOIN ent d ON d.id = tp.device_id AND d.ind = 0 JOIN ipw ON ipw.ip = d.ip
                JOIN ent c ON c.id = tp.cookie_id AND c.ind = 1 AND c.ip = d.ip
        GROUP BY tp.device_id, tp.cookie_id),
cats AS (SELECT DISTINCT p.device_or_cookie_id AS id, p.device_or_cookie_indicator AS ind, l.category_id
         FROM id_properties p JOIN (SELECT DISTINCT property_id, category_id FROM property_categories) l
           ON p.property_id = l.property_id
         WHERE p.device_or_cookie_id <> '-1'),
shc AS (SELECT tp.device_id, tp.cookie_id, count(*) AS n
        FROM tp JOIN cats d ON d.id = tp.device_id AND d.ind = 0
                JOIN cats c ON c.id = tp.cookie_id AND c.ind = 1 AND c.category_id = d.category_id
        GROUP BY tp.device_id, tp.cookie_id),
dc AS (SELECT DISTINCT device_id, country AS device_country FROM devices)
SELECT tp.handle, tp.device_id, tp.device_type, tp.device_os, tp.cookie_id, tp.computer_os_type,
       tp.browser_version, tp.country, tp.flag,
       CAST(coalesce(ips.n, 0) AS DOUBLE) AS n_shared_ips, ln(1 + coalesce(ips.n, 0)) AS log_shared_ips,
       CAST(coalesce(ips.w, 0) AS DOUBLE) AS shared_ip_weight,
       CAST(coalesce(shc.n, 0) AS DOUBLE) AS shared_categories,
       CASE WHEN dc.device_country = tp.country THEN 1.0 ELSE 0.0 END AS same_country
FROM tp LEFT JOIN ips ON ips.device_id = tp.device_id AND ips.cookie_id = tp.cookie_id
        LEFT JOIN shc ON shc.device_id = tp.device_id AND shc.cookie_id = tp.cookie_id
        LEFT JOIN dc ON dc.device_id = tp.device_id
"""


def training_pair_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled pairs with their pair features (shared IPs, shared categories, same country); stored."""
    labelled = training_pairs(spark, data_dir)
    return matching_stages(spark, data_dir).table(
        "pair_features/training", lambda: pair_features(spark, data_dir, labelled)
    )


def _fit_and_score(train: DataFrame, test: DataFrame, features: list[str], intercept: bool) -> float:
    assembler = VectorAssembler(inputCols=features, outputCol="_x")
    rows = assembler.transform(model.weighted_rows(train, features, "flag")).select("_x", "_y", "_n").persist()
    solver = LogisticRegression(featuresCol="_x", labelCol="_y", weightCol="_n", fitIntercept=intercept, regParam=0.0, maxIter=100)
    try:
        fitted = solver.fit(rows)
    finally:
        rows.unpersist()
    scored = fitted.transform(assembler.transform(test.select(*[F.col(f).cast("double") for f in features], "flag")))
    right = F.avg((F.col("prediction").cast("int") == F.col("flag")).cast("double"))
    return scored.agg(right).first()[0]


def pair_feature_holdout_accuracy(spark: SparkSession, data_dir: str, test_one_in: int = 5, seed: int = 7) -> DataFrame:
    """Held-out accuracy of the code-based model and of a model on pair features, on one split.

    The labelled pairs are split by a hash of the device ID (one device in
    ``test_one_in`` is held out, with all its pairs). Both models are trained
    on the rest with L-BFGS; the pair-feature model has an intercept.
    """
    featured = training_pair_features(spark, data_dir)
    # Encoded rows carry IDs without the prefix, so the split leaves it out on both sides.
    held = (sample_hash(strip_id_prefix("device_id"), seed) % F.lit(test_one_in)) == 0
    coded = encode_training_pairs(spark, data_dir)
    coded_held = (sample_hash("device_id", seed) % F.lit(test_one_in)) == 0
    acc_codes = _fit_and_score(coded.where(~coded_held), coded.where(coded_held), FEATURES, intercept=False)
    acc_pairs = _fit_and_score(featured.where(~held), featured.where(held), PAIR_FEATURES, intercept=True)
    counts = featured.agg(
        F.count_if(~held).alias("n_train"), F.count_if(held).alias("n_test")
    )
    return counts.select(
        "n_train",
        "n_test",
        F.round(F.lit(acc_codes), 3).alias("accuracy_codes"),
        F.round(F.lit(acc_pairs), 3).alias("accuracy_pair_features"),
    )
