"""Signs of click fraud: a model over publishers of known status, and publishers with common clickers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkprep.functions.columns import sample_hash, sigmoid
from linkprep.operators import model
from linkprep.operators.joins import pair_join
from linkprep.plans.clicks import publisher_fraud_features
from linkprep.plans.common import load, stages

FOLDS = 5
# The model minimises mean log-loss plus half of this times the squared weights.
PENALTY = 0.01
COUNTS = [
    "n_clicks", "n_ips", "n_agents", "n_campaigns", "n_countries", "no_referrer_clicks",
    "top_ip_clicks", "busiest_hour_clicks", "repeat_clicks", "same_account",
]
FEATURES = ["intercept", *COUNTS]


def publisher_fraud_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fraud probability of every publisher, by a model that never saw its own status; stored.

    Publishers are dealt into folds by a hash of their ID. Those marked as fraud or as fine train
    the models of the other folds; those under observation or without a status are only scored.
    """
    st = stages(spark, "publisher_fraud", data_dir, ["ad_clicks", "publishers"])

    def build_rows() -> DataFrame:
        return publisher_fraud_features(spark, data_dir).select(
            "publisher_id",
            "status",
            F.when(F.col("status") == "Fraud", 1).when(F.col("status") == "OK", 0).alias("label"),
            (sample_hash("publisher_id") % FOLDS).cast("int").alias("fold"),
            F.lit(1.0).alias("intercept"),
            *[F.log1p(c).alias(c) for c in COUNTS],
        )

    rows = st.table("features", build_rows)
    labelled = rows.where(F.col("label").isNotNull())
    weights = st.table("weights", lambda: model.train_folds(labelled, FEATURES, "label", "fold", FOLDS, PENALTY))
    # One short row per fold.
    by_fold = weights.groupBy("fold").agg(F.map_from_entries(F.collect_list(F.struct("feature", "weight"))).alias("_w"))
    margin: Column = reduce(Column.__add__, [F.col("_w")[f] * F.col(f) for f in FEATURES])
    scored = rows.join(F.broadcast(by_fold), "fold").select("publisher_id", "status", sigmoid(margin).alias("probability"))
    return st.table("scores", lambda: scored)


SHARED_CLICKER_PUBLISHERS_SQL = """
WITH c AS (SELECT DISTINCT publisher_id, ip_num FROM ad_clicks WHERE publisher_id IS NOT NULL AND ip_num IS NOT NULL),
n AS (SELECT publisher_id, count(*) AS n FROM c GROUP BY publisher_id),
s AS (SELECT a.publisher_id AS publisher_a, b.publisher_id AS publisher_b, count(*) AS n_shared_ips
      FROM c a JOIN c b ON a.ip_num = b.ip_num AND a.publisher_id < b.publisher_id GROUP BY ALL)
SELECT publisher_a, publisher_b, n_shared_ips, n_shared_ips / (a.n + b.n - n_shared_ips) AS similarity
FROM s JOIN n a ON a.publisher_id = publisher_a JOIN n b ON b.publisher_id = publisher_b
"""


def shared_clickers(clickers: DataFrame) -> DataFrame:
    """``publisher_a``, ``publisher_b`` and ``n_shared_ips`` from distinct ``publisher_id``, ``ip_num`` rows.

    Addresses that click on the same set of publishers are counted together, so publishers are paired
    once per set and not once per address. A set is at most as long as the list of publishers; the pairs of a
    long one are spread over several tasks.
    """
    sets = (
        clickers.groupBy("ip_num")
        .agg(F.sort_array(F.collect_list("publisher_id")).alias("publishers"))
        .where(F.size("publishers") > 1)
        .groupBy("publishers")
        .agg(F.count(F.lit(1)).alias("_ips"), F.min("ip_num").alias("_set"))
        .checkpoint()
    )
    a = sets.select("_set", "_ips", F.explode("publishers").alias("publisher_a"))
    b = sets.select("_set", F.explode("publishers").alias("publisher_b"))
    pairs = pair_join(a, b, ["_set"], ["publisher_a"], ["publisher_b"]).where("publisher_a < publisher_b")
    return pairs.groupBy("publisher_a", "publisher_b").agg(F.sum("_ips").alias("n_shared_ips"))


def shared_clicker_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of publishers clicked from common addresses, with the share of their addresses that is common."""
    (clicks,) = load(spark, data_dir, "ad_clicks")
    st = stages(spark, "shared_clickers", data_dir, ["ad_clicks"])
    clickers = st.table("clickers", lambda: clicks.select("publisher_id", "ip_num").dropna().distinct())
    sizes = clickers.groupBy("publisher_id").agg(F.count(F.lit(1)).alias("_n"))
    shared = shared_clickers(clickers)
    for side in ("a", "b"):
        shared = shared.join(sizes.toDF(f"publisher_{side}", f"_n_{side}"), f"publisher_{side}")
    either = F.col("_n_a") + F.col("_n_b") - F.col("n_shared_ips")
    return shared.select("publisher_a", "publisher_b", "n_shared_ips", (F.col("n_shared_ips") / either).alias("similarity"))
