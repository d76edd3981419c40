"""Match-model jobs: train, evaluate, score and the whole matching flow.

All stages sit in the ``matching`` stage store: the labelled pairs, the
dictionaries, the encoded rows, the model coefficients and the scored
candidates. ``match_end_to_end`` therefore resumes from whatever a stopped run
had finished. Only model coefficients are gathered on the driver.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkprep.functions.columns import sample_hash
from linkprep.operators import encoding, model
from linkprep.operators.joins import bounded_broadcast
from linkprep.plans.encoding import (
    ENCODED_COLUMNS,
    encode_candidate_pairs,
    encode_training_pairs,
    fit_dictionaries,
    stage_version,
)
from linkprep.plans.matching import candidate_pairs_sampled, matching_stages, training_pairs
from linkprep.sources.files import TEXT_OPTIONS

FEATURES = model.MATCH_FEATURES


def train_match_model_lbfgs(spark: SparkSession, data_dir: str) -> DataFrame:
    """L-BFGS logistic regression (no intercept, no penalty) on the encoded pairs; coefficients stored."""
    rows = encode_training_pairs(spark, data_dir)
    return matching_stages(spark, data_dir).table("model/lbfgs", lambda: model.train_lbfgs(rows, FEATURES, "flag"))


def train_match_model_gd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-batch gradient descent: 100 iterations, step 1, L2 0.01, no intercept; coefficients stored."""
    rows = encode_training_pairs(spark, data_dir)
    return matching_stages(spark, data_dir).table("model/gd", lambda: model.train_gd(rows, FEATURES, "flag"))


def training_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of training pairs the L-BFGS model predicts rightly and wrongly."""
    weights = model.weights_of(train_match_model_lbfgs(spark, data_dir))
    scored = model.predict(encode_training_pairs(spark, data_dir), weights, FEATURES)
    return model.accuracy(scored, "flag")


def holdout_accuracy(spark: SparkSession, data_dir: str, test_one_in: int = 5, seed: int = 7) -> DataFrame:
    """Accuracy, to three decimals, of a model trained without a held-out test table.

    The encoded labelled pairs are split by a hash of the device ID (all pairs
    of a device fall on one side), one in ``test_one_in`` devices forming the
    test table. The model is trained on the rest with L-BFGS and scored on the
    test table, whose labels are real.
    """
    st = matching_stages(spark, data_dir)
    rows = encode_training_pairs(spark, data_dir)
    held = (sample_hash("device_id", seed) % F.lit(test_one_in)) == 0
    test = st.table(f"holdout/test-{test_one_in}-{seed}", lambda: rows.where(held))
    train = st.table(f"holdout/train-{test_one_in}-{seed}", lambda: rows.where(~held))
    coefficients = st.table(f"holdout/model-{test_one_in}-{seed}", lambda: model.train_lbfgs(train, FEATURES, "flag"))
    scored = model.predict(test, model.weights_of(coefficients), FEATURES)
    return model.accuracy(scored, "flag").select(
        F.lit(train.count()).alias("n_train"), F.col("n").alias("n_test"), F.round("accuracy", 3).alias("accuracy")
    )


SCORED_SCHEMA = (
    "device_id string, device_type string, device_os string, cookie_id string, computer_os_type string, "
    "browser_version string, country string, probability double, prediction int"
)


def score_candidates(candidates: DataFrame, dictionary: DataFrame, weights: list[float]) -> DataFrame:
    """Each raw candidate row with its match probability and prediction (codes computed in place)."""
    coded = encoding.encode_columns(candidates, dictionary, ENCODED_COLUMNS, suffix="_code")
    scored = model.predict(coded, weights, [f"{f}_code" for f in FEATURES])
    return scored.select(*candidates.columns, "probability", "prediction")


def score_candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the sampled candidate pairs with the L-BFGS model; written as delimited text and read back."""
    st = matching_stages(spark, data_dir)
    candidates = candidate_pairs_sampled(spark, data_dir)
    encode_candidate_pairs(spark, data_dir)
    dictionary = fit_dictionaries(spark, data_dir)
    weights = model.weights_of(train_match_model_lbfgs(spark, data_dir))
    return st.table(
        "scored/candidates",
        lambda: score_candidates(candidates, dictionary, weights),
        fmt="csv",
        schema=SCORED_SCHEMA,
        options=TEXT_OPTIONS,
    )


def match_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identity matching from entity tables to scored candidates.

    Labelled pairs, dictionaries, encoded training rows, coefficients,
    candidates, encoded candidates and scored candidates are each stored; a
    rerun after a stop reads the finished stages and builds only the rest.
    """
    training_pairs(spark, data_dir)
    fit_dictionaries(spark, data_dir)
    encode_training_pairs(spark, data_dir)
    train_match_model_lbfgs(spark, data_dir)
    candidate_pairs_sampled(spark, data_dir)
    encode_candidate_pairs(spark, data_dir)
    return score_candidate_pairs(spark, data_dir)


# The one-hot model minimises mean log-loss plus half of this times the squared weights. Without it,
# a category seen with one label only would have no finite weight.
ONE_HOT_PENALTY = 0.01


def train_with_one_hot_features(spark: SparkSession, data_dir: str, fresh_seed: int | None = None) -> DataFrame:
    """Match model on one-hot vectors of the five categories (no category dropped, no intercept).

    Returns one weight per (feature, value); the code equal to the dictionary
    size stands for NULL and has a NULL value. ``fresh_seed`` trains on the
    negatives that ``refresh_negatives`` drew with that seed.
    """
    st = matching_stages(spark, data_dir)
    rows = encode_training_pairs(spark, data_dir, fresh_seed)
    dictionary = fit_dictionaries(spark, data_dir)

    def build() -> DataFrame:
        hot = [f"{f}_hot" for f in FEATURES]
        encoder = OneHotEncoder(inputCols=FEATURES, outputCols=hot, dropLast=False, handleInvalid="error")
        distinct = model.weighted_rows(rows, FEATURES, "flag").checkpoint()
        fitted = encoder.fit(distinct)
        vectors = VectorAssembler(inputCols=hot, outputCol="_x").transform(fitted.transform(distinct)).select("_x", "_y", "_n")
        vectors.persist()
        try:
            lr = LogisticRegression(
                featuresCol="_x",
                labelCol="_y",
                weightCol="_n",
                fitIntercept=False,
                regParam=ONE_HOT_PENALTY,
                standardization=False,
                maxIter=200,
                tol=1e-9,
            )
            weights = lr.fit(vectors).coefficients.toArray().tolist()
        finally:
            vectors.unpersist()
        out, pos = [], 0
        for f, n in zip(FEATURES, fitted.categorySizes):
            out += [(pos + c, f, c, float(weights[pos + c])) for c in range(n)]
            pos += n
        table = spark.createDataFrame(out, "position int, feature string, code long, weight double")
        labels = bounded_broadcast(dictionary.select("feature", "code", "value"), materialize=False)
        return table.join(labels, ["feature", "code"], "left").select("position", "feature", "code", "value", "weight")

    return st.table("model/one_hot" + stage_version(fresh_seed), build)


def one_hot_margin(rows: DataFrame, weights: DataFrame) -> DataFrame:
    """``rows`` with ``margin``, the sum of their categories' weights; a category unseen in training adds 0."""
    total = F.lit(0.0)
    for f in FEATURES:
        w = weights.where(F.col("feature") == f).select(F.col("code").alias(f), F.col("weight").alias(f"_w_{f}"))
        rows = rows.join(bounded_broadcast(w, materialize=False), f, "left")
        total = total + F.coalesce(f"_w_{f}", F.lit(0.0))
    return rows.withColumn("margin", total).drop(*[f"_w_{f}" for f in FEATURES])


def retrain_on_fresh_negatives(spark: SparkSession, data_dir: str, seed: int = 43) -> DataFrame:
    """Does the one-hot match model hold up when its negatives are drawn anew?

    Version 1 of the labelled pairs has the first negatives, version 2 those
    drawn with ``seed``. A model is trained on each and tested on both, matches
    (``flag`` 1) and non-matches apart: rows, mean log-loss and accuracy.
    """
    seeds = {1: None, 2: seed}
    versions = [
        encode_training_pairs(spark, data_dir, s).select(*FEATURES, "flag", F.lit(v).alias("tested_on")) for v, s in seeds.items()
    ]
    rows = versions[0].unionByName(versions[1])
    # The margin towards the wrong label.
    wrong = F.when(F.col("flag") == 1, -F.col("margin")).otherwise(F.col("margin"))
    log_loss = F.greatest(wrong, F.lit(0.0)) + F.log1p(F.exp(-F.abs(wrong)))
    right = ((F.col("margin") > 0).cast("int") == F.col("flag")).cast("double")
    reports = [
        one_hot_margin(rows, train_with_one_hot_features(spark, data_dir, s))
        .groupBy(F.lit(v).alias("trained_on"), "tested_on", "flag")
        .agg(F.count(F.lit(1)).alias("n"), F.avg(log_loss).alias("log_loss"), F.avg(right).alias("accuracy"))
        for v, s in seeds.items()
    ]
    return reports[0].unionByName(reports[1])
