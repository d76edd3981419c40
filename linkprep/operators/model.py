"""Binary logistic regression for device-cookie matching.

Four trainers:

* ``train_lbfgs`` – ``spark.ml`` ``LogisticRegression`` (L-BFGS, no penalty, no intercept).
  Each iteration is one distributed tree aggregate over the rows.
* ``train_gd`` – plain full-batch gradient descent with a decaying step and an
  L2 term, one ``agg`` pass over the cached rows per iteration. ``spark.ml``
  has no such solver, and only the weights live on the driver.
* ``train_newton`` – Newton's method with an L2 term for a handful of features:
  exact to many digits in a few passes. ``spark.ml`` cannot penalise an intercept.
* ``train_folds`` – the same for cross-validation: the models of all folds are fitted in the same passes.

Scoring is a column expression, so it stays inside generated code.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkprep.functions.columns import sigmoid

MATCH_FEATURES = ["device_type", "device_os", "computer_os_type", "browser_version", "country"]


def coefficient_table(spark: SparkSession, features: Sequence[str], weights: Sequence[float], **extra) -> DataFrame:
    """One row per feature: ``position``, ``feature``, ``weight`` and any constant ``extra`` columns."""
    names = ["position", "feature", "weight", *extra]
    rows = [(i, f, float(w), *extra.values()) for i, (f, w) in enumerate(zip(features, weights))]
    types = {"position": "int", "feature": "string", "weight": "double"}
    types.update({k: ("int" if isinstance(v, int) else "double" if isinstance(v, float) else "string") for k, v in extra.items()})
    return spark.createDataFrame(rows, ", ".join(f"{n} {types[n]}" for n in names))


def weights_of(coefficients: DataFrame) -> list[float]:
    """Weights in position order (one small row per feature reaches the driver)."""
    return [r["weight"] for r in coefficients.orderBy("position").collect()]


def weighted_rows(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """The distinct rows of features and label (``_y``) as doubles, with ``_n``, how often each occurs.

    A few category codes repeat in most training rows. Fitting on the weighted distinct rows gives
    the same weights, and every pass of the solver reads the distinct rows only.
    """
    typed = df.select(*[F.col(f).cast("double").alias(f) for f in features], F.col(label).cast("double").alias("_y"))
    return typed.groupBy(*features, "_y").agg(F.count(F.lit(1)).cast("double").alias("_n"))


def train_lbfgs(
    df: DataFrame,
    features: Sequence[str] = MATCH_FEATURES,
    label: str = "flag",
    max_iter: int = 100,
    tol: float = 1e-6,
) -> DataFrame:
    """Minimise the mean log-loss with L-BFGS: no intercept, no penalty. Returns the coefficient table."""
    rows = VectorAssembler(inputCols=list(features), outputCol="_x").transform(weighted_rows(df, features, label))
    rows = rows.select("_x", "_y", "_n")
    rows.persist()
    try:
        model = LogisticRegression(
            featuresCol="_x",
            labelCol="_y",
            weightCol="_n",
            fitIntercept=False,
            regParam=0.0,
            maxIter=max_iter,
            tol=tol,
            standardization=True,
        ).fit(rows)
    finally:
        rows.unpersist()
    return coefficient_table(df.sparkSession, features, model.coefficients.toArray().tolist())


def margin(weights: Sequence[float], features: Sequence[str]) -> Column:
    """``w . x`` with the weights as one array constant.

    Spark hands array constants to generated code as references instead of
    writing them into the code, so an iteration with new weights reuses the
    compiled code of the previous one.
    """
    w = F.array(*[F.lit(float(x)) for x in weights])
    terms = [w[i] * F.col(f).cast("double") for i, f in enumerate(features)]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def train_gd(
    df: DataFrame,
    features: Sequence[str] = MATCH_FEATURES,
    label: str = "flag",
    iterations: int = 100,
    step: float = 1.0,
    reg: float = 0.01,
    tol: float = 1e-3,
) -> DataFrame:
    """Full-batch gradient descent from ``w = 0``.

    At step ``t`` with ``a = step / sqrt(t)``: ``w <- w (1 - a reg) - a g``
    where ``g`` is the mean of ``(sigmoid(w.x) - y) x``. From ``t = 2`` it
    stops once ``||w_new - w|| < tol * max(||w_new||, 1)``. The coefficient
    table carries the number of updates made.
    """
    rows = df.select(*[F.col(f).cast("double").alias(f) for f in features], F.col(label).cast("double").alias("_y"))
    rows.persist()
    try:
        n = rows.count()  # fills the cache; the row count is the same in every pass
        w = [0.0] * len(features)
        done = 0
        for t in range(1, iterations + 1):
            err = sigmoid(margin(w, features)) - F.col("_y")
            sums = rows.agg(*[F.sum(err * F.col(f)).alias(f) for f in features]).first()
            grad = [(sums[f] or 0.0) / n if n else 0.0 for f in features]
            a = step / math.sqrt(t)
            new = [wi * (1.0 - a * reg) - a * gi for wi, gi in zip(w, grad)]
            done = t
            delta = math.sqrt(sum((x - y) ** 2 for x, y in zip(new, w)))
            size = math.sqrt(sum(x * x for x in new))
            w = new
            if t >= 2 and delta < tol * max(size, 1.0):
                break
    finally:
        rows.unpersist()
    return coefficient_table(df.sparkSession, features, w, iterations=done)


def train_newton(
    df: DataFrame, features: Sequence[str], label: str = "flag", reg: float = 0.01, tol: float = 1e-9, max_iter: int = 100
) -> DataFrame:
    """Minimise the mean log-loss plus ``reg / 2`` times the squared weights.

    Each pass sums the loss, its gradient and its curvature over the cached
    rows; a step that raised the loss is halved. A constant column serves as a
    penalised intercept. Without rows all weights are 0.
    """
    k = len(features)
    upper = [(i, j) for i in range(k) for j in range(i, k)]
    rows = df.select(*[F.col(f).cast("double").alias(f) for f in features], F.col(label).cast("double").alias("_y"))
    rows.persist()
    try:
        w, step, lowest = np.zeros(k), np.zeros(k), math.inf
        for _ in range(max_iter):
            m = margin(w, features)
            p = sigmoid(m)
            log_loss = F.greatest(m, F.lit(0.0)) + F.log1p(F.exp(-F.abs(m))) - F.col("_y") * m
            means = rows.agg(
                F.avg(log_loss),
                *[F.avg((p - F.col("_y")) * F.col(f)) for f in features],
                *[F.avg(p * (1 - p) * F.col(features[i]) * F.col(features[j])) for i, j in upper],
            ).first()
            if means[0] is None:
                break
            loss = means[0] + reg / 2 * float(w @ w)
            if loss > lowest + 1e-12:
                step = step / 2
                w = w - step
                continue
            lowest = loss
            curvature = np.eye(k) * reg
            for (i, j), value in zip(upper, means[k + 1 :]):
                curvature[i, j] += value
                if i != j:
                    curvature[j, i] += value
            step = -np.linalg.solve(curvature, np.array(means[1 : k + 1]) + reg * w)
            w = w + step
            if np.linalg.norm(step) < tol:
                break
    finally:
        rows.unpersist()
    return coefficient_table(df.sparkSession, features, w.tolist())


def _fold_sums(rows: DataFrame, features: list[str], weights: np.ndarray) -> np.ndarray:
    """Per model the sums of 1, loss, gradient and curvature over the rows outside its fold.

    With more than a few features these are too many sums for one generated aggregate, so numpy
    adds them up and each partition sends one array.
    """

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(weights), 2 + len(features) + len(features) ** 2))
        for batch in batches:
            x, y, fold = batch[features].to_numpy(), batch["_y"].to_numpy(), batch["_fold"].to_numpy()
            for k, w in enumerate(weights):
                xk, yk = x[fold != k], y[fold != k]
                m = xk @ w
                p = np.exp(-np.logaddexp(0, -m))
                loss = (np.logaddexp(0, m) - yk * m).sum()
                total[k] += np.concatenate([[len(yk), loss], xk.T @ (p - yk), ((xk.T * (p * (1 - p))) @ xk).ravel()])
        yield pd.DataFrame({"sums": [total.ravel()]})

    parts = rows.mapInPandas(partial, "sums array<double>").collect()
    return np.sum([np.array(part.sums) for part in parts], axis=0).reshape(len(weights), -1) if parts else np.zeros((len(weights), 0))


def train_folds(
    df: DataFrame, features: Sequence[str], label: str, fold: str, folds: int, reg: float = 0.01, tol: float = 1e-9, max_iter: int = 100
) -> DataFrame:
    """Per fold the weights that minimise the mean log-loss over the rows of all other folds plus ``reg / 2`` times the squared weights.

    A constant column serves as a penalised intercept. A fold without other rows has weights of 0.
    """
    features, k = list(features), len(features)
    typed = [F.col(f).cast("double").alias(f) for f in features]
    rows = df.select(*typed, F.col(label).cast("double").alias("_y"), F.col(fold).cast("int").alias("_fold"))
    rows.persist()
    try:
        w, step, lowest = np.zeros((folds, k)), np.zeros((folds, k)), np.full(folds, math.inf)
        for _ in range(max_iter):
            for i, sums in enumerate(_fold_sums(rows, features, w)):
                if not sums.any():
                    continue
                loss, slope, curvature = np.split(sums[1:] / sums[0], [1, 1 + k])
                penalised = loss[0] + reg / 2 * float(w[i] @ w[i])
                if penalised > lowest[i] + 1e-12:  # too long a step
                    step[i] /= 2
                    w[i] -= step[i]
                    continue
                lowest[i] = penalised
                step[i] = -np.linalg.solve(curvature.reshape(k, k) + reg * np.eye(k), slope + reg * w[i])
                w[i] += step[i]
            if np.linalg.norm(step, axis=1).max() < tol:
                break
    finally:
        rows.unpersist()
    weights = [(i, j, f, float(w[i, j])) for i in range(folds) for j, f in enumerate(features)]
    return df.sparkSession.createDataFrame(weights, "fold int, position int, feature string, weight double")


def predict(df: DataFrame, weights: Sequence[float], features: Sequence[str] = MATCH_FEATURES, threshold: float = 0.5) -> DataFrame:
    """Add ``probability = sigmoid(w.x)`` and ``prediction`` (1 when above the threshold; a tie gives 0)."""
    p = sigmoid(margin(weights, features))
    return df.withColumn("probability", p).withColumn(
        "prediction", (F.col("probability") > F.lit(threshold)).cast("int")
    )


def accuracy(scored: DataFrame, label: str = "flag") -> DataFrame:
    """``n``, the share predicted rightly (``accuracy``) and wrongly (``error``)."""
    right = F.avg((F.col("prediction") == F.col(label)).cast("double"))
    return scored.agg(F.count(F.lit(1)).alias("n"), right.alias("accuracy")).withColumn(
        "error", F.lit(1.0) - F.col("accuracy")
    )
