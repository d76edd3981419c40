"""Training, scoring and the matching flow, checked against NumPy and against stored stages."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkprep.operators import model
from linkprep.plans import encoding as enc
from linkprep.plans import matching
from linkprep.plans import model as jobs

FEATURES = model.MATCH_FEATURES


@pytest.fixture(scope="module")
def training_rows(spark, odd_dir):
    rows = enc.encode_training_pairs(spark, odd_dir).toPandas()
    return rows[FEATURES].to_numpy(float), rows["flag"].to_numpy(float)


def newton(x, y, iterations=100):
    w = np.zeros(x.shape[1])
    for _ in range(iterations):
        p = 1 / (1 + np.exp(-x @ w))
        grad = x.T @ (p - y) / len(y)
        hess = (x.T * (p * (1 - p))) @ x / len(y)
        w = w - np.linalg.solve(hess, grad)
    return w


def test_lbfgs_reaches_the_log_loss_minimiser(spark, odd_dir, training_rows):
    x, y = training_rows
    want = newton(x, y)
    got = np.array(model.weights_of(jobs.train_match_model_lbfgs(spark, odd_dir)))
    assert np.allclose(got, want, rtol=1e-3, atol=1e-6), (got, want)


def test_gradient_descent_follows_the_update_rule(spark, odd_dir, training_rows):
    x, y = training_rows
    w, steps = np.zeros(x.shape[1]), 0
    for t in range(1, 101):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -700, 700)))
        a = 1 / math.sqrt(t)
        new = w * (1 - a * 0.01) - a * (x.T @ (p - y) / len(y))
        steps = t
        moved = np.linalg.norm(new - w)
        w = new
        if t >= 2 and moved < 1e-3 * max(np.linalg.norm(new), 1):
            break
    table = jobs.train_match_model_gd(spark, odd_dir)
    got = np.array(model.weights_of(table))
    assert {r.iterations for r in table.collect()} == {steps}
    assert np.allclose(got, w, rtol=1e-4, atol=1e-6), (got, w)


def test_prediction_tie_gives_zero(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0, 4.0, 5.0)], ", ".join(f"{f} double" for f in FEATURES))
    row = model.predict(df, [0.0] * 5, FEATURES).first()
    assert (row.probability, row.prediction) == (0.5, 0)


def test_training_metrics_add_up(spark, odd_dir):
    m = jobs.training_metrics(spark, odd_dir).first()
    assert m.n == enc.encode_training_pairs(spark, odd_dir).count()
    assert abs(m.accuracy + m.error - 1.0) < 1e-12


def test_scores_stay_on_their_candidate_rows(spark, odd_dir):
    weights = model.weights_of(jobs.train_match_model_lbfgs(spark, odd_dir))
    scored = {(r.device_id, r.cookie_id): r for r in jobs.score_candidate_pairs(spark, odd_dir).collect()}
    coded = enc.encode_candidate_pairs(spark, odd_dir).collect()
    assert len(scored) == len(coded) == matching.candidate_pairs_sampled(spark, odd_dir).count()
    for r in coded:
        margin = sum(w * r[f] for w, f in zip(weights, FEATURES))
        p = 1 / (1 + math.exp(-margin))
        s = scored[("id_" + r.device_id, "id_" + r.cookie_id)]
        assert abs(s.probability - p) <= 1e-9 * max(1.0, p)
        assert s.prediction == int(p > 0.5)


def test_end_to_end_resumes_from_stored_stages(spark, odd_dir):
    first = jobs.match_end_to_end(spark, odd_dir)
    st = matching.matching_stages(spark, odd_dir)
    stored = {name: st.completed(name) for name in ["dictionaries", "encoded/training", "model/lbfgs", "scored/candidates"]}
    assert all(stored.values())
    again = jobs.match_end_to_end(spark, odd_dir)
    assert {name: st.completed(name) for name in stored} == stored
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))


def test_holdout_accuracy_is_rounded(spark, odd_dir):
    r = jobs.holdout_accuracy(spark, odd_dir).first()
    assert r.n_test > 0 and r.n_train > 0
    assert r.accuracy == round(r.accuracy, 3) and 0.0 <= r.accuracy <= 1.0


def test_one_hot_model_has_a_weight_per_category(spark, odd_dir):
    table = jobs.train_with_one_hot_features(spark, odd_dir)
    rows = enc.encode_training_pairs(spark, odd_dir)
    for f in FEATURES:
        n_codes = rows.agg(F.max(f)).first()[0] + 1
        assert table.where(F.col("feature") == f).count() == n_codes


def test_retraining_compares_both_versions(spark, odd_dir):
    report = {(r.trained_on, r.tested_on, r.flag): r for r in jobs.retrain_on_fresh_negatives(spark, odd_dir).collect()}
    versions = {1: enc.encode_training_pairs(spark, odd_dir).toPandas(), 2: enc.encode_training_pairs(spark, odd_dir, 43).toPandas()}
    assert set(report) == {(a, b, f) for a in (1, 2) for b in (1, 2) for f in set(versions[b].flag)}
    for trained_on, seed in {1: None, 2: 43}.items():
        table = jobs.train_with_one_hot_features(spark, odd_dir, seed).collect()
        weights = {(r.feature, r.code): r.weight for r in table}
        for tested_on, rows in versions.items():
            margin = sum(rows[f].map(lambda c, f=f: weights.get((f, c), 0.0)) for f in FEATURES).to_numpy()
            if trained_on == tested_on:
                # At the minimum the penalised loss has no slope in any weight.
                error = 1 / (1 + np.exp(-margin)) - rows.flag.to_numpy()
                slopes = [error[(rows[r.feature] == r.code).to_numpy()].sum() / len(rows) + jobs.ONE_HOT_PENALTY * r.weight for r in table]
                assert np.abs(slopes).max() < 1e-4
            for flag in set(rows.flag):
                m = margin[(rows.flag == flag).to_numpy()]
                r = report[trained_on, tested_on, flag]
                assert r.n == len(m)
                assert abs(r.log_loss - np.log1p(np.exp(-m if flag else m)).mean()) < 1e-9
                assert abs(r.accuracy - ((m > 0) == flag).mean()) < 1e-9


def test_pair_features_beat_or_match_the_code_model_on_held_out_pairs(spark, odd_dir):
    from linkprep.plans import pair_features

    r = pair_features.pair_feature_holdout_accuracy(spark, odd_dir).first()
    assert r.n_test > 0 and r.n_train > 0
    assert 0.0 <= r.accuracy_codes <= 1.0
    assert r.accuracy_pair_features >= r.accuracy_codes - 0.01


def test_held_out_models_are_fitted_on_distinct_rows(spark, monkeypatch):
    from linkprep.plans import pair_features

    rows = [(float(x), int(x > 2 or i % 10 == 0)) for x in range(5) for i in range(40)]
    train = spark.createDataFrame(rows, "x double, flag int")
    fitted_on = []
    fit = pair_features.LogisticRegression.fit

    def counting_fit(solver, data):
        fitted_on.append(data.count())
        return fit(solver, data)

    monkeypatch.setattr(pair_features.LogisticRegression, "fit", counting_fit)
    right = pair_features._fit_and_score(train, train, ["x"], intercept=True)
    assert fitted_on == [len(set(rows))]
    assert right == sum((x > 2) == flag for x, flag in rows) / len(rows)


def test_ips_and_categories_of_the_same_name_are_not_shared(spark):
    from linkprep.plans import pair_features

    pairs = spark.createDataFrame([("d1", "c1"), ("d1", "c2"), ("d2", "c1")], "device_id string, cookie_id string")
    device_items = spark.createDataFrame(
        [("d1", True, "a"), ("d1", True, "b"), ("d1", False, "a"), ("d2", False, "b")], "device_id string, is_ip boolean, item string"
    )
    cookie_items = spark.createDataFrame(
        [("c1", True, "a"), ("c1", True, "b"), ("c2", False, "a"), ("c3", True, "a")], "cookie_id string, is_ip boolean, item string"
    )
    shared = pair_features.shared_rows(pairs, device_items, cookie_items, ["is_ip", "item"])
    found = sorted((r.device_id, r.cookie_id, r.is_ip, r.item) for r in shared.collect())
    assert found == [("d1", "c1", True, "a"), ("d1", "c1", True, "b"), ("d1", "c2", False, "a")]
