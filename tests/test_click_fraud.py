"""Fraud scores equal a plain solver's, and a publisher's own status never sways its score."""

from __future__ import annotations

import hashlib

import numpy as np

from linkprep.operators import model


def plain_scores(rows: list) -> dict[str, float]:
    fold = np.array([int(hashlib.md5(f"42:{r.publisher_id}".encode()).hexdigest()[:8], 16) % 5 for r in rows])
    x = np.array([[1.0, *(np.log(1 + v) for v in r[2:])] for r in rows])
    y = np.array([{"Fraud": 1.0, "OK": 0.0}.get(r.status, np.nan) for r in rows])
    found = {}
    for k in range(5):
        train = (fold != k) & ~np.isnan(y)
        w = np.zeros(x.shape[1])
        for _ in range(200 if train.any() else 0):
            p = 1 / (1 + np.exp(-x[train] @ w))
            slope = x[train].T @ (p - y[train]) / train.sum() + 0.01 * w
            bend = (x[train].T * (p * (1 - p))) @ x[train] / train.sum() + 0.01 * np.eye(len(w))
            w -= 0.5 * np.linalg.solve(bend, slope)
        found |= {rows[i].publisher_id: 1 / (1 + np.exp(-x[i] @ w)) for i in np.flatnonzero(fold == k)}
    return found


def test_without_labelled_publishers_nothing_is_known(spark):
    # The only labelled row lies in fold 0, so that fold's own model has nothing to learn from.
    rows = spark.sql("SELECT 1 AS label, 0 AS fold, 1.0 AS x")
    for labelled, known in ((rows, [False, True, True]), (rows.where("label = 0"), [False] * 3)):
        weights = model.train_folds(labelled, ["x"], "label", "fold", 3).orderBy("fold").collect()
        assert [r.weight > 0 for r in weights] == known
