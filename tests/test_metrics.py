"""Classification metrics and neighbour-count tuning against hand and numpy computations."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tests.support import tables_dir
from vireo.operators import learning as L
from vireo.plans import learning


def _macro(true, pred):
    if not true:
        return 0.0, None
    labels = sorted(set(true) | set(pred))
    f1s = []
    for c in labels:
        tp = sum(1 for t, p in zip(true, pred) if t == p == c)
        npred = sum(1 for p in pred if p == c)
        sup = sum(1 for t in true if t == c)
        p = tp / npred if npred else 0.0
        r = tp / sup if sup else 0.0
        f1s.append(2 * p * r / (p + r) if p + r else 0.0)
    return float(np.mean(f1s)), sum(t == p for t, p in zip(true, pred)) / len(true)


def test_metrics_example(spark):
    pred = spark.createDataFrame([(1, 1), (1, 3), (2, 2), (2, 2)], "activity int, predicted int")
    rows = {r.label: r for r in L.classification_metrics(pred).collect()}
    assert set(rows) == {1, 2, 3, None}
    assert rows[None].f1 == pytest.approx(0.555556, abs=1e-6)
    assert all(r.accuracy == pytest.approx(0.75) for r in rows.values())
    assert rows[3].precision == 0.0 and rows[3].support == 0


def test_tune_k_matches_numpy(spark):
    folder = tables_dir("sf0.01")
    std = learning.standardized(spark, folder).collect()
    by = {s: [r for r in std if r.split == s] for s in ("train", "validation", "test")}

    def classify(queries, refs, k):
        rx = np.array([r.features for r in refs], dtype=float)
        out = []
        for q in queries:
            d = np.sqrt(((rx - np.array(q.features, dtype=float)) ** 2).sum(1))
            order = sorted(range(len(refs)), key=lambda i: (d[i], refs[i].recording_id, refs[i].window_id))[:k]
            votes = Counter(refs[i].activity for i in order)
            top = max(votes.values())
            out.append(min(c for c, v in votes.items() if v == top))
        return out

    got = {r.k: r for r in learning.knn_tune_k(spark, folder).collect()}
    val_true = [r.activity for r in by["validation"]]
    scores = {k: _macro(val_true, classify(by["validation"], by["train"], k))[0] for k in (1, 3, 5, 7, 9)}
    for k, f in scores.items():
        assert got[k].val_f1 == pytest.approx(f, abs=1e-12)
    best = sorted(scores, key=lambda k: (-scores[k], k))[0]
    assert [k for k, r in got.items() if r.chosen] == [best]
    f1, acc = _macro([r.activity for r in by["test"]], classify(by["test"], by["train"] + by["validation"], best))
    if by["test"]:
        assert got[best].test_f1 == pytest.approx(f1, abs=1e-12)
        assert got[best].test_accuracy == pytest.approx(acc, abs=1e-12)
