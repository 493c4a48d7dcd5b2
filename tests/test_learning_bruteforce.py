"""ReliefF weights, PCA variance shares and SMOTE rows against numpy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import tables_dir
from vireo.operators import learning as L
from vireo.plans import learning


def test_relieff_example(spark):
    df = spark.createDataFrame([(1, 0, 1, [0.0]), (1, 1, 1, [2.0]), (2, 0, 2, [4.0]), (2, 1, 2, [6.0])],
                               "recording_id long, window_id long, activity int, features array<double>")
    assert L.relieff(df, k=2).first().weight == pytest.approx(4.0)


def test_relieff_matches_numpy(spark):
    folder = tables_dir("sf0.01")
    train = [r for r in learning.labelled_features(spark, folder).collect() if r.split == "train"]
    x = np.array([r.features for r in train], dtype=float)
    y = np.array([r.activity for r in train])
    ids = [(r.recording_id, r.window_id) for r in train]
    k = 10
    classes, sizes = np.unique(y, return_counts=True)
    share = dict(zip(classes, sizes / len(y)))
    want = np.zeros(x.shape[1])
    for i in range(len(x)):
        dist = np.abs(x - x[i]).sum(axis=1)
        for d in classes:
            members = [j for j in range(len(x)) if y[j] == d]
            near = sorted(members, key=lambda j: (dist[j], ids[j]))[:min(k, len(members))]
            diff = np.abs(x[near] - x[i]).mean(axis=0)
            want += -diff if d == y[i] else share[d] * diff
    got = {r.feature_index: r.weight for r in learning.relieff_feature_scores(spark, folder).collect()}
    assert len(got) == x.shape[1]
    for j in range(x.shape[1]):
        assert got[j] == pytest.approx(want[j], rel=1e-6, abs=1e-6)


def test_neighbours_come_from_all_reference_rows(spark, monkeypatch):
    """More reference rows than a task holds at once, with ties and a class of three rows."""
    rng = np.random.default_rng(5)
    x = rng.integers(0, 12, (150, 2)).astype(float)
    y = np.where(np.arange(150) < 3, 2, 1)
    df = spark.createDataFrame([(i // 10, i % 10, int(y[i]), x[i].tolist()) for i in range(150)],
                               "recording_id long, window_id long, activity int, features array<double>")
    weights = [r.weight for r in L.relieff(df, k=5).orderBy("feature_index").collect()]
    monkeypatch.setattr(L, "BLOCK_REFERENCES", 40)
    monkeypatch.setattr(L, "MOST_REFERENCES", 40)
    got = {}
    for r in L.knn_join(df, df, 5, metric="manhattan", ref_group="activity").collect():
        got.setdefault((r.recording_id * 10 + r.window_id, r.activity), {})[r["rank"]] = r.nb_recording_id * 10 + r.nb_window_id
    for i in range(150):
        dist = np.abs(x - x[i]).sum(axis=1)
        for c in (1, 2):
            near = sorted(np.flatnonzero(y == c), key=lambda j: (dist[j], j))[:5]
            assert got[i, c] == dict(enumerate(near, 1))
    assert [r.weight for r in L.relieff(df, k=5).orderBy("feature_index").collect()] == pytest.approx(weights)
    assert L.smote(df, 1, k=5).where("is_synthetic").count() == 147


def test_each_row_of_a_large_table_finds_itself(spark):
    df = spark.range(25_000).select(F.lit(1).cast("long").alias("recording_id"), F.col("id").alias("window_id"),
                                    F.array(F.col("id").cast("double")).alias("features"))
    got = L.knn_join(df.where("window_id % 500 = 0"), df, 1).collect()
    assert len(got) == 50 and all(r.nb_window_id == r.window_id and r.distance == 0 for r in got)


@pytest.mark.parametrize("metric", L.METRICS)
def test_quick_search_gives_the_exact_order(metric):
    rng = np.random.default_rng(11)
    r = rng.normal(size=(300, 40)) * 10.0 ** rng.integers(-3, 9, 40)  # coordinates of very different size
    r[200:210] = r[5]
    q = np.concatenate([r[:8], rng.normal(size=(5, 40)), np.full((1, 40), 1e60)])
    exact = L._distances(q, r, metric)
    want = np.argsort(exact, axis=1, kind="stable")[:, :12]
    places, distances = L._nearest_rows(q, r, 12, metric)
    assert np.array_equal(places, want)
    assert np.array_equal(distances, np.take_along_axis(exact, want, axis=1))


def test_distances_come_from_a_matrix_product(monkeypatch):
    """Only rows that may be among the nearest are compared value by value."""
    compared, exact = [], L._distances
    monkeypatch.setattr(L, "_distances", lambda q, r, metric: compared.append(len(q) * len(r)) or exact(q, r, metric))
    x = np.random.default_rng(1).normal(size=(2000, 369))
    L._nearest_rows(x[:50], x, 3, "euclidean")
    assert sum(compared) < 50 * 10


@pytest.mark.parametrize("job", [learning.knn_activity_classify, learning.knn_tune_k])
def test_all_training_windows_take_part(spark, monkeypatch, job):
    folder = tables_dir("sf0.01")
    want = sorted(job(spark, folder).collect(), key=str)
    monkeypatch.setattr(L, "BLOCK_REFERENCES", 30)
    monkeypatch.setattr(L, "MOST_REFERENCES", 10)
    assert sorted(job(spark, folder).collect(), key=str) == want


def test_pca_shares_match_numpy(spark):
    folder = tables_dir("sf0.01")
    train = [r for r in learning.standardized(spark, folder).collect() if r.split == "train"]
    x = np.array([r.features for r in train], dtype=float)
    eig = np.sort(np.linalg.eigvalsh(np.cov(x, rowvar=False)))[::-1]
    eig = np.clip(eig, 0.0, None)
    shares = eig / eig.sum()
    rows = sorted(learning.feature_pca_variance(spark, folder).collect(), key=lambda r: r.component)
    assert len(rows) == x.shape[1]
    for r, s in zip(rows, shares):
        assert r.variance_share == pytest.approx(s, abs=1e-8)
    cum = np.cumsum(shares)
    keep = int(np.argmax(cum >= 0.9 - 1e-12)) + 1
    assert [r.keep for r in rows] == [i < keep for i in range(len(rows))]


def test_smote_rows_lie_on_neighbour_segments(spark):
    folder = tables_dir("sf0.01")
    train = learning.standardized(spark, folder).where(F.col("split") == "train")
    counts = {r.activity: r["count"] for r in train.groupBy("activity").count().collect()}
    target = min(counts, key=lambda a: (counts[a], a))
    out = learning.smote_oversample(spark, folder).collect()
    real = [r for r in out if not r.is_synthetic]
    synth = [r for r in out if r.is_synthetic]
    m = counts[target]
    assert len(real) == sum(counts.values())
    assert len(synth) == (m if m >= 2 else 0)
    assert all(r.activity == target for r in synth)
    pts = np.array([r.features for r in real if r.activity == target], dtype=float)
    kk = min(5, m - 1)
    for z in (np.array(r.features, dtype=float) for r in synth):
        ok = False
        for i, xi in enumerate(pts):
            d = np.sqrt(((pts - xi) ** 2).sum(axis=1))
            d[i] = np.inf
            for j in np.argsort(d, kind="stable")[:kk]:
                seg = pts[j] - xi
                u = float(np.dot(z - xi, seg) / np.dot(seg, seg)) if np.dot(seg, seg) > 0 else 0.0
                if -1e-9 <= u < 1 + 1e-9 and np.allclose(xi + u * seg, z, atol=1e-6):
                    ok = True
                    break
            if ok:
                break
        assert ok
