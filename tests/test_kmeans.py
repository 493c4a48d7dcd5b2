"""k-means over sensor magnitudes: fixed-point, size and cost checks against numpy."""

from __future__ import annotations

import numpy as np
import pytest

from tests.support import tables_dir
from vireo.operators import learning as L
from vireo.plans import learning
from vireo.plans.sensors import clean_magnitudes

COLS = ["acc_mag", "gyro_mag", "mag_mag"]


def _numpy_kmeanspp(x: np.ndarray, k: int, rng: np.random.Generator) -> float:
    c = [x[rng.integers(len(x))]]
    for _ in range(1, k):
        d2 = ((x[:, None, :] - np.asarray(c)[None]) ** 2).sum(2).min(1)
        c.append(x[rng.choice(len(x), p=d2 / d2.sum())])
    c = np.asarray(c)
    for _ in range(300):
        idx = ((x[:, None, :] - c[None]) ** 2).sum(2).argmin(1)
        new = np.array([x[idx == j].mean(0) if (idx == j).any() else c[j] for j in range(k)])
        if np.array_equal(new, c):
            break
        c = new
    return float(((x[:, None, :] - c[None]) ** 2).sum(2).min(1).sum())


def test_kmeans_centres_are_means_of_their_rows(spark):
    folder = tables_dir("sf0.01")
    x = clean_magnitudes(spark, folder).select(*COLS).toPandas().to_numpy()
    out = learning.magnitude_kmeans(spark, folder).orderBy("cluster").collect()
    centres = np.array([[r[c] for c in COLS] for r in out])
    assert len(out) == 5
    idx = ((x[:, None, :] - centres[None]) ** 2).sum(2).argmin(1)
    assert sum(r["size"] for r in out) == len(x)
    for j, r in enumerate(out):
        assert r["size"] == int((idx == j).sum())
        assert np.allclose(x[idx == j].mean(0), centres[j], rtol=1e-9, atol=1e-9)
    cost = float(((x[:, None, :] - centres[None]) ** 2).sum(2).min(1).sum())
    rng = np.random.default_rng(7)
    best = min(_numpy_kmeanspp(x, 5, rng) for _ in range(10))
    assert cost <= best * 1.01


def test_kmeans_outliers_use_the_95th_percentile(spark):
    folder = tables_dir("sf0.01")
    rows = learning.magnitude_kmeans_outliers(spark, folder).collect()
    d = np.array([r.distance for r in rows])
    thr = rows[0].threshold
    assert thr == pytest.approx(np.quantile(d, 0.95), rel=1e-9)
    assert all(r.outlier == (r.distance > thr) for r in rows)


def test_resting_starts_take_no_part_in_later_steps(spark, monkeypatch):
    """Starts come to rest at different times; only the others are computed again."""
    taken, step = [], L._lloyd_step
    monkeypatch.setattr(L, "_lloyd_step", lambda cols, centres, starts: taken.append(len(starts)) or step(cols, centres, starts))
    x = np.random.default_rng(2).normal(size=(400, 2))
    centres, cost = L.kmeans_best(spark.createDataFrame(x.tolist(), "a double, b double"), ["a", "b"], k=3, starts=6)
    assert taken[0] == taken[-1] == 6 and min(taken) < 6  # the last step reports the cost of all
    d2 = ((x[:, None, :] - np.array(centres)[None]) ** 2).sum(2)
    assert cost == pytest.approx(d2.min(1).sum())
    assert np.allclose([x[d2.argmin(1) == c].mean(0) for c in range(3)], centres)


def test_points_in_cells_are_added_up_like_single_points():
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 30, (5, 3))
    x = np.concatenate([c + rng.normal(0, 2, (4000, 3)) for c in centres] + [rng.normal(0, 30, (1011, 3))])
    order = L._in_cells(x)
    assert sorted(order) == list(range(len(x)))
    x = x[order]
    d2 = ((x[:, None, :] - centres[None]) ** 2).sum(2)
    near = d2.argmin(1)
    want = [[*x[near == j].sum(0), d2[near == j, j].sum(), (near == j).sum()] for j in range(5)]
    np.testing.assert_allclose(L._cell_totals(x, L._cells(x), centres), want, rtol=1e-9)
