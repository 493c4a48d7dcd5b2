"""Window features and learning jobs against direct numpy computations on collected windows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import tables_dir
from vireo.functions import features as FX
from vireo.operators import signal as G
from vireo.plans import learning, signal
from vireo.sources.tables import SENSOR_CHANNELS

AXES = ["acc", "gyro", "mag"]


def _channels(row) -> dict[str, np.ndarray]:
    out = {}
    for s in AXES:
        xyz = [np.asarray(row[f"{s}_{a}"], dtype=float) for a in "xyz"]
        for a, v in zip("xyz", xyz):
            out[f"{s}_{a}"] = v
        out[f"{s}_mag"] = np.sqrt(xyz[0] ** 2 + xyz[1] ** 2 + xyz[2] ** 2)
    return out


def _temporal(x: np.ndarray) -> dict[str, float]:
    n, mean = len(x), x.mean()
    d = x - mean
    m2, m3, m4 = (d ** 2).mean(), (d ** 3).mean(), (d ** 4).mean()
    q1, q2, q3, p90 = np.quantile(x, [0.25, 0.5, 0.75, 0.9])
    sign = np.signbit(x)
    den = (d ** 2).sum()
    return {
        "mean": mean, "std": x.std(), "median": np.median(x), "min": x.min(), "max": x.max(),
        "range": x.max() - x.min(),
        "skew": m3 / m2 ** 1.5 if m2 > 0 else 0.0, "kurtosis": m4 / m2 ** 2 - 3 if m2 > 0 else 0.0,
        "q1": q1, "q2": q2, "q3": q3, "p90": p90, "energy": (x ** 2).sum(), "rms": np.sqrt((x ** 2).mean()),
        "mad": np.abs(d).mean(), "iqr": q3 - q1, "zcr": (sign[1:] != sign[:-1]).sum() / n,
        "autocorr_lag1": (d[:-1] * d[1:]).sum() / den if den > 0 else 0.0,
    }


def test_temporal_example_values():
    got = _temporal(np.array([1, 2, 4, 9, 20], dtype=float))
    assert got["std"] == pytest.approx(6.968501, abs=1e-6)
    assert got["p90"] == pytest.approx(15.6)
    assert got["mad"] == pytest.approx(5.84)


def test_temporal_features_match_numpy(spark):
    folder = tables_dir("sf0.01")
    wins = {(r.recording_id, r.window_id): r.asDict() for r in signal.sensor_windows_by_count(spark, folder).collect()}
    feats = signal.window_temporal_features(spark, folder).collect()
    assert len(feats) == 12 * len(wins)
    for f in feats:
        want = _temporal(_channels(wins[(f.recording_id, f.window_id)])[f.channel])
        for k, v in want.items():
            assert f[k] == pytest.approx(v, rel=1e-6, abs=1e-6), (f.recording_id, f.window_id, f.channel, k)


def test_fisher_example(spark):
    from vireo.operators.learning import fisher_scores

    df = spark.createDataFrame([([0.0], 1), ([2.0], 1), ([4.0], 2), ([6.0], 2)], "features array<double>, activity int")
    assert fisher_scores(df).collect()[0].score == pytest.approx(4.0)


def test_fisher_scores_match_numpy(spark):
    folder = tables_dir("sf0.01")
    train = [r for r in learning.labelled_features(spark, folder).collect() if r.split == "train"]
    x = np.array([r.features for r in train], dtype=float)
    y = np.array([r.activity for r in train])
    mean = x.mean(axis=0)
    num = np.zeros(x.shape[1])
    den = np.zeros(x.shape[1])
    for c in np.unique(y):
        xc = x[y == c]
        num += len(xc) * (xc.mean(axis=0) - mean) ** 2
        den += len(xc) * xc.var(axis=0)
    want = np.where(den > 0, num / np.where(den > 0, den, 1), 0.0)
    got = {r.feature_index: r for r in learning.fisher_feature_ranking(spark, folder).collect()}
    assert len(got) == x.shape[1]
    for j in range(x.shape[1]):
        assert got[j].score == pytest.approx(want[j], rel=1e-6, abs=1e-9)
    order = sorted(range(x.shape[1]), key=lambda j: (-got[j].score, -j))
    assert [got[j].rank for j in order] == list(range(1, x.shape[1] + 1))
    assert all(got[j].top15 == (got[j].rank <= 15) for j in got)


@pytest.mark.parametrize("metric", ["euclidean", "manhattan", "cosine", "chebyshev"])
def test_knn_neighbours_match_brute_force(spark, metric):
    folder = tables_dir("sf0.01")
    std = learning.standardized(spark, folder).collect()
    train = [r for r in std if r.split == "train"]
    rest = [r for r in std if r.split != "train"]
    tx = np.array([r.features for r in train], dtype=float)

    def dist(a, b):
        if metric == "euclidean":
            return np.sqrt(((b - a) ** 2).sum(axis=1))
        if metric == "manhattan":
            return np.abs(b - a).sum(axis=1)
        if metric == "chebyshev":
            return np.abs(b - a).max(axis=1)
        na, nb = np.linalg.norm(a), np.linalg.norm(b, axis=1)
        return 1 - (b @ a) / (na * nb)

    got = {}
    for r in learning.window_knn_neighbours(spark, folder, k=3, metric=metric).collect():
        got.setdefault((r.recording_id, r.window_id), []).append((r.rank, r.nb_recording_id, r.nb_window_id, r.distance))
    assert set(got) == {(r.recording_id, r.window_id) for r in rest}
    for r in rest:
        d = dist(np.array(r.features, dtype=float), tx)
        order = sorted(range(len(train)), key=lambda i: (d[i], train[i].recording_id, train[i].window_id))[:3]
        want = [(i + 1, train[j].recording_id, train[j].window_id) for i, j in enumerate(order)]
        have = sorted(got[(r.recording_id, r.window_id)])
        assert [h[:3] for h in have] == want
        for h, j in zip(have, order):
            assert h[3] == pytest.approx(d[j], rel=1e-9, abs=1e-9)


def test_unknown_metric_is_an_error(spark):
    with pytest.raises(ValueError):
        learning.window_knn_neighbours(spark, tables_dir("sf0.01"), k=3, metric="hamming")


def test_metrics_follow_confusion(spark):
    folder = tables_dir("sf0.01")
    cm = learning.confusion_matrix(spark, folder).collect()
    preds = learning.knn_activity_classify(spark, folder).where("split = 'test'").collect()
    pairs = {}
    for p in preds:
        pairs[(p.activity, p.predicted)] = pairs.get((p.activity, p.predicted), 0) + 1
    assert {(c.true_label, c.predicted_label): c["count"] for c in cm if c["count"]} == pairs
    metrics = {m.label: m for m in learning.classification_metrics(spark, folder).collect()}
    acc = sum(v for (t, p), v in pairs.items() if t == p) / len(preds)
    assert all(m.accuracy == pytest.approx(acc) for m in metrics.values())


CORR = {
    "corr_acc_xy": ("acc_x", "acc_y"), "corr_acc_xz": ("acc_x", "acc_z"), "corr_acc_yz": ("acc_y", "acc_z"),
    "corr_gyro_xy": ("gyro_x", "gyro_y"), "corr_gyro_xz": ("gyro_x", "gyro_z"), "corr_gyro_yz": ("gyro_y", "gyro_z"),
    "corr_acc_gyro": ("acc_mag", "gyro_mag"), "corr_acc_mag": ("acc_mag", "mag_mag"),
    "corr_gyro_mag": ("gyro_mag", "mag_mag"),
}


def _pearson(a: np.ndarray, b: np.ndarray) -> float:
    da, db = a - a.mean(), b - b.mean()
    va, vb = (da ** 2).mean(), (db ** 2).mean()
    if va == 0 or vb == 0:
        return 0.0
    return float((da * db).mean() / np.sqrt(va * vb))


def test_correlation_features_match_numpy(spark):
    folder = tables_dir("sf0.01")
    wins = {(r.recording_id, r.window_id): r.asDict() for r in signal.sensor_windows_by_count(spark, folder).collect()}
    rows = signal.window_correlation_features(spark, folder).collect()
    assert {(r.recording_id, r.window_id) for r in rows} == set(wins)
    for r in rows:
        ch = _channels(wins[(r.recording_id, r.window_id)])
        for name, (a, b) in CORR.items():
            assert r[name] == pytest.approx(_pearson(ch[a], ch[b]), rel=1e-9, abs=1e-9), (r.recording_id, name)


def test_constant_channel_gives_zero(spark):
    from vireo.operators.signal import correlation_features

    n = 250
    cols = {f"{s}_{a}": [1.0] * n if s == "acc" and a == "x" else [float(i % 7) for i in range(n)]
            for s in AXES for a in "xyz"}
    df = spark.createDataFrame([(1, 0, *cols.values())],
                               ["recording_id", "window_id", *cols.keys()])
    row = correlation_features(df).first()
    assert row.corr_acc_xy == 0.0 and row.corr_acc_xz == 0.0


def _spectral(x: np.ndarray, rate: float) -> list[float]:
    """The twelve spectrum statistics by a direct Fourier sum."""
    n = len(x)
    dev = x - x.mean() if x.min() < x.max() else np.zeros(n)
    k = np.arange(1, (n - 1) // 2 + 1)
    amp = np.abs((dev * np.exp(-2j * np.pi * np.outer(k, np.arange(n)) / n)).sum(axis=1))
    f, total = k * rate / n, amp.sum()
    p = amp / total if total else amp
    centre = (p * f).sum()
    return [total, amp.mean(), amp.std(), np.median(amp), centre, np.sqrt((p * (f - centre) ** 2).sum()), f[amp.argmax()], amp.max(),
            -(p * np.log2(p + 1e-12)).sum(), p[f <= 5].sum(), p[(f > 5) & (f <= 10)].sum(), p[f > 10].sum()]


def test_all_feature_values_match_plain_formulas():
    """Random windows, some of whose channels are constant at values whose mean is easily off by a rounding step."""
    from vireo.functions import features as FX

    rng = np.random.default_rng(8)
    names = [f"{s}_{a}" for s in AXES for a in "xyz"]
    raw = {c: rng.normal(size=(40, 250)) * 3 for c in names}
    for i in range(40):
        for c in rng.choice(names, 4, replace=False):
            raw[c][i] = rng.normal() * 10
        if i % 4 == 0:
            raw["acc_x"][i], raw["acc_y"][i], raw["acc_z"][i] = 0.1, 0.3, rng.normal()
    got = FX.feature_vectors(raw, 50.0)
    assert got.shape == (40, len(FX.feature_names())) == (40, 369)
    for i in range(40):
        ch = _channels({c: raw[c][i] for c in names})
        flat = {c: x.min() == x.max() for c, x in ch.items()}
        want = []
        for c in FX.CHANNELS:
            own = _temporal(ch[c]) | (dict.fromkeys(("std", "skew", "kurtosis", "mad", "autocorr_lag1"), 0.0) if flat[c] else {})
            want += [own[k] for k in FX.TEMPORAL_STATS]
        for c in FX.CHANNELS:
            want += _spectral(ch[c], 50.0)
        for a, b in FX.CORRELATION_PAIRS:
            want.append(0.0 if flat[a] or flat[b] else np.corrcoef(ch[a], ch[b])[0, 1])
        assert np.allclose(got[i], want, rtol=1e-6, atol=1e-7), [(n, g, w) for n, g, w in zip(FX.feature_names(), got[i], want) if not np.isclose(g, w, rtol=1e-6, atol=1e-7)][:5]


def test_windows_are_computed_in_small_slices(spark, monkeypatch):
    """Features, spectra and resampled values of many windows never take more than one slice of them at a time."""
    row = F.transform(F.sequence(F.lit(0), F.lit(19)), lambda i: F.sin(i * F.col("id")))
    wins = spark.range(0, 700, 1, 1).select(
        F.lit(1).cast("long").alias("recording_id"), F.col("id").alias("window_id"), F.lit(1).alias("participant_id"),
        F.lit(1).alias("device_id"), F.lit(1).alias("activity"), *[row.alias(c) for c in SENSOR_CHANNELS])
    batch = pa.RecordBatch.from_pydict({"id": list(range(700))})
    assert [b.num_rows for b in G._slices([batch])] == [256, 256, 188]
    for made, rows in ((G.feature_table(wins), 700), (G.spectral_features(wins), 700 * 12), (G.resample_windows(wins), 700)):
        assert made.count() == rows
    x = np.sin(np.arange(20) * 699)
    got = G.resample_windows(wins).where("window_id = 699").first().acc_x
    assert np.allclose(got, np.interp(np.arange(150) * 5 / 150, np.arange(20) / 50, x))


def test_windows_of_long_and_short_series(spark):
    """Series longer than one part, with gaps in ``seq`` and two activities, among shorter ones (made up for the test)."""
    rng = np.random.default_rng(3)
    rows, want = [], {}
    for series, size in ((1, 9000), (2, 260), (3, 249), (4, 20500), (5, 4096)):
        seq = np.cumsum(rng.integers(1, 4, size)) if series != 5 else np.arange(size)
        activity = np.where(np.arange(size) < size // 2 + 7, 1, 2)
        value = rng.normal(size=size)
        rows += zip([series] * size, seq.tolist(), activity.tolist(), value.tolist())
        for k in range((size - 250) // 125 + 1 if size >= 250 else 0):
            own = slice(k * 125, k * 125 + 250)
            if len(set(activity[own])) == 1:
                want[series, k] = (activity[own][0], value[own].tolist())
    rng.shuffle(rows)
    samples = spark.createDataFrame(pa.table(dict(zip(("recording_id", "seq", "activity", "v"), map(list, zip(*[(int(a), int(b), int(c), d) for a, b, c, d in rows]))))))
    samples = samples.select("recording_id", "seq", "activity", F.lit(1).alias("participant_id"), F.lit(2).alias("device_id"), *[F.col("v").alias(c) for c in SENSOR_CHANNELS])
    wins = G.windows_by_count(samples)
    assert "collect_list" not in wins._jdf.queryExecution().toString()  # samples are not copied for each window
    got = {(r.recording_id, r.window_id): (r.activity, r.acc_x) for r in wins.collect()}
    assert got == want


def test_nearest_rows_by_quick_measures_are_exact():
    """Rows far from the origin and close to each other, where single precision alone would choose wrongly."""
    from vireo.operators import learning as L

    rng = np.random.default_rng(4)
    for offset in (0.0, 1e3):
        r, q = rng.normal(size=(3000, 40)) + offset, rng.normal(size=(50, 40)) + offset
        places, distances = L._nearest_rows(q, r, 5, "euclidean")
        exact = np.sqrt(((q[:, None] - r) ** 2).sum(axis=2))
        assert (places == np.argsort(exact, axis=1, kind="stable")[:, :5]).all()
        assert np.allclose(distances, np.sort(exact, axis=1)[:, :5], rtol=1e-12)


def test_channels_of_few_windows_are_described_together(monkeypatch):
    """Live windows differ in length, so that often only a few can be described at once."""
    rng = np.random.default_rng(5)
    raw = {f"{s}_{a}": rng.normal(size=(3, 50)) for s in FX.SENSORS for a in "xyz"}
    calls, temporal = [], FX.temporal
    monkeypatch.setattr(FX, "temporal", lambda x: calls.append(len(x)) or temporal(x))
    got = FX.feature_vectors(raw, 50.0)
    assert calls == [3 * len(FX.CHANNELS)]
    first = len(FX.TEMPORAL_STATS) * FX.CHANNELS.index("gyro_y")
    np.testing.assert_allclose(got[:, first:first + len(FX.TEMPORAL_STATS)], temporal(raw["gyro_y"]))


def test_time_windows_with_samples_of_long_and_short_recordings(spark):
    """Made-up recordings in which samples lack and activities change; the first spans several parts."""
    rng = np.random.default_rng(6)
    rows = []
    for recording, n in ((1, 4000), (2, 130), (3, 30)):
        at = np.sort(rng.choice(n * 2, size=n, replace=False)) * 50.0 + 1000.0 * recording
        rows += [(recording, float(t), 1 + i // 700 % 3, *map(float, rng.normal(size=3))) for i, t in enumerate(at)]
    want = {}
    for recording in (1, 2, 3):
        own = [r for r in rows if r[0] == recording]
        t0, t1 = own[0][1], own[-1][1]
        for k in range(int((t1 - t0) // 2500) + 1):
            start = t0 + k * 2500
            inside = [r for r in own if start <= r[1] < start + 5000]
            if start + 5000 < t1 and len(inside) > 20 and len({r[2] for r in inside}) == 1:
                want[recording, k] = (start, len(inside), inside[0][2], [r[3] for r in inside])
    samples = spark.createDataFrame(rows[::-1], "recording_id long, ts_ms double, activity int, acc_x double, acc_y double, acc_z double")
    wins = G.windows_by_time(samples, channels=("acc_x",))
    assert "collect_list" not in wins._jdf.queryExecution().toString()  # samples are not copied for each window
    assert {(r.recording_id, r.window_id): (r.start_ms, r.rows, r.activity, r.acc_x) for r in wins.collect()} == want
    assert max(k for _, k in want) > G.PART_WINDOWS
