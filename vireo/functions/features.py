"""Per-window signal features computed on batches of windows with NumPy.

Every function takes a 2-D array of shape (windows, samples) and returns one value per
window, so a whole Arrow batch of windows is processed at once inside a Spark task.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

SENSORS = ("acc", "gyro", "mag")
AXES = ("x", "y", "z", "mag")
CHANNELS = tuple(f"{s}_{a}" for s in SENSORS for a in AXES)

TEMPORAL_STATS = (
    "mean", "std", "median", "min", "max", "range", "skew", "kurtosis", "q1", "q2", "q3", "p90",
    "energy", "rms", "mad", "iqr", "zcr", "autocorr_lag1",
)
SPECTRAL_STATS = (
    "spectral_energy", "spectral_mean", "spectral_std", "spectral_median", "spectral_centroid",
    "spectral_bandwidth", "dominant_freq", "dominant_magnitude", "spectral_entropy",
    "low_freq_ratio", "mid_freq_ratio", "high_freq_ratio",
)
# Pairs correlated per window: axes within acc and gyro, then sensor magnitudes.
CORRELATION_PAIRS = (
    ("acc_x", "acc_y"), ("acc_x", "acc_z"), ("acc_y", "acc_z"),
    ("gyro_x", "gyro_y"), ("gyro_x", "gyro_z"), ("gyro_y", "gyro_z"),
    ("acc_mag", "gyro_mag"), ("acc_mag", "mag_mag"), ("gyro_mag", "mag_mag"),
)
LOW_BAND_HZ = 5.0
MID_BAND_HZ = 10.0


def feature_names() -> list[str]:
    """The 369 names: temporal, then spectral ({channel}_{stat}), then correlations."""
    names = [f"{c}_{s}" for c in CHANNELS for s in TEMPORAL_STATS]
    names += [f"{c}_{s}" for c in CHANNELS for s in SPECTRAL_STATS]
    names += [f"corr_{a}_{b}" for a, b in CORRELATION_PAIRS]
    return names


def _quantile(sorted_x: np.ndarray, p: float) -> np.ndarray:
    n = sorted_x.shape[1]
    pos = p * (n - 1)
    lo = int(np.floor(pos))
    hi = min(lo + 1, n - 1)
    return sorted_x[:, lo] + (pos - lo) * (sorted_x[:, hi] - sorted_x[:, lo])


def _centred(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Means and deviations; a constant row has its value as mean and deviates by exactly 0."""
    low = x.min(axis=1)
    mean = np.where(low == x.max(axis=1), low, x.mean(axis=1))
    return mean, x - mean[:, None]


def temporal(x: np.ndarray) -> np.ndarray:
    """(windows, 18) time-domain statistics, in ``TEMPORAL_STATS`` order."""
    n = x.shape[1]
    s = np.sort(x, axis=1)
    mean, dev = _centred(x)
    square = dev * dev
    m2 = square.mean(axis=1)
    m3 = (square * dev).mean(axis=1)
    m4 = (square * square).mean(axis=1)
    flat = m2 == 0
    with np.errstate(divide="ignore", invalid="ignore"):
        skew = np.where(flat, 0.0, m3 / np.power(m2, 1.5))
        kurt = np.where(flat, 0.0, m4 / (m2 * m2) - 3.0)
    q1, q2, q3, p90 = (_quantile(s, p) for p in (0.25, 0.5, 0.75, 0.9))
    energy = (x * x).sum(axis=1)
    sign = np.signbit(x)
    zcr = (sign[:, 1:] != sign[:, :-1]).sum(axis=1) / n
    num = (dev[:, :-1] * dev[:, 1:]).sum(axis=1)
    den = square.sum(axis=1)
    with np.errstate(divide="ignore", invalid="ignore"):
        ac = np.where(den == 0, 0.0, num / den)
    return np.column_stack([
        mean, np.sqrt(m2), q2, s[:, 0], s[:, -1], s[:, -1] - s[:, 0], skew, kurt, q1, q2, q3, p90,
        energy, np.sqrt(energy / n), np.abs(dev).mean(axis=1), q3 - q1, zcr, ac,
    ])


def spectral(x: np.ndarray, rate: float) -> np.ndarray:
    """(windows, 12) statistics of the amplitude spectrum of the centred signal, bins
    1..floor((n-1)/2): no DC and no Nyquist bin, no taper, no scaling."""
    w, n = x.shape
    k = (n - 1) // 2
    if k < 1:
        return np.zeros((w, len(SPECTRAL_STATS)))
    dev = _centred(x)[1]
    amp = np.abs(np.fft.rfft(dev, axis=1)[:, 1:k + 1])
    f = np.arange(1, k + 1) * rate / n
    total = amp.sum(axis=1)
    safe = np.where(total > 0, total, 1.0)
    centroid = np.where(total > 0, (amp * f).sum(axis=1) / safe, 0.0)
    spread = ((f[None, :] - centroid[:, None]) ** 2 * amp).sum(axis=1) / safe
    bandwidth = np.where((centroid > 0) & (total > 0), np.sqrt(spread), 0.0)
    dominant = f[np.argmax(amp, axis=1)]
    p = amp / safe[:, None]
    entropy = -(p * np.log2(p + 1e-12)).sum(axis=1)
    low = amp[:, f <= LOW_BAND_HZ].sum(axis=1)
    mid = amp[:, (f > LOW_BAND_HZ) & (f <= MID_BAND_HZ)].sum(axis=1)
    high = amp[:, f > MID_BAND_HZ].sum(axis=1)
    shares = [np.where(total > 0, v / safe, 0.0) for v in (low, mid, high)]
    return np.column_stack([
        total, amp.mean(axis=1), amp.std(axis=1), np.median(amp, axis=1), centroid, bandwidth,
        dominant, amp.max(axis=1), entropy, *shares,
    ])


def pearson(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Per-window Pearson r with population moments; 0 when either side is constant."""
    da = a - a.mean(axis=1)[:, None]
    db = b - b.mean(axis=1)[:, None]
    cov = (da * db).mean(axis=1)
    va = (da * da).mean(axis=1)
    vb = (db * db).mean(axis=1)
    flat = (va == 0) | (vb == 0) | (a.min(axis=1) == a.max(axis=1)) | (b.min(axis=1) == b.max(axis=1))
    with np.errstate(divide="ignore", invalid="ignore"):
        r = cov / np.sqrt(va * vb)
    return np.where(flat | ~np.isfinite(r), 0.0, r)


def channel_matrix(raw: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Add the magnitude channel of each sensor to the nine raw channels."""
    out = dict(raw)
    for s in SENSORS:
        out[f"{s}_mag"] = np.sqrt(raw[f"{s}_x"] ** 2 + raw[f"{s}_y"] ** 2 + raw[f"{s}_z"] ** 2)
    return out


# Signals that are described at once; they stay in a processor's cache.
SIGNALS_AT_ONCE = 128


def _describe(measure: Callable[..., np.ndarray], *signals: np.ndarray) -> np.ndarray:
    """One row per window: what ``measure`` gives for each of its signals, from (windows, signals, samples) arrays."""
    windows, _, n = signals[0].shape
    rows = [s.reshape(-1, n) for s in signals]
    parts = [measure(*[r[at:at + SIGNALS_AT_ONCE] for r in rows]) for at in range(0, len(rows[0]), SIGNALS_AT_ONCE)]
    return np.concatenate(parts).reshape(windows, -1)


def feature_vectors(raw: dict[str, np.ndarray], rate: float) -> np.ndarray:
    """(windows, 369): temporal, spectral, correlations; non-finite values become 0.

    The channels of a window are described together, so that a few windows cost little."""
    ch = channel_matrix(raw)
    if not len(ch[CHANNELS[0]]):
        return np.empty((0, len(feature_names())))
    signals = np.stack([ch[c] for c in CHANNELS], axis=1)
    left, right = (signals[:, [CHANNELS.index(pair[side]) for pair in CORRELATION_PAIRS]] for side in (0, 1))
    out = np.concatenate([
        _describe(temporal, signals), _describe(lambda x: spectral(x, rate), signals), _describe(pearson, left, right)], axis=1)
    return np.nan_to_num(out, nan=0.0, posinf=0.0, neginf=0.0)
