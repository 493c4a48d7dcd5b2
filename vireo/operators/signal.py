"""Segmentation of sensor series into windows and per-window features.

Windows are cut per recording. One shuffle brings the rows of a recording together in
order; a long recording is dealt out in parts that overlap by a window, whose places
come from row counts per ``seq`` range, so that many tasks cut it. Tasks then cut the windows
from the sorted rows. Feature extraction runs on whole windows without further shuffles: temporal and correlation statistics as Spark
array expressions, spectra and the fused 369-value vector as NumPy over Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vireo.functions import features as FX
from vireo.functions.numeric import is_finite, sign_bit
from vireo.sources.tables import SENSOR_CHANNELS

# Series whose ``seq`` stays below this are cut in one piece; longer ones are dealt out in parts.
SHORT_SERIES = 4096
SEQ_BUCKET = 1024
# Windows that start in one part of a long series.
PART_WINDOWS = 64
ACTIVITIES = list(range(1, 8))


def window_shape(seconds: float = 5.0, rate: float = 50.0, overlap: float = 0.5) -> tuple[int, int]:
    n = int(seconds * rate)
    return n, int(n * (1 - overlap))


def _part_starts(rows: pa.Table, keys: tuple[str, ...]) -> np.ndarray:
    """Places of the first row of each run of equal keys."""
    changed = np.zeros(max(0, rows.num_rows - 1), dtype=bool)
    for key in keys:
        column = rows.column(key)
        this, before = column.slice(1), column.slice(0, len(changed))
        changed |= pc.fill_null(pc.not_equal(this, before), False).to_numpy() | (this.is_null().to_numpy() != before.is_null().to_numpy())
    return np.flatnonzero(np.concatenate([[rows.num_rows > 0], changed]))


def _whole_parts(batches: Iterator[pa.RecordBatch], keys: tuple[str, ...]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted rows regrouped so that no run of equal keys is split, with the start of each run."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([held, rows]) if held else rows
        starts = _part_starts(rows, keys)
        if len(starts) > 1:
            yield rows.slice(0, starts[-1]).combine_chunks(), starts[:-1]
        held = rows.slice(starts[-1]) if len(starts) else None
    if held:
        yield held.combine_chunks(), np.array([0])


def _parts_of_long_series(rows: DataFrame, series: str, n: int, step: int) -> DataFrame:
    """Per ``seq`` bucket of the long series: the rows ``before`` it, and the ``parts`` whose windows can reach into it."""
    long = rows.where((F.col("seq") < 0) | (F.col("seq") >= SHORT_SERIES)).select(series).distinct()
    counts = rows.join(F.broadcast(long), series, "left_semi").groupBy(series, F.floor(F.col("seq") / SEQ_BUCKET).alias("bucket")).agg(F.count("*").alias("rows"))
    upto = F.sum("rows").over(Window.partitionBy(series).orderBy("bucket"))
    counts = counts.withColumn("end", upto).withColumn("before", F.col("end") - F.col("rows"))
    span = PART_WINDOWS * step
    first = F.greatest(F.lit(0), F.ceil((F.col("before") - n + 1 + step) / span) - 1)
    return counts.select(series, "bucket", "before", F.sequence(first.cast("long"), F.floor((F.col("end") - 1) / span).cast("long")).alias("parts"))


def windows_by_count(
    kept: DataFrame, seconds: float = 5.0, rate: float = 50.0, overlap: float = 0.5,
    series: str = "recording_id", activities: list[int] | None = None,
) -> DataFrame:
    """Sliding windows of n = seconds * rate rows every n * (1 - overlap) rows per series,
    kept when full and of a single activity; one array per channel, in row order."""
    n, step = window_shape(seconds, rate, overlap)
    ids = [series, "participant_id", "device_id"]
    rows = kept.where(F.col("activity").isin(ACTIVITIES if activities is None else activities)).select(
        *dict.fromkeys(ids), "seq", "activity", *SENSOR_CHANNELS)
    # One row for about every thousand samples of a long series, none for the others.
    parts = F.broadcast(_parts_of_long_series(rows, series, n, step))
    dealt = rows.withColumn("bucket", F.floor(F.col("seq") / SEQ_BUCKET)).join(parts, [series, "bucket"], "left").select(
        *rows.columns, F.coalesce("before", F.lit(0)).alias("before"), F.explode_outer("parts").alias("part"))
    dealt = dealt.repartition(series, "part").sortWithinPartitions(series, "part", "seq").drop("seq")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, starts in _whole_parts(batches, (series, "part")):
            sizes = np.diff(np.append(starts, rows.num_rows))
            ends = np.repeat(starts + sizes, sizes)
            place = np.arange(rows.num_rows)
            position = place - np.repeat(starts, sizes) + np.repeat(rows["before"].to_numpy()[starts], sizes)
            part = pc.fill_null(rows["part"], -1).to_numpy()
            activity = rows["activity"].to_numpy()
            changes = np.cumsum(np.append(False, activity[1:] != activity[:-1]))
            first = np.flatnonzero((position % step == 0) & (place + n <= ends) & ((part < 0) | (position // (PART_WINDOWS * step) == part)))
            first = first[changes[first] == changes[first + n - 1]]
            for at in range(0, len(first), SLICE_WINDOWS):
                own = first[at:at + SLICE_WINDOWS]
                points = own[:, None] + np.arange(n)
                same = rows.select([*ids, "activity"]).take(pa.array(own)).combine_chunks()
                yield pa.RecordBatch.from_arrays(
                    [*[same[c].chunk(0) for c in ids], pa.array(position[own] // step), same["activity"].chunk(0),
                     *[_vectors(rows[c].to_numpy()[points]) for c in SENSOR_CHANNELS]], schema.names)

    schema = T.StructType([*[kept.schema[c] for c in ids], T.StructField("window_id", T.LongType()), kept.schema["activity"],
                           *[T.StructField(c, T.ArrayType(T.DoubleType())) for c in SENSOR_CHANNELS]])
    return dealt.mapInArrow(cut, schema)


def windows_by_time(samples: DataFrame, length_ms: float = 5000.0, step_ms: float = 2500.0,
                    min_rows: int = 20, channels: tuple[str, ...] = ()) -> DataFrame:
    """Time windows [t0 + k*step, t0 + k*step + length) from each recording's first
    timestamp, while the window ends before the last timestamp; kept with more than
    ``min_rows`` rows of a single activity. ``channels`` adds an array of each channel, in time order."""
    ok = samples.where(
        is_finite(F.col("acc_x")) & is_finite(F.col("acc_y")) & is_finite(F.col("acc_z"))
        & is_finite(F.col("ts_ms")) & F.col("activity").isNotNull()
    ).select("recording_id", "ts_ms", "activity", *channels)
    span = ok.groupBy("recording_id").agg(F.min("ts_ms").alias("t0"), F.max("ts_ms").alias("t1"))
    if channels:  # one row per recording is sent to the samples, which then move only once
        return _cut_by_time(ok.join(F.broadcast(span), on="recording_id"), length_ms, step_ms, min_rows, channels)
    j = ok.join(span, on="recording_id")
    k1 = F.floor((F.col("ts_ms") - F.col("t0")) / F.lit(step_ms)).cast("long")
    cand = j.withColumn("window_id", F.explode(F.sequence(k1 - 1, k1 + 1)))
    start = F.col("t0") + F.col("window_id") * F.lit(step_ms)
    inside = (
        (F.col("window_id") >= 0) & (F.col("ts_ms") >= start) & (F.col("ts_ms") < start + F.lit(length_ms))
        & (start + F.lit(length_ms) < F.col("t1"))
    )
    return (
        cand.where(inside)
        .groupBy("recording_id", "window_id")
        .agg(
            F.first("t0").alias("__t0"), F.count(F.lit(1)).alias("rows"),
            F.min("activity").alias("activity"), F.max("activity").alias("__amax"),
        )
        .where((F.col("rows") > min_rows) & (F.col("activity") == F.col("__amax")))
        .select("recording_id", "window_id", (F.col("__t0") + F.col("window_id") * F.lit(step_ms)).alias("start_ms"), "rows", "activity")
    )


def _cut_by_time(samples: DataFrame, length_ms: float, step_ms: float, min_rows: int, channels: tuple[str, ...]) -> DataFrame:
    """Time windows with their samples, cut from sorted rows that know their recording's first and last time.

    A recording is dealt out in parts of ``PART_WINDOWS`` windows; only samples near a border go to two."""
    slot = F.floor((F.col("ts_ms") - F.col("t0")) / F.lit(step_ms))
    first = F.greatest(F.lit(0), slot - int(np.ceil(length_ms / step_ms)))
    parts = F.sequence(F.floor(first / PART_WINDOWS), F.floor((slot + 1) / PART_WINDOWS))
    dealt = samples.withColumn("part", F.explode(parts)).repartition("recording_id", "part").sortWithinPartitions(
        "recording_id", "part", "ts_ms", *channels)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, starts in _whole_parts(batches, ("recording_id", "part")):
            at, t0, t1, part, activity = (rows[c].to_numpy() for c in ("ts_ms", "t0", "t1", "part", "activity"))
            changes = np.cumsum(np.append(False, activity[1:] != activity[:-1]))
            found = []
            for a, b in zip(starts, np.append(starts[1:], len(at))):
                window = part[a] * PART_WINDOWS + np.arange(PART_WINDOWS)
                start = t0[a] + window * step_ms
                low, high = (a + np.searchsorted(at[a:b], edge) for edge in (start, start + length_ms))
                own = (start + length_ms < t1[a]) & (high - low > min_rows)
                own[own] = changes[low[own]] == changes[high[own] - 1]
                found.append((window[own], start[own], low[own], high[own]))
            window, start, low, high = (np.concatenate(f) for f in zip(*found))
            for i in range(0, len(window), SLICE_WINDOWS):
                own = slice(i, i + SLICE_WINDOWS)
                sizes = high[own] - low[own]
                ends = np.cumsum(sizes)
                points = np.arange(ends[-1]) + np.repeat(low[own] - ends + sizes, sizes)
                offsets = pa.array(np.append(0, ends).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows["recording_id"].to_numpy()[low[own]]), pa.array(window[own]), pa.array(start[own]), pa.array(sizes),
                     pa.array(activity[low[own]]), *[pa.ListArray.from_arrays(offsets, pa.array(rows[c].to_numpy()[points])) for c in channels]],
                    schema.names)

    schema = T.StructType([
        samples.schema["recording_id"], T.StructField("window_id", T.LongType()), T.StructField("start_ms", T.DoubleType()),
        T.StructField("rows", T.LongType()), samples.schema["activity"], *[T.StructField(c, T.ArrayType(T.DoubleType())) for c in channels]])
    return dealt.mapInArrow(cut, schema)


def _mag(a: str, b: str, c: str) -> Column:
    return F.zip_with(F.zip_with(a, b, lambda x, y: x * x + y * y), c, lambda s, z: F.sqrt(s + z * z))


def with_magnitudes(windows: DataFrame) -> DataFrame:
    return windows.select(
        "*", *[_mag(f"{s}_x", f"{s}_y", f"{s}_z").alias(f"{s}_mag") for s in FX.SENSORS]
    )


def _sum(a: Column) -> Column:
    return F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x)


def _central_moment(a: Column, mean: Column, k: int) -> Column:
    def term(acc: Column, x: Column) -> Column:
        d = x - mean
        p = d
        for _ in range(k - 1):
            p = p * d
        return acc + p

    return F.aggregate(a, F.lit(0.0), term) / F.size(a)


def long_channels(windows: DataFrame, keys: tuple[str, ...] = ("recording_id", "window_id")) -> DataFrame:
    """One row per (window, channel) with the channel's array in ``values``."""
    w = with_magnitudes(windows.select(*keys, *SENSOR_CHANNELS))
    rows = F.explode(F.array(*[F.struct(F.lit(c).alias("channel"), F.col(c).alias("values")) for c in FX.CHANNELS]))
    return w.select(*keys, rows.alias("__c")).select(*keys, "__c.channel", "__c.values")


def temporal_features(windows: DataFrame, keys: tuple[str, ...] = ("recording_id", "window_id")) -> DataFrame:
    """One row per (window, channel) with 18 statistics, as Spark array expressions."""
    a = F.col("values")
    size = F.size(a)
    n = size.cast("double")
    stage = long_channels(windows, keys).select(
        *keys, "channel", "values", F.array_sort(a).alias("__s"), (_sum(a) / n).alias("__mean")
    )
    mean, srt = F.col("__mean"), F.col("__s")

    def q(p: float) -> Column:
        pos = F.lit(p) * (n - 1)
        lo = F.floor(pos).cast("int")
        hi = F.least(lo + 1, size - 1)
        return F.get(srt, lo) + (pos - lo) * (F.get(srt, hi) - F.get(srt, lo))

    sb = F.transform(a, lambda x: sign_bit(x))
    head, tail = (lambda arr: F.slice(arr, 1, size - 1)), (lambda arr: F.slice(arr, 2, size - 1))
    dev = F.transform(a, lambda x: x - mean)
    stage = stage.select(
        *keys, "channel", "__mean",
        *[_central_moment(a, mean, k).alias(f"__m{k}") for k in (2, 3, 4)],
        F.get(srt, F.lit(0)).alias("min"), F.get(srt, size - 1).alias("max"),
        q(0.25).alias("q1"), q(0.5).alias("q2"), q(0.75).alias("q3"), q(0.9).alias("p90"),
        _sum(F.transform(a, lambda x: x * x)).alias("energy"),
        (_sum(F.transform(a, lambda x: F.abs(x - mean))) / n).alias("mad"),
        (F.aggregate(F.zip_with(head(sb), tail(sb), lambda u, v: F.when(u != v, 1).otherwise(0)),
                     F.lit(0), lambda acc, x: acc + x) / n).alias("zcr"),
        _sum(F.zip_with(head(dev), tail(dev), lambda u, v: u * v)).alias("__num"),
        n.alias("__n"),
    )
    m2, m3, m4 = F.col("__m2"), F.col("__m3"), F.col("__m4")
    flat = (F.col("min") == F.col("max")) | (m2 == 0)
    den = m2 * F.col("__n")
    return stage.select(
        *keys, "channel",
        F.col("__mean").alias("mean"), F.when(flat, 0.0).otherwise(F.sqrt(m2)).alias("std"), F.col("q2").alias("median"), "min", "max",
        (F.col("max") - F.col("min")).alias("range"),
        F.when(flat, 0.0).otherwise(m3 / F.pow(m2, 1.5)).alias("skew"),
        F.when(flat, 0.0).otherwise(m4 / (m2 * m2) - 3.0).alias("kurtosis"),
        "q1", "q2", "q3", "p90", "energy", F.sqrt(F.col("energy") / F.col("__n")).alias("rms"), "mad",
        (F.col("q3") - F.col("q1")).alias("iqr"), "zcr",
        F.when(flat, 0.0).otherwise(F.col("__num") / den).alias("autocorr_lag1"),
    )


def correlation_features(windows: DataFrame, keys: tuple[str, ...] = ("recording_id", "window_id")) -> DataFrame:
    """Nine Pearson correlations per window; 0 when either side is constant."""
    w = with_magnitudes(windows.select(*keys, *SENSOR_CHANNELS))
    used = sorted({c for pair in FX.CORRELATION_PAIRS for c in pair})
    # Means first, as their own columns: inside the element lambdas below they are then
    # read, not re-summed for every element.
    w = w.select(*keys, *used, *[(_sum(F.col(c)) / F.size(c)).alias(f"__m_{c}") for c in used])

    def r(a: str, b: str) -> Column:
        n = F.size(a)
        ma, mb = F.col(f"__m_{a}"), F.col(f"__m_{b}")
        cov = _sum(F.zip_with(a, b, lambda x, y: (x - ma) * (y - mb))) / n
        va = _sum(F.transform(a, lambda x: (x - ma) * (x - ma))) / n
        vb = _sum(F.transform(b, lambda y: (y - mb) * (y - mb))) / n
        flat = (va == 0) | (vb == 0) | (F.array_min(a) == F.array_max(a)) | (F.array_min(b) == F.array_max(b))
        return F.when(flat, 0.0).otherwise(cov / F.sqrt(va * vb))

    names = {
        ("acc_x", "acc_y"): "corr_acc_xy", ("acc_x", "acc_z"): "corr_acc_xz", ("acc_y", "acc_z"): "corr_acc_yz",
        ("gyro_x", "gyro_y"): "corr_gyro_xy", ("gyro_x", "gyro_z"): "corr_gyro_xz", ("gyro_y", "gyro_z"): "corr_gyro_yz",
        ("acc_mag", "gyro_mag"): "corr_acc_gyro", ("acc_mag", "mag_mag"): "corr_acc_mag",
        ("gyro_mag", "mag_mag"): "corr_gyro_mag",
    }
    return w.select(*keys, *[r(a, b).alias(names[(a, b)]) for a, b in FX.CORRELATION_PAIRS])


# Windows that a task computes at once. Spark hands over many more, whose temporary arrays would fill its memory.
SLICE_WINDOWS = 256


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_WINDOWS):
            yield batch.slice(at, SLICE_WINDOWS)


def _matrices(part: pa.RecordBatch) -> dict[str, np.ndarray]:
    """Each sensor channel of windows of one length, a row per window."""
    return {c: part.column(c).flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1) for c in SENSOR_CHANNELS}


def _vectors(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as a column of arrays."""
    rows, width = matrix.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(rows + 1, dtype=np.int32) * width), pa.array(matrix.ravel()))


SPECTRAL_SCHEMA = T.StructType(
    [T.StructField("recording_id", T.LongType()), T.StructField("window_id", T.LongType()),
     T.StructField("channel", T.StringType())]
    + [T.StructField(s, T.DoubleType()) for s in FX.SPECTRAL_STATS]
)


def spectral_features(windows: DataFrame, rate: float = 50.0) -> DataFrame:
    """One row per (window, channel) with 12 statistics of the amplitude spectrum."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            ch = FX.channel_matrix(_matrices(part))
            for c in FX.CHANNELS:
                stats = FX.spectral(ch[c], rate)
                yield pa.RecordBatch.from_arrays([
                    part.column("recording_id"), part.column("window_id"), pa.array([c] * part.num_rows),
                    *[pa.array(np.ascontiguousarray(column)) for column in stats.T]], SPECTRAL_SCHEMA.names)

    return windows.select("recording_id", "window_id", *SENSOR_CHANNELS).mapInArrow(run, SPECTRAL_SCHEMA)


FEATURE_SCHEMA = T.StructType(
    [T.StructField("recording_id", T.LongType()), T.StructField("window_id", T.LongType()),
     T.StructField("participant_id", T.IntegerType()), T.StructField("device_id", T.IntegerType()),
     T.StructField("activity", T.IntegerType()), T.StructField("features", T.ArrayType(T.DoubleType()))]
)


def feature_table(windows: DataFrame, rate: float = 50.0) -> DataFrame:
    """The 369-value vector per window (names in ``feature_names()``), one NumPy pass per
    slice of windows; equal to the temporal, spectral and correlation operators combined."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            # Time windows differ in length; each length is one NumPy pass.
            lengths = part.column(SENSOR_CHANNELS[0]).value_lengths().to_numpy(zero_copy_only=False)
            for n in np.unique(lengths):
                own = part.filter(pa.array(lengths == n))
                yield pa.RecordBatch.from_arrays(
                    [*[own.column(c) for c in keys], _vectors(FX.feature_vectors(_matrices(own), rate))], FEATURE_SCHEMA.names)

    keys = FEATURE_SCHEMA.names[:-1]
    typed = [F.col(f.name).cast(f.dataType).alias(f.name) for f in FEATURE_SCHEMA.fields[:-1]]
    return windows.select(*typed, *SENSOR_CHANNELS).mapInArrow(run, FEATURE_SCHEMA)


def resample_windows(windows: DataFrame, rate: float = 50.0, points: int = 150, seconds: float = 5.0,
                     channels: tuple[str, ...] = ("acc_x", "acc_y", "acc_z")) -> DataFrame:
    """Each channel resampled to ``points`` values by linear interpolation of samples at
    i / rate; times past the last sample take its value."""
    at = np.arange(points) * (seconds / points) * rate
    before = np.floor(at).astype(np.int64)
    share = at - before

    def resampled(column: pa.ListArray) -> pa.ListArray:
        values, lengths = column.flatten().to_numpy(zero_copy_only=False), column.value_lengths().to_numpy(zero_copy_only=False)
        start, last = (np.cumsum(lengths) - lengths)[:, None], lengths[:, None] - 1
        low, high = values[start + np.minimum(before, last)], values[start + np.minimum(before + 1, last)]
        return _vectors(np.where(before >= last, low, low + share * (high - low)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            yield pa.RecordBatch.from_arrays([*[part.column(c) for c in ids], *[resampled(part.column(c)) for c in channels]], [*ids, *channels])

    ids = ["recording_id", "window_id"]
    rows = windows.select(*ids, *channels)
    return rows.mapInArrow(run, rows.schema)
