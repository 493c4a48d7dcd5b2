"""Windowing and feature jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vireo.operators import signal as G
from vireo.plans.sensors import KEPT_SAMPLES_SQL, cleaned, raw_samples


def windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.windows_by_count(cleaned(spark, tables_dir).kept)


def sensor_windows_by_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixed-count sliding windows (250 rows every 125) of cleaned samples, one label each."""
    return windows(spark, tables_dir)


def sensor_windows_by_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-second windows every 2.5 s from each recording's first timestamp."""
    return G.windows_by_time(raw_samples(spark, tables_dir))


def window_temporal_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.temporal_features(windows(spark, tables_dir))


def window_spectral_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.spectral_features(windows(spark, tables_dir))


def window_correlation_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.correlation_features(windows(spark, tables_dir))


def window_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.feature_table(windows(spark, tables_dir))


def window_resample_150(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.resample_windows(windows(spark, tables_dir))


# Reference SQL (DuckDB dialect), written independently of the DataFrame code above.

_CHANNELS_SQL = ", ".join(
    f"list({c} ORDER BY pos) AS {c}"
    for c in ["acc_x", "acc_y", "acc_z", "gyro_x", "gyro_y", "gyro_z", "mag_x", "mag_y", "mag_z"]
)

WINDOWS_BY_COUNT_SQL = KEPT_SAMPLES_SQL + f"""
, r AS (SELECT *, row_number() OVER (PARTITION BY recording_id ORDER BY seq) - 1 AS pos
        FROM kept WHERE activity BETWEEN 1 AND 7)
, len AS (SELECT recording_id, count(*) AS n FROM r GROUP BY recording_id)
, w AS (SELECT recording_id, unnest(range(0, (n - 250) // 125 + 1)) AS k FROM len WHERE n >= 250)
, j AS (SELECT w.k, r.* FROM w JOIN r ON r.recording_id = w.recording_id
        AND r.pos >= w.k * 125 AND r.pos < w.k * 125 + 250)
SELECT recording_id, any_value(participant_id) AS participant_id, any_value(device_id) AS device_id,
       k AS window_id, min(activity) AS activity, {_CHANNELS_SQL}
FROM j GROUP BY recording_id, k HAVING min(activity) = max(activity)
"""

SENSOR_WINDOWS_BY_COUNT_SQL = WINDOWS_BY_COUNT_SQL

SENSOR_WINDOWS_BY_TIME_SQL = """
WITH ok AS (SELECT recording_id, ts_ms, activity FROM sensor_samples
            WHERE isfinite(acc_x) AND isfinite(acc_y) AND isfinite(acc_z) AND isfinite(ts_ms)
              AND activity IS NOT NULL),
span AS (SELECT recording_id, min(ts_ms) AS t0, max(ts_ms) AS t1 FROM ok GROUP BY recording_id),
w AS (SELECT recording_id, t0, t1, unnest(range(0, CAST(ceil((t1 - t0) / 2500.0) AS BIGINT) + 1)) AS k FROM span)
SELECT w.recording_id, w.k AS window_id, w.t0 + 2500 * w.k AS start_ms, count(*) AS rows, min(o.activity) AS activity
FROM w JOIN ok o ON o.recording_id = w.recording_id
  AND o.ts_ms >= w.t0 + 2500 * w.k AND o.ts_ms < w.t0 + 2500 * w.k + 5000
WHERE w.t0 + 2500 * w.k + 5000 < w.t1
GROUP BY w.recording_id, w.k, w.t0
HAVING count(*) > 20 AND min(o.activity) = max(o.activity)
"""
