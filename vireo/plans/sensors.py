"""Sensor cleaning and profiling jobs over a folder of tables.

Each function takes a session and the folder that holds the tables and returns the
job's result as a DataFrame; ``sensor_clean_job`` also writes its outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vireo.operators import sensors as S
from vireo.session import scratch_path
from vireo.sources.sensor_csv import read_recordings
from vireo.sources.tables import read_table


def raw_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sensor_samples")


def cleaned(spark: SparkSession, tables_dir: str) -> S.CleanResult:
    return S.clean_samples(raw_samples(spark, tables_dir))


def sensor_clean_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Samples kept after dropping non-finite rows and pooled acceleration z-score outliers.

    Writes ``samples_clean``, ``samples_rejected`` with the reason, and ``rejection_counts``."""
    out = out_dir or scratch_path(spark, "sensor-clean")
    result = cleaned(spark, tables_dir)
    result.kept.write.parquet(f"{out}/samples_clean")
    result.rejected.write.parquet(f"{out}/samples_rejected")
    S.rejection_counts(spark.read.parquet(f"{out}/samples_rejected")).write.json(f"{out}/rejection_counts")
    return spark.read.parquet(f"{out}/samples_clean")


def sensor_csv_load_job(spark: SparkSession, files: str, out_dir: str | None = None) -> DataFrame:
    """Load a folder tree of raw recordings in CSV files into one typed sample table, ``samples``."""
    out = out_dir or scratch_path(spark, "sensor-load")
    read_recordings(spark, files).write.parquet(f"{out}/samples")
    return spark.read.parquet(f"{out}/samples")


def clean_magnitudes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.magnitudes(cleaned(spark, tables_dir).kept)


def sensor_magnitudes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cleaned sample of the seven activities, the three sensor magnitudes."""
    return clean_magnitudes(spark, tables_dir)


def sensor_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.column_profile(raw_samples(spark, tables_dir))


def sensor_zscore_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.zscore_density(clean_magnitudes(spark, tables_dir))


def sensor_iqr_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.iqr_density(clean_magnitudes(spark, tables_dir))


def sensor_box_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.box_summary(clean_magnitudes(spark, tables_dir))


def sensor_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.approx_quantiles(clean_magnitudes(spark, tables_dir))


def magnitude_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.histogram(clean_magnitudes(spark, tables_dir))


def activity_class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.class_balance(cleaned(spark, tables_dir).kept)


def activity_diary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each participant's bouts of activity, with their length and the devices that recorded them."""
    return S.activity_diary(cleaned(spark, tables_dir).kept)


def sensor_label_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.label_names(raw_samples(spark, tables_dir))


def sensor_sample_rows(spark: SparkSession, tables_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    return S.sample_rows(raw_samples(spark, tables_dir), n=n, seed=seed)


def sensor_duplicate_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.duplicate_audit(raw_samples(spark, tables_dir))


def sensor_order_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.order_audit(raw_samples(spark, tables_dir))


def rejected_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.rejection_counts(cleaned(spark, tables_dir).rejected).select(
        "reason", F.col("rows").cast("long")
    )


# Reference SQL (DuckDB dialect, tables registered as views under their names), written
# independently of the DataFrame code above and used by the tests to check it.

_FINITE_SQL = " AND ".join(
    f"isfinite({c})" for c in
    ["acc_x", "acc_y", "acc_z", "gyro_x", "gyro_y", "gyro_z", "mag_x", "mag_y", "mag_z", "ts_ms"]
)

KEPT_SAMPLES_SQL = f"""
WITH good AS (
  SELECT * FROM sensor_samples WHERE {_FINITE_SQL} AND activity IS NOT NULL
), pooled AS (
  SELECT avg(v) AS mu, stddev_pop(v) AS sd FROM (
    SELECT acc_x AS v FROM good UNION ALL SELECT acc_y FROM good UNION ALL SELECT acc_z FROM good)
), kept AS (
  SELECT g.* FROM good g, pooled p
  WHERE NOT (p.sd > 0 AND (abs(g.acc_x - p.mu) > 4 * p.sd OR abs(g.acc_y - p.mu) > 4 * p.sd
                           OR abs(g.acc_z - p.mu) > 4 * p.sd))
), mags AS (
  SELECT recording_id, seq, device_id, activity,
         sqrt(acc_x * acc_x + acc_y * acc_y + acc_z * acc_z) AS acc_mag,
         sqrt(gyro_x * gyro_x + gyro_y * gyro_y + gyro_z * gyro_z) AS gyro_mag,
         sqrt(mag_x * mag_x + mag_y * mag_y + mag_z * mag_z) AS mag_mag
  FROM kept WHERE activity BETWEEN 1 AND 7
), long AS (
  SELECT device_id, activity, 'acc' AS sensor, acc_mag AS value FROM mags
  UNION ALL SELECT device_id, activity, 'gyro', gyro_mag FROM mags
  UNION ALL SELECT device_id, activity, 'mag', mag_mag FROM mags
)
"""

SENSOR_CLEAN_JOB_SQL = KEPT_SAMPLES_SQL + "SELECT * FROM kept"

SENSOR_MAGNITUDES_SQL = KEPT_SAMPLES_SQL + "SELECT * FROM mags"

SENSOR_ZSCORE_DENSITY_SQL = KEPT_SAMPLES_SQL + """
, st AS (SELECT device_id, activity, sensor, avg(value) AS mu, stddev_pop(value) AS sd
         FROM long GROUP BY ALL)
SELECT l.device_id, l.activity, l.sensor, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE st.sd > 0 AND abs(l.value - st.mu) / st.sd > 3)::BIGINT AS flagged,
       100.0::DOUBLE * count(*) FILTER (WHERE st.sd > 0 AND abs(l.value - st.mu) / st.sd > 3) / count(*) AS pct
FROM long l JOIN st USING (device_id, activity, sensor)
GROUP BY ALL
"""

SENSOR_IQR_DENSITY_SQL = KEPT_SAMPLES_SQL + """
, q AS (SELECT device_id, activity, sensor, count(*)::BIGINT AS rows,
               quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
        FROM long GROUP BY ALL)
, f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q)
SELECT f.device_id, f.activity, f.sensor, f.rows, f.q1, f.q3, f.lower, f.upper,
       count(*) FILTER (WHERE l.value < f.lower OR l.value > f.upper)::BIGINT AS outliers,
       100.0::DOUBLE * count(*) FILTER (WHERE l.value < f.lower OR l.value > f.upper) / f.rows AS pct
FROM f JOIN long l USING (device_id, activity, sensor)
GROUP BY f.device_id, f.activity, f.sensor, f.rows, f.q1, f.q3, f.lower, f.upper
"""

SENSOR_BOX_SUMMARY_SQL = KEPT_SAMPLES_SQL + """
, q AS (SELECT device_id, activity, sensor, count(*)::BIGINT AS rows,
               quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
               quantile_cont(value, 0.75) AS q3
        FROM long GROUP BY ALL)
, f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q)
SELECT f.device_id, f.activity, f.sensor, f.rows, f.q1, f.median, f.q3,
       min(l.value) FILTER (WHERE l.value >= f.lower) AS whisker_low,
       max(l.value) FILTER (WHERE l.value <= f.upper) AS whisker_high,
       count(*) FILTER (WHERE l.value < f.lower OR l.value > f.upper)::BIGINT AS beyond
FROM f JOIN long l USING (device_id, activity, sensor)
GROUP BY f.device_id, f.activity, f.sensor, f.rows, f.q1, f.median, f.q3
"""

MAGNITUDE_HISTOGRAM_SQL = KEPT_SAMPLES_SQL + """
, rng AS (SELECT sensor, min(value) AS lo, (max(value) - min(value)) / 50.0 AS w
          FROM long WHERE sensor IN ('acc', 'gyro') GROUP BY sensor)
, binned AS (SELECT l.sensor,
                    CASE WHEN r.w = 0 THEN 1 ELSE least(floor((l.value - r.lo) / r.w)::INTEGER + 1, 50) END AS bin
             FROM long l JOIN rng r USING (sensor))
, counts AS (SELECT sensor, bin, count(*) AS n FROM binned GROUP BY ALL)
, grid AS (SELECT sensor, lo, w, unnest(range(1, 51)) AS bin FROM rng)
SELECT g.sensor, g.bin::INTEGER AS bin, g.lo + (g.bin - 1) * g.w AS lo, g.lo + g.bin * g.w AS hi,
       coalesce(c.n, 0)::BIGINT AS count
FROM grid g LEFT JOIN counts c ON c.sensor = g.sensor AND c.bin = g.bin
"""

ACTIVITY_CLASS_BALANCE_SQL = KEPT_SAMPLES_SQL + """
, per AS (SELECT CAST(device_id AS VARCHAR) AS scope, activity, count(*) AS rows FROM kept GROUP BY ALL
          UNION ALL SELECT 'all', activity, count(*) FROM kept GROUP BY activity)
, sh AS (SELECT scope, activity, rows, 100.0::DOUBLE * rows / sum(rows) OVER (PARTITION BY scope) AS pct FROM per)
SELECT scope, activity, rows::BIGINT AS rows, pct,
       (max(pct) OVER (PARTITION BY scope) - min(pct) OVER (PARTITION BY scope)) < 10 AS balanced
FROM sh
"""

SENSOR_LABEL_NAMES_SQL = """
SELECT device_id, activity,
       CASE device_id WHEN 1 THEN 'Left wrist' WHEN 2 THEN 'Right wrist' WHEN 3 THEN 'Chest'
                      WHEN 4 THEN 'Upper right leg' WHEN 5 THEN 'Lower left leg'
                      ELSE 'Dev ' || device_id END AS device_name,
       CASE WHEN activity IS NULL THEN NULL
            WHEN activity = 1 THEN 'Stand' WHEN activity = 2 THEN 'Sit' WHEN activity = 3 THEN 'Sit and talk'
            WHEN activity = 4 THEN 'Walk' WHEN activity = 5 THEN 'Walk and talk'
            WHEN activity = 6 THEN 'Climb stairs' WHEN activity = 7 THEN 'Climb stairs and talk'
            WHEN activity BETWEEN 8 AND 16 THEN 'Transition'
            ELSE 'Act ' || activity END AS activity_name,
       count(*)::BIGINT AS rows
FROM sensor_samples GROUP BY device_id, activity
"""

SENSOR_DUPLICATE_AUDIT_SQL = """
SELECT recording_id, seq, count(*)::BIGINT AS copies,
       count(DISTINCT row(participant_id, device_id, acc_x, acc_y, acc_z, gyro_x, gyro_y, gyro_z,
                          mag_x, mag_y, mag_z, ts_ms, activity)) = 1 AS identical
FROM sensor_samples GROUP BY recording_id, seq HAVING count(*) > 1
"""

SENSOR_ORDER_AUDIT_SQL = """
WITH r AS (SELECT DISTINCT recording_id, seq, ts_ms FROM sensor_samples WHERE ts_ms IS NOT NULL),
m AS (SELECT *, ts_ms < lag(ts_ms) OVER (PARTITION BY recording_id ORDER BY seq) AS back FROM r)
SELECT recording_id, count(*)::BIGINT AS rows, count(*) FILTER (WHERE back)::BIGINT AS out_of_order,
       min(ts_ms) AS first_ts, max(ts_ms) AS last_ts
FROM m GROUP BY recording_id
"""

SENSOR_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS null_count,
       count(*) FILTER (WHERE {c}::VARCHAR ILIKE '%nan%')::BIGINT AS nan_count,
       count(*) FILTER (WHERE isinf({c}))::BIGINT AS inf_count,
       min({c}) FILTER (WHERE NOT {c}::VARCHAR ILIKE '%nan%') AS min,
       max({c}) FILTER (WHERE NOT {c}::VARCHAR ILIKE '%nan%') AS max,
       CASE WHEN count(*) FILTER (WHERE isinf({c})) > 0
            THEN sum({c}) FILTER (WHERE NOT {c}::VARCHAR ILIKE '%nan%')
            ELSE avg({c}) FILTER (WHERE NOT {c}::VARCHAR ILIKE '%nan%') END AS mean,
       CASE WHEN count(*) FILTER (WHERE isinf({c})) > 0 THEN 'NaN'::DOUBLE
            ELSE stddev_pop({c}) FILTER (WHERE NOT {c}::VARCHAR ILIKE '%nan%') END AS std,
       count(*) FILTER (WHERE {c}::VARCHAR ILIKE '%nan%' OR isinf({c})) > 0 AS affected
FROM sensor_samples"""
    for c in ["acc_x", "acc_y", "acc_z", "gyro_x", "gyro_y", "gyro_z", "mag_x", "mag_y", "mag_z", "ts_ms"]
)

ACTIVITY_DIARY_SQL = KEPT_SAMPLES_SQL + """
, r AS (SELECT *, coalesce(ts_ms - lag(ts_ms) OVER w > 1000, true) AS fresh FROM kept WHERE activity BETWEEN 1 AND 7
        WINDOW w AS (PARTITION BY participant_id, activity ORDER BY ts_ms))
, b AS (SELECT *, sum(fresh::INT) OVER (PARTITION BY participant_id, activity ORDER BY ts_ms) AS bout FROM r)
SELECT participant_id, activity, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, (max(ts_ms) - min(ts_ms)) / 1000 AS seconds,
  count(DISTINCT device_id) AS devices, count(*) AS samples FROM b GROUP BY participant_id, activity, bout
"""
