"""Readers for the Parquet tables the jobs run on, with their declared schemas.

Each table lives at ``{tables_dir}/{name}.parquet``. Reading with the declared schema
keeps jobs independent of what a writer happened to infer, and keeps scans pruned to
the columns a plan uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

SENSOR_CHANNELS = [
    "acc_x", "acc_y", "acc_z",
    "gyro_x", "gyro_y", "gyro_z",
    "mag_x", "mag_y", "mag_z",
]

SENSOR_SCHEMA = T.StructType(
    [
        T.StructField("participant_id", T.IntegerType()),
        T.StructField("recording_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("device_id", T.IntegerType()),
        *[T.StructField(c, T.DoubleType()) for c in SENSOR_CHANNELS],
        T.StructField("ts_ms", T.DoubleType()),
        T.StructField("activity", T.IntegerType()),
    ]
)

STOP_TYPE = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("station_name", T.StringType()),
        T.StructField("latitude", T.StringType()),
        T.StructField("longitude", T.StringType()),
        T.StructField("position", T.IntegerType()),
    ]
)

READING_TYPE = T.StructType(
    [
        T.StructField("seq", T.IntegerType()),
        T.StructField("taken_on", T.StringType()),
        T.StructField("systolic", T.IntegerType()),
        T.StructField("diastolic", T.IntegerType()),
        T.StructField("weight", T.IntegerType()),
        T.StructField("height", T.IntegerType()),
    ]
)


def _s(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


NTZ = T.TimestampNTZType()

SCHEMAS: dict[str, T.StructType] = {
    "sensor_samples": SENSOR_SCHEMA,
    "metro_lines": _s(
        ("line_id", T.LongType()), ("name", T.StringType()), ("kind", T.StringType()),
        ("start_time", T.StringType()), ("end_time", T.StringType()),
        ("frequency_min", T.IntegerType()), ("capacity", T.IntegerType()),
        ("stops", T.ArrayType(STOP_TYPE)),
    ),
    "trips": _s(
        ("trip_id", T.LongType()), ("line_id", T.LongType()), ("departs_at", NTZ),
        ("capacity", T.IntegerType()), ("direction", T.StringType()),
    ),
    "fares": _s(
        ("fare_id", T.LongType()), ("product_id", T.LongType()), ("product_name", T.StringType()),
        ("category", T.StringType()), ("price", MONEY), ("valid_from", T.DateType()),
        ("valid_to", T.DateType()),
    ),
    "promotions": _s(
        ("promotion_id", T.LongType()), ("name", T.StringType()),
        ("discount_pct", T.DecimalType(5, 2)), ("starts_on", T.DateType()),
        ("ends_on", T.DateType()), ("line_id", T.LongType()), ("product_id", T.LongType()),
    ),
    "accounts": _s(
        ("user_id", T.LongType()), ("username", T.StringType()), ("email", T.StringType()),
        ("full_name", T.StringType()), ("tax_no", T.StringType()), ("phone", T.StringType()),
        ("balance", MONEY), ("admin_level", T.StringType()), ("created_at", NTZ),
    ),
    "tickets": _s(
        ("ticket_id", T.LongType()), ("customer_id", T.LongType()), ("product_id", T.LongType()),
        ("line_id", T.LongType()), ("bought_at", NTZ), ("valid_from", NTZ), ("valid_to", NTZ),
        ("paid", MONEY),
    ),
    "gate_taps": _s(
        ("tap_id", T.LongType()), ("customer_id", T.LongType()), ("ticket_id", T.LongType()),
        ("station_id", T.LongType()), ("used_at", NTZ), ("received_at", NTZ),
    ),
    "wallet_moves": _s(
        ("move_id", T.LongType()), ("customer_id", T.LongType()), ("amount", MONEY),
        ("kind", T.StringType()), ("moved_at", NTZ),
    ),
    "api_requests": _s(
        ("request_id", T.LongType()), ("account_id", T.LongType()), ("received_at", NTZ),
        ("route", T.StringType()), ("body", T.StringType()),
    ),
    "er_visits": _s(
        ("site_id", T.IntegerType()), ("visit_id", T.LongType()), ("name", T.StringType()),
        ("triage_ms", T.IntegerType()), ("attend_ms", T.IntegerType()),
        ("priority", T.IntegerType()), ("arrival", NTZ), ("start_triage", NTZ),
        ("end_triage", NTZ), ("start_attend", NTZ), ("end_attend", NTZ),
    ),
    "patient_records": _s(
        ("record_id", T.LongType()), ("name", T.StringType()), ("born", T.StringType()),
        ("id_card", T.StringType()), ("phone", T.StringType()), ("email", T.StringType()),
        ("readings", T.ArrayType(READING_TYPE)),
    ),
    "admission_lines": _s(("admission_id", T.LongType()), ("received_at", NTZ), ("text", T.StringType())),
    "er_log_lines": _s(
        ("log_line_id", T.LongType()), ("site_id", T.IntegerType()), ("log_date", T.DateType()),
        ("text", T.StringType()),
    ),
    "lander_telemetry": _s(
        ("run_id", T.LongType()), ("episode_id", T.LongType()), ("step", T.IntegerType()),
        *[(c, T.DoubleType()) for c in ("x", "y", "vx", "vy", "angle", "angular_velocity")],
        ("left_leg", T.IntegerType()), ("right_leg", T.IntegerType()),
    ),
    "motion_encoder": _s(
        ("filter_id", T.LongType()), ("layer", T.IntegerType()), ("channel", T.IntegerType()), ("stride", T.IntegerType()),
        ("width", T.IntegerType()), ("bias", T.DoubleType()), ("weights", T.ArrayType(T.DoubleType())),
    ),
    "events": _s(
        ("event_id", T.LongType()), ("ts", NTZ), ("user_id", T.LongType()),
        ("event_type", T.StringType()), ("value", T.DoubleType()), ("props", T.StringType()),
    ),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; tables with a declared schema are read with it."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def write_split(df: DataFrame, path: str, column: str) -> DataFrame:
    """Write rows in one pass, into a folder for each value of ``column``, and read them back."""
    df.write.partitionBy(column).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)
