"""Raw sensor CSV files: one file per participant and device, ``part{p}/part{p}dev{d}.csv``.

Each file has a header line and twelve numeric columns: device, acceleration x/y/z,
gyroscope x/y/z, magnetometer x/y/z, timestamp in milliseconds and activity code. A row
with any field that is not a number is dropped. Folder ``part{p}`` holds participant
``p + 1``. The result has the columns of the ``sensor_samples`` table: ``recording_id``
is ``participant * 10 + device number of the file name`` (one file, one recording) and
``seq`` numbers the kept rows of a file from 0 in file order.

Order is recovered without sorting whole recordings: Spark reads every file block into
one partition in line order, so ``seq`` is the block's offset (from a small table with
one row per block) plus the row's position within its block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_COLUMNS = ["device", "acc_x", "acc_y", "acc_z", "gyro_x", "gyro_y", "gyro_z", "mag_x", "mag_y", "mag_z",
               "ts_ms", "activity"]
CSV_SCHEMA = T.StructType([T.StructField(c, T.DoubleType()) for c in CSV_COLUMNS]
                          + [T.StructField("_corrupt", T.StringType())])
# A tree with a folder per participant, recording and device, named by their numbers.
RECORDING_FOLDER = r"participant=([0-9]+)/recording=([0-9]+)/"
FILE_PATTERN = r"part([0-9]+)/part[0-9]+dev([0-9]+)\.csv$"


def read_sensor_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of the given CSV files or globs, with the file path, the block start, and whether every
    field is a number as ``__ok``."""
    raw = (spark.read.schema(CSV_SCHEMA).option("header", "true").option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", "_corrupt").option("nanValue", "NaN")
           .option("positiveInf", "Inf").option("negativeInf", "-Inf").csv(paths)
           .select("*", F.col("_metadata.file_path").alias("__path"),
                   F.col("_metadata.file_block_start").alias("__block")))
    ok = F.col("_corrupt").isNull()
    for c in CSV_COLUMNS:
        ok = ok & F.col(c).isNotNull()
    return raw.withColumn("__ok", ok).drop("_corrupt")


def _placed(rows: DataFrame) -> DataFrame:
    """Add ``__place``, the position of each row in its file from 0."""
    rows = rows.withColumn("__mid", F.monotonically_increasing_id())
    blocks = rows.groupBy("__path", "__block").agg(F.min("__mid").alias("__first"), F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy("__path").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("__path", "__block", "__first", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    return rows.join(blocks, on=["__path", "__block"]).withColumn(
        "__place", F.col("__offset") + F.col("__mid") - F.col("__first"))


def read_recordings(spark: SparkSession, root: str) -> DataFrame:
    """Samples of all files under ``participant=<n>/recording=<n>/``. A line with a field that is no
    number is dropped, but counts in ``line``, the place in the file from 1."""
    rows = _placed(read_sensor_csv(spark, f"{root.rstrip('/')}/participant=*/recording=*/*")).where("__ok")
    return rows.select(
        F.regexp_extract("__path", RECORDING_FOLDER, 1).cast("int").alias("participant_id"),
        F.regexp_extract("__path", RECORDING_FOLDER, 2).cast("long").alias("recording_id"),
        (F.col("__place") + 1).alias("line"), F.col("device").cast("int").alias("device_id"), *CSV_COLUMNS[1:11],
        F.col("activity").cast("int").alias("activity"))


def read_sensor_tree(spark: SparkSession, root: str) -> DataFrame:
    """All ``part*/part*dev*.csv`` files under ``root`` as a sensor sample table."""
    rows = _placed(read_sensor_csv(spark, f"{root.rstrip('/')}/part*/part*dev*.csv").where("__ok"))
    participant = F.regexp_extract("__path", FILE_PATTERN, 1).cast("int") + 1
    device_file = F.regexp_extract("__path", FILE_PATTERN, 2).cast("int")
    return rows.select(
        participant.alias("participant_id"),
        (participant.cast("long") * 10 + device_file).alias("recording_id"),
        F.col("__place").cast("long").alias("seq"),
        F.col("device").cast("int").alias("device_id"),
        *CSV_COLUMNS[1:10], "ts_ms", F.col("activity").cast("int").alias("activity"),
    )
