"""Metro service: the timetable that the line settings ask for, and customers' journeys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vireo.operators.intervals import best_interval
from vireo.operators.ordered import number_sessions

REAL_TIME = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
SETTINGS = ["start_time", "end_time", "frequency_min", "capacity"]


def _seconds(time: Column) -> Column:
    """Seconds since midnight of a real HH:mm:ss time, else NULL."""
    part = lambda i: F.substring(time, 3 * i + 1, 2).cast("int")
    return F.when(time.rlike(REAL_TIME), part(0) * 3600 + part(1) * 60 + part(2))


def settings_by_day(days: DataFrame, changes: DataFrame, lines: DataFrame) -> DataFrame:
    """The settings that each line runs on each ``day``: its last change received by 00:00, else its own."""
    at, midnight = F.col("received_at"), F.to_date("received_at")
    first = F.when(at == midnight.cast("timestamp_ntz"), midnight).otherwise(F.date_add(midnight, 1))
    dated = changes.where("reason = 'applied'").select(
        "line_id", "received_at", "request_id", first.alias("first_day"), F.lit(None).cast("date").alias("last_day"), F.struct(*SETTINGS).alias("changed"))
    grid = lines.select("line_id", F.struct(*SETTINGS).alias("own")).crossJoin(F.broadcast(days))  # lines are few
    latest = [F.col("received_at").alias("rank_1"), F.col("request_id").alias("rank_2")]
    found = best_interval(grid, "day", dated, ["line_id"], "first_day", "last_day", latest, ["changed"])
    return found.select("line_id", "day", F.coalesce("changed", "own").alias("s")).select("line_id", "day", "s.*")


def wanted_departures(settings: DataFrame) -> DataFrame:
    """Departures from start_time every ``frequency_min`` minutes up to end_time; none if these make no sense."""
    start, end, every = _seconds(F.col("start_time")), _seconds(F.col("end_time")), F.col("frequency_min") * 60
    times = F.when((every > 0) & (start <= end), F.sequence(start, end, F.greatest(every, F.lit(1))))
    rows = settings.select("line_id", "day", "capacity", F.explode(times).alias("second"))
    return rows.select("line_id", (F.col("day").cast("timestamp_ntz") + F.make_dt_interval(secs=F.col("second"))).alias("departs_at"), "capacity")


def rebuild_timetable(trips: DataFrame, changes: DataFrame, lines: DataFrame) -> DataFrame:
    """Each trip with the action 'keep' or 'cancel', and wanted departures without a trip with 'add'.

    Every day from the first to the last of the trips is planned. Of several trips for one wanted
    departure, that with the lowest id is kept."""
    days = trips.agg(F.explode(F.sequence(F.to_date(F.min("departs_at")), F.to_date(F.max("departs_at")))).alias("day"))
    wanted = wanted_departures(settings_by_day(days, changes, lines))
    slot = ["line_id", "departs_at"]
    first = trips.groupBy(*slot).agg(F.min("trip_id").alias("first"))
    planned = wanted.join(first, slot, "left")
    kept = planned.where("first IS NOT NULL").select(F.col("first").alias("trip_id"), F.lit(True).alias("kept"))
    have = trips.join(kept, "trip_id", "left").select(*slot, "trip_id", F.when(F.col("kept"), "keep").otherwise("cancel").alias("action"), "capacity")
    new = planned.where("first IS NULL").select(*slot, F.col("first").alias("trip_id"), F.lit("add").alias("action"), "capacity")
    return have.unionByName(new)


def journeys(validations: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """Accepted taps joined into journeys: a tap belongs to the journey of the customer's tap before it
    if it comes at most ``gap_minutes`` later, else it starts a new one."""
    taps = validations.withColumn("__us", F.unix_micros(F.col("used_at").cast("timestamp"))).withColumn("__day", F.to_date("used_at"))
    numbered = number_sessions(taps, ["customer_id"], ["used_at", "tap_id"], "__us", gap_minutes * 60_000_000, "__day", "journey")
    order = F.struct("used_at", "tap_id")
    return numbered.groupBy("customer_id", "journey").agg(
        F.min("used_at").alias("started_at"), F.max("used_at").alias("last_tap_at"),
        F.min_by("station_id", order).alias("first_station"), F.max_by("station_id", order).alias("last_station"),
        F.count("*").alias("taps"), F.count_distinct("line_id").alias("lines")).drop("journey")
