"""Sensor sample cleaning, magnitudes, profiles and outlier densities.

All functions take and return DataFrames of body-worn sensor samples (see
``vireo.sources.tables.SENSOR_SCHEMA``). Whole-table statistics are single-row
aggregates; per-group statistics are keyed by code lists (device, activity, sensor),
so their tables are small by construction and are broadcast back to the rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vireo.functions.numeric import is_finite
from vireo.operators.ordered import number_sessions
from vireo.operators.quantiles import exact_quantiles
from vireo.sources.tables import SENSOR_CHANNELS

ACC = ["acc_x", "acc_y", "acc_z"]
SENSORS = ("acc", "gyro", "mag")
ACTIVITIES = list(range(1, 8))

# Device and activity names as the recordings label them.
DEVICE_NAMES = {1: "Left wrist", 2: "Right wrist", 3: "Chest", 4: "Upper right leg", 5: "Lower left leg"}
ACTIVITY_NAMES = {
    1: "Stand", 2: "Sit", 3: "Sit and talk", 4: "Walk", 5: "Walk and talk",
    6: "Climb stairs", 7: "Climb stairs and talk",
}
TRANSITION_CODES = range(8, 17)
TRANSITION_NAME = "Transition"


@dataclass
class CleanResult:
    kept: DataFrame
    rejected: DataFrame


def _usable() -> Column:
    """True for rows whose channels and timestamp are finite and that have a label."""
    usable = F.col("activity").isNotNull()
    for c in SENSOR_CHANNELS + ["ts_ms"]:
        usable = usable & is_finite(F.col(c))
    return usable


def pooled_moments(samples: DataFrame, pooled: list[str] | None = None) -> DataFrame:
    """One row: mean and population deviation over all usable values of the pooled columns."""
    return samples.where(_usable()).select(F.explode(F.array(*(pooled or ACC))).alias("__v")).agg(
        F.avg("__v").alias("__mu"), F.stddev_pop("__v").alias("__sd"))


def clean_samples(samples: DataFrame, k: float = 4.0, pooled: list[str] | None = None,
                  moments: DataFrame | None = None) -> CleanResult:
    """Drop rows with a non-finite channel, timestamp or label, then z-score outliers.

    The z-score uses one mean and one population deviation pooled over all values of
    the ``pooled`` columns (the three acceleration axes by default). A row goes when
    any of its pooled values lies strictly more than ``k`` deviations from the mean; a
    zero deviation removes nothing. ``rejected`` carries a ``reason`` column. ``moments`` are
    those of the samples (see :func:`pooled_moments`) unless others are given.
    """
    pooled = pooled or ACC
    flagged = samples.withColumn("__finite", _usable())
    good = flagged.where("__finite")
    stats = pooled_moments(samples, pooled) if moments is None else moments
    # One-row statistics attached to every row; the single row is broadcast.
    scored = good.crossJoin(F.broadcast(stats))
    outlier = F.lit(False)
    for c in pooled:
        outlier = outlier | (F.abs(F.col(c) - F.col("__mu")) > F.lit(k) * F.col("__sd"))
    outlier = (F.col("__sd") > 0) & outlier
    scored = scored.withColumn("__out", F.coalesce(outlier, F.lit(False)))
    cols = samples.columns
    kept = scored.where(~F.col("__out")).select(*cols)
    rejected = flagged.where(~F.col("__finite")).select(*cols, F.lit("bad_value").alias("reason")).unionByName(
        scored.where("__out").select(*cols, F.lit("zscore").alias("reason"))
    )
    return CleanResult(kept, rejected)


def rejection_counts(rejected: DataFrame) -> DataFrame:
    return rejected.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


def sensor_magnitude(prefix: str) -> Column:
    return F.sqrt(
        F.col(f"{prefix}_x") * F.col(f"{prefix}_x")
        + F.col(f"{prefix}_y") * F.col(f"{prefix}_y")
        + F.col(f"{prefix}_z") * F.col(f"{prefix}_z")
    )


def magnitudes(kept: DataFrame, activities: list[int] | None = None) -> DataFrame:
    """Per sample, the Euclidean magnitude of each sensor triple, for the given activities."""
    activities = ACTIVITIES if activities is None else activities
    return kept.where(F.col("activity").isin(activities)).select(
        "recording_id", "seq", "device_id", "activity",
        *[sensor_magnitude(s).alias(f"{s}_mag") for s in SENSORS],
    )


def long_magnitudes(mags: DataFrame) -> DataFrame:
    """One row per (sample, sensor): ``device_id, activity, sensor, value``."""
    stacked = F.explode(
        F.array(*[F.struct(F.lit(s).alias("sensor"), F.col(f"{s}_mag").alias("value")) for s in SENSORS])
    )
    return mags.select("device_id", "activity", stacked.alias("__m")).select(
        "device_id", "activity", "__m.sensor", "__m.value"
    )


GROUP = ["device_id", "activity", "sensor"]


def zscore_density(mags: DataFrame, k: float = 3.0) -> DataFrame:
    """Per (device, activity, sensor): rows, rows with |z| > k, and their percentage."""
    long = long_magnitudes(mags)
    stats = long.groupBy(*GROUP).agg(F.avg("value").alias("__mu"), F.stddev_pop("value").alias("__sd"))
    z_out = (F.col("__sd") > 0) & (F.abs(F.col("value") - F.col("__mu")) / F.col("__sd") > F.lit(k))
    return (
        long.join(F.broadcast(stats), on=GROUP)
        .groupBy(*GROUP)
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.coalesce(z_out, F.lit(False))).alias("flagged"))
        .withColumn("pct", F.lit(100.0) * F.col("flagged") / F.col("rows"))
    )


def _fences(long: DataFrame, probs: list[float], names: list[str], whisker: float = 1.5) -> DataFrame:
    q = exact_quantiles(long, GROUP, "value", probs, names, small_groups=True)
    iqr = F.col("q3") - F.col("q1")
    return q.withColumn("lower", F.col("q1") - F.lit(whisker) * iqr).withColumn(
        "upper", F.col("q3") + F.lit(whisker) * iqr
    )


def iqr_density(mags: DataFrame, whisker: float = 1.5) -> DataFrame:
    """Per group: exact quartiles, Tukey fences, and the share of values outside them."""
    long = long_magnitudes(mags)
    fences = _fences(long, [0.25, 0.75], ["q1", "q3"], whisker)
    out = (F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))
    counted = long.join(F.broadcast(fences.select(*GROUP, "lower", "upper")), on=GROUP).groupBy(*GROUP).agg(
        F.count_if(out).alias("outliers")
    )
    return (
        fences.join(counted, on=GROUP)
        .withColumn("pct", F.lit(100.0) * F.col("outliers") / F.col("rows"))
        .select(*GROUP, "rows", "q1", "q3", "lower", "upper", "outliers", "pct")
    )


def box_summary(mags: DataFrame, whisker: float = 1.5) -> DataFrame:
    """Per group: quartiles, whiskers at the furthest values within the fences, and the
    count of values beyond the whiskers (the same values as beyond the fences)."""
    long = long_magnitudes(mags)
    fences = _fences(long, [0.25, 0.5, 0.75], ["q1", "median", "q3"], whisker)
    v = F.col("value")
    inside = long.join(F.broadcast(fences.select(*GROUP, "lower", "upper")), on=GROUP).groupBy(*GROUP).agg(
        F.min(F.when(v >= F.col("lower"), v)).alias("whisker_low"),
        F.max(F.when(v <= F.col("upper"), v)).alias("whisker_high"),
        F.count_if((v < F.col("lower")) | (v > F.col("upper"))).alias("beyond"),
    )
    return fences.join(inside, on=GROUP).select(
        *GROUP, "rows", "q1", "median", "q3", "whisker_low", "whisker_high", "beyond"
    )


def approx_quantiles(mags: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per group: sketch-based quartiles and 90th percentile; exact row count."""
    long = long_magnitudes(mags)
    probs = [0.25, 0.5, 0.75, 0.9]
    q = F.percentile_approx("value", probs, accuracy)
    return long.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("rows"), q.alias("__q")).select(
        *GROUP, "rows",
        *[F.get(F.col("__q"), i).alias(n) for i, n in enumerate(["q1", "median", "q3", "p90"])],
    )


def histogram(mags: DataFrame, sensors: tuple[str, ...] = ("acc", "gyro"), bins: int = 50) -> DataFrame:
    """Equal-width bins from min to max per sensor, last bin closed, empty bins kept."""
    long = long_magnitudes(mags).where(F.col("sensor").isin(list(sensors)))
    rng = long.groupBy("sensor").agg(F.min("value").alias("__lo"), F.max("value").alias("__hi"))
    width = (F.col("__hi") - F.col("__lo")) / F.lit(float(bins))
    rng = rng.withColumn("__w", width)
    b = F.when(F.col("__w") == 0, F.lit(1)).otherwise(
        F.least(F.floor((F.col("value") - F.col("__lo")) / F.col("__w")).cast("int") + 1, F.lit(bins))
    )
    counts = long.join(F.broadcast(rng), on="sensor").groupBy("sensor", b.alias("bin")).agg(
        F.count(F.lit(1)).alias("count")
    )
    grid = rng.select("sensor", "__lo", "__w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    grid = grid.select(
        "sensor", "bin",
        (F.col("__lo") + (F.col("bin") - 1) * F.col("__w")).alias("lo"),
        (F.col("__lo") + F.col("bin") * F.col("__w")).alias("hi"),
    )
    return grid.join(counts, on=["sensor", "bin"], how="left").select(
        "sensor", "bin", "lo", "hi", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")
    )


def class_balance(kept: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Count and share per activity, overall ('all') and per device; a scope is balanced
    when its largest share minus its smallest is below ``threshold`` points."""
    per_device = kept.groupBy("device_id", "activity").agg(F.count(F.lit(1)).alias("rows"))
    by_device = per_device.select(F.col("device_id").cast("string").alias("scope"), "activity", "rows")
    overall = per_device.groupBy("activity").agg(F.sum("rows").alias("rows")).select(
        F.lit("all").alias("scope"), "activity", "rows"
    )
    both = by_device.unionByName(overall)
    totals = both.groupBy("scope").agg(F.sum("rows").alias("__n"))
    shares = both.join(F.broadcast(totals), on="scope").withColumn(
        "pct", F.lit(100.0) * F.col("rows") / F.col("__n")
    )
    spread = shares.groupBy("scope").agg((F.max("pct") - F.min("pct")).alias("__spread"))
    return shares.join(F.broadcast(spread), on="scope").select(
        "scope", "activity", F.col("rows").cast("long").alias("rows"), "pct",
        (F.col("__spread") < F.lit(threshold)).alias("balanced"),
    )


def activity_diary(kept: DataFrame, gap_ms: float = 1000.0, activities: list[int] | None = None) -> DataFrame:
    """Bouts of one activity by one participant, over all devices and recordings.

    A sample belongs to the bout of the sample before it if it comes at most ``gap_ms`` later; other
    activities in between do not matter."""
    rows = kept.where(F.col("activity").isin(activities or ACTIVITIES)).select("participant_id", "activity", "ts_ms", "device_id")
    rows = rows.withColumn("__hour", F.floor(F.col("ts_ms") / 3_600_000))
    keys = ["participant_id", "activity"]
    numbered = number_sessions(rows, keys, ["ts_ms"], "ts_ms", gap_ms, "__hour", "bout")
    return numbered.groupBy(*keys, "bout").agg(
        F.min("ts_ms").alias("start_ms"), F.max("ts_ms").alias("end_ms"), ((F.max("ts_ms") - F.min("ts_ms")) / 1000).alias("seconds"),
        F.count_distinct("device_id").alias("devices"), F.count("*").alias("samples")).drop("bout")


def _name_map(names: dict[int, str]) -> Column:
    return F.create_map(*[x for k, v in names.items() for x in (F.lit(k), F.lit(v))])


def device_name(code: Column) -> Column:
    return F.coalesce(F.try_element_at(_name_map(DEVICE_NAMES), code), F.concat(F.lit("Dev "), code.cast("string")))


def activity_name(code: Column) -> Column:
    return (
        F.when(code.isNull(), F.lit(None).cast("string"))
        .when(code.between(min(TRANSITION_CODES), max(TRANSITION_CODES)), F.lit(TRANSITION_NAME))
        .otherwise(
            F.coalesce(F.try_element_at(_name_map(ACTIVITY_NAMES), code), F.concat(F.lit("Act "), code.cast("string")))
        )
    )


def label_names(samples: DataFrame) -> DataFrame:
    """Distinct (device, activity) codes with their names and row counts."""
    counts = samples.groupBy("device_id", "activity").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(
        "device_id", "activity",
        device_name(F.col("device_id")).alias("device_name"),
        activity_name(F.col("activity")).alias("activity_name"),
        "rows",
    )


def sample_rows(samples: DataFrame, n: int = 1000, seed: int = 42) -> DataFrame:
    """Exactly min(n, N) rows without replacement: the n smallest seeded row hashes.

    The hash covers every column, and a seeded random draw breaks ties between identical
    copies, so each row is equally likely; each task keeps only its own n best rows.
    """
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in samples.columns])
    return samples.withColumn("__k", key).withColumn("__t", F.rand(seed)).orderBy("__k", "__t").limit(n).drop(
        "__k", "__t"
    )


def duplicate_audit(samples: DataFrame, keys: tuple[str, ...] = ("recording_id", "seq")) -> DataFrame:
    """Keys that occur more than once, with the number of copies and whether they agree.

    Only the key columns are shuffled to find repeats; full rows are fetched for the
    repeated keys alone. NaN equals NaN and NULL equals NULL in the comparison.
    """
    keys = list(keys)
    repeated = samples.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    others = [c for c in samples.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in others])
    copies = samples.join(repeated, on=keys, how="inner")
    return copies.groupBy(*keys).agg(
        F.first("copies").alias("copies"),
        F.min(row).alias("__lo"),
        F.max(row).alias("__hi"),
    ).select(*keys, "copies", F.col("__lo").eqNullSafe(F.col("__hi")).alias("identical"))


def order_audit(samples: DataFrame) -> DataFrame:
    """Per recording: distinct rows with a timestamp, rows whose timestamp is smaller than
    the one before them in ``seq`` order, and the first and last timestamps.

    Copies share ``(recording_id, seq)`` and all values, so they are skipped in the same
    ordered pass instead of a separate de-duplicating shuffle.
    """
    rows = samples.where(F.col("ts_ms").isNotNull()).select("recording_id", "seq", "ts_ms")
    w = Window.partitionBy("recording_id").orderBy("seq", "ts_ms")
    prev_seq = F.lag("seq").over(w)
    marked = rows.withColumn("__new", prev_seq.isNull() | (prev_seq != F.col("seq"))).withColumn(
        "__back", F.coalesce(F.col("ts_ms") < F.lag("ts_ms").over(w), F.lit(False))
    )
    return marked.groupBy("recording_id").agg(
        F.count_if("__new").alias("rows"),
        F.count_if(F.col("__new") & F.col("__back")).alias("out_of_order"),
        F.min("ts_ms").alias("first_ts"),
        F.max("ts_ms").alias("last_ts"),
    )


def column_profile(samples: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per numeric column: NULL, NaN and infinity counts and min, max, mean and
    population deviation over the values that are neither NULL nor NaN."""
    columns = columns or SENSOR_CHANNELS + ["ts_ms"]
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in columns:
        x = F.col(c)
        num = F.when(~F.isnan(x), x)
        aggs += [
            F.count_if(x.isNull()).alias(f"{c}__null"),
            F.count_if(F.isnan(x)).alias(f"{c}__nan"),
            F.count_if(F.abs(x) == F.lit(float("inf"))).alias(f"{c}__inf"),
            F.min(num).alias(f"{c}__min"),
            F.max(num).alias(f"{c}__max"),
            F.avg(num).alias(f"{c}__mean"),
            F.stddev_pop(num).alias(f"{c}__std"),
        ]
    wide = samples.agg(*aggs)
    stats = ["null", "nan", "inf", "min", "max", "mean", "std"]
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column"),
                    *[F.col(f"{c}__{s}").cast("double" if s in ("min", "max", "mean", "std") else "long").alias(s)
                      for s in stats],
                )
                for c in columns
            ]
        )
    )
    return wide.select(F.col("__rows").alias("rows"), rows.alias("__p")).select(
        "__p.column", "rows",
        F.col("__p.null").alias("null_count"),
        F.col("__p.nan").alias("nan_count"),
        F.col("__p.inf").alias("inf_count"),
        F.col("__p.min").alias("min"),
        F.col("__p.max").alias("max"),
        F.col("__p.mean").alias("mean"),
        F.col("__p.std").alias("std"),
        ((F.col("__p.nan") + F.col("__p.inf")) > 0).alias("affected"),
    )
