"""Recorded lander telemetry: control-rule labels, episode outcomes, running success.

Telemetry rows are ``run_id, episode_id, step, x, y, vy, angle, left_leg, right_leg``.
Rules are an ordered list of (name, condition, main engine, side engine); a row takes
the first rule whose condition holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vireo.operators.ordered import bucketed_scan


def recorded_steps(telemetry: DataFrame) -> DataFrame:
    """One row per step of an episode, with NaN readings as NULL: no rule holds for a missing one."""
    known = {c: F.nullif(c, F.lit(float("nan"))) for c in ("x", "y", "vy", "angle")}
    return telemetry.dropDuplicates(["episode_id", "step"]).withColumns(known)


def default_rules() -> list[tuple[str, Column, float, float]]:
    """The reactive controller's rules in priority order, with the action each takes."""
    x, y, vy, th = (F.col(c) for c in ("x", "y", "vy", "angle"))
    landed = (F.col("left_leg") == 1) & (F.col("right_leg") == 1)
    falling = F.when(y < 0.1, vy < -0.1).otherwise(vy < -0.3)
    return [
        ("landed", landed, 0.0, 0.0),
        ("tilted_left", th > 0.1, 0.1, 1.0),
        ("tilted_right", th < -0.1, 0.1, -1.0),
        ("falling_fast", falling, 0.8, 0.0),
        ("left_of_pad", x < -0.1, 0.1, 1.0),
        ("right_of_pad", x > 0.1, 0.1, -1.0),
        ("idle", F.lit(True), 0.0, 0.0),
    ]


def label_rows(telemetry: DataFrame, rules: Sequence[tuple[str, Column, float, float]] | None = None) -> DataFrame:
    rules = list(rules or default_rules())
    rule = F.lit(None).cast("string")
    main = F.lit(None).cast("double")
    side = F.lit(None).cast("double")
    for name, cond, m, s in reversed(rules):
        c = F.coalesce(cond, F.lit(False))
        rule = F.when(c, F.lit(name)).otherwise(rule)
        main = F.when(c, F.lit(m)).otherwise(main)
        side = F.when(c, F.lit(s)).otherwise(side)
    return telemetry.withColumn("rule", rule).withColumn("main_engine", main).withColumn("side_engine", side)


def rule_counts(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("rule", "main_engine", "side_engine").agg(F.count(F.lit(1)).alias("rows"))


def episode_outcomes(telemetry: DataFrame, max_x: float = 0.2, min_vy: float = -0.2,
                     max_tilt_deg: float = 20.0) -> DataFrame:
    """Success from each episode's last step: both legs down, |x| <= max_x,
    vy > min_vy and |angle| < max_tilt_deg in radians."""
    last = telemetry.groupBy("run_id", "episode_id").agg(
        F.max_by(F.struct("step", "x", "vy", "angle", "left_leg", "right_leg"), "step").alias("s"))
    s = F.col("s")
    ok = (
        (s["left_leg"] == 1) & (s["right_leg"] == 1) & (F.abs(s["x"]) <= max_x) & (s["vy"] > min_vy)
        & (F.abs(s["angle"]) < F.radians(F.lit(max_tilt_deg)))
    )
    return last.select("run_id", "episode_id", s["step"].alias("last_step"), F.coalesce(ok, F.lit(False)).alias("success"))


def running_success(outcomes: DataFrame, bucket_size: int = 1 << 16) -> DataFrame:
    """Per run in episode order: cumulative success percentage and the mean last step
    (0-based) of the successful episodes so far."""
    o = outcomes.withColumn("__b", F.floor(F.col("episode_id") / F.lit(bucket_size)))
    scan = bucketed_scan(o, ["run_id"], ["episode_id"], "__b", sums={
        "episodes": F.lit(1).cast("long"),
        "successes": F.col("success").cast("long"),
        "__steps": F.when(F.col("success"), F.col("last_step")).otherwise(0).cast("long"),
    })
    return scan.select(
        "run_id", "episode_id", "success", "episodes", "successes",
        (F.lit(100.0) * F.col("successes") / F.col("episodes")).alias("success_pct"),
        F.when(F.col("successes") > 0, F.col("__steps") / F.col("successes")).alias("mean_success_steps"),
    )
