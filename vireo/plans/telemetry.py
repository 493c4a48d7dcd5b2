"""Jobs over recorded lander telemetry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vireo.operators import telemetry as T
from vireo.sources.tables import read_table


def steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.recorded_steps(read_table(spark, tables_dir, "lander_telemetry"))


def lander_rule_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Steps per control rule, each counted under the first rule that holds for it."""
    return T.rule_counts(T.label_rows(steps(spark, tables_dir)))


def lander_episode_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each episode ended in a safe landing."""
    return T.episode_outcomes(steps(spark, tables_dir))


def lander_running_success(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Success rate of each run after every episode."""
    return T.running_success(T.episode_outcomes(steps(spark, tables_dir)))


STEPS_SQL = """
SELECT DISTINCT run_id, episode_id, step, left_leg, right_leg, CASE WHEN NOT isnan(x) THEN x END AS x,
       CASE WHEN NOT isnan(y) THEN y END AS y, CASE WHEN NOT isnan(vy) THEN vy END AS vy,
       CASE WHEN NOT isnan(angle) THEN angle END AS angle
FROM lander_telemetry
"""

LANDER_EPISODE_OUTCOMES_SQL = f"""
WITH t AS ({STEPS_SQL}),
l AS (SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY run_id, episode_id ORDER BY step DESC) = 1)
SELECT run_id, episode_id, step AS last_step,
       coalesce(left_leg = 1 AND right_leg = 1 AND abs(x) <= 0.2 AND vy > -0.2 AND abs(angle) < radians(20), false) AS success
FROM l
"""

LANDER_RULE_LABELS_SQL = f"""
WITH t AS ({STEPS_SQL}),
r AS (
  SELECT CASE WHEN left_leg = 1 AND right_leg = 1 THEN 'landed'
              WHEN angle > 0.1 THEN 'tilted_left' WHEN angle < -0.1 THEN 'tilted_right'
              WHEN (y < 0.1 AND vy < -0.1) OR (coalesce(y, 1) >= 0.1 AND vy < -0.3) THEN 'falling_fast'
              WHEN x < -0.1 THEN 'left_of_pad' WHEN x > 0.1 THEN 'right_of_pad' ELSE 'idle' END AS rule
  FROM t
)
SELECT rule,
       CASE rule WHEN 'falling_fast' THEN 0.8 WHEN 'landed' THEN 0.0 WHEN 'idle' THEN 0.0 ELSE 0.1 END AS main_engine,
       CASE rule WHEN 'tilted_left' THEN 1.0 WHEN 'left_of_pad' THEN 1.0 WHEN 'tilted_right' THEN -1.0
                 WHEN 'right_of_pad' THEN -1.0 ELSE 0.0 END AS side_engine,
       count(*) AS rows
FROM r GROUP BY rule
"""

LANDER_RUNNING_SUCCESS_SQL = f"""
WITH o AS ({LANDER_EPISODE_OUTCOMES_SQL})
SELECT run_id, episode_id, success,
       count(*) OVER w AS episodes,
       sum(success::INT) OVER w AS successes,
       100.0 * sum(success::INT) OVER w / count(*) OVER w AS success_pct,
       CASE WHEN sum(success::INT) OVER w > 0
            THEN sum(CASE WHEN success THEN last_step ELSE 0 END) OVER w / sum(success::INT) OVER w END
         AS mean_success_steps
FROM o
WINDOW w AS (PARTITION BY run_id ORDER BY episode_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
