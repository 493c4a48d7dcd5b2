"""Exact quantiles per group without holding a whole group in one buffer.

Spark's exact ``percentile`` keeps every value of a group in one aggregation buffer,
which fails when a group holds a large share of a table. Here a first pass brackets
each wanted rank with ``percentile_approx``; a second pass counts the rows between the
bracket ends, which tells where each wanted rank lies. Only the values of those parts
are then counted, so that equal ones become one row, and put in order with running
counts. The answer is exact however good the brackets are: linear interpolation between
order statistics at position ``p * (n - 1)``, 0-based.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _name(p: float) -> str:
    return "q_" + f"{p:.6f}".rstrip("0").replace(".", "_")


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probs: Sequence[float],
    names: Sequence[str] | None = None,
    accuracy: int = 10_000,
    small_groups: bool = False,
) -> DataFrame:
    """One row per group: ``rows`` (non-NULL values) and one column per probability.

    ``small_groups`` marks the group table as small by construction (code lists), so
    it is broadcast back to the rows; otherwise the optimizer decides from its size.
    """
    group_cols = list(group_cols)
    names = list(names) if names is not None else [_name(p) for p in probs]
    v = F.col(value_col)
    base = df.select(*group_cols, v.alias("__v")).where(F.col("__v").isNotNull())
    return _bracketed(base, group_cols, list(probs), names, accuracy, small_groups)


def _bracketed(base, group_cols, probs, names, accuracy, small_groups):
    delta = min(1.0, 4.0 / accuracy)
    lo_p = [max(0.0, p - delta) for p in probs]
    hi_p = [min(1.0, p + delta) for p in probs]
    v = F.col("__v")
    stats = base.groupBy(*group_cols).agg(F.percentile_approx(v, lo_p + hi_p, accuracy).alias("__ends"))
    side = F.broadcast(stats) if small_groups else stats
    # A value equal to an end is a part of its own, so ties there do not widen a part.
    ends = [F.get("__ends", F.lit(i)) for i in range(2 * len(probs))]
    part = sum(((v > e).cast("int") + (v >= e).cast("int") for e in ends), F.lit(0))
    placed = base.join(side, on=group_cols, how="inner").select(*group_cols, part.alias("__part"), "__v")

    pos = [F.lit(p) * (F.col("rows") - 1) for p in probs]
    ranks = [(F.floor(x), F.least(F.floor(x) + 1, F.col("rows") - 1)) for x in pos]

    def holds(rank):
        return (rank >= F.col("__end") - F.col("__n")) & (rank < F.col("__end"))

    group = Window.partitionBy(*group_cols)
    parts = placed.groupBy(*group_cols, "__part").agg(F.count(F.lit(1)).alias("__n")).select(
        *group_cols, "__part", "__n", F.sum("__n").over(group).alias("rows"),
        F.sum("__n").over(group.orderBy("__part")).alias("__end"))
    wanted = parts.where(functools.reduce(operator.or_, [holds(r) for pair in ranks for r in pair])).select(
        *group_cols, "__part", "rows", (F.col("__end") - F.col("__n")).alias("__start"))
    counted = placed.join(F.broadcast(wanted) if small_groups else wanted, on=[*group_cols, "__part"]).groupBy(
        *group_cols, "__part", "rows", "__start", "__v").agg(F.count(F.lit(1)).alias("__n"))
    running = F.sum("__n").over(Window.partitionBy(*group_cols, "__part").orderBy("__v"))
    found = counted.withColumn("__end", F.col("__start") + running).groupBy(*group_cols, "rows").agg(
        *[F.max(F.when(holds(r), v)).alias(f"__v{i}_{j}") for i, pair in enumerate(ranks) for j, r in enumerate(pair)])
    return found.select(*group_cols, "rows", *[
        (F.col(f"__v{i}_0") + (x - F.floor(x)) * (F.col(f"__v{i}_1") - F.col(f"__v{i}_0"))).alias(names[i])
        for i, x in enumerate(pos)])
