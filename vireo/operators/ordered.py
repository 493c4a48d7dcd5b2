"""Ordered scans (running sums, positions, carried-forward values) that survive hot keys.

A plain ``Window.partitionBy(key).orderBy(t)`` sends every row of a key to one task.
When one key can hold a third of all rows, that task is the whole job. These helpers
split each key's sequence into buckets of a monotone bucket column (a time bucket, a
``seq`` range, a hash range), scan each (key, bucket) locally, and carry a bucket
prefix computed over the much smaller per-bucket summary table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vireo.session import cut_lineage


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def bucketed_scan(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    bucket: str,
    sums: dict[str, Column] | None = None,
    fills: dict[str, Column] | None = None,
    peaks: dict[str, Column] | None = None,
) -> DataFrame:
    """Add inclusive running sums, last-non-null values and largest values per key in ``order_cols`` order.

    ``bucket`` must be a column of ``df`` that never decreases along ``order_cols``
    within a key. ``sums`` maps output names to numeric expressions; ``fills`` maps
    output names to expressions whose last non-NULL value up to each row is wanted, and
    ``peaks`` to those whose largest value is. Ties in ``order_cols`` are scanned in an
    arbitrary but single order, so callers pass a unique tie-break column last.
    """
    sums, fills, peaks = sums or {}, fills or {}, peaks or {}
    values = {**sums, **fills, **peaks}
    keys = list(keys)
    part = keys + [bucket]
    order = _cols(order_cols)
    if not values:
        return df
    last = lambda c: F.last(c, ignorenulls=True)
    steps = {**dict.fromkeys(sums, F.sum), **dict.fromkeys(fills, last), **dict.fromkeys(peaks, F.max)}
    staged = df.withColumns({f"__v_{n}": e for n, e in values.items()})
    local_w = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    staged = staged.withColumns({f"__l_{n}": steps[n](f"__v_{n}").over(local_w) for n in values})

    order_struct = F.struct(*order)
    whole = {**dict.fromkeys(sums, F.sum), **dict.fromkeys(peaks, F.max),
             **dict.fromkeys(fills, lambda c: F.max_by(c, F.when(F.col(c).isNotNull(), order_struct)))}
    summary = df.select(*keys, bucket, *[F.col(c) for c in order_cols], *[
        e.alias(f"__v_{n}") for n, e in values.items()
    ]).groupBy(*part).agg(*[whole[n](f"__v_{n}").alias(f"__t_{n}") for n in values])
    prior = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = summary.select(*part, *[steps[n](f"__t_{n}").over(prior).alias(f"__o_{n}") for n in values])
    out = staged.join(offsets, on=part, how="left")
    for name in sums:
        out = out.withColumn(name, F.coalesce(F.col(f"__o_{name}"), F.lit(0)) + F.col(f"__l_{name}"))
    for name in fills:
        out = out.withColumn(name, F.coalesce(F.col(f"__l_{name}"), F.col(f"__o_{name}")))
    for name in peaks:
        out = out.withColumn(name, F.greatest(F.col(f"__l_{name}"), F.col(f"__o_{name}")))
    drop = [c for c in out.columns if c[:4] in ("__v_", "__l_", "__t_", "__o_")]
    return out.drop(*drop)


def positions_within(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    bucket: str,
    out: str = "position",
) -> DataFrame:
    """1-based position of each row within its key in ``order_cols`` order (row_number)."""
    return bucketed_scan(df, keys, order_cols, bucket, sums={out: F.lit(1).cast("long")})


def number_sessions(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], time: str, gap: float, bucket: str,
                    out: str = "session") -> DataFrame:
    """Number each key's sessions: a row whose ``time`` is more than ``gap`` after the row before it starts one.

    ``time`` is a number that never falls along ``order_cols``, as in :func:`bucketed_scan`."""
    part = [*keys, bucket]
    before = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    ends = df.groupBy(*part).agg(F.max(time).alias("__end")).select(*part, F.max("__end").over(before).alias("__prior"))
    last = F.coalesce(F.lag(time).over(Window.partitionBy(*part).orderBy(*_cols(order_cols))), F.col("__prior"))
    marked = df.join(ends, part).withColumn("__new", F.coalesce(F.col(time) - last > gap, F.lit(True)).cast("long"))
    return bucketed_scan(marked, keys, order_cols, bucket, sums={out: F.col("__new")}).drop("__new", "__prior")


def hash_rank_bucket(h: Column, bits: int = 12) -> Column:
    """A monotone bucket of a 64-bit hash: its top ``bits`` bits, as a signed range."""
    return F.floor(h.cast("double") / F.lit(float(2 ** (64 - bits))))


def number_rows(rows: DataFrame, group: str, order: Sequence[Column]) -> DataFrame:
    """Add ``at``, the place of each row in its group from 0 on, and ``n``, the rows of its group.

    Needs no bucket column: rows are sorted over range partitions, so a large group spreads over
    many of them. What is summed up across partitions is one count for each group and partition.
    ``group`` must not be null; rows that are equal in ``order`` follow each other in any order.
    """
    columns = rows.columns
    by = [F.col(group), *order]
    rows = cut_lineage(rows)  # to find the ranges, Spark reads the rows once more
    placed = cut_lineage(rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("__place", F.monotonically_increasing_id()))
    placed = placed.withColumn("__part", F.shiftright("__place", 33))  # the partition is in the upper bits
    runs = placed.groupBy(group, "__part").agg(F.min("__place").alias("first"), F.count("*").alias("rows"))
    whole = Window.partitionBy(group)
    starts = runs.select(group, "__part", (F.sum("rows").over(whole.orderBy("__part")) - F.col("rows") - F.col("first")).alias("__shift"),
                         F.sum("rows").over(whole).alias("n"))
    return placed.join(starts, [group, "__part"]).select(*columns, (F.col("__place") + F.col("__shift")).alias("at"), "n")
