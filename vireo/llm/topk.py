"""Exact top-k inner products by selecting over score histograms.

Every candidate is scored against every query, in blocks. The k-th best score of each query is
found by summing histograms of scores over all partitions and narrowing the range to the bin
that holds it. Only rows at or above it are then collected, ties going to the smaller id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BINS = 2048
# Queries that are sent to all tasks at once; more are worked off block by block.
BLOCK_QUERIES = 4096
# Up to this, sums of products of whole numbers are exact in double precision.
EXACT = 1 << 53


def _whole(vector: np.ndarray, scale: int) -> np.ndarray:
    return np.floor(vector.astype(np.float64) * scale)


def _usable(column: str) -> Column:
    """Vectors that are not null and hold neither nulls nor non-finite numbers."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.col(column).isNotNull() & ~F.exists(column, bad)


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024,
                 key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` highest integer inner products of each query: query_id, rank, vec_id and score.

    Components become ``floor(scale * x)``. A query isn't matched with rows of its own key. Ties go
    to the smaller key. Vectors that are null, of another length than the query, or hold null or
    non-finite components take no part. Raises ValueError where products could pass 2**53.
    """
    spark = vectors.sparkSession
    clean = lambda df: df.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v")).where(_usable("v") & F.col("id").isNotNull())
    candidates, asked = clean(vectors), clean(queries).distinct()
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + F.floor(x * scale) * F.floor(x * scale)))
    sizes = {r.size: r for r in asked.groupBy(F.size("v").alias("size")).agg(F.count("*").alias("n"), F.max(norm).alias("norm")).collect()}  # one row per length
    longest = {r.size: r.norm for r in candidates.groupBy(F.size("v").alias("size")).agg(F.max(norm).alias("norm")).collect()}
    schema = "query_id long, rank int, vec_id long, score long"
    out = spark.createDataFrame([], schema)
    for size in sorted(sizes.keys() & longest.keys()):
        bound = math.ceil(sizes[size].norm * longest[size]) + 1
        if bound >= EXACT:
            raise ValueError("components are too large for exact products")
        blocks = math.ceil(sizes[size].n / BLOCK_QUERIES * 1.25)
        own = candidates.where(F.size("v") == size)
        for block in range(blocks):
            rows = asked.where((F.size("v") == size) & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)).orderBy("id").collect()  # about BLOCK_QUERIES
            if rows:
                out = out.unionByName(_block(own, np.array([r.id for r in rows]), _whole(np.array([r.v for r in rows]), scale), bound, k, scale))
    return out.select(*[c.split()[0] for c in schema.split(", ")])


def _block(candidates: DataFrame, ids: np.ndarray, queries: np.ndarray, bound: int, k: int, scale: int) -> DataFrame:
    spark = candidates.sparkSession
    shared = spark.sparkContext.broadcast((ids, queries))  # BLOCK_QUERIES vectors at most

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        ids, queries = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                part = batch.slice(at, 2048)
                own = part.column("id").to_numpy(zero_copy_only=False)
                vectors = _whole(part.column("v").flatten().to_numpy(zero_copy_only=False).reshape(len(own), -1), scale)
                found = queries @ vectors.T
                found[ids[:, None] == own[None, :]] = -np.inf
                yield own, found

    low, width = np.full(len(ids), -bound, np.int64), 2 * bound + 1
    above = np.zeros(len(ids), np.int64)  # scores known to lie above the current range
    while width > 1:
        step = -(-width // BINS)

        def histograms(batches: Iterator[pa.RecordBatch], low=low, step=step, width=width, above=above) -> Iterator[pa.RecordBatch]:
            """Counts of the highest bins that hold k scores of this task; lower ones can't hold the k-th of all."""
            counts = np.zeros((len(low), BINS), np.int64)
            for _, found in scores(batches):
                q, c = np.nonzero((found >= low[:, None]) & (found < low[:, None] + width))
                bins = (found[q, c].astype(np.int64) - low[q]) // step
                np.add.at(counts, (q, bins), 1)
            over = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
            q, b = np.nonzero((counts > 0) & (over < k))
            yield pa.RecordBatch.from_arrays([pa.array(q, pa.int32()), pa.array(b, pa.int32()), pa.array(counts[q, b])], ["q", "bin", "n"])

        total = candidates.mapInArrow(histograms, "q int, bin int, n long").groupBy("q", "bin").agg(F.sum("n").alias("n"))
        down = Window.partitionBy("q").orderBy(F.desc("bin"))
        first = total.withColumn("over", F.sum("n").over(down) - F.col("n")).join(
            spark.createDataFrame([(i, int(k - a)) for i, a in enumerate(above)], "q int, wanted long"), "q")
        held = first.where("over < wanted").groupBy("q").agg(F.min_by("over", "bin").alias("over"), F.min("bin").alias("bin"), F.sum("n").alias("n"), F.first("wanted").alias("wanted"))
        for r in held.collect():  # one row per query of the block
            if r.n >= r.wanted:
                low[r.q] += r.bin * step
                above[r.q] += r.over
        width = step

    def winners(batches: Iterator[pa.RecordBatch], low=low) -> Iterator[pa.RecordBatch]:
        """This task's k best rows of each query that reach its k-th best score."""
        best = [np.empty((0, 2), np.int64) for _ in low]
        for own, found in scores(batches):
            reach = found >= low[:, None]
            for q in np.flatnonzero(reach.any(axis=1)):
                c = np.flatnonzero(reach[q])
                rows = np.concatenate([best[q], np.stack([-found[q, c].astype(np.int64), own[c]], axis=1)])
                best[q] = rows[np.lexsort((rows[:, 1], rows[:, 0]))[:k]]
        q = np.repeat(np.arange(len(best)), [len(b) for b in best])
        rows = np.concatenate([*best, np.empty((0, 2), np.int64)])
        yield pa.RecordBatch.from_arrays([pa.array(shared.value[0][q]), pa.array(rows[:, 1]), pa.array(-rows[:, 0])], ["query_id", "vec_id", "score"])

    found = candidates.mapInArrow(winners, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)
