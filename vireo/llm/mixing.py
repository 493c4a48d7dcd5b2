"""Mix sources to target weights by fitting a word budget with whole documents.

Documents are counted by source and exact length. For each source, dynamic programming picks
how many documents of each length add up to its budget, and a seeded hash of the key picks
which. Only counts by length are ever gathered, never the documents of a source.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vireo.llm.batches import free_name
from vireo.session import cut_lineage

WORD = r"[^ \t\n\x0B\f\r]+"
FITTED = 0.01  # share of a budget that is left to exact fitting
MOST_FITTED = 1 << 18  # words that are fitted exactly at once, which bounds the table of sums
BUCKET_ROWS = 1000


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def share_out(sizes: list[int], weights: list[float], total: float, most: float) -> list[float]:
    """Targets in proportion to the weights, none above ``most`` times its source's size.

    What a full source can't take goes to the others by weight, until none is above.
    """
    targets, left, rest = [0.0] * len(sizes), float(total), set(range(len(sizes)))
    while rest:
        each = left / sum(weights[i] for i in rest)
        full = {i for i in rest if weights[i] * each >= most * sizes[i]}
        for i in full or rest:
            targets[i] = float(most * sizes[i]) if full else weights[i] * each
        left -= sum(targets[i] for i in full)
        rest = rest - full if full else set()
    return targets


def subset_sum(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many items of each length to take for the largest sum of ``budget`` at most.

    A bounded knapsack: counts are split into powers of two, and ``by[s]`` is the first of these
    lots that made the sum s possible, so every lot is used once at most. Long items come first, as a
    few of them change the mix of lengths least.
    """
    lots = []
    for i, length, count in reversed(list(zip(range(len(lengths)), lengths.tolist(), counts.tolist()))):
        size = 1
        while length and count and length <= budget:
            size = min(size, count)
            lots.append((i, size, size * length))
            count -= size
            size *= 2
    by = np.full(budget + 1, -1, np.int64)
    by[0] = len(lots)
    for k, (_, _, weight) in enumerate(lots):
        if weight <= budget:
            new = (by[:-weight] >= 0) & (by[weight:] < 0)
            by[weight:][new] = k
            if by[budget] >= 0:
                break
    take, at = np.zeros(len(lengths), np.int64), int(np.flatnonzero(by >= 0)[-1])
    while at:
        i, size, weight = lots[by[at]]
        take[i] += size
        at -= weight
    return take


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come as near to the budget as can be.

    Whatever the budget, the same share of the documents is taken at every length, short of the last
    hundredth, which is left to exact fitting with what remains."""
    total = int((lengths * counts).sum())
    share = min(1.0, budget / max(1, total)) * (1 - FITTED)
    even = np.diff(np.floor(np.cumsum(counts) * share), prepend=0).astype(np.int64)
    take = np.minimum(counts, even)
    left = budget - int((lengths * take).sum())
    while left < 0:  # rounding took too much: give back one of the longest
        i = int(np.flatnonzero(take)[-1])
        take[i] -= 1
        left += int(lengths[i])
    while left > MOST_FITTED:  # a larger rest is spread over the lengths again, one document of each
        more = np.flatnonzero((counts > take) & (lengths > 0) & (lengths <= left))
        if not len(more):
            break
        some = more[np.cumsum(lengths[more][::-1])[::-1] <= left] if lengths[more].sum() > left else more
        some = some if len(some) else more[-1:]
        times = max(1, min(int((counts - take)[some].min()), (left - MOST_FITTED) // int(lengths[some].sum())))
        take[some] += times
        left -= times * int(lengths[some].sum())
    return take + subset_sum(lengths, counts - take, min(left, 2 * MOST_FITTED))


def mix(docs: DataFrame, weight: Callable[[int], float], share: float = 1.5, most: int = 2, seed: int = 0,
        key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """Add ``size`` (words), ``source_size``, ``target`` and ``copies``: how often the mix takes the row.

    ``weight(i)`` weighs the i-th source in code-point order, null last; together the sources get
    ``share`` of all words. Whole passes over a source come first, then a subset for the rest of
    its budget. Rows that repeat a key are taken or left together. The result is the same on each
    run. Columns of the same names are replaced. An empty table gives an empty one.
    """
    # Inside, a source is "s" and its name, or "n" for null, so that joins find null as well.
    group = F.coalesce(F.concat(F.lit("s"), F.col(source)), F.lit("n"))
    order = F.shiftrightunsigned(F.xxhash64(F.col(key), F.lit(seed)), 1)
    lean = cut_lineage(docs.select(group.alias("group"), word_count(F.col(text)).alias("size"), order.alias("at")))  # read several times; the texts are not

    counts = lean.groupBy("group", "size").agg(F.count("*").alias("n"))
    totals = counts.groupBy("group").agg(F.sum(F.col("size") * F.col("n")).alias("words")).collect()  # one row per source
    totals.sort(key=lambda r: (r.group == "n", r.group))
    sizes = [r.words for r in totals]
    targets = share_out(sizes, [weight(i) for i in range(len(sizes))], share * sum(sizes), most) if totals else []
    passes = [min(most, int(t // s)) if s else 0 for t, s in zip(targets, sizes)]
    plan = docs.sparkSession.createDataFrame(
        [(r.group, s, t, p, round(t - p * s)) for r, s, t, p in zip(totals, sizes, targets, passes)],
        "group string, source_size long, target double, passes int, budget long")

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("size", ignore_index=True)
        pdf["take"] = fit_budget(pdf["size"].to_numpy(), pdf["n"].to_numpy(), int(pdf["budget"].iloc[0]))
        return pdf[["group", "size", "n", "source_size", "target", "passes", "take"]]

    chosen = counts.join(plan, "group").groupBy("group").applyInPandas(
        fit, "group string, size long, n long, source_size long, target double, passes int, take long")
    chosen = cut_lineage(chosen)

    # The last hash taken of each source and length. Long groups are cut into buckets of hashes: whole
    # buckets are counted, and rows are put in order only in the one bucket where the last one lies.
    part = chosen.where("take > 0 AND take < n").select("group", "size", "take", F.ceil(F.col("n") / BUCKET_ROWS).alias("buckets"))
    bucket = F.shiftrightunsigned(F.shiftrightunsigned("at", 32) * F.col("buckets"), 31)
    rows = lean.join(part, ["group", "size"]).select("group", "size", "take", "at", bucket.alias("bucket"))
    filled = rows.groupBy("group", "size", "take", "bucket").agg(F.count("*").alias("here"))
    running = F.sum("here").over(Window.partitionBy("group", "size").orderBy("bucket"))
    edge = filled.withColumn("wanted", F.col("take") - running + F.col("here")).where("wanted BETWEEN 1 AND here")
    place = F.row_number().over(Window.partitionBy("group", "size", "bucket").orderBy("at"))
    last = (rows.drop("take").join(edge.select("group", "size", "bucket", "wanted"), ["group", "size", "bucket"])
            .withColumn("place", place).where("place = wanted").select("group", "size", F.col("at").alias("last")))
    end = F.when(F.col("take") == F.col("n"), F.lit((1 << 63) - 1)).otherwise(F.coalesce("last", F.lit(-1)))
    limits = chosen.join(last, ["group", "size"], "left").select("group", "size", "source_size", "target", "passes", end.alias("end"))

    # Names that the table may also use are set apart until the join is done.
    kept = [c for c in docs.columns if c.lower() not in {"size", "source_size", "target", "copies"}]
    sized = docs.select(group.alias("group"), word_count(F.col(text)).alias("size"), order.alias("at"), F.struct(*kept).alias("row"))
    copies = F.col("passes") + (F.col("at") <= F.col("end")).cast("int")
    mixed = sized.join(limits, ["group", "size"]).select("row", "size", "source_size", "target", copies.alias("copies"))
    return mixed.select(*[F.col("row")[c].alias(c) for c in kept], "size", "source_size", "target", "copies")


def take_mix(docs: DataFrame, weight: Callable[[int], float], **options) -> DataFrame:
    """The mixed documents themselves: each row as often as the mix takes it."""
    mixed = mix(docs, weight, **options)
    again = free_name(mixed, "again")
    repeated = mixed.where("copies > 0").withColumn(again, F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select(*docs.columns)
