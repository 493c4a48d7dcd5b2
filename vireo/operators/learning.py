"""Learning on window feature vectors: splits, scaling, feature scores, exact k-NN,
classification metrics, oversampling and clustering.

Vectors are ``array<double>`` columns. Only model-sized results (per-feature means,
deviations, scores, centres, a handful of metrics) reach the driver, and the reference
windows of the k-NN join, which it sends to all tasks in blocks of bounded size.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator, Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vireo.operators.ordered import hash_rank_bucket, positions_within
from vireo.session import scratch_path

log = logging.getLogger(__name__)

METRICS = ("euclidean", "manhattan", "cosine", "chebyshev")
WINDOW_ID = ("recording_id", "window_id")


def unit_hash(*cols: Column) -> Column:
    """A uniform number in [0, 1) from a 64-bit hash of the columns."""
    h = F.xxhash64(*cols)
    return (h.bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / F.lit(float(1 << 53))


# ---------------------------------------------------------------------------------
# Splits
# ---------------------------------------------------------------------------------


def group_split_sizes(n: int) -> tuple[int, int]:
    """Train and validation group counts; the rest go to test."""
    if n >= 15:
        return 9, 3
    if n >= 3:
        return math.floor(0.6 * n), math.floor(0.2 * n)
    return 1, 1


def group_split(windows: DataFrame, group: str = "participant_id", seed: int = 42) -> DataFrame:
    """Whole groups (participants) to train, validation and test by a seeded shuffle."""
    groups = windows.select(group).distinct()
    ranked = groups.withColumn("__r", F.row_number().over(Window.orderBy(F.xxhash64(F.lit(seed), F.col(group)), group)))
    n = F.count(F.lit(1)).over(Window.partitionBy())
    ranked = ranked.withColumn("__n", n)
    # The group table has one row per person, so these windows stay small.
    sizes = F.when(F.col("__n") >= 15, F.struct(F.lit(9).alias("tr"), F.lit(3).alias("va"))).when(
        F.col("__n") >= 3,
        F.struct(F.floor(F.col("__n") * 0.6).cast("int").alias("tr"), F.floor(F.col("__n") * 0.2).cast("int").alias("va")),
    ).otherwise(F.struct(F.lit(1).alias("tr"), F.lit(1).alias("va")))
    ranked = ranked.withColumn("__sz", sizes)
    split = F.when(F.col("__r") <= F.col("__sz.tr"), "train").when(
        F.col("__r") <= F.col("__sz.tr") + F.col("__sz.va"), "validation").otherwise("test")
    assign = ranked.select(group, split.alias("split"))
    return windows.join(assign, on=group)


def stratified_split(windows: DataFrame, label: str = "activity", seed: int = 42,
                     fractions: tuple[float, float] = (0.6, 0.2)) -> DataFrame:
    """Within each label with m rows: floor(0.6m) train, floor(0.2m) validation, the
    rest test, by seeded hash rank. Ranks come from bucketed counts, so a label holding
    most rows is still ranked by many tasks."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in WINDOW_ID])
    staged = windows.withColumn("__h", h).withColumn("__hb", hash_rank_bucket(F.col("__h")))
    ranked = positions_within(staged, [label], ["__h", *WINDOW_ID], "__hb", out="__r")
    m = ranked.groupBy(label).agg(F.count(F.lit(1)).alias("__m"))
    ranked = ranked.join(F.broadcast(m), on=label)
    tr = F.floor(F.col("__m") * fractions[0])
    va = F.floor(F.col("__m") * fractions[1])
    split = F.when(F.col("__r") <= tr, "train").when(F.col("__r") <= tr + va, "validation").otherwise("test")
    return ranked.withColumn("split", split).drop("__h", "__hb", "__r", "__m")


# ---------------------------------------------------------------------------------
# Scaling, scores, PCA
# ---------------------------------------------------------------------------------


def fit_scaler(train: DataFrame, vec: str = "features") -> tuple[list[float], list[float]]:
    """Per-position mean and population deviation (0 replaced by 1) over training rows."""
    stats = (
        train.select(F.posexplode(vec).alias("pos", "v"))
        .groupBy("pos").agg(F.avg("v").alias("mu"), F.stddev_pop("v").alias("sd"))
        .orderBy("pos").collect()
    )
    mu = [r.mu for r in stats]
    sd = [r.sd if r.sd not in (None, 0.0) else 1.0 for r in stats]
    return mu, sd


def _change_vectors(df: DataFrame, vec: str, change: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """Replace the vectors in ``vec`` by the rows that ``change`` makes of a matrix of them."""
    def changed(vectors: pd.Series) -> pd.Series:
        return pd.Series(list(change(np.stack(vectors.to_list()))), dtype=object) if len(vectors) else vectors

    return df.withColumn(vec, F.pandas_udf(changed, "array<double>")(vec))


def apply_scaler(df: DataFrame, mu: Sequence[float], sd: Sequence[float], vec: str = "features") -> DataFrame:
    mean, deviation = np.array(mu, dtype=np.float64), np.array(sd, dtype=np.float64)
    return _change_vectors(df, vec, lambda x: (x - mean) / deviation)


def fisher_scores(train: DataFrame, label: str = "activity", vec: str = "features") -> DataFrame:
    """Per feature: sum_c n_c (mean_c - mean)^2 / sum_c n_c var_c, 0 on a zero divisor."""
    per = train.select(label, F.posexplode(vec).alias("pos", "v")).groupBy("pos", label).agg(
        F.count(F.lit(1)).alias("n"), F.avg("v").alias("mu"), F.var_pop("v").alias("var")
    )
    overall = per.groupBy("pos").agg((F.sum(F.col("n") * F.col("mu")) / F.sum("n")).alias("all_mu"))
    j = per.join(overall, on="pos")
    agg = j.groupBy("pos").agg(
        F.sum(F.col("n") * (F.col("mu") - F.col("all_mu")) * (F.col("mu") - F.col("all_mu"))).alias("num"),
        F.sum(F.col("n") * F.col("var")).alias("den"),
    )
    return agg.select(F.col("pos").cast("int").alias("feature_index"),
                      F.when(F.col("den") == 0, 0.0).otherwise(F.col("num") / F.col("den")).alias("score"))


def rank_scores(scores: DataFrame, score: str = "score", top: int | None = 15) -> DataFrame:
    """Rank 1 is the highest score; ties go to the higher feature index first."""
    w = Window.orderBy(F.desc(score), F.desc("feature_index"))
    out = scores.withColumn("rank", F.row_number().over(w))
    if top is not None:
        out = out.withColumn(f"top{top}", F.col("rank") <= top)
    return out


def pca_variance(train: DataFrame, vec: str = "features", threshold: float = 0.9) -> DataFrame:
    """Variance share of every principal component of the rows' covariance, the running
    share, and which components are kept to reach ``threshold``."""
    from pyspark.ml.feature import PCA
    from pyspark.ml.functions import array_to_vector

    d = len(train.select(vec).first()[0])
    vecs = train.select(array_to_vector(vec).alias("v"))
    model = PCA(k=d, inputCol="v", outputCol="p").fit(vecs)
    shares = [float(x) for x in model.explainedVariance.toArray()]
    total = sum(shares) or 1.0
    shares = [s / total for s in shares]
    rows = []
    cum = 0.0
    reached = False
    for i, s in enumerate(shares, start=1):
        cum += s
        keep = not reached
        if cum >= threshold - 1e-12:
            reached = True
        rows.append((i, s, cum, keep))
    spark = train.sparkSession
    return spark.createDataFrame(rows, "component int, variance_share double, cumulative double, keep boolean")


# ---------------------------------------------------------------------------------
# Exact k nearest neighbours
# ---------------------------------------------------------------------------------


def _distances(q: np.ndarray, r: np.ndarray, metric: str) -> np.ndarray:
    if metric == "cosine":
        qn = np.linalg.norm(q, axis=1)
        rn = np.linalg.norm(r, axis=1)
        with np.errstate(divide="ignore", invalid="ignore"):
            sim = (q @ r.T) / (qn[:, None] * rn[None, :])
        return 1.0 - np.nan_to_num(sim, nan=0.0)
    out = np.empty((q.shape[0], r.shape[0]))
    step = max(1, 4_000_000 // max(1, r.shape[0] * max(1, r.shape[1])))
    for i in range(0, q.shape[0], step):
        diff = np.abs(q[i:i + step, None, :] - r[None, :, :])
        if metric == "euclidean":
            out[i:i + step] = np.sqrt((diff * diff).sum(axis=2))
        elif metric == "manhattan":
            out[i:i + step] = diff.sum(axis=2)
        else:
            out[i:i + step] = diff.max(axis=2)
    return out


# Reference rows that stay in a processor's cache while all queries are compared with them.
CACHED_ROWS = 64


def _rough_distances(q: np.ndarray, r: np.ndarray, metric: str, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Quick measures of all distances and, per query, a limit that the k nearest rows do not exceed.

    Measures grow with the distance up to rounding, for which the limit leaves room."""
    if metric == "cosine":
        rough = _distances(q, r, metric)
        return rough, np.partition(rough, k - 1, axis=1)[:, k - 1]
    if metric == "euclidean":  # squares less their largest error, by a matrix product in single precision
        with np.errstate(over="ignore", invalid="ignore"):
            q, r = q.astype(np.float32), r.astype(np.float32)
            qq, rr = (q * q).sum(axis=1), (r * r).sum(axis=1)
            room = np.float32((q.shape[1] + 8) * np.finfo(np.float32).eps)
            least = (q * np.float32(-2)) @ r.T
            least += (qq * (1 - room))[:, None]
            least += rr * (1 - room)
            first = np.argpartition(least, k - 1, axis=1)[:, :k]
            most = np.take_along_axis(least, first, axis=1) + 2 * room * (qq[:, None] + rr[first])
            return least, most.max(axis=1)
    size = np.abs(q).sum(axis=1) + np.abs(r).sum(axis=1).max()
    with np.errstate(over="ignore", invalid="ignore"):  # what single precision cannot hold is compared exactly
        q, r = q.astype(np.float32), r.astype(np.float32)
        rough, ones = np.empty((len(q), len(r)), dtype=np.float32), np.ones(q.shape[1], dtype=np.float32)
        for at in range(0, len(r), CACHED_ROWS):
            rows = r[at:at + CACHED_ROWS]
            diff = np.empty_like(rows)
            for i, one in enumerate(q):
                np.abs(np.subtract(rows, one, out=diff), out=diff)
                rough[i, at:at + CACHED_ROWS] = diff @ ones if metric == "manhattan" else diff.max(axis=1)
        eps = float(np.finfo(np.float32).eps)
        limit = np.partition(rough, k - 1, axis=1)[:, k - 1].astype(np.float64)
        return rough, limit * (1 + 4 * (q.shape[1] + 4) * eps) + 8 * eps * size


def _nearest_rows(q: np.ndarray, r: np.ndarray, k: int, metric: str) -> tuple[np.ndarray, np.ndarray]:
    """Places and exact distances of the k nearest rows of ``r`` per query, the first rows on a tie."""
    rough, limit = _rough_distances(q, r, metric, k)
    places, distances = np.empty((len(q), k), dtype=np.int64), np.empty((len(q), k))
    for i in range(len(q)):
        near = np.flatnonzero(~(rough[i] > limit[i]))  # also what is not a number
        exact = rough[i, near] if metric == "cosine" else _distances(q[i:i + 1], r[near], metric)[0]
        order = np.argsort(exact, kind="stable")[:k]
        places[i], distances[i] = near[order], exact[order]
    return places, distances


KNN_SCHEMA = ("recording_id long, window_id long, group long, rank int, "
              "nb_recording_id long, nb_window_id long, distance double")

# Reference rows that a task holds at once, about.
BLOCK_REFERENCES = 20_000
# Reference rows that tell each query how far its neighbours can be, before the cells are searched.
REACH_REFERENCES = 4_000
# Reference rows that a classifier keeps, at most; a seeded hash draws them from a larger table.
MOST_REFERENCES = 20_000
CELLS_PER_BLOCK = 2
QUERY_ROWS = 256


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """A column of vectors of one length as a matrix."""
    return vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1) if len(vectors) else np.empty((0, 0))


def _nearest_in(queries: DataFrame, refs: pa.Table, k: int, metric: str, vec: str, cell: Cell | None = None) -> tuple[DataFrame, Broadcast]:
    """The k nearest of the collected reference rows for every query row and group.

    With a cell, a query is left out if it is so far from the cell's centre that no row in it can be
    as near as the k-th neighbour that the query's ``reach`` promises for the group."""
    refs = refs.sort_by([(c, "ascending") for c in WINDOW_ID])
    groups = {}
    for g in sorted(refs["g"].unique().to_pylist()):
        own = refs.filter(pc.equal(refs["g"], g))
        groups[g] = [own[c].to_numpy() for c in WINDOW_ID] + [_matrix(own["v"])]
    shared = queries.sparkSession.sparkContext.broadcast(groups)

    def near_enough(part: pd.DataFrame, q: np.ndarray, g: int) -> np.ndarray:
        reach = np.array([dict(r or ()).get(g, np.inf) for r in part["reach"]])
        least = _distances(q, cell.centre[None, :], metric)[:, 0] - cell.radius
        near = least <= reach + 1e-9 * (1 + np.abs(reach))  # room for rounding
        cell.pairs.add(len(near))
        cell.skipped.add(int(np.count_nonzero(~near)))
        return near

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), QUERY_ROWS):
                whole = batch.iloc[at:at + QUERY_ROWS]
                vectors_of = np.stack([np.asarray(v, dtype=np.float64) for v in whole[vec]])
                for g, (recording, window, vectors) in shared.value.items():
                    part, q = whole, vectors_of
                    if cell:
                        near = near_enough(whole, vectors_of, g)
                        part, q = whole[near], vectors_of[near]
                        if not len(q):
                            continue
                    kk = min(k, len(vectors))
                    places, distances = _nearest_rows(q, vectors, kk, metric)
                    lines, cols = np.repeat(np.arange(len(q)), kk), places.ravel()
                    yield pd.DataFrame({
                        "recording_id": part["recording_id"].to_numpy()[lines], "window_id": part["window_id"].to_numpy()[lines],
                        "group": np.full(len(lines), g), "rank": np.tile(np.arange(1, kk + 1), len(q)),
                        "nb_recording_id": recording[cols], "nb_window_id": window[cols], "distance": distances.ravel(),
                    })

    columns = [*WINDOW_ID, vec, *(["reach"] if cell else [])]
    return queries.select(*columns).mapInPandas(nearest, KNN_SCHEMA), shared


@dataclass
class Cell:
    """A part of the reference rows: all lie within ``radius`` of ``centre``."""

    centre: np.ndarray
    radius: float
    pairs: Accumulator
    skipped: Accumulator


def _search_cells(queries: DataFrame, refs: DataFrame, sample: pa.Table, k: int, metric: str, vec: str) -> DataFrame:
    """The k nearest of a reference table of any size, one cell of it at a time.

    The k nearest of a sample give each query a distance that its neighbours cannot exceed. Reference
    rows are dealt out to the nearest of a few centres. By the triangle inequality, a query's distance
    from a centre then tells whether the cell can hold a neighbour; most cells need not be searched.
    Each cell is sent to the tasks, its neighbours are written, and it is released again."""
    spark, path = queries.sparkSession, scratch_path(queries.sparkSession, "neighbours")
    queries.select(*WINDOW_ID, vec).write.parquet(f"{path}/plain")
    queries = spark.read.parquet(f"{path}/plain")
    drawn, shared = _nearest_in(queries, sample.slice(0, REACH_REFERENCES), k, metric, vec)
    reach = drawn.where(F.col("rank") == k).groupBy(*WINDOW_ID).agg(F.map_from_entries(F.collect_list(F.struct("group", "distance"))).alias("reach"))
    queries.join(reach, list(WINDOW_ID), "left").write.parquet(f"{path}/queries")
    shared.destroy()
    queries = spark.read.parquet(f"{path}/queries")

    centres = _matrix(sample["v"][: CELLS_PER_BLOCK * math.ceil(refs.count() / BLOCK_REFERENCES)])

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), QUERY_ROWS):
                part = batch.iloc[at:at + QUERY_ROWS]
                dist = _distances(np.stack([np.asarray(v, dtype=np.float64) for v in part["v"]]), centres, metric)
                yield part.assign(cell=dist.argmin(axis=1), far=dist.min(axis=1))

    refs.mapInPandas(deal, "recording_id long, window_id long, g long, v array<double>, cell int, far double").write.partitionBy("cell").parquet(f"{path}/refs")
    refs = spark.read.parquet(f"{path}/refs")
    pairs, skipped = (spark.sparkContext.accumulator(0) for _ in range(2))
    for r in refs.groupBy("cell").agg(F.count("*").alias("rows"), F.max("far").alias("far")).collect():  # one row per cell
        radius = math.inf if metric == "cosine" else r.far  # the cosine distance knows no triangle inequality
        parts = math.ceil(r.rows / BLOCK_REFERENCES)
        for i in range(parts):
            own = refs.where((F.col("cell") == r.cell) & (F.pmod(F.xxhash64(*WINDOW_ID), F.lit(parts)) == i)).toArrow()
            found, shared = _nearest_in(queries, own, k, metric, vec, Cell(centres[r.cell], radius, pairs, skipped))
            found.write.parquet(f"{path}/found/part={r.cell}-{i}")
            shared.destroy()
    log.info("nearest neighbours: %d of %d pairs of a query and a cell were ruled out", skipped.value, pairs.value)
    best = Window.partitionBy(*WINDOW_ID, "group").orderBy("distance", "nb_recording_id", "nb_window_id")
    return spark.read.parquet(f"{path}/found").drop("part").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def knn_join(
    queries: DataFrame, refs: DataFrame, k: int, metric: str = "euclidean", vec: str = "features",
    ref_group: str | None = None, most_refs: int | None = None,
) -> DataFrame:
    """For every query row, the k nearest reference rows (per ``ref_group`` value when
    given), ties broken by the smaller (recording_id, window_id). Output columns:
    recording_id, window_id, [group,] rank, nb_recording_id, nb_window_id, distance.

    Reference rows are sent to all tasks, so query vectors are never shuffled. A table too large
    for that is searched cell by cell. With ``most_refs``, a larger table is reduced to that many
    rows drawn by hash, which is enough to fit a classifier. Without reference rows there are no
    neighbours."""
    if metric not in METRICS:
        raise ValueError(f"unknown metric {metric!r}; use one of {', '.join(METRICS)}")
    group = F.col(ref_group).cast("long") if ref_group else F.lit(0).cast("long")
    refs = refs.select(*WINDOW_ID, group.alias("g"), F.col(vec).alias("v")).where("g IS NOT NULL")
    rows = refs.orderBy(F.xxhash64(*WINDOW_ID, F.lit(7)), *WINDOW_ID).limit(most_refs or BLOCK_REFERENCES + 1).toArrow()
    if most_refs or len(rows) <= BLOCK_REFERENCES:
        found = _nearest_in(queries, rows, k, metric, vec)[0]
    else:
        found = _search_cells(queries, refs, rows, k, metric, vec)
    return found.withColumnRenamed("group", ref_group) if ref_group else found.drop("group")


def knn_vote(neighbours: DataFrame, labels: DataFrame, k: int | None = None, label: str = "activity") -> DataFrame:
    """Majority label of the first k neighbours; a tie goes to the smallest label."""
    nb = neighbours if k is None else neighbours.where(F.col("rank") <= k)
    lab = labels.select(F.col("recording_id").alias("nb_recording_id"), F.col("window_id").alias("nb_window_id"),
                        F.col(label).alias("__nl"))
    return nb.join(lab, on=["nb_recording_id", "nb_window_id"]).groupBy(*WINDOW_ID).agg(
        F.mode("__nl", True).alias("predicted")
    )


# ---------------------------------------------------------------------------------
# Evaluation
# ---------------------------------------------------------------------------------


def confusion(pred: DataFrame, true: str = "activity", predicted: str = "predicted") -> DataFrame:
    """Dense counts over the union of true and predicted labels."""
    counts = pred.groupBy(F.col(true).alias("true_label"), F.col(predicted).alias("predicted_label")).agg(
        F.count(F.lit(1)).alias("count"))
    labels = pred.select(F.array_sort(F.array_union(F.collect_set(true), F.collect_set(predicted))).alias("l"))
    grid = labels.select(F.explode("l").alias("true_label"), "l").select(
        "true_label", F.explode("l").alias("predicted_label"))
    return grid.join(counts, on=["true_label", "predicted_label"], how="left").select(
        "true_label", "predicted_label", F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def label_statistics(pred: DataFrame, by: Sequence[str] = (), true: str = "activity",
                     predicted: str = "predicted") -> DataFrame:
    """Per group of ``by`` and label of the union of true and predicted labels: tp,
    support, predicted count, precision, recall and F1 (0 on a zero divisor).

    Every prediction row is counted once as its true label and once as its predicted
    label, so one aggregation covers the union of labels without a join."""
    by = list(by)
    hit = (F.col(true) == F.col(predicted)).cast("long")
    as_true = F.struct(F.col(true).cast("int").alias("label"), hit.alias("tp"), F.lit(1).cast("long").alias("support"),
                       F.lit(0).cast("long").alias("npred"))
    as_pred = F.struct(F.col(predicted).cast("int").alias("label"), F.lit(0).cast("long").alias("tp"),
                       F.lit(0).cast("long").alias("support"), F.lit(1).cast("long").alias("npred"))
    per = (pred.select(*by, F.explode(F.array(as_true, as_pred)).alias("__e"))
           .groupBy(*by, F.col("__e.label").alias("label"))
           .agg(F.sum("__e.tp").alias("tp"), F.sum("__e.support").alias("support"), F.sum("__e.npred").alias("npred")))
    p = F.when(F.col("npred") == 0, 0.0).otherwise(F.col("tp") / F.col("npred"))
    r = F.when(F.col("support") == 0, 0.0).otherwise(F.col("tp") / F.col("support"))
    per = per.select(*by, "label", "tp", "support", p.alias("precision"), r.alias("recall"))
    return per.withColumn("f1", F.when(F.col("precision") + F.col("recall") == 0, 0.0).otherwise(
        2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))))


def classification_metrics(pred: DataFrame, true: str = "activity", predicted: str = "predicted") -> DataFrame:
    """Per label of the union: precision, recall, F1 (0 on a zero divisor) and support;
    a NULL-label row holds the plain means; accuracy repeats on every row."""
    per = label_statistics(pred, (), true, predicted)
    w = Window.partitionBy()
    per = per.withColumn("accuracy", F.sum("tp").over(w) / F.sum("support").over(w))
    macro = per.groupBy().agg(
        F.lit(None).cast("int").alias("label"), F.avg("precision").alias("precision"), F.avg("recall").alias("recall"),
        F.avg("f1").alias("f1"), F.sum("support").alias("support"), F.first("accuracy").alias("accuracy"),
    )
    rows = per.select("label", "precision", "recall", "f1", "support", "accuracy").unionByName(macro)
    return rows.select(F.col("label").cast("int"), "precision", "recall", "f1", F.col("support").cast("long"),
                       "accuracy")


def macro_f1_by(pred: DataFrame, by: Sequence[str], true: str = "activity", predicted: str = "predicted") -> DataFrame:
    """Macro F1 and accuracy per group of ``by`` (for example per neighbour count)."""
    per = label_statistics(pred, by, true, predicted)
    return per.groupBy(*by).agg(F.avg("f1").alias("f1"), (F.sum("tp") / F.sum("support")).alias("accuracy"))


def macro_f1(pred: DataFrame) -> float:
    row = classification_metrics(pred).where(F.col("label").isNull()).first()
    return float(row["f1"]) if row and row["f1"] is not None else 0.0


def knn_vote_by_k(neighbours: DataFrame, labels: DataFrame, k_values: Sequence[int],
                  label: str = "activity") -> DataFrame:
    """Majority label of the first k neighbours for every k in ``k_values`` at once: each
    neighbour of rank r votes in every k >= r. A tie goes to the smallest label."""
    ks = F.array(*[F.lit(int(k)) for k in sorted(set(k_values))])
    lab = labels.select(F.col("recording_id").alias("nb_recording_id"), F.col("window_id").alias("nb_window_id"),
                        F.col(label).alias("__nl"))
    nb = neighbours.join(lab, on=["nb_recording_id", "nb_window_id"])
    return (nb.select(*WINDOW_ID, "__nl", F.explode(F.filter(ks, lambda k: k >= F.col("rank"))).alias("k"))
            .groupBy(*WINDOW_ID, "k").agg(F.mode("__nl", True).alias("predicted")))


# ---------------------------------------------------------------------------------
# ReliefF, SMOTE, k-means
# ---------------------------------------------------------------------------------


def relieff(train: DataFrame, k: int = 10, label: str = "activity", vec: str = "features") -> DataFrame:
    """Per feature, summed over rows: minus the mean |difference| to the row's k nearest
    same-class rows (itself included) plus, per other class, its share times the mean
    |difference| to its k nearest rows of that class; Manhattan distance."""
    nbs = knn_join(train, train, k, metric="manhattan", ref_group=label, vec=vec)
    sizes = train.groupBy(label).agg(F.count(F.lit(1)).alias("__size"))
    total = train.count()
    sizes = sizes.withColumn("__share", F.col("__size") / F.lit(float(total))).withColumn(
        "__kd", F.least(F.lit(k), F.col("__size")))
    own = train.select(*WINDOW_ID, F.col(label).alias("__own"), F.col(vec).alias("__x"))
    other = train.select(F.col("recording_id").alias("nb_recording_id"), F.col("window_id").alias("nb_window_id"),
                         F.col(vec).alias("__y"))
    j = nbs.join(own, on=list(WINDOW_ID)).join(other, on=["nb_recording_id", "nb_window_id"]).join(
        F.broadcast(sizes), on=label)
    coef = F.when(F.col(label) == F.col("__own"), F.lit(-1.0)).otherwise(F.col("__share")) / F.col("__kd")

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None  # one value per feature, however many pairs a task has
        for batch in batches:
            if len(batch):
                own = batch["__c"].to_numpy() @ np.abs(np.stack(batch["__x"].to_list()) - np.stack(batch["__y"].to_list()))
                total = own if total is None else total + own
        if total is not None:
            yield pd.DataFrame({"feature_index": np.arange(len(total)), "weight": total})

    sums = j.select("__x", "__y", coef.alias("__c")).mapInPandas(add_up, "feature_index int, weight double")
    return sums.groupBy("feature_index").agg(F.sum("weight").alias("weight"))


SYNTHETIC_BASE = 1 << 62


def window_sample_id(rec: Column, win: Column) -> Column:
    """A bigint id per window: recording id in the high bits, window id in the low 20."""
    return rec * F.lit(1 << 20) + win


def smote(train: DataFrame, target: int, k: int = 5, per_row: int = 1, seed: int = 42,
          label: str = "activity", vec: str = "features") -> DataFrame:
    """Input rows plus, for each row of the target class, ``per_row`` synthetic rows
    x + u (y - x) with y drawn among its min(k, m - 1) nearest other target rows."""
    base = train.select(window_sample_id(F.col("recording_id"), F.col("window_id")).alias("sample_id"),
                        *WINDOW_ID, F.col(label).alias("activity"), F.col(vec).alias("features"))
    originals = base.select("sample_id", "activity", "features", F.lit(False).alias("is_synthetic"))
    tgt = base.where(F.col("activity") == target)
    m = tgt.count()
    if m < 2:
        return originals
    kk = min(k, m - 1)
    nbs = knn_join(tgt, tgt, kk + 1, metric="euclidean")
    nbs = nbs.where(~((F.col("nb_recording_id") == F.col("recording_id")) & (F.col("nb_window_id") == F.col("window_id"))))
    nbs = nbs.withColumn("rank", F.row_number().over(
        Window.partitionBy(*WINDOW_ID).orderBy("distance", "nb_recording_id", "nb_window_id")))
    draws = tgt.select("sample_id", *WINDOW_ID, "features").withColumn(
        "draw", F.explode(F.sequence(F.lit(0), F.lit(per_row - 1))))
    draws = draws.withColumn("pick", (F.floor(unit_hash(F.lit(seed), F.col("sample_id"), F.col("draw"), F.lit("nb"))
                                              * kk) + 1).cast("int"))
    draws = draws.withColumn("u", unit_hash(F.lit(seed), F.col("sample_id"), F.col("draw"), F.lit("gap")))
    chosen = draws.join(nbs.select(*WINDOW_ID, F.col("rank").alias("pick"), "nb_recording_id", "nb_window_id"),
                        on=[*WINDOW_ID, "pick"])
    partner = tgt.select(F.col("recording_id").alias("nb_recording_id"), F.col("window_id").alias("nb_window_id"),
                         F.col("features").alias("__y"))
    synth = chosen.join(partner, on=["nb_recording_id", "nb_window_id"]).select(
        (F.lit(SYNTHETIC_BASE) + F.col("sample_id") * per_row + F.col("draw")).alias("sample_id"),
        F.lit(target).alias("activity"),
        F.zip_with("features", "__y", lambda x, y: x + F.col("u") * (y - x)).alias("features"),
        F.lit(True).alias("is_synthetic"),
    )
    return originals.unionByName(synth)


_MASK64 = np.uint64(0xFFFFFFFFFFFFFFFF)


def _unit_draw(h: np.ndarray, salt: int) -> np.ndarray:
    """Uniform numbers in (0, 1) from 64-bit row hashes and a salt (splitmix64 mixing):
    the same rows draw the same numbers in a retried task."""
    with np.errstate(over="ignore"):
        z = h.astype(np.uint64) + np.uint64((salt * 0x9E3779B97F4A7C15) & 0xFFFFFFFFFFFFFFFF)
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        z = z ^ (z >> np.uint64(31))
    return ((z >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)


# Points that a task compares with all centres at once; they stay in a processor's cache.
POINTS_AT_ONCE = 16384
# Points that are sorted into cells together, and points of a cell.
PACK_POINTS = 1 << 18
CELL_POINTS = 64


def _in_cells(x: np.ndarray) -> np.ndarray:
    """An order of the points in which each run of ``CELL_POINTS`` lies close together: they are cut into
    equal slabs along the first axis, these along the second, and so on."""
    order = slab = np.zeros(len(x), dtype=np.int64)
    parts = math.ceil((len(x) / CELL_POINTS) ** (1 / x.shape[1]))
    for j in range(x.shape[1]):
        order, slab = np.lexsort((x[:, j], slab)), np.empty_like(slab)
        slab[order] = np.arange(len(x)) * parts ** (j + 1) // len(x)
    return order


def _cells(x: np.ndarray) -> np.ndarray:
    """Per full cell of sorted points: their mean, their squared distances from it, and the largest distance."""
    points = x[:len(x) // CELL_POINTS * CELL_POINTS].reshape(-1, CELL_POINTS, x.shape[1])
    mean = points.mean(axis=1)
    d2 = ((points - mean[:, None, :]) ** 2).sum(axis=2)
    return np.column_stack([mean, d2.sum(axis=1), np.sqrt(d2.max(axis=1))])


def _pack_points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per ``PACK_POINTS`` or so: coordinates, hashes and cells as bytes, which later passes read in place."""
    def packed() -> pa.RecordBatch:
        x, h = np.concatenate(points), np.concatenate(hashes)
        order = _in_cells(x)
        x = x[order]
        return pa.RecordBatch.from_arrays([pa.array([a.tobytes()], pa.binary()) for a in (x, h[order], _cells(x))], ["x", "h", "cells"])

    points, hashes, held = [], [], 0
    for batch in batches:
        if batch.num_rows:
            points.append(np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns[:-1]]).astype(np.float64))
            hashes.append(batch.columns[-1].to_numpy(zero_copy_only=False))
            held += batch.num_rows
        if held >= PACK_POINTS:
            yield packed()
            points, hashes, held = [], [], 0
    if held:
        yield packed()


def _packs(batches: Iterator[pa.RecordBatch], name: str, width: int) -> Iterator[np.ndarray]:
    """A column of packed rows, as matrices of ``width`` columns."""
    for batch in batches:
        for packed in batch.column(name):
            yield np.frombuffer(packed.as_buffer(), dtype=np.float64).reshape(-1, width)


def _points(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Coordinates and hashes of packed points, some at a time."""
    for batch in batches:
        for x, hashes in zip(_packs([batch], "x", dims), batch.column("h")):
            h = np.frombuffer(hashes.as_buffer(), dtype=np.int64)
            for at in range(0, len(x), POINTS_AT_ONCE):
                yield x[at:at + POINTS_AT_ONCE], h[at:at + POINTS_AT_ONCE]


def _squared_distances(columns: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance of every point, given as one row per coordinate, from every centre."""
    total = np.zeros((len(centres), columns.shape[1]))
    diff = np.empty_like(total)
    for column, values in zip(columns, centres.T):
        np.subtract(column, values[:, None], out=diff)
        diff *= diff
        total += diff
    return total


def _seed_step(cols: list[str], centres: list[list[list[float]]], salt: int):
    """Per task and start, the row with the largest k-means++ key: ``u`` for the
    first centre, ``log(u) / d2`` (squared distance to the start's centres) after."""
    def run(batches):
        best = {}
        for x, h in _points(batches, len(cols)):
            columns = np.ascontiguousarray(x.T)
            for s_i, cs in enumerate(centres):
                u = _unit_draw(h, salt * 1000 + s_i)
                if cs:
                    d2 = _squared_distances(columns, np.asarray(cs)).min(axis=0)
                    with np.errstate(divide="ignore"):
                        key = np.where(d2 > 0, np.log(u) / np.where(d2 > 0, d2, 1.0), -np.inf)
                else:
                    key = u
                i = int(np.argmax(key))
                if np.isfinite(key[i]) and (s_i not in best or key[i] > best[s_i][1]):
                    best[s_i] = (s_i, float(key[i]), *map(float, x[i]))
        if best:
            yield pa.RecordBatch.from_pandas(pd.DataFrame(list(best.values()), columns=["s", "key", *cols]).astype({"s": "int32"}), preserve_index=False)
    return run


def _point_totals(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Per centre: coordinate sums, squared distances and count of the points nearest to it (first centre on a tie)."""
    totals = np.zeros((len(centres), x.shape[1] + 2))
    for at in range(0, len(x), POINTS_AT_ONCE):
        part = x[at:at + POINTS_AT_ONCE]
        d2 = _squared_distances(np.ascontiguousarray(part.T), centres)
        least = d2.min(axis=0)
        nearest = d2 == least
        if np.count_nonzero(nearest) != len(part):  # ties
            nearest = d2.argmin(axis=0) == np.arange(len(centres))[:, None]
        totals += nearest.astype(np.float64) @ np.column_stack([part, least, np.ones(len(part))])
    return totals


def _cell_totals(x: np.ndarray, cells: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The same totals for points in cells. A cell whose points all have the same nearest centre, by the
    triangle inequality, is added as a whole; only the points of the others are compared."""
    dims = x.shape[1]
    mean, spread, radius = cells[:, :dims], cells[:, dims], cells[:, dims + 1]
    d2 = _squared_distances(np.ascontiguousarray(mean.T), centres)
    nearest, rows = d2.argmin(axis=0), np.arange(len(cells))
    least = d2[nearest, rows]
    d2[nearest, rows] = np.inf
    whole = np.sqrt(least) + 2 * radius < np.sqrt(d2.min(axis=0)) * (1 - 1e-9)  # room for rounding
    own = np.column_stack([mean, least, np.ones(len(cells))]) * CELL_POINTS
    own[:, dims] += spread
    totals = ((nearest == np.arange(len(centres))[:, None]) & whole).astype(np.float64) @ np.where(whole[:, None], own, 0.0)
    full = len(cells) * CELL_POINTS
    mixed = x[:full].reshape(-1, CELL_POINTS, dims)[~whole].reshape(-1, dims)
    return totals + _point_totals(mixed, centres) + _point_totals(x[full:], centres)


def _lloyd_step(cols: list[str], centres: np.ndarray, starts: Sequence[int]):
    """Per task: for every cluster of the given starts the count, coordinate sums and squared
    distances of the rows nearest to its centre (first centre on a tie)."""
    k, dims = centres.shape[1:]

    def run(batches):
        totals = np.zeros((len(starts), k, dims + 2))  # coordinate sums, squared distances, count
        for batch in batches:
            for x, cells in zip(_packs([batch], "x", dims), _packs([batch], "cells", dims + 2)):
                for at, s_i in enumerate(starts):
                    totals[at] += _cell_totals(x, cells, centres[s_i])
        flat = totals.reshape(-1, dims + 2)
        out = {"s": np.repeat(np.array(starts, dtype=np.int32), k), "c": np.tile(np.arange(k, dtype=np.int32), len(starts)),
               "n": np.rint(flat[:, -1]).astype(np.int64), "d2": flat[:, -2], **{c: flat[:, j] for j, c in enumerate(cols)}}
        yield pa.RecordBatch.from_pandas(pd.DataFrame(out), preserve_index=False)
    return run


def kmeans_best(points: DataFrame, cols: Sequence[str], k: int = 5, starts: int = 10, seed: int = 42,
                tol: float = 1e-9) -> tuple[list[list[float]], float]:
    """Centres of the best of ``starts`` k-means++-seeded Lloyd runs by within-cluster
    sum of squares.

    All starts advance together over one cached copy of the points. Seeding takes k
    passes: each start draws its next centre with probability proportional to the
    squared distance (the largest ``log(u) / d2`` key, with ``u`` from a row hash, so
    retries draw alike). Every Lloyd step is one pass in which each task reports,
    per (start, cluster), the count and sums of its nearest rows; Spark adds those up. Points that
    lie close together and have the same nearest centre are added as one. A start
    whose centres have come to rest takes no part in later steps.
    Only centres (starts x k x dims numbers) reach the driver. An empty cluster keeps
    its previous centre."""
    cols = list(cols)
    pts = points.select(*[F.col(c).cast("double").alias(c) for c in cols]).select(
        *cols, F.xxhash64(*cols, F.lit(seed)).alias("__h"))
    spread = pts.sparkSession.sparkContext.defaultParallelism
    if pts.rdd.getNumPartitions() < spread:
        pts = pts.repartition(spread)
    # Every pass is short: one task for each core then costs less than one for each part of the table.
    pts = pts.mapInArrow(_pack_points, "x binary, h binary, cells binary").coalesce(spread).persist()
    coord_types = ", ".join(f"{c} double" for c in cols)

    centres: list[list[list[float]]] = [[] for _ in range(starts)]
    for j in range(k):
        picks = (pts.mapInArrow(_seed_step(cols, centres, seed + j), f"s int, key double, {coord_types}")
                 .groupBy("s").agg(F.max_by(F.struct(*cols), "key").alias("p")).collect())
        got = {r["s"]: list(r["p"]) for r in picks}
        if not got and j == 0:
            pts.unpersist()
            return [], 0.0
        for s_i in range(starts):
            centres[s_i].append(got.get(s_i, centres[s_i][-1] if centres[s_i] else None))
    cur = np.asarray(centres, dtype=np.float64)

    def step(c: np.ndarray, moving: list[int]) -> tuple[np.ndarray, np.ndarray]:
        rows = (pts.mapInArrow(_lloyd_step(cols, c, moving), f"s int, c int, n long, d2 double, {coord_types}")
                .groupBy("s", "c").agg(F.sum("n").alias("n"), F.sum("d2").alias("d2"),
                                       *[F.sum(x).alias(x) for x in cols]).collect())
        new = c.copy()
        cost = np.zeros(starts)
        for r in rows:
            cost[r["s"]] += r["d2"]
            if r["n"]:
                new[r["s"], r["c"]] = [r[x] / r["n"] for x in cols]
        return new, cost

    least, moving = np.full(starts, np.inf), list(range(starts))
    while moving:  # each step lowers the cost of a run, or leaves its clusters as they are
        new, cost = step(cur, moving)
        shift = np.abs(new - cur).max(axis=(1, 2))
        cur = new
        moving = [i for i in moving if shift[i] > tol and cost[i] < least[i]]
        least[moving] = cost[moving]
    _, cost = step(cur, list(range(starts)))
    pts.unpersist()
    best = int(np.argmin(cost))
    return cur[best].tolist(), float(cost[best])


def nearest_centre(cols: Sequence[str], centres: Sequence[Sequence[float]]) -> tuple[Column, Column]:
    """(cluster index, Euclidean distance) of the nearest centre, as column expressions."""
    ds = [F.sqrt(sum(((F.col(c) - F.lit(v)) * (F.col(c) - F.lit(v)) for c, v in zip(cols, ctr)), F.lit(0.0)))
          for ctr in centres]
    best = F.least(*ds) if len(ds) > 1 else ds[0]
    idx = F.lit(None).cast("int")
    for i in reversed(range(len(ds))):
        idx = F.when(ds[i] == best, F.lit(i)).otherwise(idx)
    return idx, best


# ---------------------------------------------------------------------------------
# Scenario pieces: neighbour-count tuning, PCA projection, feature selection
# ---------------------------------------------------------------------------------


def tune_k(split_vectors: DataFrame, k_values: Sequence[int], label: str = "activity") -> dict:
    """Validation macro F1 per k against train, the best k (smallest on a tie), and the
    test accuracy and macro F1 of that k against train plus validation.

    ``split_vectors`` holds recording_id, window_id, ``label``, split and features."""
    train = split_vectors.where(F.col("split") == "train")
    val = split_vectors.where(F.col("split") == "validation")
    test = split_vectors.where(F.col("split") == "test")
    votes = knn_vote_by_k(knn_join(val, train, max(k_values), most_refs=MOST_REFERENCES), split_vectors, k_values, label=label)
    truth = val.select(*WINDOW_ID, label)
    per_k = {r["k"]: float(r["f1"])
             for r in macro_f1_by(votes.join(truth, on=list(WINDOW_ID)), ["k"], true=label).collect()}
    scores = [(int(k), per_k.get(k, 0.0)) for k in k_values]
    best_k = sorted(scores, key=lambda kv: (-kv[1], kv[0]))[0][0]
    refs = split_vectors.where(F.col("split") != "test")
    tpred = test.join(knn_vote(knn_join(test, refs, best_k, most_refs=MOST_REFERENCES), split_vectors, label=label), on=list(WINDOW_ID))
    m = classification_metrics(tpred, true=label).where(F.col("label").isNull()).first()
    acc, f1 = (m["accuracy"], m["f1"]) if m else (None, None)
    return {"scores": scores, "best_k": best_k, "test_accuracy": acc, "test_f1": f1}


def pca_components(train: DataFrame, vec: str = "features", threshold: float = 0.9) -> list[list[float]]:
    """Principal axes (one list per kept component) reaching ``threshold`` of the
    variance of the training rows; the d x d covariance is computed distributed."""
    from pyspark.ml.feature import PCA
    from pyspark.ml.functions import array_to_vector

    d = len(train.select(vec).first()[0])
    model = PCA(k=d, inputCol="v", outputCol="p").fit(train.select(array_to_vector(vec).alias("v")))
    shares = [float(x) for x in model.explainedVariance.toArray()]
    total = sum(shares) or 1.0
    keep, cum = 0, 0.0
    for s in shares:
        keep += 1
        cum += s / total
        if cum >= threshold - 1e-12:
            break
    pc = model.pc.toArray()
    return [[float(pc[i, j]) for i in range(d)] for j in range(keep)]


def project(df: DataFrame, axes: Sequence[Sequence[float]], vec: str = "features") -> DataFrame:
    """Replace ``vec`` by its coordinates on the given axes."""
    turn = np.array(axes, dtype=np.float64).T
    return _change_vectors(df, vec, lambda x: x @ turn)


def select_positions(df: DataFrame, positions: Sequence[int], vec: str = "features") -> DataFrame:
    """Keep the given 0-based positions of ``vec``, in the given order."""
    return df.withColumn(vec, F.array(*[F.col(vec)[int(p)] for p in positions]))
