"""Activity-recognition learning jobs over a folder of tables.

The chain is: cleaned samples -> windows -> 369 features -> participant split ->
scaler fitted on train -> k-NN and its evaluation; feature scores use the training
windows. Model-sized results (scaler parameters, chosen k, centres) are computed on
the cluster and brought to the driver only as small lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vireo.operators import learning as L
from vireo.operators import signal as G
from vireo.operators.quantiles import exact_quantiles
from vireo.plans.sensors import clean_magnitudes
from vireo.plans.signal import windows

K_VALUES = (1, 3, 5, 7, 9)
MAGNITUDES = ("acc_mag", "gyro_mag", "mag_mag")


def participant_group_split(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    return L.group_split(windows(spark, tables_dir), seed=seed).select(
        "recording_id", "window_id", "participant_id", "split")


def window_stratified_split(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    return L.stratified_split(windows(spark, tables_dir), seed=seed).select(
        "recording_id", "window_id", "activity", "split")


def labelled_features(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Feature vectors with activity and participant split, computed once and cached."""
    feats = G.feature_table(windows(spark, tables_dir))
    split = L.group_split(feats, seed=seed)
    return split.select("recording_id", "window_id", "participant_id", "activity", "split", "features").cache()


def standardized(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    feats = labelled_features(spark, tables_dir, seed)
    mu, sd = L.fit_scaler(feats.where(F.col("split") == "train"))
    return L.apply_scaler(feats, mu, sd)


def feature_standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return standardized(spark, tables_dir).select("recording_id", "window_id", "split", "features")


def feature_pca_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.pca_variance(standardized(spark, tables_dir).where(F.col("split") == "train"))


def fisher_feature_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    train = labelled_features(spark, tables_dir).where(F.col("split") == "train")
    return L.rank_scores(L.fisher_scores(train)).select("feature_index", "score", "rank", "top15")


def relieff_feature_scores(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    train = labelled_features(spark, tables_dir).where(F.col("split") == "train")
    return L.rank_scores(L.relieff(train, k=k), score="weight", top=None).select("feature_index", "weight", "rank")


def _neighbours(spark: SparkSession, tables_dir: str, k: int, metric: str = "euclidean"):
    std = standardized(spark, tables_dir)
    train = std.where(F.col("split") == "train")
    rest = std.where(F.col("split") != "train")
    return std, L.knn_join(rest, train, k, metric=metric)


def window_knn_neighbours(spark: SparkSession, tables_dir: str, k: int = 3, metric: str = "euclidean") -> DataFrame:
    return _neighbours(spark, tables_dir, k, metric)[1]


def knn_activity_classify(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    std, nbs = _neighbours(spark, tables_dir, k)
    votes = L.knn_vote(nbs, std)
    return std.where(F.col("split") != "train").join(votes, on=["recording_id", "window_id"]).select(
        "recording_id", "window_id", "split", "activity", "predicted")


def _test_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return knn_activity_classify(spark, tables_dir).where(F.col("split") == "test")


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.confusion(_test_predictions(spark, tables_dir))


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.classification_metrics(_test_predictions(spark, tables_dir))


def knn_tune_k(spark: SparkSession, tables_dir: str, k_values: tuple[int, ...] = K_VALUES) -> DataFrame:
    """Validation macro-F1 per k against train; the best k (smallest on a tie) then
    classifies test against train plus validation."""
    std = standardized(spark, tables_dir)
    train = std.where(F.col("split") == "train")
    val = std.where(F.col("split") == "validation")
    test = std.where(F.col("split") == "test")
    nbs = L.knn_join(val, train, max(k_values))
    votes = L.knn_vote_by_k(nbs, std, k_values)
    truth = val.select("recording_id", "window_id", "activity")
    per_k = {r["k"]: float(r["f1"]) for r in L.macro_f1_by(votes.join(truth, on=["recording_id", "window_id"]),
                                                          ["k"]).collect()}
    scores = [(k, per_k.get(k, 0.0)) for k in k_values]
    best_k = sorted(scores, key=lambda kv: (-kv[1], kv[0]))[0][0]
    refs = std.where(F.col("split") != "test")
    tpred = test.join(L.knn_vote(L.knn_join(test, refs, best_k), std), on=["recording_id", "window_id"])
    m = L.classification_metrics(tpred).where(F.col("label").isNull()).first()
    acc, f1 = (m["accuracy"], m["f1"]) if m else (None, None)
    rows = [(k, f, k == best_k, acc if k == best_k else None, f1 if k == best_k else None) for k, f in scores]
    return spark.createDataFrame(rows, "k int, val_f1 double, chosen boolean, test_accuracy double, test_f1 double")


def smote_oversample(spark: SparkSession, tables_dir: str, target: int | None = None, k: int = 5,
                     per_row: int = 1, seed: int = 42) -> DataFrame:
    """Oversample one activity of the standardized training windows; by default the
    least frequent one."""
    train = standardized(spark, tables_dir).where(F.col("split") == "train")
    if target is None:
        rare = train.groupBy("activity").count().orderBy("count", "activity").first()
        if rare is None:
            return L.smote(train, -1, k=k, per_row=per_row, seed=seed)
        target = int(rare["activity"])
    return L.smote(train, target, k=k, per_row=per_row, seed=seed)


def magnitude_kmeans(spark: SparkSession, tables_dir: str, k: int = 5, starts: int = 10, seed: int = 42) -> DataFrame:
    mags = clean_magnitudes(spark, tables_dir)
    centres, _ = L.kmeans_best(mags, MAGNITUDES, k=k, starts=starts, seed=seed)
    idx, _ = L.nearest_centre(MAGNITUDES, centres)
    sizes = mags.select(idx.alias("cluster")).groupBy("cluster").count()
    table = spark.createDataFrame([(i, *c) for i, c in enumerate(centres)],
                                  "cluster int, acc_mag double, gyro_mag double, mag_mag double")
    return table.join(sizes, on="cluster", how="left").select(
        "cluster", *MAGNITUDES, F.coalesce("count", F.lit(0)).cast("long").alias("size"))


def magnitude_kmeans_outliers(spark: SparkSession, tables_dir: str, k: int = 5, starts: int = 10, seed: int = 42,
                              percentile: float = 0.95) -> DataFrame:
    mags = clean_magnitudes(spark, tables_dir)
    centres, _ = L.kmeans_best(mags, MAGNITUDES, k=k, starts=starts, seed=seed)
    _, dist = L.nearest_centre(MAGNITUDES, centres)
    # Finding the threshold takes several passes over the distances, which are worked out once.
    scored = mags.select("recording_id", "seq", dist.alias("distance")).cache().withColumn("__all", F.lit(0))
    thr = exact_quantiles(scored, ["__all"], "distance", [percentile], ["threshold"], small_groups=True)
    return scored.join(F.broadcast(thr.select("__all", "threshold")), on="__all").select(
        "recording_id", "seq", "distance", "threshold", (F.col("distance") > F.col("threshold")).alias("outlier"))
