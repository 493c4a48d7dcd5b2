"""Draw documents so that the sample resembles a target collection.

Importance resampling over hashed word runs: each run falls into one of a fixed number of buckets,
a bucket gains by how much more common it is in the target than in the documents, and a document
weighs as much as its runs gain on average. Random noise is added to the weights, so that the
highest sums are a sample without replacement.

Texts are worked on many at a time: joined by a byte that no text has, their words come from one
pass of a regular expression, and runs that reach over the end of a text are masked out.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vireo.llm.batches import add_text_columns, slices
from vireo.operators.ordered import number_rows

END = b"\xff"  # not found in UTF-8
WORDS = re.compile(rb"[0-9a-z\x80-\xfe]+|\xff").findall
END_HASH = zlib.crc32(END)


def hash_runs(texts: list[str | None], longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of 1 to ``longest`` words, the number of the text each is from, and each text's words.

    Letters A to Z are lowered; words are ASCII letters and digits and all other characters beyond ASCII.
    """
    words = WORDS(b"".join([(t or "").encode("utf-8", "replace").lower() + END for t in texts]))
    single = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    ends = np.array([i for i in np.flatnonzero(single == END_HASH).tolist() if words[i] == END], np.int64)
    hashes, owners = [], []
    for size in range(1, longest + 1):
        starts = np.arange(max(0, len(words) - size + 1))
        runs = single if size == 1 else np.fromiter(map(zlib.crc32, map(b" ".join, zip(*(words[k:] for k in range(size))))), np.uint32, len(starts))
        owner = np.searchsorted(ends, starts)
        inside = starts + size - 1 < ends[owner]
        hashes.append(runs[inside])
        owners.append(owner[inside])
    return np.concatenate(hashes), np.concatenate(owners), np.diff(ends, prepend=-1) - 1


def count_buckets(docs: DataFrame, text: str, longest: int, buckets: int) -> np.ndarray:
    """How many runs of all texts fall into each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                total += np.bincount(hash_runs(part.column("text").to_pylist(), longest)[0] % buckets, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "runs"])

    rows = docs.select(F.col(text).alias("text")).mapInArrow(run, "bucket long, runs long").groupBy("bucket").agg(F.sum("runs").alias("runs"))
    counts = np.zeros(buckets, np.int64)
    for r in rows.collect():  # one row for each bucket
        counts[r.bucket] = r.runs
    return counts


def bucket_gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much likelier each bucket is in the target, rounded down."""
    t, s = target.astype(np.float64), source.astype(np.float64)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t))))).astype(np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
             buckets: int = 10_000, seed: int = 2024, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's key, ``n_features``, ``weight``, ``score`` and ``rank``, which is null unless the row is drawn.

    ``percent`` of the rows with ``least_words`` or more are drawn, those of the highest scores, ties
    to the smaller key. The noise of a row depends on the seed and its key alone, so every run draws
    the same rows. A null text has no words, and a text without words the weight 0. An empty table
    gives an empty one.
    """
    gains = bucket_gains(count_buckets(target, text, longest, buckets), count_buckets(docs, text, longest, buckets))

    def start():
        def compute(texts: list) -> list[pa.Array]:
            hashes, owners, words = hash_runs(texts, longest)
            runs = np.bincount(owners, minlength=len(texts))
            sums = np.bincount(owners, gains[hashes % buckets], len(texts)).astype(np.int64)
            return [pa.array(words), pa.array(runs), pa.array(sums // np.maximum(runs, 1))]

        return compute

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    weighed = add_text_columns(rows, "text", T.StructType([T.StructField(c, T.LongType()) for c in ("n_words", "n_features", "weight")]), start)
    drawn = F.conv(F.left(F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256), F.lit(8)), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((drawn.cast("long") + 0.5) / F.lit(float(1 << 32)))))
    scored = weighed.select("key", "n_features", "weight", (F.col("weight") + noise).alias("score"), (F.col("n_words") >= least_words).alias("eligible"))
    placed = number_rows(scored, "eligible", [F.desc("score"), F.col("key")])
    rank = F.when(F.col("eligible") & (F.col("at") < F.expr(f"n * {percent} div 100")), F.col("at") + 1)
    return placed.select(F.col("key").alias(key), "n_features", "weight", "score", rank.alias("rank"))
