"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

A family of bit masks is built so that, for any few differing bits, at least one mask leaves all
of them out. Fingerprints within the radius therefore agree on the bits of some mask, whatever
the data; no pair is missed. Crowded buckets are hashed again by the bits that their mask left
out, until a bucket holds few fingerprints, so no group is ever compared pair by pair as a whole.
"""

from __future__ import annotations

import random
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vireo.llm.batches import add_text_columns, free_name
from vireo.session import cut_lineage

BITS = 64
SEED = 42
# A bucket with more fingerprints than this is split by further masks.
CROWDED = 64


def fingerprint(text: str, width: int) -> int:
    """Each bit is set if it is set in over half the hashes of the shingles; 0 without words.

    Letters A to Z are lowered; words are parted by ASCII white space; repeats of a shingle count.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    starts = [0, *ends]
    hashes = [digest(joined[a : b - 1], SEED) for a, b in zip(starts, ends[width - 1 :] or ends[-1:])]
    bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)).tobytes(), "big")


def add_fingerprints(docs: DataFrame, width: int = 3, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the 64-bit fingerprint of each text as a long. A null text counts as empty."""
    def start():
        def compute(texts: list) -> list[pa.Array]:
            return [pa.array(np.array([fingerprint(t or "", width) for t in texts], np.uint64).view(np.int64))]

        return compute

    return add_text_columns(docs, text, T.StructType([T.StructField(name, T.LongType())]), start)


def covering_masks(radius: int, level: int = 0) -> list[int]:
    """Masks over the bits: for any ``radius`` positions, one mask or more leaves them all out.

    Each position gets a non-zero vector of radius + 1 bits, dealt out differently at each level,
    and each non-zero vector v gives a mask of the positions whose vector has an odd product with
    v. So few positions never span the whole space, hence some v is even with all of them.
    """
    vectors = (1 << radius + 1) - 1
    place = [i % vectors + 1 for i in range(BITS)]
    random.Random(level).shuffle(place)
    masks = [sum(1 << b for b, p in enumerate(place) if (v & p).bit_count() % 2) for v in range(1, vectors + 1)]
    return [m - (1 << BITS) if m >> BITS - 1 else m for m in masks]  # as signed longs


def link_pairs(prints: DataFrame, radius: int = 3) -> DataFrame:
    """All pairs (a, b), a < b, of distinct values of ``fingerprint`` within ``radius`` bits."""
    rows = prints.select(F.col("fingerprint").alias("fp"), F.lit(0).cast("long").alias("mask")).where("fp IS NOT NULL").distinct()
    links, level = [], 0
    while level == 0 or not rows.isEmpty():
        further = F.explode(F.array(*map(F.lit, covering_masks(radius, level))))
        keyed = rows.select("fp", "mask", further.alias("more")).select("fp", F.col("mask").bitwiseOR(F.col("more")).alias("mask")).distinct()
        keyed = keyed.withColumn("bucket", F.col("fp").bitwiseAND(F.col("mask")))
        sizes = keyed.groupBy("mask", "bucket").agg(F.count("*").alias("n")).where("n > 1")
        shared = cut_lineage(keyed.join(sizes, ["mask", "bucket"]))
        few = shared.where(F.col("n") <= CROWDED).groupBy("mask", "bucket").agg(F.collect_list("fp").alias("all"))  # CROWDED at most
        near = lambda b: (b > F.col("a")) & (F.bit_count(b.bitwiseXOR(F.col("a"))) <= radius)
        links.append(few.select(F.explode("all").alias("a"), "all").select("a", F.explode(F.filter("all", near)).alias("b")))
        # Crowded buckets are cut by the masks of the next level as well. The bits in which their
        # fingerprints may still differ halve each time, and six bits give no more than 64 of them.
        rows = shared.where(F.col("n") > CROWDED).select("fp", "mask")
        level += 1
    return cut_lineage(reduce(DataFrame.unionByName, links).distinct())


def components(links: DataFrame) -> DataFrame:
    """The connected component of each linked value: ``fp`` and ``root``, the smallest value in it.

    Every value takes the smallest root among its neighbours', then the root of that root, until
    nothing changes. A value has a bounded number of neighbours: those within the radius.
    """
    both = links.union(links.select("b", "a"))
    roots = cut_lineage(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("fp"), F.least("a", "b").alias("root")))
    while True:
        near = both.join(roots, both["b"] == roots["fp"]).groupBy("a").agg(F.min("root").alias("near"))
        nearer = roots.join(near, roots["fp"] == near["a"]).select("fp", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        up = roots.select(F.col("fp").alias("via"), F.col("root").alias("top"))
        new = cut_lineage(nearer.join(up, nearer["root"] == up["via"]).select("fp", "old", F.least("root", "top").alias("root")))
        roots = new.select("fp", "root")
        if new.where("old <> root").isEmpty():
            return roots


def group_near_duplicates(docs: DataFrame, width: int = 3, radius: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's key, ``fingerprint`` and ``component_id``: the smallest key reachable over links.

    Fingerprints link if they differ in ``radius`` bits at most, texts without words (all bits 0)
    like any other. An empty table gives an empty one.
    """
    prints = cut_lineage(add_fingerprints(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), width).select("key", "fingerprint"))
    firsts = prints.groupBy("fingerprint").agg(F.min("key").alias("first"))
    roots = components(link_pairs(firsts, radius))
    rooted = firsts.join(roots, firsts["fingerprint"] == roots["fp"], "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, width: int = 3, radius: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each group of near duplicates: that of the smallest key, null keys last.

    Rows are told apart by what they hold, so different texts under one key or a null key are groups
    of their own. Of rows that are equal in key and text, one stays.
    """
    # The smallest (no key, key, hash of the text) of a group names its row.
    text_hash = F.coalesce(F.xxhash64(F.coalesce(F.col(text), F.lit(""))), F.lit(0))
    name = F.struct(F.col(key).isNull().alias("none"), F.col(key).alias("key"), text_hash.alias("hash"))
    row = free_name(docs, "row")
    named = docs.withColumn(row, name)
    grouped = group_near_duplicates(named.select(row, text), width, radius, row, text)
    kept = grouped.where(F.col(row) == F.col("component_id")).select(F.col(f"{row}.hash").alias("hash"), F.col(f"{row}.key").alias("kept_key"))
    same = F.col(row)["hash"].eqNullSafe(F.col("hash")) & F.col(row)["key"].eqNullSafe(F.col("kept_key"))
    return named.join(kept.distinct(), same, "left_semi").dropDuplicates([row]).select(*docs.columns)


def as_hex(fingerprint: Column) -> Column:
    """Sixteen lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))
