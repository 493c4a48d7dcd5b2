"""The corpus jobs with their production settings, each over the whole of its table.

Tokenizer files are looked up in the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vireo.llm import (bpe, language_model, licenses, manifest, mixing, personal_data, quality, resampling, simhash, token_counts,
                       token_store, topk, toxicity)
from vireo.session import scratch_path
from vireo.sources.tables import table_path

BASE_KINDS = ("email", "ip", "card", "phone")
RANKS, VOCABULARY = "byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.json"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def source_weight(i: int) -> float:
    """Weights 3, 1, 2, repeating, over the sources in code-point order."""
    return (3, 1, 2)[i % 3]


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and spans of personal data in each document."""
    found = personal_data.find_personal_data(documents(spark, tables_dir).select("doc_id", "text"))
    of = lambda *kinds: F.filter("personal_data", lambda s: s["kind"].isin(*kinds))
    counts = [F.size(of(k)).cast("long").alias(f"n_{k}") for k in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(personal_data.span_digest(of(*BASE_KINDS)), 256).alias("base_sha256"),
                        personal_data.span_digest(F.col("personal_data")).alias("spans"))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of each document and the bytes they decode to, as digests."""
    ranks = bpe.read_ranks(tokenizer_file(RANKS))
    encoded = bpe.encode(documents(spark, tables_dir).select("doc_id", "text"), ranks).drop("text")
    return bpe.decode(encoded, ranks).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts behind the quality rules for each document, and whether it is kept."""
    return quality.clean_lines(documents(spark, tables_dir).select("doc_id", "text"), with_text=False).drop("text")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    mixed = mixing.mix(documents(spark, tables_dir).select("doc_id", "source", "text"), source_weight)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest products of every hundredth embedding with all others."""
    vectors = spark.read.parquet(table_path(tables_dir, "embeddings")).select("vec_id", "embedding")
    return topk.top_products(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def token_lengths(spark: SparkSession, tables_dir: str, limit: int = 512) -> DataFrame:
    """Tokens of each document, whether they pass the limit, and how much of the text fits."""
    vocabulary = token_counts.read_vocabulary(tokenizer_file(VOCABULARY))
    counted = token_counts.count_tokens(documents(spark, tables_dir).select("doc_id", "text"), vocabulary).drop("text")
    return token_counts.characters_within(counted, limit).select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"), "fit_chars")


def stored_tokens(spark: SparkSession, tables_dir: str, end_id: int = 2) -> DataFrame:
    """Write all documents as one stream of token ids, and read back where each lies in it."""
    path = scratch_path(spark, "tokens")
    vocabulary = token_counts.read_vocabulary(tokenizer_file(VOCABULARY))
    token_store.write_tokens(documents(spark, tables_dir), vocabulary, end_id, path)
    return token_store.read_tokens(spark, path, ids=False)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of each document and the smallest id among its near duplicates."""
    grouped = simhash.group_near_duplicates(documents(spark, tables_dir))
    return grouped.select("doc_id", simhash.as_hex(F.col("fingerprint")).alias("fingerprint"), "component_id")


def text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of each text under a model of nine tenths of the documents."""
    rows = documents(spark, tables_dir).withColumn("train", F.crc32(F.col("doc_id").cast("string")) % 10 != 0)
    scored = language_model.score_texts(rows)
    return scored.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document by a lexicon learned from two thirds of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = documents(spark, tables_dir).select("doc_id", "text")
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    scored = toxicity.score_toxicity(docs, toxicity.learn(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def row_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A Merkle proof of each document, tried out on a table in which a third of the texts were lower-cased."""
    row = lambda text: manifest.row_hash(*map(F.col, ("doc_id", "source", "lang", "n_chars")), text)
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, row(lowered))
    proved = manifest.prove_rows(documents(spark, tables_dir), row(F.col("text")), altered=altered)
    folded = manifest.fold(F.coalesce("altered", "leaf"), F.col("siblings"))
    return proved.select("doc_id", "leaf", "subroot", "root", manifest.proof_hash(F.col("siblings")).alias("proof_sha256"),
                         folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def benchmark_like_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark texts."""
    target = spark.read.parquet(table_path(tables_dir, "benchmark"))
    return resampling.resample(documents(spark, tables_dir), target, percent=10, least_words=20, longest=1, buckets=10_000, seed=2024)


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License names and notices in each document; the first four names also by where they stand."""
    found = licenses.find_licenses(documents(spark, tables_dir))
    named = F.filter("licenses", lambda x: x["template"].isin([t.text for t in licenses.NAMES]))
    starts = F.transform(named, lambda x: x["start"])
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda x: x["label"]))), ",")
    share = F.coalesce(F.array_max(F.transform("licenses", lambda x: x["share"])), F.lit(0.0))
    return found.select("doc_id", "n_words", F.size(named).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
                        F.array_max(starts).alias("last_word"), labels(named).alias("base_labels"), labels(F.col("licenses")).alias("labels"), share.alias("score"))
