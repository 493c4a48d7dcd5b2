"""Prepare a corpus of documents for language-model training, stage by stage.

Each stage is a function of (spark, docs, tables_dir) that returns a DataFrame. It is written as
Parquet to the shared folder and read again as the ``docs`` of the next stage, so a lost executor
never costs more than the stage at hand. All stages but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vireo.llm import bpe, mixing, personal_data, quality, simhash
from vireo.llm.queries import RANKS, documents, source_weight, tokenizer_file
from vireo.session import scratch_path


def clean(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop failing lines, and documents that are short, repetitive or lose too much text."""
    return quality.keep_clean(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def mask(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return personal_data.mask_personal_data(docs, length="n_chars")


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source by its weight, some documents twice."""
    return mixing.take_mix(docs, source_weight)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document."""
    return bpe.encode(docs, bpe.read_ranks(tokenizer_file(RANKS))).select("doc_id", "source", "n_tokens", "token_ids")


STAGES = [("quality rules", clean), ("near duplicates", deduplicate), ("personal data", mask), ("source mix", mix), ("token ids", tokenize)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
