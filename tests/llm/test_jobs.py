"""The corpus jobs over the small tables, and the stages of the pipeline on odd rows."""

import os
import re

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from vireo.llm import queries


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_license_columns(spark, folder):
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    texts = {r.doc_id: r.text for r in queries.documents(spark, folder).collect()}
    got = queries.license_scan(spark, folder).collect()
    assert {r.doc_id for r in got} == set(texts) and len(got) == len(texts)
    for r in got:
        lowered = re.sub("[A-Z]", lambda m: m.group().lower(), texts[r.doc_id] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = [(i, label) for phrase, label in phrases.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        starts, labels = [i for i, _ in places], {x for _, x in places}
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted(labels)) and labels <= set(r.labels.split(",")) | {""} and 0 <= r.score <= 1


def test_changed_documents_fail_their_proof(spark, folder):
    texts = {r.doc_id: r.text or "" for r in queries.documents(spark, folder).collect()}
    marked = queries.row_proofs(spark, folder).withColumn("picked", F.crc32(F.col("doc_id").cast("string")) % 3 == 0).collect()
    assert len({r.root for r in marked}) == 1 and len(marked) == len(texts)
    assert all(r.verified != (r.picked and bool(re.search("[A-Z]", texts[r.doc_id]))) for r in marked)


def test_pipeline_runs_and_keeps_columns(spark, folder):
    docs = queries.documents(spark, folder)
    for rows in (docs.where("false"), docs.limit(30).union(docs.limit(5)).withColumn("text", F.when(F.col("doc_id") % 4 > 0, F.col("text")))):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            out = stage(spark, rows, folder)
            assert out.columns == docs.columns and out.count() <= 2 * rows.count(), name
    tokens = corpus_pipeline.run(spark, folder).collect()
    assert tokens and all(len(r.token_ids) == 4 * r.n_tokens for r in tokens)
