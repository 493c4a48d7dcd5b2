"""Top-k search against a full sort; language model and toxicity on held-out texts."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from vireo.llm import language_model, topk, toxicity


def test_top_products_equal_a_full_sort(spark, monkeypatch):
    monkeypatch.setattr(topk, "BINS", 16)  # more rounds of narrowing
    rng = np.random.default_rng(3)
    vectors = [(i, rng.normal(size=6).round(1).tolist()) for i in range(150)]
    vectors += [(i, vectors[4][1]) for i in range(200, 260)]  # ties
    odd = [(500, None), (600, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (700, [float("nan")] * 6), (800, [float("inf")] * 6), (900, [1.0, 2.0])]
    df = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>").repartition(4)
    got = topk.top_products(df, df.where("vec_id % 50 = 0"), k=7).collect()
    whole = {i: np.floor(1024 * np.array(v, np.float32).astype(float)).astype(int) for i, v in vectors}
    want = [(q, rank, i, s) for q in whole if q % 50 == 0
            for rank, (s, i) in enumerate(sorted(((int(whole[q] @ v), i) for i, v in whole.items() if i != q), key=lambda x: (-x[0], x[1]))[:7], 1)]
    assert sorted(map(tuple, got)) == sorted(want)
    assert len(topk.top_products(df.where("vec_id < 4"), df.where("vec_id = 0"), k=7).collect()) == 3
    assert topk.top_products(df.where("false"), df, k=7).count() == 0


def test_language_model(spark, docs, rows, monkeypatch):
    monkeypatch.setattr(language_model, "CHUNK_TOKENS", 3000)
    monkeypatch.setattr(language_model, "SHARD_PAIRS", 200)
    got = language_model.score_texts(docs.withColumn("train", F.col("doc_id") % 5 != 0)).collect()
    words = lambda t: (t or "").encode().lower().split() + [b""]
    seen = Counter(w for i, t, *_ in rows if i % 5 for w in words(t))
    total, kinds = sum(seen.values()), len(seen)
    texts = {r[0]: r[1] for r in rows}
    assert len(got) == len(rows)
    for r in got:
        own = words(texts[r.doc_id])
        base = sum(math.log10((seen[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in seen for w in own), total)
        assert r.base_score == pytest.approx(base) and r.score < 0
    assert language_model.score_texts(docs.where("false").withColumn("train", F.lit(True))).count() == 0


def test_context_lifts_the_score_of_held_out_texts(spark):
    """Two invented languages: the last common word tells which one a text is in."""
    rng = random.Random(2)
    speak = lambda lang: " ".join(rng.choice([lang, lang, *(f"{lang}{i}" for i in range(60))]) for _ in range(40))
    rows = [(i, speak("xa" if i % 2 else "yo"), i % 10 > 1) for i in range(400)]
    got = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string, train boolean")).where("NOT train")
    r = got.agg(F.sum("score").alias("score"), F.sum("base_score").alias("base")).first()
    assert r.score > 0.93 * r.base


def test_every_preceding_word_is_a_context(spark, monkeypatch):
    """Invented texts of 200 words, each of which has one follower, with none more common than the others."""
    monkeypatch.setattr(language_model, "CHUNK_TOKENS", 5000)
    monkeypatch.setattr(language_model, "SHARD_PAIRS", 4000)
    rng = random.Random(6)
    speak = lambda at: " ".join(f"w{(at + i) * 77 % 200}" for i in range(50))
    rows = [(i, speak(rng.randrange(200)), i % 10 > 0) for i in range(400)]
    got = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string, train boolean")).where("NOT train")
    r = got.agg(F.sum("score").alias("score"), F.sum("base_score").alias("base")).first()
    assert r.score > 0.3 * r.base


def test_toxicity_on_held_out_texts(spark):
    """Invented insults, some of them in disguised spelling, in a share of the texts."""
    rng = random.Random(4)
    plain = [f"{a}{b}" for a in ("stone", "river", "garden", "window") for b in ("s", "side", "ward", "like", "less")]
    text = lambda bad: " ".join(rng.choice(["blorgface", "blorgfaces", "smeltwit"]) if bad and rng.random() < 0.1 else rng.choice(plain) for _ in range(60))
    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn(docs.drop("toxic"), docs.where("doc_id < 500").select("doc_id", "toxic"))
    odd = [(900, None, 0), (901, "", 0), (902, " ".join(plain * 2) + " bl0rgfасe BLORGFACE! smеltwit smeltwit", 1)]
    tested = toxicity.score_toxicity(docs.where("doc_id >= 500").union(spark.createDataFrame(odd, docs.schema)), model).collect()
    right = [(r.score >= 0.5) == (r.toxic == 1) for r in tested]
    assert sum(right) >= 0.97 * len(right) and all(0 <= r.score <= 1 for r in tested)
    assert all((r.score >= 0.5) == (r.toxic == 1) for r in tested if r.doc_id >= 900)
    nothing = toxicity.learn(docs.where("false"), docs.where("false"))
    assert {r.score < 1e-6 for r in toxicity.score_toxicity(docs, nothing).collect()} == {True}


def test_short_words_can_be_terms(spark):
    """An invented insult of three letters, beside a longer harmless word that begins with it."""
    rng = random.Random(8)
    text = lambda bad: " ".join("zub" if bad and rng.random() < 0.1 else rng.choice(["zubrowka", "river", "stone", "an", "old"]) for _ in range(60))
    docs = spark.createDataFrame([(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(600)], "doc_id long, text string, toxic int")
    model = toxicity.learn(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    assert list(model.terms) == ["zub "]
    tested = toxicity.score_toxicity(docs, model).collect()
    assert sum((r.score >= 0.5) == (r.toxic == 1) for r in tested) >= 0.97 * len(tested)


def test_features_equal_a_plain_search():
    """Weights summed word by word: the longest term that fits, unless an innocent phrase covers it."""
    lexicon = toxicity.Lexicon({"blor": 2.0, "blorgf": 3.0, "zub ": 1.5, "smeit": 1.0}, (0.0,) * 4, ("zub river",))
    rng = random.Random(2)
    for size in [0, 1, 2, *[30] * 40]:
        words = [rng.choice(["blorgface", "blorp", "zub", "zubs", "smeltwit", "river", "Züb", "zub"]) for _ in range(size)]
        folded = [toxicity.fold(w).strip() for w in words]
        total = 0.0
        for i, word in enumerate(folded):
            if folded[i : i + 2] == ["zub", "river"]:
                continue
            fitting = [t for t in lexicon.terms if (word + " ").startswith(t)]
            total += lexicon.terms[max(fitting, key=len)] if fitting else 0
        one, share, log_total, log_words = toxicity.features(" ".join(words), lexicon.automaton())
        assert (one, log_words) == (1.0, math.log(max(1, size)))
        assert share == pytest.approx(min(1, 10 * total / max(1, size))) and log_total == pytest.approx(math.log1p(total))
