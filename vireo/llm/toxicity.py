"""Toxicity scores from a weighted lexicon that sees through disguised spelling.

Texts are folded first: lower case, no unusual accents, look-alike letters of other alphabets and digits
used as letters turned into Latin ones. An Aho-Corasick automaton then finds all terms in one
pass, leaves out those within innocent phrases, and the weighted sum is set against the length of
the text. Terms, weights and the final curve are learned from a bounded sample of labelled texts.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vireo.llm.batches import add_text_columns, slices
from vireo.session import cut_lineage

# Letters of other alphabets that look like Latin ones, and digits and signs written for letters.
LOOKALIKES = dict(zip("авеѕіјкмнорстухԁһԛѡαβεικνορτυχω0134578@", "abesijkmhopctyxdhqwabeiknoptuxwoieastba"))
# Accented letters that tell words apart in common languages; all others lose their accents.
ORDINARY = frozenset("áàâäçéèêíîñóôöúùûüß")
# Phrases in which a term means no harm.
INNOCENT = ("trash can", "trash bag", "trash bin", "pond scum", "soap scum", "clown fish", "loser bracket", "idiot light")
SAMPLE_PER_LABEL = 5000  # labelled texts of each kind that a model is learned from, at most
MOST_TERMS = 2000
PREFIXES = range(4, 10)  # letters of the beginnings of words that can be terms, besides whole words


class _Folding(dict):
    """Maps each character to its folded form, worked out when it first occurs."""

    def __missing__(self, code: int) -> str:
        letter = LOOKALIKES.get(chr(code).lower()) or (chr(code).lower() if chr(code).lower() in ORDINARY else None)
        if letter is None:
            plain = "".join(c for c in unicodedata.normalize("NFKD", chr(code)) if not unicodedata.combining(c)).lower()
            letter = "".join(LOOKALIKES.get(c, c) for c in plain) if plain.isalnum() else "" if unicodedata.category(chr(code)) in ("Cf", "Mn") else " "
        self[code] = letter = letter.replace("l", "i")  # a 1 may stand for either
        return letter


FOLDING = _Folding()


def fold(text: str) -> str:
    """Folded words, each with a space before it, and one at the end."""
    return f" {' '.join(text.translate(FOLDING).split())} "


@dataclass(frozen=True)
class Lexicon:
    """Beginnings of words, and whole words with a space after them, with their weights; the curve from features to a score."""

    terms: dict[str, float]
    curve: tuple[float, ...]
    innocent: tuple[str, ...] = INNOCENT

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for phrase in self.innocent:
            found.add_word(fold(phrase)[:-1], (len(fold(phrase)) - 1, None))
        for term, weight in self.terms.items():
            found.add_word(" " + term, (len(term) + 1, weight))
        found.make_automaton()
        return found


def features(text: str, automaton: ahocorasick.Automaton) -> tuple[float, float, float, float]:
    """One, the weight of all terms by words of text, its logarithm, and the logarithm of the words."""
    folded = fold(text)
    hits: dict[int, tuple[float, int]] = {}  # the longest term at each start
    innocent: list[tuple[int, int]] = []
    if len(automaton):
        for end, (size, weight) in automaton.iter(folded):
            start = end + 1 - size
            if weight is None:
                innocent.append((start, end))
            elif hits.get(start, (0, 0))[1] < size:
                hits[start] = weight, size
    total = sum(w for s, (w, _) in hits.items() if not any(a <= s <= b for a, b in innocent))
    words = max(1, folded.count(" ") - 1)
    return 1.0, min(1.0, 10 * total / words), float(np.log1p(total)), float(np.log(words))


def _count_beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Uses of each word and beginning of a word in toxic and in clean texts, and toxic texts that have it."""
    for batch in batches:
        for part in slices(batch, "text"):
            uses, texts = (Counter(), Counter()), Counter()
            for text, toxic in zip(part.column("text").to_pylist(), part.column("toxic").to_pylist()):
                words = Counter(fold(text or "").split())
                own = Counter()
                for word, n in words.items():
                    own[word + " "] += n
                    for size in PREFIXES:
                        if size <= len(word):
                            own[word[:size]] += n
                uses[toxic].update(own)
                texts.update(own.keys() if toxic else ())
            names = list(uses[0].keys() | uses[1].keys())
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *(pa.array([c[x] for x in names], pa.int64()) for c in (uses[1], uses[0], texts))],
                                             ["term", "toxic", "clean", "texts"])


def fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Logistic regression by Newton steps, with a small penalty."""
    beta = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        pull = np.full(len(beta), 0.1)
        beta += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(pull), x.T @ (y - p) - pull * beta)
    return tuple(beta.tolist())


def learn(docs: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "toxic", text: str = "text",
          per_label: int = SAMPLE_PER_LABEL) -> Lexicon:
    """Learn a lexicon from labelled texts, ``per_label`` of each label at most, drawn by a hash of the key.

    Rows with a null key or label take no part. Without texts of both labels every score is 0.
    """
    place = F.row_number().over(Window.partitionBy("toxic").orderBy("at", "key"))
    drawn = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("toxic"), F.xxhash64(key).alias("at")).where("key IS NOT NULL AND toxic IN (0, 1)")
    totals = {r.toxic: r.n for r in drawn.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    # Hashes below this share of their range: about per_label rows, of which the lowest are taken.
    share = F.when(F.col("toxic") == 1, min(1.0, 1.2 * per_label / max(1, totals.get(1, 0)))).otherwise(min(1.0, 1.2 * per_label / max(1, totals.get(0, 0))))
    drawn = drawn.where(F.pmod("at", F.lit(1 << 20)) <= share * (1 << 20)).withColumn("place", place).where(F.col("place") <= per_label)
    few = F.broadcast(drawn.select("key", "toxic"))  # 2 * per_label rows at most
    sample = cut_lineage(docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(few, "key").select("text", "toxic"))

    counts = sample.mapInArrow(_count_beginnings, "term string, toxic long, clean long, texts long").groupBy("term").agg(*(F.sum(c).alias(c) for c in ("toxic", "clean", "texts")))
    needed = max(4, min(per_label, totals.get(1, 0)) // 200)
    odds = F.log((F.col("toxic") + 0.5) / (F.col("clean") + 0.5))
    best = counts.where(F.col("texts") >= needed).withColumn("odds", odds).where("odds > 1").orderBy(F.desc(F.col("odds") * F.sqrt("texts")), "term").limit(20 * MOST_TERMS)
    terms: dict[str, float] = {}
    for r in best.collect():  # 20 * MOST_TERMS rows at most
        if len(terms) < MOST_TERMS and not any(r.term[:n] in terms for n in PREFIXES):
            terms[r.term] = r.odds
    draft = Lexicon(terms, (0.0,) * 4)
    rows = score_features(sample, draft).select("features", "toxic").collect()  # 2 * per_label rows at most
    y = np.array([r.toxic for r in rows])
    if len(set(y.tolist())) < 2:
        return Lexicon({}, (-50.0, 0.0, 0.0, 0.0))
    return Lexicon(terms, fit_curve(np.array([r.features for r in rows]), y))


def score_features(docs: DataFrame, lexicon: Lexicon, text: str = "text") -> DataFrame:
    """Add ``features`` (see :func:`features`) of each text; a null text counts as empty."""
    def start():
        automaton = lexicon.automaton()
        return lambda texts: [pa.array([features(t or "", automaton) for t in texts], pa.list_(pa.float64()))]

    return add_text_columns(docs, text, T.StructType([T.StructField("features", T.ArrayType(T.DoubleType()))]), start)


def score_toxicity(docs: DataFrame, lexicon: Lexicon, text: str = "text", name: str = "score") -> DataFrame:
    """Add a score from 0 to 1 for each text, higher for toxic ones. A null text counts as empty."""
    def start():
        automaton = lexicon.automaton()

        def compute(texts: list) -> list[pa.Array]:
            x = np.array([features(t or "", automaton) for t in texts]).reshape(-1, 4)
            return [pa.array(1 / (1 + np.exp(-np.clip(x @ np.array(lexicon.curve), -50, 50))))]

        return compute

    return add_text_columns(docs, text, T.StructType([T.StructField(name, T.DoubleType())]), start)
