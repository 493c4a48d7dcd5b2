"""Line-first cleaning: drop lines that break a rule, then documents that lose too much text."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vireo.llm.batches import add_text_columns

SYMBOLS = "#*$%&|<>"
SEPARATORS = "|»›•·"
SENTENCE_MARKS = ".,;:!?…。、，！？।؟،"
# Phrases that mark a line as legal or site text rather than content.
BOILERPLATE = (
    "all rights reserved", "licensed under", "is licensed", "released under", "terms of use", "terms of service",
    "privacy policy", "cookie policy", "use cookies", "accept cookies", "enable javascript", "subscribe to our newsletter",
    "sign up for our", "click here to", "copyright ©", "copyright (c)", "powered by", "back to top",
)
WINDOW = 5
MOST_LOST = 0.5


def line_fault(line: str, n_words: int) -> str | None:
    """The rule that a line with words breaks, if any.

    ``navigation``: separators between its words. ``punctuation``: marks stuck to a good part of
    the words, or a long line without any mark of a sentence. ``boilerplate``: legal or site phrases.
    """
    if sum(map(line.count, SEPARATORS)) >= max(2, 0.2 * n_words):
        return "navigation"
    marks = sum(map(line.count, "#*$%&")) + line.count("!!") + line.count("??")
    if marks >= max(3, 0.3 * n_words) or n_words >= 12 and not any(m in line for m in SENTENCE_MARKS):
        return "punctuation"
    if n_words <= 40:
        low = line.lower()
        if any(p in low for p in BOILERPLATE):
            return "boilerplate"
    return None


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of five which occurs more than once, its first occurrence included."""
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    change = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero([counts[w] > 1 for w in windows])
    np.add.at(change, starts, 1)
    np.add.at(change, starts + WINDOW, -1)
    return int(np.count_nonzero(np.cumsum(change)))


def measure(text: str) -> tuple:
    """All columns that :func:`clean_lines` adds, for one text."""
    words = text.encode("utf-8", "replace").split()  # of bytes, white space is the six ASCII characters
    n_repeat = repeated_words(words)
    kept, seen, duplicates, lost = [], set(), 0, 0
    for line in text.split("\n"):
        n = len(line.encode("utf-8", "replace").split())
        if not n:
            kept.append(line)
            continue
        duplicates += line in seen
        seen.add(line)
        if line_fault(line, n):
            lost += n
        else:
            kept.append(line)
    white = sum(map(text.count, " \t\n\v\f\r"))
    failed = len(words) < 10 or 100 * n_repeat > 20 * len(words)
    return (len(words), len(text) - white, sum(map(text.count, SYMBOLS)), duplicates, n_repeat, failed,
            not failed and lost <= MOST_LOST * len(words), lost, "\n".join(kept))


MEASURES = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("word_chars", T.LongType()),
    T.StructField("n_symbols", T.LongType()), T.StructField("n_dup_lines", T.LongType()),
    T.StructField("n_repeat_words", T.LongType()), T.StructField("base_failed", T.BooleanType()),
    T.StructField("kept", T.BooleanType()), T.StructField("n_lost_words", T.LongType()),
    T.StructField("clean_text", T.StringType()),
])


def clean_lines(docs: DataFrame, text: str = "text", with_text: bool = True) -> DataFrame:
    """Add counts of each text, whether it is kept, and its text without the failing lines.

    A document is refused if it has under ten words, if over a fifth of them repeat, or if over
    half are in lines that fail (see :func:`line_fault`). A null text counts as empty and is
    refused. Columns of the same names are replaced.
    """
    added = T.StructType(MEASURES.fields[: None if with_text else -1])

    def start():
        def compute(texts: list) -> list[pa.Array]:
            columns = list(zip(*(measure(t or "") for t in texts)))
            kinds = [*[pa.int64()] * 5, pa.bool_(), pa.bool_(), pa.int64(), pa.string()]
            return [pa.array(c, k) for c, k in zip(columns[: len(added)], kinds)]

        return compute

    return add_text_columns(docs, text, added, start)


def keep_clean(docs: DataFrame, text: str = "text", length: str | None = "n_chars") -> DataFrame:
    """The documents that are kept, without their failing lines; ``length`` names a column to bring up to date."""
    new = {text: F.col("clean_text")} | ({length: F.length("clean_text").cast(docs.schema[length].dataType)} if length in docs.columns else {})
    return clean_lines(docs, text).where("kept").select(*[new.get(c, F.col(c)).alias(c) for c in docs.columns])
