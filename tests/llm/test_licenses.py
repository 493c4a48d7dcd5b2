"""License scans against plain Python over the words of each text."""

import re

import pytest

from vireo.llm import licenses
from vireo.llm.licenses import NAMES, NOTICES, STEP, Template


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def expected(text: str | None, templates=NAMES + NOTICES, threshold=0.8) -> list[tuple]:
    words, out = words_of(text), []
    for t in templates:
        own = t.text.split()
        if t.phrase:
            out += [(t.label, t.text, i, 1.0) for i in range(len(words)) if words[i : i + len(own)] == own]
        else:
            for start in range(0, len(words), STEP):
                share = len(set(own) & set(words[start : start + 2 * STEP])) / len(set(own))
                if share >= threshold:
                    out.append((t.label, t.text, start, share))
    return sorted(out)


MIT = NOTICES[8].text
TEXTS = [
    "Released under the MIT License.", "MIT\nlicense, mit-LICENSE", "license mit", "word " * 63 + "mit license " + "word " * 100, "word " * 127 + "CC BY-NC 4.0",
    "so " * 40 + MIT.title().replace(" ", "  *\n"), "x " * 100 + " ".join(w for i, w in enumerate(MIT.split()) if i % 9), " ".join(MIT.split()[:14]),
    "This work is licensed under the GNU General Public License, version 3.", "gnu general public gnu general public license public license",
    *(f"{'pre ' * i} {t.text} {'post ' * i}" for i, t in enumerate(NOTICES)), "the of in " * 3000, "mit license " * 500,
]


def found(df, **options) -> list[tuple]:
    return [(r.doc_id, r.n_words, sorted(map(tuple, r.licenses))) for r in licenses.find_licenses(df, **options).collect()]


def test_every_place_and_block_is_found(spark, docs, rows):
    own = [(i, t) for i, t in enumerate(TEXTS)]
    df = spark.createDataFrame(own, "doc_id long, text string").repartition(3)
    assert sorted(found(df)) == [(i, len(words_of(t)), expected(t)) for i, t in own]
    assert sum(len(expected(t)) > 0 for t in TEXTS) > 15
    key = lambda r: (r[0], r[1])
    assert sorted(found(docs), key=key) == sorted(((i, len(words_of(t)), expected(t)) for i, t, *_ in rows), key=key)


def test_templates_and_threshold_of_the_caller(spark):
    templates = (Template("a", "one two two three four"), Template("b", "two one", phrase=True), Template("c", "five"))
    texts = ["one two", "four three two", "two two one two one", "five", "Five six", None, "", "one\x00two é three"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for threshold in (0.5, 0.75, 1.0):
        assert sorted(found(df, templates=templates, threshold=threshold)) == [(i, len(words_of(t)), expected(t, templates, threshold)) for i, t in enumerate(texts)]
    with pytest.raises(ValueError):
        licenses.find_licenses(df, (Template("long", "w " * (STEP + 1)),))


def test_null_keys_repeated_rows_and_empty_tables(spark, empty):
    df = spark.createDataFrame([(None, "mit license"), (None, None), (1, "cc by"), (1, "cc by")], "doc_id long, text string")
    assert sorted((r[0] or 0, r[1], len(r[2])) for r in found(df)) == [(0, 0, 0), (0, 2, 1), (1, 2, 1), (1, 2, 1)]
    assert found(empty) == []
