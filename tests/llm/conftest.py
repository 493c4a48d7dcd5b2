"""Small invented documents: plain ones, copies, and odd rows such as null, empty and very long texts."""

import random

import pytest

SCHEMA = "doc_id long, text string, source string, n_chars long"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice("the river of stone runs under an old town and nobody knows its name yet".split()) + rng.choice(["", "", "s", "ly"]) for _ in range(words)).capitalize() + "."


def make_rows() -> list[tuple]:
    rng = random.Random(5)
    plain = [(i, "\n".join(sentence(rng, rng.randint(4, 25)) for _ in range(rng.randint(1, 6))), f"s{rng.randint(0, 4)}") for i in range(120)]
    copies = [(200 + i, plain[3][1], "s0") for i in range(90)]
    near = [(300 + i, plain[5][1] * 12 + f" tail{i}", "s1") for i in range(12)]
    odd = [
        (400, None, "s2"), (401, "", "s2"), (402, "   \n\t ", None), (403, "one", None), (404, "é　ü 漢字 \U0001f600  x", "s3"),
        (405, "x" * 30_000, "s3"), (406, "word " * 20_000, "s3"), (407, " leading and  double  spaces \n \n end ", "s4"),
        (408, "A<|endoftext|> b", "s4"), (409, "don't we'll they're 'S 12345 ½ ٣", "s4"),
    ]
    rows = [(i, t, s, len(t or "")) for i, t, s in plain + copies + near + odd]
    return rows + [rows[0]]  # one row appears twice


@pytest.fixture(scope="session")
def rows():
    return make_rows()


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The rows, with columns whose names the operators use for their results."""
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    clash = {c: df["doc_id"] for c in ("Size", "n_tokens", "score", "fingerprint", "row", "personal_data", "group", "kept")}
    return df.withColumns(clash).cache()


@pytest.fixture(scope="session")
def empty(docs):
    return docs.where("false")
