"""Importance resampling against plain Python."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from vireo.llm import resampling


def runs(text: str | None, longest: int) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def expected(rows, target, longest: int, buckets: int, percent: int, least: int) -> list[tuple]:
    place = lambda run: zlib.crc32(run.encode()) % buckets
    source = Counter(place(r) for _, text in rows for r in runs(text, longest))
    wanted = Counter(place(r) for text in target for r in runs(text, longest))
    s, t = source.total(), wanted.total()
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s + buckets) / ((source[b] + 1) * (t + buckets))))
    out, eligible = [], []
    for key, text in rows:
        own = runs(text, longest)
        weight = sum(gain(place(r)) for r in own) // len(own) if own else 0
        h = int(hashlib.sha256(f"2024:{key}".encode()).hexdigest()[:8], 16)
        out.append([key, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
        if len(runs(text, 1)) >= least:
            eligible.append(out[-1])
    eligible.sort(key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], 1):
        row[4] = rank
    return out


@pytest.mark.parametrize("longest, percent", [(1, 10), (2, 33), (3, 100)])
def test_weights_scores_and_ranks(spark, docs, rows, longest, percent):
    target = ["The river runs under a town", None, "", "stone\x00town RIVER"]
    df = spark.createDataFrame([(t,) for t in target], "text string")
    got = resampling.resample(docs, df, percent, least_words=12, longest=longest, buckets=500)
    want = expected([r[:2] for r in rows[:-1]] + [rows[0][:2]], target, longest, 500, percent, 12)
    ranked = lambda result: sorted((r[-1], r[0]) for r in result if r[-1])
    assert sorted(map(tuple, got.drop("rank").collect())) == sorted(tuple(r[:-1]) for r in want)
    assert ranked(map(tuple, got.collect())) == ranked(want)


def test_the_sample_resembles_the_target(spark):
    rows = [(i, " ".join([("stone", "river")[i % 2]] * 30)) for i in range(1000)]
    got = resampling.resample(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([("river " * 50,)], "text string"))
    drawn = [r.doc_id % 2 for r in got.where("rank IS NOT NULL").collect()]
    assert len(drawn) == 100 and sum(drawn) > 60


def test_null_keys_and_empty_tables(spark, docs, empty):
    assert resampling.resample(empty, docs).count() == 0
    rows = [(None, "a b c " * 9), (None, None), (1, "é " * 40)]
    got = resampling.resample(spark.createDataFrame(rows, "doc_id long, text string"), empty, percent=100).collect()
    assert sorted((r.n_features, r.rank is None) for r in got) == [(0, True), (27, False), (40, False)]
