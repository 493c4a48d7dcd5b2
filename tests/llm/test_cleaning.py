"""Personal data, quality rules, near duplicates and mixing against plain Python."""

import re
from collections import Counter

import xxhash
from pyspark.sql import functions as F

from vireo.llm import mixing, personal_data, quality, simhash

# Invented personal data; the numbers only satisfy their checksums.
PERSONAL = [
    (1, "Mail a.b@x-y.co.uk, or _c@d.e! Not @x.y or a@b.", ["email:5:18", "email:23:29"]),
    (2, "At 10.0.0.255 and 1.2.3.999 and 1.2.3.4.5", ["ip:3:13", "ip:32:39"]),
    (3, "Card 4111 1111 1111 1111, not 4111 1111 1111 1112", ["card:5:24"]),
    (4, "é +1 (043) 555-2748 or +12", ["phone:2:19"]),
    (5, "IBAN GB82 WEST 1234 5698 7654 32 here, GB83 WEST 1234 5698 7654 32 no", ["iban:5:32"]),
    (6, "My SSN is 123-45-6789.", ["national_id:10:21"]),
    (7, "Part 123-45-6789 fits.", []), (8, None, []), (9, "", []), (10, "a" * 100_000, []), (11, "1" * 50_000 + " +" + " " * 50_000, []),
]


def test_personal_data_is_found_and_masked(spark):
    df = spark.createDataFrame([r[:2] for r in PERSONAL], "doc_id long, text string").withColumn("email_found", F.lit(1))
    found = {r.doc_id: r for r in personal_data.find_personal_data(df).withColumn("spans", personal_data.span_digest(F.col("personal_data"))).collect()}
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(df).collect()}
    for key, text, want in PERSONAL:
        assert found[key].spans == ",".join(want)
        for span in reversed(want):
            kind, start, end = span.split(":")
            text = f"{text[: int(start)]}[{kind.upper()}]{text[int(end) :]}"
        assert masked[key] == text


def test_quality_counts(docs):
    for r in quality.clean_lines(docs).collect():
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = {w for w, n in Counter(windows).items() if n > 1}
        repeated = {i + k for i, w in enumerate(windows) if w in often for k in range(5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text)) and r.n_dup_lines == len(lines) - len(set(lines))
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words)) and not (r.base_failed and r.kept)


def test_failing_lines_go_and_clean_documents_stay(spark):
    good = "The town lies by a river that nobody has named so far.\nIt is old, and quiet in winter."
    texts = [good, f"{good}\nHome | About | News | Contact\nAll rights reserved.", "a | b | c | d | e | f | g | h | i | j | k | l\n" + good[:20], None]
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_chars int")
    assert sorted(map(tuple, quality.keep_clean(df).collect())) == [(0, good, len(good)), (1, good, len(good))]


def brute_fingerprint(text, width=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    shingles = [" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(prints: dict[int, int], radius: int) -> dict[int, int]:
    root = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= radius and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def test_near_duplicate_groups(docs, rows):
    prints = {r[0]: brute_fingerprint(r[1]) for r in rows}
    want = brute_components(prints, 3)
    got = simhash.group_near_duplicates(docs).collect()
    assert len(got) == len(rows)
    assert all(r.fingerprint % (1 << 64) == prints[r.doc_id] and r.component_id == want[r.doc_id] for r in got)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))


def test_links_within_crowded_buckets(spark, monkeypatch):
    """Hundreds of fingerprints a few bits apart, in chains, with a small limit for a bucket."""
    monkeypatch.setattr(simhash, "CROWDED", 4)
    base = 0x0123456789ABCDEF
    prints = {base ^ (1 << i) ^ (1 << j) for i in range(0, 60, 3) for j in range(0, 40, 5)} | {base, 0, 7, 0x3F}
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    got = {(r.a, r.b) for r in simhash.link_pairs(df, 3).collect()}
    assert got == {(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 3}


def test_masks_cover_every_triple():
    for level in range(3):
        masks = simhash.covering_masks(3, level)
        assert all(any(not m & (1 << a | 1 << b | 1 << c) for m in masks) for a in range(64) for b in range(a) for c in range(b))


def test_mix_meets_targets(docs, rows):
    mixed = mixing.mix(docs, lambda i: (3, 1, 2)[i % 3]).collect()
    assert len(mixed) == len(rows)
    words = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    sources = sorted({r[2] for r in rows if r[2]}) + [None]
    sizes = [sum(words(r[1]) for r in rows if r[2] == s) for s in sources]
    targets = dict(zip(sources, mixing.share_out(sizes, [(3, 1, 2)[i % 3] for i in range(len(sources))], 1.5 * sum(sizes), 2)))
    assert abs(sum(targets.values()) - 1.5 * sum(sizes)) < 1e-6 * sum(sizes)
    for source, size in zip(sources, sizes):
        own = [r for r in mixed if r.source == source]
        assert {r.source_size for r in own} == {size} and all(r.size == words(r.text) and 0 <= r.copies <= 2 for r in own)
        assert abs(own[0].target - targets[source]) < 1e-6
        sums = 1  # bit n is set if some choice of whole documents, each twice at most, has n words
        for r in own * 2:
            sums |= sums << r.size
        best = (sums & (2 << round(targets[source])) - 1).bit_length() - 1
        assert sum(r.size * r.copies for r in own) == best
    again = mixing.mix(docs.repartition(3), lambda i: (3, 1, 2)[i % 3]).select("doc_id", "copies")
    assert sorted(map(tuple, again.collect())) == sorted((r.doc_id, r.copies) for r in mixed)


def test_every_length_is_taken_alike():
    """Made-up sources of a thousand to a million words: no quarter of the lengths is taken much less than another."""
    import numpy as np

    rng = np.random.default_rng(2)
    for n in (1000, 10_000, 300_000):
        words = np.exp(rng.normal(5, 1.2, n)).astype(int) + 1
        lengths, counts = np.unique(words, return_counts=True)
        budget = int(0.4 * words.sum())
        take = mixing.fit_budget(lengths, counts, budget)
        assert (take * lengths).sum() == budget and (take <= counts).all()
        quarters = np.searchsorted(np.quantile(words, [0.25, 0.5, 0.75]), lengths)
        shares = [take[quarters == q].sum() / counts[quarters == q].sum() for q in range(4)]
        assert max(shares) - min(shares) < 0.06, shares


def test_near_duplicates_without_a_key(spark):
    """Invented texts: different ones under one key or none stay, copies go."""
    texts = ["the old town lies by a river", "nobody knows the name of the stone", "winter is quiet in the garden"]
    rows = [(None, texts[0]), (None, texts[1]), (5, texts[1]), (7, texts[2]), (7, texts[0]), (7, texts[2]), (None, None), (8, "")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").withColumn("row", F.lit(1)))
    assert kept.columns == ["doc_id", "text", "row"]
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == sorted([(5, texts[1]), (7, texts[2]), (7, texts[0]), (8, "")])


def test_subset_sum_is_the_best_one():
    import itertools

    import numpy as np

    lengths, counts = np.array([3, 7, 11, 20]), np.array([2, 3, 1, 2])
    sums = {sum(n * x for n, x in zip(take, lengths)) for take in itertools.product(*(range(c + 1) for c in counts))}
    for budget in range(0, 90, 7):
        take = mixing.subset_sum(lengths, counts, budget)
        assert (take <= counts).all() and (take * lengths).sum() == max(s for s in sums if s <= budget)


def test_empty_tables(empty):
    assert personal_data.find_personal_data(empty).count() == 0 and personal_data.mask_personal_data(empty).count() == 0
    assert quality.clean_lines(empty).count() == 0
    assert simhash.group_near_duplicates(empty).count() == 0 and simhash.drop_near_duplicates(empty).count() == 0
    assert mixing.mix(empty, lambda i: 1).count() == 0
