"""Encoding, prefix counts and the token store against the public tokenizer libraries."""

import base64
import os
import struct
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from vireo.llm import bpe, token_counts, token_store
from vireo.llm.queries import RANKS, VOCABULARY, tokenizer_file
from vireo.session import scratch_path


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_file(VOCABULARY))


def ids_of(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_ids_equal_the_library_and_decode_to_the_text(docs, rows):
    ranks = bpe.read_ranks(tokenizer_file(RANKS))
    with open(os.path.join(os.environ["TOKENIZER_DIR"], RANKS), "rb") as lines:
        own = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=own, special_tokens={})
    got = bpe.decode(bpe.encode(docs, ranks), ranks).collect()
    assert len(got) == len(rows)
    for r in got:
        want = library.encode_ordinary(r.text or "")
        assert list(struct.unpack(f"<{len(r.token_ids) // 4}I", r.token_ids)) == want and r.n_tokens == len(want)
        assert r.decoded == (r.text or "").encode()


def test_counts_equal_the_library(docs, library):
    counted = token_counts.count_tokens(docs, token_counts.read_vocabulary(tokenizer_file(VOCABULARY))).drop("score")
    asked = token_counts.tokens_within(token_counts.characters_within(token_counts.characters_within(counted, 20), 0, "none"), 30)
    for r in asked.collect():
        text = r.text or ""
        assert r.n_tokens == len(ids_of(library, text)) and r.n_bytes == len(text.encode())
        assert len(ids_of(library, text[: r.fit_chars])) <= 20 and r.none == 0
        assert r.fit_chars == len(text) or len(ids_of(library, text[: r.fit_chars + 1])) > 20
        assert r.first_tokens == len(ids_of(library, text[:30]))


def test_stored_counts_equal_the_library_at_every_prefix(spark, library):
    """Invented texts whose chunks end in white space, marks, contractions and special strings."""
    texts = ["It's  the\n\n end, we'll\t see <|endoftext|> x", "<|endoftext|>" * 12 + "<|endo", "é漢😀 ½ a  b   ", "", "\n \n a"]
    counted = token_counts.count_tokens(spark.createDataFrame([(t,) for t in texts], "text string"), token_counts.read_vocabulary(tokenizer_file(VOCABULARY)))
    for r in counted.collect():
        assert token_counts.unpack(r.prefix_counts).tolist() == [len(ids_of(library, r.text[:i])) for i in range(len(r.text) + 1)]


def test_stored_counts_keep_large_changes():
    for changes in ([], [1, 0, -3], [1, 200, -199]):
        stored = token_counts.pack(np.array(changes, np.int32))
        assert token_counts.unpack(stored).tolist() == [0, *np.cumsum(changes, dtype=int)]


def test_every_prefix_is_counted_exactly(rows, library):
    counter = token_counts.PrefixCounter(token_counts.read_vocabulary(tokenizer_file(VOCABULARY)))
    for text in [t[:150] for _, t, *_ in rows[-11:] if t] + ["we'll  'll\n\n x!<|endoftext|> 'ree", "unbelievably"]:
        assert counter.prefixes(text) == [len(ids_of(library, text[:i])) for i in range(len(text) + 1)]


def test_store_returns_every_id_in_key_order(spark, docs, rows, library, monkeypatch):
    path = scratch_path(spark, "token-store")
    token_store.write_tokens(docs, token_counts.read_vocabulary(tokenizer_file(VOCABULARY)), 2, path)
    got = token_store.read_tokens(spark, path).orderBy("start").collect()
    start = 0
    for r, (key, text, *_) in zip(got, sorted(rows, key=lambda r: r[0]), strict=True):
        want = np.array([*ids_of(library, text), 2], "<u4").tobytes()
        assert (r.doc_id, r.start, r.n_tokens, r.ids_crc32) == (key, start, len(want) // 4, zlib.crc32(want)) and r.ids == want
        start += r.n_tokens


def test_blocks_decode_alone_and_damage_is_found():
    rng = np.random.default_rng(1)
    texts = [(i, np.minimum(rng.geometric(0.01, n), 5000).astype("<u4")) for i, n in enumerate([1, 700_000, 3, 200_000, 1])]
    row = token_store.encode_frame(texts, 0, 0)
    assert len(row["blocks"]) > 1
    assert all(a == b and (x == y).all() for (a, x), (b, _, y) in zip(texts, token_store.decode_frame(row), strict=True))
    row["blocks"][1]["words"] = row["blocks"][1]["words"][:-4] + b"\0\0\0\1"
    with pytest.raises(ValueError):
        list(token_store.decode_frame(row))


def test_empty_tables(spark, empty):
    ranks, vocabulary = bpe.read_ranks(tokenizer_file(RANKS)), token_counts.read_vocabulary(tokenizer_file(VOCABULARY))
    assert bpe.decode(bpe.encode(empty, ranks), ranks).count() == 0
    assert token_counts.characters_within(token_counts.count_tokens(empty, vocabulary), 5).count() == 0
    path = scratch_path(spark, "token-store")
    token_store.write_tokens(empty, vocabulary, 2, path)
    assert token_store.read_tokens(spark, path).count() == 0
