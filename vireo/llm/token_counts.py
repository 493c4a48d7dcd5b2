"""Exact token counts at every prefix of a text, for a byte-level BPE vocabulary file.

A sequence of BPE tokens is the encoding of its bytes exactly if each pair of neighbours is
the encoding of theirs. So the last token at each prefix of a piece is the one suffix that
fits the last token before it, and its count is one more than the count there. One pass
over a piece thus gives the count at every prefix. These counts are stored with each text, and
questions about truncation or token budgets are answered from them without encoding again.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Callable
from functools import lru_cache
from itertools import accumulate, islice
from operator import sub

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from vireo.llm.batches import add_text_columns
from vireo.llm.bpe import NONE, PATTERN
from vireo.llm.chunks import ChunkMemo

CONTRACTIONS = {"'re", "'ve", "'ll"}
WHITE = regex.compile(r"\s+")


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file.

    Printable Latin-1 characters stand for themselves; the other bytes, in order, take the
    characters from 256 on.
    """
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class PrefixCounter:
    """Token counts of chunks of text at each of their prefixes."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        letters = byte_letters()
        raw = lambda token: bytes(letters[c] for c in token)
        added = spec.get("added_tokens") or []
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"] for t in added):
            raise ValueError("added tokens that take in white space or need word ends are not supported")
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in added)) if added else None
        special = {t["content"] for t in added}
        self.tokens = [raw(t) for t in spec["model"]["vocab"] if t not in special]
        self.endings = ahocorasick.Automaton()  # gives the tokens that end at each byte, longest first
        for i, token in enumerate(self.tokens):
            self.endings.add_word(token.decode("latin-1"), (i, len(token)))
        self.endings.make_automaton()
        merges = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.ranks = {(raw(a), raw(b)): i for i, (a, b) in enumerate(merges)}
        self.fits: dict[int, bool] = {}  # by the ids of two tokens, the left one times 2 ** 32
        self.known: dict[str, array] = {}  # counts by character of pieces met before
        self.split = regex.compile(PATTERN)
        self.memo = ChunkMemo(lambda chunks: [self.changes(c) for c in chunks])

    def _fit(self, left: int, right: int) -> bool:
        """Whether the two tokens are the encoding of their joined bytes."""
        if len(self.fits) > 2_000_000:
            self.fits.clear()
        word = self.tokens[left] + self.tokens[right]
        parts = [word[i : i + 1] for i in range(len(word))]
        ranks = [self.ranks.get(p, NONE) for p in zip(parts, parts[1:])]
        edge, fit = len(self.tokens[left]), True  # the right token begins at parts[edge]
        while fit and ranks and (low := min(ranks)) != NONE:
            i = ranks.index(low)
            fit = i != edge - 1  # no merge may cross the edge
            edge -= i < edge
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            for j in range(max(0, i - 1), min(i + 1, len(ranks))):
                ranks[j] = self.ranks.get((parts[j], parts[j + 1]), NONE)
        self.fits[left << 32 | right] = fit = fit and edge == 1 and len(parts) == 2
        return fit

    def piece(self, data: bytes) -> list[int]:
        """Token counts of the first 0, 1, 2, ... bytes of one piece."""
        counts, last, done, fits = [0], [-1], 0, self.fits
        for at, (token, size) in self.endings.iter(data.decode("latin-1")):
            if at < done:
                continue  # a longer token fits here
            start = at + 1 - size
            if start:
                fit = fits.get(last[start] << 32 | token)
                if not (self._fit(last[start], token) if fit is None else fit):
                    continue
            counts.append(counts[start] + 1)
            last.append(token)
            done = at + 1
        return counts

    def changes(self, chunk: str) -> bytes:
        """By how much each character changes the token count, as 32-bit integers."""
        counts = self.prefixes(chunk)
        return array("i", map(sub, islice(counts, 1, None), counts)).tobytes()

    def prefixes(self, chunk: str) -> list[int]:
        """Token counts of the first 0, 1, 2, ... characters, each as if the text ended there.

        A special string counts as one token once it is complete.
        """
        if not self.special or not self.special.search(chunk):
            return self._plain_prefixes(chunk)
        counts, start = [0], 0
        for found in self.special.finditer(chunk):
            head, name, before = chunk[start : found.start()], found.group(), counts[-1]
            own = self._plain_prefixes(head)
            own += [self._plain_prefixes(head + name[:i])[-1] for i in range(1, len(name))] + [own[-1] + 1]
            counts += [before + n for n in own[1:]]
            start = found.end()
        before = counts.pop()
        return counts + [before + n for n in self._plain_prefixes(chunk[start:])]

    def _plain_prefixes(self, chunk: str) -> list[int]:
        pieces = self.split.findall(chunk)
        if len(pieces) == 1 and chunk not in CONTRACTIONS:
            return [0, *self._by_character(chunk)]
        counts, before, at, total = [0] * (len(chunk) + 1), {}, 0, 0
        for piece in pieces:
            before[at] = total
            own = self._by_character(piece)
            counts[at + 1 : at + len(piece) + 1] = [total + n for n in own]
            if piece in CONTRACTIONS:  # cut after its first letter, it is two pieces
                counts[at + 2] = total + own[0] + self.piece(piece[1].encode())[-1]
            at += len(piece)
            total += own[-1]
        for run in WHITE.finditer(chunk) if WHITE.search(chunk, 1) else ():  # cut in or after white space, all of it is one piece
            own = self._by_character(run.group())
            counts[run.start() + 1 : run.end() + 1] = [before[run.start()] + n for n in own]
        return counts

    def _by_character(self, piece: str) -> array:
        if (own := self.known.get(piece)) is None:
            if len(self.known) > 300_000:
                self.known.clear()
            own = self.piece(piece.encode("utf-8", "replace"))[1:]
            if not piece.isascii():
                own = [own[end - 1] for end in accumulate(len(c.encode("utf-8", "replace")) for c in piece)]
            self.known[piece] = own = array("i", own)
        return own


def pack(changes: np.ndarray) -> bytes:
    """Changes of the count by character: the bytes of each number (1 or 4), then the numbers."""
    size = 4 if changes.size and (changes.min() < -128 or changes.max() > 127) else 1
    return bytes([size]) + changes.astype(f"<i{size}").tobytes()


def unpack(stored: bytes) -> np.ndarray:
    """Token counts of the first 0, 1, 2, ... characters."""
    return np.cumsum(np.frombuffer(b"\0" * stored[0] + stored[1:], f"<i{stored[0]}"), dtype=np.int64)


@lru_cache(maxsize=2)
def prefix_counter(vocabulary: str) -> PrefixCounter:
    """One counter, with what it has learned of the words, for all tasks of a Python worker."""
    return PrefixCounter(vocabulary)


def read_vocabulary(path: str) -> str:
    """The text of a byte-level BPE vocabulary file in JSON."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def count_tokens(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``prefix_counts``, the packed token counts at every prefix.

    The last takes about one byte for each character. Special strings within a text count as one
    token. A null text counts as empty. Columns of the same names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # one vocabulary file

    def start():
        counter = prefix_counter(shared.value)

        def compute(rows: list) -> list[pa.Array]:
            texts = [t or "" for t in rows]
            changes = [np.frombuffer(b"".join(parts), np.int32) for parts in counter.memo.values(texts)]
            return [pa.array([len(t.encode("utf-8", "replace")) for t in texts], pa.int64()),
                    pa.array([int(c.sum()) for c in changes], pa.int64()), pa.array(map(pack, changes), pa.binary())]

        return compute

    return add_text_columns(docs, text, T.StructType([
        T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType()), T.StructField("prefix_counts", T.BinaryType())]), start)


def _answer(counted: DataFrame, name: str, ask: Callable[[np.ndarray], int]) -> DataFrame:
    compute = lambda stored: [pa.array([None if s is None else int(ask(unpack(s))) for s in stored], pa.int64())]
    return add_text_columns(counted, "prefix_counts", T.StructType([T.StructField(name, T.LongType())]), lambda: compute)


def characters_within(counted: DataFrame, limit: int, name: str = "fit_chars") -> DataFrame:
    """Add how many characters may stay for a text to have ``limit`` tokens at most, from its stored counts."""
    return _answer(counted, name, lambda counts: np.flatnonzero(counts <= limit)[-1])


def tokens_within(counted: DataFrame, characters: int, name: str = "first_tokens") -> DataFrame:
    """Add how many tokens the first ``characters`` of each text have, from its stored counts."""
    return _answer(counted, name, lambda counts: counts[min(characters, len(counts) - 1)])
