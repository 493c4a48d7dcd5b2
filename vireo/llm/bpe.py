"""Byte-level BPE encoding and decoding with a rank file.

Each distinct word is a byte array whose neighbours are merged by rank, lowest first, as read
from a literal rank map; texts are then put together from the words' ids. Decoding
concatenates the binary pieces that the ids stand for.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from vireo.llm.batches import add_text_columns
from vireo.llm.chunks import ChunkMemo

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NONE = 1 << 60
# Beyond this many bytes a heap finds the next merge; below it a scan is faster.
LONG_PIECE = 200


def read_ranks(path: str) -> dict[bytes, int]:
    """The rank map of a ``.tiktoken`` file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in (line.split() for line in lines if line.strip())}


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one piece: merge the neighbours of lowest rank, leftmost first, until none is left."""
    if piece in ranks:
        return [ranks[piece]]
    if len(piece) > LONG_PIECE:
        return _merge_long(piece, ranks)
    parts = [piece[i : i + 1] for i in range(len(piece))]
    pairs = [ranks.get(piece[i : i + 2], NONE) for i in range(len(piece) - 1)]
    while pairs and (low := min(pairs)) < NONE:
        i = pairs.index(low)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
        del pairs[i]
        if i:
            pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], NONE)
        if i < len(pairs):
            pairs[i] = ranks.get(parts[i] + parts[i + 1], NONE)
    return [ranks[p] for p in parts]


def _merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same merges in n log n steps. ``ends[i]`` is the end of the part that starts at i, or 0."""
    n = len(piece)
    ends, before = list(range(1, n + 1)), list(range(-1, n))
    heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(piece[i : i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, end = heapq.heappop(heap)
        middle = ends[i]
        if not middle or middle >= end or ends[middle] != end:
            continue  # one of the two parts has been merged meanwhile
        ends[i], ends[middle] = end, 0
        if end < n:
            before[end] = i
            if (r := ranks.get(piece[i : ends[end]])) is not None:
                heapq.heappush(heap, (r, i, ends[end]))
        if i and (r := ranks.get(piece[before[i] : end])) is not None:
            heapq.heappush(heap, (r, before[i], end))
    out, i = [], 0
    while i < n:
        out.append(ranks[piece[i : ends[i]]])
        i = ends[i]
    return out


@lru_cache(maxsize=4)
def _memo(vocabulary: frozenset) -> ChunkMemo[bytes]:
    """One memo for all tasks of a Python worker that use the same vocabulary."""
    ranks, split = dict(vocabulary), regex.compile(PATTERN).findall

    def encode(chunks: list[str]) -> list[bytes]:
        return [array("I", [i for p in split(c) for i in merge_bytes(p.encode("utf-8", "replace"), ranks)]).tobytes()
                for c in chunks]

    return ChunkMemo(encode)


def encode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text") -> DataFrame:
    """Add ``token_ids`` (binary: little-endian unsigned 32-bit ids) and ``n_tokens``.

    Every match of the split pattern is encoded by itself, without special tokens. A null or
    empty text has no ids. Columns of the same names are replaced.
    """
    words = docs.sparkSession.sparkContext.broadcast(list(ranks.items()))  # bounded by the vocabulary

    def start():
        memo = _memo(frozenset(words.value))

        def compute(texts: list) -> list[pa.Array]:
            ids = [b"".join(v) for v in memo.values([t or "" for t in texts])]
            return [pa.array(ids, pa.binary()), pa.array([len(i) // 4 for i in ids], pa.int64())]

        return compute

    return add_text_columns(docs, text, T.StructType([
        T.StructField("token_ids", T.BinaryType()), T.StructField("n_tokens", T.LongType())]), start)


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``: the binary pieces of the ids, concatenated. Null ids give no bytes."""
    words = encoded.sparkSession.sparkContext.broadcast(list(ranks.items()))

    def start():
        pieces = {i: p for p, i in words.value}

        def compute(rows: list) -> list[pa.Array]:
            return [pa.array([b"".join([pieces[i] for i in array("I", r or b"")]) for r in rows], pa.binary())]

        return compute

    return add_text_columns(encoded, ids, T.StructType([T.StructField("decoded", T.BinaryType())]), start)
