"""A compact file format for token ids: static range asymmetric numeral coding.

Documents are laid out in order in frames of a few million tokens. A frame has one frequency
table, shared by its blocks. Each block holds whole documents and is coded by many interleaved
coders, so it can be decoded without its neighbours: the frame keeps, as checkpoints, where the
documents of each block begin, and a checksum of its ids. Frames are rows of Parquet files,
which Spark writes to and reads from any store.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vireo.llm.batches import slices
from vireo.llm.bpe import PATTERN
from vireo.llm.token_counts import byte_letters

SCALE = 20  # frequencies of a table add up to 2**SCALE
LOW = np.uint64(1 << 31)  # coder states stay from LOW up to LOW * 2**32
WORD = np.uint64(32)
MASK = np.uint64((1 << SCALE) - 1)
BLOCK_TOKENS, FRAME_TOKENS = 1 << 19, 1 << 22

FRAMES = T.StructType([
    T.StructField("part", T.IntegerType()), T.StructField("frame", T.IntegerType()),
    T.StructField("n_tokens", T.LongType()), T.StructField("table", T.BinaryType()),
    T.StructField("blocks", T.ArrayType(T.StructType([
        T.StructField("doc_ids", T.BinaryType()), T.StructField("lengths", T.BinaryType()),
        T.StructField("states", T.BinaryType()), T.StructField("words", T.BinaryType()),
        T.StructField("crc32", T.LongType())]))),
])


def frequencies(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids and their frequencies, scaled to add up to 2**SCALE and at least 1 each."""
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    counts = counts[symbols]
    if len(symbols) > 1 << SCALE:
        raise ValueError(f"a frame has more than {1 << SCALE} distinct ids")
    room = (1 << SCALE) - len(symbols)
    scaled = 1 + counts * room // counts.sum()
    scaled[np.argmax(scaled)] += (1 << SCALE) - scaled.sum()
    return symbols.astype("<u4"), scaled.astype("<u4")


def encode_block(slots: np.ndarray, freqs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code symbol numbers with interleaved coders; gives their states and the words to read back."""
    lanes = max(1, min(2048, len(slots) // 64))
    freqs = freqs.astype(np.uint64)
    starts = np.cumsum(freqs) - freqs
    states, words = np.full(lanes, LOW), []
    for at in range((len(slots) - 1) // lanes * lanes, -1, -lanes):
        own = slots[at : at + lanes]
        f, x = freqs[own], states[: len(own)]
        full = x >= f << np.uint64(63 - SCALE)
        words.append(x[full].astype("<u4"))
        x = np.where(full, x >> WORD, x)
        q = x // f
        states[: len(own)] = (q << np.uint64(SCALE)) + (x - q * f) + starts[own]
    return states, np.concatenate(words[::-1]) if words else np.empty(0, "<u4")


def decode_block(n: int, states: np.ndarray, words: np.ndarray, freqs: np.ndarray) -> np.ndarray:
    """The symbol numbers of a block of n."""
    freqs = freqs.astype(np.uint64)
    starts = np.cumsum(freqs) - freqs
    slot_of = np.repeat(np.arange(len(freqs), dtype=np.uint32), freqs.astype(np.int64))
    lanes, at, out = len(states), 0, np.empty(n, np.uint32)
    states = states.astype(np.uint64)
    for i in range(0, n, lanes):
        x = states[: min(lanes, n - i)]
        low = x & MASK
        own = slot_of[low]
        out[i : i + len(own)] = own
        x = freqs[own] * (x >> np.uint64(SCALE)) + low - starts[own]
        short = np.flatnonzero(x < LOW)
        x[short] = (x[short] << WORD) | words[at : at + len(short)]
        at += len(short)
        states[: len(own)] = x
    return out


def encode_frame(docs: list[tuple[int, np.ndarray]], part: int, frame: int) -> dict:
    """One row of the store from documents of a few million tokens."""
    ids = np.concatenate([i for _, i in docs])
    symbols, freqs = frequencies(ids)
    slot_of = np.zeros(int(symbols[-1]) + 1, np.int64)
    slot_of[symbols] = np.arange(len(symbols))
    blocks, first = [], 0
    ends = np.cumsum([len(i) for _, i in docs])
    while first < len(docs):
        begin = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, begin + BLOCK_TOKENS, "right")))
        own = ids[begin : ends[last - 1]]
        states, words = encode_block(slot_of[own], freqs)
        blocks.append({
            "doc_ids": np.array([d for d, _ in docs[first:last]], "<i8").tobytes(),
            "lengths": np.array([len(i) for _, i in docs[first:last]], "<u4").tobytes(),
            "states": states.astype("<u8").tobytes(), "words": words.tobytes(),
            "crc32": zlib.crc32(own.astype("<u4").tobytes()),
        })
        first = last
    table = zlib.compress(symbols.tobytes() + freqs.tobytes())
    return {"part": part, "frame": frame, "n_tokens": len(ids), "table": table, "blocks": blocks}


def decode_frame(row: dict) -> Iterator[tuple[int, int, np.ndarray]]:
    """Each document of a row: its id, the tokens before it in the frame, and its ids."""
    symbols, freqs = np.frombuffer(zlib.decompress(row["table"]), "<u4").reshape(2, -1)
    before = 0
    for block in row["blocks"]:
        lengths = np.frombuffer(block["lengths"], "<u4").astype(np.int64)
        slots = decode_block(int(lengths.sum()), np.frombuffer(block["states"], "<u8"), np.frombuffer(block["words"], "<u4"), freqs)
        ids = symbols[slots]
        if zlib.crc32(ids.tobytes()) != block["crc32"]:
            raise ValueError(f"frame {row['frame']} of part {row['part']} is damaged")
        for doc, own in zip(np.frombuffer(block["doc_ids"], "<i8").tolist(), np.split(ids, np.cumsum(lengths)[:-1])):
            yield doc, before, own
            before += len(own)


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> Callable[[str], np.ndarray]:
    """A function that gives the ids of a text by a byte-level BPE vocabulary file in JSON.

    The file is turned into ranks for the faster of two public libraries. That is possible if later
    merges make higher ids, as files in the usual order do. Special strings in a text become one id.
    """
    import tiktoken

    spec, letters = json.loads(vocabulary), byte_letters()
    ids = spec["model"]["vocab"]
    merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
    made = [ids[a + b] for a, b in merges]
    if made != sorted(made):
        raise ValueError("the vocabulary's ids are not in the order of its merges")
    special = {t["content"]: t["id"] for t in spec.get("added_tokens") or []}
    ranks = {bytes(letters[c] for c in token): i for token, i in ids.items() if token not in special}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
    return lambda text: library.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False)


def write_tokens(docs: DataFrame, vocabulary: str, end_id: int, path: str, key: str = "doc_id", text: str = "text") -> None:
    """Tokenise every text, append ``end_id``, and write the ids in ascending order of the key.

    A null or empty text has only the end id. Rows with a null key are refused; rows that repeat
    a key stay, next to each other.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # one vocabulary file

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(shared.value), TaskContext.get().partitionId()
        held, tokens, frame = [], 0, 0
        pack = lambda: pa.RecordBatch.from_pylist([encode_frame(held, part, frame)], schema=ARROW_FRAMES)
        for batch in batches:
            for rows in slices(batch, "text"):
                for doc, text in zip(rows.column("key").to_pylist(), rows.column("text").to_pylist()):
                    if doc is None:
                        raise ValueError(f"{key} is null in some row")
                    held.append((doc, np.append(encode(text or ""), np.uint32(end_id))))
                    tokens += len(held[-1][1])
                    if tokens >= FRAME_TOKENS:
                        yield pack()
                        held, tokens, frame = [], 0, frame + 1
        if held:
            yield pack()

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    rows.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(run, FRAMES).write.parquet(path)


_BLOCK = pa.struct([("doc_ids", pa.binary()), ("lengths", pa.binary()), ("states", pa.binary()), ("words", pa.binary()), ("crc32", pa.int64())])
ARROW_FRAMES = pa.schema([("part", pa.int32()), ("frame", pa.int32()), ("n_tokens", pa.int64()), ("table", pa.binary()), ("blocks", pa.list_(_BLOCK))])


def read_tokens(spark: SparkSession, path: str, ids: bool = True) -> DataFrame:
    """Decode a store, frame by frame: ``doc_id``, ``start`` (tokens of all documents before it),
    ``n_tokens``, ``ids_crc32`` and, if asked for, ``ids`` (binary, 32 bits each)."""
    frames = spark.read.schema(FRAMES).parquet(path)
    schema = T.StructType([
        T.StructField("part", T.IntegerType()), T.StructField("frame", T.IntegerType()),
        T.StructField("doc_id", T.LongType()), T.StructField("within", T.LongType()),
        T.StructField("n_tokens", T.LongType()), T.StructField("ids_crc32", T.LongType()),
        *([T.StructField("ids", T.BinaryType())] if ids else [])])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                found = [(row["part"], row["frame"], doc, before, len(own), zlib.crc32(own.tobytes()), *([own.tobytes()] if ids else []))
                         for doc, before, own in decode_frame(row)]
                kinds = [pa.int32(), pa.int32(), *[pa.int64()] * 4, pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], schema.names)

    # One row per file, then one per frame of a file: running sums without a window over all frames.
    files = frames.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    files = files.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("file_start"))
    in_file = Window.partitionBy("part").orderBy("frame")
    starts = frames.select("part", "frame", (F.sum("n_tokens").over(in_file) - F.col("n_tokens")).alias("frame_start"))
    starts = starts.join(files, "part").select("part", "frame", (F.col("file_start") + F.col("frame_start")).alias("base"))
    return (frames.mapInArrow(run, schema).join(starts, ["part", "frame"])
            .select("doc_id", (F.col("base") + F.col("within")).alias("start"), "n_tokens", "ids_crc32", *(["ids"] if ids else [])))
