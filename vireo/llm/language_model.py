"""A hierarchical Pitman-Yor language model over words, fitted and applied by Spark.

Every word that comes before another in training has a restaurant for the words that follow it;
the start of a text has one, too. New tables there are served by the restaurant of the last common
word before, which tells the language or subject of a text. Its tables send one customer each to
the parent restaurant that all share, whose own base is uniform over the vocabulary and one unknown
word. Seats are drawn by Gibbs sampling and averaged over the samples.

Words are dealt out over shards by their hash. Chunks of documents ask the shards for their
words, so word counts move packed, and no table of words ever has to fit in one place.
"""

from __future__ import annotations

import math
import uuid
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vireo.llm.batches import slices
from vireo.session import scratch_path

CHUNK_TOKENS = 1 << 22
SHARD_PAIRS = 3 << 19  # about so many words with their contexts in a shard
CONTEXTS = 8  # the most common words, which serve new tables; one more stands for none of them
SPREAD = 1000  # the followers of so many frequent words are dealt out over all shards
DISCOUNT, STRENGTH = 0.7, 10.0
BURN_IN, SAMPLES = 2, 3

CHUNKS = "chunk long, doc_ids binary, train binary, lengths binary, codes binary, words binary"


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents as numbers of the chunk's words, and the hashes of these words. The end of a text is a word, too."""
    chunk = TaskContext.get().partitionId() << 32
    codes = defaultdict()
    codes.default_factory = codes.__len__
    docs, n = [], 0

    def pack() -> pa.RecordBatch:
        ids, train, texts = zip(*docs)
        words = np.fromiter((xxhash.xxh64_intdigest(w) for w in codes), np.uint64, len(codes))
        row = [np.array(ids, "<i8"), np.array(train, np.uint8), np.array([len(t) for t in texts], "<u4"), np.concatenate(texts), words]
        return pa.RecordBatch.from_arrays([pa.array([chunk]), *(pa.array([x.tobytes()], pa.binary()) for x in row)],
                                          [c.split()[0] for c in CHUNKS.split(", ")])

    for batch in batches:
        for part in slices(batch, "text"):
            for doc, train, text in zip(*(part.column(c).to_pylist() for c in ("key", "train", "text"))):
                words = (text or "").encode("utf-8", "replace").lower().split()
                words.append(b"")
                docs.append((doc, train, np.fromiter(map(codes.__getitem__, words), np.uint32, len(words))))
                n += len(words)
                if n >= CHUNK_TOKENS:
                    yield pack()
                    docs, n, chunk = [], 0, chunk + 1
                    codes.clear()
    if docs:
        yield pack()


def give_back() -> None:
    """Return what Arrow keeps of the last group's memory before the next one is worked on."""
    pa.default_memory_pool().release_unused()


class Chunk:
    """The arrays of one chunk, and its distinct pairs of a word and a context."""

    def __init__(self, row: dict, common: np.ndarray | None = None):
        give_back()
        self.doc_ids = np.frombuffer(row["doc_ids"], "<i8")
        self.lengths = np.frombuffer(row["lengths"], "<u4").astype(np.int64)
        self.codes = np.frombuffer(row["codes"], np.uint32)
        self.words = np.frombuffer(row["words"], np.uint64)
        self.training = np.repeat(np.frombuffer(row["train"], np.uint8), self.lengths)
        if common is None:
            return
        place = np.zeros(len(self.words), np.uint8)
        for i, word in enumerate(common, 1):
            place[self.words == word] = i
        starts = np.repeat(np.cumsum(self.lengths) - self.lengths, self.lengths)
        at = np.arange(len(self.codes))
        last = np.maximum.accumulate(np.where(place[self.codes] > 0, at, -1))
        last = np.concatenate([[-1], last[:-1]])
        context = np.where(last >= starts, place[self.codes[last]], 0)
        pairs, self.pair_of = np.unique(self.codes.astype(np.int64) * (len(common) + 1) + context, return_inverse=True)
        self.pair_word, self.pair_context = self.words[pairs // (len(common) + 1)], (pairs % (len(common) + 1)).astype(np.uint8)
        self.pair_count = np.bincount(self.pair_of, self.training, len(pairs)).astype(np.uint32)

    def followers(self, frequent: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
        """Distinct pairs of a word and the one before it: both words, the pair of each token, and the pairs of each shard.

        The end of the text before stands before a first word.
        """
        pairs, pair_of = np.unique(np.roll(self.codes, 1).astype(np.int64) * len(self.words) + self.codes, return_inverse=True)
        before, word = self.words[pairs // len(self.words)], self.words[pairs % len(self.words)]
        key = before + np.where(np.isin(before, frequent), word, np.uint64(0))
        return before, word, pair_of, deal(key, shards)


def pack(values: np.ndarray) -> bytes:
    """The numbers compressed with their first bytes together, then their second bytes, and so on."""
    raw = values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return len(raw).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def unpack_all(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    """The numbers of each packed value of a column."""
    raw = (pa.decompress(x[8:], int.from_bytes(x[:8], "little"), "zstd", asbytes=True) for x in column.to_pylist())
    return [np.ascontiguousarray(np.frombuffer(x, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel() for x in raw]


def deal(keys: np.ndarray, shards: int) -> list[np.ndarray]:
    """Places of the keys of each shard."""
    shard = (keys >> np.uint64(20)) % np.uint64(shards)
    order = np.argsort(shard, kind="stable")
    return np.split(order, np.searchsorted(shard[order], np.arange(1, shards, dtype=np.uint64)))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def seat(customers: np.ndarray, new: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Tables of each word after its customers sat down one after another.

    ``new`` is the weight of a new table for the word; an occupied one has its customers less the
    discount. The first customer opens a table. Many customers sit down in groups that grow with
    the number already seated, during which the odds hardly change.
    """
    tables = np.minimum(customers, 1).astype(np.int64)
    open_, seated = np.flatnonzero(customers > 1), 1
    while len(open_):
        group = np.minimum(max(1, seated // 8), customers[open_] - seated)
        t = tables[open_]
        odds = new[open_] / (new[open_] + seated - DISCOUNT * t)
        tables[open_] = t + rng.binomial(group, odds)
        seated += max(1, seated // 8)
        open_ = open_[customers[open_] > seated]
    return tables


def sample_seats(word: np.ndarray, context: np.ndarray, count: np.ndarray, n_contexts: int, shards: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mean tables of each pair, and customers and tables of each word in the parent restaurant.

    ``word`` numbers the words of this shard from 0. A sweep seats the customers of every word anew,
    given the tables of all others. Words are spread over shards by hash, so the other shards are
    taken to hold as many tables as this one.
    """
    rng = np.random.default_rng(seed)
    n_words = int(word.max()) + 1 if len(word) else 0
    tables = np.minimum(count, 1).astype(np.int64)
    top = np.minimum(np.bincount(word, tables, n_words), 1).astype(np.int64)
    sums = [np.zeros(len(word)), np.zeros(n_words), np.zeros(n_words)]
    base = 1 / (shards * n_words + 1)
    for sweep in range(BURN_IN + SAMPLES):
        sent = np.bincount(word, tables, n_words)
        parent = (np.maximum(sent - DISCOUNT * top, 0) + (STRENGTH + DISCOUNT * shards * top.sum()) * base) / (STRENGTH + shards * sent.sum())
        held = np.bincount(context, tables, n_contexts) * shards
        tables = seat(count, (STRENGTH + DISCOUNT * held[context]) * parent[word], rng)
        sent = np.bincount(word, tables, n_words).astype(np.int64)
        top = seat(sent, np.full(n_words, (STRENGTH + DISCOUNT * shards * top.sum()) * base), rng)
        if sweep >= BURN_IN:
            for total, drawn in zip(sums, (tables, sent, top)):
                total += drawn / SAMPLES
    return sums[0], sums[1], sums[2]


def seat_followers(before: np.ndarray, count: np.ndarray, served: np.ndarray, spread: np.ndarray, seed: int) -> np.ndarray:
    """Mean tables of each pair in the restaurants of the words before.

    ``served`` is the probability of the pair's word at a new table, and ``spread`` the number of
    shards that hold a restaurant; the others are taken to have as many of its tables as this one.
    """
    rng = np.random.default_rng(seed)
    tables, mean = np.minimum(count, 1), np.zeros(len(count))
    for sweep in range(BURN_IN + SAMPLES):
        held = np.bincount(before, tables, len(spread)) * spread
        tables = seat(count, (STRENGTH + DISCOUNT * held[before]) * served, rng)
        if sweep >= BURN_IN:
            mean += tables / SAMPLES
    return mean


def score_texts(docs: DataFrame, train: str = "train", key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text with a model of the rows whose ``train`` is true.

    Gives the key, ``train``, ``n_tokens`` and ``n_known`` (those seen in training), ``train_tokens``,
    ``base_score`` (log10 probability by smoothed word frequencies) and ``score`` (by this model). A
    null text counts as empty: it has its end token only. Null in ``train`` counts as false.
    """
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "language-model")
    rows = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(train), F.lit(False)).alias("train"), F.col(text).alias("text"))
    # Bucketed by chunk, the tokens stay where they are when answers are brought to their chunks.
    table, buckets = f"language_model_{uuid.uuid4().hex}", int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows.where("key IS NOT NULL").mapInArrow(_chunks, CHUNKS).write.option("compression", "zstd").option("path", f"{path}/chunks") \
        .bucketBy(buckets, "chunk").saveAsTable(table)
    chunks = spark.table(table)

    def often(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Training words that make up a thousandth of their chunk or more, and the size of the chunk."""
        for chunk in map(Chunk, _rows(batches)):
            counts = np.bincount(chunk.codes, chunk.training, len(chunk.words)).astype(np.int64)
            top = np.flatnonzero(counts * 1000 > counts.sum())
            yield pa.RecordBatch.from_arrays([pa.array(chunk.words[top].view(np.int64)), pa.array(counts[top])], ["word", "n"])

    end = int(np.uint64(xxhash.xxh64_intdigest(b"")).view(np.int64))
    top = chunks.mapInArrow(often, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    top = [r.word for r in top.orderBy(F.desc("n"), "word").limit(SPREAD).collect()]
    common = np.array([w for w in top if w != end][:CONTEXTS], np.int64).view(np.uint64)
    frequent = np.sort(np.array(top, np.int64).view(np.uint64))
    shards = max(1, math.ceil(chunks.select(F.sum(F.length("words") / 8)).first()[0] or 0) * 2 // SHARD_PAIRS + 1)
    contexts = len(common) + 1

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            chunk = Chunk(row, common)
            for s, own in enumerate(deal(chunk.pair_word, shards)):
                if len(own):
                    packed = [pa.array([x[own].tobytes()], pa.binary()) for x in (chunk.pair_word, chunk.pair_context, chunk.pair_count)]
                    yield pa.RecordBatch.from_arrays([pa.array([s], pa.int32()), pa.array([row["chunk"]]), *packed], ["shard", "chunk", "words", "contexts", "counts"])

    state = "shard int, chunks array<long>, places array<binary>, word binary, context binary, count binary, tables binary, sent binary, top binary"

    def fit(table: pa.Table) -> pa.Table:
        give_back()
        table = table.sort_by("chunk")
        asked = [np.frombuffer(b"".join(table[c].to_pylist()), k) for c, k in (("words", np.uint64), ("contexts", np.uint8), ("counts", np.uint32))]
        words, word = np.unique(asked[0], return_inverse=True)
        pairs, place = np.unique(word * contexts + asked[1], return_inverse=True)
        word, context = pairs // contexts, pairs % contexts
        count = np.bincount(place, asked[2], len(pairs)).astype(np.int64)
        shard = table["shard"][0].as_py()
        tables, sent, top = sample_seats(word, context, count, contexts, shards, shard)
        ends = np.cumsum([len(c) for c in table["contexts"].to_pylist()])[:-1]
        places = [p.astype(np.uint32).tobytes() for p in np.split(place, ends)]
        values = [word.astype(np.uint32), context.astype(np.uint8), count.astype(np.uint32), tables.astype(np.float32), sent.astype(np.float32), top.astype(np.float32)]
        return pa.Table.from_arrays([pa.array([shard], pa.int32()), pa.array([table["chunk"].to_pylist()]), pa.array([places], pa.list_(pa.binary())),
                                     *(pa.array([v.tobytes()], pa.binary()) for v in values)], [c.split()[0] for c in state.split(", ")])

    chunks.mapInArrow(ask, "shard int, chunk long, words binary, contexts binary, counts binary") \
        .groupBy("shard").applyInArrow(fit, state).write.option("compression", "zstd").parquet(f"{path}/shards")
    fitted = spark.read.schema(state).parquet(f"{path}/shards")

    def unpack(row: dict) -> list[np.ndarray]:
        kinds = (np.uint32, np.uint8, np.uint32, np.float32, np.float32, np.float32)
        return [np.frombuffer(row[c], k).astype(np.float64 if k != np.uint8 and c != "word" else np.int64) for c, k in zip(("word", "context", "count", "tables", "sent", "top"), kinds)]

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Customers and tables of each context; as context -1 those of the parent, and known words."""
        for row in _rows(batches):
            word, context, count, tables, sent, top = unpack(row)
            known = np.count_nonzero(np.bincount(word, count))
            yield pa.RecordBatch.from_arrays([pa.array([-1, *range(contexts)], pa.int32()), pa.array([sent.sum(), *np.bincount(context, count, contexts)]),
                                              pa.array([top.sum(), *np.bincount(context, tables, contexts)]), pa.array([known, *[0] * contexts], pa.int64())], ["context", "customers", "tables", "known"])

    sums = {r.context: r for r in fitted.mapInArrow(totals, "context int, customers double, tables double, known long")
            .groupBy("context").agg(*(F.sum(c).alias(c) for c in ("customers", "tables", "known"))).collect()}  # one row per context
    empty = lambda name: np.array([getattr(sums[c], name) if sums else 0.0 for c in range(-1, contexts)])
    customers, tables_of = empty("customers"), empty("tables")
    known_words, tokens = int(sums[-1].known) if sums else 0, int(customers[1:].sum())

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each pair that a chunk asked for: its log10 probability and the count of its word."""
        for row in _rows(batches):
            word, context, count, tables, sent, top = unpack(row)
            parent = (np.maximum(sent - DISCOUNT * top, 0) + (STRENGTH + DISCOUNT * tables_of[0]) / (known_words + 1)) / (STRENGTH + customers[0])
            mass = (STRENGTH + DISCOUNT * tables_of[1:][context]) / (STRENGTH + customers[1:][context])
            score = np.log10(np.maximum(count - DISCOUNT * tables, 0) / (STRENGTH + customers[1:][context]) + mass * parent[word]).astype(np.float32)
            seen = np.bincount(word, count)[word].astype(np.uint32)
            for chunk, place in zip(row["chunks"], row["places"]):
                own = np.frombuffer(place, np.uint32)
                yield pa.RecordBatch.from_arrays([pa.array([chunk]), pa.array([row["shard"]], pa.int32()), *(pa.array([x[own].tobytes()], pa.binary()) for x in (score, seen))], ["chunk", "shard", "scores", "seen"])

    reply = "chunk long, shard int, scores binary, seen binary"
    fitted.mapInArrow(answer, reply).write.option("compression", "zstd").parquet(f"{path}/answers")
    answers = spark.read.schema(reply).parquet(f"{path}/answers")
    pair_shards = int(chunks.select(F.sum(F.length("codes") / 4)).first()[0] or 0) // SHARD_PAIRS + 1

    def served(chunk: Chunk, table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """For each pair of a word and a common context: its log10 probability and the count of its word."""
        table, order = table.sort_by("shard"), np.concatenate(deal(chunk.pair_word, shards))
        score, seen = np.empty(len(order), np.float32), np.empty(len(order), np.uint32)
        score[order] = np.frombuffer(b"".join(table["scores"].to_pylist()), np.float32)
        seen[order] = np.frombuffer(b"".join(table["seen"].to_pylist()), np.uint32)
        return score, seen

    def ask_followers(left: pa.Table, right: pa.Table) -> pa.Table:
        row = left.to_pylist()[0]
        chunk = Chunk(row, common)
        score = served(chunk, right)[0][chunk.pair_of]
        before, word, pair_of, parts = chunk.followers(frequent, pair_shards)
        count = np.bincount(pair_of, chunk.training, len(word)).astype(np.uint32)
        score = (np.bincount(pair_of, score, len(word)) / np.bincount(pair_of, minlength=len(word))).astype(np.float16)
        lines = []
        for s, own in enumerate(parts):
            if len(own):
                names, places = np.unique(word[own], return_inverse=True)
                lines.append((s, row["chunk"], *map(pack, (before[own], names, places.astype(np.uint32), count[own], score[own]))))
        return pa.Table.from_arrays([pa.array(x, k) for x, k in zip(zip(*lines), (pa.int32(), pa.int64(), *[pa.binary()] * 5))],
                                    ["shard", "chunk", "before", "names", "words", "counts", "scores"])

    seats = "shard int, chunks array<long>, places array<binary>, pair_before binary, held binary, customers binary, tables binary, frequent binary"

    def fit_followers(table: pa.Table) -> pa.Table:
        give_back()
        table = table.sort_by("chunk")
        counts = unpack_all(table["counts"], np.uint32)
        names, before = np.unique(np.concatenate(unpack_all(table["before"], np.uint64)), return_inverse=True)
        words, word = np.unique(np.concatenate([n[w] for n, w in zip(unpack_all(table["names"], np.uint64), unpack_all(table["words"], np.uint32))]), return_inverse=True)
        pairs, place = np.unique(before * len(words) + word, return_inverse=True)
        before, count = pairs // len(words), np.bincount(place, np.concatenate(counts), len(pairs)).astype(np.int64)
        score = np.bincount(place, np.concatenate(unpack_all(table["scores"], np.float16)), len(pairs)) / np.bincount(place, minlength=len(pairs))
        among = np.where(np.isin(names, frequent), np.searchsorted(frequent, names), -1)
        shard = table["shard"][0].as_py()
        tables = seat_followers(before, count, 10 ** score, np.where(among >= 0, pair_shards, 1), shard)
        ends = np.cumsum([len(c) for c in counts])[:-1]
        places = [p.astype(np.uint32).tobytes() for p in np.split(place, ends)]
        values = [before.astype(np.uint32), np.maximum(count - DISCOUNT * tables, 0).astype(np.float32), np.bincount(before, count, len(names)), np.bincount(before, tables, len(names)), among.astype(np.int32)]
        return pa.Table.from_arrays([pa.array([shard], pa.int32()), pa.array([table["chunk"].to_pylist()]), pa.array([places], pa.list_(pa.binary())),
                                     *(pa.array([v.tobytes()], pa.binary()) for v in values)], [c.split()[0] for c in seats.split(", ")])

    chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")) \
        .applyInArrow(ask_followers, "shard int, chunk long, before binary, names binary, words binary, counts binary, scores binary") \
        .groupBy("shard").applyInArrow(fit_followers, seats).write.option("compression", "zstd").parquet(f"{path}/followers")
    seated = spark.read.schema(seats).parquet(f"{path}/followers")

    def restaurants(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return np.frombuffer(row["customers"]).copy(), np.frombuffer(row["tables"]).copy(), np.frombuffer(row["frequent"], np.int32)

    def spread_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            held, tables, among = restaurants(row)
            own = among >= 0
            yield pa.RecordBatch.from_arrays([pa.array(among[own]), pa.array(held[own]), pa.array(tables[own])], ["frequent", "customers", "tables"])

    whole = np.zeros((2, len(frequent)))
    for r in seated.select("customers", "tables", "frequent").mapInArrow(spread_totals, "frequent int, customers double, tables double") \
            .groupBy("frequent").agg(F.sum("customers").alias("customers"), F.sum("tables").alias("tables")).collect():
        whole[:, r.frequent] = r.customers, r.tables

    def answer_followers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each pair that a chunk asked for: the probability of an occupied table with its word, and that of a new table."""
        for row in _rows(batches):
            guests, tables, among = restaurants(row)
            own = among >= 0
            guests[own], tables[own] = whole[:, among[own]]
            before = np.frombuffer(row["pair_before"], np.uint32)
            occupied = (np.frombuffer(row["held"], np.float32) / (STRENGTH + guests[before])).astype(np.float32)
            new = ((STRENGTH + DISCOUNT * tables) / (STRENGTH + guests)).astype(np.float32)[before]
            for chunk, place in zip(row["chunks"], row["places"]):
                own = np.frombuffer(place, np.uint32)
                yield pa.RecordBatch.from_arrays([pa.array([chunk]), pa.array([row["shard"]], pa.int32()), *(pa.array([pack(x[own])], pa.binary()) for x in (occupied, new))], ["chunk", "shard", "occupied", "new"])

    def finish(left: pa.Table, right: pa.Table) -> pa.Table:
        row = left.to_pylist()[0]
        chunk = Chunk(row, common)
        pair_score, pair_seen = served(chunk, right.filter(pc.is_valid(right["scores"])))
        pair_base = np.log10((pair_seen + 0.1) / (tokens + 0.1 * (known_words + 1)))
        starts = np.cumsum(chunk.lengths) - chunk.lengths
        total = lambda x: np.add.reduceat(x, starts)
        known, base = total((pair_seen > 0).astype(np.int64)[chunk.pair_of]), total(pair_base[chunk.pair_of])
        probability = (10 ** pair_score.astype(np.float64))[chunk.pair_of]
        _, _, pair_of, parts = chunk.followers(frequent, pair_shards)
        order, right = np.concatenate(parts), right.filter(pc.is_valid(right["new"])).sort_by("shard")
        for column, join in (("new", np.multiply), ("occupied", np.add)):
            value = np.empty(len(order), np.float32)
            value[order] = np.concatenate(unpack_all(right[column], np.float32))
            join(probability, value[pair_of], out=probability)
        return pa.Table.from_arrays([pa.array(chunk.doc_ids), pa.array(np.frombuffer(row["train"], np.uint8).astype(bool)), pa.array(chunk.lengths),
                                     pa.array(known), pa.array(base), pa.array(total(np.log10(probability)))],
                                    ["key", "train", "n_tokens", "n_known", "base_score", "score"])

    answers = answers.unionByName(seated.mapInArrow(answer_followers, "chunk long, shard int, occupied binary, new binary"), allowMissingColumns=True)
    scored = chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        finish, "key long, train boolean, n_tokens long, n_known long, base_score double, score double")
    scored.write.parquet(f"{path}/scores")
    spark.sql(f"DROP TABLE {table}")  # its files stay in the scratch folder
    return spark.read.schema(scored.schema).parquet(f"{path}/scores").select(
        F.col("key").alias(key), "train", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
