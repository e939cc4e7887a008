"""Log-probabilities of whole texts under a Katz backoff model of their own corpus.

Word sequences are counted over all texts that the model learns from. Seen
sequences get Good-Turing discounted shares, and what is left goes to unseen
ones in proportion to the next shorter sequence, with a weight per history that
makes each distribution sum to one.

The tables of counts and weights grow with the corpus, so no task holds them.
Texts are packed into blocks of bounded size. A block sends the keys of its
sequences to partitions of the key space, each once, and gets back the count or
weight of each in the same order. Both directions are stored tables.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from carewatch import session
from carewatch.llm import textblocks

ORDER = 2
# Counts above this are taken as they are, smaller ones are discounted.
MOST_DISCOUNTED = 5
BLOCK_BYTES = 8 << 20
PARTITION_KEYS = 1 << 21
HELD_OUT_FOLDS, HELD_OUT_FOLD = 7, 2

_NOT_SPACE = textblocks.byte_set(textblocks.WHITE_SPACE, inverted=True)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_START, _END = np.uint64(1), np.uint64(2)
_TEXTS = pa.schema([("doc_id", pa.int64()), ("learned", pa.bool_()), ("text", pa.large_string())])


def packed_blocks(docs: DataFrame, most: int = BLOCK_BYTES) -> DataFrame:
    """Rows of docs (doc_id, learned, text) in compressed blocks of about ``most`` bytes of text.

    Gives block, body, the size of its texts in bytes and the number of texts to learn from.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            for rows, block in textblocks.blocks(batch, "text", most):
                if held and size + block.size > most:
                    yield _packed(held, size)
                    held, size = [], 0
                text = _LOWER[block.data[:block.size]]
                lower = pa.LargeStringArray.from_buffers(block.rows, pa.py_buffer(block.offsets.astype(np.int64)), pa.py_buffer(text))
                held.append(pa.record_batch([rows.column("doc_id"), rows.column("learned"), lower], schema=_TEXTS))
                size += block.size
        if held:
            yield _packed(held, size)

    return docs.mapInArrow(pack, "body binary, size long, learned long").withColumn("block", F.monotonically_increasing_id())


def _packed(batches: list[pa.RecordBatch], size: int) -> pa.RecordBatch:
    body = pa.BufferOutputStream()
    texts = pa.Table.from_batches(batches).combine_chunks()
    with pa.ipc.new_stream(body, _TEXTS, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=6))) as stream:
        stream.write_table(texts)
    learned = pc.sum(texts.column("learned")).cast(pa.int64()).as_py()
    return pa.record_batch([pa.array([body.getvalue().to_pybytes()], pa.binary()), pa.array([size]), pa.array([learned])], ["body", "size", "learned"])


class Sequences:
    """The tokens of a block and, for each length, the keys of the sequences that end at them.

    Every text is a start mark, its words and an end. ``keys[k]`` holds the
    distinct keys of sequences of k + 1 tokens in ascending order, and
    ``at[k]`` the place of each token's own sequence among them. ``position``
    counts tokens from the start mark of their text.
    """

    def __init__(self, body: bytes, order: int):
        self.rows = pa.ipc.open_stream(body).read_all().combine_chunks()
        block = textblocks.from_array(self.rows.column("text").chunk(0))
        starts, lengths, words = textblocks.word_spans(block, _NOT_SPACE)
        texts = np.arange(block.rows)
        self.offsets = words + 2 * np.arange(block.rows + 1)
        tokens = np.full(self.offsets[-1], _END)
        tokens[np.arange(len(starts)) + 1 + 2 * np.repeat(texts, np.diff(words))] = textblocks.span_hashes(block.data, starts, lengths)
        tokens[self.offsets[:-1]] = _START
        self.position = np.arange(len(tokens)) - np.repeat(self.offsets[:-1], np.diff(self.offsets))
        learned = self.rows.column("learned").to_numpy().astype(bool)
        self.learned = np.repeat(learned, np.diff(self.offsets))
        self.keys, self.at = [], []
        ending = tokens
        for k in range(order):
            if k:
                ending = np.append(_START, textblocks.mix(ending[:-1] * _FACTOR + tokens[1:]))
            # Tokens too near to the start mark have no sequence of this length; their place is not used.
            keys, at = np.unique(ending, return_inverse=True)
            self.keys.append(keys)
            self.at.append(at)

    def has(self, k: int) -> np.ndarray:
        """Whether each token has k others, or the start mark and k - 1 others, before it. Start marks don't count."""
        return self.position >= max(k, 1)

    def text_sums(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.offsets[:-1]) if len(self.offsets) > 1 else np.zeros(0)


def _pack(values: np.ndarray) -> bytes:
    return pa.Codec("zstd").compress(values.tobytes(), asbytes=True)


def _unpack(column: pa.ChunkedArray, counts: np.ndarray, dtype: type) -> np.ndarray:
    """The packed values of all rows, end to end; ``counts`` is their number in each row."""
    codec, size = pa.Codec("zstd"), np.dtype(dtype).itemsize
    parts = [np.frombuffer(codec.decompress(v.as_buffer(), n * size), dtype) for v, n in zip(column, counts.tolist(), strict=True)]
    return np.concatenate(parts) if parts else np.zeros(0, dtype)


def _requests(block: int, k: int, keys: np.ndarray, values: list[np.ndarray], bits: int) -> list[tuple]:
    """Keys and what the block adds to each, packed by the first ``bits`` bits of the key."""
    ends = np.searchsorted(keys >> np.uint64(64 - bits), np.arange(1, (1 << bits) + 1, dtype=np.uint64))
    starts = np.append(0, ends[:-1])
    rows = []
    for part in np.flatnonzero(ends > starts).tolist():
        own = slice(starts[part], ends[part])
        # 48 bits below those of the partition tell the keys apart. The upper ones ascend, so their steps pack well.
        rest = keys[own] << np.uint64(bits)
        steps = np.diff((rest >> np.uint64(32)).astype(np.uint32), prepend=np.uint32(0))
        low = (rest >> np.uint64(16)).astype(np.uint16)
        rows.append((block, k, part, len(rest), _pack(steps), _pack(low), *(_pack(v[own]) for v in values)))
    return rows


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [f.split(" ") for f in schema.split(", ")]
    types = {"long": pa.int64(), "binary": pa.binary()}
    return pa.record_batch([pa.array(c, types[t]) for c, (_, t) in zip(zip(*rows, strict=True), fields, strict=True)], [n for n, _ in fields])


def _totals(table: pa.Table, values: dict[str, type]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Sums of values by key over all requests of a partition: each request's place among the distinct keys, and the sums."""
    counts = table.column("n").to_numpy()
    steps, low = _unpack(table.column("steps"), counts, np.uint32), _unpack(table.column("low"), counts, np.uint16)
    # Steps add up within each request, whose first one starts from 0.
    high = np.cumsum(steps, dtype=np.uint64)
    starts = np.cumsum(counts) - counts
    high -= np.repeat(high[starts] - steps[starts], counts)
    distinct, at = np.unique(high << np.uint64(16) | low, return_inverse=True)
    return at, [np.bincount(at, _unpack(table.column(name), counts, dtype), len(distinct)) for name, dtype in values.items()]


def _answers(table: pa.Table, values: np.ndarray) -> pa.Table:
    """One value for each key of each request, in the same order."""
    counts = table.column("n").to_numpy()
    ends = np.cumsum(counts)
    packed = [_pack(values[a:b]) for a, b in zip((ends - counts).tolist(), ends.tolist(), strict=True)]
    return table.select(["block", "length", "part", "n"]).append_column("found", pa.array(packed, pa.binary()))


@dataclass
class Discounts:
    """The share of each small count that sequences of one length keep, and what all of them lose."""

    kept: np.ndarray
    lost: float

    def of(self, counts: np.ndarray) -> np.ndarray:
        """Discounted counts."""
        return counts * self.kept[np.minimum(counts, MOST_DISCOUNTED + 1)]


def good_turing(with_count: list[int]) -> Discounts:
    """Katz's discounts from ``with_count[r - 1]``, the number of sequences seen r times.

    Where the counts are too sparse or uneven for the estimate to lie between 0
    and 1, half an occurrence is taken off instead.
    """
    most = MOST_DISCOUNTED
    n = [0, *with_count]
    kept = np.ones(most + 2)
    kept[0] = 0
    common = (most + 1) * n[most + 1] / n[1] if n[1] else 1.0
    for r in range(1, most + 1):
        share = ((r + 1) * n[r + 1] / (r * n[r]) - common) / (1 - common) if n[r] and common < 1 else 0.0
        kept[r] = share if 0 < share < 1 else (r - 0.5) / r
    return Discounts(kept, sum((1 - kept[r]) * r * n[r] for r in range(1, most + 1)))


_REQUEST = "block long, length long, part long, n long, steps binary, low binary"
COUNT_REQUESTS = f"{_REQUEST}, own binary"
WEIGHT_REQUESTS = f"{_REQUEST}, seen binary, shorter binary"
WEIGHTS = "block long, length long, part long, n long, found binary"
COUNTS = f"{WEIGHTS}, summary array<long>"


def _counts(blocks: DataFrame, order: int, bits: int) -> DataFrame:
    """Counts in the learned texts of every sequence of every block (COUNTS).

    The first row of a partition has its ``summary``: learned tokens, distinct
    sequences, and how many sequences were seen once, twice and so on.
    """
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, body in zip(batch.column("block").to_pylist(), batch.column("body"), strict=True):
                own = Sequences(body.as_buffer(), order)
                for k in range(order):
                    counted = own.learned & own.has(k)
                    n = np.bincount(own.at[k][counted], minlength=len(own.keys[k])).astype(np.int64)
                    yield _batch(_requests(block, k, own.keys[k], [n], bits), COUNT_REQUESTS)

    def answer(table: pa.Table) -> pa.Table:
        at, (totals,) = _totals(table, {"own": np.int64})
        totals = totals.astype(np.int64)
        seen = np.bincount(np.minimum(totals, MOST_DISCOUNTED + 2), minlength=MOST_DISCOUNTED + 3)
        summary = [int(totals.sum()), int(np.count_nonzero(totals)), *seen[1:MOST_DISCOUNTED + 2].tolist()]
        return _answers(table, totals[at]).append_column("summary", pa.array([summary] + [None] * (table.num_rows - 1), pa.list_(pa.int64())))

    return blocks.select("block", "body").mapInArrow(ask, COUNT_REQUESTS).groupBy("length", "part").applyInArrow(answer, COUNTS)


def _summaries(counts: DataFrame, order: int) -> list[list[int]]:
    """For each length: learned tokens, distinct sequences, and how many were seen once, twice and so on."""
    width = MOST_DISCOUNTED + 3
    sums = (counts.where(F.col("summary").isNotNull()).groupBy("length")
            .agg(*(F.sum(F.col("summary")[i]).alias(f"s{i}") for i in range(width))))
    by_length = {r["length"]: [r[f"s{i}"] for i in range(width)] for r in sums.collect()}
    return [by_length.get(k, [0] * width) for k in range(order)]


def _joined(answers: pa.Table, length: int, weights: bool = False) -> np.ndarray:
    """A block's counts or weights for one length, in the order of its keys."""
    rows = np.flatnonzero((answers.column("length").to_numpy() == length) & (answers.column("is_weight").to_numpy() == weights))
    own = answers.take(rows[np.argsort(answers.column("part").to_numpy()[rows])])
    return _unpack(own.column("found"), own.column("n").to_numpy(), np.float64 if weights else np.int64)


@dataclass
class Model:
    """The figures of the model that don't grow with the corpus."""

    discounts: list[Discounts]
    texts: int
    tokens: int
    distinct: int


class Shares:
    """Probabilities of a block's tokens, from its counts and, as far as known, weights."""

    def __init__(self, own: Sequences, model: Model, counts: pa.Table):
        self.own, self.model = own, model
        self.counts = [_joined(counts, k)[own.at[k]] for k in range(len(own.keys))]

    def seen(self, k: int) -> np.ndarray:
        """Discounted shares of sequences of k + 1 tokens among those with the same history; 0 if never seen."""
        before = np.where(self.own.position == 0, self.model.texts, self.counts[0]) if k == 1 else self.counts[k - 1]
        history = np.append(0, before[:-1])
        # A count of one is set aside for words never seen after the history, so that some share is always left.
        return np.where(self.own.has(k), self.model.discounts[k].of(self.counts[k]), 0) / (history + 1)

    def probabilities(self, longest: int, weights: pa.Table) -> np.ndarray:
        """Of each token after at most ``longest`` others: the discounted share or, if unseen, what is left for the shorter history."""
        if not longest:
            first = self.model.discounts[0]
            return np.where(self.counts[0] > 0, first.of(self.counts[0]), first.lost + 1) / (self.model.tokens + 1)
        shorter = self.probabilities(longest - 1, weights)
        weight = np.append(1.0, _joined(weights, longest, weights=True)[self.own.at[longest - 1]][:-1])
        seen = self.seen(longest)
        return np.where(self.own.has(longest), np.where(seen > 0, seen, weight * shorter), shorter)


def _weights(blocks: DataFrame, counts: DataFrame, known: DataFrame, model: Model, k: int, bits: int) -> DataFrame:
    """Backoff weights (WEIGHTS) of every history of k tokens in every block.

    A sequence that was seen c times adds a c-th of its share at each
    occurrence, so every distinct sequence counts once over all blocks.
    """
    def ask(key: tuple, texts: pa.Table, answers: pa.Table) -> pa.Table:
        own = Sequences(texts.column("body")[0].as_buffer(), len(model.discounts))
        shares = Shares(own, model, answers)
        ends = np.flatnonzero(own.learned & own.has(k))
        once = 1 / shares.counts[k][ends]
        history = own.at[k - 1][ends - 1]
        sums = [np.bincount(history, values[ends] * once, len(own.keys[k - 1])).astype(float)
                for values in (shares.seen(k), shares.probabilities(k - 1, answers))]
        return pa.Table.from_batches([_batch(_requests(key[0].as_py(), k, own.keys[k - 1], sums, bits), WEIGHT_REQUESTS)])

    def answer(table: pa.Table) -> pa.Table:
        at, (seen, shorter) = _totals(table, {"seen": np.float64, "shorter": np.float64})
        return _answers(table, ((1 - seen) / np.maximum(1 - shorter, 1e-12))[at])

    return (blocks.groupBy("block").cogroup(_by_block(counts, known)).applyInArrow(ask, WEIGHT_REQUESTS)
            .groupBy("part").applyInArrow(answer, WEIGHTS))


def _by_block(counts: DataFrame, weights: DataFrame) -> GroupedData:
    """What is known about the sequences of each block."""
    return counts.drop("summary").withColumn("is_weight", F.lit(False)).unionByName(weights.withColumn("is_weight", F.lit(True))).groupBy("block")


SCORES = "doc_id long, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def score(docs: DataFrame, learned: Column, order: int = ORDER, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Score every whole text of docs (doc_id, text), learning from the rows that ``learned`` selects.

    Gives doc_id, learned, n_tokens, n_known (tokens that the learned texts
    have), train_tokens (all tokens of the learned texts), base_score (log10
    probability with one added to each word's count) and score (log10
    probability by the model, with sequences of up to ``order`` tokens).

    Tokens are the text's words with A-Z lower-cased, then one end. Words that
    no learned text has share one probability. A null text is an empty one: only
    its end counts. Repeated rows are learned from and scored each, a null
    ``learned`` counts as false, null ids are kept, an empty table gives no
    rows, and other columns are not read. If nothing is learned, every token
    has probability 1 by the model, as there is only one outcome.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(learned, F.lit(False)).alias("learned"), "text")
    # Stored, so that blocks stay the same however often and wherever they are read.
    blocks = session.materialize(packed_blocks(rows, block_bytes), "blocks")
    size, texts = blocks.agg(F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.sum("learned"), F.lit(0))).first()
    # A token takes about six bytes.
    bits = max(1, math.ceil(math.log2(max(size / 6 / PARTITION_KEYS, 1))))
    blocks = blocks.select("block", "body")
    counts = session.materialize(_counts(blocks, order, bits), "counts")
    sums = _summaries(counts, order)
    model = Model([good_turing(s[2:]) for s in sums], texts, tokens=sums[0][0], distinct=sums[0][1])

    weights = counts.sparkSession.createDataFrame([], WEIGHTS)
    for k in range(1, order):
        weights = weights.unionByName(session.materialize(_weights(blocks, counts, weights, model, k, bits), "weights"))

    def scored(key: tuple, texts: pa.Table, answers: pa.Table) -> pa.Table:
        own = Sequences(texts.column("body")[0].as_buffer(), order)
        shares = Shares(own, model, answers)
        real = own.has(1)
        known = shares.counts[0]
        base = np.log10((known + 1) / (model.tokens + model.distinct + 1))
        found = np.log10(shares.probabilities(order - 1, answers))
        return pa.table({
            "doc_id": own.rows.column("doc_id"), "learned": own.rows.column("learned"),
            "n_tokens": own.text_sums(real.astype(np.int64)), "n_known": own.text_sums((real & (known > 0)).astype(np.int64)),
            "train_tokens": np.full(own.rows.num_rows, model.tokens, np.int64),
            "base_score": own.text_sums(np.where(real, base, 0.0)), "score": own.text_sums(np.where(real, found, 0.0))})

    return blocks.groupBy("block").cogroup(_by_block(counts, weights)).applyInArrow(scored, SCORES)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the whole documents table by a model of six of its seven parts."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_FOLDS == HELD_OUT_FOLD
    return score(spark.read.parquet(f"{folder}/documents.parquet"), ~held_out).select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
