"""Packing tokenized documents into sequences of a fixed length.

The plan is made from the histogram of piece lengths, which has at most as
many rows as a sequence has tokens, however large the corpus is. Best-fit
decreasing runs over counts: all pieces of one length are placed together, and
the plan names ranges of ranks within a length. The pieces are then numbered
within their length and take the planned places by a join.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carewatch import session
from carewatch.llm import bpe

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"
PLAN = "length long, first_nth long, last_nth long, per_sequence long, first_sequence long, first_offset long"


def pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Token pieces of every document, numbered by length within the task that made them.

    Each document ends with one END_OF_DOCUMENT id. Only documents longer than
    ``capacity`` are cut.
    """
    definition = docs.sparkSession.sparkContext.broadcast(bpe.read_definition(tokenizer))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = bpe._encoder(definition.value), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for held in bpe.segments(batches, "text"):
            for (rows, _), encoded in zip(held, encoder.encode_texts([texts for _, texts in held]), strict=True):
                ids = np.insert(encoded.ids, encoded.offsets[1:], END_OF_DOCUMENT).astype("<u4")
                lengths = np.diff(encoded.offsets) + 1
                counts = -(-lengths // capacity)
                row = np.repeat(np.arange(len(lengths)), counts)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
                start = piece * capacity
                length = np.minimum(lengths[row] - start, capacity)
                at = np.repeat(np.cumsum(lengths) - lengths, counts) + start
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(at.tolist(), (at + length).tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length),
                     pa.array(sums, pa.int64()), pa.array(np.full(len(row), part), pa.int32()), pa.array(numbered(length, seen))],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def numbered(lengths: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Number the pieces of each length on from ``seen``, which is brought up to date."""
    order = np.argsort(lengths, kind="stable")
    ordered = lengths[order]
    counts = np.bincount(lengths, minlength=len(seen))
    found = np.empty(len(lengths), np.int64)
    found[order] = np.arange(len(lengths)) - (np.cumsum(counts) - counts)[ordered] + seen[ordered]
    seen += counts
    return found


def plan_places(histogram: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over counts of lengths: rows of PLAN.

    A row places the pieces first_nth to last_nth of a length, ``per_sequence``
    of them in a row into each sequence from first_sequence on. Sequences in
    the same state form one range. Filling a range at least halves the room
    left in it, so the plan has at most some ten thousand rows.
    """
    room: list[int] = []  # amounts of room left in open sequences, ascending
    open_ranges: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room: (first sequence, count)
    sequences, plan = 0, []

    def leave(left: int, first: int, count: int) -> None:
        if left and count:
            if not open_ranges[left]:
                insort(room, left)
            open_ranges[left].append((first, count))

    for length in sorted(histogram, reverse=True):
        nth, pending = 0, histogram[length]
        while pending:
            if (at := bisect_left(room, length)) < len(room):
                left = room[at]
                first, count = open_ranges[left].pop()
                if not open_ranges[left]:
                    room.pop(at)
            else:
                left, first, count = capacity, sequences, -(-pending // (capacity // length))
                sequences += count
            each = left // length
            full = min(count, pending // each)
            rest = min(pending - full * each, each) if full < count else 0
            offset = capacity - left
            if full:
                plan.append((length, nth, nth + full * each - 1, each, first, offset))
                leave(left - each * length, first, full)
            if rest:
                plan.append((length, nth + full * each, nth + full * each + rest - 1, rest, first + full, offset))
                leave(left - rest * length, first + full, 1)
            leave(left, first + full + bool(rest), count - full - bool(rest))
            nth += full * each + rest
            pending -= full * each + rest
    return plan


def pack(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack all documents into as few sequences of ``capacity`` tokens as best-fit finds.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32,
    sequence_id, offset. Null and empty texts have one token, the end of the
    document. Repeated rows and null ids are packed like any others; an empty
    table gives no rows. Other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    found = session.materialize(pieces(docs, tokenizer, capacity), "pieces")
    # One row for each task and length: what earlier tasks have of a length comes first.
    by_part = found.groupBy("length", "part").agg(F.count("*").alias("own"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    by_part = session.materialize(by_part.withColumn("earlier", F.coalesce(F.sum("own").over(earlier), F.lit(0))), "counts")
    histogram = {r["length"]: r["own"] for r in by_part.groupBy("length").agg(F.sum("own").alias("own")).collect()}
    plan = F.broadcast(spark.createDataFrame(plan_places(histogram, capacity), PLAN))

    nth = F.col("nth") + F.col("earlier")
    placed = (found.join(by_part.drop("own"), ["length", "part"]).withColumn("nth", nth)
              .join(plan, "length").where(F.col("nth").between(F.col("first_nth"), F.col("last_nth"))))
    within = F.col("nth") - F.col("first_nth")
    return placed.select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("first_sequence") + F.floor(within / F.col("per_sequence"))).alias("sequence_id"),
        (F.col("first_offset") + within % F.col("per_sequence") * F.col("length")).alias("offset"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the whole documents table with the default tokenizer."""
    return pack(spark.read.parquet(f"{folder}/documents.parquet"), bpe.default_tokenizer())
