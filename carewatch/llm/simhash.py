"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within the allowed distance agree in some two of a few bit
ranges, so they meet in one of the groups that share such a pair of ranges.
Inside a group, fingerprints are compared 64 at a time: their bits are stored
by position instead of by fingerprint, and counters spread over a few words
add up all 64 distances at once. A block is left as soon as every distance in
it is too large.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carewatch import session
from carewatch.llm import textblocks
from carewatch.llm.components import components

BITS = 64
SHINGLE_WORDS = 3
MOST_BITS_APART = 3
HASH_SEED = 42
# Larger groups are compared in parts of about this many fingerprints, each pair of parts on its own.
GROUP_ROWS = 4096

_NOT_SPACE = textblocks.byte_set(textblocks.WHITE_SPACE, inverted=True)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_LANES = np.uint64(0x0101010101010101)
_LANE_LIMIT = 255
_COMPARED_AT_ONCE = 1 << 17
_LINKED_AT_ONCE = 1 << 20


def shingle_hashes(block: textblocks.TextBlock, words_each: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of every shingle of lower-cased words, and each row's range of them.

    A row with fewer words has one shingle of all of them; without words, none.
    """
    starts, lengths, words = textblocks.word_spans(block, _NOT_SPACE)
    joined = _LOWER[block.data[textblocks.ranges(starts, lengths + 1)]]
    ends = np.cumsum(lengths + 1) - 1
    joined[ends] = ord(" ")
    counts = np.diff(words)
    shingles = np.where(counts > 0, np.maximum(counts - words_each + 1, 1), 0)
    first = textblocks.ranges(words[:-1], shingles)
    last = first + np.repeat(np.minimum(counts, words_each), shingles) - 1
    text, digest = joined.tobytes(), xxhash.xxh64_intdigest
    spans = zip((ends - lengths)[first].tolist(), ends[last].tolist(), strict=True)
    hashes = np.fromiter((digest(text[a:b], HASH_SEED) for a, b in spans), np.uint64, len(first))
    return hashes, np.concatenate([[0], np.cumsum(shingles)])


def majority_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One fingerprint per row: the bits set in over half of its hashes; 0 without hashes."""
    counts = np.diff(offsets)
    filled = np.flatnonzero(counts)
    found = np.zeros(len(counts), np.uint64)
    if not len(filled):
        return found
    # Eight counters share a word, so that one addition serves eight bits; a part of a row can't overflow them.
    parts = -(-counts[filled] // _LANE_LIMIT)
    part_starts = np.repeat(offsets[filled], parts) + _LANE_LIMIT * textblocks.ranges(np.zeros(len(parts), np.int64), parts)
    row_starts = np.cumsum(parts) - parts
    for bit in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, part_starts)
        totals = np.add.reduceat(sums.view(np.uint8).reshape(-1, 8).astype(np.int64), row_starts)
        for byte in range(8):
            found[filled] |= (2 * totals[:, byte] > counts[filled]).astype(np.uint64) << np.uint64(8 * byte + bit)
    return found


def fingerprints(docs: DataFrame, words_each: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (long) of every whole text; null texts have fingerprint 0."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in textblocks.blocks(batch, "text"):
                found = majority_bits(*shingle_hashes(block, words_each))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(hashed, "doc_id long, fingerprint long")


def group_masks(distance: int) -> list[int]:
    """Masks of two of distance + 2 bit ranges, as signed 64-bit numbers.

    Up to ``distance`` differing bits leave two of the ranges alike, so close
    fingerprints agree under one of the masks at least.
    """
    edges = [BITS * k // (distance + 2) for k in range(distance + 3)]
    ranges = [(1 << b) - (1 << a) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    masks = [a | b for a, b in combinations(ranges, 2)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


class BitPlanes:
    """Fingerprints in blocks of 64, stored by bit position."""

    def __init__(self, values: np.ndarray):
        padded = np.zeros(-(-len(values) // BITS) * BITS, np.uint64)
        padded[:len(values)] = values
        bits = np.unpackbits(padded.view(np.uint8).reshape(-1, BITS, 8), axis=2, bitorder="little")
        by_position = np.ascontiguousarray(bits.transpose(2, 0, 1))
        self.planes = np.packbits(by_position, axis=2, bitorder="little").view(np.uint64)[:, :, 0]

    def near(self, values: np.ndarray, blocks: np.ndarray, lanes: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
        """Compare each value with the chosen lanes of a block.

        Returns which comparisons have a lane within ``distance`` bits, and
        those lanes as set bits.
        """
        width = distance.bit_length()
        # Counters start so high that they overflow at the first bit too many.
        head_start = (1 << width) - 1 - distance
        every = np.uint64(0xFFFFFFFFFFFFFFFF)
        counters = [np.full(len(values), every if head_start >> k & 1 else 0, np.uint64) for k in range(width)]
        left, kept = lanes.copy(), np.arange(len(values))
        for bit in range(BITS):
            carry = self.planes[bit][blocks] ^ (np.uint64(0) - (values >> np.uint64(bit) & np.uint64(1)))
            for k in range(width):
                counters[k], carry = counters[k] ^ carry, counters[k] & carry
            left &= ~carry
            if bit % 8 == 7:
                some = np.flatnonzero(left)
                if len(some) < len(left):
                    values, blocks, left, kept = values[some], blocks[some], left[some], kept[some]
                    counters = [c[some] for c in counters]
        return kept, left


def unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of every pair a, b; ``root`` gives each position its set's smallest member."""
    while True:
        one, other = root[a], root[b]
        apart = one != other
        if not apart.any():
            return
        a, b, one, other = a[apart], b[apart], one[apart], other[apart]
        np.minimum.at(root, np.maximum(one, other), np.minimum(one, other))
        while (further := root[root]).tobytes() != root.tobytes():
            root[:] = further


def link_groups(values: np.ndarray, first: np.ndarray, end: np.ndarray, distance: int) -> np.ndarray:
    """Compare each value with those at positions first to end - 1.

    Returns for each position the smallest one that it is linked to, directly
    or by others, so that a group of close values gives one link per value and
    not one per pair.
    """
    planes, root = BitPlanes(values), np.arange(len(values))
    asking = np.flatnonzero(end > first)
    low, high = first[asking] // BITS, (end[asking] - 1) // BITS + 1
    ends = np.cumsum(high - low)
    at = 0
    while at < len(asking):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + _COMPARED_AT_ONCE, "right")))
        who = np.repeat(asking[at:to], (high - low)[at:to])
        block = textblocks.ranges(low[at:to], (high - low)[at:to])
        at = to
        # Blocks that already belong to the value's set, whole, can't add a link.
        padded = np.append(root, np.full(-len(root) % BITS, -1)).reshape(-1, BITS)
        united = np.where((padded == padded[:, :1]).all(axis=1), padded[:, 0], -1)
        open_ = united[block] != root[who]
        who, block = who[open_], block[open_]
        if not len(who):
            continue
        every = np.uint64(0xFFFFFFFFFFFFFFFF)
        skip = np.clip(first[who] - block * BITS, 0, BITS - 1).astype(np.uint64)
        drop = np.clip((block + 1) * BITS - end[who], 0, BITS - 1).astype(np.uint64)
        kept, lanes = planes.near(values[who], block, (every << skip) & (every >> drop), distance)
        who, block = who[kept], block[kept]
        found = np.cumsum(np.bitwise_count(lanes), dtype=np.int64)
        begin = 0
        while begin < len(who):
            stop = max(begin + 1, int(np.searchsorted(found, (found[begin - 1] if begin else 0) + _LINKED_AT_ONCE, "right")))
            row, lane = np.nonzero(np.unpackbits(lanes[begin:stop].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            unite(root, who[begin:stop][row], block[begin:stop][row] * BITS + lane)
            begin = stop
    return root


def _links(distance: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links inside the groups of a partition sorted by ``group``, ``part_a``, ``part_b`` and ``part``."""
    def linked(rows: pa.Table) -> pa.RecordBatch:
        group, a, b, part, values, ids = (rows.column(k).to_numpy() for k in ("group", "part_a", "part_b", "part", "fingerprint", "doc_id"))
        new = np.ones(len(ids), bool)
        new[1:] = (group[1:] != group[:-1]) | (a[1:] != a[:-1]) | (b[1:] != b[:-1])
        starts = np.flatnonzero(new)
        number = np.cumsum(new) - 1
        end = np.append(starts[1:], len(ids))[number]
        # Two parts of a large group: the rows of the first are compared with those of the second only.
        second = np.bincount(number, weights=part == a, minlength=len(starts)).astype(np.int64) + starts
        first = np.where(a == b, np.arange(len(ids)) + 1, np.where(part == a, second[number], end))
        root = link_groups(values.view(np.uint64), first, end, distance)
        found = np.flatnonzero(root != np.arange(len(ids)))
        return pa.RecordBatch.from_arrays([pa.array(ids[found]), pa.array(ids[root[found]])], ["a", "b"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = [batch.column(k).to_numpy() for k in ("group", "part_a", "part_b")]
        changes = np.flatnonzero(np.any([k[1:] != k[:-1] for k in keys], axis=0))
        # The last group of a batch may go on in the next.
        cut = int(changes[-1]) + 1 if len(changes) else 0
        if cut and held or cut > 1:
            yield linked(pa.Table.from_batches([*held, batch.slice(0, cut)]))
            held = []
        elif held and any(held[-1].column(k)[-1] != batch.column(k)[0] for k in ("group", "part_a", "part_b")):
            yield linked(pa.Table.from_batches(held))
            held = []
        held.append(batch.slice(cut))
    if held:
        yield linked(pa.Table.from_batches(held))


def links(prints: DataFrame, distance: int = MOST_BITS_APART, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Links a, b between the ids of distinct fingerprints (doc_id, fingerprint) that are close.

    Not every close pair is listed, but enough of them to join all that hang
    together.
    """
    masks = F.array(*(F.struct(F.lit(k).alias("k"), F.lit(m).alias("mask")) for k, m in enumerate(group_masks(distance))))
    grouped = prints.select("doc_id", "fingerprint", F.explode(masks).alias("m")).select(
        "doc_id", "fingerprint", F.xxhash64("m.k", F.col("fingerprint").bitwiseAND(F.col("m.mask"))).alias("group"))
    large = (grouped.groupBy("group").agg(F.count("*").alias("size")).where(F.col("size") > group_rows)
             .select("group", F.ceil(F.col("size") / group_rows).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64("fingerprint", F.lit(1)), F.coalesce("parts", F.lit(1))).cast("int")
    dealt = (grouped.join(large, "group", "left").withColumn("part", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)))
             .select("group", F.least("part", "other").alias("part_a"), F.greatest("part", "other").alias("part_b"),
                     "part", "fingerprint", "doc_id"))
    keys = ["group", "part_a", "part_b"]
    return dealt.repartition(*keys).sortWithinPartitions(*keys, "part").mapInArrow(
        lambda batches: _links(distance, batches), "a long, b long")


def near_duplicates(docs: DataFrame, words_each: int = SHINGLE_WORDS, distance: int = MOST_BITS_APART) -> DataFrame:
    """Group all documents whose fingerprints are linked: doc_id, fingerprint (long), component_id.

    component_id is the smallest doc_id that can be reached over links; a
    document without links has its own. Texts without words share fingerprint 0
    and are linked like any others. Repeated rows give one row each. Rows
    without an id belong to the group of their fingerprint, but link nothing;
    component_id is null if the group has no id at all. Other columns of
    ``docs`` are not read.
    """
    found = session.materialize(fingerprints(docs, words_each), "fingerprints")
    # Copies share a fingerprint; one id stands for all of them from here on.
    distinct = session.materialize(found.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct")
    linked = components(links(distinct.where("first_id IS NOT NULL").withColumnRenamed("first_id", "doc_id"), distance))
    groups = distinct.join(linked, distinct.first_id == linked.node, "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id"))
    return found.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def hex_digits(fingerprint: Column) -> Column:
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole documents table, with fingerprints in hexadecimal."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", hex_digits(F.col("fingerprint")).alias("fingerprint"), "component_id")
