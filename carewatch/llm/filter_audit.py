"""What each text filter removes, in every order in which the filters could run.

A text is described by the set of filters that it fails. With the failures as
a matrix (0 where a filter fails the text, infinite elsewhere) and the orders as
a matrix of each filter's position, their min-plus product is the step at which
each order removes the text. There are few sets, so texts are counted by set
first and the product takes the counts.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carewatch import session
from carewatch.llm import textblocks

# A: short, B: repetitive, C: capitals, D: symbols, E: copy of a text with a smaller id.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
FEWEST_WORDS = 200
FEWEST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 3
SYMBOLS = b"#$%&*|"

_NOT_SPACE = textblocks.byte_set(textblocks.WHITE_SPACE, inverted=True)
_CAPITAL = textblocks.byte_set(bytes(range(ord("A"), ord("Z") + 1)))
_SYMBOL = textblocks.byte_set(SYMBOLS)


def _own_failures(block: textblocks.TextBlock) -> np.ndarray:
    """The filters that each text fails by itself, as bits in the order of FILTERS."""
    body = block.data[:block.size]
    starts, lengths, words = textblocks.word_spans(block, _NOT_SPACE)
    n_words = np.diff(words)
    row = np.repeat(np.arange(block.rows), n_words)
    hashes = textblocks.span_hashes(block.data, starts, lengths)
    order = np.lexsort((hashes, row))
    first = np.ones(len(order), bool)
    first[1:] = (hashes[order][1:] != hashes[order][:-1]) | (row[order][1:] != row[order][:-1])
    distinct = np.bincount(row[order][first], minlength=block.rows)
    points = textblocks.row_sums((body & 0xC0) != 0x80, block.offsets)
    failed = [n_words < FEWEST_WORDS, 100 * distinct < FEWEST_DISTINCT_PERCENT * n_words,
              100 * textblocks.row_sums(_CAPITAL[body], block.offsets) > MOST_CAPITALS_PERCENT * points,
              textblocks.row_sums(_SYMBOL[body], block.offsets) > 0]
    return sum(f.astype(np.int64) << k for k, f in enumerate(failed))


def own_failures(docs: DataFrame) -> DataFrame:
    """doc_id, part, digest of the text and failures (all filters but that for copies) of every row."""
    def tested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in textblocks.blocks(batch, "text"):
                digests = [hashlib.blake2b(block.text(i), digest_size=16).digest() for i in range(block.rows)]
                yield pa.record_batch([rows.column("doc_id"), rows.column("part"), pa.array(digests, pa.binary()), pa.array(_own_failures(block))],
                                      ["doc_id", "part", "digest", "failures"])

    return docs.mapInArrow(tested, "doc_id long, part string, digest binary, failures long")


def removal_steps(filters: int) -> tuple[np.ndarray, np.ndarray]:
    """All orders of the filters, and the step at which each removes a text, for each set of failures.

    Orders are rows of filter numbers. Steps have a row per set and a column per
    order; a text that fails nothing is removed at step ``filters``, after the last.
    """
    orders = np.array(list(itertools.permutations(range(filters))))
    positions = np.argsort(orders, axis=1)
    fails = np.arange(1 << filters)[:, None] >> np.arange(filters) & 1
    cost = np.where(fails == 1, 0, filters)
    return orders, np.minimum((cost[:, None, :] + positions[None]).min(axis=2), filters)


COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def audit_counts(texts: np.ndarray, good: np.ndarray, toxic: np.ndarray, names: str) -> dict[str, np.ndarray]:
    """COUNTS for each order and step, from the numbers of texts, good and toxic ones with each set of failures."""
    n = len(names)
    orders, steps = removal_steps(n)
    each = np.arange(len(orders))

    def removed(weights: np.ndarray) -> np.ndarray:
        cell = each * (n + 1) + steps
        return np.bincount(cell.ravel(), np.repeat(weights, len(orders)), len(orders) * (n + 1)).reshape(-1, n + 1)[:, :n].astype(np.int64)

    own = removed(texts)
    failing = np.array([texts[np.arange(1 << n) >> f & 1 == 1].sum() for f in range(n)])
    by_filter = np.bincount(orders.ravel(), own.ravel(), n).astype(np.int64)
    return {"kept": texts.sum() - np.cumsum(own, axis=1), "removed": own, "redundant": failing[orders] - own, "unique_fails": texts[1 << orders],
            "good_lost": removed(good), "toxic_lost": removed(toxic), "shapley": by_filter[orders]}


def audit(docs: DataFrame, labels: DataFrame, part_column: str = "lang") -> DataFrame:
    """Effects of the filters on the texts of each part: part, filter_order, step and COUNTS.

    There is a row for every part, order of FILTERS and step, also where nothing
    happens. At each step, ``removed`` texts leave and ``kept`` remain;
    ``redundant`` ones fail its filter, but left before; ``unique_fails`` fail no
    other. ``good_lost`` and ``toxic_lost`` are removed texts with quality 1 and
    toxic 1 in ``labels`` (doc_id, quality, toxic). ``shapley`` is what the filter
    removes in all orders together.

    A null text is an empty one and a null part the empty string. Repeated rows
    count each, and no copy of a text with their own id. A row without an id is
    never a copy, and has no label. If an id has several labels, any of them
    counts. An empty table gives no rows. Other columns are not read.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col(part_column).cast("string"), F.lit("")).alias("part"), "text")
    rows = session.materialize(own_failures(rows), "failures")
    marks = labels.groupBy("doc_id").agg(F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
                                         F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    # A text stands for itself in the row with its smallest id. Joining on both keeps the copies of one text apart.
    first = (rows.where(F.col("doc_id").isNotNull()).groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
             .withColumn("first", F.lit(True)))
    sets = (rows.join(first, ["digest", "doc_id"], "left").join(marks, "doc_id", "left")
            .withColumn("failures", F.col("failures") + F.when(F.col("first").isNull() & F.col("doc_id").isNotNull(), COPY).otherwise(0))
            .groupBy("part", "failures").agg(F.count("*").alias("texts"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
            .groupBy("part").agg(F.collect_list(F.struct("failures", "texts", "good", "toxic")).alias("sets")))
    names = ["".join(o) for o in itertools.permutations(FILTERS)]

    def audited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, own in zip(batch.column("part").to_pylist(), batch.column("sets"), strict=True):
                table = np.zeros((3, 1 << len(FILTERS)), np.int64)
                cells = own.values
                at = pc.struct_field(cells, "failures").to_numpy()
                for row, name in zip(table, ["texts", "good", "toxic"], strict=True):
                    row[at] = pc.struct_field(cells, name).to_numpy()
                found = audit_counts(*table, FILTERS)
                steps = len(FILTERS)
                yield pa.record_batch(
                    [pa.array([part] * len(names) * steps, pa.string()), pa.array(np.repeat(names, steps)),
                     pa.array(np.tile(np.arange(1, steps + 1, dtype=np.int32), len(names))), *(pa.array(found[c].ravel()) for c in COUNTS)],
                    ["part", "filter_order", "step", *COUNTS])

    return sets.mapInArrow(audited, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS))


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The audit over the whole documents table, by language."""
    return audit(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
