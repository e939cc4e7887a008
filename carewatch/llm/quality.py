"""Document quality: rules per text, judged in the light of how whole hosts do.

Every text is measured once. The failures of each rule are then counted by
host, and each host's failure rate is shrunk towards the rate of all hosts by
a beta prior fitted to them, so that a host with a few documents is not
condemned by one of them. The base rules reject a text anywhere. The softer
rules, which sound texts fail now and then, reject it only at hosts that fail
them too often. Texts that fail no rule are kept wherever they are.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carewatch import session
from carewatch.llm import textblocks

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 8
FEWEST_WORDS = 20
MOST_REPEATED_PERCENT = 30
TOLERATED_HOST_RATE = 0.05

FEATURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]

_NOT_SPACE = textblocks.byte_set(textblocks.WHITE_SPACE, inverted=True)
_NOT_NEWLINE = textblocks.byte_set(b"\n", inverted=True)
_SYMBOL = textblocks.byte_set(SYMBOLS)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return textblocks.mix(first * _FACTOR + second)


def measure(block: textblocks.TextBlock) -> dict[str, np.ndarray]:
    """The FEATURES of each row of a block, as arrays."""
    body = block.data[:block.size]
    starts, lengths, words = textblocks.word_spans(block, _NOT_SPACE)
    rows = np.arange(block.rows)
    found = {
        "n_words": np.diff(words),
        "word_chars": textblocks.row_sums(_NOT_SPACE[body] & ((body & 0xC0) != 0x80), block.offsets),
        "n_symbols": textblocks.row_sums(_SYMBOL[body], block.offsets),
    }

    line_starts, line_lengths, lines = textblocks.word_spans(block, _NOT_NEWLINE)
    worded = np.searchsorted(starts, line_starts + line_lengths) > np.searchsorted(starts, line_starts)
    row = np.repeat(rows, np.diff(lines))[worded]
    line = _joined(textblocks.span_hashes(block.data, line_starts[worded], line_lengths[worded]), row.astype(np.uint64))
    found["n_lines"] = np.bincount(row, minlength=block.rows)
    found["n_dup_lines"] = np.bincount(row[pd.Series(line).duplicated().to_numpy()], minlength=block.rows)

    repeated = np.zeros(len(starts) + 1, np.int64)
    if len(starts) >= WINDOW_WORDS:
        window, step = textblocks.span_hashes(block.data, starts, lengths), 1
        while step < WINDOW_WORDS:
            window, step = _joined(window[:-step], window[step:]), 2 * step
        row = np.repeat(rows, np.diff(words))
        whole = np.flatnonzero(row[:len(window)] == row[WINDOW_WORDS - 1:])
        twice = whole[pd.Series(_joined(window[whole], row[whole].astype(np.uint64))).duplicated(keep=False).to_numpy()]
        repeated[twice] += 1
        repeated[twice + WINDOW_WORDS] -= 1
    found["n_repeat_words"] = textblocks.row_sums(np.cumsum(repeated)[:-1] > 0, words)
    return found


def features(docs: DataFrame, host_column: str = "source") -> DataFrame:
    """doc_id, host and the FEATURES of every whole text; null texts have no words."""
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in textblocks.blocks(batch, "text"):
                found = measure(block)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("host"), *(pa.array(found[k].astype(np.int64)) for k in FEATURES)],
                    ["doc_id", "host", *FEATURES])

    schema = "doc_id long, host string, " + ", ".join(f"{k} long" for k in FEATURES)
    return docs.select("doc_id", F.col(host_column).cast("string").alias("host"), "text").mapInArrow(measured, schema)


def base_failed() -> Column:
    """Too few words, or too many of them in repeated passages."""
    return (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))


def rules() -> dict[str, Column]:
    """Failure of each rule, counted by host."""
    return {
        "base": base_failed(),
        "symbols": 10 * F.col("n_symbols") > F.col("n_words"),
        "lines": 10 * F.col("n_dup_lines") > 3 * F.col("n_lines"),
        "word_length": ~(F.col("word_chars") / F.greatest("n_words", F.lit(1))).between(2, 15),
    }


@dataclass
class BetaPrior:
    """Failure rates over all hosts: ``mean``, and the ``weight`` of the prior in documents."""

    mean: float
    weight: float

    def shrunk(self, failures: Column, documents: Column) -> Column:
        return (failures + self.mean * self.weight) / (documents + self.weight)


def fit_priors(hosts: DataFrame, names: list[str]) -> dict[str, BetaPrior]:
    """Fit a beta prior for each rule to the hosts' rates by their mean and variance.

    ``hosts`` has a row per host with ``documents`` and a count of failures per
    rule. What failures vary by chance within a host is taken off the variance.
    Only one row of sums reaches the driver.
    """
    n = F.col("documents")
    found = hosts.agg(
        F.sum(n).alias("documents"), F.avg(1 / n).alias("chance"),
        *(F.sum(k).alias(k) for k in names), *(F.var_pop(F.col(k) / n).alias(f"{k}_variance") for k in names)).first()
    documents = float(found["documents"] or 1)
    priors = {}
    for k in names:
        mean = (found[k] or 0) / documents
        spread = mean * (1 - mean)
        between = (found[f"{k}_variance"] or 0) - spread * (found["chance"] or 0)
        # Hosts that differ no more than by chance are all held to the common rate.
        priors[k] = BetaPrior(mean, max(spread / between - 1, 1.0) if between > 0 else documents)
    return priors


def judge(docs: DataFrame, host_column: str = "source", tolerated_rate: float = TOLERATED_HOST_RATE) -> DataFrame:
    """Judge every document: doc_id, the FEATURES, base_failed, kept, failed_at_host.

    A null text has no words and fails. Documents without a host are judged by
    the base rules alone. Repeated rows are judged each, null ids are kept, an
    empty table gives no rows, and other columns of ``docs`` are not read.
    """
    failed = rules()
    names = list(failed)
    rows = features(docs, host_column).withColumns({f"failed_{k}": v for k, v in failed.items()})
    rows = session.materialize(rows, "features")
    hosts = session.materialize(
        rows.where(F.col("host").isNotNull()).groupBy("host").agg(
            F.count("*").alias("documents"), *(F.count_if(f"failed_{k}").alias(k) for k in names)), "hosts")
    priors = fit_priors(hosts, names)
    verdicts = hosts.select("host", *(
        (priors[k].shrunk(F.col(k), F.col("documents")) > tolerated_rate).alias(f"strict_{k}") for k in names))
    at_host = [F.col(f"failed_{k}") & F.coalesce(f"strict_{k}", F.lit(False)) for k in names]
    return (rows.join(verdicts, "host", "left")
            .withColumn("failed_at_host", functools.reduce(Column.__or__, at_host))
            .select("doc_id", *FEATURES, F.col("failed_base").alias("base_failed"),
                    (~F.col("failed_base") & ~F.col("failed_at_host")).alias("kept"), "failed_at_host"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality features and verdicts of the whole documents table."""
    return judge(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_at_host")
