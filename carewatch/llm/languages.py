"""Languages of texts and of the spans inside mixed-language texts.

A word's script narrows the languages that it can belong to. Among those, its
letter triples score each language, and a path of languages through the whole
text is found that changes language only where the words outweigh a penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carewatch.llm import textblocks
from carewatch.llm.bpe import LETTER, character_classes

UNDETERMINED = "und"
TRIPLE_BITS = 14
SWITCH_PENALTY = 12.0
# A script counts as a language's own if at least this share of its words uses it.
SCRIPT_SHARE = 0.01
HELD_OUT_FOLDS = 5
WORDS_AT_ONCE = 1 << 14

# First code points of Unicode ranges and the script that their letters belong to.
SCRIPTS = ["Latin", "Greek", "Cyrillic", "Armenian", "Hebrew", "Arabic", "Indic", "Thai and Lao", "Georgian", "Hangul", "Kana", "Han", "other"]
SCRIPT_RANGES = [
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"), (0x0600, "Arabic"),
    (0x0780, "other"), (0x08A0, "Arabic"), (0x0900, "Indic"), (0x0E00, "Thai and Lao"), (0x0F00, "other"), (0x10A0, "Georgian"),
    (0x1100, "Hangul"), (0x1200, "other"), (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, "other"), (0x3040, "Kana"),
    (0x3100, "other"), (0x3400, "Han"), (0xA000, "other"), (0xAC00, "Hangul"), (0xD7B0, "other"), (0xF900, "Han"),
    (0xFB00, "Latin"), (0xFB1D, "Hebrew"), (0xFB50, "Arabic"), (0xFE00, "other"), (0xFF21, "Latin"), (0xFF66, "Kana"),
    (0xFFA0, "Hangul"), (0xFFE0, "other"), (0x20000, "Han"), (0x32000, "other")]
_RANGE_STARTS = np.array([start for start, _ in SCRIPT_RANGES])
_RANGE_SCRIPTS = np.array([SCRIPTS.index(name) for _, name in SCRIPT_RANGES], np.uint8)

TRIPLES = 1 << TRIPLE_BITS
_ASCII_LETTER = textblocks.byte_set(bytes(range(ord("a"), ord("z") + 1)) + bytes(range(ord("A"), ord("Z") + 1)))
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[ord("A"):ord("Z") + 1] += 32


@dataclass
class Words:
    """Runs of letters in a block: spans, rows' ranges, scripts, and a triple of letters for each byte."""

    starts: np.ndarray
    lengths: np.ndarray
    rows: np.ndarray
    scripts: np.ndarray
    triples: np.ndarray


def letter_words(block: textblocks.TextBlock) -> Words:
    """Find words as runs of letters; a triple includes the border of its word."""
    letters = _ASCII_LETTER[block.data]
    letters[block.size:] = False
    script = np.zeros(len(block.data), np.uint8)
    lead, points, lengths = textblocks.wide_characters(block.data, block.size)
    is_letter = character_classes()[points] == LETTER
    scripts = _RANGE_SCRIPTS[np.searchsorted(_RANGE_STARTS, points, "right") - 1]
    for k in range(4):
        letters[lead[lengths > k] + k] = is_letter[lengths > k]
    script[lead] = scripts
    flagged = textblocks.TextBlock(letters.view(np.uint8), block.offsets)
    starts, lengths, rows = textblocks.word_spans(flagged, np.arange(256) == 1)
    if not len(starts):
        none = np.zeros(0, np.int64)
        return Words(none, none, rows, none, none)
    at = textblocks.ranges(starts, lengths)
    own = _LOWER[block.data[at]]
    before, after = np.zeros(len(at), np.uint32), np.zeros(len(at), np.uint32)
    before[1:], after[:-1] = own[:-1], own[1:]
    ends = np.cumsum(lengths)
    before[ends - lengths], after[ends - 1] = 0, 0
    packed = (before << np.uint32(16) | own << np.uint32(8) | after) * np.uint32(0x9E3779B1)
    scripts = np.maximum.reduceat(script[at], ends - lengths)
    return Words(starts, lengths, rows, scripts, packed >> np.uint32(32 - TRIPLE_BITS))


@dataclass
class Model:
    """Scores of letter triples by language, and which languages use each script."""

    languages: list[str]
    scores: np.ndarray
    uses: np.ndarray


def train(labelled: DataFrame) -> Model:
    """Learn from all rows (text, lang) with a lang; texts may be null.

    Tasks count triples and scripts by language before the shuffle. The driver
    gets one row per language and triple or script at most, whatever the
    number of texts.
    """
    width = TRIPLES + len(SCRIPTS)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for rows, block in textblocks.blocks(batch, "text"):
                words = letter_words(block)
                names, own = np.unique(rows.column("lang").to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
                of_word = np.repeat(own, np.diff(words.rows))
                found = np.bincount(np.repeat(of_word, words.lengths) * width + words.triples, minlength=len(names) * width)
                found += np.bincount(of_word * width + TRIPLES + words.scripts, minlength=len(names) * width)
                for k, name in enumerate(names.tolist()):
                    counts[name] = counts.get(name, 0) + found[k * width:(k + 1) * width]
        for name, found in counts.items():
            some = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(some), pa.string()), pa.array(some), pa.array(found[some])],
                                             ["lang", "feature", "n"])

    rows = (labelled.where(F.col("lang").isNotNull()).select("lang", "text")
            .mapInArrow(counted, "lang string, feature long, n long")
            .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["lang"].unique())
    table = np.zeros((width, max(len(languages), 1)))
    table[rows["feature"], np.searchsorted(languages, rows["lang"])] = rows["n"]
    triples, scripts = table[:TRIPLES] + 0.5, table[TRIPLES:]
    return Model(languages, np.log(triples / triples.sum(axis=0)).astype(np.float32),
                 scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=0), 1))


def word_scores(words: Words, scores: np.ndarray) -> np.ndarray:
    """The score of every word in each language, the sum over its triples.

    Triples are looked up for some words at a time, as each takes a row of all languages.
    """
    ends = np.cumsum(words.lengths)
    begins = ends - words.lengths
    found = np.empty((len(ends), scores.shape[1]), scores.dtype)
    for a in range(0, len(ends), WORDS_AT_ONCE):
        b = min(a + WORDS_AT_ONCE, len(ends))
        found[a:b] = np.add.reduceat(scores[words.triples[begins[a]:ends[b - 1]]], begins[a:b] - begins[a])
    return found


def best_path(scores: np.ndarray, rows: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of every word, where each change within a row costs ``penalty``.

    All rows of a block advance together, one word at a time; long rows come
    first, so that those still running are always the first few.
    """
    counts = np.diff(rows)
    order = np.argsort(-counts, kind="stable")
    starts, counts = rows[:-1][order], counts[order]
    longest = int(counts[0]) if len(counts) else 0
    running = np.searchsorted(-counts, -np.arange(longest), "left").tolist()
    stayed = np.ones(scores.shape, bool)
    leader = np.zeros(len(scores), np.int64)
    total = np.zeros((len(counts), scores.shape[1]), np.float64)
    for step in range(longest):
        n = running[step]
        at, own = starts[:n] + step, total[:n]
        if step:
            jump = own.max(axis=1) - penalty
            leader[at] = own.argmax(axis=1)
            stays = own >= jump[:, None]
            stayed[at] = stays
            own = np.where(stays, own, jump[:, None])
        total[:n] = own + scores[at]
    found = np.zeros(len(scores), np.int64)
    last = total.argmax(axis=1)
    for step in range(longest - 1, -1, -1):
        n = running[step]
        at, own = starts[:n] + step, last[:n]
        found[at] = own
        last[:n] = np.where(stayed[at, own], own, leader[at])
    return found


SPANS = "spans array<struct<start: long, end: long, lang: string>>"


def label(docs: DataFrame, model: Model, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """Languages of every whole text: doc_id, lang_pred, score, spans.

    spans are the text's stretches of one language, in code points from the
    first letter to the last. lang_pred has most letters, and score is its share
    of them. A null text, or one without letters, is ``und`` with score 0 and no
    spans; so is every text if nothing was learned. Repeated rows are labelled
    each, and columns other than doc_id and text are not read.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, scores, uses = held.value.languages, held.value.scores, held.value.uses
        for batch in batches:
            for rows, block in textblocks.blocks(batch, "text"):
                words = letter_words(block)
                if not len(words.starts) or not names:
                    n = rows.num_rows
                    yield _result(rows, [UNDETERMINED] * n, np.zeros(n), np.zeros(n + 1, np.int32), [[], [], []])
                    continue
                by_word = word_scores(words, scores)
                candidates = uses[words.scripts] | ~uses[words.scripts].any(axis=1, keepdims=True)
                path = best_path(np.where(candidates, by_word, by_word - 1000.0), words.rows, penalty)

                row = np.repeat(np.arange(block.rows), np.diff(words.rows))
                letters = np.bincount(row * len(names) + path, words.lengths, block.rows * len(names)).reshape(-1, len(names))
                best, total = letters.argmax(axis=1), letters.sum(axis=1)
                found = [names[k] if t else UNDETERMINED for k, t in zip(best.tolist(), total.tolist(), strict=True)]

                first = np.ones(len(row), bool)
                first[1:] = (row[1:] != row[:-1]) | (path[1:] != path[:-1])
                begins = np.flatnonzero(first)
                lasts = np.append(begins[1:], len(row)) - 1
                points = np.concatenate([[0], np.cumsum((block.data[:block.size] & 0xC0) != 0x80)])
                base = points[block.offsets[row[begins]]]
                spans = [points[words.starts[begins]] - base, points[words.starts[lasts] + words.lengths[lasts]] - base,
                         [names[k] for k in path[begins].tolist()]]
                yield _result(rows, found, letters.max(axis=1) / np.maximum(total, 1), np.searchsorted(row[begins], np.arange(block.rows + 1)), spans)

    return docs.select("doc_id", "text").mapInArrow(labelled, f"doc_id long, lang_pred string, score double, {SPANS}")


def _result(rows: pa.RecordBatch, found: list[str], score: np.ndarray, offsets: np.ndarray, spans: list) -> pa.RecordBatch:
    span = pa.StructArray.from_arrays([pa.array(spans[0], pa.int64()), pa.array(spans[1], pa.int64()), pa.array(spans[2], pa.string())],
                                      ["start", "end", "lang"])
    return pa.RecordBatch.from_arrays(
        [rows.column("doc_id"), pa.array(found, pa.string()), pa.array(score, pa.float64()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), span)],
        ["doc_id", "lang_pred", "score", "spans"])


def held_out(doc_id: Column) -> Column:
    """One document in five, by the checksum of its id, is kept from training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % HELD_OUT_FOLDS == 0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of the whole documents table, learned from those not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = train(docs.where(~held_out(F.col("doc_id"))))
    return label(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
