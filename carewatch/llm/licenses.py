"""License notices in texts, by exact phrases and by similarity to known notices.

Every passage of every text is joined with the notices whose words it contains
to a threshold. A passage is a little longer than the notice and may run over
line breaks, as notices are often wrapped. Words are ordered by their frequency
in the whole corpus. A passage that contains enough of a notice must contain one
of its rarest words, so only passages around such a word are looked at; their
length and the place of that word then rule out most of them before any sets are
compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carewatch.llm import textblocks

CONTAINED = 0.9
# So many other words may stand among those of a notice on one line, such as a name or the terms. Most lines fit in whole.
OTHER_WORDS = 15
# Over line breaks only a few may, such as comment marks, so that the text before a notice does not add to it.
OTHER_WORDS_OVER_LINES = 3

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

# Sentences by which public licenses are usually named or begun.
NOTICES = [
    ("Licensed under the Apache License, Version 2.0", "apache-2.0"),
    ("licensed under the GNU General Public License, version 2", "gpl-2.0"),
    ("licensed under the GNU General Public License, version 3", "gpl-3.0"),
    ("under the terms of the GNU General Public License as published by", "gpl"),
    ("under the terms of the GNU Lesser General Public License as published by", "lgpl"),
    ("under the terms of the GNU Affero General Public License as published by", "agpl"),
    ("Released under the MIT License", "mit"),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy", "mit"),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted", "bsd"),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "mpl-2.0"),
    ("Licensed under CC BY-SA 4.0", "cc-by-sa"),
    ("Licensed under CC BY-NC 4.0", "cc-by-nc"),
    ("Licensed under CC BY-ND 4.0", "cc-by-nd"),
    ("licensed under a Creative Commons Attribution 4.0 International License", "cc-by-4.0"),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", "isc"),
]
# Licenses whose notices differ in a word or two.
RELATED = [{"gpl", "lgpl", "agpl"}]
# Identifiers by which source files name their license, and its label here.
SPDX = {"Apache-2.0": "apache-2.0", "MIT": "mit", "ISC": "isc", "BSD-2-Clause": "bsd", "BSD-3-Clause": "bsd", "GPL-2.0": "gpl-2.0",
        "GPL-3.0": "gpl-3.0", "LGPL-2.1": "lgpl", "LGPL-3.0": "lgpl", "AGPL-3.0": "agpl", "MPL-2.0": "mpl-2.0", "CC-BY-4.0": "cc-by-4.0"}
NOTICES += [(f"SPDX-License-Identifier: {name}", label) for name, label in SPDX.items()]

_WORD = textblocks.byte_set(bytes(range(0x30, 0x3A)) + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100)))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def word_hashes(block: textblocks.TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and hashes of lower-cased words, and each row's range of words."""
    lower = textblocks.TextBlock(_LOWER[block.data], block.offsets)
    starts, lengths, rows = textblocks.word_spans(lower, _WORD)
    return starts, textblocks.span_hashes(lower.data, starts, lengths), rows


def _hashes_of(texts: list[str]) -> list[np.ndarray]:
    _, hashes, rows = word_hashes(textblocks.from_array(pa.array(texts, pa.string())))
    return [hashes[a:b] for a, b in zip(rows[:-1], rows[1:], strict=True)]


@dataclass
class NoticeIndex:
    """Phrases and notices as numbers of known words, the rarest word being 0.

    ``lengths`` has the number of words of each notice, repeated ones included.
    ``needed`` has the words that set a notice apart from the text of another
    license, and ``barred`` the sets of words that make it the other one.
    """

    known: np.ndarray
    numbers: np.ndarray
    phrases: list[tuple[np.ndarray, str]]
    notices: list[tuple[list[int], int, str]]
    lengths: list[int]
    by_rare_word: dict[int, list[tuple[int, int]]]
    needed: list[set[int]]
    barred: list[list[set[int]]]

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """The numbers of words; -1 for those in no phrase or notice."""
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        return np.where(self.known[at] == hashes, self.numbers[at], -1)


def build_index(frequency: dict[int, int], phrases: dict[str, str], notices: list[tuple[str, str]], contained: float,
                related: Sequence[set[str]] = ()) -> NoticeIndex:
    """Number the known words by ``frequency`` (by hash; absent: 0) and index each notice by its rarest ones.

    Notices whose labels are ``related`` are told apart by the words that only one of them has.
    """
    phrase_words, notice_words = _hashes_of(list(phrases)), _hashes_of([text for text, _ in notices])
    known = np.unique(np.concatenate([*phrase_words, *notice_words]))
    numbers = np.empty(len(known), np.int64)
    numbers[np.lexsort([known, [frequency.get(h, 0) for h in known.tolist()]])] = np.arange(len(known))
    index = NoticeIndex(known, numbers, [], [], [len(words) for words in notice_words], {}, [], [])
    index.phrases = [(index.of(words), label) for words, label in zip(phrase_words, phrases.values(), strict=True)]
    for words, (_, label) in zip(notice_words, notices, strict=True):
        ordered = sorted(set(index.of(words).tolist()))
        least = math.ceil(contained * len(ordered) - 1e-9)
        for place, word in enumerate(ordered[:len(ordered) - least + 1]):
            index.by_rare_word.setdefault(word, []).append((len(index.notices), place))
        index.notices.append((ordered, least, label))
    for ordered, least, label in index.notices:
        own = set(ordered)
        # Notices of other licenses that hold enough of this one's words to pass for it.
        alike = [set(other) for other, _, name in index.notices
                 if name != label and any({name, label} <= r for r in related) and len(own.intersection(other)) >= least]
        index.needed.append(set().union(*(own - other for other in alike)))
        index.barred.append([other - own for other in alike if own < other])
    return index


def contained_notices(index: NoticeIndex, words: list[int], only: int | None = None) -> dict[str, float]:
    """Labels of the notices that a passage contains to the threshold, with the share contained.

    ``words`` are the passage's distinct known words in ascending order. With
    ``only``, it is compared with the notice of that number alone.
    """
    found: dict[str, float] = {}
    seen, own = set(), set(words)
    for at, word in enumerate(words):
        for number, place in index.by_rare_word.get(word, ()):
            if only is not None and number != only:
                continue
            ordered, least, label = index.notices[number]
            # The rest of the shorter side bounds what can still be shared from the first common word on.
            if number in seen or min(len(ordered) - place, len(words) - at) < least:
                continue
            seen.add(number)
            shared = sum(w in own for w in ordered)
            if shared >= least and index.needed[number] <= own and not any(other <= own for other in index.barred[number]):
                found[label] = max(found.get(label, 0.0), shared / len(ordered))
    return found


def notices_in_passages(index: NoticeIndex, numbers: np.ndarray, words: np.ndarray, lines: np.ndarray) -> Iterator[tuple[int, str, float]]:
    """Row, label and share of every passage that contains a notice to the threshold.

    ``numbers`` are those of all words of a block, ``words`` each row's range of
    them, and ``lines`` the words that follow a line break, in order.
    """
    rare = np.flatnonzero(np.isin(numbers, list(index.by_rare_word)))
    if not len(rare):
        return
    known = np.flatnonzero(numbers >= 0)
    after = np.searchsorted(rare, known)
    apart = np.minimum(np.abs(rare[np.minimum(after, len(rare) - 1)] - known), np.abs(known - rare[np.maximum(after - 1, 0)]))
    near = known[apart < max(index.lengths) + OTHER_WORDS]
    lines = np.append(lines, len(numbers))
    for number, ((ordered, least, _), length) in enumerate(zip(index.notices, index.lengths, strict=True)):
        # The fullest passages begin with a word of the notice; those with too few of its words are left out.
        own = near[np.isin(numbers[near], ordered)]
        lasts = own[least - 1:]
        firsts = own[:len(lasts)]
        rows = np.searchsorted(words, firsts, "right") - 1
        line_ends = lines[np.searchsorted(lines[:-1], firsts, "right")]
        ends = np.clip(line_ends, firsts + length + OTHER_WORDS_OVER_LINES, firsts + length + OTHER_WORDS)
        ends = np.minimum(ends, words[rows + 1])
        enough = lasts < ends
        for r, a, b in zip(rows[enough].tolist(), firsts[enough].tolist(), ends[enough].tolist(), strict=True):
            passage = sorted(set(numbers[a:b].tolist()) - {-1})
            for label, share in contained_notices(index, passage, number).items():
                yield r, label, share


def corpus_frequency(docs: DataFrame, known: np.ndarray) -> dict[int, int]:
    """How often each known word occurs in all texts. One row per known word reaches the driver."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known), np.int64)
        for batch in batches:
            for _, block in textblocks.blocks(batch, "text"):
                _, hashes, _ = word_hashes(block)
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                total += np.bincount(at[known[at] == hashes], minlength=len(known))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(known))), pa.array(total)], ["word", "n"])

    rows = docs.select("text").mapInArrow(counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    return {int(known[r["word"]]): r["n"] for r in rows}


def scan(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: list[tuple[str, str]] = NOTICES,
         contained: float = CONTAINED) -> DataFrame:
    """Find license phrases and notices in every whole text.

    Returns doc_id, n_words, n_base (places of phrases), first_word and
    last_word (the first and last of them, in words from 0), base_labels,
    labels (with those of notices; both arrays sorted and distinct) and score,
    the largest share of a notice that a passage contains, or 0 if none reaches
    the threshold. A null text counts as empty. Repeated rows give one row
    each, an empty table gives none, and columns other than doc_id and text are
    not read.
    """
    known = np.unique(np.concatenate([*_hashes_of(list(phrases)), *_hashes_of([text for text, _ in notices])]))
    index = build_index(corpus_frequency(docs, known), phrases, notices, contained, RELATED)
    held = docs.sparkSession.sparkContext.broadcast(index)
    schema = ("doc_id long, n_words long, n_base long, first_word long, last_word long, "
              "base_labels array<string>, labels array<string>, score double")

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in textblocks.blocks(batch, "text"):
                yield _scan_block(held.value, rows, block)

    return docs.select("doc_id", "text").mapInArrow(scanned, schema)


def _scan_block(index: NoticeIndex, rows: pa.RecordBatch, block: textblocks.TextBlock) -> pa.RecordBatch:
    starts, hashes, words = word_hashes(block)
    numbers = index.of(hashes) if len(hashes) else np.zeros(0, np.int64)
    n = block.rows
    row = np.repeat(np.arange(n), np.diff(words))
    count, first, last = np.zeros(n, np.int64), np.full(n, -1), np.full(n, -1)
    base: dict[int, set[str]] = {}
    for phrase, label in index.phrases:
        at = np.flatnonzero(numbers == phrase[0])
        at = at[at + len(phrase) <= len(numbers)]
        for k in range(1, len(phrase)):
            at = at[(numbers[at + k] == phrase[k]) & (row[at + k] == row[at])]
        for r, place in zip(row[at].tolist(), (at - words[row[at]]).tolist(), strict=True):
            count[r] += 1
            first[r] = place if first[r] < 0 else min(first[r], place)
            last[r] = max(last[r], place)
            base.setdefault(r, set()).add(label)

    labels, score = {r: set(own) for r, own in base.items()}, np.zeros(n)
    lines = np.searchsorted(starts, np.flatnonzero(block.data[:block.size] == ord("\n")))
    for r, label, share in notices_in_passages(index, numbers, words, lines):
        labels.setdefault(r, set()).add(label)
        score[r] = max(score[r], share)
    listed = lambda found: pa.array([sorted(found.get(r, ())) for r in range(n)], pa.list_(pa.string()))
    return pa.RecordBatch.from_arrays(
        [rows.column("doc_id"), pa.array(np.diff(words)), pa.array(count), pa.array(first, mask=first < 0), pa.array(last, mask=last < 0),
         listed(base), listed(labels), pa.array(score)],
        ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in the whole documents table, labels joined by commas."""
    found = scan(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.withColumns({k: F.array_join(k, ",") for k in ("base_labels", "labels")})
