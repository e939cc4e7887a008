"""Personal data in texts: exact patterns, and a sequence model for other spellings.

Patterns find addresses, numbers and cards in their standard forms. A
linear-chain conditional random field over word shapes adds the forms that the
patterns miss, such as a phone number without a country code. It is trained
from a small labelled table and decoded for all words of an Arrow batch at a
time; its numbers must also pass the checks that hold for their kind.
"""

from __future__ import annotations

import functools
import hashlib
import random
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carewatch.llm import textblocks

KINDS = ["email", "ip", "card", "phone"]
OUTSIDE = len(KINDS)
SPANS = "spans array<struct<kind: string, start: long, end: long>>"

_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match can only begin where its first run of digits begins.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")


def passes_luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(map(int, reversed(digits))):
        doubled = digit * 2 if place % 2 else digit
        total += doubled - 9 if doubled > 9 else doubled
    return total % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses that don't overlap, looked for around each @."""
    floor, at = 0, text.find("@")
    while at >= 0:
        start = floor + len(text[floor:at].rstrip(_LOCAL_PART))
        found = _DOMAIN.match(text, at + 1) if start < at else None
        floor = at + 1
        if found:
            yield start, found.end()
            floor = found.end()
        at = text.find("@", floor)


def patterns(text: str) -> list[tuple[int, int, int]]:
    """Spans (kind, start, end) in standard form, by kind and start; a match that fails its check is dropped."""
    found = [(0, a, b) for a, b in emails(text)] if "@" in text else []
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = _NOT_DIGIT.sub("", m[0])
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((2, *m.span()))
    if "+" in text:
        found += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return found


def labelled_lines(count: int = 400, seed: int = 7) -> list[list[tuple[str, int]]]:
    """A small table of words with their kinds. All of its personal data is made up for training."""
    draw = random.Random(seed)
    digits = lambda n: "".join(draw.choice("0123456789") for _ in range(n))
    letters = lambda n: "".join(draw.choice("abcdefghiklmnoprstuvw") for _ in range(n))
    part = lambda: draw.choice([draw.randint(0, 9), draw.randint(10, 99), draw.randint(100, 255)])
    name = lambda: letters(5) + draw.choice(["", "." + letters(4), digits(2)])
    plain = [
        lambda: letters(draw.randint(1, 10)), lambda: letters(draw.randint(2, 9)).capitalize(), lambda: letters(5) + draw.choice(",.;:!?"),
        lambda: letters(4).upper(), lambda: digits(draw.randint(1, 6)), lambda: digits(1) + "." + digits(draw.randint(1, 3)),
        lambda: f"{digits(4)}-{digits(2)}-{digits(2)}", lambda: f"{digits(2)}:{digits(2)}", lambda: f"{digits(1)},{digits(3)}", lambda: f"${digits(3)}",
        lambda: f"({digits(4)})", lambda: f"v{digits(1)}.{digits(1)}.{digits(1)}", lambda: digits(draw.randint(20, 30)), lambda: f'"{letters(3)}{digits(9)}{letters(4)}"',
        lambda: "|", lambda: "=", lambda: letters(5) + "***", lambda: f"http://{letters(5)}.example.com/{digits(3)}"]
    forms = [
        (0, lambda: f"{letters(5)}.{digits(2)}@{letters(5)}.example.com"), (0, lambda: f"{name()}[at]{letters(6)}.example.org"),
        (0, lambda: f"{name()}(at){letters(6)}.example.org"), (1, lambda: ".".join(str(part()) for _ in range(4))),
        (1, lambda: "[.]".join(str(part()) for _ in range(4))),
        (2, lambda: digits(16)), (2, lambda: " ".join(digits(4) for _ in range(4))), (2, lambda: ".".join(digits(4) for _ in range(4))),
        (3, lambda: f"+{digits(1)} ({digits(3)}) {digits(3)}-{digits(4)}"), (3, lambda: f"({digits(3)}) {digits(3)}-{digits(4)}"),
        (3, lambda: f"{digits(3)}-{digits(3)}-{digits(4)}"), (3, lambda: f"{digits(3)}.{digits(3)}.{digits(4)}")]
    lines = []
    for _ in range(count):
        words = [(draw.choice(plain)(), OUTSIDE) for _ in range(draw.randint(3, 12))]
        if draw.random() < 0.7:
            kind, form = draw.choice(forms)
            at = draw.randint(0, len(words))
            words[at:at] = [(w, kind) for w in (form() + draw.choice(["", "", ".", ","])).split(" ")]
        lines.append(words)
    return lines


_NOT_SPACE = textblocks.byte_set(textblocks.WHITE_SPACE, inverted=True)
# Letters and digits are reduced to one of their kind, and bytes beyond ASCII count as letters.
_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[list(_LOCAL_PART[:52].encode())] = ord("a")
_SHAPE[0x80:] = ord("a")
_SHAPE[list(b"0123456789")] = ord("9")
FEATURES = 1 << 12
_TEMPLATES = 4


def word_features(block: textblocks.TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word starts, lengths and rows' ranges, and the features of each word.

    They are its shape, its shape with the number of digits, and the shapes
    before and after it in the row. Runs of one sign count as a single one.
    """
    starts, lengths, rows = textblocks.word_spans(block, _NOT_SPACE)
    shape = _SHAPE[block.data]
    kept = np.ones(block.size, bool)
    kept[1:] = shape[1:block.size] != shape[:block.size][:-1]
    kept[starts] = True
    places = np.concatenate([[0], np.cumsum(kept)])
    short = np.concatenate([shape[:block.size][kept], np.zeros(textblocks.PADDING, np.uint8)])
    hashes = textblocks.span_hashes(short, places[starts], places[starts + lengths] - places[starts])
    digits = np.concatenate([[0], np.cumsum(shape[:block.size] == ord("9"))])
    digits = np.minimum(digits[starts + lengths] - digits[starts], 20).astype(np.uint64)
    before, after = np.zeros_like(hashes), np.zeros_like(hashes)
    before[1:], after[:-1] = hashes[:-1], hashes[1:]
    filled = np.diff(rows) > 0
    before[rows[:-1][filled]], after[rows[1:][filled] - 1] = 0, 0
    keys = [hashes, textblocks.mix(hashes + digits + np.uint64(1)), before, after]
    return starts, lengths, rows, np.stack([(k % np.uint64(FEATURES)).astype(np.int32) + t * FEATURES for t, k in enumerate(keys)], axis=1)


@dataclass
class Field:
    """Weights of a linear-chain conditional random field: by feature and label, and by pair of labels."""

    words: np.ndarray
    changes: np.ndarray


def train(lines: list[list[tuple[str, int]]], rounds: int = 80, rate: float = 0.2, decay: float = 1e-3) -> Field:
    """Fit the field to labelled lines by gradient ascent on their likelihood (Adam steps)."""
    texts = pa.array([" ".join(w for w, _ in line) for line in lines], pa.string())
    *_, rows, features = word_features(textblocks.from_array(texts))
    longest, count = max(map(len, lines)), len(KINDS) + 1
    # Shorter lines are filled with words of an own feature whose label is OUTSIDE.
    blank = _TEMPLATES * FEATURES
    own = np.full((len(lines), longest, _TEMPLATES), blank)
    wanted = np.full((len(lines), longest), OUTSIDE)
    for k, line in enumerate(lines):
        own[k, :len(line)], wanted[k, :len(line)] = features[rows[k]:rows[k + 1]], [label for _, label in line]
    truth = np.eye(count)[wanted]
    weights = [np.zeros((blank + 1, count)), np.zeros((count, count))]
    steps = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    for turn in range(1, rounds + 1):
        scores, changes = weights[0][own].sum(axis=2), weights[1]
        forward, backward = np.zeros_like(scores), np.zeros_like(scores)
        forward[:, 0] = scores[:, 0]
        for t in range(1, longest):
            forward[:, t] = scores[:, t] + np.logaddexp.reduce(forward[:, t - 1, :, None] + changes, axis=1)
            back = longest - 1 - t
            backward[:, back] = np.logaddexp.reduce(changes + (scores[:, back + 1] + backward[:, back + 1])[:, None, :], axis=2)
        norm = np.logaddexp.reduce(forward[:, -1], axis=1)
        single = np.exp(forward + backward - norm[:, None, None])
        pairs = np.exp(forward[:, :-1, :, None] + changes + (scores + backward)[:, 1:, None, :] - norm[:, None, None, None])
        by_word = np.zeros_like(weights[0])
        np.add.at(by_word, own, (truth - single)[:, :, None, :])
        by_pair = np.einsum("nti,ntj->ij", truth[:, :-1], truth[:, 1:]) - pairs.sum(axis=(0, 1))
        for w, slope, (mean, square) in zip(weights, (by_word, by_pair), steps, strict=True):
            slope = slope / len(lines) - decay * w
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope**2 - square)
            w += rate * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.999**turn)) + 1e-8)
    return Field(weights[0][:blank].astype(np.float32), weights[1])


def decode(field: Field, features: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The best label of every word under the field.

    A word whose score for OUTSIDE exceeds all others by more than any changes
    of label could win back is OUTSIDE on the best path. Such words split the
    rows into short chains, which are decoded together by Viterbi.
    """
    scores = field.words[features[:, 0]].astype(np.float64)
    for t in range(1, _TEMPLATES):
        scores += field.words[features[:, t]]
    labels = np.full(len(scores), OUTSIDE)
    sure = scores[:, OUTSIDE] - scores[:, :OUTSIDE].max(axis=1) > 2 * (field.changes.max() - field.changes.min())
    open_ = np.flatnonzero(~sure)
    if not len(open_):
        return labels
    row = np.searchsorted(rows, open_, "right")
    first = np.ones(len(open_), bool)
    first[1:] = (open_[1:] != open_[:-1] + 1) | (row[1:] != row[:-1])
    starts = np.flatnonzero(first)
    counts = np.diff(np.append(starts, len(open_)))
    order = np.argsort(-counts, kind="stable")
    starts, counts = starts[order], counts[order]
    own = scores[open_]
    heads, tails = open_[starts], open_[starts + counts - 1]
    # The certain words beside a chain take part through their changes of label.
    own[starts] += np.where(np.isin(heads, rows), 0, 1)[:, None] * field.changes[OUTSIDE]
    own[starts + counts - 1] += np.where(np.isin(tails + 1, rows), 0, 1)[:, None] * field.changes[:, OUTSIDE]
    running = np.searchsorted(-counts, -np.arange(int(counts[0])), "left").tolist()
    best, came = own[starts], np.zeros(own.shape, np.int8)
    for step in range(1, len(running)):
        at = starts[:running[step]] + step
        paths = best[:len(at), :, None] + field.changes
        came[at] = paths.argmax(axis=1)
        best[:len(at)] = paths.max(axis=1) + own[at]
    last, found = best.argmax(axis=1), np.zeros(len(own), np.int64)
    for step in range(len(running) - 1, -1, -1):
        at = starts[:running[step]] + step
        found[at] = last[:len(at)]
        if step:
            last[:len(at)] = came[at, last[:len(at)]]
    labels[open_] = found
    return labels


_TRIMMED = ".,;:!?\"'"
# No value goes on after a word that ends with one of these.
_ENDING = np.isin(np.arange(256), list(b",;:!?\"'"))
# The most words of one value, such as a card number in groups of four digits or a phone number in pairs.
_MOST_WORDS = [1, 1, 5, 7]
# Signs are taken once and never given back, so the time is in proportion to the text.
_ADDRESS = re.compile(r"[\w.%+-]++[^\w\s]{0,2}(?:at|@)[^\w\s]{0,2}[\w-]++(?:[(\[{]?\.[)\]}]?[\w-]++)++")


def plausible(kind: int, text: str) -> bool:
    """Whether a span that the field found can be what its label says."""
    digits = _NOT_DIGIT.sub("", text)
    if kind == 0:
        return bool(_ADDRESS.fullmatch(text))
    if kind == 1:
        parts = [p for p in _NOT_DIGIT.split(text) if p]
        return len(parts) == 4 and all(len(p) < 4 and int(p) < 256 for p in parts) and not re.search(r"[A-Za-z]", text)
    if kind == 2:
        return 13 <= len(digits) <= 19 and len(set(digits)) > 1 and passes_luhn(digits) and not re.search(r"[A-Za-z]", text)
    return 10 <= len(digits) <= 15 and bool(re.fullmatch(r"\+?[0-9]{0,3}[ .-]?\(?[0-9]{2,4}\)?[ .-][0-9]{2,4}([ .-][0-9]{2,4}){1,3}", text))


def _values(kind: int, text: str, words: list[tuple[int, int]], ends: list[bool]) -> Iterator[tuple[int, int]]:
    """The values among neighbouring words of one kind: start and end in bytes of ``text``'s block.

    Each value takes as many words as it can. ``ends`` tells after which words it must stop.
    """
    at = 0
    while at < len(words):
        most = min(at + _MOST_WORDS[kind], len(words))
        most = next((k + 1 for k in range(at, most) if ends[k]), most)
        for to in range(most, at, -1):
            start, end = words[at][0], words[to - 1][1]
            own = text[start:end].encode("latin-1").decode("utf-8")
            cut = own.rstrip(_TRIMMED)
            begin = len(cut) - len(cut.lstrip(_TRIMMED))
            if plausible(kind, cut[begin:]):
                # What is trimmed is ASCII, a byte a character.
                yield start + begin, end - (len(own) - len(cut))
                at = to - 1
                break
        at += 1


def _found_by_field(field: Field, block: textblocks.TextBlock) -> dict[int, list[tuple[int, int, int]]]:
    """Spans that the field finds, by row: kind, and start and end in code points.

    Neighbouring words of one kind may be several values. None goes on over a line break.
    """
    starts, lengths, rows, features = word_features(block)
    labels = decode(field, features, rows)
    some = np.flatnonzero(labels != OUTSIDE)
    found: dict[int, list[tuple[int, int, int]]] = {}
    if not len(some):
        return found
    body = block.data[:block.size]
    row = np.searchsorted(rows, some, "right") - 1
    line = np.searchsorted(np.flatnonzero(body == ord("\n")), starts[some])
    first = np.ones(len(some), bool)
    first[1:] = ((some[1:] != some[:-1] + 1) | (row[1:] != row[:-1]) | (line[1:] != line[:-1]) | (labels[some[1:]] != labels[some[:-1]]))
    begins = np.flatnonzero(first)
    points = np.concatenate([[0], np.cumsum((body & 0xC0) != 0x80)])
    spans = list(zip(starts[some].tolist(), (starts[some] + lengths[some]).tolist(), strict=True))
    ends = _ENDING[body[starts[some] + lengths[some] - 1]].tolist()
    # One character a byte, so that places in the block are places in the text.
    text = body.tobytes().decode("latin-1")
    for a, b in zip(begins.tolist(), [*begins[1:].tolist(), len(some)], strict=True):
        r, kind = int(row[a]), int(labels[some[a]])
        base = points[block.offsets[r]]
        for start, end in _values(kind, text, spans[a:b], ends[a:b]):
            found.setdefault(r, []).append((kind, int(points[start] - base), int(points[end] - base)))
    return found


def find(docs: DataFrame, field: Field | None = None) -> DataFrame:
    """All personal data in every whole text: doc_id, base and spans.

    Both are arrays of kind, start and end in code points (end exclusive), in
    the order of KINDS and then of start. ``base`` has the standard forms alone;
    ``spans`` adds what the field finds beside them. A null text counts as empty
    and has no spans. Repeated rows give one row each, and columns other than
    doc_id and text are not read.
    """
    held = docs.sparkSession.sparkContext.broadcast(field or standard_field())

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in textblocks.blocks(batch, "text"):
                added = _found_by_field(held.value, block)
                base, spans = [], []
                for r, text in enumerate(rows.column("text").to_pylist()):
                    own = patterns(text or "")
                    base.append(own)
                    more = [s for s in added.get(r, []) if all(s[2] <= a or b <= s[1] for _, a, b in own)]
                    spans.append(sorted(own + more) if more else own)
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), _span_lists(base), _span_lists(spans)], ["doc_id", "base", "spans"])

    return docs.select("doc_id", "text").mapInArrow(searched, f"doc_id long, {SPANS.replace('spans', 'base')}, {SPANS}")


@functools.cache
def standard_field() -> Field:
    """The field trained from the library's own labelled table."""
    return train(labelled_lines())


def _span_lists(rows: list[list[tuple[int, int, int]]]) -> pa.Array:
    flat = [s for spans in rows for s in spans]
    parts = pa.StructArray.from_arrays(
        [pa.array([KINDS[k] for k, _, _ in flat], pa.string()), pa.array([a for _, a, _ in flat], pa.int64()), pa.array([b for _, _, b in flat], pa.int64())],
        ["kind", "start", "end"])
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, rows)]), pa.int32()), parts)


def redact(docs: DataFrame, field: Field | None = None) -> DataFrame:
    """The same rows and columns, with personal data in ``text`` replaced by its kind in brackets.

    A null text stays null. Spans of several kinds that overlap are replaced as one.
    """
    held = docs.sparkSession.sparkContext.broadcast(field or standard_field())

    def redacted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in textblocks.blocks(batch, "text"):
                added, texts = _found_by_field(held.value, block), rows.column("text").to_pylist()
                for r, text in enumerate(texts):
                    if text:
                        texts[r] = _without(text, patterns(text) + added.get(r, []))
                yield rows.set_column(rows.schema.get_field_index("text"), rows.schema.field("text"), pa.array(texts, rows.schema.field("text").type))

    return docs.mapInArrow(redacted, docs.schema)


def _without(text: str, spans: list[tuple[int, int, int]]) -> str:
    parts, at = [], 0
    for start, end, kind in sorted((a, b, k) for k, a, b in spans):
        if start >= at:
            parts += [text[at:start], f"[{KINDS[kind]}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def joined_spans(spans: str) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in the whole documents table: counts of standard forms, their digest, and all spans."""
    found = find(spark.read.parquet(f"{folder}/documents.parquet"))
    counts = [_count("base", k).alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(joined_spans("base"), 256).alias("base_sha256"), joined_spans("spans").alias("spans"))
