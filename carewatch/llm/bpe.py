"""Byte-pair encoding and decoding of whole texts with a public tokenizer file.

Words repeat, so each task encodes every distinct word of its rows once. All
distinct words lie in one symbol array with an index from each mergeable pair
to its positions. Merge ranks are applied in ascending order: a rank takes all
positions of its pair at once, and only the pairs beside them enter the index
anew. Texts are never cut and nothing is shuffled.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from carewatch.llm import textblocks

TOKENIZER_FILE = "word_bpe_49k.json"
SEGMENT_BYTES = 4 << 20

# The pre-tokenizer's pattern and normalizer steps that this encoder carries out.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
NORMALIZERS = ["NFC", "Replace", "Lowercase"]
SUFFIX = "</w>"

# Unicode's White_Space characters.
SPACES = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

SPACE, LETTER, NUMBER, OTHER, SPECIAL, ROW_END = range(6)
# Lone surrogates never occur in valid text, so they can stand for special tokens and row ends.
_SPECIAL_AT, _ROW_END_AT = 0xD800, 0xDFFF


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@functools.cache
def character_classes() -> np.ndarray:
    """The class of every code point by its Unicode general category."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    table[SPACES] = SPACE
    table[_SPECIAL_AT:_ROW_END_AT] = SPECIAL
    table[_ROW_END_AT] = ROW_END
    return table


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


@dataclass
class Encoded:
    """Token ids of consecutive rows: ``ids`` and the rows' ``offsets`` in it."""

    ids: np.ndarray
    offsets: np.ndarray


class PairIndexEncoder:
    """Encodes texts as the tokenizer file defines, without added special tokens."""

    def __init__(self, definition: bytes):
        parts = json.loads(definition)
        model, steps = parts["model"], (parts["normalizer"] or {}).get("normalizers", [])
        pattern = (parts["pre_tokenizer"] or {}).get("pretokenizers", [{}])[0].get("pattern", {}).get("Regex")
        if [s["type"] for s in steps] != NORMALIZERS or pattern != SPLIT_PATTERN or model.get("end_of_word_suffix") != SUFFIX:
            raise ValueError("the tokenizer file's normalizer, split pattern or word ends are not supported")
        vocab = model["vocab"]
        self.specials = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.tokens = [""] * (max([*vocab.values(), *self.specials.values()]) + 1)
        for token, number in [*vocab.items(), *self.specials.items()]:
            self.tokens[number] = token
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.left = [vocab[a] for a, _ in merges]
        self.right = [vocab[b] for _, b in merges]
        self.made = [vocab[a + b] for a, b in merges]
        self.inner = np.array([vocab[c] for c in byte_characters()], np.int32)
        self.final = np.array([vocab[c + SUFFIX] for c in byte_characters()], np.int32)
        rank_of = {made: rank for rank, made in enumerate(self.made)}
        if len(rank_of) < len(merges) or any(max(rank_of.get(a, -1), rank_of.get(b, -1)) >= rank
                                             for rank, (a, b) in enumerate(zip(self.left, self.right, strict=True))):
            raise ValueError("a merge comes before the merges that make its parts")
        self.width = len(self.tokens)
        keys = np.array(self.left, np.int64) * self.width + np.array(self.right, np.int64)
        self.key_rank = np.argsort(keys)
        self.keys = keys[self.key_rank]
        self.none = len(merges)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each symbol pair; ``none`` where there is no merge."""
        keys = left.astype(np.int64) * self.width + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.key_rank[at], self.none)

    @functools.cached_property
    def byte_ranks(self) -> np.ndarray:
        """Ranks of the pairs of two bytes; the second half is for pairs that end a word."""
        first, second = np.repeat(self.inner, 256), np.arange(65536) % 256
        return np.concatenate([self.ranks(first, self.inner[second]), self.ranks(first, self.final[second])])

    def encode_words(self, data: np.ndarray, lengths: np.ndarray) -> Encoded:
        """Token ids of words that stand one after another in ``data``; no word is empty."""
        size, ends = len(data), np.cumsum(lengths)
        # Position 0 is the border on either side of every word.
        symbol = np.empty(size + 1, np.int32)
        symbol[0] = -1
        symbol[1:] = self.inner[data]
        symbol[ends] = self.final[data[ends - 1]]
        after = np.arange(1, size + 2, dtype=np.int32)
        before = np.arange(-1, size, dtype=np.int32)
        after[ends] = 0
        before[ends - lengths + 1] = 0

        closes = np.zeros(size, np.int64)
        closes[ends - 1] = 65536
        paired = np.ones(size, bool)
        paired[ends - 1] = False
        at = np.flatnonzero(paired)
        rank = self.byte_ranks[data[at].astype(np.int64) * 256 + data[at + 1] + closes[at + 1]]
        positions: dict[int, list[np.ndarray]] = defaultdict(list)

        def index(rank: np.ndarray, at: np.ndarray) -> None:
            order = np.argsort(rank, kind="stable")
            rank, at = rank[order], at[order]
            cuts = np.flatnonzero(rank[1:] != rank[:-1]) + 1
            begin = 0
            for r, end in zip(rank[np.concatenate([[0], cuts])].tolist(), [*cuts.tolist(), len(rank)], strict=True):
                positions[r].append(at[begin:end])
                begin = end

        found = rank < self.none
        if found.any():
            index(rank[found].astype(np.uint16) if self.none < 65536 else rank[found], (at[found] + 1).astype(np.int32))
        for r in range(self.none):
            if r not in positions:
                continue
            held = positions.pop(r)
            at = held[0] if len(held) == 1 else np.concatenate(held)
            left, right, made = self.left[r], self.right[r], self.made[r]
            second = after[at]
            at = at[(symbol[at] == left) & (symbol[second] == right)]
            if left == right and len(at) > 1:
                at = self.without_overlaps(np.sort(at), after)
            if not len(at):
                continue
            second = after[at]
            third = after[second]
            symbol[at], symbol[second] = made, -1
            after[at], before[third] = third, at
            first = before[at]
            beside = symbol[first]
            # A neighbour that was itself just made has this pair on its right.
            ahead = (first > 0) & (beside != made)
            behind = third > 0
            pairs = np.concatenate([first[ahead], at[behind]])
            if not len(pairs):
                continue
            rank = self.ranks(symbol[pairs], symbol[after[pairs]])
            found = rank < self.none
            if found.any():
                index(rank[found], pairs[found])
        kept = symbol[1:] >= 0
        return Encoded(symbol[1:][kept], np.concatenate([[0], np.cumsum(kept)[ends - 1]]))

    @staticmethod
    def without_overlaps(at: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Every other position of each chain in which a pair shares a symbol with the next."""
        starts = np.concatenate([[True], after[at[:-1]] != at[1:]])
        chain = np.flatnonzero(starts)[np.cumsum(starts) - 1]
        return at[(np.arange(len(at)) - chain) % 2 == 0]

    def split(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Normalised bytes of all texts, word starts and lengths, and each row's range of words."""
        joined = chr(_ROW_END_AT).join([*texts, ""])
        for k, content in enumerate(self.specials):
            joined = joined.replace(content, chr(_SPECIAL_AT + k))
        if not joined.isascii():
            # Lower-casing goes character by character, without the final form of sigma.
            joined = unicodedata.normalize("NFC", joined).replace("Σ", "σ")
        raw = joined.lower().encode("utf-8", "surrogatepass")
        data = np.zeros(len(raw) + textblocks.PADDING, np.uint8)
        data[:len(raw)] = np.frombuffer(raw, np.uint8)
        body = data[:len(raw)]

        table = character_classes()
        kind = table[:256][body]
        lead, points, lengths = textblocks.wide_characters(data, len(body))
        for k in range(4):
            kind[lead[lengths > k] + k] = table[points[lengths > k]]

        first = np.ones(len(body), bool)
        first[1:] = kind[1:] != kind[:-1]
        first |= (kind == NUMBER) | (kind == SPECIAL) | (kind == ROW_END)
        first &= (body & 0xC0) != 0x80
        self.split_contractions(body, kind, first)
        starts = np.flatnonzero(first)
        ends = np.append(starts[1:], len(body))
        row_ends = np.flatnonzero(kind[starts] == ROW_END)
        words = (kind[starts] != SPACE) & (kind[starts] != ROW_END)
        counts = np.concatenate([[0], np.cumsum(words)[row_ends]])
        return data, starts[words].astype(np.int32), (ends - starts)[words].astype(np.int32), counts

    @staticmethod
    def split_contractions(body: np.ndarray, kind: np.ndarray, first: np.ndarray) -> None:
        """Let 's, 't, 'm, 'd, 're, 've and 'll be words of their own, whatever letters follow."""
        mark = np.flatnonzero((body == ord("'")) & first)
        mark = mark[kind[mark + 1] == LETTER]
        one, two = body[mark + 1], body[np.minimum(mark + 2, len(body) - 1)]
        short = np.isin(one, list(b"stmd"))
        long = (np.isin(one, list(b"rv")) & (two == ord("e"))) | ((one == ord("l")) & (two == ord("l")))
        first[mark[short | long] + 1] = False
        for chosen, length in ((mark[short], 2), (mark[long], 3)):
            first[chosen + length] = True

    def words_of(self, blocks: list[list[str]]) -> tuple[Encoded, list[tuple[np.ndarray, np.ndarray]]]:
        """Encode the distinct words of all blocks by one pair index.

        Returns their ids and, for each block, its words as numbers of distinct
        words and its rows' ranges of words.
        """
        parts = [self.split(texts) for texts in blocks]
        codes, _ = pd.factorize(np.concatenate([textblocks.span_hashes(d, s, n) for d, s, n, _ in parts]))
        codes = codes.astype(np.int32)
        # Codes are numbered by first appearance, so a new highest code marks a new word.
        highest = np.maximum.accumulate(codes)
        new = np.ones(len(codes), bool)
        new[1:] = highest[1:] > highest[:-1]
        cuts = np.cumsum([0, *(len(s) for _, s, _, _ in parts)])
        data, lengths = [], []
        for (d, s, n, _), a, b in zip(parts, cuts[:-1], cuts[1:], strict=True):
            data.append(d[textblocks.ranges(s[new[a:b]], n[new[a:b]])])
            lengths.append(n[new[a:b]])
        data, lengths = np.concatenate(data), np.concatenate(lengths)
        special = self.special_words(data, lengths)
        words = self.encode_words(data, lengths) if len(lengths) else Encoded(np.zeros(0, np.int32), np.zeros(1, np.int64))
        if special:
            one = {word: np.array([number], np.int32) for word, number in special}
            each = [one.get(w, words.ids[a:b]) for w, (a, b) in enumerate(zip(words.offsets[:-1], words.offsets[1:], strict=True))]
            words = Encoded(np.concatenate(each), np.cumsum([0, *map(len, each)]))
        return words, [(codes[a:b], rows) for (_, _, _, rows), a, b in zip(parts, cuts[:-1], cuts[1:], strict=True)]

    def encode_texts(self, blocks: list[list[str]]) -> Iterator[Encoded]:
        """Token ids of each block of texts."""
        words, parts = self.words_of(blocks)
        sizes = np.diff(words.offsets)
        for own, rows in parts:
            counts = sizes[own]
            ends = np.concatenate([[0], np.cumsum(counts)])
            yield Encoded(words.ids[textblocks.ranges(words.offsets[own], counts)], ends[rows])

    def count_texts(self, blocks: list[list[str]]) -> Iterator[np.ndarray]:
        """The number of tokens of each text, by block."""
        words, parts = self.words_of(blocks)
        sizes = np.diff(words.offsets)
        for own, rows in parts:
            yield textblocks.row_sums(sizes[own], rows)

    def special_words(self, data: np.ndarray, lengths: np.ndarray) -> list[tuple[int, int]]:
        """Which distinct words stand for special tokens, and the ids of those."""
        starts = np.cumsum(lengths) - lengths
        found = np.flatnonzero((lengths == 3) & (data[starts] == 0xED)) if len(lengths) else []
        words = {chr(_SPECIAL_AT + k).encode("utf-8", "surrogatepass"): n for k, n in enumerate(self.specials.values())}
        return [(int(w), words[k]) for w in found if (k := data[starts[w]:starts[w] + 3].tobytes()) in words]

    def decode(self, ids: list[int]) -> str:
        """The text of token ids as the file defines it: without a decoder, tokens joined by spaces."""
        return " ".join(map(self.tokens.__getitem__, ids))


@functools.lru_cache(maxsize=2)
def _encoder(definition: bytes) -> PairIndexEncoder:
    return PairIndexEncoder(definition)


def read_definition(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def segments(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[list[tuple[pa.RecordBatch, list[str]]]]:
    """Blocks of rows with their texts, gathered until they hold about SEGMENT_BYTES."""
    held, size = [], 0
    for batch in batches:
        for rows, block in textblocks.blocks(batch, column):
            held.append((rows, [t or "" for t in rows.column(column).to_pylist()]))
            size += block.size
            if size >= SEGMENT_BYTES:
                yield held
                held, size = [], 0
    if held:
        yield held


def map_encoded(docs: DataFrame, tokenizer: str, emit: Callable[[pa.RecordBatch, Encoded, PairIndexEncoder], pa.RecordBatch],
                schema: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every text and turn each block of rows and its ids into output rows by ``emit``.

    The tokenizer file is read here and sent to the executors, which need no
    copy of it. Its size does not depend on the data.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        for held in segments(batches, "text"):
            for (rows, _), encoded in zip(held, encoder.encode_texts([texts for _, texts in held]), strict=True):
                yield emit(rows, encoded, encoder)

    return docs.select(docs[id_column].alias("id"), docs[text_column].alias("text")).mapInArrow(encode, schema)


def _digests(rows: pa.RecordBatch, encoded: Encoded, encoder: PairIndexEncoder) -> pa.RecordBatch:
    names = _decimal_names(encoder.width)
    ids, decoded = [], []
    for a, b in zip(encoded.offsets[:-1].tolist(), encoded.offsets[1:].tolist(), strict=True):
        own = encoded.ids[a:b].tolist()
        ids.append(hashlib.sha256(" ".join(map(names.__getitem__, own)).encode()).hexdigest())
        decoded.append(hashlib.sha256(encoder.decode(own).encode()).hexdigest())
    return pa.RecordBatch.from_arrays(
        [rows.column("id"), pa.array(np.diff(encoded.offsets), pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())],
        ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


@functools.cache
def _decimal_names(count: int) -> list[str]:
    return [str(n) for n in range(count)]


def encode(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of every text: doc_id, ids (array of int).

    A null or empty text has an empty array. Special tokens are not added;
    their strings inside a text become their ids. Repeated rows are encoded
    each; other columns of ``docs`` are not read.
    """
    def emit(rows: pa.RecordBatch, encoded: Encoded, _: PairIndexEncoder) -> pa.RecordBatch:
        ids = pa.ListArray.from_arrays(pa.array(encoded.offsets, pa.int32()), pa.array(encoded.ids, pa.int32()))
        return pa.RecordBatch.from_arrays([rows.column("id"), ids], ["doc_id", "ids"])

    return map_encoded(docs, tokenizer, emit, "doc_id long, ids array<int>", id_column, text_column)


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """The text of token ids (doc_id, ids) as doc_id, text; null ids give an empty text."""
    definition = encoded.sparkSession.sparkContext.broadcast(read_definition(tokenizer))

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        for batch in batches:
            decoded = [encoder.decode(ids or []) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(decoded, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(texts, "doc_id long, text string")


def encoding_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Digests of every document's encoding and of its round trip back to text.

    Returns doc_id, n_tokens, ids_sha256 (decimal ids joined by spaces) and
    decoded_sha256. A null text counts as empty.
    """
    return map_encoded(docs, tokenizer, _digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode the whole documents table with the default tokenizer."""
    return encoding_digests(spark.read.parquet(f"{folder}/documents.parquet"), default_tokenizer())
