"""Text columns as numpy arrays: bytes, word spans and span hashes.

The corpus operators work on whole texts inside Arrow batches. A block holds
the UTF-8 bytes of some consecutive rows, so that one numpy call handles every
word of all of them. Blocks are bounded in bytes (a single longer text forms a
block of its own), which bounds the memory of a task whatever its batch size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20
PADDING = 8
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])

_MIX_1, _MIX_2 = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)
_SHIFT = np.uint64(33)
_LOW_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)


@dataclass
class TextBlock:
    """Rows of a text column: ``data`` (uint8, followed by padding) and row ``offsets``."""

    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    @property
    def size(self) -> int:
        return int(self.offsets[-1])

    def text(self, row: int) -> bytes:
        return self.data[self.offsets[row]:self.offsets[row + 1]].tobytes()


def from_array(texts: pa.Array) -> TextBlock:
    """A block over an Arrow string array; null texts count as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
    first, last = int(offsets[0]), int(offsets[-1])
    padded = np.zeros(last - first + PADDING, np.uint8)
    if last > first:
        padded[:last - first] = np.frombuffer(data, np.uint8, last - first, first)
    return TextBlock(padded, offsets - first)


def blocks(batch: pa.RecordBatch, column: str, most: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, TextBlock]]:
    """Consecutive slices of a batch with the text of each as a block of about ``most`` bytes."""
    texts = batch.column(column)
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(ends):
        done = int(ends[at - 1]) if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + most, "right")))
        yield batch.slice(at, to - at), from_array(texts.slice(at, to - at))
        at = to


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every span, one span after another."""
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, np.int64)
    ends = np.cumsum(lengths)
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def byte_set(members: bytes, inverted: bool = False) -> np.ndarray:
    """A table of 256 flags, true for ``members`` (or for all others)."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return ~table if inverted else table


def word_spans(block: TextBlock, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of word bytes within a row: starts, lengths, and each row's range of words."""
    inside = is_word[block.data[:block.size]]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    row_starts = block.offsets[:-1][np.diff(block.offsets) > 0]
    first[row_starts] = inside[row_starts]
    before = row_starts[row_starts > 0] - 1
    last[before] = inside[before]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1 - starts, np.searchsorted(starts, block.offsets)


def wide_characters(data: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Characters beyond ASCII in the first ``size`` bytes: positions, code points and lengths in bytes."""
    lead = np.flatnonzero(data[:size] >= 0xC0)
    b = [data[lead + k].astype(np.int32) for k in range(4)]
    lengths = 2 + (b[0] >= 0xE0) + (b[0] >= 0xF0)
    low = [x & 63 for x in b]
    points = np.choose(lengths - 2, [(b[0] & 31) << 6 | low[1], (b[0] & 15) << 12 | low[1] << 6 | low[2],
                                     (b[0] & 7) << 18 | low[1] << 12 | low[2] << 6 | low[3]])
    return lead, points, lengths


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalising steps of MurmurHash3)."""
    values = (values ^ (values >> _SHIFT)) * _MIX_1
    values = (values ^ (values >> _SHIFT)) * _MIX_2
    return values ^ (values >> _SHIFT)


def span_hashes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes, read eight at a time. ``data`` must end with padding."""
    eights = np.ndarray((max(len(data) - 7, 0),), "<u8", data, strides=(1,))
    found = mix(lengths.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    at, left, rows = starts, lengths, None
    while len(at):
        chunk = eights[at] & _LOW_BYTES[np.minimum(left, 8)]
        if rows is None:
            found = mix(found ^ chunk)
        else:
            found[rows] = mix(found[rows] ^ chunk)
        more = np.flatnonzero(left > 8)
        rows = more if rows is None else rows[more]
        at, left = at[more] + 8, left[more] - 8
    return found


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of the values in each row's range; empty ranges give 0."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]
