"""Vectorised hashing of words and word windows over batches of whole texts.

Words are maximal runs of bytes other than space and the control characters tab to
carriage return. All hashes are 64-bit, depend only on the text and so agree between
executors and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import copy

import numpy as np
import pyarrow as pa

#: Odd multipliers of the hashes over bytes and over words.
_BYTE_BASE, _WORD_BASE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
#: Masks that keep the first n of eight bytes.
_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
#: Bytes of text hashed at once; a longer text makes a block of its own.
BLOCK_BYTES = 2_000_000


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def blocks(batch: pa.RecordBatch, column: str = "text", limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into consecutive slices whose texts hold about `limit` bytes each."""
    lengths = batch.column(column).cast(pa.large_string())
    ends = np.frombuffer(lengths.buffers()[1], np.int64)[lengths.offset : lengths.offset + len(lengths) + 1]
    start = 0
    while start < len(batch):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + limit, "right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and the places where each begins and the last ends."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def slice_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash slices of `data` eight bytes at a time; each step handles only slices that long."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    left, at, rows = ends - starts, starts, slice(None)
    out = left.astype(np.uint64)
    while len(left):
        piece = eight[at] & _MASKS[np.minimum(left, 8)]
        out[rows] = (out[rows] ^ piece) * _BYTE_BASE
        out[rows] ^= out[rows] >> np.uint64(29)
        longer = np.flatnonzero(left > 8)
        rows = longer if isinstance(rows, slice) else rows[longer]
        left, at = left[longer] - 8, at[longer] + 8
    return mix(out)


class Words:
    """The words of a block of texts: their hashes and where each text's words lie.

    `hashes[i]` is the hash of word i; text r owns words `first[r]` to `first[r + 1]`;
    `starts` and `ends` are byte positions in `data`. A null text has no words.
    """

    def __init__(self, texts: pa.Array):
        data, offsets = text_bytes(texts)
        inside = (data != 32) & ((data < 9) | (data > 13))
        # A word also ends where its text ends, even if the next text starts with a word.
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        stops = inside.copy()
        stops[:-1] &= ~inside[1:]
        edges = offsets[1:-1]
        edges = edges[(edges > 0) & (edges < len(data))]
        begins[edges] = inside[edges]
        stops[edges - 1] = inside[edges - 1]
        self.data = data
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.starts, offsets)
        self.hashes = slice_hashes(data, self.starts, self.ends)

    def __len__(self) -> int:
        return len(self.first) - 1

    def counts(self) -> np.ndarray:
        """Words of each text."""
        return np.diff(self.first)

    def take(self, rows: np.ndarray) -> Words:
        """The words of the given texts only, without hashing them again."""
        taken, counts = copy(self), self.counts()[rows]
        taken.first = np.append(0, np.cumsum(counts))
        at = np.repeat(self.first[rows] - taken.first[:-1], counts) + np.arange(taken.first[-1])
        taken.starts, taken.ends, taken.hashes = self.starts[at], self.ends[at], self.hashes[at]
        return taken

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, text number and start word of every run of `width` words within one text."""
        hashes = window_hashes(self.hashes, width)
        rows = np.repeat(np.arange(len(self)), self.counts())[: len(hashes)]
        starts = np.arange(len(hashes))
        whole = starts + width <= self.first[1:][rows]
        return hashes[whole], rows[whole], (starts - self.first[:-1][rows])[whole]


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every `width` consecutive values, in order; built by doubling."""
    if len(hashes) < width:
        return np.zeros(0, np.uint64)
    span, size, power = hashes, 1, np.array([_WORD_BASE])
    total, done = None, 0
    while True:
        if width & size:
            part = span[done:]
            total = part if total is None else (total[: len(part)] * power + part[: len(total)])
            done += size
        if done == width:
            return mix(total[: len(hashes) - width + 1])
        span = span[:-size] * power + span[size:]
        size, power = size * 2, power * power
