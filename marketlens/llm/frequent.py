"""Which hashes of a corpus are frequent, kept in a bitmap of fixed size.

Tasks sum the counts of their hashes and send them packed: sorted, without what their range
implies, a few bytes each. A bit is set for each hash that is frequent overall. Hashes may
share a bit, so the bitmap never misses a frequent one, but may add others. The larger the corpus,
the more bits are set and the less the bitmap rules out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The bitmap has 2 to this power bits.
POWER = 27
#: Hashes that a task packs at once, and bytes of text whose hashes share a range.
PACKED_KEYS, PART_BYTES = 3_000_000, 50_000_000

#: Turns batches of texts into hashes and their counts.
Hashes = Callable[[Iterator[pa.RecordBatch]], Iterable[tuple[np.ndarray, np.ndarray]]]


def marked(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the bit of each hash is set."""
    slot = keys >> np.uint64(64 - POWER)
    return (bitmap[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def slot(hashes: str) -> Column:
    """The bit of each hash in a column, as `marked` reads it."""
    return F.shiftrightunsigned(hashes, 64 - POWER).alias("slot")


def bitmap_of(slots: DataFrame) -> np.ndarray:
    """A bitmap with the bits in the column `slot` set; the driver receives at most one row for 64 bits."""
    bits = F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")
    found = slots.groupBy(F.shiftright("slot", 6).alias("at")).agg(bits).toArrow()
    bitmap = np.zeros(1 << POWER - 6, np.uint64)
    bitmap[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bitmap


def frequent_hashes(texts: DataFrame, hashes: Hashes, least: int, column: str = "text") -> np.ndarray:
    """The bitmap of all `hashes` of `texts` whose counts add up to `least` or more."""
    size = texts.agg(F.sum(F.octet_length(column))).first()[0] or 0
    parts = max(8, (size // PART_BYTES).bit_length())
    packed = texts.mapInArrow(_packed(hashes, parts, least), "part long, keys binary, counts binary")
    return bitmap_of(packed.repartition("part").sortWithinPartitions("part").mapInArrow(_frequent(parts, least), "slot long"))


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order and the sum of the counts of each."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.add.reduceat(counts[order], first, dtype=np.int64) if len(keys) else counts


def _packed(hashes: Hashes, parts: int, least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Hashes and counts by range, of which there are `2 ** parts`.

    Of each hash, 32 bits follow those that name its range. Counts beyond `least` don't matter.
    """
    small = np.min_scalar_type(least)

    def flushed(keys: list[np.ndarray], counts: list[np.ndarray]) -> pa.RecordBatch:
        key, count = _summed(np.concatenate(keys), np.concatenate(counts))
        part = (key >> np.uint64(64 - parts)).astype(np.int64)
        cuts = np.append(np.flatnonzero(np.append(True, part[1:] != part[:-1])), len(key))
        count = np.minimum(count, least).astype(small)
        key = (key << np.uint64(parts) >> np.uint64(32)).astype(np.uint32)
        columns = [pa.array([x[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary()) for x in (key, count)]
        return pa.RecordBatch.from_arrays([pa.array(part[cuts[:-1]]), *columns], names=["part", "keys", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = [], []
        for key, count in hashes(batches):
            if len(key):
                keys.append(key)
                counts.append(count)
            if sum(map(len, keys)) >= PACKED_KEYS:
                yield flushed(keys, counts)
                keys, counts = [], []
        if keys:
            yield flushed(keys, counts)

    return run


def _frequent(parts: int, least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The bits to set; the rows of one range of hashes lie next to each other."""
    small = np.min_scalar_type(least)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
        for part, packed in groupby(rows, itemgetter(0)):
            _, keys, counts = zip(*packed, strict=True)
            key, count = _summed(np.frombuffer(b"".join(keys), np.uint32), np.frombuffer(b"".join(counts), small))
            slot = (np.uint64(part << 32) | key[count >= least]) >> np.uint64(32 + parts - POWER)
            yield pa.RecordBatch.from_arrays([pa.array(slot.astype(np.int64))], names=["slot"])

    return run
