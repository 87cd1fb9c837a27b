"""Rows that no other row beats in several respects at once."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.sources.store import shared_folder

#: How many partitions of unbeaten rows are merged into one in each round.
MERGED = 16


class _Stairs:
    """Quotients and heights seen so far, without those that another one beats.

    Quotients are pairs of whole numbers and are compared by multiplying crosswise. The
    steps rise in height and fall in quotient, so the first step that is high enough has the
    greatest quotient of all that are.
    """

    def __init__(self) -> None:
        self.heights: list[int] = []
        self.quotients: list[tuple[int, int]] = []

    def beats(self, quotient: tuple[int, int], height: int) -> bool:
        at = bisect_left(self.heights, height)
        return at < len(self.heights) and not _less(self.quotients[at], quotient)

    def add(self, quotient: tuple[int, int], height: int) -> None:
        """Add a pair that no step beats, and drop the steps that it beats."""
        end = bisect_left(self.heights, height + 1)
        start = end
        while start and not _less(quotient, self.quotients[start - 1]):
            start -= 1
        self.heights[start:end], self.quotients[start:end] = [height], [quotient]


def _less(a: tuple[int, int], b: tuple[int, int]) -> bool:
    return a[0] * b[1] < b[0] * a[1]


def _unbeaten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unbeaten rows of a partition without repeats, sorted by all three columns, greatest first.

    A row can only be beaten by one before it, and only if the other two respects are at least as good.
    """
    stairs = _Stairs()
    for batch in batches:
        kept = []
        for size, amount, height in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            kept.append(not stairs.beats((amount, size), height))
            if kept[-1]:
                stairs.add((amount, size), height)
        yield batch.filter(pa.array(kept, pa.bool_()))


def frontier(rows: DataFrame, size: str, amount: str, height: str) -> DataFrame:
    """The distinct (`size`, `amount`, `height`) that none beats in size, amount per size and height.

    One triple beats another if it is at least as great in all three respects and greater in one. All
    columns are whole numbers (long), sizes above 0; nothing may be null. Quotients are compared exactly.

    Each partition first drops what it can beat itself; the rest is merged in rounds, until one
    partition has seen all that is left. A partition is sorted, which may spill, and then streamed past
    the steps seen so far, of which there is at most one for each height.
    """
    spark = rows.sparkSession
    shared_folder(spark)
    order = [F.desc(column) for column in (size, amount, height)]
    found = rows.select(size, amount, height).distinct()
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    while True:
        found = found.sortWithinPartitions(*order).mapInArrow(_unbeaten, found.schema).checkpoint()
        if parts == 1:
            return found
        parts = -(-parts // MERGED)
        found = found.repartition(parts)
