"""Comparing the rows of many small buckets at once inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by `bucket` so that no bucket is cut."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        buckets = batch.column("bucket").to_numpy()
        cut = int(np.searchsorted(buckets, buckets[-1])) if len(batch) else 0
        if cut or (kept and len(batch) and kept[-1].column("bucket")[-1].as_py() != buckets[0]):
            yield pa.Table.from_batches([*kept, batch.slice(0, cut)])
            kept = []
        kept.append(batch.slice(cut))
    if kept:
        yield pa.Table.from_batches(kept)


def pairs(bucket: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows in one bucket, as arrays of row numbers; `bucket` is sorted.

    Pairs come by their distance, so many small buckets take few steps and no step holds
    more pairs than there are rows.
    """
    at, apart = np.arange(len(bucket)), 1
    while len(at := at[at + apart < len(bucket)]) and len(at := at[bucket[at] == bucket[at + apart]]):
        yield at, at + apart
        apart += 1


def least_joined(left: np.ndarray, right: np.ndarray, count: int) -> np.ndarray:
    """The least row that each row is joined with, directly or through others."""
    least = np.arange(count)
    while True:
        before = least.copy()
        np.minimum.at(least, right, least[left])
        np.minimum.at(least, left, least[right])
        least = least[least]
        if (least == before).all():
            return least
