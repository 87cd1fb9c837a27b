"""Even shards from a consistent-hash ring with bounded loads.

Every shard owns many points on a ring of hashes, and a row belongs to the first point
at or after the hash of its key. A shard takes the rows of its own arcs until it is
full; what is left over continues clockwise to the next shards with room. The shards'
capacities add up to the number of rows, so balance is exact, and a change of the
number of shards moves few rows beyond those that have to move.

Rows are sorted once along the ring without their texts. The plan depends only on the
number of rows per arc, so its size is set by the number of ring points, not by the data.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.hashing import mix
from marketlens.operators.ranking import global_row_number


@dataclass(frozen=True)
class Ring:
    """Sorted ring points and the shard that owns each."""

    points: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, shards: int, points_each: int = 64) -> Ring:
        owners = np.repeat(np.arange(shards), points_each)
        copies = np.tile(np.arange(points_each), shards)
        points = mix(mix(owners.astype(np.uint64) + np.uint64(1)) ^ copies.astype(np.uint64)).view(np.int64)
        order = np.argsort(points)
        return cls(points[order], owners[order])

    def arc(self, places: np.ndarray) -> np.ndarray:
        """The number of the ring point that each place belongs to."""
        return np.searchsorted(self.points, places) % len(self.points)


def plan(ring: Ring, counts: np.ndarray, shards: int) -> pd.DataFrame:
    """Which shard takes which rows, in ring order: columns start, shard and slot.

    `counts` has the rows of each stretch between ring points, the stretch after the last
    point included. A line holds from its `start` (rows before it on the ring) to the next
    line's; its first row gets `slot` in the shard.
    """
    total = int(counts.sum())
    room = np.full(shards, total // shards)
    room[: total % shards] += 1
    capacity = room.copy()
    owners = ring.owners[np.arange(len(counts)) % len(ring.owners)]
    starts = np.cumsum(counts) - counts
    taken, left = [], []
    for start, count, owner in zip(starts, counts, owners, strict=True):
        own = min(count, room[owner])
        room[owner] -= own
        taken.append((start, own, owner))
        left.append((start + own, count - own))
    for i, (start, count) in enumerate(left):
        step = 1
        while count:
            owner = owners[(i + step) % len(owners)] if step < len(owners) else int(np.argmax(room))
            more = min(count, room[owner])
            room[owner] -= more
            taken.append((start, more, owner))
            start, count, step = start + more, count - more, step + 1
    lines = pd.DataFrame(sorted(line for line in taken if line[1]), columns=["start", "rows", "shard"], dtype="int64")
    lines["slot"] = lines.groupby("shard")["rows"].cumsum() - lines["rows"]
    assert (room == 0).all() and lines["rows"].sum() == capacity.sum()
    return lines


def assign_shards(rows: DataFrame, shards: int, key: str = "doc_id", points_each: int = 64) -> DataFrame:
    """`rows` with `shard` (0 to shards - 1) and `slot` (0, 1, ... within the shard).

    Shards differ by at most one row. Rows are placed by the hash of `key`; rows that
    share a key, or have none, lie together on the ring and are told apart by their other
    columns, so a key that holds many rows can still be spread over several shards. Fully
    equal rows are interchangeable. The columns of `rows` must be sortable; leave out
    texts. An existing `shard` or `slot` column is replaced.
    """
    ring = Ring.of(shards, points_each)
    rows = rows.drop("shard", "slot")
    placed = rows.withColumn("__place", F.xxhash64(key))
    numbered = global_row_number(placed, ["__place", *rows.columns], "__number", None)

    @F.pandas_udf("int")
    def stretch(places: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(ring.points, places))

    counted = numbered.groupBy(stretch("__place").alias("stretch")).count().collect()
    counts = np.zeros(len(ring.points) + 1, np.int64)
    for line in counted:
        counts[line["stretch"]] = line["count"]
    lines = plan(ring, counts, shards)

    @F.pandas_udf("shard int, slot long")
    def placement(numbers: pd.Series) -> pd.DataFrame:
        before = numbers.to_numpy() - 1
        line = lines.iloc[np.searchsorted(lines["start"], before, "right") - 1]
        slot = line["slot"].to_numpy() + before - line["start"].to_numpy()
        return pd.DataFrame({"shard": line["shard"].to_numpy(), "slot": slot})

    return numbered.withColumn("__to", placement("__number")).select(*rows.columns, "__to.shard", "__to.slot")
