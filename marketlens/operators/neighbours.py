"""Exact nearest neighbours of all rows, without comparing all pairs.

Points are dealt into boxes with about as many points each. A point's nearest neighbours in
its own box bound how far others may lie; the point then visits only the boxes that come
closer than that.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.ranking import top_per_group
from marketlens.sources.store import shared_folder

#: Points a box should hold, the greatest number of boxes, and the points looked at to place their walls.
BOX_POINTS, MOST_BOXES, WALL_SAMPLE = 1000, 4096, 50_000
#: Distances computed at once.
_AT_ONCE = 2_000_000


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = column.flatten().to_numpy()
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _walls(sample: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Axis and place of the wall that halves each part; part i is halved into 2i and 2i + 1."""
    axes, places, parts = np.zeros(1 << depth, np.int64), np.zeros(1 << depth), {1: sample}
    for i in range(1, 1 << depth):
        part = parts.pop(i)
        if len(part):
            axes[i] = np.ptp(part, axis=0).argmax()
            places[i] = np.median(part[:, axes[i]])
        beyond = part[:, axes[i]] > places[i]
        parts[2 * i], parts[2 * i + 1] = part[~beyond], part[beyond]
    return axes, places


def _boxed(axes: np.ndarray, places: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, box = _matrix(batch.column("at")), np.ones(len(batch), np.int64)
            for _ in range(len(axes).bit_length() - 1):
                box = 2 * box + (at[np.arange(len(at)), axes[box]] > places[box])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(box), pa.array(np.ones(len(at), bool))], names=["key", "at", "box", "home"])

    return run


def _nearest(k: int, visiting: bool) -> Callable[[pa.Table], pa.Table]:
    """The nearest `k` points at home in a box to each visitor, or else to each of themselves."""

    def run(table: pa.Table) -> pa.Table:
        at, home = _matrix(table["at"]), table["home"].to_numpy()
        members, queries = np.flatnonzero(home), np.flatnonzero(home != visiting)
        count = min(k, len(members))
        step = max(1, _AT_ONCE // max(len(members), 1))
        keys, others, apart = [], [], []
        for start in range(0, len(queries) if count else 0, step):
            rows = queries[start : start + step]
            distance = np.sqrt(sum((x[:, None] - y) ** 2 for x, y in zip(at[rows].T, at[members].T, strict=True)))
            if not visiting:
                distance[np.arange(len(rows)), start + np.arange(len(rows))] = np.inf
            best = np.argpartition(distance, count - 1, axis=1)[:, :count]
            found = np.take_along_axis(distance, best, 1)
            row, place = np.nonzero(np.isfinite(found))
            keys.append(rows[row])
            others.append(members[best[row, place]])
            apart.append(found[row, place])
        pick = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
        names = table["key"]
        return pa.table({"key": names.take(pa.array(pick(keys, int))), "other": names.take(pa.array(pick(others, int))), "distance": pick(apart, float)})

    return run


def _visits(boxes: np.ndarray, low: np.ndarray, high: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each point once for every other box that comes as close as the point's `reach`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                at = _matrix(part.column("at"))
                gap = np.maximum(np.maximum(low - at[:, None], at[:, None] - high), 0)
                # A little more than the reach, as distances are rounded.
                near = np.sqrt((gap**2).sum(2)) <= part.column("reach").to_numpy()[:, None] * (1 + 1e-9)
                row, box = np.nonzero(near & (boxes != part.column("box").to_numpy()[:, None]))
                taken = pa.array(row)
                yield pa.RecordBatch.from_arrays([part.column("key").take(taken), part.column("at").take(taken), pa.array(boxes[box]), pa.array(np.zeros(len(row), bool))], names=["key", "at", "box", "home"])

    return run


def nearest_neighbours(points: DataFrame, key: str, at: str, k: int) -> DataFrame:
    """`key`, `other` and `distance`: the `k` nearest other points of each, or all if there are fewer.

    `key` is unique and `at` an array of finite doubles, the same number everywhere. Results are exact;
    of points equally far away any may take the last places. The walls between boxes come from a
    sample of bounded size, which affects only how evenly points are dealt. Many points at one place
    would all share a box, so merge them first.
    """
    shared_folder(points.sparkSession)
    points = points.select(F.col(key).alias("key"), F.col(at).alias("at")).checkpoint()
    count = points.count()
    depth = min(max(0, (count // BOX_POINTS).bit_length()), MOST_BOXES.bit_length() - 1)
    sample = points.select("at") if count <= WALL_SAMPLE else points.select("at").sample(WALL_SAMPLE / count, seed=1)
    kind = points.schema["key"].dataType.simpleString()
    schema = f"key {kind}, at array<double>, box long, home boolean"
    homes = points.mapInArrow(_boxed(*_walls(_matrix(sample.toArrow()["at"]), depth)), schema).checkpoint()

    schema_found = f"key {kind}, other {kind}, distance double"
    first = homes.groupBy("box").applyInArrow(_nearest(k, visiting=False), schema_found).checkpoint()
    reach = first.groupBy("key").agg(F.when(F.count("*") == k, F.max("distance")).alias("reach"))
    bounded = homes.join(reach, "key", "left").withColumn("reach", F.coalesce("reach", F.lit(float("inf"))))
    axes = range(len(sample.first()[0]) if count else 0)
    sides = [f(F.col("at")[i]).alias(f"{name}{i}") for name, f in (("low", F.min), ("high", F.max)) for i in axes]
    walls = homes.groupBy("box").agg(F.count("*").alias("points"), *sides).toPandas()
    low, high = (walls[[f"{name}{i}" for i in axes]].to_numpy(float) for name in ("low", "high"))
    visitors = bounded.mapInArrow(_visits(walls["box"].to_numpy(), low, high), schema).checkpoint()
    hosts = homes.join(visitors.select("box").distinct(), "box", "left_semi").select(visitors.columns)
    found = first.union(visitors.union(hosts).groupBy("box").applyInArrow(_nearest(k, visiting=True), schema_found))
    return top_per_group(found, ["key"], [F.asc("distance"), F.asc("other")], k, keep_ties=False).withColumnRenamed("key", key)
