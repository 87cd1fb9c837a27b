"""Groups of nearly parallel vectors, found by counting collisions on random lines.

Every vector is projected onto `LINES` random lines. Two vectors collide on a line if one
lies in a window around the other. Nearly parallel vectors collide on most lines and others
on few, so only pairs with enough collisions are compared exactly. The count that is enough
follows from the wanted recall.

Collisions are counted inside cells of bounded size. A few more projections, cut into
strips, name the cell of a vector; since a pair may be cut apart, this is repeated with other
projections, the more often the larger a group of vectors is. Cells hold sketches of a byte
for each line. The vectors themselves are only moved for those that have a promising partner.
Pairs are counted where they are found and never listed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.buckets import least_joined
from marketlens.llm.components import connected_groups
from marketlens.llm.hashing import mix
from marketlens.llm.joins import small_side
from marketlens.sources.store import shared_folder

#: Lines on which collisions are counted.
LINES = 32
#: Half the width of a window, in standard deviations of two vectors at the least cosine.
WINDOW = 1.5
#: Steps of a sketch in a unit of length.
STEPS = 32
#: Width of the strips that name cells; projections of unit vectors have a variance of 1.
STRIP = 1.0
#: Vectors that a cell should hold, and that one side of a comparison holds at most on average.
CELL = 1024


def _same_strip(distance: float) -> float:
    """Probability that two points at this distance fall into one strip of a random line."""
    wide = STRIP / distance
    return math.erf(wide / math.sqrt(2)) - 2 / (math.sqrt(2 * math.pi) * wide) * (1 - math.exp(-wide * wide / 2))


def cells_for(vectors: int, cosine: float, recall: float) -> tuple[int, int]:
    """How many strips name a cell, and how many cells each vector needs, in a group of so many vectors."""
    strips = max(0, math.ceil(math.log(max(vectors, 1) / CELL) / -math.log(_same_strip(math.sqrt(2)))))
    met = _same_strip(math.sqrt(2 - 2 * cosine)) ** strips
    return strips, 1 if strips == 0 else math.ceil(math.log(1 - recall) / math.log(1 - met))


def least_collisions(recall: float) -> int:
    """The greatest count that a pair at the least cosine reaches with probability `recall`."""
    hit = math.erf(WINDOW / math.sqrt(2))
    reached, count = 0.0, LINES + 1
    while reached < recall:
        count -= 1
        reached += math.comb(LINES, count) * hit**count * (1 - hit) ** (LINES - count)
    return count


def _lines(dimension: int, count: int, purpose: int) -> np.ndarray:
    """Random directions, the same in every task."""
    return np.random.default_rng([dimension, purpose]).standard_normal((count, dimension)).T


def _scaled(vectors: pa.Array, dimension: int) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of one dimension as doubles, scaled by powers of two so that no square overflows, and their lengths."""
    rows = vectors.flatten().to_numpy().astype(np.float64).reshape(-1, dimension)
    rows = np.ldexp(rows, -np.frexp(np.abs(rows).max(1))[1][:, None])
    return rows, np.sqrt(np.einsum("ij,ij->i", rows, rows))


def _placed(cosine: float, recall: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each vector's sketch and its cells; those with the numbers 0, 1, ... are named in this order by `cells`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("vector").value_lengths().to_numpy()
            plan = np.column_stack([sizes, [cells_for(n, cosine, recall) for n in batch.column("vectors").to_pylist()]]) if len(batch) else np.zeros((0, 3), int)
            for dimension, strips, repeats in np.unique(plan, axis=0):
                part = batch.filter(pa.array((plan == (dimension, strips, repeats)).all(1)))
                rows, lengths = _scaled(part.column("vector"), dimension)
                unit = rows / lengths[:, None]
                sketch = np.clip(np.rint(unit @ _lines(dimension, LINES, 1) * STEPS), -128, 127).astype(np.int8)
                strip = np.floor(unit @ _lines(dimension, strips * repeats, 2) / STRIP + np.random.default_rng(3).random(strips * repeats))
                cells = np.tile(part.column("family").to_numpy().view(np.uint64)[:, None], repeats) ^ mix(np.arange(repeats, dtype=np.uint64))
                for i in range(strips):
                    cells = mix(cells ^ strip[:, i::strips].astype(np.int64).view(np.uint64))
                names = pa.array([row.tobytes() for row in cells], pa.binary())
                sketches = pa.array([row.tobytes() for row in sketch], pa.binary())
                for i in range(repeats):
                    number = pa.array(np.full(len(part), i, np.int32))
                    yield pa.RecordBatch.from_arrays([part.column("node"), pa.array(cells[:, i].view(np.int64)), number, names, sketches], names=["node", "cell", "number", "cells", "sketch"])

    return run


def _in_blocks(placed: DataFrame) -> DataFrame:
    """Cells of several vectors, cut into blocks so that any two blocks of a cell meet once; `side` tells them apart."""
    sizes = placed.groupBy("cell").agg(F.count("*").alias("size")).where("size > 1")
    cut = placed.join(sizes, "cell").withColumn("blocks", F.ceil(F.col("size") / (2 * CELL)).cast("int"))
    cut = cut.withColumn("block", F.expr("pmod(xxhash64(node), blocks)").cast("int"))
    met = cut.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    low, high = F.least("block", "other"), F.greatest("block", "other")
    return met.withColumns({"low": low, "high": high, "side": (F.col("block") > F.col("other")).cast("int")}).drop("size", "blocks", "block", "other")


def _sides(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The rows on the two sides of a comparison; a block that meets itself is on both."""
    side = table["side"].to_numpy()
    left = np.flatnonzero(side == 0)
    return left, (left if table["low"][0] == table["high"][0] else np.flatnonzero(side == 1))


def collisions(queries: np.ndarray, others: np.ndarray, width: int) -> np.ndarray:
    """On how many lines each of `others` lies in the window around each query.

    The others are sorted along each line, so a window is a run of ranks.
    """
    counts = np.zeros((len(queries), len(others)), np.uint8)
    for query, line in zip(queries.T.astype(np.int16), others.T.astype(np.int16), strict=True):
        order = np.argsort(line, kind="stable")
        rank = np.empty(len(line), np.uint32)
        rank[order] = np.arange(len(line))
        first = np.searchsorted(line[order], query - width).astype(np.uint32)
        last = np.searchsorted(line[order], query + width, "right").astype(np.uint32)
        counts += rank - first[:, None] < (last - first)[:, None]
    return counts


def _promising(table: pa.Table, cosine: float, recall: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The two sides and which pairs of them collide often enough; a vector isn't its own partner."""
    left, right = _sides(table)
    sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.int8).reshape(-1, LINES)
    # A window is one step wider on each side, as both ends are rounded.
    width = math.ceil(WINDOW * math.sqrt(2 - 2 * cosine) * STEPS) + 1
    enough = collisions(sketch[left], sketch[right], width) >= least_collisions(recall)
    if left is right:
        np.fill_diagonal(enough, False)
    return left, right, enough


def _partnered(cosine: float, recall: float) -> Callable[[pa.Table], pa.Table]:
    """The vectors with a promising partner."""

    def run(table: pa.Table) -> pa.Table:
        left, right, enough = _promising(table, cosine, recall)
        return pa.table({"node": table["node"].take(np.concatenate([left[enough.any(1)], right[enough.any(0)]]))})

    return run


def _linked(cosine: float, recall: float) -> Callable[[pa.Table], pa.Table]:
    """Each vector's links in this comparison, and the least vector it is joined with.

    A pair that shares several cells is counted in the first of them.
    """

    def run(table: pa.Table) -> pa.Table:
        left, right, linked = _promising(table, cosine, recall)
        rows, lengths = _scaled(table["vector"].combine_chunks(), len(table["vector"][0]))
        linked &= rows[left] @ rows[right].T / (lengths[left][:, None] * lengths[right]) >= cosine
        cells = np.frombuffer(b"".join(table["cells"].to_pylist()), np.uint64).reshape(len(table), -1)
        for earlier in cells.T[: table["number"][0].as_py()]:
            linked &= earlier[left][:, None] != earlier[right]
        copies, node = table["copies"].to_numpy(), table["node"].to_numpy()
        links = np.zeros(len(table), np.int64)
        links[left] += linked @ copies[right]
        if left is not right:
            links[right] += copies[left] @ linked
        i, j = np.nonzero(linked)
        return pa.table({"node": node, "links": links, "joined": node[least_joined(left[i], right[j], len(table))]})

    return run


def _valid(group: str, vector: str) -> F.Column:
    """Vectors with a direction, in a group."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.col(group).isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def similar_vectors(
    vectors: DataFrame, cosine: float = 0.98, recall: float = 0.995, key: str = "vec_id", vector: str = "embedding", group: str = "label"
) -> DataFrame:
    """`key`, `n_links`, `component_id` and `kept` of every row of `vectors`.

    Two rows of one `group` are linked if the cosine of their vectors is at least `cosine`.
    `n_links` counts a row's links, `component_id` is the least key it is joined with through
    links, and the row that has this key is `kept`. A link at the threshold is found with a
    probability of about `recall`, closer ones almost surely, equal vectors always, and what
    is reported is never below the threshold. Rows without a group, and vectors that are null,
    zero, or hold a null or a number that isn't finite, have no links. Vectors of different
    lengths are never linked. Repeated rows count as often as they occur.
    """
    shared_folder(vectors.sparkSession)
    dimension = F.size(vector)
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector"), F.when(_valid(group, vector), F.xxhash64(group, vector)).alias("node"), F.xxhash64(group, dimension).alias("family"))
    usable = rows.where("node is not null")
    sizes = usable.groupBy("family").agg(F.approx_count_distinct("node").alias("vectors"))
    placed = usable.join(small_side(sizes), "family").select("node", "vector", "family", "vectors")
    placed = placed.mapInArrow(_placed(cosine, recall), "node long, cell long, number int, cells binary, sketch binary")
    sketches = placed.groupBy("cell", "node").agg(F.first("sketch").alias("sketch")).checkpoint()
    comparison = ["cell", "low", "high"]
    partnered = _in_blocks(sketches).groupBy(*comparison).applyInArrow(_partnered(cosine, recall), "node long").distinct()

    nodes = usable.join(small_side(partnered), "node").groupBy("node", "family").agg(F.count("*").alias("copies"), F.first("vector").alias("vector"))
    nodes = nodes.join(small_side(sizes), "family").checkpoint()
    near = nodes.select("node", "vector", "family", "vectors").mapInArrow(_placed(cosine, recall), placed.schema)
    sides = _in_blocks(near).join(nodes.select("node", "copies", "vector"), "node")
    found = sides.groupBy(*comparison).applyInArrow(_linked(cosine, recall), "node long, links long, joined long").checkpoint()
    return _reported(rows.select("key", "node"), found).toDF(key, "n_links", "component_id", "kept")


def _reported(rows: DataFrame, found: DataFrame) -> DataFrame:
    """Carry the links of distinct vectors back to all rows."""
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_groups(found.select("node", "joined")).toDF("node", "component")
    same = rows.where("node is not null").groupBy("node").agg(F.min("key").alias("first"), F.count("*").alias("copies"))
    same = same.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    firsts = same.groupBy("component").agg(F.min("first").alias("component_id"))
    told = same.join(firsts, "component").join(links, "node", "left").where("copies > 1 or links > 0")
    told = told.select("node", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    component = F.coalesce("component_id", "key")
    return rows.join(small_side(told), "node", "left").select("key", F.coalesce("n_links", F.lit(0)).cast("long"), component, component.eqNullSafe(F.col("key")))
