"""Similar documents by Jaccard similarity of their five-word shingles, through chosen paths.

Documents with equal shingle sets form one node. Every node follows random paths down a
tree: at each level it samples some of its min-hash tokens and goes into the bucket of
each, so similar nodes meet again and again while others part. Buckets that are still
large are split once more; those still large at the end are compared in blocks of bounded
size, each pair of blocks in a bucket of its own. Within a bucket, every pair is compared by sketch; nodes that
look alike form loose groups, and the exact similarity of all pairs within those decides.

Sketches of short texts say little, as few shingles fill them. Sets of up to `SHORT` shingles
therefore also meet by their first shingles in hash order, of which similar sets share one
at least, and are compared whole.

The number of runs follows from the recall asked for. Only rows of fixed size are
shuffled for all documents; shingle sets travel only for documents in loose groups, once
each for a small group and in blocks of bounded size for a large one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.buckets import least_joined, pairs, whole_buckets
from marketlens.llm.components import connected_groups
from marketlens.llm.hashing import Words, blocks, mix
from marketlens.sources.store import shared_folder

SHINGLE = 5
#: Min-hash tokens of a sketch.
TOKENS = 64
#: Buckets up to this size are not split further, and no path is longer than this.
SMALL_BUCKET, DEPTH = 64, 3
#: Nodes of a large last bucket that go into one block.
BUCKET_BLOCK = 1024
#: Sketches that agree in this share of tokens are worth an exact comparison.
LOOSE = 0.6
#: Shingle sets up to this size are also compared whole.
SHORT = 32
#: Nodes of a loose group that are compared with each other in one task.
BLOCK = 256


def runs_for(recall: float, depth: int = DEPTH) -> int:
    """Independent runs after which a pair at the threshold has met in a bucket with this probability."""
    met = 1.0
    for _ in range(depth):
        met = 1 - math.exp(-met)
    return math.ceil(math.log(1 - recall) / math.log(1 - met))


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted within it, and the row of each.

    A text of one to four words has one shingle, all its words; an empty one has none.
    """
    words = Words(texts)
    hashes, rows, _ = words.windows(SHINGLE)
    counts = words.counts()
    for n in range(1, SHINGLE):
        short = np.flatnonzero(counts == n)
        first = words.first[short]
        whole = np.full(len(short), n, np.uint64)
        for i in range(n):
            whole = mix(whole ^ words.hashes[first + i])
        hashes, rows = np.concatenate([hashes, whole]), np.concatenate([rows, short])
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[new], rows[new]


def node_ids(hashes: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """One 64-bit identity per shingle set; 0 for an empty set."""
    total = np.zeros(count, np.uint64)
    np.add.at(total, rows, mix(hashes ^ np.uint64(0x5851F42D4C957F2D)))
    return np.where(np.bincount(rows, minlength=count) > 0, mix(total) | np.uint64(1), np.uint64(0)).view(np.int64)


def sketches(hashes: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """Min-hash tokens by one permutation: the least hash in each of `TOKENS` bins.

    A bin without a shingle takes the token of the next bin that has one.
    """
    scrambled = mix(hashes)
    bins = (scrambled >> np.uint64(58)).astype(np.int64)
    table = np.full(count * TOKENS, 0xFFFFFFFF, np.uint32)
    np.minimum.at(table, rows * TOKENS + bins, (scrambled & np.uint64(0xFFFFFFFE)).astype(np.uint32))
    table = table.reshape(count, TOKENS)
    for step in (1, 2, 4, 8, 16, 32):
        table = np.where(table == 0xFFFFFFFF, np.roll(table, -step, axis=1), table)
    return table


def _batch(columns: dict) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def _sets(hashes: np.ndarray, rows: np.ndarray, count: int) -> list[bytes]:
    """The shingle set of each text as bytes."""
    cuts = np.searchsorted(rows, np.arange(count + 1))
    return [hashes[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def _binary(table: np.ndarray) -> pa.Array:
    """The rows of a table as binary values."""
    width = table.shape[1] * table.itemsize
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(table), [None, pa.py_buffer(np.ascontiguousarray(table))]).cast(pa.binary())


def _sketched(docs: DataFrame, key: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch):
                hashes, rows = shingles(block.column("text"))
                nodes = node_ids(hashes, rows, len(block))
                short = np.bincount(rows, minlength=len(block))[rows] <= SHORT
                sets = pa.array([x or None for x in _sets(hashes[short], rows[short], len(block))], pa.binary())
                yield _batch({"key": block.column("key"), "node": pa.array(nodes), "sketch": _binary(sketches(hashes, rows, len(block))), "short": sets})

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), "text").mapInArrow(run, f"key {kind}, node long, sketch binary, short binary")


def _children(similarity: float, roots: int):
    """Bucket rows to rows of the next level: one for each token that a bucket samples."""
    sampled = np.uint64(int(2**64 / (similarity * TOKENS)))
    places = mix(np.arange(1, TOKENS + 1, dtype=np.uint64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketch = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint32).reshape(-1, TOKENS)
            starts = [mix(np.full(len(batch), r + 1, np.uint64)) for r in range(roots)]
            for bucket in starts or [batch.column("bucket").to_numpy().view(np.uint64)]:
                row, token = np.nonzero(mix(bucket[:, None] ^ places) < sampled)
                child = mix(bucket[row] ^ places[token] ^ mix(sketch[row, token].astype(np.uint64)))
                yield _batch({"node": batch.column("node").take(pa.array(row)), "bucket": pa.array(child.view(np.int64))})

    return run


def _leaves(nodes: DataFrame, similarity: float, runs: int) -> DataFrame:
    """All (bucket, node) pairs at the ends of the paths, without buckets of a single node."""
    schema, leaves = "node long, bucket long", None
    rows = nodes.mapInArrow(_children(similarity, runs), schema)
    for level in range(1, DEPTH + 1):
        rows = rows.checkpoint()
        sizes = rows.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
        shared = rows.join(sizes, "bucket")
        done = shared.where(F.lit(level == DEPTH) | (F.col("size") <= SMALL_BUCKET)).select("bucket", "node", "size")
        leaves = done if leaves is None else leaves.union(done)
        if level < DEPTH:
            large = shared.where(F.col("size") > SMALL_BUCKET).select("bucket", "node").join(nodes, "node")
            rows = large.mapInArrow(_children(similarity, 0), schema)
    return in_blocks(leaves)


def in_blocks(leaves: DataFrame) -> DataFrame:
    """(bucket, node) pairs in which every two nodes of a bucket of `size` nodes still meet, but no bucket is large."""
    blocks = F.ceil(F.col("size") / BUCKET_BLOCK).cast("int")
    placed = leaves.withColumn("blocks", blocks).withColumn("block", F.expr("pmod(xxhash64(node), blocks)").cast("int"))
    met = placed.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))).where("blocks = 1 or block <> other")
    pair = F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other"))
    return met.select(F.when(F.col("blocks") == 1, F.col("bucket")).otherwise(pair).alias("bucket"), "node")


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link nodes of a bucket whose sketches agree to the least node they are joined with."""
    for table in whole_buckets(batches):
        if not len(table):
            continue
        bucket, node = table["bucket"].to_numpy(), table["node"].to_numpy()
        sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint32).reshape(-1, TOKENS)
        close = [(i[same], j[same]) for i, j in pairs(bucket) if len(same := np.flatnonzero((sketch[i] == sketch[j]).mean(1) >= LOOSE))]
        if close:
            links = least_joined(*(np.concatenate(x) for x in zip(*close, strict=True)), len(bucket))
            moved = np.flatnonzero(links != np.arange(len(bucket)))
            yield _batch({"a": pa.array(node[moved]), "b": pa.array(node[links[moved]])})


def _first_shingles(similarity: float):
    """Buckets of short sets: two sets of this similarity have one of these shingles in common."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.frombuffer(x, np.uint64) for x in batch.column("short").to_pylist()]
            first = [x[: len(x) - math.ceil(similarity * len(x) - 1e-9) + 1] for x in sets]
            row = np.repeat(np.arange(len(first)), [len(x) for x in first])
            bucket = np.concatenate([np.zeros(0, np.uint64), *first]).view(np.int64)
            yield _batch({"node": batch.column("node").take(pa.array(row)), "bucket": pa.array(bucket)})

    return run


def _short_links(similarity: float):
    """Link short sets of a bucket that are similar to the least node they are joined with."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_buckets(batches):
            if not len(table):
                continue
            bucket, node, sets = table["bucket"].to_numpy(), table["node"].to_numpy(), table["short"].to_pylist()
            size = np.array([len(x) // 8 for x in sets])
            padded = np.frombuffer(b"".join(x.ljust(8 * SHORT, b"\0") for x in sets), np.uint64).reshape(-1, SHORT)
            close = []
            for i, j in pairs(bucket):
                fits = np.flatnonzero(np.minimum(size[i], size[j]) >= similarity * np.maximum(size[i], size[j]) - 1e-6)
                for part in np.array_split(fits, len(fits) // 4096 + 1):
                    a, b = i[part], j[part]
                    both = np.sort(np.concatenate([padded[a], padded[b]], axis=1), axis=1)
                    common = ((both[:, 1:] == both[:, :-1]) & (both[:, 1:] != 0)).sum(1)
                    same = common >= similarity * (size[a] + size[b] - common) - 1e-6
                    close.append((a[same], b[same]))
            if close:
                links = least_joined(*(np.concatenate(x) for x in zip(*close, strict=True)), len(bucket))
                moved = np.flatnonzero(links != np.arange(len(bucket)))
                yield _batch({"a": pa.array(node[moved]), "b": pa.array(node[links[moved]])})

    return run


def _short_pairs(nodes: DataFrame, similarity: float) -> DataFrame:
    """Links between similar nodes with few shingles; none of them is missed."""
    short = nodes.where("short is not null").select("node", "short")
    rows = short.mapInArrow(_first_shingles(similarity), "node long, bucket long")
    sizes = rows.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    met = in_blocks(rows.join(sizes, "bucket")).join(short, "node")
    return met.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_short_links(similarity), "a long, b long")


def _exact_links(similarity: float):
    """Compare the shingle sets of a block exactly; pairs are counted, not listed."""

    def run(table: pa.Table) -> pa.Table:
        side, node, copies = table["side"].to_numpy(), table["node"].to_numpy(), table["copies"].to_numpy()
        sets = [np.frombuffer(x.as_py(), np.uint64) for x in table["shingles"]]
        sizes = np.array([len(x) for x in sets])
        values, column = np.unique(np.concatenate(sets), return_inverse=True)
        row = np.repeat(np.arange(len(sets)), sizes)
        common = np.zeros((len(sets), len(sets)), np.float32)
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        for start in range(0, len(values), 4096):
            a, b = np.searchsorted(column, [start, start + 4096])
            part = np.zeros((len(sets), min(4096, len(values) - start)), np.float32)
            part[row[a:b], column[a:b] - start] = 1
            common += part @ part.T
        linked = common >= similarity * (sizes[:, None] + sizes - common) - 1e-3
        np.fill_diagonal(linked, False)
        if table["low"][0] != table["high"][0]:
            linked &= side[:, None] != side
        least = node[least_joined(*np.nonzero(linked), len(sets))]
        return pa.table({"node": node, "links": (linked * copies).sum(1).astype(np.int64), "joined": least})

    return run


def _with_shingles(docs: DataFrame, key: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch):
                hashes, rows = shingles(block.column("text"))
                yield _batch({"node": pa.array(node_ids(hashes, rows, len(block))), "shingles": pa.array(_sets(hashes, rows, len(block)), pa.binary())})

    return docs.select(F.col(key).alias("key"), "text").mapInArrow(run, "node long, shingles binary")


def similar_groups(docs: DataFrame, similarity: float = 0.8, recall: float = 0.99, key: str = "doc_id") -> DataFrame:
    """`key`, `group`, `n_copies` and `n_links` of every row of `docs`.

    `group` is the least key among the documents that are joined, directly or through
    others, by a similarity of at least `similarity`. `n_copies` counts the rows with the
    same shingle set, the row itself included, and `n_links` all other rows that are
    similar. Documents without a word are similar to none and form groups of their own.
    A pair at the threshold is found with probability `recall` or more, closer pairs
    almost surely, and pairs of texts with up to `SHORT` shingles always; what is reported is always exact.
    """
    shared_folder(docs.sparkSession)
    rows = _sketched(docs, key).checkpoint()
    nodes = rows.where("node <> 0").groupBy("node").agg(F.first("sketch").alias("sketch"), F.first("short").alias("short"))
    nodes = nodes.checkpoint()
    sketched = nodes.select("node", "sketch")
    leaves = _leaves(sketched, similarity, runs_for(recall)).join(sketched, "node")
    alike = leaves.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_alike, "a long, b long")
    loose = connected_groups(alike.union(_short_pairs(nodes, similarity)))
    firsts = rows.select("node", "key").join(loose, "node").groupBy("node", "group").agg(F.min("key").alias("key"), F.count("*").alias("copies"))
    firsts = firsts.checkpoint()
    exact = _compared(docs, firsts, similarity, key).checkpoint()
    groups = connected_groups(exact.select("node", "joined"))
    links = exact.groupBy("node").agg(F.sum("links").alias("links"))
    return _reported(rows.select("key", "node"), links, groups, key)


def _compared(docs: DataFrame, firsts: DataFrame, similarity: float, key: str) -> DataFrame:
    """Exact links of the nodes in loose groups, by pairs of blocks."""
    sizes = firsts.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    texts = docs.join(firsts.select(F.col("key").alias(key)).distinct(), key, "left_semi")
    sets = _with_shingles(texts, key).dropDuplicates(["node"])
    placed = firsts.join(sizes, "group").join(sets, "node").withColumn("block", F.expr("pmod(xxhash64(node), blocks)").cast("int"))
    pairs = placed.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    low, high = F.least("block", "other"), F.greatest("block", "other")
    sides = pairs.select("group", low.alias("low"), high.alias("high"), (F.col("block") > F.col("other")).cast("int").alias("side"), "node", "copies", "shingles")
    return sides.groupBy("group", "low", "high").applyInArrow(_exact_links(similarity), "node long, links long, joined long")


def _reported(rows: DataFrame, links: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Carry what was found for nodes back to the documents."""
    nodes = rows.groupBy("node").agg(F.count("*").alias("copies"), F.min("key").alias("first"))
    nodes = nodes.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    firsts = nodes.groupBy("group").agg(F.min("first").alias("first"))
    told = nodes.drop("first").join(firsts, "group").join(links, "node", "left")
    empty = F.col("node") == 0
    return rows.join(told, "node").select(
        F.col("key").alias(key),
        F.when(empty, F.col("key")).otherwise(F.col("first")).alias("group"),
        F.when(empty, 1).otherwise(F.col("copies")).cast("long").alias("n_copies"),
        F.when(empty, 0).otherwise(F.col("copies") - 1 + F.coalesce("links", F.lit(0))).cast("long").alias("n_links"),
    )
