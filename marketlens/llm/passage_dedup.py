"""Removal of long passages that an earlier document already has.

A passage is a run of `length` consecutive words. To find the repeated ones without
moving every run of every text, each run is first named by its anchor: the least hash
among the shorter runs inside it. Equal passages have equal anchors, and neighbouring
runs mostly share theirs, so about one anchor in fourteen words is counted. Only runs
whose anchor occurs in two different texts are then compared, by their own hashes.

Exact copies of a text are recognised as a whole and need no comparison of their runs.
Hashes have 64 bits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as t

from marketlens.llm import text as T
from marketlens.llm.frequent import POWER, bitmap_of, marked
from marketlens.llm.hashing import Words, blocks, window_hashes
from marketlens.llm.joins import small_side
from marketlens.sources.store import shared_folder


def _batch(columns: dict) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def _least_of(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every `width` consecutive values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :]) if width > size else values


def _runs(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, anchor, text number and start of every run of `length` words."""
    hashes, rows, starts = words.windows(length)
    short = length // 2
    inner = window_hashes(words.hashes, short)
    anchors = _least_of(inner, length - short + 1) if len(hashes) else inner[:0]
    return hashes, anchors[words.first[rows] + starts], rows, starts


def _anchors(texts: DataFrame, length: int) -> DataFrame:
    """The distinct anchors of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch):
                _, anchors, rows, _ = _runs(Words(block.column("text")), length)
                new = np.ones(len(rows), bool)
                new[1:] = (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1])
                ids = block.column("text_id").take(pa.array(rows[new]))
                yield _batch({"anchor": pa.array(anchors[new].view(np.int64)), "text_id": ids})

    return texts.select("text_id", "text").mapInArrow(run, "anchor long, text_id long")


def _suspects(texts: DataFrame, length: int, kind: str, shared: Broadcast, first: Broadcast) -> DataFrame:
    """The runs of every distinct text whose anchor is marked as `shared`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = marked(first.value, batch.column("row_id").to_numpy().view(np.uint64))
            for block in blocks(batch.filter(pa.array(own))):
                hashes, anchors, rows, starts = _runs(Words(block.column("text")), length)
                hit = marked(shared.value, anchors)
                taken = pa.array(rows[hit])
                yield _batch({
                    "run": pa.array(hashes[hit].view(np.int64)), "start": pa.array(starts[hit].astype(np.int32)),
                    "text_id": block.column("text_id").take(taken), "first": block.column("key").take(taken),
                })

    return texts.mapInArrow(run, f"run long, start int, text_id long, first {kind}")


def _removed(texts: DataFrame, firsts: DataFrame, length: int, key: str) -> DataFrame:
    """`text_id`, `first` and the `starts` of its runs that occur in a text with a smaller first key.

    Shared anchors and first occurrences are marked in bitmaps, so texts are read where they lie. A bit
    that is set by accident only adds runs that turn out to be alone, or a copy that is left out later.
    """
    send = texts.sparkSession.sparkContext.broadcast
    slot = lambda column: F.shiftrightunsigned(column, 64 - POWER).alias("slot")
    anchors = _anchors(texts, length)
    shared = anchors.groupBy("anchor").agg(F.min("text_id").alias("a"), F.max("text_id").alias("b")).where("a <> b")
    shared, first = send(bitmap_of(shared.select(slot("anchor")))), send(bitmap_of(firsts.select(slot(F.xxhash64("text_id", "first")))))
    rows = texts.select("text_id", F.col(key).alias("key"), "text", F.xxhash64("text_id", key).alias("row_id"))
    runs = _suspects(rows, length, texts.schema[key].dataType.simpleString(), shared, first).checkpoint()
    earliest = runs.groupBy("run").agg(F.min("first").alias("earliest"), F.max("first").alias("latest"))
    repeated = runs.join(small_side(earliest.where("earliest < latest").select("run", "earliest")), "run").where("earliest < first")
    return repeated.groupBy("text_id", "first").agg(F.collect_set("start").alias("starts"))


def remove_repeated_passages(docs: DataFrame, length: int = 50, key: str = "doc_id") -> DataFrame:
    """Every row's `key`, `kept_text`, `n_words`, `n_removed` and `kept_sha256`.

    A word is removed if it lies in a run of `length` words that also starts in a document
    with a smaller key; runs are judged on the texts as given. The kept words are joined by
    one space. Null and empty texts have no words. Rows with the same key are never earlier
    than one another, so repeated rows are treated alike; a null key is neither smaller nor
    greater than any other, and such rows stay whole.
    """
    shared_folder(docs.sparkSession)
    texts = docs.select(key, "text").withColumn("text_id", F.xxhash64(T.or_empty(F.col("text"))))
    known = texts.where(F.col(key).isNotNull())
    firsts = known.groupBy("text_id").agg(F.min(key).alias("first"))
    removed = _removed(known, firsts, length, key)
    marks = firsts.join(removed, ["text_id", "first"], "left")
    marked = texts.join(marks, "text_id", "left").select(
        key, "text", F.when(F.col(key).isNotNull(), F.col("starts")).alias("starts"), F.coalesce(F.col(key) > F.col("first"), F.lit(False)).alias("copy")
    )
    schema = t.StructType([
        docs.schema[key], t.StructField("kept_text", t.StringType()), t.StructField("n_words", t.LongType()),
        t.StructField("n_removed", t.LongType()), t.StructField("kept_sha256", t.StringType()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch):
                rows = zip(*(block.column(name).to_pylist() for name in ("text", "starts", "copy")), strict=True)
                kept = [_kept((text or "").encode().split(), starts, copy, length) for text, starts, copy in rows]
                texts, counts, gone = zip(*kept, strict=True)
                yield pa.RecordBatch.from_arrays([
                    block.column(key), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()), pa.array(gone, pa.int64()),
                    pa.array([hashlib.sha256(text).hexdigest() for text in texts], pa.string()),
                ], names=schema.names)

    return marked.mapInArrow(run, schema)


def _kept(words: list[bytes], starts: list[int] | None, copy: bool, length: int) -> tuple[bytes, int, int]:
    """The kept words joined by spaces, the number of words and of removed ones."""
    if copy and len(words) >= length:
        return b"", len(words), len(words)
    if not starts or copy:
        return b" ".join(words), len(words), 0
    change = np.zeros(len(words) + 1, np.int64)
    change[starts] += 1
    change[np.array(starts) + length] -= 1
    kept = np.cumsum(change[:-1]) == 0
    return b" ".join(compress(words, kept.tolist())), len(words), int(len(words) - kept.sum())
