"""Benchmark items hidden in training documents, by containment of five-word shingles.

A test item is short and a document may be long, so the share of the item's shingles that
the document holds counts, not their mutual similarity. Items are partitioned by size, and
each partition fixes how many least hashes (a bottom-k min-hash sketch) represent an item:
one more than a document may miss at the threshold. A document that contains an item thus
holds at least one hash of its sketch, and none is overlooked. The documents' shingles are
probed against the sketches, and every hit is verified on the full sets.

Documents are read once and never shuffled. The items are broadcast in blocks whose size
is checked; a benchmark of any size only takes more blocks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm import text as T

SHINGLE = 5
#: Shingles of benchmark items that are broadcast at once, some 16 bytes each.
BLOCK_SHINGLES = 2_000_000


def shingles(text: Column) -> Column:
    """The distinct hashes of five consecutive words, without regard to case and punctuation."""
    words = F.filter(F.split(F.lower(T.or_empty(text)), r"[^\p{L}\p{N}]+"), lambda word: word != "")
    return F.array_distinct(T.window_hashes(F.transform(words, lambda word: F.xxhash64(word)), SHINGLE))


def _sketch_size(size: Column, containment: float) -> Column:
    """Hashes per item for the partition of all items of up to the next power of two shingles."""
    largest = F.pow(F.lit(2), F.ceil(F.log2(size)))
    return (F.floor(largest * F.lit(1 - containment) + F.lit(1e-9)) + 1).cast("int")


def contaminated(docs: DataFrame, items: DataFrame, containment: float = 0.8, key: str = "doc_id", item: str = "item_id") -> DataFrame:
    """One row per document and item it contains: `key`, `item`, `containment` and `n_shingles` of the item.

    An item is contained if the document holds at least the share `containment` of its
    distinct shingles. Texts of under five words, empty and null ones have no shingles and
    never match. Repeated keys are reported once, with the greatest containment.
    """
    known = items.select(F.col(item).alias("item"), shingles(F.col("text")).alias("item_shingles")).where(F.size("item_shingles") > 0)
    total = known.agg(F.sum(F.size("item_shingles"))).first()[0] or 0
    blocks = max(1, math.ceil(total / BLOCK_SHINGLES))
    read = docs.select(F.col(key).alias("key"), shingles(F.col("text")).alias("doc_shingles"))
    found = None
    for block in range(blocks):
        part = known.where(F.pmod(F.xxhash64("item", "item_shingles"), F.lit(blocks)) == block)
        hits = _contained(read, part, containment)
        found = hits if found is None else found.union(hits)
    best = found.groupBy("key", "item").agg(F.max("share").alias("containment"), F.max("n_shingles").alias("n_shingles"))
    return best.select(F.col("key").alias(key), F.col("item").alias(item), "containment", "n_shingles")


def _contained(docs: DataFrame, items: DataFrame, containment: float) -> DataFrame:
    """Documents that hold a hash of an item's sketch, verified on all of the item's shingles."""
    size = F.size("item_shingles")
    items = items.withColumn("id", F.xxhash64("item", "item_shingles"))
    sketch = F.slice(F.sort_array("item_shingles"), F.lit(1), _sketch_size(size, containment))
    probes = items.select("id", F.explode(sketch).alias("shingle"))
    probed = docs.select("key", "doc_shingles", F.explode("doc_shingles").alias("shingle"))
    hits = probed.join(F.broadcast(probes), "shingle").join(F.broadcast(items), "id")
    common = F.size(F.array_intersect("item_shingles", "doc_shingles"))
    return hits.where(common >= containment * size - 1e-9).select("key", "item", (common / size).alias("share"), size.alias("n_shingles"))


def without_contaminated(docs: DataFrame, items: DataFrame, containment: float = 0.8, key: str = "doc_id") -> DataFrame:
    """The documents that contain no benchmark item."""
    return docs.join(contaminated(docs, items, containment, key).select(key).distinct(), key, "left_anti").select(docs.columns)
