"""Phrases of two or three words that occur together more often than their parts suggest.

Texts are cut into shards of bounded size. Each shard gets an FM-index over numbers that
stand for its words: its suffixes are sorted only as deep as a phrase is long, and one
step backwards through the Burrows-Wheeler transform extends all intervals of suffixes at
once by the word before them. The length of an interval is the count of its phrase in the
shard; counts are summed over shards.

Three readings of the texts keep the sums small. The first sums hashes of words and pairs of
words and marks the frequent ones in a bitmap of fixed size. The second does so for longer
phrases whose pairs are all marked. The third spells out the marked phrases and counts those
exactly. A hash that is marked by accident only adds a phrase whose exact count rules it out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.frequent import Hashes, frequent_hashes, marked
from marketlens.llm.hashing import blocks, mix, slice_hashes, text_bytes
from marketlens.sources.store import shared_folder

#: Bytes of text in one shard; a longer text makes a shard of its own.
SHARD_BYTES = 4_000_000
#: Longest phrase, in words.
LONGEST = 3
#: The language of texts that name none.
NO_LANGUAGE = "und"

# What each byte is: part of a word, space between words, or the end of a piece.
_WORD, _SPACE, _END = 0, 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[[32, 9]] = _SPACE
_KIND[[*b".,;:!?", 10, 11, 12, 13]] = _END
# Each byte in lower case; only A to Z change.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Shard:
    """The words of some texts in order, as numbers above 0; a 0 ends every piece.

    `hashes[number]` identifies a word and its language, `spelling(number)` gives it back.
    """

    def __init__(self, texts: pa.Array, langs: pa.Array):
        data, offsets = text_bytes(texts)
        data = _LOWER[data]
        kind = _KIND[data]
        filled = np.flatnonzero(np.diff(offsets))
        # A word begins after another kind of byte and where a text begins.
        inside = np.concatenate([[False], kind == _WORD, [False]])
        begins, stops = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        begins[offsets[filled]] = inside[1:-1][offsets[filled]]
        stops[offsets[filled + 1] - 1] = inside[1:-1][offsets[filled + 1] - 1]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        piece = np.searchsorted(np.flatnonzero(kind == _END), starts)
        text = np.searchsorted(offsets, starts, "right") - 1

        names = langs.fill_null(NO_LANGUAGE).dictionary_encode()
        self.langs, code = names.dictionary, names.indices.to_numpy()
        lang_bytes, lang_ends = text_bytes(self.langs)
        # Mixed once more, so that a word that is spelled like a language is not taken for it.
        salt = mix(slice_hashes(lang_bytes, lang_ends[:-1], lang_ends[1:]))
        hashes = mix(slice_hashes(data, starts, ends) ^ salt[code[text]])
        self.hashes, first, number = np.unique(hashes, return_index=True, return_inverse=True)
        self.hashes = np.concatenate([[np.uint64(0)], self.hashes])
        self._data, self._starts, self._ends, self._lang = data, starts[first], ends[first], code[text[first]]

        last = np.ones(len(starts), bool)
        last[:-1] = (piece[1:] != piece[:-1]) | (text[1:] != text[:-1])
        places = np.arange(len(starts)) + np.cumsum(last) - last
        self.words = np.zeros(len(starts) + int(last.sum()), np.int32)
        self.words[places] = number + 1
        self.lang_words = np.bincount(code[text], minlength=len(self.langs))

    def lang(self, numbers: np.ndarray) -> pa.Array:
        return self.langs.take(pa.array(self._lang[numbers - 1]))

    def spelling(self, numbers: np.ndarray) -> pa.Array:
        """The words with these numbers, in lower case."""
        starts, sizes = self._starts[numbers - 1], (self._ends - self._starts)[numbers - 1]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(ends[-1]) - np.repeat(ends[:-1] - starts, sizes)
        return pa.Array.from_buffers(pa.large_string(), len(numbers), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(self._data[at])])


def phrases(shard: Shard, longest: int, wanted: Callable[[np.ndarray], np.ndarray] | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The distinct phrases of 1, 2, ... `longest` words and the count of each, by length.

    A phrase is a row of word numbers. `order` holds the starts of suffixes, sorted by their
    first words; suffixes that share them form an interval. The word before a suffix is its
    letter in the Burrows-Wheeler transform, and sorting the suffixes by it, without mixing
    equal ones, moves every interval to where the extended phrase has its own. Of these,
    only phrases that are `wanted` are extended further.
    """
    text = shard.words
    order = np.arange(1, len(text) + 1)
    interval, found = np.zeros(len(order), np.int64), np.zeros((1, 0), np.int32)
    for _ in range(longest):
        before = text[order - 1]
        moved = np.argsort(before, kind="stable")
        moved = moved[np.searchsorted(before[moved], 1) :]
        order, before, interval = order[moved] - 1, before[moved], interval[moved]
        new = np.ones(len(order), bool)
        new[1:] = (before[1:] != before[:-1]) | (interval[1:] != interval[:-1])
        first = np.flatnonzero(new)
        found = np.column_stack([before[first], found[interval[first]]])
        count = np.diff(np.append(first, len(order)))
        interval = np.cumsum(new) - 1
        if wanted is not None:
            keep = wanted(found)
            found, count = found[keep], count[keep]
            inside = keep[interval]
            order, interval = order[inside], (np.cumsum(keep) - 1)[interval[inside]]
        yield found, count
        # A phrase at the very start of the shard has no word before it.
        inside = order > 0
        order, interval = order[inside], interval[inside]


def _key(shard: Shard, found: np.ndarray) -> np.ndarray:
    """A hash of each phrase, the same in every shard."""
    key = shard.hashes[found[:, 0]]
    for column in found.T[1:]:
        key = mix(key * np.uint64(3) + shard.hashes[column])
    return key


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
    """Shards of about `SHARD_BYTES` of text."""
    kept: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        for block in blocks(batch):
            kept.append(block)
            size += pc.sum(pc.binary_length(block.column("text"))).as_py() or 0
            if size >= SHARD_BYTES:
                yield _shard(kept)
                kept, size = [], 0
    if kept:
        yield _shard(kept)


def _shard(kept: list[pa.RecordBatch]) -> Shard:
    table = pa.Table.from_batches(kept)
    text, lang = (pa.concat_arrays([c.cast(pa.large_string()) for c in table[name].chunks]) for name in ("text", "lang"))
    return Shard(text, lang)


def _hashes(least_words: int, frequent: Broadcast | None) -> Hashes:
    """Hashes of all words and pairs of words, or, given the bitmap of the frequent ones, of longer phrases made of those."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for shard in _shards(batches):
            paired = frequent and (lambda found, shard=shard: marked(frequent.value, _key(shard, found[:, :2])))
            for found, count in phrases(shard, LONGEST if frequent else 2, paired):
                if found.shape[1] >= least_words:
                    yield _key(shard, found), count

    return run


def phrase_counts(docs: DataFrame, least: int = 10) -> DataFrame:
    """`lang`, `phrase`, `n_words` and `count` of all phrases of one to three words that occur `least` times or more.

    Words are joined by one space. A row of 0 words and an empty phrase has the number of all
    words of the language. Null texts have no words, and texts without a language count as
    `und`. Repeated rows count as often as they occur.
    """
    texts = docs.select(F.col("lang").cast("string").alias("lang"), "text")
    spark = docs.sparkSession
    shared_folder(spark)
    short = frequent_hashes(texts, _hashes(1, None), least)
    longer = frequent_hashes(texts, _hashes(3, spark.sparkContext.broadcast(short)), least)
    frequent = spark.sparkContext.broadcast(short | longer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches):
            yield _rows(pa.array([""] * len(shard.langs)), shard.langs, shard.lang_words)
            for found, count in phrases(shard, LONGEST, lambda found, shard=shard: marked(frequent.value, _key(shard, found))):
                spelled = _joined(" ", *(shard.spelling(column) for column in found.T))
                yield _rows(spelled, shard.lang(found[:, 0]), count)

    counted = texts.mapInArrow(run, "words string, count long").groupBy("words").agg(F.sum("count").alias("count"))
    phrase = F.substring_index("words", "\n", 1)
    lang = F.expr("substring(words, length(phrase) + 2)")
    n_words = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))
    total = counted.withColumn("phrase", phrase).select(lang.alias("lang"), "phrase", n_words.alias("n_words"), "count")
    return total.where((F.col("count") >= least) | (F.col("n_words") == 0))


def _joined(between: str, *words: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(*(w.cast(pa.large_string()) for w in words), pa.scalar(between, pa.large_string()))


def _rows(phrase: pa.Array, lang: pa.Array, count: np.ndarray) -> pa.RecordBatch:
    """Phrases and their language in one column, which makes them short to send; no phrase holds a line break."""
    return pa.RecordBatch.from_arrays([_joined("\n", phrase, lang).cast(pa.string()), pa.array(count.astype(np.int64))], names=["words", "count"])


def _cut(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Candidates with the counts of the two parts and the score of their weakest cut."""
    words = F.split("phrase", " ")
    part = lambda start, size: F.array_join(F.slice(words, start, size), " ")
    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "n_words", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("n_words") - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("count").alias(name)), ["lang", side])
    exact = lambda name: f"cast({name} as decimal(18,0))"
    score = F.expr(f"({exact('a')} * {exact('a')} * 1000000BD) div ({exact('l')} * {exact('r')})")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("lang", "phrase", "n_words", "a").agg(weakest).select("lang", "phrase", "n_words", "a", "cut.l", "cut.r", "cut.score")


def _inside_longer(counts: DataFrame) -> DataFrame:
    """`lang`, `phrase` and `longer`: the greatest count of a longer phrase around a pair of words."""
    words = F.split("phrase", " ")
    parts = F.array(*[F.array_join(F.slice(words, start, 2), " ") for start in (1, 2)])
    inner = counts.where("n_words = 3").select("lang", F.explode(parts).alias("phrase"), "count")
    return inner.groupBy("lang", "phrase").agg(F.max("count").alias("longer"))


def collocations(docs: DataFrame, least: int = 10, most: int = 2000) -> DataFrame:
    """The `most` phrases of each language whose words belong together most clearly.

    `docs` has `lang` and `text`. A phrase of two or three words that occurs `a >= least` times is
    scored by its weakest cut into two parts that occur l and r times: a * a / (l * r), in
    millionths, rounded down. Of equal cuts the first counts. A phrase goes if half of its
    occurrences or more lie in one longer phrase. Returns `lang`, `rank`, `phrase`, `a`, `l`, `r`,
    `n` (all words of the language) and `score`, ranked by score, count and spelling. Other
    columns are ignored; a table without words gives no rows.
    """
    counts = phrase_counts(docs, least).checkpoint()
    candidates = counts.where("n_words > 1").withColumnRenamed("count", "a")
    scored = _cut(candidates, counts).join(_inside_longer(counts), ["lang", "phrase"], "left")
    alone = scored.where("longer is null or 100 * longer < 50 * a")
    place = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), F.asc("phrase"))
    best = alone.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= most)
    total = counts.where("n_words = 0").select("lang", F.col("count").alias("n"))
    return best.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
