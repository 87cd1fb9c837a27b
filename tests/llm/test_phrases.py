"""Phrases of words that belong together, against a count of every phrase."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa

from marketlens.llm import collocations


def brute_force(rows, least, most):
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(lower)):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    found = []
    for lang, count in counts.items():
        phrases = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {q for p, a in phrases.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * count[q]}
        scored = []
        for p in phrases.keys() - inside:
            a = phrases[p]
            score, k = min((1000000 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        found += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -score) for i, (score, a, p, l, r) in enumerate(sorted(scored)[:most])]
    return sorted(found)


def test_phrases_match_a_count_of_all(spark, monkeypatch):
    """Many small shards, ties, words spelled like languages, nulls, copies and other columns named alike."""
    monkeypatch.setattr(collocations, "SHARD_BYTES", 2000)
    rng = random.Random(4)
    words = ["en", "De", "New", "york", "é", "ÉCOLE", "a.b", "und", "San", "jose,", "x\ty", "end.\r\n"]
    rows = [(rng.choice(["en", "de", None, "und", "pt br"]), " ".join(rng.choices(words, k=rng.randrange(60)))) for _ in range(200)]
    rows += [("en", None), ("en", ""), ("fr", "once"), (None, " , \n")] + [("de", "very long text " * 3000)] + rows[:20]
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "lang string, text string, count long, phrase string")
    for least, most in ((10, 2000), (3, 7)):
        found = collocations.collocations(docs, least, most)
        assert sorted(tuple(row) for row in found.collect()) == brute_force(rows, least, most)


def test_no_phrases_without_words(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
    assert collocations.collocations(spark.createDataFrame([("en", None)], "lang string, text string")).count() == 0


def test_scores_beyond_64_bits(spark):
    big = 3_000_000_000
    counts = spark.createDataFrame([("en", "a", 1, 2 * big), ("en", "b", 1, big + 1)], "lang string, phrase string, n_words int, count long")
    candidate = spark.createDataFrame([("en", "a b", 2, big)], "lang string, phrase string, n_words int, a long")
    assert collocations._cut(candidate, counts).first().score == 1000000 * big * big // (2 * big * (big + 1))


def test_intervals_count_phrases_across_texts():
    shard = collocations.Shard(pa.array(["a b a", "b a. b", None]), pa.array(["en", "en", "en"]))
    found = {tuple(shard.spelling(row).to_pylist()): n for rows, counts in collocations.phrases(shard, 3) for row, n in zip(rows, counts.tolist())}
    assert found == {("a",): 3, ("b",): 3, ("a", "b"): 1, ("b", "a"): 2, ("a", "b", "a"): 1}
