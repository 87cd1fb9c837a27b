"""Similar short documents, compared with all pairs."""

import random

from marketlens.llm import ngram_join


def shingle_set(text):
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def test_every_pair_of_short_documents_is_found(spark):
    """Pairs of made-up texts of 5 to 30 words that differ at one end, just at or above the threshold."""
    chance, rows = random.Random(5), []
    for pair in range(600):
        words = [f"{pair}x{chance.randrange(10**6)}" for _ in range(chance.randint(9, 30))]
        shingles = len(words) - 4
        cut = shingles // 5
        rows += [(2 * pair, " ".join(words)), (2 * pair + 1, " ".join(words[cut:]))]
    texts = dict(rows)
    expected = {}
    for a in range(0, len(rows), 2):
        one, other = shingle_set(texts[a]), shingle_set(texts[a + 1])
        assert len(one & other) >= 0.8 * len(one | other)
        expected |= {a: a, a + 1: a}
    found = ngram_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.group for r in found} == expected
    assert {r.n_links for r in found} == {1}
