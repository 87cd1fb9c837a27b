"""Personal data against plain regular expressions, and identifiers that only a learned context finds."""

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from marketlens.llm import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def by_hand(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            fits = {
                "email": True,
                "ip": kind != "ip" or all(int(x) < 256 for x in m[0].split(".")),
                "card": 16 <= len(digits) <= 19 and luhn(digits),
                "phone": 8 <= len(digits) <= 15,
            }
            if fits[kind]:
                found.append((kind, m.start(), m.end()))
    return found


@pytest.mark.parametrize("block", [1, 3, 256])
def test_patterns_match_plain_search(spark, monkeypatch, block):
    """Scraps of made-up addresses and numbers in random order, with nulls, empty and repeated texts."""
    monkeypatch.setattr(personal_data, "BLOCK", block)
    rng = random.Random(4)
    scraps = ["a.b@c.example", "@", "x@y", ".org", " ", "é", "😀", "\n", "1.2.3.4", "256.1.1.1", "4111 1111 1111 1111", "4111-1111", "+1 (555) 010-1234", "+", "7", "-", ".", "tel: "]
    texts = [None, "", "", *("".join(rng.choices(scraps, k=rng.randrange(1, 40))) for _ in range(300))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [tuple(s) for s in r.seeds] for r in personal_data.find_personal_data(docs).collect()}
    assert found == {i: by_hand(text) for i, text in enumerate(texts)}


def test_contexts_of_several_lengths_find_other_identifiers(spark):
    """Invented numbers: after a label, after two words, and after three words whose last two also mean other things."""
    phone = lambda i: f"+1 (555) 010-{1000 + i}"
    texts = [f"w{i} tel:{phone(i)} end" for i in range(8)] + [f"w{i} member number {phone(20 + i)} end" for i in range(8)]
    texts += [f"w{i} call me at {phone(40 + i)} end" for i in range(8)] + [f"look{i} me at home" for i in range(30)]
    hidden = ["my tel: 5550109988", "a member number 5550109977", "so call me at 5550109966", "see me at 5550109955", "order 5550109944"]
    docs = spark.createDataFrame(list(enumerate(texts + hidden)), "doc_id long, text string")
    found = {r.doc_id: [tuple(s) for s in r.learned] for r in personal_data.find_personal_data(docs).collect()}
    assert [found[len(texts) + i] for i in range(5)] == [[("phone", 8, 18)], [("phone", 16, 26)], [("phone", 14, 24)], [], []]
    assert not any(found[i] for i in range(len(texts)))


def test_a_text_with_many_numbers_takes_seconds(spark):
    docs = spark.createDataFrame([(1, " ".join(f"n {10000 + i}" for i in range(100_000)))], "doc_id long, text string")
    start = time.time()
    assert personal_data.find_personal_data(docs).first().seeds == []
    assert time.time() - start < 60


def test_numbers_are_whole_runs_of_digits(spark):
    """Made-up runs of digits with single and double separators, beside nulls, empty and repeated texts."""
    rng = random.Random(7)
    scraps = ["1", "22", "333", " ", "-", ".", "  ", "x", "é", "\n"]
    texts = [None, "", "no digit", "12345", "12345", *("".join(rng.choices(scraps, k=rng.randrange(1, 30))) for _ in range(300))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    text = F.coalesce("text", F.lit(""))
    numbers = personal_data.spans(text, "", personal_data.NUMBER, lambda match: F.lit(True), "number")
    found = {r.doc_id: [(n.start, n.end) for n in r.numbers] for r in docs.select("doc_id", numbers.alias("numbers")).collect()}
    runs = [[m.span() for m in re.finditer("[0-9](?:[ -]?[0-9])*", text or "")] for text in texts]
    digits = lambda text, start, end: len(re.sub("[^0-9]", "", text[start:end]))
    assert found == {i: [run for run in runs[i] if digits(text, *run) >= 5] for i, text in enumerate(texts)}


def test_one_search_for_a_digit_decides_for_all_kinds_of_numbers(spark):
    docs = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    plan = personal_data._found(docs, "doc_id")._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"RLIKE\((coalesce\()?text", plan)) == 1
