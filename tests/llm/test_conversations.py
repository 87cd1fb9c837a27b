"""Repairs of conversations, against a search through all edits. All turns are made up for the test."""

import random
import re
from heapq import heappop, heappush

from marketlens.llm.conversation_repair import cheapest_edits, find_repairs, repaired_turns

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
SCHEMA = "conv_id long, turn long, role string, text string, edits string, place int"


def faults(rows):
    seen, found = set(), []
    for role, text in rows:
        blank, broken = not text.strip(" \t\n\v\f\r"), not re.search(r"[.!?][ \t-\r]*\Z", text)
        found.append("blank" if blank else "duplicate" if (role, text) in seen else "truncated" if broken else "")
        seen.add((role, text))
    return found


def search(rows):
    """Cost, initials and result of the cheapest edits, the least in ASCII order, by trying them in this order."""
    fault, heap, done = faults(rows), [(0, "", 0, "", ())], set()
    while True:
        cost, edits, i, last, out = heappop(heap)
        if i == len(rows) and last in ("", "a"):
            return cost, edits, list(out)
        if (i, last) in done:
            continue
        done.add((i, last))
        for role in ("user", "assistant"):
            if role[0] in NEXT[last]:
                heappush(heap, (cost + 5, edits + "I", i, role[0], (*out, (role, ""))))
        if i < len(rows):
            heappush(heap, (cost + 2, edits + "D", i + 1, last, out))
            if fault[i] in ("", "truncated"):
                for name, edit, price in ((rows[i][0], "K", 0), ("user", "R", 1), ("assistant", "R", 1)):
                    if name and name[0] in NEXT[last]:
                        heappush(heap, (cost + price + 5 * (fault[i] != ""), edits + edit, i + 1, name[0], (*out, (name, rows[i][1]))))


def test_repairs_match_a_search(spark):
    rng = random.Random(9)
    roles, texts = ["user", "assistant", "system", "tool", None], ["Yes.", "No? ", "Well", "", " \t", None, "One!", "Two.", "Three. ", "Étude."]
    rows = [(conv, rng.choice([None, *range(40)]), rng.choices(roles, [9, 9, 2, 1, 1])[0], rng.choice(texts) if rng.random() < 0.6 else f"Turn {rng.random()}.") for conv in range(120) for _ in range(rng.randrange(1, 14))]
    rows += [(None, 1, "user", "Hello."), (None, 2, "assistant", "Hello."), (500, 7, "user", "A very long text. " * 20000), (500, 7, "user", "A very long text. " * 20000)]
    turns = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA).repartition(5)
    repairs = find_repairs(turns).checkpoint()
    mended = {}
    for r in repaired_turns(turns, repairs).collect():
        mended.setdefault(r.conv_id, []).append((r.place, r.role, r.text))
    found = {r.conv_id: r for r in repairs.collect()}
    assert found.keys() == {row[0] for row in rows}
    for conv, report in found.items():
        own = sorted(((turn is not None, turn or 0, role or "", text or "") for c, turn, role, text in rows if c == conv))
        plain, numbers = [row[2:] for row in own], {row[1] for row in own if row[0]}
        cost, edits, left = search(plain)
        assert (report.cost, report.edits) == (cost, edits)
        assert mended.get(conv, []) == [(i, *turn) for i, turn in enumerate(left)]
        assert [report.blank, report.duplicate, report.truncated] == [faults(plain).count(kind) for kind in ("blank", "duplicate", "truncated")]
        assert report.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert report.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(plain, plain[1:]))


def test_no_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert find_repairs(empty).count() == 0 and repaired_turns(empty, find_repairs(empty)).count() == 0


def test_long_conversation():
    """A million well-formed turns stay; a question without an answer at the end goes."""
    turns = bytes([0, *[1, 2] * 500_000])
    assert cheapest_edits(turns) == (0, "K" * len(turns))
    assert cheapest_edits(turns + b"\x01") == (2, "K" * len(turns) + "D")
    assert cheapest_edits(b"") == (0, "")
