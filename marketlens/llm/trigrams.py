"""Trigram queries: which three-letter runs must a text hold for a pattern to match it?

`required` derives a Boolean query from a regular expression, and `TrigramIndex` answers
such queries for a block of texts by intersecting and uniting posting lists. Letters are
compared in lower case, so a query may admit texts that the pattern rejects, never the
reverse.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterable, Sequence
from functools import reduce

import numpy as np

#: All alternatives of one clause; a text must hold every trigram of at least one of them.
Clause = frozenset[frozenset[str]]
#: Strings followed at once through a pattern before a clause is closed.
_MOST_STRINGS = 64


def required(pattern: str) -> tuple[Clause, ...]:
    """Clauses that all hold for every text the pattern matches; empty if it names no trigram."""
    parser = re._parser  # the only parser that is sure to read patterns as `re` does
    clauses: list[Clause] = []
    strings = {""}
    for item in _flat(parser.parse(pattern)):
        added = _strings([item])
        joined = {a + b for a in strings for b in added} if added is not None else set()
        if 0 < len(joined) <= _MOST_STRINGS:
            strings = joined
        else:
            clauses += _clause(strings)
            strings = added if added and len(added) <= _MOST_STRINGS else {""}
    return tuple(clauses + _clause(strings))


def _flat(items: Iterable) -> Iterable:
    """Items of a sequence with plain groups opened."""
    for item in items:
        if str(item[0]) == "SUBPATTERN":
            yield from _flat(item[1][3])
        else:
            yield item


def _strings(items: Iterable) -> set[str] | None:
    """The lower-case strings that a sequence of parsed items can match, or None if they are many."""
    parts = []
    for kind, value in _flat(items):
        name = str(kind)
        if name == "LITERAL":
            part = {chr(value).lower()}
        elif name == "IN" and all(str(k) == "LITERAL" for k, _ in value):
            part = {chr(v).lower() for _, v in value}
        elif name == "BRANCH":
            branches = [_strings(branch) for branch in value[1]]
            part = None if None in branches else set().union(*branches)
        elif name == "MAX_REPEAT" and value[1] == 1:
            once = _strings(value[2])
            part = None if once is None else once | ({""} if value[0] == 0 else set())
        else:
            part = None
        if part is None:
            return None
        parts.append(part)
    found = {"".join(x) for x in itertools.islice(itertools.product(*parts), _MOST_STRINGS + 1)}
    return found if len(found) <= _MOST_STRINGS else None


def _clause(strings: set[str]) -> list[Clause]:
    """Any one of the strings, as sets of trigrams; a set that includes another adds nothing."""
    grams = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings}
    least = frozenset(x for x in grams if not any(y < x for y in grams))
    return [least] if all(x and all(map(str.isascii, x)) for x in least) else []


class TrigramIndex:
    """Posting lists of the trigrams that some queries need, over a block of texts.

    `data` holds the UTF-8 bytes of all texts and `offsets` where each begins.
    """

    def __init__(self, queries: Sequence[tuple[Clause, ...]]):
        self.grams = sorted({gram for query in queries for clause in query for grams in clause for gram in grams})
        self.place = np.zeros(1 << 24, np.uint8 if len(self.grams) < 255 else np.uint32)
        for i, gram in enumerate(self.grams, 1):
            a, b, c = gram.encode()
            self.place[a << 16 | b << 8 | c] = i

    def fill(self, data: np.ndarray, offsets: np.ndarray) -> None:
        """Index another block of texts in place of the one before."""
        self.rows = len(offsets) - 1
        low = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data).astype(np.uint32)
        grams = self.place[low[:-2] << np.uint32(16) | low[1:-1] << np.uint32(8) | low[2:]] if len(low) > 2 else low[:0]
        at = np.flatnonzero(grams)
        row = np.searchsorted(offsets, at, "right") - 1
        inside = at + 3 <= offsets[row + 1]
        pairs = np.unique(grams[at][inside].astype(np.int64) * self.rows + row[inside])
        gram, row = np.divmod(pairs, max(self.rows, 1))
        cuts = np.searchsorted(gram, np.arange(1, len(self.grams) + 2))
        self.postings = {g: row[cuts[i] : cuts[i + 1]] for i, g in enumerate(self.grams)}

    def search(self, query: tuple[Clause, ...]) -> np.ndarray:
        """Numbers of the texts that satisfy the query; all of them if it has no clause."""
        found = np.arange(self.rows)
        for clause in query:
            either = [reduce(np.intersect1d, [self.postings[g] for g in grams]) for grams in clause]
            found = np.intersect1d(found, reduce(np.union1d, either))
        return found
