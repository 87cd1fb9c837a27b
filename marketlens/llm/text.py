"""Column expressions over whole texts: words, lines and runs of words."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space between words: the space and the control characters tab to carriage return.
SPACE = r"[ \t-\r]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, however often the body mentions it.

    Inside a lambda, Spark computes any other expression anew for each element.
    """
    return F.transform(F.array(value), body)[0]


def or_empty(text: Column) -> Column:
    """The text, or an empty one where it is null."""
    return F.coalesce(text, F.lit(""))


def words(text: Column) -> Column:
    """The maximal runs of characters other than white space, in order; none for a null text."""
    return F.filter(F.split(or_empty(text), f"{SPACE}+"), lambda word: word != "")


def lines(text: Column) -> Column:
    """The lines of a text that hold a word, in order."""
    return F.filter(F.split(or_empty(text), "\n"), lambda line: line.rlike(r"[^ \t-\r]"))


def window_hashes(hashes: Column, width: int) -> Column:
    """A 64-bit hash of every `width` consecutive 64-bit hashes; none if there are fewer.

    Runs of twice the length come from pairs of runs, so the work for a window grows with
    the number of binary digits of its width and not with the width.
    """

    def joined(left: Column, right: Column, distance: int) -> Column:
        later = F.slice(right, distance + 1, F.greatest(F.size(right), F.lit(1)))
        return F.zip_with(left, later, lambda a, b: F.xxhash64(a, b))

    def grown(total: Column | None, done: int, run: Column, length: int) -> Column:
        if width & length:
            total, done = (run, length) if total is None else (joined(total, run, done), done + length)
        if done == width:
            return total
        return let(joined(run, run, length), lambda longer: grown(total, done, longer, 2 * length))

    def whole(bound: Column) -> Column:
        count = F.greatest(F.size(bound) - (width - 1), F.lit(0))
        return F.slice(grown(None, 0, bound, 1), F.lit(1), count)

    return let(hashes, whole)
