"""Segmentations of words that are longer than any piece, compared with all that exist."""

import math

import numpy as np
import pyarrow as pa
import pytest

from marketlens.llm import subwords

LONG_PIECE = 20


def small_vocabulary():
    pieces = [bytes([i]) for i in range(256)] + [b" ", b"a", b"a" * LONG_PIECE]
    weights = np.zeros(len(pieces))
    weights[256:] = 0.2, 0.5, 0.3
    return subwords.Vocabulary(tuple(pieces), weights, np.arange(256))


def brute_force(vocabulary, text):
    """The probability of every way to spell the text."""
    spelled = [i for i in np.flatnonzero(vocabulary.weights)]
    open_, found = [((), 0, 1.0)], {}
    while open_:
        ids, at, weight = open_.pop()
        if at == len(text):
            found[ids] = weight
        open_ += [((*ids, i), at + len(vocabulary.pieces[i]), weight * vocabulary.weights[i]) for i in spelled if text.startswith(vocabulary.pieces[i], at)]
    total = sum(found.values())
    return {ids: weight / total for ids, weight in found.items()}


@pytest.mark.parametrize("length", [19, 33, 45, 64])
def test_long_word_has_all_its_segmentations(length):
    vocabulary = small_vocabulary()
    expected = brute_force(vocabulary, b" " + b"a" * length)
    found = subwords.segment(pa.array(["a" * length]), np.array([3], np.uint64), len(expected) + 5, subwords.Lattice(vocabulary))[0]
    told = {tuple(ids.tolist()): probability for ids, probability, _ in found}
    assert len(found) == len(told) and set(told) == set(expected)
    assert all(math.isclose(told[ids], math.log(expected[ids]), rel_tol=1e-6, abs_tol=1e-9) for ids in expected)


def test_word_without_spaces_is_cut_only_where_no_piece_crosses():
    lattice = subwords.Lattice(small_vocabulary())
    data = np.frombuffer(b" " + b"a" * 50 + b"-" + b"a" * 30, np.uint8)
    starts, ends = subwords._words(data, np.array([0, len(data)]), lattice.joined)
    assert list(zip(starts.tolist(), ends.tolist(), strict=True)) == [(0, 1), (1, 51), (51, 52), (52, 82)]
