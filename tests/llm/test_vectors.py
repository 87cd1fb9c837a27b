"""Nearly parallel vectors, against all cosines."""

import numpy as np

from marketlens.llm import vector_dedup
from marketlens.llm.buckets import least_joined

SCHEMA = "vec_id long, embedding array<double>, label int, node string, links int"


def brute_force(rows, cosine):
    """Links and least partner, directly or through others, of every row."""
    found = {key: (0, key) for key, *_ in rows}
    for label in {label for *_, label in rows if label is not None}:
        usable = [(k, v) for k, v, l in rows if l == label and v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
        for size in {len(v) for _, v in usable}:
            keys, vectors = zip(*sorted((k, v) for k, v in usable if len(v) == size))
            unit = np.array([np.array(v) / max(map(abs, v)) for v in vectors])
            unit /= np.linalg.norm(unit, axis=1)[:, None]
            linked = unit @ unit.T >= cosine
            np.fill_diagonal(linked, False)
            least = least_joined(*np.nonzero(linked), len(keys))
            found |= {key: (int(n), keys[j]) for key, n, j in zip(keys, linked.sum(1), least, strict=True)}
    return found


def rows_around(rng, centres, near, spread, label, start):
    """`near` vectors around each of some random centres."""
    middle = np.repeat(rng.standard_normal((centres, 48)), near, 0)
    vectors = middle + spread * rng.standard_normal(middle.shape)
    return [(start + i, v.tolist(), label) for i, v in enumerate(vectors)]


def test_similar_vectors_match_all_cosines(spark, monkeypatch):
    """Small cells, so that groups are cut into strips and blocks; odd vectors are linked with nothing."""
    monkeypatch.setattr(vector_dedup, "CELL", 60)
    rng = np.random.default_rng(1)
    rows = rows_around(rng, 150, 3, 0.08, 1, 0) + rows_around(rng, 1, 300, 0.05, 1, 1000) + rows_around(rng, 20, 2, 0.0, 2, 2000)
    same = rows[0][1]
    odd = [None, [], [0.0] * 48, [None, *same[1:]], [float("nan"), *same[1:]], [float("inf"), *same[1:]], same[:5], same[:5]]
    rows += [(3000 + i, v, 1) for i, v in enumerate(odd)] + [(3100, same, None), (3101, same, 2), (3102, [x * 1e200 for x in same], 1)]
    expected = brute_force(rows, 0.98)
    vectors = spark.createDataFrame([(*row, "x", 3) for row in rows], SCHEMA).repartition(3)
    found = {r.vec_id: r for r in vector_dedup.similar_vectors(vectors).collect()}
    assert found.keys() == expected.keys()
    links = sum(n for n, _ in expected.values())
    assert 0.99 * links <= sum(r.n_links for r in found.values()) <= links
    assert all(r.n_links <= expected[key][0] for key, r in found.items())
    assert np.mean([r.component_id == expected[key][1] for key, r in found.items()]) > 0.99
    assert all(r.kept == (r.component_id == key) for key, r in found.items())
    assert all(found[3000 + i].n_links == 0 for i in range(6)) and found[3006].n_links == found[3007].n_links == 1
    assert found[3102].component_id == 0 and found[3100].n_links == found[3101].n_links == 0


def test_no_vectors(spark):
    assert vector_dedup.similar_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_collisions_are_counted_in_windows():
    rng = np.random.default_rng(2)
    a, b = rng.integers(-128, 128, (2, 40, vector_dedup.LINES)).astype(np.int8)
    expected = (np.abs(a[:, None].astype(int) - b[None]) <= 11).sum(2)
    assert (vector_dedup.collisions(a, b, 11) == expected).all()


def test_larger_groups_need_more_cells():
    assert vector_dedup.cells_for(500, 0.98, 0.99) == (0, 1)
    plans = [vector_dedup.cells_for(10**n, 0.98, 0.99) for n in range(4, 10)]
    assert plans == sorted(plans) and plans[-1][1] < 60
