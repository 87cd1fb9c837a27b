"""Shortlists, look-alikes and rollout plans against brute force, with ties, nulls and repeated rows."""

import random
from decimal import Decimal

import numpy as np
import pytest

from marketlens import jobs
from marketlens.operators import frontier as frontier_operator
from marketlens.operators import neighbours
from marketlens.plans import cleaning, expansion, publishing
from marketlens.sources.store import latest_version, read_latest, write_together, write_version
from marketlens.sources.world import WorldTables, load_revisions, load_world_tables

from oracle_compare import compare
from worked_example import CITY_SCHEMA, COUNTRY_SCHEMA, LANGUAGE_SCHEMA


def tables(spark, markets=(), cities=(), languages=()):
    """A world of (code, population, GNP, life expectancy) markets; the other columns don't matter here."""
    rows = [(code, f"Name {code}", "C", "R", None, people, life and Decimal(life), gnp and Decimal(gnp), "G", None) for code, people, gnp, life in markets]
    return WorldTables.of(spark.createDataFrame(rows, COUNTRY_SCHEMA), spark.createDataFrame(list(cities), CITY_SCHEMA), spark.createDataFrame(list(languages), LANGUAGE_SCHEMA))


def random_markets(seed, n, most=12):
    rng = random.Random(seed)
    return [(f"M{i:03}", rng.choice([None, 0, *range(1, most)]), rng.choice([None, *map(str, range(1, most))]), rng.choice([None, *map(str, range(50, 50 + most))])) for i in range(n)]


def usable(markets):
    return [(c, p, int(g), int(e)) for c, p, g, e in markets if p and g and e]


def test_frontier_with_ties_and_equal_quotients(spark):
    markets = random_markets(1, 300) + [("BIG1", 10**17, "9999999999999999.99", "40"), ("BIG2", 10**17 + 1, "9999999999999999.99", "40")]
    known = [(c, p, Decimal(g), int(e)) for c, p, g, e in markets if p and g and e]
    beats = lambda a, b: a[1:] != b[1:] and a[1] >= b[1] and a[2] * b[1] >= b[2] * a[1] and a[3] >= b[3]
    expected = {b[0] for b in known if not any(beats(a, b) for a in known)}
    assert {r.Code for r in expansion.market_frontier(tables(spark, markets)).collect()} == expected
    assert expansion.market_frontier(tables(spark)).count() == 0


def test_frontier_keeps_a_table_that_nothing_beats(spark, monkeypatch):
    monkeypatch.setattr(frontier_operator, "MERGED", 2)
    rows = spark.range(1, 2001).selectExpr("id as size", "(4001 - id) * id as amount", "1L as height")
    assert frontier_operator.frontier(rows, "size", "amount", "height").count() == 2000


@pytest.mark.parametrize("markets", [random_markets(2, 200, 8), random_markets(3, 7), [("A", 5, "5", "50")], [(f"S{i:02}", 5, "5", "50") for i in range(20)], []])
def test_similar_markets_match_all_distances(spark, monkeypatch, markets):
    monkeypatch.setattr(neighbours, "BOX_POINTS", 10)
    known = usable(markets)
    found = {}
    for r in expansion.similar_markets(tables(spark, markets), k=5).collect():
        found.setdefault(r.Code, []).append((r.position, r.similar_code, r.distance))
    if len(known) < 2:
        assert not found
        return
    values = np.array([[np.log(p), g * 1e6 / p, e] for _, p, g, e in known])
    spread = np.ptp(values, axis=0)
    norms = (values - values.min(0)) / np.where(spread > 0, spread, 1)
    place = {code: i for i, (code, *_) in enumerate(known)}
    assert found.keys() == place.keys()
    for code, rows in found.items():
        apart = np.sqrt(((norms - norms[place[code]]) ** 2).sum(1))
        rows.sort()
        assert [r[0] for r in rows] == list(range(1, min(5, len(known) - 1) + 1))
        assert code not in {r[1] for r in rows} and len({r[1] for r in rows}) == len(rows)
        assert np.allclose([apart[place[r[1]]] for r in rows], [r[2] for r in rows])
        assert np.allclose([r[2] for r in rows], np.sort(np.delete(apart, place[code]))[: len(rows)])


def test_similar_markets_of_a_whole_table(spark, data_dir, monkeypatch):
    """Many boxes give the same distances as one."""
    t = load_world_tables(spark, f"{data_dir}/sf0.01")
    whole = {(r.Code, r.position): r.distance for r in expansion.similar_markets(t).collect()}
    monkeypatch.setattr(neighbours, "BOX_POINTS", 20)
    monkeypatch.setattr(neighbours, "WALL_SAMPLE", 100)
    assert {(r.Code, r.position): r.distance for r in expansion.similar_markets(t).collect()} == whole


@pytest.mark.parametrize("share", [0.3, 0.5, 1.0])
@pytest.mark.parametrize("counted", [1, 3, 12])
def test_localization_rollout_matches_recounting_every_language(spark, monkeypatch, share, counted):
    monkeypatch.setattr(expansion, "COUNTED_TOGETHER", counted)
    rng = random.Random(7)
    markets = random_markets(4, 60)
    spoken = [(rng.choice(markets)[0], rng.choice(["La", "Lb", "Lc", "É", "la", None, *(f"L{i}" for i in range(12))]), rng.choice(["T", "T", "F", None]), None) for _ in range(120)]
    spoken += spoken[:20] + [(None, "La", "T", None), ("nowhere", "La", "T", None)]
    people = {code: p for code, p, _, _ in usable(markets)}
    where = {}
    for code, language, official, _ in spoken:
        if language and official == "T" and code in people:
            where.setdefault(language, set()).add(code)
    total, opened, expected = sum(people.values()), set(), []
    while sum(people[c] for c in opened) < share * total:
        gain, language = min((-sum(people[c] for c in codes - opened), name.encode()) for name, codes in where.items())
        if not gain:
            break
        new = where[language.decode()] - opened
        opened |= new
        expected.append((len(expected) + 1, language.decode(), len(new), -gain, 100 * sum(people[c] for c in opened) / total))
    assert [tuple(r) for r in expansion.localization_rollout(tables(spark, markets, (), spoken), share).orderBy("step").collect()] == expected


def test_localization_rollout_without_languages(spark):
    assert expansion.localization_rollout(tables(spark, random_markets(1, 9))).count() == 0


@pytest.mark.parametrize("share", [0.1, 0.5, 1])
def test_city_rollout_takes_the_largest_cities_first(spark, share):
    rng = random.Random(8)
    markets = random_markets(5, 6) + [("HUGE", 9, "9", "60")]
    cities = [(i, f"City {i}", rng.choice([None, "HUGE", "HUGE", *(m[0] for m in markets)]), rng.choice([None, -1, 0, 7, 7, rng.randrange(1, 10**rng.randrange(1, 8))])) for i in range(500)]
    expected = []
    for code, *_ in usable(markets):
        own = sorted((-p, i) for i, _, c, p in cities if c == code and p and p > 0)
        total, held = -sum(p for p, _ in own), 0
        for place, (p, i) in enumerate(own):
            if held >= Decimal(str(share)) * total:
                break
            held -= p
            expected.append((code, place + 1, i, -p))
    rows = expansion.city_rollout_plan(tables(spark, markets, cities), share).collect()
    assert sorted((r.Code, r.city_order, r.ID, r.city_population) for r in rows) == sorted(expected)
    with pytest.raises(ValueError):
        expansion.city_rollout_plan(tables(spark), 0)


def test_language_overlap_counts_pairs(spark, data_dir, scratch):
    found = jobs.language_overlap(spark, f"{data_dir}/odd", output=scratch).collect()
    shared = {}
    for r in read_latest(spark, f"{scratch}/bundles").collect():
        shared.setdefault(r.Code, set()).add(r.Language)
    sets = list(shared.values())
    assert sum(r.pair_count for r in found) == sum(len(a & b) for i, a in enumerate(sets) for b in sets[:i])


def test_clean_languages_one_spelling_and_stable(spark):
    """Spellings differ in case, spaces and Unicode form; codes in case and spaces."""
    markets = [("AB1", 1, "1", "50"), ("ab1", 1, "1", "50"), ("CD2", 1, "1", "50")]
    rows = [
        ("CD2", "Éta", "T ", Decimal("10.0")), (" cd2", "ÉTA", "f", Decimal("30.0")), ("CD2\n", "éta ", None, Decimal("-10.0")), ("CD2", "Éta", "Y", Decimal("100.5")),
        ("Ab1", "Xi", "T", None), ("ab1", "xi", "F", None), ("AB1", "Xi", "Y", None), (None, "Xi", "T", None), ("\t", "Xi", "T", None), ("CD2", " \n", "T", None), (None, None, None, None),
    ]
    world = tables(spark, markets, (), rows)
    resolved = cleaning.resolved_languages(world)
    clean = cleaning.clean_languages(resolved)
    assert sorted(map(tuple, clean.collect())) == [("AB1", "Xi", None, None), ("CD2", "Éta", "T", Decimal("30.0")), ("ab1", "Xi", "F", None)]
    reasons = sorted(r.reason for r in cleaning.unusable_languages(resolved, world.countrylanguage.columns).collect())
    assert reasons == ["missing_country"] * 2 + ["missing_language"] * 2 + ["unknown_country"]
    again = cleaning.clean_languages(cleaning.resolved_languages(WorldTables(world.country, world.city, clean)))
    twice = cleaning.clean_languages(cleaning.resolved_languages(WorldTables(world.country, world.city, world.countrylanguage.union(world.countrylanguage))))
    for other in (again, twice):
        assert not compare(other.collect(), [tuple(r) for r in clean.collect()], clean.columns)


def test_reports_are_refreshed_together(spark, data_dir, scratch):
    location = f"{data_dir}/odd"
    t, rev = load_world_tables(spark, location), load_revisions(spark, location)
    counts = {r.view_name: r for r in publishing.refresh_market_reports(t, rev, scratch).collect()}
    fresh = WorldTables(read_latest(spark, f"{scratch}/country"), t.city, t.countrylanguage)
    version = latest_version(spark, f"{scratch}/reports")
    for name, build in publishing.REPORTING_VIEWS.items():
        old, new = build(t), build(fresh)
        assert not compare(spark.read.parquet(f"{version}/{name}").collect(), [tuple(r) for r in new.collect()], new.columns)
        keyed = [{r.Code: tuple(r) for r in publishing.REPORTS_BY_CODE[name](world).collect()} for world in (t, fresh)]
        both = keyed[0].keys() & keyed[1].keys()
        row = counts[name]
        assert (row.rows_before, row.rows_after) == (old.count(), new.count()) == tuple(map(len, keyed))
        assert (row.added, row.removed) == (len(keyed[1].keys() - both), len(keyed[0].keys() - both))
        assert row.changed == sum(keyed[0][c] != keyed[1][c] for c in both)
    again = publishing.refresh_market_reports(fresh, rev, f"{scratch}/again").collect()
    assert all(r.added == r.removed == r.changed == 0 for r in again)


def test_a_stopped_edition_stays_hidden(spark, scratch):
    """One table of the second edition can't be written; readers keep the whole first edition."""
    first = write_together({"a": spark.range(1), "b": spark.range(2)}, scratch)
    with pytest.raises(Exception):
        write_together({"a": spark.range(3), "b": spark.range(3).selectExpr("assert_true(id < 1)", "id")}, scratch)
    assert latest_version(spark, scratch) == first
    assert latest_version(spark, scratch) != write_together({"a": spark.range(3)}, scratch) == latest_version(spark, scratch)


def test_versions_do_not_depend_on_the_clock(spark, scratch):
    """A version dated far ahead, as clocks once named them, doesn't hide later ones."""
    spark.range(1).write.parquet(f"{scratch}/v009999999999999-old")
    write_version(spark.range(5), scratch)
    assert read_latest(spark, scratch).count() == 5
