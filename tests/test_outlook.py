"""Score drivers, projections, inequality and screened revisions against plain Python, with nulls, ties and repeats."""

import datetime as dt
import random
import statistics
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest

from marketlens import jobs
from marketlens.plans import outlook, screening
from marketlens.sources.store import read_latest
from marketlens.sources.world import WorldTables, load_revisions, load_world_tables

from worked_example import CITY_SCHEMA, COUNTRY_SCHEMA, LANGUAGE_SCHEMA

REVISION_SCHEMA = "RevisionID bigint, CountryCode string, Indicator string, Value decimal(18,2), ReportedAt timestamp, LoadedAt timestamp, Source string"


def world(spark, markets):
    """A world of (code, region, population, GNP, life expectancy) rows; regions start with their continent's letter."""
    rows = [(c, c, r and r[0], r, None, p, e and Decimal(e), g and Decimal(g), "G", None) for c, r, p, g, e in markets]
    return WorldTables.of(spark.createDataFrame(rows, COUNTRY_SCHEMA), spark.createDataFrame([], CITY_SCHEMA), spark.createDataFrame([], LANGUAGE_SCHEMA))


def random_world(seed, n):
    rng = random.Random(seed)
    return [(f"M{i:03}", rng.choice(["A1", "A2", "B1"]), rng.choice([None, 0, *range(1, 9)]), rng.choice([None, *"1234567"]), rng.choice([None, "50", "60", "70"])) for i in range(n)]


def usable(markets):
    return [(c, r, p, int(g), float(e)) for c, r, p, g, e in markets if p and g and e]


def norm(values):
    spread = np.ptp(values, axis=0)
    return (values - values.min(0)) / np.where(spread > 0, spread, 1)


@pytest.mark.parametrize("n", [0, 1, 12, 200])
def test_inequality_over_all_pairs_of_people(spark, n):
    markets = random_world(1, n)
    people = defaultdict(list)
    counts = defaultdict(int)
    for _, region, population, gnp, _ in usable(markets):
        for area in (("world", None, None), ("continent", region[0], None), ("region", region[0], region)):
            people[area] += [gnp / population] * population
            counts[area] += 1
    found = {(r.level, r.Continent, r.Region): r for r in outlook.income_inequality(world(spark, markets)).collect()}
    assert found.keys() == people.keys()
    for area, incomes in people.items():
        incomes = np.sort(np.array(incomes))[::-1]
        gini = np.abs(incomes[:, None] - incomes).mean() / 2 / incomes.mean()
        whole, part = divmod(len(incomes), 10)
        top = (incomes[:whole].sum() + incomes[whole] * part / 10) / incomes.sum() * 100
        row = found[area]
        assert (row.market_count, row.total_population) == (counts[area], len(incomes))
        assert row.gini == pytest.approx(gini, abs=0.00051) and row.top_tenth_share_perc == pytest.approx(top, abs=0.0051)


def test_one_market_is_equal(spark):
    rows = outlook.income_inequality(world(spark, [("A", "A1", 7, "3", "50")])).collect()
    assert [(r.gini, r.top_tenth_share_perc) for r in rows] == [(0.0, 10.0)] * 3


@pytest.mark.parametrize("n", [5, 100])
def test_score_drivers_match_covariances(spark, n):
    markets = random_world(2, n) + [("X", "A1", 5, "5", "55"), ("Y", "A1", 50, "5", "55")]
    parts = norm(np.array([[np.log(p), g / p, e] for _, _, p, g, e in usable(markets)])) * [0.4, 0.35, 0.25]
    score = parts.sum(1)
    expected = [np.mean((x - x.mean()) * (score - score.mean())) / score.var() * 100 for x in parts.T]
    found = {r.factor: r.share_perc for r in outlook.score_drivers(world(spark, markets)).collect()}
    assert list(found.values()) == pytest.approx(expected, abs=0.0051)
    assert list(found) == ["population", "gnp", "life_expectancy"]


@pytest.mark.parametrize("markets", [[], [("A", "A1", 5, "5", "50")], [(c, "A1", 5, "5", "50") for c in "ABC"]])
def test_score_drivers_without_differences(spark, markets):
    assert [r.share_perc for r in outlook.score_drivers(world(spark, markets)).collect()] == [None] * 3


def test_outlook_follows_reported_growth(spark):
    """Made-up reports: A doubles each year, B has reports within one year only, C has unusable ones."""
    day = lambda year, days=0: dt.datetime(2000, 1, 1) + dt.timedelta(days=365.25 * year + days)
    reports = [(i, "A", "Population", Decimal(100 * 2**i), day(i), day(9), "s") for i in range(4)]
    reports += [(10, "B", "GNP", Decimal(5), day(0), day(9), "s"), (11, "B", "GNP", Decimal(500), day(0, 300), day(9), "s")]
    reports += [(20, "C", "Population", Decimal("1.5"), day(0), day(9), "s"), (21, "C", "Population", Decimal(900), day(5), day(9), "s"), (22, "C", "Population", Decimal(0), day(7), day(9), "s")]
    t = world(spark, [("A", "A1", 10, "5", "50"), ("B", "A1", 20, "5", "60"), ("C", "A1", 30, "9", "70"), ("D", "A1", 0, "9", "70")])
    rev = spark.createDataFrame(reports + reports[:3], REVISION_SCHEMA)
    ahead = {r.Code: r for r in outlook.market_outlook(t, rev, horizon=2).collect()}
    assert {c: (round(r.projected_population, 6), r.projected_gnp) for c, r in ahead.items()} == {"A": (40.0, 5.0), "B": (20.0, 5.0), "C": (30.0, 9.0)}
    for places, column in (([10, 20, 30], "score"), ([40, 20, 30], "projected_score")):
        expected = norm(np.array([[np.log(p), g / p, e] for p, g, e in zip(places, (5, 5, 9), (50, 60, 70))])) @ [0.4, 0.35, 0.25]
        assert [ahead[c][column] for c in "ABC"] == pytest.approx(list(expected))


def test_outlook_of_today_is_the_score(spark, data_dir):
    for r in jobs.market_outlook(spark, f"{data_dir}/odd", horizon=0).collect():
        assert r.score == r.projected_score


def valid_rows(spark, location):
    """Valid revisions by id, found in plain Python."""
    codes = {r.Code for r in load_world_tables(spark, location).country.collect()}
    known = {"Population", "GNP", "LifeExpectancy", "SurfaceArea"}
    rows = load_revisions(spark, location).collect()
    return {r.RevisionID: r for r in rows if r.CountryCode in codes and r.Indicator in known and r.Value is not None and r.Value >= 0}


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_sources_agree_on_their_median(spark, data_dir, sample):
    location = f"{data_dir}/{sample}"
    last = {}
    for r in sorted(valid_rows(spark, location).values(), key=lambda r: (r.ReportedAt, r.RevisionID)):
        if r.Source is not None:
            last.setdefault((r.CountryCode, r.Indicator), {})[r.Source] = r.Value
    expected = {k: (len(v), statistics.median(v.values()), min(v.values()), max(v.values())) for k, v in last.items()}
    found = jobs.reconcile_indicator_sources(spark, location)
    assert dict(found.dtypes)["agreed_value"] == "decimal(19,3)"
    assert {(r.CountryCode, r.Indicator): tuple(r)[2:] for r in found.collect()} == expected


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_screening_holds_back_or_passes(spark, data_dir, scratch, sample):
    location = f"{data_dir}/{sample}"
    valid = valid_rows(spark, location)
    countries = {r.Code: r for r in load_world_tables(spark, location).country.collect()}
    changes = defaultdict(dict)
    for i, r in valid.items():
        current = countries[r.CountryCode][r.Indicator]
        if current is not None and current > 0:
            changes[r.Indicator][i] = float(r.Value - current) / float(current)
    expected = {}
    for own in changes.values():
        order = sorted(own.values())
        if len(order) >= 4:
            q1, q3 = order[len(order) // 4 - 1], order[3 * len(order) // 4 - 1]
            expected |= {i: "High Outlier" for i, x in own.items() if x > q3 + 1.5 * (q3 - q1)}
            expected |= {i: "Low Outlier" for i, x in own.items() if x < q1 - 1.5 * (q3 - q1)}
    found = jobs.screen_indicator_revisions(spark, location, output=scratch).collect()
    assert {r.RevisionID: r.outlier_flag for r in found} == expected and len(found) == len(expected)
    screened = [r.RevisionID for r in read_latest(spark, f"{scratch}/screened").collect()]
    assert sorted(screened + list(expected)) == sorted(valid)


def test_screening_of_an_empty_feed(spark):
    t = world(spark, [("A", "A1", 10, "5", "50")])
    empty = spark.createDataFrame([], REVISION_SCHEMA)
    flagged = screening.flagged_revisions(screening.compared_revisions(empty, t.country))
    assert screening.held_back(flagged).count() == screening.passed(flagged).count() == 0
