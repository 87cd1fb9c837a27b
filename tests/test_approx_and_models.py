"""Approximate queries within their error bounds; models against direct solutions."""

import math

import numpy as np
from pyspark.sql import functions as F

from marketlens.plans import income, languages, scoring
from marketlens.plans.markets import market_measures
from marketlens.sources.world import load_world_tables


def test_approx_income_quartiles_rank_error(spark, data_dir):
    t = load_world_tables(spark, f"{data_dir}/sf0.01")
    pcs = sorted(r.pc for r in market_measures(t).select("pc").collect())
    n = len(pcs)
    r = income.approx_income_quartiles(t).collect()[0]
    assert r.n == n
    for value, p in ((r.q1, 0.25), (r.q3, 0.75)):
        positions = [i + 1 for i, v in enumerate(pcs) if v == value]
        assert positions and min(abs(pos - math.floor(p * n)) for pos in positions) <= 0.01 * n
    assert math.isclose(r.high_fence, r.q3 + 1.5 * (r.q3 - r.q1))


def test_approx_city_deciles_rank_error(spark, data_dir):
    t = load_world_tables(spark, f"{data_dir}/sf0.01")
    pops = sorted(r.Population for r in t.city.where(F.col("Population").isNotNull()).select("Population").collect())
    n = len(pops)
    rows = sorted(income.approx_city_population_percentiles(t).collect(), key=lambda r: r.p)
    assert [round(r.p, 1) for r in rows] == [round(0.1 * i, 1) for i in range(1, 10)]
    assert all(a.value <= b.value for a, b in zip(rows, rows[1:]))
    for r in rows:
        lo = pops.index(r.value) + 1
        hi = len(pops) - pops[::-1].index(r.value)
        target = r.p * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_approx_language_counts(spark, data_dir):
    t = load_world_tables(spark, f"{data_dir}/sf0.1")
    got = {r.Language: r.approx_country_count for r in languages.approx_language_country_counts(t).collect()}
    exact = {
        r.Language: r.n
        for r in t.countrylanguage.where(F.col("Language").isNotNull())
        .groupBy("Language").agg(F.count_distinct("CountryCode").alias("n")).collect()
    }
    assert set(got) == set(exact)
    for lang, n in exact.items():
        if n <= 20:
            assert got[lang] == n
        else:
            assert abs(got[lang] - n) <= max(2, 0.05 * n)


def test_life_expectancy_model_matches_lstsq(spark, data_dir):
    t = load_world_tables(spark, f"{data_dir}/sf0.01")
    rows = market_measures(t).select("ln_pop", F.ln("pc").alias("lpc"), F.col("LifeExpectancy").cast("double").alias("y")).collect()
    x = np.array([[1.0, r.ln_pop, r.lpc] for r in rows])
    y = np.array([r.y for r in rows])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    r2 = 1 - (resid @ resid) / ((y - y.mean()) @ (y - y.mean()))
    got = scoring.life_expectancy_model(t).collect()[0]
    assert got.n == len(rows)
    assert np.allclose([got.intercept, got.coef_log_population, got.coef_log_gnp_per_capita], beta, rtol=1e-7)
    assert math.isclose(got.r2, r2, rel_tol=1e-7)


def test_life_expectancy_model_too_few_rows(spark):
    from worked_example import world

    t = world(spark)
    small = t.country.where(F.col("Code").isin("AAA", "BBB"))
    from marketlens.sources.world import WorldTables

    got = scoring.life_expectancy_model(WorldTables(small, t.city, t.countrylanguage)).collect()[0]
    assert got.n == 2 and got.intercept is None and got.r2 is None
