"""Hand-worked answers for the seven-country world in worked_example.py."""

from decimal import Decimal

import pytest

from marketlens.plans import geography, government, income, languages, quality, scoring
from marketlens.plans.markets import market_base

from worked_example import world


@pytest.fixture(scope="module")
def t(spark):
    return world(spark)


def by(rows, key):
    return {r[key]: r for r in rows}


def test_counts(t):
    r = quality.table_counts(t).collect()[0]
    assert (r.country_count, r.city_count, r.lang_count) == (7, 7, 12)
    assert quality.market_base_count(t).collect()[0].n == 6
    assert sorted(r.Code for r in market_base(t).collect()) == ["AAA", "BBB", "CCC", "DDD", "EEE", "FFF"]


def test_row_rules(t):
    assert [r.Code for r in quality.invalid_countries(t).collect()] == ["FFF"]
    assert quality.invalid_country_count(t).collect()[0].n == 2
    assert [r.ID for r in quality.invalid_cities(t).collect()] == [7]
    assert sorted(r.Code for r in quality.countries_without_capital(t).collect()) == ["DDD", "FFF", "GGG"]
    assert [r.ID for r in quality.cities_without_country(t).collect()] == [7]
    assert quality.invalid_languages(t).count() == 0
    assert [r.CountryCode for r in quality.invalid_languages_corrected(t).collect()] == ["ZZZ"]


def test_join_counts_and_integrity(t):
    assert quality.language_country_join_count(t).collect()[0].n == 12
    assert quality.country_language_join_count(t).collect()[0].n == 7
    assert quality.country_capital_join_count(t).collect()[0].n == 7
    ri = {r.check_name: r.violations for r in quality.referential_integrity(t).collect()}
    assert ri == {
        "language_without_country": 1,
        "country_without_language": 2,
        "capital_without_city": 1,
        "city_without_country": 0,
    }


def test_percentage_totals(t):
    rows = quality.language_percentage_totals(t).collect()
    assert [r.Code for r in rows[:2]] == ["FFF", "GGG"] and rows[0].perc is None
    perc = {r.Code: r.perc for r in rows}
    assert perc["BBB"] == Decimal("105.0")
    assert all(perc[c] == Decimal("100.0") for c in ("AAA", "CCC", "DDD", "EEE"))


def test_assessment_exact_halves(t):
    s = {r.CountryCode: r.market_potential_score for r in scoring.vv_market_assessment(t).collect()}
    assert s == {"AAA": 1.0, "BBB": 0.53, "CCC": 0.5, "DDD": 0.1, "EEE": 0.55, "FFF": 0.4}


def test_potential_top_as_written(t):
    rows = scoring.market_potential_top(t).collect()
    assert [(r.Code, r.market_potential_score) for r in rows] == [
        ("AAA", 7.57), ("BBB", 7.09), ("FFF", 6.15), ("EEE", 5.47), ("DDD", 4.2), ("CCC", 3.78)
    ]


def test_segmentation(t):
    seg = {r.Code: r.market_type for r in scoring.market_segmentation(t).collect()}
    assert seg == {
        "AAA": "High Value",
        "BBB": "Emerging",
        "CCC": "Niche Premium",
        "DDD": "Challenging",
        "EEE": "Mid-tier",
    }
    view = {r.CountryCode: r.market_type for r in scoring.vv_market_segmentation(t).collect()}
    assert view == seg
    dist = scoring.segment_distribution(t).collect()
    assert len(dist) == 5 and all(r["count"] == 1 and r.percentage == 16.67 for r in dist)


def test_language_bounds_span_non_markets(spark):
    extra = [("GGG", f"Lx{i}", "F", Decimal("10.0")) for i in range(7)]
    rows = by(scoring.market_segmentation(world(spark, extra)).collect(), "Code")
    assert rows["DDD"].lang_norm == 0.5


def test_correlation(t):
    assert scoring.population_life_correlation(t).collect()[0].pearson_correlation == 0.061


def test_income_tiers(t):
    rows = income.income_tiers(t).collect()
    order = [r.Code for r in sorted(rows, key=lambda r: r.row_num)]
    assert order == ["BBB", "DDD", "FFF", "EEE", "CCC", "AAA"]
    tiers = {r.Code: r.income_tier for r in rows}
    assert tiers["AAA"] == "High Income" and all(v == "Mid Income" for k, v in tiers.items() if k != "AAA")
    assert all(r.outlier_flag == "Normal" for r in rows)


def test_summaries(t):
    c = by(geography.continent_summary(t).collect(), "Continent")
    assert (c["West"].country_count, c["West"].total_population, c["West"].avg_gnp_per_capita, c["West"].avg_language_diversity) == (3, 101010000, 30333.33, 2.0)
    assert (c["East"].country_count, c["East"].total_population, c["East"].avg_gnp_per_capita, c["East"].avg_language_diversity) == (2, 100100000, 1000.0, 3.0)


def test_region_ranking(t):
    r = {x.Region: x.opportunity_score for x in scoring.region_ranking(t).collect()}
    assert r == {"W1": 0.6, "E1": 0.467, "W2": 0.363, "E2": 0.025}
    ranks = {x.Region: x.ranking for x in scoring.region_ranking(t).collect()}
    assert ranks == {"W1": 1, "E1": 2, "W2": 3, "E2": 4}


def test_urban_concentration(t):
    u = by(geography.urban_concentration(t).collect(), "Continent")
    assert (u["East"].avg_concentration_perc, u["East"].max_concentration_perc, u["East"].highly_centr_countries) == (28.33, 40.0, 2)
    assert (u["West"].avg_concentration_perc, u["West"].max_concentration_perc, u["West"].highly_centr_countries) == (27.5, 35.0, 0)


def test_density(t):
    d = by(geography.country_density(t).collect(), "Code")
    assert d["AAA"].accessibility_type == "Extremely Dense"
    assert d["CCC"].accessibility_type == "Highly Accessible"
    assert d["BBB"].accessibility_type == d["EEE"].accessibility_type == "Moderately Accessible"
    assert d["DDD"].accessibility_type == d["FFF"].accessibility_type == "Logistically Challenging"
    assert d["FFF"].population_density is None
    r = by(geography.region_density(t).collect(), "Region")
    assert (r["W1"].avg_population_density, r["W1"].high_accessibility_count, r["W1"].low_accessibility_count) == (1000.0, 1, 0)
    assert (r["W2"].avg_population_density, r["W2"].high_accessibility_count, r["W2"].low_accessibility_count) == (300.0, 1, 0)
    assert (r["E1"].avg_population_density, r["E1"].high_accessibility_count, r["E1"].low_accessibility_count) == (100.0, 0, 0)


def test_language_complexity(t):
    rows = languages.language_complexity(t).collect()
    by_name = by(rows, "Name")
    assert by_name["Duna"].localization_risk == 0.25 and by_name["Elva"].localization_risk == 0.67
    assert by_name["Bora"].official_language_structure == "-"
    assert by_name["Duna"].official_language_structure == "Multi-official"
    assert by_name["Fara"].CountryCode is None and by_name["Fara"].language_count is None
    fixed = by(languages.language_complexity_corrected(t).collect(), "Name")
    assert fixed["Fara"].CountryCode == "FFF" and fixed["Fara"].language_count == 0
    dist = {r.language_diversity_level: r.instances for r in languages.language_diversity_distribution(t).collect()}
    assert dist == {"Low Diversity": 5, "High Diversity": 1}


def test_language_reach(t):
    la = by(languages.language_reach(t).collect(), "Language")["La"]
    assert (la.country_count, la.avg_perc_per_country, la.CountryName) == (4, 67.5, "Alda")
    assert la.total_global_speakers == Decimal("16002000000")
    la2 = by(languages.language_reach_corrected(t).collect(), "Language")["La"]
    assert la2.total_global_speakers == Decimal("160020000")


def test_capital_share(t):
    rows = government.capital_share(t).collect()
    shares = {r.Country: r.capital_share_perc for r in rows}
    assert shares["Bora"] == 40.0 and shares["Cyra"] == 35.0 and shares["Alda"] == 10.0
    assert [shares[c] for c in ("Duna", "Elva", "Fara")] == [None, None, None]
    assert [r.Country for r in rows[:3]] == ["Bora", "Cyra", "Alda"]


def test_government_summary(t):
    rows = government.government_summary(t).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.GovernmentForm, r.country_count, r.avg_population, r.avg_gnp_per_capita, r.avg_life_exp, r.avg_lang_diversity, r.avg_capital_share_perc) == (
        "Republic", 3, 66700000.0, 14333.33, 60.0, 2.33, 25.0
    )


def test_scenario_weights_are_not_cut_before_rounding(t):
    found = scoring.scenario_market_scores(t, [("tiny", 0.00499999999, 0.0, 0.0)]).collect()
    assert found and {r.score for r in found} == {0.0}
