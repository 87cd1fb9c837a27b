"""Jobs that write: reruns replace outputs whole, quarantines hold the offending rows."""

import json
import os
from dataclasses import replace

from marketlens import jobs
from marketlens.plans import geography, government, income, languages, markets, quality, revisions, scoring
from marketlens.sources.store import latest_version, read_latest, write_version
from marketlens.sources.world import load_revisions, load_world_tables

from oracle_compare import compare


def same(a, b):
    return not compare(a.collect(), [tuple(r) for r in b.collect()], b.columns)


def test_version_folders_replace_whole(spark, scratch):
    target = f"{scratch}/t"
    write_version(spark.range(5), target)
    write_version(spark.range(3), target)
    os.makedirs(f"{target}/v999999999999999-unfinished")  # a stopped write: no _SUCCESS marker
    assert read_latest(spark, target).count() == 3
    assert latest_version(spark, f"{scratch}/missing") is None


def test_publish_reporting_views_rerun(spark, data_dir, scratch):
    loc = f"{data_dir}/sf0.01"
    first = {r.view_name: r.row_count for r in jobs.publish_reporting_views(spark, loc, output=scratch).collect()}
    second = {r.view_name: r.row_count for r in jobs.publish_reporting_views(spark, loc, output=scratch).collect()}
    t = load_world_tables(spark, loc)
    assert first == second == {
        "vv_market_assessment": scoring.vv_market_assessment(t).count(),
        "vv_market_segmentation": scoring.vv_market_segmentation(t).count(),
        "vv_language_complexity": languages.vv_language_complexity(t).count(),
    }
    assert same(spark.table("vv_market_assessment"), scoring.vv_market_assessment(t))
    assert same(read_latest(spark, f"{scratch}/vv_market_segmentation"), scoring.vv_market_segmentation(t))


def test_build_base_views_replaces(spark, data_dir):
    loc = f"{data_dir}/sf0.01"
    jobs.build_base_views(spark, loc).collect()
    counts = {r.view_name: r.row_count for r in jobs.build_base_views(spark, loc).collect()}
    assert counts["market_base"] == spark.table("market_base").count() == jobs.market_base_count(spark, loc).collect()[0].n


def test_validate_world_data_quarantines(spark, data_dir, scratch):
    loc = f"{data_dir}/odd"
    counts = {r.check_name: r.violations for r in jobs.validate_world_data(spark, loc, output=scratch).collect()}
    t = load_world_tables(spark, loc)
    for name, rows in quality.validation_checks(t):
        written = read_latest(spark, f"{scratch}/{name}")
        assert counts[name] == written.count() == rows.count()
        assert same(written, rows)


def test_scorecard_columns_equal_their_queries(spark, data_dir, scratch):
    loc = f"{data_dir}/sf0.01"
    t = load_world_tables(spark, loc)
    card = {r.Code: r for r in jobs.market_scorecard(spark, loc, output=scratch).collect()}
    assert len(card) == jobs.market_base_count(spark, loc).collect()[0].n
    score = {r.CountryCode: r.market_potential_score for r in scoring.vv_market_assessment(t).collect()}
    seg = {r.CountryCode: r.market_type for r in scoring.vv_market_segmentation(t).collect()}
    tiers = {r.Code: (r.income_tier, r.outlier_flag) for r in income.income_tiers(t).collect()}
    dens = {r.Code: r.accessibility_type for r in geography.country_density(t).collect()}
    lang = {r.CountryCode: (r.language_count, r.language_diversity_level) for r in languages.language_complexity_corrected(t).collect()}
    cap = {r.Code: r.capital_share_perc for r in government.capital_share_by_code(t).collect()}
    for code, r in card.items():
        assert r.market_potential_score == score[code]
        assert r.market_type == seg.get(code)
        assert (r.income_tier, r.outlier_flag) == tiers[code]
        assert r.accessibility_type == dens[code]
        assert (r.language_count, r.language_diversity_level) == lang[code]
        assert r.capital_share_perc == cap[code]


def test_apply_revisions_is_idempotent_and_keeps_rows(spark, data_dir, scratch):
    loc = f"{data_dir}/odd"
    t = load_world_tables(spark, loc)
    rev = load_revisions(spark, loc)
    once = jobs.apply_indicator_revisions(spark, loc, output=scratch)
    assert once.count() == t.country.count()
    twice = revisions.refreshed_country(rev, once)
    assert same(twice, once)
    again = jobs.apply_indicator_revisions(spark, loc, output=scratch)
    assert same(again, once)
    reasons = {r.reason for r in read_latest(spark, f"{scratch}/quarantine").select("reason").distinct().collect()}
    assert reasons <= {"unknown_country", "unknown_indicator", "missing_value", "negative_value",
                       "fractional_population", "life_expectancy_out_of_range"}


def test_dedupe_is_idempotent(spark, data_dir):
    rev = load_revisions(spark, f"{data_dir}/odd")
    once = revisions.dedupe_indicator_revisions(rev)
    assert once.count() == rev.select("RevisionID").distinct().count()
    assert same(revisions.dedupe_indicator_revisions(once), once)


def test_preview_tables_brute_force(spark, data_dir):
    loc = f"{data_dir}/odd"
    t = load_world_tables(spark, loc)
    got = quality.preview_tables(t).collect()
    assert {r.table_name for r in got} == {"country", "city", "countrylanguage"}
    city = sorted((json.loads(r.row_json) for r in got if r.table_name == "city"), key=lambda d: d["ID"])
    ids = sorted(r.ID for r in t.city.select("ID").collect())[:10]
    assert [d["ID"] for d in city] == ids
    lang = [r for r in got if r.table_name == "countrylanguage"]
    assert sorted(r.row_position for r in lang) == list(range(1, 11))
    key = lambda d: tuple((v is not None, v) for v in (d["CountryCode"], d["Language"], d["IsOfficial"], d["Percentage"]))
    rows = [r.asDict() for r in t.countrylanguage.collect()]
    for d in rows:
        d["Percentage"] = float(d["Percentage"]) if d["Percentage"] is not None else None
    want = sorted(rows, key=key)[:10]
    have = [json.loads(r.row_json) for r in sorted(lang, key=lambda r: r.row_position)]
    assert [key(d) for d in have] == [key(d) for d in want]


def test_full_market_report(spark, data_dir, scratch):
    out = jobs.full_market_report(spark, f"{data_dir}/sf0.001", output=scratch).collect()
    kinds = {r.kind for r in out}
    assert kinds == {"quarantine", "view", "table", "reporting_view"}
    tables = {r.name: r.row_count for r in out if r.kind == "table"}
    assert tables["market_scorecard"] == jobs.market_base_count(spark, f"{data_dir}/sf0.001").collect()[0].n


def test_shared_results_are_read_and_not_computed_again(spark, data_dir):
    t = load_world_tables(spark, f"{data_dir}/odd")
    ready = replace(t, city=t.city.limit(0), countrylanguage=t.countrylanguage.limit(0), profile=markets.language_profile(t), capitals=government.capital_cities(t))
    for run in (languages.language_complexity, scoring.market_segmentation, government.capital_share, government.government_summary, quality.dangling_capitals):
        assert same(run(ready), run(t))
    assert same(geography.urban_concentration(ready, largest=geography.largest_cities(t)), geography.urban_concentration(t))
