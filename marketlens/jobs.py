"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

A job reads `<location>/<table>.parquet`, runs one analysis and returns its result
as a lazy DataFrame. Jobs that must leave durable output (quarantines, refreshed
tables, published views, streams) write below `output_root(spark)` unless an
output folder is passed.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from marketlens.plans import expansion, geography, government, income, languages, markets, outlook, quality, scoring, screening
from marketlens.sources import world


def _t(spark: SparkSession, location: str):
    return world.load_world_tables(spark, location)


def location_tag(location: str) -> str:
    """A short stable tag of an input location, to keep outputs of inputs apart."""
    return hashlib.sha1(location.rstrip("/").encode()).hexdigest()[:12]


def load_world_tables(spark: SparkSession, location: str) -> DataFrame:
    """Load and conform the three tables; one row per table with its row count."""
    return world.table_row_counts(_t(spark, location))


def market_base(spark, location):
    return markets.market_base(_t(spark, location))


def country_city_view(spark, location):
    return markets.country_city_view(_t(spark, location))


def country_language_view(spark, location):
    return markets.country_language_view(_t(spark, location))


def vv_market_assessment(spark, location):
    return scoring.vv_market_assessment(_t(spark, location))


def vv_market_segmentation(spark, location):
    return scoring.vv_market_segmentation(_t(spark, location))


def vv_language_complexity(spark, location):
    return languages.vv_language_complexity(_t(spark, location))


def preview_tables(spark, location):
    return quality.preview_tables(_t(spark, location))


def table_counts(spark, location):
    return quality.table_counts(_t(spark, location))


def invalid_countries(spark, location):
    return quality.invalid_countries(_t(spark, location))


def invalid_country_count(spark, location):
    return quality.invalid_country_count(_t(spark, location))


def invalid_cities(spark, location):
    return quality.invalid_cities(_t(spark, location))


def invalid_languages(spark, location):
    return quality.invalid_languages(_t(spark, location))


def invalid_languages_corrected(spark, location):
    return quality.invalid_languages_corrected(_t(spark, location))


def countries_without_capital(spark, location):
    return quality.countries_without_capital(_t(spark, location))


def cities_without_country(spark, location):
    return quality.cities_without_country(_t(spark, location))


def market_base_count(spark, location):
    return quality.market_base_count(_t(spark, location))


def language_country_join_count(spark, location):
    return quality.language_country_join_count(_t(spark, location))


def country_language_join_count(spark, location):
    return quality.country_language_join_count(_t(spark, location))


def country_capital_join_count(spark, location):
    return quality.country_capital_join_count(_t(spark, location))


def referential_integrity(spark, location):
    return quality.referential_integrity(_t(spark, location))


def language_percentage_totals(spark, location):
    return quality.language_percentage_totals(_t(spark, location))


def market_potential_top(spark, location):
    return scoring.market_potential_top(_t(spark, location))


def market_potential_top_corrected(spark, location):
    return scoring.market_potential_top_corrected(_t(spark, location))


def smallest_markets(spark, location):
    return scoring.smallest_markets(_t(spark, location))


def population_life_correlation(spark, location):
    return scoring.population_life_correlation(_t(spark, location))


def market_segmentation(spark, location):
    return scoring.market_segmentation(_t(spark, location))


def segment_distribution(spark, location):
    return scoring.segment_distribution(_t(spark, location))


def income_tiers(spark, location):
    return income.income_tiers(_t(spark, location))


def income_tier_distribution(spark, location):
    return income.income_tier_distribution(_t(spark, location))


def outlier_distribution(spark, location):
    return income.outlier_distribution(_t(spark, location))


def continent_summary(spark, location):
    return geography.continent_summary(_t(spark, location))


def region_summary(spark, location):
    return geography.region_summary(_t(spark, location))


def region_ranking(spark, location):
    return scoring.region_ranking(_t(spark, location))


def region_ranking_by_continent(spark, location):
    return scoring.region_ranking_by_continent(_t(spark, location))


def largest_cities(spark, location):
    return geography.largest_cities(_t(spark, location))


def urban_concentration(spark, location):
    return geography.urban_concentration(_t(spark, location))


def city_ranks_all_countries(spark, location):
    return geography.city_ranks_all_countries(_t(spark, location))


def country_density(spark, location):
    return geography.country_density(_t(spark, location))


def region_density(spark, location):
    return geography.region_density(_t(spark, location))


def language_complexity(spark, location):
    return languages.language_complexity(_t(spark, location))


def language_complexity_corrected(spark, location):
    return languages.language_complexity_corrected(_t(spark, location))


def language_diversity_distribution(spark, location):
    return languages.language_diversity_distribution(_t(spark, location))


def language_reach(spark, location):
    return languages.language_reach(_t(spark, location))


def language_reach_corrected(spark, location):
    return languages.language_reach_corrected(_t(spark, location))


def capital_share(spark, location):
    return government.capital_share(_t(spark, location))


def government_summary(spark, location):
    return government.government_summary(_t(spark, location))


def city_global_rank(spark, location):
    return income.city_global_rank(_t(spark, location))


def city_population_quartiles(spark, location):
    return income.city_population_quartiles(_t(spark, location))


def city_population_outliers(spark, location):
    return income.city_population_outliers(_t(spark, location))


def city_population_tiers(spark, location):
    return income.city_population_tiers(_t(spark, location))


def country_urbanization(spark, location):
    return geography.country_urbanization(_t(spark, location))


def top_cities_per_continent(spark, location):
    return geography.top_cities_per_continent(_t(spark, location))


def indicator_correlations(spark, location):
    return scoring.indicator_correlations(_t(spark, location))


def density_class_distribution(spark, location):
    return geography.density_class_distribution(_t(spark, location))


def scenario_market_scores(spark, location):
    return scoring.scenario_market_scores(_t(spark, location))


def approx_income_quartiles(spark, location):
    return income.approx_income_quartiles(_t(spark, location))


def approx_city_population_percentiles(spark, location):
    return income.approx_city_population_percentiles(_t(spark, location))


def approx_language_country_counts(spark, location):
    return languages.approx_language_country_counts(_t(spark, location))


def life_expectancy_model(spark, location):
    return scoring.life_expectancy_model(_t(spark, location))


# Jobs with durable output -------------------------------------------------------


# Bumped whenever a job's written layout or streaming state changes, so that a new
# layout never resumes from a checkpoint written by an older one.
OUTPUT_LAYOUT = "layout1"


def _out(spark: SparkSession, job: str, location: str, output: str | None) -> str:
    from marketlens.sources.store import output_root

    return output or output_root(spark, OUTPUT_LAYOUT, job, location_tag(location))


def validate_world_data(spark, location, output=None):
    """Run every check, quarantine offending rows per check; violations per check."""
    from marketlens.plans.publishing import validate_world_data as run

    return run(_t(spark, location), _out(spark, "validate_world_data", location, output))


def build_base_views(spark, location):
    """Register market_base, country_city_view and country_language_view by name."""
    from marketlens.plans.publishing import build_base_views as run

    return run(_t(spark, location))


def publish_reporting_views(spark, location, output=None):
    """Write, register and count back the three reporting views."""
    from marketlens.plans.publishing import publish_reporting_views as run

    return run(_t(spark, location), _out(spark, "publish_reporting_views", location, output))


def full_market_report(spark, location, output=None):
    """The whole analysis end to end; one row per written output."""
    from marketlens.plans.publishing import full_market_report as run

    return run(_t(spark, location), _out(spark, "full_market_report", location, output))


def market_scorecard(spark, location, output=None):
    """Write the per-market scorecard table and return it as written."""
    from marketlens.plans.publishing import market_scorecard as build, publish

    target = f"{_out(spark, 'market_scorecard', location, output)}/scorecard"
    return publish(build(_t(spark, location)), target, "market_scorecard")


def market_clusters(spark, location, k=5):
    from marketlens.plans.clustering import market_clusters as run

    return run(_t(spark, location), k=k)


def _rev(spark, location):
    from marketlens.sources.world import load_revisions

    return load_revisions(spark, location)


def invalid_indicator_revisions(spark, location, output=None):
    """Quarantine revisions that cannot be applied; returns the quarantine as written."""
    from marketlens.plans.publishing import publish
    from marketlens.plans.revisions import invalid_indicator_revisions as rows

    target = f"{_out(spark, 'invalid_indicator_revisions', location, output)}/quarantine"
    return publish(rows(_rev(spark, location), _t(spark, location).country), target, "revision_quarantine")


def dedupe_indicator_revisions(spark, location):
    from marketlens.plans.revisions import dedupe_indicator_revisions as run

    return run(_rev(spark, location))


def latest_indicator_values(spark, location):
    from marketlens.plans.revisions import latest_indicator_values as run

    return run(_rev(spark, location), _t(spark, location).country)


def apply_indicator_revisions(spark, location, output=None):
    """Quarantine invalid revisions and write the refreshed country table atomically."""
    from marketlens.plans.publishing import publish
    from marketlens.plans.revisions import invalid_indicator_revisions as invalid, refreshed_country

    out = _out(spark, "apply_indicator_revisions", location, output)
    rev, country = _rev(spark, location), _t(spark, location).country
    publish(invalid(rev, country, strict=True), f"{out}/quarantine", "revision_quarantine")
    return publish(refreshed_country(rev, country), f"{out}/country", "country_refreshed")


def out_of_order_revisions(spark, location):
    from marketlens.plans.revisions import out_of_order_revisions as run

    return run(_rev(spark, location))


def market_assessment_after_revisions(spark, location):
    from marketlens.plans.revisions import refreshed_country
    from marketlens.sources.world import WorldTables

    t = _t(spark, location)
    refreshed = refreshed_country(_rev(spark, location), t.country)
    return scoring.vv_market_assessment(WorldTables(refreshed, t.city, t.countrylanguage))


def streaming_indicator_merge(spark, location, output=None):
    from marketlens.streaming.revisions import streaming_indicator_merge as run

    out = _out(spark, "streaming_indicator_merge", location, output)
    return run(spark, location, _t(spark, location).country, out, pattern="indicator_revision*.parquet")


def daily_revision_counts_streaming(spark, location, output=None):
    from marketlens.streaming.revisions import daily_revision_counts as run

    out = _out(spark, "daily_revision_counts_streaming", location, output)
    return run(spark, location, out, pattern="indicator_revision*.parquet")


def streaming_city_validation(spark, location, output=None):
    from marketlens.streaming.cities import streaming_city_validation as run

    out = _out(spark, "streaming_city_validation", location, output)
    return run(spark, location, out, pattern="city*.parquet")


def streaming_largest_cities(spark, location, output=None):
    from marketlens.streaming.cities import streaming_largest_cities as run

    out = _out(spark, "streaming_largest_cities", location, output)
    return run(spark, location, _t(spark, location).country, out, pattern="city*.parquet")


def weighted_region_summary(spark, location):
    return geography.weighted_region_summary(_t(spark, location))


def top_markets_per_region(spark, location):
    return scoring.top_markets_per_region(_t(spark, location))


def indicator_snapshots(spark, location):
    """Each country's indicator values at every year start, as the feed knew them then."""
    from marketlens.plans.revisions import indicator_snapshots as run

    return run(_rev(spark, location), _t(spark, location).country)


def segment_migration(spark, location):
    """Markets whose segment changes once the strictly valid revisions are applied."""
    from marketlens.plans.revisions import refreshed_country
    from marketlens.sources.world import WorldTables

    t = _t(spark, location)
    after = WorldTables(refreshed_country(_rev(spark, location), t.country), t.city, t.countrylanguage)
    return scoring.segment_migration(t, after)


def city_population_deciles(spark, location):
    """Exact deciles of city population, found without sorting the city table."""
    from marketlens.plans.income import city_population_deciles as run

    return run(_t(spark, location))


def market_frontier(spark, location):
    """Markets that no other market beats in size, income per head and life expectancy at once."""
    return expansion.market_frontier(_t(spark, location))


def similar_markets(spark, location, k=5):
    """The markets most like each market, where a proven entry plan could be repeated."""
    return expansion.similar_markets(_t(spark, location), k)


def localization_rollout(spark, location, share=0.5):
    """The languages to localise into, in the order that reaches people fastest."""
    return expansion.localization_rollout(_t(spark, location), share)


def city_rollout_plan(spark, location, share=0.5):
    """The fewest cities of each market that together hold half of its city population."""
    return expansion.city_rollout_plan(_t(spark, location), share)


def region_growth_balance(spark, location):
    """Growth of national product beside income per head of each region, with ranks."""
    return geography.region_growth_balance(_t(spark, location))


def language_overlap(spark, location, output=None):
    """Write which markets share each official language; markets, pairs and people per language."""
    from marketlens.plans.publishing import publish

    target = f"{_out(spark, 'language_overlap', location, output)}/bundles"
    return expansion.language_overlap(publish(expansion.language_bundles(_t(spark, location)), target, "language_bundles"))


def clean_language_table(spark, location, output=None):
    """Write the clean language table and quarantine unusable rows; returns the clean table as written."""
    from marketlens.plans import cleaning
    from marketlens.plans.publishing import publish

    out, t = _out(spark, "clean_language_table", location, output), _t(spark, location)
    resolved = cleaning.resolved_languages(t)
    publish(cleaning.unusable_languages(resolved, t.countrylanguage.columns), f"{out}/quarantine", "language_quarantine")
    return publish(cleaning.clean_languages(resolved), f"{out}/languages", "clean_languages")


def refresh_market_reports(spark, location, output=None):
    """Bring the published reports up to date with the revision feed; what changed in each."""
    from marketlens.plans.publishing import refresh_market_reports as run

    return run(_t(spark, location), _rev(spark, location), _out(spark, "refresh_market_reports", location, output))


def score_drivers(spark, location):
    """How much of the difference between market scores comes from each factor."""
    return outlook.score_drivers(_t(spark, location))


def market_outlook(spark, location, horizon=5):
    """Markets rescored with their figures projected `horizon` years ahead."""
    return outlook.market_outlook(_t(spark, location), _rev(spark, location), horizon)


def income_inequality(spark, location):
    """How unequally income is spread over people in the world, each continent and each region."""
    return outlook.income_inequality(_t(spark, location))


def reconcile_indicator_sources(spark, location):
    """One agreed value for each figure that reporting bodies differ on."""
    return screening.reconcile_indicator_sources(_rev(spark, location), _t(spark, location).country)


def screen_indicator_revisions(spark, location, output=None):
    """Write the revisions that stray implausibly far to a quarantine and all others as the screened feed."""
    from marketlens.plans.publishing import publish

    out = _out(spark, "screen_indicator_revisions", location, output)
    compared = publish(screening.compared_revisions(_rev(spark, location), _t(spark, location).country), f"{out}/compared", "compared_revisions")
    flagged = screening.flagged_revisions(compared)
    publish(screening.passed(flagged), f"{out}/screened", "screened_revisions")
    return publish(screening.held_back(flagged), f"{out}/quarantine", "implausible_revisions")
