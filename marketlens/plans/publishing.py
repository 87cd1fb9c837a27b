"""Named views, published reporting tables, validation quarantines and the full report.

Written outputs go to version folders (see `marketlens.sources.store`), so each one
is replaced as a whole and a stopped run never leaves a partial table visible.
"""

from __future__ import annotations

from dataclasses import replace
from typing import Callable, Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans import geography, government, income, languages, markets, quality, revisions, scoring
from marketlens.sources.store import read_latest, shared_folder, write_together, write_version
from marketlens.sources.world import WorldTables

BASE_VIEWS: dict[str, Callable[[WorldTables], DataFrame]] = {
    "market_base": markets.market_base,
    "country_city_view": markets.country_city_view,
    "country_language_view": markets.country_language_view,
}

REPORTING_VIEWS: dict[str, Callable[[WorldTables], DataFrame]] = {
    "vv_market_assessment": scoring.vv_market_assessment,
    "vv_market_segmentation": scoring.vv_market_segmentation,
    "vv_language_complexity": languages.vv_language_complexity,
}


def _counts(spark: SparkSession, names: list[str], label: str) -> DataFrame:
    out = None
    for name in names:
        row = spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias(label), "row_count")
        out = row if out is None else out.unionByName(row)
    return out


def build_base_views(t: WorldTables) -> DataFrame:
    """Register the three base views by name (replacing earlier ones); their row counts."""
    for name, build in BASE_VIEWS.items():
        build(t).createOrReplaceTempView(name)
    return _counts(t.country.sparkSession, list(BASE_VIEWS), "view_name")


def publish(df: DataFrame, target: str, name: str) -> DataFrame:
    """Write `df` as a new version of `target`, register it as `name` and return it."""
    write_version(df, target)
    back = read_latest(df.sparkSession, target)
    back.createOrReplaceTempView(name)
    return back


def publish_reporting_views(t: WorldTables, target: str) -> DataFrame:
    """Write the three reporting views below `target`, register them, count them back."""
    spark = t.country.sparkSession
    for name, build in REPORTING_VIEWS.items():
        publish(build(t), f"{target}/{name}", name)
    return _counts(spark, list(REPORTING_VIEWS), "view_name")


# The reporting views with the market's own code in front, by which two editions are compared.
REPORTS_BY_CODE: dict[str, Callable[[WorldTables], DataFrame]] = {
    "vv_market_assessment": lambda t: scoring.vv_market_assessment(t).select(F.col("CountryCode").alias("Code"), "*"),
    "vv_market_segmentation": lambda t: scoring.vv_market_segmentation(t).select(F.col("CountryCode").alias("Code"), "*"),
    "vv_language_complexity": languages.vv_language_complexity_by_code,
}


def edition_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: rows of two editions of a report, and markets added, removed and changed in any column."""
    row = lambda df, name: df.select("Code", F.struct(*[c for c in df.columns if c != "Code"]).alias(name))
    both = row(before, "old").join(row(after, "new"), "Code", "full_outer")
    old, new = F.col("old").isNotNull(), F.col("new").isNotNull()
    return both.agg(
        F.count_if(old).alias("rows_before"),
        F.count_if(new).alias("rows_after"),
        F.count_if(new & ~old).alias("added"),
        F.count_if(old & ~new).alias("removed"),
        F.count_if(old & new & ~F.col("old").eqNullSafe(F.col("new"))).alias("changed"),
    )


def refresh_market_reports(t: WorldTables, rev: DataFrame, target: str) -> DataFrame:
    """Apply the revision feed and publish the three reports anew; what changed in each.

    Revisions that can't be applied are quarantined, and the refreshed country table is written. The
    reports appear together as one version, so readers never see reports of different editions, also if
    the job stops. A rerun starts from the same inputs and publishes the same rows.
    """
    spark = t.country.sparkSession
    shared_folder(spark)
    publish(revisions.invalid_indicator_revisions(rev, t.country, strict=True), f"{target}/quarantine", "revision_quarantine")
    country = publish(revisions.refreshed_country(rev, t.country), f"{target}/country", "country_refreshed")
    fresh = WorldTables(country, t.city, t.countrylanguage)
    after = {name: build(fresh).checkpoint() for name, build in REPORTS_BY_CODE.items()}
    version = write_together({name: rows.drop("Code") for name, rows in after.items()}, f"{target}/reports")
    out = None
    for name, build in REPORTS_BY_CODE.items():
        spark.read.parquet(f"{version}/{name}").createOrReplaceTempView(name)
        row = edition_changes(build(t), after[name]).select(F.lit(name).alias("view_name"), "*")
        out = row if out is None else out.unionByName(row)
    return out


def validate_world_data(t: WorldTables, target: str) -> DataFrame:
    """Run every check, write each check's offending rows to its quarantine folder.

    Returns one row per check with the number of rows written; inputs are only read.
    """
    spark = t.country.sparkSession
    out = None
    for name, rows in quality.validation_checks(t):
        path = f"{target}/{name}"
        write_version(rows, path)
        count = read_latest(spark, path).agg(F.count(F.lit(1)).alias("violations"))
        row = count.select(F.lit(name).alias("check_name"), F.col("violations").cast("long"))
        out = row if out is None else out.unionByName(row)
    return out


def market_scorecard(t: WorldTables, tiers: Optional[DataFrame] = None) -> DataFrame:
    """One row per market with its score, segment, tiers, classes and capital share.

    What follows from a market's own row is computed in one pass, which its languages and capital
    join. Segments and `tiers`, by default those of `income_tiers`, depend on all markets and are
    joined by Code.
    """
    segment = scoring.vv_market_segmentation(t).select(F.col("CountryCode").alias("Code"), "market_type")
    tiers = (income.income_tiers(t) if tiers is None else tiers).select("Code", "income_tier", "outlier_flag")
    spoken = markets.language_profile(t).select(F.col("CountryCode").alias("Code"), "langs")
    norms = [F.col(name) for name in ("population_norm", "gnp_norm", "life_expect_norm")]
    languages_known = F.coalesce("langs", F.lit(0)).cast("long")
    rows = government.with_capital(t, scoring.assessment_norms(t.country)).join(spoken, "Code", "left")
    return rows.join(segment, "Code", "left").join(tiers, "Code", "left").select(
        "Code",
        "Name",
        scoring.potential_score(*norms).alias("market_potential_score"),
        "market_type",
        "income_tier",
        "outlier_flag",
        geography.accessibility_type().alias("accessibility_type"),
        languages_known.alias("language_count"),
        languages.diversity_level(languages_known).alias("language_diversity_level"),
        government.capital_share_perc().alias("capital_share_perc"),
    )


# Every analysis written by the full report, by output table name.
REPORT_TABLES: dict[str, Callable[[WorldTables], DataFrame]] = {
    "table_counts": quality.table_counts,
    "referential_integrity": quality.referential_integrity,
    "language_percentage_totals": quality.language_percentage_totals,
    "market_potential_top": scoring.market_potential_top,
    "market_potential_top_corrected": scoring.market_potential_top_corrected,
    "smallest_markets": scoring.smallest_markets,
    "population_life_correlation": scoring.population_life_correlation,
    "market_segmentation": scoring.market_segmentation,
    "segment_distribution": scoring.segment_distribution,
    "income_tiers": income.income_tiers,
    "income_tier_distribution": income.income_tier_distribution,
    "outlier_distribution": income.outlier_distribution,
    "continent_summary": geography.continent_summary,
    "region_summary": geography.region_summary,
    "region_ranking": scoring.region_ranking,
    "region_ranking_by_continent": scoring.region_ranking_by_continent,
    "largest_cities": geography.largest_cities,
    "urban_concentration": geography.urban_concentration,
    "country_density": geography.country_density,
    "region_density": geography.region_density,
    "density_class_distribution": geography.density_class_distribution,
    "language_complexity": languages.language_complexity,
    "language_complexity_corrected": languages.language_complexity_corrected,
    "language_diversity_distribution": languages.language_diversity_distribution,
    "language_reach": languages.language_reach,
    "language_reach_corrected": languages.language_reach_corrected,
    "capital_share": government.capital_share,
    "government_summary": government.government_summary,
    "indicator_correlations": scoring.indicator_correlations,
    "market_scorecard": market_scorecard,
}


def full_market_report(t: WorldTables, target: str) -> DataFrame:
    """Validate, define views, write every analysis and publish the reporting views.

    Returns one row per written output: its kind, name and row count as read back. What several
    analyses share is computed once: the language profile, the capitals, and the written tables of
    income tiers and largest cities.
    """
    spark = t.country.sparkSession
    shared_folder(spark)
    t = replace(t, profile=markets.language_profile(t).checkpoint(), capitals=government.capital_cities(t).checkpoint())
    checks = validate_world_data(t, f"{target}/quarantine").select(
        F.lit("quarantine").alias("kind"), F.col("check_name").alias("name"), F.col("violations").alias("row_count")
    )
    views = build_base_views(t).select(F.lit("view").alias("kind"), F.col("view_name").alias("name"), "row_count")
    parts = [checks, views]
    for name, build in REPORT_TABLES.items():
        if build is market_scorecard:
            rows = market_scorecard(t, spark.table("income_tiers"))
        elif build is geography.urban_concentration:
            rows = geography.urban_concentration(t, largest=spark.table("largest_cities"))
        else:
            rows = build(t)
        back = publish(rows, f"{target}/tables/{name}", name)
        parts.append(back.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("table").alias("kind"), F.lit(name).alias("name"), "row_count"))
    published = publish_reporting_views(t, f"{target}/views").select(
        F.lit("reporting_view").alias("kind"), F.col("view_name").alias("name"), "row_count"
    )
    parts.append(published)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
