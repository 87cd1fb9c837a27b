"""Language complexity per market and the reach of each language."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numeric import classify, round_ratio, scaled_whole
from marketlens.plans.markets import language_profile, market_base
from marketlens.sources.world import WorldTables

# Diversity levels by number of distinct languages, highest first.
DIVERSITY_LEVELS = ((8, "Extreme Diversity"), (4, "High Diversity"))
DIVERSITY_DEFAULT = "Low Diversity"
# Structure labels by number of official language rows.
MULTI_OFFICIAL = "Multi-official"
SINGLE_OFFICIAL = "Single Official"
NO_STRUCTURE = "-"
# Reach classes: (minimum countries, minimum mean share, label), tried in order.
REACH_CLASSES = ((15, 10, "Global Reach"), (7, 15, "Regional Powerhouse"))
REACH_DEFAULT = "Localized"


def diversity_level(langs: Column) -> Column:
    """The diversity level of a number of distinct languages."""
    return classify([(langs >= n, label) for n, label in DIVERSITY_LEVELS], DIVERSITY_DEFAULT)


def _complexity(t: WorldTables, keep_code: bool) -> DataFrame:
    m = market_base(t).select("Code", "Name", "Region")
    profile = language_profile(t)
    joined = m.join(profile, m["Code"] == profile["CountryCode"], "left")
    langs, official = F.col("langs"), F.col("official_rows")
    if keep_code:
        code = F.col("Code")
        langs, official = F.coalesce(langs, F.lit(0)), F.coalesce(official, F.lit(0))
    else:
        code = profile["CountryCode"]
    structure = classify([(official >= 3, MULTI_OFFICIAL), (official == 1, SINGLE_OFFICIAL)], NO_STRUCTURE)
    return joined.select(
        "Code",
        code.alias("CountryCode"),
        "Name",
        "Region",
        langs.cast("long").alias("language_count"),
        official.cast("long").alias("official_language_count"),
        F.when(langs > 0, round_ratio(F.col("unofficial_rows"), langs, 2)).alias("localization_risk"),
        diversity_level(langs).alias("language_diversity_level"),
        structure.alias("official_language_structure"),
    )


def language_complexity(t: WorldTables) -> DataFrame:
    """Language counts, localisation risk and labels of every market.

    As in the historical report, the code comes from the language side, so a market
    without language rows shows a NULL code and NULL counts.
    """
    return _complexity(t, keep_code=False).drop("Code")


def language_complexity_corrected(t: WorldTables) -> DataFrame:
    """Language complexity with each market's own code and zero counts when it has none."""
    return _complexity(t, keep_code=True).drop("Code")


def vv_language_complexity(t: WorldTables) -> DataFrame:
    """Language complexity as the reporting view publishes it."""
    return vv_language_complexity_by_code(t).drop("Code")


def vv_language_complexity_by_code(t: WorldTables) -> DataFrame:
    """The reporting view with each market's `Code`, also where the view shows none."""
    return _complexity(t, keep_code=False).select(
        "Code",
        "CountryCode",
        F.col("Name").alias("CountryName"),
        "Region",
        "language_count",
        "official_language_count",
        "localization_risk",
        "language_diversity_level",
    )


def language_diversity_distribution(t: WorldTables) -> DataFrame:
    """Number of markets at each diversity level."""
    return language_complexity(t).groupBy("language_diversity_level").agg(F.count(F.lit(1)).alias("instances"))


def _reach(t: WorldTables, k: int, divide_by_100: bool) -> DataFrame:
    country = t.country.select(F.col("Code").alias("_code"), F.col("Name").alias("_name"), F.col("Population").alias("_pop"))
    rows = t.countrylanguage.join(country, F.col("CountryCode") == F.col("_code"), "inner")
    speakers = F.col("_pop") * F.col("Percentage")
    if divide_by_100:
        speakers = speakers / F.lit(100)
    pct = F.col("Percentage")
    # The leader is the row with the largest share, ties by the smaller code.
    leader = F.when(pct.isNotNull() & F.col("Language").isNotNull(), F.struct((-pct).alias("neg"), F.col("_code").alias("code"), F.col("_name").alias("name")))
    g = rows.groupBy("Language").agg(
        F.count_distinct("_code").alias("country_count"),
        F.sum(F.round(speakers, 0)).cast("decimal(38,0)").alias("total_global_speakers"),
        F.sum(scaled_whole(pct, 1)).alias("_pct_sum"),
        F.count(pct).alias("_pct_n"),
        F.max(pct).alias("max_perc_country"),
        F.min(leader).alias("_leader"),
    )
    mean = F.try_divide(F.col("_pct_sum").cast("double"), (F.col("_pct_n") * 10).cast("double"))
    out = g.select(
        "Language",
        "country_count",
        "total_global_speakers",
        mean.alias("avg_perc_per_country"),
        "max_perc_country",
        F.col("_leader.name").alias("CountryName"),
    )
    reach = classify(
        [((F.col("country_count") >= n) & (F.col("avg_perc_per_country") >= s), label) for n, s, label in REACH_CLASSES],
        REACH_DEFAULT,
    )
    out = out.withColumn("reach_category", reach)
    return out.orderBy(F.desc("country_count"), F.asc_nulls_first("Language")).limit(k)


def language_reach(t: WorldTables, k: int = 100) -> DataFrame:
    """The k most widespread languages, with speakers as the historical formula gives.

    Speakers are Population * Percentage without the division by 100, so totals are
    a hundred times the head count; kept for comparison with past reports.
    """
    return _reach(t, k, divide_by_100=False)


def language_reach_corrected(t: WorldTables, k: int = 100) -> DataFrame:
    """The k most widespread languages with speakers = round(Population * Percentage / 100)."""
    return _reach(t, k, divide_by_100=True)


def approx_language_country_counts(t: WorldTables) -> DataFrame:
    """Number of distinct countries per language.

    Pairs of language and country are first made distinct by both columns, so even the
    most widespread language is counted in parts and an exact count costs one small shuffle.
    """
    pairs = t.countrylanguage.where(F.col("Language").isNotNull()).select("Language", "CountryCode").distinct()
    return pairs.groupBy("Language").agg(F.count("CountryCode").alias("approx_country_count"))
