"""The market base, the joined base views and the features shared by analyses.

A market is a country with a positive population, a positive national product and
a known life expectancy. Codes are matched byte for byte everywhere: a lower-case or
space-padded code is a different code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numeric import per_capita
from marketlens.operators.groups import segment_by_mean
from marketlens.operators.normalize import attach_row, minmax_bounds
from marketlens.sources.world import WorldTables

# Market types, in the order their rules are tried.
HIGH_VALUE = "High Value"
EMERGING = "Emerging"
NICHE_PREMIUM = "Niche Premium"
CHALLENGING = "Challenging"
MID_TIER = "Mid-tier"


def is_market(population: Column, gnp: Column, life: Column) -> Column:
    return (population > 0) & (gnp > 0) & life.isNotNull()


def markets_of(country: DataFrame) -> DataFrame:
    """Rows of a country table that are markets; all columns unchanged."""
    return country.where(is_market(F.col("Population"), F.col("GNP"), F.col("LifeExpectancy")))


def market_base(t: WorldTables) -> DataFrame:
    """Countries with Population > 0, GNP > 0 and a known LifeExpectancy; all columns."""
    return markets_of(t.country)


def country_city_view(t: WorldTables) -> DataFrame:
    """Every country paired with each of its cities."""
    country = t.country.select(
        F.col("Code").alias("CountryCode"),
        F.col("Name").alias("Country"),
        F.col("Population").alias("CountryPopulation"),
    )
    city = t.city.select(
        F.col("ID").alias("CityID"),
        F.col("Name").alias("City"),
        F.col("CountryCode").alias("_city_code"),
        F.col("Population").alias("CityPopulation"),
    )
    joined = country.join(city, F.col("CountryCode") == F.col("_city_code"), "inner")
    return joined.select("CountryCode", "Country", "CountryPopulation", "CityID", "City", "CityPopulation")


def country_language_view(t: WorldTables) -> DataFrame:
    """Every country paired with each of its language rows (repeats kept)."""
    country = t.country.select(F.col("Code").alias("CountryCode"), F.col("Name").alias("Country"))
    lang = t.countrylanguage.select(
        F.col("CountryCode").alias("_lang_code"), "Language", "IsOfficial", "Percentage"
    )
    joined = country.join(lang, F.col("CountryCode") == F.col("_lang_code"), "inner")
    return joined.select("CountryCode", "Country", "Language", "IsOfficial", "Percentage")


def language_profile(t: WorldTables) -> DataFrame:
    """Per country code with at least one language row that matches a country.

    Columns: CountryCode, langs (distinct non-NULL Language), official_rows
    (IsOfficial exactly 'T'), unofficial_rows (exactly 'F'), language_rows.
    Rows are aggregated before the match so a heavily used code is combined on the
    map side; the match is then a semi join of one row per code.
    """
    if t.profile is not None:
        return t.profile
    per_code = t.countrylanguage.groupBy("CountryCode").agg(
        F.count_distinct("Language").alias("langs"),
        F.count_if(F.col("IsOfficial") == "T").alias("official_rows"),
        F.count_if(F.col("IsOfficial") == "F").alias("unofficial_rows"),
        F.count(F.lit(1)).alias("language_rows"),
    )
    codes = t.country.select(F.col("Code").alias("_code"))
    return per_code.join(codes, F.col("CountryCode") == F.col("_code"), "left_semi")


def market_measures(t: WorldTables) -> DataFrame:
    """Markets with their income per head `pc` and log population `ln_pop`."""
    return measures_of(t.country)


def measures_of(country: DataFrame) -> DataFrame:
    """Markets of a country table with `pc` and `ln_pop` added."""
    return markets_of(country).select(
        "*",
        per_capita(F.col("GNP"), F.col("Population")).alias("pc"),
        F.ln(F.col("Population")).alias("ln_pop"),
    )


def segmentation_features(t: WorldTables) -> DataFrame:
    """Markets that have language rows, with unrounded p, g and l.

    p = mm(ln Population) and g = mm(pc) take their bounds over all markets; l =
    mm(langs) takes its bounds over every country with language rows, markets or
    not. The bounds are computed before the language join.
    """
    m = market_measures(t)
    profile = language_profile(t)
    size_bounds = minmax_bounds(m, {"p": F.col("ln_pop"), "g": F.col("pc")})
    lang_bounds = minmax_bounds(profile, {"l": F.col("langs").cast("double")})
    rows = m.join(profile, m["Code"] == profile["CountryCode"], "inner").drop(profile["CountryCode"])
    rows = attach_row(attach_row(rows, size_bounds), lang_bounds)
    norm = lambda x, lo, hi: F.try_divide(x - F.col(lo), F.col(hi) - F.col(lo))
    rows = rows.select(
        *m.columns,
        "langs",
        norm(F.col("ln_pop"), "p_min", "p_max").alias("p"),
        norm(F.col("pc"), "g_min", "g_max").alias("g"),
        norm(F.col("langs").cast("double"), "l_min", "l_max").alias("l"),
    )
    return rows


def segment_markets(features: DataFrame, margin: float = 0.1) -> DataFrame:
    """Label each row with its market type, relative to the mean row."""
    p, g, l = F.col("p"), F.col("g"), F.col("l")
    mp, mg, ml = F.col("p_mean"), F.col("g_mean"), F.col("l_mean")
    rules = [
        ((p > mp + margin) & (g > mg + margin), HIGH_VALUE),
        ((p > mp) & (g <= mg), EMERGING),
        ((p <= mp) & (g > mg + margin), NICHE_PREMIUM),
        ((g < mg) & (l > ml + margin), CHALLENGING),
    ]
    return segment_by_mean(features, ["p", "g", "l"], rules, MID_TIER, out="market_type")
