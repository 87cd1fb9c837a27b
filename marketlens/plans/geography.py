"""Continental and regional summaries, urban concentration, density and city ranks."""

from __future__ import annotations

from typing import Optional

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.numeric import classify, mean_rounded, round_ratio, scaled_whole
from marketlens.operators.groups import label_distribution
from marketlens.operators.ranking import rank_within_groups, top_per_group
from marketlens.plans.markets import language_profile, market_base
from marketlens.sources.world import WorldTables

# Scale at which income per head is summed for exact means (places kept per value).
PC_PLACES = 11


def pc_scaled(gnp, population):
    """Income per head as a whole number of 1e-11 units, rounded half up.

    Summing these and dividing by the count gives means that do not depend on the
    order of summation, unlike a floating-point average.
    """
    return round_ratio_whole(gnp * F.lit(1000000) * F.lit(10**PC_PLACES), population)


def round_ratio_whole(num, den):
    """Whole-number quotient num/den rounded half up, for num >= 0 and den > 0."""
    a = num.cast("decimal(38,0)")
    b = den.cast("decimal(38,0)")
    twice = (a * F.lit(2) + b).cast("decimal(38,0)")
    q = F.floor(twice / (b * F.lit(2))).cast("decimal(38,0)")
    return F.when(q * b * F.lit(2) > twice, q - F.lit(1)).otherwise(q)


def _summary(t: WorldTables, keys: list[str]) -> DataFrame:
    m = market_base(t)
    profile = language_profile(t)
    rows = m.join(profile, m["Code"] == profile["CountryCode"], "inner")
    g = rows.groupBy(*keys).agg(
        F.count_distinct("Code").alias("country_count"),
        F.sum("Population").alias("total_population"),
        F.sum(pc_scaled(F.col("GNP"), F.col("Population"))).alias("_pc_sum"),
        F.count(F.lit(1)).alias("_rows"),
        F.sum("langs").alias("_langs_sum"),
    )
    return g.select(
        *keys,
        "country_count",
        "total_population",
        mean_rounded(F.col("_pc_sum"), F.col("_rows"), PC_PLACES, 2).alias("avg_gnp_per_capita"),
        round_ratio(F.col("_langs_sum"), F.col("_rows"), 0).alias("avg_language_diversity"),
    )


def continent_summary(t: WorldTables) -> DataFrame:
    """Size, wealth and language diversity of markets with languages, per continent."""
    return _summary(t, ["Continent"])


def region_summary(t: WorldTables) -> DataFrame:
    """Size, wealth and language diversity of markets with languages, per region."""
    return _summary(t, ["Continent", "Region"])


def largest_cities(t: WorldTables) -> DataFrame:
    """Each market's largest city, every tied city kept, with its population share.

    The largest cities are found on the city table first, with a rank filter that
    Spark applies before the shuffle, so a country holding many cities is reduced
    on the map side; only the leaders are joined to the markets.
    """
    cities = t.city.where(F.col("Population").isNotNull() & F.col("CountryCode").isNotNull())
    leaders = top_per_group(cities, ["CountryCode"], [F.desc("Population")], k=1, keep_ties=True)
    m = market_base(t).select("Code", "Name", "Continent", F.col("Population").alias("country_population"))
    joined = m.join(leaders.select(F.col("CountryCode").alias("_cc"), F.col("Name").alias("city"), F.col("Population").alias("city_population")), F.col("Code") == F.col("_cc"), "inner")
    return joined.select(
        "Continent",
        F.col("Code").alias("country_code"),
        F.col("Name").alias("country"),
        "country_population",
        "city",
        "city_population",
        round_ratio(F.col("city_population") * F.lit(100), F.col("country_population"), 2).alias(
            "urban_concentration_perc"
        ),
    )


def urban_concentration(t: WorldTables, threshold: float = 35, largest: Optional[DataFrame] = None) -> DataFrame:
    """Per continent, the mean and largest share of markets' largest cities.

    A country with tied largest cities counts once per tied city. `largest` is the result of
    `largest_cities`, which is computed if it isn't given.
    """
    lc = largest_cities(t) if largest is None else largest
    share = F.col("urban_concentration_perc")
    g = lc.groupBy("Continent").agg(
        F.sum(F.round(share * 100, 0).cast("decimal(38,0)")).alias("_sum"),
        F.count(share).alias("_n"),
        F.max(share).alias("max_concentration_perc"),
        F.count_if(share > F.lit(threshold)).alias("highly_centr_countries"),
    )
    out = g.select(
        "Continent",
        mean_rounded(F.col("_sum"), F.col("_n"), 2, 2).alias("avg_concentration_perc"),
        "max_concentration_perc",
        "highly_centr_countries",
    )
    return out.orderBy(F.desc_nulls_last("avg_concentration_perc"), F.asc("Continent"))


#: Cities of one country that a single task ranks.
CITIES_TOGETHER = 500_000


def city_ranks_all_countries(t: WorldTables) -> DataFrame:
    """Rank of every city within its country by population, and its share.

    A city's rank is one plus the number of cities of its country with a larger
    population (`rank_within_groups`). Cities are ranked before they meet their countries:
    the ranking deals them out by country already, so that the join moves only the
    countries. A country with more than `CITIES_TOGETHER` cities is spread over many tasks.
    """
    country = t.country.select(
        F.col("Code").alias("CountryCode"),
        F.col("Name").alias("Country"),
        F.col("Population").alias("CountryPopulation"),
        "Continent",
    )
    cities = t.city.select(
        F.col("ID").alias("CityID"),
        F.col("Name").alias("City"),
        F.col("Population").alias("CityPopulation"),
        F.col("CountryCode").alias("_cc"),
    )
    ranked = rank_within_groups(cities.where(F.col("_cc").isNotNull()), ["_cc"], "CityPopulation", together=CITIES_TOGETHER)
    ranked = ranked.join(country, F.col("_cc") == F.col("CountryCode"), "inner")
    return ranked.select(
        "CityID",
        "City",
        "CityPopulation",
        "CountryCode",
        "Country",
        "CountryPopulation",
        "Continent",
        "ranking",
        round_ratio(F.col("CityPopulation") * F.lit(100), F.col("CountryPopulation"), 2).alias(
            "urban_concentration_perc"
        ),
    )


# Accessibility classes by population density (people per square km), highest first.
DENSITY_CLASSES = (
    (1000, "Extremely Dense"),
    (300, "Highly Accessible"),
    (100, "Moderately Accessible"),
)
DENSITY_DEFAULT = "Logistically Challenging"


def accessibility_type() -> Column:
    """The accessibility class of a row with Population and SurfaceArea.

    The exact density is compared with each threshold as Population >= threshold *
    SurfaceArea, so it needs no division.
    """
    area = F.col("SurfaceArea")
    rules = [((area > 0) & (F.col("Population") >= F.lit(limit) * area), label) for limit, label in DENSITY_CLASSES]
    return classify(rules, DENSITY_DEFAULT)


def country_density(t: WorldTables) -> DataFrame:
    """Population density of every market and its accessibility class."""
    return market_base(t).select(
        "Code",
        "Name",
        "Region",
        "Population",
        "SurfaceArea",
        round_ratio(F.col("Population") * F.lit(100), scaled_whole(F.col("SurfaceArea"), 2), 2).alias("population_density"),
        accessibility_type().alias("accessibility_type"),
    )


def region_density(t: WorldTables, min_population: int = 500000) -> DataFrame:
    """Density statistics per region over markets above a population threshold.

    Statistics use the rounded density, so a density of 299.999 counts as high here
    although its class is moderate.
    """
    d = country_density(t).where(F.col("Population") > min_population)
    dens = F.col("population_density")
    g = d.groupBy("Region").agg(
        F.sum(F.round(dens * 100, 0).cast("decimal(38,0)")).alias("_sum"),
        F.count(dens).alias("_n"),
        F.max(dens).alias("max_population_density"),
        F.min(dens).alias("min_population_density"),
        F.count_if(dens >= 300).alias("high_accessibility_count"),
        F.count_if(dens < 100).alias("low_accessibility_count"),
    )
    out = g.select(
        "Region",
        mean_rounded(F.col("_sum"), F.col("_n"), 2, 0).alias("avg_population_density"),
        "max_population_density",
        "min_population_density",
        "high_accessibility_count",
        "low_accessibility_count",
    )
    return out.orderBy(F.desc_nulls_last("avg_population_density"), F.asc("Region"))


def density_class_distribution(t: WorldTables) -> DataFrame:
    """Count and share of markets per accessibility class."""
    d = country_density(t).select("accessibility_type")
    return label_distribution(d, "accessibility_type", total_from=market_base(t))


def country_urbanization(t: WorldTables) -> DataFrame:
    """Per country: listed cities, their total population and its share of the country.

    Cities are summed per code before the join, so a country with many cities costs
    one row in the join.
    """
    pop = F.col("Population")
    per_code = t.city.groupBy(F.col("CountryCode").alias("_cc")).agg(
        F.count(F.lit(1)).alias("city_count"),
        F.sum(F.when(pop >= 0, pop)).alias("_city_pop"),
    )
    joined = t.country.join(per_code, F.col("Code") == F.col("_cc"), "left")
    city_pop = F.coalesce(F.col("_city_pop"), F.lit(0)).cast("long")
    return joined.select(
        "Code",
        "Name",
        "Population",
        F.coalesce(F.col("city_count"), F.lit(0)).cast("long").alias("city_count"),
        city_pop.alias("city_population"),
        round_ratio(city_pop * F.lit(100), F.col("Population"), 2).alias("urban_share_perc"),
    )


def top_cities_per_continent(t: WorldTables, k: int = 10) -> DataFrame:
    """The k most populous cities of each continent, ties by ID.

    The top k of a continent lie among the top k of its countries, so each country
    is cut to k cities (on the map side) before the join with the country table.
    """
    order = [F.desc("Population"), F.asc("ID")]
    cities = t.city.where(F.col("Population").isNotNull() & F.col("CountryCode").isNotNull())
    per_country = top_per_group(cities, ["CountryCode"], order, k=k, keep_ties=False)
    country = t.country.select(F.col("Code").alias("_code"), "Continent")
    joined = per_country.join(country, F.col("CountryCode") == F.col("_code"), "inner")
    ranked = top_per_group(joined, ["Continent"], order, k=k, keep_ties=False, rank_col="position")
    return ranked.select(
        "Continent",
        F.col("position").cast("int").alias("position"),
        "ID",
        F.col("Name").alias("City"),
        "CountryCode",
        "Population",
    )


def weighted_region_summary(t: WorldTables) -> DataFrame:
    """Per region, income per head and life expectancy weighted by population.

    The weighted income per head is total product over total population, and the
    weighted life expectancy is sum(LifeExpectancy * Population) / sum(Population),
    both rounded exactly; they describe the average inhabitant rather than the
    average country.
    """
    m = market_base(t)
    g = m.groupBy("Continent", "Region").agg(
        F.count_distinct("Code").alias("country_count"),
        F.sum("Population").alias("total_population"),
        F.sum((F.col("GNP") * F.lit(1000000)).cast("decimal(38,0)")).alias("_gnp"),
        F.sum(scaled_whole(F.col("LifeExpectancy"), 1) * F.col("Population")).alias("_life"),
    )
    return g.select(
        "Continent",
        "Region",
        "country_count",
        "total_population",
        round_ratio(F.col("_gnp"), F.col("total_population"), 2).alias("weighted_gnp_per_capita"),
        round_ratio(F.col("_life"), F.col("total_population") * F.lit(10), 2).alias("weighted_life_expectancy"),
    )


def region_growth_balance(t: WorldTables) -> DataFrame:
    """Growth of national product and income per head of each region, each with its rank.

    Only markets with an earlier national product count. Both figures come from the region's
    totals. The ranks run over one row per region, a set that does not grow with the data.
    """
    m = market_base(t).where("GNPOld > 0")
    total = lambda name: F.sum(scaled_whole(F.col(name), 2))
    r = m.groupBy("Continent", "Region").agg(
        F.count(F.lit(1)).alias("market_count"), total("GNP").alias("gnp"), total("GNPOld").alias("old"), F.sum(F.col("Population").cast("decimal(20,0)")).alias("people")
    )
    r = r.select(
        "Continent",
        "Region",
        "market_count",
        round_ratio((F.col("gnp") - F.col("old")) * 100, F.col("old"), 2).alias("gnp_growth_perc"),
        round_ratio(F.col("gnp") * 10000, F.col("people"), 2).alias("gnp_per_capita"),
    )
    rank = lambda name: F.dense_rank().over(Window.orderBy(F.desc(name)))
    return r.select("*", rank("gnp_growth_perc").alias("growth_ranking"), rank("gnp_per_capita").alias("income_ranking"))
