"""Income ranks, tiers and outliers of markets; positions, quartiles and tiers of cities.

Positions are exact over the whole table (see `global_row_number`); quartiles are
the values at positions floor(0.25 n) and floor(0.75 n), so they are always values
that occur in the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numeric import round_ratio
from marketlens.operators.groups import label_distribution
from marketlens.operators.normalize import attach_row
from marketlens.operators.ranking import (
    global_row_number,
    iqr_flag,
    iqr_outliers,
    position_at,
    positional_quantiles,
    positional_values,
    rank_tier,
    rank_tiers,
)
from marketlens.plans.markets import market_base, market_measures
from marketlens.sources.world import WorldTables

INCOME_TIERS = ("Low Income", "Mid Income", "High Income")
CITY_TIERS = ("Bottom", "Middle", "Top")
QUARTILES = {"q1": "0.25", "q3": "0.75"}


def ranked_incomes(t: WorldTables) -> DataFrame:
    """Markets with pc, their position by pc (ties by Code) and the market count."""
    m = market_measures(t).select("Code", "Name", "pc")
    return global_row_number(m, [F.asc("pc"), F.asc("Code")])


def income_tiers(t: WorldTables, low: float = 0.1, high: float = 0.9, k: float = 1.5) -> DataFrame:
    """Income position, tier and IQR outlier flag of every market, richest first."""
    ranked = ranked_incomes(t)
    quart = positional_quantiles(ranked, "pc", QUARTILES)
    rows = attach_row(ranked, quart)
    out = rows.select(
        "Code",
        "Name",
        F.col("pc").alias("GNPperCapita"),
        "row_num",
        rank_tier(F.col("row_num"), F.col("n"), INCOME_TIERS, low, high).alias("income_tier"),
        iqr_flag(F.col("pc"), F.col("q1"), F.col("q3"), k).alias("outlier_flag"),
    )
    return out.orderBy(F.desc("GNPperCapita"), F.asc("Code"))


def income_tier_distribution(t: WorldTables, low: float = 0.1, high: float = 0.9) -> DataFrame:
    """Count and share of markets per income tier.

    Tiers are runs of positions, so their sizes follow from the number of markets alone.
    """
    n = market_base(t).agg(F.count(F.lit(1)).alias("n"))
    below, top = position_at(low, F.col("n")), F.col("n") - position_at(high, F.col("n"))
    sizes = zip(INCOME_TIERS, (F.least(below, F.col("n") - top), F.greatest(F.col("n") - top - below, F.lit(0)), top), strict=True)
    tiers = n.select("n", F.inline(F.array(*[F.struct(F.lit(name).alias("income_tier"), size.alias("count")) for name, size in sizes])))
    return tiers.where("count > 0").select("income_tier", "count", round_ratio(F.col("count") * 100, F.col("n"), 2).alias("percentage"))


def outlier_distribution(t: WorldTables, k: float = 1.5) -> DataFrame:
    """Count and share of markets per income outlier flag; the quartiles are found without sorting."""
    m = market_measures(t).select("pc")
    flags = attach_row(m, positional_values(m, "pc", QUARTILES)).select(iqr_flag(F.col("pc"), F.col("q1"), F.col("q3"), k).alias("outlier_flag"))
    return label_distribution(flags, "outlier_flag")


def city_global_rank(t: WorldTables) -> DataFrame:
    """Exact position of every city with a known population (ascending, ties by ID)."""
    cities = t.city.where(F.col("Population").isNotNull()).select("ID", "Population")
    return global_row_number(cities, [F.asc("Population"), F.asc("ID")]).select("ID", "Population", "row_num", "n")


def _city_quartiles(cities: DataFrame) -> DataFrame:
    q = positional_values(cities, "Population", QUARTILES)
    return q.select("n", "q1", "q3", (F.col("q3") - F.col("q1")).alias("iqr"))


def city_population_quartiles(t: WorldTables) -> DataFrame:
    """n and the positional first and third quartiles of city population.

    The value at a position does not depend on how equal populations are ordered,
    so the quartiles come from `positional_values`, which scans the population
    column a few times instead of sorting the city table.
    """
    return _city_quartiles(t.city.select("Population"))


def city_population_outliers(t: WorldTables, k: float = 1.5) -> DataFrame:
    """Cities flagged against the interquartile fences of all cities."""
    cities = t.city.where(F.col("Population").isNotNull()).select("ID", "CountryCode", "Population")
    return iqr_outliers(cities, "Population", ["ID"], k)


def city_population_tiers(t: WorldTables, low: float = 0.1, high: float = 0.9) -> DataFrame:
    """Bottom, middle and top tier of every city by its population position."""
    cities = t.city.select("ID", "Population")
    return rank_tiers(cities, "Population", ["ID"], CITY_TIERS, low, high).select("ID", "row_num", "tier")


def city_population_deciles(t: WorldTables) -> DataFrame:
    """Exact positional deciles of city population: per p in 0.1 .. 0.9, the value at floor(p n).

    The exact companion of `approx_city_population_percentiles`, in the same shape;
    found with `positional_values`, so the city table is scanned, not sorted.
    """
    probs = {f"d{i}": f"0.{i}" for i in range(1, 10)}
    row = positional_values(t.city.select("Population"), "Population", probs)
    pairs = F.array(*[F.struct(F.lit(float(p)).alias("p"), F.col(name).alias("value")) for name, p in probs.items()])
    return row.select(F.explode(pairs).alias("pv")).select("pv.p", "pv.value")


def approx_income_quartiles(t: WorldTables, accuracy: int = 10000, k: float = 1.5) -> DataFrame:
    """Approximate quartiles of income per head and the IQR fences, in one pass.

    `percentile_approx` keeps a bounded sketch per partition; its rank error is at
    most n / accuracy.
    """
    m = market_measures(t)
    q = m.agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.percentile_approx("pc", [0.25, 0.75], accuracy).alias("_q"),
    )
    q1, q3 = F.col("_q")[0], F.col("_q")[1]
    return q.select(
        "n",
        q1.alias("q1"),
        q3.alias("q3"),
        (q3 - q1).alias("iqr"),
        (q1 - F.lit(k) * (q3 - q1)).alias("low_fence"),
        (q3 + F.lit(k) * (q3 - q1)).alias("high_fence"),
    )


def approx_city_population_percentiles(t: WorldTables, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles of city population, in one pass over the city table."""
    probs = [round(0.1 * i, 1) for i in range(1, 10)]
    cities = t.city.where(F.col("Population").isNotNull())
    q = cities.agg(F.percentile_approx("Population", probs, accuracy).alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("_v").alias("value"))
    return q.select(F.explode(pairs).alias("pv")).select(
        F.col("pv.p").cast("double").alias("p"), F.col("pv.value").cast("long").alias("value")
    )
