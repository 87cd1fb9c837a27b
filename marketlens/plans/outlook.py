"""Where market scores come from, where they are heading, and how income is spread over people."""

from __future__ import annotations

from typing import Tuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.operators.normalize import attach_row, minmax_bounds, minmax_normalize
from marketlens.operators.ranking import exclusive_prefixes
from marketlens.plans.markets import market_base, market_measures
from marketlens.plans.revisions import dedupe_indicator_revisions, valid_revisions
from marketlens.plans.scoring import POTENTIAL_WEIGHTS
from marketlens.sources.world import WorldTables

SECONDS_A_YEAR = 365.25 * 86400
AREAS = ("level", "Continent", "Region")


def _rounded(value: Column, digits: int) -> Column:
    """Round half away from zero; a double just beside an exact half counts as that half."""
    return F.round(F.round(value, 12), digits)


def score_drivers(t: WorldTables, weights: Tuple[float, float, float] = POTENTIAL_WEIGHTS) -> DataFrame:
    """The share of the variance of market scores that comes from size, income and life expectancy.

    A factor's share is the covariance of its part of the score with the whole score, so the
    shares add up to 100. They are NULL if all scores are equal or there is no market.
    """
    factors = ("population", "gnp", "life_expectancy")
    m = market_measures(t).select("ln_pop", "pc", "LifeExpectancy")
    norms = minmax_normalize(m, dict(zip(factors, (F.col("ln_pop"), F.col("pc"), F.col("LifeExpectancy")), strict=True)))
    parts = norms.select(*[(F.coalesce(name, F.lit(0.0)) * F.lit(float(w))).alias(name) for name, w in zip(factors, weights, strict=True)])
    scored = parts.withColumn("score", sum((F.col(name) for name in factors[1:]), F.col(factors[0])))
    moments = scored.agg(F.var_pop("score").alias("variance"), *[F.covar_pop(name, "score").alias(name) for name in factors])
    share = lambda name: F.when(F.col("variance") > 0, _rounded(F.lit(100.0) * F.col(name) / F.col("variance"), 2))
    rows = F.array(*[F.struct(F.lit(name).alias("factor"), share(name).alias("share_perc")) for name in factors])
    return moments.select(F.inline(rows))


def indicator_growth(rev: DataFrame, country: DataFrame) -> DataFrame:
    """Yearly growth of population and national product of each country, from all its usable reports.

    Growth is the slope of the least-squares line of ln Value over the report time. It is NULL if the
    first and last report lie less than a year apart. Slopes are aggregates that combine on the map
    side, so a country with most of the feed burdens no single task.
    """
    known = rev.where(F.col("Indicator").isin("Population", "GNP") & (F.col("Value") > 0))
    usable = dedupe_indicator_revisions(valid_revisions(known, country, strict=True))
    years = F.unix_micros("ReportedAt") / F.lit(1e6 * SECONDS_A_YEAR)
    reports = usable.select("CountryCode", "Indicator", F.ln("Value").alias("size"), years.alias("year"))

    def slope(name: str) -> Column:
        year, size = (F.when(F.col("Indicator") == name, F.col(c)) for c in ("year", "size"))
        return F.when(F.max(year) - F.min(year) >= 1 - 1e-12, F.regr_slope(size, year))

    return reports.groupBy("CountryCode").agg(slope("Population").alias("population_growth"), slope("GNP").alias("gnp_growth"))


def _unrounded_score(rows: DataFrame, population: str, gnp: str, out: str) -> DataFrame:
    """Add the potential score of two double columns and `life`, with bounds over all rows and nothing rounded."""
    measures = {"_p": F.ln(population), "_g": F.col(gnp) * 1e6 / F.col(population), "_e": F.col("life")}
    scored = attach_row(rows, minmax_bounds(rows, measures))
    score = F.lit(0.0)
    for (name, value), weight in zip(measures.items(), POTENTIAL_WEIGHTS, strict=True):
        low, high = F.col(f"{name}_min"), F.col(f"{name}_max")
        score = score + F.lit(weight) * F.try_divide(value - low, high - low)
    return scored.select(*rows.columns, score.alias(out))


def market_outlook(t: WorldTables, rev: DataFrame, horizon: float = 5) -> DataFrame:
    """Every market's population, national product and score in `horizon` years, if reported growth goes on.

    Markets without enough reports keep their figures. All projected scores are taken against the
    projected markets, so a market that grows more slowly than others can lose.
    """
    growth = indicator_growth(rev, t.country).withColumnRenamed("CountryCode", "Code")
    figures = market_base(t).select(
        "Code", F.col("Population").cast("double").alias("population"), F.col("GNP").cast("double").alias("gnp"), F.col("LifeExpectancy").cast("double").alias("life")
    )
    ahead = lambda value, rate: (F.col(value) * F.exp(F.coalesce(rate, F.lit(0.0)) * F.lit(float(horizon)))).alias(f"projected_{value}")
    rows = figures.join(growth, "Code", "left").select(*figures.columns, ahead("population", "population_growth"), ahead("gnp", "gnp_growth"))
    scored = _unrounded_score(_unrounded_score(rows, "population", "gnp", "score"), "projected_population", "projected_gnp", "projected_score")
    return scored.select("Code", "projected_population", "projected_gnp", "score", "projected_score")


def income_inequality(t: WorldTables) -> DataFrame:
    """How unequally income is spread over people, worldwide and in each continent and region.

    Every inhabitant has the market's income per head. `gini` is 0 if all have the same and nears 1 if
    few have everything; `top_tenth_share_perc` is what the richest tenth holds. Markets are summed by
    area and income, and the people above each income come from running sums over sorted ranges, so
    the world is never sorted in one task.
    """
    null = F.lit(None).cast("string")
    levels = F.array(
        F.struct(F.lit("world").alias("level"), null.alias("Continent"), null.alias("Region")),
        F.struct(F.lit("continent").alias("level"), F.col("Continent"), null.alias("Region")),
        F.struct(F.lit("region").alias("level"), F.col("Continent"), F.col("Region")),
    )
    markets = market_measures(t).select("pc", F.col("Population").cast("decimal(20,0)").alias("people"), "GNP", F.explode(levels).alias("area"))
    incomes = markets.groupBy(*[F.col(f"area.{c}").alias(c) for c in AREAS], "pc").agg(
        F.count(F.lit(1)).alias("markets"), F.sum("people").alias("people"), F.sum("GNP").alias("income")
    )
    ordered = exclusive_prefixes(incomes, AREAS, [F.desc("pc")], {"richer": ("sum", "people"), "held": ("sum", "income")})
    totals = incomes.groupBy(*[F.col(c).alias(f"_{c}") for c in AREAS]).agg(
        F.sum("markets").alias("market_count"), F.sum("people").alias("total_population"), F.sum("income").alias("total_income")
    )
    same_area = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in AREAS]
    number = lambda name: F.col(name).cast("double")
    # Over pairs of a richer and a poorer person, the sum of the differences of their incomes.
    apart = number("held") * number("people") - number("richer") * number("income")
    in_top = F.least(F.greatest(number("total_population") / 10 - number("richer"), F.lit(0.0)), number("people"))
    shares = ordered.join(totals, same_area).select(
        *AREAS,
        "market_count",
        "total_population",
        (apart / number("total_population") / number("total_income")).alias("apart"),
        (in_top / number("people") * number("income") / number("total_income")).alias("top"),
    )
    return shares.groupBy(*AREAS, "market_count", "total_population").agg(F.sum("apart").alias("apart"), F.sum("top").alias("top")).select(
        *AREAS,
        "market_count",
        F.col("total_population").cast("bigint").alias("total_population"),
        _rounded(F.col("apart"), 3).alias("gini"),
        _rounded(F.col("top") * 100, 2).alias("top_tenth_share_perc"),
    )
