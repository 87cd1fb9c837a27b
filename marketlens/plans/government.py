"""Capital cities' share of their country and indicators per form of government."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numeric import mean_rounded, round_ratio, scaled_whole
from marketlens.plans.geography import PC_PLACES, pc_scaled, round_ratio_whole
from marketlens.plans.markets import language_profile, market_base
from marketlens.sources.world import WorldTables

# Places kept per capital share when shares are summed for an exact mean.
SHARE_PLACES = 12


def _capitals(t: WorldTables, markets: DataFrame) -> DataFrame:
    """The city rows that are capitals of the given markets, one row per city id.

    Cities are cut to the capitals with a semi join before the outer join, so the
    outer join sees one row per capital rather than the whole city table.
    """
    ids = markets.select(F.col("Capital").alias("_cap")).where(F.col("_cap").isNotNull())
    caps = (t.city if t.capitals is None else t.capitals).join(ids, F.col("ID") == F.col("_cap"), "left_semi")
    return caps.select(F.col("ID").alias("_cid"), F.col("Name").alias("_cname"), F.col("Population").alias("_cpop"))


def capital_cities(t: WorldTables) -> DataFrame:
    """The city rows that are the capital of a country; all columns."""
    if t.capitals is not None:
        return t.capitals
    ids = t.country.select(F.col("Capital").alias("_cap")).where(F.col("_cap").isNotNull())
    return t.city.join(ids, F.col("ID") == F.col("_cap"), "left_semi")


def with_capital(t: WorldTables, markets: DataFrame) -> DataFrame:
    """Markets with their capital's id, name and population as `_cid`, `_cname` and `_cpop`."""
    caps = _capitals(t, markets)
    return markets.join(caps, F.col("Capital") == F.col("_cid"), "left")


def capital_share_perc() -> Column:
    """Share of a row's Population that lives in the capital `with_capital` added."""
    return round_ratio(F.col("_cpop") * F.lit(100), F.col("Population"), 2)


def capital_share(t: WorldTables) -> DataFrame:
    """Share of each market's population living in its capital, largest first."""
    rows = with_capital(t, market_base(t))
    out = rows.select(
        F.col("Name").alias("Country"),
        F.col("_cname").alias("Capital"),
        F.col("Population").alias("country_population"),
        F.col("_cpop").alias("capital_population"),
        capital_share_perc().alias("capital_share_perc"),
    )
    return out.orderBy(F.desc_nulls_last("capital_share_perc"), F.asc("Country"))


def capital_share_by_code(t: WorldTables) -> DataFrame:
    """Capital share per market code, for joining with other per-market results."""
    return with_capital(t, market_base(t)).select("Code", capital_share_perc().alias("capital_share_perc"))


def government_summary(t: WorldTables, min_population: int = 100000, min_countries: int = 2) -> DataFrame:
    """Six indicators per form of government over larger markets with languages.

    Means are of unrounded values and rounded once at the end; income per head and
    capital shares are summed as scaled whole numbers so the means are exact.
    """
    m = market_base(t).where(F.col("Population") >= min_population)
    profile = language_profile(t)
    rows = m.join(profile, m["Code"] == profile["CountryCode"], "inner")
    rows = with_capital(t, rows)
    share = F.when(
        F.col("_cpop").isNotNull(),
        F.signum(F.col("_cpop"))
        * round_ratio_whole(
            F.abs(F.col("_cpop")).cast("decimal(38,0)") * F.lit(100 * 10**SHARE_PLACES).cast("decimal(38,0)"),
            F.col("Population"),
        ),
    )
    g = rows.groupBy("GovernmentForm").agg(
        F.count(F.lit(1)).alias("country_count"),
        F.sum("Population").alias("_pop_sum"),
        F.sum(pc_scaled(F.col("GNP"), F.col("Population"))).alias("_pc_sum"),
        F.sum(scaled_whole(F.col("LifeExpectancy"), 1)).alias("_life_sum"),
        F.count("LifeExpectancy").alias("_life_n"),
        F.sum("langs").alias("_langs_sum"),
        F.sum(share).alias("_share_sum"),
        F.count(share).alias("_share_n"),
    )
    n = F.col("country_count")
    out = g.where(n >= min_countries).select(
        "GovernmentForm",
        "country_count",
        round_ratio(F.col("_pop_sum"), n, 0).alias("avg_population"),
        mean_rounded(F.col("_pc_sum"), n, PC_PLACES, 2).alias("avg_gnp_per_capita"),
        mean_rounded(F.col("_life_sum"), F.col("_life_n"), 1, 2).alias("avg_life_exp"),
        round_ratio(F.col("_langs_sum"), n, 2).alias("avg_lang_diversity"),
        mean_rounded(F.col("_share_sum"), F.col("_share_n"), SHARE_PLACES, 2).alias("avg_capital_share_perc"),
    )
    return out.orderBy(F.desc("country_count"), F.asc("GovernmentForm"))
