"""Market potential scores, segments, regional opportunity and correlations.

Norms are rounded to two places before they are weighted, and the weighted sum is
rounded again; the sum is formed in decimal so that a score on an exact half rounds
the same way on every engine.
"""

from __future__ import annotations

from typing import Sequence, Tuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.numeric import (
    per_capita_rounded,
    round_ratio,
    scaled_whole,
    weighted_score,
)
from marketlens.operators.groups import label_distribution
from marketlens.operators.normalize import attach_row, minmax_bounds
from marketlens.operators.ranking import rank_within_groups, top_per_group
from marketlens.operators.stats import least_squares_2, pearson, pearson_expr
from marketlens.plans.markets import (
    market_base,
    market_measures,
    measures_of,
    segment_markets,
    segmentation_features,
)
from marketlens.sources.world import WorldTables

# Default weights of the potential score: size, wealth, life expectancy.
POTENTIAL_WEIGHTS = (0.4, 0.35, 0.25)
# Default weights of the regional opportunity score: size, wealth, language diversity.
OPPORTUNITY_WEIGHTS = (0.5, 0.4, -0.1)


def assessment_norms(country: DataFrame) -> DataFrame:
    """Markets of `country` with the three rounded norms of the potential score.

    population_norm = r2(mm(ln Population)), gnp_norm = r2(mm(pc)) and
    life_expect_norm = r2(mm(LifeExpectancy)), bounds over all markets. The life
    expectancy norm is a ratio of decimals and is rounded exactly.
    """
    m = measures_of(country)
    bounds = minmax_bounds(m, {"p": F.col("ln_pop"), "g": F.col("pc"), "e": F.col("LifeExpectancy")})
    rows = attach_row(m, bounds)
    mm = lambda x, lo, hi: F.try_divide(x - F.col(lo), F.col(hi) - F.col(lo))
    life_num = scaled_whole(F.col("LifeExpectancy") - F.col("e_min"), 1)
    life_den = scaled_whole(F.col("e_max") - F.col("e_min"), 1)
    return rows.select(
        *m.columns,
        F.round(mm(F.col("ln_pop"), "p_min", "p_max"), 2).alias("population_norm"),
        F.round(mm(F.col("pc"), "g_min", "g_max"), 2).alias("gnp_norm"),
        round_ratio(life_num, life_den, 2).alias("life_expect_norm"),
        # the population term as the unbracketed formula evaluates it
        F.round(F.col("ln_pop") - F.try_divide(F.col("p_min"), F.col("p_max") - F.col("p_min")), 2).alias(
            "population_norm_unbracketed"
        ),
    )


def potential_score(pop: Column, gnp: Column, life: Column, weights=POTENTIAL_WEIGHTS) -> Column:
    w_pop, w_gnp, w_life = weights
    return weighted_score([(pop, w_pop), (gnp, w_gnp), (life, w_life)], digits=2)


def vv_market_assessment(t: WorldTables) -> DataFrame:
    """Potential score of every market from its three rounded norms."""
    n = assessment_norms(t.country)
    return n.select(
        F.col("Code").alias("CountryCode"),
        F.col("Name").alias("CountryName"),
        "Region",
        "population_norm",
        "gnp_norm",
        "life_expect_norm",
        potential_score(F.col("population_norm"), F.col("gnp_norm"), F.col("life_expect_norm")).alias(
            "market_potential_score"
        ),
    )


def _top_markets(n: DataFrame, pop_norm: str, k: int) -> DataFrame:
    scored = n.select(
        "Code",
        "Name",
        "Population",
        per_capita_rounded(F.col("GNP"), F.col("Population"), 2).alias("GNPperCapita"),
        "LifeExpectancy",
        F.col(pop_norm).alias("population_norm"),
        "gnp_norm",
        "life_expect_norm",
        potential_score(F.col(pop_norm), F.col("gnp_norm"), F.col("life_expect_norm")).alias(
            "market_potential_score"
        ),
    )
    return scored.orderBy(F.desc_nulls_last("market_potential_score"), F.asc("Code")).limit(k)


def market_potential_top(t: WorldTables, k: int = 20) -> DataFrame:
    """Top-k markets with the population term evaluated as the unbracketed formula.

    ln P - ln Pmin / (ln Pmax - ln Pmin): the division binds first, so the term is
    not a norm and dominates the score. Kept for comparison with past reports.
    """
    return _top_markets(assessment_norms(t.country), "population_norm_unbracketed", k)


def market_potential_top_corrected(t: WorldTables, k: int = 20) -> DataFrame:
    """Top-k markets by the potential score with a proper log-population norm."""
    return _top_markets(assessment_norms(t.country), "population_norm", k)


def market_segmentation(t: WorldTables, margin: float = 0.1) -> DataFrame:
    """Five market segments relative to the mean market, with rounded features shown."""
    seg = segment_markets(segmentation_features(t), margin)
    return seg.select(
        "Code",
        "Name",
        "Population",
        per_capita_rounded(F.col("GNP"), F.col("Population"), 2).alias("GNPperCapita"),
        F.round("p", 2).alias("population_norm"),
        F.round("g", 2).alias("gnp_norm"),
        F.col("langs").alias("lang_diversity"),
        F.round("l", 2).alias("lang_norm"),
        "market_type",
    )


def vv_market_segmentation(t: WorldTables, margin: float = 0.1) -> DataFrame:
    """Segment of every market that has language rows, as the reporting view shows it."""
    seg = segment_markets(segmentation_features(t), margin)
    return seg.select(
        F.col("Code").alias("CountryCode"), F.col("Name").alias("CountryName"), "Region", "market_type"
    )


def segment_migration(before: WorldTables, after: WorldTables, margin: float = 0.1) -> DataFrame:
    """Markets whose segment differs between two versions of the tables.

    Both sides are segmented in full (each against its own means and bounds) and
    joined on the country code; a country that is a segmented market on one side
    only has NULL for the other segment.
    """
    old = vv_market_segmentation(before, margin).select(
        F.col("CountryCode").alias("_old_code"),
        F.col("CountryName").alias("_old_name"),
        F.col("Region").alias("_old_region"),
        F.col("market_type").alias("segment_before"),
    )
    new = vv_market_segmentation(after, margin).withColumnRenamed("market_type", "segment_after")
    joined = old.join(new, F.col("_old_code") == F.col("CountryCode"), "full_outer")
    return joined.where(~F.col("segment_before").eqNullSafe(F.col("segment_after"))).select(
        F.coalesce("CountryCode", "_old_code").alias("CountryCode"),
        F.coalesce("CountryName", "_old_name").alias("CountryName"),
        F.coalesce("Region", "_old_region").alias("Region"),
        "segment_before",
        "segment_after",
    )


def segment_distribution(t: WorldTables) -> DataFrame:
    """Count and share of markets per segment; the share divides by all markets."""
    seg = segment_markets(segmentation_features(t)).select("market_type")
    return label_distribution(seg, "market_type", total_from=market_base(t))


def population_life_correlation(t: WorldTables) -> DataFrame:
    """Pearson correlation of ln Population and LifeExpectancy over markets."""
    m = market_base(t)
    return pearson(m, F.ln("Population"), F.col("LifeExpectancy"), 3, "pearson_correlation")


def smallest_markets(t: WorldTables, k: int = 10) -> DataFrame:
    """The k least populous markets, ties by Code."""
    m = market_base(t).select("Code", "Name", "Population", "LifeExpectancy")
    return m.orderBy(F.asc("Population"), F.asc("Code")).limit(k)


def _region_scores(t: WorldTables, weights=OPPORTUNITY_WEIGHTS) -> DataFrame:
    f = segmentation_features(t)
    regions = f.groupBy("Continent", "Region").agg(
        F.count_distinct("Code").alias("country_count"),
        F.sum("Population").alias("total_population"),
        F.round(F.avg("p"), 3).alias("avg_population_norm"),
        F.round(F.avg("g"), 3).alias("avg_gnp_norm"),
        F.round(F.avg("l"), 3).alias("avg_lang_diversity_norm"),
    )
    w_p, w_g, w_l = weights
    score = weighted_score(
        [(F.col("avg_population_norm"), w_p), (F.col("avg_gnp_norm"), w_g), (F.col("avg_lang_diversity_norm"), w_l)],
        digits=3,
        part_places=3,
    )
    return regions.withColumn("opportunity_score", score)


_REGION_COLUMNS = [
    "Continent",
    "Region",
    "country_count",
    "total_population",
    "avg_population_norm",
    "avg_gnp_norm",
    "avg_lang_diversity_norm",
    "opportunity_score",
    "ranking",
]


def region_ranking(t: WorldTables) -> DataFrame:
    """Opportunity score of each region and its dense rank over all regions.

    The window runs over one row per region, a set that does not grow with the data.
    """
    r = _region_scores(t)
    w = Window.orderBy(F.desc_nulls_last("opportunity_score"))
    return r.withColumn("ranking", F.dense_rank().over(w)).select(*_REGION_COLUMNS)


def region_ranking_by_continent(t: WorldTables) -> DataFrame:
    """Opportunity score of each region, dense-ranked within its continent."""
    r = _region_scores(t)
    w = Window.partitionBy("Continent").orderBy(F.desc_nulls_last("opportunity_score"))
    return r.withColumn("ranking", F.dense_rank().over(w)).select(*_REGION_COLUMNS)


# Weightings of size, wealth and life expectancy scored by default.
DEFAULT_SCENARIOS: Tuple[Tuple[str, float, float, float], ...] = (
    ("balanced", 0.4, 0.35, 0.25),
    ("size_first", 0.6, 0.2, 0.2),
    ("wealth_first", 0.2, 0.6, 0.2),
    ("longevity_first", 0.2, 0.2, 0.6),
    ("wealth_over_size", -0.2, 0.8, 0.4),
)


def scenario_market_scores(
    t: WorldTables, scenarios: Sequence[Tuple[str, float, float, float]] = DEFAULT_SCENARIOS
) -> DataFrame:
    """Score every market under each weighting and rank markets within each one."""
    norms = ("population_norm", "gnp_norm", "life_expect_norm")
    scores = [
        F.struct(F.lit(name).alias("scenario"), weighted_score([(F.col(n), w) for n, w in zip(norms, weights)]).alias("score"))
        for name, *weights in scenarios
    ]
    scored = assessment_norms(t.country).select("Code", F.inline(F.array(*scores)))
    return rank_within_groups(scored, ["scenario"], "score").select("scenario", "Code", "score", "ranking")


# Variables of the correlation matrix, in output order.
CORRELATION_VARIABLES = ("log_population", "log_gnp_per_capita", "life_expectancy", "log_density")


def indicator_correlations(t: WorldTables) -> DataFrame:
    """Pearson correlation of every pair of market indicators, in one pass.

    Each pair uses the markets where both values are known, so the variances of a
    pair are taken over that pair's complete rows only.
    """
    m = market_measures(t)
    values = m.select(
        F.col("ln_pop").alias("log_population"),
        F.ln(F.col("pc")).alias("log_gnp_per_capita"),
        F.col("LifeExpectancy").cast("double").alias("life_expectancy"),
        F.ln(F.try_divide(F.col("Population").cast("double"), F.col("SurfaceArea").cast("double"))).alias("log_density"),
    )
    aggs, pairs = [], []
    names = CORRELATION_VARIABLES
    for i, x in enumerate(names):
        for y in names[i + 1 :]:
            both = F.col(x).isNotNull() & F.col(y).isNotNull()
            xs, ys = F.when(both, F.col(x)), F.when(both, F.col(y))
            tag = f"{x}__{y}"
            aggs.append(F.count_if(both).alias(f"n_{tag}"))
            aggs.append(F.round(pearson_expr(xs, ys), 3).alias(f"r_{tag}"))
            pairs.append((x, y, tag))
    wide = values.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(x).alias("var_x"),
                    F.lit(y).alias("var_y"),
                    F.col(f"n_{tag}").cast("long").alias("n"),
                    F.col(f"r_{tag}").alias("pearson"),
                )
                for x, y, tag in pairs
            ]
        )
    ).alias("pair")
    return wide.select(stacked).select("pair.*")


def life_expectancy_model(t: WorldTables) -> DataFrame:
    """Least squares of LifeExpectancy on ln Population and ln income per head."""
    m = market_measures(t)
    fit = least_squares_2(m, F.col("LifeExpectancy"), F.col("ln_pop"), F.ln(F.col("pc")))
    return fit.select(
        "n",
        "intercept",
        F.col("b1").alias("coef_log_population"),
        F.col("b2").alias("coef_log_gnp_per_capita"),
        "r2",
    )


def top_markets_per_region(t: WorldTables, k: int = 3) -> DataFrame:
    """The k markets with the highest potential score in each region, ties by Code.

    The rank filter is applied before the shuffle by region, so a region with many
    markets sends only its local leaders.
    """
    score = potential_score(F.col("population_norm"), F.col("gnp_norm"), F.col("life_expect_norm"))
    rows = assessment_norms(t.country).select("Continent", "Region", "Code", F.col("Name").alias("CountryName"), score.alias("market_potential_score"))
    order = [F.desc_nulls_last("market_potential_score"), F.asc("Code")]
    top = top_per_group(rows, ["Region"], order, k=k, keep_ties=False, rank_col="position")
    return top.select("Continent", "Region", F.col("position").cast("int").alias("position"), "Code", "CountryName", "market_potential_score")
