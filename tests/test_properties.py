"""Properties of the analyses on the stored samples."""

from pyspark.sql import functions as F

from marketlens.operators.groups import diversity_counts, label_distribution
from marketlens.operators.normalize import log_minmax_normalize, minmax_normalize
from marketlens.plans import income, scoring
from marketlens.plans.markets import market_base, segmentation_features
from marketlens.sources.world import WorldTables, load_world_tables

from oracle_compare import compare


def test_norms_lie_in_unit_interval(spark, data_dir):
    t = load_world_tables(spark, f"{data_dir}/sf0.01")
    a = scoring.vv_market_assessment(t)
    for c in ("population_norm", "gnp_norm", "life_expect_norm"):
        assert a.where((F.col(c) < 0) | (F.col(c) > 1)).count() == 0
    f = segmentation_features(t)
    assert f.where((F.col("p") < 0) | (F.col("p") > 1) | (F.col("g") < 0) | (F.col("g") > 1) | (F.col("l") < 0) | (F.col("l") > 1)).count() == 0


def test_tier_counts_sum_to_markets(spark, data_dir):
    t = load_world_tables(spark, f"{data_dir}/odd")
    n = market_base(t).count()
    assert sum(r["count"] for r in income.income_tier_distribution(t).collect()) == n
    assert sum(r["count"] for r in income.outlier_distribution(t).collect()) == n
    rows = income.income_tiers(t).select("row_num").collect()
    assert sorted(r.row_num for r in rows) == list(range(1, n + 1))


def test_view_agrees_with_detailed_segmentation(spark, data_dir):
    t = load_world_tables(spark, f"{data_dir}/sf0.01")
    a = {r.Code: r.market_type for r in scoring.market_segmentation(t).collect()}
    b = {r.CountryCode: r.market_type for r in scoring.vv_market_segmentation(t).collect()}
    assert a == b


def test_results_ignore_input_partitioning(spark, data_dir):
    t = load_world_tables(spark, f"{data_dir}/sf0.01")
    shuffled = WorldTables(t.country.repartition(7), t.city.repartition(5), t.countrylanguage.repartition(3))
    for build in (scoring.vv_market_assessment, scoring.region_ranking, income.income_tiers):
        x, y = build(t), build(shuffled)
        assert not compare(x.collect(), [tuple(r) for r in y.collect()], x.columns)


def test_normalize_and_distribution_operators(spark):
    df = spark.createDataFrame([(1, 1.0, "a"), (2, 10.0, "a"), (3, 100.0, "b"), (4, 100.0, None)], "id long, x double, k string")
    n = {r.id: r.x_n for r in minmax_normalize(df, {"x_n": F.col("x")}).collect()}
    assert n == {1: 0.0, 2: 9 / 99, 3: 1.0, 4: 1.0}
    ln = {r.id: round(r.x_n, 12) for r in log_minmax_normalize(df, {"x_n": F.col("x")}).collect()}
    assert ln == {1: 0.0, 2: 0.5, 3: 1.0, 4: 1.0}
    const = spark.createDataFrame([(1, 5.0)], "id long, x double")
    assert minmax_normalize(const, {"x_n": F.col("x")}).collect()[0].x_n is None
    dist = {r.k: (r["count"], r.percentage) for r in label_distribution(df, "k").collect()}
    assert dist == {"a": (2, 50.0), "b": (1, 25.0), None: (1, 25.0)}
    div = {r.k: (r.distinct_items, r.big) for r in diversity_counts(df, ["k"], "x", {"big": F.col("x") > 5}).collect()}
    assert div == {"a": (2, 1), "b": (1, 1), None: (1, 1)}
