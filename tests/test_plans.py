"""Physical plans: pushdown, no Cartesian products, no one-partition windows over big tables."""

import pytest

from marketlens import jobs


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_columns_and_pushes_filters(spark, data_dir):
    p = plan(jobs.invalid_cities(spark, f"{data_dir}/sf0.01"))
    assert "PushedFilters" in p
    p = plan(jobs.market_base_count(spark, f"{data_dir}/sf0.01"))
    assert "ReadSchema: struct<Population:bigint,LifeExpectancy:decimal(4,1),GNP:decimal(18,2)>" in p
    assert "PushedFilters: [IsNotNull(Population)" in p


@pytest.mark.parametrize(
    "name",
    ["vv_market_assessment", "market_segmentation", "region_ranking", "income_tiers", "largest_cities",
     "city_ranks_all_countries", "language_reach", "government_summary", "scenario_market_scores",
     "top_cities_per_continent", "out_of_order_revisions", "latest_indicator_values"],
)
def test_no_cartesian_product(spark, data_dir, name):
    p = plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.01"))
    assert "CartesianProduct" not in p


def test_largest_cities_limits_before_shuffle(spark, data_dir):
    df = jobs.largest_cities(spark, f"{data_dir}/sf0.01")
    df.collect()
    p = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in p


def test_city_positions_do_not_use_one_partition(spark, data_dir):
    df = jobs.city_global_rank(spark, f"{data_dir}/sf0.01")
    p = plan(df)
    assert "SinglePartition" not in p.split("Scan ExistingRDD")[0]
