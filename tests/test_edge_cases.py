"""Every job on empty tables and on a one-market world: no errors, sensible results."""

import inspect

import pytest

from marketlens import jobs

TABLES = ("country", "city", "countrylanguage", "indicator_revision")
JOBS = sorted(
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_") and name != "location_tag"
)


def write_world(spark, data_dir, folder, filters):
    for t in TABLES:
        df = spark.read.parquet(f"{data_dir}/sf0.001/{t}.parquet")
        df.where(filters.get(t, "false")).coalesce(1).write.parquet(f"{folder}/{t}.parquet")


@pytest.fixture(scope="module")
def empty_world(spark, data_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    write_world(spark, data_dir, folder, {})
    return folder


@pytest.fixture(scope="module")
def one_market(spark, data_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("one"))
    code = (
        spark.read.parquet(f"{data_dir}/sf0.001/country.parquet")
        .where("Population > 0 AND GNP > 0 AND LifeExpectancy IS NOT NULL")
        .orderBy("Code").first().Code
    )
    write_world(spark, data_dir, folder, {t: f"{'Code' if t == 'country' else 'CountryCode'} = '{code}'" for t in TABLES})
    return folder


def run(spark, name, folder, scratch):
    fn = getattr(jobs, name)
    kwargs = {"output": scratch} if "output" in inspect.signature(fn).parameters else {}
    return fn(spark, folder, **kwargs).collect()


@pytest.mark.parametrize("name", JOBS)
def test_empty_tables(spark, empty_world, scratch, name):
    rows = run(spark, name, empty_world, scratch)
    if name in ("table_counts",):
        assert tuple(rows[0]) == (0, 0, 0)
    elif name == "population_life_correlation":
        assert len(rows) == 1 and rows[0].pearson_correlation is None
    elif name in ("invalid_country_count", "market_base_count", "language_country_join_count",
                  "country_language_join_count", "country_capital_join_count"):
        assert rows[0].n == 0


@pytest.mark.parametrize("name", JOBS)
def test_one_market(spark, one_market, scratch, name):
    rows = run(spark, name, one_market, scratch)
    if name == "vv_market_assessment":
        assert len(rows) == 1
        r = rows[0]
        assert r.population_norm is None and r.gnp_norm is None and r.market_potential_score is None
    if name == "income_tiers":
        assert [r.outlier_flag for r in rows] == ["Normal"]
    if name == "population_life_correlation":
        assert rows[0].pearson_correlation is None
