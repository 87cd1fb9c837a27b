"""Loading: declared types, case-insensitive names, extra columns kept, missing ones named."""

import pytest

from marketlens import jobs
from marketlens.sources.world import MissingColumnError, conform, load_world_tables


def test_conform_renames_casts_and_keeps_extras(spark):
    df = spark.createDataFrame(
        [("AAA", "Alda", "West", "W1", "12.5", 7, "80", "1.25", "Republic", 3, "x")],
        "code string, NAME string, continent string, region string, surfacearea string, population int, "
        "lifeexpectancy string, gnp string, governmentform string, capital int, Extra string",
    )
    out = conform(df, "country")
    types = dict(out.dtypes)
    assert out.columns[:3] == ["Code", "Name", "Continent"] and out.columns[-1] == "Extra"
    assert types["SurfaceArea"] == "decimal(18,2)" and types["Population"] == "bigint"
    assert types["LifeExpectancy"] == "decimal(4,1)" and types["Capital"] == "bigint" and types["Extra"] == "string"


def test_missing_column_names_table_and_column(spark):
    df = spark.createDataFrame([(1, "x")], "ID long, Name string")
    with pytest.raises(MissingColumnError, match="'city'.*'CountryCode'"):
        conform(df, "city")


def test_load_world_tables_counts_every_row(spark, data_dir):
    loc = f"{data_dir}/odd"
    got = {r.table_name: r.row_count for r in jobs.load_world_tables(spark, loc).collect()}
    t = load_world_tables(spark, loc)
    assert got == {"country": t.country.count(), "city": t.city.count(), "countrylanguage": t.countrylanguage.count()}
    raw = spark.read.parquet(f"{loc}/country.parquet")
    assert t.country.columns == raw.columns
