"""Schemas and loaders for the country, city and language tables.

Required columns are looked up case-insensitively, renamed to their declared spelling
and cast to their declared type. Extra columns pass through untouched, and no row is
dropped, trimmed or re-cased: validation downstream must be able to see bad rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared column types of each input table, in their declared spelling.
COUNTRY_COLUMNS = {
    "Code": "string",
    "Name": "string",
    "Continent": "string",
    "Region": "string",
    "SurfaceArea": "decimal(18,2)",
    "Population": "bigint",
    "LifeExpectancy": "decimal(4,1)",
    "GNP": "decimal(18,2)",
    "GovernmentForm": "string",
    "Capital": "bigint",
}
CITY_COLUMNS = {
    "ID": "bigint",
    "Name": "string",
    "CountryCode": "string",
    "Population": "bigint",
}
LANGUAGE_COLUMNS = {
    "CountryCode": "string",
    "Language": "string",
    "IsOfficial": "string",
    "Percentage": "decimal(4,1)",
}
REVISION_COLUMNS = {
    "RevisionID": "bigint",
    "CountryCode": "string",
    "Indicator": "string",
    "Value": "decimal(18,2)",
    "ReportedAt": "timestamp",
    "LoadedAt": "timestamp",
    "Source": "string",
}

TABLE_COLUMNS = {
    "country": COUNTRY_COLUMNS,
    "city": CITY_COLUMNS,
    "countrylanguage": LANGUAGE_COLUMNS,
    "indicator_revision": REVISION_COLUMNS,
}


class MissingColumnError(ValueError):
    """A required column is absent from an input table."""


def conform(df: DataFrame, table: str, columns: Optional[dict] = None) -> DataFrame:
    """Rename required columns to their declared spelling and cast them.

    Column order and extra columns are kept. Raises MissingColumnError naming the
    table and the first missing column.
    """
    wanted = columns if columns is not None else TABLE_COLUMNS[table]
    by_lower = {}
    for name in df.columns:
        by_lower.setdefault(name.lower(), name)
    for required in wanted:
        if required.lower() not in by_lower:
            raise MissingColumnError(f"table {table!r} lacks required column {required!r}")
    declared = {name.lower(): (name, dtype) for name, dtype in wanted.items()}
    out = []
    for name in df.columns:
        key = name.lower()
        if key in declared and by_lower[key] == name:
            target, dtype = declared[key]
            col = F.col(f"`{name}`")
            if df.schema[name].dataType.simpleString() != dtype:
                col = col.cast(dtype)
            out.append(col.alias(target))
        else:
            out.append(F.col(f"`{name}`"))
    return df.select(*out)


def read_parquet_table(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Read `<location>/<table>.parquet` and conform it to the declared schema."""
    df = spark.read.parquet(f"{location.rstrip('/')}/{table}.parquet")
    return conform(df, table)


@dataclass(frozen=True)
class WorldTables:
    """The three world tables, conformed to their declared schemas.

    `profile` is the language profile of these tables and `capitals` the city rows that are capitals,
    where they are already computed; analyses that need them then read no language or city rows again.
    """

    country: DataFrame
    city: DataFrame
    countrylanguage: DataFrame
    profile: Optional[DataFrame] = None
    capitals: Optional[DataFrame] = None

    @classmethod
    def of(cls, country: DataFrame, city: DataFrame, countrylanguage: DataFrame) -> "WorldTables":
        return cls(
            conform(country, "country"),
            conform(city, "city"),
            conform(countrylanguage, "countrylanguage"),
        )


def load_world_tables(spark: SparkSession, location: str) -> WorldTables:
    """Scan the country, city and language tables stored under `location`."""
    return WorldTables(
        read_parquet_table(spark, location, "country"),
        read_parquet_table(spark, location, "city"),
        read_parquet_table(spark, location, "countrylanguage"),
    )


def load_revisions(spark: SparkSession, location: str) -> DataFrame:
    """Scan the indicator revision feed stored under `location`."""
    return read_parquet_table(spark, location, "indicator_revision")


def table_row_counts(tables: WorldTables) -> DataFrame:
    """One row per table with its name and row count, every row counted."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in (
            ("country", tables.country),
            ("city", tables.city),
            ("countrylanguage", tables.countrylanguage),
        )
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
