"""A clean language table: one row per country and language, under one spelling.

The spelling of a text is its composed Unicode form without spaces, tabs and line breaks at
either end. Texts are alike if their spellings only differ in case.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marketlens.operators.groups import first_failed_rule
from marketlens.sources.world import WorldTables


@F.arrow_udf(StringType())
def _composed(text: pa.Array) -> pa.Array:
    """Each text in composed form; a text that repeats is composed once."""
    coded = text.dictionary_encode()
    composed = [unicodedata.normalize("NFC", x) for x in coded.dictionary.to_pylist()]
    return pa.array(composed, pa.string()).take(coded.indices)


def spelling(text: Column) -> Column:
    return F.btrim(_composed(text), F.lit(" \t\r\n"))


def resolved_languages(t: WorldTables) -> DataFrame:
    """Every language row with its `Code`, `spelled` and `alike` language, and `reason` if it can't be used.

    A row belongs to the country with exactly its code, or else to the only country whose code is alike.
    Codes are looked up once for each spelling in use, not for each row.
    """
    codes = t.country.select("Code").distinct().withColumn("_alike", F.lower(spelling(F.col("Code"))))
    alike = codes.groupBy("_alike").agg(F.count(F.lit(1)).alias("_n"), F.min("Code").alias("_only")).where("_n = 1").drop("_n")
    used = t.countrylanguage.select("CountryCode").where("CountryCode is not null").distinct()
    used = used.withColumns({"_given": spelling(F.col("CountryCode"))}).withColumn("_alike", F.lower("_given"))
    exact = codes.select(F.col("Code").alias("CountryCode"), F.col("Code").alias("_exact"))
    known = used.join(exact, "CountryCode", "left").join(alike, "_alike", "left")
    known = known.select(F.col("CountryCode").alias("_used"), "_given", F.coalesce("_exact", "_only").alias("Code"))
    rows = t.countrylanguage.withColumn("spelled", spelling(F.col("Language")))
    rows = rows.join(known, F.col("CountryCode") == F.col("_used"), "left")
    reason = first_failed_rule({
        "missing_language": F.coalesce(F.col("spelled"), F.lit("")) == "",
        "missing_country": F.coalesce(F.col("_given"), F.lit("")) == "",
        "unknown_country": F.col("Code").isNull(),
    })
    return rows.withColumns({"alike": F.lower("spelled"), "reason": reason}).drop("_used", "_given")


def unusable_languages(resolved: DataFrame, columns: list[str]) -> DataFrame:
    """Language rows without a language or a known country, as they are, with the reason."""
    return resolved.where("reason is not null").select(*[F.col(f"`{c}`") for c in columns], "reason")


def clean_languages(resolved: DataFrame) -> DataFrame:
    """One row per country and language from the usable rows of `resolved_languages`.

    A language has the spelling that most rows give it over all countries, ties by lowest bytes. It is
    official where any row says so, and has the highest valid share.
    """
    rows = resolved.where("reason is null")
    votes = rows.groupBy("alike", "spelled").agg(F.count(F.lit(1)).alias("votes"))
    names = votes.groupBy("alike").agg(F.min(F.struct((-F.col("votes")).alias("order"), "spelled"))["spelled"].alias("Language"))
    official = F.lower(spelling(F.col("IsOfficial")))
    valid = F.when(F.col("Percentage").between(0, 100), F.col("Percentage"))
    found = rows.withColumn("_official", official).groupBy("Code", "alike").agg(
        F.max(F.when(F.col("_official") == "t", "T").when(F.col("_official") == "f", "F")).alias("IsOfficial"),
        F.max(valid).alias("Percentage"),
    )
    return found.join(names, "alike").select(F.col("Code").alias("CountryCode"), "Language", "IsOfficial", "Percentage")
