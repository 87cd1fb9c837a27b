"""Checks of revised figures before they reach the country table: agreement of sources, and implausible jumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.numeric import scaled_whole
from marketlens.operators.ranking import iqr_flag, positional_values
from marketlens.plans.revisions import INDICATORS, dedupe_indicator_revisions, valid_revisions

#: Screened revisions of an indicator below which its quartiles say nothing.
FEWEST_SCREENED = 4


def reconcile_indicator_sources(rev: DataFrame, country: DataFrame) -> DataFrame:
    """The median of what the reporting bodies last said about each figure, and how far they differ.

    A source counts once, with its latest valid revision, however often it reports. The feed is reduced
    to one row per figure and source on the map side; only these rows are sorted within a figure.
    """
    valid = dedupe_indicator_revisions(valid_revisions(rev.where(F.col("Source").isNotNull()), country))
    figure = ["CountryCode", "Indicator"]
    last = F.max(F.struct("ReportedAt", "RevisionID", "Value")).alias("last")
    figures = valid.groupBy(*figure, "Source").agg(last).select(*figure, F.col("last.Value").alias("Value"))
    placed = figures.select(
        *figure,
        "Value",
        F.row_number().over(Window.partitionBy(*figure).orderBy("Value")).alias("place"),
        F.count(F.lit(1)).over(Window.partitionBy(*figure)).alias("sources"),
    )
    # The two middle places; they are the same for an odd number of sources.
    middle = lambda place: F.max(F.when(F.col("place") == F.expr(place), F.col("Value")))
    both = middle("(sources + 1) div 2") + middle("(sources + 2) div 2")
    return placed.groupBy(*figure).agg(
        F.count(F.lit(1)).alias("source_count"),
        (both * F.lit(5) / F.lit(10)).cast("decimal(19,3)").alias("agreed_value"),
        F.min("Value").alias("lowest_value"),
        F.max("Value").alias("highest_value"),
    )


def compared_revisions(rev: DataFrame, country: DataFrame) -> DataFrame:
    """Valid revisions, one row each, with the country's `current_value` and the relative `change` to it.

    `change` is NULL where the country has no positive figure to compare with.
    """
    current = [F.when(F.col("Indicator") == name, F.col(name).cast("decimal(21,2)")) for name in INDICATORS]
    figures = country.select(F.col("Code").alias("_code"), *INDICATORS)
    rows = dedupe_indicator_revisions(valid_revisions(rev, country)).join(figures, F.col("CountryCode") == F.col("_code"))
    value = F.col("current_value")
    change = scaled_whole(F.col("Value") - value, 2).cast("double") / scaled_whole(value, 2).cast("double")
    return rows.withColumn("current_value", F.coalesce(*current)).select(*rev.columns, "current_value", F.when(value > 0, change).alias("change"))


def flagged_revisions(compared: DataFrame, k: float = 1.5) -> DataFrame:
    """`compared_revisions` with `outlier_flag`: 'High Outlier', 'Low Outlier', 'Normal', or NULL if not screened.

    The fences of each indicator lie `k` interquartile ranges outside the quartiles of its changes, which
    are found without sorting. Pass a written table, as it is read several times.
    """
    flag = F.lit(None).cast("string")
    for name in INDICATORS:
        changes = compared.where((F.col("Indicator") == name) & F.col("change").isNotNull()).select("change")
        quartiles = positional_values(changes, "change", {"q1": "0.25", "q3": "0.75"})
        fences = quartiles.where(F.col("n") >= FEWEST_SCREENED).first()
        if fences:
            known = (F.col("Indicator") == name) & F.col("change").isNotNull()
            flag = F.when(known, iqr_flag(F.col("change"), F.lit(fences.q1), F.lit(fences.q3), k)).otherwise(flag)
    return compared.withColumn("outlier_flag", flag)


def held_back(flagged: DataFrame) -> DataFrame:
    """Revisions whose change lies outside the fences of their indicator."""
    rows = flagged.where(F.col("outlier_flag").isin("High Outlier", "Low Outlier"))
    return rows.select("RevisionID", "CountryCode", "Indicator", "Value", "current_value", (F.col("change") * 100).alias("change_perc"), "outlier_flag")


def passed(flagged: DataFrame) -> DataFrame:
    """The revisions that are not held back, as the feed has them."""
    kept = flagged.where(F.coalesce(F.col("outlier_flag"), F.lit("Normal")) == "Normal")
    return kept.drop("current_value", "change", "outlier_flag")
