"""The indicator revision feed: quarantine, de-duplication, current values, upsert.

A revision reports one figure for one country. Rows arrive in load order, which is
not report order; the current value of an indicator is the most recently reported
valid revision, so a late row that is older than the current value never replaces
it. Copies of a revision differ at most in their load time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.groups import first_failed_rule
from marketlens.operators.ranking import exclusive_prefix
from marketlens.sources.store import shared_folder

# The indicators a revision may carry; each names a country column.
INDICATORS = ("Population", "GNP", "LifeExpectancy", "SurfaceArea")
REVISION_ORDER = ["RevisionID", "CountryCode", "Indicator", "Value", "ReportedAt", "LoadedAt", "Source"]


def _with_known_country(rev: DataFrame, country: DataFrame) -> DataFrame:
    codes = country.select(F.col("Code").alias("_code")).distinct().withColumn("_known", F.lit(True))
    return rev.join(codes, F.col("CountryCode") == F.col("_code"), "left").drop("_code")


def revision_rules(strict: bool = False) -> dict[str, Column]:
    """Rules a revision must pass, in the order they are reported.

    With `strict`, a revision must also fit the column it updates: a whole number
    of inhabitants, and a life expectancy that fits decimal(4,1) once rounded.
    """
    ind, value = F.col("Indicator"), F.col("Value")
    rules = {
        "unknown_country": F.col("_known").isNull(),
        "unknown_indicator": ~F.coalesce(ind.isin(*INDICATORS), F.lit(False)),
        "missing_value": value.isNull(),
        "negative_value": value < 0,
    }
    if strict:
        rules["fractional_population"] = (ind == "Population") & (value != F.floor(value))
        rules["life_expectancy_out_of_range"] = (ind == "LifeExpectancy") & (F.round(value, 1) >= 1000)
    return rules


def classified_revisions(rev: DataFrame, country: DataFrame, strict: bool = False) -> DataFrame:
    """Every revision row with `reason`, the first rule it breaks, or NULL if valid."""
    rows = _with_known_country(rev, country)
    return rows.withColumn("reason", first_failed_rule(revision_rules(strict))).drop("_known")


def invalid_indicator_revisions(rev: DataFrame, country: DataFrame, strict: bool = False) -> DataFrame:
    """Revision rows that cannot be applied, as they occur, with the reason."""
    rows = classified_revisions(rev, country, strict).where(F.col("reason").isNotNull())
    return rows.select(*rev.columns, "reason")


def valid_revisions(rev: DataFrame, country: DataFrame, strict: bool = False) -> DataFrame:
    return classified_revisions(rev, country, strict).where(F.col("reason").isNull()).drop("reason")


def dedupe_indicator_revisions(rev: DataFrame) -> DataFrame:
    """One row per RevisionID: the copy loaded first.

    The earliest copy is the minimum of (LoadedAt, other columns), an aggregate that
    combines on the map side however many copies a revision has.
    """
    others = [c for c in rev.columns if c not in ("RevisionID", "LoadedAt")]
    first = F.min(F.struct(F.col("LoadedAt"), *[F.col(c) for c in others])).alias("_first")
    picked = rev.groupBy("RevisionID").agg(first)
    return picked.select("RevisionID", *[F.col(f"_first.{c}").alias(c) for c in rev.columns if c != "RevisionID"]).select(*rev.columns)


def latest_values(valid: DataFrame) -> DataFrame:
    """Per (CountryCode, Indicator), the revision reported last, ties by larger id."""
    best = F.max(F.struct("ReportedAt", "RevisionID", "Value")).alias("_best")
    g = valid.groupBy("CountryCode", "Indicator").agg(best)
    return g.select(
        "CountryCode",
        "Indicator",
        F.col("_best.Value").alias("Value"),
        F.col("_best.ReportedAt").alias("ReportedAt"),
        F.col("_best.RevisionID").alias("RevisionID"),
    )


def _without_bad_figures(rev: DataFrame, strict: bool = False) -> DataFrame:
    """Revisions that break no rule about themselves; their country may still be unknown."""
    rules = {name: broken for name, broken in revision_rules(strict).items() if name != "unknown_country"}
    return rev.where(first_failed_rule(rules).isNull())


def _of_known_countries(rows: DataFrame, country: DataFrame) -> DataFrame:
    return rows.join(country.select(F.col("Code").alias("CountryCode")), "CountryCode", "left_semi")


def latest_indicator_values(rev: DataFrame, country: DataFrame, strict: bool = False) -> DataFrame:
    """Current value of each indicator of each country, whatever the arrival order.

    Revisions are reduced to one per figure, already on the map side, before their
    countries are looked up, so a country with many revisions burdens no single task.
    """
    return _of_known_countries(latest_values(_without_bad_figures(rev, strict)), country)


def apply_revisions(country: DataFrame, latest: DataFrame) -> DataFrame:
    """Country rows with each indicator replaced by its current revised value.

    `latest` holds one row per (CountryCode, Indicator) of strictly valid revisions.
    No country row is added or removed, and applying the same revisions twice gives
    the same table.
    """
    pick = lambda name: F.max(F.when(F.col("Indicator") == name, F.col("Value"))).alias(f"_new_{name}")
    wide = latest.groupBy(F.col("CountryCode").alias("_rc")).agg(*[pick(n) for n in INDICATORS])
    joined = country.join(wide, F.col("Code") == F.col("_rc"), "left")
    new = {
        "Population": F.col("_new_Population").cast("bigint"),
        "LifeExpectancy": F.round(F.col("_new_LifeExpectancy"), 1).cast("decimal(4,1)"),
        "GNP": F.col("_new_GNP").cast("decimal(18,2)"),
        "SurfaceArea": F.col("_new_SurfaceArea").cast("decimal(18,2)"),
    }
    cols = [
        F.coalesce(new[c], F.col(c)).alias(c) if c in new else F.col(f"`{c}`") for c in country.columns
    ]
    return joined.select(*cols)


def refreshed_country(rev: DataFrame, country: DataFrame) -> DataFrame:
    """The country table with the latest strictly valid revisions applied."""
    return apply_revisions(country, latest_indicator_values(rev, country, strict=True))


def out_of_order_revisions(rev: DataFrame) -> DataFrame:
    """Revisions loaded after a revision of the same figure that was reported later.

    For each revision, the best (latest reported, then larger id) revision loaded
    strictly earlier in its (CountryCode, Indicator) group is a running maximum over
    load times. Revisions are first reduced to the best one per load time, so the
    running maximum is exclusive of ties, and it is computed with
    `exclusive_prefix`, which stays balanced when one group holds most revisions.
    """
    d = dedupe_indicator_revisions(rev)
    group = ["CountryCode", "Indicator"]
    per_load = d.groupBy(*group, "LoadedAt").agg(F.max(F.struct("ReportedAt", "RevisionID")).alias("_at"))
    best = exclusive_prefix(per_load, group, [F.asc("LoadedAt")], "_at", "max", "_b").select(
        F.col("CountryCode").alias("_c"), F.col("Indicator").alias("_i"), F.col("LoadedAt").alias("_l"), "_b"
    )
    cond = [
        F.col("CountryCode").eqNullSafe(F.col("_c")),
        F.col("Indicator").eqNullSafe(F.col("_i")),
        F.col("LoadedAt") == F.col("_l"),
    ]
    rows = d.join(best, cond, "inner")
    late = rows.where(F.col("_b.ReportedAt") > F.col("ReportedAt"))
    return late.select(
        "RevisionID", "CountryCode", "Indicator", "ReportedAt", "LoadedAt", F.col("_b.RevisionID").alias("newer_revision_id")
    )


def indicator_snapshots(rev: DataFrame, country: DataFrame) -> DataFrame:
    """Value of each indicator of each country at the start of every year, as then known.

    A snapshot at instant `AsOf` (1 January, 00:00 UTC) sees the valid revisions
    that were both reported and loaded by then, and keeps the one reported last
    (ties by larger id), as `latest_indicator_values` does for today. Snapshots run
    up to the first year start after the latest revision; a figure appears from the
    first snapshot that knows it.

    Each revision falls into the first snapshot at or after the later of its report
    and load times. The best revision per (country, indicator, snapshot) is an
    aggregate that combines on the map side; it is checkpointed, so the feed is
    scanned once. A running maximum over each figure's snapshots then carries the
    value forward and fills the years without revisions. A window partition holds
    one row per snapshot year of one figure, however many revisions it has.
    """
    spark = rev.sparkSession
    shared_folder(spark)
    valid = _without_bad_figures(rev).where(F.col("ReportedAt").isNotNull() & F.col("LoadedAt").isNotNull())
    known = F.to_utc_timestamp(F.greatest("ReportedAt", "LoadedAt"), F.current_timezone())
    start_year = F.year(known) + F.when(known == F.date_trunc("year", known), 0).otherwise(1)
    best = F.max(F.struct("ReportedAt", "RevisionID", "Value")).alias("_best")
    per_year = valid.groupBy("CountryCode", "Indicator", start_year.alias("_year")).agg(best)
    per_year = _of_known_countries(per_year, country).checkpoint(eager=True)
    last = per_year.agg(F.max("_year").alias("_last"))
    figure = Window.partitionBy("CountryCode", "Indicator").orderBy("_year")
    carried = per_year.select(
        "CountryCode",
        "Indicator",
        "_year",
        F.max("_best").over(figure.rowsBetween(Window.unboundedPreceding, 0)).alias("_best"),
        (F.lead("_year").over(figure) - 1).alias("_until"),
    )
    spans = carried.crossJoin(F.broadcast(last)).select(
        "CountryCode",
        "Indicator",
        F.explode(F.sequence("_year", F.coalesce("_until", "_last"))).alias("_year"),
        "_best",
    )
    return spans.select(
        "CountryCode",
        "Indicator",
        F.make_timestamp(F.col("_year"), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")).alias("AsOf"),
        F.col("_best.Value").alias("Value"),
        F.col("_best.ReportedAt").alias("ReportedAt"),
        F.col("_best.RevisionID").alias("RevisionID"),
    )
