"""Year-start indicator snapshots against a brute-force recomputation per snapshot."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlens.plans import revisions
from marketlens.sources.world import load_revisions, load_world_tables


def brute_force(rev, country, as_of):
    """latest_values over the valid revisions both reported and loaded by `as_of`."""
    valid = revisions.valid_revisions(rev, country)
    seen = valid.where(
        F.col("ReportedAt").isNotNull()
        & F.col("LoadedAt").isNotNull()
        & (F.greatest("ReportedAt", "LoadedAt") <= F.lit(as_of))
    )
    return {tuple(r) for r in revisions.latest_values(seen).select("CountryCode", "Indicator", "Value", "ReportedAt", "RevisionID").collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_snapshots_match_brute_force(spark, data_dir, folder):
    t = load_world_tables(spark, f"{data_dir}/{folder}")
    rev = load_revisions(spark, f"{data_dir}/{folder}")
    snaps = revisions.indicator_snapshots(rev, t.country).collect()
    assert snaps
    by_year = {}
    for r in snaps:
        by_year.setdefault(r.AsOf, set()).add((r.CountryCode, r.Indicator, r.Value, r.ReportedAt, r.RevisionID))
    years = sorted(by_year)
    assert all(y.month == 1 and y.day == 1 and y.hour == 0 for y in years)
    assert [y.year for y in years] == list(range(years[0].year, years[-1].year + 1))
    for as_of in years + [years[0].replace(year=years[0].year - 1)]:
        assert by_year.get(as_of, set()) == brute_force(rev, t.country, as_of), as_of
    latest = {tuple(r) for r in revisions.latest_indicator_values(rev, t.country)
              .select("CountryCode", "Indicator", "Value", "ReportedAt", "RevisionID").collect()}
    assert by_year[years[-1]] == latest


def test_snapshot_boundaries(spark, data_dir):
    """A revision known exactly at a year start is in that snapshot; a late load waits."""
    country = load_world_tables(spark, f"{data_dir}/sf0.001").country
    code = country.where(F.col("Code").isNotNull()).orderBy("Code").first().Code
    ts = lambda *a: dt.datetime(*a)
    # Made-up revisions for the test.
    rows = [
        (1, code, "GNP", Decimal("10.00"), ts(2021, 1, 1), ts(2021, 1, 1), "s"),
        (2, code, "GNP", Decimal("20.00"), ts(2021, 6, 1), ts(2023, 3, 1), "s"),
        (3, code, "GNP", Decimal("30.00"), ts(2022, 2, 1), ts(2022, 2, 1), "s"),
        (4, code, "GNP", None, ts(2022, 3, 1), ts(2022, 3, 1), "s"),
        (5, code, "Population", Decimal("5.00"), ts(2022, 12, 31, 23, 59), ts(2023, 1, 1), "s"),
    ]
    schema = "RevisionID bigint, CountryCode string, Indicator string, Value decimal(18,2), ReportedAt timestamp, LoadedAt timestamp, Source string"
    rev = spark.createDataFrame(rows, schema)
    got = {(r.Indicator, r.AsOf.year): (r.Value, r.RevisionID) for r in revisions.indicator_snapshots(rev, country).collect()}
    assert got == {
        ("GNP", 2021): (Decimal("10.00"), 1),
        ("GNP", 2022): (Decimal("10.00"), 1),
        ("GNP", 2023): (Decimal("30.00"), 3),
        ("GNP", 2024): (Decimal("30.00"), 3),
        ("Population", 2023): (Decimal("5.00"), 5),
        ("Population", 2024): (Decimal("5.00"), 5),
    }


def test_snapshots_do_not_depend_on_session_time_zone(spark, data_dir):
    t = load_world_tables(spark, f"{data_dir}/odd")
    rev = load_revisions(spark, f"{data_dir}/odd")
    zone = spark.conf.get("spark.sql.session.timeZone")
    seen = []
    try:
        for tz in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            snaps = revisions.indicator_snapshots(rev, t.country)
            seen.append({tuple(r) for r in snaps.select("CountryCode", "Indicator", F.col("AsOf").cast("long"), "RevisionID").collect()})
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert seen[0] and seen[0] == seen[1] == seen[2]
