"""Row rules, cross-table checks and their counts.

Three rule sets exist on purpose: the basic row rules, the stricter market rules
counted by `invalid_country_count`, and the market filter itself. The join counts
reproduce the historical orphan checks, which count a left join and so can never
find an orphan; `referential_integrity` is the real check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.groups import rule_violations
from marketlens.plans.markets import is_market
from marketlens.sources.world import WorldTables


def _count(df: DataFrame, name: str = "n") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def country_row_rules() -> list[Column]:
    nulls = [F.col(c).isNull() for c in ("Name", "Code", "Population", "SurfaceArea", "LifeExpectancy", "GNP")]
    return nulls + [F.col("Population") < 0, F.col("SurfaceArea") <= 0]


def country_market_rules() -> list[Column]:
    nulls = [F.col(c).isNull() for c in ("Name", "Code", "Population", "SurfaceArea", "LifeExpectancy", "GNP")]
    return nulls + [F.col("Population") <= 0, F.col("SurfaceArea") <= 0, F.col("GNP") <= 0]


def city_row_rules() -> list[Column]:
    return [F.col("Name").isNull(), F.col("ID").isNull(), F.col("Population").isNull(), F.col("Population") < 0]


def language_rules_as_written() -> list[Column]:
    # The range test asks for a value below 0 and at least 100 at once.
    pct = F.col("Percentage")
    return [F.col("CountryCode").isNull(), F.col("Language").isNull(), (pct < 0) & (pct >= 100)]


def language_rules() -> list[Column]:
    pct = F.col("Percentage")
    return [F.col("CountryCode").isNull(), F.col("Language").isNull(), pct < 0, pct > 100]


def invalid_countries(t: WorldTables) -> DataFrame:
    """Country rows breaking the basic row rules; all columns."""
    return rule_violations(t.country, country_row_rules())


def invalid_country_count(t: WorldTables) -> DataFrame:
    """Number of country rows failing the stricter market rules."""
    return _count(rule_violations(t.country, country_market_rules()))


def invalid_cities(t: WorldTables) -> DataFrame:
    """City rows with a missing name, id or population, or a negative population."""
    return rule_violations(t.city, city_row_rules())


def invalid_languages(t: WorldTables) -> DataFrame:
    """Language rows missing a code or a language, by the historical rule."""
    return rule_violations(t.countrylanguage, language_rules_as_written())


def invalid_languages_corrected(t: WorldTables) -> DataFrame:
    """Language rows missing a code or language, or with a share outside 0 to 100."""
    return rule_violations(t.countrylanguage, language_rules())


def countries_without_capital(t: WorldTables) -> DataFrame:
    """Country rows whose Capital is NULL."""
    return t.country.where(F.col("Capital").isNull())


def cities_without_country(t: WorldTables) -> DataFrame:
    """City rows whose CountryCode is NULL."""
    return t.city.where(F.col("CountryCode").isNull())


def market_base_count(t: WorldTables) -> DataFrame:
    """Number of markets."""
    return _count(t.country.where(is_market(F.col("Population"), F.col("GNP"), F.col("LifeExpectancy"))))


def _left_join_rows(left: DataFrame, left_key: str, right: DataFrame, right_key: str) -> DataFrame:
    """Rows of `left LEFT JOIN right ON left_key = right_key`, counted from key counts.

    Both sides are first reduced to one row per key, so the count never shuffles
    the joined rows and a heavily repeated key costs one row.
    """
    lk = left.groupBy(F.col(left_key).alias("_k")).agg(F.count(F.lit(1)).alias("_l"))
    rk = right.where(F.col(right_key).isNotNull()).groupBy(F.col(right_key).alias("_k")).agg(
        F.count(F.lit(1)).alias("_r")
    )
    joined = lk.join(rk, "_k", "left")
    return joined.agg(F.coalesce(F.sum(F.col("_l") * F.coalesce(F.col("_r"), F.lit(1))), F.lit(0)).cast("long").alias("n"))


def language_country_join_count(t: WorldTables) -> DataFrame:
    """Rows of language rows left-joined to countries on code (the historical check)."""
    return _left_join_rows(t.countrylanguage, "CountryCode", t.country, "Code")


def country_language_join_count(t: WorldTables) -> DataFrame:
    """Distinct country codes after a left join of countries to languages.

    A left join keeps every country row and adds no code, so this is the number of
    distinct non-NULL country codes; it is computed as that directly.
    """
    return t.country.agg(F.count_distinct("Code").cast("long").alias("n"))


def country_capital_join_count(t: WorldTables) -> DataFrame:
    """Rows of countries left-joined to cities on Capital = ID (the historical check)."""
    return _left_join_rows(t.country, "Capital", t.city, "ID")


def orphan_languages(t: WorldTables) -> DataFrame:
    """Language rows with a non-NULL code that equals no country code."""
    codes = t.country.select(F.col("Code").alias("_code"))
    lang = t.countrylanguage.where(F.col("CountryCode").isNotNull())
    return lang.join(codes, F.col("CountryCode") == F.col("_code"), "left_anti")


def countries_without_language(t: WorldTables) -> DataFrame:
    """Country rows whose code equals no language row's code."""
    codes = t.countrylanguage.select(F.col("CountryCode").alias("_code")).where(F.col("_code").isNotNull())
    return t.country.join(codes, F.col("Code") == F.col("_code"), "left_anti")


def dangling_capitals(t: WorldTables) -> DataFrame:
    """Country rows with a non-NULL Capital that equals no city ID."""
    ids = (t.city if t.capitals is None else t.capitals).select(F.col("ID").alias("_id"))
    return t.country.where(F.col("Capital").isNotNull()).join(ids, F.col("Capital") == F.col("_id"), "left_anti")


def cities_with_unknown_country(t: WorldTables) -> DataFrame:
    """City rows with a non-NULL code that equals no country code."""
    codes = t.country.select(F.col("Code").alias("_code"))
    return t.city.where(F.col("CountryCode").isNotNull()).join(codes, F.col("CountryCode") == F.col("_code"), "left_anti")


def _checks(parts: list[tuple[str, DataFrame]]) -> DataFrame:
    out = None
    for name, df in parts:
        row = df.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(name).alias("check_name"), "violations")
        out = row if out is None else out.unionByName(row)
    return out


def referential_integrity(t: WorldTables) -> DataFrame:
    """Real orphan counts between the three tables, one row per check."""
    return _checks(
        [
            ("language_without_country", orphan_languages(t)),
            ("country_without_language", countries_without_language(t)),
            ("capital_without_city", dangling_capitals(t)),
            ("city_without_country", cities_with_unknown_country(t)),
        ]
    )


def language_percentage_totals(t: WorldTables) -> DataFrame:
    """Sum of language shares per country; NULL without (non-NULL) shares."""
    totals = t.countrylanguage.groupBy(F.col("CountryCode").alias("_code")).agg(F.sum("Percentage").alias("perc"))
    joined = t.country.join(totals, F.col("Code") == F.col("_code"), "left")
    return joined.select("Code", "Name", "perc").orderBy(F.asc_nulls_first("perc"), F.asc("Code"))


def table_counts(t: WorldTables) -> DataFrame:
    """Row counts of the three tables in one row."""
    return (
        _count(t.country, "country_count")
        .crossJoin(_count(t.city, "city_count"))
        .crossJoin(_count(t.countrylanguage, "lang_count"))
    )


def validation_checks(t: WorldTables) -> list[tuple[str, DataFrame]]:
    """Every validation check with the rows it rejects."""
    return [
        ("invalid_countries", invalid_countries(t)),
        ("invalid_country_count", rule_violations(t.country, country_market_rules())),
        ("invalid_cities", invalid_cities(t)),
        ("invalid_languages", invalid_languages_corrected(t)),
        ("countries_without_capital", countries_without_capital(t)),
        ("cities_without_country", cities_without_country(t)),
        ("orphan_languages", orphan_languages(t)),
        ("countries_without_language", countries_without_language(t)),
        ("dangling_capitals", dangling_capitals(t)),
    ]


def preview(df: DataFrame, key: list[str], n: int = 10, table_name: str | None = None) -> DataFrame:
    """The first n rows in key order (NULLs first), each as a JSON string.

    Rows with equal keys are ordered by their JSON text, so the preview is the same
    on every run. The first n keys are found from the key columns alone; only rows
    with one of these keys are read whole and turned into JSON.
    """
    keys = [F.col(f"`{k}`") for k in key]
    wanted = df.select(*[k.alias(f"_k{i}") for i, k in enumerate(keys)]).orderBy(*[F.asc_nulls_first(f"_k{i}") for i in range(len(key))]).limit(n)
    rows = df.join(F.broadcast(wanted), [k.eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)], "left_semi")
    payload = F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]), {"ignoreNullFields": "false"})
    order = [F.asc_nulls_first(f"`{k}`") for k in key] + [F.asc("row_json")]
    first = rows.select(*keys, payload.alias("row_json")).orderBy(*order).limit(n)
    return first.select(
        F.lit(table_name).alias("table_name"),
        F.row_number().over(Window.orderBy(*order)).alias("row_position"),
        "row_json",
    )


def preview_tables(t: WorldTables, n: int = 10) -> DataFrame:
    """First n rows of each table in key order, one result with a table column."""
    return (
        preview(t.country, ["Code"], n, "country")
        .unionByName(preview(t.city, ["ID"], n, "city"))
        .unionByName(preview(t.countrylanguage, ["CountryCode", "Language", "IsOfficial", "Percentage"], n, "countrylanguage"))
    )
