"""Operators against brute-force versions on small rows the tests build."""

from collections import Counter
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlens.functions.numeric import ratio, round_ratio, weighted_score
from marketlens.operators import ranking
from marketlens.operators.ranking import (
    exclusive_prefix,
    global_row_number,
    iqr_outliers,
    positional_quantiles,
    positional_values,
    rank_tiers,
    rank_within_groups,
)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(-5, 5), st.one_of(st.none(), st.integers(0, 3))), min_size=0, max_size=60))
def test_global_row_number_equals_row_number(spark, rows):
    df = spark.createDataFrame([(i, v, g) for i, (v, g) in enumerate(rows)], "id long, v long, g long").repartition(3)
    got = {r.id: (r.row_num, r.n) for r in global_row_number(df, [F.asc("v"), F.asc("id")]).collect()}
    want = sorted(range(len(rows)), key=lambda i: (rows[i][0], i))
    assert got == {i: (pos + 1, len(rows)) for pos, i in enumerate(want)}


def test_global_row_number_with_one_hot_value(spark):
    # a third of the rows share one value
    rows = [(i, 7 if i % 3 == 0 else i) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, v long")
    got = [r.id for r in global_row_number(df, [F.asc("v"), F.asc("id")]).orderBy("row_num").collect()]
    assert got == [i for i, _ in sorted(rows, key=lambda r: (r[1], r[0]))]


def test_positional_quantiles(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([1, 100, 101, 102, 103, 104, 105, 106, 107, 500])], "id long, x double")
    q = positional_quantiles(global_row_number(df, [F.asc("x"), F.asc("id")]), "x", {"q1": "0.25", "q3": "0.75"}).collect()[0]
    assert (q.q1, q.q3) == (100.0, 105.0)
    small = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0)], "id long, x double")
    assert positional_quantiles(global_row_number(small, [F.asc("x"), F.asc("id")]), "x", {"q1": "0.25"}).collect()[0].q1 is None


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.one_of(st.none(), st.integers(0, 4))), max_size=40))
def test_rank_within_groups_equals_rank(spark, rows):
    df = spark.createDataFrame([(i, g, v) for i, (g, v) in enumerate(rows)], "id long, g string, v long")
    got = {r.id: r.ranking for r in rank_within_groups(df, ["g"], "v").collect()}
    w = Window.partitionBy("g").orderBy(F.desc_nulls_last("v"))
    want = {r.id: r.ranking for r in df.withColumn("ranking", F.rank().over(w)).collect()}
    assert got == want


def test_round_ratio_halves_and_signs(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (5, 1000), (-5, 1000), (1, 0), (None, 3), (2, -3)], "a long, b long")
    got = [r.r for r in df.select(round_ratio(F.col("a"), F.col("b"), 2).alias("r")).collect()]
    assert got == [0.13, -0.13, 0.01, -0.01, None, None, -0.67]


def test_weighted_score_exact_half(spark):
    df = spark.createDataFrame([(0.5, 0.5, 0.7)], "a double, b double, c double")
    s = df.select(weighted_score([(F.col("a"), 0.4), (F.col("b"), 0.35), (F.col("c"), 0.25)]).alias("s")).collect()[0].s
    assert s == 0.55  # 0.2 + 0.175 + 0.175 = 0.55 exactly
    half = spark.createDataFrame([(Decimal("0.5"),)], "a decimal(3,2)")
    assert half.select(weighted_score([(F.col("a"), 0.05)], digits=2).alias("s")).collect()[0].s == 0.03


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 9)), max_size=50, unique=True))
def test_exclusive_prefix_equals_brute_force(spark, rows):
    df = spark.createDataFrame([(g, o, o * 7 % 5) for g, o in rows], "g string, o long, x long").repartition(4)
    got_sum = {(r.g, r.o): r.prefix for r in exclusive_prefix(df, ["g"], [F.asc("o")], "x", "sum").collect()}
    got_max = {(r.g, r.o): r.prefix for r in exclusive_prefix(df, ["g"], [F.asc("o")], "x", "max").collect()}
    for g, o in rows:
        earlier = [o2 * 7 % 5 for g2, o2 in rows if g2 == g and o2 < o]
        assert got_sum[(g, o)] == sum(earlier)
        assert got_max[(g, o)] == (max(earlier) if earlier else None)


def test_rank_within_a_group_holding_a_third_of_rows(spark):
    # one group holds a third of the rows, with many ties
    rows = [(i, "hot" if i % 3 == 0 else f"g{i % 50}", (i * 37) % 101) for i in range(6000)]
    df = spark.createDataFrame(rows, "id long, g string, v long")
    got = {r.id: r.ranking for r in rank_within_groups(df, ["g"], "v").collect()}
    w = Window.partitionBy("g").orderBy(F.desc_nulls_last("v"))
    want = {r.id: r.ranking for r in df.withColumn("ranking", F.rank().over(w)).collect()}
    assert got == want


def _value_at(values, p):
    ordered = sorted(v for v in values if v is not None)
    k = int((Decimal(p) * len(ordered)).to_integral_value(rounding="ROUND_FLOOR"))
    return ordered[k - 1] if k >= 1 else None


@settings(max_examples=25, deadline=None)
@given(
    st.lists(st.one_of(st.none(), st.integers(-(2**62), 2**62), st.integers(-3, 3)), max_size=60),
    st.sampled_from([2, 3, 16]),
    st.sampled_from([1, 100, 10000]),
)
def test_positional_values_equal_sorted_positions(spark, values, buckets, accuracy):
    df = spark.createDataFrame([(v,) for v in values], "v long").repartition(3)
    probs = {"q1": "0.25", "med": "0.5", "q3": "0.75", "top": "1"}
    got = positional_values(df, "v", probs, buckets=buckets, accuracy=accuracy).collect()[0]
    assert got.n == sum(v is not None for v in values)
    for name, p in probs.items():
        assert got[name] == _value_at(values, p), name


def test_positional_values_with_one_hot_value(spark):
    # a third of the rows share one value
    values = [7 if i % 3 == 0 else i * 1000 for i in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    got = positional_values(df, "v", {"q1": "0.25", "q3": "0.75"}, buckets=8).collect()[0]
    assert (got.q1, got.q3) == (_value_at(values, "0.25"), _value_at(values, "0.75"))


def _flag(v, q1, q3, k=Decimal("1.5")):
    if v is None:
        return None
    iqr = q3 - q1
    return "High Outlier" if v > q3 + k * iqr else "Low Outlier" if v < q1 - k * iqr else "Normal"


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-50, 50)), max_size=40), st.booleans())
def test_iqr_outliers_brute_force(spark, values, as_double):
    kind = "double" if as_double else "long"
    rows = [(i, None if v is None else (float(v) if as_double else v)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, f"id long, v {kind}").repartition(2)
    got = {r.id: r.outlier_flag for r in iqr_outliers(df, "v", ["id"]).collect()}
    q1, q3 = _value_at(values, "0.25"), _value_at(values, "0.75")
    want = {}
    for i, v in enumerate(values):
        if v is None:
            want[i] = None
        elif q1 is None or q3 is None:
            want[i] = "Normal"
        else:
            want[i] = _flag(Decimal(v), Decimal(q1), Decimal(q3))
    assert got == want


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(0, 5)), max_size=40))
def test_rank_tiers_brute_force(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v long").repartition(2)
    got = {r.id: (r.row_num, r.tier) for r in rank_tiers(df, "v", ["id"]).collect()}
    order = sorted((v, i) for i, v in enumerate(values) if v is not None)
    n = len(order)
    want = {}
    for pos, (_, i) in enumerate(order, start=1):
        want[i] = (pos, "Top" if pos > Decimal("0.9") * n else "Bottom" if pos <= Decimal("0.1") * n else "Middle")
    assert got == want


def test_ratio_of_any_size_is_rounded_once(spark):
    rows = [("123456789012345678901", "8"), ("-5", "8"), ("1", "0"), ("1005", "1000")]
    df = spark.createDataFrame(rows, "a string, b string").select(round_ratio(F.col("a").cast("decimal(38,0)"), F.col("b").cast("decimal(38,0)"), 2).alias("r"))
    assert [r.r for r in df.collect()] == [15432098626543209862.63, -0.63, None, 1.01]


def test_ratio_of_decimals(spark):
    df = spark.createDataFrame([("1.25", "0.50"), ("-0.01", "0.80"), ("1.00", "0.00"), (None, "1.00")], "a string, b string")
    a, b = F.col("a").cast("decimal(18,2)"), F.col("b").cast("decimal(18,2)")
    assert [r.r for r in df.select(ratio(a, b, 100, digits=0, places=2).alias("r")).collect()] == [250.0, -1.0, None, None]


def test_ranks_too_many_to_broadcast(spark, monkeypatch):
    df = spark.range(60).selectExpr("id", "id % 2 AS g", "id div 4 AS v")
    few = sorted(map(tuple, rank_within_groups(df, ["g"], "v").collect()))
    monkeypatch.setattr(ranking, "BROADCAST_RANKS", 3)
    assert sorted(map(tuple, rank_within_groups(df, ["g"], "v").collect())) == few
    assert sorted(map(tuple, rank_within_groups(df, ["g"], "v", together=20).collect())) == few


@pytest.mark.parametrize("together", [0, 40, 1000])
def test_groups_of_all_sizes_are_ranked_alike(spark, together):
    """NULL groups and values, ties, and rows that appear twice."""
    rows = [(i // 2, [None, "a", "b", "c"][min(i % 7, 3)], None if i % 5 == 0 else i * 37 % 11) for i in range(100)] * 2
    df = spark.createDataFrame(rows, "id long, g string, v long")
    key = lambda v: -1 if v is None else v
    want = [(i, g, v, 1 + sum(g2 == g and key(v2) > key(v) for _, g2, v2 in rows)) for i, g, v in rows]
    assert Counter(map(tuple, rank_within_groups(df, ["g"], "v", together=together).collect())) == Counter(want)
    assert rank_within_groups(df.limit(0), ["g"], "v", together=together).collect() == []


def test_ranked_rows_stay_where_they_are_for_a_join_on_their_group(spark):
    df = spark.range(60).selectExpr("id", "id % 2 AS g", "id div 4 AS v")
    names = spark.range(2).selectExpr("id AS g", "'name' AS name").hint("merge")
    joined = rank_within_groups(df, ["g"], "v", together=1000).join(names, "g")
    assert len(joined.collect()) == 60
    final = joined._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("Exchange hashpartitioning") == 2
