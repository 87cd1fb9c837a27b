"""Ranks, positions and top rows.

`global_row_number` gives every row its exact position in a total order without
moving all rows into one partition: Spark's sort range-partitions the rows on the
full sort key (so a heavily repeated value is split across partitions by the tie
breaker), the sorted rows are checkpointed so that every later read sees the same
partitions, and per-partition counts turn into offsets. Only the offsets, one row
per partition, are broadcast.
"""

from __future__ import annotations

from decimal import ROUND_FLOOR, Decimal
from typing import Mapping, Sequence, Tuple, Union

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.numeric import decimal_literal
from marketlens.sources.store import shared_folder

_ROW_BITS = 33  # monotonically_increasing_id keeps the record number in the low 33 bits
#: Ranks of distinct values that are sent to all tasks; a larger table is joined by a shuffle.
BROADCAST_RANKS = 100_000


def global_row_number(
    df: DataFrame,
    order: Sequence[Column],
    row_col: str = "row_num",
    total_col: str | None = "n",
) -> DataFrame:
    """Add the 1-based position of each row under `order`, and the row total.

    `order` must be a total order (end it with a unique key) for positions to be
    deterministic. The input is sorted once and checkpointed to the session's
    checkpoint directory, which cuts the lineage and pins the partitioning.
    """
    spark = df.sparkSession
    shared_folder(spark)
    pinned = df.orderBy(*order).checkpoint(eager=True)
    tagged = pinned.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", F.coalesce(F.sum("_cnt").over(running), F.lit(0)).alias("_off")
    )
    out = tagged.join(F.broadcast(offsets), "_part")
    within = F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), _ROW_BITS)
    out = out.withColumn(row_col, (F.col("_off") + within + F.lit(1)).cast("long"))
    if total_col:
        total = counts.agg(F.coalesce(F.sum("_cnt"), F.lit(0)).cast("long").alias(total_col))
        out = out.crossJoin(F.broadcast(total))
    return out.drop("_part", "_mid", "_off")


def position_at(prob: Union[float, Decimal, str], total: Column) -> Column:
    """floor(prob * total), computed exactly in decimal."""
    return F.floor(decimal_literal(prob) * total).cast("long")


def positional_quantiles(
    ranked: DataFrame,
    value: str,
    probs: dict,
    row_col: str = "row_num",
    total_col: str = "n",
) -> DataFrame:
    """One row with the value at 1-based position floor(p * n) for each named p.

    A position of 0 gives NULL. `ranked` comes from `global_row_number`.
    """
    aggs = [
        F.max(F.when(F.col(row_col) == position_at(p, F.col(total_col)), F.col(value))).alias(name)
        for name, p in probs.items()
    ]
    return ranked.agg(*aggs)


def positional_values(
    df: DataFrame, value: str, probs: dict, buckets: int = 4096, accuracy: int = 10000
) -> DataFrame:
    """One row: `n` and, per named p, the value at 1-based position floor(p * n).

    For an integral column or one of finite doubles, ascending, NULLs left out; a position of 0 gives NULL.
    The result equals `positional_quantiles` over `global_row_number`, but nothing
    is sorted. The first pass takes n, the bounds and a quantile sketch whose rank
    error is at most n / `accuracy`, and reads from it a value range that must
    hold each wanted position. Every later pass counts, per wanted position, the
    rows below its range (once, to check the range; a range that fails the check
    falls back to the full bounds) and the rows per value bucket inside it, and
    narrows the range to the smallest and largest value of the bucket that holds
    the position. A pass is one scan of one column with a range filter, and only
    the histogram, at most `buckets` + 1 rows per position, reaches the driver.
    A value repeated in a third of the rows ends the search as soon as its bucket
    holds nothing else.
    """
    spark = df.sparkSession
    kind = "double" if df.schema[value].dataType.typeName() == "double" else "bigint"
    v = df.select(F.col(value).cast(kind).alias("_v")).where(F.col("_v").isNotNull())
    wanted = {}
    for name, p in probs.items():
        wanted[name] = Decimal(str(p))
    brackets = []
    for p in wanted.values():
        spread = Decimal(3) / accuracy
        brackets += [float(max(Decimal(0), p - spread)), float(min(Decimal(1), p + spread))]
    head = v.agg(
        F.count(F.lit(1)).alias("n"),
        F.min("_v").alias("lo"),
        F.max("_v").alias("hi"),
        F.percentile_approx("_v", brackets or [0.5], accuracy).alias("approx"),
    ).first()
    n = int(head.n)
    search = {}
    for i, (name, p) in enumerate(wanted.items()):
        k = int((p * n).to_integral_value(rounding=ROUND_FLOOR))
        if k >= 1:
            lo, hi = head.approx[2 * i], head.approx[2 * i + 1]
            search[name] = {"k": k, "lo": lo, "hi": hi, "below": None, "min": head.lo, "max": head.hi}
        else:
            search[name] = None
    while True:
        open_ = [s for s in search.values() if s is not None and (s["below"] is None or s["lo"] < s["hi"])]
        if not open_:
            break
        picks, ranges = [], []
        for i, s in enumerate(open_):
            inside = (F.col("_v") >= F.lit(s["lo"])) & (F.col("_v") <= F.lit(s["hi"]))
            bucket = _bucket(s["lo"], s["hi"], buckets)
            pick = F.when(inside, F.struct(F.lit(i).alias("t"), bucket.alias("b")))
            if s["below"] is None:
                pick = pick.when(F.col("_v") < F.lit(s["lo"]), F.struct(F.lit(i).alias("t"), F.lit(-1).alias("b")))
                ranges.append(F.col("_v") <= F.lit(s["hi"]))
            else:
                ranges.append(inside)
            picks.append(pick)
        any_range = ranges[0]
        for r in ranges[1:]:
            any_range = any_range | r
        tagged = v.where(any_range).select(
            F.explode(F.filter(F.array(*picks), lambda x: x.isNotNull())).alias("_p"), "_v"
        )
        hist = (
            tagged.groupBy(F.col("_p.t").alias("t"), F.col("_p.b").alias("b"))
            .agg(F.count(F.lit(1)).alias("c"), F.min("_v").alias("mn"), F.max("_v").alias("mx"))
            .collect()
        )
        for i, s in enumerate(open_):
            rows = sorted((r for r in hist if r.t == i), key=lambda r: r.b)
            if s["below"] is None:
                below = sum(r.c for r in rows if r.b < 0)
                rows = [r for r in rows if r.b >= 0]
                if not below < s["k"] <= below + sum(r.c for r in rows):
                    s.update(lo=s["min"], hi=s["max"], below=0)
                    continue
                s["below"] = below
            for row in rows:
                if s["below"] + row.c >= s["k"]:
                    s["lo"], s["hi"] = row.mn, row.mx
                    break
                s["below"] += row.c
    names = list(probs)
    schema = ", ".join(["n bigint"] + [f"`{name}` {kind}" for name in names])
    row = [n] + [search[name]["lo"] if search[name] is not None else None for name in names]
    return spark.createDataFrame([row], schema)


def _bucket(lo: Union[int, float], hi: Union[int, float], buckets: int) -> Column:
    """The bucket of `_v` between `lo` and `hi`; never falls as the value rises, and tells the two ends apart."""
    if isinstance(lo, float):
        return F.floor((F.col("_v") - F.lit(lo)) / F.lit(hi - lo if hi > lo else 1.0) * F.lit(buckets)).cast("int")
    width = -(-(hi - lo + 1) // buckets)
    return F.expr(f"cast((cast(_v as decimal(20,0)) - ({lo})) div {width} as int)")


def iqr_flag(value: Column, q1: Column, q3: Column, k: Union[float, str] = 1.5) -> Column:
    """'High Outlier' above q3 + k*iqr, 'Low Outlier' below q1 - k*iqr, else 'Normal'."""
    iqr = q3 - q1
    kk = decimal_literal(k)
    return (
        F.when(value > q3 + kk * iqr, F.lit("High Outlier"))
        .when(value < q1 - kk * iqr, F.lit("Low Outlier"))
        .otherwise(F.lit("Normal"))
    )


def rank_tier(
    row: Column,
    total: Column,
    labels: Sequence[str] = ("Bottom", "Middle", "Top"),
    low: Union[float, str] = 0.1,
    high: Union[float, str] = 0.9,
) -> Column:
    """Top label above position high*n, bottom label at or below low*n, else middle."""
    bottom, middle, top = labels
    return (
        F.when(row > decimal_literal(high) * total, F.lit(top))
        .when(row <= decimal_literal(low) * total, F.lit(bottom))
        .otherwise(F.lit(middle))
    )


def iqr_outliers(
    df: DataFrame, value: str, key: Sequence[str], k: Union[float, str] = 1.5, out: str = "outlier_flag"
) -> DataFrame:
    """Every row of `df` with its IQR flag against the quartiles of `value`.

    Quartiles are the values at positions floor(0.25 n) and floor(0.75 n) of the
    non-NULL values ordered by (value, key); a NULL value gets a NULL flag. An
    integral column is searched with `positional_values`, any other is ranked
    with `global_row_number`.
    """
    present = df.where(F.col(value).isNotNull())
    if df.schema[value].dataType.typeName() in ("byte", "short", "integer", "long"):
        quart = positional_values(present, value, {"q1": "0.25", "q3": "0.75"}).select("q1", "q3")
    else:
        ranked = global_row_number(present.select(value, *key), [F.asc(value), *[F.asc(c) for c in key]])
        quart = positional_quantiles(ranked, value, {"q1": "0.25", "q3": "0.75"})
    flag = F.when(F.col(value).isNotNull(), iqr_flag(F.col(value), F.col("_q1"), F.col("_q3"), k))
    stats = quart.select(F.col("q1").alias("_q1"), F.col("q3").alias("_q3"))
    return df.crossJoin(F.broadcast(stats)).select(*[F.col(f"`{c}`") for c in df.columns], flag.alias(out))


def rank_tiers(
    df: DataFrame,
    value: str,
    key: Sequence[str],
    labels: Sequence[str] = ("Bottom", "Middle", "Top"),
    low: Union[float, str] = 0.1,
    high: Union[float, str] = 0.9,
    out: str = "tier",
) -> DataFrame:
    """Rows with a non-NULL `value`, their position by (value, key) and their tier.

    The tier is the top label above position high * n, the bottom label at or below
    low * n, else the middle one (`rank_tier`).
    """
    present = df.where(F.col(value).isNotNull())
    ranked = global_row_number(present, [F.asc(value), *[F.asc(c) for c in key]])
    return ranked.withColumn(out, rank_tier(F.col("row_num"), F.col("n"), labels, low, high))


def top_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    k: int = 1,
    keep_ties: bool = True,
    rank_col: str | None = None,
) -> DataFrame:
    """The best `k` rows of each group; with `keep_ties`, every row tied with them.

    The rank filter is written directly on the window, which Spark turns into a
    group limit applied before and after the shuffle, so a large group is cut down
    on the map side.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    fn = F.rank() if keep_ties else F.row_number()
    name = rank_col or "_rank"
    out = df.withColumn(name, fn.over(w)).where(F.col(name) <= k)
    return out if rank_col else out.drop(name)


def exclusive_prefix(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    value: str,
    how: str = "sum",
    out: str = "prefix",
) -> DataFrame:
    """Add, per row, the sum or maximum of `value` over the earlier rows of its group.

    See `exclusive_prefixes`, which adds several at once.
    """
    return exclusive_prefixes(df, group, order, {out: (how, value)})


def exclusive_prefixes(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], prefixes: Mapping[str, Tuple[str, str]]
) -> DataFrame:
    """Add, per row, sums or maxima over the earlier rows of its group.

    `prefixes` maps each new column to ("sum" or "max", column). Rows must be unique on
    (group, order). A group may be as large as the whole table: rows are range-sorted on
    (group, order) and checkpointed, so a large group is spread over many partitions; the
    prefix inside each partition is a window over one partition's rows, and the totals of
    earlier partitions are carried over from a table with one row per (partition, group).
    """
    if any(how not in ("sum", "max") for how, _ in prefixes.values()):
        raise ValueError("how must be 'sum' or 'max'")
    total = {out: (F.sum if how == "sum" else F.max) for out, (how, _) in prefixes.items()}
    shared_folder(df.sparkSession)
    keys = [F.asc_nulls_first(g) for g in group]
    pinned = df.orderBy(*keys, *order).checkpoint(eager=True)
    tagged = pinned.withColumn("_part", F.spark_partition_id())
    inside = Window.partitionBy("_part", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = tagged.withColumns({f"_in_{out}": total[out](value).over(inside) for out, (_, value) in prefixes.items()})
    totals = tagged.groupBy("_part", *group).agg(*[total[out](value).alias(f"_tot_{out}") for out, (_, value) in prefixes.items()])
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(
        F.col("_part").alias("_cpart"),
        *[F.col(g).alias(f"_k{i}") for i, g in enumerate(group)],
        *[total[out](f"_tot_{out}").over(earlier).alias(f"_before_{out}") for out in prefixes],
    )
    cond = [F.col("_part") == F.col("_cpart")] + [F.col(g).eqNullSafe(F.col(f"_k{i}")) for i, g in enumerate(group)]
    combined = []
    for out, (how, _) in prefixes.items():
        before, here = F.col(f"_before_{out}"), F.col(f"_in_{out}")
        added = F.coalesce(before, F.lit(0)) + F.coalesce(here, F.lit(0)) if how == "sum" else F.greatest(before, here)
        combined.append(added.alias(out))
    return rows.join(carried, cond, "inner").select(*df.columns, *combined)


def rank_within_groups(df: DataFrame, group: Sequence[str], value: str, out: str = "ranking", together: int = 0) -> DataFrame:
    """rank() of `value` descending within `group`, NULLs last, for groups of any size.

    Groups of up to `together` rows are ranked by a window. That deals the rows out by
    `group`, so it suits many groups and a later join on `group`, which need not move the
    rows again. Larger groups are ranked by counts (`_rank_by_counts`), without bringing
    their rows together; where there are none, adaptive execution leaves that part out. The
    list of them has at most one row for `together` rows of `df`, so it is broadcast.
    """
    if not together:
        return _rank_by_counts(df, group, value, out)
    shared_folder(df.sparkSession)
    keys = [f"_g{i}" for i in range(len(group))]
    sizes = df.groupBy(*[F.col(g).alias(k) for g, k in zip(group, keys)]).agg(F.count(F.lit(1)).alias("_rows"))
    large = F.broadcast(sizes.where(F.col("_rows") > together).select(*keys).checkpoint())
    same = [F.col(g).eqNullSafe(F.col(k)) for g, k in zip(group, keys)]
    best_first = Window.partitionBy(*group).orderBy(F.desc_nulls_last(value))
    ranked = df.join(large, same, "left_anti").withColumn(out, F.rank().over(best_first))
    return ranked.unionByName(_rank_by_counts(df.join(large, same, "left_semi"), group, value, out))


def _rank_by_counts(df: DataFrame, group: Sequence[str], value: str, out: str) -> DataFrame:
    """`rank_within_groups` for groups that may be too large for one task.

    A row's rank is one plus the rows of its group with a larger value: rows are
    counted per (group, value), the counts are summed over larger values with
    `exclusive_prefix`, and the ranks are joined back on (group, value). Up to
    `BROADCAST_RANKS` of them are broadcast, so that the rows stay where they are.
    """
    counts = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_cnt"))
    prefixed = exclusive_prefix(counts, group, [F.desc_nulls_last(value)], "_cnt", "sum", "_above")
    keys = [f"_g{i}" for i in range(len(group))]
    ranks = prefixed.select(
        *[F.col(g).alias(k) for g, k in zip(group, keys)],
        F.col(value).alias("_v"),
        (F.col("_above") + 1).cast("int").alias(out),
    )
    cond = [F.col(g).eqNullSafe(F.col(k)) for g, k in zip(group, keys)] + [F.col(value).eqNullSafe(F.col("_v"))]
    if prefixed.limit(BROADCAST_RANKS + 1).count() <= BROADCAST_RANKS:
        ranks = F.broadcast(ranks)
    return df.join(ranks, cond, "inner").select(*df.columns, out)
