"""Rule filters, label counts, diversity counts and mean-relative segments."""

from __future__ import annotations

from functools import reduce
from typing import Mapping, Optional, Sequence, Tuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numeric import classify, round_ratio
from marketlens.operators.normalize import attach_row


def rule_violations(df: DataFrame, rules: Sequence[Column]) -> DataFrame:
    """Rows that break at least one rule (a rule is true for an offending row)."""
    return df.where(reduce(lambda a, b: a | b, rules))


def first_failed_rule(rules: Mapping[str, Column]) -> Column:
    """Name of the first rule (in order) that a row breaks, or NULL."""
    out = None
    for name, cond in rules.items():
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def label_distribution(
    df: DataFrame,
    label: str,
    total_from: Optional[DataFrame] = None,
    digits: int = 2,
) -> DataFrame:
    """Count and percentage of rows per label.

    The percentage divides by the row count of `total_from` (default `df`), so it
    can total under 100 when `df` is a subset. Labels with no rows are absent.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("count"))
    base = total_from if total_from is not None else df
    total = base.agg(F.count(F.lit(1)).alias("_total"))
    return attach_row(counts, total).select(
        label,
        "count",
        round_ratio(F.col("count") * F.lit(100), F.col("_total"), digits).alias("percentage"),
    )


def diversity_counts(
    df: DataFrame,
    key: Sequence[str],
    item: str,
    flags: Optional[Mapping[str, Column]] = None,
    distinct_name: str = "distinct_items",
) -> DataFrame:
    """Distinct non-NULL items and flagged-row counts per key."""
    aggs = [F.count_distinct(F.col(item)).alias(distinct_name)]
    for name, cond in (flags or {}).items():
        aggs.append(F.count_if(cond).alias(name))
    return df.groupBy(*key).agg(*aggs)


def segment_by_mean(
    df: DataFrame,
    measures: Sequence[str],
    rules: Sequence[Tuple[Column, str]],
    default: str,
    out: str = "segment",
) -> DataFrame:
    """Label rows by the first matching rule over measures and their means.

    The means of `measures` over `df` are attached as `<measure>_mean`, so rule
    conditions can compare a column with its mean plus a margin.
    """
    means = df.agg(*[F.avg(m).alias(f"{m}_mean") for m in measures])
    labelled = attach_row(df, means).withColumn(out, classify(rules, default))
    return labelled.drop(*[f"{m}_mean" for m in measures])
