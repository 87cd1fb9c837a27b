"""Min-max normalisation with bounds taken from the same or another table."""

from __future__ import annotations

from typing import Mapping, Optional

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def attach_row(df: DataFrame, row: DataFrame) -> DataFrame:
    """Attach a one-row statistics table to every row of `df`.

    The statistics row is an aggregate without grouping, so its size is one row
    whatever the data; broadcasting it makes the attachment a map-side operation.
    """
    return df.crossJoin(F.broadcast(row))


def minmax_bounds(df: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
    """One row with `<name>_min` and `<name>_max` for each named measure."""
    aggs = []
    for name, col in measures.items():
        aggs.append(F.min(col).alias(f"{name}_min"))
        aggs.append(F.max(col).alias(f"{name}_max"))
    return df.agg(*aggs)


def minmax_normalize(
    df: DataFrame,
    measures: Mapping[str, Column],
    bounds_from: Optional[DataFrame] = None,
    bounds: Optional[DataFrame] = None,
) -> DataFrame:
    """Add `<name>` = (x - min x) / (max x - min x) for each measure, as a double.

    Bounds are computed over `bounds_from` (default `df`) unless a bounds row from
    `minmax_bounds` is given. The result is NULL for a NULL value or a zero range.
    Measures are column expressions over `df`; for `bounds_from` they are evaluated
    on that table, so both must share the input columns.
    """
    if bounds is None:
        bounds = minmax_bounds(bounds_from if bounds_from is not None else df, measures)
    out = attach_row(df, bounds)
    for name, col in measures.items():
        lo, hi = F.col(f"{name}_min").cast("double"), F.col(f"{name}_max").cast("double")
        out = out.withColumn(name, F.try_divide(col.cast("double") - lo, hi - lo))
    drop = [c for name in measures for c in (f"{name}_min", f"{name}_max")]
    return out.drop(*drop)


def log_minmax_normalize(
    df: DataFrame,
    measures: Mapping[str, Column],
    bounds_from: Optional[DataFrame] = None,
) -> DataFrame:
    """Min-max normalisation of natural logs, for skewed positive measures."""
    return minmax_normalize(df, {name: F.ln(col) for name, col in measures.items()}, bounds_from=bounds_from)
