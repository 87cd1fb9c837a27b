"""Joins with a side that is usually small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def small_side(rows: DataFrame, most: int = 500_000) -> DataFrame:
    """`rows`, computed once, and marked for broadcast only if they number at most `most`.

    Meant for rows of a few dozen bytes. More rows are joined by a shuffle, with the same result.
    """
    rows = rows.checkpoint()
    return F.broadcast(rows) if rows.count() <= most else rows
