"""Correlation and least squares from one-pass aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pearson_expr(x: Column, y: Column) -> Column:
    """Population Pearson correlation aggregate; NULL for a zero variance."""
    return F.try_divide(F.covar_pop(x, y), F.sqrt(F.var_pop(x) * F.var_pop(y)))


def pearson(df: DataFrame, x: Column, y: Column, digits: int = 3, name: str = "pearson_correlation") -> DataFrame:
    """One row: the correlation of x and y over complete pairs, rounded."""
    pairs = df.select(x.cast("double").alias("_x"), y.cast("double").alias("_y")).where(
        F.col("_x").isNotNull() & F.col("_y").isNotNull()
    )
    r = pearson_expr(F.col("_x"), F.col("_y"))
    return pairs.agg(F.round(r, digits).alias(name))


def least_squares_2(df: DataFrame, y: Column, x1: Column, x2: Column, min_rows: int = 3) -> DataFrame:
    """Ordinary least squares of y on x1 and x2 with an intercept, in one pass.

    Uses the centred normal equations: the 2x2 covariance matrix of the predictors
    and their covariances with y, all population aggregates. Returns one row with
    n, intercept, b1, b2 and r2; the coefficients are
    NULL when n < min_rows or the design is singular, and r2 also when y is constant.
    """
    rows = df.select(
        y.cast("double").alias("_y"), x1.cast("double").alias("_x1"), x2.cast("double").alias("_x2")
    ).where(F.col("_y").isNotNull() & F.col("_x1").isNotNull() & F.col("_x2").isNotNull())
    s = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("_y").alias("my"),
        F.avg("_x1").alias("m1"),
        F.avg("_x2").alias("m2"),
        F.var_pop("_x1").alias("v1"),
        F.var_pop("_x2").alias("v2"),
        F.var_pop("_y").alias("vy"),
        F.covar_pop("_x1", "_x2").alias("c12"),
        F.covar_pop("_x1", "_y").alias("c1y"),
        F.covar_pop("_x2", "_y").alias("c2y"),
    )
    det = F.col("v1") * F.col("v2") - F.col("c12") * F.col("c12")
    ok = (F.col("n") >= min_rows) & (det > F.lit(1e-12) * F.col("v1") * F.col("v2"))
    b1 = F.try_divide(F.col("v2") * F.col("c1y") - F.col("c12") * F.col("c2y"), det)
    b2 = F.try_divide(F.col("v1") * F.col("c2y") - F.col("c12") * F.col("c1y"), det)
    fitted = s.select(
        "n", "my", "m1", "m2", "vy", "c1y", "c2y", ok.alias("ok"), b1.alias("b1"), b2.alias("b2")
    )
    null = F.lit(None).cast("double")
    return fitted.select(
        F.col("n").cast("long").alias("n"),
        F.when(F.col("ok"), F.col("my") - F.col("b1") * F.col("m1") - F.col("b2") * F.col("m2")).otherwise(null).alias("intercept"),
        F.when(F.col("ok"), F.col("b1")).otherwise(null).alias("b1"),
        F.when(F.col("ok"), F.col("b2")).otherwise(null).alias("b2"),
        F.when(F.col("ok"), F.try_divide(F.col("b1") * F.col("c1y") + F.col("b2") * F.col("c2y"), F.col("vy"))).otherwise(null).alias("r2"),
    )
