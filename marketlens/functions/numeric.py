"""Numeric column expressions with exact, engine-independent rounding.

Scores are rounded, combined and rounded again, so values that sit exactly on a half
are common. Ratios of whole numbers are therefore rounded with integer arithmetic,
and weighted sums of rounded parts are computed in decimal, never in binary floating
point. All rounding is half away from zero.
"""

from __future__ import annotations

from decimal import Decimal
from typing import Sequence, Tuple, Union

from pyspark.sql import Column
from pyspark.sql import functions as F

Number = Union[int, float, Decimal, str]


def decimal_literal(value: Number) -> Column:
    """A decimal literal holding the shortest decimal spelling of `value`."""
    d = value if isinstance(value, Decimal) else Decimal(str(value))
    return F.lit(d)


def round_half_up(col: Column, digits: int = 0) -> Column:
    """Round half away from zero; exact for decimals, shortest-spelling for doubles."""
    return F.round(col, digits)


def _floor_quotient(a: Column, b: Column) -> Column:
    """floor(a / b) for whole numbers a >= 0 and b > 0, exactly.

    Decimal division keeps six places and rounds, which can carry a quotient just
    below a whole number up to it; one multiplication detects and undoes that.
    """
    q = F.floor(a / b).cast("decimal(38,0)")
    return F.when(q * b > a, q - F.lit(1)).otherwise(q)


def round_ratio(num: Column, den: Column, digits: int = 0) -> Column:
    """`num / den` rounded half away from zero to `digits` places, as a double.

    `num` and `den` must hold whole numbers (longs, or decimals without a fraction).
    NULL when `den` is 0 or either side is NULL.
    """
    a = num.cast("decimal(38,0)")
    b = den.cast("decimal(38,0)")
    scale = 10**digits
    doubled = (F.abs(a) * F.lit(2 * scale) + F.abs(b)).cast("decimal(38,0)")
    quotient = _floor_quotient(doubled, (F.abs(b) * F.lit(2)).cast("decimal(38,0)"))
    rounded = (F.signum(a) * F.signum(b)) * (quotient / F.lit(scale).cast("decimal(20,0)")).cast("double")
    return F.when(b == 0, F.lit(None).cast("double")).otherwise(rounded)


def ratio(num: Column, den: Column, scale: int = 1, digits: int | None = None, places: int = 0) -> Column:
    """`scale * num / den`: a per-capita value, density or share; NULL on a zero divisor.

    With `digits`, the result is rounded half away from zero exactly. `places` is the
    number of fraction digits that `num` and `den` may have.
    """
    if digits is None:
        return F.try_divide((num * F.lit(scale)).cast("double"), den.cast("double"))
    return round_ratio(scaled_whole(num, places) * F.lit(scale), scaled_whole(den, places), digits)


def per_capita(gnp: Column, population: Column) -> Column:
    """Income per head from national product in millions, as a double.

    Computed as one division of two exactly converted whole numbers, so equal
    incomes compare equal and the value is the correctly rounded quotient.
    """
    return F.try_divide((gnp * F.lit(1000000)).cast("double"), population.cast("double"))


def per_capita_rounded(gnp: Column, population: Column, digits: int = 2) -> Column:
    """Income per head rounded half away from zero, exactly."""
    return round_ratio(gnp * F.lit(1000000), population, digits)


def scaled_whole(col: Column, places: int) -> Column:
    """A decimal with `places` fraction digits as a whole number (its unscaled value)."""
    return (col * F.lit(10**places)).cast("decimal(38,0)")


def mean_rounded(sum_col: Column, count_col: Column, places: int, digits: int) -> Column:
    """Exact mean of values with `places` fraction digits, rounded to `digits`.

    `sum_col` is the sum of the unscaled values (see `scaled_whole`).
    """
    return round_ratio(sum_col, count_col.cast("decimal(20,0)") * F.lit(10**places), digits)


def weighted_score(parts: Sequence[Tuple[Column, Number]], digits: int = 2, part_places: int = 2) -> Column:
    """Rounded linear score of already rounded parts; weights may be negative.

    Each part is taken as the decimal it was rounded to and each weight as its
    shortest decimal spelling, so the sum is exact before the final rounding.
    NULL when any part is NULL.
    """
    total = None
    for col, weight in parts:
        term = col.cast(f"decimal(20,{part_places})") * decimal_literal(weight)
        total = term if total is None else total + term
    return F.round(total, digits).cast("double")


def classify(rules: Sequence[Tuple[Column, str]], default: str) -> Column:
    """First rule whose condition is true gives the label; NULL conditions fall through."""
    out = None
    for cond, label in rules:
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))
