"""Column expressions: exact rounding, ratios, weighted scores and rule chains."""

from marketlens.functions.numeric import (
    classify,
    decimal_literal,
    per_capita,
    ratio,
    round_half_up,
    round_ratio,
    weighted_score,
)

__all__ = [
    "classify",
    "decimal_literal",
    "per_capita",
    "ratio",
    "round_half_up",
    "round_ratio",
    "weighted_score",
]
