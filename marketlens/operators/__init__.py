"""General DataFrame operators; they know nothing about countries."""

from marketlens.operators.normalize import attach_row, log_minmax_normalize, minmax_bounds, minmax_normalize
from marketlens.operators.ranking import (
    exclusive_prefix,
    global_row_number,
    iqr_flag,
    iqr_outliers,
    positional_quantiles,
    positional_values,
    rank_tier,
    rank_tiers,
    rank_within_groups,
    top_per_group,
)
from marketlens.operators.groups import (
    diversity_counts,
    first_failed_rule,
    label_distribution,
    rule_violations,
    segment_by_mean,
)
from marketlens.operators.stats import least_squares_2, pearson

__all__ = [
    "attach_row",
    "diversity_counts",
    "first_failed_rule",
    "global_row_number",
    "iqr_flag",
    "iqr_outliers",
    "label_distribution",
    "log_minmax_normalize",
    "exclusive_prefix",
    "rank_within_groups",
    "least_squares_2",
    "minmax_bounds",
    "minmax_normalize",
    "pearson",
    "positional_quantiles",
    "positional_values",
    "rank_tier",
    "rank_tiers",
    "rule_violations",
    "segment_by_mean",
    "top_per_group",
]
