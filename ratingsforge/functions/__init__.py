"""Column expressions shared by the operators."""

from ratingsforge.functions.cells import (
    finite,
    number_from_text,
    pad_code,
    parse_number,
    parse_percent,
    parse_score,
    percent_from_text,
    unscaled_percent_from_text,
    round_half_away,
    share_to_percent,
    small_n_flag,
    truncate_count,
)
from ratingsforge.functions.tiers import (
    achievement_without_growth,
    anomaly_direction,
    anomaly_flag,
    contains_ci,
    flag,
    growth_bright_spot,
    tier_label,
    tier_label_coarse,
    tier_rank,
    tier_rank_nullable,
)

__all__ = [
    "achievement_without_growth",
    "anomaly_direction",
    "anomaly_flag",
    "contains_ci",
    "finite",
    "flag",
    "growth_bright_spot",
    "number_from_text",
    "pad_code",
    "parse_number",
    "parse_percent",
    "parse_score",
    "percent_from_text",
    "unscaled_percent_from_text",
    "round_half_away",
    "share_to_percent",
    "small_n_flag",
    "tier_label",
    "tier_label_coarse",
    "tier_rank",
    "tier_rank_nullable",
    "truncate_count",
]
