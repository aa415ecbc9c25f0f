"""Column expressions: lenient casts, classifiers, points, safe ratios and tests."""

from podium.functions.columns import (
    MEDAL_POINTS,
    MEDALS,
    TEAM_SPORTS,
    TEAM_SPORTS_WITH_CRICKET,
    Z_95,
    contains_ci,
    event_type,
    is_convertible_int,
    is_individual,
    is_medal,
    is_mixed_event,
    lenient_int,
    medal_points,
    normal_two_sided_p,
    nullif_zero,
    percent_change,
    ratio,
    round2,
    safe_corr,
)

__all__ = [
    "MEDAL_POINTS", "MEDALS", "TEAM_SPORTS", "TEAM_SPORTS_WITH_CRICKET", "Z_95",
    "contains_ci", "event_type", "is_convertible_int", "is_individual", "is_medal",
    "is_mixed_event", "lenient_int", "medal_points", "normal_two_sided_p", "nullif_zero",
    "percent_change", "ratio", "round2", "safe_corr",
]
