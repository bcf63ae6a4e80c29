"""Column expressions shared by every analysis."""

from feedlens.functions.columns import (
    action_is,
    as_col,
    event_date,
    hash_mod,
    hour_minute,
    month_start,
    poisson1_draw,
    ratio,
    round_even,
    text_hash_u32,
    time_bucket,
    week_start,
)
from feedlens.functions.stats import normal_two_sided_p, student_t_two_sided_p

__all__ = [
    "action_is", "as_col", "event_date", "hash_mod", "hour_minute", "month_start",
    "poisson1_draw", "ratio", "round_even", "text_hash_u32", "time_bucket", "week_start",
    "normal_two_sided_p", "student_t_two_sided_p",
]
