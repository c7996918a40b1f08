"""Column-level helpers: money arithmetic, rounding, text and calendar functions."""

from tillpoint.functions.numeric import (
    money,
    money_sum,
    round_half_away,
    round_half_even,
    round_money,
    ratio_pct,
)
from tillpoint.functions.text import strip_whitespace
from tillpoint.functions.dates import (
    date_key,
    day_of_week,
    month_start,
)

__all__ = [
    "money",
    "money_sum",
    "round_half_away",
    "round_half_even",
    "round_money",
    "ratio_pct",
    "strip_whitespace",
    "date_key",
    "day_of_week",
    "month_start",
]
