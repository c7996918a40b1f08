"""Money and rounding helpers.

Revenue is stored as a double, but every total is summed as an exact decimal
so that results do not depend on partitioning or summation order. Each line's
revenue is first fixed to six decimal places (prices carry at most six), then
summed exactly; reports cast to double only at the end.

Ratios are doubles rounded half away from zero on the scaled value
(``round(x * 10**n) / 10**n``), which keeps binary fractions such as 2.675
from rounding up on their decimal spelling.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact type for per-line money: six decimals, room for very large lines.
MONEY_TYPE = "decimal(24,6)"


def money(col: Column | str) -> Column:
    """A double money value as an exact decimal with six places."""
    return F.col(col).cast(MONEY_TYPE) if isinstance(col, str) else col.cast(MONEY_TYPE)


def money_sum(col: Column | str) -> Column:
    """Exact, order-independent sum of a money column (nulls skipped)."""
    return F.sum(money(col))


def round_money(total: Column, places: int) -> Column:
    """Round an exact decimal total half away from zero, returned as double."""
    return F.round(total, places).cast("double")


def round_half_away(col: Column, places: int) -> Column:
    """Round a double half away from zero on its scaled value."""
    if places == 0:
        return F.round(col.cast("double"), 0)
    scale = float(10 ** places)
    return F.round(col.cast("double") * F.lit(scale), 0) / F.lit(scale)


def round_half_even(col: Column, places: int) -> Column:
    """Round a double half to even on its scaled value (1.25 gives 1.2)."""
    scale = float(10 ** places)
    return F.bround(col.cast("double") * F.lit(scale), 0) / F.lit(scale)


def ratio_pct(numerator: Column, denominator: Column) -> Column:
    """100 x numerator / denominator as a double; null when the divisor is 0 or null."""
    return F.try_divide(F.lit(100.0) * numerator.cast("double"), denominator.cast("double"))
