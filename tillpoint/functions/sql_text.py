"""SQL text fragments mirroring the column helpers, used by the reference
statements that check each report against an independent SQL engine."""

from __future__ import annotations


def msum(expr: str) -> str:
    """Exact money sum, as ``money_sum``."""
    return f"sum(CAST({expr} AS DECIMAL(24,6)))"


def rmoney(total: str, places: int) -> str:
    """Round an exact total half away from zero, as ``round_money``."""
    return f"CAST(round({total}, {places}) AS DOUBLE)"


def rdouble(x: str, places: int) -> str:
    """Round a double half away from zero on its scaled value, as ``round_half_away``."""
    if places == 0:
        return f"round(CAST({x} AS DOUBLE), 0)"
    scale = float(10**places)
    return f"(round(CAST({x} AS DOUBLE) * {scale}, 0) / {scale})"


def reven(x: str, places: int) -> str:
    """Round a double half to even on its scaled value, as ``round_half_even``."""
    scale = float(10**places)
    return f"(round_even(CAST({x} AS DOUBLE) * {scale}, 0) / {scale})"


def pct(num: str, den: str) -> str:
    """100 x num / den as a double, null on a zero divisor, as ``ratio_pct``."""
    return f"(100.0::DOUBLE * CAST({num} AS DOUBLE) / NULLIF(CAST({den} AS DOUBLE), 0))"


def ddiv(num: str, den: str) -> str:
    return f"(CAST({num} AS DOUBLE) / NULLIF(CAST({den} AS DOUBLE), 0))"
