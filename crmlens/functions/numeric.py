"""Ratios and rounding.

Money stays decimal end to end. A ratio reported at two places (r2) is the
exact decimal quotient rounded half away from zero, and null on a zero
divisor, matching SQL warehouse semantics rather than binary floating point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)
TOTAL = DecimalType(28, 2)


def r2(numerator: Column | str, denominator: Column | str, integral_numerator: bool = False) -> Column:
    """numerator / denominator rounded half away from zero to 2 places.

    Integer inputs are widened to decimal first, so the division is exact to
    well beyond the rounding position; the result is decimal(18,2).
    """
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    if integral_numerator:
        num = num.cast(DecimalType(20, 0))
    den = den.cast(DecimalType(20, 0))
    return F.round(F.try_divide(num, den), 2).cast(MONEY)


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as double; null when the divisor is 0 or null."""
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as double, 0 unless the divisor is positive."""
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def pct_change(current: Column | str, prior: Column | str, zero_default: bool = True) -> Column:
    """(current / prior - 1) * 100.

    With zero_default the change is 0 unless prior is positive (dashboard
    convention); otherwise it is null unless prior is positive.
    """
    cur = F.col(current) if isinstance(current, str) else current
    pri = F.col(prior) if isinstance(prior, str) else prior
    change = F.when(pri > 0, (cur.cast("double") / pri.cast("double") - 1.0) * 100.0)
    return change.otherwise(F.lit(0.0)) if zero_default else change


def change_direction(change: Column | str) -> Column:
    """'positive' for a change of 0 or more, 'negative' below 0; null stays null."""
    c = F.col(change) if isinstance(change, str) else change
    return F.when(c >= 0, F.lit("positive")).when(c < 0, F.lit("negative"))


def money_text(value: Column | str, decimals: int = 2, prefix: str = "R$ ") -> Column:
    """'R$ 1,234.56': thousands separators; ties round to even; null stays null."""
    v = F.col(value) if isinstance(value, str) else value
    return F.concat(F.lit(prefix), F.format_number(v, decimals))


def multiple_text(value: Column | str, grouped: bool = True) -> Column:
    """'1,234.56x': a ratio written as a multiple with two decimals, with or
    without separators between thousands."""
    v = F.col(value) if isinstance(value, str) else value
    text = F.format_number(v, 2)
    return F.concat(text if grouped else F.replace(text, F.lit(","), F.lit("")), F.lit("x"))


def percent_text(value: Column | str, decimals: int = 1) -> Column:
    """'37.5%': a percentage with the given decimals."""
    v = F.col(value) if isinstance(value, str) else value
    return F.concat(F.format_number(v, decimals), F.lit("%"))
