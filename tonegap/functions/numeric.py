"""Numeric helpers: half-even rounding, exact sums and clamping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scale used for exact decimal sums of tones and returns.  Inputs carry at most
# six decimals, so twelve keep every sum exact with room to spare.
EXACT_DECIMAL = "decimal(38,12)"


def round_half_even(col: Column, scale: int = 2) -> Column:
    """Round a double to ``scale`` places, an exact half going to the even digit.

    Computed as ``rint(x * 10^scale) / 10^scale`` on IEEE doubles, so
    ``-0.125`` gives ``-0.12``.  Adding ``0.0`` clears a negative zero.
    """
    factor = float(10**scale)
    return F.rint(col.cast("double") * factor) / factor + F.lit(0.0)


def round_decimal_half_even(col: Column, scale: int = 2) -> Column:
    """Half-even rounding of an exact decimal, returned as a double."""
    return F.bround(col, scale).cast("double") + F.lit(0.0)


def to_exact(col: Column) -> Column:
    """Cast a double or decimal text to a decimal wide enough for exact sums."""
    return col.cast(EXACT_DECIMAL)


def clamp(col: Column, low: float, high: float) -> Column:
    """Limit a value to ``[low, high]``; null stays null (``greatest`` alone would skip it)."""
    return F.when(col.isNotNull(), F.least(F.greatest(col, F.lit(low)), F.lit(high)))


def exact_mean(total: Column, count: Column) -> Column:
    """Mean of an exact decimal ``total`` over ``count`` rows, as a decimal(38,24).

    The narrow operand types make Spark keep 24 fractional digits, so a mean
    that is not an exact half-cent can never be rounded onto one.  Null when
    ``count`` is zero.  A total beyond 14 whole digits is cut to that size, where
    the mean is still far outside the range that tones are clamped to.
    """
    most = F.lit(99_999_999_999_999).cast("decimal(38,12)")
    limited = F.when(total.isNotNull(), F.least(F.greatest(total.cast("decimal(38,12)"), -most), most))
    return F.try_divide(limited.cast("decimal(26,12)"), count.cast("decimal(12,0)"))


def clamp_decimal(col: Column, low: int, high: int) -> Column:
    """Limit an exact decimal to ``[low, high]`` without leaving decimal arithmetic."""
    lo = F.lit(low).cast("decimal(38,24)")
    hi = F.lit(high).cast("decimal(38,24)")
    return F.when(col.isNotNull(), F.least(F.greatest(col, lo), hi))


def as_double(col: Column) -> Column:
    return col.cast("double")
