"""Exact decimal arithmetic for money and ratios.

All amounts are DECIMAL and every rounding is half-up (away from zero on ties).
Ratios go through integral division so no intermediate rounding can move a tie.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

_WIDE = DecimalType(38, 6)


def round_half_up(c: Column, places: int, precision: int = 18) -> Column:
    """Round a decimal half-up to `places` and fix its type to DECIMAL(precision, places)."""
    return F.round(c, places).cast(DecimalType(precision, places))


def div_half_up(n: Column, d: Column, places: int, precision: int = 18) -> Column:
    """n / d rounded half-up to `places`, exactly; NULL when d is 0 or NULL, or the
    result does not fit.

    The magnitude is (2 * |n| * 10^places + |d|) div (2 * |d|) units of
    10^-places, and the sign is that of n / d. `div` is Spark's exact integral
    division, so no intermediate rounding can move a tie. n and d may be integers
    or decimals with up to six fractional digits.
    """
    n = n.cast(_WIDE)
    d = d.cast(_WIDE)
    negative = (n < 0) != (d < 0)
    an, ad = F.abs(n), F.abs(d)
    scale = 10**places
    units = F.call_function("div", an * F.lit(2 * scale) + ad, ad * F.lit(2))
    signed = F.when(negative, -units).otherwise(units)
    value = signed.cast(DecimalType(38, 0)) / F.lit(scale).cast(DecimalType(38, 0))
    return F.when(ad != 0, value.try_cast(DecimalType(precision, places)))
