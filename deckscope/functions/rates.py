"""Exact percentages and rounding.

Rates are ratios of two integer counts.  Floating point division followed by
``round`` misrounds values that sit on a half (23/4000 and friends), so every
rate here is computed in integer arithmetic: the result is the count of
``10**-digits`` units, rounded half away from zero, and only the final value is
divided to a double.  A zero or null denominator yields null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_units(num, den, digits: int = 2, scale: int = 100) -> Column:
    """``scale * num / den`` rounded half away from zero to ``digits`` decimals,
    returned as a BIGINT count of ``10**-digits`` units (e.g. hundredths)."""
    n = _as_col(num).cast("long")
    d = _as_col(den).cast("long")
    k = scale * 10**digits
    # For n >= 0: floor((2*k*n + d) / (2*d)) == round_half_up(k*n/d).  The division is
    # done on DECIMAL(20,0) operands, which Spark carries to 18 decimals: far finer
    # than 1/(2*d) for any realistic count, so the floor is exact.
    top = (F.lit(2 * k) * F.abs(n) + d).cast("decimal(20,0)")
    bottom = (F.lit(2) * d).cast("decimal(20,0)")
    units = F.floor(top / bottom).cast("long")
    signed = F.when(n < 0, -units).otherwise(units)
    return F.when(d.isNull() | (d == 0) | n.isNull(), F.lit(None).cast("long")).otherwise(signed)


def units_to_double(units, digits: int = 2) -> Column:
    """A count of ``10**-digits`` units as the nearest double."""
    return (_as_col(units).cast("double") / F.lit(float(10**digits)))


def pct(num, den, digits: int = 2) -> Column:
    """``100 * num / den`` exact, rounded half away from zero, as a double."""
    return units_to_double(rounded_units(num, den, digits), digits)


def ratio(num, den, digits: int) -> Column:
    """``num / den`` exact, rounded half away from zero to ``digits`` decimals."""
    return units_to_double(rounded_units(num, den, digits, scale=1), digits)


def half_away_units_of_halves(twice_units) -> Column:
    """Round a value given in half-units (``2 * x`` as an integer) half away from zero
    to whole units.  Used for means of two rounded rates."""
    t = _as_col(twice_units).cast("long")
    mag = F.floor((F.abs(t) + F.lit(1)) / F.lit(2)).cast("long")
    return F.when(t < 0, -mag).otherwise(mag)
