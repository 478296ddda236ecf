"""Exact decimal rounding of doubles, as Python's ``round(x, places)`` does.

Reports round metrics to 2 or 3 places by the *exact binary value* of the
double, with exact ties going to the even neighbour.  Spark's ``round`` and
``bround`` first convert the double to its shortest decimal string, so
2.675 (really 2.67499999...) becomes 2.68 instead of 2.67.

The helper below stays inside whole-stage codegen: it scales ``x`` by
``10**places`` and recovers the rounding error of that product exactly with
Dekker's error-free product (Veltkamp split).  Only when the scaled double
lands exactly on a half does the sign of the error decide the direction.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Veltkamp splitting constant for IEEE doubles: 2**27 + 1.
_SPLIT = 134217729.0
# Beyond this magnitude a double carries no digits below 0.001.
_NO_FRACTION = 1e15


def round_exact(x: Column, places: int) -> Column:
    """Round a double column to ``places`` decimals like Python's ``round``.

    NULL stays NULL; negative zero is normalised to 0.0.
    """
    scale = F.lit(float(10 ** places))
    x = x.cast("double")
    scaled = x * scale
    split = x * F.lit(_SPLIT)
    x_hi = split - (split - x)
    x_lo = x - x_hi
    # scaled + error == x * scale exactly
    error = -((scaled - x_hi * scale) - x_lo * scale)
    floor = F.floor(scaled).cast("double")
    on_half = (scaled - floor) == F.lit(0.5)
    rounded = (F.when(on_half & (error > 0), floor + F.lit(1.0))
               .when(on_half & (error < 0), floor)
               .otherwise(F.rint(scaled)))
    result = F.when(F.abs(x) >= F.lit(_NO_FRACTION), x).otherwise(rounded / scale)
    return result + F.lit(0.0)


def r2(x: Column) -> Column:
    """Round to 2 decimals by exact value, ties to even."""
    return round_exact(x, 2)


def r3(x: Column) -> Column:
    """Round to 3 decimals by exact value, ties to even."""
    return round_exact(x, 3)
