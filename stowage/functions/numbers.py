"""Numeric narrowing with the archive's rounding rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def round_half_away_to_int(col: Column | str) -> Column:
    """Round a double to the nearest int, ties away from zero (2.5 -> 3, -2.5 -> -3).

    NULL, NaN, infinities and results outside the 32-bit range give NULL, so a
    write never fails on an odd value and never wraps around.
    """
    c = F.col(col) if isinstance(col, str) else col
    r = F.round(c, 0)
    bad = c.isNull() | F.isnan(c) | (r > F.lit(float(INT_MAX))) | (r < F.lit(float(INT_MIN)))
    return F.when(bad, F.lit(None).cast("int")).otherwise(r.cast("int"))
