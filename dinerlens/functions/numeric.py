"""Numeric helpers whose rounding rules are part of the results.

Spark's ``round(x, d)`` rounds the shortest decimal text of a double, which
is neither what a SQL engine's ``ROUND`` on binary doubles nor NumPy's
``round`` does. The helpers below pin the rule each report needs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column) -> Column:
    """Turn NaN into NULL so that comparisons and means treat it as missing.

    Spark orders NaN above every number, so ``NaN >= 4.5`` is true; ratings
    must lose their NaN before any threshold is applied.
    """
    return F.nanvl(c, F.lit(None).cast("double"))


def round_half_away(c: Column, places: int) -> Column:
    """Round a double to ``places`` decimals, ties away from zero.

    Scales first and rounds to an integer, which rounds the binary value
    ``c * 10**places`` exactly as a C ``round`` would.
    """
    scale = float(10 ** places)
    return F.round(c * F.lit(scale), 0) / F.lit(scale)


def round_half_even_float(c: Column, places: int) -> Column:
    """Round a double to ``places`` decimals, ties to even, on ``c * 10**places``."""
    scale = float(10 ** places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def share_half_even(part: Column, whole: Column, places: int = 1) -> Column:
    """``100 * part / whole`` rounded half-to-even to ``places`` decimals.

    Works on the integer counts, so the rounding is that of the exact ratio;
    NULL when ``whole`` is 0 or NULL.
    """
    unit = 10 ** places
    num = part.cast("long") * F.lit(100 * unit)
    den = F.when(whole > 0, whole.cast("long"))
    r = num % den
    q = ((num - r) / den).cast("long")
    up = (F.lit(2) * r > den) | ((F.lit(2) * r == den) & (q % 2 == 1))
    units = q + F.when(up, 1).otherwise(0)
    return units.cast("double") / F.lit(float(unit))
