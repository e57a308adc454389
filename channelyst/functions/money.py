"""Exact money arithmetic and ratio rounding as native Column expressions.

Money stays DECIMAL through every sum.  Ratios that a report shows rounded are
rounded once, half away from zero, from the exact quotient of two exact sums.
Spark's decimal division rounds the quotient to six places before any later
``round`` call, which rounds twice; integer arithmetic on unscaled values avoids
that.  For integers ``n >= 0`` and ``d > 0``, ``n / d`` rounded half up is
``(2n + d) div (2d)``.  The integer division is done with an exact decimal
remainder, because Spark's ``div`` on decimals returns a BIGINT that can wrap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BIG = "decimal(38,0)"


def money(value: str, scale: int = 2, precision: int = 10) -> Column:
    """A decimal literal; a float literal would turn decimal columns into doubles."""
    return F.lit(value).cast(f"decimal({precision},{scale})")


def as_sum_money(col: Column) -> Column:
    """Money total in the reports' DECIMAL(38,2)."""
    return col.cast("decimal(38,2)")


def _unscaled(col: Column, scale: int) -> Column:
    # Exact: a value with at most `scale` decimals times 10^scale is an integer.
    return (col.cast(f"decimal(38,{max(scale, 2)})") * F.lit(10**scale).cast("decimal(38,0)")).cast(_BIG)


def _int_div(x: Column, y: Column) -> Column:
    """Floor of x / y for x >= 0, y > 0, on DECIMAL(38,0) without wrap-around."""
    return ((x - x % y) / y).cast(_BIG)


def round_ratio(
    numerator: Column,
    denominator: Column,
    *,
    times: int = 100,
    places: int = 2,
    in_scale: int = 2,
    out_type: str = "decimal(12,2)",
) -> Column:
    """``numerator / denominator * times`` rounded half away from zero to ``places``.

    Both inputs are exact decimals or integers with at most ``in_scale`` decimals.
    The result is null when either input is null or the denominator is zero.
    """
    n = _unscaled(numerator, in_scale)
    d = _unscaled(denominator, in_scale)
    scale = F.lit(times * 10**places).cast(_BIG)
    n_abs = F.abs(n) * scale
    d_abs = F.abs(d)
    two = F.lit(2).cast(_BIG)
    q = _int_div(two * n_abs + d_abs, two * d_abs)
    negative = (n < 0) != (d < 0)
    signed = F.when(negative, -q).otherwise(q)
    value = (signed.cast("decimal(38,0)") / F.lit(10**places).cast(_BIG)).cast(out_type)
    return F.when((d != 0) & n.isNotNull(), value)


def round_money(value: Column, places: int = 2, in_scale: int = 6) -> Column:
    """Round an exact decimal half away from zero to ``places`` decimals."""
    return round_ratio(value, F.lit(1), times=1, places=places, in_scale=in_scale,
                       out_type=f"decimal(38,{places})")


def fraction(numerator: Column, denominator: Column, in_scale: int = 2) -> Column:
    """Unrounded ratio as a double; null when the denominator is zero or null.

    Both sides are exact decimals or counts with at most ``in_scale`` decimals.
    They are scaled to whole numbers first, so that each becomes a double exactly
    (below 2^53) and the single division is correctly rounded.
    """
    n = _unscaled(numerator, in_scale).cast("double")
    d = _unscaled(denominator, in_scale).cast("double")
    return F.when(d != 0, n / d)


def percent(numerator: Column, denominator: Column, in_scale: int = 2) -> Column:
    """Unrounded ``numerator / denominator * 100`` as a double."""
    n = _unscaled(numerator, in_scale).cast("double")
    d = _unscaled(denominator, in_scale).cast("double")
    return F.when(d != 0, n * 100.0 / d)
