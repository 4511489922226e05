"""Rounding rules of the warehouse, as Spark column expressions.

Two rules coexist:

- Boxes are rounded like Python's ``round``: to the nearest decimal of the
  exact binary value of the double, ties to even (0.125 -> 0.12, and
  2.675 -> 2.67 because the double 2.675 lies just below 2.675). Spark's
  ``bround`` rounds the shortest decimal text of the double instead
  (2.675 -> 2.68), so the exact rule is built from double arithmetic: the
  product ``x * 10**p`` is computed together with its exact rounding error
  (Dekker's two-product), which settles every apparent tie.
- Report means are rounded half up on exact decimals. Confidences carry four
  decimals, so they are summed as integers in units of 1e-4 and the mean is
  rounded with integer arithmetic; ``round(avg(x), 4)`` in floating point
  disagrees with the exact decimal result in some groups.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLITTER = 134217729.0  # 2**27 + 1, splits a double into two 26-bit halves


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _split_constant(value: float) -> tuple[float, float]:
    scaled = value * _SPLITTER
    high = scaled - (scaled - value)
    return high, value - high


def round_half_even(c, places: int) -> Column:
    """Round to ``places`` decimals of the exact binary value, ties to even.

    NULL stays NULL; NaN and infinities are returned unchanged.
    """
    x = _col(c)
    scale = float(10**places)
    s_hi, s_lo = _split_constant(scale)
    product = x * scale
    scaled_x = x * _SPLITTER
    x_hi = scaled_x - (scaled_x - x)
    x_lo = x - x_hi
    # exact(x * scale) = product + error
    error = ((x_hi * s_hi - product) + x_hi * s_lo + x_lo * s_hi) + x_lo * s_lo
    low = F.floor(product).cast("double")
    frac = product - low
    round_up = (frac > 0.5) | (
        (frac == 0.5) & ((error > 0) | ((error == 0) & (F.pmod(low, F.lit(2.0)) == 1.0)))
    )
    rounded = F.when(round_up, low + 1.0).otherwise(low) / scale
    not_finite = F.isnan(x) | (F.abs(x) == float("inf"))
    return F.when(not_finite, x).otherwise(rounded)


def mean_half_up_from_parts(units: Column, n: Column, has_nan: Column, places: int = 4, source_places: int = 4) -> Column:
    """Exact half-up mean from its mergeable parts.

    ``units`` is the sum of the values in units of ``10**-source_places``,
    ``n`` their count and ``has_nan`` whether any value was NaN.
    """
    step = 10 ** (source_places - places)
    numerator = units * 2 + n * step
    denominator = n * (2 * step)
    # floor(numerator / denominator) with integers only; the divisor is positive
    quotient = (numerator - F.pmod(numerator, denominator)) / denominator
    return (
        F.when(has_nan, F.lit(float("nan")))
        .when(n == 0, F.lit(None).cast("double"))
        .otherwise(quotient / float(10**places))
    )


def mean_parts(c, source_places: int = 4) -> list[Column]:
    """Aggregates ``(units, n, has_nan)`` of a column, for :func:`mean_half_up_from_parts`."""
    c = _col(c)
    finite = F.when(~F.isnan(c), c)
    return [
        F.coalesce(F.sum(F.round(finite * float(10**source_places)).cast("long")), F.lit(0)).alias("units"),
        F.count(finite).alias("n_finite"),
        F.coalesce(F.bool_or(F.isnan(c)), F.lit(False)).alias("has_nan"),
    ]


def exact_mean_half_up(c, places: int = 4, source_places: int = 4) -> Column:
    """Aggregate: mean of decimal values, rounded half up to ``places`` decimals.

    Each value is taken as its exact ``source_places``-decimal number. NULLs are
    ignored; the result is NULL when no value is left and NaN when any value
    is NaN. The aggregation state is a sum, a count and a flag, so Spark still
    combines partial aggregates on the map side.
    """
    c = _col(c)
    finite = F.when(~F.isnan(c), c)
    units = F.sum(F.round(finite * float(10**source_places)).cast("long"))
    return mean_half_up_from_parts(units, F.count(finite), F.bool_or(F.isnan(c)), places, source_places)
