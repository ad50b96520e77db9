"""Exact arithmetic helpers.

Measures are decimals. Ratios are computed as decimals and rounded once,
half away from zero (Spark's HALF_UP on decimals), before any conversion to
double, so results do not depend on binary floating point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,18)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num, den) -> Column:
    """``num / den``, NULL when the divisor is zero or NULL."""
    return F.try_divide(_col(num), _col(den))


def round_half(c, scale: int) -> Column:
    """Round half away from zero; doubles are rounded through a decimal."""
    return F.round(_col(c), scale)


def round_half_double(c, scale: int) -> Column:
    """Round a numeric expression half away from zero and return a double."""
    return F.round(_col(c).cast(_WIDE), scale).cast("double")


def to_double(c) -> Column:
    return _col(c).cast("double")


def dec_mean(c) -> Column:
    """Exact mean of a decimal column: ``sum / count`` at 18 decimal places.

    Spark's decimal ``avg`` keeps four extra digits only, which can flip a
    later half-way rounding; the sum and count aggregate exactly.
    """
    return F.try_divide(F.sum(_col(c)), F.count(_col(c)).cast("decimal(20,0)"))


def pct(part, whole, scale: int = 1) -> Column:
    """``100 * part / whole`` rounded half away from zero; NULL on a zero whole."""
    return F.round(F.try_divide(_col(part).cast("decimal(38,10)") * F.lit(100), _col(whole)), scale)
