"""Column helpers: rounding, ratios, bands, dates and text.

All helpers return built-in Column expressions, so they stay inside
whole-stage code generation; none of them runs Python per row.
"""

from orelytics.functions.numeric import dec_mean, pct, ratio, round_half, round_half_double, to_double
from orelytics.functions.shape import shape

__all__ = ["dec_mean", "pct", "ratio", "round_half", "round_half_double", "shape", "to_double"]
