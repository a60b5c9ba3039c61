"""Column-expression helpers: exact rounding, bands, dates and missing values.

All helpers return built-in Spark expressions, so they stay inside
whole-stage code generation.
"""

from .bands import discount_band, order_value_band
from .numeric import exact_ratio, rounded

__all__ = [
     "discount_band", "exact_ratio",
    "order_value_band", "rounded",
]
