"""Banding rules used by the discount and order-value reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Discount band edges (inclusive upper bounds) and labels; first match wins,
# so 0.40 falls in '21-40%' and a negative discount in '1-20%'.
DISCOUNT_BANDS = (("0%", None), ("1-20%", 0.20), ("21-40%", 0.40))
DISCOUNT_TOP_BAND = "40%+"

# Order value bands: exclusive upper bounds and labels.
ORDER_VALUE_BANDS = ((50, "under 50"), (250, "50-250"), (1000, "250-1000"))
ORDER_VALUE_TOP_BAND = "1000+"


def discount_band(discount: Column | str = "discount",
                  edges: tuple[float, float] = (0.20, 0.40)) -> Column:
    """Label a line's discount: '0%', '1-20%', '21-40%' or '40%+'."""
    d = F.col(discount) if isinstance(discount, str) else discount
    low, high = edges
    return (F.when(d == 0, F.lit("0%"))
            .when(d <= low, F.lit("1-20%"))
            .when(d <= high, F.lit("21-40%"))
            .otherwise(F.lit(DISCOUNT_TOP_BAND)))


def order_value_band(value: Column | str) -> Column:
    """Label an order's value: 'under 50', '50-250', '250-1000' or '1000+'."""
    v = F.col(value) if isinstance(value, str) else value
    expr = None
    for bound, label in ORDER_VALUE_BANDS:
        cond = v < F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(ORDER_VALUE_TOP_BAND))
