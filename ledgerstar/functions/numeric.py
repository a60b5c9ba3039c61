"""Exact rounding of money sums and ratios.

Money is summed as decimal, so totals do not depend on how rows are
partitioned. Outputs round half away from zero (``F.round`` on a decimal) and
become doubles only at the very end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Operand type for ratios: 24 integer digits, 4 decimals.
RATIO_OPERAND = T.DecimalType(28, 4)


def rounded(col: Column | str, digits: int = 2) -> Column:
    """Round a decimal or integer half away from zero and return a double."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c, digits).cast("double")


def exact_ratio(numerator: Column | str, denominator: Column | str, digits: int,
                percent: bool = False) -> Column:
    """``round(n / d, digits)`` (or ``100 * n / d``), half away from zero.

    The rounding is done in whole numbers, so the quotient is never cut before
    it. A zero or null denominator gives null.
    """
    n = F.col(numerator) if isinstance(numerator, str) else numerator
    d = F.col(denominator) if isinstance(denominator, str) else denominator
    top, bottom = ((F.abs(c.cast(RATIO_OPERAND)) * F.lit(10_000)).cast(T.DecimalType(32, 0)) for c in (n, d))
    doubled = 2 * 10 ** (digits + 2 if percent else digits)
    units = F.call_function("div", top * F.lit(doubled) + bottom, F.nullif(bottom * F.lit(2), F.lit(0)))
    return F.when((n < 0) != (d < 0), -units).otherwise(units).cast("double") / F.lit(float(10 ** digits))
