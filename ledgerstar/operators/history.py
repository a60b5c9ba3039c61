"""Customer attribute history as dated versions (slowly changing dimension).

A customer's lines, in order of order date then row_id, start a new version
whenever (customer_name, segment) differs from the previous line's. Both
steps (spotting changes, then numbering versions and closing each with the
next version's start) are ordered scans, so a customer with a very large
share of all lines is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .sequence import ordered_scan
from .spread import join_spread
from .star import distinct_lines


def customer_history_versions(order_lines: DataFrame) -> DataFrame:
    """One row per customer version: name, segment, valid_from, valid_to, is_current."""
    lines = (distinct_lines(order_lines, ["customer_id", "customer_name", "segment",
                                          "order_date"])
             .where(F.col("customer_id").isNotNull()))
    scanned = ordered_scan(lines, ["order_date", "row_id"], group_by=["customer_id"],
                           lags=["customer_name", "segment"])
    changed = ((F.col("pos") == 1)
               | ~F.col("customer_name").eqNullSafe(F.col("prev_customer_name"))
               | ~F.col("segment").eqNullSafe(F.col("prev_segment")))
    starts = scanned.where(changed).select("customer_id", "row_id", "customer_name", "segment",
                                           F.col("order_date").alias("valid_from"))
    # Scanning the version starts newest first gives each start its successor
    # (the previous row in that order) and its position from the end.
    backwards = ordered_scan(starts, [F.col("valid_from").desc(), F.col("row_id").desc()],
                             group_by=["customer_id"], lags=["valid_from"])
    counts = starts.groupBy("customer_id").agg(F.count(F.lit(1)).alias("versions"))
    out = join_spread(backwards, counts, "customer_id", ["row_id"], counted=order_lines)
    return out.select(
        "customer_id", (F.col("versions") - F.col("pos") + 1).cast("bigint").alias("version"),
        "customer_name", "segment", "valid_from",
        F.col("prev_valid_from").alias("valid_to"), (F.col("pos") == 1).alias("is_current"))
