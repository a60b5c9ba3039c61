"""Reports that need a global order: revenue concentration, inequality,
gaps between orders, and price outliers within a product.

They use :func:`ledgerstar.operators.sequence.ordered_scan`, which computes
positions, running sums and previous values without sending a group (or the
whole table) to a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import exact_ratio, rounded
from ..operators.sequence import ordered_scan
from ..operators.spread import join_spread
from ..operators.star import distinct_lines, extract_customers, order_totals
from .reports import customer_revenue


def pareto_customers(order_lines: DataFrame, share: float = 0.8) -> DataFrame:
    """The smallest set of top customers holding ``share`` of all revenue.

    Customers are ranked by revenue (ties by id); a customer is listed while
    the revenue of the customers ranked before it is below the share.
    """
    per_customer = customer_revenue(order_lines).select(
        "customer_id", F.coalesce("revenue", F.lit(0).cast("decimal(28,4)")).alias("revenue"))
    total = per_customer.select(F.sum("revenue")).scalar()
    ranked = ordered_scan(per_customer, [F.col("revenue").desc(), F.col("customer_id").asc()],
                          sums=["revenue"])
    before = F.col("cum_revenue") - F.col("revenue")
    listed = ranked.where(before < total * F.lit(share).cast("decimal(3,2)"))
    return listed.select("customer_id", F.col("pos").cast("bigint").alias("rank"),
                         rounded("revenue").alias("revenue"),
                         exact_ratio(F.col("cum_revenue"), total, 2,
                                     percent=True).alias("cum_share_pct"))


def _gini(scanned: DataFrame, scope: F.Column) -> DataFrame:
    stats = scanned.groupBy(scope.alias("scope")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("revenue").alias("total"),
        F.sum(F.col("pos").cast("decimal(20,0)") * F.col("revenue")).alias("weighted"))
    n = F.col("n").cast("double")
    gini = F.when(F.col("total") != 0,
                  2 * F.col("weighted").cast("double") / (n * F.col("total").cast("double"))
                  - (n + 1) / n)
    return stats.select("scope", F.col("n").cast("bigint").alias("customers"),
                        gini.alias("gini"))


def revenue_gini(order_lines: DataFrame) -> DataFrame:
    """Gini coefficient of revenue across customers, overall and per segment."""
    per_customer = customer_revenue(order_lines).select(
        "customer_id", F.coalesce("revenue", F.lit(0).cast("decimal(28,4)")).alias("revenue"))
    segments = extract_customers(order_lines).select("customer_id", "segment")
    with_segment = per_customer.join(segments, "customer_id", "left")
    order = [F.col("revenue").asc(), F.col("customer_id").asc()]
    overall = ordered_scan(with_segment, order)
    per_segment = ordered_scan(with_segment, order, group_by=["segment"])
    return _gini(overall, F.lit("all")).unionByName(_gini(per_segment, F.col("segment")))


def inter_order_gap(order_lines: DataFrame) -> DataFrame:
    """Days between each customer's consecutive orders, summarised per segment."""
    orders = order_totals(order_lines, ["customer_id", "order_date"]).select(
        "order_id", "customer_id", "order_date")
    scanned = ordered_scan(orders, ["order_date", "order_id"], group_by=["customer_id"],
                           lags=["order_date"])
    gap = F.datediff("order_date", "prev_order_date")
    per_customer = scanned.where(F.col("prev_order_date").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("gaps"), F.sum(gap).alias("days"), F.max(gap).alias("max_gap"))
    segments = extract_customers(order_lines).select("customer_id", "segment")
    groups = per_customer.join(segments, "customer_id").groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers_with_gap"), F.sum("gaps").alias("gaps"),
        F.sum("days").alias("days"), F.max("max_gap").alias("max_gap_days"))
    return groups.select("segment", F.col("customers_with_gap").cast("bigint"),
                         F.col("gaps").cast("bigint"),
                         exact_ratio("days", "gaps", 2).alias("avg_gap_days"),
                         F.col("max_gap_days").cast("bigint"))


def unit_price_outliers(order_lines: DataFrame, k: float = 1.5) -> DataFrame:
    """Lines whose unit price lies more than ``k`` interquartile ranges outside
    the first or third quartile of their product's unit prices.

    Quartiles interpolate linearly between order statistics at position
    ``p * (n - 1)``. The order statistics come from an ordered scan per
    product, so a best-selling product is spread over many tasks.
    """
    lines = (distinct_lines(order_lines, ["product_id", "sales", "quantity"])
             .where(F.col("sales").isNotNull() & (F.col("quantity") > 0))
             .withColumn("unit_price", F.col("sales").cast("double") / F.col("quantity")))
    scanned = ordered_scan(lines.select("row_id", "product_id", "unit_price"),
                           ["unit_price", "row_id"], group_by=["product_id"])
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    wanted = []
    for name, q in (("q1", 0.25), ("q3", 0.75)):
        h = F.lit(q) * (F.col("n") - 1)
        wanted.append(counts.select(
            "product_id", F.lit(name).alias("q"), (h - F.floor(h)).alias("frac"),
            F.explode(F.array(F.floor(h).cast("bigint").alias("lo"),
                              F.ceil(h).cast("bigint"))).alias("at"),
            F.floor(h).cast("bigint").alias("lo")))
    positions = wanted[0].unionByName(wanted[1])
    picked = positions.join(scanned.select("product_id", (F.col("pos") - 1).alias("at"),
                                           "unit_price"), ["product_id", "at"])
    per_q = picked.groupBy("product_id", "q").agg(
        F.first("frac").alias("frac"),
        F.max(F.when(F.col("at") == F.col("lo"), F.col("unit_price"))).alias("x_lo"),
        F.max(F.when(F.col("at") != F.col("lo"), F.col("unit_price"))).alias("x_hi"))
    value = (F.col("x_lo") * (1 - F.col("frac"))
             + F.coalesce("x_hi", "x_lo") * F.col("frac"))
    quartiles = per_q.groupBy("product_id").agg(
        F.max(F.when(F.col("q") == "q1", value)).alias("q1"),
        F.max(F.when(F.col("q") == "q3", value)).alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    flagged = join_spread(lines, quartiles, "product_id", ["row_id"], counted=order_lines).where(
        (F.col("unit_price") < F.col("q1") - k * iqr) | (F.col("unit_price") > F.col("q3") + k * iqr))
    return flagged.select("row_id", "product_id", "unit_price", "q1", "q3")
