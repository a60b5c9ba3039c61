"""Market-basket reports: which sub-categories and products sell together.

Sub-category affinity first reduces each order to its sorted set of
sub-categories (bounded by the catalogue, not by the data) and counts orders
per distinct set, so pairs are enumerated once per distinct basket rather
than once per order, and every count reads that one small table. Product pairs
join each order's distinct products with themselves on the order id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import exact_ratio
from ..operators.spread import join_spread
from ..operators.star import extract_products
from ..session import ensure_checkpoint_dir


def _pairs_of(sorted_set: str):
    """All (a, b) with a before b from a sorted array column."""
    arr = F.col(sorted_set)
    n = F.size(arr)
    return F.flatten(F.transform(
        F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
        lambda i: F.transform(F.slice(arr, i + 1, F.greatest(n - i, F.lit(0))),
                              lambda b: F.struct(F.element_at(arr, i).alias("a"), b.alias("b")))))


def subcategory_affinity(order_lines: DataFrame) -> DataFrame:
    """For sub-category pairs bought in the same order: orders with both,
    support (share of all orders) and lift."""
    items = order_lines.select("order_id", "product_id").where(
        F.col("order_id").isNotNull()).distinct()
    subcats = extract_products(order_lines).select("product_id", "sub_category")
    # Every order, with the sorted set of its sub-categories (empty if none is
    # known); the distinct sets are few, so they are stored once and the
    # order count, the per-sub-category counts and the pairs all read them.
    ensure_checkpoint_dir(order_lines.sparkSession)
    baskets = (join_spread(items, subcats, "product_id", ["order_id"], "left", counted=order_lines).groupBy("order_id")
               .agg(F.array_sort(F.collect_set("sub_category")).alias("basket"))
               .groupBy("basket").agg(F.count(F.lit(1)).alias("orders"))
               .checkpoint(eager=True))
    total_orders = baskets.agg(F.sum("orders")).first()[0] or 0
    singles = (baskets.select(F.explode("basket").alias("sub_category"), "orders")
               .groupBy("sub_category").agg(F.sum("orders").alias("n")))
    counted = (baskets.where(F.size("basket") >= 2)
               .select(F.explode(_pairs_of("basket")).alias("p"), "orders")
               .groupBy(F.col("p.a").alias("sub_category_a"), F.col("p.b").alias("sub_category_b"))
               .agg(F.sum("orders").alias("both")))
    na = singles.select(F.col("sub_category").alias("sub_category_a"), F.col("n").alias("na"))
    nb = singles.select(F.col("sub_category").alias("sub_category_b"), F.col("n").alias("nb"))
    joined = counted.join(na, "sub_category_a").join(nb, "sub_category_b")
    wide = lambda count: count.cast("decimal(19,0)")  # a product of two counts can pass 64 bits
    return joined.select(
        "sub_category_a", "sub_category_b", F.col("both").cast("bigint"),
        exact_ratio(F.col("both"), F.lit(total_orders), 2, percent=True).alias("support_pct"),
        exact_ratio(wide(F.col("both")) * wide(F.lit(total_orders)), wide(F.col("na")) * wide(F.col("nb")), 2)
        .alias("lift"))


def _order_pairs(items: DataFrame) -> DataFrame:
    """(order_id, product_id_a, product_id_b) for each pair a < b of one order."""
    left = items.select("order_id", F.col("product_id").alias("product_id_a"))
    right = items.select("order_id", F.col("product_id").alias("product_id_b"))
    return left.join(right, "order_id").where(F.col("product_id_a") < F.col("product_id_b"))


def _ranked(pairs: DataFrame, n: int) -> DataFrame:
    key = [F.desc("orders"), F.asc("product_id_a"), F.asc("product_id_b")]
    top = pairs.orderBy(*key).limit(n)
    # At most n rows remain, so numbering them in one window is cheap.
    return top.select("product_id_a", "product_id_b", F.col("orders").cast("bigint"),
                      F.row_number().over(Window.orderBy(*key)).cast("bigint").alias("rnk"))


def top_product_pairs(order_lines: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` product pairs found together in the most orders (ties by ids).

    An order lists the pairs of its distinct products, so the work follows the
    number of lines as long as orders stay the size of a basket.
    """
    items = order_lines.select("order_id", "product_id").where(
        F.col("product_id").isNotNull()).distinct()
    return _ranked(_order_pairs(items).groupBy("product_id_a", "product_id_b").agg(
        F.count(F.lit(1)).alias("orders")), n)
