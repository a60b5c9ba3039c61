"""Yearly revenue growth split into volume, mix, price, and products gained or dropped.

Revenue of the products sold in both years is units * share of the units * price
per unit, summed over products. What each of the three adds depends on which
moves first, so every effect is its average over the six orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.star import extract_products, lines_with_header


def growth_price_volume_mix(order_lines: DataFrame) -> DataFrame:
    """Per category and year with sales in the year before too: both revenues and the five parts of the change."""
    lines = lines_with_header(order_lines, ["product_id", "sales", "quantity"], ["order_date"]).where("sales IS NOT NULL")
    yearly = lines.groupBy("product_id", F.year("order_date").alias("year")).agg(
        F.sum("quantity").alias("units"), F.sum("sales").alias("revenue"))
    # Each year's figures count once as this year's and once as last year's of the next.
    none = F.lit(None)
    sides = yearly.select("product_id", "year", F.col("units").alias("q1"), F.col("revenue").alias("r1"),
                          none.alias("q0"), none.alias("r0")).unionByName(
        yearly.select("product_id", (F.col("year") + 1).alias("year"), none.alias("q1"), none.alias("r1"),
                      F.col("units").alias("q0"), F.col("revenue").alias("r0")))
    products = sides.groupBy("product_id", "year").agg(*[F.sum(c).alias(c) for c in ("q0", "q1", "r0", "r1")]).join(
        extract_products(order_lines).select("product_id", "category"), "product_id").withColumn(
        "stays", F.coalesce((F.col("q0") > 0) & (F.col("q1") > 0), F.lit(False)))
    of = lambda value: F.coalesce(F.sum(F.when(F.col("stays"), value)), F.lit(0)).cast("double")
    left = lambda c: F.coalesce(F.sum(F.when(~F.col("stays"), F.col(c))), F.lit(0))
    q0, q1, r0, r1 = (F.col(c).cast("double") for c in ("q0", "q1", "r0", "r1"))
    # u: units; a: mean price with the shares of one year and the prices of one, as in a<shares><prices>.
    groups = products.groupBy("category", "year").agg(
        F.sum("r0").alias("prev_revenue"), F.sum("r1").alias("revenue"), of(q0).alias("u0"), of(q1).alias("u1"),
        of(r0).alias("a00"), of(q0 * r1 / F.nullif(q1, F.lit(0.0))).alias("a01"),
        of(q1 * r0 / F.nullif(q0, F.lit(0.0))).alias("a10"), of(r1).alias("a11"),
        left("r1").alias("gained"), (-left("r0")).alias("lost")).where("prev_revenue IS NOT NULL AND revenue IS NOT NULL")
    for c in ("a00", "a01", "a10", "a11"):
        groups = groups.withColumn(c, F.coalesce(F.col(c) / F.nullif(F.col(f"u{c[1]}"), F.lit(0.0)), F.lit(0.0)))
    money = lambda c, name: F.col(c).cast("decimal(38,4)").alias(name)
    return groups.select(
        "category", "year", money("prev_revenue", "prev_revenue"), money("revenue", "revenue"),
        F.expr("(u1 - u0) * (2 * a00 + a01 + a10 + 2 * a11) / 6").alias("volume"),
        F.expr("((a10 - a00) * (2 * u0 + u1) + (a11 - a01) * (u0 + 2 * u1)) / 6").alias("mix"),
        F.expr("((a01 - a00) * (2 * u0 + u1) + (a11 - a10) * (u0 + 2 * u1)) / 6").alias("price"),
        money("gained", "new_products"), money("lost", "dropped_products"))
