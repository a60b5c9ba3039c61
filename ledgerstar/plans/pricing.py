"""What discounts cost and whether they sell more."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.bands import discount_band
from ..operators.star import distinct_lines, extract_products, lines_with_header


def discount_volume_test(order_lines: DataFrame) -> DataFrame:
    """Per discount band: quantity and profit per line against undiscounted lines of the same products.

    Comparing within products keeps a band's mix of products from looking like
    an effect of the discount. Lines are added up per product and band first, so
    a very common product is a few rows when its base is looked up.
    """
    lines = distinct_lines(order_lines, ["product_id", "quantity", "discount", "profit"]).where("profit IS NOT NULL")
    sums = lines.groupBy("product_id", discount_band().alias("discount_band")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("q"), F.sum("profit").cast("double").alias("p"))
    product = Window.partitionBy("product_id")
    base = lambda total: F.max(F.when(F.col("discount_band") == "0%", F.col(total) / F.col("n"))).over(product)
    known = sums.withColumn("base_q", base("q")).withColumn("base_p", base("p")).where("discount_band != '0%'")
    matched = lambda value: F.sum(F.when(F.col("base_q").isNotNull(), value))
    mean = lambda value: F.try_divide(matched(value).cast("double"), matched(F.col("n")))
    return known.groupBy("discount_band").agg(
        F.sum("n").alias("lines"), F.coalesce(matched(F.col("n")), F.lit(0)).alias("matched_lines"),
        mean(F.col("q")).alias("avg_quantity"), mean(F.col("n") * F.col("base_q")).alias("base_quantity"),
        mean(F.col("p")).alias("avg_profit"), mean(F.col("n") * F.col("base_p")).alias("base_profit")).select(
        "discount_band", "lines", "matched_lines", "avg_quantity", "base_quantity",
        (100 * (F.try_divide("avg_quantity", "base_quantity") - 1)).alias("quantity_lift_pct"), "avg_profit", "base_profit")


def price_and_cost_audit(order_lines: DataFrame, product_prices: DataFrame) -> DataFrame:
    """Per sub-category and discount band: revenue forgone against list prices, and profit against unit cost.

    A line is priced by its product's entry in force on the order date. Lines are
    added up per product, date and band before they meet the price list, and each
    entry is given the date on which the next one takes over.
    """
    lines = lines_with_header(order_lines, ["product_id", "quantity", "discount", "sales", "profit"], ["order_date"])
    whole = F.col("sales").isNotNull() & F.col("profit").isNotNull()
    days = lines.groupBy("product_id", "order_date", discount_band().alias("discount_band")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(whole).alias("whole"),
        *(F.coalesce(F.sum(F.when(whole, F.col(c))), F.lit(0)).cast(kind).alias(c)
          for c, kind in (("quantity", "decimal(16,0)"), ("sales", "decimal(38,4)"), ("profit", "decimal(38,4)"))))
    entries = product_prices.groupBy("product_id", "valid_from").agg(
        F.max(F.struct("price_id", "list_price", "unit_cost")).alias("entry")).select(
        F.col("product_id").alias("priced_id"), "valid_from", "entry.*",
        F.lead("valid_from").over(Window.partitionBy("product_id").orderBy("valid_from")).alias("until"))
    priced = days.join(entries, (F.col("product_id") == F.col("priced_id")) & (F.col("order_date") >= F.col("valid_from"))
                       & (F.col("until").isNull() | (F.col("order_date") < F.col("until"))), "left")
    counts = F.col("list_price").isNotNull() & F.col("unit_cost").isNotNull() & (F.col("whole") > 0)
    total = lambda value: F.sum(F.when(counts, value)).cast("decimal(38,4)")
    sums = priced.join(extract_products(order_lines).select("product_id", "category", "sub_category"), "product_id").groupBy(
        "category", "sub_category", "discount_band").agg(
        F.sum("lines").alias("lines"), F.coalesce(F.sum(F.when(counts, F.col("whole"))), F.lit(0)).alias("priced_lines"),
        total(F.col("quantity") * F.col("list_price")).alias("list_value"), total(F.col("sales")).alias("revenue"),
        total(F.col("profit")).alias("booked_profit"), total(F.col("quantity") * F.col("unit_cost")).alias("cost"))
    money = lambda value, name: value.cast("decimal(38,4)").alias(name)
    forgone, cost_profit = F.col("list_value") - F.col("revenue"), F.col("revenue") - F.col("cost")
    return sums.select(
        "category", "sub_category", "discount_band", "lines", "priced_lines", "list_value", "revenue",
        money(forgone, "forgone"),
        (100 * F.try_divide(forgone.cast("double"), F.col("list_value").cast("double"))).alias("forgone_pct"),
        "booked_profit", money(cost_profit, "cost_profit"), money(F.col("booked_profit") - cost_profit, "profit_gap"))
