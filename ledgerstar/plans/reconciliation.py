"""Cross-checks that the reports' unrounded totals agree with the lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.bands import discount_band
from ..operators.star import distinct_lines, extract_customers, first_line, order_totals
from .reports import orders_per_customer

_AMOUNT = "decimal(38,4)"


def report_reconciliation(order_lines: DataFrame) -> DataFrame:
    """One row per check: expected and actual totals and whether they agree."""
    lines = distinct_lines(order_lines, ["order_id", "product_id", "sales", "discount",
                                         "sub_category", "category"])
    total = lines.select(F.sum("sales").cast(_AMOUNT)).scalar()
    by_subcategory = (lines.groupBy("product_id").agg(
        F.sum("sales").alias("revenue"),
        first_line("product_id", ["category", "sub_category"]).alias("_p"))
        .groupBy("_p.category", "_p.sub_category").agg(F.sum("revenue").alias("revenue")))
    orders = order_totals(order_lines, ["order_date"])
    by_month = orders.groupBy(F.date_format("order_date", "yyyy-MM")).agg(
        F.sum("value").alias("revenue"))
    by_year = orders.groupBy(F.date_format("order_date", "yyyy")).agg(
        F.sum("value").alias("revenue"))
    by_band = lines.groupBy(discount_band("discount")).agg(F.sum("sales").alias("revenue"))
    checks = []
    for name, groups in (("total_sales_by_subcategory", by_subcategory),
                         ("total_sales_by_month", by_month),
                         ("total_sales_by_band", by_band),
                         ("total_sales_by_year", by_year)):
        checks.append(groups.agg(F.sum("revenue").cast(_AMOUNT).alias("actual"))
                      .select(F.lit(name).alias("check_name"), total.alias("expected"), "actual"))
    per_customer = orders_per_customer(order_lines).join(
        extract_customers(order_lines).select("customer_id", "segment"), "customer_id")
    split = per_customer.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("orders") == 1).alias("one_time"),
        F.count_if(F.col("orders") > 1).alias("repeat_customers"))
    checks.append(split.agg(
        F.sum("customers").cast(_AMOUNT).alias("expected"),
        (F.sum("one_time") + F.sum("repeat_customers")).cast(_AMOUNT).alias("actual"))
        .select(F.lit("customers_split").alias("check_name"), "expected", "actual"))
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out.select("check_name", F.col("expected").cast(_AMOUNT),
                      F.col("actual").cast(_AMOUNT),
                      F.coalesce(F.col("expected") == F.col("actual"), F.lit(False)).alias("ok"))
