"""The eight business reports over the normalised extract, plus the two that
tie returns and regional managers to sales.

Conventions shared by every report:

* lines are the extract's rows taken once per ``row_id``;
* an order's header (date, ship date and mode, customer, geography, region)
  is its first line's, a product's category and names are its first line's,
  and a customer's name and segment are its first line's;
* money is summed exactly as decimal and only outputs are rounded, half away
  from zero, to doubles; a zero denominator gives null;
* text compares exactly and a null value is a group of its own.

Plans aggregate as early as they can (per product, per order or per
customer) and join the small aggregated sides afterwards, so the line table
itself is joined at most once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.bands import discount_band
from ..functions.numeric import exact_ratio, rounded
from ..operators.spread import join_spread
from ..operators.star import (
    distinct_lines,
    extract_customers,
    extract_orders,
    extract_products,
    first_line,
    lines_with_header,
    order_totals,
)


def subcategory_profitability(order_lines: DataFrame) -> DataFrame:
    """Revenue, profit and margin (ratio of sums) per category and sub-category,
    worst profit first."""
    lines = distinct_lines(order_lines, ["product_id", "sales", "profit", "category",
                                         "sub_category"])
    per_product = lines.groupBy("product_id").agg(
        F.sum("sales").alias("revenue"),
        F.sum("profit").alias("profit"),
        first_line("product_id", ["category", "sub_category"]).alias("_p"),
    )
    groups = (per_product
              .groupBy(F.col("_p.category").alias("category"),
                       F.col("_p.sub_category").alias("sub_category"))
              .agg(F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit")))
    return profitability_table(groups)


def profitability_table(groups: DataFrame) -> DataFrame:
    """The report from revenue and profit per category and sub_category."""
    out = groups.select(
        "category", "sub_category",
        rounded("revenue").alias("revenue"),
        rounded("profit").alias("profit"),
        exact_ratio("profit", "revenue", 1, percent=True).alias("margin_pct"),
    )
    return out.orderBy(F.col("profit").asc_nulls_first(), "category", "sub_category")


def top_subcategories_by_region(order_lines: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` best-selling sub-categories of each region; ties share a rank
    and leave gaps, so a region can return more than ``n`` rows."""
    lines = lines_with_header(order_lines, ["product_id", "sales"], ["region"])
    per_product = lines.groupBy("region", "product_id").agg(F.sum("sales").alias("revenue"))
    products = extract_products(order_lines).select("product_id", "sub_category")
    groups = (per_product.join(products, "product_id")
              .groupBy("region", "sub_category").agg(F.sum("revenue").alias("revenue")))
    return best_sellers_table(groups, n)


def best_sellers_table(groups: DataFrame, n: int = 3) -> DataFrame:
    """The report from revenue per region and sub_category."""
    rank = F.rank().over(Window.partitionBy("region").orderBy(F.col("revenue").desc()))
    ranked = groups.withColumn("rnk", rank.cast("bigint")).where(F.col("rnk") <= n)
    return (ranked.select("region", "sub_category", rounded("revenue").alias("revenue"), "rnk")
            .orderBy(F.col("region").asc_nulls_first(), "rnk", "sub_category"))


def _monthly_revenue(order_lines: DataFrame, fmt: str, name: str) -> DataFrame:
    orders = order_totals(order_lines, ["order_date"])
    return (orders.groupBy(F.date_format("order_date", fmt).alias(name))
            .agg(F.sum("value").alias("revenue")))


def monthly_revenue_growth(order_lines: DataFrame) -> DataFrame:
    """Revenue per order month against the previous month that has lines."""
    return growth_table(_monthly_revenue(order_lines, "yyyy-MM", "month"))


def growth_table(monthly: DataFrame) -> DataFrame:
    """The report from revenue per month."""
    # One row per calendar month, so a single ordered window stays small.
    prev = F.lag("revenue").over(Window.orderBy("month"))
    with_prev = monthly.withColumn("prev", prev)
    return with_prev.select(
        "month",
        rounded("revenue").alias("revenue"),
        rounded("prev").alias("prev_month"),
        exact_ratio(F.col("revenue") - F.col("prev"), F.col("prev"), 1,
                    percent=True).alias("growth_pct"),
    ).orderBy("month")


def discount_band_impact(order_lines: DataFrame,
                         edges: tuple[float, float] = (0.20, 0.40)) -> DataFrame:
    """Lines, revenue, profit, margin and mean quantity per discount band,
    ordered by each band's smallest discount."""
    lines = distinct_lines(order_lines, ["discount", "sales", "profit", "quantity"])
    groups = lines.groupBy(discount_band("discount", edges).alias("discount_band")).agg(
        F.count(F.lit(1)).alias("line_items"),
        F.sum("sales").alias("revenue"),
        F.sum("profit").alias("profit"),
        F.sum("quantity").alias("units"),
        F.min("discount").alias("_low"),
    )
    return bands_table(groups)


def bands_table(groups: DataFrame, counted: str = "line_items") -> DataFrame:
    """The report from the sums per discount_band; ``counted`` names the lines that the mean quantity is over."""
    return groups.orderBy("_low").select(
        "discount_band", "line_items",
        rounded("revenue").alias("revenue"),
        rounded("profit").alias("profit"),
        exact_ratio("profit", "revenue", 1, percent=True).alias("margin_pct"),
        exact_ratio("units", counted, 2).alias("avg_qty"),
    )


def customer_revenue(order_lines: DataFrame) -> DataFrame:
    """Per header customer: revenue (exact sum of sales) and orders with lines."""
    orders = order_totals(order_lines, ["customer_id"])
    return orders.groupBy("customer_id").agg(F.sum("value").alias("revenue"),
                                             F.count(F.lit(1)).alias("orders"))


def top_customers(order_lines: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the largest rounded revenue (ties by id), with
    their order count, average order value and share of all revenue."""
    return top_customers_table(customer_revenue(order_lines), extract_customers(order_lines), n)


def top_customers_table(per_customer: DataFrame, names: DataFrame, n: int = 10) -> DataFrame:
    """The report from revenue and orders per customer_id, and the customers table."""
    # Grand total as a scalar subquery: evaluated once, no window over all rows.
    total = per_customer.select(F.sum("revenue")).scalar()
    key = [F.desc(rounded("revenue")), F.asc("customer_id")]
    top = per_customer.orderBy(*key).limit(n)
    joined = top.join(names, "customer_id", "left")
    return joined.orderBy(*key).select(
        "customer_name", "segment",
        rounded("revenue").alias("revenue"),
        "orders",
        exact_ratio("revenue", "orders", 2).alias("avg_order_value"),
        exact_ratio(F.col("revenue"), total, 2, percent=True).alias("pct_of_total"),
    )


def cumulative_revenue(order_lines: DataFrame) -> DataFrame:
    """Revenue per order year and its running total across all years."""
    return running_total_table(_monthly_revenue(order_lines, "yyyy", "year"))


def running_total_table(yearly: DataFrame) -> DataFrame:
    """The report from revenue per year."""
    # One row per year, so a single ordered window stays small.
    running = F.sum("revenue").over(
        Window.orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return yearly.select("year", rounded("revenue").alias("revenue"),
                         rounded(running).alias("cumulative")).orderBy("year")


def orders_per_customer(order_lines: DataFrame) -> DataFrame:
    """Per header customer: the number of orders whose header names them."""
    headers = extract_orders(order_lines).select("order_id", "customer_id")
    return headers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"))


def repeat_rate_by_segment(order_lines: DataFrame) -> DataFrame:
    """One-time and repeat customers per segment, with the repeat share and
    the mean number of orders."""
    return repeat_table(orders_per_customer(order_lines), extract_customers(order_lines))


def repeat_table(per_customer: DataFrame, customers: DataFrame) -> DataFrame:
    """The report from orders per customer_id, and the customers table."""
    groups = per_customer.join(customers.select("customer_id", "segment"), "customer_id").groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("orders") == 1).alias("one_time"),
        F.count_if(F.col("orders") > 1).alias("repeat_customers"),
        F.sum("orders").alias("all_orders"),
    )
    out = groups.select(
        "segment", "customers", "one_time", "repeat_customers",
        exact_ratio("repeat_customers", "customers", 1, percent=True).alias("repeat_pct"),
        exact_ratio("all_orders", "customers", 2).alias("avg_orders"),
    )
    return out.orderBy(F.col("repeat_pct").desc_nulls_last(), "segment")


def shipping_speed(order_lines: DataFrame) -> DataFrame:
    """Calendar days from order to shipment per ship mode and region, one
    observation per shipped order."""
    headers = extract_orders(order_lines).where(F.col("ship_date").isNotNull())
    days = F.datediff("ship_date", "order_date").cast("bigint")
    groups = headers.groupBy("ship_mode", "region").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(days).alias("total_days"),
        F.max(days).alias("max_days"),
    )
    return shipping_table(groups)


def shipping_table(groups: DataFrame) -> DataFrame:
    """The report from orders, total_days and max_days per ship_mode and region."""
    out = groups.select("ship_mode", "region", "orders",
                        exact_ratio("total_days", "orders", 2).alias("avg_days"), "max_days")
    return out.orderBy(F.col("ship_mode").asc_nulls_first(), F.col("avg_days").desc(),
                       F.col("region").asc_nulls_first())


def returned_orders(order_returns: DataFrame) -> DataFrame:
    """Distinct order ids reported as returned ('Yes', exactly)."""
    return (order_returns.where(F.col("returned") == "Yes")
            .select("order_id").distinct()
            .withColumn("is_returned", F.lit(True)))


def return_rate_by_category(order_lines: DataFrame, order_returns: DataFrame) -> DataFrame:
    """Share of orders returned per product category; an order counts once in
    every category it has a line of."""
    pairs = order_lines.select("order_id", "product_id").distinct()
    categories = extract_products(order_lines).select("product_id", "category")
    per_order = join_spread(pairs, categories, "product_id", ["order_id"], counted=order_lines).select(
        "order_id", "category").distinct()
    flagged = per_order.join(returned_orders(order_returns), "order_id", "left")
    groups = flagged.groupBy("category").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("is_returned")).alias("returned_orders"),
    )
    out = groups.select(
        "category", "orders", "returned_orders",
        exact_ratio("returned_orders", "orders", 1, percent=True).alias("return_rate_pct"))
    return out.orderBy(F.col("return_rate_pct").desc_nulls_last(), "category")


def region_product_totals(order_lines: DataFrame) -> DataFrame:
    """Revenue and profit per (order region, product), from distinct lines."""
    lines = lines_with_header(order_lines, ["product_id", "sales", "profit"], ["region"])
    return lines.groupBy("region", "product_id").agg(F.sum("sales").alias("revenue"),
                                                     F.sum("profit").alias("profit"))


def losses_by_manager(order_lines: DataFrame, region_managers: DataFrame) -> DataFrame:
    """Sub-categories with negative total profit under each regional manager."""
    per_product = region_product_totals(order_lines)
    products = extract_products(order_lines).select("product_id", "sub_category")
    per_region = (per_product.join(products, "product_id")
                  .groupBy("region", "sub_category")
                  .agg(F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit")))
    managed = per_region.join(region_managers.select("region", "manager"), "region")
    groups = managed.groupBy("manager", "sub_category").agg(
        F.min("region").alias("region"),
        F.sum("revenue").alias("revenue"),
        F.sum("profit").alias("profit"),
    ).where(F.col("profit") < 0)
    out = groups.select("manager", "region", "sub_category",
                        rounded("revenue").alias("revenue"), rounded("profit").alias("profit"))
    return out.orderBy("profit", "manager", "sub_category")
