"""Sales reports: growth, seasonality, geography, products, baskets,
shipping and returns.

Same conventions as :mod:`ledgerstar.plans.reports`: lines once per row_id,
header fields from an order's first line, product fields from a product's
first line, exact decimal sums rounded only on output, and a null value as a
group of its own. Windows without a partition run only over small
aggregated tables (one row per day, month or year).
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
    first_line_attributes,
    lines_with_header,
    order_totals,
)
from .reports import returned_orders


def _month(col: str = "order_date"):
    return F.date_format(col, "yyyy-MM")


def yearly_category_growth(order_lines: DataFrame) -> DataFrame:
    """Revenue per category and order year against the same category's
    revenue in the year before."""
    lines = lines_with_header(order_lines, ["product_id", "sales"], ["order_date"])
    per_product = lines.groupBy(F.year("order_date").alias("year"), "product_id").agg(
        F.sum("sales").alias("revenue"))
    categories = extract_products(order_lines).select("product_id", "category")
    cells = (per_product.join(categories, "product_id")
             .groupBy("category", "year").agg(F.sum("revenue").alias("revenue")))
    # The year just before, if it has revenue: a one-year range frame over the
    # category's years (a handful of rows per category).
    year_before = Window.partitionBy("category").orderBy("year").rangeBetween(-1, -1)
    joined = cells.withColumn("prev", F.when(F.col("year").isNotNull() & F.col("category").isNotNull(),
                                             F.sum("revenue").over(year_before)))
    return joined.select(
        "category", F.col("year").cast("int"), rounded("revenue").alias("revenue"),
        rounded("prev").alias("prev_revenue"),
        exact_ratio(F.col("revenue") - F.col("prev"), F.col("prev"), 2,
                    percent=True).alias("growth_pct"))


def rolling_quarter_revenue(order_lines: DataFrame) -> DataFrame:
    """Monthly revenue per region with the total of that month and the two
    calendar months before it (empty months count zero)."""
    orders = order_totals(order_lines, ["region", "order_date"])
    index = F.year("order_date") * 12 + F.month("order_date") - 1
    monthly = orders.groupBy("region", index.alias("m")).agg(F.sum("value").alias("revenue"))
    # A range frame over the month index skips missing months as zeros.
    trailing = F.sum("revenue").over(Window.partitionBy("region").orderBy("m").rangeBetween(-2, 0))
    month = F.format_string("%04d-%02d", F.floor(F.col("m") / 12).cast("int"),
                            (F.col("m") % 12 + 1).cast("int"))
    return monthly.select("region", month.alias("month"), rounded("revenue").alias("revenue"),
                          rounded(trailing).alias("trailing_3m"))


def _region_product_customer(order_lines: DataFrame) -> DataFrame:
    """Distinct lines summed per (order region, order customer, product)."""
    lines = lines_with_header(order_lines, ["product_id", "sales", "profit"],
                              ["region", "customer_id"])
    return lines.groupBy("region", "customer_id", "product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sales").alias("revenue"),
        F.sum("profit").alias("profit"))


def revenue_cube(order_lines: DataFrame) -> DataFrame:
    """Lines, revenue and profit for all 8 groupings of region, category and
    segment, with the rolled-up columns marked.

    The cube runs over a pre-aggregated table of (region, category, segment)
    cells, so the expansion into 8 groupings never touches single lines.
    """
    base = _region_product_customer(order_lines)
    products = extract_products(order_lines).select("product_id", "category")
    segments = extract_customers(order_lines).select("customer_id", "segment")
    cells = (base.join(products, "product_id").join(segments, "customer_id")
             .groupBy("region", "category", "segment")
             .agg(F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"),
                  F.sum("profit").alias("profit")))
    cube = cells.cube("region", "category", "segment").agg(
        F.grouping("region").alias("gr"), F.grouping("category").alias("gc"),
        F.grouping("segment").alias("gs"),
        F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"),
        F.sum("profit").alias("profit"))
    rolled = F.concat(F.when(F.col("gr") == 1, "-").otherwise("r"),
                      F.when(F.col("gc") == 1, "-").otherwise("c"),
                      F.when(F.col("gs") == 1, "-").otherwise("s"))
    return cube.select(
        "region", "category", "segment",
        (F.col("gr") + F.col("gc") + F.col("gs")).cast("int").alias("level"),
        rolled.alias("rolled"), F.col("lines").cast("bigint"),
        rounded("revenue").alias("revenue"), rounded("profit").alias("profit"))


def region_year_pivot(order_lines: DataFrame,
                      years: tuple[int, ...] = (2014, 2015, 2016, 2017)) -> DataFrame:
    """Revenue per region with one column per order year and a total."""
    orders = order_totals(order_lines, ["region", "order_date"])
    year = F.year("order_date")
    groups = orders.groupBy("region").agg(
        *[F.sum(F.when(year == y, F.col("value"))).alias(f"y{y}") for y in years],
        F.sum("value").alias("total"))
    return groups.select("region",
                         *[rounded(F.coalesce(f"y{y}", F.lit(0))).alias(f"y{y}") for y in years],
                         rounded(F.coalesce("total", F.lit(0))).alias("total"))


def top_products_per_category(order_lines: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` best-selling products of each category, ties kept.

    The rank filter is planned as a group limit that keeps only each task's
    top rows per category before the shuffle.
    """
    lines = distinct_lines(order_lines, ["product_id", "sales", "quantity", "category",
                                         "product_name"])
    per_product = lines.groupBy("product_id").agg(
        F.sum("sales").alias("revenue"), F.sum("quantity").alias("units"),
        first_line("product_id", ["category", "product_name"]).alias("_p"))
    flat = per_product.select("product_id", "revenue", "units",
                              F.col("_p.category").alias("category"),
                              F.col("_p.product_name").alias("product_name"))
    rank = F.rank().over(Window.partitionBy("category").orderBy(F.col("revenue").desc()))
    ranked = flat.withColumn("rnk", rank).where(F.col("rnk") <= n)
    return ranked.select("category", "product_id", "product_name",
                         rounded("revenue").alias("revenue"), F.col("units").cast("bigint"),
                         F.col("rnk").cast("bigint"))


def product_sales_by_segment(order_lines: DataFrame) -> DataFrame:
    """Lines, units and revenue of every product in each customer segment.

    Lines are added up per customer and product before they meet the customers
    table. A customer with a large share of all lines is spread over tasks.
    """
    lines = lines_with_header(order_lines, ["product_id", "sales", "quantity"], ["customer_id"])
    bought = lines.groupBy("customer_id", "product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"), F.sum("sales").alias("revenue"))
    segments = extract_customers(order_lines).select("customer_id", "segment")
    totals = join_spread(bought, segments, "customer_id", ["product_id"]).groupBy("product_id", "segment").agg(
        F.sum("lines").alias("lines"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    return totals.join(extract_products(order_lines), "product_id").select(
        "product_id", "product_name", "segment", F.col("lines").cast("bigint"), F.col("units").cast("bigint"),
        rounded("revenue").alias("revenue"))


def basket_size_stats(order_lines: DataFrame) -> DataFrame:
    """Per order month: orders and mean lines, units and value per order."""
    orders = order_totals(order_lines, ["order_date"])
    groups = orders.groupBy(_month().alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("lines").alias("lines"), F.sum("units").alias("units"),
        F.count("units").alias("with_units"),
        F.sum("value").alias("value"), F.count("value").alias("with_value"),
        F.max("lines").alias("max_lines"))
    return groups.select(
        "month", F.col("orders").cast("bigint"),
        exact_ratio("lines", "orders", 2).alias("avg_lines"),
        exact_ratio("units", "with_units", 2).alias("avg_units"),
        exact_ratio("value", "with_value", 2).alias("avg_order_value"),
        F.col("max_lines").cast("bigint"))


def ship_mode_mix(order_lines: DataFrame) -> DataFrame:
    """Share of each region's orders per ship mode, with the mean order value."""
    orders = order_totals(order_lines, ["region", "ship_mode"])
    cells = orders.groupBy("region", "ship_mode").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("value").alias("value"),
        F.count("value").alias("with_value"))
    # Regions x ship modes is small, so the per-region total window stays small.
    region_orders = F.sum("orders").over(Window.partitionBy("region"))
    return cells.select(
        "region", "ship_mode", F.col("orders").cast("bigint"),
        exact_ratio(F.col("orders"), region_orders, 2, percent=True).alias("share_pct"),
        exact_ratio("value", "with_value", 2).alias("avg_order_value"))


def shipping_days_histogram(order_lines: DataFrame) -> DataFrame:
    """Orders per (ship mode, days to ship) with the cumulative share of the mode."""
    headers = extract_orders(order_lines).where(F.col("ship_date").isNotNull())
    days = F.datediff("ship_date", "order_date").cast("bigint")
    cells = headers.groupBy("ship_mode", days.alias("days")).agg(
        F.count(F.lit(1)).alias("orders"))
    w = Window.partitionBy("ship_mode")
    upto = F.sum("orders").over(w.orderBy("days").rowsBetween(Window.unboundedPreceding,
                                                             Window.currentRow))
    return cells.select("ship_mode", "days", F.col("orders").cast("bigint"),
                        exact_ratio(upto, F.sum("orders").over(w), 2,
                                    percent=True).alias("cum_pct"))


def state_city_revenue(order_lines: DataFrame) -> DataFrame:
    """Orders and revenue per (state, city) of the order, ranked within the state."""
    orders = order_totals(order_lines, ["state", "city"])
    cells = orders.groupBy("state", "city").agg(F.count(F.lit(1)).alias("orders"),
                                                 F.sum("value").alias("revenue"))
    rank = F.rank().over(Window.partitionBy("state").orderBy(F.col("revenue").desc_nulls_last()))
    return cells.select("state", "city", F.col("orders").cast("bigint"),
                        rounded("revenue").alias("revenue"), rank.cast("bigint").alias("rnk"))


def daily_revenue_anomalies(order_lines: DataFrame, days: int = 28,
                            threshold: float = 3.0) -> DataFrame:
    """Days whose revenue lies more than ``threshold`` population standard
    deviations from the mean of the ``days`` days before it.

    Days without orders count as zero between the first and last order date.
    """
    orders = order_totals(order_lines, ["order_date"])
    daily = orders.groupBy("order_date").agg(F.sum("value").alias("revenue"))
    span = orders.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("order_date"))
    filled = calendar.join(daily, "order_date", "left").withColumn(
        "revenue", F.coalesce("revenue", F.lit(0).cast("decimal(38,4)")))
    # One row per calendar day: a single ordered window stays small.
    w = Window.orderBy("order_date").rowsBetween(-days, -1)
    x = F.col("revenue").cast("double")
    stats = filled.select(
        "order_date", "revenue",
        F.count(F.lit(1)).over(w).alias("n"),
        F.sum("revenue").over(w).alias("trailing_sum"),
        F.avg(x).over(w).alias("mean"),
        F.stddev_pop(x).over(w).alias("sd"))
    z = (F.col("revenue").cast("double") - F.col("mean")) / F.col("sd")
    flagged = stats.where((F.col("n") == days) & (F.col("sd") > 0)).withColumn("z", z)
    return flagged.where(F.abs("z") > threshold).select(
        "order_date", rounded("revenue").alias("revenue"),
        exact_ratio(F.col("trailing_sum"), F.lit(days), 2).alias("trailing_mean"), "z")


def weekday_revenue_profile(order_lines: DataFrame) -> DataFrame:
    """Orders, revenue and mean order value per weekday (1 = Monday)."""
    orders = order_totals(order_lines, ["order_date"])
    groups = orders.groupBy((F.weekday("order_date") + 1).alias("weekday")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("value").alias("revenue"))
    return groups.select(F.col("weekday").cast("int"), F.col("orders").cast("bigint"),
                         rounded("revenue").alias("revenue"),
                         exact_ratio("revenue", "orders", 2).alias("avg_order_value"))


def discount_band_by_category(order_lines: DataFrame) -> DataFrame:
    """Discount-band volume, revenue, profit, margin and mean quantity per category."""
    lines = distinct_lines(order_lines, ["product_id", "discount", "sales", "profit", "quantity"])
    per_product = lines.groupBy("product_id", discount_band("discount").alias("discount_band")
                                ).agg(F.count(F.lit(1)).alias("line_items"),
                                      F.sum("sales").alias("revenue"),
                                      F.sum("profit").alias("profit"),
                                      F.sum("quantity").alias("units"))
    categories = extract_products(order_lines).select("product_id", "category")
    groups = per_product.join(categories, "product_id").groupBy("category", "discount_band").agg(
        F.sum("line_items").alias("line_items"), F.sum("revenue").alias("revenue"),
        F.sum("profit").alias("profit"), F.sum("units").alias("units"))
    return groups.select(
        "category", "discount_band", F.col("line_items").cast("bigint"),
        rounded("revenue").alias("revenue"), rounded("profit").alias("profit"),
        exact_ratio("profit", "revenue", 2, percent=True).alias("margin_pct"),
        exact_ratio("units", "line_items", 2).alias("avg_qty"))


def monthly_seasonality_index(order_lines: DataFrame) -> DataFrame:
    """Per calendar month: mean, min and max over years of the month's revenue
    relative to its year's average month."""
    orders = order_totals(order_lines, ["order_date"])
    cells = orders.groupBy(F.year("order_date").alias("y"), F.month("order_date").alias("m")
                           ).agg(F.sum("value").alias("revenue"))
    # One row per (year, month): the per-year total window stays small.
    year_total = F.sum("revenue").over(Window.partitionBy("y"))
    index = F.try_divide((F.col("revenue") * 12).cast("decimal(28,4)"),
                         year_total.cast("decimal(28,4)"))
    with_index = cells.withColumn("idx", index)
    groups = with_index.groupBy("m").agg(
        F.count(F.lit(1)).alias("years"), F.avg("idx").alias("avg_idx"),
        F.min("idx").alias("min_idx"), F.max("idx").alias("max_idx"))
    return groups.select(F.col("m").cast("int").alias("month_of_year"),
                         F.col("years").cast("bigint"),
                         rounded("avg_idx").alias("avg_index"),
                         rounded("min_idx").alias("min_index"),
                         rounded("max_idx").alias("max_index"))


def product_lifecycle(order_lines: DataFrame) -> DataFrame:
    """Each product's first and last sale date, active months, lines, units,
    revenue and profit."""
    lines = lines_with_header(order_lines, ["product_id", "sales", "quantity", "profit"],
                              ["order_date"])
    per_month = lines.groupBy("product_id", _month().alias("month")).agg(
        F.min("order_date").alias("first"), F.max("order_date").alias("last"),
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"),
        F.sum("sales").alias("revenue"), F.sum("profit").alias("profit"))
    groups = per_month.groupBy("product_id").agg(
        F.min("first").alias("first_sold"), F.max("last").alias("last_sold"),
        F.count(F.lit(1)).alias("active_months"), F.sum("lines").alias("lines"),
        F.sum("units").alias("units"), F.sum("revenue").alias("revenue"),
        F.sum("profit").alias("profit"))
    return groups.select("product_id", "first_sold", "last_sold",
                         F.col("active_months").cast("bigint"), F.col("lines").cast("bigint"),
                         F.col("units").cast("bigint"), rounded("revenue").alias("revenue"),
                         rounded("profit").alias("profit"))


def late_arrival_report(order_lines: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Per arrival month: lines, late lines, the largest lag and late revenue."""
    lines = distinct_lines(order_lines, ["order_date", "extracted_at", "sales"])
    lag = F.datediff(F.to_date("extracted_at"), F.col("order_date"))
    late = lag > late_after_days
    groups = lines.groupBy(F.date_format("extracted_at", "yyyy-MM").alias("arrival_month")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(late).alias("late_lines"),
        F.max(lag).alias("max_lag_days"),
        F.sum(F.when(late, F.col("sales")).otherwise(0)).alias("late_revenue"))
    return groups.select("arrival_month", F.col("lines").cast("bigint"),
                         F.col("late_lines").cast("bigint"),
                         F.col("max_lag_days").cast("bigint"),
                         rounded("late_revenue").alias("late_revenue"))


def _orders_with_returns(order_lines: DataFrame, order_returns: DataFrame,
                         header: list[str]) -> DataFrame:
    orders = order_totals(order_lines, header)
    flags = returned_orders(order_returns)
    return orders.join(flags, "order_id", "left").withColumn(
        "is_returned", F.coalesce("is_returned", F.lit(False)))


def manager_scorecard(order_lines: DataFrame, order_returns: DataFrame,
                      region_managers: DataFrame) -> DataFrame:
    """Orders, revenue, profit, margin and return rate per regional manager;
    managers whose region has no orders show zeros."""
    orders = _orders_with_returns(order_lines, order_returns, ["region"])
    per_region = orders.groupBy("region").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("value").alias("revenue"),
        F.sum("profit").alias("profit"), F.count_if("is_returned").alias("returned_orders"))
    managed = region_managers.select("manager", "region").join(per_region, "region", "left")
    groups = managed.groupBy("manager").agg(
        F.min("region").alias("region"),
        F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
        F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"),
        F.coalesce(F.sum("profit"), F.lit(0)).alias("profit"),
        F.coalesce(F.sum("returned_orders"), F.lit(0)).alias("returned_orders"))
    return groups.select(
        "manager", "region", F.col("orders").cast("bigint"),
        rounded("revenue").alias("revenue"), rounded("profit").alias("profit"),
        exact_ratio("profit", "revenue", 2, percent=True).alias("margin_pct"),
        F.col("returned_orders").cast("bigint"),
        exact_ratio("returned_orders", "orders", 2, percent=True).alias("return_rate_pct"))


def returned_revenue_by_region(order_lines: DataFrame, order_returns: DataFrame) -> DataFrame:
    """Lines, revenue and profit of returned orders per (region, category),
    and their share of the group's revenue."""
    head = first_line_attributes(order_lines, "order_id", ["region"])
    flagged = head.join(returned_orders(order_returns), "order_id", "left").withColumn(
        "is_returned", F.coalesce("is_returned", F.lit(False)))
    lines = distinct_lines(order_lines, ["order_id", "product_id", "sales", "profit"])
    joined = lines.join(flagged, "order_id")
    ret = F.col("is_returned")
    per_product = joined.groupBy("region", "product_id").agg(
        F.count_if(ret).alias("returned_lines"),
        F.sum(F.when(ret, F.col("sales")).otherwise(0)).alias("returned_revenue"),
        F.sum(F.when(ret, F.col("profit")).otherwise(0)).alias("returned_profit"),
        F.sum("sales").alias("revenue"))
    categories = extract_products(order_lines).select("product_id", "category")
    groups = per_product.join(categories, "product_id").groupBy("region", "category").agg(
        F.sum("returned_lines").alias("returned_lines"),
        F.sum("returned_revenue").alias("returned_revenue"),
        F.sum("returned_profit").alias("returned_profit"),
        F.sum("revenue").alias("revenue"))
    return groups.select(
        "region", "category", F.col("returned_lines").cast("bigint"),
        rounded("returned_revenue").alias("returned_revenue"),
        rounded("returned_profit").alias("returned_profit"),
        exact_ratio("returned_revenue", "revenue", 2, percent=True).alias("share_pct"))
