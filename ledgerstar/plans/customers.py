"""Customer reports: value, recency, cohorts, churn, namesakes and concentration.

The customer of an order is its header customer; a customer's name and
segment are those of their first line. Plans aggregate to one row per order
or per customer before joining the customer table, so a customer with a
very large share of the lines is combined map-side rather than joined line
by line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.bands import order_value_band
from ..functions.numeric import exact_ratio, rounded
from ..operators.spread import join_spread
from ..operators.star import extract_customers, extract_orders, order_totals
from ..session import ensure_checkpoint_dir
from .reports import customer_revenue


def _month(col: str = "order_date"):
    return F.date_format(col, "yyyy-MM")


def customer_rfm(order_lines: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value of every customer with orders,
    recency counted from the latest order date of all orders."""
    orders = order_totals(order_lines, ["customer_id", "order_date"])
    reference = orders.select(F.max("order_date")).scalar()
    per_customer = orders.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("value").alias("monetary"),
    )
    return per_customer.select(
        "customer_id", "first_order_date", "last_order_date",
        F.datediff(reference, F.col("last_order_date")).cast("bigint").alias("recency_days"),
        "frequency", rounded("monetary").alias("monetary"))


def cohort_retention(order_lines: DataFrame) -> DataFrame:
    """Share of each first-order-month cohort still ordering N months later."""
    headers = extract_orders(order_lines).select("customer_id", "order_date")
    index = F.year("order_date") * 12 + F.month("order_date") - 1
    active = headers.select("customer_id", index.alias("m")).distinct()
    first = active.groupBy("customer_id").agg(F.min("m").alias("c"))
    joined = active.join(first, "customer_id")
    cells = joined.groupBy("c", (F.col("m") - F.col("c")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("active"))
    sizes = first.groupBy("c").agg(F.count(F.lit(1)).alias("cohort_size"))
    cohort = F.format_string("%04d-%02d", F.floor(F.col("c") / 12).cast("int"),
                             (F.col("c") % 12 + 1).cast("int"))
    return cells.join(sizes, "c").select(
        cohort.alias("cohort"), F.col("months_since").cast("bigint"),
        F.col("active").cast("bigint"), F.col("cohort_size").cast("bigint"),
        exact_ratio("active", "cohort_size", 2, percent=True).alias("retention_pct"))


def churned_customers(order_lines: DataFrame, window_days: int = 365) -> DataFrame:
    """Customers whose last order is more than ``window_days`` before the
    latest order date of all orders, per segment, with their lifetime sales."""
    orders = order_totals(order_lines, ["customer_id", "order_date"])
    ensure_checkpoint_dir(order_lines.sparkSession)
    # One row per customer; stored so the latest date and the counts share one read.
    per_customer = orders.groupBy("customer_id").agg(
        F.max("order_date").alias("last"), F.sum("value").alias("revenue")).checkpoint(eager=True)
    reference = per_customer.agg(F.max("last")).first()[0]
    churned = F.datediff(F.lit(reference), F.col("last")) > window_days
    segments = extract_customers(order_lines).select("customer_id", "segment")
    groups = per_customer.join(segments, "customer_id").groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(churned).alias("churned"),
        F.sum(F.when(churned, F.col("revenue"))).alias("churned_revenue"),
    )
    return groups.select(
        "segment", F.col("customers").cast("bigint"), F.col("churned").cast("bigint"),
        exact_ratio("churned", "customers", 2, percent=True).alias("churn_pct"),
        rounded(F.coalesce("churned_revenue", F.lit(0))).alias("churned_revenue"))


def customer_namesakes(order_lines: DataFrame) -> DataFrame:
    """Customer names held by two or more customer ids, with the ids and their
    combined revenue."""
    names = extract_customers(order_lines).select("customer_id", "customer_name")
    revenue = customer_revenue(order_lines).select("customer_id", "revenue")
    shared = (names.where(F.col("customer_name").isNotNull())
              .join(revenue, "customer_id", "left")
              .groupBy("customer_name").agg(
                  F.count(F.lit(1)).alias("customer_ids"),
                  F.array_join(F.array_sort(F.collect_list("customer_id")), ",").alias("ids"),
                  F.sum("revenue").alias("revenue"))
              .where(F.col("customer_ids") >= 2))
    return shared.select("customer_name", F.col("customer_ids").cast("bigint"), "ids",
                         rounded("revenue").alias("revenue"))


def new_vs_returning_revenue(order_lines: DataFrame) -> DataFrame:
    """Monthly revenue from customers' first orders against their later orders."""
    orders = order_totals(order_lines, ["customer_id", "order_date"])
    first = orders.groupBy("customer_id").agg(
        F.min(F.struct("order_date", "order_id")).alias("_f")).select(
        "customer_id", F.col("_f.order_id").alias("first_order_id"))
    flagged = join_spread(orders, first, "customer_id", ["order_id"], counted=order_lines).withColumn(
        "is_first", F.col("order_id") == F.col("first_order_id"))
    groups = flagged.groupBy(_month().alias("month")).agg(
        F.sum(F.when(F.col("is_first"), F.col("value")).otherwise(0)).alias("new"),
        F.sum(F.when(~F.col("is_first"), F.col("value")).otherwise(0)).alias("returning"),
        F.count_if(F.col("is_first")).alias("new_customers"),
    )
    return groups.select("month", rounded("new").alias("new_revenue"),
                         rounded("returning").alias("returning_revenue"),
                         F.col("new_customers").cast("bigint"))


def order_value_bands(order_lines: DataFrame) -> DataFrame:
    """Orders, revenue and mean lines per order, by segment and order-value band."""
    orders = order_totals(order_lines, ["customer_id"]).withColumn(
        "value", F.coalesce("value", F.lit(0)))
    segments = extract_customers(order_lines).select("customer_id", "segment")
    per_customer = orders.groupBy("customer_id", order_value_band("value").alias("value_band")
                                  ).agg(F.count(F.lit(1)).alias("orders"),
                                        F.sum("value").alias("revenue"),
                                        F.sum("lines").alias("lines"))
    groups = per_customer.join(segments, "customer_id").groupBy("segment", "value_band").agg(
        F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"),
        F.sum("lines").alias("lines"))
    return groups.select("segment", "value_band", F.col("orders").cast("bigint"),
                         rounded("revenue").alias("revenue"),
                         exact_ratio("lines", "orders", 2).alias("avg_lines"))


def hot_key_revenue_split(order_lines: DataFrame) -> DataFrame:
    """Monthly revenue of the single largest customer against all others.

    The largest customer is found first (ties by smallest id) and used as a
    scalar, so the monthly split is a plain aggregate by month that never
    routes the hot customer's orders to one task.
    """
    orders = order_totals(order_lines, ["customer_id", "order_date"])
    per_customer = orders.groupBy("customer_id").agg(F.sum("value").alias("revenue"))
    top = (per_customer.orderBy(F.desc("revenue"), F.asc("customer_id")).limit(1)
           .select("customer_id").scalar())
    flagged = orders.withColumn("is_top", F.col("customer_id") == top)
    is_top = F.col("is_top")
    groups = flagged.groupBy(_month().alias("month")).agg(
        F.sum(F.when(is_top, F.col("value")).otherwise(0)).alias("top"),
        F.sum(F.when(~is_top, F.col("value")).otherwise(0)).alias("other"),
        F.sum("value").alias("all"),
    )
    return groups.select("month", top.alias("top_customer_id"), rounded("top").alias("top_revenue"),
                         rounded("other").alias("other_revenue"),
                         exact_ratio("top", "all", 2, percent=True).alias("top_share_pct"))


def segment_region_matrix(order_lines: DataFrame) -> DataFrame:
    """Each segment's share of its region's revenue and each region's share of
    its segment's revenue."""
    orders = order_totals(order_lines, ["customer_id", "region"])
    per_customer = orders.groupBy("customer_id", "region").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("value").alias("revenue"))
    segments = extract_customers(order_lines).select("customer_id", "segment")
    cells = per_customer.join(segments, "customer_id").groupBy("region", "segment").agg(
        F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    # Regions x segments is a small table, so these windows stay small.
    region_total = F.sum("revenue").over(Window.partitionBy("region"))
    segment_total = F.sum("revenue").over(Window.partitionBy("segment"))
    return cells.select(
        "region", "segment", F.col("orders").cast("bigint"), rounded("revenue").alias("revenue"),
        exact_ratio(F.col("revenue"), region_total, 2, percent=True).alias("region_share_pct"),
        exact_ratio(F.col("revenue"), segment_total, 2, percent=True).alias("segment_share_pct"))


def customer_lifetime_value(order_lines: DataFrame) -> DataFrame:
    """Per customer: value to date and a cohort-based projection of next year.

    Orders count when they have a customer and an order date. A customer's
    cohort is the year of their first order. The yearly revenue rate is
    revenue over the calendar years from the first to the last order. A
    cohort's retention is the share of its (customer, year) pairs, in years
    before the last year of data, whose customer orders again the next year;
    the projection is the customer's yearly rate times their cohort's
    retention (null when the cohort has no year to follow up).

    Everything is reduced to one row per (customer, year) before any join,
    so a customer holding a large share of the lines adds a handful of rows.
    """
    orders = order_totals(order_lines, ["customer_id", "order_date"]).where(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    ensure_checkpoint_dir(order_lines.sparkSession)
    # Read by four branches below: stored once, so the lines are scanned once.
    years = orders.groupBy("customer_id", F.year("order_date").alias("year")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("value").alias("revenue"),
        F.sum("profit").alias("profit")).checkpoint(eager=True)
    per_customer = years.groupBy("customer_id").agg(
        F.min("year").alias("cohort_year"), F.max("year").alias("last_year"),
        F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"),
        F.sum("profit").alias("profit"), F.count(F.lit(1)).alias("active_years"))
    last_year = years.agg(F.max("year")).first()[0]
    following = years.select("customer_id", (F.col("year") - 1).alias("year"),
                             F.lit(1).alias("again"))
    followed = (years.where(F.col("year") < F.lit(last_year)).select("customer_id", "year")
                .join(following, ["customer_id", "year"], "left")
                .join(per_customer.select("customer_id", "cohort_year"), "customer_id"))
    retention = followed.groupBy("cohort_year").agg(
        F.count(F.lit(1)).alias("eligible"),
        F.coalesce(F.sum("again"), F.lit(0)).alias("retained"))
    span = F.col("last_year") - F.col("cohort_year") + 1
    out = per_customer.join(retention, "cohort_year", "left")
    return out.select(
        "customer_id", F.col("cohort_year").cast("int"), F.col("orders").cast("bigint"),
        rounded("revenue").alias("revenue"), rounded("profit").alias("profit"),
        F.col("active_years").cast("bigint"),
        exact_ratio(F.col("revenue"), span, 2).alias("annual_revenue"),
        exact_ratio("retained", "eligible", 1, percent=True).alias("cohort_retention_pct"),
        exact_ratio(F.col("revenue") * F.col("retained"), span * F.col("eligible"), 2)
        .alias("projected_revenue"))
