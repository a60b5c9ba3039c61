"""Counts that the eight reports can be read from, and that changes are added to.

Each tally is a small table of sums by key. Sums can be taken back, so after a merge
the orders that it touched are subtracted as they were and added as they are now; all
other lines stay uncounted. Values that can't be taken back, such as a largest number
of days, are kept as keys with the number of orders that have them.

The four tables are joined once for all tallies, not once for each report.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.bands import discount_band
from ..operators.matching import with_keys
from ..operators.star import Star
from . import reports

MONEY = "decimal(38,4)"
TALLIES = {
    "product_tally": ("region", "product_id"),
    "month_tally": ("month",),
    "discount_tally": ("discount",),
    "customer_tally": ("customer_id",),
    "shipping_tally": ("ship_mode", "region", "days"),
}
#: Sums of lines; each comes with the number of values in it, which tells nothing from zero.
SUMS = ("sales", "profit", "quantity")


def _added(rows: DataFrame, keys: tuple[str, ...], sums: list[Column]) -> DataFrame:
    return rows.groupBy(*keys).agg(*sums)


def count_star(star: Star) -> dict[str, DataFrame]:
    """All tallies of a star, or of a part of it that holds whole orders."""
    headers = star.orders.select("order_id", "customer_id", "region", F.date_format("order_date", "yyyy-MM").alias("month"))
    lines = [F.count(F.lit(1)).alias("lines")]
    for c in SUMS:
        lines += [F.coalesce(F.sum(c), F.lit(0)).cast(MONEY).alias(c), F.count(c).alias(f"{c}_n")]
    again = [F.sum(c).cast(MONEY if c in SUMS else "long").alias(c)
             for c in ("lines", *SUMS, *(f"{c}_n" for c in SUMS))]
    # Added up by order first, so that headers are joined to fewer rows. An order hardly ever
    # names a product twice, so for products that would add up nothing.
    sold = star.order_items.select("order_id", "product_id", *SUMS).join(headers.select("order_id", "region"), "order_id")
    orders = _added(star.order_items, ("order_id",), lines).join(headers, "order_id")
    found = {
        "product_tally": _added(sold, TALLIES["product_tally"], lines),
        "month_tally": _added(orders, TALLIES["month_tally"], again),
        "discount_tally": _added(star.order_items, TALLIES["discount_tally"], lines),
        "customer_tally": _added(orders, TALLIES["customer_tally"], [*again, F.count(F.lit(1)).alias("orders")]),
        "shipping_tally": star.orders.where("ship_date IS NOT NULL").groupBy(
            "ship_mode", "region", F.datediff("ship_date", "order_date").cast("long").alias("days")).agg(
            F.count(F.lit(1)).alias("lines")),
    }
    return found


def apply_changes(tallies: dict[str, DataFrame], before: Star, after: Star) -> dict[str, DataFrame]:
    """The tallies once the orders of ``before`` have become those of ``after``."""
    gone, new, result = count_star(before), count_star(after), {}
    for name, keys in TALLIES.items():
        measures = [c for c in tallies[name].columns if c not in keys]
        kinds = dict(tallies[name].dtypes)
        taken = gone[name].select(*keys, *[(-F.col(c)).cast(kinds[c]).alias(c) for c in measures])
        result[name] = (reduce(DataFrame.unionByName, (tallies[name], taken, new[name])).groupBy(*keys)
                        .agg(*[F.sum(c).cast(kinds[c]).alias(c) for c in measures]).where("lines > 0"))
    return result


def _sum(column: str) -> Column:
    """A sum of sums, null where no value went in."""
    return F.when(F.sum(f"{column}_n") > 0, F.sum(column))


def read_reports(tallies: dict[str, DataFrame], customers: DataFrame, products: DataFrame) -> dict[str, DataFrame]:
    """The eight reports by name, in their order."""
    sold = tallies["product_tally"].join(products, "product_id")
    revenue = _sum("sales").alias("revenue")
    months, buyers, discounts = tallies["month_tally"], tallies["customer_tally"], tallies["discount_tally"]
    bands = discounts.groupBy(discount_band("discount").alias("discount_band")).agg(
        F.sum("lines").alias("line_items"), revenue, _sum("profit").alias("profit"), _sum("quantity").alias("units"),
        F.sum("quantity_n").alias("counted"), F.min("discount").alias("_low"))
    shipped = tallies["shipping_tally"].groupBy("ship_mode", "region").agg(
        F.sum("lines").alias("orders"), F.sum(F.col("lines") * F.col("days")).alias("total_days"), F.max("days").alias("max_days"))
    per_customer = buyers.select("customer_id", F.when(F.col("sales_n") > 0, F.col("sales")).alias("revenue"), "orders")
    return {
        "subcategory_profitability": reports.profitability_table(
            sold.groupBy("category", "sub_category").agg(revenue, _sum("profit").alias("profit"))),
        "top_subcategories_by_region": reports.best_sellers_table(sold.groupBy("region", "sub_category").agg(revenue)),
        "monthly_revenue_growth": reports.growth_table(months.groupBy("month").agg(revenue)),
        "discount_band_impact": reports.bands_table(bands, counted="counted"),
        "top_customers": reports.top_customers_table(per_customer, customers),
        "cumulative_revenue": reports.running_total_table(months.groupBy(F.substring("month", 1, 4).alias("year")).agg(revenue)),
        "repeat_rate_by_segment": reports.repeat_table(per_customer.where("customer_id IS NOT NULL"), customers),
        "shipping_speed": reports.shipping_table(shipped),
    }


def keep_tallies(folders: dict[str, str], before: Star, after: Star, orders: DataFrame, version: str) -> dict[str, str]:
    """Store the tallies of a merge: counted once, then brought up to date from the changed ``orders``."""
    spark = orders.sparkSession
    stored = all(name in folders for name in TALLIES)
    if stored and orders.isEmpty():
        return {}
    part = lambda star: replace(star, orders=with_keys(star.orders, orders, "order_id"),
                                order_items=with_keys(star.order_items, orders, "order_id"))
    tallies = (apply_changes({name: spark.read.parquet(folders[name]) for name in TALLIES}, part(before), part(after))
               if stored else count_star(after))
    for name, table in tallies.items():
        table.write.parquet(f"{version}/{name}")
    return {name: f"{version}/{name}" for name in TALLIES}
