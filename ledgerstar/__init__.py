"""Retail order-line analytics on Spark.

The library reads a flat extract of order lines (one row per product line of
an order, with customer, product and order attributes repeated on every line),
normalises it into customers, products, orders and order items, checks the
integrity of that star, stores it as Parquet, and answers business questions
about profitability, growth, customers, discounts, returns and shipping.

Every job is a DataFrame plan: Catalyst prunes columns and pushes filters into
the Parquet scan, aggregates combine map-side before they shuffle, and joins
are left to adaptive query execution, which broadcasts a side only after
measuring it.
"""

__all__ = ["schema", "session"]
