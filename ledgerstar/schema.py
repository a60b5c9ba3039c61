"""Fixed schemas of the extract, the later text delivery and the four-table star."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)

# The flat extract: one row per product line of an order.
ORDER_LINES = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("ship_date", T.DateType()),
    T.StructField("ship_mode", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("sub_category", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("sales", MONEY),
    T.StructField("quantity", T.LongType()),
    T.StructField("discount", T.DoubleType()),
    T.StructField("profit", MONEY),
    T.StructField("extracted_at", T.TimestampNTZType()),
])

LINE_COLUMNS = tuple(f.name for f in ORDER_LINES.fields)

# The same columns exactly as read from a text file: nothing typed or trimmed.
RAW_LINES = T.StructType([T.StructField(name, T.StringType()) for name in LINE_COLUMNS])

ORDER_RETURNS = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("returned", T.StringType()),
])

REGION_MANAGERS = T.StructType([
    T.StructField("region", T.StringType()),
    T.StructField("manager", T.StringType()),
])

TABLE_SCHEMAS = {
    "order_lines": ORDER_LINES,
    "raw_lines": RAW_LINES,
    "order_returns": ORDER_RETURNS,
    "region_managers": REGION_MANAGERS,
}


def _pick(*names: str) -> T.StructType:
    by_name = {f.name: f for f in ORDER_LINES.fields}
    return T.StructType([by_name[n] for n in names])


# The normalised star. The first column of each table is its key.
CUSTOMERS = _pick("customer_id", "customer_name", "segment")
PRODUCTS = _pick("product_id", "product_name", "category", "sub_category")
ORDERS = _pick("order_id", "order_date", "ship_date", "ship_mode", "customer_id",
               "city", "state", "postal_code", "region")
ORDER_ITEMS = _pick("row_id", "order_id", "product_id", "sales", "quantity",
                    "discount", "profit")

STAR_SCHEMAS = {
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "orders": ORDERS,
    "order_items": ORDER_ITEMS,
}

# Declared integrity rules of the star.
PRIMARY_KEYS = {
    "customers": "customer_id",
    "products": "product_id",
    "orders": "order_id",
    "order_items": "row_id",
}

NOT_NULL = {
    "customers": ("customer_name", "segment"),
    "products": ("product_name", "category", "sub_category"),
    "orders": ("order_date", "customer_id", "region"),
    "order_items": ("order_id", "product_id", "sales", "quantity", "discount", "profit"),
}

# (child table, child column, parent table, parent column)
FOREIGN_KEYS = (
    ("orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
)
