"""Normalising the flat extract into customers, products, orders and order items.

"First line" means the line with the lowest ``row_id`` among a key's lines.
Its attributes are taken together, never mixed across lines, with one
aggregate per key: ``min(struct(row_id, ...))`` combines map-side before the
shuffle, so a key that holds a large share of all lines (one very busy
customer, one best-selling product, or thousands of copies of one line) is
collapsed inside each task instead of landing whole on one reducer.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .matching import without_copies

LINE_KEY = "row_id"
#: Tasks that aggregate lines for each task that reads them: compressed files hold many lines a MB.
TASKS_PER_SCAN = 32
ORDER_HEADER = ("order_date", "ship_date", "ship_mode", "customer_id", "city", "state",
                "postal_code", "region")
PRODUCT_ATTRIBUTES = ("product_name", "category", "sub_category")
CUSTOMER_ATTRIBUTES = ("customer_name", "segment")
#: Keys with many lines of equal attributes; an order has too few lines for that.
REPEATING_KEYS = ("customer_id", "product_id")
ITEM_COLUMNS = ("row_id", "order_id", "product_id", "sales", "quantity", "discount", "profit")


def _unique(names: Iterable[str]) -> list[str]:
    return list(dict.fromkeys(names))


def distinct_lines(order_lines: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``row_id``.

    Rows that share a ``row_id`` are copies, equal in every column, so the
    distinct rows of the selected columns (which always include ``row_id``)
    are exactly the lines. Only ``columns`` are read, and the hash
    de-duplication combines map-side, so many copies of one line never reach
    a single task.
    """
    cols = _unique([LINE_KEY, *(columns or order_lines.columns)])
    return order_lines.select(*cols).distinct()


def first_line(key: str, columns: Sequence[str]) -> Column:
    """Aggregate: the key's lowest-row_id line, as a struct of ``columns``."""
    return F.min(F.struct(F.col(LINE_KEY), *[F.col(c) for c in columns]))


def first_line_attributes(order_lines: DataFrame, key: str,
                          columns: Sequence[str]) -> DataFrame:
    """One row per non-null ``key`` with ``columns`` from its lowest-row_id line.

    Nulls on that line are kept. Copies of a line are equal, so the result
    does not depend on de-duplication.
    """
    packed = first_line(key, columns).alias("_first")
    lines = order_lines.where(F.col(key).isNotNull())
    if key in REPEATING_KEYS:
        # The lowest row_id of equal attributes is found without sorting, the smallest struct isn't.
        lines = lines.groupBy(key, *columns).agg(F.min(LINE_KEY).alias(LINE_KEY))
    return (lines.groupBy(key).agg(packed)
            .select(key, *[F.col(f"_first.{c}").alias(c) for c in columns]))


def extract_customers(order_lines: DataFrame) -> DataFrame:
    """Customers table: customer_id, customer_name, segment."""
    return first_line_attributes(order_lines, "customer_id", CUSTOMER_ATTRIBUTES)


def extract_products(order_lines: DataFrame) -> DataFrame:
    """Products table: product_id, product_name, category, sub_category."""
    return first_line_attributes(order_lines, "product_id", PRODUCT_ATTRIBUTES)


def extract_orders(order_lines: DataFrame) -> DataFrame:
    """Orders table: order_id and the header of the order's first line."""
    return first_line_attributes(order_lines, "order_id", ORDER_HEADER)


def extract_order_items(order_lines: DataFrame) -> DataFrame:
    """Order items: the fact columns of every extract row, copies included."""
    return order_lines.select(*ITEM_COLUMNS)


@dataclass(frozen=True)
class Star:
    """The four normalised tables of one load."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    order_items: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {"customers": self.customers, "products": self.products,
                "orders": self.orders, "order_items": self.order_items}


def build_star(order_lines: DataFrame, collapse_copies: bool = True) -> Star:
    """Split the extract into the star; copies of a line collapse by default."""
    items = extract_order_items(order_lines)
    if collapse_copies:
        items = without_copies(items, LINE_KEY)
    return Star(extract_customers(order_lines), extract_products(order_lines),
                extract_orders(order_lines), items)


def joined_lines(tables: Star) -> DataFrame:
    """One row per order item with its order's header, that order's customer and its product."""
    # Customers join the orders, which are fewer than the lines.
    headers = tables.orders.join(tables.customers, "customer_id", "left")
    return (tables.order_items
            .join(headers, "order_id", "left")
            .join(tables.products, "product_id", "left")
            .select("row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id",
                    *CUSTOMER_ATTRIBUTES, "city", "state", "postal_code", "region", "product_id",
                    "category", "sub_category", "product_name", "sales", "quantity", "discount", "profit"))


def task_count(order_lines: DataFrame) -> int:
    """Into how many tasks to deal the lines, so that one holds few enough however large the table is.

    Without a number, small shuffled rows are gathered into few tasks, which then hold
    millions of lines each.
    """
    return TASKS_PER_SCAN * max(order_lines.rdd.getNumPartitions(), 1)


def order_totals(order_lines: DataFrame, header: Sequence[str] = ORDER_HEADER) -> DataFrame:
    """Per order: its header columns plus lines, units, value (sum sales), profit.

    The header and the sums come from one aggregate over distinct lines, so
    no join with the orders table is needed.
    """
    header = list(header)
    # Dealt by order first, so taking lines once and adding them up need no further shuffle.
    lines = distinct_lines(order_lines.select(*_unique(
        [LINE_KEY, "order_id", "sales", "quantity", "profit", *header])).repartition(task_count(order_lines), "order_id"))
    agg = lines.groupBy("order_id").agg(
        first_line("order_id", header).alias("_h"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum("sales").alias("value"),
        F.sum("profit").alias("profit"),
    )
    return agg.select("order_id", *[F.col(f"_h.{c}").alias(c) for c in header],
                      "lines", "units", "value", "profit")


def lines_with_header(order_lines: DataFrame, line_columns: Sequence[str],
                      header: Sequence[str]) -> DataFrame:
    """Distinct lines with the listed columns of their order's header.

    Header columns replace any same-named line column. The join is on
    ``order_id`` and is left to adaptive execution: it becomes a broadcast
    only when the measured orders side is small, and skewed order keys are
    split across tasks otherwise.
    """
    header = list(header)
    own = [c for c in line_columns if c not in header and c != "order_id"]
    lines = distinct_lines(order_lines.select(*_unique([LINE_KEY, "order_id", *own])).repartition(task_count(order_lines), "order_id"))
    head = first_line_attributes(order_lines, "order_id", header)
    return lines.join(head, "order_id")
