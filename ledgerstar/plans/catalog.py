"""Running a report by name, or SQL text, over a stored star.

Over a star, reports are read from tallies: small tables of sums for which orders
and their items are joined once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.star import Star
from ..operators.storage import export_csv
from ..session import ensure_checkpoint_dir
from . import reports
from .tallies import count_star, read_reports

NAMED_REPORTS = {
    "subcategory_profitability": reports.subcategory_profitability,
    "top_subcategories_by_region": reports.top_subcategories_by_region,
    "monthly_revenue_growth": reports.monthly_revenue_growth,
    "discount_band_impact": reports.discount_band_impact,
    "top_customers": reports.top_customers,
    "cumulative_revenue": reports.cumulative_revenue,
    "repeat_rate_by_segment": reports.repeat_rate_by_segment,
    "shipping_speed": reports.shipping_speed,
}


def run_query(star: Star, name_or_sql: str, view_prefix: str = "") -> DataFrame:
    """Run a named report over the star, or SQL text over its four tables,
    registered as temporary views ``<prefix>customers`` and so on."""
    report = NAMED_REPORTS.get(name_or_sql)
    if report is not None:
        return read_reports(count_star(star), star.customers, star.products)[name_or_sql]
    spark = star.order_items.sparkSession
    for name, df in star.tables().items():
        df.createOrReplaceTempView(f"{view_prefix}{name}")
    return spark.sql(name_or_sql)


def publish_reports(star: Star, directory: str, tallies: dict[str, DataFrame] | None = None) -> DataFrame:
    """Answer every named report from a stored star, or its stored tallies, and write each as ``q1_results.csv`` and so on.

    Returns the cells: report, line (the row's place in the report, from 1),
    column_name, and the value as text_value or number_value. A report has a row
    for each month or group, so its rows are numbered in one task.
    """
    ensure_checkpoint_dir(star.orders.sparkSession)
    cells = None
    tallies = tallies or {name: tally.checkpoint() for name, tally in count_star(star).items()}
    for number, report in enumerate(read_reports(tallies, star.customers, star.products).values(), 1):
        rows = report.coalesce(1).withColumn("_line", F.monotonically_increasing_id() + 1).checkpoint()
        export_csv(rows.drop("_line"), directory, f"q{number}", single_file=True)
        values = [F.struct(
            F.lit(name).alias("column_name"),
            (F.col(name) if kind == "string" else F.lit(None).cast("string")).alias("text_value"),
            (F.lit(None) if kind == "string" else F.col(name)).cast("double").alias("number_value"))
            for name, kind in rows.dtypes if name != "_line"]
        found = rows.select(F.lit(f"q{number}").alias("report"), F.col("_line").alias("line"),
                            F.inline(F.array(*values)))
        cells = found if cells is None else cells.unionByName(found)
    return cells
