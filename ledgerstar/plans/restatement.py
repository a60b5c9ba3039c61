"""How each month's revenue was restated as late lines and corrections arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.delivery import dated_lines
from ..operators.star import distinct_lines
from ..session import ensure_checkpoint_dir


def revenue_as_known(order_lines: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Per order month, its lines and revenue as known at the end of every month since.

    A line counts in the version that was extracted last by then; a delivered
    version wins a tie. Every version adds its sales to its order month when it
    arrives, and takes them away when the next one does, so the figures are
    running totals over a table of months.
    """
    ensure_checkpoint_dir(order_lines.sparkSession)
    columns = ["row_id", "extracted_at", "order_date", "sales"]
    month = lambda c: F.trunc(F.col(c).cast("date"), "month")
    versions = distinct_lines(order_lines, columns).select(*columns, F.lit(0).alias("source")).unionByName(
        dated_lines(raw_lines)[0].select(*columns, F.lit(1).alias("source"))).select(
        "row_id", "extracted_at", "source", month("order_date").alias("order_month"),
        month("extracted_at").alias("known_month"), "sales").checkpoint()
    last = F.lit(versions.agg(F.max("known_month")).first()[0]).cast("date")

    # One version a month at most, so a line has no more of them than there are months.
    kept = versions.groupBy("row_id", "known_month").agg(
        F.max(F.struct("extracted_at", "source", "order_month", "sales")).alias("v")).withColumn(
        "replaced_month", F.lead("known_month").over(Window.partitionBy("row_id").orderBy("known_month")))
    sales = F.coalesce("v.sales", F.lit(0)).cast("decimal(18,4)")
    steps = kept.select(F.col("v.order_month").alias("order_month"), sales.alias("sales"), F.explode(F.array(
        F.struct(F.col("known_month").alias("at"), F.lit(1).alias("sign")),
        F.struct(F.col("replaced_month").alias("at"), F.lit(-1).alias("sign")))).alias("step")).where("step.at IS NOT NULL")
    changes = steps.groupBy("order_month", F.greatest("order_month", "step.at").alias("known_month")).agg(
        F.sum("step.sign").alias("lines"),
        F.sum(F.when(F.col("step.sign") > 0, F.col("sales")).otherwise(-F.col("sales"))).alias("revenue"))

    months = versions.select("order_month").distinct().where(F.col("order_month") <= last).select(
        "order_month", F.explode(F.sequence("order_month", last, F.expr("INTERVAL 1 MONTH"))).alias("known_month"))
    so_far = Window.partitionBy("order_month").orderBy("known_month")
    total = lambda c: F.coalesce(F.sum(c).over(so_far), F.lit(0))
    known = months.join(changes, ["order_month", "known_month"], "left").select(
        "order_month", "known_month", total("lines").cast("bigint").alias("lines"),
        total("revenue").cast("decimal(38,4)").alias("revenue"))
    latest = F.last("revenue").over(so_far.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    share = F.when(latest != 0, 100 * F.col("revenue").cast("double") / latest.cast("double"))
    label = lambda c: F.date_format(c, "yyyy-MM").alias(c)
    return known.withColumn("pct_of_latest", share).select(
        label("order_month"), label("known_month"), "lines", "revenue", "pct_of_latest")
