"""Streams over tables stored as folders: nothing is lost, and a later run resumes."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ledgerstar import jobs

from .conftest import assert_same_rows, rows_of


def _expected_months(lines):
    return lines.select("row_id", "order_date", "sales").distinct().groupBy(
        F.date_format("order_date", "yyyy-MM").alias("month")).agg(F.count("*"), F.sum("sales"))


def test_files_that_arrive_later_are_added_once(spark, small_dir, tmp_path):
    lines = spark.read.parquet(os.path.join(small_dir, "order_lines.parquet"))
    returns = spark.read.parquet(os.path.join(small_dir, "order_returns.parquet"))
    folder, early = str(tmp_path), F.col("row_id") % 3 != 0
    lines.where(early).repartition(2).write.parquet(f"{folder}/order_lines.parquet")
    returns.repartition(2).write.parquet(f"{folder}/order_returns.parquet")
    assert jobs.restartable_line_ingest(spark, folder).count() == lines.where(early).distinct().count()
    assert_same_rows(rows_of(jobs.streaming_monthly_revenue(spark, folder)), rows_of(_expected_months(lines.where(early))))

    # The rest arrives with copies of lines that are stored already.
    lines.where(~early | (F.col("row_id") % 7 == 0)).write.mode("append").parquet(f"{folder}/order_lines.parquet")
    for _ in range(2):
        assert_same_rows(rows_of(jobs.restartable_line_ingest(spark, folder)), rows_of(lines.distinct()))
        assert_same_rows(rows_of(jobs.streaming_monthly_revenue(spark, folder)), rows_of(_expected_months(lines)))
    known = lines.select("order_id").distinct()
    notices = returns.where("returned = 'Yes'").join(known, "order_id").groupBy("order_id").count()
    for _ in range(2):
        assert_same_rows(rows_of(jobs.streaming_return_flags(spark, folder).select("order_id", "notices")), rows_of(notices))
