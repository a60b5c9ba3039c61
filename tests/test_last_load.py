"""Loads replace each other, failed ones change nothing, and reports read the last good one."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ledgerstar import jobs
from ledgerstar.operators.storage import latest_version
from ledgerstar.plans.catalog import NAMED_REPORTS

from .conftest import assert_same_rows, rows_of


def _lines(spark, small_dir):
    return spark.read.parquet(os.path.join(small_dir, "order_lines.parquet")).fillna("unknown").fillna(0)


def test_exported_report_reads_back(spark, small_dir):
    exported = rows_of(jobs.export_report_csv(spark, small_dir))
    report = rows_of(jobs.subcategory_profitability(spark, small_dir))
    assert [r[:2] for r in exported] == [r[:2] for r in report]
    assert [float(r[2]) for r in exported] == [r[2] for r in report]


def test_estimates_stay_near_exact_values(spark, mid_dir):
    lines = spark.read.parquet(os.path.join(mid_dir, "order_lines.parquet"))
    first = lines.groupBy("order_id").agg(F.min(F.struct("row_id", "region", "order_date", "customer_id")).alias("h"))
    exact = {(r.region, r.month): r.n for r in first.groupBy(
        F.col("h.region").alias("region"), F.date_format("h.order_date", "yyyy-MM").alias("month")).agg(
        F.count_distinct("h.customer_id").alias("n")).collect()}
    got = {(r.region, r.month): r.customers_est for r in jobs.approx_distinct_customers(spark, mid_dir).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - n) <= max(1, 0.05 * n) for k, n in exact.items())


def test_sample_holds_about_a_hundredth_of_all_lines(spark, mid_dir):
    lines = spark.read.parquet(os.path.join(mid_dir, "order_lines.parquet")).select("row_id").distinct()
    sample = jobs.stratified_line_sample(spark, mid_dir)
    share = sample.count() / lines.count()
    assert 0.007 < share < 0.013
    assert sample.join(lines, "row_id", "left_anti").isEmpty()


def test_merged_lines_hold_every_id_once_and_reruns_agree(spark, small_dir):
    merged = jobs.upsert_corrected_lines(spark, small_dir)
    first = rows_of(merged)
    assert merged.count() == merged.select("row_id").distinct().count()
    known = jobs.ingest_raw_lines(spark, small_dir).select("row_id").union(
        spark.read.parquet(os.path.join(small_dir, "order_lines.parquet")).select("row_id")).distinct()
    assert merged.count() == known.count()
    assert_same_rows(rows_of(jobs.upsert_corrected_lines(spark, small_dir)), first)
