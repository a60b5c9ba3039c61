"""Jobs whose source has changed since their last run give what a first run would."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerstar import jobs
from ledgerstar.plans.catalog import NAMED_REPORTS
from ledgerstar.schema import LINE_COLUMNS
from ledgerstar.sources.tables import read_table

from .conftest import assert_same_rows, rows_of


def _tables(spark, source, folder, keep):
    """Write the tables to ``folder``, the lines cut down to those that ``keep`` names."""
    for name in ("order_lines", "raw_lines", "order_returns"):
        rows = spark.read.parquet(os.path.join(source, f"{name}.parquet"))
        if name == "order_lines":
            rows.where(keep).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
        elif not os.path.exists(f"{folder}/{name}.parquet"):
            rows.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


MORE, LESS = "row_id % 3 > 0", "row_id % 3 > 0 AND year(order_date) > 2014"


@pytest.mark.parametrize("job, first, second", [
    (jobs.incremental_star_load, MORE, "true"), (jobs.partitioned_line_archive, "true", LESS),
    (jobs.streaming_return_flags, MORE, "true"), (jobs.reports_after_delivery, "true", LESS)])
def test_a_later_run_equals_a_first_one(spark, small_dir, tmp_path, job, first, second):
    rows_of(job(spark, _tables(spark, small_dir, tmp_path / "changing", first)))
    later = rows_of(job(spark, _tables(spark, small_dir, tmp_path / "changing", second)))
    assert_same_rows(later, rows_of(job(spark, _tables(spark, small_dir, tmp_path / "fresh", second))))


def test_reports_show_a_merged_delivery(spark, small_dir, tmp_path):
    folder = _tables(spark, small_dir, tmp_path / "tables", "true")
    raw = read_table(spark, folder, "raw_lines")
    half = F.pmod(F.xxhash64("row_id"), F.lit(2)) == 0
    raw.where(half).write.parquet(f"{tmp_path}/half")
    whole = raw.collect()
    # The first delivery counts everything, the second only what it changed.
    spark.read.parquet(f"{tmp_path}/half").write.mode("overwrite").parquet(f"{folder}/raw_lines.parquet")
    jobs.reports_after_delivery(spark, folder).collect()
    spark.createDataFrame(whole, raw.schema).write.mode("overwrite").parquet(f"{folder}/raw_lines.parquet")
    cells = jobs.reports_after_delivery(spark, folder).collect()
    lines = jobs.incremental_star_load(spark, folder)
    lines = lines.select(*[c if c in lines.columns else F.lit(None).alias(c) for c in LINE_COLUMNS]).checkpoint()
    for number, (name, report) in enumerate(NAMED_REPORTS.items(), 1):
        rows = report(lines)
        expected = [(i, c, v) for i, row in enumerate(rows.collect(), 1) for c, v in zip(rows.columns, row)]
        got = [(c.line, c.column_name, c.number_value if c.text_value is None else c.text_value)
               for c in cells if c.report == f"q{number}"]
        assert got == expected, name
        assert rows_of(jobs.run_named_report(spark, folder, name)) == rows_of(rows), name
