"""Lines are dealt over a number of tasks that grows with their table."""

from __future__ import annotations

from ledgerstar.operators.star import TASKS_PER_SCAN, lines_with_header, order_totals


def test_lines_are_dealt_over_more_tasks_than_read_them(spark):
    lines = spark.range(0, 1000, 1, 3).selectExpr(
        "id AS row_id", "concat('O', id % 90) AS order_id", "'C' AS customer_id", "1 AS quantity",
        "cast(1 AS decimal(18,4)) AS sales", "cast(1 AS decimal(18,4)) AS profit")
    # Small rows would otherwise be gathered into one task.
    assert order_totals(lines, ["customer_id"]).rdd.getNumPartitions() == 3 * TASKS_PER_SCAN


def test_a_task_holds_few_enough_lines_of_a_large_table(spark):
    # A task that reads 128 MB of a compressed table finds some 5.5 million lines there.
    lines = spark.range(0, 10, 1, 1).selectExpr(
        "id AS row_id", "concat('O', id) AS order_id", "'C' AS customer_id", "1 AS quantity",
        "cast(1 AS decimal(18,4)) AS sales", "cast(1 AS decimal(18,4)) AS profit")
    assert 5_500_000 / order_totals(lines, ["customer_id"]).rdd.getNumPartitions() < 200_000


def test_lines_meet_their_header_in_more_tasks_than_read_them(spark):
    lines = spark.range(0, 1000, 1, 3).selectExpr(
        "id AS row_id", "concat('O', id % 90) AS order_id", "'P' AS product_id", "date'2016-01-01' AS order_date")
    assert lines_with_header(lines, ["product_id"], ["order_date"]).rdd.getNumPartitions() == 3 * TASKS_PER_SCAN
