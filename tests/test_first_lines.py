"""Finding a key's first line."""

from __future__ import annotations

from ledgerstar.operators.star import extract_customers
from ledgerstar.sources.tables import read_table


def test_customers_are_found_without_sorting_all_lines(spark, small_dir):
    plan = extract_customers(read_table(spark, small_dir, "order_lines"))._jdf.queryExecution().executedPlan().toString()
    # The aggregate next to the scan, which sees every line.
    assert plan.rsplit("Aggregate(", 1)[0].endswith("Hash")
