"""Column profile, delivery differences and order value quantiles against plain Python."""

from __future__ import annotations

import datetime
import os
from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import Decimal

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from ledgerstar import jobs
from ledgerstar.sources.tables import read_table


def _text(value):
    if isinstance(value, Decimal):
        return f"{value:f}"
    return value.isoformat() if isinstance(value, datetime.date) else None if value is None else str(value)


@pytest.mark.parametrize("which", ["odd_dir", "small_dir"])
def test_profile_counts_every_column(spark, request, which):
    folder = request.getfixturevalue(which)
    table = pq.read_table(os.path.join(folder, "order_lines.parquet"))
    got = {r.column_name: r for r in jobs.column_profile(spark, folder).collect()}
    assert set(got) == set(table.column_names)
    for name, row in got.items():
        column = table[name]
        assert (row.rows, row.nulls) == (len(column), column.null_count), name
        assert row.distinct_values == pc.count_distinct(column, mode="only_valid").as_py(), name
        if name not in ("extracted_at", "discount"):
            known = [v for v in column.to_pylist() if v is not None]
            assert (row.min_value, row.max_value) == (_text(min(known)), _text(max(known))), name


def test_quantiles_are_near_their_rank(spark, small_dir):
    lines = {r.row_id: r for r in read_table(spark, small_dir, "order_lines").collect()}
    orders, customer, segment = defaultdict(list), {}, {}
    for _, line in sorted(lines.items()):
        orders[line.order_id].append(line.sales)
        customer.setdefault(line.order_id, line.customer_id)
        segment.setdefault(line.customer_id, line.segment)
    values = defaultdict(list)
    for order, sales in orders.items():
        values[segment[customer[order]]].append(float(sum(s for s in sales if s is not None)))
    got = {r.segment: r for r in jobs.approx_order_value_quantiles(spark, small_dir).collect()}
    assert {s: r.orders for s, r in got.items()} == {s: len(v) for s, v in values.items()}
    for name, row in got.items():
        known = sorted(values[name])
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            slack = 0.01 * len(known) + 1
            assert bisect_left(known, value) - slack <= q * len(known) <= bisect_right(known, value) + slack
