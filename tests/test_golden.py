"""The eight reports on a hand-checked extract, from Latin-1 CSV bytes on."""

from __future__ import annotations

import datetime
import os
from decimal import Decimal

import pytest

from ledgerstar.operators.star import build_star, extract_customers, extract_orders, extract_products
from ledgerstar.plans import reports
from ledgerstar.schema import ORDER_LINES


def test_tied_customers_cut_by_lowest_id(spark):
    # Twelve made-up customers with equal revenue.
    rows = []
    for i in range(12):
        rows.append((i + 1, f"O{i:02d}", datetime.date(2016, 1, 1), None, None, f"C{i:02d}",
                     f"N{i}", "Consumer", None, None, None, None, "East", "P1", "Tech",
                     "Phones", "Phone", Decimal("10"), 1, 0.0, Decimal("1"), None))
    lines = spark.createDataFrame(rows, ORDER_LINES)
    out = reports.top_customers(lines).collect()
    assert [r["customer_name"] for r in out] == [f"N{i}" for i in range(10)]
    assert all(r["pct_of_total"] == 8.33 for r in out)
