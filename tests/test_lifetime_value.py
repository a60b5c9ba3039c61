"""Customer lifetime value on a worked example."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerstar.plans.customers import customer_lifetime_value


def test_lifetime_value_worked_example(spark):
    # Made-up orders: A buys in 2014-2016, B only in 2014, C in 2015-2016.
    # Cohort 2014 has three (customer, year) pairs before 2016 (A14, A15, B14),
    # two followed up (A14, A15): 66.7%. Cohort 2015 has C15, followed: 100%.
    d = dt.date
    rows = [
        (1, "O1", "A", d(2014, 3, 1), "60", 1, "6"), (2, "O1", "A", d(2014, 3, 1), "40", 1, "4"),
        (2, "O1", "A", d(2014, 3, 1), "40", 1, "4"),  # a copy of line 2
        (3, "O2", "A", d(2015, 5, 1), "50", 2, "-5"), (4, "O3", "A", d(2016, 7, 1), "30", 1, "3"),
        (5, "O4", "B", d(2014, 1, 9), "200", 4, "20"),
        (6, "O5", "C", d(2015, 2, 2), "60", 1, "6"), (7, "O6", "C", d(2016, 2, 2), "40", 1, "4"),
        (8, "O7", None, d(2016, 3, 3), "999", 1, "9"),
        (9, "O8", "D", None, "10", 1, "1"),
    ]
    lines = spark.createDataFrame(
        [(r, o, c, od, Decimal(s), q, Decimal(p)) for r, o, c, od, s, q, p in rows],
        "row_id long, order_id string, customer_id string, order_date date, "
        "sales decimal(18,4), quantity int, profit decimal(18,4)")
    got = {r.customer_id: tuple(r)[1:] for r in customer_lifetime_value(lines).collect()}
    assert got == {
        "A": (2014, 3, 180.0, 8.0, 3, 60.0, 66.7, 40.0),
        "B": (2014, 1, 200.0, 20.0, 1, 200.0, 66.7, 133.33),
        "C": (2015, 2, 100.0, 10.0, 2, 50.0, 100.0, 50.0),
    }
