"""Rounding happens once, and forecasts begin after the last month of the data."""

from __future__ import annotations

from ledgerstar.functions.numeric import exact_ratio


def test_ratio_is_not_cut_before_rounding(spark):
    rows = spark.createDataFrame([(499999999999, 10**16), (1, 8), (-1, 8), (1, 0), (None, 1)], "n long, d long")
    assert [r[0] for r in rows.select(exact_ratio("n", "d", 2, percent=True)).collect()] == [0.0, 12.5, -12.5, None, None]
    assert [r[0] for r in rows.select(exact_ratio("n", "d", 2)).collect()][1:3] == [0.13, -0.13]
