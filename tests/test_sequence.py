"""Ordered scans against the window functions they replace, on rows built
here, with a group holding most of the rows and null group keys."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerstar.operators.sequence import ordered_scan


def _rows(n=2000, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        g = rnd.choice(["hot"] * 30 + ["a", "b", None])
        rows.append((i, g, rnd.randint(-50, 100), rnd.choice(["x", "y", None])))
    return rows


def test_grouped_scan_matches_windows(spark):
    df = spark.createDataFrame(_rows(), "id long, g string, v long, name string")
    df = df.withColumn("d", (F.col("v") / 7).cast("decimal(18,4)"))
    order = [F.col("v").desc(), F.col("id").asc()]
    out = ordered_scan(df, order, group_by=["g"], sums=["v", "d"], lags=["name", "id"], slices=7)
    w = Window.partitionBy("g").orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    expected = df.select("id", F.row_number().over(w).alias("pos"),
                         F.sum("v").over(upto).alias("cum_v"), F.sum("d").over(upto).alias("cum_d"),
                         F.lag("name").over(w).alias("prev_name"),
                         F.lag("id").over(w).alias("prev_id"))
    got = out.select("id", "pos", "cum_v", "cum_d", "prev_name", "prev_id")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_global_scan_matches_windows(spark):
    df = spark.createDataFrame(_rows(seed=5), "id long, g string, v long, name string")
    out = ordered_scan(df, ["v", "id"], sums=["v"], lags=["id"], slices=5)
    w = Window.orderBy("v", "id")
    expected = df.select("id", F.row_number().over(w).alias("pos"),
                         F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum_v"),
                         F.lag("id").over(w).alias("prev_id"))
    got = out.select("id", "pos", "cum_v", "prev_id")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_scan_keeps_every_row_once(spark):
    df = spark.createDataFrame(_rows(n=500, seed=9), "id long, g string, v long, name string")
    out = ordered_scan(df, ["id"], group_by=["g"], slices=9)
    assert out.count() == 500
    assert out.select("id").distinct().count() == 500
