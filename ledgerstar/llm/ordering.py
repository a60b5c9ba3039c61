"""Places in a total order, without sorting everything in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir


def numbered(rows: DataFrame, name: str, *order: Column) -> DataFrame:
    """Add the column ``name``: the place of each row in the order of all rows, from 0.

    Sorted slices are numbered by themselves; only their sizes are put together. The
    slices are checkpointed, so rows that tie keep their places if an executor is lost.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = (rows.repartitionByRange(slices, *order).sortWithinPartitions(*order)
              .withColumn("_place", F.monotonically_increasing_id()).checkpoint())
    slice_no = F.shiftright("_place", 33)
    # A row for each slice, so the size is bounded by the number of partitions.
    sizes = placed.groupBy(slice_no.alias("_slice")).count()
    earlier = F.sum("count").over(Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1))
    shifts = F.broadcast(sizes.select(
        "_slice", (F.coalesce(earlier, F.lit(0)) - F.shiftleft("_slice", 33)).alias("_shift")))
    return placed.join(shifts, slice_no == shifts["_slice"]).withColumn(
        name, F.col("_place") + F.col("_shift")).drop("_place", "_slice", "_shift")
