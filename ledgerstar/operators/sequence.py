"""Ordered scans over a total order without routing a group to one task.

Positions, running sums and previous-row values within a group are what a
window ``partitionBy(group).orderBy(...)`` computes, but such a window sends
every row of a group to a single task; one customer or product holding a
third of all rows would then stall the job. Here rows are range-partitioned
on ``(group, order)`` instead, so a large group spans many slices. Each task
scans its sorted slice with vectorised pandas, the slice-level totals (one
row per slice and group) are carried to later slices with a small window,
and a join adds the carry back. The scanned slices are checkpointed to the
cluster's checkpoint folder so both uses read the same slice layout, even
after an executor is lost.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ensure_checkpoint_dir

_PART = "_slice"
_POS = "_lpos"
_FIRST = "_lfirst"


def _scan_slices(group: list[str], sums: list[str], lags: list[str]):
    """Per-slice scan: positions, running sums and previous values within groups."""

    def same_as_previous(frame: pd.DataFrame, carry_key) -> pd.Series:
        same = pd.Series(True, index=frame.index)
        for i, g in enumerate(group):
            col = frame[g]
            prev = col.shift(1)
            eq = (col == prev) | (col.isna() & prev.isna())
            if len(frame) and carry_key is not None:
                first_prev = carry_key[i]
                first_val = col.iloc[0]
                eq.iloc[0] = ((pd.isna(first_val) and pd.isna(first_prev))
                              or (not pd.isna(first_val) and not pd.isna(first_prev)
                                  and first_val == first_prev))
            elif len(frame):
                eq.iloc[0] = False
            same &= eq
        if not group and len(frame):
            same.iloc[0] = carry_key is not None
        return same

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId()
        carry_key = None
        carry_pos = 0
        carry_sums = {c: 0 for c in sums}
        carry_last = {c: None for c in lags}
        for frame in batches:
            if frame.empty:
                continue
            frame = frame.reset_index(drop=True)
            same = same_as_previous(frame, carry_key)
            gid = (~same).cumsum()
            continues = bool(same.iloc[0])
            pos = frame.groupby(gid).cumcount() + 1
            first_group = gid == gid.iloc[0]
            if continues:
                pos = pos + first_group.astype("int64") * carry_pos
            frame[_POS] = pos.astype("int64")
            frame[_FIRST] = (~same).astype(bool)
            for c in sums:
                values = frame[c].fillna(0).astype("int64")
                cum = values.groupby(gid).cumsum()
                if continues:
                    cum = cum + first_group.astype("int64") * carry_sums[c]
                frame[f"_cum_{c}"] = cum.astype("int64")
            for c in lags:
                prev = frame[c].groupby(gid).shift(1)
                if continues:
                    prev = prev.astype(object)
                    prev.iloc[0] = carry_last[c]
                frame[f"_prev_{c}"] = prev
            frame[_PART] = part
            last = frame.iloc[-1]
            carry_key = tuple(last[g] for g in group) if group else ()
            carry_pos = int(last[_POS])
            carry_sums = {c: int(last[f"_cum_{c}"]) for c in sums}
            carry_last = {c: last[c] for c in lags}
            yield frame

    return scan


def ordered_scan(df: DataFrame, order_by: Sequence[Column | str], group_by: Sequence[str] = (),
                 sums: Sequence[str] = (), lags: Sequence[str] = (),
                 slices: int | None = None) -> DataFrame:
    """Add ``pos`` (1-based position within the group), ``cum_<c>`` (running
    sum of each ``sums`` column, inclusive) and ``prev_<c>`` (the previous
    row's value of each ``lags`` column, null on a group's first row).

    ``group_by + order_by`` must be a total order (end ``order_by`` with a
    unique key). ``sums`` columns must be integers or decimals; decimals are
    summed exactly as scaled integers.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    group = list(group_by)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    dtypes = dict(df.dtypes)
    scales: dict[str, int] = {}
    prepared = df
    for c in sums:
        dtype = dtypes[c]
        if dtype.startswith("decimal"):
            scale = int(dtype.split(",")[1].rstrip(")"))
            scales[c] = scale
            prepared = prepared.withColumn(c, (F.col(c) * F.lit(10 ** scale)).cast("long"))
        else:
            prepared = prepared.withColumn(c, F.col(c).cast("long"))
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_keys = [F.col(g).asc_nulls_first() for g in group] + order_cols
    sliced = prepared.repartitionByRange(n, *sort_keys).sortWithinPartitions(*sort_keys)
    fields = list(sliced.schema.fields)
    by_name = {f.name: f for f in fields}
    extra = [T.StructField(_POS, T.LongType()), T.StructField(_FIRST, T.BooleanType())]
    extra += [T.StructField(f"_cum_{c}", T.LongType()) for c in sums]
    extra += [T.StructField(f"_prev_{c}", by_name[c].dataType) for c in lags]
    extra += [T.StructField(_PART, T.IntegerType())]
    schema = T.StructType(fields + extra)
    scanned = sliced.mapInPandas(_scan_slices(group, list(sums), list(lags)), schema)
    scanned = scanned.checkpoint(eager=True)

    # Totals of each (slice, group), carried to the later slices of the group.
    last_row = F.max_by(F.struct(*[F.col(c) for c in lags]), F.col(_POS)) if lags else None
    aggs = [F.max(_POS).alias("_n")]
    aggs += [F.coalesce(F.sum(c), F.lit(0)).alias(f"_t_{c}") for c in sums]
    if last_row is not None:
        aggs.append(last_row.alias("_last"))
    totals = scanned.groupBy(_PART, *group).agg(*aggs)
    w = Window.partitionBy(*group).orderBy(_PART) if group else Window.orderBy(_PART)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = [F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_c_n")]
    carry_cols += [F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_c_{c}")
                   for c in sums]
    if last_row is not None:
        carry_cols.append(F.lag("_last").over(w).alias("_c_last"))
    carries = totals.select(_PART, *group, *carry_cols)
    if not group:
        # One row per slice: bounded by the slice count, so broadcasting is safe.
        carries = F.broadcast(carries)
        joined = scanned.join(carries, _PART)
    else:
        renamed = carries.select(F.col(_PART).alias("_cpart"),
                                 *[F.col(g).alias(f"_cg_{g}") for g in group],
                                 *[c for c in carries.columns if c.startswith("_c_")])
        keys = [scanned[_PART] == renamed["_cpart"]]
        keys += [scanned[g].eqNullSafe(renamed[f"_cg_{g}"]) for g in group]
        joined = scanned.join(renamed, keys)
    out = joined.withColumn("pos", F.col(_POS) + F.col("_c_n"))
    for c in sums:
        total = F.col(f"_cum_{c}") + F.col(f"_c_{c}")
        if c in scales:
            total = (total.cast(T.DecimalType(38, 0)) / F.lit(10 ** scales[c])).cast(
                T.DecimalType(38, scales[c]))
        out = out.withColumn(f"cum_{c}", total)
    for c in lags:
        carried = F.col(f"_c_last.{c}")
        out = out.withColumn(f"prev_{c}", F.when(F.col(_FIRST), carried)
                             .otherwise(F.col(f"_prev_{c}")))
    for c in sums:
        original = dtypes[c]
        if c in scales:
            out = out.withColumn(c, (F.col(c).cast(T.DecimalType(38, 0))
                                     / F.lit(10 ** scales[c])).cast(original))
    keep = list(df.columns) + ["pos"] + [f"cum_{c}" for c in sums] + [f"prev_{c}" for c in lags]
    return out.select(*keep)
