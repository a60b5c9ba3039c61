"""Semi and anti joins that shuffle only the rows that may match.

The keys' hashes are marked in a bitmap of fixed size, small enough to
broadcast. Rows whose hash isn't marked match no key and stay where they are;
the others, the matching rows and a few besides, take part in an exact join.
However many keys there are, the bitmap doesn't grow: it only rules out less.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words of 64 bits in the bitmap.
WORDS = 1 << 20


def may_match(rows: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``key`` may be in ``keys`` and those whose key surely isn't.

    A null counts as a key like any other. ``keys`` is read once for each part that is used.
    """
    hashed = F.xxhash64(key)
    word, bit = F.pmod(hashed, F.lit(WORDS)), F.pmod(F.shiftright(hashed, 32), F.lit(64)).cast("int")
    marks = keys.groupBy(word.alias("_word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_bits"))
    marked = rows.withColumn("_word", word).join(F.broadcast(marks), "_word", "left")
    found = F.coalesce(F.call_function("getbit", "_bits", bit), F.lit(0)) == 1
    return tuple(marked.where(side).select(*rows.columns) for side in (found, ~found))


def with_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``rows.join(keys, key, "left_semi")``"""
    return may_match(rows, keys, key)[0].join(keys, key, "left_semi").select(*rows.columns)


def without_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``rows.join(keys, key, "left_anti")``"""
    near, far = may_match(rows, keys, key)
    return far.unionByName(near.join(keys, key, "left_anti"))


def split_repeated(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``key`` may occur more than once and those whose key surely doesn't."""
    repeated = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(key)
    return may_match(rows, repeated, key)


def without_copies(rows: DataFrame, key: str) -> DataFrame:
    """``rows.distinct()`` where rows that share ``key`` are equal: only rows of repeated keys are shuffled whole."""
    near, far = split_repeated(rows, key)
    return far.unionByName(near.distinct())
