"""The best-scoring items of every user, from factors whose product is the score.

Users and items are packed into blocks, and every task scores a block of users
against a block of items as one matrix product. Items with the longest factors
are scored first: they give each user a score to beat, so later blocks return
only items that beat it, and skip users for whom no item of the block is long
enough. The result is exact, and each pair of blocks returns at most ``k`` items a user.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .sequence import ordered_scan

USERS, ITEMS = 4096, 16384
_FOUND = "user int, item int, score float"


def _score_blocks(k: int, users_at_once: int = 256):
    """Per row, a block of users and one of items: each user's ``k`` best items that they don't have."""

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            for row in frame.itertuples(index=False):
                order = np.argsort(row.items)
                items = row.items[order]
                factors = row.item_factors.reshape(len(items), -1)[order]
                users, mine = row.users, row.user_factors.reshape(len(row.users), -1)
                longest = np.sqrt((factors.astype("float64") ** 2).sum(1).max())
                reach = np.sqrt((mine.astype("float64") ** 2).sum(1)) * longest * 1.0001
                able = np.flatnonzero(reach >= row.floors)
                ends = np.cumsum(row.owned_counts)
                for start in range(0, len(able), users_at_once):
                    part = able[start:start + users_at_once]
                    scores = mine[part] @ factors.T
                    for at, user in enumerate(part):
                        owned = row.owned[ends[user] - row.owned_counts[user]:ends[user]]
                        place = np.searchsorted(items, owned).clip(max=len(items) - 1)
                        scores[at, place[items[place] == owned]] = -np.inf
                    least = row.floors[part].astype("float32")
                    crowded = np.flatnonzero((scores >= least[:, None]).sum(1) > 4 * k)
                    if len(crowded) and len(items) > k:
                        least[crowded] = np.maximum(least[crowded], np.partition(scores[crowded], -k, axis=1)[:, -k])
                    user, item = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
                    found = scores[user, item]
                    ranked = np.lexsort((item, -found, user))
                    user, item, found = user[ranked], item[ranked], found[ranked]
                    kept = np.arange(len(user)) - np.searchsorted(user, user) < k
                    yield pd.DataFrame({"user": users[part[user[kept]]], "item": items[item[kept]], "score": found[kept]})

    return best


def best_matches(user_factors: DataFrame, item_factors: DataFrame, owned: DataFrame, k: int,
                 users_a_block: int = USERS, items_a_block: int = ITEMS) -> DataFrame:
    """(user, item, score, rnk) of each user's ``k`` best items besides those in ``owned``; ties go to the smaller item.

    Factors are (id int, features array<float>), ``owned`` is (user, item) and has every user.
    """
    spark = user_factors.sparkSession
    length = F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x)
    placed = ordered_scan(item_factors.withColumn("length", length), [F.desc("length"), F.asc("id")])
    packed = F.collect_list(F.struct("id", "features"))
    items = placed.groupBy(F.floor((F.col("pos") - 1) / items_a_block).alias("block")).agg(packed.alias("p")).select(
        "block", F.col("p.id").alias("items"), F.flatten("p.features").alias("item_factors")).checkpoint()
    users = user_factors.join(owned.groupBy(F.col("user").alias("id")).agg(F.collect_list("item").alias("owned")), "id").checkpoint()

    def search(users: DataFrame, items: DataFrame) -> DataFrame:
        blocks = users.groupBy(F.floor(F.col("id") / users_a_block).alias("part")).agg(
            F.collect_list(F.struct("id", "features", "owned", "floor")).alias("p")).select(
            F.col("p.id").alias("users"), F.flatten("p.features").alias("user_factors"), F.col("p.floor").alias("floors"),
            F.flatten("p.owned").alias("owned"), F.transform("p.owned", F.size).alias("owned_counts"))
        # A row is a whole block of work, so rows are dealt over all tasks however few bytes they hold.
        dealt = blocks.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
        return dealt.crossJoin(items.drop("block")).mapInPandas(_score_blocks(k), _FOUND)

    first = search(users.withColumn("floor", F.lit(float("-inf"))), items.where("block = 0")).checkpoint()
    floors = first.groupBy(F.col("user").alias("id")).agg(F.min("score").cast("double").alias("least"), F.count(F.lit(1)).alias("n"))
    floor = F.when(F.col("n") >= k, F.col("least")).otherwise(F.lit(float("-inf")))
    rest = search(users.join(floors, "id", "left").withColumn("floor", floor), items.where("block > 0"))
    ranked = Window.partitionBy("user").orderBy(F.desc("score"), "item")
    return first.unionByName(rest).withColumn("rnk", F.row_number().over(ranked)).where(F.col("rnk") <= k)
