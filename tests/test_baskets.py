"""Top product pairs must equal a brute-force count."""

from __future__ import annotations

import itertools
import os
import random
from collections import Counter

import pytest

from ledgerstar.plans.baskets import top_product_pairs

from .conftest import data_root


def _brute(baskets, n):
    counts = Counter()
    for products in baskets.values():
        for a, b in itertools.combinations(sorted(set(p for p in products if p is not None)), 2):
            counts[(a, b)] += 1
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:n]
    return [(a, b, c, i + 1) for i, ((a, b), c) in enumerate(ranked)]


def _made_up(seed):
    """Made-up baskets: many small orders over a skewed catalogue, one order
    holding most of the catalogue, a few mid-sized ones, copies and nulls."""
    rng = random.Random(seed)
    catalogue = [f"P{i:03d}" for i in range(60)]
    weights = [1.0 / (i + 1) for i in range(60)]
    baskets = {}
    for o in range(400):
        k = rng.randint(1, 5)
        baskets[f"O{o:04d}"] = rng.choices(catalogue, weights, k=k)
    baskets["HOT"] = catalogue[:55] + [None]
    for o in range(5):
        baskets[f"M{o}"] = rng.sample(catalogue, 12)
    return baskets


def _lines(spark, baskets):
    rows, row_id = [], 0
    for order, products in baskets.items():
        for p in products:
            row_id += 1
            rows.append((row_id, order, p))
    return spark.createDataFrame(rows, "row_id long, order_id string, product_id string")


@pytest.mark.parametrize("seed", [1, 2])
def test_pairs_equal_brute_force(spark, seed):
    baskets = _made_up(seed)
    got = [tuple(r) for r in top_product_pairs(_lines(spark, baskets), n=25)
           .orderBy("rnk").collect()]
    assert got == _brute(baskets, 25)


def test_pairs_on_the_small_tables(spark):
    lines = spark.read.parquet(os.path.join(data_root(), "sf0.001", "order_lines.parquet"))
    baskets = {}
    for r in lines.select("order_id", "product_id").collect():
        baskets.setdefault(r.order_id, []).append(r.product_id)
    expected = _brute(baskets, 100)
    assert [tuple(r) for r in top_product_pairs(lines).orderBy("rnk").collect()] == expected
