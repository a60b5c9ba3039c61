"""Nearest vectors against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ledgerstar.llm.neighbours import BinaryCodes, CodeIndex, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, score string"


def test_finds_the_neighbours(spark):
    random = np.random.default_rng(1)
    vectors = random.normal(size=(600, 16)).astype(np.float32)
    vectors[100:140] = vectors[0]
    odd = [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] * 16), (904, [1.0, None] * 8), (None, [1.0] * 16),
           (905, [1.0] * 3), (5, vectors[5].tolist())]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(*o, "x") for o in odd]
    got = nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0).collect()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    found = 0
    for query in range(0, 600, 20):
        scores = unit @ unit[query]
        scores[query] = -9
        own = sorted((r for r in got if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
        assert all(abs(r.score - scores[r.vec_id]) < 1e-12 for r in own)
        found += len({r.vec_id for r in own} & set(np.lexsort((np.arange(600), -np.round(scores, 12)))[:5].tolist()))
    assert found >= 0.9 * 150
    # Copies tie, so the smallest ids come first.
    assert [r.vec_id for r in sorted((r for r in got if r.query_id == 0), key=lambda r: r["rank"])] == [100, 101, 102, 103, 104]


def test_few_or_no_vectors(spark):
    three = spark.createDataFrame([(k, [1.0, float(k)], None) for k in range(3)], SCHEMA)
    assert nearest_neighbours(three, F.col("vec_id") == 0).count() == 2
    assert nearest_neighbours(three.where("false"), F.lit(True)).collect() == []


def test_index_reaches_every_code_in_the_radius():
    random = np.random.default_rng(3)
    codes = random.integers(0, 256, (500, 4), dtype=np.uint8)
    codes[:200] = codes[0] ^ (1 << random.integers(0, 8, (200, 4))).astype(np.uint8) * (random.random((200, 4)) < 0.4)
    index = CodeIndex(codes)
    for radius in (0, 2, 5, 11):
        apart = np.bitwise_count(codes ^ codes[0]).sum(axis=1)
        assert index.within(codes[0], radius).tolist() == np.flatnonzero(apart <= radius).tolist()
    assert BinaryCodes(random.normal(size=(50, 8)), 5).radius <= 32
