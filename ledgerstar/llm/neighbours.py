"""Nearest neighbours by cosine through multi-index hashing.

Vectors become binary codes: their signs after rotations that are learned to keep the
signs close to the values (iterative quantisation). Near vectors differ in few
bits. A code is cut into substrings of eight bits, each with its own index; if two codes differ
in at most r of their bits, some of the m substrings differ in at most r / m, so
looking up all values that close in every index finds every code within r. Those
are ranked by the exact cosine of the original vectors.

The radius is the smallest at which a sample of queries, compared with a sample
of vectors by brute force, finds its neighbours. A query with fewer codes in
reach widens its own radius until it has enough.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from .jaccard_join import runs_by_key

#: Vectors that the rotations and the radius are learned from at most.
SAMPLE_VECTORS = 4_000
ROTATIONS, ROUNDS = 4, 20
#: Vectors and queries that one task compares at a time.
BLOCK_VECTORS, BLOCK_QUERIES = 10_000, 5_000
#: Share of the sample's true neighbours that the radius must reach.
REACHED = 0.995


class BinaryCodes:
    """Learned rotations, and the Hamming radius that neighbours lie in."""

    def __init__(self, sample: np.ndarray, k: int):
        width, random = sample.shape[1], np.random.default_rng(7)
        self.mean = sample.mean(axis=0)
        centred = sample - self.mean
        rotations = []
        for _ in range(ROTATIONS):
            turn = np.linalg.qr(random.normal(size=(width, width)))[0]
            for _ in range(ROUNDS):
                left, _, right = np.linalg.svd(np.where(centred @ turn > 0, 1.0, -1.0).T @ centred)
                turn = (left @ right).T
            rotations.append(turn)
        self.turn = np.column_stack(rotations)
        self.radius = self._radius(sample, k)

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """One row of bytes, the substrings, for every unit vector."""
        return np.packbits((vectors - self.mean) @ self.turn > 0, axis=1)

    def _radius(self, sample: np.ndarray, k: int) -> int:
        queries = sample[:400]
        near = queries @ sample.T
        near[np.arange(len(queries)), np.arange(len(queries))] = -2
        k = min(k, len(sample) - 1)
        if k < 1:
            return self.turn.shape[1]
        best = np.argpartition(-near, k - 1, axis=1)[:, :k]
        codes = self.codes(sample)
        apart = np.bitwise_count(codes[:len(queries), None] ^ codes[best]).sum(axis=2, dtype=np.int64)
        return int(np.quantile(apart, REACHED))


class CodeIndex:
    """One table for each substring: the rows that hold each of its values."""

    def __init__(self, codes: np.ndarray):
        self.codes, parts = codes, codes.shape[1]
        self.order = np.argsort(codes, axis=0, kind="stable")
        values = np.arange(257)
        self.starts = np.stack([np.searchsorted(codes[self.order[:, m], m], values) for m in range(parts)])
        self.apart = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Every row whose code differs from ``code`` in at most ``radius`` bits."""
        part, value = np.nonzero(self.apart[code] <= radius // len(code))
        first, last = self.starts[part, value], self.starts[part, value + 1]
        if (last - first).sum() < len(self.codes):
            rows = np.unique(np.concatenate([self.order[a:b, m] for m, a, b in zip(part, first, last)]))
        else:  # the probes name more rows than there are
            rows = np.arange(len(self.codes))
        return rows[np.bitwise_count(self.codes[rows] ^ code).sum(axis=1, dtype=np.int64) <= radius]


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _searching(model: BinaryCodes, width: int, k: int):
    def run(batches):
        for rows in runs_by_key(batches, "tile"):
            asks = rows["asks"].to_numpy()
            ids, vectors = rows["vec_id"].to_numpy(), _matrix(rows["embedding"], width)
            unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            codes = model.codes(unit)
            ids_here, here = ids[~asks], unit[~asks]
            if not len(here):
                continue
            index, found = CodeIndex(codes[~asks]), []
            for query, vector, code in zip(ids[asks], unit[asks], codes[asks]):
                radius = model.radius
                near = index.within(code, radius)
                while len(near) <= k and radius < 8 * len(code):
                    radius += len(code)
                    near = index.within(code, radius)
                near = near[ids_here[near] != query]
                scores = here[near] @ vector
                best = np.lexsort((ids_here[near], -scores))[:k]
                found.append((np.full(len(best), query), ids_here[near[best]], scores[best]))
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(x)) for x in zip(*found)], ["query_id", "vec_id", "score"])
    return run


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest of every row for which ``is_query`` holds.

    ``vectors``: vec_id, embedding, any others. ``score`` is the cosine in double
    precision; ties go to the smaller vec_id. Vectors take no part that are null,
    empty or zero, hold a null or a number that is not finite, or are not as long
    as most. A query finds every other row, also copies of itself, and all of them if
    they are at most ``k``. Rows with an equal vec_id count as one, the largest
    vector of them; rows without vec_id take no part.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    as_double = F.col("embedding").cast("array<double>")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    known = vectors.select(F.col("vec_id").cast("long"), as_double.alias("embedding")).where(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite
        & F.exists("embedding", lambda x: x != 0)).groupBy("vec_id").agg(F.max("embedding").alias("embedding")).checkpoint()
    widths = known.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").first()
    result = "query_id long, rank int, vec_id long, score double"
    if widths is None:
        return spark.createDataFrame([], result)
    width, count = widths
    known = known.where(F.size("embedding") == width)
    place = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) / 1_000_000
    sample = _matrix(known.where(place < SAMPLE_VECTORS / count).orderBy("vec_id").toArrow()["embedding"], width)
    if not len(sample):
        sample = np.eye(width)
    model = BinaryCodes(sample / np.linalg.norm(sample, axis=1, keepdims=True), k)
    blocks = -(-count // BLOCK_VECTORS)
    queries = known.where(is_query)
    own = lambda n, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    query_blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    tiles = known.select("vec_id", "embedding", F.lit(False).alias("asks"), own(blocks, 1).alias("b"),
                         every(query_blocks).alias("q")).unionByName(
        queries.select("vec_id", "embedding", F.lit(True).alias("asks"), every(blocks).alias("b"),
                       own(query_blocks, 2).alias("q"))).withColumn("tile", F.col("b") * query_blocks + F.col("q"))
    found = tiles.repartition("tile").sortWithinPartitions("tile").select("tile", "asks", "vec_id", "embedding").mapInArrow(
        _searching(model, width, k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
