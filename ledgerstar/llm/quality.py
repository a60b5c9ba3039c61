"""Quality scores from a regularised quadratic discriminant.

A text becomes a few statistics of its characters, words and repeats. Each
class (good, bad) is a normal distribution over them with its own mean and
covariance, the covariance shrunk towards the diagonal of both classes'
average. A text's score comes from the difference of the two log densities.
Sums over all labelled rows give means and covariances, so fitting sends one row
to the driver whatever the number of labels.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from .words import PUNCTUATION, WHITESPACE, byte_values, hash_shingles, hash_words, text_blocks

STATISTICS = ("words", "word_length", "distinct_words", "repeated_next", "distinct_runs", "capitals", "symbols",
              "stops", "digits", "lines")
SHRINKAGE = 0.05
_KINDS = np.zeros((5, 256), np.uint8)
_KINDS[0, 65:91] = 1
_KINDS[1, [b for b in PUNCTUATION if b > 32 and chr(b) not in ".,'-"]] = 1
_KINDS[2, [ord(c) for c in ".,"]] = 1
_KINDS[3, 48:58] = 1
_KINDS[4, 10] = 1


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` for every text, on scales where good texts look normal."""
    values, rows = byte_values(WHITESPACE), []
    for _, data, offsets in text_blocks(column):
        words, bounds = hash_words(data, offsets, values)
        runs, run_bounds = hash_shingles(words, bounds, 3)
        counts = np.diff(bounds)
        n = np.maximum(counts, 1)
        again = np.concatenate(([0], np.cumsum(np.concatenate(([False], words[1:] == words[:-1])))))
        kinds = [np.diff(np.concatenate(([0], np.cumsum(kind[data], dtype=np.int64)))[offsets]) for kind in _KINDS]
        distinct = np.array([len(np.unique(words[a:b])) for a, b in zip(bounds[:-1], bounds[1:])])
        whole = np.array([len(np.unique(runs[a:b])) for a, b in zip(run_bounds[:-1], run_bounds[1:])])
        share = lambda part, of: np.log(part / of + 0.02)
        rows.append(np.column_stack([
            np.log1p(counts), np.log1p(np.diff(offsets) / n),
            (np.log1p(n) - np.log1p(distinct)) / np.sqrt(np.log1p(n)), share(again[bounds[1:]] - again[bounds[:-1]], n),
            share(np.diff(run_bounds) - whole, n), *(share(kind, n) for kind in kinds)]))
    return np.concatenate(rows) if rows else np.empty((0, len(STATISTICS)))


def held_out(doc_id, parts: int, part: int):
    """Whether a document belongs to the share that no model learns from."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % parts == part


class QuadraticDiscriminant:
    """Two normal distributions, kept as means and inverse Cholesky factors."""

    def __init__(self, counts: np.ndarray, sums: np.ndarray, products: np.ndarray):
        d = sums.shape[1]
        counts = np.maximum(np.asarray(counts, float), 1)
        self.means = sums / counts[:, None]
        spread = products / counts[:, None, None] - self.means[:, :, None] * self.means[:, None, :]
        target = np.diag(np.diag(np.average(spread, axis=0)) + 1e-4)
        factors = [np.linalg.cholesky((1 - SHRINKAGE) * s + SHRINKAGE * target + 1e-6 * np.eye(d)) for s in spread]
        self.whiten = np.stack([np.linalg.inv(f) for f in factors])
        self.offsets = np.log(counts) - [np.log(np.diag(f)).sum() for f in factors]

    def score(self, rows: np.ndarray) -> np.ndarray:
        """0 to 1; above 0.5 where a text is likelier good, given how common each class is."""
        density = [offset - 0.5 * (((rows - mean) @ whiten.T) ** 2).sum(axis=1)
                   for mean, whiten, offset in zip(self.means, self.whiten, self.offsets)]
        return 1 / (1 + np.exp(-np.clip((density[1] - density[0]) / rows.shape[1], -500, 500)))


def _statistics(docs: DataFrame) -> DataFrame:
    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(x) for x in text_statistics(batch["text"]).T)], ["doc_id", *STATISTICS])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, " + ", ".join(f"{c} double" for c in STATISTICS))


def fit(statistics: DataFrame, labels: DataFrame) -> QuadraticDiscriminant:
    """Fit on the rows of ``statistics`` that ``labels`` (doc_id, quality 0/1) covers."""
    known = labels.where("quality IN (0, 1)").select(F.col("doc_id").cast("long"), "quality")
    pairs = [(i, j) for i in range(len(STATISTICS)) for j in range(i + 1)]
    rows = {r["quality"]: r for r in statistics.join(known, "doc_id").groupBy("quality").agg(
        F.count("*").alias("n"), *(F.sum(c).alias(c) for c in STATISTICS),
        *(F.sum(F.col(STATISTICS[i]) * F.col(STATISTICS[j])).alias(f"p{i}_{j}") for i, j in pairs)).collect()}
    d = len(STATISTICS)
    counts, sums, products = np.zeros(2), np.zeros((2, d)), np.zeros((2, d, d))
    for k, r in rows.items():
        counts[k], sums[k] = r["n"], [r[c] for c in STATISTICS]
        for i, j in pairs:
            products[k, i, j] = products[k, j, i] = r[f"p{i}_{j}"]
    if len(rows) < 2:
        products[:] = np.eye(d)
        sums[:], counts[:] = 0, 1
    return QuadraticDiscriminant(counts, sums, products)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``docs`` (doc_id, text, any others).

    A third of the documents, by the checksum of their id, is held out from
    fitting. Null and empty texts have no words and are scored like any other.
    Without labels of both classes every score is 0.5. Repeated rows are scored
    each.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    statistics = _statistics(docs).checkpoint()
    model = fit(statistics.where(~held_out("doc_id", 3, 1)), labels)

    def run(batches):
        for batch in batches:
            rows = np.column_stack([batch[c].to_numpy(zero_copy_only=False) for c in STATISTICS])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.score(rows))], ["doc_id", "score"])
    return statistics.mapInArrow(run, "doc_id long, score double").select(
        "doc_id", held_out("doc_id", 3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias(
            "predicted"))


def keep_good(docs: DataFrame, labels: DataFrame, least_score: float = 0.3) -> DataFrame:
    """The rows of ``docs``, all columns, that score at least ``least_score``.

    That is less than ``score_quality`` asks to predict a good text: a good text
    lost is lost for all later use, and those just below 0.5 are mostly good.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    model = fit(_statistics(docs).where(~held_out("doc_id", 3, 1)), labels)

    def run(batches):
        for batch in batches:
            yield batch.filter(pa.array(model.score(text_statistics(batch["text"])) >= least_score))
    return docs.mapInArrow(run, docs.schema)
