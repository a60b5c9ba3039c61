"""Toxicity scores from a chain of linear classifiers.

The categories are predicted one after another: severe abuse first, then any
abuse. Each model sees how often telling words and beginnings of words (abuse is
inflected too) stand in a text, and the probabilities of the categories before
it. While fitting, those probabilities come from models that did not see the text
(out of fold), so a later model learns how far to trust an earlier one on new
texts. Every language of the training texts gives its own telling words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import PUNCTUATION, WHITESPACE, byte_values, hash_words, text_blocks

#: Labelled texts that fitting uses at most, half of them toxic if there are as many.
TRAINING_TEXTS = 5_000
BEGINNINGS = (4, 5, 6)
FEATURES, FOLDS, STEPS, RIDGE = 256, 3, 300, 1e-4
#: Standard deviations by which a word must be more frequent in toxic texts to count as abuse.
SURE = 4
#: Severe texts are toxic ones with more abuse in them than most toxic texts of their language.
CATEGORIES = ("severe", "toxic")


def word_features(column: pa.Array):
    """Hashes of the words and word beginnings of every text, without case or punctuation."""
    values = byte_values(WHITESPACE + PUNCTUATION)
    for _, data, offsets in text_blocks(pc.utf8_lower(column.cast(pa.large_string()))):
        yield hash_words(data, offsets, values, BEGINNINGS)


def _logistic(rows: np.ndarray, truth: np.ndarray) -> np.ndarray:
    """Weights, the constant last, by accelerated gradient descent with a ridge."""
    rows = np.column_stack([rows, np.ones(len(rows))])
    if not len(rows):
        return np.zeros(rows.shape[1])
    step = 4 / (np.linalg.norm(rows, 2) ** 2 / len(rows) + RIDGE)
    weights = ahead = np.zeros(rows.shape[1])
    for k in range(STEPS):
        slope = rows.T @ (_sigmoid(rows @ ahead) - truth) / len(rows) + RIDGE * ahead
        following = ahead - step * slope
        ahead = following + k / (k + 3) * (following - weights)
        weights = following
    return weights


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def telling_words(words: np.ndarray, owner: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words by how well they tell toxic texts from others, best first, and which of them surely speak for toxic.

    ``words`` are the different words of each text, ``owner`` the texts they stand in.
    """
    every, word = np.unique(words, return_inverse=True)
    seen, share = np.bincount(word, minlength=len(every)), toxic.mean()
    excess = np.bincount(word, toxic[owner], minlength=len(every)) - share * seen
    gain = excess / np.sqrt(seen * share * (1 - share) + 1)
    order = np.argsort(-np.abs(gain), kind="stable")[:FEATURES]
    return every[order], gain[order] > SURE


class ClassifierChain:
    """One logistic model for each category, in order, over the most telling words.

    ``texts`` holds each text's different words, ``counts`` how often each stands there.
    """

    def __init__(self, texts: list[np.ndarray], counts: list[np.ndarray], toxic: np.ndarray, langs: np.ndarray):
        bounds = np.concatenate(([0], np.cumsum([len(t) for t in texts], dtype=int)))
        words = np.concatenate([*texts, np.empty(0, np.uint64)])
        often = np.concatenate([*counts, np.empty(0, np.int64)])
        owner, ranked, severe = np.repeat(np.arange(len(texts)), np.diff(bounds)), [], np.zeros(len(texts))
        for lang in np.unique(langs[toxic == 1]):
            own = (langs == lang)[owner]
            best, speaks = telling_words(words[own], owner[own], toxic) if own.any() else (words[:0], np.zeros(0, bool))
            ranked += zip(range(len(best)), [lang] * len(best), best.tolist())
            abuse = np.bincount(owner, own * np.isin(words, best[speaks]) * often, minlength=len(texts))
            members = (langs == lang) & (toxic == 1)
            severe[members] = abuse[members] > np.median(abuse[members])
        # Languages take turns, so that a rare one is heard as well.
        chosen = list(dict.fromkeys(word for _, _, word in sorted(ranked)))[:FEATURES]
        self.words = np.sort(np.array(chosen, np.uint64))
        rows = self.rows(words, bounds, often)
        fold = np.arange(len(texts)) % FOLDS
        self.models = []
        for labels in (severe, toxic):
            self.models.append(_logistic(rows, labels))
            unseen = np.zeros(len(rows))
            for k in range(FOLDS):
                if (fold == k).any():
                    unseen[fold == k] = self._apply(_logistic(rows[fold != k], labels[fold != k]), rows[fold == k])
            rows = np.column_stack([rows, unseen])

    def rows(self, words: np.ndarray, bounds: np.ndarray, often: np.ndarray | None = None) -> np.ndarray:
        """How often each text holds the chain's words, as logarithms of one more."""
        rows = np.zeros((len(bounds) - 1, len(self.words)))
        if len(words) and len(self.words):
            at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
            hit = np.flatnonzero(self.words[at] == words)
            np.add.at(rows, (np.searchsorted(bounds, hit, "right") - 1, at[hit]), 1 if often is None else often[hit])
        return np.log1p(rows)

    @staticmethod
    def _apply(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return _sigmoid(rows @ weights[:-1] + weights[-1])

    def predict(self, column: pa.Array) -> np.ndarray:
        """A column of probabilities for each category."""
        found = [np.empty((0, len(self.models)))]
        for words, bounds in word_features(column):
            rows = self.rows(words, bounds)
            for weights in self.models:
                rows = np.column_stack([rows, self._apply(weights, rows)])
            found.append(rows[:, len(self.words):])
        return np.concatenate(found)


def training_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """A bounded sample of labelled texts: doc_id, text, lang ('' if unknown) and toxic (0 or 1)."""
    known = labels.where("toxic IN (0, 1)").select(F.col("doc_id").cast("long"), "toxic").distinct()
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    share = F.when(F.col("toxic") == 1, TRAINING_TEXTS / 2 / max(sizes.get(1, 0), 1)).otherwise(
        TRAINING_TEXTS / 2 / max(sizes.get(0, 0), 1))
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("")) if "lang" in docs.columns else F.lit("")
    return docs.select(F.col("doc_id").cast("long"), "text", lang.alias("lang")).join(
        F.broadcast(known.where(place < share)), "doc_id").where("text IS NOT NULL").select(
        "doc_id", "text", "lang", F.col("toxic").cast("double"))


def fit_chain(training: DataFrame) -> ClassifierChain:
    """Fit on ``training`` (see ``training_texts``), which must be bounded."""
    def run(batches):
        for batch in batches:
            found = [np.unique(words[a:b], return_counts=True) for words, bounds in word_features(batch["text"])
                     for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([w.view(np.int64) for w, _ in found], pa.list_(pa.int64())),
                 pa.array([n for _, n in found], pa.list_(pa.int64())), batch["lang"], batch["toxic"]],
                ["doc_id", "words", "counts", "lang", "toxic"])
    rows = training.mapInArrow(
        run, "doc_id long, words array<long>, counts array<long>, lang string, toxic double").toArrow().sort_by("doc_id")
    words, counts = ([x.values.to_numpy(zero_copy_only=False) for x in rows[c]] for c in ("words", "counts"))
    return ClassifierChain([w.view(np.uint64) for w in words], counts, rows["toxic"].to_numpy(),
                           np.array(rows["lang"].to_pylist(), dtype=str))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, severe, toxic, is_toxic) for every row of ``docs`` (doc_id, text, any others).

    ``severe`` and ``toxic`` are probabilities. A document labelled both toxic and
    not is learned from as both. Null and empty texts hold no words and get
    the probabilities of such a text; without labels every probability is 0.5
    and nothing counts as toxic. Repeated rows are scored each.
    """
    chain = fit_chain(training_texts(docs, labels))

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(x) for x in chain.predict(batch["text"]).T)], ["doc_id", *CATEGORIES])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, " + ", ".join(f"{c} double" for c in CATEGORIES)).withColumn(
        "is_toxic", F.col("toxic") > 0.5)


def without_toxic(docs: DataFrame, labels: DataFrame, most: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns, whose toxic probability is at most ``most``."""
    chain = fit_chain(training_texts(docs, labels))

    def run(batches):
        for batch in batches:
            yield batch.filter(pa.array(chain.predict(batch["text"])[:, -1] <= most))
    return docs.mapInArrow(run, docs.schema)
