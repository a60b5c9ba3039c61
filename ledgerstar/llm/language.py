"""Language identification that sums over all ways to cut words into pieces.

Every language has its own probabilities for the pieces of one fixed public
vocabulary. A word's likelihood is the sum over all its segmentations of the
product of its pieces' probabilities, which a forward pass gives; a text's is
the product over its words, each of which may also be quoted from another
language, so a foreign passage does not outweigh the text around it. The
probabilities are fitted by expectation maximisation: pieces are counted in
proportion to how much they carry of each word's likelihood.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .pieces import WORD_START, Segmentations, load_pieces
from .quality import held_out
from .words import PUNCTUATION, WHITESPACE, byte_values

#: Texts over all languages that fitting reads at most, and rounds of fitting.
TRAINING_TEXTS, ROUNDS = 400, 2
SMOOTHING, UNKNOWN = 0.1, 1e-5
#: How likely a word is a quotation from the language that it fits best.
QUOTED = 0.05
#: Bytes after which a word without a break is read as several: the probabilities of longer ones come down to 0.
PART_BYTES = 48
_NO_LETTERS = WHITESPACE + PUNCTUATION + b"0123456789"
_SPACES = str.maketrans({chr(b): " " for b in _NO_LETTERS})


class LanguageModel(Segmentations):
    """States are a word's probability so far in each language."""

    part_bytes = PART_BYTES

    def __init__(self, languages: list[str], pieces: list[str], probabilities: np.ndarray):
        super().__init__(pieces, byte_values(_NO_LETTERS))
        self.languages, self.probabilities = languages, probabilities

    def start(self, begun):
        return self.probabilities[self.table.alone] if begun else np.ones(len(self.languages))

    def skip(self, states):
        return states * UNKNOWN

    def take(self, states, pieces):
        return states * self.probabilities[pieces]

    def meet(self, states, rows, others):
        states[rows] += others

    def score(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """The likeliest language of every text and its probability, languages equally likely before."""
        column = pc.fill_null(column.cast(pa.large_string()), "")
        if not self.languages:
            return ["und"] * len(column), np.zeros(len(column))
        sums = [np.empty((0, len(self.languages)))]
        for states, place, bounds in self.run(pc.utf8_lower(column)):
            best = np.maximum(states.max(axis=1, keepdims=True, initial=0), 1e-300)
            logs = np.log((1 - QUOTED) * states / best + QUOTED)[place]
            total = np.concatenate([np.zeros((1, logs.shape[1])), np.cumsum(logs, axis=0)])
            sums.append(total[bounds[1:]] - total[bounds[:-1]])
        total = np.concatenate(sums)
        best = total.argmax(axis=1)
        share = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        letters = pc.match_substring_regex(column, r"\pL").to_numpy(zero_copy_only=False)
        return ([self.languages[k] if known else "und" for k, known in zip(best, letters)],
                np.where(letters, share, 0.0))


def _parts(text: str) -> Iterator[str]:
    """The words of letters in ``text``, long ones in parts of about ``PART_BYTES``."""
    for word in text.lower().translate(_SPACES).split():
        step = max(1, PART_BYTES * len(word) // len(word.encode()))
        yield from (word[k:k + step] for k in range(0, len(word), step))


def _expected(word: str, often: int, pieces: dict[str, float], longest: int, counts: dict[str, float]) -> None:
    """Add the expected number of each piece in ``often`` occurrences of ``word``."""
    size, found = len(word), []
    ahead, behind = [1.0] + [0.0] * size, [0.0] * size + [1.0]
    for end in range(1, size + 1):
        ahead[end] = ahead[end - 1] * UNKNOWN
        for start in range(max(0, end - longest), end):
            own = pieces.get(word[start:end])
            if own is not None:
                ahead[end] += ahead[start] * own
                found.append((start, end, own))
    at = len(found)
    for end in range(size, 0, -1):
        behind[end - 1] += behind[end] * UNKNOWN
        while at and found[at - 1][1] == end:
            at -= 1
            behind[found[at][0]] += behind[end] * found[at][2]
    for start, end, own in found:
        counts[word[start:end]] += often * ahead[start] * own * behind[end] / ahead[size]


def fit_languages(words: dict[str, dict[str, int]], vocabulary: list[str]) -> LanguageModel:
    """Fit on ``words``: for every language its words of letters and how often each occurs."""
    pieces = [p for p in vocabulary if p.removeprefix(WORD_START).isalpha() or p == WORD_START]
    longest, languages = max(map(len, pieces), default=1), sorted(words)
    probabilities = np.empty((len(pieces), len(languages)))
    for k, name in enumerate(languages):
        own = dict.fromkeys(pieces, 1 / max(len(pieces), 1))
        for _ in range(ROUNDS):
            counts: dict[str, float] = defaultdict(float)
            for word, often in words[name].items():
                _expected(WORD_START + word, often, own, longest, counts)
            total = sum(counts.values()) + SMOOTHING * len(pieces)
            own = {piece: (counts.get(piece, 0.0) + SMOOTHING) / total for piece in pieces}
        probabilities[:, k] = list(own.values())
    return LanguageModel(languages, pieces, probabilities)


def learn_languages(docs: DataFrame, vocabulary: str | None = None) -> LanguageModel:
    """Fit on a bounded sample of the texts with a language, a quarter of all held out."""
    known = docs.select(F.col("doc_id").cast("long"), "text", "lang").where(
        ~held_out("doc_id", 4, 2) & F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    share = F.element_at(F.create_map(*(F.lit(x) for name, n in sizes.items() for x in (
        name, TRAINING_TEXTS / len(sizes) / n))), F.col("lang")) if sizes else F.lit(0.0)

    def run(batches):
        for batch in batches:
            counts: Counter[tuple[str, str]] = Counter()
            for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist()):
                counts.update((lang, word) for word in _parts(text))
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in counts], pa.string()), pa.array([k[1] for k in counts], pa.string()),
                 pa.array(list(counts.values()), pa.int64())], ["lang", "word", "n"])
    words: dict[str, dict[str, int]] = {name: {} for name in sizes}
    for lang, word, n in known.where(place < share).mapInArrow(run, "lang string, word string, n long").groupBy(
            "lang", "word").agg(F.sum("n")).collect():
        words[lang][word] = n
    return fit_languages(words, load_pieces(vocabulary))


def identify_languages(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) for every row of ``docs`` (doc_id, text, lang, any others).

    A text that is null or has no letter gets ``und`` with score 0, as does every
    text when none has a known language. Equal likelihoods go to the first
    language by name. Repeated rows are each returned.
    """
    model = docs.sparkSession.sparkContext.broadcast(learn_languages(docs, vocabulary))

    def run(batches):
        for batch in batches:
            names, scores = model.value.score(batch["text"])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double").select(
        "doc_id", held_out("doc_id", 4, 2).alias("held_out"), "lang_pred", "score")
