"""Count the tokens of texts under a unigram tokenizer without building the tokens.

A word's best segmentation is the one with the largest sum of piece scores.
The forward pass of that search needs only the best score and its number of
pieces at every prefix, so the distinct words of a block are put in a trie,
every shared prefix is scored once, and the trie's ends keep the counts. Long
words, which share little, are followed one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .pieces import Segmentations, load_pieces
from .words import WHITESPACE, Words, byte_values

#: Bytes of the longest word in the trie, and bytes of a longer one that are searched for pieces at once.
LONGEST_WORD, STEP_BYTES = 256, 1 << 16


def zipf_scores(n: int) -> np.ndarray:
    """Log probabilities that fall with a piece's rank as word frequencies do (Zipf-Mandelbrot)."""
    weights = 1 / (np.arange(1, n + 1) + 2.7)
    return np.log(weights / weights.sum())


class TokenCounter(Segmentations):
    """States are (best score, its number of tokens); a byte that no piece covers is a token."""

    def __init__(self, pieces: list[str], scores: np.ndarray):
        super().__init__(pieces, byte_values(WHITESPACE, lower=False))
        self.scores, self.byte_score = scores, float(scores.min(initial=0)) - 10

    def start(self, begun):
        return np.array([self.scores[self.table.alone], 1.0] if begun else [0.0, 0.0])

    def skip(self, states):
        return states + (self.byte_score, 1.0)

    def take(self, states, pieces):
        return np.column_stack([states[:, 0] + self.scores[pieces], states[:, 1] + 1])

    def meet(self, states, rows, others):
        now = states[rows]
        better = (others[:, 0] > now[:, 0]) | (others[:, 0] == now[:, 0]) & (others[:, 1] < now[:, 1])
        states[rows[better]] = others[better]

    def _ends(self, words, first, sizes):
        longer = int(np.searchsorted(-sizes, -LONGEST_WORD, "left"))
        followed = [self._follow(words, int(a), int(n)) for a, n in zip(first[:longer], sizes[:longer])]
        return np.concatenate([np.reshape(followed, (-1, 2)), super()._ends(words, first[longer:], sizes[longer:])])

    def _pieces(self, words: Words, first: int, start: int, stop: int) -> Iterator[tuple[int, int, float]]:
        """(end, size, score) of the pieces that end after ``start`` and up to ``stop`` in the word, by their ends."""
        found = []
        for size in range(1, min(stop, self.table.longest) + 1):
            begins = np.arange(max(0 if self.table.alone is not None else 1, start + 1 - size), stop + 1 - size)
            hit, piece = self.table.find(words, first + begins, size, False)
            found.append((begins[hit] + size, np.full(len(hit), size), self.scores[piece]))
        ends, sizes, scores = (np.concatenate(x) for x in zip(*found)) if found else [np.empty(0)] * 3
        order = np.argsort(ends, kind="stable")
        return zip(ends[order].tolist(), sizes[order].tolist(), scores[order].tolist())

    def _follow(self, words: Words, first: int, length: int) -> tuple[float, int]:
        """The state at the end of one word, with only the states that a piece can reach back to."""
        states = [tuple(self.start(self.table.alone is not None).tolist())]
        opening = {}
        for size in range(1, min(length, self.table.longest) + 1):
            _, piece = self.table.find(words, np.array([first]), size, True)
            if len(piece):
                opening[size] = float(self.scores[piece[0]]), 1.0
        for start in range(0, length, STEP_BYTES):
            stop = min(start + STEP_BYTES, length)
            pieces = self._pieces(words, first, start, stop)
            end, size, own = next(pieces, (0, 0, 0.0))
            for at in range(start + 1, stop + 1):
                score, tokens = states[-1]
                score, tokens = score + self.byte_score, tokens + 1
                if at in opening and (opening[at][0], -1.0) > (score, -tokens):
                    score, tokens = opening[at]
                while end == at:
                    before, n = states[-size]
                    if before + own > score or before + own == score and n + 1 < tokens:
                        score, tokens = before + own, n + 1
                    end, size, own = next(pieces, (0, 0, 0.0))
                states.append((score, tokens))
            del states[:-max(self.table.longest, 1)]
        return states[-1]

    def count(self, column: pa.Array) -> Iterator[np.ndarray]:
        """Words and tokens of every text."""
        for states, place, bounds in self.run(column):
            total = np.concatenate(([0], np.cumsum(states[place, 1].astype(np.int64))))
            yield np.diff(bounds), total[bounds[1:]] - total[bounds[:-1]]


_counters: dict[str | None, TokenCounter] = {}


def count_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """(doc_id, n_words, n_tokens) for every row of ``docs`` (doc_id, text, any others).

    Words stand between ASCII white space, however long. Ties between segmentations
    go to fewer tokens. Null and empty texts have 0 of both; repeated rows are
    counted each. ``vocabulary`` is the path of a sentencepiece model (see
    ``load_pieces``).
    """
    def run(batches):
        if vocabulary not in _counters:
            pieces = load_pieces(vocabulary)
            _counters[vocabulary] = TokenCounter(pieces, zipf_scores(len(pieces)))
        for batch in batches:
            found = list(_counters[vocabulary].count(batch["text"]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(np.concatenate([f[k] for f in found] or [np.empty(0, np.int64)]), pa.int64())
                                    for k in (0, 1))], ["doc_id", "n_words", "n_tokens"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_words long, n_tokens long")
