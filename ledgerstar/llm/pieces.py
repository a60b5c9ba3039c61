"""Dynamic programs over all ways to cut words into pieces of a fixed vocabulary.

The distinct words of a block of texts form a trie. It is worked on level by
level: all prefixes of one length at once, each shared prefix once, and a
word's result is that of the node where it ends.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece

from .words import Words, hash_words, text_blocks

#: How a word begins in the vocabulary.
WORD_START = "▁"
BLOCK_BYTES = 3 << 20


def load_pieces(path: str | None = None) -> list[str]:
    """The ordinary pieces of a sentencepiece model, most useful first.

    ``path`` defaults to piece_bpe_32k.model in the folder that TOKENIZER_DIR names.
    """
    model = sentencepiece.SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return [model.id_to_piece(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]


class PieceTable:
    """Finds which stretches of words are pieces, by hash and length."""

    def __init__(self, pieces: list[str], values: np.ndarray):
        self.alone = pieces.index(WORD_START) if WORD_START in pieces else None
        self.tables: dict[tuple[bool, int], tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        opening = [p.startswith(WORD_START) and p != WORD_START for p in pieces]
        texts = [p[1:] if o else p for p, o in zip(pieces, opening)]
        sizes = np.array([len(t.encode()) for t in texts])
        hashes, usable = np.zeros(len(pieces), np.uint64), np.zeros(len(pieces), bool)
        for row, data, offsets in text_blocks(pa.array(texts, pa.large_string())):
            found, bounds = hash_words(data, offsets, values)
            one = np.flatnonzero((np.diff(bounds) == 1) & (
                np.add.reduceat(np.append(values[data] == 0, False), offsets[:-1]) == 0))
            hashes[row + one], usable[row + one] = found[bounds[one]], True
        for at_start in (False, True):
            for size in np.unique(sizes[usable]):
                ids = np.flatnonzero(usable & (sizes == size) & (np.array(opening) == at_start))
                if len(ids):
                    ids = ids[np.argsort(hashes[ids])]
                    likely = np.zeros(1 << 16, bool)
                    likely[hashes[ids] >> np.uint64(48)] = True
                    self.tables[at_start, int(size)] = hashes[ids], ids, likely
        self.longest = max((size for _, size in self.tables), default=0)

    def find(self, words: Words, first: np.ndarray, size: int, at_start: bool) -> tuple[np.ndarray, np.ndarray]:
        """Which of the stretches of ``size`` bytes from ``first`` are pieces, and their numbers."""
        if (at_start, size) not in self.tables:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        known, ids, likely = self.tables[at_start, size]
        hashes = words.hashes(first, first + size)
        hit = np.flatnonzero(likely[hashes >> np.uint64(48)])
        at = np.minimum(np.searchsorted(known, hashes[hit]), len(known) - 1)
        same = known[at] == hashes[hit]
        return hit[same], ids[at[same]]


class Segmentations:
    """A dynamic program over prefixes: subclasses say how states start, grow and meet."""

    #: Bytes after which a word without a break is cut into several, if at all.
    part_bytes: int | None = None

    def __init__(self, pieces: list[str], values: np.ndarray):
        self.values, self.table = values, PieceTable(pieces, values)

    def start(self, begun: bool) -> np.ndarray:
        """The state before a word's first byte, or after the piece that only begins it."""
        raise NotImplementedError

    def skip(self, states: np.ndarray) -> np.ndarray:
        """States one byte on, when no piece covers that byte."""
        raise NotImplementedError

    def take(self, states: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """States after these pieces."""
        raise NotImplementedError

    def meet(self, states: np.ndarray, rows: np.ndarray, others: np.ndarray) -> None:
        """Bring further ways to reach ``rows`` into their states."""
        raise NotImplementedError

    def _ends(self, words: Words, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The state at the end of every distinct word; ``sizes`` must fall."""
        result = np.empty((len(first), len(self.start(False))))
        levels = {0: (np.zeros(len(first), np.int64), None)}
        for depth in range(1, int(sizes[0]) + 1 if len(sizes) else 1):
            active = int(np.searchsorted(-sizes, -depth, "right"))
            _, leader, node = np.unique(words.hashes(first[:active], first[:active] + depth),
                                        return_index=True, return_inverse=True)
            begin = first[leader]
            before = levels[depth - 1]
            states = self.skip(np.tile(self.start(self.table.alone is not None), (len(leader), 1)) if depth == 1 else
                               before[1][before[0][leader]])
            for size in range(1, min(depth, self.table.longest) + 1):
                for at_start in (False, True) if size == depth else (False,):
                    hit, piece = self.table.find(words, begin + (depth - size), size, at_start)
                    if not len(hit) or size == depth and not at_start and self.table.alone is None:
                        continue
                    if size == depth:
                        origin = np.tile(self.start(not at_start), (len(hit), 1))
                    else:
                        nodes, known = levels[depth - size]
                        origin = known[nodes[leader[hit]]]
                    self.meet(states, hit, self.take(origin, piece))
            levels[depth] = (node, states)
            levels.pop(depth - self.table.longest, None) if depth > self.table.longest else None
            ending = slice(int(np.searchsorted(-sizes, -depth, "left")), active)
            result[ending] = states[node[ending]]
        return result

    def run(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For blocks of texts: states of the distinct words, each word's place there, texts' bounds."""
        for _, data, offsets in text_blocks(column, BLOCK_BYTES):
            words = Words(data, offsets, self.values, self.part_bytes)
            _, one, place = np.unique(words.hashes(words.first, words.end), return_index=True, return_inverse=True)
            sizes = (words.end - words.first)[one]
            order = np.argsort(-sizes, kind="stable")
            states = np.empty((len(one), len(self.start(False))))
            states[order] = self._ends(words, words.first[one[order]], sizes[order])
            yield states, place, words.bounds
