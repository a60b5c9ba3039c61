"""Token ids of texts, put together from the ids of their chunks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE, _LETTER, _DIGIT, _SIGN, _APOSTROPHE = range(1, 6)
#: What each ASCII byte is; 0 for control characters and for bytes of other characters.
_KINDS = np.array([
    _SPACE if c in " \t\n\v\f\r" else 0 if b > 126 or b < 32 else _LETTER if c.isalpha() else
    _DIGIT if c.isdigit() else _APOSTROPHE if c == "'" else _SIGN for b, c in enumerate(map(chr, range(256)))], np.uint8)


def word_cuts(data: np.ndarray, offsets: np.ndarray, marks: list[bytes]) -> np.ndarray:
    """Marks bytes at which a new word begins for every tokenizer that keeps letters, digits and signs apart.

    For tokenizers that take one space into the word after it and keep runs of
    white space together. Where that is in doubt, as beside most characters that
    are not ASCII, there is no cut. Texts that hold one of ``marks``, the
    written forms of special tokens, are not cut at all.
    """
    cuts = np.zeros(len(data), bool)
    if len(data) < 2:
        return cuts
    kinds = _KINDS[data]
    # 0xC3 begins the accented Latin letters and two signs.
    accented = np.flatnonzero(data[:-1] == 0xC3) + 1
    kinds[accented[(data[accented] != 0x97) & (data[accented] != 0xB7)]] = _LETTER
    before, here = kinds[:-1], kinds[1:]
    solid = kinds > _SPACE
    # A contraction begins with its apostrophe, so nothing is cut after one.
    cuts[1:] = solid[:-1] & (before != here) & (here > 0) & (before != _APOSTROPHE) & ~(
        (before == _SIGN) & (here == _APOSTROPHE))
    follows = solid[1:].copy()
    ends = offsets[(offsets > 0) & (offsets < len(data))] - 1
    follows[ends] = False
    cuts[:-1] |= (data[:-1] == 0x20) & follows
    cuts[2:] |= solid[:-2] & (data[1:-1] == 0x0A) & solid[2:]
    for mark in marks:
        whole, at = data.tobytes(), -1
        while (at := whole.find(mark, at + 1)) >= 0:
            text = np.searchsorted(offsets, at, "right") - 1
            cuts[offsets[text]:offsets[text + 1]] = False
    return cuts


class ChunkIds:
    """Encodes each distinct chunk once for as long as it is remembered.

    Words repeat, so most of a text is known already. When ``limit`` chunks are
    remembered, the later half is forgotten: frequent ones came early. That
    bounds memory and changes no result.
    """

    def __init__(self, encode_new: Callable[[list[str]], list[bytes]], limit: int = 400_000):
        self.encode_new, self.limit = encode_new, limit
        self.known = pa.array([], pa.large_string())
        self.ids, self.ends = np.empty(0, "<u4"), np.zeros(1, np.int64)

    def _places(self, chunks: pa.Array) -> np.ndarray:
        """Where each of the distinct ``chunks`` stands among the known ones, learning new ones."""
        if len(self.known) > self.limit:
            half = self.limit // 2
            self.known = pa.concat_arrays([self.known[:half], self.known[:0]])
            self.ends = self.ends[:half + 1].copy()
            self.ids = self.ids[:self.ends[-1]].copy()
        places = pc.index_in(chunks, value_set=self.known)
        new = chunks.filter(places.is_null())
        places = places.fill_null(-1).to_numpy().astype(np.int64)
        places[places < 0] = len(self.known) + np.arange(len(new))
        encoded = self.encode_new(new.to_pylist())
        self.known = pa.concat_arrays([self.known, new])
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(encoded), "<u4")])
        sizes = np.array([len(ids) // 4 for ids in encoded], np.int64)
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
        return places

    def encode(self, data: np.ndarray, offsets: np.ndarray, cuts: np.ndarray) -> list[bytes]:
        """The ids of every text between two ``offsets`` of ``data``; a chunk begins at each byte that ``cuts`` marks."""
        cuts[offsets[:-1][offsets[:-1] < len(data)]] = True
        first = np.flatnonzero(cuts)
        chunks = pa.LargeStringArray.from_buffers(
            len(first), pa.py_buffer(np.append(first, len(data))), pa.py_buffer(data)).dictionary_encode()
        places = self._places(chunks.dictionary)[chunks.indices.to_numpy()]
        starts, sizes = self.ends[places], self.ends[places + 1] - self.ends[places]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        ids = self.ids[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])]
        bounds = ends[np.searchsorted(first, offsets)].tolist()
        return [ids[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
