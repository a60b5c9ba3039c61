"""Hashes of the words of many texts at once.

An Arrow column of texts is one buffer of bytes, so words are found and hashed
with a few NumPy passes over that buffer instead of a Python object per word.
A word's hash depends only on its bytes: 64 bits, equal on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C13
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 bits of the result (a bijection)."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0x7FB5D329728EA185)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x81DADEF4BC2DD44D)
    return values ^ (values >> np.uint64(33))


def byte_values(separators: bytes, lower: bool = True) -> np.ndarray:
    """A 64-bit value for every byte: 0 for a separator, A-Z as a-z if ``lower``."""
    values = mix(np.arange(1, 257, dtype=np.uint64))
    if lower:
        values[65:91] = values[97:123]
    values[list(separators)] = 0
    return values


WHITESPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
#: All ASCII characters that are neither letters nor digits.
PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())

#: First two bytes of the characters of Thai, Lao and Tibetan, Burmese, Khmer, kana and Chinese, and rare Chinese.
_UNSPACED = np.array([(0xE0B8, 0xE0BF), (0xE180, 0xE182), (0xE19E, 0xE19F), (0xE380, 0xE9BF), (0xF0A0, 0xF0B3)])

_powers = [np.empty(0, np.uint64), np.empty(0, np.uint64)]


def power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers


def text_blocks(column: pa.Array, block: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a column of texts into runs of whole texts of about ``block`` bytes.

    Yields (row of the first text, bytes, offsets of the texts in them). A null
    counts as an empty text; a text longer than ``block`` is a run of its own.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + block, "right")) - 1)
        stop = min(stop, len(column))
        yield row, data[ends[row]:ends[stop]], ends[row:stop + 1] - ends[row]
        row = stop


class Words:
    """The words of a block of texts: where each begins and ends, and hashes of any stretch."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, values: np.ndarray, longest: int | None = None,
                 unspaced: bool = False):
        self.powers, self.inverses = power_tables(len(data) + 1)
        own = values[data]
        inside = own != 0
        opens = np.ones(len(data), bool)
        np.logical_not(inside[:-1], out=opens[1:])
        opens[offsets[:-1][offsets[:-1] < len(data)]] = True
        if unspaced and data.max(initial=0) >= 0xE0:
            self._part(data, opens)
        if longest:
            self._cut(data, inside, opens, longest)
        closes = np.ones(len(data), bool)
        np.logical_or(~inside[1:], opens[1:], out=closes[:-1])
        self.first, self.end = np.flatnonzero(opens & inside), np.flatnonzero(closes & inside) + 1
        own *= self.powers[:len(data)]
        self.running = np.concatenate((np.zeros(1, np.uint64), np.cumsum(own)))
        self.bounds = np.searchsorted(self.first, offsets)

    @staticmethod
    def _part(data: np.ndarray, opens: np.ndarray) -> None:
        """Make a word of every character of the scripts that put no spaces between words."""
        at = np.flatnonzero(data >= 0xE0)
        begins = data[at].astype(np.int64) << 8 | data[at + 1]
        place = np.searchsorted(_UNSPACED[:, 0], begins, "right") - 1
        at = at[(place >= 0) & (begins <= _UNSPACED[place, 1])]
        after = at + 3 + (data[at] >= 0xF0)
        opens[at] = True
        opens[after[after < len(data)]] = True

    @staticmethod
    def _cut(data: np.ndarray, inside: np.ndarray, opens: np.ndarray, longest: int) -> None:
        """Begin a new word wherever one would be longer than ``longest`` bytes, between characters."""
        first = np.flatnonzero(opens & inside)
        breaks = np.append(np.flatnonzero(~inside | opens), len(data))
        ends = breaks[np.searchsorted(breaks, first, "right")]
        for start, end in zip(*(x[ends - first > longest] for x in (first, ends))):
            for at in range(start + longest, end, longest):
                while at < end and data[at] & 0xC0 == 0x80:
                    at += 1
                if at < end:
                    opens[at] = True

    def hashes(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the bytes from ``first`` to before ``end``."""
        return mix((self.running[end] - self.running[first]) * self.inverses[first])


def hash_words(data: np.ndarray, offsets: np.ndarray, values: np.ndarray,
               beginnings: tuple[int, ...] = (), unspaced: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and where each text's words begin and end among them.

    With ``beginnings``, every word is followed by the hashes of its first so many bytes.
    With ``unspaced``, characters of scripts without spaces are words.
    """
    words = Words(data, offsets, values, unspaced=unspaced)
    if not beginnings:
        return words.hashes(words.first, words.end), words.bounds
    ends = np.column_stack([words.end, *(np.minimum(words.end, words.first + n) for n in beginnings)]).ravel()
    return (words.hashes(np.repeat(words.first, 1 + len(beginnings)), ends),
            words.bounds * (1 + len(beginnings)))


def hash_shingles(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words within a text, and each text's bounds.

    A text with fewer words gives one run of all its words; one without words
    gives none.
    """
    counts = np.diff(bounds)
    place, end = np.arange(len(words)), np.repeat(bounds[1:], counts)
    runs = np.zeros(len(words), np.uint64)
    for k in range(size):
        part = words[k:] * np.uint64(pow(_BASE, 2 * k + 1, 1 << 64))
        part[place[k:] >= end[:len(words) - k]] = 0
        runs[:len(words) - k] += part
    whole = place + size <= end
    whole[bounds[:-1][(counts > 0) & (counts < size)]] = True
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    return mix(runs[whole]), np.concatenate(([0], np.cumsum(made)))
