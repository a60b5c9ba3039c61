"""Exact byte-pair encoding without merging, and decoding from one table.

The encoder keeps the longest vocabulary token at each position, found for a
whole word by an Aho-Corasick automaton, and checks only that neighbours are
compatible: that encoding their two texts together gives just these two tokens.
If not, it tries the next shorter token or goes one token back. A sequence whose
neighbours are all compatible is the one that merging would reach. Positions that
led nowhere are marked, so each is left once and time stays linear.

This is for vocabularies whose words end in ``</w>``, whose text is in lower case
and whose characters stand for bytes.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .chunks import ChunkIds, word_cuts
from .words import text_blocks

END = "</w>"
#: Later than any merge; most pairs whose compatibility is remembered.
NEVER, PAIRS = 1 << 60, 200_000
#: Text that is encoded at a time.
TEXT_BYTES = 2 << 20
#: Stands for END inside the automaton: a character that no byte is written as.
_MARK = "\n"


def byte_characters() -> list[str]:
    """The character that writes each byte: itself if visible, else one from U+0100 on, in order."""
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    hidden = iter(range(256, 512))
    return [chr(b) if b in visible else chr(next(hidden)) for b in range(256)]


class BytePairCodec:
    """Encodes and decodes as the ``tokenizers`` library does with the same file."""

    def __init__(self, definition: dict):
        model = definition["model"]
        self.tokens = {text: number for text, number in model["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in definition["added_tokens"]}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        split = definition["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(split.replace(r"\s", r"\p{White_Space}"))
        self.bytes = dict(enumerate(byte_characters()))
        self.merges: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            a, b = self.tokens[left], self.tokens[right]
            self.merges[a, b] = rank
            self.parts.setdefault(self.tokens[left + right], (a, b, rank))
        self.pairs: dict[tuple[int, int], bool] = {}
        texts = {number: text.removesuffix(END) + _MARK * text.endswith(END) for text, number in self.tokens.items()}
        self.sizes = {number: len(text) for number, text in texts.items()}
        self.automaton = ahocorasick.Automaton()
        for number, text in texts.items():
            # A token that merging its own text would not give is never part of a result.
            if number not in self.parts or self._fits(*self.parts[number]):
                self.automaton.add_word(text, number)
        self.automaton.make_automaton()
        written = {number: text for text, number in (self.tokens | self.special).items()}
        table = [(written.get(number, "") + " ").encode() for number in range(max(written) + 1)]
        self.offsets = np.concatenate(([0], np.cumsum([len(t) for t in table])))
        self.table = np.frombuffer(b"".join(table), np.uint8)
        self.chunks = ChunkIds(self._encode_chunks)

    def _fits(self, left: int, right: int, until: int) -> bool:
        """Whether no merge ranked before ``until`` joins a token ending ``left`` to one beginning ``right``."""
        ends, a, gone = [], left, until
        while True:
            ends.append((a, gone))
            if a not in self.parts:
                break
            _, a, gone = self.parts[a]
        b, gone = right, until
        while True:
            for a, limit in ends:
                rank = self.merges.get((a, b))
                # Of equal pairs the left one merges first: the pair across comes before one within ``right``.
                if rank is not None and rank < limit and rank <= gone:
                    return False
            if b not in self.parts:
                return True
            b, _, gone = self.parts[b]

    def encode_word(self, word: str) -> list[int]:
        """Tokens of one word written in byte characters."""
        size = len(word) + 1
        starting: list[list[int]] = [[] for _ in range(size)]
        for last, token in self.automaton.iter(word + _MARK):
            starting[last + 1 - self.sizes[token]].append(token)
        leads_on = [True] * (size + 1)
        leads_on[size - 1] = False
        taken: list[int] = []
        at = 0
        while at < size:
            while starting[at]:
                token = starting[at].pop()  # the longest left
                end = at + self.sizes[token]
                if leads_on[end] and (not taken or self._compatible(taken[-1], token)):
                    taken.append(token)
                    at = end
                    break
            else:
                leads_on[at] = False
                at -= self.sizes[taken.pop()]
        return taken

    def _compatible(self, left: int, right: int) -> bool:
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= PAIRS:
                self.pairs.clear()
            known = self.pairs[left, right] = self._fits(left, right, NEVER)
        return known

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        found = []
        for chunk in chunks:
            ids: list[int] = []
            for part in self.split_special.split(chunk) if "<" in chunk else (chunk,):
                if part in self.special:
                    ids.append(self.special[part])
                    continue
                # Lower case letter by letter: a capital sigma never becomes a final one.
                plain = unicodedata.normalize("NFC", part).replace("\u03a3", "\u03c3").lower()
                for word in self.words.findall(plain):
                    ids += self.encode_word(word if word.isascii() and word.isprintable() else "".join(
                        map(self.bytes.__getitem__, word.encode())))
            found.append(np.array(ids, "<u4").tobytes())
        return found

    def encode(self, texts: pa.Array) -> Iterator[list[bytes]]:
        """The ids of every text as little-endian unsigned 32-bit integers, some texts at a time."""
        marks = [mark.encode() for mark in self.special]
        for _, data, offsets in text_blocks(texts, TEXT_BYTES):
            yield self.chunks.encode(data, offsets, word_cuts(data, offsets, marks))

    def decode(self, ids: bytes) -> bytes:
        """The tokens' texts with a space between each two, in UTF-8."""
        numbers = np.frombuffer(ids, "<u4")
        starts, sizes = self.offsets[numbers], self.offsets[numbers + 1] - self.offsets[numbers]
        places = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return self.table[places][:-1].tobytes()


_codecs: dict[str, BytePairCodec] = {}


def _codec(path: str) -> BytePairCodec:
    if path not in _codecs:
        with open(path, encoding="utf-8") as file:
            _codecs[path] = BytePairCodec(json.load(file))
    return _codecs[path]


def encode_and_decode(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """(doc_id, ids, decoded) for every row of ``docs`` (doc_id, text, any others).

    ``ids`` holds little-endian unsigned 32-bit integers. Null and empty texts
    have no ids and decode to an empty text; repeated rows are each returned.
    ``tokenizer`` is a definition file that every executor can open; it defaults
    to word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    def run(batches):
        pa.default_memory_pool().release_unused()  # what earlier steps left in a reused worker
        codec = _codec(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        for batch in batches:
            done = 0
            for ids in codec.encode(batch["text"]):
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(done, len(ids)), pa.array(ids, pa.binary()),
                     pa.array([codec.decode(i) for i in ids], pa.binary()).cast(pa.string())],
                    ["doc_id", "ids", "decoded"])
                done += len(ids)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids binary, decoded string")
