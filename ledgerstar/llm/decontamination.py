"""Find training texts that hold items of a benchmark.

The items form a small inverted index with BM25 impacts, each item's impacts
scaled to add up to 1. Every passage of every text is a query: half a passage
is as long as the longest item, so any copy of an item lies whole in one. The
search prunes as block-max WAND does. The best impacts of the passage's terms
bound what any item can score, then the best impacts within each block of items
bound that block's; only blocks that can reach the threshold are scored. A hit
counts when the passage also repeats word runs of both the item's question and
its answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import PUNCTUATION, WHITESPACE, byte_values, hash_shingles, hash_words, text_blocks

#: Items that one index holds; a larger benchmark is searched in several passes.
ITEMS_PER_PASS = 20_000
BLOCK_ITEMS, RUN_WORDS = 16, 3
#: Words from which an item with one word changed is still the same item.
EDITABLE_WORDS = 12
K1, B = 1.2, 0.75
#: Share of all texts that may hold an item's words in a row by chance; a likelier item shows no leak.
MOST_CHANCE = 0.01
#: From so many words on that chance is nil: words that each made up a tenth of all text would meet once in 10^8 words.
CERTAIN_WORDS = 8
FOUND = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"


def _words(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    values = byte_values(WHITESPACE + PUNCTUATION)
    for row, data, offsets in text_blocks(pc.utf8_lower(column.cast(pa.large_string()))):
        yield row, *hash_words(data, offsets, values, unspaced=True)


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of every range, one range after another."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


#: An item: its id, the words of its question and those of its answer.
Item = tuple[int, np.ndarray, np.ndarray]


def _items(rows: list[tuple[int, str, str]]) -> list[Item]:
    """The items that have words."""
    parts = []
    for k in (1, 2):
        column = pa.array([row[k] or "" for row in rows], pa.large_string())
        parts.append([words[a:b] for _, words, bounds in _words(column) for a, b in zip(bounds[:-1], bounds[1:])])
    return [(row[0], *both) for row, *both in zip(rows, *parts) if len(both[0]) + len(both[1])]


class Benchmark:
    """Lengths and document frequencies over all items, however many indexes hold them."""

    def __init__(self, items: list[Item]):
        lengths = np.array([len(question) + len(answer) for _, question, answer in items] or [1])
        self.size, self.longest, self.mean_length = len(items), int(lengths.max()), float(lengths.mean())
        self.terms, self.df = np.unique(np.concatenate(
            [np.unique(np.concatenate(parts)) for _, *parts in items] or [np.empty(0, np.uint64)]), return_counts=True)


def _stretch(item: np.ndarray, passage: np.ndarray) -> np.ndarray:
    """The words of ``passage`` where most words of the item stand as far apart as in the item, and two on each side."""
    terms, place = np.unique(item, return_index=True)
    term = np.minimum(np.searchsorted(terms, passage), len(terms) - 1)
    at = np.flatnonzero(terms[term] == passage)
    start = int(np.bincount(at - place[term[at]] + len(item)).argmax()) - len(item)
    return passage[max(0, start - 2):max(0, start + len(item) + 2)]


def _word_share(part: np.ndarray, other: np.ndarray, stretch: np.ndarray) -> float:
    """Share of a part's words that ``stretch`` holds besides those of the item's other part."""
    terms, often = np.unique(part, return_counts=True)
    here, there = ((words[:, None] == terms).sum(axis=0) for words in (stretch, other))
    return float(np.clip(here - there, 0, often).sum() / len(part))


class ItemIndex:
    """Inverted index of benchmark items with impacts bounded by term and by block."""

    def __init__(self, items: list[Item], benchmark: Benchmark, least_score: float, least_overlap: float):
        self.least_score, self.least_overlap = least_score, least_overlap
        self.ids, self.parts, self.runs, found = [], [], [], []
        for item_id, *parts in items:
            self.ids.append(item_id)
            self.parts.append(parts)
            found.append(np.concatenate(parts))
            sizes = [min(RUN_WORDS, max(len(p), 1)) for p in parts]
            self.runs.append([(size, np.unique(hash_shingles(p, np.array([0, len(p)]), size)[0]))
                              for size, p in zip(sizes, parts)])
        lengths = np.array([len(x) for x in found] or [1])
        self.half = benchmark.longest
        owner = np.repeat(np.arange(len(found)), lengths[:len(found)])
        self.terms, term = np.unique(np.concatenate(found or [np.empty(0, np.uint64)]), return_inverse=True)
        pairs, tf = np.unique(term * np.int64(len(found) or 1) + owner, return_counts=True)
        term, self.items = pairs // (len(found) or 1), pairs % (len(found) or 1)
        df = np.bincount(term, minlength=len(self.terms))
        whole = benchmark.df[np.searchsorted(benchmark.terms, self.terms)]
        idf = np.log1p((benchmark.size - whole + 0.5) / (whole + 0.5))
        impact = idf[term] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * lengths[self.items] / benchmark.mean_length))
        self.impacts = impact / np.bincount(self.items, impact)[self.items]
        self.starts = np.concatenate(([0], np.cumsum(df)))
        # Terms of many items cannot make an item pass alone: their sum is a constant of the first bound.
        common = df > max(2, 0.05 * len(found))
        often = common[term]
        self.common_share = np.bincount(self.items[often], self.impacts[often]).max() if often.any() else 0.0
        self.term_bound = np.zeros(len(self.terms))
        np.maximum.at(self.term_bound, term, self.impacts)
        self.term_bound[common] = 0
        blocks = term * np.int64(len(found)) + self.items // BLOCK_ITEMS
        kept, first = np.unique(blocks, return_index=True)
        self.block_of = (self.items // BLOCK_ITEMS)[first]
        self.block_bound = np.maximum.reduceat(self.impacts, first) if len(first) else np.empty(0)
        self.block_starts = np.searchsorted(term[first], np.arange(len(self.terms) + 1))
        self.counts, self.block_counts = np.diff(self.starts), np.diff(self.block_starts)
        self.likely = np.zeros(1 << 16, bool)
        self.likely[self.terms >> np.uint64(48)] = True

    def known_terms(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the words that the index knows, and their terms."""
        at = np.flatnonzero(self.likely[words >> np.uint64(48)])
        term = np.minimum(np.searchsorted(self.terms, words[at]), len(self.terms) - 1)
        same = self.terms[term] == words[at]
        return at[same], term[same]

    def search(self, column: pa.Array) -> Iterator[tuple[int, int, float, float, float]]:
        """(row, item_id, score, question overlap, answer overlap), each pair's best."""
        if not self.ids:
            return
        for row, words, bounds in _words(column):
            at, term = self.known_terms(words)
            counts = np.diff(bounds)
            halves = np.maximum(1, -(-counts // self.half))
            first = np.concatenate(([0], np.cumsum(halves)))
            text = np.repeat(np.arange(len(counts)), counts)[at]
            half = first[text] + (at - bounds[text]) // self.half
            sums = np.bincount(half, self.term_bound[term], minlength=first[-1] + 1)
            bound = sums[:-1].copy()
            inner = np.ones(len(bound), bool)
            inner[first[1:] - 1] = False
            bound[inner] += sums[1:][inner]
            best: dict[tuple[int, int], tuple[float, float, float]] = {}
            for passage in np.flatnonzero(bound + self.common_share >= self.least_score):
                a, b = np.searchsorted(half, (passage, passage + 1 + inner[passage]))
                owner = int(np.searchsorted(first, passage, "right")) - 1
                start = bounds[owner] + (passage - first[owner]) * self.half
                stop = min(start + 2 * self.half, bounds[owner + 1])
                for item, *found in self._passage(np.unique(term[a:b]), words[start:stop]):
                    key = (row + owner, item)
                    best[key] = max(best.get(key, (0.0, 0.0, 0.0)), tuple(found))
            yield from ((r, self.ids[item], *found) for (r, item), found in best.items())

    def _passage(self, terms: np.ndarray, words: np.ndarray) -> Iterator[tuple[int, float, float, float]]:
        at = _spread(self.block_starts[terms], self.block_counts[terms])
        open_blocks = np.bincount(self.block_of[at], self.block_bound[at]) >= self.least_score
        if not open_blocks.any():
            return
        at = _spread(self.starts[terms], self.counts[terms])
        at = at[open_blocks[self.items[at] // BLOCK_ITEMS]]
        scores = np.bincount(self.items[at], self.impacts[at])
        span = np.array([0, len(words)])
        for item in np.flatnonzero(scores >= self.least_score):
            shares = []
            parts = self.parts[item]
            for (size, runs), part, other in zip(self.runs[item], parts, parts[::-1]):
                here = hash_shingles(words, span, size)[0]
                share = float(np.isin(runs, here).mean()) if len(runs) else 1.0
                # One changed word breaks up to three runs, which can be most of a short part's.
                if (share < self.least_overlap and len(part) + len(other) >= EDITABLE_WORDS
                        and len(runs) - RUN_WORDS < self.least_overlap * len(runs)):
                    share = max(share, _word_share(part, other, _stretch(np.concatenate(parts), words)))
                shares.append(share)
            if min(shares) >= self.least_overlap:
                yield int(item), min(1.0, float(scores[item])), *shares


def _count_words(texts: DataFrame, terms: np.ndarray) -> tuple[np.ndarray, int, int]:
    """How often each of the sorted ``terms`` stands in the texts, then the number of all words and of texts."""
    def run(batches):
        counts = np.zeros(len(terms) + 2, np.int64)
        for batch in batches:
            counts[-1] += batch.num_rows
            for _, words, _ in _words(batch["text"]):
                at = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
                counts[:-2] += np.bincount(at[terms[at] == words], minlength=len(terms))
                counts[-2] += len(words)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts))), pa.array(counts)], ["term", "n"])

    found = np.zeros(len(terms) + 2, np.int64)
    for term, n in texts.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        found[term] = n
    return found[:-2], int(found[-2]), int(found[-1])


def _telling(groups: list[list[Item]], docs: DataFrame) -> list[list[Item]]:
    """The items whose words stand in a row in so few texts by chance that finding them shows a leak.

    The chance follows from how common each word is in ``docs``. They are read
    for it only if some item is short enough for the chance to matter.
    """
    short = [np.concatenate(parts) for group in groups for _, *parts in group if sum(map(len, parts)) < CERTAIN_WORDS]
    if not short:
        return groups
    terms = np.unique(np.concatenate(short))
    counts, words, texts = _count_words(docs, terms)

    def tells(item: Item) -> bool:
        found = np.concatenate(item[1:])
        if len(found) >= CERTAIN_WORDS or not words:
            return True
        expected = words * np.prod(counts[np.searchsorted(terms, found)] / words)
        return expected <= max(1, MOST_CHANCE * texts) * (1 + 1e-9)
    return [[item for item in group if tells(item)] for group in groups]


def _indexes(docs: DataFrame, items: DataFrame, least_score: float, least_overlap: float) -> Iterator[ItemIndex]:
    known = items.select(F.col("item_id").cast("long"), "question", "answer").where("item_id IS NOT NULL").distinct()
    passes = max(1, -(-known.count() // (ITEMS_PER_PASS // 2)))
    groups = [_items([tuple(r) for r in known.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k).orderBy(
        "item_id", "question", "answer").collect()]) for k in range(passes)]
    groups = _telling(groups, docs)
    benchmark = Benchmark([item for group in groups for item in group])
    for group in groups:
        yield ItemIndex(group, benchmark, least_score, least_overlap)


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Items (item_id, text) as questions and answers: the last quarter of the words answers."""
    words = F.filter(F.split(F.coalesce("text", F.lit("")), r"\s+"), lambda w: w != "")
    asked = F.ceil(F.size("w") * 0.75).cast("int")
    return benchmark.select("item_id", words.alias("w")).select(
        "item_id", F.array_join(F.slice("w", 1, asked), " ").alias("question"),
        F.array_join(F.slice("w", asked + 1, F.size("w")), " ").alias("answer"))


def find_leaks(docs: DataFrame, items: DataFrame, least_score: float = 0.6, least_overlap: float = 0.6) -> DataFrame:
    """Every (doc_id, item_id) whose text holds the item, with its best passage's figures.

    ``docs``: doc_id, text; ``items``: item_id, question, answer. ``least_score``
    is a share of the item's own BM25 score, ``least_overlap`` a share of the
    three-word runs of the question and of the answer, or of the words of a part
    with so few runs that one changed word would decide (a shorter part is one
    run, found wherever its words stand together). An item whose words stand in a
    row in over 1% of the texts by chance, such as one common word, shows no leak
    and is left out. Characters of scripts without
    spaces count as words. Null and empty texts hold nothing; items without words
    or without an id are left out; repeated rows are each searched, so they repeat.
    """
    def searching(index: ItemIndex):
        def run(batches):
            for batch in batches:
                found = list(index.search(batch["text"]))
                rows, *rest = zip(*found) if found else [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array(rest[0], pa.int64()),
                     *(pa.array(x, pa.float64()) for x in rest[1:])],
                    ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])
        return run

    texts, found = docs.select(F.col("doc_id").cast("long"), "text"), None
    for index in _indexes(docs, items, least_score, least_overlap):
        part = texts.mapInArrow(searching(index), FOUND)
        found = part if found is None else found.unionByName(part)
    return found


def without_leaks(docs: DataFrame, items: DataFrame, least_score: float = 0.6,
                  least_overlap: float = 0.6) -> DataFrame:
    """The rows of ``docs``, all columns, whose text holds no item (see ``find_leaks``)."""
    def filtering(index: ItemIndex):
        def run(batches):
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                clean[[found[0] for found in index.search(batch["text"])]] = False
                yield batch.filter(pa.array(clean))
        return run

    for index in _indexes(docs, items, least_score, least_overlap):
        docs = docs.mapInArrow(filtering(index), docs.schema)
    return docs
