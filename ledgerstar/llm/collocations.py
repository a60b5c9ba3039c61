"""Phrases whose words keep together: collocations of two to four words.

All phrases of a text are the beginnings of its suffixes, so phrases are counted in
a tree of suffixes that is cut off after four words. The tree is never built whole.
Suffixes are dealt by their first words into groups that fit a memory budget, and
each group builds its part of the tree by itself, as a sorted table: the
occurrences of a phrase are the sum of the leaves below it.

A first pass over the texts counts how many suffixes begin with each shelf of words,
to form the groups, and how often phrases occur, in a table of fixed size. Phrases that
share a place in that table only raise its count, so a low count proves that a phrase
is rare, and suffixes end before they are rare. That drops no frequent phrase. When a
corpus fills the table, less is cut off and results stay the same.

Phrases are ranked before they are spelt out, so a last pass over the texts looks up
only the words of phrases that may be among the best.

A symbol is a 64-bit hash of a language and a word; phrases are the bytes of their
symbols, eight for each word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from .ordering import numbered
from .words import Words, byte_values, mix, text_blocks

DEPTH = 4
SPACE = b"\x20\x09"
#: A phrase never crosses one of these.
STOPS = b".,;:!?\x0a\x0b\x0c\x0d"
#: Places for counts of phrases, dealt into parts of equal size.
PLACE_BITS, PARTS = 26, 1024
SHELF_BITS = 14
#: Places for the words to be spelt out.
WORD_BITS = 24
#: Suffixes in the memory of one task.
GROUP_SUFFIXES = 2_000_000
_SYMBOL = np.dtype("<u8")
_NEXT = np.uint64(0xA0761D6478BD642F)


def _language(name: str | None) -> int:
    return int.from_bytes(hashlib.blake2b((name or "und").encode(), digest_size=8).digest(), "little")


def _symbols(batches: Iterator[pa.RecordBatch], values: np.ndarray):
    """Blocks of texts as (bytes, words, symbols, whether the next word continues the phrase, language's name and number)."""
    stops = np.zeros(256, bool)
    stops[list(STOPS)] = True
    for batch in batches:
        languages = pc.fill_null(batch["lang"].cast(pa.string()), "und").to_numpy(zero_copy_only=False)
        known = {name: _language(name) for name in set(languages)}
        seeds = np.array([known[name] for name in languages], np.uint64)
        for row, data, offsets in text_blocks(batch["text"]):
            words = Words(data, offsets, values)
            if not len(words.first):
                continue
            texts = np.repeat(np.arange(len(offsets) - 1), np.diff(words.bounds))
            symbols = mix(words.hashes(words.first, words.end) ^ seeds[row + texts])
            passed = np.cumsum(stops[data], dtype=np.int32)
            joined = np.zeros(len(symbols), bool)
            joined[:-1] = (texts[1:] == texts[:-1]) & (passed[words.first[1:]] == passed[words.first[:-1]])
            # Zero marks the end of a suffix.
            symbols[symbols == 0] = 1
            yield data, words, symbols, joined, languages[row + texts], seeds[row + texts]


def _beginnings(symbols: np.ndarray, joined: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For one word, two, and so on: hashes of the beginnings of suffixes, and which suffixes are that long."""
    hashes, whole = mix(symbols), np.ones(len(symbols), bool)
    yield hashes, whole
    for k in range(1, DEPTH):
        hashes, whole = mix(hashes[:-1] * _NEXT + symbols[k:]), whole[:-1] & joined[k - 1:-1]
        yield hashes, whole


def _place(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - PLACE_BITS)).astype(np.uint32)


def _add(counts: np.ndarray, places: np.ndarray) -> None:
    """Count ``places``; a count stays at 255 once it is there."""
    found, times = np.unique(places, return_counts=True)
    counts[found] = np.minimum(counts[found] + times, 255)


def _survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts, shelves, totals = np.zeros(1 << PLACE_BITS, np.uint8), np.zeros(1 << SHELF_BITS, np.int64), {}
    for _, _, symbols, joined, languages, _ in _symbols(batches, byte_values(SPACE + STOPS)):
        for hashes, whole in _beginnings(symbols, joined):
            _add(counts, _place(hashes[whole]))
        shelves += np.bincount(symbols >> np.uint64(64 - SHELF_BITS), minlength=len(shelves))
        for name, times in zip(*np.unique(languages.astype(str), return_counts=True)):
            totals[str(name)] = totals.get(str(name), 0) + int(times)
    pack = zstandard.ZstdCompressor(level=1)
    rows = [(part, pack.compress(part_counts), None, 0) for part, part_counts in enumerate(counts.reshape(PARTS, -1))
            if part_counts.any()]
    if totals:
        rows.append((PARTS, pack.compress(shelves), None, 0))
    rows += [(part % PARTS, None, name, total) for part, (name, total) in enumerate(totals.items())]
    yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
        list(zip(*rows)) or [()] * 4, (pa.int32(), pa.binary(), pa.string(), pa.int64()))], ["part", "counts", "lang", "n"])


def _merge_survey(support: int):
    """Add up counts part by part; of phrases, keep only which places may hold a frequent one."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack, sums = zstandard.ZstdDecompressor(), {}
        for batch in batches:
            for part, counts in zip(batch["part"].to_pylist(), batch["counts"].to_pylist()):
                kind, most = (np.int64, 1 << 62) if part == PARTS else (np.uint8, 255)
                new = np.frombuffer(unpack.decompress(counts), kind)
                sums[part] = np.minimum(sums[part].astype(np.int64) + new, most).astype(kind) if part in sums else new
        bits = [s.tobytes() if part == PARTS else np.packbits(s >= min(support, 255)).tobytes() for part, s in sums.items()]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(bits, pa.binary())], ["part", "counts"])
    return merge


class Groups:
    """Which phrases may be frequent, and which group takes a suffix.

    Neighbouring shelves form a group as long as they fit the budget. A shelf beyond
    it, which holds a very common word, is dealt over several groups by all words of
    its suffixes.
    """

    def __init__(self, parts: list[tuple[int, bytes]], partitions: int):
        bits = np.zeros((PARTS, (1 << PLACE_BITS) // PARTS // 8), np.uint8)
        shelves = np.zeros(1 << SHELF_BITS, np.int64)
        for part, counts in parts:
            if part == PARTS:
                shelves = np.frombuffer(counts, np.int64)
            else:
                bits[part] = np.frombuffer(counts, np.uint8)
        self.bits = bits.ravel()
        budget = max(1, min(GROUP_SUFFIXES, int(shelves.sum()) // partitions))
        self.spans = np.maximum(1, -(-shelves // budget)).astype(np.uint64)
        self.first, group, held = np.zeros(len(shelves), np.uint64), 0, 0
        for shelf, (size, span) in enumerate(zip(shelves.tolist(), self.spans.tolist())):
            if held and held + size > budget:
                group, held = group + 1, 0
            self.first[shelf] = group
            if span > 1:
                group, held = group + span, 0
            else:
                held += size

    def frequent(self, hashes: np.ndarray) -> np.ndarray:
        places = _place(hashes)
        return (self.bits[places >> 3] >> (7 - (places & 7)).astype(np.uint8)) & 1 > 0


def _leaves(groups, most: int = 800_000):
    """Deal suffixes, cut off before they are rare, to their groups; equal ones are counted together."""
    def combine(leaves: np.ndarray) -> np.ndarray:
        key = leaves[0].copy()
        for k in range(1, DEPTH):
            key = mix(key * _NEXT + leaves[k])
        order = np.argsort(key)
        starts = np.flatnonzero(np.append(True, key[order][1:] != key[order][:-1]))
        merged = leaves[:, order[starts]]
        merged[DEPTH] = np.add.reduceat(leaves[DEPTH][order], starts)
        return merged

    def deal(leaves: np.ndarray) -> pa.RecordBatch:
        shelf = leaves[0] >> np.uint64(64 - SHELF_BITS)
        spans, key = groups.value.spans[shelf], leaves[0]
        for k in range(1, DEPTH):
            key = mix(key * _NEXT + leaves[k])
        group = groups.value.first[shelf] + key % spans
        # Sorted and stored column by column, leaves take half the room.
        order = np.lexsort((leaves[1], leaves[0], group))
        group, pack = group[order], zstandard.ZstdCompressor(level=1)
        starts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        return pa.RecordBatch.from_arrays([
            pa.array(group[starts].astype(np.int64)), pa.array(spans[order][starts] == 1),
            pa.array([pack.compress(np.ascontiguousarray(t)) for t in np.split(leaves[:, order], starts[1:], axis=1)], pa.binary())], ["group", "whole", "leaves"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for _, _, symbols, joined, _, numbers in _symbols(batches, byte_values(SPACE + STOPS)):
            # Below the symbols: how often the suffix occurs, and its language.
            leaves, open_ = np.zeros((DEPTH + 2, len(symbols)), np.uint64), np.ones(len(symbols), bool)
            leaves[DEPTH], leaves[DEPTH + 1] = 1, numbers
            for k, (hashes, whole) in enumerate(_beginnings(symbols, joined)):
                open_ = open_[:len(whole)] & whole & groups.value.frequent(hashes)
                leaves[k, :len(whole)] = np.where(open_, symbols[k:], 0)
            frequent = leaves[0] > 0
            held.append(combine(leaves[:, frequent]) if frequent.any() else leaves[:, :0])
            size += held[-1].shape[1]
            if size > most:
                held = [combine(np.concatenate(held, axis=1))]
                size = held[0].shape[1]
                if size > most // 2:
                    yield deal(held[0])
                    held, size = [], 0
        if size:
            yield deal(combine(np.concatenate(held, axis=1)))
    return run


def _subtree(support: int):
    """Build a group's part of the tree and read the occurrences of its phrases."""
    def build(table: pa.Table) -> pa.Table:
        whole = table["whole"][0].as_py()
        unpack = zstandard.ZstdDecompressor()
        leaves = np.concatenate([np.frombuffer(unpack.decompress(x), np.uint64).reshape(DEPTH + 2, -1).T
                                 for x in table["leaves"].to_pylist()])
        leaves = leaves[np.lexsort(leaves[:, DEPTH - 1::-1].T)]
        new, phrases, languages, counts = np.zeros(len(leaves), bool), [], [], []
        new[0] = True
        for k in range(DEPTH):
            new[1:] |= leaves[1:, k] != leaves[:-1, k]
            starts = np.flatnonzero(new)
            times = np.add.reduceat(leaves[:, DEPTH], starts)
            # Phrases of a split shelf have leaves in other groups too, unless they are as long as a suffix.
            kept = (leaves[starts, k] > 0) & ((times >= support) | (not whole and k + 1 < DEPTH))
            found = np.ascontiguousarray(leaves[starts[kept], :k + 1].astype(_SYMBOL))
            phrases.append(pa.FixedSizeBinaryArray.from_buffers(
                pa.binary(8 * (k + 1)), len(found), [None, pa.py_buffer(found)]).cast(pa.binary()))
            languages.append(leaves[starts[kept], DEPTH + 1].astype(np.int64))
            counts.append(times[kept].astype(np.int64))
        return pa.table({"phrase": pa.chunked_array(phrases), "language": np.concatenate(languages), "f": np.concatenate(counts)})
    return build


def _marks(symbols: DataFrame) -> np.ndarray:
    """A bitmap of 2 MB, whatever the number of symbols: a symbol whose bit isn't set is surely not among them."""
    place = F.conv(F.hex(F.substring("symbol", 1, WORD_BITS // 8)), 16, 10).cast("long")
    found = symbols.select(place.alias("place")).groupBy(F.expr("place div 64").alias("at")).agg(
        F.expr("bit_or(shiftleft(1L, CAST(place % 64 AS INT)))").alias("bits")).collect()
    marks = np.zeros((1 << WORD_BITS) // 64, np.int64)
    marks[[r["at"] for r in found]] = [r["bits"] for r in found]
    return marks.view(np.uint64)


def _names(marks):
    """Each marked word with its symbol and language, once for a run of texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lower = np.arange(256, dtype=np.uint8)
        lower[65:91] += 32
        told = np.empty(0, np.uint64)
        for data, words, symbols, _, languages, _ in _symbols(batches, byte_values(SPACE + STOPS)):
            place = symbols.astype(_SYMBOL).view(">u8").astype(np.uint64) >> np.uint64(64 - WORD_BITS)
            used = np.flatnonzero(marks.value[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1))
            found, at = np.unique(symbols[used], return_index=True)
            new = ~np.isin(found, told)
            found, at, text = found[new], used[at[new]], lower[data].tobytes()
            told = np.concatenate([told, found]) if len(told) < 1_000_000 else found
            yield pa.RecordBatch.from_arrays([
                pa.array([s.tobytes() for s in found.astype(_SYMBOL)], pa.binary()), pa.array(languages[at].tolist(), pa.string()),
                pa.array([text[a:b].decode() for a, b in zip(words.first[at], words.end[at])], pa.string())],
                ["symbol", "lang", "word"])
    return run


def spell_out(docs: DataFrame, symbols: DataFrame) -> DataFrame:
    """(symbol, lang, word) of the words of ``docs`` with these symbols, and of a few others."""
    marks = docs.sparkSession.sparkContext.broadcast(_marks(symbols))
    return docs.select("text", "lang").mapInArrow(
        _names(marks), "symbol binary, lang string, word string").dropDuplicates(["symbol"])


def count_phrases(docs: DataFrame, support: int = 30) -> tuple[DataFrame, DataFrame]:
    """Occurrences of all phrases of up to four words that occur ``support`` times or more.

    Returns tables of phrases (phrase, language, f), where language is a number, and of
    the number of words in each language (lang, n).
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    texts, partitions = docs.select("text", "lang"), int(spark.conf.get("spark.sql.shuffle.partitions"))
    survey = texts.mapInArrow(_survey, "part int, counts binary, lang string, n long").checkpoint()
    totals = survey.where("lang IS NOT NULL").groupBy("lang").agg(F.sum("n").alias("n"))
    # The tables have a fixed size, whatever the corpus: 8 MB of bits and 128 KB of sums.
    merged = survey.where("counts IS NOT NULL").select("part", "counts").repartition(partitions, "part").mapInArrow(
        _merge_survey(support), "part int, counts binary").collect()
    groups = spark.sparkContext.broadcast(Groups([(r["part"], bytes(r["counts"])) for r in merged], partitions))
    phrases = texts.mapInArrow(_leaves(groups), "group long, whole boolean, leaves binary").groupBy("group").applyInArrow(
        _subtree(support), "phrase binary, language long, f long").groupBy("phrase").agg(
        F.first("language").alias("language"), F.sum("f").alias("f")).where(F.col("f") >= support)
    return phrases.checkpoint(), totals


def _ranked(rows: DataFrame, group: str, *order: Column) -> DataFrame:
    """Add ``rank``, from 1, of each row in its group."""
    placed = numbered(rows, "place", F.asc(group), *order)
    starts = placed.groupBy(F.col(group).alias("of")).agg(F.min("place").alias("start"))
    # A row for each group, so no group's rows need to meet in one task.
    return placed.join(F.broadcast(starts), F.col(group) == F.col("of")).withColumn(
        "rank", F.col("place") - F.col("start") + 1).drop("place", "of", "start")


def find_collocations(docs: DataFrame, support: int = 30, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    A phrase of two to four words that occurs ``support`` times or more is cut where
    its two parts are held together least. With a occurrences of the phrase, l of the
    part before the cut and r of the other, its score is 2000000 * a / (l + r), rounded
    down: a million if neither part occurs without the other. Phrases that stand within
    a longer one in at least 80% of their occurrences are left out.

    ``docs`` has text and lang; other columns take no part. A null text has no words and
    a null language is ``und``. Repeated rows count each time. Ties go to the more
    frequent phrase, then to the first in byte order.
    """
    phrases, totals = count_phrases(docs, support)
    size = F.expr("octet_length(phrase) div 8")
    candidates = phrases.where(size > 1)
    part = lambda start, length: F.substring("phrase", 8 * start + 1, 8 * length)
    first, rest = (phrases.select(F.col("phrase").alias(p), F.col("f").alias(f)) for p, f in (("first", "l"), ("rest", "r")))
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), (size - 1).cast("int"))))
    weakest = (cuts.withColumn("first", part(F.lit(0), F.col("k"))).withColumn("rest", part(F.col("k"), F.lit(DEPTH)))
               .join(first, "first").join(rest, "rest")
               .withColumn("score", F.expr("CAST(2000000 AS DECIMAL(20)) * f div (l + r)"))
               .groupBy("phrase").agg(F.first("language").alias("language"), F.first("f").alias("a"),
                                          F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    within = candidates.where(size > 2).select(
        "f", F.explode(F.expr(f"""filter(flatten(transform(sequence(1, {DEPTH - 1}), s -> transform(sequence(2, {DEPTH - 1}),
             n -> CASE WHEN s - 1 + n <= octet_length(phrase) div 8 AND n < octet_length(phrase) div 8
                       THEN substring(phrase, 8 * s - 7, 8 * n) END))), x -> x IS NOT NULL)""")).alias("phrase"))
    longer = within.groupBy("phrase").agg(F.max("f").alias("longer"))
    kept = weakest.join(longer, "phrase", "left").where("longer IS NULL OR 100 * longer < 80 * a")
    # Rows that tie with the last one stay until their words are known.
    ranked = _ranked(kept.select("phrase", "language", "a", "cut.l", "cut.r", "cut.score"), "language", F.desc("score"), F.desc("a"))
    last = ranked.where(F.col("rank") == top).select("language", F.struct("score", "a").alias("last"))
    best = ranked.drop("rank").join(F.broadcast(last), "language", "left").where("last IS NULL OR struct(score, a) >= last").drop("last").checkpoint()
    symbols = best.select("*", F.posexplode(F.transform(F.sequence(F.lit(0), (size - 1).cast("int")), lambda k: part(k, F.lit(1))))
                          .alias("at", "symbol"))
    named = symbols.join(spell_out(docs, symbols.select("symbol")), "symbol").groupBy("phrase").agg(
        *[F.first(c).alias(c) for c in ("lang", "a", "l", "r", "score")],
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("text"))
    return (_ranked(named.withColumn("phrase", F.col("text")).drop("text"), "lang", F.desc("score"), F.desc("a"), F.asc("phrase"))
            .where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", F.col("score").cast("long").alias("score")))
