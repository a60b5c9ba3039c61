"""Removal of passages that occur anywhere else in a corpus, found with suffix arrays.

A passage is a run of ``LENGTH`` bytes. Suffixes that begin alike stand side by side
in a suffix array, so passages repeat where neighbours share a prefix of that length.

One array of a whole corpus fits no machine. Passages are therefore dealt out by
content: each belongs to its anchor, the run of a few bytes within it that has the
smallest hash. Equal passages have equal anchors, so they meet in one task, and
neighbouring passages mostly share theirs, so they travel together as one piece of
text. Anchors that occur once, which is most of them, are left out before any text
moves, and equal pieces are counted, not copied. An anchor that stands in very many
different pieces, as within a common phrase, is too much for one task: its passages
are dealt out once more with the whole passage as the anchor.

Each task sorts its pieces in two stages. Suffixes that don't fall from their first
byte to the next are sorted directly. The others are induced: in a scan of the
buckets of first bytes from small to large, every suffix met puts the one that
begins a byte earlier into the next free place of its bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from .words import byte_values, mix, power_tables, text_blocks

LENGTH = 200
#: Bytes of an anchor: long enough that unrelated texts seldom share one.
ANCHOR = 48
#: Different pieces of one anchor that may meet in one task.
CROWD = 2000
#: Values that stand for the texts to be moved.
SLOTS = 1 << 22
#: Text that is sorted at a time.
SORT_BYTES = 2 << 20
PLACES = "anchor long, piece long, copies long, id long, mark long, at long, passages int"
TEXTS = "anchor long, piece long, copies long, crowded boolean, text binary"
FOUND = "anchor long, piece long, starts array<int>, stops array<int>"


def _smallest(hashes: np.ndarray, span: int) -> np.ndarray:
    """For each place, the last place of the smallest hash among the next ``span``."""
    # The upper half of a hash and, below it, how far from the end it stands.
    marked = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(len(hashes) - 1, -1, -1).astype(np.uint64)
    covered = 1
    while covered < span:
        step = min(covered, span - covered)
        marked = np.minimum(marked[:-step], marked[step:])
        covered += step
    return len(hashes) - 1 - (marked & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _pieces(data: np.ndarray, offsets: np.ndarray, values: np.ndarray, anchor: int):
    """Runs of passages that share an anchor: (text, start within it, passages, anchor's hash, hash of the run)."""
    if len(data) < LENGTH:
        return None
    powers, inverses = power_tables(len(data) + 1)
    running = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values[data] * powers[:len(data)])))
    hashes = mix((running[anchor:] - running[:-anchor]) * inverses[:len(data) - anchor + 1])
    chosen = _smallest(hashes, LENGTH - anchor + 1)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(chosen)]
    whole = np.arange(len(chosen)) + LENGTH <= offsets[text + 1]
    new = np.ones(len(chosen) + 1, bool)
    new[1:-1] = (chosen[1:] != chosen[:-1]) | (text[1:] != text[:-1]) | (whole[1:] != whole[:-1])
    bounds = np.flatnonzero(new)
    first, end = bounds[:-1][whole[bounds[:-1]]], bounds[1:][whole[bounds[:-1]]]
    run = mix((running[end + LENGTH - 1] - running[first]) * inverses[first])
    return text[first], first - offsets[text[first]], end - first, hashes[chosen[first]], run


def _unchecked(texts: pa.Array) -> pa.Array:
    """Bytes as text: pieces may begin or end inside a character."""
    texts = texts.cast(pa.large_binary())
    return pa.LargeStringArray.from_buffers(len(texts), *texts.buffers()[1:], texts.buffers()[0], texts.null_count, texts.offset)


def _cut(anchor: int):
    """Cut texts into pieces of passages that share an anchor."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = byte_values(b"", lower=False)
        for batch in batches:
            for row, data, offsets in text_blocks(_unchecked(batch["text"])):
                found = _pieces(data, offsets, values, anchor)
                if found is None:
                    continue
                text, at, passages, anchors, pieces = found
                rows = pa.array(row + text)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchors.view(np.int64)), pa.array(pieces.view(np.int64)), batch["copies"].take(rows),
                     batch["id"].take(rows), batch["mark"].take(rows), pa.array(at), pa.array(passages.astype(np.int32))],
                    ["anchor", "piece", "copies", "id", "mark", "at", "passages"])
    return run


def _take_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read the wanted pieces out of their texts."""
    for batch in batches:
        wanted, texts = batch["wanted"], batch["text"].cast(pa.large_binary())
        pieces = wanted.flatten()
        rows = np.repeat(np.arange(len(wanted)), np.diff(wanted.offsets.to_numpy()))
        _, offsets, data = texts.buffers()
        begins = np.frombuffer(offsets, np.int64)[texts.offset:][rows] + pieces.field("at").to_numpy()
        ends, data = begins + pieces.field("passages").to_numpy() + LENGTH - 1, memoryview(data)
        yield pa.RecordBatch.from_arrays(
            [*(pieces.field(c) for c in ("anchor", "piece", "copies", "crowded")),
             pa.array([bytes(data[a:b]) for a, b in zip(begins, ends)], pa.binary())],
            ["anchor", "piece", "copies", "crowded", "text"])


def sort_suffixes(data: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The ``wanted`` places of ``data`` in the order of the LENGTH bytes that begin there.

    ``data`` goes on for LENGTH bytes after the last wanted place. Where a wanted
    suffix falls to a smaller byte, the next one must be wanted too.
    """
    falls = np.append(data[:-1] > data[1:], False)
    windows = np.lib.stride_tricks.sliding_window_view(data, LENGTH)
    direct = wanted[~falls[wanted]]
    direct = direct[np.argsort(np.ascontiguousarray(windows[direct]).view(f"S{LENGTH}").ravel(), kind="stable")]
    bounds = np.searchsorted(data[direct], np.arange(257))
    taken = np.zeros(len(data), bool)
    taken[wanted] = True
    taken &= falls
    induced, order = [[] for _ in range(256)], []
    for byte in range(256):
        bucket = np.concatenate([*induced[byte], direct[bounds[byte]:bounds[byte + 1]]])
        order.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[taken[before]]
        if len(before):
            first = data[before]
            places = np.argsort(first, kind="stable")
            before, first = before[places], first[places]
            for part in np.split(before, np.flatnonzero(first[1:] != first[:-1]) + 1):
                induced[data[part[0]]].append(part)
    return np.concatenate(order)


def common_prefixes(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """How many bytes each suffix in ``order`` shares with the next one, LENGTH at most."""
    left, right = order[:-1], order[1:]
    shared, open_ = np.zeros(len(left), np.int32), np.arange(len(left))
    words = np.lib.stride_tricks.sliding_window_view(data, 8)
    for done in range(0, LENGTH, 8):
        a, b = words[left[open_] + done], words[right[open_] + done]
        same = a.view(np.uint64).ravel() == b.view(np.uint64).ravel()
        shared[open_] = done + np.where(same, 8, np.argmin(a == b, 1))
        open_ = open_[same]
    return np.minimum(shared, LENGTH)


def _repeated(texts: list[memoryview], copies: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of repeated passages in pieces of text: (piece, first, end)."""
    sizes = np.array([len(t) for t in texts])
    data = np.frombuffer(b"".join(part for t in texts for part in (t, b"\xff")) + bytes(LENGTH + 8), np.uint8)
    begins = np.cumsum(sizes + 1) - sizes - 1
    passages = sizes - LENGTH + 1
    piece = np.repeat(np.arange(len(texts)), passages)
    wanted = np.arange(len(piece)) + np.repeat(begins - np.cumsum(passages) + passages, passages)
    # A suffix that falls is induced from the next one; the mark after each piece ends every fall.
    rises = np.flatnonzero(data[:-1] <= data[1:])
    last = begins + passages - 1
    more = rises[np.searchsorted(rises, last)] - last
    extra = np.repeat(last + 1, more) + np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more)
    order = sort_suffixes(data, np.sort(np.concatenate([wanted, extra])))
    owner = np.full(len(data), -1)
    owner[wanted] = piece
    order = order[owner[order] >= 0]
    run = np.concatenate(([0], np.cumsum(common_prefixes(data, order) < LENGTH)))
    again = order[np.bincount(run, copies[owner[order]])[run] > 1]
    again.sort()
    new = np.flatnonzero(np.concatenate(([True], (np.diff(again) > 1) | (np.diff(owner[again]) > 0)))) if len(again) else again
    ends = np.append(new[1:], len(again)) - 1
    found = owner[again[new]]
    return found, again[new] - begins[found], again[ends] - begins[found] + 1 if len(again) else again


def _sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find the repeated passages of pieces that come sorted by anchor."""
    held, size = [], 0

    def search(pieces: pa.Table) -> pa.RecordBatch:
        texts = pieces["text"].combine_chunks()
        found, first, end = _repeated([x.as_buffer() for x in texts], pieces["copies"].to_numpy())
        owners = np.flatnonzero(np.bincount(found, minlength=1))
        bounds = pa.array(np.append(np.searchsorted(found, owners), len(found)).astype(np.int32))
        lists = [pa.ListArray.from_arrays(bounds, pa.array(x.astype(np.int32))) for x in (first, end)]
        named = [pieces[c].combine_chunks().take(pa.array(owners)) for c in ("anchor", "piece")]
        return pa.RecordBatch.from_arrays([*named, *lists], ["anchor", "piece", "starts", "stops"])

    for batch in batches:
        held.append(batch)
        size += batch["text"].nbytes
        if size > SORT_BYTES:
            pieces = pa.Table.from_batches(held)
            anchors = pieces["anchor"].to_numpy()
            cut = int(np.searchsorted(anchors, anchors[-1]))
            if cut:
                yield search(pieces[:cut])
                held = pieces[cut:].to_batches()
                size = sum(b["text"].nbytes for b in held)
    if held:
        yield search(pa.Table.from_batches(held))


def _crowded(texts: DataFrame) -> DataFrame:
    """Pieces of crowded anchors, as texts of their own."""
    return texts.where("crowded").select(F.col("anchor").alias("id"), F.col("piece").alias("mark"), "copies", "text")


def _among(items: DataFrame, chosen: DataFrame, how: str = "left_semi") -> DataFrame:
    """The items that may be among the ``chosen`` ones, or with ``left_anti`` those that can't be.

    Only hashes of a fixed number of values are compared, which bounds the broadcast and
    spares most other texts a shuffle.
    """
    slot = F.expr(f"pmod(xxhash64(id, mark), {SLOTS})").alias("slot")
    return items.withColumn("slot", slot).join(F.broadcast(chosen.select(slot).distinct()), "slot", how).drop("slot")


def _find(items: DataFrame, anchor: int) -> DataFrame:
    """Repeated passages of ``items`` (id, mark, copies, text): id, mark, and the first and last start of each run."""
    partitions = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cut = items.mapInArrow(_cut(anchor), PLACES)
    # Kept as a table of its own, so that the join can split an anchor that stands in very many texts.
    again = cut.groupBy("anchor").agg(F.sum("copies").alias("all")).where("all > 1").select("anchor").checkpoint()
    places = cut.join(again, "anchor", "left_semi").checkpoint()
    pieces = places.groupBy("anchor", "piece").agg(
        F.sum("copies").alias("copies"), F.min(F.struct("id", "mark", "at", "passages")).alias("place"))
    crowds = pieces.groupBy("anchor").count().where(F.col("count") > CROWD).select("anchor", F.lit(True).alias("crowded"))
    wanted = pieces.join(crowds, "anchor", "left").groupBy("place.id", "place.mark").agg(F.collect_list(F.struct(
        "anchor", "piece", "copies", F.coalesce("crowded", F.lit(False)).alias("crowded"), "place.at", "place.passages")).alias("wanted"))
    wanted = wanted.checkpoint()
    texts = _among(items, wanted).join(wanted, ["id", "mark"]).select("text", "wanted").mapInArrow(_take_texts, TEXTS).checkpoint()
    found = (texts.where("NOT crowded").repartition(partitions, "anchor").sortWithinPartitions("anchor")
             .mapInArrow(_sort, FOUND))
    if anchor < LENGTH and not texts.where("crowded").isEmpty():
        smaller = _find(_crowded(texts), LENGTH).groupBy("id", "mark").agg(
            F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops"))
        found = found.union(smaller)
    return places.join(found, ["anchor", "piece"]).select("id", "mark", "at", F.inline(F.arrays_zip("starts", "stops"))).select(
        "id", "mark", (F.col("at") + F.col("starts")).cast("int").alias("start"), (F.col("at") + F.col("stops")).cast("int").alias("stop"))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the bytes of all runs of passages out of their texts."""
    for batch in batches:
        texts, removed, spans = [], [], []
        for text, runs in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["runs"].to_pylist()):
            kept, done, covered, n = [], 0, 0, 0
            for start, stop in sorted((r["start"], r["stop"]) for r in runs or []):
                if start > done or not n:
                    kept.append(text[done:start])
                    n += 1
                    covered += stop + LENGTH - 1 - start
                else:
                    covered += max(0, stop + LENGTH - 1 - done)
                done = max(done, stop + LENGTH - 1)
            texts.append(b"".join(kept) + text[done:])
            removed.append(covered)
            spans.append(n)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.binary()), pa.array(removed, pa.int64()),
                                          pa.array(spans, pa.int64())], ["doc_id", "kept", "n_removed", "n_spans"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Take out of every text the passages of LENGTH bytes that begin anywhere else too.

    ``docs`` has doc_id and text. All copies of a passage go, the first one included, and
    so do copies within one text; passages never cross texts. Returns for every row
    doc_id, kept (the other bytes; a cut can fall inside a character), n_bytes, n_removed
    and n_spans, the number of stretches taken out.

    A null text is an empty one. Rows may repeat or lack a doc_id: each is a text of its
    own, and equal rows lose all that is long enough.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    # Rows that share a doc_id are told apart by their texts.
    items = docs.select("doc_id", text.alias("text"), F.coalesce("doc_id", F.xxhash64("text")).alias("id"),
                        F.hash("text").cast("long").alias("mark"), F.lit(1).cast("long").alias("copies"))
    runs = _find(items.drop("doc_id"), ANCHOR).groupBy("id", "mark").agg(
        F.collect_list(F.struct("start", "stop")).alias("runs")).checkpoint()
    changed = _among(items, runs).join(runs, ["id", "mark"], "left").select("doc_id", "text", "runs")
    same = _among(items, runs, "left_anti").select(
        "doc_id", F.col("text").cast("binary").alias("kept"), F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"))
    result = changed.mapInArrow(_remove, "doc_id long, kept binary, n_removed long, n_spans long").unionByName(same)
    return result.withColumn("n_bytes", F.octet_length("kept") + F.col("n_removed"))
