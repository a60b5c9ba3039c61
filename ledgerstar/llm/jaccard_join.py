"""Join texts whose sets of word n-grams have a Jaccard similarity of at least a threshold.

The join returns classes, not pairs: each text with the smallest id that it
reaches over links, so a group of a million copies costs a million rows.

1. Texts with the same set of n-grams collapse to one set.
2. Sets that agree on a bucket of smallest n-gram hashes form a family. Links
   stay inside families: two sets at the threshold of 0.85 share none of the
   24 buckets about twice in 10^8 pairs, at 0.8 three times in 10^6.
3. A family's texts meet in one task, or if they are many, in tasks that each
   hold two slices of the family. There, sorted by size, each set is compared
   with the sets of its size band only: bitmaps of hashed n-grams bound the
   overlap from above, and pairs that pass have their sorted n-grams
   intersected exactly. A set that is linked to a class already is not
   compared with the rest of that class.
4. Classes are the connected components of the links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import ensure_checkpoint_dir
from .words import WHITESPACE, byte_values, hash_shingles, hash_words, mix, text_blocks

BUCKETS, ROWS = 24, 4
#: n-grams of a family that one slice holds; a task sees two slices.
SLICE_NGRAMS = 2_000_000
_SEEDS = mix(np.arange(1, BUCKETS * ROWS + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)


def ngram_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of every text."""
    values = byte_values(WHITESPACE)
    for _, data, offsets in text_blocks(column):
        grams, bounds = hash_shingles(*hash_words(data, offsets, values), words)
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield np.unique(grams[a:b])


def bucket_keys(grams: np.ndarray) -> np.ndarray:
    """One key for each bucket, from the smallest hashes under ``ROWS`` random orders."""
    short = mix(grams).astype(np.uint32)
    least = np.full(len(_SEEDS), 0xFFFFFFFF, np.uint32)
    for a in range(0, len(short), 4096):
        part = short[a:a + 4096]
        np.minimum(least, (part * _SEEDS[:, None] ^ (_SEEDS[:, None] >> np.uint32(7))).min(axis=1), out=least)
    keys = np.arange(1, BUCKETS + 1, dtype=np.uint64)
    for row in least.reshape(ROWS, BUCKETS):
        keys = mix(keys + row)
    return keys.view(np.int64)


def _sketches(words: int):
    def run(batches):
        for batch in batches:
            sizes, sets, keys = [], [], []
            for grams in ngram_sets(batch["text"], words):
                sizes.append(len(grams))
                sets.append(int(mix(grams).sum().view(np.int64)) if len(grams) else None)
                keys.append(bucket_keys(grams) if len(grams) else None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(sets, pa.int64()),
                 pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_id", "keys"])
    return run


def runs_by_key(batches, key: str) -> Iterator[pa.Table]:
    """The rows of each key, from batches that hold a key's rows one after another."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        if held and held[-1][key][0].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        for a, b in zip(cuts[:-1], cuts[1:]):
            held.append(batch.slice(a, b - a))
            if b < len(keys):
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect whatever links of at least ``percent`` connect, as positions."""
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sizes = np.array([len(sets[i]) for i in order])
    width = 1 << int(np.clip(np.ceil(np.log2(max(8 * sizes[-1], 64))), 6, 15))
    bits = np.zeros((len(sets), width // 64), np.uint64)
    for row, i in enumerate(order):
        slot = sets[i] & np.uint64(width - 1)
        np.bitwise_or.at(bits[row], (slot >> np.uint64(6)).astype(np.int64), np.uint64(1) << (slot & np.uint64(63)))
    group, links = np.arange(len(sets)), []
    lows = np.searchsorted(sizes, np.ceil(sizes * (percent / 100) - 1e-6))
    for i in range(1, len(order)):
        least = -(-percent * (sizes[:i] + sizes[i]) // (100 + percent))
        for low in range(lows[i], i, 512):
            high = min(i, low + 512)
            band = bits[low:high]
            bound = np.minimum(sizes[i] - np.bitwise_count(bits[i] & ~band).sum(axis=1, dtype=np.int64),
                               sizes[low:high] - np.bitwise_count(band & ~bits[i]).sum(axis=1, dtype=np.int64))
            for j in np.flatnonzero(bound >= least[low:high]) + low:
                if group[j] != group[i] and len(np.intersect1d(
                        sets[order[i]], sets[order[j]], assume_unique=True)) >= least[j]:
                    links.append((order[i], order[j]))
                    group[group == group[i]] = group[j]
    return links


def _family_links(words: int, percent: int):
    def run(batches):
        for rows in runs_by_key(batches, "tile"):
            ids = rows["set_id"].to_pylist()
            sets = [grams for part in rows["text"].chunks for grams in ngram_sets(part, words)]
            links = spanning_links(sets, percent)
            yield pa.RecordBatch.from_arrays(
                [pa.array([ids[i] for i, _ in links], pa.int64()), pa.array([ids[j] for _, j in links], pa.int64())],
                ["a", "b"])
    return run


def without_near_copies(docs: DataFrame, words: int = 4, percent: int = 85) -> DataFrame:
    """One row of ``docs``, all columns, for each class of ``jaccard_classes``: that with the smallest doc_id.

    Rows that share a doc_id are one document, whose longest text counts. A row
    without a doc_id is told apart by its text and comes after those with one: it
    stays unless a row that stays is similar, or has no doc_id and the same text.
    """
    made = F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), made).alias("doc_id"), "text", F.struct("*").alias("row"))
    if not rows.groupBy("doc_id").count().where("count > 1").isEmpty():
        longest = F.struct(F.coalesce(F.octet_length("text"), F.lit(-1)), F.xxhash64("text"))
        rows = rows.groupBy("doc_id").agg(F.max_by("row", longest).alias("row")).select("doc_id", "row.text", "row")
    kept = jaccard_classes(rows, words, percent).where("doc_id = component_id").select("doc_id")
    return rows.join(kept, "doc_id", "left_semi").select("row.*")


def jaccard_classes(docs: DataFrame, words: int = 4, percent: int = 85) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text, any others).

    Two texts link if 100 * |intersection| >= percent * |union| of their sets
    of ``words``-word runs, in words between ASCII white space with A-Z lower-cased.
    ``component_id`` is the smallest doc_id reachable over links. A null, empty
    or blank text has 0 n-grams and links with nothing, so it keeps its own id.
    Rows with a repeated doc_id are each returned; a null doc_id is never a
    class's smallest id unless it is alone.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = texts.mapInArrow(
        _sketches(words), "doc_id long, n_shingles long, set_id long, keys array<long>").checkpoint()
    known = sketches.where("set_id IS NOT NULL AND doc_id IS NOT NULL")
    sets = known.groupBy("set_id").agg(F.min(F.struct("doc_id", "n_shingles", "keys")).alias("s")).select(
        "set_id", "s.*")
    keyed = sets.select("set_id", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("set_id").alias("first"), F.max("set_id").alias("last")).where(
        "first < last").select("key", "first").checkpoint()
    families = connected_components(keyed.join(shared, "key").select("set_id", "first"), "set_id", "first")
    members = sets.select("set_id", "doc_id", "n_shingles").join(
        families.withColumnRenamed("node", "set_id"), "set_id").checkpoint()
    slices = members.groupBy("component").agg(
        F.ceil(F.sum("n_shingles") / SLICE_NGRAMS).cast("int").alias("slices")).where("slices > 1")
    own = F.pmod(F.xxhash64("set_id"), F.col("slices")).cast("int")
    tiled = members.join(slices, "component", "left").select(
        "doc_id", "set_id", F.explode(F.when(F.col("slices").isNull(), F.array(F.xxhash64("component"))).otherwise(
            F.transform(F.filter(F.sequence(F.lit(0), F.coalesce("slices", F.lit(1)) - 1), lambda k: k != own),
                        lambda k: F.xxhash64("component", F.least(k, own), F.greatest(k, own))))).alias("tile"))
    links = texts.join(tiled, "doc_id").repartition("tile").sortWithinPartitions("tile", "set_id").select(
        "tile", "set_id", "text").mapInArrow(_family_links(words, percent), "a long, b long")
    joined = connected_components(links, "a", "b").withColumnRenamed("node", "set_id")
    labelled = sets.select("set_id", "doc_id").join(joined, "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))
    smallest = labelled.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    classes = labelled.join(smallest, "component").select("set_id", "component_id").checkpoint()
    return sketches.join(classes, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
