"""Store the token ids of a corpus as compressed byte planes.

The ids of all texts, in ascending order of doc_id, are one long sequence. It is
cut into blocks of a fixed size; a block's ids are transposed so that their
lowest bytes stand together, then the next ones, and each such plane is
compressed by itself: the upper planes of small ids are nearly empty.

A store is a folder of two Parquet tables, so any file system that Spark writes
to will do. ``chunks`` holds runs of whole texts with their planes, where each
plane begins, and the texts' ids and sizes; ``parts`` says how many ids come
before each writer's chunks.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .chunks import ChunkIds, word_cuts
from .words import text_blocks

BLOCK_IDS, CHUNK_IDS = 1 << 16, 1 << 20
CHUNKS = ("part int, chunk int, start long, n_ids long, doc_ids array<long>, sizes array<long>, "
          "plane_ends array<long>, planes binary")
#: Text that is encoded at a time.
TEXT_BYTES = 8 << 20
_WORD = re.compile(r" ?\S+")


def pack_planes(ids: np.ndarray) -> tuple[list[int], bytes]:
    """Where each plane ends, and all planes: four for every block of ids."""
    pack, planes = zstandard.ZstdCompressor(level=1), []
    for start in range(0, len(ids), BLOCK_IDS):
        block = ids[start:start + BLOCK_IDS].astype("<u4").view(np.uint8).reshape(-1, 4)
        planes += [pack.compress(np.ascontiguousarray(block[:, k])) for k in range(4)]
    return np.cumsum([len(p) for p in planes], dtype=np.int64).tolist(), b"".join(planes)


def unpack_planes(ends: list[int], planes: bytes) -> np.ndarray:
    """The ids that ``pack_planes`` was given."""
    unpack, found = zstandard.ZstdDecompressor(), [np.empty(0, "<u4")]
    cut = [planes[a:b] for a, b in zip([0, *ends], ends)]
    for k in range(0, len(cut), 4):
        block = np.column_stack([np.frombuffer(unpack.decompress(p), np.uint8) for p in cut[k:k + 4]])
        found.append(np.ascontiguousarray(block).view("<u4").ravel())
    return np.concatenate(found)


class TextEncoder:
    """Ids as the ``tokenizers`` library gives them for a byte-level vocabulary that splits before spaces."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.marks = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.line = self.tokenizer.encode("\n", add_special_tokens=False).ids
        self.chunks = ChunkIds(self._encode_chunks)

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        found: dict[str, bytes] = {}
        # One call for many words: a line break between two is always a token of its own.
        words = [c for c in chunks if _WORD.fullmatch(c)]
        parts = [words[k:k + 100] for k in range(0, len(words), 100)]
        texts = ["\n".join(["", *part]) for part in parts]
        for part, encoded in zip(parts, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids = np.array(encoded.ids, "<u4")
            cuts = np.append(np.flatnonzero(ids == self.line[0]), len(ids)).tolist()
            data = ids.tobytes()
            found.update((w, data[4 * a + 4:4 * b]) for w, a, b in zip(part, cuts[:-1], cuts[1:]))
        for chunk in chunks:
            if chunk not in found:
                found[chunk] = np.array(self.tokenizer.encode(chunk, add_special_tokens=False).ids, "<u4").tobytes()
        return [found[chunk] for chunk in chunks]

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of every text as little-endian unsigned 32-bit integers."""
        for _, data, offsets in text_blocks(texts, TEXT_BYTES):
            yield from self.chunks.encode(data, offsets, word_cuts(data, offsets, self.marks))


_encoders: dict[str, TextEncoder] = {}


def _chunk(part: int, chunk: int, start: int, docs: list[int | None], ids: list[bytes]) -> pa.RecordBatch:
    joined = np.frombuffer(b"".join(ids), "<u4")
    ends, planes = pack_planes(joined)
    row = {"part": part, "chunk": chunk, "start": start, "n_ids": len(joined), "doc_ids": docs,
           "sizes": [len(i) // 4 for i in ids], "plane_ends": ends, "planes": planes}
    return pa.RecordBatch.from_pylist([row], pa.schema([
        ("part", pa.int32()), ("chunk", pa.int32()), ("start", pa.int64()), ("n_ids", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("plane_ends", pa.list_(pa.int64())),
        ("planes", pa.binary())]))


def write_tokens(docs: DataFrame, path: str, end_id: int = 0, tokenizer: str | None = None) -> None:
    """Encode every row of ``docs`` (doc_id, text, any others) into a new store at ``path``.

    Each text is followed by ``end_id``; a null or empty text is that id alone.
    Rows with equal doc_id all stay, null ids first. ``tokenizer`` is a file that
    every executor can open; it defaults to byte_bpe_50k.json in the folder that
    TOKENIZER_DIR names.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches) -> Iterator[pa.RecordBatch]:
        name = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        if name not in _encoders:
            _encoders[name] = TextEncoder(name)
        part, chunk, start, held, docs_held, ids_held = TaskContext.get().partitionId(), 0, 0, 0, [], []
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), _encoders[name].encode(batch["text"])):
                docs_held.append(doc_id)
                ids_held.append(ids + end)
                held += len(ids) // 4 + 1
                if held >= CHUNK_IDS:
                    yield _chunk(part, chunk, start, docs_held, ids_held)
                    chunk, start, held, docs_held, ids_held = chunk + 1, start + held, 0, [], []
        if docs_held:
            yield _chunk(part, chunk, start, docs_held, ids_held)

    spark = docs.sparkSession
    docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text").mapInArrow(run, CHUNKS).write.parquet(f"{path}/chunks")
    # One row for each task that wrote, whatever the number of texts.
    sizes = spark.read.schema(CHUNKS).parquet(f"{path}/chunks").groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes.select("part", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("before")).write.parquet(f"{path}/parts")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) of every text of a store; ``start`` counts the ids of all texts before it."""
    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack_planes(row["plane_ends"], row["planes"])
                ends = np.cumsum(row["sizes"])
                starts = ends - row["sizes"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["before"] + row["start"] + starts, pa.int64()),
                     pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())],
                    ["doc_id", "start", "ids"])
    parts = spark.read.schema("part int, before long").parquet(f"{path}/parts")
    return spark.read.schema(CHUNKS).parquet(f"{path}/chunks").join(F.broadcast(parts), "part").select(
        "before", "start", "doc_ids", "sizes", "plane_ends", "planes").mapInArrow(
        run, "doc_id long, start long, ids binary")
