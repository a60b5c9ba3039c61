"""Runnable corpus jobs: each reads the tables it needs from a folder of
Parquet tables and returns its result for the whole table."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_store_path
from ..sources.tables import read_table
from .bpe import encode_and_decode
from .chat import rotate_perspectives
from .collocations import find_collocations
from .decontamination import benchmark_items, find_leaks
from .jaccard_join import jaccard_classes
from .language import identify_languages
from .manifest import climb, row_digest, write_manifest
from .neighbours import nearest_neighbours
from .quality import score_quality
from .repeats import remove_repeats
from .token_counts import count_tokens
from .token_store import read_tokens, write_tokens
from .toxicity import score_toxicity


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that share 85% of their 4-word runs."""
    return jaccard_classes(read_table(spark, folder, "documents"), words=4, percent=85)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold items of the benchmark, with the overlap found."""
    return find_leaks(read_table(spark, folder, "documents"), benchmark_items(read_table(spark, folder, "benchmark")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    return score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of each category of abuse for every document."""
    return score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    return count_tokens(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the documents whose language is known."""
    return identify_languages(read_table(spark, folder, "documents"))


def document_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of every document to a store, and list what it holds."""
    path = fresh_store_path(spark, "tokens")
    write_tokens(read_table(spark, folder, "documents"), path)
    return read_tokens(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    return encode_and_decode(read_table(spark, folder, "documents")).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def conversation_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation rendered from the view of each of its speakers."""
    return rotate_perspectives(read_table(spark, folder, "conversations"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Store a manifest of all documents, and check each against it.

    To show that changes are found, a third of the documents are claimed with their
    text's A-Z in lower case.
    """
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    docs = read_table(spark, folder, "documents")
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    docs = docs.select(*columns, F.when(changed, row_digest(*columns[:-1], lowered)).alias("claimed"))
    manifest = write_manifest(docs, fresh_store_path(spark, "manifest"), columns, "doc_id", "lang", keep=("claimed",))
    leaves = spark.read.parquet(f"{manifest.path}/leaves")
    subroots = spark.read.parquet(f"{manifest.path}/subroots").select(
        F.col("group"), F.lower(F.hex("hash")).alias("subroot"))
    climbs = climb(spark, manifest, leaves.select(
        "leaf_no", "parent", "place", F.coalesce("claimed", "hash").alias("claimed")))
    leaves = leaves.select("leaf_no", "group", "key", "hash")
    return (leaves.join(subroots, leaves["group"].eqNullSafe(subroots["group"])).join(climbs, "leaf_no").select(
        F.col("key").alias("doc_id"), F.lower(F.hex("hash")).alias("leaf"), "subroot",
        F.lit(manifest.root).alias("root"), F.col("proof_digest").alias("proof_sha256"),
        F.col("folded").alias("folded_root"), (F.col("folded") == manifest.root).alias("verified")))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return find_collocations(read_table(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that stand elsewhere too."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
