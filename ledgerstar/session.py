"""Session settings the jobs rely on, and shared storage locations.

Jobs never invent a machine-local folder: lineage cuts go to the folder named
by ``spark.checkpoint.dir`` and stored tables go below the store root
(``spark.ledgerstar.store.dir``, else a folder beside the checkpoints), both of
which a cluster points at shared storage.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

STORE_DIR_KEY = "spark.ledgerstar.store.dir"

# Settings that make the plans scale: adaptive execution re-plans joins with
# measured sizes, splits skewed join partitions and coalesces small shuffles.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "ledgerstar", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults (overridable)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, registering ``spark.checkpoint.dir`` if needed.

    Raises when the cluster names none: a lineage cut must land on storage
    every executor can read, so no local default is guessed.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def store_root(spark: SparkSession) -> str:
    """Root folder for tables the jobs write; raises if no shared folder is named."""
    root = spark.conf.get(STORE_DIR_KEY, None) or spark.conf.get("spark.checkpoint.dir", None)
    return (root or ensure_checkpoint_dir(spark)).rstrip("/")


def fresh_store_path(spark: SparkSession, name: str) -> str:
    """A new, never-used folder below the store root for one run of a job."""
    return f"{store_root(spark)}/{name}/run-{uuid.uuid4().hex}"


def source_store_path(spark: SparkSession, name: str, source: str) -> str:
    """The folder that every run of a job over the same source shares.

    Streams resume from their progress there, and a later load replaces an
    earlier one.
    """
    key = hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:16]
    return f"{store_root(spark)}/{name}/source-{key}"
