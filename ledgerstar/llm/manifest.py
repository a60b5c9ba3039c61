"""A Merkle manifest of a table: one digest that vouches for every row.

Each row is a leaf. Within a group (by default a language) the leaves stand in
ascending order of their key; every run of up to eight consecutive nodes is
digested into the node above, until one is left, the group's subroot. The
subroots, in the order of their groups, are joined the same way into the root.

The manifest is stored: each level is a table of nodes, and every node names its
parent, its place in the parent's run and the digests of its own run. That is all
that it takes to climb from a row to the root, so a recursive query can prove or
refute any number of rows at once without the rest of the table.

All digests are SHA-256. A digest of several values is taken over their texts, one
after another; digests go in as lowercase hexadecimal text.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from .ordering import numbered

RUN = 8
#: A node's number: its level above this many bits, the number of its first leaf below.
LEVEL_BITS = 48
#: The first level of the tree that joins the subroots; a group's own tree has fewer.
TOP_LEVEL = 64
NODES = "node long, parent long, place int, digests binary"
ROWS_KEY = "spark.sql.cteRecursionRowLimit"

#: Each step joins a row's node, puts the folded digest in its place among the node's
#: digests, and hands on the others as siblings.
CLIMB = """
WITH RECURSIVE climb(leaf_no, step, node, place, folded, siblings) AS (
  SELECT leaf_no, 0, parent, place, claimed, CAST('' AS BINARY) FROM {claims}
  UNION ALL
  SELECT c.leaf_no, c.step + 1, n.parent, n.place,
         unhex(sha2(lower(hex(concat(substring(n.digests, 1, 32 * c.place), c.folded,
                                     substring(n.digests, 32 * c.place + 33)))), 256)),
         concat(substring(n.digests, 1, 32 * c.place), substring(n.digests, 32 * c.place + 33))
  FROM climb c JOIN {nodes} n ON c.node = n.node)
SELECT leaf_no, step, folded, siblings FROM climb
"""


@dataclass(frozen=True)
class Manifest:
    """A stored manifest: ``leaves``, ``nodes`` and ``subroots`` are tables below ``path``."""

    path: str
    root: str


def digest(*texts: Column) -> Column:
    """Digest of texts joined together, as bytes."""
    return F.unhex(F.sha2(F.concat(*texts).cast("binary"), 256))


def row_digest(*values: Column | str) -> Column:
    """Digest of a row: each value with its length in bytes before it, and ``-`` for a null."""
    def written(value: Column | str) -> Column:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return digest(*map(written, values))


def _linked(nodes: DataFrame, level: int) -> DataFrame:
    """Add each node's parent and its place there; a tree's last node is linked to the tree above."""
    inner, width = F.col("n") > 1, RUN ** (level % TOP_LEVEL + 1)
    return nodes.withColumns({
        "parent": F.when(inner, F.expr(f"{level + 1 << LEVEL_BITS}L + tree + pos div {RUN} * {width}L")).otherwise(F.col("up")),
        "place": F.when(inner, F.expr(f"CAST(pos % {RUN} AS INT)")).otherwise(F.col("up_place"))})


def _grow(nodes: DataFrame, path: str, level: int) -> DataFrame:
    """Store all levels above ``nodes`` and return each tree's last node.

    ``nodes`` has tree (the number of its first leaf), n (the tree's nodes on this
    level), pos (among them), hash, and up and up_place, which link the tree's last node.
    """
    spark, last = nodes.sparkSession, nodes.where("n = 1").select("tree", "hash")
    most = nodes.agg(F.max("n")).first()[0] or 0
    while most > 1:
        level, most = level + 1, -(-most // RUN)
        runs = nodes.where("n > 1").groupBy("tree", "n", "up", "up_place", F.expr(f"pos div {RUN}").alias("pos")).agg(
            F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(nodes["pos"].alias("at"), "hash"))),
                                     lambda m: F.hex(m["hash"])), "").alias("run"))
        _linked(runs.withColumn("n", F.expr(f"(n + {RUN - 1}) div {RUN}")), level).select(
            F.expr(f"{level << LEVEL_BITS}L + tree + pos * {RUN ** (level % TOP_LEVEL)}L").alias("node"), "parent", "place",
            F.unhex("run").alias("digests"), digest(F.lower("run")).alias("hash"), "tree", "n", "pos", "up", "up_place",
        ).write.parquet(f"{path}/level={level}")
        nodes = spark.read.parquet(f"{path}/level={level}")
        last = last.unionByName(nodes.where("n = 1").select("tree", "hash"))
    return last


def write_manifest(rows: DataFrame, path: str, columns: list[str], key: str, group: str,
                   keep: tuple[str, ...] = ()) -> Manifest:
    """Store the manifest of ``rows`` over ``columns`` in the new folder ``path``.

    Rows with equal keys, and those without one, stand in the order of their
    digests, a null key first; equal rows are leaves of their own. Null is a group
    like any other and comes first. A table without rows has the digest of an empty
    text as its root. Columns that are not named take no part; those in ``keep`` are
    stored beside the leaves.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    # Sorting reads its input twice, so the digests are kept and not taken again.
    digests = rows.select(F.col(group).alias("group"), F.col(key).alias("key"),
                          row_digest(*columns).alias("hash"), *keep).checkpoint()
    leaves = numbered(digests, "leaf_no", *map(F.asc_nulls_first, ("group", "key", "hash")))
    groups = leaves.groupBy(F.col("group").alias("of")).agg(F.min("leaf_no").alias("tree"), F.count(F.lit(1)).alias("n"))
    groups = numbered(groups, "top_pos", F.asc("tree"))
    trees = groups.count()
    top = _linked(groups.select("of", F.col("tree").alias("own"), F.col("n").alias("own_n"), F.lit(0).cast("long").alias("tree"),
                                F.lit(trees).cast("long").alias("n"), F.col("top_pos").alias("pos"),
                                F.lit(None).cast("long").alias("up"), F.lit(None).cast("int").alias("up_place")), TOP_LEVEL)
    own = top.select("of", F.col("own").alias("tree"), F.col("own_n").alias("n"), F.col("parent").alias("up"), F.col("place").alias("up_place"))
    _linked(leaves.join(own, leaves["group"].eqNullSafe(own["of"])).withColumn("pos", F.col("leaf_no") - F.col("tree")), 0).drop(
        "of").write.parquet(f"{path}/leaves")
    # A folder without tables can't be read, and a single leaf has no node above it.
    spark.createDataFrame([], NODES).write.parquet(f"{path}/nodes/level=0")
    subroots = _grow(spark.read.parquet(f"{path}/leaves"), f"{path}/nodes", 0)
    top.join(subroots.withColumnRenamed("tree", "own"), "own").withColumnRenamed("of", "group").write.parquet(f"{path}/subroots")
    root = _grow(spark.read.parquet(f"{path}/subroots"), f"{path}/nodes", TOP_LEVEL).select(F.lower(F.hex("hash"))).first()
    return Manifest(path, root[0] if root else hashlib.sha256().hexdigest())


def climb(spark: SparkSession, manifest: Manifest, claims: DataFrame) -> DataFrame:
    """Fold each row's claimed digest up to the root.

    ``claims`` has leaf_no, parent and place, as in the stored leaves, and claimed, a
    digest as bytes. Returns for each leaf_no folded (the root that the claim leads to:
    the manifest's own if the row is unchanged) and proof_digest, the digest of all
    siblings from the row up to the root.
    """
    stored = f"{manifest.path}/climbs/run-{uuid.uuid4().hex}"
    nodes = spark.read.schema(NODES).option("recursiveFileLookup", "true").parquet(f"{manifest.path}/nodes")
    # Spark ends a recursion at a million rows, unless told otherwise.
    limit = spark.conf.get(ROWS_KEY, None)
    spark.conf.set(ROWS_KEY, "-1")
    try:
        steps = spark.sql(CLIMB, claims=claims, nodes=nodes)
        proof = F.transform(F.sort_array(F.collect_list(F.struct("step", "siblings"))), lambda s: F.hex(s["siblings"]))
        steps.groupBy("leaf_no").agg(
            F.lower(F.hex(F.max_by("folded", "step"))).alias("folded"),
            F.sha2(F.lower(F.array_join(proof, "")).cast("binary"), 256).alias("proof_digest")).write.parquet(stored)
    finally:
        if limit is None:
            spark.conf.unset(ROWS_KEY)
        else:
            spark.conf.set(ROWS_KEY, limit)
    return spark.read.parquet(stored)
