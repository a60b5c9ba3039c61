"""Identity resolution: customer ids that are probably one buyer, and product
ids that are probably one catalogue item.

Two customer ids are linked when some line of each carries the same normalised name
and postal code; links chain transitively. Each (name, postal code) pair
links its customers to the pair's smallest customer id, so a pair shared by
many ids yields one edge per id, never every pair of ids, and the components
come from the distributed large-star/small-star rounds. Product ids are
linked the same way by normalised product name within a sub-category; an id
sold under two names joins both names' groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..operators.star import distinct_lines


def name_key(name: Column | str) -> Column:
    """Customer name trimmed, lower-cased, with white-space runs as one blank."""
    col = F.col(name) if isinstance(name, str) else name
    return F.regexp_replace(F.lower(F.trim(col)), r"\s+", " ")


def _resolve(lines: DataFrame, key: str, name: str, scope: str) -> DataFrame:
    """key, cluster_id (smallest key of its group), cluster_size: keys linked
    when some line of each carries the same normalised ``name`` and ``scope``."""
    ids = lines.where(F.col(key).isNotNull()).select(key).distinct()
    links = (lines.where(F.col(key).isNotNull() & F.col(name).isNotNull()
                         & F.col(scope).isNotNull())
             .select(key, name_key(name).alias("name_key"), scope)
             .distinct())
    pair_root = links.groupBy("name_key", scope).agg(F.min(key).alias("root"))
    edges = (links.join(pair_root, ["name_key", scope])
             .where(F.col(key) != F.col("root"))
             .select(key, "root"))
    labels = connected_components(edges, key, "root").withColumnRenamed("node", key)
    clustered = ids.join(labels, key, "left").select(
        key, F.coalesce("component", key).alias("cluster_id"))
    sizes = clustered.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return clustered.join(sizes, "cluster_id").select(
        key, "cluster_id", F.col("cluster_size").cast("bigint"))


def customer_identity_resolution(order_lines: DataFrame) -> DataFrame:
    """customer_id, cluster_id (smallest id of its group), cluster_size."""
    lines = distinct_lines(order_lines, ["customer_id", "customer_name", "postal_code"])
    return _resolve(lines, "customer_id", "customer_name", "postal_code")


def product_identity_resolution(order_lines: DataFrame) -> DataFrame:
    """product_id, cluster_id (smallest id of its group), cluster_size.

    Two product ids are linked when some line of each carries the same
    normalised product name in the same sub-category.
    """
    lines = distinct_lines(order_lines, ["product_id", "product_name", "sub_category"])
    return _resolve(lines, "product_id", "product_name", "sub_category")
