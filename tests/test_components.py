"""Connected components against a union-find over the same small edge lists."""

from __future__ import annotations

import random

import pytest

from ledgerstar.operators.components import connected_components
from ledgerstar.plans.identity import customer_identity_resolution, product_identity_resolution


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    return {node: min(members) for members in groups.values() for node in members}


def _edge_lists():
    rng = random.Random(7)
    chain = [(f"n{i:04d}", f"n{i + 1:04d}") for i in range(300)]
    rng.shuffle(chain)
    hub = [("h000", f"h{i:03d}") for i in range(1, 200)] + [("h150", "z1"), ("z1", "z2")]
    noisy = [(f"r{rng.randrange(80):02d}", f"r{rng.randrange(80):02d}") for _ in range(90)]
    noisy += noisy[:10] + [("r05", "r05")]  # repeated edges and a self-loop
    return {"chain": chain, "hub": hub, "noisy": noisy}


@pytest.mark.parametrize("name", sorted(_edge_lists()))
def test_components_match_union_find(spark, name):
    edges = _edge_lists()[name]
    frame = spark.createDataFrame(edges, "a string, b string")
    got = {r["node"]: r["component"] for r in connected_components(frame, "a", "b").collect()}
    expected = _union_find([(a, b) for a, b in edges if a != b])
    assert got == expected


def test_identity_clusters_by_name_key_and_postal_code(spark):
    # Made-up lines: C2 and C3 share a name once spacing and case are ignored,
    # C3 and C1 share another name at another postal code, C4 has no postal code.
    rows = [(1, "C3", "Ann  Lee ", "10001"), (2, "C2", "ann lee", "10001"),
            (3, "C3", "Bo Ng", "20002"), (4, "C1", "BO NG", "20002"),
            (5, "C4", "Ann Lee", None), (6, "C5", None, "10001"),
            (6, "C5", None, "10001"), (7, None, "Ann Lee", "10001")]
    lines = spark.createDataFrame(
        rows, "row_id bigint, customer_id string, customer_name string, postal_code string")
    got = sorted(tuple(r) for r in customer_identity_resolution(lines).collect())
    assert got == [("C1", "C1", 3), ("C2", "C1", 3), ("C3", "C1", 3),
                   ("C4", "C4", 1), ("C5", "C5", 1)]


def test_product_identity_links_names_within_a_sub_category(spark):
    # Made-up catalogue lines: P2 is sold under two names, which joins P1 and P4.
    rows = [(1, "P1", "Stapler  X", "Fasteners"), (2, "P2", " stapler x", "Fasteners"),
            (3, "P3", "Stapler X", "Binders"), (4, "P2", "Desk Lamp", "Furnishings"),
            (5, "P4", "desk lamp", "Furnishings"), (5, "P4", "desk lamp", "Furnishings"),
            (6, "P5", None, "Furnishings"), (7, None, "Desk Lamp", "Furnishings")]
    lines = spark.createDataFrame(
        rows, "row_id bigint, product_id string, product_name string, sub_category string")
    got = sorted(tuple(r) for r in product_identity_resolution(lines).collect())
    assert got == [("P1", "P1", 3), ("P2", "P1", 3), ("P3", "P3", 1),
                   ("P4", "P1", 3), ("P5", "P5", 1)]
