"""Misspelt names against a comparison of every pair of names."""

from __future__ import annotations

import re
from itertools import combinations

import pytest

from ledgerstar import jobs
from ledgerstar.plans.misspellings import misspelt_customer_names
from ledgerstar.schema import ORDER_LINES


def _one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(b) - len(a) > 1 or a == b:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + (len(a) == len(b)):] == b[k + 1:]


def _plain(rows):
    seen = {}
    for name, customer, postal in rows:
        name = re.sub(r"\s+", " ", (name or "").strip(" ").lower())
        if name.strip() and not any(len(w.rstrip(".") or ".") == 1 and len(w) <= 2 for w in name.split(" ") if w):
            ids, places = seen.setdefault(name, (set(), set()))
            ids.add(customer)
            places.add(postal)
    return {(a, b, len(seen[a][0]), len(seen[b][0]), len((seen[a][1] & seen[b][1]) - {None}))
            for a, b in combinations(sorted(seen), 2) if _one_edit(a, b)}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_equals_all_pairs(spark, request, which):
    folder = request.getfixturevalue(which)
    lines = spark.read.parquet(f"{folder}/order_lines.parquet").select("customer_name", "customer_id", "postal_code")
    found = [tuple(r) for r in jobs.misspelt_customer_names(spark, folder).collect()]
    assert len(found) == len(set(found)) and set(found) == _plain(lines.collect())


def test_planted_misspellings(spark):
    # Names made up for the test.
    names = ["Ana Silva", "ana  silva ", "Anna Silva", "Ana Sylva", "Aña Silva", "Ana Silv", "Naa Silva", "A. Silva",
             "B. Silva", "", None, "李小龙", "李大龙", "x", "Eva😀", "Eva😁"]
    blank = {c: None for c in ORDER_LINES.names}
    lines = spark.createDataFrame(
        [tuple((blank | {"row_id": k, "customer_id": f"c{k}", "customer_name": n, "postal_code": str(k % 2)}).values())
         for k, n in enumerate(names)], ORDER_LINES)
    found = {tuple(r) for r in misspelt_customer_names(lines).collect()}
    assert found == _plain([(n, f"c{k}", str(k % 2)) for k, n in enumerate(names)])
    assert ("ana silva", "anna silva", 2, 1, 1) in found and ("eva😀", "eva😁", 1, 1, 0) in found
