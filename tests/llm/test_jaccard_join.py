"""Classes of similar texts against a brute-force comparison of all pairs."""

from __future__ import annotations

import re

import numpy as np
import pytest

from corpus_pipeline import drop_near_duplicates
from ledgerstar.llm import jaccard_join
from ledgerstar.llm.jaccard_join import jaccard_classes, spanning_links

from .rows import ODD_TEXTS, documents, prose


def _shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def _expected(texts, size, percent):
    sets, parent = [_shingles(t, size) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = sorted((parent[i], parent[j]), reverse=True)
                parent = [new if p == old else p for p in parent]
    return [(i, len(s), parent[i]) for i, s in enumerate(sets)]


def _near_copies(seed, copies, words=80):
    base = prose(seed, words).split()
    found = []
    for k in range(copies):
        copy = list(base)
        copy[(7 * k) % words] = f"edit{k}"
        if k % 3 == 0:
            copy = copy[: words - 2 * (k % 5)]
        found.append(" ".join(copy))
    return found


@pytest.mark.parametrize("slice_ngrams", [2_000_000, 400])
def test_classes_equal_brute_force(spark, monkeypatch, slice_ngrams):
    monkeypatch.setattr(jaccard_join, "SLICE_NGRAMS", slice_ngrams)
    texts = [*_near_copies(1, 14), *ODD_TEXTS, prose(2), prose(2).upper(), prose(3), *_near_copies(4, 6), "one", "ONE"]
    got = jaccard_classes(documents(spark, texts)).collect()
    assert sorted(tuple(r) for r in got if r.doc_id is not None) == _expected(texts, 4, 85)
    assert [r.component_id for r in got if r.doc_id is None] == [None]


def test_one_row_stays_of_each_class(spark):
    alone, near = prose(30), _near_copies(31, 3)
    rows = [(1, near[0]), (2, near[1]), (3, alone), (3, alone), (4, None), (4, prose(32)), (5, ""), (6, ""),
            (None, near[2]), (None, prose(33)), (None, prose(33)), (None, prose(34)), (None, None)]
    docs = spark.createDataFrame([(*r, "s") for r in rows], "doc_id long, text string, row string")
    kept = drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        [(1, near[0]), (3, alone), (4, prose(32)), (5, ""), (6, ""), (None, prose(33)), (None, prose(34)), (None, None)],
        key=str)


def test_no_rows(spark):
    assert jaccard_classes(documents(spark, []).where("false")).collect() == []


def test_threshold_is_inclusive():
    whole = np.arange(100, dtype=np.uint64)
    assert spanning_links([whole, whole[:85]], 85) == [(0, 1)]
    assert spanning_links([whole, whole[:84]], 85) == []
