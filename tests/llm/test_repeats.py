"""Removed passages against a count of all passages, and suffix order against plain sorting."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from ledgerstar.llm import repeats
from ledgerstar.llm.repeats import LENGTH, common_prefixes, remove_repeats, sort_suffixes

from .rows import ODD_TEXTS, documents, prose


def _expected(texts):
    texts = [(t or "").encode() for t in texts]
    seen, result = Counter(t[k:k + LENGTH] for t in texts for k in range(len(t) - LENGTH + 1)), []
    for text in texts:
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - LENGTH + 1):
            if seen[text[k:k + LENGTH]] > 1:
                gone[k:k + LENGTH] = True
        kept = bytes(np.frombuffer(text, np.uint8)[~gone])
        result.append((kept, len(text), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum())))
    return result


def test_suffixes_stand_in_byte_order():
    data = np.frombuffer((prose(1, 300) + "aaaa" * 80 + prose(1, 200)).encode() + b"\xff" + bytes(LENGTH + 8), np.uint8)
    wanted = np.arange(len(data) - LENGTH - 9)
    order = sort_suffixes(data, np.append(wanted, wanted[-1] + 1))
    order = order[order <= wanted[-1]]
    runs = [data[k:k + LENGTH].tobytes() for k in order]
    assert sorted(order) == wanted.tolist() and runs == sorted(runs)
    shared = [next((n for n in range(LENGTH) if a[n] != b[n]), LENGTH) for a, b in zip(runs, runs[1:])]
    assert common_prefixes(data, order).tolist() == shared


@pytest.mark.parametrize("crowd", [2000, 3])
def test_repeats_equal_a_count_of_all_passages(spark, monkeypatch, crowd):
    # With a small limit, common phrases are dealt out a second time.
    monkeypatch.setattr(repeats, "CROWD", crowd)
    pick, shared = random.Random(5), [prose(90 + k, n) for k, n in enumerate((26, 30, 34, 60, 200))]
    texts = [" ".join(pick.choice([prose(k, pick.randint(5, 60)), pick.choice(shared)]) for _ in range(4)) for k in range(60)]
    texts += [shared[0][:LENGTH], shared[0][1:LENGTH + 1], "é" * 300, "ab" * 150, prose(7, 90), prose(7, 90), *ODD_TEXTS]
    texts += [f"{k} " + shared[1][5:175] + f" é{k}é" * 30 for k in range(9)]
    got = {r.doc_id: (r.kept, r.n_bytes, r.n_removed, r.n_spans) for r in remove_repeats(documents(spark, texts)).collect()}
    assert [got[k] for k in range(len(texts))] == _expected([*texts, "no id"])[:-1]
    assert got[None] == (b"no id", 5, 0, 0)


def test_rows_that_share_an_id_and_an_empty_table(spark):
    kind = "doc_id long, text string"
    rows = [(1, prose(1)), (1, prose(2)), (None, prose(3)), (None, prose(3)), (2, prose(2) + " more")]
    got = remove_repeats(spark.createDataFrame(rows, kind)).collect()
    expected = [(r[0], *e) for r, e in zip(rows, _expected([r[1] for r in rows]))]
    assert sorted(((r.doc_id, r.kept, r.n_bytes, r.n_removed, r.n_spans) for r in got), key=str) == sorted(expected, key=str)
    assert remove_repeats(spark.createDataFrame([], kind)).collect() == []
