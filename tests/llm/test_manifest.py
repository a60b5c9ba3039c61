"""The manifest of a table against one built row by row in plain Python."""

from __future__ import annotations

import hashlib
import zlib

import pytest

from ledgerstar.llm.jobs import document_manifest

from .rows import ODD_TEXTS, prose

LOWERED = {c: c + 32 for c in range(65, 91)}


def _hash(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def _leaf(row, changed=False):
    values = [*row[:-1], row[-1].translate(LOWERED) if changed and row[-1] is not None else row[-1]]
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _climb(leaves):
    """The last digest over ``leaves``, and for each leaf the (before, after) of every level."""
    paths, level, below = [[] for _ in leaves], leaves, [[k] for k in range(len(leaves))]
    while len(level) > 1:
        runs = [range(k, min(k + 8, len(level))) for k in range(0, len(level), 8)]
        for run in runs:
            for k in run:
                for leaf in below[k]:
                    paths[leaf].append(("".join(level[run[0]:k]), "".join(level[k + 1:run[-1] + 1])))
        level, below = [_hash(*level[r[0]:r[-1] + 1]) for r in runs], [sum((below[k] for k in r), []) for r in runs]
    return level[0], paths


def _expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: _climb([_leaf(r) for r in sorted(groups[g], key=lambda r: (r[0] is not None, r[0], _leaf(r)))]) for g in order}
    root, above = _climb([trees[g][0] for g in order])
    found = []
    for place, g in enumerate(order):
        for row, path in zip(sorted(groups[g], key=lambda r: (r[0] is not None, r[0], _leaf(r))), trees[g][1]):
            path = path + above[place]
            folded = _leaf(row, row[0] is not None and zlib.crc32(str(row[0]).encode()) % 3 == 0)
            for before, after in path:
                folded = _hash(before, folded, after)
            found.append((row[0], _leaf(row), trees[g][0], root, _hash(*(a + b for a, b in path)), folded, folded == root))
    return found


def _run(spark, tmp_path, rows):
    spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").selectExpr(
        "*", "'x' AS hash", "1 AS tree", "2 AS leaf_no").write.parquet(str(tmp_path / "documents.parquet"))
    return sorted(map(tuple, document_manifest(spark, str(tmp_path)).collect()), key=str)


def test_every_row_is_proved_as_by_hand(spark, tmp_path):
    rows = [(k * 7 % 601, "web" if k % 5 else None, [None, "en", "en", "en", "é", "de"][k % 6], k, prose(k, 5)) for k in range(601)]
    rows += [(1000 + k, "odd", f"l{k}", None, text) for k, text in enumerate(ODD_TEXTS)]
    rows += [(5000, "web", "en", 3, "Same row"), (5000, "web", "en", 3, "Same row"), (5000, "web", "en", 3, "Same id")]
    rows += [(None, None, None, None, None)]
    got = _run(spark, tmp_path, rows)
    assert got == sorted(_expected(rows), key=str)
    assert {r[-1] for r in got} == {True, False}


@pytest.mark.parametrize("rows", [[], [(3, "s", "en", 1, "Alone")]])
def test_tables_without_levels(spark, tmp_path, rows):
    assert _run(spark, tmp_path, rows) == (_expected(rows) if rows else [])
