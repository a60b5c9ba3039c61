"""Collocations against phrases counted one by one."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from ledgerstar.llm import collocations
from ledgerstar.llm.collocations import find_collocations

from .rows import ODD_TEXTS


def _expected(rows, support, top):
    counts, total = {}, Counter()
    for text, lang in rows:
        found = counts.setdefault(lang or "und", Counter())
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            found.update(tuple(words[k:k + n]) for n in range(1, 5) for k in range(len(words) - n + 1))
    result = []
    for lang, found in counts.items():
        candidates, scored = {p: a for p, a in found.items() if len(p) > 1 and a >= support}, []
        for p, a in candidates.items():
            score, _, l, r = min((2000000 * a // (found[p[:k]] + found[p[k:]]), k, found[p[:k]], found[p[k:]])
                                 for k in range(1, len(p)))
            if not any(len(q) > len(p) and 100 * b >= 80 * a and any(q[k:k + len(p)] == p for k in range(len(q)))
                       for q, b in candidates.items()):
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        result += [(lang, k + 1, p.decode(), -a, l, r, total[lang], -score)
                   for k, (score, a, p, l, r) in enumerate(sorted(scored)[:top])]
    return sorted(result)


def _texts(seed, n):
    pick = random.Random(seed)
    words = ["Alpha", "beta", "gamma", "été", "delta's", "x", "日本", "of", "of", "the", "the", "the"]
    fixed = ["state of the art", "New York", "out of the blue sky", "a b"]
    return [" ".join(pick.choice(fixed if pick.random() < 0.3 else words) + pick.choice(["", "", "", ",", ".", "\n", "\t"])
                     for _ in range(pick.randint(0, 60))) for _ in range(n)]


@pytest.mark.parametrize("group, top", [(2_000_000, 2000), (50, 7)])
def test_phrases_equal_a_plain_count(spark, monkeypatch, group, top):
    # Small groups split common words, which doesn't change the result.
    monkeypatch.setattr(collocations, "GROUP_SUFFIXES", group)
    rows = [(t, lang) for k, lang in enumerate(["en", "fr", None, "und"]) for t in _texts(k, 60)]
    rows += [(t, "en") for t in ODD_TEXTS] + [(None, None), ("alone in its language", "xx")] + [("same row " * 40, "en")] * 2
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "text string, lang string, phrase string, n int")
    got = find_collocations(docs, support=12, top=top)
    assert sorted(map(tuple, got.collect())) == _expected(rows, 12, top)


def test_a_table_without_words(spark):
    for rows in ([], [(None, "en"), ("", None)]):
        assert find_collocations(spark.createDataFrame(rows, "text string, lang string")).collect() == []


def test_only_words_of_the_best_phrases_are_spelt_out(spark, monkeypatch):
    # However many frequent phrases there are, the last pass looks up the words of the best.
    looked_up, spell_out = [], collocations.spell_out

    def spy(docs, symbols):
        looked_up.append(spell_out(docs, symbols))
        return looked_up[-1]

    monkeypatch.setattr(collocations, "spell_out", spy)
    rows = [(" . ".join(f"a{k} b{k}" for k in range(300)), "en")] * 3 + [("best pair . " * 5, "en"), ("autre mot . " * 5, "fr")]
    got = find_collocations(spark.createDataFrame(rows, "text string, lang string"), support=3, top=1).collect()
    assert [(r["lang"], r["phrase"]) for r in sorted(got)] == [("en", "best pair"), ("fr", "autre mot")]
    assert {r["word"] for r in looked_up[0].collect()} == {"best", "pair", "autre", "mot"}
