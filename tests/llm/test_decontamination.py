"""Benchmark items planted in texts are found, and nothing else."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from ledgerstar.llm import decontamination
from ledgerstar.llm.decontamination import B, K1, benchmark_items, find_leaks, without_leaks

from .rows import ODD_TEXTS, documents, prose


def _benchmark(spark, n=30):
    rows = [(k, prose(100 + k, 12 + k)) for k in range(n)] + [(90, None), (91, ""), (None, "text without id"), (0, prose(100, 12))]
    return spark.createDataFrame(rows, "item_id long, text string")


def _texts():
    planted = {3: 5, 7: 29, 8: 5}
    texts = [prose(k, 300) for k in range(10)]
    for doc, item in planted.items():
        words = texts[doc].split()
        texts[doc] = " ".join([*words[:40 * doc % 250], prose(100 + item, 12 + item).upper(), *words[40 * doc % 250:]])
    return texts + ODD_TEXTS, set(planted.items())


def test_planted_items_are_found(spark, monkeypatch):
    texts, planted = _texts()
    docs = documents(spark, texts)
    found = find_leaks(docs, benchmark_items(_benchmark(spark))).collect()
    assert {(r.doc_id, r.item_id) for r in found} == planted
    assert all(r.question_overlap > 0.9 and r.answer_overlap > 0.9 for r in found)
    # A benchmark of more items than one index holds is searched in passes.
    monkeypatch.setattr(decontamination, "ITEMS_PER_PASS", 20)
    again = find_leaks(docs, benchmark_items(_benchmark(spark))).collect()
    assert {(r.doc_id, r.item_id) for r in again} == planted


def test_scores_do_not_depend_on_passes(spark, monkeypatch):
    copy = prose(110, 22).split()
    docs = documents(spark, [" ".join([*copy[:6], "other", *copy[7:]])])
    items = benchmark_items(_benchmark(spark))
    figures = lambda: [(r.item_id, round(r.score, 9)) for r in find_leaks(docs, items).collect()]
    whole = figures()
    monkeypatch.setattr(decontamination, "ITEMS_PER_PASS", 20)
    assert [item for item, _ in whole] == [10] and whole[0][1] < 1 and figures() == whole


def test_clean_rows_stay_whole(spark):
    texts, planted = _texts()
    docs = documents(spark, texts)
    kept = without_leaks(docs, benchmark_items(_benchmark(spark)))
    assert kept.schema == docs.schema
    leaking = {doc for doc, _ in planted}
    assert sorted(map(str, kept.collect())) == sorted(str(r) for r in docs.collect() if r.doc_id not in leaking)


def test_empty_benchmark_keeps_everything(spark):
    docs = documents(spark, ["one two three"])
    assert without_leaks(docs, benchmark_items(_benchmark(spark).where("false"))).count() == 2


def test_whole_copies_of_short_items_are_found(spark):
    words = [f"quiz{n}x{k}" for n in range(12) for k in range(n)]
    items = {n: " ".join(w for w in words if w.startswith(f"quiz{n}x")) for n in range(1, 12)}
    items |= {20: "富士山の高さは何メートルですか", 21: prose(907, 40)}
    texts = [prose(k, 150) for k in range(22)]
    for k, item in items.items():
        texts[k] = f"{prose(k, 70)} {item} {prose(50 + k, 70)}"
    texts[20] = f"次の問いに答えなさい。{items[20]}。三千七百七十六です"
    docs = documents(spark, texts)
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark_items(benchmark)).collect()} == {(k, k) for k in items}


def test_one_changed_word_does_not_hide_an_item(spark):
    items = {k: prose(200 + k, 12 + k).split() for k in range(8)}
    texts = {(k, at): " ".join([prose(k, 50), *words[:at], "otherwise", *words[at + 1:], prose(k + 50, 50)])
             for k, words in items.items() for at in range(len(words))}
    benchmark = spark.createDataFrame([(k, " ".join(w)) for k, w in items.items()], "item_id long, text string")
    found = find_leaks(documents(spark, list(texts.values())), benchmark_items(benchmark)).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(n, k) for n, (k, _) in enumerate(texts)}


def test_answers_of_one_word_are_found(spark):
    items = spark.createDataFrame([(1, "Who built the old stone bridge?", "Marguerite")],
                                  "item_id long, question string, answer string")
    docs = documents(spark, ["Who built the old stone bridge? Marguerite.", "Who built the old stone bridge? Nobody."])
    assert [r.doc_id for r in find_leaks(docs, items).collect()] == [0]


def test_common_short_items_drop_nothing(spark):
    texts = [prose(k, 60) for k in range(50)]
    texts[7] += " Marguerite"
    items = {1: "river", 2: "stone bridge", 3: "Marguerite"}
    benchmark = benchmark_items(spark.createDataFrame(list(items.items()), "item_id long, text string"))
    docs = documents(spark, texts)
    assert [(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()] == [(7, 3)]
    assert without_leaks(docs, benchmark).count() == docs.count() - 1


def _plain_search(texts, items):
    """BM25 of every passage against every item, without an index."""
    split = lambda text: re.findall(r"[a-z]+", text.lower())
    parts = {k: (split(question), split(answer)) for k, question, answer in items}
    whole = {k: q + a for k, (q, a) in parts.items()}
    df = Counter(w for words in whole.values() for w in set(words))
    mean, longest = sum(map(len, whole.values())) / len(whole), max(map(len, whole.values()))
    runs = lambda words: {tuple(words[k:k + 3]) for k in range(len(words) - 2)}
    found = {}
    for doc, text in enumerate(texts):
        words = split(text)
        for start in range(0, len(words), longest):
            passage = words[start:start + 2 * longest]
            for k, item in whole.items():
                weight = {w: math.log1p((len(whole) - df[w] + 0.5) / (df[w] + 0.5)) * tf * (K1 + 1)
                          / (tf + K1 * (1 - B + B * len(item) / mean)) for w, tf in Counter(item).items()}
                score = sum(weight[w] for w in set(passage) & set(weight)) / sum(weight.values())
                shares = [len(runs(part) & runs(passage)) / len(runs(part)) for part in parts[k]]
                if score >= 0.6 and min(shares) >= 0.6:
                    found[doc, k] = max(found.get((doc, k), (0, 0, 0)), (score, *shares))
    return found


def test_equals_a_plain_search(spark):
    pick = random.Random(5)
    items = [(k, prose(300 + k, 16), prose(400 + k, 12)) for k in range(40)]
    texts = []
    for k in range(120):
        _, question, answer = items[k % 40]
        cut = lambda part: " ".join(part.split()[pick.randint(0, 5):])
        texts.append(f"{prose(k, pick.randint(0, 60))} {cut(question)} {cut(answer)} {prose(k + 500, 30)}")
    expected = _plain_search(texts, items)
    assert 20 < len(expected) < 120
    found = {(r.doc_id, r.item_id): (r.score, r.question_overlap, r.answer_overlap) for r in find_leaks(
        documents(spark, texts), spark.createDataFrame(items, "item_id long, question string, answer string")).collect()}
    assert found.keys() == expected.keys()
    assert all(found[key] == pytest.approx(expected[key]) for key in expected)
