"""Quality, toxicity and language models on held-out texts."""

from __future__ import annotations

import random
import zlib

from ledgerstar.llm.language import identify_languages
from ledgerstar.llm.quality import keep_good, score_quality
from ledgerstar.llm.toxicity import score_toxicity, without_toxic

from .rows import ODD_TEXTS, documents, prose

#: Made up for the tests: words of two invented languages.
SOUNDS = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "eit", "ver"]}


def _labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


def test_quality_separates_held_out_texts(spark):
    junk = lambda k: " ".join(w + "###" if n % 2 else "BUY!!" for n, w in enumerate(prose(k, 20 + k % 40).split()))
    texts = [junk(k) if k % 3 == 0 else prose(k, 20 + k % 90) for k in range(240)] + ODD_TEXTS
    docs = documents(spark, texts)
    labels = _labels(spark, [(k, int(k % 3 != 0), 0) for k in range(240)] + [(9999, 1, 0), (0, None, None)])
    rows = [r for r in score_quality(docs, labels).collect()]
    assert len(rows) == len(texts) + 1 and all(0 <= r.score <= 1 for r in rows)
    unseen = [r for r in rows if r.held_out and r.doc_id is not None and r.doc_id < 240]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows if r.doc_id is not None)
    assert len(unseen) > 40
    assert sum(r.predicted == int(r.doc_id % 3 != 0) for r in unseen) >= 0.95 * len(unseen)
    kept = keep_good(docs, labels)
    assert kept.schema == docs.schema
    stay = sorted(str(r.doc_id) for r in kept.collect())
    assert stay == sorted(str(r.doc_id) for r in rows if r.score >= 0.3)
    assert sum(str(r.doc_id) in stay for r in unseen if r.doc_id % 3 == 0) <= 0.05 * len(unseen)
    assert {r.score for r in score_quality(docs, labels.where("false")).collect()} == {0.5}


def test_toxicity_finds_unseen_texts(spark):
    # Made-up abuse: listed words, and an invented one that is inflected.
    abuse = ["idiot", "worthless", "grolka", "grolken", "grolkish"]
    texts = [prose(k, 50) + (f" You {abuse[k % 5]}, {abuse[(k + 2) % 5]}!" if k % 4 == 0 else "") for k in range(400)] + ODD_TEXTS
    docs = documents(spark, texts)
    labels = _labels(spark, [(k, 1, int(k % 4 == 0)) for k in range(200)] + [(5000, 1, 1)])
    rows = {r.doc_id: r for r in score_toxicity(docs, labels).collect()}
    assert [rows[k].is_toxic for k in range(200, 400)] == [k % 4 == 0 for k in range(200, 400)]
    assert all(rows[k].severe < 0.5 for k in range(201, 400) if k % 4)
    kept = {r.doc_id for r in without_toxic(docs, labels).collect()}
    assert kept == {k for k, r in rows.items() if not r.is_toxic}
    assert not any(r.is_toxic for r in score_toxicity(docs, labels.where("false")).collect())


def test_toxicity_in_a_rare_language(spark):
    # Made up for the test: two languages with abuse of their own, one on a tenth of the texts.
    def text(k):
        pick, lang = random.Random(k), "bb" if k % 10 == 0 else "aa"
        words = ["".join(pick.choices(SOUNDS[lang], k=pick.randint(2, 4))) for _ in range(40)]
        root = {"aa": "grol", "bb": "zwirk"}[lang]
        return " ".join(words + ([root + pick.choice(SOUNDS[lang]) for _ in range(1 + k % 7)] if k % 3 == 0 else []))
    docs = documents(spark, [text(k) for k in range(1800)], {k: "bb" if k % 10 == 0 else "aa" for k in range(1800)})
    labels = _labels(spark, [(k, 1, int(k % 3 == 0)) for k in range(1200)])
    rows = {r.doc_id: r for r in score_toxicity(docs, labels).collect()}
    for places in (range(1200, 1800, 10), [k for k in range(1200, 1800) if k % 10]):
        toxic = [k for k in places if k % 3 == 0]
        assert sum(rows[k].is_toxic for k in toxic) >= 0.9 * len(toxic)
        assert not any(rows[k].is_toxic for k in places if k % 3)
    # Severity is a matter of degree: texts with six or seven words of abuse rank above those with one or two.
    much, little = ([rows[k].severe for k in range(1200, 1800, 3) if k % 7 in words] for words in ((5, 6), (0, 1)))
    assert sum(x > y for x in much for y in little) >= 0.95 * len(much) * len(little)


def test_language_of_held_out_texts(spark):
    def text(k):
        pick, sounds = random.Random(k), SOUNDS["aa" if k % 2 else "bb"]
        return " ".join("".join(pick.choices(sounds, k=pick.randint(1, 4))) for _ in range(40))
    texts = [text(k) for k in range(120)] + ODD_TEXTS
    docs = documents(spark, texts, {k: "aa" if k % 2 else "bb" for k in range(120)})
    rows = {r.doc_id: r for r in identify_languages(docs).collect()}
    assert len(rows) == len(texts) + 1
    assert all(rows[k].lang_pred == ("aa" if k % 2 else "bb") for k in range(120))
    assert all(rows[k].held_out == (zlib.crc32(str(k).encode()) % 4 == 2) for k in range(120))
    for k, odd in enumerate(ODD_TEXTS, 120):
        assert (rows[k].lang_pred == "und") == (not any(map(str.isalpha, odd or "")))
    assert {r.lang_pred for r in identify_languages(documents(spark, texts)).collect()} == {"und"}


def test_language_of_texts_without_spaces(spark):
    def text(k):
        pick = random.Random(k)
        return "na" * 40 + "".join(pick.choices(SOUNDS["aa" if k % 2 else "bb"], k=400))
    docs = documents(spark, [text(k) for k in range(60)], {k: "aa" if k % 2 else "bb" for k in range(60)})
    rows = {r.doc_id: r.lang_pred for r in identify_languages(docs).collect()}
    assert [rows[k] for k in range(60)] == ["bb", "aa"] * 30
