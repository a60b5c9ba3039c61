"""Small tables for the tests, and odd texts that every operator must take."""

from __future__ import annotations

import random

WORDS = "river stone bridge morning letter window garden market silver winter paper road music harbour field".split()
#: Made up for the tests: odd or deliberately damaged texts.
ODD_TEXTS = [None, "", "   \n ", "one", "a\x00b", "日本語 のテキスト", "x" * 5000, "? ! ...", "É é Σ İ", "same same same"]


def prose(seed: int, words: int = 60) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", "s", "ed", "ing", "ly"]) + pick.choice(["", "", ","])
                    for _ in range(words)).capitalize() + "."


def documents(spark, texts, langs=None):
    """A documents table with a null id at the end and extra columns whose names operators also use."""
    rows = [(i, t, (langs or {}).get(i), "s", i) for i, t in enumerate(texts)] + [(None, "no id", None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string, start long")
