"""Token ids, their store and their counts against the tokenizers library and brute force."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ledgerstar.llm import token_counts, token_store
from ledgerstar.llm.bpe import encode_and_decode
from ledgerstar.llm.pieces import WORD_START
from ledgerstar.llm.token_counts import TokenCounter, count_tokens, zipf_scores
from ledgerstar.llm.token_store import pack_planes, read_tokens, unpack_planes, write_tokens

from .rows import ODD_TEXTS, documents, prose


def _texts():
    pick = random.Random(5)
    # Made-up noise: white space runs, marks of special tokens, repeated letters, accents apart from their letters.
    noise = ["".join(pick.choices("ab  \n\t<|>é's1.,!éΣ", k=60)) for _ in range(60)]
    return [*ODD_TEXTS, *noise, "x<|endoftext|> Y", "aaaaaaaaaaaaaaaa", "it's we'll", *(prose(k) for k in range(20))]


def _library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_codec_equals_the_library(spark):
    texts, library = _texts(), _library("word_bpe_49k.json")
    rows = {r.doc_id: r for r in encode_and_decode(documents(spark, texts)).collect()}
    for k, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(rows[k].ids, "<u4").tolist() == ids, text
        assert rows[k].decoded == library.decode(ids, skip_special_tokens=False)


def test_store_gives_back_every_id(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_store, "CHUNK_IDS", 500)
    texts, library = _texts(), _library("byte_bpe_50k.json")
    path = str(tmp_path / "tokens")
    write_tokens(documents(spark, texts).where("doc_id IS NOT NULL").repartition(3), path)
    rows, start = {r.doc_id: r for r in read_tokens(spark, path).collect()}, 0
    for k, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        assert (np.frombuffer(rows[k].ids, "<u4").tolist(), rows[k].start) == (ids, start), text
        start += len(ids)


def test_store_without_texts(spark, tmp_path):
    write_tokens(documents(spark, []).where("false"), str(tmp_path / "none"))
    assert read_tokens(spark, str(tmp_path / "none")).collect() == []


@pytest.mark.parametrize("n", [0, 1, 65_536, 70_001])
def test_planes_round_trip(n):
    ids = np.random.default_rng(n).integers(0, 2**32, n, dtype=np.uint32)
    assert (unpack_planes(*pack_planes(ids)) == ids).all()


def _fewest(word, scores, byte_score):
    """(best score, tokens) over all segmentations, by recursion."""
    if not word:
        return 0.0, 0
    ways = [(scores[word[:k]] + s, n + 1) for k in range(1, len(word) + 1) if word[:k] in scores
            for s, n in [_fewest(word[k:], scores, byte_score)]]
    if word[0] != WORD_START:
        size = len(word[0].encode())
        s, n = _fewest(word[1:], scores, byte_score)
        ways.append((s + size * byte_score, n + size))
    return max(ways, key=lambda w: (round(w[0], 9), -w[1]))


def test_counts_equal_all_segmentations():
    pieces = [WORD_START, "a", "b", WORD_START + "a", "ab", "ba", "aba", WORD_START + "ab", "bab", "é"]
    counter = TokenCounter(pieces, zipf_scores(len(pieces)))
    scores, pick = dict(zip(pieces, counter.scores)), random.Random(2)
    words = ["".join(pick.choices("abéz", k=pick.randint(1, 9))) for _ in range(200)]
    [(_, got)] = counter.count(pa.array(words))
    assert got.tolist() == [_fewest(WORD_START + w, scores, counter.byte_score)[1] for w in words]


def test_long_words_are_counted_whole(monkeypatch):
    pieces = [WORD_START, "a", "b", WORD_START + "a", "ab", "ba", "aba", WORD_START + "ab", "bab", "é", "babba"]
    counter, pick = TokenCounter(pieces, zipf_scores(len(pieces))), random.Random(3)
    words = ["".join(pick.choices("abéz", k=n)) for n in (1, 5, 40, 250, 300, 700, 3000)]
    texts = [f"{w} a {w}" for w in words]
    monkeypatch.setattr(token_counts, "STEP_BYTES", 100)
    [(n_words, n_tokens)] = counter.count(pa.array(texts))
    monkeypatch.setattr(token_counts, "LONGEST_WORD", 10_000)
    assert n_words.tolist() == [3] * len(texts)
    assert n_tokens.tolist() == next(counter.count(pa.array(texts)))[1].tolist()


def test_counts_of_odd_texts(spark):
    rows = {r.doc_id: r for r in count_tokens(documents(spark, ODD_TEXTS)).collect()}
    assert len(rows) == len(ODD_TEXTS) + 1
    assert [rows[k].n_tokens for k in range(3)] == [0, 0, 0]
    assert all(rows[k].n_tokens >= rows[k].n_words > 0 for k in range(3, len(ODD_TEXTS)))
