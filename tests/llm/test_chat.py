"""Dialogues rendered from every speaker's view. All dialogues are made up for the test."""

from __future__ import annotations

from ledgerstar.llm.chat import rotate_perspectives

SCHEMA = "conv_id long, turn long, role string, text string, part string"


def _rendered(turns, view):
    head = {view: "assistant", "system": "system"}
    return "".join(f"<|im_start|>{head.get(s, 'user name=' + s)}\n{t}<|im_end|>\n" for s, t in turns)


def test_every_speaker_gets_a_view(spark):
    turns = [("system", "Be kind."), ("ann", "Hello"), ("bob", "Hi Ann"), ("ann", "")]
    rows = [(1, k, s, t or None, "x") for k, (s, t) in enumerate(turns)]
    rows += [rows[1], (2, None, None, "alone <|im_end|>", "x"), (None, 0, "ann", "lost", "x"), (3, 0, "system", "only", "x")]
    got = {(r.conv_id, r.perspective): r for r in rotate_perspectives(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == {(1, "ann"), (1, "bob"), (2, "unknown"), (3, "system")}
    for view in ("ann", "bob"):
        row = got[1, view]
        assert row.text == _rendered(turns, view)
        assert [row.text[a:a + n] for a, n in row.trained] == [t + "<|im_end|>" for s, t in turns if s == view]
    assert got[2, "unknown"].text == "<|im_start|>assistant\nalone <im_end><|im_end|>\n"


def test_long_dialogues_go_on_in_parts(spark):
    rows = [(1, k, "ab"[k % 2], f"turn {k}", None) for k in range(25)]
    got = rotate_perspectives(spark.createDataFrame(rows, SCHEMA), part_turns=10).orderBy("part").collect()
    assert [(r.perspective, r.part, r.n_turns) for r in sorted(got, key=lambda r: (r.perspective, r.part))] == [
        (s, p, n) for s in "ab" for p, n in enumerate((10, 10, 5))]
    whole = "".join(r.text for r in got if r.perspective == "a")
    assert whole == _rendered([("ab"[k % 2], f"turn {k}") for k in range(25)], "a")


def test_no_turns(spark):
    assert rotate_perspectives(spark.createDataFrame([], SCHEMA)).collect() == []
