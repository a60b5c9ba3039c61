"""Joins that shuffle only likely matches give what the plain joins give."""

from __future__ import annotations

from ledgerstar.operators import matching
from ledgerstar.operators.matching import may_match, with_keys, without_copies, without_keys


def _rows(spark):
    return spark.range(2000).selectExpr("if(id % 500 = 0, null, id) AS id", "concat('k', id % 700) AS name")


def test_same_rows_as_plain_joins(spark, monkeypatch):
    rows = _rows(spark)
    for words in (1, 1 << 20):  # a full bitmap rules nothing out, and changes no result
        monkeypatch.setattr(matching, "WORDS", words)
        for key, keys in (("id", rows.where("id % 7 = 0 OR id IS NULL").select("id")),
                          ("name", rows.where("id < 90").select("name"))):
            for found, how in ((with_keys, "left_semi"), (without_keys, "left_anti")):
                assert sorted(map(str, found(rows, keys, key).collect())) == sorted(
                    map(str, rows.join(keys, key, how).select("id", "name").collect()))


def test_few_rows_besides_the_matching_ones_are_joined(spark):
    near, far = may_match(_rows(spark), spark.range(0, 2000, 50), "id")
    assert 40 <= near.count() + 4 <= 60
    assert near.count() + far.count() == 2000


def test_copies_become_one_row(spark):
    rows = _rows(spark).where("id IS NOT NULL")
    again = rows.unionByName(rows.where("id % 10 = 1")).unionByName(rows.where("id = 11"))
    assert sorted(without_copies(again, "id").collect()) == sorted(rows.collect())
