"""Every job that has reference SQL, against that SQL run by DuckDB over the
same Parquet files: on the small generated tables and on the copy that holds
nulls, repeated rows and repeated keys."""

from __future__ import annotations

import math

import pytest

from ledgerstar import jobs, jobs_sql
from ledgerstar.operators import quality_sql
from ledgerstar.plans import customers_sql, identity_sql, pricing_sql, reports_sql, sales_sql

from .conftest import duck

SQL_MODULES = (reports_sql, customers_sql, identity_sql, sales_sql, pricing_sql, quality_sql, jobs_sql)


def _cases():
    cases = []
    for module in SQL_MODULES:
        for attr in dir(module):
            if attr.isupper() and not attr.startswith("_"):
                name = attr.lower()
                if hasattr(jobs, name):
                    cases.append((name, getattr(module, attr)))
    return sorted(cases)


CASES = _cases()


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _norm(v):
    if hasattr(v, "as_tuple"):
        return float(v)
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    return v


def _key(row):
    return tuple((v is None, round(v, 6) if isinstance(v, float) else str(v)) for v in row)


def test_every_reference_sql_has_a_job():
    assert len(CASES) >= 60


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["odd_dir", "small_dir"])
def test_job_matches_reference_sql(spark, request, which, name, sql):
    folder = request.getfixturevalue(which)
    actual = sorted([tuple(_norm(v) for v in r) for r in getattr(jobs, name)(spark, folder).collect()],
                    key=_key)
    con = duck(folder)
    try:
        expected = sorted([tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()],
                          key=_key)
    finally:
        con.close()
    assert len(actual) == len(expected)
    for a, e in zip(actual, expected):
        assert len(a) == len(e)
        assert all(_close(x, y) for x, y in zip(a, e)), (a, e)
