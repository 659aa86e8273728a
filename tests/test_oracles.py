"""Every query with reference SQL returns exactly what DuckDB computes from the same tables."""

from __future__ import annotations

import pytest

from crashlens import operator_queries, queries
from crashlens.plans import asked, coded, dependencies, etl, outcomes, patterns, places, profiling, studies

from .conftest import data_dir, duck, normalise, sql_rows

MODULES = [coded, asked, profiling, outcomes, etl, studies, patterns, places, dependencies]
CASES = sorted(
    (name[: -len("_SQL")].lower(), getattr(mod, name))
    for mod in MODULES
    for name in dir(mod)
    if name.endswith("_SQL") and not name.startswith("SQL_") and hasattr(queries, name[: -len("_SQL")].lower())
)


def _operator_query(name):
    base = name[: -len("_SQL")].lower()
    return getattr(operator_queries, f"{base}_query", None) or getattr(operator_queries, base, None)


OPERATOR_CASES = sorted(
    (name, getattr(operator_queries, name))
    for name in dir(operator_queries)
    if name.endswith("_SQL") and _operator_query(name) is not None
)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request):
    return request.param


@pytest.fixture(scope="module")
def con(scale):
    return duck(data_dir(scale))


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, scale, con, name, sql):
    df = getattr(queries, name)(spark, data_dir(scale))
    got = [tuple(r) for r in df.collect()]
    cols, expected = sql_rows(con, sql)
    assert df.columns == cols
    assert normalise(got) == normalise(expected)


@pytest.mark.parametrize("name,sql", OPERATOR_CASES, ids=[c[0] for c in OPERATOR_CASES])
def test_operator_query_matches_reference_sql(spark, scale, con, name, sql):
    df = _operator_query(name)(spark, data_dir(scale))
    got = [tuple(r) for r in df.collect()]
    cols, expected = sql_rows(con, sql)
    assert df.columns == cols
    assert normalise(got) == normalise(expected)


def test_every_reference_query_is_covered():
    assert len(CASES) >= 55
    assert len(OPERATOR_CASES) >= 25
