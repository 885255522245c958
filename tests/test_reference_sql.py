"""Every query with reference SQL returns what DuckDB computes from the same tables."""

from __future__ import annotations

import pytest

from shoplake.plans import jobs, queries
from shoplake.plans.reference_sql import reference_sql
from tests.conftest import assert_same_rows, duck, rows_of, spark_rows, tables_dir

def job(name):
    return getattr(jobs, name, None) or getattr(queries, name, None)


# Stream jobs need their input staged as arriving files; they are checked elsewhere.
CASES = sorted((name, sql) for name, sql in reference_sql().items() if job(name) is not None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, folder, name, sql):
    root = tables_dir(folder)
    got = job(name)(spark, root)
    want = duck(root, sql)
    assert list(want.columns) == got.columns
    assert_same_rows(spark_rows(got), rows_of(want, got.columns))
