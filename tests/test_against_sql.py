"""Each job with a DuckDB statement returns the same rows as that statement, on the sf0.01
tables and on the odd tables (NULLs, repeated rows and repeated keys)."""

from __future__ import annotations

import os

import pytest

from tests.compare import as_multiset, diff, duckdb_rows
from usagelens.plans import jobs
from usagelens.plans.sql import oracle_statements

STATEMENTS = oracle_statements()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_job_matches_sql(spark, tables, name):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    cols, expected = duckdb_rows(data_dir, STATEMENTS[name])
    df = getattr(jobs, name)(spark, data_dir)
    assert df.columns == cols, (df.columns, cols)
    actual = [tuple(r) for r in df.collect()]
    assert as_multiset(actual) == as_multiset(expected), diff(expected, actual)
