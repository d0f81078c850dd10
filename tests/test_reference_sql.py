"""Every job with reference SQL returns exactly the SQL's rows (DuckDB)."""

import pytest

from callscope.plans.reference_sql import REFERENCE_SQL
from tests.compare import compare, duckdb_rows
from tests.registry import job

NAMES = sorted(REFERENCE_SQL)


def _check(spark, data_dir, name):
    cols, expected = duckdb_rows(data_dir, REFERENCE_SQL[name])
    df = job(name)(spark, data_dir)
    assert set(cols) <= set(df.columns), (cols, df.columns)
    got = [tuple(r[c] for c in cols) for r in df.collect()]
    problems = compare(got, expected, cols)
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, name):
    _check(spark, sf001, name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    _check(spark, odd, name)
