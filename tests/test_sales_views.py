"""The sales line's monthly and headline views return exactly their reference SQL's rows."""

import pytest

from callscope.plans import sales
from callscope.plans.sales_sql import SALES_SQL
from tests.compare import compare, duckdb_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SALES_SQL))
def test_matches_reference_sql(spark, data_root, folder, name):
    data = f"{data_root}/{folder}"
    cols, expected = duckdb_rows(data, SALES_SQL[name])
    got = [tuple(r[c] for c in cols) for r in getattr(sales, name)(spark, data).collect()]
    assert expected
    problems = compare(got, expected, cols)
    assert not problems, "\n".join(problems)
