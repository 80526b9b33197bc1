"""Every query with reference SQL returns the same rows as the SQL run by DuckDB on the same tables."""

import pytest

from scholarmail.operators.reference_sql import available, reference_sql
from scholarmail.plans import queries
from tests.compare import assert_matches_reference

NAMES = sorted(n for n in available() if hasattr(queries, n))


def test_reference_sql_is_self_contained():
    for name in available():
        assert "WITH" in reference_sql(name) or "uses:" not in reference_sql(name)


@pytest.mark.parametrize("name", NAMES)
def test_query_on_sample(spark, sf001, name):
    assert_matches_reference(getattr(queries, name)(spark, sf001), sf001, name)


@pytest.mark.parametrize("name", NAMES)
def test_query_on_odd_rows(spark, odd, name):
    assert_matches_reference(getattr(queries, name)(spark, odd), odd, name)
