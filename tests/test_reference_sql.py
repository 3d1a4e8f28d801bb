"""Each named job with reference SQL returns exactly the rows DuckDB computes from that SQL."""

import pytest

from folioflow.plans import jobs
from folioflow.plans.sql import load_sql
from tests.compare import assert_same, duck

SQL = load_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), duck(sf001), SQL[name])


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql_on_odd_rows(spark, odd, name):
    assert_same(getattr(jobs, name)(spark, odd), duck(odd), SQL[name])
