"""Every job with reference SQL returns exactly what the SQL states, on the regular and the odd tables."""

import pytest

from compare import compare, duckdb_result
from jobs import job
from ledgerrisk.plans.reference_sql import all_sql

SQL = all_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, sf01, name):
    got = job(name)(spark, sf01).toArrow()
    want = duckdb_result(sf01, SQL[name])
    assert compare(got, want, rel=1e-6, abs_tol=1e-6) == []


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql_on_odd_tables(spark, odd, name):
    got = job(name)(spark, odd).toArrow()
    want = duckdb_result(odd, SQL[name])
    assert compare(got, want, rel=1e-6, abs_tol=1e-6) == []
