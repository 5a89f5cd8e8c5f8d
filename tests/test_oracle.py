"""Every job with a SQL statement of its result agrees with DuckDB."""

import pytest

from tidemark.plans import cdc, health, logs, trips
from tidemark.plans.oracle_sql import ORACLE_SQL
from tests.compare import assert_same

JOBS = {
    **{n: getattr(cdc, n) for n in dir(cdc) if n in ORACLE_SQL},
    **{n: getattr(health, n) for n in dir(health) if n in ORACLE_SQL},
    **{n: getattr(logs, n) for n in dir(logs) if n in ORACLE_SQL},
    **{n: getattr(trips, n) for n in dir(trips) if n in ORACLE_SQL},
}

ORDERED = {"active_alerts", "drift_runs", "health_history"}


def test_every_statement_has_a_job():
    assert set(ORACLE_SQL) == set(JOBS)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_sql(spark, sf001, name):
    assert_same(JOBS[name](spark, sf001), ORACLE_SQL[name], sf001, ordered=name in ORDERED)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_sql_on_odd_rows(spark, odd, name):
    """The small copy with NULLs, repeated rows and repeated keys."""
    assert_same(JOBS[name](spark, odd), ORACLE_SQL[name], odd, ordered=name in ORDERED)
