"""Physical plans: no Python UDFs, lookups broadcast, bounds pushed to scans."""

import pytest

from tidemark.operators.log import above_marks, load_marks
from tidemark.plans import cdc, health, trips


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [cdc.customer_state, cdc.customer_change_timeline, trips.trip_flows,
                                 trips.trip_rejects, health.layer_deltas, health.reconcile_drivers])
def test_no_python_in_plans(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_zone_lookup_is_broadcast(spark, sf0001):
    plan = _plan(trips.trip_flows(spark, sf0001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_latest_per_key_is_pre_aggregated(spark, sf0001):
    from pyspark.sql import functions as F

    from tidemark.operators.envelope import parse_change_envelope
    from tidemark.operators.evolution import CUSTOMERS
    from tidemark.operators.mirror import mirror_winners

    log = spark.read.parquet(f"{sf0001}/change_messages.parquet")
    winners = mirror_winners(parse_change_envelope(log, F.current_timestamp()), CUSTOMERS)
    plan = _plan(winners)
    assert "partial_max" in plan and "Window" not in plan


def test_offset_bounds_reach_the_scan(spark, sf0001):
    log = spark.read.parquet(f"{sf0001}/trip_messages.parquet")
    marks = load_marks(spark.read.parquet(f"{sf0001}/offset_marks.parquet"))
    plan = _plan(log.where(above_marks(marks)))
    assert "PushedFilters: [Or(" in plan or "PushedFilters: [Or" in plan
