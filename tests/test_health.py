"""Alerts, cutoffs and lag on hand-built run histories."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark.operators import health as H

SCHEMA = ("run_timestamp timestamp, events_c bigint, events_u bigint, events_d bigint, events_r bigint, "
          "bronze_row_count bigint, silver_row_count bigint, bronze_silver_delta bigint, silver_pg_delta bigint, "
          "new_customers bigint, updated_customers bigint, deleted_customers bigint, processing_lag_seconds double")


def _runs(spark, rows):
    full = [(dt.datetime(2026, 5, 1, 20, 0) + dt.timedelta(minutes=15 * i), c, u, d, r, 10, 10, 0, delta,
             0, 0, 0, lag) for i, (c, u, d, r, delta, lag) in enumerate(rows)]
    return spark.createDataFrame(full, SCHEMA)


def test_alert_rules(spark):
    runs = _runs(spark, [(1, 0, 0, 0, 0, 300.0), (0, 0, 0, 0, 0, 300.001), (None, None, None, None, -9, None),
                         (None, 0, 0, 0, 0, 12.0)])
    alerts = [(r["drift_alert"], r["silence_alert"], r["lag_alert"])
              for r in H.with_alerts(runs).orderBy("run_timestamp").collect()]
    assert alerts == [(None, None, None), (None, "SOURCE DOWN", "HIGH LAG"), ("DATA DRIFT", "SOURCE DOWN", None),
                      (None, "SOURCE DOWN", None)]
    active = H.active_alerts(runs).collect()
    # Newest first; a NULL total is not silence in the active-alerts report.
    assert [(r["total_events"], r["drift_alert"], r["silence_alert"], r["lag_alert"]) for r in active] == [
        (None, "DATA DRIFT", None, None), (0, None, "SOURCE DOWN", "HIGH LAG")]


def test_average_lag_of_published_history(spark):
    # The ten newest of these runs average 1154.06 and the eight oldest 897.27.
    lags = [253.957, 1282.957, 1799.957, 2695.957, 323.962, 181.799, 275.799, 363.799, 656.465, 1530.465, 2429.465]
    runs = _runs(spark, [(1, 0, 0, 0, 0, lag) for lag in lags])
    assert H.avg_lag_last_runs(runs).first()["avg_lag_seconds"] == 1154.06
    oldest = runs.orderBy("run_timestamp").limit(8)
    assert round(oldest.agg(F.avg("processing_lag_seconds")).first()[0], 2) == 897.27


def test_cutoff_and_events(spark):
    runs = _runs(spark, [(1, 0, 0, 0, 0, 1.0)]).withColumn(
        "run_timestamp", F.lit(dt.datetime(2026, 5, 1, 20, 0, 0, 900000)).cast("timestamp"))
    cutoff = H.last_run_cutoff(runs)
    ms = int(dt.datetime(2026, 5, 1, 20, 0, 0, tzinfo=dt.timezone.utc).timestamp() * 1000)
    assert cutoff == ms
    bronze = spark.createDataFrame(
        [("appsrv.public.customers", "c", ms), ("appsrv.public.customers", "u", ms + 1),
         ("appsrv.public.drivers", "d", ms + 500)], "kafka_topic string, op string, ts_ms bigint")
    row = H.events_since(bronze, cutoff).first().asDict()
    assert row == {"events_c": 0, "events_u": 1, "events_d": 1, "events_r": 0, "new_customers": 0,
                   "updated_customers": 1, "deleted_customers": 0}
    first_run = H.events_since(bronze, H.last_run_cutoff(None)).first()
    assert first_run["events_c"] == 1


def test_lag_is_null_without_events(spark):
    empty = spark.createDataFrame([], "ts_ms bigint")
    row = H.processing_lag(empty, dt.datetime(2026, 3, 30)).first()
    assert row["newest_ts_ms"] is None and row["processing_lag_seconds"] is None


def test_episodes(spark):
    runs = _runs(spark, [(0, 0, 0, 0, 1, 400.0), (0, 0, 0, 0, 1, 10.0), (1, 0, 0, 0, 0, 500.0),
                         (1, 0, 0, 0, 1, 600.0)])
    got = sorted((r["alert"], r["runs"]) for r in H.alert_episodes(runs).collect())
    assert got == [("drift", 1), ("drift", 2), ("lag", 1), ("lag", 2), ("silence", 2)]
