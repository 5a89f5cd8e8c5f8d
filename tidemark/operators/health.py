"""Monitoring of the change mirror: run rows, alerts and their history.

A health run is one row of figures: change counts since the previous run,
layer row counts, drift against the source and freshness lag.  Alerts are
derived from run rows; the history is append-only.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.sequence import running_islands

HEALTH_COLUMNS = (
    "run_timestamp", "events_c", "events_u", "events_d", "events_r", "bronze_row_count",
    "silver_row_count", "bronze_silver_delta", "silver_pg_delta", "new_customers",
    "updated_customers", "deleted_customers", "processing_lag_seconds",
)

# Alert texts and the lag threshold, as stored in the alerts table.
DRIFT_ALERT = "DATA DRIFT"
SILENCE_ALERT = "SOURCE DOWN"
LAG_ALERT = "HIGH LAG"
LAG_THRESHOLD_SECONDS = 300

OPS = ("c", "u", "d", "r")


def epoch_seconds(ts: datetime) -> int:
    return int(ts.replace(tzinfo=timezone.utc).timestamp())


def _events_sum_zero_null() -> Column:
    return sum((F.coalesce(F.col(f"events_{o}"), F.lit(0)) for o in OPS), F.lit(0))


def _events_sum_strict() -> Column:
    return F.col("events_c") + F.col("events_u") + F.col("events_d") + F.col("events_r")


def drift_flag() -> Column:
    return F.coalesce(F.col("silver_pg_delta") != 0, F.lit(False))


def silence_flag(strict: bool = False) -> Column:
    total = _events_sum_strict() if strict else _events_sum_zero_null()
    return F.coalesce(total == 0, F.lit(False))


def lag_flag(threshold: float = LAG_THRESHOLD_SECONDS) -> Column:
    return F.coalesce(F.col("processing_lag_seconds") > threshold, F.lit(False))


def with_alerts(health: DataFrame) -> DataFrame:
    """Every run with nullable ``drift_alert``, ``silence_alert`` and
    ``lag_alert`` texts.  NULL op counts count as 0 for silence."""
    return health.select(
        *HEALTH_COLUMNS,
        F.when(drift_flag(), F.lit(DRIFT_ALERT)).alias("drift_alert"),
        F.when(silence_flag(), F.lit(SILENCE_ALERT)).alias("silence_alert"),
        F.when(lag_flag(), F.lit(LAG_ALERT)).alias("lag_alert"),
    )


def active_alerts(health: DataFrame) -> DataFrame:
    """Runs with at least one alert, newest first.  ``total_events`` is NULL
    when any op count is NULL, and a NULL total is not silence."""
    rows = health.select(
        "run_timestamp", _events_sum_strict().alias("total_events"), "silver_pg_delta",
        "processing_lag_seconds",
        F.when(drift_flag(), F.lit(DRIFT_ALERT)).alias("drift_alert"),
        F.when(silence_flag(strict=True), F.lit(SILENCE_ALERT)).alias("silence_alert"),
        F.when(lag_flag(), F.lit(LAG_ALERT)).alias("lag_alert"))
    any_alert = F.col("drift_alert").isNotNull() | F.col("silence_alert").isNotNull() | F.col("lag_alert").isNotNull()
    return rows.where(any_alert).orderBy(F.desc("run_timestamp"), F.desc_nulls_last("processing_lag_seconds"))


def drift_runs(health: DataFrame) -> DataFrame:
    """Runs whose silver row count differed from the source, newest first."""
    return (health.where(drift_flag()).orderBy(F.desc("run_timestamp"))
            .select("run_timestamp", "silver_row_count", "silver_pg_delta"))


def newest_runs(health: DataFrame, n: int) -> DataFrame:
    """The ``n`` newest runs; ties by larger lag first, NULL last."""
    return health.orderBy(F.desc("run_timestamp"), F.desc_nulls_last("processing_lag_seconds")).limit(n)


def avg_lag_last_runs(health: DataFrame, n: int = 10) -> DataFrame:
    """Mean lag of the ``n`` newest runs, rounded half up to 2 places."""
    return newest_runs(health, n).agg(F.round(F.avg("processing_lag_seconds"), 2).alias("avg_lag_seconds"))


def daily_health_summary(health: DataFrame) -> DataFrame:
    """Per run day: runs, mean and highest lag, runs raising each alert."""
    return health.groupBy(F.to_date("run_timestamp").alias("run_date")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg("processing_lag_seconds").alias("avg_lag_seconds"),
        F.max("processing_lag_seconds").alias("max_lag_seconds"),
        F.count_if(drift_flag()).alias("drift_runs"),
        F.count_if(silence_flag()).alias("silent_runs"),
        F.count_if(lag_flag()).alias("lag_runs"))


def alert_episodes(health: DataFrame) -> DataFrame:
    """Maximal runs of consecutive alerting rows per alert kind.

    Rows are ordered by run time (ties by larger lag first, NULL last); the
    numbering is range-partitioned, so no single task holds the history.
    """
    lag_rank = F.coalesce(-F.col("processing_lag_seconds"), F.lit(float("inf")))
    ordered = health.select("run_timestamp", "processing_lag_seconds", lag_rank.alias("_lag_rank"),
                            F.xxhash64(*[F.col(c) for c in HEALTH_COLUMNS]).alias("_tie"),
                            drift_flag().alias("_drift"), silence_flag().alias("_silence"), lag_flag().alias("_lag"))
    order = ["run_timestamp", "_lag_rank", "_tie"]
    islands = running_islands(ordered, order, {"drift": "_drift", "silence": "_silence", "lag": "_lag"})
    return islands.groupBy(F.col("flag").alias("alert"), "island").agg(
        F.min("run_timestamp").alias("started_at"), F.max("run_timestamp").alias("ended_at"),
        F.count(F.lit(1)).alias("runs")).drop("island")


def last_run_cutoff(health: DataFrame | None) -> int | None:
    """Latest run time floored to the second, in epoch ms; None without
    history.  One number reaches the driver and becomes a literal filter."""
    if health is None:
        return None
    return health.agg((F.unix_seconds(F.max("run_timestamp")) * 1000).alias("c")).first()["c"]


CUSTOMER_TOPIC = "appsrv.public.customers"


def _after(cutoff_ms: int | None) -> Column:
    return F.lit(True) if cutoff_ms is None else F.col("ts_ms") > F.lit(cutoff_ms)


def event_counts(cutoff_ms: int | None, where: Column | None = None) -> list[Column]:
    """Aggregates counting change events after the cutoff: per op over both
    topics, and the customer topic's c, u and d (events, not distinct ids)."""
    base = _after(cutoff_ms) if where is None else where & _after(cutoff_ms)
    customers = F.col("kafka_topic") == CUSTOMER_TOPIC
    return [
        *[F.count_if(base & (F.col("op") == o)).alias(f"events_{o}") for o in OPS],
        F.count_if(base & customers & (F.col("op") == "c")).alias("new_customers"),
        F.count_if(base & customers & (F.col("op") == "u")).alias("updated_customers"),
        F.count_if(base & customers & (F.col("op") == "d")).alias("deleted_customers"),
    ]


def events_since(bronze: DataFrame, cutoff_ms: int | None) -> DataFrame:
    """One row of op counts for bronze events after the cutoff (all events
    on a first run).  Absent ops count 0."""
    return bronze.agg(*event_counts(cutoff_ms))


def tagged(tag: str, df: DataFrame) -> DataFrame:
    """Narrow rows of one layer for a combined count: ``tag``, topic, op and
    change time where the layer has them."""
    cols = set(df.columns)
    return df.select(F.lit(tag).alias("tag"),
                     (F.col("kafka_topic") if "kafka_topic" in cols else F.lit(None)).cast("string").alias("kafka_topic"),
                     (F.col("op") if "op" in cols else F.lit(None)).cast("string").alias("op"),
                     (F.col("ts_ms") if "ts_ms" in cols else F.lit(None)).cast("bigint").alias("ts_ms"))


def layer_figures(bronze: DataFrame, silver: list[DataFrame], source: list[DataFrame],
                  cutoff_ms: int | None, now: datetime) -> DataFrame:
    """All figures of a monitoring run in one aggregation over the tagged
    rows of every layer: no joins between one-row results."""
    rows = tagged("bronze", bronze)
    for df in silver:
        rows = rows.unionByName(tagged("silver", df))
    for df in source:
        rows = rows.unionByName(tagged("source", df))
    is_bronze = F.col("tag") == "bronze"
    newest = F.max(F.when(is_bronze, F.col("ts_ms")))
    age_ms = F.lit(epoch_seconds(now) * 1000) - newest
    return rows.agg(
        *event_counts(cutoff_ms, is_bronze),
        F.count_if(is_bronze).alias("bronze_row_count"),
        F.count_if(F.col("tag") == "silver").alias("silver_row_count"),
        F.count_if(F.col("tag") == "source").alias("source_row_count"),
        newest.alias("newest_ts_ms"),
        (age_ms / F.lit(1000.0)).cast("double").alias("processing_lag_seconds"),
    ).withColumn("bronze_silver_delta", F.col("bronze_row_count") - F.col("silver_row_count")) \
     .withColumn("silver_pg_delta", F.col("silver_row_count") - F.col("source_row_count")) \
     .withColumn("run_timestamp", F.lit(now).cast("timestamp"))


def processing_lag(bronze: DataFrame, now: datetime) -> DataFrame:
    """One row: newest ``ts_ms`` and its age in seconds at ``now``.

    The age of the newest event grows while the source is idle; with no
    event both are NULL.
    """
    newest = F.max("ts_ms")
    # Whole-second clock minus milliseconds, divided once, so the result is
    # the correctly rounded decimal difference.
    age_ms = F.lit(epoch_seconds(now) * 1000) - newest
    return bronze.agg(newest.alias("newest_ts_ms"), (age_ms / F.lit(1000.0)).cast("double")
                      .alias("processing_lag_seconds"))
