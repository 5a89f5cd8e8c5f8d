"""Monitoring jobs over the change mirror and the stored run history."""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import health as H
from tidemark.operators.envelope import applicable_changes, parse_change_envelope
from tidemark.operators.evolution import CUSTOMERS, DRIVERS
from tidemark.operators.mirror import mirror_state
from tidemark.operators.rebuild import rebuild_runs
from tidemark.operators.reconcile import reconcile_rows
from tidemark.settings import materialize, new_run_folder
from tidemark.sources.inputs import InputTables
from tidemark.sources.lakehouse import Lakehouse

# Clock of the monitoring run, as a parameter so results are repeatable.
RUN_CLOCK = datetime(2026, 3, 30, 0, 0, 0)


# Columns that a mirror must share with its source table.
COMPARED = {
    "customers": ["name", "email", "country", "phone", "created_at"],
    "drivers": ["name", "license_number", "city", "active", "phone", "rating", "created_at"],
}


class MirrorFigures:
    """Layers of the change mirror computed from one input folder."""

    def __init__(self, inputs: InputTables):
        self.inputs = inputs
        parsed = parse_change_envelope(inputs.change_messages, F.current_timestamp(), exact_images=False)
        # One narrow row per log coordinate: what counts use.  The mirrors
        # keep the latest record per key, where repeats do not matter.
        self.bronze = parsed.select("kafka_topic", "kafka_partition", "kafka_offset", "op", "ts_ms") \
            .dropDuplicates(["kafka_topic", "kafka_partition", "kafka_offset"])
        self._parsed = parsed

    @cached_property
    def customers(self) -> DataFrame:
        return mirror_state(self._parsed, CUSTOMERS)

    @cached_property
    def drivers(self) -> DataFrame:
        return mirror_state(self._parsed, DRIVERS)

    def figures(self, cutoff_ms: int | None, now: datetime) -> DataFrame:
        return H.layer_figures(self.bronze, [self.customers.select("id"), self.drivers.select("id")],
                               [self.inputs.src_customers.select("id"), self.inputs.src_drivers.select("id")],
                               cutoff_ms, now)


def health_row(figures: MirrorFigures, history: DataFrame | None, now: datetime) -> DataFrame:
    """The one-row result of a monitoring run at ``now``."""
    row = figures.figures(H.last_run_cutoff(history), now)
    return row.select(*[F.col(c).cast("double" if c == "processing_lag_seconds" else
                                     ("timestamp" if c == "run_timestamp" else "bigint")).alias(c)
                        for c in H.HEALTH_COLUMNS])


def record_run(lake: Lakehouse, history: DataFrame, row: DataFrame) -> DataFrame:
    """Append the run to the stored history, rebuild the alerts table and
    return the stored row."""
    row = materialize(row, "health-run")
    if not lake.exists("health/history"):
        lake.append("health/history", history.select(*H.HEALTH_COLUMNS))
    lake.append("health/history", row)
    lake.replace("health/alerts", H.with_alerts(lake.read("health/history")))
    return row


def health_run(spark: SparkSession, folder: str, now: datetime = RUN_CLOCK) -> DataFrame:
    """One monitoring run: stored in the history, alerts rebuilt."""
    inputs = InputTables(spark, folder)
    lake = Lakehouse(spark, new_run_folder(spark, "health-run"))
    row = health_row(MirrorFigures(inputs), inputs.health_runs, now)
    return record_run(lake, inputs.health_runs, row)


class MirrorDriftError(RuntimeError):
    """Raised by :func:`gate` when the mirror drifted from the source."""


def validate_mirror(spark: SparkSession, folder: str, now: datetime = RUN_CLOCK) -> DataFrame:
    """Outcome of a monitoring run: saved first, then checked for drift."""
    inputs = InputTables(spark, folder)
    lake = Lakehouse(spark, new_run_folder(spark, "validate"))
    row = health_row(MirrorFigures(inputs), inputs.health_runs, now)
    return record_run(lake, inputs.health_runs, row).select("run_timestamp", "silver_pg_delta", (F.col("silver_pg_delta") == 0).alias("passed"))


def gate(verdict: DataFrame) -> None:
    """Fail (raise) when the verdict did not pass; trips are not checked."""
    row = verdict.first()
    if row is None or not row["passed"]:
        raise MirrorDriftError(f"mirror drift: {None if row is None else row['silver_pg_delta']}")


def health_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored run with its alerts; the alerts table is replaced."""
    inputs = InputTables(spark, folder)
    lake = Lakehouse(spark, new_run_folder(spark, "health-alerts"))
    lake.replace("health/alerts", H.with_alerts(inputs.health_runs))
    return lake.read("health/alerts")


def active_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Runs with at least one alert, newest first."""
    return H.active_alerts(InputTables(spark, folder).health_runs)


def drift_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs whose silver count differed from the source, newest first."""
    return H.drift_runs(InputTables(spark, folder).health_runs)


def avg_lag_last_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Mean lag of the ten newest runs."""
    return H.avg_lag_last_runs(InputTables(spark, folder).health_runs)


def health_history(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The newest runs with all their figures, newest first."""
    return H.newest_runs(InputTables(spark, folder).health_runs, n).select(*H.HEALTH_COLUMNS)


def alert_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive alerting runs grouped into episodes per alert kind."""
    return H.alert_episodes(InputTables(spark, folder).health_runs)


def daily_health_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: runs, lag figures and alert counts."""
    return H.daily_health_summary(InputTables(spark, folder).health_runs)


def events_since_last_run(spark: SparkSession, folder: str) -> DataFrame:
    """Op counts of change events after the latest stored run."""
    inputs = InputTables(spark, folder)
    bronze = parse_change_envelope(inputs.change_messages, F.current_timestamp(), exact_images=False) \
        .select("kafka_topic", "kafka_partition", "kafka_offset", "op", "ts_ms") \
        .dropDuplicates(["kafka_topic", "kafka_partition", "kafka_offset"])
    return H.events_since(bronze, H.last_run_cutoff(inputs.health_runs))


def processing_lag(spark: SparkSession, folder: str, now: datetime = RUN_CLOCK) -> DataFrame:
    """Age of the newest change event at ``now``."""
    inputs = InputTables(spark, folder)
    return H.processing_lag(parse_change_envelope(inputs.change_messages, F.current_timestamp(), exact_images=False), now)


def layer_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze, silver and source counts and their differences."""
    f = MirrorFigures(InputTables(spark, folder))
    return f.figures(None, RUN_CLOCK).select("bronze_row_count", "silver_row_count", "source_row_count",
                                              "bronze_silver_delta", "silver_pg_delta")


def source_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each source table."""
    inputs = InputTables(spark, folder)
    rows = (inputs.src_customers.select(F.lit("customers").alias("t"))
            .unionByName(inputs.src_drivers.select(F.lit("drivers").alias("t"))))
    return rows.agg(F.count_if(F.col("t") == "customers").alias("customers"),
                    F.count_if(F.col("t") == "drivers").alias("drivers"))


def drift_by_table(spark: SparkSession, folder: str) -> DataFrame:
    """Silver against source counts per mirrored table."""
    f = MirrorFigures(InputTables(spark, folder))
    sides = (("customers", "silver", f.customers), ("drivers", "silver", f.drivers),
             ("customers", "source", f.inputs.src_customers), ("drivers", "source", f.inputs.src_drivers))
    rows = None
    for table, side, df in sides:
        part = df.select(F.lit(table).alias("source_table"), F.lit(side).alias("side"))
        rows = part if rows is None else rows.unionByName(part)
    # Both tables appear even when one side has no rows at all.
    tables = spark.createDataFrame([("customers", None), ("drivers", None)], "source_table string, side string")
    counts = rows.unionByName(tables).groupBy("source_table").agg(
        F.count_if(F.col("side") == "silver").alias("silver_rows"),
        F.count_if(F.col("side") == "source").alias("source_rows"))
    delta = F.col("silver_rows") - F.col("source_rows")
    return counts.select("source_table", "silver_rows", "source_rows", delta.alias("delta"),
                         (delta == 0).alias("in_sync"))


def reconcile_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Row-level comparison of the customer mirror with the source table."""
    f = MirrorFigures(InputTables(spark, folder))
    return reconcile_rows(f.customers, f.inputs.src_customers, CUSTOMERS, COMPARED["customers"])


def reconcile_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Row-level comparison of the driver mirror with the source table."""
    f = MirrorFigures(InputTables(spark, folder))
    return reconcile_rows(f.drivers, f.inputs.src_drivers, DRIVERS, COMPARED["drivers"])


def health_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Monitoring history recomputed from the change log, one row per run."""
    inputs = InputTables(spark, folder)
    parsed = parse_change_envelope(inputs.change_messages, F.current_timestamp(), exact_images=False)
    coordinates = ["kafka_topic", "kafka_partition", "kafka_offset"]
    bronze = parsed.select(*coordinates, "kafka_timestamp", "op", "ts_ms").dropDuplicates(coordinates)
    return rebuild_runs(inputs.health_runs, bronze, applicable_changes(parsed, distinct=True))
