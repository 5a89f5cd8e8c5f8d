"""Figures of past monitoring runs, recomputed from the change log.

A record counts in every run from the first one after its arrival to the last
one whose predecessor ran before the change.  It therefore adds to the first
and subtracts after the last, and running sums over the runs give all figures:
no record is joined with more than the runs at its two ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.health import CUSTOMER_TOPIC, OPS
from tidemark.operators.merge import is_delete
from tidemark.operators.sequence import ordered_sequence


def _runs_before(rows: DataFrame, column: str, runs: DataFrame, run_column: str, name: str) -> DataFrame:
    """Adds ``name``: how many runs have a ``run_column`` below ``column``."""
    marks = runs.select(F.col(run_column).alias(column), F.col("run").alias("_run"), F.lit(1).alias("_mark"))
    both = rows.withColumn("_mark", F.lit(0)).unionByName(marks, allowMissingColumns=True).withColumn("_all", F.lit(0))
    # A run comes after the records of its own time.
    placed = ordered_sequence(both, ["_all"], [column, "_mark"], prior_max=["_run"])
    return placed.where("_mark = 0").withColumn(name, F.coalesce("prior_max__run", F.lit(0))).select(*rows.columns, name)


def live_row_changes(changes: DataFrame) -> DataFrame:
    """``arrived, live``: +1 where an arriving change creates a mirrored row and
    -1 where it removes one; the newest change of an id decides."""
    rank = F.struct("ts_ms", "lsn", "offset", "partition", (~is_delete()).cast("int").alias("live"))
    seq = ordered_sequence(changes.select("topic", "id", "timestamp", "offset", "partition", rank.alias("rank")),
                           ["topic", "id"], ["timestamp", "offset", "partition"], prior_max=["rank"])
    before = F.col("prior_max_rank")
    now = F.when(before.isNull() | (before < F.col("rank")), F.col("rank")["live"]).otherwise(before["live"])
    return seq.select(F.unix_micros("timestamp").alias("arrived"), (now - F.coalesce(before["live"], F.lit(0))).alias("live")).where("live <> 0")


def rebuild_runs(run_times: DataFrame, bronze: DataFrame, changes: DataFrame) -> DataFrame:
    """Figures of each distinct ``run_timestamp`` of ``run_times``.

    ``bronze`` holds one row per log record, ``changes`` the applicable ones.
    The running sums are over one row per run."""
    in_order = Window.orderBy("run_timestamp")
    runs = (run_times.where("run_timestamp IS NOT NULL").select("run_timestamp").distinct().withColumn("run", F.row_number().over(in_order))
            .withColumn("at", F.unix_micros("run_timestamp")).withColumn("cutoff", F.unix_seconds("run_timestamp") * 1000))
    records = bronze.select(F.unix_micros("kafka_timestamp").alias("arrived"), "ts_ms", "kafka_topic", "op", F.lit(0).alias("live"), F.lit(1).alias("held"))
    arrivals = records.unionByName(live_row_changes(changes).withColumn("held", F.lit(0)), allowMissingColumns=True)
    placed = _runs_before(_runs_before(arrivals, "arrived", runs, "at", "first"), "ts_ms", runs, "cutoff", "last")
    first, after = F.col("first") + 1, F.col("last") + 2
    # A change from before the run that precedes its arrival counts in no run.
    entry = lambda run, sign, held: F.struct(run.alias("run"), F.lit(sign).alias("sign"), held.alias("once"))
    ends = F.when((F.col("held") == 1) & (first < after), F.array(entry(first, 1, F.lit(True)), entry(after, -1, F.lit(False)))) \
        .otherwise(F.array(entry(first, 0, F.lit(True))))
    steps = placed.withColumn("end", F.explode(ends)).select("*", "end.*")
    customers = F.col("kafka_topic") == CUSTOMER_TOPIC
    counts = {f"events_{o}": F.col("op") == o for o in OPS} | {
        n: customers & (F.col("op") == o) for n, o in (("new_customers", "c"), ("updated_customers", "u"), ("deleted_customers", "d"))}
    sums = {n: F.sum(F.when(c, F.col("sign"))) for n, c in counts.items()} | {
        "bronze_row_count": F.sum(F.when(F.col("once"), F.col("held"))), "silver_row_count": F.sum(F.when(F.col("once"), F.col("live")))}
    per_run = steps.groupBy("run").agg(*[c.alias(n) for n, c in sums.items()], F.max(F.when(F.col("once"), F.col("ts_ms"))).alias("newest"))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    out = runs.join(per_run, "run", "left").select(
        "run_timestamp", "cutoff", *[F.coalesce(F.sum(n).over(so_far), F.lit(0)).cast("bigint").alias(n) for n in sums], F.max("newest").over(so_far).alias("newest"))
    return out.select(
        "run_timestamp", *[f"events_{o}" for o in OPS], "bronze_row_count", "silver_row_count",
        (F.col("bronze_row_count") - F.col("silver_row_count")).alias("bronze_silver_delta"),
        "new_customers", "updated_customers", "deleted_customers",
        ((F.col("cutoff") - F.col("newest")) / F.lit(1000.0)).alias("processing_lag_seconds"))
