"""One full cycle of the lakehouse on one store, stage after stage.

The stages communicate only through stored tables, so a cycle can stop at
any stage and the next cycle resumes from what was committed:

1. change bronze: bounded read of both change topics, new coordinates only;
2. customer and driver mirrors: incremental merges from bronze, progress
   after each state;
3. trip bronze: checkpointed available-now stream of the trip log;
4. trip silver: the trip bronze rows beyond the stored progress, merged by
   trip key into day partitions;
5. gold: the pickup days touched in step 4 recomputed from silver;
6. health: one monitoring run appended to the history, alerts rebuilt;
7. gate: the verdict on drift between the mirrors and the source.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import health as H
from tidemark.operators.dimension import zone_lookup
from tidemark.operators.evolution import CUSTOMERS, DRIVERS, MIRRORS
from tidemark.operators.log import load_marks, max_offset_per_partition
from tidemark.operators.trips import refine_trips
from tidemark.plans import cdc, trips
from tidemark.plans.health import gate, record_run
from tidemark.settings import new_run_folder
from tidemark.sources.inputs import InputTables
from tidemark.sources.lakehouse import Lakehouse
from tidemark.sources.logs import log_range, stream_log, table_files
from tidemark.streaming.bronze import run_once


CHANGE_CONSUMER = "bronze_changes"


def run_cycle(lake: Lakehouse, inputs: InputTables, clock: datetime, changes: DataFrame | None = None,
              trip_stream: DataFrame | None = None, fail_on_drift: bool = True) -> DataFrame:
    """Run every stage once on ``lake``; returns the health row with the
    gate's verdict (``passed``).

    ``changes`` and ``trip_stream`` are the change log and a stream of the trip
    log, for example from Kafka; by default both come from ``inputs``.  With
    ``fail_on_drift`` the run fails, after its health row is saved, when a
    mirror drifted from its source.
    """
    spark = lake.spark
    # 1-2: change bronze and both mirrors.
    log = inputs.change_messages if changes is None else changes
    log = log_range(log, marks=lake.progress(CHANGE_CONSUMER))
    appended = {k: hi for k, (_, hi) in cdc.offset_bounds(log).items()}
    cdc.ingest_changes(lake, log, [m.topic for m in MIRRORS], clock)
    if appended:
        lake.commit_marks(CHANGE_CONSUMER, appended, None, clock)
    mirrors = {spec.name: cdc.MirrorRefresh(lake, spec, clock).run() for spec in MIRRORS}
    # 3: trip bronze as a resumable stream.
    if trip_stream is None:
        trip_stream = stream_log(spark, table_files(inputs.folder, "trip_messages"))
    bronze = run_once(lake, trip_stream, "bronze/trips", "trips", lake.path("_checkpoints/bronze_trips"))
    # 4-5: trip silver from the bronze rows beyond its progress, then gold.
    fresh = lake.new_since(bronze.withColumn("_topic", F.lit(trips.TRIP_TOPIC)), trips.SILVER_CONSUMER,
                           "_topic", "kafka_partition", "kafka_offset")
    days = trips.merge_trip_silver(lake, refine_trips(fresh.drop("_topic"), zone_lookup(inputs.zones)))
    if days:
        trips.write_gold(lake, trips.read_trip_silver(lake), days)
    # Progress comes last and covers rejected records too: after a crash the same records are merged again.
    seen = load_marks(max_offset_per_partition(fresh, "_topic", "kafka_partition", "kafka_offset"))
    if seen:
        lake.commit_marks(trips.SILVER_CONSUMER, {(t, p): m for t, p, m in seen}, None, clock)
    # 6: monitoring over the stored layers.
    history = lake.read("health/history") if lake.exists("health/history") else inputs.health_runs
    stored = cdc.read_bronze(lake)
    row = H.layer_figures(
        stored, [mirrors[CUSTOMERS.name].select("id"), mirrors[DRIVERS.name].select("id")],
        [inputs.src_customers.select("id"), inputs.src_drivers.select("id")],
        H.last_run_cutoff(history), clock)
    row = row.select(*[F.col(c).cast("double" if c == "processing_lag_seconds" else
                                     ("timestamp" if c == "run_timestamp" else "bigint")).alias(c)
                       for c in H.HEALTH_COLUMNS])
    record_run(lake, inputs.health_runs, row)
    # 7: the verdict, after the health row is saved.
    saved = lake.read("health/history").where(F.col("run_timestamp") == F.lit(clock).cast("timestamp"))
    verdict = saved.withColumn("passed", F.col("silver_pg_delta") == 0)
    if fail_on_drift:
        gate(verdict)
    return verdict


def lakehouse_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Two full cycles on a new store: the first builds every layer, the
    second finds nothing new and leaves the layers unchanged.  Returns the
    health rows of both cycles."""
    inputs = InputTables(spark, folder)
    lake = Lakehouse(spark, new_run_folder(spark, "lakehouse-cycle"))
    first = run_cycle(lake, inputs, cdc.utc_now(), fail_on_drift=False)
    first_rows = first.collect()
    second = run_cycle(lake, inputs, cdc.utc_now(), fail_on_drift=False)
    return spark.createDataFrame(first_rows, first.schema).unionByName(second)

