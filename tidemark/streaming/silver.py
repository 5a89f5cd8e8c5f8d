"""Streaming refinement: trip bronze as a stream, merged into silver.

Every micro-batch of bronze rows is typed, cleaned, deduplicated per trip
key (lowest partition, then highest offset), enriched with zone names and
merged into day-partitioned silver; a later micro-batch replaces an earlier
row of the same key.  Progress is stored after the silver write.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.envelope import applicable_changes, parse_change_envelope
from tidemark.operators.evolution import MirrorSpec
from tidemark.operators.log import load_marks, max_offset_per_partition, merge_marks
from tidemark.operators.merge import latest_changes
from tidemark.operators.trips import refine_trips, trip_bronze
from tidemark.sources.lakehouse import Lakehouse
from tidemark.streaming.runner import DRAIN_LIMIT_SECONDS, drain


def silver_writer(lake: Lakehouse, zones: DataFrame, topic: str, consumer: str):
    """The ``foreachBatch`` function merging one bronze micro-batch."""
    from tidemark.plans.trips import merge_trip_silver

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        merge_trip_silver(lake, refine_trips(batch, zones))
        # Read again, from the coordinate columns only.
        seen = max_offset_per_partition(batch.withColumn("_topic", F.lit(topic)),
                                        "_topic", "kafka_partition", "kafka_offset")
        clock = datetime.now(timezone.utc).replace(tzinfo=None)
        lake.commit_progress(consumer, merge_marks(lake.progress(consumer), seen), None, clock)

    return write


def trip_layers_writer(lake: Lakehouse, zones: DataFrame):
    """The ``foreachBatch`` function that merges one micro-batch of the trip log
    into silver and recomputes gold for the pickup days it touched.  A batch
    that is replayed after a failure touches the same days again."""
    from tidemark.plans.trips import merge_trip_silver, read_trip_silver, write_gold

    def write(batch: DataFrame, batch_id: int) -> None:
        clock = datetime.now(timezone.utc).replace(tzinfo=None)
        days = merge_trip_silver(lake, refine_trips(trip_bronze(batch, F.lit(clock)), zones))
        if days:
            write_gold(lake, read_trip_silver(lake), days)

    return write


def mirror_writer(lake: Lakehouse, spec: MirrorSpec, table: str, consumer: str):
    """The ``foreachBatch`` function that keeps the newest change of every id.

    Deletes are kept as well, so a change that arrives after a newer one of its
    id neither replaces nor revives the row, in whichever batch it comes.  Each
    state is a new generation, current once it is committed with its progress."""
    def write(batch: DataFrame, batch_id: int) -> None:
        records = batch.where(F.col("topic") == spec.topic)
        seen = load_marks(max_offset_per_partition(records))
        if not seen:
            return
        clock = datetime.now(timezone.utc).replace(tzinfo=None)
        changes = applicable_changes(parse_change_envelope(records, F.lit(clock)), spec.topic)
        stored = lake.current_generation(table, consumer)
        newest = latest_changes(changes if stored is None else stored.select(*changes.columns).unionByName(changes))
        marks = {(t, p): m for t, p, m in lake.progress_state(consumer)[0]}
        marks |= {(t, p): max(m, marks.get((t, p), m)) for t, p, m in seen}
        lake.commit_marks(consumer, marks, lake.write_generation(table, newest), clock)

    return write


def run_silver_stream(lake: Lakehouse, bronze_stream: DataFrame, zones: DataFrame, topic: str,
                      consumer: str, checkpoint: str, timeout_seconds: float = DRAIN_LIMIT_SECONDS) -> None:
    """Drain the bronze stream into silver and stop."""
    query = (bronze_stream.writeStream.foreachBatch(silver_writer(lake, zones, topic, consumer))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    drain(query, timeout_seconds)
