"""Repairs of the lakehouse: bronze gaps, drifted mirrors and restated gold."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.dimension import zone_lookup
from tidemark.operators.envelope import BRONZE_COLUMNS, change_bronze, parse_change_envelope
from tidemark.operators.evolution import MIRRORS, MirrorSpec
from tidemark.operators.gaps import COORDINATES, compare_offsets, missing_ranges
from tidemark.operators.reconcile import differing_rows
from tidemark.operators.trips import TRIP_KEY, refine_trips, trip_bronze
from tidemark.plans.cdc import ARCHIVE_TABLE, BRONZE_SCHEMA, BRONZE_TABLE, SNAPSHOT_TS_MS, MirrorRefresh, ingest_changes, read_bronze, read_mirror, utc_now
from tidemark.plans.health import COMPARED
from tidemark.plans.trips import _seeded_lake, merge_trip_silver, read_gold, read_trip_silver, write_gold
from tidemark.settings import materialize, new_run_folder
from tidemark.sources.inputs import InputTables
from tidemark.sources.lakehouse import Lakehouse


def repair_bronze_gaps(lake: Lakehouse, log: DataFrame, clock: datetime) -> DataFrame:
    """Append the records of ``log`` that change bronze is missing, wherever its
    progress stands, and return their ranges.

    Only records with a value count.  A rerun after a crash finds what is still
    missing.
    """
    valued = log.where("value IS NOT NULL")
    # Archived records are no gap.
    archive = lake.read(lake.current_name(ARCHIVE_TABLE), BRONZE_SCHEMA)
    stored = (read_bronze(lake) if archive is None else read_bronze(lake).unionByName(archive)).select(F.col("kafka_topic").alias("topic"), F.col("kafka_partition").alias("partition"), F.col("kafka_offset").alias("offset"))
    compared = materialize(compare_offsets(valued.select(*COORDINATES), stored), "offsets")
    ranges = materialize(missing_ranges(compared), "ranges")
    missing = valued.join(compared.where("missing").select(*COORDINATES), COORDINATES, "left_semi")
    lake.append(lake.current_name(BRONZE_TABLE), change_bronze(missing, F.lit(clock)).select(*BRONZE_COLUMNS))
    return ranges


def corrective_changes(mirror: DataFrame, source: DataFrame, spec: MirrorSpec, compared: list[str], ts_ms: int) -> DataFrame:
    """``id, op, value``: a change message for every row of ``mirror`` that
    differs from ``source``, which makes it equal when merged."""
    rows = differing_rows(mirror, source, spec, compared)
    typed = [F.unix_micros(F.col(c).cast("timestamp")).alias(c) if isinstance(source.schema[c].dataType, (T.TimestampType, T.TimestampNTZType)) else F.col(c) for c in source.columns]
    images = source.select(F.col("id").alias("_id"), F.to_json(F.struct(*typed), {"ignoreNullFields": "false"}).alias("image"))
    op = F.when(F.col("status") == "missing", "c").when(F.col("status") == "differs", "u").otherwise("d")
    gone = F.concat(F.lit('{"id":'), F.col("id").cast("string"), F.lit("}"))
    extra = F.col("status") == "extra"
    value = F.concat(F.lit('{"payload":{"op":"'), op, F.lit(f'","ts_ms":{ts_ms},"before":'), F.when(extra, gone).otherwise("null"),
                     F.lit(',"after":'), F.when(extra, "null").otherwise(F.col("image")), F.lit("}}"))
    return rows.join(images, rows["id"] == images["_id"], "left").select("id", op.alias("op"), value.alias("value"))


def repair_mirror(lake: Lakehouse, spec: MirrorSpec, source: DataFrame, compared: list[str], clock: datetime, ts_ms: int = SNAPSHOT_TS_MS) -> DataFrame:
    """Merge corrective changes into a stored mirror until it equals ``source``,
    and return them.  The mirror's progress in the log stays where it is."""
    changes = materialize(corrective_changes(read_mirror(lake, spec), source, spec, compared, ts_ms), "corrections")
    # Each id has one record, so its place in a log decides nothing.
    records = changes.select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), F.lit(spec.topic).alias("topic"), F.lit(0).alias("partition"),
                             F.col("id").alias("offset"), F.lit(clock).cast("timestamp").alias("timestamp"), F.lit(0).alias("timestampType"))
    refresh = MirrorRefresh(lake, spec, clock, batch=parse_change_envelope(records, F.lit(clock)))
    if refresh.write_state():
        refresh.seen = []
        refresh.commit()
    return changes


def mirror_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Repair both mirrors with change records for exactly the rows that differ
    from their source tables."""
    inputs, lake, clock = InputTables(spark, folder), Lakehouse(spark, new_run_folder(spark, "mirror-repair")), utc_now()
    ingest_changes(lake, inputs.change_messages, [m.topic for m in MIRRORS], clock)
    parts = []
    for spec in MIRRORS:
        MirrorRefresh(lake, spec, clock).run()
        changes = repair_mirror(lake, spec, inputs.read(f"src_{spec.name}"), COMPARED[spec.name], clock)
        parts.append(changes.select(F.lit(spec.name).alias("source_table"), "id", "op", "value"))
    return parts[0].unionByName(parts[1])


def restate_gold(lake: Lakehouse, rows: DataFrame) -> DataFrame:
    """Merge refined trips into silver, bring stored gold up to date and return
    the published figures that this restates, before and after.

    One row per published group that ``rows`` touch, with how many of them are
    new trips and how many replace one."""
    batch = materialize(rows, "late-trips")
    days = [r[0] for r in batch.select(F.to_date("pickup_datetime")).distinct().collect()]
    held = read_trip_silver(lake).where(F.to_date("pickup_datetime").isin(days)).select(*TRIP_KEY).withColumn("_held", F.lit(True))
    matched = batch.join(held, [batch[k].eqNullSafe(held[k]) for k in TRIP_KEY], "left")
    touched = materialize(matched.groupBy(F.date_trunc("hour", batch["pickup_datetime"]).alias("pickup_hour"), "pickup_zone").agg(
        F.count_if(F.col("_held").isNull()).alias("late_trips"), F.count("_held").alias("corrected_trips")), "restated")
    # Each state of a day has its own folder, so the published figures can still be read afterwards.
    published = read_gold(lake, days).select("pickup_hour", F.col("pickup_zone").alias("_zone"), F.col("trip_count").alias("old_trip_count"), F.col("total_revenue").alias("old_total_revenue"))
    merge_trip_silver(lake, batch)
    current = write_gold(lake, read_trip_silver(lake), days) if days else read_gold(lake)
    current = current.select(F.col("pickup_hour").alias("_hour"), F.col("pickup_zone").alias("_now"), "trip_count", "total_revenue")
    joined = touched.join(published, (touched["pickup_hour"] == published["pickup_hour"]) & F.col("pickup_zone").eqNullSafe(F.col("_zone"))) \
        .join(current, (touched["pickup_hour"] == F.col("_hour")) & F.col("pickup_zone").eqNullSafe(F.col("_now")))
    return joined.select(touched["pickup_hour"], "pickup_zone", "old_trip_count", "trip_count", "late_trips", "corrected_trips", "old_total_revenue", "total_revenue")


def gold_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Published hourly gold that the trips above the stored marks change."""
    inputs, lake, clock, _, second = _seeded_lake(spark, folder, "gold-restatements")
    write_gold(lake, read_trip_silver(lake))
    return restate_gold(lake, refine_trips(trip_bronze(second, F.lit(clock)), zone_lookup(inputs.zones)))
