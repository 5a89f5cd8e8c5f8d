"""Trip jobs: refined silver, hourly gold, quality and demand reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.dimension import zone_lookup
from tidemark.operators.log import distinct_coordinates, load_marks, above_marks, max_offset_per_partition, merge_marks
from tidemark.operators.merge import apply_keyed
from tidemark.operators.trips import (
    BRONZE_SCHEMA,
    SILVER_COLUMNS,
    TRIP_KEY,
    clean_trips,
    hourly_zone_stats,
    parse_trip_messages,
    refine_trips,
    reject_reason,
    trip_bronze,
    type_trips,
)
from tidemark.plans.cdc import utc_now
from tidemark.settings import materialize, new_run_folder
from tidemark.sources.inputs import InputTables
from tidemark.sources.lakehouse import Lakehouse
from tidemark.sources.logs import log_range

TRIP_TOPIC = "trips.yellow"
SILVER_TABLE = "silver/trips"
GOLD_TABLE = "gold/trips_hourly"
SILVER_CONSUMER = "silver_trips"

SILVER_SCHEMA = (
    "vendor_id int, pickup_datetime timestamp, dropoff_datetime timestamp, passenger_count int, "
    "trip_distance double, ratecode_id int, store_and_fwd_flag string, pu_location_id int, "
    "do_location_id int, payment_type int, fare_amount double, extra double, mta_tax double, "
    "tip_amount double, tolls_amount double, total_amount double, congestion_surcharge double, "
    "airport_fee double, cbd_congestion_fee double, pickup_zone string, dropoff_zone string, "
    "kafka_partition int, kafka_offset bigint"
)


TRIP_COORDINATES = ["kafka_partition", "kafka_offset"]


def _bronze(log: DataFrame) -> DataFrame:
    """Parsed trip records, repeated deliveries included.  Deduplication per
    trip key absorbs the repeats (they are identical copies); counting jobs
    drop them after narrowing the rows."""
    return trip_bronze(log, F.current_timestamp())


def refined(inputs: InputTables, log: DataFrame | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Refined trips of a log (the whole trip log by default)."""
    log = inputs.trip_messages if log is None else log
    return refine_trips(_bronze(log), zone_lookup(inputs.zones), keep)


# ---------------------------------------------------------------------------
# Stored pipeline: silver merge by trip key, gold by pickup day
# ---------------------------------------------------------------------------

def merge_trip_silver(lake: Lakehouse, rows: DataFrame) -> list:
    """Merge refined rows into day-partitioned silver on the null-safe trip
    key; only the pickup days present in ``rows`` are rewritten.

    Each rewritten day becomes current at once with the others, so a crash
    leaves silver as it was.  Returns the days.
    """
    # Staged once on shared storage: the day list and the merge read it.
    staged = materialize(rows.withColumn("pickup_date", F.to_date("pickup_datetime")), "trip-batch")
    days = [r[0] for r in staged.select("pickup_date").distinct().collect()]
    if not days:
        return days
    merged = apply_keyed(lake.read_days(SILVER_TABLE, "pickup_date", days), staged.select(*TRIP_KEY), staged, TRIP_KEY)
    # Clustered by pickup time: days land in few files, and a busy day is
    # still split over several tasks.
    lake.replace_days(SILVER_TABLE, merged.select(*SILVER_COLUMNS, "pickup_date").repartitionByRange("pickup_date", "pickup_datetime"), "pickup_date")
    return days


def read_trip_silver(lake: Lakehouse) -> DataFrame:
    silver = lake.read_days(SILVER_TABLE, "pickup_date")
    if silver is None:
        return lake.spark.createDataFrame([], SILVER_SCHEMA)
    for name, kind in (("kafka_partition", "int"), ("kafka_offset", "bigint")):
        if name not in silver.columns:
            silver = silver.withColumn(name, F.lit(None).cast(kind))
    return silver.select(*SILVER_COLUMNS)


def refresh_trip_silver(lake: Lakehouse, inputs: InputTables, batch: DataFrame, clock: datetime,
                        marks: DataFrame | None = None) -> list:
    """One incremental silver pass over a batch of log records.

    Silver is written before progress; progress advances over every record
    of the batch, rejected ones included, even if none is kept.
    """
    rows = refined(inputs, batch)
    days = merge_trip_silver(lake, rows)
    seen = max_offset_per_partition(batch)
    lake.commit_progress(SILVER_CONSUMER, merge_marks(marks if marks is not None else lake.progress(SILVER_CONSUMER), seen),
                         None, clock)
    return days


def write_gold(lake: Lakehouse, silver: DataFrame, days: list | None = None) -> DataFrame:
    """Recompute gold for ``days`` (all days when None) and replace only
    those day partitions."""
    if days is not None:
        silver = silver.where(F.to_date("pickup_datetime").isin(days))
    # A day of gold is at most 24 hours x zones rows: one task per day.
    gold = hourly_zone_stats(silver).withColumn("pickup_date", F.to_date("pickup_hour")).repartition("pickup_date")
    lake.replace_days(GOLD_TABLE, gold, "pickup_date")
    return read_gold(lake, days)


GOLD_SCHEMA = ("pickup_hour timestamp, pickup_zone string, trip_count bigint, avg_fare double, avg_distance double, "
               "total_revenue double")


def read_gold(lake: Lakehouse, days: list | None = None) -> DataFrame:
    """Stored gold rows of ``days``, or all; none before the first trip."""
    gold = lake.read_days(GOLD_TABLE, "pickup_date", days)
    return lake.spark.createDataFrame([], GOLD_SCHEMA) if gold is None else gold.drop("pickup_date")


def _seeded_lake(spark: SparkSession, folder: str, label: str):
    """Lake whose trip silver holds the records at or below the stored marks."""
    inputs = InputTables(spark, folder)
    lake = Lakehouse(spark, new_run_folder(spark, label))
    clock = utc_now()
    log = inputs.trip_messages.where(F.col("topic") == TRIP_TOPIC)
    marks = inputs.offset_marks.where(F.col("topic") == TRIP_TOPIC).select("topic", "partition", "max_offset")
    collected = load_marks(marks)
    first = log.where(~above_marks(collected))
    merge_trip_silver(lake, refined(inputs, first))
    lake.commit_progress(SILVER_CONSUMER, marks, None, clock)
    second = log_range(log, TRIP_TOPIC, lake.progress(SILVER_CONSUMER))
    return inputs, lake, clock, first, second


def trips_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Refine the whole trip log into stored silver, one row per trip."""
    inputs = InputTables(spark, folder)
    lake = Lakehouse(spark, new_run_folder(spark, "trips-silver"))
    refresh_trip_silver(lake, inputs, inputs.trip_messages.where(F.col("topic") == TRIP_TOPIC), utc_now())
    return read_trip_silver(lake)


def trips_incremental_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Restart trip silver from stored marks and merge newer records."""
    inputs, lake, clock, _, second = _seeded_lake(spark, folder, "trips-incremental")
    refresh_trip_silver(lake, inputs, second, clock)
    return read_trip_silver(lake)


def trips_gold_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly gold per pickup zone from refined trips, stored by pickup day."""
    inputs = InputTables(spark, folder)
    lake = Lakehouse(spark, new_run_folder(spark, "trips-gold"))
    return write_gold(lake, refined(inputs))


def trips_gold_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute gold only for pickup days touched by newly merged trips."""
    inputs, lake, clock, _, second = _seeded_lake(spark, folder, "trips-gold-refresh")
    write_gold(lake, read_trip_silver(lake))
    days = refresh_trip_silver(lake, inputs, second, clock)
    return write_gold(lake, read_trip_silver(lake), days)


def trip_merge_stats(spark: SparkSession, folder: str) -> DataFrame:
    """What merging the records above the stored marks did to trip silver."""
    inputs = InputTables(spark, folder)
    log = inputs.trip_messages.where(F.col("topic") == TRIP_TOPIC)
    collected = load_marks(inputs.offset_marks.where(F.col("topic") == TRIP_TOPIC))
    beyond = above_marks(collected)
    first_keys = refined(inputs, log.where(~beyond)).select(*TRIP_KEY).withColumn("_present", F.lit(True))
    batch = log.where(beyond)
    typed = type_trips(parse_trip_messages(batch, F.current_timestamp())).dropDuplicates(TRIP_COORDINATES)
    second = refined(inputs, batch)
    cond = [second[k].eqNullSafe(first_keys[k]) for k in TRIP_KEY]
    flagged = second.join(first_keys, cond, "left").select(
        F.lit("kept").alias("_t"), F.lit(None).cast("boolean").alias("_rejected"),
        F.coalesce("_present", F.lit(False)).alias("_present"))
    records = typed.select(F.lit("record").alias("_t"),
                           reject_reason(F.col("_malformed")).isNotNull().alias("_rejected"),
                           F.lit(None).cast("boolean").alias("_present"))
    # One aggregation over both tagged inputs gives the single row.
    rows = records.unionByName(flagged)
    return rows.agg(
        F.count_if(F.col("_t") == "record").alias("batch_records"),
        F.count_if((F.col("_t") == "record") & F.col("_rejected")).alias("rejected"),
        F.count_if((F.col("_t") == "kept") & ~F.col("_present")).alias("inserted"),
        F.count_if((F.col("_t") == "kept") & F.col("_present")).alias("updated"))


BRONZE_TABLE = "bronze/trips"
INGEST_RUNS = "progress/trip_ingest_runs"
INGEST_RUN_SCHEMA = "run int, records_read bigint, appended bigint, skipped bigint"


def ingest_trips(lake: Lakehouse, log: DataFrame, run: int, clock: datetime) -> None:
    """Append the records of ``log`` that trip bronze doesn't hold yet, then
    store the run's counts.  ``clock`` must differ between runs."""
    lake.ensure_table(BRONZE_TABLE, BRONZE_SCHEMA)
    ranges = log.groupBy(F.col("partition").alias("kafka_partition")).agg(
        F.min("offset").alias("_lo"), F.max("offset").alias("_hi"), F.count(F.lit(1)).alias("_n")).collect()
    read = sum(r["_n"] for r in ranges)
    if ranges:
        lake.append_new(BRONZE_TABLE, trip_bronze(distinct_coordinates(log), F.lit(clock)), TRIP_COORDINATES, BRONZE_SCHEMA,
                        bounds=[r.asDict() for r in ranges])
    appended = lake.read(BRONZE_TABLE, BRONZE_SCHEMA).where(F.col("ingested_at") == F.lit(clock)).count()
    lake.append(INGEST_RUNS, lake.spark.createDataFrame([(run, read, appended, read - appended)], INGEST_RUN_SCHEMA).coalesce(1))


def trip_ingest_history(spark: SparkSession, folder: str) -> DataFrame:
    """Records read, appended and skipped by two runs into trip bronze: one up
    to the stored marks, and one that lost its progress and reads everything."""
    inputs = InputTables(spark, folder)
    lake = Lakehouse(spark, new_run_folder(spark, "trip-ingest-history"))
    log = inputs.trip_messages.where(F.col("topic") == TRIP_TOPIC)
    marks = load_marks(inputs.offset_marks.where(F.col("topic") == TRIP_TOPIC))
    for run, part in enumerate((log.where(~above_marks(marks)), log), start=1):
        ingest_trips(lake, part, run, utc_now())
    return lake.read(INGEST_RUNS, INGEST_RUN_SCHEMA)


# ---------------------------------------------------------------------------
# Reports
# ---------------------------------------------------------------------------

def trip_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine trip records dropped by parsing or cleaning."""
    inputs = InputTables(spark, folder)
    lake = Lakehouse(spark, new_run_folder(spark, "trip-rejects"))
    typed = type_trips(parse_trip_messages(inputs.trip_messages, F.current_timestamp(), keep_text=True))
    rejects = (typed.withColumn("reason", reject_reason(F.col("_malformed")))
               .where(F.col("reason").isNotNull())
               .select("kafka_partition", "kafka_offset", "reason", "value_text")
               .dropDuplicates(TRIP_COORDINATES))
    lake.replace("quarantine/trip_rejects", rejects)
    return lake.read("quarantine/trip_rejects")


def trip_quality_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per log day: records, clean rows and rejects by first failed rule."""
    inputs = InputTables(spark, folder)
    typed = type_trips(parse_trip_messages(inputs.trip_messages, F.current_timestamp())) \
        .dropDuplicates(TRIP_COORDINATES)
    reason = reject_reason(F.col("_malformed"))
    rules = ("malformed", "pickup_time", "dropoff_time", "fare", "distance", "passengers")
    return typed.withColumn("_r", reason).groupBy(F.to_date("kafka_timestamp").alias("log_date")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("_r").isNull()).alias("clean"),
        *[F.count_if(F.col("_r") == r).alias(r) for r in rules])


def top_zones_by_revenue(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """The hourly gold rows with the highest revenue."""
    gold = hourly_zone_stats(refined(InputTables(spark, folder)))
    best = gold.orderBy(F.desc("total_revenue"), F.asc("pickup_hour"), F.asc_nulls_last("pickup_zone")).limit(top)
    return best.select("pickup_hour", "pickup_zone", "trip_count",
                       F.round("total_revenue", 2).alias("total_revenue"))


def trip_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, revenue and mean distance per pickup and dropoff zone."""
    return refined(InputTables(spark, folder)).groupBy("pickup_zone", "dropoff_zone").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"),
        F.avg("trip_distance").alias("avg_distance"))


def trip_log_range(spark: SparkSession, folder: str) -> DataFrame:
    """Trip log records after the stored marks, up to the latest offset."""
    inputs = InputTables(spark, folder)
    return log_range(inputs.trip_messages, TRIP_TOPIC, inputs.offset_marks)


def trip_layer_check(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes of the trip layers and whether they agree."""
    inputs = InputTables(spark, folder)
    coords = distinct_coordinates(inputs.trip_messages.select("topic", "partition", "offset"))
    silver = materialize(refined(inputs), "trip-silver")
    gold = hourly_zone_stats(silver)
    rows = (coords.select(F.lit("bronze").alias("_t"), F.lit(0).cast("bigint").alias("_n"))
            .unionByName(silver.select(F.lit("silver").alias("_t"), F.lit(0).cast("bigint").alias("_n")))
            .unionByName(gold.select(F.lit("gold").alias("_t"), F.col("trip_count").alias("_n"))))
    row = rows.agg(F.count_if(F.col("_t") == "bronze").alias("bronze_rows"),
                   F.count_if(F.col("_t") == "silver").alias("silver_rows"),
                   F.count_if(F.col("_t") == "gold").alias("gold_rows"),
                   F.coalesce(F.sum(F.when(F.col("_t") == "gold", F.col("_n"))), F.lit(0)).cast("bigint")
                   .alias("gold_trips"))
    ok = ((F.col("gold_trips") == F.col("silver_rows")) & (F.col("silver_rows") <= F.col("bronze_rows"))
          & (F.col("gold_rows") <= F.col("silver_rows")) & (F.col("bronze_rows") > 0)
          & (F.col("silver_rows") > 0) & (F.col("gold_rows") > 0))
    return row.withColumn("consistent", ok)


def trip_resends(spark: SparkSession, folder: str) -> DataFrame:
    """Trip keys with more than one clean record before deduplication."""
    clean = clean_trips(type_trips(_bronze(InputTables(spark, folder).trip_messages))) \
        .dropDuplicates(TRIP_COORDINATES)
    return (clean.groupBy(*TRIP_KEY).agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("kafka_partition").alias("partitions"),
        F.min("total_amount").alias("min_total"), F.max("total_amount").alias("max_total"))
        .where(F.col("records") > 1))


def unmatched_zone_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Location ids of refined trips without a zone name."""
    silver = refined(InputTables(spark, folder))
    picks = silver.where(F.col("pickup_zone").isNull()).select(
        F.col("pu_location_id").alias("location_id"), F.lit(1).alias("_p"), F.lit(0).alias("_d"))
    drops = silver.where(F.col("dropoff_zone").isNull()).select(
        F.col("do_location_id").alias("location_id"), F.lit(0).alias("_p"), F.lit(1).alias("_d"))
    return picks.unionByName(drops).groupBy("location_id").agg(
        F.sum("_p").cast("bigint").alias("pickups"), F.sum("_d").cast("bigint").alias("dropoffs"))


def late_trips_daily(spark: SparkSession, folder: str, late_after_seconds: int = 3600) -> DataFrame:
    """Per pickup day: refined trips, late arrivals and the longest delay."""
    silver = refined(InputTables(spark, folder), keep=("kafka_timestamp",))
    delay = (F.unix_micros("kafka_timestamp") - F.unix_micros("dropoff_datetime")) / F.lit(1_000_000.0)
    return silver.withColumn("_delay", delay).groupBy(F.to_date("pickup_datetime").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("_delay") > late_after_seconds).alias("late_trips"),
        F.max("_delay").alias("max_delay_seconds"))


def trip_fare_quantiles(spark: SparkSession, folder: str, accuracy: int = 100_000) -> DataFrame:
    """Approximate median and 90th-percentile fare per pickup zone."""
    silver = refined(InputTables(spark, folder))
    q = F.percentile_approx("fare_amount", [0.5, 0.9], accuracy)
    return silver.groupBy("pickup_zone").agg(F.count(F.lit(1)).alias("trips"), q.alias("_q")).select(
        "pickup_zone", "trips", F.col("_q")[0].alias("median_fare"), F.col("_q")[1].alias("p90_fare"))


def zone_daily_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Daily refined trips, revenue and mean fare per pickup borough."""
    inputs = InputTables(spark, folder)
    silver = refined(inputs)
    boroughs = zone_lookup(inputs.zones).select(F.col("location_id").alias("_loc"), "borough")
    joined = silver.join(boroughs, silver["pu_location_id"] == boroughs["_loc"], "left")
    return joined.groupBy(F.to_date("pickup_datetime").alias("pickup_date"), "borough").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"),
        F.avg("fare_amount").alias("avg_fare"))
