"""Trip records: parsing, typing, cleaning, deduplication and enrichment.

Trip messages are flat JSON objects with 19 fields read by exact,
case-sensitive name.  Refined trips are typed (ids and counts truncated to
INT, times parsed as UTC with one fixed pattern), cleaned by named rules
and kept once per trip key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.json import parsed_once
from tidemark.operators.merge import latest_per_key

# The 19 trip fields of a message, in message order, with their raw types.
TRIP_FIELDS = (
    ("VendorID", "double"),
    ("tpep_pickup_datetime", "string"),
    ("tpep_dropoff_datetime", "string"),
    ("passenger_count", "double"),
    ("trip_distance", "double"),
    ("RatecodeID", "double"),
    ("store_and_fwd_flag", "string"),
    ("PULocationID", "double"),
    ("DOLocationID", "double"),
    ("payment_type", "double"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("total_amount", "double"),
    ("congestion_surcharge", "double"),
    ("airport_fee", "double"),
    ("cbd_congestion_fee", "double"),
)

TRIP_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ss"

# Raw field -> refined column, for fields truncated to INT.
INT_FIELDS = {
    "VendorID": "vendor_id",
    "passenger_count": "passenger_count",
    "RatecodeID": "ratecode_id",
    "PULocationID": "pu_location_id",
    "DOLocationID": "do_location_id",
    "payment_type": "payment_type",
}
DOUBLE_FIELDS = ("trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                 "total_amount", "congestion_surcharge", "airport_fee", "cbd_congestion_fee")

TRIP_KEY = ("vendor_id", "pickup_datetime", "dropoff_datetime", "pu_location_id", "do_location_id")

SILVER_COLUMNS = (
    "vendor_id", "pickup_datetime", "dropoff_datetime", "passenger_count", "trip_distance",
    "ratecode_id", "store_and_fwd_flag", "pu_location_id", "do_location_id", "payment_type",
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "total_amount",
    "congestion_surcharge", "airport_fee", "cbd_congestion_fee", "pickup_zone", "dropoff_zone",
    "kafka_partition", "kafka_offset",
)

BRONZE_SCHEMA = ", ".join(f"{n} {t}" for n, t in TRIP_FIELDS) + (
    ", kafka_key string, kafka_timestamp timestamp, kafka_partition int, kafka_offset bigint, "
    "ingested_at timestamp")

_PARSE_SCHEMA = ", ".join(f"`{n}` {t}" for n, t in TRIP_FIELDS) + ", _corrupt_record string"


def parse_trip_messages(log: DataFrame, ingested_at: Column, keep_text: bool = False) -> DataFrame:
    """Log records to bronze trip rows: the 19 fields plus log coordinates.

    Missing fields and values that are not JSON objects give NULLs; NaN
    numbers stay NaN; other names are ignored.  Adds ``_malformed`` and,
    with ``keep_text``, the message text as ``value_text``.
    """
    text = F.col("value").cast("string")
    parsed = F.from_json(text, _PARSE_SCHEMA)
    extra = [text.alias("value_text")] if keep_text else []
    return log.select(
        *extra, text.alias("_text"), parsed_once(parsed).alias("_p"), F.col("key").cast("string").alias("kafka_key"),
        F.col("timestamp").alias("kafka_timestamp"), F.col("partition").cast("int").alias("kafka_partition"),
        F.col("offset").cast("bigint").alias("kafka_offset"),
    ).select(
        *[F.col("_p")[n].alias(n) for n, _ in TRIP_FIELDS],
        "kafka_key", "kafka_timestamp", "kafka_partition", "kafka_offset",
        ingested_at.cast("timestamp").alias("ingested_at"),
        # A field of the wrong type is flagged too, so flagged text is parsed again without types.
        F.when(F.col("_p").isNull() | F.col("_p")["_corrupt_record"].isNotNull(), F.from_json("_text", "map<string,string>").isNull()).otherwise(False).alias("_malformed"),
        *(["value_text"] if keep_text else []),
    )


def trip_bronze(log: DataFrame, ingested_at: Column) -> DataFrame:
    """Bronze trip rows without the malformed flag."""
    return parse_trip_messages(log, ingested_at).drop("_malformed")


def _no_nan(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def type_trips(bronze: DataFrame) -> DataFrame:
    """Typed trip rows: INT by truncation, UTC times, NaN as NULL."""
    cols = {}
    for raw, name in INT_FIELDS.items():
        cols[name] = _no_nan(F.col(raw)).try_cast("int")
    cols["pickup_datetime"] = F.try_to_timestamp(F.col("tpep_pickup_datetime"), F.lit(TRIP_TIME_PATTERN))
    cols["dropoff_datetime"] = F.try_to_timestamp(F.col("tpep_dropoff_datetime"), F.lit(TRIP_TIME_PATTERN))
    for name in DOUBLE_FIELDS:
        cols[name] = _no_nan(F.col(name))
    cols["store_and_fwd_flag"] = F.col("store_and_fwd_flag")
    keep = [c for c in ("kafka_partition", "kafka_offset", "kafka_timestamp", "_malformed", "value_text")
            if c in bronze.columns]
    order = [c for c in SILVER_COLUMNS if c in cols]
    return bronze.select(*[cols[c].alias(c) for c in order], *keep)


def reject_reason(malformed: Column | None = None) -> Column:
    """First failed cleaning rule of a typed row, or NULL when it is kept."""
    reason = F.when(F.col("pickup_datetime").isNull(), "pickup_time") \
        .when(F.col("dropoff_datetime").isNull(), "dropoff_time") \
        .when(~F.coalesce(F.col("fare_amount") >= 0, F.lit(False)), "fare") \
        .when(~F.coalesce(F.col("trip_distance") > 0, F.lit(False)), "distance") \
        .when(~F.coalesce(F.col("passenger_count").between(1, 8), F.lit(False)), "passengers")
    if malformed is not None:
        return F.when(malformed, F.lit("malformed")).otherwise(reason)
    return reason


def clean_trips(typed: DataFrame) -> DataFrame:
    """Rows that pass every cleaning rule."""
    return typed.where(reject_reason().isNull())


def dedup_trips(clean: DataFrame) -> DataFrame:
    """One row per trip key (NULL parts equal): lowest partition, then
    highest offset.  Pre-aggregated per map task, so a hot key is reduced
    before the shuffle."""
    carry = [c for c in clean.columns if c not in TRIP_KEY]
    return latest_per_key(clean, TRIP_KEY, [-F.col("kafka_partition"), F.col("kafka_offset")], carry)


def enrich_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``pickup_zone`` and ``dropoff_zone`` from the zone lookup.

    ``zones`` must be a small lookup (``location_id``, ``zone``); callers
    size-check it before broadcasting.  Unknown ids give NULL.
    """
    pick = zones.select(F.col("location_id").alias("_pu"), F.col("zone").alias("pickup_zone"))
    drop = zones.select(F.col("location_id").alias("_do"), F.col("zone").alias("dropoff_zone"))
    out = (trips.join(pick, trips["pu_location_id"] == pick["_pu"], "left")
           .join(drop, F.col("do_location_id") == drop["_do"], "left"))
    return out.drop("_pu", "_do")


def silver_rows(trips: DataFrame) -> DataFrame:
    return trips.select(*SILVER_COLUMNS)


def refine_trips(bronze: DataFrame, zones: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Bronze rows to refined silver rows (typed, clean, one per trip key).

    ``keep`` names extra columns of the kept record to carry along, such as
    ``kafka_timestamp``.
    """
    refined = enrich_zones(dedup_trips(clean_trips(type_trips(bronze))), zones)
    return refined.select(*SILVER_COLUMNS, *keep)


def hourly_zone_stats(silver: DataFrame) -> DataFrame:
    """Gold: per pickup hour and zone, trips, mean fare and distance, revenue.

    A NULL zone is its own group; no rounding.  Map-side partial
    aggregation absorbs a busy zone.
    """
    return silver.groupBy(F.date_trunc("hour", "pickup_datetime").alias("pickup_hour"), "pickup_zone").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.avg("fare_amount").alias("avg_fare"),
        F.avg("trip_distance").alias("avg_distance"),
        F.sum("total_amount").alias("total_revenue"),
    )


def encode_trip_messages(trips: DataFrame, key: str = "vendor_id") -> DataFrame:
    """Refined trips back to trip messages: ``key`` text and a flat JSON
    value with the 19 raw field names.

    Times are written with the one pattern the parser accepts (no fraction
    of a second) and NULLs as JSON null, so parsing the messages again
    yields the same rows.
    """
    raw_names = {v: k for k, v in INT_FIELDS.items()}
    fields = []
    for name, _ in TRIP_FIELDS:
        if name == "tpep_pickup_datetime":
            fields.append(F.date_format("pickup_datetime", TRIP_TIME_PATTERN).alias(name))
        elif name == "tpep_dropoff_datetime":
            fields.append(F.date_format("dropoff_datetime", TRIP_TIME_PATTERN).alias(name))
        elif name in INT_FIELDS:
            fields.append(F.col(INT_FIELDS[name]).alias(name))
        else:
            fields.append(F.col(raw_names.get(name, name)).alias(name))
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return trips.select(F.col(key).cast("string").alias("key"), value.alias("value"))
