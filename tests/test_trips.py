"""Trip typing, cleaning, deduplication and gold on hand-built logs."""

import tempfile

import pytest
from pyspark.sql import functions as F

from tidemark.operators.dimension import zone_lookup
from tidemark.operators.trips import (
    hourly_zone_stats,
    parse_trip_messages,
    refine_trips,
    reject_reason,
    trip_bronze,
    type_trips,
)
from tidemark.plans.trips import merge_trip_silver, read_trip_silver
from tidemark.sources.lakehouse import Lakehouse
from tests.builders import log, record, trip

TOPIC = "trips.yellow"


def _zones(spark):
    return zone_lookup(spark.createDataFrame([(1, "A", "Zone one"), (2, "B", "Zone two "), (264, "U", None)],
                                             "LocationID bigint, Borough string, Zone string"))


def _reasons(spark, values):
    rows = [record(v, i, topic=TOPIC) for i, v in enumerate(values)]
    typed = type_trips(parse_trip_messages(log(spark, rows), F.current_timestamp()))
    return [r["r"] for r in typed.select(reject_reason(F.col("_malformed")).alias("r"), "kafka_offset")
            .orderBy("kafka_offset").collect()]


def test_cleaning_rules_in_order(spark):
    values = [
        trip(),                                             # kept
        trip(fare_amount=0.0),                              # fare 0 is kept
        trip(passenger_count=8.9),                          # truncates to 8: kept
        trip(passenger_count=9.0),
        trip(passenger_count=0.0),
        trip(passenger_count="NaN_VALUE"),                  # NaN counts as NULL
        trip(trip_distance=0.0),
        trip(fare_amount=-1.0),
        trip(tpep_pickup_datetime="2026-03-02T10:00:00.250000"),   # fractional seconds
        trip(tpep_dropoff_datetime="junk"),
        '{"VendorID": 1, "tpep_pickup_datetime": "2026-03-02T10:00:00"',  # cut off
        "[1, 2]",
    ]
    assert _reasons(spark, values) == [None, None, None, "passengers", "passengers", "passengers", "distance",
                                       "fare", "pickup_time", "dropoff_time", "malformed", "malformed"]


def test_case_sensitive_fields_and_nan_in_bronze(spark):
    value = trip(fare_amount="NaN_VALUE").replace('"airport_fee"', '"Airport_fee"')
    row = trip_bronze(log(spark, [record(value, 0, topic=TOPIC)]), F.current_timestamp()).first()
    assert row["airport_fee"] is None
    assert row["fare_amount"] != row["fare_amount"]  # NaN stays NaN in bronze


def test_dedup_lowest_partition_then_highest_offset_and_null_keys(spark):
    rows = [
        record(trip(total_amount=10.0), 5, partition=1, topic=TOPIC),
        record(trip(total_amount=11.0), 9, partition=1, topic=TOPIC),
        record(trip(total_amount=12.0), 1, partition=2, topic=TOPIC),
        record(trip(PULocationID=None, total_amount=20.0), 3, partition=0, topic=TOPIC),
        record(trip(PULocationID=None, total_amount=21.0), 4, partition=0, topic=TOPIC),
    ]
    silver = refine_trips(trip_bronze(log(spark, rows), F.current_timestamp()), _zones(spark))
    got = sorted(((r["pu_location_id"], r["total_amount"], r["pickup_zone"], r["dropoff_zone"])
                  for r in silver.collect()), key=repr)
    assert got == sorted([(1, 11.0, "Zone one", "Zone two "), (None, 21.0, None, "Zone two ")], key=repr)


def test_gold_counts_sum_to_silver_and_null_zone_is_a_group(spark):
    rows = [record(trip(PULocationID=loc, tpep_pickup_datetime=f"2026-03-02T10:{m:02d}:00",
                        tpep_dropoff_datetime=f"2026-03-02T11:{m:02d}:00"), i, topic=TOPIC)
            for i, (loc, m) in enumerate([(1, 1), (1, 2), (264, 3), (77, 4)])]
    silver = refine_trips(trip_bronze(log(spark, rows), F.current_timestamp()), _zones(spark))
    gold = {(r["pickup_zone"]): r["trip_count"] for r in hourly_zone_stats(silver).collect()}
    assert gold == {"Zone one": 2, None: 2}
    assert sum(gold.values()) == silver.count()


def test_encoded_messages_parse_back_to_the_same_trips(spark):
    from tidemark.operators.trips import SILVER_COLUMNS, encode_trip_messages

    rows = [record(trip(PULocationID=loc, total_amount=t), i, topic=TOPIC)
            for i, (loc, t) in enumerate([(1, 10.0), (2, 11.5), (None, 3.25)])]
    silver = refine_trips(trip_bronze(log(spark, rows), F.current_timestamp()), _zones(spark))
    messages = encode_trip_messages(silver)
    again_log = messages.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
                                F.lit(TOPIC).alias("topic"), F.lit(0).alias("partition"),
                                F.monotonically_increasing_id().alias("offset"),
                                F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
    again = refine_trips(trip_bronze(again_log, F.current_timestamp()), _zones(spark))
    cols = [c for c in SILVER_COLUMNS if c not in ("kafka_partition", "kafka_offset")]
    assert sorted(map(tuple, again.select(*cols).collect()), key=repr) == \
        sorted(map(tuple, silver.select(*cols).collect()), key=repr)


def test_a_crash_during_a_merge_loses_no_trip(spark, monkeypatch):
    lake = Lakehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    refine = lambda *messages: refine_trips(trip_bronze(log(spark, list(messages)), F.current_timestamp()), _zones(spark))
    first = [record(trip(VendorID=v), v, topic="trips.yellow") for v in (1, 2, 3)]
    late = record(trip(VendorID=4, total_amount=9.0), 9, topic="trips.yellow")
    merge_trip_silver(lake, refine(*first))
    before = sorted(map(repr, read_trip_silver(lake).collect()))
    # The day's new rows are written, and the process stops before they become current.
    append = Lakehouse.append
    monkeypatch.setattr(Lakehouse, "append", lambda self, name, *a, **k: (_ for _ in ()).throw(RuntimeError("stopped")) if name.startswith("days/") else append(self, name, *a, **k))
    with pytest.raises(RuntimeError):
        merge_trip_silver(lake, refine(late))
    monkeypatch.undo()
    assert sorted(map(repr, read_trip_silver(lake).collect())) == before
    merge_trip_silver(lake, refine(late))
    assert sorted(r["vendor_id"] for r in read_trip_silver(lake).collect()) == [1, 2, 3, 4]
