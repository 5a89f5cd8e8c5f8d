"""Small hand-built logs for edge-case tests.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import json

from tidemark.sources.logs import LOG_SCHEMA

CUSTOMER_TOPIC = "appsrv.public.customers"
DRIVER_TOPIC = "appsrv.public.drivers"
BASE_TIME = dt.datetime(2026, 3, 2, 0, 0, 0)


def envelope(op, after=None, before=None, ts_ms=1772409600000, lsn=1):
    return json.dumps({"schema": {"type": "struct"},
                       "payload": {"before": before, "after": after, "op": op, "ts_ms": ts_ms,
                                   "source": {"lsn": lsn}}})


def record(value, offset, partition=0, topic=CUSTOMER_TOPIC, minutes=0, key=None):
    raw = None if value is None else value.encode("utf-8")
    return (None if key is None else key.encode("utf-8"), raw, topic, partition, offset,
            BASE_TIME + dt.timedelta(minutes=minutes), 0)


def log(spark, rows):
    return spark.createDataFrame(rows, LOG_SCHEMA)


def trip(**fields):
    base = {"VendorID": 1, "tpep_pickup_datetime": "2026-03-02T10:00:00",
            "tpep_dropoff_datetime": "2026-03-02T10:20:00", "passenger_count": 1.0, "trip_distance": 2.0,
            "RatecodeID": 1.0, "store_and_fwd_flag": "N", "PULocationID": 1, "DOLocationID": 2,
            "payment_type": 1, "fare_amount": 10.0, "extra": 0.0, "mta_tax": 0.5, "tip_amount": 1.0,
            "tolls_amount": 0.0, "improvement_surcharge": 1.0, "total_amount": 12.5,
            "congestion_surcharge": 0.0, "airport_fee": 0.0, "cbd_congestion_fee": 0.0}
    base.update(fields)
    return json.dumps(base).replace("NaN_VALUE", "NaN").replace('"NaN"', "NaN")
