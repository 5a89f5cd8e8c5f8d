"""Image text, numbers and typed values come through as they were written.
All messages here are made up for the tests."""

import base64
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.builders import log, record
from tidemark.functions.decimal import decode_connector_decimal
from tidemark.functions.json import image_map, safe_identifier
from tidemark.operators.envelope import change_bronze
from tidemark.operators.evolution import CUSTOMERS, json_boolean, numeric_text
from tidemark.operators.trips import hourly_zone_stats, parse_trip_messages
from tidemark.plans import cdc
from tidemark.sources.lakehouse import Lakehouse


def _one(spark, text, column):
    return spark.createDataFrame([(text,)], "t string").select(column(F.col("t"))).first()[0]


@pytest.mark.parametrize("value, after", [
    ('{"payload":{"op":"u","before":{"id":1,"after":{"x":1}},"after":{"id":1,"n":4.00}}}', '{"id":1,"n":4.00}'),
    ('{"payload":{"op":"u","note":"payload","after":{"id": 1, "n": 1e2}}}', '{"id": 1, "n": 1e2}'),
    ('{"payload":{"op":"d","before":{"id":1},"after":null}}', None),
])
def test_image_text_is_cut_from_the_payload(spark, value, after):
    assert change_bronze(log(spark, [record(value, 1)]), F.current_timestamp()).first()["after_json"] == after


DEEP = '{"id":1, "x":{"y":{"z":1.00,"s":"}{\\\\\\"]"}}, "w":  2.50,"l":[[{"a":[{"b":{"after":{"c":3.0}}}]}]], "v":4.00}'


@pytest.mark.parametrize("image", [DEEP, '{"id":2,"after":' + DEEP + ',"n":1.0}', '{"a":' * 30 + '{"id":3.0}' + "}" * 30])
def test_image_text_nested_at_any_depth(spark, image):
    value = '{"schema":{"after":{"id":0}},"payload":{"op":"u","before":' + image + ',\n"after" : ' + image + "}}"
    row = change_bronze(log(spark, [record(value, 1)]), F.current_timestamp()).first()
    assert row["after_json"] == row["before_json"] == image


def test_numbers_after_nested_values_keep_their_spelling(spark):
    got = _one(spark, DEEP, image_map)
    assert (got["id"], got["w"], got["v"]) == ("1", "2.50", "4.00")


def test_numbers_keep_their_spelling(spark):
    text = '{"a":4.00,"b":-1e2,"c":"x 1","d":[1,{"q":2}],"e":{"f":3},"g":12345678901234567890.123456789,"h":true,"i":null}'
    got = _one(spark, text, image_map)
    assert got == {"a": "4.00", "b": "-1e2", "c": "x 1", "d": '[1,{"q":2}]', "e": '{"f":3}',
                   "g": "12345678901234567890.123456789", "h": "true", "i": None}


def test_typed_values_take_no_lookalikes(spark):
    assert _one(spark, '{"active":"true"}', lambda t: json_boolean(t, "active")) is None
    assert _one(spark, '{"active":true}', lambda t: json_boolean(t, "active")) is True
    assert [_one(spark, t, numeric_text) for t in ("4.5d", "4.5", "NaN")] == [None, 4.5, None]
    assert not _one(spark, "name\n", safe_identifier)


def test_decimals_of_up_to_fifteen_bytes(spark):
    cases = [(v, n) for v in (-1, 485, -(2**63), 2**64, 2**119 - 1, -(2**119)) for n in (2, 8, 9, 15) if -(2 ** (8 * n - 1)) <= v < 2 ** (8 * n - 1)]
    rows = [(base64.b64encode(v.to_bytes(n, "big", signed=True)).decode(),) for v, n in cases]
    got = spark.createDataFrame(rows, "t string").select(decode_connector_decimal(F.col("t"), 2)).collect()
    assert [r[0] for r in got] == [Decimal(f"{v}E-2") for v, _ in cases]


def test_gold_sums_are_not_rounded(spark):
    rows = [("z", 0.1234567891, 1.0, 0.1234567891), ("z", 0.0000004, 1.0, 0.0000004), ("big", 1e33, 1.0, 1e33)]
    trips = spark.createDataFrame(rows, "pickup_zone string, fare_amount double, trip_distance double, total_amount double") \
        .withColumn("pickup_datetime", F.lit("2026-03-02 10:00:00").cast("timestamp"))
    got = {r["pickup_zone"]: r["total_revenue"] for r in hourly_zone_stats(trips).collect()}
    assert got == {"z": 0.1234567891 + 0.0000004, "big": 1e33}


def test_a_wrongly_typed_field_is_not_malformed(spark):
    rows = [record('{"extra":"0.5"}', 1), record("[1]", 2), record('{"extra":', 3)]
    got = parse_trip_messages(log(spark, rows), F.current_timestamp()).collect()
    assert {r["kafka_offset"]: r["_malformed"] for r in got} == {1: False, 2: True, 3: True}


def _mirror(spark, *batches):
    lake = Lakehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    for rows in batches:
        cdc.ingest_changes(lake, log(spark, rows), [CUSTOMERS.topic], cdc.utc_now())
        state = cdc.MirrorRefresh(lake, CUSTOMERS, cdc.utc_now()).run()
    return state


def test_mirror_survives_rejects_tombstones_and_odd_keys(spark):
    good = record('{"payload":{"op":"c","ts_ms":1,"after":{"id":1,"name":"n","bucket":"b"}}}', 2)
    assert _mirror(spark, [record("{", 1)]).count() == 0
    assert _mirror(spark, [record(None, 1)]).columns == ["id", "name", "email", "country", "created_at", "phone"]
    assert _mirror(spark, [record("{", 1)], [good]).select("id", "bucket").collect() == [(1, "b")]
