"""Change envelopes, winners, merges and evolution on hand-built logs."""

import pytest
from pyspark.sql import functions as F

from tidemark.functions.decimal import decode_connector_decimal
from tidemark.operators.envelope import applicable_changes, change_bronze, change_rejects
from tidemark.operators.evolution import CUSTOMERS, DRIVERS, evolved_columns
from tidemark.operators.mirror import apply_winners, mirror_state, mirror_winners, state_columns
from tests.builders import DRIVER_TOPIC, envelope, log, record


def _bronze(spark, rows):
    return change_bronze(log(spark, rows), F.current_timestamp())


def _state(spark, rows, spec=CUSTOMERS):
    return {r["id"]: r.asDict() for r in mirror_state(_bronze(spark, rows), spec).collect()}


def test_rejects_and_tombstones(spark):
    rows = [
        record(envelope("c", after={"id": 1, "name": "a"}), 0),
        record(None, 1),                                              # tombstone
        record('{"payload": {"op": "c", "after": {"id": 2', 2),      # cut-off JSON
        record('{"before": null, "after": {"id": 3}, "op": "c"}', 3),  # no payload wrapper
        record(envelope("t", after={"id": 4}), 4),                    # unknown op
        record(envelope("c", after={"name": "no id"}), 5),           # missing id
        record(envelope("c", after={"id": 6}), 6),
        record(envelope("c", after={"id": 6}), 6),                    # repeated delivery
    ]
    rejects = {r["kafka_offset"]: r["reason"] for r in change_rejects(_bronze(spark, rows)).collect()}
    assert rejects == {2: "malformed", 3: "malformed", 4: "unknown_op", 5: "missing_id"}
    assert _bronze(spark, rows).count() == 6
    assert applicable_changes(_bronze(spark, rows), distinct=True).count() == 2


def test_winner_breaks_time_ties_by_lsn_then_offset(spark):
    rows = [
        record(envelope("u", after={"id": 1, "name": "low lsn"}, ts_ms=5, lsn=1), 10),
        record(envelope("u", after={"id": 1, "name": "high lsn"}, ts_ms=5, lsn=2), 5),
        record(envelope("u", after={"id": 2, "name": "first"}, ts_ms=5, lsn=1), 1),
        record(envelope("u", after={"id": 2, "name": "later offset"}, ts_ms=5, lsn=1), 2),
    ]
    state = _state(spark, rows)
    assert state[1]["name"] == "high lsn"
    assert state[2]["name"] == "later offset"


def test_delete_recreate_and_unknown_delete(spark):
    rows = [
        record(envelope("c", after={"id": 1, "name": "x"}, ts_ms=1), 0),
        record(envelope("d", before={"id": 1}, ts_ms=2), 1),
        record(envelope("c", after={"id": 1, "name": "again"}, ts_ms=3), 2),
        record(envelope("c", after={"id": 2, "name": "y"}, ts_ms=1), 3),
        record(envelope("d", before={"id": 2}, ts_ms=2), 4),
        record(envelope("d", before={"id": 9}, ts_ms=2), 5),
    ]
    state = _state(spark, rows)
    assert set(state) == {1}
    assert state[1]["name"] == "again"


def test_later_batch_wins_even_with_older_time(spark):
    first = _bronze(spark, [record(envelope("u", after={"id": 1, "name": "new"}, ts_ms=100), 0)])
    second = _bronze(spark, [record(envelope("u", after={"id": 1, "name": "old"}, ts_ms=50), 1)])
    w1 = mirror_winners(first, CUSTOMERS)
    state = apply_winners(None, w1, CUSTOMERS, state_columns(CUSTOMERS, None, w1))
    w2 = mirror_winners(second, CUSTOMERS)
    state = apply_winners(state, w2, CUSTOMERS, state_columns(CUSTOMERS, state, w2))
    assert state.collect()[0]["name"] == "old"


def test_missing_key_becomes_null_and_text_is_kept(spark):
    rows = [
        record(envelope("c", after={"id": 1, "name": "  Ünïcode ", "email": "e", "country": "X"}, ts_ms=1), 0),
        record(envelope("u", after={"id": 1, "name": "  Ünïcode "}, ts_ms=2), 1),
    ]
    row = _state(spark, rows)[1]
    assert row["name"] == "  Ünïcode " and row["email"] is None and row["country"] is None


def test_evolution_rules(spark):
    rows = [
        record(envelope("c", after={"id": 1, "name": "a", "Email": "x", "bad-name": 1, "tier": "g",
                                    "created_at": 1700000000000000}), 0),
    ]
    state = mirror_state(_bronze(spark, rows), CUSTOMERS)
    assert state.columns == ["id", "name", "email", "country", "created_at", "phone", "tier"]
    row = state.collect()[0]
    assert row["created_at"] == "1700000000000000" and row["tier"] == "g"
    assert evolved_columns(CUSTOMERS, ["foo", "Foo", "id"]) == list(CUSTOMERS.base_columns) + ["phone"]


def test_rare_key_beyond_many_rows_is_found(spark):
    rows = [record(envelope("c", after={"id": i, "name": "n"}), i) for i in range(9000)]
    rows.append(record(envelope("c", after={"id": 9000, "name": "n", "rare": "r"}), 9000))
    assert "rare" in mirror_state(_bronze(spark, rows), CUSTOMERS).columns


def test_upserts_without_any_id_key_fail(spark):
    rows = [record(envelope("u", after={"name": "n"}, before={"id": 1}), 0)]
    with pytest.raises(ValueError):
        mirror_state(_bronze(spark, rows), CUSTOMERS)


def test_driver_typing(spark):
    rows = [
        record(envelope("c", after={"id": 1, "rating": "AeU=", "active": True}), 0, topic=DRIVER_TOPIC),
        record(envelope("c", after={"id": 2, "rating": 4.5, "active": False}), 1, topic=DRIVER_TOPIC),
        record(envelope("c", after={"id": 3, "rating": "4.25", "active": None}), 2, topic=DRIVER_TOPIC),
    ]
    state = _state(spark, rows, DRIVERS)
    assert state[1]["rating"] is None and state[1]["active"] is True
    assert state[2]["rating"] == 4.5 and state[2]["active"] is False
    assert state[3]["rating"] == 4.25 and state[3]["active"] is None


@pytest.mark.parametrize("text,value", [("AeU=", 4.85), ("AbY=", 4.38), ("/x8=", -2.25), ("AA==", 0.0),
                                        ("ZA==", 1.0), ("not base64!", None), ("", None)])
def test_connector_decimal_decoding(spark, text, value):
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(decode_connector_decimal(F.col("t"), 2, 3).cast("double").alias("v")).first()["v"]
    assert got == value
