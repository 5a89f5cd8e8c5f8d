"""Audit trail, rebuilt monitoring history, ingest counts and live layers."""

import datetime as dt
import time

from pyspark.sql import functions as F

from tidemark.operators.envelope import applicable_changes, parse_change_envelope
from tidemark.operators.evolution import CUSTOMERS
from tidemark.operators.rebuild import rebuild_runs
from tidemark.plans import cdc, trips
from tidemark.sources.inputs import InputTables
from tests.builders import BASE_TIME, DRIVER_TOPIC, envelope, log, record

START_MS = 1772409600000


def _parts(df, folder, splits):
    """Stores parts of a log as files that a stream reads one after another."""
    for i, part in enumerate(splits):
        df.where(part).coalesce(1).write.mode("append").parquet(str(folder))
        if i + 1 < len(splits):
            time.sleep(1.1)  # files are read in order of their times


def test_field_changes_by_hand(spark):
    rows = [record(envelope("c", {"id": 1, "name": "A", "score": "x"}, ts_ms=1), 0),
            record(envelope("u", {"id": 1, "name": "a", "score": None}, ts_ms=2), 1),
            record(envelope("u", {"id": 1, "name": "a"}, ts_ms=3), 2),
            record(envelope("u", {"id": 1, "name": "a"}, ts_ms=3), 2),
            record(envelope("d", before={"id": 1, "name": "a"}, ts_ms=4), 3),
            record(envelope("r", {"id": 1, "name": "a"}, ts_ms=5), 4)]
    changes = applicable_changes(parse_change_envelope(log(spark, rows), F.current_timestamp()), CUSTOMERS.topic, distinct=True)
    got = {(r.version, r.field, r.op, r.old_value, r.new_value) for r in cdc.field_changes(changes).collect()}
    assert got == {(1, "name", "c", None, "A"), (1, "score", "c", None, "x"), (2, "name", "u", "A", "a"), (2, "score", "u", "x", None),
                   (4, "name", "d", "a", None), (5, "name", "r", None, "a")}


def test_field_changes_add_up_to_the_mirror(spark, odd):
    state = {}
    for r in cdc.customer_field_changes(spark, odd).orderBy("id", "version").collect():
        state.setdefault(r.id, {})[r.field] = r.new_value
    fields = ["name", "email", "country", "created_at", "phone"]
    rows = {r.id: {f: r[f] for f in fields} for r in cdc.cdc_silver_customers(spark, odd).collect()}
    assert rows
    for key, row in rows.items():
        assert {f: state.get(key, {}).get(f) for f in fields} == row
    assert all(not any(v is not None for v in s.values()) for key, s in state.items() if key not in rows)


def test_rebuilt_runs_equal_a_count_per_run(spark):
    # (op, id, change minute, arrival minute, topic): late, early, repeated in time and unusable.
    made = [("c", 1, 0, 1, None), ("u", 1, 5, 6, None), ("d", 1, 9, 30, None), ("u", 1, 7, 40, None), ("c", 2, 20, 20, None),
            ("c", 1, 3, 20, DRIVER_TOPIC), ("r", 3, 50, 10, None), ("t", 4, 2, 2, None), ("u", 2, None, 21, None), ("d", 9, 22, 60, None)]
    messages = log(spark, [record(envelope(op, {"id": i} if op != "d" else None, {"id": i}, None if at is None else START_MS + at * 60000), n, minutes=seen, topic=topic or CUSTOMERS.topic)
                           for n, (op, i, at, seen, topic) in enumerate(made)])
    runs = [BASE_TIME + dt.timedelta(minutes=m, milliseconds=ms) for m, ms in ((0, 0), (6, 0), (6, 400), (20, 500), (35, 0), (45, 0), (45, 0))]
    parsed = parse_change_envelope(messages, F.current_timestamp())
    got = {r.run_timestamp: r for r in rebuild_runs(spark.createDataFrame([(t,) for t in runs], "run_timestamp timestamp"), parsed, applicable_changes(parsed)).collect()}
    assert len(got) == len(set(runs))
    previous = None
    for t in sorted(set(runs)):
        held = [(op, i, at, n, topic) for n, (op, i, at, seen, topic) in enumerate(made) if BASE_TIME + dt.timedelta(minutes=seen) <= t]
        cutoff = None if previous is None else previous.replace(microsecond=0)
        new = [h for h in held if cutoff is None or h[2] is not None and BASE_TIME + dt.timedelta(minutes=h[2]) > cutoff]
        newest = {}
        for op, i, at, n, topic in held:
            if op != "t":
                newest[topic, i] = max(newest.get((topic, i), (-2, 0, "")), (-1 if at is None else at, n, op))
        live = sum(op != "d" for _, _, op in newest.values())
        row = got[t]
        assert [row[f"events_{o}"] for o in "cudr"] == [sum(h[0] == o for h in new) for o in "cudr"]
        assert (row.new_customers, row.deleted_customers) == tuple(sum(h[0] == o and h[4] is None for h in new) for o in "cd")
        assert (row.bronze_row_count, row.silver_row_count, row.bronze_silver_delta) == (len(held), live, len(held) - live)
        times = [h[2] for h in held if h[2] is not None]
        assert row.processing_lag_seconds == (int((t - BASE_TIME).total_seconds()) - 60 * max(times) if times else None)
        previous = t


def test_ingest_counts_repeats_as_skipped(spark, odd):
    first, second = trips.trip_ingest_history(spark, odd).orderBy("run").collect()
    whole = InputTables(spark, odd).trip_messages
    assert first.appended + first.skipped == first.records_read > 0
    assert second.records_read == second.appended + second.skipped == whole.count()
    assert first.appended + second.appended == whole.select("partition", "offset").distinct().count()
