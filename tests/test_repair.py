"""Repairs against plain restatements.  All logs are made up for the tests."""

import json
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.builders import CUSTOMER_TOPIC, DRIVER_TOPIC, envelope, log, record
from tidemark.operators.evolution import CUSTOMERS
from tidemark.operators.log import above_marks, load_marks
from tidemark.operators.reconcile import IDS_PER_RANGE, differing_ranges, differing_rows, reconcile_rows
from tidemark.operators.trips import TRIP_KEY
from tidemark.plans import cdc, repair
from tidemark.plans.health import COMPARED
from tidemark.plans.trips import refined
from tidemark.sources.inputs import InputTables
from tidemark.sources.lakehouse import Lakehouse


def _lake(spark):
    return Lakehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def test_gaps_are_found_by_offset_and_filled_once(spark):
    rng = random.Random(2)
    # Offsets with holes over several bitmaps, tombstones and repeated deliveries.
    held = {(t, p): sorted(rng.sample(range(100_000), 300)) for t in (CUSTOMER_TOPIC, DRIVER_TOPIC) for p in (0, 1)}
    rows = [record(None if o % 7 == 0 else envelope("c", {"id": o}), o, p, t) for (t, p), offsets in held.items() for o in offsets for _ in range(1 + (o % 11 == 0))]
    lost = lambda t, p, o: p == 0 and (20_000 < o < 50_000 or o % 5 == 0) and t == CUSTOMER_TOPIC or (t, p) == (DRIVER_TOPIC, 1) and o > 90_000
    lake, everything = _lake(spark), log(spark, rows)
    cdc.ingest_changes(lake, log(spark, [r for r in rows if not lost(r[2], r[3], r[4])]), [CUSTOMER_TOPIC, DRIVER_TOPIC], cdc.utc_now())
    want = set()
    for (t, p), offsets in held.items():
        run = []
        for o in [*[o for o in offsets if o % 7], None]:
            if o is not None and lost(t, p, o):
                run.append(o)
            elif run:
                want.add((t, p, run[0], run[-1], len(run)))
                run = []
    columns = ["topic", "partition", "first_offset", "last_offset", "records"]
    assert set(map(tuple, repair.repair_bronze_gaps(lake, everything, cdc.utc_now()).select(*columns).collect())) == want
    stored = cdc.read_bronze(lake).select("kafka_topic", "kafka_partition", "kafka_offset").collect()
    assert len(stored) == len(set(stored)) == sum(o % 7 > 0 for offsets in held.values() for o in offsets)
    assert repair.repair_bronze_gaps(lake, everything, cdc.utc_now()).count() == 0


def test_only_ranges_with_different_checksums_are_compared(spark):
    rows = [(i, f"n{i}", f"{i}@x", "DE", None if i % 3 else "1", None) for i in range(0, 40_000, 10)]
    schema = "id long, name string, email string, country string, phone string, created_at timestamp"
    source = spark.createDataFrame(rows, schema)
    mirror = source.where("id <> 10").withColumn("created_at", F.lit(None).cast("string")) \
        .withColumn("name", F.when(F.col("id") == 20, "N20").otherwise(F.col("name"))).withColumn("phone", F.when(F.col("id") != 39_990, F.col("phone")))
    mirror = mirror.unionByName(mirror.where("id = 20").withColumn("id", F.lit(20_001).cast("long")))
    args = (mirror, source, CUSTOMERS, COMPARED["customers"])
    assert {r[0] for r in differing_ranges(*args).collect()} == {0, 20_001 // IDS_PER_RANGE, 39_990 // IDS_PER_RANGE}
    text = lambda df: sorted(map(repr, df.collect()))
    assert text(differing_rows(*args)) == text(reconcile_rows(*args).where("status <> 'equal'")) != []


def test_repaired_mirrors_equal_their_sources(spark, sf001):
    inputs, lake, clock = InputTables(spark, sf001), _lake(spark), cdc.utc_now()
    cdc.ingest_changes(lake, inputs.change_messages, [m.topic for m in cdc.MIRRORS], clock)
    for spec in cdc.MIRRORS:
        cdc.MirrorRefresh(lake, spec, clock).run()
        source, compared = inputs.read(f"src_{spec.name}"), COMPARED[spec.name]
        status = {r["id"]: r["status"] for r in reconcile_rows(cdc.read_mirror(lake, spec), source, spec, compared).where("status <> 'equal'").collect()}
        marks = sorted(lake.progress_state(f"silver_{spec.name}")[0])
        changes = {r["id"]: r for r in repair.repair_mirror(lake, spec, source, compared, clock).collect()}
        assert {i: {"c": "missing", "u": "differs", "d": "extra"}[r["op"]] for i, r in changes.items()} == status != {}
        for i, r in changes.items():
            payload = json.loads(r["value"])["payload"]
            assert payload["op"] == r["op"] and (payload["before"] == {"id": i} and payload["after"] is None if r["op"] == "d" else payload["before"] is None and set(payload["after"]) == set(source.columns))
        assert reconcile_rows(cdc.read_mirror(lake, spec), source, spec, compared).where("status <> 'equal'").count() == 0
        assert repair.repair_mirror(lake, spec, source, compared, clock).count() == 0
        assert sorted(lake.progress_state(f"silver_{spec.name}")[0]) == marks


def test_restated_gold(spark, sf001):
    inputs = InputTables(spark, sf001)
    beyond = above_marks(load_marks(inputs.offset_marks.where("topic = 'trips.yellow'")))
    first, second = (refined(inputs, inputs.trip_messages.where(part)).toPandas() for part in (~beyond, beyond))
    got = {(r["pickup_hour"], r["pickup_zone"]): r for r in repair.gold_restatements(spark, sf001).collect()}
    keyed = lambda frame: {tuple(map(repr, (r[k] for k in TRIP_KEY))): r for r in frame.to_dict("records")}
    old, new = keyed(first), keyed(second)
    group = lambda r: (r["pickup_datetime"].floor("h").to_pydatetime(), r["pickup_zone"])
    published, current = {}, {}
    for trips, gold in ((old, published), (old | new, current)):
        for r in trips.values():
            gold.setdefault(group(r), []).append(r["total_amount"])
    touched = {}
    for k, r in new.items():
        touched.setdefault(group(r), [0, 0])[k in old] += 1
    assert set(got) == set(touched) & set(published) != set()
    for g, r in got.items():
        assert (r["old_trip_count"], r["trip_count"], r["late_trips"], r["corrected_trips"]) == (len(published[g]), len(current[g]), *touched[g])
        assert r["old_total_revenue"] == pytest.approx(sum(published[g])) and r["total_revenue"] == pytest.approx(sum(current[g]))
