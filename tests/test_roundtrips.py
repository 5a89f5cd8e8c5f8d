"""Round trips and brute-force replays of the stored pipelines."""

import tempfile

from pyspark.sql import functions as F

from tidemark.operators.envelope import change_bronze
from tidemark.operators.evolution import CUSTOMERS
from tidemark.operators.mirror import mirror_state
from tidemark.plans import cdc
from tidemark.sources.lakehouse import Lakehouse


def test_snapshot_messages_decode_back_to_the_source(spark, sf001):
    messages = cdc.snapshot_messages(spark, sf001)
    log = messages.select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        F.lit(CUSTOMERS.topic).alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"))
    state = mirror_state(change_bronze(log, F.current_timestamp()), CUSTOMERS)
    src = spark.read.parquet(f"{sf001}/src_customers.parquet").select(
        "id", "name", "email", "country", F.unix_micros("created_at").cast("string").alias("created_at"), "phone")
    cols = ["id", "name", "email", "country", "created_at", "phone"]
    assert state.select(*cols).exceptAll(src).count() == 0
    assert src.exceptAll(state.select(*cols)).count() == 0


def test_restored_mirror_catches_up(spark):
    """Rows and marks of an earlier day become current together, and the next
    merge continues from there."""
    from tests.builders import envelope, log, record

    day = 24 * 60
    rows = [record(envelope("c", after={"id": 1, "name": "a"}, ts_ms=1), 1), record(envelope("c", after={"id": 2, "name": "b"}, ts_ms=2), 2),
            record(envelope("u", after={"id": 1, "name": "wrong"}, ts_ms=3), 3, minutes=day),
            record(envelope("d", before={"id": 2}, ts_ms=4), 1, partition=1, minutes=2 * day)]
    lake = Lakehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    cdc.ingest_changes(lake, log(spark, rows), [CUSTOMERS.topic], cdc.utc_now())
    generations = cdc.store_daily_generations(lake, CUSTOMERS)
    assert sorted((r["generation"], r["partition"], r["max_offset"], r["row_count"]) for r in generations.collect()) == [
        (1, 0, 2, 2), (2, 0, 3, 2), (3, 0, 3, 1), (3, 1, 1, 1)]
    names = lambda df: sorted(map(tuple, df.select("id", "name").collect()))
    assert names(cdc.restore_mirror(lake, CUSTOMERS, generations.where("generation = 1"), cdc.utc_now())) == [(1, "a"), (2, "b")]
    assert lake.progress_state("silver_customers")[0] == [(CUSTOMERS.topic, 0, 2)]
    assert names(cdc.MirrorRefresh(lake, CUSTOMERS, cdc.utc_now()).run()) == [(1, "wrong")]


def test_rerun_leaves_state_and_progress_unchanged(spark, sf0001):
    lake = Lakehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    log = spark.read.parquet(f"{sf0001}/change_messages.parquet")
    clock = cdc.utc_now()
    cdc.ingest_changes(lake, log, [CUSTOMERS.topic], clock)
    first = cdc.MirrorRefresh(lake, CUSTOMERS, clock).run().collect()
    marks = sorted(lake.progress_state("silver_customers")[0])
    cdc.ingest_changes(lake, log, [CUSTOMERS.topic], clock)
    again = cdc.MirrorRefresh(lake, CUSTOMERS, clock)
    assert again.write_state() is False
    assert sorted(map(tuple, again.current().collect()), key=repr) == sorted(map(tuple, first), key=repr)
    assert sorted(lake.progress_state("silver_customers")[0]) == marks


def test_crash_between_state_and_progress_replays_the_batch(spark, sf0001):
    lake = Lakehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    log = spark.read.parquet(f"{sf0001}/change_messages.parquet")
    clock = cdc.utc_now()
    cdc.ingest_changes(lake, log, [CUSTOMERS.topic], clock)
    crashed = cdc.MirrorRefresh(lake, CUSTOMERS, clock)
    crashed.write_state()
    assert lake.progress_state("silver_customers") == ([], None)
    recovered = cdc.MirrorRefresh(lake, CUSTOMERS, clock).run()
    clean = mirror_state(change_bronze(log, F.current_timestamp()), CUSTOMERS)
    assert recovered.exceptAll(clean.select(*recovered.columns)).count() == 0
    assert clean.count() == recovered.count()


def test_second_lakehouse_cycle_changes_nothing(spark, sf0001):
    from tidemark.plans import cycle, health

    rows = sorted(cycle.lakehouse_cycle(spark, sf0001).collect(), key=lambda r: r["run_timestamp"])
    assert len(rows) == 2
    first, second = rows
    for c in ("bronze_row_count", "silver_row_count", "silver_pg_delta"):
        assert first[c] == second[c]
    assert sum(second[f"events_{o}"] for o in "cudr") == 0
    layers = health.layer_deltas(spark, sf0001).first()
    assert first["bronze_row_count"] == layers["bronze_row_count"]
    assert first["silver_row_count"] == layers["silver_row_count"]
    assert first["passed"] == (layers["silver_pg_delta"] == 0)


def test_plain_append_duplicates_bronze_but_not_the_mirror(spark, sf0001):
    lake = Lakehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    log = spark.read.parquet(f"{sf0001}/change_messages.parquet")
    clock = cdc.utc_now()
    cdc.ingest_changes(lake, log, [CUSTOMERS.topic], clock, skip_stored=False)
    once = cdc.read_bronze(lake).count()
    cdc.ingest_changes(lake, log, [CUSTOMERS.topic], clock, skip_stored=False)
    assert cdc.read_bronze(lake).count() == 2 * once
    state = cdc.MirrorRefresh(lake, CUSTOMERS, clock).run()
    clean = mirror_state(change_bronze(log, F.current_timestamp()), CUSTOMERS)
    assert state.exceptAll(clean.select(*state.columns)).count() == 0
    assert state.count() == clean.count()


def test_mirror_emptied_by_deletes_is_replaced(spark):
    from tests.builders import envelope, log, record

    lake = Lakehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    clock = cdc.utc_now()
    created = [record(envelope("c", after={"id": i, "name": f"n{i}"}, ts_ms=i), i) for i in range(1, 4)]
    cdc.ingest_changes(lake, log(spark, created), [CUSTOMERS.topic], clock)
    assert cdc.MirrorRefresh(lake, CUSTOMERS, clock).run().count() == 3
    deleted = created + [record(envelope("d", before={"id": i}, ts_ms=10 + i), 10 + i) for i in range(1, 4)]
    cdc.ingest_changes(lake, log(spark, deleted), [CUSTOMERS.topic], clock)
    assert cdc.MirrorRefresh(lake, CUSTOMERS, clock).run().count() == 0
