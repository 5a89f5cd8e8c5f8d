"""Work on a long backlog grows with the backlog, not with its square."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from tests.builders import envelope, log, record, trip
from tidemark.operators import envelope as envelopes
from tidemark.plans import cdc, cycle
from tidemark.sources.lakehouse import Lakehouse


def _trips(spark, offsets):
    return log(spark, [record(trip(), o, topic="trips.yellow") for o in offsets])


def _changes(spark, offsets):
    return log(spark, [record(envelope("c", after={"id": o, "name": "made up"}), o) for o in offsets])


@pytest.mark.parametrize("module, job", [
    
    (cycle, "lakehouse_cycle")])
def test_waiting_files_are_merged_together(spark, sf0001, tmp_path, monkeypatch, module, job):
    inputs = tmp_path / "inputs"
    inputs.mkdir()
    for name in os.listdir(sf0001):
        if name in ("trip_messages.parquet", "change_messages.parquet"):
            rows = _trips(spark, range(9)) if name.startswith("trip") else _changes(spark, range(9))
            rows.repartition(3).write.parquet(f"{inputs}/{name}")
        else:
            os.symlink(f"{sf0001}/{name}", inputs / name)
    monkeypatch.setattr(module, "new_run_folder", lambda spark, label: str(tmp_path / "lake"))
    assert getattr(module, job)(spark, str(inputs)).count() > 0
    checkpoints = glob.glob(f"{tmp_path}/lake/_checkpoints/*")
    assert checkpoints and all(len(glob.glob(f"{c}/commits/[0-9]*")) == 1 for c in checkpoints)


def test_stored_changes_are_dropped_before_the_parse(spark, tmp_path):
    lake = Lakehouse(spark, str(tmp_path))
    topics = ["appsrv.public.customers"]
    cdc.ingest_changes(lake, _changes(spark, [0, 1, 2]), topics, cdc.utc_now())
    plan = cdc.ingest_changes(lake, _changes(spark, [1, 2, 3, 3, 4]), topics, cdc.utc_now())._jdf.queryExecution().optimizedPlan().toString()
    assert 0 <= plan.index("Generate explode") < plan.index("Join LeftAnti")
    assert sorted(r.kafka_offset for r in cdc.read_bronze(lake).collect()) == [0, 1, 2, 3, 4]


def test_text_of_plainly_spelled_images_is_not_searched_for(spark, monkeypatch):
    # Made-up messages as connectors write them: compact, `before` first.
    compact = [envelope(*images).replace('": ', '":').replace(', "', ',"') for images in (
        ("c", {"id": 1, "name": "made, up"}, None), ("u", {"id": 1, "rate": 4.5}, {"id": 1, "rate": 4.0}), ("d", None, {"id": 1}))]
    monkeypatch.setattr(envelopes, "raw_member_text", lambda *a: F.raise_error(F.lit("searched")))
    rows = envelopes.parse_change_envelope(log(spark, [record(v, o) for o, v in enumerate(compact)]), F.current_timestamp())
    assert [(r.before_json, r.after_json) for r in rows.orderBy("kafka_offset").collect()] == [
        (None, '{"id":1,"name":"made, up"}'), ('{"id":1,"rate":4.0}', '{"id":1,"rate":4.5}'), ('{"id":1}', None)]
