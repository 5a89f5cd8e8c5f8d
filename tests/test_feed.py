"""The feed of mirror changes leads to the state after every merge.  The log is
made up for the test."""

import random
import tempfile

from tests.builders import CUSTOMER_TOPIC, envelope, log, record
from tidemark.operators.evolution import CUSTOMERS
from tidemark.plans import cdc, feed
from tidemark.sources.lakehouse import Lakehouse


def test_changes_lead_from_state_to_state(spark):
    rng, rows, days = random.Random(8), [], {}
    for offset in range(400):
        day, id_, op = offset // 60, rng.randrange(30), rng.choice("cuud")
        # Few values, so that many rows are written again unchanged; one key comes later.
        image = {"id": id_, "name": rng.choice(["a", "A", "e\u0301", "\u00e9", None])} | ({"Tier": rng.choice(["x", None]), "change": "y"} if offset > 200 else {})
        rows.append(record(envelope(op, None if op == "d" else image, image if op == "d" else None, offset), offset, minutes=day * 1440))
        days.setdefault(day, {})[id_] = None if op == "d" else (image["name"], image.get("Tier"), image.get("change"))
    lake = Lakehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    table = None
    for until in (180, 360, 360, 400):
        cdc.ingest_changes(lake, log(spark, rows[:until]), [CUSTOMER_TOPIC], cdc.utc_now())
        cdc.store_daily_generations(lake, CUSTOMERS)
        # A publication that stopped before its progress entry counts for nothing.
        lake.write_generation("feed/customers", spark.range(3))
        table = feed.publish_changes(lake, CUSTOMERS, cdc.utc_now())
    assert table.columns == ["generation", "id", "log_date", "change", "name", "email", "country", "created_at", "phone", "Tier"]
    want, state = set(), {}
    for day, winners in days.items():
        for id_, row in winners.items():
            # The source's own column "change" is compared, but not returned.
            old = state.pop(id_, None)
            if row is not None:
                state[id_] = row
            if row != old:
                want.add((day + 1, id_, "insert" if old is None else "delete" if row is None else "update", *(row or (None, None))[:2]))
    got = [(r["generation"], r["id"], r["change"], r["name"], r["Tier"]) for r in table.collect()]
    assert len(got) == len(set(got)) and set(got) == want
    assert {r[0] for r in table.selectExpr("date_diff(log_date, DATE'2026-03-02') + 1 = generation").collect()} == {True}


def test_no_changes(spark):
    lake = Lakehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    lake.ensure_table(cdc.BRONZE_TABLE, cdc.BRONZE_SCHEMA)
    cdc.store_daily_generations(lake, CUSTOMERS)
    assert feed.publish_changes(lake, CUSTOMERS, cdc.utc_now()).count() == 0
