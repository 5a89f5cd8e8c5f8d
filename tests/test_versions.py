"""Row versions give the state after every batch, as replaying the batches does.
The log is made up for the test."""

import random
import tempfile

from pyspark.sql import functions as F

from tests.builders import CUSTOMER_TOPIC, envelope, log, record
from tidemark.operators.evolution import CUSTOMERS
from tidemark.operators.versions import state_after
from tidemark.plans import cdc
from tidemark.sources.lakehouse import Lakehouse


def test_states_after_each_daily_merge(spark):
    rng, rows, plain = random.Random(6), [], []
    for offset in range(400):
        partition, id_, ts, day = offset % 2, rng.randrange(25), rng.randrange(50), max(0, offset // 60 - rng.choice([0, 0, 0, 1]))
        op = rng.choice("cuud")
        image = {"id": id_, "name": f"n{offset}"} | ({"Tier": "x"} if offset > 200 else {})
        value = None if offset % 19 == 0 else "{cut" if offset % 23 == 0 else envelope(op, None if op == "d" else image, image if op == "d" else None, ts, offset)
        rows.append(record(value, offset, partition, minutes=day * 1440))
        if value is not None:
            plain.append((partition, offset, day, None if value == "{cut" else (ts, offset), id_, op, image))
    lake = Lakehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    cdc.ingest_changes(lake, log(spark, rows + rows[:40]), [CUSTOMER_TOPIC], cdc.utc_now())
    generations = cdc.store_daily_generations(lake, CUSTOMERS)

    marks, state, number, want = {}, {}, 0, set()
    for day in sorted({r[2] for r in plain}):
        before = dict(marks)
        for p, o, d, *_ in plain:
            if d == day:
                marks[p] = max(o, marks.get(p, o))
        if marks == before:
            continue
        number += 1
        winners = {}
        for p, o, _, order, id_, op, image in plain:
            if order and before.get(p, -1) < o <= marks.get(p, -1):
                winners[id_] = max(winners.get(id_, ((-1, -1),)), (order, op, image), key=lambda w: w[0])
        for id_, (_, op, image) in winners.items():
            state.pop(id_, None)
            if op != "d":
                state[id_] = (image["name"], image.get("Tier"))
        want |= {(number, p, m, len(state)) for p, m in marks.items()}
        then = state_after(cdc.read_versions(lake, CUSTOMERS), CUSTOMERS, number)
        tier = F.col("Tier") if "Tier" in then.columns else F.lit(None)
        assert {r["id"]: (r["name"], r["tier"]) for r in then.select("id", "name", tier.alias("tier")).collect()} == state
    assert number > 3 and {tuple(r) for r in generations.select("generation", "partition", "max_offset", "row_count").collect()} == want


def test_no_changes(spark):
    lake = Lakehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    lake.ensure_table(cdc.BRONZE_TABLE, cdc.BRONZE_SCHEMA)
    assert cdc.store_daily_generations(lake, CUSTOMERS).count() == 0
