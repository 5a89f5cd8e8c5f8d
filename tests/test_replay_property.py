"""A mirror built from any small change log equals a dictionary replay, and
splitting the log into ordered batches changes nothing."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.operators.envelope import change_bronze
from tidemark.operators.evolution import CUSTOMERS
from tidemark.operators.mirror import apply_winners, mirror_state, mirror_winners, state_columns
from tests.builders import envelope, log, record

events = st.lists(st.tuples(st.integers(1, 4), st.sampled_from(["c", "u", "d", "r"]),
                            st.sampled_from(["ann", "bob", "cy"])), min_size=1, max_size=25)


def _records(evts):
    rows = []
    for offset, (key, op, name) in enumerate(evts):
        after = None if op == "d" else {"id": key, "name": name, "email": f"{name}@x", "country": "X"}
        before = {"id": key} if op in ("u", "d") else None
        # Change times follow log order, as a well-behaved source emits them.
        rows.append(record(envelope(op, after=after, before=before, ts_ms=1000 + offset, lsn=offset), offset))
    return rows


def _replay(evts):
    state = {}
    for key, op, name in evts:
        if op == "d":
            state.pop(key, None)
        else:
            state[key] = name
    return state


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(evts=events, cut=st.integers(0, 25))
def test_mirror_equals_dictionary_replay_and_is_batch_split_invariant(spark, evts, cut):
    rows = _records(evts)
    want = _replay(evts)
    whole = mirror_state(change_bronze(log(spark, rows), F.current_timestamp()), CUSTOMERS)
    assert {r["id"]: r["name"] for r in whole.collect()} == want

    cut = min(cut, len(rows))
    state = None
    for part in (rows[:cut], rows[cut:]):
        if not part:
            continue
        winners = mirror_winners(change_bronze(log(spark, part), F.current_timestamp()), CUSTOMERS)
        state = apply_winners(state, winners, CUSTOMERS, state_columns(CUSTOMERS, state, winners))
    assert {r["id"]: r["name"] for r in state.collect()} == want
