"""Repair and trie of conversations against plain restatements.  All chat turns
are made up for the test."""

import random
from collections import defaultdict
from functools import lru_cache

import pytest

from tidemark.llm.prefix_trie import conversation_trie
from tidemark.llm.turn_repair import align, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, node string, cost int"


def cheapest(initials, faults, inserts=4):
    """The first of the cheapest edits, trying all."""
    @lru_cache(None)
    def go(i, state, left):
        found = [(0, "")] if i == len(initials) and state in ("", "a") else []
        due = "a" if state == "u" else "u"
        step = lambda cost, letter, rest: found.append((cost + rest[0], letter + rest[1]))
        if left:
            step(5, "I", go(i, due, left - 1))
        if i < len(initials):
            step(2, "D", go(i + 1, state, left))
            if faults[i] in ("", "truncated"):
                more = 5 * (faults[i] != "")
                step(more + 1, "R", go(i + 1, due, left))
                if initials[i] == due:
                    step(more, "K", go(i + 1, due, left))
                elif initials[i] == "s" and not state:
                    step(more, "K", go(i + 1, "s", left))
        return min(found, default=(10**9, "~"))
    return go(0, "", inserts)


def test_alignment_is_the_first_of_the_cheapest():
    rng = random.Random(1)
    for _ in range(3000):
        n = rng.randint(0, 9)
        initials, faults = [rng.choice("uuuaaas ") for _ in range(n)], [rng.choice(["", "", "", "blank", "duplicate", "truncated"]) for _ in range(n)]
        assert align(initials, faults) == cheapest(tuple(initials), tuple(faults))


def test_repaired_conversations(spark):
    rows = [(1, 0, "user", "Hi there."), (1, 1, "assistant", "Hello"), (1, 4, "assistant", "Hello again."), (1, 4, "assistant", "Hello again."),
            (2, None, "system", "Be kind!"), (2, 0, "user", " \t"), (3, None, None, None), (None, 1, "user", "No id."), (None, 2, "assistant", "None?"),
            (4, 0, "system", "S."), (4, 1, "user", "One."), (4, 2, "user", "Two."), (5, 0, "user", "long " * 50000 + ".")]
    turns = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA)
    got = {r["conv_id"]: r for r in repair_conversations(turns, spark.createDataFrame([(1,), (9,), (9,)], "conv_id long")).collect()}
    values = {i: tuple(r[c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")) for i, r in got.items()}
    assert values == {1: (2, 0, 1, 1, 2, 4, "KDKD"), 2: (0, 1, 0, 0, 0, 4, "DD"), 3: (0, 1, 0, 0, 0, 2, "D"), None: (0, 0, 0, 0, 0, 0, "KK"),
                      4: (0, 0, 0, 0, 1, 1, "KKR"), 5: (0, 0, 0, 0, 0, 2, "D"), 9: (0, 0, 0, 0, 0, 0, "")}
    assert [tuple(t) for t in got[4]["repaired"]] == [("system", "S."), ("user", "One."), ("assistant", "Two.")]
    assert [tuple(t) for t in got[1]["repaired"]] == [("user", "Hi there."), ("assistant", "Hello again.")]
    assert repair_conversations(turns.limit(0)).count() == 0


def trie_of(talks):
    """Nodes and ends of ``{conv_id: [(role, text), ...]}``."""
    members = defaultdict(list)
    for conv, said in sorted(talks.items()):
        for d in range(len(said) + 1):
            members[tuple(said[:d])].append(conv)
    want = {}
    for prefix, convs in members.items():
        below = [p for p in members if p[:len(prefix)] == prefix]
        inner = {p[:-1] for p in members if p}
        want[convs[0], len(prefix)] = (members[prefix[:-1]][0] if prefix else None, len(convs), sum(p[:-1] == prefix for p in members if p), sum(p not in inner for p in below),
                                       sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p))
    return want, {c: (members[tuple(s)][0], len(s)) for c, s in talks.items()}


@pytest.mark.parametrize("kind", ["branching", "deep", "copies"])
def test_trie_of_beginnings(spark, kind):
    rng, talks = random.Random(3), {}
    for conv in range(60):
        n = rng.randint(0, 6)
        talks[conv * 3] = [(rng.choice(["user", ""]), rng.choice(["a", "bé", ""])) for _ in range(n)]
    if kind == "deep":
        talks = {7: [("user", str(i)) for i in range(90)], 8: [("user", str(i)) for i in range(50)] + [("x", "y")] * 20, 2: [("user", "0")]}
    if kind == "copies":
        talks = {i: [("user", "same"), ("assistant", "again")] for i in range(300)}
    rows = [(c, None if i == 0 and c % 2 else i, role or None, text or None, "clash", 1) for c, said in talks.items() for i, (role, text) in enumerate(said)]
    trie = conversation_trie(spark.createDataFrame(rows + [(None, 1, "user", "no id", "", 0)], SCHEMA), spark.createDataFrame([(c,) for c in talks], "conv_id long"))
    nodes, ends = trie_of(talks)
    assert {(r["conv_id"], r["depth"]): (r["parent_conv_id"], r["n_convs"], r["n_children"], r["n_leaves"], r["saved_tokens"]) for r in trie.nodes.collect()} == nodes
    assert {r["member"]: (r["conv_id"], r["depth"]) for r in trie.ends.collect()} == ends


def test_no_conversations(spark):
    trie = conversation_trie(spark.createDataFrame([], SCHEMA))
    assert trie.nodes.count() == trie.ends.count() == 0
