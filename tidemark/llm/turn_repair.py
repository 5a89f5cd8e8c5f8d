"""Repairing the structure of conversations by aligning them with a grammar.

A well-formed conversation is empty, or pairs of user and assistant turns after
at most one system turn.  Each conversation is aligned with every such target
of a length within reach (Wagner-Fischer): turns are kept, given another role or
deleted, and missing ones inserted.  A first repair found in one pass bounds the
cost, and with it how far from the diagonal an alignment can get, so only that
band is computed (Ukkonen).  Among the cheapest targets the first audit in
alphabetical order wins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import bound_batches

#: Costs of the edits; a truncated turn that stays costs TRUNCATED more.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

_NEVER = 1 << 40
_SPACE = " \t\n\v\f\r"


def find_faults(roles: list[str], texts: list[str]) -> list[str]:
    """The first fault of each turn: ``blank``, ``duplicate`` (of an earlier
    turn), ``truncated`` (does not end a sentence) or an empty string."""
    seen, faults = set(), []
    for turn in zip(roles, texts):
        end = turn[1].rstrip(_SPACE)[-1:]
        faults.append("blank" if not end else "duplicate" if turn in seen else "" if end in ".!?" else "truncated")
        seen.add(turn)
    return faults


def _first_repair(initials: str, faults: list[str]) -> int:
    """The cost of a repair that deletes all faulty turns and gives the others
    the role that is due, or of deleting everything if that is cheaper."""
    sound = [i for i, fault in zip(initials, faults) if not fault]
    rest = sound[1:] if sound[:1] == ["s"] else sound
    paired = len(rest) - len(rest) % 2
    deleted = len(initials) - paired - (len(rest) < len(sound) and paired > 0)
    return min(DELETE * len(initials), DELETE * deleted + REROLE * sum(i != "ua"[k % 2] for k, i in enumerate(rest[:paired])))


def align(initials: str, faults: list[str]) -> tuple[int, str]:
    """Cost and audit of the cheapest repair: one letter for each edit, Keep,
    Rerole, Delete or Insert, in the order of the turns."""
    n = len(initials)
    most = _first_repair(initials, faults)
    # cost[i, k]: aligning the turns from i on with the last m turns of a target, where k counts from the edge of the band: m = k + n - i - below.
    # The last m turns are the same for all targets: every target is read off one table.
    below, width = most // DELETE + 1, most // DELETE + most // INSERT + 3
    cost = np.full((n + 1, width + 1), _NEVER, np.int64)
    steps = INSERT * np.arange(width)
    cost[n, below:width] = steps[:width - below]
    user_due = (np.arange(width + 1) - below) % 2 == 0
    stay = [_NEVER if fault in ("blank", "duplicate") else TRUNCATED if fault else 0 for fault in faults]
    for i in range(n - 1, -1, -1):
        due = user_due[(n - i) % 2:][:width] if width else user_due[:0]
        kept = np.where(due, stay[i] + REROLE * (initials[i] != "u"), stay[i] + REROLE * (initials[i] != "a")) + cost[i + 1, :width]
        first = below - (n - i)  # where m is 0
        kept[:max(0, first + 1)] = _NEVER
        best = np.minimum(kept, DELETE + cost[i + 1, 1:])
        best[:max(0, first)] = _NEVER
        cost[i, :width] = np.minimum.accumulate(best - steps) + steps

    def at(i: int, m: int) -> int:
        k = m - n + i + below
        return int(cost[i, k]) if 0 <= k < width and m >= 0 else _NEVER

    def audit(i: int, m: int) -> str:
        letters = []
        while i < n or m:
            now = at(i, m)
            if i < n and now == DELETE + at(i + 1, m):
                letters.append("D")
                i += 1
            elif m and now == INSERT + at(i, m - 1):
                letters.append("I")
                m -= 1
            else:
                letters.append("K" if initials[i] == "au"[m % 2 == 0] else "R")
                i, m = i + 1, m - 1
        return "".join(letters)

    longest = n + most // INSERT + 1
    # A system turn can only be kept, as the first that is, so all before it go.
    starts = [(0, m, "", at(0, m)) for m in range(0, longest + 1, 2)]
    starts += [(i + 1, m, "D" * i + "K", DELETE * i + stay[i] + at(i + 1, m)) for i in range(min(n, most // DELETE + 1)) if initials[i] == "s" for m in range(2, longest + 1, 2)]
    least = min(c for *_, c in starts)
    return least, min(before + audit(i, m) for i, m, before, c in starts if c == least)


def apply_audit(audit: str, roles: list[str], texts: list[str]) -> list[dict[str, str]]:
    """The turns that the edits leave."""
    turns, at, due = [], 0, 0
    for edit in audit:
        if edit != "I":
            at += 1
        if edit == "D":
            continue
        role = roles[at - 1] if edit == "K" else ("user", "assistant")[due % 2]
        turns.append({"role": role, "text": "" if edit == "I" else texts[at - 1]})
        due += not (edit == "K" and role[:1] == "s")
    return turns


_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _repair(numbers: list[int | None], roles: list[str], texts: list[str]) -> dict:
    known = {t for t in numbers if t is not None}
    initials, faults = [r[:1] for r in roles], find_faults(roles, texts)
    cost, audit = align(initials, faults)
    return {"gaps": max(known) - min(known) + 1 - len(known) if known else 0, **{f: faults.count(f) for f in _COUNTS[1:4]},
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), "cost": cost, "audit": audit, "repaired": apply_audit(audit, roles, texts)}


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Repairs each conversation of ``turns`` (``conv_id, turn, role, text``).

    Returns ``conv_id``; ``gaps``, the turn numbers missing between the first
    and the last; how many turns are ``blank``, ``duplicate`` or ``truncated``,
    by their first fault; ``illegal``, neighbours whose roles can't follow each
    other; the ``cost`` and ``audit`` of the cheapest repair; and ``repaired``,
    the turns that it leaves.

    Turns are taken by number, null first, and equal numbers by role and text.
    A null role or text is empty; turns without ``conv_id`` form a conversation.
    ``conversations`` names further ones (``conv_id``) that are reported even
    without turns, with zeros.  A conversation is repaired as a whole, in
    memory that grows with its text and with its turns times its faults.
    """
    bound_batches(turns.sparkSession)
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.struct(F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct().withColumn("said", F.lit(None).cast(rows.schema["said"].dataType)))
    # collect_list leaves out the null of a conversation that is only named.
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))

    repaired = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    schema = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in _COUNTS), ("audit", pa.string()), ("repaired", repaired)])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, said = batch.column("conv_id").to_pylist(), batch.column("said").to_pylist()
            rows = [{"conv_id": i, **_repair([t["turn"] for t in ts], [t["role"] for t in ts], [t["text"] for t in ts])} for i, ts in zip(ids, said)]
            yield pa.RecordBatch.from_pylist(rows, schema)
    return whole.mapInArrow(run, "conv_id long, " + ", ".join(f"{c} long" for c in _COUNTS) + ", audit string, repaired array<struct<role:string,text:string>>")
