"""Keyed merges: pick the latest change per key and apply it to a state.

Plain Parquet has no ``MERGE INTO``; the next state of a keyed table is the
current state without the changed keys, plus the new rows of the upserts.
Applying the same batch twice gives the same state, which is what makes a
replay after a crash safe.

Latest-per-key is an aggregate of ``max(struct(order..., payload...))`` so
that each map task keeps one row per key before the shuffle: a key holding a
third of all rows is reduced where it is read and never lands whole on one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.envelope import DELETE_OPS

CHANGE_ORDER = ("ts_ms", "lsn", "offset", "partition")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                   carry: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the one highest in ``order`` (NULL ranks lowest).

    ``order`` must be a total order within a key; descending ranks can be
    expressed by negating a column.  Returns ``keys`` plus ``carry``.
    """
    keys = list(keys)
    carry = [c for c in (carry if carry is not None else df.columns) if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    ranked = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order_cols)],
                      *[F.col(c).alias(c) for c in carry])
    best = df.groupBy(*keys).agg(F.max(ranked).alias("_best"))
    return best.select(*keys, *[F.col("_best")[c].alias(c) for c in carry])


def latest_changes(changes: DataFrame) -> DataFrame:
    """Winner per (topic, id): highest ts_ms, then lsn, offset, partition."""
    return latest_per_key(changes, ["topic", "id"], CHANGE_ORDER,
                          ["op", "ts_ms", "lsn", "offset", "partition", "timestamp", "after_json"])


def is_delete(op: Column | None = None) -> Column:
    return (F.col("op") if op is None else op).isin(*DELETE_OPS)


def apply_keyed(state: DataFrame | None, changed_keys: DataFrame, new_rows: DataFrame,
                keys: Sequence[str]) -> DataFrame:
    """Next state: ``state`` minus every changed key, plus ``new_rows``.

    Keys compare null-safely.  Columns present on one side only are NULL on
    the other, so a state gains the columns of newer rows.
    """
    keys = list(keys)
    if state is None:
        return new_rows
    cond = [state[k].eqNullSafe(changed_keys[k]) for k in keys]
    kept = state.join(changed_keys.select(*keys).distinct(), cond, "left_anti")
    return kept.unionByName(new_rows, allowMissingColumns=True)


def merge_outcomes(state_keys: DataFrame, winners: DataFrame, key: str = "id") -> DataFrame:
    """Classify each winner against the prior state: inserted, updated,
    deleted or unknown delete."""
    present = state_keys.select(F.col(key).alias("_k")).distinct().withColumn("_present", F.lit(True))
    joined = winners.join(present, winners[key].eqNullSafe(present["_k"]), "left")
    has = F.coalesce(F.col("_present"), F.lit(False))
    dele = is_delete()
    return joined.select(
        *winners.columns,
        F.when(~dele & ~has, "inserted").when(~dele & has, "updated")
        .when(dele & has, "deleted").otherwise("unknown_delete").alias("outcome"))
