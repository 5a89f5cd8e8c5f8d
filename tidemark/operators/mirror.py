"""Current state of a mirrored source table from its change records.

Pure DataFrame -> DataFrame steps; :mod:`tidemark.plans.cdc` stores the
results.  A state is keyed on ``id``; applying winners replaces the whole
row of each changed id (a key missing from the image becomes NULL) or
removes it for a delete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.envelope import applicable_changes
from tidemark.operators.evolution import MirrorSpec, discover_columns, project_image
from tidemark.operators.merge import apply_keyed, is_delete, latest_changes
from tidemark.settings import materialize


def mirror_winners(bronze: DataFrame, spec: MirrorSpec) -> DataFrame:
    """Winning change per id of the spec's topic."""
    return latest_changes(applicable_changes(bronze, spec.topic))


def conform(state: DataFrame, spec: MirrorSpec, columns: list[str]) -> DataFrame:
    """Select ``columns`` in order, adding missing ones as typed NULLs."""
    present = set(state.columns)
    return state.select(*[
        (F.col(f"`{c}`") if c in present else F.lit(None)).cast(spec.type_of(c)).alias(c)
        for c in columns
    ])


def merge_columns(spec: MirrorSpec, current: list[str] | None, discovered: list[str]) -> list[str]:
    """Columns after a merge: existing ones are kept; a new one is added
    when it differs, ignoring case, from every other column."""
    if not current:
        return discovered
    new = [c for c in discovered if c not in current]
    names = set(current) | set(new)
    accepted = [k for k in new if all(k.lower() != o.lower() for o in names if o != k)]
    added = {c for c in current if c not in spec.base_columns} | set(accepted)
    return list(spec.base_columns) + sorted(added)


def apply_winners(state: DataFrame | None, winners: DataFrame, spec: MirrorSpec,
                  columns: list[str]) -> DataFrame:
    """Next state from the winners of one batch."""
    upserts = project_image(winners.where(~is_delete()), spec, columns)
    nxt = apply_keyed(state, winners.select("id"), upserts, ["id"])
    return conform(nxt, spec, columns)


def mirror_state(bronze: DataFrame, spec: MirrorSpec) -> DataFrame:
    """Current state from a whole change log.

    The winners (one row per id) are stored once on shared storage, so the
    key discovery and the projection read them instead of parsing the log
    twice.
    """
    winners = materialize(mirror_winners(bronze, spec), f"winners-{spec.name}")
    columns = discover_columns(winners, spec)
    return apply_winners(None, winners, spec, columns)


def state_columns(spec: MirrorSpec, state: DataFrame | None, winners: DataFrame) -> list[str]:
    """The evolved column list for merging ``winners`` into ``state``."""
    discovered = discover_columns(winners, spec)
    if state is None:
        return discovered
    return merge_columns(spec, state.columns, discovered)
