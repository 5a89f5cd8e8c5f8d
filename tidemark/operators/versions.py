"""Every past state of a mirror in one table of row versions.

A change log that is merged batch by batch passes through one state per batch.
Storing each of them whole would copy every unchanged row each time.  Here a row
version is stored once, with the batches ``since`` and ``until`` which it is part
of the mirror, so one pass over the log gives all states, and a state is a filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.json import image_map
from tidemark.operators.evolution import MirrorSpec, evolved_columns, image_column, project_image
from tidemark.operators.merge import CHANGE_ORDER, is_delete, latest_per_key
from tidemark.operators.mirror import merge_columns


def row_versions(changes: DataFrame) -> DataFrame:
    """``id, since, until, op, after_json`` from applicable changes with the
    ``batch`` that merges each of them.

    A batch's winner replaces the whole row, even one with a newer change time.
    ``until`` is null for the newest version, and deletes are versions too.
    """
    winners = latest_per_key(changes, ["id", "batch"], CHANGE_ORDER, ["op", "after_json"])
    # An id has one winner per batch at most, however often it changes.
    following = F.lead("batch").over(Window.partitionBy("id").orderBy("batch"))
    return winners.select("id", F.col("batch").alias("since"), (following - 1).alias("until"), "op", "after_json")


def rows_after(versions: DataFrame, batches: DataFrame) -> DataFrame:
    """``batch, row_count``: how many rows the mirror has after each of the
    ``batches`` (one row each, column ``batch``)."""
    moves = versions.where(~is_delete()).select(F.explode(F.array(
        F.struct(F.col("since").alias("batch"), F.lit(1).alias("n")), F.struct((F.col("until") + 1).alias("batch"), F.lit(-1).alias("n")))).alias("m")).select("m.*")
    # Summed to one row per batch first, so the running total is over few rows.
    steps = moves.unionByName(batches.select("batch", F.lit(0).alias("n"))).where("batch IS NOT NULL").groupBy("batch").agg(F.sum("n").alias("n"))
    total = F.sum("n").over(Window.orderBy("batch"))
    return steps.select("batch", total.alias("row_count")).join(batches.select("batch").distinct(), "batch", "left_semi")


def column_starts(versions: DataFrame, spec: MirrorSpec, batch: int | None = None) -> dict[str, int]:
    """The columns that the mirror has gained up to ``batch``, merge by merge,
    each with the batch that brought it.  Only key names reach the driver."""
    rows = versions.where(~is_delete()) if batch is None else versions.where(~is_delete() & (F.col("since") <= batch))
    first = rows.select("since", F.explode(F.map_keys(image_map(F.col("after_json")))).alias("key")).distinct().collect()
    columns: list[str] | None = None
    starts: dict[str, int] = {}
    for since in sorted({r["since"] for r in first}):
        columns = merge_columns(spec, columns, evolved_columns(spec, [r["key"] for r in first if r["since"] == since]))
        starts = {c: since for c in columns} | starts
    return {c: starts.get(c, 0) for c in columns or evolved_columns(spec, [])}


def state_after(versions: DataFrame, spec: MirrorSpec, batch: int | None = None) -> DataFrame:
    """The mirror as it stood after ``batch``, or after the last one."""
    held = F.col("until").isNull() if batch is None else (F.col("since") <= batch) & F.coalesce(F.col("until") >= batch, F.lit(True))
    return project_image(versions.where(held & ~is_delete()), spec, list(column_starts(versions, spec, batch)))


def version_changes(versions: DataFrame, spec: MirrorSpec, after: int = 0) -> DataFrame:
    """What each batch beyond ``after`` changed in the mirror.

    One row per ``batch`` and ``id``: ``change`` is insert, update or delete, and
    ``row`` the new row as a struct of the mirror's columns, NULL for a delete.
    A column is NULL in rows merged before it existed.  A row merged again with
    equal values is no change, nor is the delete of an unknown id.
    """
    starts = column_starts(versions, spec)
    fields = [F.when(F.col("since") >= starts[c], image_column(spec, c)).alias(c) for c in starts]
    # The versions of later batches and the ones that they follow.
    rows = versions.where(F.col("until").isNull() | (F.col("until") >= after)).withColumn("_image", image_map(F.col("after_json")))
    rows = rows.select("id", "since", F.when(~is_delete(), F.struct(*fields)).alias("row"))
    rows = rows.withColumn("old", F.lag("row").over(Window.partitionBy("id").orderBy("since")))
    change = F.when(F.col("old").isNull() & F.col("row").isNotNull(), "insert").when(F.col("old").isNotNull() & F.col("row").isNull(), "delete") \
        .when(~F.col("old").eqNullSafe(F.col("row")), "update")
    return rows.withColumn("change", change).where((F.col("since") > after) & F.col("change").isNotNull()) \
        .select(F.col("since").alias("batch"), F.col("id").cast("bigint").alias("id"), "change", "row")
