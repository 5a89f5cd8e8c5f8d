"""Operators over message logs and stored progress marks.

A log is a DataFrame shaped like a Kafka read: ``key``/``value`` binary,
``topic``, ``partition``, ``offset``, ``timestamp``.  ``(topic, partition,
offset)`` names a record; offsets rise within a partition.  Progress marks
are ``(topic, partition, max_offset)`` rows: the highest offset already
processed in each partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COORDINATES = ("topic", "partition", "offset")

def drop_tombstones(log: DataFrame) -> DataFrame:
    """Remove null-valued records (deletes are followed by one)."""
    return log.where(F.col("value").isNotNull())


def distinct_coordinates(df: DataFrame, coordinates=COORDINATES) -> DataFrame:
    """One row per log coordinate; repeated deliveries are identical copies."""
    return df.dropDuplicates(list(coordinates))


def load_marks(marks: DataFrame | None) -> list[tuple[str, int, int]]:
    """Collect progress marks (one small row per log partition)."""
    if marks is None:
        return []
    rows = marks.groupBy("topic", "partition").agg(F.max("max_offset").alias("max_offset")).collect()
    return [(r["topic"], r["partition"], r["max_offset"]) for r in rows]


def above_marks(marks: list[tuple[str, int, int]], topic: Column | None = None,
                partition: Column | None = None, offset: Column | None = None) -> Column:
    """Whether a record is new: no mark of its partition is at or above it.

    The marks are literals, so the condition reaches the log scan.
    """
    t, p, o = (F.col(name) if given is None else given for name, given in zip(COORDINATES, (topic, partition, offset)))
    done = F.lit(False)
    for mark_topic, mark_partition, highest in marks:
        done = done | ((t == mark_topic) & (p == mark_partition) & (o <= highest))
    return ~done


def max_offset_per_partition(df: DataFrame, topic="topic", partition="partition",
                             offset="offset") -> DataFrame:
    """Highest offset seen per (topic, partition), as progress marks."""
    return df.groupBy(F.col(topic).alias("topic"), F.col(partition).alias("partition")).agg(
        F.max(offset).alias("max_offset"))


def merge_marks(stored: DataFrame | None, seen: DataFrame) -> DataFrame:
    """Advance marks: the greater of the stored mark and the newest seen offset.

    Partitions without new offsets keep their mark; marks never move back.
    """
    seen = seen.select("topic", "partition", "max_offset")
    if stored is None:
        return seen
    return (stored.select("topic", "partition", "max_offset").unionByName(seen)
            .groupBy("topic", "partition").agg(F.max("max_offset").alias("max_offset")))


def duplicate_deliveries(*logs: DataFrame) -> DataFrame:
    """Coordinates delivered more than once, with the number of copies."""
    coords = reduce(lambda a, b: a.unionByName(b), [lg.select(*COORDINATES) for lg in logs])
    return (coords.groupBy(*COORDINATES).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def new_records_since_marks(logs: list[DataFrame], marks: DataFrame | None) -> DataFrame:
    """Per (topic, partition): records beyond the mark and the offsets they span."""
    coords = reduce(lambda a, b: a.unionByName(b), [lg.select(*COORDINATES) for lg in logs])
    collected = load_marks(marks)
    marked_pairs = {(t, p) for t, p, _ in collected}
    is_marked = (reduce(lambda a, b: a | b,
                        [(F.col("topic") == t) & (F.col("partition") == p) for t, p in marked_pairs])
                 if marked_pairs else F.lit(False))
    beyond = above_marks(collected)
    new_offset = F.when(beyond, F.col("offset"))
    return (coords.groupBy("topic", "partition").agg(
        F.count_distinct(new_offset).alias("new_records"),
        F.min(new_offset).alias("first_offset"),
        F.max(new_offset).alias("last_offset"),
        F.max(is_marked).alias("marked")))
