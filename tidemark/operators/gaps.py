"""Records that a stored log is missing, as ranges of offsets.

The highest stored offset says nothing about holes below it.  Both sides are
therefore summarised as bitmaps of offsets, one for every 32,768 of them, which
repeated deliveries don't change.  Only where the bitmaps differ are single
records compared, so a check that finds little also shuffles little.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.sequence import running_islands
from tidemark.settings import materialize

COORDINATES = ["topic", "partition", "offset"]
_BLOCK = ["topic", "partition", "block"]


def _blocks(rows: DataFrame) -> DataFrame:
    return rows.groupBy("topic", "partition", F.bitmap_bucket_number("offset").alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("offset")).alias("held"), F.min("offset").alias("first"))


def compare_offsets(log: DataFrame, stored: DataFrame) -> DataFrame:
    """``topic, partition, offset, missing`` for the records of all blocks of
    offsets in which ``stored`` lacks some of ``log``, and one row for each of
    the other blocks.  Both inputs have the columns of a log coordinate, none
    of them null."""
    theirs = _blocks(stored).select(*_BLOCK, F.col("held").alias("stored"))
    blocks = materialize(_blocks(log).join(theirs, _BLOCK, "left").select(*_BLOCK, "first", (~F.col("held").eqNullSafe(F.col("stored"))).alias("differs")), "offset-blocks")
    inside = lambda rows: rows.select(*COORDINATES, F.bitmap_bucket_number("offset").alias("block")).join(blocks.where("differs"), _BLOCK, "left_semi").select(*COORDINATES).distinct()
    records = inside(log).join(inside(stored).withColumn("found", F.lit(True)), COORDINATES, "left").select(*COORDINATES, F.col("found").isNull().alias("missing"))
    return records.unionByName(blocks.where("NOT differs").select("topic", "partition", F.col("first").alias("offset"), F.lit(False).alias("missing")))


def missing_ranges(compared: DataFrame) -> DataFrame:
    """``topic, partition, first_offset, last_offset, records``: the longest runs
    of missing records of :func:`compare_offsets` without a stored one between
    them.  Offsets that the log doesn't hold never split a run."""
    runs = running_islands(compared, COORDINATES, {"missing": "missing"})
    return runs.groupBy("topic", "partition", "island").agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.count("*").alias("records")).drop("island")
