"""Size-checked broadcast of lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A lookup is broadcast only below this many rows; above it the join is a
# shuffle join, which adaptive execution can still split when skewed.
MAX_BROADCAST_ROWS = 1_000_000


def checked_broadcast(lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(lookup)`` when it has at most ``max_rows`` rows, else the
    lookup unchanged.  Counting stops as soon as the bound is passed."""
    if lookup.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(lookup)
    return lookup


def zone_lookup(zones: DataFrame) -> DataFrame:
    """Zone file as ``(location_id INT, zone, borough)``, size-checked."""
    lookup = zones.select(F.col("LocationID").cast("int").alias("location_id"),
                          F.col("Zone").alias("zone"), F.col("Borough").alias("borough"))
    return checked_broadcast(lookup)
