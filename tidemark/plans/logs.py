"""Jobs over the raw message logs and stored progress marks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import log as L
from tidemark.operators.envelope import parse_change_envelope
from tidemark.operators.evolution import CUSTOMERS, DRIVERS
from tidemark.operators.mirror import mirror_state
from tidemark.operators.trips import hourly_zone_stats
from tidemark.plans.trips import refined
from tidemark.settings import new_run_folder
from tidemark.sources.inputs import InputTables
from tidemark.sources.lakehouse import Lakehouse
from tidemark.sources.logs import log_range


def change_log_range(spark: SparkSession, folder: str, topic: str = DRIVERS.topic) -> DataFrame:
    """Records of one change topic after the stored marks, as stored."""
    inputs = InputTables(spark, folder)
    return log_range(inputs.change_messages, topic, inputs.offset_marks)


def new_records_since_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Per log partition: records beyond the mark and their offset span."""
    inputs = InputTables(spark, folder)
    return L.new_records_since_marks([inputs.change_messages, inputs.trip_messages], inputs.offset_marks)


def next_offset_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Stored marks advanced by the offsets seen in both logs.

    The marks are stored as a new progress entry (after the data they cover
    in a pipeline) and returned as read back.
    """
    inputs = InputTables(spark, folder)
    seen = L.max_offset_per_partition(L.drop_tombstones(inputs.change_messages)).unionByName(
        L.max_offset_per_partition(inputs.trip_messages))
    marks = L.merge_marks(inputs.offset_marks, seen)
    lake = Lakehouse(spark, new_run_folder(spark, "offset-marks"))
    lake.commit_progress("logs", marks, None, _clock())
    return lake.progress("logs").select("topic", "partition", "max_offset")


def _clock():
    from tidemark.plans.cdc import utc_now

    return utc_now()


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinates delivered more than once across both logs."""
    inputs = InputTables(spark, folder)
    return L.duplicate_deliveries(inputs.change_messages, inputs.trip_messages)


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """One labelled row count per input log and derived layer."""
    inputs = InputTables(spark, folder)
    cdc = parse_change_envelope(inputs.change_messages, F.current_timestamp(), exact_images=False)
    trips = refined(inputs)
    layers = {
        "change_messages": inputs.change_messages,
        "trip_messages": inputs.trip_messages,
        "cdc_bronze": L.distinct_coordinates(L.drop_tombstones(inputs.change_messages).select(*L.COORDINATES)),
        "customer_silver": mirror_state(cdc, CUSTOMERS),
        "driver_silver": mirror_state(cdc, DRIVERS),
        "trip_bronze": L.distinct_coordinates(inputs.trip_messages.select(*L.COORDINATES)),
        "trip_silver": trips,
        "trip_gold": hourly_zone_stats(trips),
    }
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(label).alias("label"), "rows")
              for label, df in layers.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
