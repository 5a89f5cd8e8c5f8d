"""A feed of what each merge changed in a mirror, for those who follow it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.evolution import CUSTOMERS, MirrorSpec
from tidemark.operators.versions import version_changes
from tidemark.plans.cdc import GENERATION_SCHEMA, ingest_changes, read_versions, store_daily_generations, utc_now
from tidemark.settings import new_run_folder
from tidemark.sources.inputs import InputTables
from tidemark.sources.lakehouse import PROGRESS_SCHEMA, Lakehouse

_FEED_COLUMNS = ("generation", "id", "log_date", "change")


def publish_changes(lake: Lakehouse, spec: MirrorSpec, clock: datetime) -> DataFrame:
    """Append the changes of all generations that aren't in the feed yet, and
    return the feed.

    The changes go to a folder of their own, and one progress entry publishes it,
    so a restart neither repeats nor skips one.  A generation must be complete,
    its day over, before it is published.  A source column named like one of the
    feed's own is compared but left out.
    """
    consumer = f"feed_{spec.name}"
    marks, part = lake.progress_state(consumer)
    published = max((m for *_, m in marks), default=0)
    # One row per day.
    days = lake.read(f"generations/{spec.name}", GENERATION_SCHEMA).groupBy(F.col("generation").alias("batch")).agg(F.max("log_date").alias("log_date"))
    newest = days.agg(F.max("batch")).first()[0] or 0
    if part is None or newest > published:
        changes = version_changes(read_versions(lake, spec), spec, published)
        columns = [c for c in changes.schema["row"].dataType.names if c.lower() not in _FEED_COLUMNS]
        rows = changes.join(days, "batch").select(F.col("batch").alias("generation"), "id", "log_date", "change", *[F.col("row")[c].alias(c) for c in columns])
        part = lake.write_generation(f"feed/{spec.name}", rows)
        lake.commit_marks(consumer, {(spec.topic, 0): newest}, part, clock)
    return read_feed(lake, spec)


def read_feed(lake: Lakehouse, spec: MirrorSpec) -> DataFrame:
    """All published changes; columns that came later are NULL before."""
    # One small row per publication.
    parts = lake.read(f"progress/feed_{spec.name}", PROGRESS_SCHEMA).select("gen").distinct().collect()
    return lake.spark.read.option("mergeSchema", True).parquet(*[lake.path(f"feed/{spec.name}/gen={r['gen']}") for r in sorted(parts)])


def mirror_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """What each daily merge inserted, updated and deleted in the customer mirror."""
    lake = Lakehouse(spark, new_run_folder(spark, "mirror-changelog"))
    ingest_changes(lake, InputTables(spark, folder).change_messages, [CUSTOMERS.topic], utc_now())
    store_daily_generations(lake, CUSTOMERS)
    return publish_changes(lake, CUSTOMERS, utc_now())
