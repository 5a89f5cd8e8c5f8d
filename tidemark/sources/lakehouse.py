"""Lakehouse tables on plain Parquet folders.

* Append tables (bronze): new rows are appended; rows whose log
  coordinates are already stored are skipped, so a rerun or a backfill over
  an ingested range adds nothing.
* Generation tables (change mirrors): each state is a new ``gen=<n>`` folder,
  current once the progress log names it.
* Day-partitioned tables (trip silver and gold): only the days present in a
  result are written, each to a new folder that one small entry makes current.
* Progress log: append-only ``(topic, partition, max_offset, updated_at,
  gen)`` rows.  Marks never move back, so the current mark of a partition is
  its greatest stored offset.
"""

from __future__ import annotations

import re
import time
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.log import above_marks

PROGRESS_SCHEMA = "topic string, partition int, max_offset bigint, updated_at timestamp, gen bigint"


def _missing_path(error: AnalysisException) -> bool:
    text = str(error)
    return "PATH_NOT_FOUND" in text or "Path does not exist" in text or "UNABLE_TO_INFER_SCHEMA" in text


class Lakehouse:
    """Tables under one root folder on shared storage."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Table folders that this object created, so it may remove them.
        self._created: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # -- reading ---------------------------------------------------------
    def read(self, name: str, schema: str | None = None) -> DataFrame | None:
        """The table, or None when it does not exist yet (first run)."""
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        try:
            # Resolving the path (and schema) here raises for a missing table.
            return reader.parquet(self.path(name))
        except AnalysisException as error:
            if _missing_path(error):
                return None
            raise

    def exists(self, name: str) -> bool:
        return self.read(name) is not None

    def file_count(self, name: str) -> int:
        """The number of files of an append table; it rises with every append."""
        files, place = self._folder(self.path(name))
        return len(files.globStatus(self.spark._jvm.org.apache.hadoop.fs.Path(place, "*.parquet")) or [])

    # -- append tables ---------------------------------------------------
    def ensure_table(self, name: str, schema: str, partition_by: list[str] | None = None) -> None:
        """Create an empty table with ``schema`` if it does not exist."""
        if self.exists(name):
            return
        self._created.add(self.path(name))
        writer = self.spark.createDataFrame([], schema).write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))

    def append(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        files, place = self._folder(self.path(name))
        if not files.exists(place):
            self._created.add(self.path(name))
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))

    def append_new(self, name: str, df: DataFrame, coordinates: list[str],
                   schema: str | None = None, bounds: list[dict] | None = None) -> DataFrame:
        """Append rows whose coordinates are not stored yet; returns them.

        ``bounds`` may give the offset range of each partition (``{group
        columns..., "_lo", "_hi"}``) when the caller already knows them.
        """
        existing = self.read(name, schema)
        fresh = df
        if existing is not None:
            if bounds is None:
                *groups, offset = coordinates
                bounds = [r.asDict() for r in df.groupBy(*groups)
                          .agg(F.min(offset).alias("_lo"), F.max(offset).alias("_hi")).collect()]
            if not bounds:
                return df
            fresh = self.without_stored(existing, df, coordinates, bounds)
        self.append(name, fresh)
        return fresh

    @staticmethod
    def without_stored(existing: DataFrame, df: DataFrame, coordinates: list[str], bounds: list[dict],
                       names: list[str] | None = None) -> DataFrame:
        """Rows of ``df`` whose coordinates, there called ``names``, are not in ``existing``.

        The stored side is read only within ``bounds``, the incoming offset
        range of each partition (literal predicates reach the scan), so the
        check stays proportional to the batch, not to the table.
        """
        *groups, offset = coordinates
        window = F.lit(False)
        for b in bounds:
            term = F.col(offset).between(b["_lo"], b["_hi"])
            for g in groups:
                term = term & (F.col(g) == b[g])
            window = window | term
        names = names or coordinates
        stored = existing.where(window).select(*[F.col(c).alias(n) for c, n in zip(coordinates, names)])
        return df.join(stored, names, "left_anti")

    # -- rewritten append tables -----------------------------------------
    def _folder(self, path: str):
        place = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return place.getFileSystem(self.spark._jsc.hadoopConfiguration()), place

    def current_name(self, name: str) -> str:
        """The table that holds the rows of ``name`` since its last rewrite."""
        entries = self.read(f"rewrites/{name}", "version bigint")
        version = None if entries is None else entries.agg(F.max("version")).first()[0]
        return name if version is None else f"{name}-{version}"

    def rewrite(self, name: str, df: DataFrame) -> list[str]:
        """Put ``df`` in place of an append table, which it may read.

        The rows go to a folder of their own, and one small file makes it
        current, so a crash leaves either the old table or the new one.  Nothing
        may append to the table meanwhile.  Old folders that this object created
        are removed; the others are returned, for their owner to remove.
        """
        version = time.time_ns()
        new = f"{name}-{version}"
        df.write.parquet(self.path(new))
        self.append(f"rewrites/{name}", self.spark.createDataFrame([(version,)], "version bigint").coalesce(1))
        files, place = self._folder(self.path(name))
        left = []
        for status in files.listStatus(place.getParent()):
            old = f"{self.path(name).rpartition('/')[0]}/{status.getPath().getName()}"
            if old == self.path(new) or not re.fullmatch(rf"{re.escape(self.path(name))}(-\d+)?", old):
                continue
            if old in self._created:
                files.delete(status.getPath(), True)
                self._created.discard(old)
            else:
                left.append(old)
        self._created.add(self.path(new))
        return left

    # -- generation tables -----------------------------------------------
    def write_generation(self, name: str, df: DataFrame) -> int:
        """Store a whole state in a folder of its own and return its number.
        Numbers rise with time, and no folder is ever written twice."""
        gen = time.time_ns()
        df.write.parquet(f"{self.path(name)}/gen={gen}")
        return gen

    def current_generation(self, name: str, consumer: str) -> DataFrame | None:
        """The state that the consumer's newest progress names."""
        _, gen = self.progress_state(consumer)
        return None if gen is None else self.spark.read.parquet(f"{self.path(name)}/gen={gen}")

    # -- day-partitioned tables ------------------------------------------
    def replace_days(self, name: str, df: DataFrame, day: str) -> None:
        """Replace the days present in ``df``; keep all others.

        The new rows go to a folder of their own, and the entry that names it
        for its days is a single file.  A crash before that leaves every day as
        it was, and nothing is deleted, so ``df`` may read the days it replaces.
        """
        version = time.time_ns()
        df.write.partitionBy(day).parquet(f"{self.path(name)}/version={version}")
        written = self.spark.read.parquet(f"{self.path(name)}/version={version}").select(F.col(day).cast("date").alias("day")).distinct()
        self.append(f"days/{name}", written.withColumn("version", F.lit(version)).coalesce(1))

    def read_days(self, name: str, day: str, days: list | None = None) -> DataFrame | None:
        """The current rows of ``days``, or of all days; None without any."""
        entries = self.read(f"days/{name}", "day date, version bigint")
        if entries is None:
            return None
        # One small row per day.
        current = entries.groupBy("day").agg(F.max("version").alias("version")).collect()
        folders = [f"{self.path(name)}/version={r['version']}/{day}={r['day'] or '__HIVE_DEFAULT_PARTITION__'}" for r in current if days is None or r["day"] in days]
        if not folders:
            return None
        return self.spark.read.option("basePath", self.path(name)).parquet(*folders).drop("version").withColumn(day, F.col(day).cast("date"))

    def replace(self, name: str, df: DataFrame) -> None:
        """Replace the whole table (derived tables rebuilt on every run)."""
        df.write.mode("overwrite").parquet(self.path(name))

    # -- progress --------------------------------------------------------
    def progress(self, consumer: str) -> DataFrame | None:
        """Current marks of a consumer, or None on its first run."""
        log = self.read(f"progress/{consumer}", PROGRESS_SCHEMA)
        if log is None:
            return None
        return log.groupBy("topic", "partition").agg(F.max("max_offset").alias("max_offset"))

    def progress_state(self, consumer: str) -> tuple[list[tuple[str, int, int]], int | None]:
        """Current marks ``[(topic, partition, max_offset)]`` and generation,
        in one small read; ``([], None)`` on the first run.  The newest
        generation's marks count alone, so a restored state has its own."""
        log = self.read(f"progress/{consumer}", PROGRESS_SCHEMA)
        if log is None:
            return [], None
        rows = log.groupBy("topic", "partition").agg(
            F.max("gen").alias("g"), F.max_by("max_offset", F.struct("gen", "max_offset")).alias("m")).collect()
        gen = max((r["g"] for r in rows if r["g"] is not None), default=None)
        return [(r["topic"], r["partition"], r["m"]) for r in rows if r["g"] == gen], gen

    def commit_marks(self, consumer: str, marks: dict, gen: int | None, clock: datetime) -> None:
        """Append marks ``{(topic, partition): max_offset}`` for ``gen``."""
        self.commit_mark_entries(consumer, [(t, p, m, gen) for (t, p), m in marks.items()], clock)

    def commit_mark_entries(self, consumer: str, entries: list[tuple], clock: datetime) -> None:
        """Append ``(topic, partition, max_offset, gen)`` progress entries."""
        rows = [(t, int(p), int(m), clock, None if g is None else int(g)) for t, p, m, g in entries]
        # One file, so that either all marks of a commit are there or none.
        self.append(f"progress/{consumer}", self.spark.createDataFrame(rows, PROGRESS_SCHEMA).coalesce(1))

    def commit_progress(self, consumer: str, marks: DataFrame, gen: int | None,
                        clock: datetime) -> None:
        """Append the consumer's marks; call only after the data they cover."""
        rows = marks.select("topic", F.col("partition").cast("int"), F.col("max_offset").cast("bigint"),
                            F.lit(clock).cast("timestamp").alias("updated_at"),
                            F.lit(gen).cast("bigint").alias("gen"))
        self.append(f"progress/{consumer}", rows)

    def new_since(self, df: DataFrame, consumer: str, topic="topic", partition="partition",
                  offset="offset") -> DataFrame:
        """Rows of ``df`` beyond the consumer's marks."""
        marks = self.progress(consumer)
        if marks is None:
            return df
        collected = [(r["topic"], r["partition"], r["max_offset"]) for r in marks.collect()]
        return df.where(above_marks(collected, F.col(topic), F.col(partition), F.col(offset)))
