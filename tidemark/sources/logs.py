"""Message-log sources, batch and streaming.

On a cluster the logs come from Kafka (``format="kafka"`` with
``kafka.bootstrap.servers`` and ``subscribe`` options); any source that
yields Kafka's columns works, including Parquet files of log records.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.log import above_marks, distinct_coordinates, load_marks

LOG_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, "
              "timestamp timestamp, timestampType int")


def read_log(spark: SparkSession, path: str | None = None, fmt: str = "parquet",
             options: dict | None = None) -> DataFrame:
    """Batch read of a whole log."""
    reader = spark.read.format(fmt).options(**(options or {}))
    return reader.load(path) if path is not None else reader.load()


def log_range(log: DataFrame, topic: str | None = None, marks: DataFrame | None = None,
              end_offsets: dict | None = None) -> DataFrame:
    """Bounded read: records after the stored marks up to the end offsets.

    Start is exclusive (the mark was processed); a partition without a mark
    starts at its earliest offset.  ``end_offsets`` maps (topic, partition)
    to an inclusive upper bound; by default the latest offset.  The bounds
    are literal predicates, so they reach the scan.  Records are returned
    unchanged, repeated deliveries and tombstones included.
    """
    rows = log if topic is None else log.where(F.col("topic") == topic)
    collected = load_marks(marks.where(F.col("topic") == topic) if (marks is not None and topic) else marks)
    rows = rows.where(above_marks(collected))
    if end_offsets:
        for (t, p), end in end_offsets.items():
            rows = rows.where(~((F.col("topic") == t) & (F.col("partition") == p)) | (F.col("offset") <= end))
    return rows


def table_files(folder: str, name: str) -> str:
    """A pattern for a file stream of the table ``name``, which may be one file
    or a folder of part files."""
    return f"{folder.rstrip('/')}/{name}.parquet*"


def stream_log(spark: SparkSession, path: str | None, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Streaming read of a log from its earliest record.

    For Kafka pass ``fmt="kafka"`` and ``options`` with
    ``startingOffsets="earliest"`` and ``maxOffsetsPerTrigger``.
    """
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if fmt != "kafka":
        reader = reader.schema(LOG_SCHEMA)
    return reader.load(path) if fmt != "kafka" else reader.load()


# Offsets that a micro-batch of the trip stream reads at most.
MAX_OFFSETS_PER_TRIGGER = 50_000

# Files that one task cuts from a stored log, about.
FILES_PER_RANGE = 8

# Trip log stream options on Kafka, from the earliest offset.
TRIP_STREAM_OPTIONS = {"startingOffsets": "earliest", "maxOffsetsPerTrigger": str(MAX_OFFSETS_PER_TRIGGER)}


def capped_log_stream(log: DataFrame, folder: str, most: int = MAX_OFFSETS_PER_TRIGGER) -> DataFrame:
    """A stream of a stored log whose micro-batches read ``most`` offsets at most.

    Kafka caps a micro-batch itself; a file stream always reads whole files.  So
    the log is first cut into files of up to ``most`` records in ``folder``, in
    the order of partition and offset and without repeated deliveries, and the
    stream takes one file at a time.  A folder that holds the cut log already is
    used as it is, so a restarted stream finds the files it knows.
    """
    spark = log.sparkSession
    place = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(spark._jvm.org.apache.hadoop.fs.Path(place, "_SUCCESS")):
        # Ranges of several files each: only the last file of a range is not full.
        parts = max(1, ceil(log.count() / (FILES_PER_RANGE * most)))
        order = ["topic", "partition", "offset"]
        # Repeated deliveries fall into one range, so the log is moved once.
        distinct_coordinates(log.repartitionByRange(parts, *order)).sortWithinPartitions(*order) \
            .write.mode("overwrite").option("maxRecordsPerFile", most).parquet(folder)
        # A file stream takes the oldest files first; names follow the order of the log.
        cut = sorted(str(f.getPath()) for f in files.listStatus(place) if f.getPath().getName().startswith("part-"))
        first = min(f.getModificationTime() for f in files.listStatus(place)) - 1000 * len(cut)
        for i, name in enumerate(cut):
            files.setTimes(spark._jvm.org.apache.hadoop.fs.Path(name), first + 1000 * i, -1)
    return stream_log(spark, folder, options={"maxFilesPerTrigger": 1})


def kafka_log_stream(spark: SparkSession, bootstrap: str, topics: list[str],
                     options: dict | None = None) -> DataFrame:
    """A Kafka stream of the given topics with Kafka's own columns."""
    opts = {"kafka.bootstrap.servers": bootstrap, "subscribe": ",".join(topics), **TRIP_STREAM_OPTIONS,
            **(options or {})}
    return stream_log(spark, None, fmt="kafka", options=opts)


def kafka_log_range(spark: SparkSession, bootstrap: str, topic: str, starting: str = "earliest",
                    ending: str = "latest") -> DataFrame:
    """A bounded Kafka read of one topic between offset bounds (JSON offset
    specs or ``earliest``/``latest``)."""
    return read_log(spark, None, fmt="kafka", options={
        "kafka.bootstrap.servers": bootstrap, "subscribe": topic,
        "startingOffsets": starting, "endingOffsets": ending})
