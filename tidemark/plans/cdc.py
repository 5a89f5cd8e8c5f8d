"""Change-capture jobs: bronze ingest, mirror merges, history and reports."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.decimal import decode_connector_decimal
from tidemark.functions.json import image_map
from tidemark.operators.envelope import (
    BRONZE_COLUMNS,
    UPSERT_OPS,
    applicable_changes,
    change_bronze,
    change_rejects,
    parse_change_envelope,
    with_change_fields,
)
from tidemark.operators.evolution import (
    CUSTOMERS,
    DRIVERS,
    MIRRORS,
    MirrorSpec,
    classify_keys,
    empty_mirror,
    evolved_columns,
    image_keys,
)
from tidemark.operators.log import (
    COORDINATES,
    distinct_coordinates,
    load_marks,
    above_marks,
    max_offset_per_partition,
)
from tidemark.operators.merge import latest_changes, latest_per_key, merge_outcomes
from tidemark.operators.mirror import (
    apply_winners,
    mirror_state,
    mirror_winners,
    state_columns,
)
from tidemark.operators.sequence import ordered_sequence
from tidemark.operators.versions import row_versions, rows_after, state_after
from tidemark.settings import materialize, new_run_folder
from tidemark.sources.inputs import InputTables
from tidemark.sources.lakehouse import Lakehouse
from tidemark.sources.logs import log_range

BRONZE_TABLE = "cdc_bronze"
# Records that left bronze, with its columns.
ARCHIVE_TABLE = "cdc_archive"
BRONZE_SCHEMA = (
    "op string, ts_ms bigint, source_lsn bigint, before_json string, after_json string, "
    "value_json string, kafka_topic string, kafka_partition int, kafka_offset bigint, "
    "kafka_timestamp timestamp, ingested_at timestamp"
)
BRONZE_COORDINATES = ["kafka_topic", "kafka_partition", "kafka_offset"]


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def offset_bounds(log: DataFrame) -> dict:
    """Lowest and highest offset per (topic, partition) of a log, read from
    the coordinate columns only."""
    rows = log.groupBy("topic", "partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi")).collect()
    return {(r["topic"], r["partition"]): (r["lo"], r["hi"]) for r in rows}


# ---------------------------------------------------------------------------
# Stored pipeline: bronze ingest and mirror merges
# ---------------------------------------------------------------------------

def ingest_changes(lake: Lakehouse, log: DataFrame, topics: list[str], clock: datetime,
                   marks: DataFrame | None = None, skip_stored: bool = True) -> DataFrame:
    """Bounded read of each change topic into the append-only bronze table.

    The upper bounds are fixed when the run starts; coordinates already in
    bronze are skipped, so reruns and backfills add nothing.  With
    ``skip_stored=False`` every record is appended again (plain append);
    the mirrors tolerate the repeats.  Returns the rows appended.
    """
    topic_log = log_range(log.where(F.col("topic").isin(*topics)), marks=marks)
    bounds = offset_bounds(topic_log)
    bounded = log_range(topic_log, end_offsets={k: hi for k, (_, hi) in bounds.items()})
    table = lake.current_name(BRONZE_TABLE)
    if not skip_stored or not lake.exists(table):
        # First run (nothing stored to skip) or plain append.
        rows = change_bronze(bounded, F.lit(clock)).select(*BRONZE_COLUMNS)
        lake.append(table, rows)
        lake.ensure_table(table, BRONZE_SCHEMA)
        return rows
    ranges = [{"kafka_topic": t, "kafka_partition": p, "_lo": lo, "_hi": hi} for (t, p), (lo, hi) in bounds.items()]
    # Stored records leave before the parse: the messages are sorted once, for
    # both steps, and without the images that the parse adds to them.
    fresh = lake.without_stored(lake.read(table, BRONZE_SCHEMA), distinct_coordinates(bounded), BRONZE_COORDINATES, ranges, list(COORDINATES))
    rows = parse_change_envelope(fresh, F.lit(clock)).select(*BRONZE_COLUMNS)
    if ranges:
        lake.append(table, rows)
    return rows


def read_bronze(lake: Lakehouse) -> DataFrame:
    return lake.read(lake.current_name(BRONZE_TABLE), BRONZE_SCHEMA)


def read_mirror(lake: Lakehouse, spec: MirrorSpec) -> DataFrame:
    """The current mirror: the generation that the newest progress names.
    Before the first merge it has its declared columns and no rows."""
    state = lake.current_generation(f"silver/{spec.name}", f"silver_{spec.name}")
    return empty_mirror(lake.spark, spec, evolved_columns(spec, [])) if state is None else state


class MirrorRefresh:
    """One incremental merge of a mirror table from bronze.

    ``write_state`` stores the next state as a new generation; ``commit`` then
    records it with its progress (highest offset per partition, rejected
    records included), which makes both current at once.  After a failure
    between the two the old state and progress still hold, and the next
    refresh applies the same records again.  Only marks (one row per log
    partition) and key names reach the driver.
    """

    def __init__(self, lake: Lakehouse, spec: MirrorSpec, clock: datetime,
                 batch: DataFrame | None = None):
        self.lake, self.spec, self.clock = lake, spec, clock
        self.consumer = f"silver_{spec.name}"
        self.marks, self.gen = lake.progress_state(self.consumer)
        if batch is None:
            bronze = read_bronze(lake).where(F.col("kafka_topic") == spec.topic)
            batch = bronze.where(above_marks(self.marks, *[F.col(c) for c in BRONZE_COORDINATES]))
        self.batch = batch
        self.seen: list[tuple] = []

    def current(self) -> DataFrame:
        return read_mirror(self.lake, self.spec)

    def write_state(self) -> bool:
        """Store the next state; False (and no write) for an empty batch."""
        seen = max_offset_per_partition(self.batch, *BRONZE_COORDINATES).collect()
        if not seen:
            return False
        self.seen = [(r["topic"], r["partition"], r["max_offset"]) for r in seen]
        # Stored once: key discovery and the merge read it.
        winners = materialize(mirror_winners(self.batch, self.spec), f"winners-{self.spec.name}")
        state = None if self.gen is None else self.current()
        columns = state_columns(self.spec, state, winners)
        self.gen = self.lake.write_generation(f"silver/{self.spec.name}", apply_winners(state, winners, self.spec, columns))
        return True

    def commit(self) -> None:
        marks = {(t, p): m for t, p, m in self.marks}
        for t, p, m in self.seen:
            marks[(t, p)] = max(m, marks.get((t, p), m))
        self.lake.commit_marks(self.consumer, marks, self.gen, self.clock)

    def run(self) -> DataFrame:
        if self.write_state():
            self.commit()
        return self.current()


def store_mirror(lake: Lakehouse, spec: MirrorSpec, state: DataFrame, marks: DataFrame, clock: datetime) -> DataFrame:
    """Make ``state`` and the progress ``marks`` that it matches current."""
    gen = lake.write_generation(f"silver/{spec.name}", state)
    lake.commit_marks(f"silver_{spec.name}", {(t, p): m for t, p, m in load_marks(marks)}, gen, clock)
    return read_mirror(lake, spec)


def seed_mirror(lake: Lakehouse, spec: MirrorSpec, marks: DataFrame, clock: datetime) -> DataFrame:
    """Build the state that matches stored marks and record it as current.

    The state is rebuilt from bronze records at or below the marks and
    stored with the marks as its progress.
    """
    marks = marks.where(F.col("topic") == spec.topic).select("topic", "partition", "max_offset")
    bronze = read_bronze(lake).where(F.col("kafka_topic") == spec.topic)
    done = bronze.where(~above_marks(load_marks(marks), *[F.col(c) for c in BRONZE_COORDINATES]))
    return store_mirror(lake, spec, mirror_state(done, spec), marks, clock)


# ---------------------------------------------------------------------------
# Jobs over an input folder
# ---------------------------------------------------------------------------

def cdc_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest both change topics into bronze; one row per log coordinate."""
    inputs = InputTables(spark, folder)
    lake = Lakehouse(spark, new_run_folder(spark, "cdc-bronze"))
    ingest_changes(lake, inputs.change_messages, [m.topic for m in MIRRORS], utc_now())
    return read_bronze(lake).select(*BRONZE_COLUMNS)


def _mirror_pipeline(spark: SparkSession, folder: str, spec: MirrorSpec) -> DataFrame:
    inputs = InputTables(spark, folder)
    lake = Lakehouse(spark, new_run_folder(spark, f"cdc-silver-{spec.name}"))
    clock = utc_now()
    ingest_changes(lake, inputs.change_messages, [spec.topic], clock)
    return MirrorRefresh(lake, spec, clock).run()


def cdc_silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customer mirror from the whole change log, merged and stored."""
    return _mirror_pipeline(spark, folder, CUSTOMERS)


def cdc_silver_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Driver mirror from the whole change log, merged and stored."""
    return _mirror_pipeline(spark, folder, DRIVERS)


def _incremental(spark: SparkSession, folder: str, spec: MirrorSpec, label: str):
    inputs = InputTables(spark, folder)
    lake = Lakehouse(spark, new_run_folder(spark, label))
    clock = utc_now()
    ingest_changes(lake, inputs.change_messages, [spec.topic], clock)
    seed_mirror(lake, spec, inputs.offset_marks, clock)
    return inputs, lake, clock


def _incremental_mirror(spark: SparkSession, folder: str, spec: MirrorSpec) -> DataFrame:
    _, lake, clock = _incremental(spark, folder, spec, f"cdc-incremental-{spec.name}")
    return MirrorRefresh(lake, spec, clock).run()


def cdc_incremental_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Restart the customer mirror from stored marks and apply newer records."""
    return _incremental_mirror(spark, folder, CUSTOMERS)


def cdc_incremental_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Restart the driver mirror from stored marks and apply newer records."""
    return _incremental_mirror(spark, folder, DRIVERS)


def cdc_replay_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Re-ingest the processed range, run the incremental merge twice.

    The second ingest adds no bronze rows and the second merge finds no new
    records, so neither the state nor the progress changes.
    """
    inputs, lake, clock = _incremental(spark, folder, CUSTOMERS, "cdc-backfill")
    ingest_changes(lake, inputs.change_messages, [CUSTOMERS.topic], clock)
    MirrorRefresh(lake, CUSTOMERS, clock).run()
    return MirrorRefresh(lake, CUSTOMERS, clock).run()


def cdc_crash_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Recover after a failure between the state write and the progress write.

    The first refresh writes its state and stops before recording progress;
    the next refresh still sees the old progress and generation, applies the
    same batch again and commits.  Nothing is lost or applied twice.
    """
    _, lake, clock = _incremental(spark, folder, CUSTOMERS, "cdc-crash")
    interrupted = MirrorRefresh(lake, CUSTOMERS, clock)
    interrupted.write_state()
    return MirrorRefresh(lake, CUSTOMERS, clock).run()


GENERATION_SCHEMA = "generation bigint, log_date date, topic string, partition int, max_offset bigint, row_count bigint"


def daily_marks(bronze: DataFrame) -> list[tuple[date, dict[int, int]]]:
    """Per UTC day of record time: the highest offset of each log partition
    among the records of that day or earlier.  One small row per day and
    partition reaches the driver."""
    tops = bronze.groupBy(F.to_date("kafka_timestamp").alias("day"), "kafka_partition").agg(F.max("kafka_offset").alias("top")).orderBy("day").collect()
    marks: dict[int, int] = {}
    days: list[tuple[date, dict[int, int]]] = []
    for day in sorted({r["day"] for r in tops}):
        marks = marks | {r["kafka_partition"]: max(r["top"], marks.get(r["kafka_partition"], r["top"])) for r in tops if r["day"] == day}
        days.append((day, marks))
    return days


def _store_versions(lake: Lakehouse, spec: MirrorSpec, changes: DataFrame, marks: list[tuple[int, date, dict[int, int]]]) -> DataFrame:
    """Store the row versions of ``changes`` and then, in one file, the marks of
    each batch, so no batch is there without its rows."""
    lake.replace(f"versions/{spec.name}", row_versions(changes))
    versions = read_versions(lake, spec)
    rows = lake.spark.createDataFrame([(batch, day, spec.topic, p, m) for batch, day, marked in marks for p, m in marked.items()],
                                      "batch bigint, log_date date, topic string, partition int, max_offset bigint")
    counted = rows.join(rows_after(versions, rows), "batch").withColumnRenamed("batch", "generation")
    lake.replace(f"generations/{spec.name}", counted.select(*[c.split()[0] for c in GENERATION_SCHEMA.split(", ")]).coalesce(1))
    return lake.read(f"generations/{spec.name}", GENERATION_SCHEMA)


def read_versions(lake: Lakehouse, spec: MirrorSpec) -> DataFrame:
    return lake.read(f"versions/{spec.name}", "id bigint, since bigint, until bigint, op string, after_json string")


def cdc_batched_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the customer log one UTC day of record time at a time.

    Each day's winners replace whole rows, later days winning even over a
    newer change time.  The state after every day is stored with its progress.
    """
    inputs = InputTables(spark, folder)
    lake = Lakehouse(spark, new_run_folder(spark, "cdc-batched"))
    ingest_changes(lake, inputs.change_messages, [CUSTOMERS.topic], utc_now())
    bronze = read_bronze(lake)
    number = lambda day: (day - date(1970, 1, 1)).days
    changes = applicable_changes(bronze, CUSTOMERS.topic).withColumn("batch", F.unix_date(F.to_date("timestamp")).cast("bigint"))
    _store_versions(lake, CUSTOMERS, changes, [(number(day), day, marks) for day, marks in daily_marks(bronze)])
    return state_after(read_versions(lake, CUSTOMERS), CUSTOMERS)


def store_daily_generations(lake: Lakehouse, spec: MirrorSpec) -> DataFrame:
    """Store the state of a mirror after each of its daily merges, with its marks.

    A day's marks are the highest offsets among records of that day or
    earlier, and its merge takes what lies between the day before's marks and
    its own.  Returns ``generation, log_date, topic, partition, max_offset,
    row_count``, counting generations from 1.  The log is read once for all."""
    bronze = read_bronze(lake).where(F.col("kafka_topic") == spec.topic)
    days = daily_marks(bronze)
    moved = [day for i, day in enumerate(days) if not i or day[1] != days[i - 1][1]]
    tops = lake.spark.createDataFrame([(p, [m[p] for _, m in moved if p in m], sum(p not in m for _, m in moved)) for p in (moved[-1][1] if moved else {})],
                                      "partition int, tops array<bigint>, before bigint")
    # Few numbers: one per day and log partition.
    batch = F.col("before") + F.size(F.filter("tops", lambda top: top < F.col("offset"))) + 1
    changes = applicable_changes(bronze, spec.topic).join(F.broadcast(tops), "partition").withColumn("batch", batch)
    return _store_versions(lake, spec, changes, [(i, day, marks) for i, (day, marks) in enumerate(moved, start=1)])


def restore_mirror(lake: Lakehouse, spec: MirrorSpec, generation: DataFrame, clock: datetime) -> DataFrame:
    """Make an earlier generation current again, together with its marks.

    ``generation`` has its rows of :func:`store_daily_generations`; none
    restores the state before the first merge."""
    number = generation.select(F.max("generation")).first()[0]
    state = empty_mirror(lake.spark, spec, evolved_columns(spec, [])) if number is None else state_after(read_versions(lake, spec), spec, number)
    return store_mirror(lake, spec, state, generation, clock)


def mirror_generations(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored daily generation of both mirrors: its marks and row count."""
    lake = Lakehouse(spark, new_run_folder(spark, "mirror-generations"))
    ingest_changes(lake, InputTables(spark, folder).change_messages, [m.topic for m in MIRRORS], utc_now())
    customers, drivers = (store_daily_generations(lake, spec) for spec in MIRRORS)
    return customers.unionByName(drivers).select("topic", "generation", "partition", "log_date", "max_offset", "row_count")


RESTORE_BEFORE = date(2026, 3, 16)


def mirror_restore(spark: SparkSession, folder: str, before: date = RESTORE_BEFORE) -> DataFrame:
    """Undo a bad merge: restore the last generation of customers from before a
    day, then merge everything beyond its marks.  Returns the mirror at both
    points, as stages ``restored`` and ``caught_up``."""
    lake = Lakehouse(spark, new_run_folder(spark, "mirror-restore"))
    ingest_changes(lake, InputTables(spark, folder).change_messages, [CUSTOMERS.topic], utc_now())
    old = store_daily_generations(lake, CUSTOMERS).where(F.col("log_date") < F.lit(before))
    newest = old.select(F.max("generation")).first()[0]
    restored = restore_mirror(lake, CUSTOMERS, old.where(F.col("generation") == newest) if newest is not None else old, utc_now())
    caught_up = MirrorRefresh(lake, CUSTOMERS, utc_now()).run()
    return restored.withColumn("stage", F.lit("restored")).unionByName(caught_up.withColumn("stage", F.lit("caught_up")), allowMissingColumns=True) \
        .select("stage", *caught_up.columns)


def state_as_of_with_marks(bronze: DataFrame, spec: MirrorSpec, as_of_ms: int) -> tuple[DataFrame, DataFrame]:
    """The mirror as it stood at ``as_of_ms`` and the progress that matches.

    Rebuilt from the change log alone, so a bad merge can be undone by
    storing both as the current generation and marks.
    """
    included = bronze.where((F.col("kafka_topic") == spec.topic) & (F.col("ts_ms") <= F.lit(as_of_ms)))
    marks = max_offset_per_partition(included, *BRONZE_COORDINATES)
    return mirror_state(included, spec), marks


AS_OF = datetime(2026, 3, 16, 0, 0, 0)


def state_as_of(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Customer mirror as of a past time, stored as current with the progress
    that matches it, so that the next merge continues from there."""
    bronze = parse_change_envelope(InputTables(spark, folder).change_messages, F.current_timestamp())
    as_of_ms = int(as_of.replace(tzinfo=timezone.utc).timestamp() * 1000)
    lake = Lakehouse(spark, new_run_folder(spark, "state-as-of"))
    return store_mirror(lake, CUSTOMERS, *state_as_of_with_marks(bronze, CUSTOMERS, as_of_ms), utc_now())


# ---------------------------------------------------------------------------
# Read-only reports over the change log
# ---------------------------------------------------------------------------

def _bronze(inputs: InputTables) -> DataFrame:
    """Parsed change records, repeated deliveries included.

    Jobs that count records remove the repeats after narrowing the rows;
    jobs that keep the latest record per key need not, since a repeat is an
    identical copy.
    """
    return parse_change_envelope(inputs.change_messages, F.current_timestamp(), exact_images=False)


def _changes(inputs: InputTables, topic: str | None = None) -> DataFrame:
    return applicable_changes(_bronze(inputs), topic, distinct=True)


def customer_state(spark: SparkSession, folder: str) -> DataFrame:
    """Current customers from the whole log, computed without storing."""
    return mirror_state(_bronze(InputTables(spark, folder)), CUSTOMERS)


def driver_state(spark: SparkSession, folder: str) -> DataFrame:
    """Current drivers from the whole log, computed without storing."""
    return mirror_state(_bronze(InputTables(spark, folder)), DRIVERS)


def discover_new_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Keys of winning images that are not base columns, with flags."""
    winners = latest_changes(_changes(InputTables(spark, folder)))
    keys = image_keys(winners)
    parts = [classify_keys(keys.where(F.col("topic") == m.topic), m) for m in MIRRORS]
    out = parts[0].unionByName(parts[1])
    return out.select("topic", "json_key", "safe", "clash", "images")


def cdc_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine change records that cannot be applied, with the reason."""
    inputs = InputTables(spark, folder)
    lake = Lakehouse(spark, new_run_folder(spark, "cdc-rejects"))
    rejects = change_rejects(_bronze(inputs)).dropDuplicates(BRONZE_COORDINATES)
    lake.replace("quarantine/cdc_rejects", rejects)
    return lake.read("quarantine/cdc_rejects")


def _timeline(inputs: InputTables, spec: MirrorSpec, fields: dict[str, str]) -> DataFrame:
    changes = _changes(inputs, spec.topic)
    seq = ordered_sequence(changes, ["id"], ["ts_ms", "lsn", "offset", "partition"], lead=["ts_ms", "offset"])
    image = image_map(F.col("after_json"))
    is_del = F.col("op") == "d"

    def field(name: str, kind: str) -> Column:
        text = F.col("_image")[name]
        if kind == "DOUBLE":
            value = text.try_cast("double")
        elif kind == "BOOLEAN":
            value = F.when(text == "true", True).when(text == "false", False).cast("boolean")
        else:
            value = text
        return F.when(~is_del, value).alias(name)

    return seq.withColumn("_image", image).select(
        F.col("id").cast("bigint").alias("id"),
        F.col("seq").alias("version"),
        "op",
        F.timestamp_millis("ts_ms").alias("valid_from"),
        F.when(F.col("next_offset").isNotNull(), F.timestamp_millis("next_ts_ms")).alias("valid_to"),
        *[field(n, k) for n, k in fields.items()],
        (F.col("next_offset").isNull() & ~is_del).alias("is_current"),
    )


def customer_change_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every customer with its validity interval."""
    return _timeline(InputTables(spark, folder), CUSTOMERS,
                     {"name": "STRING", "email": "STRING", "country": "STRING"})


def driver_change_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every driver: rating, city and active flag."""
    return _timeline(InputTables(spark, folder), DRIVERS,
                     {"rating": "DOUBLE", "city": "STRING", "active": "BOOLEAN"})


def field_changes(changes: DataFrame) -> DataFrame:
    """What each change of a source row altered, one row per version and field.

    ``changes`` are applicable changes without repeats.  A version's image is
    compared with the one before it; a delete or a missing image has no
    fields, and a missing key equals JSON null.
    """
    fields = changes.withColumn("image", F.when(F.col("op") != "d", F.col("after_json")))
    seq = ordered_sequence(fields, ["id"], ["ts_ms", "lsn", "offset", "partition"], lead=["image", "op", "ts_ms"])

    def step(version: Column, old: Column, new: Column, op: str, ts_ms: str) -> Column:
        return F.struct(version.alias("version"), old.alias("old"), new.alias("new"), F.col(op).alias("op"), F.col(ts_ms).alias("ts_ms"))

    # Each row leads to its successor; the first one also follows on nothing.
    steps = F.array(F.when(F.col("seq") == 1, step(F.col("seq"), F.lit(None).cast("string"), F.col("image"), "op", "ts_ms")),
                    F.when(F.col("next_op").isNotNull(), step(F.col("seq") + 1, F.col("image"), F.col("next_image"), "next_op", "next_ts_ms")))
    none = F.create_map().cast("map<string,string>")
    versions = (seq.select(F.col("id").cast("bigint").alias("id"), F.explode(F.array_compact(steps)).alias("s")).select("id", "s.*")
                .withColumn("old", F.coalesce(image_map(F.col("old")), none)).withColumn("new", F.coalesce(image_map(F.col("new")), none)))
    keys = versions.withColumn("field", F.explode(F.array_union(F.map_keys("old"), F.map_keys("new"))))
    return keys.select("id", "version", "field", "op", F.timestamp_millis("ts_ms").alias("changed_at"),
                       F.col("old")[F.col("field")].alias("old_value"), F.col("new")[F.col("field")].alias("new_value")) \
        .where((F.col("field") != "id") & ~F.col("old_value").eqNullSafe(F.col("new_value")))


def customer_field_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Audit trail of customers: fields altered, with old and new value."""
    bronze = parse_change_envelope(InputTables(spark, folder).change_messages, F.current_timestamp())
    return field_changes(applicable_changes(bronze, CUSTOMERS.topic, distinct=True))


def key_change_frequency(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """Per topic, the ids with the most applicable change records."""
    from pyspark.sql import Window

    per_id = _changes(InputTables(spark, folder)).groupBy("topic", "id").agg(F.count(F.lit(1)).alias("changes"))
    totals = per_id.groupBy("topic").agg(F.sum("changes").alias("_total"))
    rank = F.row_number().over(Window.partitionBy("topic").orderBy(F.desc("changes"), F.asc("id")))
    top_ids = per_id.withColumn("_rank", rank).where(F.col("_rank") <= top)
    return (top_ids.join(totals, "topic")
            .select("topic", F.col("id").cast("bigint").alias("id"), "changes",
                    (F.col("changes") / F.col("_total")).alias("share")))


def customers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Current customers per country (text compared exactly)."""
    return customer_state(spark, folder).groupBy("country").agg(F.count(F.lit(1)).alias("customers"))


def drivers_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Current drivers per city: all, active and mean rating."""
    return driver_state(spark, folder).groupBy("city").agg(
        F.count(F.lit(1)).alias("drivers"),
        F.count_if(F.col("active")).alias("active_drivers"),
        F.avg("rating").alias("avg_rating"))


def image_key_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """First and last appearance of each image key per topic."""
    upserts = _changes(InputTables(spark, folder)).where(F.col("op").isin(*UPSERT_OPS))
    keyed = upserts.select("topic", "ts_ms", F.explode(F.map_keys(image_map(F.col("after_json")))).alias("json_key"))
    return keyed.groupBy("topic", "json_key").agg(
        F.timestamp_millis(F.min("ts_ms")).alias("first_seen"),
        F.timestamp_millis(F.max("ts_ms")).alias("last_seen"),
        F.count(F.lit(1)).alias("images"))


def changed_customers_daily_approx(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers changed per day (HyperLogLog++)."""
    changes = _changes(InputTables(spark, folder), CUSTOMERS.topic)
    return changes.groupBy(F.to_date(F.timestamp_millis("ts_ms")).alias("change_date")).agg(
        F.approx_count_distinct("id", rsd).cast("double").alias("changed_customers"),
        F.count(F.lit(1)).alias("records"))


def capture_delay_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Delay from source change to log arrival per topic and hour."""
    changes = _changes(InputTables(spark, folder))
    delay = F.unix_millis("timestamp") - F.col("ts_ms")
    return (changes.withColumn("_delay", delay)
            .groupBy("topic", F.date_trunc("hour", F.timestamp_millis("ts_ms")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.avg("_delay").alias("avg_delay_ms"),
                 F.max("_delay").alias("max_delay_ms"),
                 F.count_if(F.col("_delay") < 0).alias("negative_delays")))


def out_of_order_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic, records whose change time runs back in log order."""
    changes = _changes(InputTables(spark, folder))
    seq = ordered_sequence(changes, ["topic", "id"], ["offset", "partition"], prior_max=["ts_ms"])
    flagged = seq.withColumn("_ooo", F.coalesce(F.col("ts_ms") < F.col("prior_max_ts_ms"), F.lit(False)))
    per_id = flagged.groupBy("topic", "id").agg(F.count_if("_ooo").alias("_n"), F.count(F.lit(1)).alias("_r"))
    return per_id.groupBy("topic").agg(
        F.sum("_n").cast("bigint").alias("out_of_order_records"),
        F.count_if(F.col("_n") > 0).alias("ids_affected"),
        F.sum("_r").cast("bigint").alias("records"))


def latest_change_records(spark: SparkSession, folder: str) -> DataFrame:
    """The newest bronze record per change topic, with an image excerpt."""
    bronze = parse_change_envelope(InputTables(spark, folder).change_messages, F.current_timestamp())
    latest = latest_per_key(bronze, ["kafka_topic"], ["kafka_offset", "kafka_partition"],
                            ["kafka_partition", "kafka_offset", "op", "ts_ms", "after_json"])
    return latest.select("kafka_topic", "kafka_partition", "kafka_offset", "op", "ts_ms",
                         F.substring("after_json", 1, 80).alias("excerpt"))


def change_history_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and hour: upserts, deletes, tombstones and unusable records."""
    log = InputTables(spark, folder).change_messages
    tombstones = log.where(F.col("value").isNull()).select(
        "topic", "partition", "offset", "timestamp", F.lit("tombstone").alias("_kind"))
    parsed = with_change_fields(parse_change_envelope(log, F.current_timestamp(), exact_images=False)).select(
        F.col("kafka_topic").alias("topic"), F.col("kafka_partition").alias("partition"),
        F.col("kafka_offset").alias("offset"), F.col("kafka_timestamp").alias("timestamp"),
        F.when(F.col("reject_reason").isNotNull(), "rejected")
        .when(F.col("op") == "d", "delete").otherwise("upsert").alias("_kind"))
    rows = distinct_coordinates(parsed.unionByName(tombstones))
    return rows.groupBy("topic", F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.count_if(F.col("_kind") == "upsert").alias("upserts"),
        F.count_if(F.col("_kind") == "delete").alias("deletes"),
        F.count_if(F.col("_kind") == "tombstone").alias("tombstones"),
        F.count_if(F.col("_kind") == "rejected").alias("rejected"))


SNAPSHOT_TS_MS = 1775001600000


def snapshot_messages(spark: SparkSession, folder: str, ts_ms: int = SNAPSHOT_TS_MS) -> DataFrame:
    """Encode source customers as snapshot-read change messages."""
    src = InputTables(spark, folder).src_customers
    after = F.struct(
        F.col("id"), F.col("name"), F.col("email"), F.col("country"), F.col("phone"),
        F.unix_micros("created_at").alias("created_at"))
    payload = F.struct(F.lit("r").alias("op"), F.lit(ts_ms).cast("bigint").alias("ts_ms"),
                       F.lit(None).cast("string").alias("before"), after.alias("after"))
    value = F.to_json(F.struct(payload.alias("payload")), {"ignoreNullFields": "false"})
    return src.select(F.col("id").cast("string").alias("key"), value.alias("value"))


def connector_decimal_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Driver ratings decoded: base64 connector decimals and plain numbers.

    One row per applicable driver upsert record: the raw rating text and the
    decoded value (scale 2).
    """
    changes = _changes(InputTables(spark, folder), DRIVERS.topic).where(F.col("op").isin(*UPSERT_OPS))
    raw = image_map(F.col("after_json"))["rating"]
    decoded = F.coalesce(raw.try_cast("double"), decode_connector_decimal(raw, 2, 3).cast("double"))
    return changes.select(
        F.col("topic").alias("kafka_topic"), F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"), F.col("id").cast("bigint").alias("id"),
        raw.alias("rating_text"), decoded.alias("rating"))


def silver_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Column order and type of each evolved mirror table."""
    bronze = _bronze(InputTables(spark, folder))
    rows = []
    for spec, table in ((CUSTOMERS, "cdc_silver_customers"), (DRIVERS, "cdc_silver_drivers")):
        columns = state_columns(spec, None, mirror_winners(bronze, spec))
        rows += [(table, i + 1, c, spec.type_of(c)) for i, c in enumerate(columns)]
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string")


def cdc_merge_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per mirror: rows inserted, updated, deleted and unknown deletes in
    the merge of the records above the stored marks."""
    inputs = InputTables(spark, folder)
    bronze = _bronze(inputs)
    collected = load_marks(inputs.offset_marks)
    beyond = above_marks(collected, *[F.col(c) for c in BRONZE_COORDINATES])
    outs = []
    for spec in MIRRORS:
        first = mirror_winners(bronze.where(~beyond), spec)
        prior = first.where(F.col("op") != "d").select("id")
        second = mirror_winners(bronze.where(beyond), spec)
        outcome = merge_outcomes(prior, second)
        outs.append(outcome.select(F.lit(spec.topic).alias("topic"), "outcome"))
    topics = spark.createDataFrame([(m.topic,) for m in MIRRORS], "topic string")
    counts = outs[0].unionByName(outs[1]).groupBy("topic").agg(
        *[F.count_if(F.col("outcome") == o).alias(n) for o, n in
          (("inserted", "inserted"), ("updated", "updated"), ("deleted", "deleted"),
           ("unknown_delete", "unknown_deletes"))])
    return topics.join(counts, "topic", "left").select(
        "topic", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                   for c in ("inserted", "updated", "deleted", "unknown_deletes")])


def ingest_history(bronze: DataFrame) -> DataFrame:
    """Per ingest run of bronze: when it ran, rows, upserts, deletes and
    unusable records, oldest first."""
    fields = with_change_fields(bronze)
    return fields.groupBy("ingested_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("reject_reason").isNull() & F.col("op").isin(*UPSERT_OPS)).alias("upserts"),
        F.count_if(F.col("reject_reason").isNull() & (F.col("op") == "d")).alias("deletes"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected")).orderBy("ingested_at")


def cdc_ingest_history(spark: SparkSession, folder: str) -> DataFrame:
    """Change history of bronze per ingest run.

    Bronze is filled by two runs: the first up to the stored marks, the
    second with the rest of both change topics.  Returns one row per run.
    """
    inputs = InputTables(spark, folder)
    lake = Lakehouse(spark, new_run_folder(spark, "cdc-ingest-history"))
    topics = [m.topic for m in MIRRORS]
    log = inputs.change_messages
    collected = load_marks(inputs.offset_marks.where(F.col("topic").isin(*topics)))
    first = log.where(~above_marks(collected))
    first_clock = utc_now()
    ingest_changes(lake, first, topics, first_clock)
    ingest_changes(lake, log, topics, utc_now())
    return ingest_history(read_bronze(lake))
