"""Change envelopes: the bronze projection of a change log and its rules.

A change message value is JSON ``{"schema": ..., "payload": {...}}``.  The
payload carries ``op`` (``c`` insert, ``u`` update, ``d`` delete, ``r``
snapshot read), ``ts_ms`` (change time), ``source.lsn`` and the ``before`` and
``after`` row images.  Bronze keeps the images as text so that a source
schema change needs no table change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.json import parsed_once, raw_member_text
from tidemark.operators.log import distinct_coordinates, drop_tombstones

UPSERT_OPS = ("c", "u", "r")
DELETE_OPS = ("d",)
KNOWN_OPS = UPSERT_OPS + DELETE_OPS

_ENVELOPE_SCHEMA = (
    "payload struct<op: string, ts_ms: bigint, source: struct<lsn: bigint>, "
    "before: string, after: string>, _corrupt_record string"
)

BRONZE_COLUMNS = (
    "op", "ts_ms", "source_lsn", "before_json", "after_json", "value_json",
    "kafka_topic", "kafka_partition", "kafka_offset", "kafka_timestamp", "ingested_at",
)


def parse_change_envelope(log: DataFrame, ingested_at: Column, exact_images: bool = True) -> DataFrame:
    """Log records to bronze rows of parsed change envelopes.

    Tombstones are dropped.  ``before_json``/``after_json`` are the images'
    text exactly as in the message; JSON null or an absent image gives NULL.
    Values that are not JSON or lack a payload object keep ``value_json`` and
    get NULL parsed columns.  The envelope is parsed once.

    Without ``exact_images`` the images are Spark's rendering of the same
    JSON (numbers may be re-spelled, e.g. ``4.00`` as ``4.0``), which is all
    that jobs reading image values need; it skips cutting the text.
    """
    text = F.col("value").cast("string")
    env = F.from_json(text, _ENVELOPE_SCHEMA)
    payload = F.col("_env.payload")
    # Most messages spell their images as Spark renders them; only others need their text cut.
    as_rendered = F.contains(F.col("value_json"), F.concat(
        F.lit('"payload":{"before":'), F.coalesce(payload["before"], F.lit("null")),
        F.lit(',"after":'), F.coalesce(payload["after"], F.lit("null"))))
    image = lambda name: F.when(as_rendered, payload[name]).otherwise(
        F.coalesce(raw_member_text(F.col("value_json"), name, payload[name]), payload[name])) if exact_images else payload[name]
    return (
        drop_tombstones(log)
        .select(text.alias("value_json"), parsed_once(env).alias("_env"), "topic", "partition", "offset", "timestamp")
        .select(
            payload["op"].alias("op"),
            payload["ts_ms"].alias("ts_ms"),
            payload["source"]["lsn"].alias("source_lsn"),
            image("before").alias("before_json"),
            image("after").alias("after_json"),
            F.col("value_json"),
            F.col("topic").alias("kafka_topic"),
            F.col("partition").cast("int").alias("kafka_partition"),
            F.col("offset").cast("bigint").alias("kafka_offset"),
            F.col("timestamp").alias("kafka_timestamp"),
            ingested_at.cast("timestamp").alias("ingested_at"),
        )
    )


def change_bronze(log: DataFrame, ingested_at: Column) -> DataFrame:
    """Bronze rows, one per distinct log coordinate."""
    return parse_change_envelope(distinct_coordinates(log), ingested_at)


def image_id(image: Column) -> Column:
    """The ``id`` of a row image as an integer, or NULL."""
    return F.get_json_object(image, "$.id").try_cast("bigint")


def with_change_fields(bronze: DataFrame) -> DataFrame:
    """Bronze rows plus ``payload_ok`` (a payload object parsed), ``record_id``
    (``after.id``, else ``before.id``) and ``reject_reason``."""
    parsed_any = (F.col("op").isNotNull() | F.col("ts_ms").isNotNull() | F.col("source_lsn").isNotNull()
                  | F.col("before_json").isNotNull() | F.col("after_json").isNotNull())
    # Only rows whose parsed columns are all NULL are parsed again, to tell an
    # empty payload object from a missing one.
    payload_ok = F.when(parsed_any, F.lit(True)).otherwise(_payload_object_present(F.col("value_json")))
    record_id = F.coalesce(image_id(F.col("after_json")), image_id(F.col("before_json")))
    reason = (F.when(~F.col("payload_ok"), F.lit("malformed"))
              .when(~F.coalesce(F.col("op").isin(*KNOWN_OPS), F.lit(False)), F.lit("unknown_op"))
              .when(F.col("record_id").isNull(), F.lit("missing_id")))
    return (bronze
            .withColumn("payload_ok", payload_ok)
            .withColumn("record_id", record_id)
            .withColumn("reject_reason", reason))


def _payload_object_present(value_json: Column) -> Column:
    # An empty payload object parses to a struct of NULLs; detect it apart
    # from a missing or non-object payload.
    return F.from_json(value_json, "payload struct<op: string>")["payload"].isNotNull()


def applicable_changes(bronze: DataFrame, topic: str | None = None, distinct: bool = False) -> DataFrame:
    """Change records that can be applied to a mirror.

    A record applies when its value holds a payload object, ``op`` is one of
    c, u, r, d and the record id is not NULL.  Returns ``topic, partition,
    offset, timestamp, op, ts_ms, lsn, id, after_json``.  With ``distinct``
    repeated deliveries are removed after the projection, so the shuffle
    carries the narrow parsed rows rather than whole messages.
    """
    rows = bronze if topic is None else bronze.where(F.col("kafka_topic") == topic)
    out = (with_change_fields(rows)
           .where(F.col("reject_reason").isNull())
           .select(F.col("kafka_topic").alias("topic"), F.col("kafka_partition").alias("partition"),
                   F.col("kafka_offset").alias("offset"), F.col("kafka_timestamp").alias("timestamp"),
                   "op", "ts_ms", F.col("source_lsn").alias("lsn"), F.col("record_id").alias("id"),
                   "after_json"))
    return out.dropDuplicates(["topic", "partition", "offset"]) if distinct else out


def change_rejects(bronze: DataFrame) -> DataFrame:
    """Records with a value that cannot be applied, with the first failed rule."""
    return (with_change_fields(bronze)
            .where(F.col("reject_reason").isNotNull())
            .select("kafka_topic", "kafka_partition", "kafka_offset",
                    F.col("reject_reason").alias("reason"), "value_json"))
