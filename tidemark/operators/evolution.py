"""Mirror tables whose columns grow with the source.

A :class:`MirrorSpec` describes one mirrored source table: its change topic,
declared columns and typed columns.  New top-level keys of winning upsert
images become STRING columns when they are safe identifiers and do not
collide, ignoring case, with another column.  Columns are only added, never
dropped, renamed or retyped.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.json import SAFE_IDENTIFIER_PATTERN, image_map, safe_identifier
from tidemark.operators.envelope import UPSERT_OPS


@dataclass(frozen=True)
class MirrorSpec:
    """A mirrored source table.

    ``base_columns`` are declared in this order; ``extra_columns`` always
    exist and sort among the discovered ones; ``types`` maps columns to
    DOUBLE (numbers or numeric text) or BOOLEAN (JSON true/false); every
    other column is STRING except the BIGINT key ``id``.
    """

    name: str
    topic: str
    base_columns: tuple[str, ...]
    extra_columns: tuple[str, ...] = ()
    types: dict = field(default_factory=dict)

    def type_of(self, column: str) -> str:
        if column == "id":
            return "BIGINT"
        return self.types.get(column, "STRING")


CUSTOMERS = MirrorSpec(
    name="customers",
    topic="appsrv.public.customers",
    base_columns=("id", "name", "email", "country", "created_at"),
    extra_columns=("phone",),
)

DRIVERS = MirrorSpec(
    name="drivers",
    topic="appsrv.public.drivers",
    base_columns=("id", "name", "license_number", "rating", "city", "active", "created_at"),
    extra_columns=("phone",),
    types={"rating": "DOUBLE", "active": "BOOLEAN"},
)

MIRRORS = (CUSTOMERS, DRIVERS)


def image_keys(winners: DataFrame) -> DataFrame:
    """``(topic, json_key, images)`` over winning upsert images.

    Every winner is examined.  Malformed or non-object images have no keys.
    """
    upserts = winners.where(F.col("op").isin(*UPSERT_OPS))
    return (upserts.select("topic", F.explode(F.map_keys(image_map(F.col("after_json")))).alias("json_key"))
            .groupBy("topic", "json_key").agg(F.count(F.lit(1)).alias("images")))


def classify_keys(keys: DataFrame, spec: MirrorSpec) -> DataFrame:
    """Flag keys that are not base columns: ``safe`` and ``clash``."""
    base_lower = [c.lower() for c in spec.base_columns]
    return (keys.where(~F.col("json_key").isin(*spec.base_columns))
            .withColumn("safe", safe_identifier(F.col("json_key")))
            .withColumn("clash", F.lower(F.col("json_key")).isin(*base_lower)))


def evolved_columns(spec: MirrorSpec, discovered: list[str]) -> list[str]:
    """Column order: base columns, then added ones in code-point order.

    A discovered key is added when it is a safe identifier, not a column
    already, and unlike every other column when case is ignored.
    """
    import re

    safe = re.compile(SAFE_IDENTIFIER_PATTERN)
    candidates = {k for k in discovered if safe.fullmatch(k) and k not in spec.base_columns}
    candidates |= set(spec.extra_columns)
    names = set(spec.base_columns) | candidates
    added = sorted(
        k for k in candidates
        if k in spec.extra_columns or all(k.lower() != o.lower() for o in names if o != k)
    )
    return list(spec.base_columns) + added


def discover_columns(winners: DataFrame, spec: MirrorSpec) -> list[str]:
    """Collect the distinct key names of winning upsert images.

    Only key names reach the driver.  Raises when upserts exist and none of
    their images has an ``id`` key.
    """
    own = winners.where(F.col("topic") == spec.topic)
    keys = [r["json_key"] for r in image_keys(own).select("json_key").collect()]
    if "id" not in keys and (keys or not own.where(F.col("op").isin(*UPSERT_OPS) & F.col("after_json").isNotNull()).isEmpty()):
        raise ValueError(f"upsert images of {spec.topic} have no 'id' key")
    return evolved_columns(spec, keys)


def numeric_text(text: Column) -> Column:
    """Decimal numbers, with or without an exponent, as DOUBLE; else NULL."""
    return F.when(text.rlike(r"\A\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*\z"), text.try_cast("double"))


def json_boolean(image_text: Column, name: str) -> Column:
    """The member ``name`` if it is JSON true or false; text gives NULL."""
    return F.from_json(image_text, f"`{name}` boolean")[name]


def image_column(spec: MirrorSpec, name: str) -> Column:
    """One mirror column of a change with ``id``, ``after_json`` and that image
    as the map ``_image``."""
    if name == "id":
        return F.col("id").cast("bigint").alias("id")
    kind = spec.type_of(name)
    text = F.col("_image")[name]
    if kind == "DOUBLE":
        return numeric_text(text).alias(name)
    if kind == "BOOLEAN":
        return json_boolean(F.col("after_json"), name).alias(name)
    return text.alias(name)


def project_image(upserts: DataFrame, spec: MirrorSpec, columns: list[str]) -> DataFrame:
    """Upsert winners to mirror rows with the given columns.

    ``id`` is the record id; other columns come from the after image: typed
    as the spec says, otherwise as text (strings unquoted, numbers as
    written, JSON null or a missing key as NULL).
    """
    return (upserts.select("id", "after_json", image_map(F.col("after_json")).alias("_image"))
            .select(*[image_column(spec, c) for c in columns]))


def empty_mirror(spark, spec: MirrorSpec, columns: list[str]) -> DataFrame:
    """An empty mirror table with the given columns."""
    schema = ", ".join(f"`{c}` {spec.type_of(c)}" for c in columns)
    return spark.createDataFrame([], schema)
