"""Row-level reconciliation of a mirror with its source table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.evolution import MirrorSpec
from tidemark.settings import materialize

#: Ids that share one checksum.
IDS_PER_RANGE = 4096


def _source_value(source: DataFrame, name: str, kind: str) -> Column:
    col = F.col(f"src.`{name}`")
    dtype = source.schema[name].dataType
    if name == "created_at" and isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(col.cast("timestamp"))
    if kind == "DOUBLE":
        return col.cast("double")
    return col


def _mirror_value(name: str, kind: str, source_is_time: bool) -> Column:
    col = F.col(f"dst.`{name}`")
    if name == "created_at" and source_is_time:
        return col.try_cast("bigint")
    return col


def _compared_values(mirror: DataFrame, source: DataFrame, spec: MirrorSpec, name: str) -> tuple[Column, Column]:
    """A column of the mirror (``dst``) and of its source (``src``) in one type."""
    is_time = isinstance(source.schema[name].dataType, (T.TimestampType, T.TimestampNTZType))
    mine = _mirror_value(name, spec.type_of(name), is_time) if name in mirror.columns else F.lit(None).cast("string")
    return mine, _source_value(source, name, spec.type_of(name))


def _checksums(rows: DataFrame, values: list[Column], name: str) -> DataFrame:
    # Nulls leave a hash as it is, so it also covers which values are null.
    row = F.xxhash64("id", *values, *[v.isNull() for v in values])
    return rows.groupBy(F.floor(F.col("id") / IDS_PER_RANGE).alias("range")).agg(F.struct(F.count("*").alias("rows"), F.bit_xor(row).alias("hash")).alias(name))


def differing_ranges(mirror: DataFrame, source: DataFrame, spec: MirrorSpec, compared: list[str]) -> DataFrame:
    """``range``: the ranges of ids whose checksums differ.  Each side sends one
    small row per range, whatever its size."""
    values = [_compared_values(mirror, source, spec, c) for c in sorted(compared)]
    mine = _checksums(mirror.alias("dst"), [m for m, _ in values], "mine")
    theirs = _checksums(source.alias("src"), [t for _, t in values], "theirs")
    return mine.join(theirs, "range", "full_outer").where(~F.col("mine").eqNullSafe(F.col("theirs"))).select("range")


def differing_rows(mirror: DataFrame, source: DataFrame, spec: MirrorSpec, compared: list[str]) -> DataFrame:
    """The rows of :func:`reconcile_rows` whose status isn't ``equal``.  Only
    ranges of ids with different checksums are joined row by row."""
    ranges = materialize(differing_ranges(mirror, source, spec, compared), "differing-ranges")
    inside = lambda rows: rows.join(ranges, F.floor(rows["id"] / IDS_PER_RANGE) == ranges["range"], "left_semi")
    return reconcile_rows(inside(mirror), inside(source), spec, compared).where("status <> 'equal'")


def reconcile_rows(mirror: DataFrame, source: DataFrame, spec: MirrorSpec, compared: list[str]) -> DataFrame:
    """Full outer comparison by ``id``: status ``missing`` (source only),
    ``extra`` (mirror only), ``differs`` or ``equal``; ``differing`` lists
    the differing columns in ascending order.  Values compare null-safely,
    text exactly, numbers numerically."""
    joined = mirror.alias("dst").join(source.alias("src"), F.col("dst.id") == F.col("src.id"), "full_outer")
    diffs = []
    for name in sorted(compared):
        mine, theirs = _compared_values(mirror, source, spec, name)
        diffs.append(F.when(~mine.eqNullSafe(theirs), F.lit(name)))
    differing = F.filter(F.array(*diffs), lambda x: x.isNotNull())
    in_dst, in_src = F.col("dst.id").isNotNull(), F.col("src.id").isNotNull()
    status = (F.when(~in_dst, "missing").when(~in_src, "extra")
              .when(F.size(differing) > 0, "differs").otherwise("equal"))
    return joined.select(
        F.coalesce(F.col("dst.id"), F.col("src.id")).cast("bigint").alias("id"),
        status.alias("status"),
        F.when(in_dst & in_src, differing).otherwise(F.array().cast("array<string>")).alias("differing"))
