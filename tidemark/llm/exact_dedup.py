"""Exact duplicates through an exchange of compressed fingerprints.

Texts are large and mostly unique, so only fingerprints travel at first:

1. Each task sorts the distinct 64-bit fingerprints of its rows by owner and
   sends every owner a Golomb-coded list.  A text that occurs a million times
   in a task is one entry.
2. An owner sees all fingerprints of its range and answers each sender with a
   bitmap of those that occur elsewhere too.
3. Only texts whose fingerprint repeats are read again, and are grouped by
   their bytes, so a shared fingerprint alone never makes two texts equal.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.text import read_table
from tidemark.settings import materialize

#: Rows whose fingerprints a task codes at a time.
BLOCK_ROWS = 1 << 18
#: Most ranges that the fingerprints are dealt into; an owner of one of 1,024
#: ranges holds about 80 MB for ten billion documents.
MAX_OWNERS = 1024


def golomb_encode(values: np.ndarray) -> bytes:
    """Codes ascending distinct unsigned 64-bit values by their gaps: the
    quotient by a power of two in unary, the rest in fixed width."""
    gaps = np.diff(values, prepend=np.uint64(0))
    width = max(0, int(int(values[-1]) // len(values)).bit_length() - 1)
    quotients = (gaps >> np.uint64(width)).astype(np.int64) if width < 64 else np.zeros(len(gaps), np.int64)
    unary = np.ones(int(quotients.sum()) + len(gaps), np.uint8)
    unary[np.cumsum(quotients + 1) - 1] = 0
    rests = (gaps[:, None] >> np.arange(width, dtype=np.uint64)[None]) & np.uint64(1)
    return struct.pack("<IIB", len(values), len(unary), width) + np.packbits(unary).tobytes() + np.packbits(rests.astype(np.uint8).ravel()).tobytes()


def golomb_decode(code: bytes) -> np.ndarray:
    count, unary_bits, width = struct.unpack_from("<IIB", code)
    body = np.frombuffer(code, np.uint8, offset=9)
    cut = (unary_bits + 7) // 8
    ends = np.flatnonzero(np.unpackbits(body[:cut], count=unary_bits) == 0)
    gaps = (np.diff(ends, prepend=-1) - 1).astype(np.uint64) << np.uint64(width)
    rests = np.unpackbits(body[cut:], count=count * width).reshape(count, width)
    for bit in range(width):
        gaps |= rests[:, bit].astype(np.uint64) << np.uint64(bit)
    return np.cumsum(gaps, dtype=np.uint64)


def _owner(prints: np.ndarray, owners: int) -> np.ndarray:
    return ((prints >> np.uint64(32)) * np.uint64(owners) >> np.uint64(32)).astype(np.int32)


def _send(owners: int):
    """Rows with the place of their fingerprint in this task's lists, and
    after each block of rows the lists themselves, as rows with a ``code``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, blocks, held = TaskContext.get().partitionId(), 0, []

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal blocks, held
            rows = pa.Table.from_batches(held).combine_chunks()
            sender, blocks, held = (task << 24) + blocks, blocks + 1, []
            prints = rows.column("fingerprint").to_numpy().view(np.uint64)
            distinct, place, copies = np.unique(prints, return_inverse=True, return_counts=True)
            owner = _owner(distinct, owners)
            used, starts = np.unique(owner, return_index=True)
            slot = np.arange(len(distinct)) - starts[np.searchsorted(used, owner)]
            n = len(prints)
            out = {"doc_id": rows.column("doc_id").combine_chunks(), "sha": rows.column("sha").combine_chunks(), "fingerprint": rows.column("fingerprint").combine_chunks(),
                   "repeated": pa.array(copies[place] > 1), "sender": pa.array(np.full(n, sender)), "owner": pa.array(owner[place]),
                   "slot": pa.array(slot[place].astype(np.int32)), "code": pa.nulls(n, pa.binary())}
            yield pa.RecordBatch.from_pydict(out)
            m = len(used)
            codes = [golomb_encode(part) for part in np.split(distinct, starts[1:])]
            lists = {"sender": pa.array(np.full(m, sender)), "owner": pa.array(used), "code": pa.array(codes, pa.binary())}
            yield pa.RecordBatch.from_pydict({k: lists.get(k, pa.nulls(m, v.type)) for k, v in out.items()})

        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= BLOCK_ROWS:
                yield from flush()
        if sum(b.num_rows for b in held):
            yield from flush()
    return run


def _answer(lists: pd.DataFrame) -> pd.DataFrame:
    """For each sender a bitmap of its fingerprints that others sent too."""
    parts = [golomb_decode(c) for c in lists["code"]]
    distinct, place, senders = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
    shared = np.split(senders[place] > 1, np.cumsum([len(p) for p in parts])[:-1])
    words = [np.packbits(np.pad(s, (0, -len(s) % 64)), bitorder="little").view(np.int64) for s in shared]
    return pd.DataFrame({"sender": lists["sender"], "owner": lists["owner"], "bitmap": words})


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Which row of each set of byte-identical texts stays.

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id`` (largest
    ``doc_id`` of the equal texts), ``group_size`` (their number of rows),
    ``kept`` and ``text_sha256``.  A null text equals an empty one.  Rows
    without a ``doc_id`` stay only if no equal row has one; of repeated rows
    with the ``doc_id`` that stays, all stay.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).withColumn("fingerprint", F.xxhash64("text"))
    owners = min(MAX_OWNERS, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    sent = materialize(texts.select("doc_id", "fingerprint", F.unhex(F.sha2("text", 256)).alias("sha")).mapInArrow(
        _send(owners), "doc_id long, sha binary, fingerprint long, repeated boolean, sender long, owner int, slot int, code binary"), "fingerprints")
    bitmaps = sent.where("code IS NOT NULL").select("sender", "owner", "code").groupBy("owner").applyInPandas(_answer, "sender long, owner int, bitmap array<long>")
    bitmaps = materialize(bitmaps.where(F.exists("bitmap", lambda w: w != 0)), "bitmaps")

    rows = sent.where("code IS NULL").drop("code")
    elsewhere = F.getbit(F.element_at("bitmap", F.shiftright("slot", 6) + 1), F.col("slot") % 64) == 1
    suspects = materialize(rows.join(bitmaps, ["sender", "owner"], "left").where(F.col("repeated") | elsewhere).select("fingerprint").distinct(), "suspects")
    groups = texts.join(suspects, "fingerprint", "left_semi").groupBy("text") \
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1") \
        .select(F.unhex(F.sha2("text", 256)).alias("sha"), "keep_id", "group_size")
    groups = materialize(groups, "groups")
    return rows.select("doc_id", "sha").join(groups, "sha", "left").select(
        "doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.coalesce("keep_id", "doc_id")).alias("kept"), F.lower(F.hex("sha")).alias("text_sha256"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates among all ``documents``."""
    return exact_duplicates(read_table(spark, folder, "documents"))
