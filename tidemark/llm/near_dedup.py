"""Near-duplicate documents: banded MinHash, checked by odd sketches.

Two documents are linked when the Jaccard similarity of their shingle sets
reaches a threshold; linked documents form groups and the smallest
``doc_id`` of a group stays.

1. Every text becomes its set of distinct word shingles and a MinHash
   sample.  Bands of the sample give candidates; the sample is also folded
   into an odd sketch, a bitmap in which each sampled value flips one bit.
2. Documents with equal sets become one class, so copies cost nothing later.
3. In each band bucket every class is paired with the one of smallest id.
   The population count of the XOR of two odd sketches estimates how far
   apart the sets are; pairs that may reach the threshold are confirmed on
   the full sets.
4. Buckets that still hold several groups compare members of different groups
   in blocks, again by sketches and then by full sets, and report only links
   that join groups.  So no bucket ever emits all its pairs.

With 25 bands of 4 values a pair at similarity 0.8 shares no band with a
probability of 2 in a million.
"""

from __future__ import annotations

import struct
from collections import OrderedDict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.graph import connected_components
from tidemark.llm.text import WordHashes, read_table, text_slices
from tidemark.settings import materialize

BANDS, BAND_ROWS = 25, 4
SAMPLES = BANDS * BAND_ROWS
SKETCH_WORDS = 8
#: Estimates this far below the threshold still go to the exact check: five
#: standard deviations of a sample of 100 values.
SLACK = 0.2
#: Members of a bucket that are compared in one task at a time.
BLOCK = 1024

_MIX = np.uint64(0x9E3779B97F4A7C15)
_RANDOM = np.random.default_rng(20240229)
_FACTORS = _RANDOM.integers(0, 2**63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _RANDOM.integers(0, 2**63, SAMPLES, dtype=np.uint64)


def _spread(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def shingle_set(text: bytes, width: int, hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of the distinct ``width``-word shingles of a text, with
    A-Z in lower case; a shorter text with words is one shingle."""
    words = hashes.of(text.lower().split())
    if not len(words):
        return words
    width = min(width, len(words))
    count = len(words) - width + 1
    value = np.full(count, width, np.uint64)
    for k in range(width):
        value = _spread(value) + words[k:k + count]
    return np.unique(_spread(value))


def _features(width: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for rows, texts in text_slices(batches):
            sets = [shingle_set(t, width, hashes) for t in texts]
            sizes = np.array([len(s) for s in sets])
            full = np.flatnonzero(sizes)
            bands, sketches = np.zeros((len(sets), BANDS), np.uint64), np.zeros((len(sets), SKETCH_WORDS), np.uint64)
            same: list[bytes | None] = [None] * len(sets)
            if len(full):
                values = np.concatenate([sets[i] for i in full])
                starts = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
                sums = np.bitwise_xor.reduceat(values, starts), np.add.reduceat(_spread(values), starts)
                for i, a, b in zip(full, *sums):
                    same[i] = struct.pack(">QQ", a, b)
                for k in range(SAMPLES):
                    low = _spread(np.minimum.reduceat(values * _FACTORS[k] + _OFFSETS[k], starts) + np.uint64(k))
                    bands[full, k // BAND_ROWS] = _spread(bands[full, k // BAND_ROWS] + low)
                    bit = low >> np.uint64(40)
                    sketches[full, (bit >> np.uint64(6)) % np.uint64(SKETCH_WORDS)] ^= np.uint64(1) << (bit & np.uint64(63))
            lists = lambda x, n: pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * n), pa.array(x.view(np.int64).ravel()))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), rows.column("text_hash"), pa.array(sizes, pa.int64()), pa.array(same, pa.binary()),
                 lists(bands, BANDS), lists(sketches, SKETCH_WORDS)],
                names=["doc_id", "text_hash", "n_shingles", "same", "bands", "sketch"])
    return run


def _alike(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    both = len(np.intersect1d(x, y, assume_unique=True))
    return both > 0 and 100 * both >= percent * (len(x) + len(y) - both)


def _reaches(percent: int, width: int):
    """Keeps the pairs whose full shingle sets reach ``percent``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, recent = WordHashes(), OrderedDict()

        def shingles(doc: int, text: bytes) -> np.ndarray:
            if doc not in recent:
                recent[doc] = shingle_set(text, width, hashes)
                if len(recent) > 64:
                    recent.popitem(last=False)
            return recent[doc]

        for rows, lefts in text_slices(batches, "text_a"):
            rights = rows.column("text_b").cast(pa.large_binary()).to_pylist()
            ids_a, ids_b = rows.column("a").to_pylist(), rows.column("b").to_pylist()
            kept = []
            for a, b, left, right in zip(ids_a, ids_b, lefts, rights):
                kept.append(_alike(shingles(a, left), shingles(b, right or b""), percent))
            yield pa.RecordBatch.from_arrays([rows.column("a"), rows.column("b")], names=["a", "b"]).filter(pa.array(kept, pa.bool_()))
    return run


def _flipped_limit(percent: int) -> int:
    """Bits in which two odd sketches may differ for a pair worth checking.

    The sets of sampled values of a pair at similarity ``s`` differ in
    ``2 * SAMPLES * (1 - s)`` values, each of which flips a random bit."""
    bits = 64 * SKETCH_WORDS
    apart = 2 * SAMPLES * (1 - max(0.0, percent / 100 - SLACK))
    return int(np.ceil(bits / 2 * (1 - (1 - 2 / bits) ** apart))) + 8


def _flipped(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y)).cast("int")), F.lit(0), lambda s, x: s + x)


def _joining_links(limit: int, percent: int, width: int):
    """Links between different groups in one pair of blocks of a bucket, as many
    as it takes to join them.  Each pair is looked at only in the first band
    that it shares."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        hashes, first, second = WordHashes(), rows["i"].iloc[0], rows["j"].iloc[0]
        rows = rows.sort_values(["block", "doc_id"], ignore_index=True)
        ids, band = rows["doc_id"].to_numpy(), int(rows["band"].iloc[0])
        sketches, bands = np.stack(rows["sketch"]).view(np.uint64), np.stack(rows["bands"])
        sets = [shingle_set(t.encode(), width, hashes) for t in rows["text"]]
        sizes = np.array([len(s) for s in sets])
        group = np.unique(rows["component"].to_numpy(), return_inverse=True)[1]
        start = 0 if first == second else int((rows["block"] == first).sum())
        found = []
        for x in range(len(rows) if first == second else start):
            others = np.arange(max(x + 1, start), len(rows))
            others = others[(group[others] != group[x]) & (100 * np.minimum(sizes[others], sizes[x]) >= percent * np.maximum(sizes[others], sizes[x]))]
            others = others[np.bitwise_count(sketches[others] ^ sketches[x]).sum(axis=1, dtype=np.int64) <= limit]
            others = others[(bands[others, :band] != bands[x, :band]).all(axis=1)]
            for y in others:
                if group[x] != group[y] and _alike(sets[x], sets[y], percent):
                    found.append((max(ids[x], ids[y]), min(ids[x], ids[y])))
                    group[group == group[y]] = group[x]
        return pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)
    return run


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose shingle sets overlap by ``percent`` or more.

    Returns one row per row of ``docs``: ``doc_id``, ``text_hash``,
    ``n_shingles``, ``component_id`` (smallest ``doc_id`` reachable by links)
    and ``kept``.  A text that is null, empty or without words has no
    shingles and no links.  Rows that share a ``doc_id`` count as one
    document.  Rows without a ``doc_id`` are linked with nothing and kept.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    features = materialize(texts.mapInArrow(_features(shingle_words), "doc_id long, text_hash long, n_shingles long, same binary, bands array<long>, sketch array<long>"), "shingles")
    linkable = features.where("doc_id IS NOT NULL AND same IS NOT NULL")
    classes = materialize(linkable.groupBy("same").agg(F.min_by(F.struct("doc_id", "text_hash", "bands", "sketch"), F.struct("doc_id", "text_hash")).alias("x"))
                          .select("same", "x.*"), "classes")
    sketches = classes.select("doc_id", "text_hash", "sketch")

    def with_texts(ids: DataFrame) -> DataFrame:
        """``doc_id, text`` of the given classes."""
        wanted = ids.distinct().join(sketches, "doc_id").select("doc_id", "text_hash")
        return materialize(texts.join(wanted, ["doc_id", "text_hash"], "left_semi").dropDuplicates(["doc_id", "text_hash"]).drop("text_hash"), "texts")

    limit = _flipped_limit(percent)
    members = classes.select("doc_id", F.posexplode("bands").alias("band", "value"))
    buckets = materialize(members.groupBy("band", "value").agg(F.min("doc_id").alias("first"), F.count("*").alias("members")).where("members > 1"), "buckets")
    pairs = members.join(buckets, ["band", "value"]).where("doc_id > first").select(F.col("doc_id").alias("a"), F.col("first").alias("b")).distinct()
    side = lambda x: sketches.select(F.col("doc_id").alias(x), F.col("sketch").alias(f"sketch_{x}"))
    tried = materialize(pairs.join(side("a"), "a").join(side("b"), "b").where(_flipped(F.col("sketch_a"), F.col("sketch_b")) <= limit).select("a", "b"), "pairs")
    needed = with_texts(tried.select(F.explode(F.array("a", "b")).alias("doc_id")))
    side = lambda x: needed.select(F.col("doc_id").alias(x), F.col("text").alias(f"text_{x}"))
    links = materialize(tried.join(side("b"), "b").join(side("a"), "a").select("a", "b", "text_a", "text_b").mapInArrow(_reaches(percent, shingle_words), "a long, b long"), "links")
    groups = connected_components(links)

    placed = members.join(buckets.where("members > 2"), ["band", "value"]).join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left") \
        .select("doc_id", "band", "value", "members", F.coalesce("component", "doc_id").alias("component"))
    placed = materialize(placed, "placed")
    split = placed.groupBy("band", "value").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("band", "value")
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    open_members = materialize(placed.join(split, ["band", "value"]), "open")
    open_members = open_members.join(classes.select("doc_id", "sketch", "bands"), "doc_id").join(with_texts(open_members.select("doc_id")), "doc_id") \
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), blocks).cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))) \
        .withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other"))
    more = open_members.groupBy("band", "value", "i", "j").applyInPandas(_joining_links(limit, percent, shingle_words), "a long, b long")
    groups = connected_components(links.unionByName(more))

    rows = features.select("doc_id", "text_hash", "n_shingles", "same") \
        .join(classes.select("same", F.col("doc_id").alias("first")), "same", "left") \
        .join(groups.withColumnRenamed("node", "first"), "first", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first", "doc_id"))
    return rows.select("doc_id", "text_hash", "n_shingles", component.alias("component_id")) \
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group.  Of repeated
    rows with the ``doc_id`` that stays, all stay."""
    gone = near_duplicates(docs, shingle_words, percent).where("NOT kept").select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["_gone"], "left_anti")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``, on two-word shingles:
    ``doc_id``, ``n_shingles``, ``component_id``, ``kept``."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=2).drop("text_hash")
