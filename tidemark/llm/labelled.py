"""Labelled documents for fitting, and hashed features of words."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import CACHE_WORDS
from tidemark.settings import materialize

#: Labelled documents that a model is fitted on at most, and the characters that
#: they have together.  This is all text that the driver holds.
MAX_EXAMPLES, MAX_CHARS = 5000, 25_000_000

_STEP = np.uint64(0x100000001B3)


def fold_of(doc_id: Column, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def examples(docs: DataFrame, labels: DataFrame, label: str, learn: Column, limit: int = MAX_EXAMPLES, chars: int = MAX_CHARS) -> pd.DataFrame:
    """``text, label`` of labelled documents for fitting, one of each repeated
    text.

    They are a bounded sample: at most ``limit`` documents, in the order of a
    hash of their id, with ``chars`` characters together.  One that no longer
    fits is passed over.  ``learn`` says which rows of ``labels`` may be used.
    Null labels and null or empty texts are left out."""
    chosen = labels.where(learn & F.col(label).isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    # At most ``limit`` pairs of numbers are broadcast.
    sample = materialize(docs.select("doc_id", "text").where("text <> ''").join(F.broadcast(chosen), "doc_id"), "examples")
    fitting, left = [], chars
    for row in sample.groupBy("doc_id").agg(F.sum(F.length("text")).alias("size")).orderBy(F.xxhash64("doc_id"), "doc_id").collect():
        if row["size"] <= left:
            fitting.append(row["doc_id"])
            left -= row["size"]
    rows = sample.where(F.col("doc_id").isin(fitting)).toPandas()
    return rows.drop_duplicates("text").sort_values("doc_id", ignore_index=True)[["text", "label"]]


class Words:
    """Distinct words laid out in one array of bytes, each between spaces."""

    def __init__(self, words: list[bytes]):
        self.count = len(words)
        self.bytes = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8)
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.starts = np.cumsum(self.lengths + 1) - self.lengths

    def prefixes(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Words with at least ``length`` bytes, and hashes of their starts."""
        long = np.flatnonzero(self.lengths >= length)
        value = np.full(len(long), length, np.uint64)
        for k in range(length):
            value = (value ^ self.bytes[self.starts[long] + k]) * _STEP
        return long, mixed(value)

    def whole(self) -> np.ndarray:
        """Hashes of whole words."""
        if not self.count:
            return np.zeros(0, np.uint64)
        place = np.arange(1, len(self.bytes)) - np.repeat(self.starts, self.lengths + 1)
        powers = np.cumprod(np.full(int(self.lengths.max()) + 1, _STEP))
        return mixed(np.add.reduceat(mixed(self.bytes[1:] + np.uint64(1)) * powers[place], self.starts - 1))

    def grams(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers and hashes of all runs of ``length`` bytes inside words
        and the space on either side."""
        spaces = np.cumsum(self.bytes == 32)
        count = len(self.bytes) - length + 1
        if count <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        at = np.flatnonzero(spaces[length - 2:length - 2 + count] == spaces[:count])
        value = np.full(len(at), length, np.uint64)
        for k in range(length):
            value = (value ^ self.bytes[at + k]) * _STEP
        return spaces[at] - 1, mixed(value)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


class Scores(dict):
    """Scores of words, each computed once while it stays in the table."""

    def __init__(self, score, most: int = CACHE_WORDS):
        self.score, self.most = score, most

    def of(self, words: list[bytes]) -> np.ndarray:
        new = [w for w in set(words) if w not in self]
        if len(self) + len(new) > self.most and len(self):
            self.clear()
            new = list(set(words))
        if new:
            self.update(zip(new, self.score(new).tolist()))
        return np.fromiter(map(self.__getitem__, words), np.float64, len(words))
