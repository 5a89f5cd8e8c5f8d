"""Texts in Arrow batches: bounded slices, words and hashes of words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession

from tidemark.settings import prepare_session

#: A word: a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Entries that a per-task cache of words may hold before it starts anew.
CACHE_WORDS = 200_000


#: Bytes that Spark hands to a Python worker at once, but for a longer row.
BATCH_BYTES = 8 << 20


def bound_batches(spark: SparkSession) -> None:
    """Bounds the Arrow batches of this session by size, so that the memory of
    Python workers does not depend on how long texts are."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of ``folder``."""
    bound_batches(spark)
    return prepare_session(spark).read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                max_bytes: int = 4 << 20) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cuts batches into slices of about ``max_bytes`` of text and yields each
    with its texts as UTF-8 bytes (null: empty).  A longer text is a slice of
    its own, never cut."""
    for batch in batches:
        texts = batch.column(column).cast(pa.large_binary())
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start), [t or b"" for t in texts.slice(start, stop - start).to_pylist()]
            start = stop


class WordHashes(dict):
    """64-bit hashes of words, computed once per distinct word."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHE_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
