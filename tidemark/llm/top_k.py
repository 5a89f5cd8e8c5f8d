"""Exact top-k search by histogram selection.

Every query is scored against every vector, in blocks: a block of vectors and
a block of queries make one matrix product.  Scores are whole numbers, so the
k-th best of a query can be located digit by digit.  Each pass counts, per
query, the scores by their next digit and finds the digit in which the k-th
best lies; only scores that share all earlier digits are counted again.  The
last pass returns what reaches the k-th score, and ties go to smaller ids.
The longest vectors bound every score, so digits that no score has cost no pass.

A block reports no digit below the one where its own k-th best lies, so it
sends at most k counts or rows per query.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.text import read_table
from tidemark.settings import materialize

SCALE = 1024
#: Vectors and queries per block.
BLOCK, QUERY_BLOCK = 4096, 512
#: Bits of a score per pass.
DIGIT_BITS = 16


def _packed(rows: int):
    """Vectors of equal length as matrices of whole numbers."""
    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for _, same in frame.groupby(frame["vector"].map(len)):
                for start in range(0, len(same), rows):
                    part = same.iloc[start:start + rows]
                    matrix = np.floor(np.stack(part["vector"]).astype(np.float64) * SCALE)
                    longest = np.sqrt((matrix**2).sum(axis=1).max())
                    yield pd.DataFrame({"ids": [part["vec_id"].to_numpy(np.int64)], "matrix": [matrix.tobytes()], "longest": [longest]})
    return run


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products; those of doubles are exact up to 2 ** 53."""
    if vectors.shape[1] * np.abs(vectors).max(initial=0) * np.abs(queries).max(initial=0) < 2**53:
        return (queries @ vectors.T).astype(np.int64)
    return queries.astype(np.int64) @ vectors.astype(np.int64).T


def _over_blocks(work: Callable[..., tuple[np.ndarray, np.ndarray]], names: tuple[str, str, str]):
    """Applies ``work(candidates, scores, prefix)`` to each query of each pair of
    blocks.  A query isn't its own candidate, and vectors of another length
    aren't either."""
    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                vectors, queries = np.frombuffer(row.matrix).reshape(len(row.ids), -1), np.frombuffer(row.query_matrix).reshape(len(row.query_ids), -1)
                if vectors.shape[1] != queries.shape[1]:
                    continue
                found = []
                for query, scores, prefix in zip(row.query_ids, _products(queries, vectors), np.asarray(row.prefixes, np.int64).view(np.uint64)):
                    others = row.ids != query
                    found.append(work(row.ids[others], scores[others], prefix))
                sizes = [len(x) for x, _ in found]
                yield pd.DataFrame(dict(zip(names, (np.repeat(row.query_ids, sizes), *map(np.concatenate, zip(*found))))))
    return run


def score_bound(longest_vector: float, longest_query: float) -> int:
    """A number that no score exceeds, whatever its sign."""
    # The margin covers the rounding of lengths; scores have 64 bits at most.
    product = longest_vector * longest_query * (1 + 1e-9)
    return int(product) + 1 if product < 2**62 else 2**63


def _ordered(scores: np.ndarray, bound: int) -> np.ndarray:
    """Scores as unsigned numbers in the same order."""
    return scores.view(np.uint64) + np.uint64(bound)


def _counted(k: int, bound: int, lower: int):
    """The highest digits, with ``lower`` digits below them, that hold a block's
    k best scores."""
    def work(_: np.ndarray, scores: np.ndarray, prefix: np.uint64) -> tuple[np.ndarray, np.ndarray]:
        digits = _ordered(scores, bound) >> np.uint64(DIGIT_BITS * lower)
        # Before the first digit, all scores share the prefix 0.
        digits = digits[digits >> np.uint64(DIGIT_BITS) == prefix]
        values, counts = np.unique(digits & np.uint64(2**DIGIT_BITS - 1), return_counts=True)
        values, counts = values[::-1].astype(np.int64), counts[::-1]
        needed = np.searchsorted(np.cumsum(counts), k) + 1
        return values[:needed], counts[:needed]
    return _over_blocks(work, ("query_id", "digit", "scores"))


def _reaching(k: int, bound: int):
    """A block's k best scores among those that reach the k-th best of all."""
    def work(candidates: np.ndarray, scores: np.ndarray, least: np.uint64) -> tuple[np.ndarray, np.ndarray]:
        keep = np.flatnonzero(_ordered(scores, bound) >= least)
        keep = keep[np.lexsort((candidates[keep], -scores[keep]))[:k]]
        return candidates[keep], scores[keep]
    return _over_blocks(work, ("query_id", "vec_id", "score"))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best vectors of each query by inner product.

    Both tables have ``vec_id`` and ``embedding``; a component x counts as
    floor(1024 * x).  Returns ``query_id, rank, vec_id, score``, with fewer
    rows for a query with fewer candidates.  Vectors that are null, empty or
    hold a null or non-finite component take no part, nor do rows without an
    id.  Queries with the same id count once; a repeated vector is a candidate
    each time.  Scores must fit into 64 bits.
    """
    usable = "vec_id IS NOT NULL AND size(vector) > 0 AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf'))"
    clean = lambda df: df.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector")).where(usable)
    packed = "ids array<long>, matrix binary, longest double"
    blocks = materialize(clean(vectors).mapInPandas(_packed(BLOCK), packed), "vectors")
    # Stored before they are packed, so that many small partitions give few full blocks.
    asked = materialize(clean(queries).groupBy("vec_id").agg(F.min("vector").alias("vector")), "distinct-queries").mapInPandas(_packed(QUERY_BLOCK), packed)
    asked = materialize(asked.select(F.col("ids").alias("query_ids"), F.col("matrix").alias("query_matrix"), F.get("ids", F.lit(0)).alias("block"), "longest"), "queries")
    query_blocks, longest_query = asked.agg(F.count("*"), F.max("longest")).first()
    bound = score_bound(blocks.agg(F.max("longest")).first()[0] or 0, longest_query or 0)
    digits = -(-(2 * bound).bit_length() // DIGIT_BITS) if bound < 2**63 else 64 // DIGIT_BITS
    places = asked.select("block", F.posexplode("query_ids").alias("place", "query_id"))
    state = places.select("query_id", F.lit(0).cast("long").alias("prefix"), F.lit(k).cast("long").alias("wanted"))

    def scored(work, schema: str) -> DataFrame:
        prefixes = places.join(state, "query_id", "left").groupBy("block").agg(F.sort_array(F.collect_list(F.struct("place", F.coalesce("prefix", F.lit(0)).alias("prefix"))))["prefix"].alias("prefixes"))
        # Blocks against blocks: every query is to be scored against every vector.
        # A partition without a query block would only add empty tasks.
        return blocks.drop("longest").crossJoin(asked.drop("longest").join(prefixes, "block").coalesce(max(1, query_blocks))).mapInPandas(work, schema)

    for lower in reversed(range(digits)):
        counts = scored(_counted(k, bound, lower), "query_id long, digit long, scores long").groupBy("query_id", "digit").agg(F.sum("scores").alias("scores"))
        counts = counts.withColumn("above", F.sum("scores").over(Window.partitionBy("query_id").orderBy(F.desc("digit"))) - F.col("scores"))
        # With fewer scores than wanted, the lowest digit: then all scores reach it.
        lowest = counts.join(state, "query_id").where("above < wanted").groupBy("query_id", "prefix", "wanted").agg(F.min(F.struct("digit", "above")).alias("at"))
        state = materialize(lowest.select("query_id", F.shiftleft("prefix", DIGIT_BITS).bitwiseOR(F.col("at.digit")).alias("prefix"), (F.col("wanted") - F.col("at.above")).alias("wanted")), "digits")
    best = scored(_reaching(k, bound), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best vectors of ``embeddings`` for every hundredth vector."""
    vectors = read_table(spark, folder, "embeddings")
    return top_k(vectors, vectors.where("vec_id % 100 = 0"))
