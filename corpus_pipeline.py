"""Turns raw documents into token ids for training, and back into text.

``STAGES`` names the stages in order.  Each function takes ``(spark, docs,
folder)``, where ``folder`` holds the ``labels`` table, and returns the
documents that stay, with the columns they came with; the last one returns
token ids and the text they stand for.  :func:`run` stores every stage as Parquet in the shared folder and
hands the stored table to the next one, so a lost executor never sets the
pipeline back by more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.line_dedup import deduplicate_lines
from tidemark.llm.mixing import apply_mix
from tidemark.llm.near_dedup import drop_near_duplicates
from tidemark.llm.text import read_table
from tidemark.llm.tokenization import decode_documents, default_vocabulary, encode_documents
from tidemark.llm.toxicity import drop_toxic
from tidemark.settings import materialize


def without_toxic_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model accepts."""
    return drop_toxic(docs, read_table(spark, folder, "labels"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that occur earlier.  A document that loses lines
    and has no letter or digit left goes, so nothing stays of a copy; one that
    had none before stays."""
    cleaned = deduplicate_lines(docs)
    return cleaned.where((F.col("lines_removed") == 0) | F.col("text").rlike(r"[\p{L}\p{N}]")).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares most five-word shingles."""
    return drop_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the source mix takes it."""
    return apply_mix(docs)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id, n_tokens, ids`` of every document, and the ``text`` decoded from
    the ids."""
    vocabulary = default_vocabulary()
    return decode_documents(encode_documents(docs, vocabulary), vocabulary)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line dedup", without_repeated_lines),
    ("near dedup", without_near_duplicates),
    ("source mix", mixed_sources),
    ("tokens", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the ``documents`` of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
