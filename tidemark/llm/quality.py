"""Quality classifier on subword embeddings.

A word's vector is the mean of learned vectors for the word itself and its
character runs, all hashed into one table; a document's vector is the mean
over its words, and a softmax layer turns it into a probability.  Vectors and
layer are fitted together by stochastic gradient descent on a bounded sample
of labelled documents.  For scoring, the layer is multiplied into the table,
so that a word has one number, computed when a task first meets the word.  A
word that repeats the one before it counts as a special word instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.labelled import Scores, Words, examples, fold_of
from tidemark.llm.text import read_table, text_slices

BUCKETS, DIMENSIONS, GRAMS = 1 << 13, 16, (3, 4, 5)
#: Small samples get more epochs, up to LEAST_STEPS steps in all.
EPOCHS, LEAST_STEPS, BATCH, RATE = 12, 1500, 32, 1.0
REPEATED = b"\x00repeated"


def _tokens(text: bytes) -> list[bytes]:
    words = text.split()
    if any(map(eq, words, words[1:])):
        return words[:1] + [REPEATED if a == b else b for a, b in zip(words, words[1:])]
    return words


def _hashed(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word numbers, buckets and weights of all subwords; a word's weights sum to 1."""
    table = Words(words)
    parts = [(np.arange(table.count), table.whole())] + [table.grams(n) for n in GRAMS]
    word = np.concatenate([w for w, _ in parts])
    bucket = (np.concatenate([h for _, h in parts]) % np.uint64(BUCKETS)).astype(np.int64)
    return word, bucket, 1 / np.bincount(word, minlength=table.count)[word]


@dataclass(frozen=True)
class QualityModel:
    """``table`` holds for each bucket what it adds to the log-odds."""

    table: np.ndarray
    bias: float

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        word, bucket, weight = _hashed(words)
        return np.bincount(word, self.table[bucket] * weight, minlength=len(words))

    def score(self, texts: list[bytes], scores: Scores) -> np.ndarray:
        odds = np.full(len(texts), self.bias)
        for i, text in enumerate(texts):
            if words := _tokens(text):
                odds[i] += scores.of(words).mean()
        return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


def fit_quality(texts: list[str], labels: np.ndarray, seed: int = 7) -> QualityModel:
    """Fits the classifier; without examples of both labels the model gives
    the share of label 1, or one half, to every text."""
    labels = np.asarray(labels, np.int64)
    if len(set(labels.tolist())) < 2:
        return QualityModel(np.zeros(BUCKETS), 0.0 if not len(labels) else 4.0 * (2 * int(labels[0]) - 1))
    random = np.random.default_rng(seed)
    inputs = np.zeros((len(texts), BUCKETS), np.float32)
    for row, text in zip(inputs, texts):
        if words := _tokens(text.encode()):
            _, bucket, weight = _hashed(words)
            row += np.bincount(bucket, weight / len(words), minlength=BUCKETS)
    # Frequent subwords would drown the others: each bucket gets unit scale.
    scale = 1 / np.sqrt((inputs**2).mean(axis=0) + 1e-8)
    scale = np.minimum(scale, np.quantile(scale, 0.5)) / np.sqrt(BUCKETS)
    inputs *= scale.astype(np.float32)
    vectors = (random.standard_normal((BUCKETS, DIMENSIONS)) / np.sqrt(DIMENSIONS)).astype(np.float32)
    layer, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    targets = np.eye(2, dtype=np.float32)[labels]
    epochs = max(EPOCHS, LEAST_STEPS * BATCH // len(texts))
    for epoch in range(epochs):
        rate = RATE * (1 - epoch / epochs)
        order = random.permutation(len(texts))
        for at in np.split(order, range(BATCH, len(order), BATCH)):
            hidden = inputs[at] @ vectors
            logits = hidden @ layer + bias
            chance = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = (chance / chance.sum(axis=1, keepdims=True) - targets[at]) / len(at)
            back = error @ layer.T
            layer -= rate * hidden.T @ error
            bias -= rate * error.sum(axis=0)
            vectors -= rate * inputs[at].T @ back
    table = (vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float64) * scale
    return QualityModel(table, float(bias[1] - bias[0]))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score`` of every row from its whole text; null and empty texts
    get the score that the model gives without words."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = Scores(model.word_scores)
        for rows, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(model.score(texts, scores))], names=["doc_id", "score"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all ``documents``.  Labels of one fold of three are held out."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    sample = examples(docs, labels, "quality", fold_of(F.col("doc_id"), 3) != 1)
    scored = score_quality(docs, fit_quality(sample["text"].tolist(), sample["label"].to_numpy()))
    return scored.select("doc_id", (fold_of(F.col("doc_id"), 3) == 1).alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))
