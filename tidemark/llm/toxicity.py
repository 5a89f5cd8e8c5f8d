"""Toxic spans and document scores from a linear-chain conditional random field.

The chain gives every word one of two labels, toxic or not, from features of
the word (itself and its beginnings, hashed) and from the label before it.
Forward and backward passes give each word's marginal probability; runs of
likely words are the offending spans, and the marginals of a text combine to
its score.

Documents are labelled as a whole.  Words of the examples get their labels
from them: a feature that occurs in toxic examples so often, and hardly ever
in others, that chance does not explain it marks its words as toxic.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.labelled import Scores, Words, examples, fold_of
from tidemark.llm.text import read_table, text_slices

BUCKETS = 1 << 18
PREFIXES = (4, 5, 6, 7)
#: A marking feature's texts are toxic in at least this share.
PURITY = 0.98
STEPS, RATE, DECAY = 25, 0.5, 1e-4
#: Marginals below this say nothing on their own, however many there are.
NOTABLE = 0.2
#: Words of a chain that are gone through in a row, and of all chains fitted at once.
BLOCK, FITTED_AT_ONCE = 256, 1 << 18

_EDGES = b".,;:!?\"'()[]{}*_-"


def _features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers and buckets of each word and its beginnings, in lower case
    and without punctuation around them."""
    table = Words([w.lower().strip(_EDGES) for w in words])
    parts = [(np.arange(table.count), table.whole())] + [table.prefixes(n) for n in PREFIXES]
    return np.concatenate([w for w, _ in parts]), (np.concatenate([h for _, h in parts]) % np.uint64(BUCKETS)).astype(np.int64)


def _messages(weight: np.ndarray, lengths: np.ndarray, step: np.ndarray) -> np.ndarray:
    """Odds of the toxic label at every word of chains laid end to end, given
    what stands before it.

    Chains are cut into blocks that advance together.  What a block makes of
    the odds before it is a 2 x 2 matrix, so those are known before its own
    words are gone through, and a very long text costs no more than many short
    ones."""
    lengths = lengths[lengths > 0]
    blocks = -(-lengths // BLOCK)
    number = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    starts = np.repeat(np.cumsum(lengths) - lengths, blocks) + number * BLOCK
    sizes = np.minimum(BLOCK, np.repeat(lengths, blocks) - number * BLOCK)
    before = np.ones(len(number))

    full = np.flatnonzero(number + 1 < np.repeat(blocks, blocks))  # blocks with another one after them
    if len(full):
        opens = number[full] == 0
        made = np.repeat(np.eye(2)[:, :, None], len(full), axis=2)
        for t in range(BLOCK):
            after = np.einsum("pn,pck->nck", step, made)
            if t == 0:
                after[:, :, opens] = np.eye(2)[:, :, None]
            after[1] *= weight[starts[full] + t]
            made = after / after.max(axis=(0, 1))
        for k in range(int(number.max())):
            now = number[full] == k
            odds = before[full[now]]
            before[full[now] + 1] = (made[1, 0, now] + made[1, 1, now] * odds) / (made[0, 0, now] + made[0, 1, now] * odds)

    order = np.argsort(-sizes, kind="stable")
    starts, before, opens = starts[order], before[order], number[order] == 0
    active = np.searchsorted(-sizes[order], -np.arange(int(sizes.max(initial=0))), side="left")
    found = np.empty_like(weight)
    for t, count in enumerate(active):
        at = starts[:count] + t
        odds = found[at - 1] if t else before
        passed = (step[0, 1] + odds * step[1, 1]) / (step[0, 0] + odds * step[1, 0])
        found[at] = weight[at] * (passed if t else np.where(opens, 1, passed))
    return found


def marginals(evidence: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Probability of the toxic label at every word of chains laid end to end.

    ``evidence`` is each word's log-odds, ``moves`` the 2 x 2 log-weights of
    one label after another.  Messages are kept as ratios of the two labels and
    need no scaling."""
    weight, step = np.exp(np.clip(evidence, -30, 30)), np.exp(moves)
    behind = _messages(weight[::-1], lengths[::-1], step.T)[::-1]
    odds = _messages(weight, lengths, step) * behind / weight
    return odds / (1 + odds)


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray
    bias: float
    moves: np.ndarray

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        word, bucket = _features(words)
        return self.bias + np.bincount(word, self.weights[bucket], minlength=len(words))

    def word_chances(self, texts: list[bytes], scores: Scores) -> tuple[np.ndarray, np.ndarray]:
        """Marginals of all words of the texts, and each text's word count."""
        words = [t.split() for t in texts]
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        return marginals(scores.of([w for ws in words for w in ws]), lengths, self.moves), lengths


def combine(chances: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each text's score: the chance that one of its notable words is toxic, or
    its highest marginal if none is notable; 0 without words."""
    score = np.zeros(len(lengths))
    full = np.flatnonzero(lengths)
    if len(full):
        text = np.repeat(np.arange(len(lengths)), lengths)
        clean = np.bincount(text, np.where(chances >= NOTABLE, np.log1p(-np.minimum(chances, 1 - 1e-12)), 0), minlength=len(lengths))
        score[full] = np.maximum.reduceat(chances, (np.cumsum(lengths) - lengths)[full])
        score = np.maximum(score, -np.expm1(clean))
    return score


def _unlike(words_of: list[np.ndarray], count: int) -> list[int]:
    """Texts without near copies of earlier ones, which would make every word
    of a copied toxic text look telling.  Near copies share three smallest
    words under three random orders in nearly one of two tries."""
    random, seen, kept = np.random.default_rng(11), set(), []
    lows = np.array([[order[words].min() for words in words_of] for order in (random.permutation(count) for _ in range(36))]).T.tolist()
    for i, low in enumerate(lows):
        marks = {(k, *low[k:k + 3]) for k in range(0, len(low), 3)}
        if not marks & seen:
            kept.append(i)
        seen |= marks
    return kept


def _word_labels(features: tuple[np.ndarray, np.ndarray], words_of: list[np.ndarray], toxic: np.ndarray, count: int) -> np.ndarray:
    """Which distinct words are toxic, from the labels of the texts they are in."""
    word, bucket = features
    order = np.argsort(word, kind="stable")
    sizes = np.bincount(word, minlength=count)
    starts, ordered = np.cumsum(sizes) - sizes, bucket[order]
    seen = np.zeros((2, BUCKETS))
    for i in _unlike(words_of, count):
        words = words_of[i]
        ends = np.cumsum(sizes[words])
        seen[toxic[i], np.unique(ordered[np.arange(ends[-1]) + np.repeat(starts[words] - ends + sizes[words], sizes[words])])] += 1
    total = seen.sum(axis=0)
    # So many toxic texts and no others are less likely by chance than one in all features.
    needed = max(4, log(max(2, np.count_nonzero(total))) / -log(min(0.99, toxic.mean())))
    marking = (seen[1] >= needed) & (seen[1] >= PURITY * total)
    return np.bincount(word, marking[bucket], minlength=count) > 0


def fit_toxicity(texts: list[str], labels: np.ndarray) -> ToxicityModel:
    """Fits the chain by gradient steps on its likelihood.  Without toxic
    examples, or with nothing else, no word is ever likely to be toxic."""
    toxic = np.asarray(labels, np.int64)
    moves, weights, bias = np.zeros((2, 2)), np.zeros(BUCKETS), -6.0
    # One text is split at a time: the words of all would fill the driver's memory.
    place: dict[bytes, int] = {}
    codes = [np.array([place.setdefault(w, len(place)) for w in t.encode().split()], np.int32) for t in texts]
    toxic, codes = toxic[[len(c) > 0 for c in codes]], [c for c in codes if len(c)]
    if len(set(toxic.tolist())) < 2:
        return ToxicityModel(weights, bias, moves)
    word, bucket = features = _features(list(place))
    marked = _word_labels(features, [np.unique(c) for c in codes], toxic, len(place))
    if not marked.any():
        return ToxicityModel(weights, bias, moves)
    # The order of labels is counted, the weights of words are learned given it.
    seen = np.full((2, 2), 1e-3)
    for code in codes:
        truth = marked[code]
        np.add.at(seen, (truth[:-1].astype(int), truth[1:].astype(int)), 1)
    seen[1] += 20 * seen[0] / seen[0].sum()  # few toxic words say little about their order
    moves[1, 1] = log(seen[1, 1] / seen[1, 0]) - log(seen[0, 1] / seen[0, 0])
    # The chains of a part lie end to end; all parts at once would fill the driver's memory.
    parts = np.cumsum([len(c) for c in codes]) // FITTED_AT_ONCE
    chains = [codes[i:j] for i, j in zip(np.searchsorted(parts, np.unique(parts)), np.searchsorted(parts, np.unique(parts), side="right"))]
    sums, total = np.full(BUCKETS, 1e-6), 1e-6
    for _ in range(STEPS):
        evidence = bias + np.bincount(word, weights[bucket], minlength=len(place))
        rest = np.zeros(len(place))
        for some in chains:
            at = np.concatenate(some)
            rest += np.bincount(at, marked[at] - marginals(evidence[at], np.array([len(c) for c in some]), moves), minlength=len(place))
        slope = np.bincount(bucket, rest[word], minlength=BUCKETS) - DECAY * weights
        sums += slope**2
        total += rest.sum() ** 2
        weights += RATE * slope / np.sqrt(sums)
        bias += RATE * rest.sum() / np.sqrt(total)
    return ToxicityModel(weights, bias, moves)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, text_hash, score, spans`` of every row from its whole text.

    ``spans`` are the offending parts, as ``start, end`` in code points with
    the end exclusive: neighbouring words that are more likely toxic than not.
    A null text or one without words scores 0."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = Scores(model.word_scores)
        for rows, texts in text_slices(batches):
            chances, lengths = model.word_chances(texts, scores)
            found: list[list[dict[str, int]]] = [[] for _ in texts]
            ends = np.cumsum(lengths)
            hits = np.flatnonzero(chances >= 0.5)
            for i in np.unique(np.searchsorted(ends, hits, side="right")):
                found[i] = _spans(texts[i], hits[(hits >= ends[i] - lengths[i]) & (hits < ends[i])] - (ends[i] - lengths[i]))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), rows.column("text_hash"), pa.array(combine(chances, lengths)), pa.array(found, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                names=["doc_id", "text_hash", "score", "spans"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash")).mapInArrow(run, "doc_id long, text_hash long, score double, spans array<struct<start:int,end:int>>")


def _spans(text: bytes, words: np.ndarray) -> list[dict[str, int]]:
    """Runs of consecutive word numbers as positions in the text."""
    bounds = [m.span() for m in re.finditer(rb"[^\x20\x09-\x0D]+", text)]
    characters = np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)
    place = lambda byte: int(characters[byte - 1]) if byte else 0
    return [{"start": place(bounds[run[0]][0]), "end": place(bounds[run[-1]][1])} for run in np.split(words, np.flatnonzero(np.diff(words) > 1) + 1)]


def _fitted(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    sample = examples(docs, labels, "toxic", fold_of(F.col("doc_id"), 5) != 0)
    return fit_toxicity(sample["text"].tolist(), sample["label"].to_numpy())


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the texts that score ``threshold`` or more; learns from
    ``labels`` of four folds of five."""
    model = _fitted(docs, labels)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = Scores(model.word_scores)
        for rows, texts in text_slices(batches):
            yield rows.filter(pa.array(combine(*model.word_chances(texts, scores)) < threshold))
    return docs.mapInArrow(run, docs.schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all ``documents`` with offending spans.  Labels of one fold
    of five are held out."""
    docs = read_table(spark, folder, "documents")
    scored = score_toxicity(docs, _fitted(docs, read_table(spark, folder, "labels")))
    return scored.select("doc_id", (fold_of(F.col("doc_id"), 5) == 0).alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"), "spans")
