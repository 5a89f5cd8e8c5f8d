"""Classifiers on held-out documents, chain marginals against enumeration, and
top-k search against sorting.  The toxic words are invented for the tests."""

import math
import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm.labelled import Scores, examples
from tidemark.llm.quality import fit_quality, score_quality
from tidemark.llm.top_k import top_k
from tidemark.llm.toxicity import drop_toxic, fit_toxicity, marginals, score_toxicity


@pytest.mark.parametrize("length", [1, 2, 6])
def test_marginals_sum_over_all_labellings(length):
    rng = np.random.default_rng(length)
    evidence, moves = rng.normal(size=length), rng.normal(size=(2, 2))
    weights = {y: math.exp(sum(e * l for e, l in zip(evidence, y)) + sum(moves[a, b] for a, b in zip(y, y[1:]))) for y in product((0, 1), repeat=length)}
    want = [sum(w for y, w in weights.items() if y[i]) / sum(weights.values()) for i in range(length)]
    both = marginals(np.concatenate([evidence[:1], evidence]), np.array([1, length]), moves)
    assert np.allclose(both[1:], want)


def test_marginals_of_long_chains():
    rng = np.random.default_rng(3)
    lengths, moves = np.array([700, 0, 256, 257, 3, 1]), rng.normal(size=(2, 2))
    evidence, start = rng.normal(size=lengths.sum()), 0
    got = marginals(evidence, lengths, moves)
    for n in lengths:
        w, step = np.exp(np.stack([np.zeros(n), evidence[start:start + n]], 1)), np.exp(moves)
        ahead, behind = np.ones((n, 2)), np.ones((n, 2))
        for t in range(n):
            ahead[t] = w[t] * (ahead[t - 1] @ step if t else 1)
            ahead[t] /= ahead[t].sum()
        for t in range(n - 2, -1, -1):
            behind[t] = step @ (w[t + 1] * behind[t + 1])
            behind[t] /= behind[t].sum()
        both = ahead * behind
        assert np.allclose(got[start:start + n], both[:, 1] / both.sum(axis=1))
        start += n


def _corpus(count):
    rng = random.Random(8)
    words = ["".join(rng.choice("aeioulmnrst") for _ in range(rng.randint(2, 8))) for _ in range(800)]
    rows = []
    for i in range(count):
        text = [rng.choice(words) for _ in range(rng.randint(30, 90))]
        if i % 5 == 0:
            for _ in range(3):
                text[rng.randrange(len(text))] = rng.choice(["grobbel", "Snarkish,", "snarkery"])
        rows.append((i, " ".join(text), int(i % 5 == 0)))
    return rows


def test_toxicity_finds_words_and_keeps_clean_documents(spark):
    rows = _corpus(500)
    model = fit_toxicity([t for _, t, _ in rows[:400]], np.array([y for _, _, y in rows[:400]]))
    held = spark.createDataFrame(rows[400:] + [(900, None, 0), (901, "", 0)], "doc_id long, text string, label int")
    text = {i: t for i, t, _ in rows}
    for r in score_toxicity(held, model).collect():
        assert (r["score"] >= 0.5) == (r["doc_id"] < 900 and r["doc_id"] % 5 == 0)
        for s in r["spans"]:
            assert {w.lower()[:4] for w in text[r["doc_id"]][s["start"]:s["end"]].split()} <= {"grob", "snar"}
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int")
    everything = spark.createDataFrame(rows, "doc_id long, text string, score int")
    assert sorted(r["doc_id"] for r in drop_toxic(everything, labels).collect()) == [i for i, _, y in rows if not y]
    assert drop_toxic(everything, labels.limit(0)).count() == len(rows)


def test_quality_on_held_out_documents(spark):
    rows = [(i, " ".join(w + "%%" for w in t.split()) if i % 3 == 0 else " ".join([t.split()[0]] * 40) if i % 3 == 1 else t, int(i % 3 == 2)) for i, t, _ in _corpus(600)]
    model = fit_quality([t for _, t, _ in rows[:450]], np.array([y for _, _, y in rows[:450]]))
    held = spark.createDataFrame(rows[450:] + [(900, None, 0)], "doc_id long, text string, label int")
    scored = score_quality(held, model).join(held, "doc_id").collect()
    assert len(scored) == 151 and all(0 <= r["score"] <= 1 for r in scored)
    assert np.mean([(r["score"] >= 0.5) == r["label"] for r in scored if r["doc_id"] < 900]) > 0.97
    assert 0 <= fit_quality([], np.array([])).score([b"x"], Scores(fit_quality([], np.array([])).word_scores))[0] <= 1


def test_examples_are_bounded_and_distinct(spark):
    docs = spark.createDataFrame([(i, f"t{i // 2}") for i in range(40)] + [(99, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)] + [(99, 1), (3, None), (None, 1)], "doc_id long, toxic int")
    sample = examples(docs, labels, "toxic", F.lit(True), 10)
    assert len(sample) <= 10 and sample["text"].is_unique
    # A text that does not fit is passed over, the others stay examples.
    long = docs.unionByName(spark.createDataFrame([(50, "x" * 1000)], docs.schema))
    labels = labels.unionByName(spark.createDataFrame([(50, 1)], labels.schema))
    sample = examples(long, labels, "toxic", F.lit(True), 100, 500)
    assert len(sample) == 20 and sample["text"].str.len().max() < 4


@pytest.mark.parametrize("size", [1e-3, 1, 1e5])
def test_top_k_equals_sorting(spark, size):
    rng = np.random.default_rng(4)
    # The size decides how many digits the scores have.
    rows = [(i, (size * rng.normal(size=8)).tolist()) for i in range(300)] + [(300 + i, [0.5] * 8) for i in range(30)]
    odd = [(400, None), (500, [1.0] * 7 + [None]), (600, [math.nan] * 8), (700, [1.0, 2.0]), (701, []), (None, [1.0] * 8)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("score", F.lit("clash"))
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows} | {700: [1024, 2048]}
    want = []
    for q in (0, 100, 200, 300, 700):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))[:10]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, top_k(vectors, vectors.where("vec_id % 100 = 0")).collect())) == want
    assert len(top_k(vectors.where("vec_id < 4"), vectors.where("vec_id = 0")).collect()) == 3
    assert top_k(vectors.where("vec_id = 400"), vectors.where("vec_id = 400")).count() == 0
