"""Operators on documents against plain restatements on small made-up rows.

The rows hold nulls, empty texts, repeats, ties and a column whose name an
operator also uses.  Credentials in them are invented for the tests."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import token_ids, without_repeated_lines
from tidemark.llm.exact_dedup import exact_duplicates, golomb_decode, golomb_encode
from tidemark.llm.graph import connected_components
from tidemark.llm.licenses import license_notices
from tidemark.llm.line_dedup import deduplicate_lines
from tidemark.llm.mixing import apply_mix, mix_sources
from tidemark.llm.near_dedup import drop_near_duplicates, near_duplicates
from tidemark.llm.secret_scan import KINDS, secret_spans
from tidemark.llm.tokenization import decode_documents, default_vocabulary, encode_documents

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, copies int"


def docs(spark, texts, sources=None):
    rows = [(i, t, "en", sources[i] if sources else "s", len(t or ""), "clash", 9) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    words, rng = [f"w{i}" for i in range(300)], random.Random(5)
    out = [None, "", " \t\n", "one", "One", "one two"]
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.choice((20, 60, 150)))]
        for _ in range(rng.randint(1, 6)):
            copy = list(base)
            for _ in range(rng.randint(0, 6)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            out.append("\n".join(" ".join(copy[i:i + 15]) for i in range(0, len(copy), 15)))
    return out + out[8:12] + ["long " * 30000]


def test_components(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 60), (60, 50), (7, 7), (None, 3)], "a long, b long")
    assert dict(map(tuple, connected_components(links).collect())) == {i: 1 for i in range(2, 41)} | {60: 50}
    assert connected_components(links.limit(0)).count() == 0


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_link_what_full_sets_link(spark, texts, width):
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    label = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and label[a] != label[b]:
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates(docs(spark, texts), width).collect()}
    assert got == {i: (len(s), label[i], label[i] == i) for i, s in enumerate(sets)}
    if width == 5:
        assert {r["doc_id"] for r in drop_near_duplicates(docs(spark, texts)).collect()} == set(label)


def test_exact_duplicates(spark, texts):
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[text or ""].append(i)
    want = {i: (max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert {r["doc_id"]: tuple(r)[1:] for r in exact_duplicates(docs(spark, texts)).collect()} == want
    assert exact_duplicates(docs(spark, [])).count() == 0


@pytest.mark.parametrize("count", [1, 2, 1000])
def test_golomb_codes_round_trip(count):
    values = np.unique(np.random.default_rng(count).integers(0, 2**64, count, dtype=np.uint64))
    assert (golomb_decode(golomb_encode(values)) == values).all()


@pytest.mark.parametrize("fewest", [5, 2, 0])
def test_lines_go_that_occur_earlier_up_to_one_word(spark, texts, fewest):
    def near(a, b):
        p = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        return abs(len(a) - len(b)) <= 1 and a[p + (len(a) >= len(b)):] == b[p + (len(b) >= len(a)):]

    extra = ["a b c d e f g\nA  b c d e f g\nshort line\nshort line", "a b c d e f\nx a b c d e f", "b c d e f g h\na b c e d f g",
             "All rights reserved.\n}\na b c d", "}\nall  rights reserved.\na b c e\n\n版权所有", "版权所有\na b c d"]
    seen, want = [], {}
    for i, text in enumerate(texts + extra):
        kept = []
        for line in (text or "").split("\n"):
            words = line.lower().split()
            if len(words) >= max(fewest, 1) or re.search(r"[^\W_]", line):
                repeated = any(words == other or min(len(words), len(other)) >= fewest and near(words, other) for other in seen)
                seen.append(words)
                if repeated:
                    continue
            kept.append(line)
        want[i] = None if text is None else "\n".join(kept)
    out = deduplicate_lines(docs(spark, texts + extra), fewest)
    assert {r["doc_id"]: r["text"] for r in out.collect()} == want
    assert out.where("lines_removed > 0 AND n_chars <> length(text)").count() == 0


def test_nothing_stays_of_a_copied_document(spark):
    text = "a b c d e f g\nHaanth.\n---\n}"
    rows = docs(spark, [text, text, "", "---", "Haanth.\n一行没有空格的新文字", "a b c d e f g\nnew"])
    kept = {r["doc_id"]: r["text"] for r in without_repeated_lines(spark, rows, "").collect()}
    assert kept == {0: text, 2: "", 3: "---", 4: "一行没有空格的新文字", 5: "new"}


def test_mix_takes_what_the_targets_say(spark):
    rng = random.Random(2)
    sources = [rng.choice(["a", "a", "a", "b", "c", None]) for _ in range(600)]
    texts = [None if i % 50 == 0 else "w " * rng.randint(0, 40) for i in range(600)]
    rows = docs(spark, texts, sources)
    mix = mix_sources(rows)
    size, taken, target = Counter(), Counter(), {}
    for r in mix.collect():
        assert r["size"] == len((texts[r["doc_id"]] or "").split()) and 0 <= r["copies"] <= 3
        size[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
        target[r["source"]] = r["target"]
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    assert all(target[s] <= 3 * size[s] + 1e-6 and abs(taken[s] - target[s]) <= 40 for s in size)  # 40: the longest text
    copies = {r["doc_id"]: r["copies"] for r in mix_sources(rows.repartition(7)).collect()}
    assert Counter(r["doc_id"] for r in apply_mix(rows).collect()) == {i: n for i, n in copies.items() if n}
    assert apply_mix(rows).columns == rows.columns and mix_sources(rows.limit(0)).count() == 0


def test_no_document_is_taken_more_often_than_allowed(spark):
    # The small source reaches its limit; some of its documents have no words.
    rows = docs(spark, ["w " * 100] * 20 + ["a b", "c", None, "", " "], ["b"] * 20 + ["a"] * 5)
    copies = {r["doc_id"]: r["copies"] for r in mix_sources(rows).collect()}
    assert max(copies.values()) == 3 and copies[20] == copies[21] == 3


def test_secrets_and_their_parts(spark):
    key = "Ab1+" * 10
    texts = [None, "", f"é password: {'x' * 8} token=short", f"AKIA{'Z9' * 8} and {key} at https://host.example/x", key, "https://host.example/x",
             f"AKIA{'Z9' * 8}" + " " * 500 + key, "api_key='" + "0123456789abcdef" * 2 + "'"]
    got = {r["doc_id"]: [(KINDS[s["kind"]], texts[r["doc_id"]][s["start"]:s["end"]]) for s in r["spans"]] for r in secret_spans(docs(spark, texts)).collect()}
    access = ("access", f"AKIA{'Z9' * 8}")
    assert got == {2: [("assign", "password: xxxxxxxx")], 3: [access, ("key", key), ("endpoint", "https://host.example/x")], 6: [access],
                   7: [("assign", "api_key='" + "0123456789abcdef" * 2), ("hex", "0123456789abcdef" * 2)]}


def test_a_key_directly_after_its_name(spark):
    # Made up for the test.
    access, key = f"AKIA{'Z9' * 8}", "Ab1+" * 10
    text = f"AWS_ACCESS_KEY_ID={access}\nAWS_SECRET_ACCESS_KEY={key}\n"
    spans = secret_spans(docs(spark, [text])).first()["spans"]
    assert [(KINDS[s["kind"]], text[s["start"]:s["end"]]) for s in spans] == [("access", access), ("key", key)]


def test_keys_name_their_identifiers(spark):
    # Made up for the test.
    near, far, key = f"AKIA{'Z9' * 8}", f"AKIA{'Y8' * 8}", "Ab1+" * 10
    text = f"{near} {key} https://host.example/x" + " " * 300 + far
    spans = secret_spans(docs(spark, [text])).first()["spans"]
    part = lambda p: text[p["start"]:p["end"]]
    assert [(part(s), [part(p) for p in s["parts"]]) for s in spans] == [(near, [key]), (key, [near]), ("https://host.example/x", [near, key]), (far, [])]


def test_license_notices(spark):
    filler = " ".join(f"w{i}" for i in range(500))
    texts = [None, "", "MIT License", f"{filler}\nReleased under\nthe MIT license!", f"licensed under the Apache License, version 2.0 {filler}", filler]
    got = {(r["doc_id"], r["license"]) for r in license_notices(docs(spark, texts)).collect()}
    assert got == {(3, "MIT"), (4, "Apache-2.0")}


def test_licenses_and_versions_are_told_apart(spark):
    header = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation; either version {} of the License"
    want = {
        "Licensed under the GNU General Public License, version 2": {"GPL-2.0"},
        "Licensed under the GNU General Public License, version 3": {"GPL-3.0"},
        "under the terms of the GNU Lesser General Public License v2.1": {"LGPL-2.1"},
        header.format("program", "", 2): {"GPL", "GPL-2.0"},
        header.format("program", "", 1): {"GPL"},
        header.format("library", "Lesser ", 2.1): {"LGPL", "LGPL-2.1"},
        header.format("program", "Affero ", 3): {"AGPL", "AGPL-3.0"},
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above "
        "copyright notice and this permission notice appear in all copies.": {"ISC"},
        "This is free and unencumbered software released into the public domain.": {"Unlicense"},
        "Released under CC0 1.0.": {"CC0-1.0"},
        "Licensed under CC BY-NC-SA 4.0.": {"CC-BY-NC-SA-4.0"},
        "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License": {"CC-BY-SA-3.0"},
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 3.0.": set(),
    }
    got = defaultdict(set)
    for r in license_notices(docs(spark, list(want))).collect():
        got[r["doc_id"]].add(r["license"])
    assert {text: got[i] for i, text in enumerate(want)} == want


def test_tokens_equal_the_library_and_decode_back(spark, texts):
    from tokenizers import Tokenizer

    odd = ["it's  \n\n ok\t", "<|endoftext|> x<|endoftext|>", "naïve 漢字 ١٢ 🙂 \x85 end  "]
    rows, plain = docs(spark, texts + odd), Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = {r["doc_id"]: r for r in decode_documents(encode_documents(rows, default_vocabulary()), default_vocabulary()).collect()}
    for i, text in enumerate(texts + odd):
        ids = plain.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[i]["ids"], "<u4").tolist() == ids and got[i]["n_tokens"] == len(ids)
        assert got[i]["text"] == (text or "")


def test_the_pipeline_returns_decoded_text(spark):
    rows = token_ids(spark, docs(spark, ["naïve 漢字", None]), "").collect()
    assert {r["doc_id"]: (r["n_tokens"] > 0, r["text"]) for r in rows} == {0: (True, "naïve 漢字"), 1: (False, "")}


def test_rows_without_an_id(spark):
    rows = docs(spark, ["a b c d e f", "a b c d e f", "x"]).withColumn("doc_id", F.when(F.col("doc_id") == 1, 1))
    assert sorted(r["group_size"] for r in exact_duplicates(rows).collect()) == [1, 2, 2]
    assert near_duplicates(rows).where("kept").count() == 3
    assert deduplicate_lines(rows).count() == mix_sources(rows).count() == encode_documents(rows, default_vocabulary()).count() == 3
    assert re.fullmatch(r"a b c d e f", deduplicate_lines(rows).where("doc_id = 1").first()["text"])
