"""License notices in texts, retrieved by MinHash and checked by containment.

A text is cut into overlapping windows about as long as a notice.  The
smallest hashes of a window's five-word shingles retrieve notices with an
equal smallest hash, and a notice is reported when the window holds at least
80 % of its shingles, among them all that name the license and its version.

* A notice of up to ``L`` shingles (a power of two) is sought in windows of
  ``2 L`` shingles that start every ``L``, so one window holds all of it.
  Window and notice then have a Jaccard similarity of 0.19 or more, and with
  ``BANDS`` bands of one hash each they collide with a probability above
  0.9998.
* Whatever holds 80 % of a notice holds one of its first shingles, one more
  than it may lack.  Only texts and windows with such a shingle are hashed.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.text import read_table
from tidemark.settings import materialize

SHINGLE, PERCENT, BANDS = 5, 80, 40

#: GNU licenses: name, version, full name and, if unmistakable, the short one.
_GNU = [
    ("GPL-2.0", "2", ("GNU General Public License", "GNU GPL")),
    ("GPL-3.0", "3", ("GNU General Public License", "GNU GPL")),
    ("LGPL-2.0", "2", ("GNU Library General Public License",)),
    ("LGPL-2.1", "2.1", ("GNU Lesser General Public License", "GNU LGPL")),
    ("LGPL-3.0", "3", ("GNU Lesser General Public License", "GNU LGPL")),
    ("AGPL-3.0", "3", ("GNU Affero General Public License", "GNU AGPL")),
]
_GNU_HEADER = "This program is free software: you can redistribute it and/or modify it under the terms of [the {}] as published by the Free Software Foundation"

_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

#: Notices by license, as their publishers word them.  Words in brackets, five
#: or more, must all be there: they tell a license or version from its kin.
#: ``GPL``, ``LGPL`` and ``AGPL`` are reported for a header of any version.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License 2.0"),
    ("Apache-2.0", "Licensed under the Apache 2.0 License"),
    ("Apache-2.0", "terms of the Apache License, Version 2.0"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD", "Released under the BSD License."),
    ("BSD", "Licensed under the BSD License."),
    ("BSD", "Licensed under the BSD 2-Clause License."),
    ("BSD", "Licensed under the BSD 3-Clause License."),
    ("ISC", "Released under the ISC License."),
    ("ISC", "Licensed under the ISC License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies"),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without [fee is hereby granted. The software is provided] as is"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]."),
    ("MPL-2.0", "Licensed under the [Mozilla Public License, version 2.0]"),
    ("MPL-1.1", "The contents of this file are subject to the [Mozilla Public License Version 1.1]"),
    ("EPL-1.0", "are made available under the terms of the [Eclipse Public License v1.0]"),
    ("EPL-2.0", "are made available under the terms of the [Eclipse Public License 2.0]"),
    ("EPL-2.0", "are made available under the terms of the [Eclipse Public License v. 2.0]"),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC0-1.0", "Released under CC0 1.0."),
    ("CC0-1.0", "CC0 1.0 Universal Public Domain Dedication"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to this work"),
    *[(family, _GNU_HEADER.format(full)) for family, full in sorted({(name.split("-")[0], names[0]) for name, _, names in _GNU})],
    *[(name, _GNU_HEADER.format(names[0]) + f", [either version {version} of the] License") for name, version, names in _GNU],
    *[(name, f"{opening} {called}{mark}{version}]") for name, version, names in _GNU for called in names
      for opening in ("licensed [under the", "[terms of the") for mark in (", version ", " v")],
    *[(f"CC-{short}-{version}", f"Licensed under CC {short} {version}.") for short in _CREATIVE_COMMONS for version in ("3.0", "4.0")],
    *[(f"CC-{short}-4.0", f"This work is licensed under a [Creative Commons {full} 4.0] International License") for short, full in _CREATIVE_COMMONS.items()],
    *[(f"CC-{short}-3.0", f"This work is licensed under a [Creative Commons {full.replace('Derivatives', 'Derivs')} 3.0] Unported License") for short, full in _CREATIVE_COMMONS.items()],
]

_BETWEEN = r"[^\p{L}\p{N}]+"


def _words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def _notice_shingles(text: str) -> list[list[str]]:
    words = _words(text)
    return [words[i:i + SHINGLE] for i in range(len(words) - SHINGLE + 1)]


def _exact(text: str) -> list[list[str]]:
    """Shingles of the bracketed parts of a notice."""
    return [s for part in re.findall(r"\[(.*?)\]", text) for s in _notice_shingles(part)]


def _telling(text: str) -> list[list[str]]:
    """Shingles of a notice of which every match holds at least one."""
    shingles = _notice_shingles(text)
    return shingles[:len(shingles) * (100 - PERCENT) // 100 + 1]


def _shingles(words: Column) -> Column:
    """Hashes of all five-word shingles in order."""
    return F.when(F.size(words) >= SHINGLE, F.transform(F.sequence(F.lit(1), F.size(words) - SHINGLE + 1), lambda i: F.xxhash64(F.slice(words, i, SHINGLE)))) \
        .otherwise(F.array().cast("array<bigint>"))


def _smallest(shingles: Column) -> Column:
    """The smallest hash of a set under each of ``BANDS`` hash functions."""
    return F.transform(F.sequence(F.lit(1), F.lit(BANDS)), lambda band: F.array_min(F.transform(shingles, lambda x: F.xxhash64(x, band))))


def license_notices(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """``doc_id, license, contained, at_word``: the licenses whose notices a text
    holds, the largest share of a notice's shingles found, and the word at
    which the first such window starts.

    ``notices`` are pairs of license and wording with at least five words
    each; see ``NOTICES`` for brackets.  Case and punctuation don't count.  Null, empty and very short texts
    have no notice and no row; repeated rows give one row.
    """
    spark = docs.sparkSession
    templates = spark.createDataFrame([(i, name, _words(text), _exact(text)) for i, (name, text) in enumerate(notices)], "notice int, license string, words array<string>, exact array<array<string>>") \
        .withColumn("shingles", F.array_distinct(_shingles(F.col("words")))).withColumn("exact", F.transform("exact", lambda s: F.xxhash64(s))) \
        .withColumn("length", F.pow(F.lit(2), F.ceil(F.log2(F.size("shingles")))).cast("int"))
    telling = sorted({tuple(s) for _, text in notices for s in _telling(text)})
    cue = r"(?i)(?<![\p{L}\p{N}])(?:" + "|".join(map(_BETWEEN.join, telling)) + ")"
    cues = F.array(*[F.xxhash64(F.array(*map(F.lit, s))) for s in telling])
    lengths = sorted({1 << max(0, len(_words(text)) - SHINGLE).bit_length() for _, text in notices})

    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).where(F.col("text").rlike(cue))
    # Generators keep Spark from splitting and hashing a text again for every use.
    texts = texts.select("doc_id", "text_hash", F.explode(F.array(F.array_remove(F.split(F.lower("text"), _BETWEEN), ""))).alias("words"))
    texts = texts.select("doc_id", "text_hash", F.explode(F.array(_shingles(F.col("words")))).alias("all"))
    places = texts.select("*", F.posexplode("all").alias("at", "shingle")).where(F.array_contains(cues, F.col("shingle")))
    starts = places.withColumn("length", F.explode(F.array(*map(F.lit, lengths)))) \
        .withColumn("start", F.explode(F.array(F.floor(F.col("at") / F.col("length")) * F.col("length"), (F.floor(F.col("at") / F.col("length")) - 1) * F.col("length")))) \
        .where("start >= 0").select("doc_id", "text_hash", "length", "start", F.slice("all", (F.col("start") + 1).cast("int"), 2 * F.col("length")).alias("window"))
    windows = materialize(starts.distinct(), "windows")

    band = lambda rows, *columns: rows.select(*columns, "length", F.posexplode(_smallest(F.col("window" if "window" in rows.columns else "shingles"))).alias("band", "low"))
    retrieved = band(windows, "doc_id", "text_hash", "start", "window").join(F.broadcast(band(templates, "notice")), ["length", "band", "low"]) \
        .select("doc_id", "text_hash", "start", "window", "notice").distinct()
    share = F.size(F.array_intersect("window", "shingles")) / F.size("shingles")
    return retrieved.join(F.broadcast(templates.select("notice", "license", "shingles", "exact")), "notice").withColumn("contained", share) \
        .where((F.col("contained") * 100 >= PERCENT) & (F.size(F.array_except("exact", "window")) == 0)) \
        .groupBy("doc_id", "text_hash", "license").agg(F.max("contained").alias("contained"), F.min("start").alias("at_word")).drop("text_hash")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in all ``documents``."""
    return license_notices(read_table(spark, folder, "documents"))
