"""Removing lines that an earlier document already has, up to one word.

Lines are compared as lower-case words.  A line goes if an equal line, or one
that differs by one inserted, deleted or replaced word, occurs earlier in the
order of ``doc_id`` and line number.

Near-equal lines meet through their deletion neighbourhood: a line emits a
hash of itself without word 1, without word 2, and so on, and lines that emit
an equal hash are candidates.  A hash for a replaced word also names the
word's place, so all lines that share it differ in that place only and each
needs comparing with the earliest alone.  Two lines within one word of each
other share their first or their second half, so only lines that share a half
with another line emit their neighbourhood.

Short lines go only if an equal line occurs earlier: one word is too much of
them to call the rest a copy.  Those without a letter or digit, such as brackets
and rules, stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.text import read_table
from tidemark.settings import materialize

#: Words from which on a line is compared up to one word, unless told otherwise.
FEWEST_WORDS = 5

_REPLACED, _WHOLE, _SHORTENED = 0, 1, 2


def _words(line: Column) -> Column:
    return F.array_remove(F.split(F.lower(line), r"[\x20\x09-\x0D]+"), "")


def _lines(docs: DataFrame) -> DataFrame:
    """All lines and their place: documents in order of ``doc_id``, those
    without one last."""
    text = docs.select(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc"), F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n")).alias("line", "content"))
    return text.select(F.struct("doc", "text_hash", "line").alias("place"), "content")


def _split(lines: DataFrame, fewest: int) -> DataFrame:
    """Lines that can be repeats, as ``words``.  A generator keeps Spark from
    splitting a line again for every use of its words."""
    return lines.select("*", F.explode(F.array(_words(F.col("content")))).alias("words")) \
        .where((F.size("words") >= fewest) | F.col("content").rlike(r"[\p{L}\p{N}]")).drop("content")


def _halves() -> Column:
    """Hashes of a line's halves.  A line of n words may differ from one as
    long as itself or from one a word shorter or longer, so it shows the
    halves for length n and for length n - 1."""
    n = F.size("words")
    keys = []
    for length in (n, n - 1):
        head = F.floor(length / 2).cast("int")
        tail = length - head
        keys += [F.struct(F.lit(True).alias("head"), F.xxhash64(F.lit("head"), length, F.slice("words", F.lit(1), head)).alias("key")),
                 F.struct(F.lit(False).alias("head"), F.xxhash64(F.lit("tail"), length, F.slice("words", n - tail + 1, tail)).alias("key"))]
    return F.array(*keys)


def _neighbourhood(lines: DataFrame) -> DataFrame:
    """``place, role, key`` for every way to leave out one word of the part in
    which a line may differ, and for the whole line."""
    hashed = lines.select("place", "head", "tail", F.transform("words", lambda w: F.xxhash64(w)).alias("w"))
    fold = lambda values: F.aggregate(values, F.lit(0).cast("long"), lambda s, x: s.bitwiseXOR(x))
    ends = F.array(F.lit(0).cast("long"))
    summed = hashed.select("place", F.explode(F.array(F.struct(
        "head", "tail", F.size("w").alias("n"), F.concat(ends, "w", ends).alias("w"),
        fold(F.transform("w", lambda x, i: F.xxhash64(x, i))).alias("placed"),
        fold(F.zip_with(F.concat(ends, "w"), F.concat("w", ends), lambda x, y: F.xxhash64(x, y))).alias("linked")))).alias("l"))
    n, w = F.col("l.n"), F.col("l.w")

    def without(i: Column) -> Column:
        before, word, after = F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)
        placed = F.col("l.placed").bitwiseXOR(F.xxhash64(word, i))
        linked = F.col("l.linked").bitwiseXOR(F.xxhash64(before, word)).bitwiseXOR(F.xxhash64(word, after)).bitwiseXOR(F.xxhash64(before, after))
        return F.array(F.struct(F.lit(_REPLACED).alias("role"), F.xxhash64(F.lit("replaced"), n, i, placed).alias("key")),
                       F.struct(F.lit(_SHORTENED).alias("role"), F.xxhash64(F.lit("line"), n - 1, linked).alias("key")))

    first = F.when(F.col("l.tail"), 0).otherwise(F.floor((n - 1) / 2)).cast("int")
    last = F.when(F.col("l.head"), n - 1).otherwise(F.floor(n / 2)).cast("int")
    whole = F.array(F.struct(F.lit(_WHOLE).alias("role"), F.xxhash64(F.lit("line"), n, F.col("l.linked")).alias("key")))
    return summed.select("place", F.explode(F.concat(whole, F.flatten(F.transform(F.sequence(first, last), without)))).alias("v")).select("place", "v.role", "v.key").distinct()


def _within_one_word(a: Column, b: Column) -> Column:
    """Whether two different word lists become equal by one edit."""
    differ = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False).cast("int")
    after = lambda x, y: F.slice(x, differ + F.when(F.size(x) >= F.size(y), 1).otherwise(0), F.size(x) + 1)
    return (F.abs(F.size(a) - F.size(b)) <= 1) & (after(a, b) == after(b, a))


def repeated_lines(docs: DataFrame, fewest: int = FEWEST_WORDS) -> DataFrame:
    """``doc, text_hash, line`` of every line that goes."""
    # The hashes of both halves at a line's own length identify it.  Short lines need no halves beyond that.
    lines = _split(_lines(docs), fewest).select("place", (F.size("words") >= fewest).alias("long"), F.explode(F.array(_halves())).alias("halves"))
    lines = materialize(lines.select("place", F.when(F.col("long"), F.col("halves")).alias("halves"), F.col("halves")[0]["key"].alias("h1"), F.col("halves")[1]["key"].alias("h2")), "lines")
    distinct = materialize(lines.groupBy("h1", "h2").agg(F.min("place").alias("first"), F.count("*").alias("times"), F.any_value("halves").alias("halves")), "distinct")
    copies = lines.select("place", "h1", "h2").join(distinct.where("times > 1").select("h1", "h2", "first"), ["h1", "h2"]).where("place <> first").select("place")

    halves = distinct.select("first", F.col("h1").bitwiseXOR(F.col("h2")).alias("id"), F.explode("halves").alias("half")).select("first", "id", "half.*")
    shared = materialize(halves.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("key"), "halves")
    suspects = halves.join(shared, "key").groupBy(F.col("first").alias("place")).agg(F.bool_or("head").alias("head"), F.bool_or(~F.col("head")).alias("tail"))
    suspects = materialize(_split(_lines(docs).join(suspects, "place"), fewest), "suspects")

    variants = _neighbourhood(suspects)
    role = F.col("role")
    meeting = variants.groupBy("key").agg(F.min(F.when(role != _SHORTENED, F.col("place"))).alias("whole"), F.min(F.when(role == _SHORTENED, F.col("place"))).alias("shortened"), F.count("*").alias("lines")) \
        .where("lines > 1").drop("lines")
    earlier = F.when(role == _WHOLE, F.col("shortened")).otherwise(F.col("whole"))
    pairs = variants.join(materialize(meeting, "variants"), "key").withColumn("earlier", earlier).where("earlier < place").select("place", "earlier").distinct()
    words = suspects.select("place", "words")
    checked = pairs.join(words, "place").join(words.select(F.col("place").alias("earlier"), F.col("words").alias("other")), "earlier") \
        .where(_within_one_word(F.col("words"), F.col("other"))).select("place")
    return copies.unionByName(checked).distinct().select("place.*")


def deduplicate_lines(docs: DataFrame, fewest: int = FEWEST_WORDS) -> DataFrame:
    """``docs`` without the lines that an earlier document or an earlier line
    of the same document has, and ``lines_removed`` per row.

    A line of ``fewest`` words or more also goes if it differs from an earlier
    one, of as many words, by one word; shorter ones must be equal.  0 compares
    all lines that way.  Lines without words stay.

    ``n_chars``, if there, follows the text.  Null and empty texts stay as they
    are; a text that loses all its lines becomes empty.  Repeated rows are one
    document: they lose the same lines.  Of lines at the same place none is
    earlier, so the first copy always stays.  A column ``lines_removed`` of
    ``docs`` is replaced.
    """
    gone = repeated_lines(docs, max(fewest, 1)).groupBy(F.col("doc").alias("_doc"), F.col("text_hash").alias("_hash")).agg(F.collect_list("line").alias("_gone"))
    joined = docs.join(materialize(gone, "removed"), (F.coalesce(docs["doc_id"], F.lit(2**63 - 1)) == F.col("_doc")) & (F.xxhash64(docs["text"]) == F.col("_hash")), "left")
    # A generator keeps Spark from splitting a text again for every line that stays.
    joined = joined.select("*", F.explode(F.array(F.when(F.col("_gone").isNotNull(), F.split(docs["text"], "\n")))).alias("_lines"))
    left = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_gone")
    text = F.when(F.col("_gone").isNull(), docs["text"]).otherwise(F.array_join(F.transform(left, lambda i: F.get("_lines", i)), "\n"))
    columns = [c for c in docs.columns if c != "lines_removed"]
    out = joined.select(*[text.alias(c) if c == "text" else docs[c] for c in columns], F.coalesce(F.size("_gone"), F.lit(0)).alias("lines_removed"))
    if "n_chars" in columns:
        out = out.withColumn("n_chars", F.when(F.col("lines_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return out


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` without lines that occur earlier."""
    return deduplicate_lines(read_table(spark, folder, "documents"))
