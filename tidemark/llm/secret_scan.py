"""Finding credentials in texts, and parts of credentials that belong together.

Strong patterns are reported wherever they occur: an assignment to a
password-like name, a cloud access identifier, a long run of hex digits.
Weak candidates look like ordinary text on their own: a 40-character key, an
account name, an endpoint.  They are reported only when the parts that
complete them lie within ``SCOPE`` characters: a key beside an identifier, an
account beside a secret, an endpoint beside both.  Each span names the parts
that complete it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.text import read_table

SCOPE = 200

#: Kinds in order of report, each with its pattern.  The pattern's one group is a value that must have MIN_VALUE characters.
ASSIGN, ACCESS, HEX, KEY, ACCOUNT, ENDPOINT = range(6)
PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"(AKIA[A-Z0-9]{12,})",
    "hex": r"([0-9a-f]{32,})",
    "key": r"(?<![A-Za-z0-9+/])([A-Za-z0-9+/]{40})(?![A-Za-z0-9+/=])",
    "account": r"""(?i:user(?:name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9_.@-]+)""",
    "endpoint": r"""(https?://[^\x20\x09-\x0D"'<>]+)""",
}
MIN_VALUE = {"assign": 8}
KINDS = tuple(PATTERNS)
#: Every report holds one of these.
_CUE = "|".join(PATTERNS[k] for k in ("assign", "access", "hex", "key"))


def _matches(kind: int) -> Column:
    """The matches of a kind in order: length of the text since the last match
    and of the match, in code points, and whether the value is long enough."""
    name = KINDS[kind]
    # Each step takes the text up to the next match; the last one takes the rest, so no part is searched twice.
    step = F.lit(rf"(?s).*?(?:({PATTERNS[name]})|\z)")
    found = F.arrays_zip(F.regexp_extract_all("text", step, F.lit(0)).alias("step"), F.regexp_extract_all("text", step, F.lit(1)).alias("match"),
                         F.regexp_extract_all("text", step, F.lit(2)).alias("value"))
    return F.transform(found, lambda x, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("number"), F.length(x["step"]).alias("step"), F.length(x["match"]).alias("match"),
        ((F.length(x["match"]) > 0) & (F.length(x["value"]) >= MIN_VALUE.get(name, 1))).alias("valid")))


def secret_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, spans`` for texts with credentials; ``spans`` is an
    array of ``start, kind, end, parts`` in code points, end exclusive, in order
    of start and kind.  ``parts`` are the spans within ``SCOPE`` that complete
    this one: secrets of an identifier, identifiers of a secret, both of an
    endpoint.  Repeated rows give one row."""
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).where(F.col("text").rlike(_CUE))
    steps = texts.select("doc_id", "text_hash", F.explode(F.concat(*map(_matches, range(len(KINDS))))).alias("m")).select("doc_id", "text_hash", "m.*").distinct()
    document = ["doc_id", "text_hash"]
    end = F.sum("step").over(Window.partitionBy(*document, "kind").orderBy("number"))
    spans = steps.withColumn("end", end.cast("int")).where("valid").select(*document, (F.col("end") - F.col("match")).alias("start"), "kind", "end")

    near = Window.partitionBy(*document).orderBy("start").rangeBetween(-SCOPE, SCOPE)
    # SCOPE characters hold few spans, so the lists stay short however long a text is.
    beside = lambda *kinds: F.collect_list(F.when(F.col("kind").isin(*kinds), F.struct("start", "kind", "end"))).over(near)
    spans = spans.select("*", beside(ACCESS, ACCOUNT).alias("identifiers"), beside(ASSIGN, HEX, KEY).alias("secrets"))
    both = F.when((F.size("identifiers") > 0) & (F.size("secrets") > 0), F.concat("identifiers", "secrets")).otherwise(F.slice("secrets", 1, 0))
    parts = F.when(F.col("kind").isin(ACCESS, ACCOUNT), F.col("secrets")).when(F.col("kind") == ENDPOINT, both).otherwise(F.col("identifiers"))
    return spans.withColumn("parts", F.sort_array(parts)).where(F.col("kind").isin(ASSIGN, ACCESS, HEX) | (F.size("parts") > 0)) \
        .groupBy(*document).agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end", "parts"))).alias("spans"))


def _named(span: Column) -> Column:
    """``kind:start:end``."""
    return F.concat_ws(":", F.get(F.array(*map(F.lit, KINDS)), span["kind"]), span["start"], span["end"])


def _listed(spans: Column) -> Column:
    """Named spans, joined by commas."""
    return F.array_join(F.transform(spans, _named), ",")


def _links(spans: Column) -> Column:
    """``span=part+part`` for every span with parts, joined by commas."""
    linked = F.filter(spans, lambda s: F.size(s["parts"]) > 0)
    return F.array_join(F.transform(linked, lambda s: F.concat(_named(s), F.lit("="), F.array_join(F.transform(s["parts"], _named), "+"))), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in all ``documents``: one row per document with the number
    of assignments, access identifiers and hex runs, a digest of these spans,
    and all spans and their links as text.  A null text has none."""
    docs = read_table(spark, folder, "documents")
    found = secret_spans(docs).withColumnRenamed("doc_id", "_id").withColumnRenamed("text_hash", "_hash")
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash")).join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left")
    spans = F.coalesce("spans", F.array().cast("array<struct<start:int,kind:int,end:int,parts:array<struct<start:int,kind:int,end:int>>>>"))
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
    return rows.select("doc_id", count(ASSIGN).alias("n_assign"), count(ACCESS).alias("n_access"), count(HEX).alias("n_hex"),
                       F.sha2(_listed(F.filter(spans, lambda s: s["kind"] <= HEX)), 256).alias("base_sha256"), _listed(spans).alias("spans"), _links(spans).alias("links"))
