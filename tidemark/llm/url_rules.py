"""URL filters: rules fetched by their rarest word.

A rule names a host, whose subdomains it covers too, and the beginning of a
path, in which ``*`` stands for any characters: ``example.net/en/`` or
``net/*/print/``.  Testing every rule on every URL would take forever, so a rule
is filed under one word that each fitting URL must hold, the one that the
fewest URLs hold.  A URL looks up its own words and tries the regular
expressions of the rules it finds there, and only those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.text import read_table
from tidemark.settings import materialize

#: Rules of this library: registries and languages that a corpus leaves out, and exceptions.
RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
#: Up to so many rules are sent to every task; more are joined by word.
MOST_BROADCAST = 100_000
#: A word that very many URLs hold is spread over so many tasks.
SPREAD = 16

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, query or fragment,
    with A-Z in lower case; empty for a null or a URL without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to the query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _words(host: Column, path_words: Column) -> Column:
    """Labels of a host and words of a path, told apart by what precedes them."""
    labels = F.transform(F.filter(F.split(host, r"\."), lambda x: (x != "") & ~F.contains(x, F.lit("*"))), lambda x: F.concat(F.lit("."), x))
    return F.array_distinct(F.concat(labels, F.transform(path_words, lambda x: F.concat(F.lit("/"), x))))


def _filed(rules: DataFrame, urls: DataFrame) -> DataFrame:
    """``word, rule, verdict, pattern``: each rule with its rarest word, or an
    empty one if it has no whole word."""
    host, path = F.regexp_extract("rule", r"(?s)^([^/]*)", 1), F.regexp_extract("rule", r"(?s)^[^/]*(.*)", 1)
    literal = lambda text: F.regexp_replace(F.regexp_replace(text, r"([^\p{L}\p{N}*])", r"\\$1"), r"\*", ".*")
    # A word at the end of the path or beside a * may go on in the URL.
    whole = F.regexp_extract_all(path, F.lit(r"(?<![A-Za-z0-9*])[A-Za-z0-9]+(?=[^A-Za-z0-9*])"), F.lit(0))
    parsed = rules.where("rule IS NOT NULL AND verdict IS NOT NULL").select("rule", "verdict").distinct() \
        .withColumn("rule", F.concat(F.translate(host, _UPPER, _LOWER), path)) \
        .select("rule", "verdict", F.concat(F.lit(r"(?s)^"), F.when(host == "", F.lit("[^/]*")).otherwise(F.concat(F.lit(r"(?:[^/]*\.)?"), literal(host), F.lit(r"(?=/|\z)"))), literal(path)).alias("pattern"),
                F.explode_outer(_words(host, whole)).alias("word"))
    held = urls.select(F.explode("words").alias("word")).join(parsed.select("word").distinct(), "word", "left_semi").groupBy("word").count()
    counted = parsed.join(held, "word", "left").withColumn("rank", F.struct(F.coalesce("count", F.lit(0)), F.coalesce("word", F.lit(""))))
    return counted.groupBy("rule", "verdict", "pattern").agg(F.min("rank")["col2"].alias("word"))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every row of ``pages``.

    ``rules`` has the columns ``rule`` and ``verdict`` (``allow`` or ``block``).
    Of the rules that fit, the longest decides; of equally long ones the first
    in code point order, and ``block`` before ``allow`` for a rule given twice.
    Without one, ``rule`` is null and the verdict is ``otherwise``.  A null URL
    has an empty host and path, which no rule with a host fits.  Repeated rows
    stay repeated.
    """
    urls = pages.groupBy("page_id", "url").agg(F.count("*").cast("int").alias("copies"))
    words = _words(host_of(F.col("url")), F.regexp_extract_all(path_of(F.col("url")), F.lit("[A-Za-z0-9]+"), F.lit(0)))
    # The empty word fetches rules without a whole word.
    filed = materialize(_filed(rules, pages.select(words.alias("words"))), "url-rules")
    looked = urls.withColumn("word", F.explode(F.concat(F.array(F.lit("")), words)))
    if filed.count() <= MOST_BROADCAST:
        found = looked.join(F.broadcast(filed), "word", "left")
    else:
        part = F.pmod(F.xxhash64("page_id", "url"), F.lit(SPREAD)).cast("int")
        found = looked.withColumn("part", part).join(filed.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))), ["word", "part"], "left")
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    fit = F.when(F.rlike(F.concat(host, path), F.col("pattern")), F.struct((-F.length("rule")).alias("order"), "rule", (F.col("verdict") != "block").alias("late"), "verdict"))
    best = found.groupBy("page_id", "url", "copies").agg(F.min(fit).alias("best")).withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return best.select("page_id", host.alias("host"), path.alias("path"), F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on the URLs of all ``pages`` by the rules of this library."""
    rules = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")) for rule, verdict in RULES])
    return judge_urls(read_table(spark, folder, "pages"), spark.range(1).select(F.inline(rules)))
