"""Mixing sources to target weights with hash thresholds.

Each source gets a budget of words.  Documents have a fixed pseudo-random
position, and a source's share is everything before a threshold position,
so nothing is sorted and a rerun takes the same documents.  The threshold is
found from histograms: words are summed by source and position bucket, the
bucket in which the budget runs out is located, and only that bucket is cut
into finer ones.  A larger budget takes what a smaller one takes and more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.text import WORD, read_table
from tidemark.settings import materialize

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: No document is taken more often than this.
MOST_COPIES = 3
#: Each refinement cuts a bucket into 2 ** STEP_BITS; positions have
#: LEVELS * STEP_BITS bits.
STEP_BITS, LEVELS = 16, 3
#: After the first threshold, documents beyond it that still fit into the rest
#: of the budget are offered so many times.
TOP_UPS = 2


def source_budgets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """``source, source_size, target`` from one row per source.

    The targets share the sum of all sizes by weight.  A target stops at
    ``most_copies`` times its source's size and the excess is shared again
    among the others.  Sources take the weights in code point order, null
    last.  One row per source is all that meets in a task here.
    """
    everything = Window.partitionBy()
    named = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                    (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights) + 1).cast("double")) \
        .withColumn("most", (most_copies * F.col("source_size")).cast("double"))
    # Sources reach their limit in order of most / weight.  With the first ones at their limits, the others share what is left.
    by_limit = Window.orderBy((F.col("most") / F.col("weight")), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    rate = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) \
        / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    shared = named.withColumn("rate", rate).withColumn("full", F.col("most") <= F.col("rate") * F.col("weight"))
    final_rate = F.min(F.when(~F.col("full"), F.struct(F.col("most") / F.col("weight"), "rate"))).over(everything)["rate"]
    return shared.select("source", "source_size", F.when(F.col("full"), F.col("most")).otherwise(final_rate * F.col("weight")).alias("target"))


def _threshold(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """``source, until, left``: everything at a position before ``until`` fits
    into the source's budget, of which ``left`` words remain.  A bucket with a
    single document needs no finer ones, so most searches end early."""
    state = budgets.select("source", F.lit(0).cast("long").alias("until"), F.col("budget").alias("left"), F.lit(True).alias("open"))
    bits = STEP_BITS * LEVELS
    end = F.lit(1 << bits)
    for _ in range(LEVELS):
        before, bits = bits, bits - STEP_BITS
        inside = rows.join(state.where("open").select(F.col("source").alias("_source"), "until", F.col("left").alias("_left")),
                           F.col("source").eqNullSafe(F.col("_source")) & (F.shiftright("position", before) == F.shiftright("until", before)))
        words = inside.groupBy("source", "_left", F.shiftright("position", bits).alias("cell")).agg(F.sum("size").alias("words"), F.count("*").alias("documents"))
        words = words.withColumn("total", F.sum("words").over(Window.partitionBy("source").orderBy("cell")))
        cut = F.struct("cell", (F.col("_left") - F.col("total") + F.col("words")).alias("left"), (F.col("documents") > 1).alias("open"))
        over = words.groupBy("source").agg(F.min(F.when(F.col("total") > F.col("_left"), cut)).alias("cut"), F.max("total").alias("all")).withColumnRenamed("source", "_source")
        found = state.join(over, F.col("source").eqNullSafe(F.col("_source")), "left")
        # An open source without a bucket that is too large fits as a whole.
        state = materialize(found.select(
            "source", F.coalesce(F.shiftleft("cut.cell", bits), F.when(F.col("open"), end), "until").alias("until"),
            F.coalesce("cut.left", F.col("left") - F.coalesce("all", F.lit(0))).alias("left"), F.coalesce("cut.open", F.lit(False)).alias("open")), "thresholds")
        if state.where("open").isEmpty():
            break
    return state.select("source", "until", "left")


def _with_source(rows: DataFrame, table: DataFrame) -> DataFrame:
    return rows.join(table.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per row of ``docs``: ``doc_id``, ``text_hash``, ``source``,
    ``size`` (words; a null text has none), ``source_size``, ``target`` and
    ``copies``.  A source whose target exceeds its size is taken whole as
    often as it fits, the rest is a selection.  Repeated rows are taken or
    left together.  A null source is a source of its own.
    """
    position = F.shiftrightunsigned(F.xxhash64(F.lit("mix"), "doc_id", "text_hash"), 64 - STEP_BITS * LEVELS)
    rows = docs.select("doc_id", "source", F.xxhash64("text").alias("text_hash"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    rows = materialize(rows.withColumn("position", position), "sizes")
    sizes = materialize(rows.groupBy("source").agg(F.sum("size").alias("source_size")), "sources")
    whole: Column = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = materialize(source_budgets(sizes, weights, most_copies).withColumn("whole", whole)
                       .withColumn("budget", F.floor(F.col("target") - F.col("whole") * F.col("source_size"))), "budgets")

    # The plan is written after each step: Spark then knows its size and need not shuffle all rows by source.
    plan = materialize(_with_source(plan.drop("budget"), _threshold(rows, plan)), "budgets")
    chosen = F.col("position") < F.col("until")
    for k in range(TOP_UPS):
        rest = _with_source(rows, plan).where(~chosen & (F.col("size") <= F.col("left"))).select("source", "position", "size")
        more = _threshold(rest, plan.select("source", F.col("left").alias("budget")))
        plan = materialize(_with_source(plan.withColumnRenamed("left", f"fits_{k}").withColumnRenamed("until", f"until_{k}"), more), "budgets")
        chosen = F.lit(False)
        for i in range(k + 1):
            chosen = chosen | (F.col("position") < F.col(f"until_{i}")) & (F.col("size") <= F.col(f"fits_{i - 1}") if i else F.lit(True))
        chosen = chosen | (F.col("position") < F.col("until")) & (F.col("size") <= F.col(f"fits_{k}"))
    # A document without words costs nothing, so no threshold keeps it from one copy too many.
    chosen = chosen & ((F.col("size") > 0) | (F.col("whole") < most_copies))
    return _with_source(rows, plan).select("doc_id", "text_hash", "source", "size", "source_size", "target",
                                           (F.col("whole") + F.when(chosen, 1).otherwise(0)).cast("int").alias("copies"))


def apply_mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """``docs`` with each row as often as the mix takes it."""
    mix = mix_sources(docs, weights, most_copies).where("copies > 0") \
        .select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("source").alias("_source"), "copies").distinct()
    same = docs["doc_id"].eqNullSafe(mix["_id"]) & (F.xxhash64(docs["text"]) == mix["_hash"]) & docs["source"].eqNullSafe(mix["_source"])
    return docs.join(mix.withColumnRenamed("copies", "_copies"), same).withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*[docs[c] for c in docs.columns])


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all ``documents``: words of each document, of its source,
    the source's target, and the words that the mix takes."""
    return mix_sources(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken"), "source", "copies")
