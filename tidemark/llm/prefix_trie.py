"""The trie of conversation beginnings, with totals of every subtree.

Conversations that begin with the same turns share nodes, so a trie shows what
a cache of prefixes would save.  Subtree totals come from parallel tree
contraction: in each turn of the loop all leaves are added to their parents and
removed (rake), and every other node of unbranched chains is spliced out
(compress).  Long chains thus shorten by half each time, and neither a deep
conversation nor a wide node makes the loop long.  Spliced nodes get their
totals afterwards, last removed first.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.settings import materialize


class Trie(NamedTuple):
    """``nodes``: ``conv_id`` (smallest member), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_tokens``.
    ``ends``: ``member, conv_id, depth``, the node at which each conversation ends.
    """

    nodes: DataFrame
    ends: DataFrame


def _paths(turns: DataFrame) -> DataFrame:
    """One row per turn with the hashes ``a, b`` of the conversation up to it
    and ``up_a, up_b`` of what precedes it.  The hashes of single turns include
    their depth, so combining them by XOR keeps the order of turns, and 128 bits
    make it safe to take equal hashes for equal beginnings."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("depth", F.row_number().over(order))
    for name, seed in (("a", 1), ("b", 2)):
        rows = rows.withColumn(f"own_{name}", F.xxhash64(F.lit(seed), "depth", "role", "text"))
    both = [F.bit_xor(f"own_{name}").over(so_far).alias(name) for name in "ab"]
    rows = rows.select("conv_id", "depth", "own_a", "own_b", *both, F.length("text").cast("long").alias("chars"), F.lead("depth").over(order).isNull().alias("last"))
    return rows.select("conv_id", "depth", "a", "b", F.col("a").bitwiseXOR(F.col("own_a")).alias("up_a"), F.col("b").bitwiseXOR(F.col("own_b")).alias("up_b"), "chars", "last")


def _subtree_totals(nodes: DataFrame, sums: list[str]) -> DataFrame:
    """``node`` and the sums of the columns ``sums`` over its subtree.

    ``nodes`` has ``node`` and ``above``, structs with a ``depth`` that grows
    downwards, ``above`` being null for the root; ``kids``; and ``sums``.
    """
    def added(left: Column | str, right: str) -> Column:
        return F.struct(*[((F.col(left) if isinstance(left, str) else left)[c] + F.col(right)[c]).alias(c) for c in sums])

    bits = max(1, (nodes.agg(F.max("node.depth")).first()[0] or 0).bit_length())
    # own: what a node holds already; carry: what spliced nodes above it held, for the next one up.
    now = nodes.select("node", "above", "kids", F.struct(*sums).alias("own"), F.struct(*[F.lit(0).cast("long").alias(c) for c in sums]).alias("carry"))
    raked, spliced, turn = [], [], 0
    while True:
        leaf = F.col("kids") == 0
        raked.append(now.where(leaf).select("node", F.col("own").alias("total")))
        up = [F.sum(F.when(leaf, F.col("own")[c] + F.col("carry")[c]).otherwise(0)).alias(c) for c in sums]
        below = now.where("above IS NOT NULL").groupBy(F.col("above").alias("node")).agg(F.struct(*up).alias("fallen"), F.count_if(~leaf).alias("stay"), F.min(F.when(~leaf, F.col("node"))).alias("kid"))
        rest = now.where(~leaf).join(below, "node").select("node", "above", "carry", F.col("stay").alias("kids"), "kid", added("own", "fallen").alias("own"))
        # A node of a chain goes if a bit of its depth says so and that of its only child does not.
        bit = lambda node: F.shiftright(F.col(node)["depth"], turn % bits).bitwiseAND(1)
        goes = F.coalesce(F.col("above").isNotNull() & (F.col("kids") == 1) & (bit("node") == 1 - turn // bits % 2) & (bit("kid") == turn // bits % 2), F.lit(False))
        gone = rest.where(goes).select(F.col("node").alias("above"), F.col("above").alias("higher"), F.col("own").alias("gone_own"), F.col("carry").alias("gone_carry"))
        joined = rest.where(~goes).join(gone, "above", "left")
        over = F.col("gone_own").isNotNull()
        now = materialize(joined.select(
            "node", F.when(over, F.col("higher")).otherwise(F.col("above")).alias("above"), "kids", "own",
            F.when(over, added(added("carry", "gone_own"), "gone_carry")).otherwise(F.col("carry")).alias("carry"),
            F.when(over, F.struct(F.col("above").alias("node"), added("carry", "gone_own").alias("more"))).alias("spliced")), "trie")
        left, cut = now.agg(F.count("*"), F.count("spliced")).first()
        if cut:
            spliced.append((len(raked), now.where("spliced IS NOT NULL").select(F.col("node").alias("kid"), "spliced.*")))
        if not left:
            break
        turn += 1

    # A spliced node's total is that of the child it had then, which went later, and what it held itself.
    union = lambda tables: tables[0] if len(tables) == 1 else union([union(tables[:len(tables) // 2]), union(tables[len(tables) // 2:])]) if len(tables) > 2 else tables[0].unionByName(tables[1])
    known, later = [], len(raked)
    for after, cut in reversed(spliced):
        known += raked[after:later]
        later = after
        totals = union(known).withColumnRenamed("node", "kid")
        known.append(materialize(cut.join(totals, "kid").select("node", added("total", "more").alias("total")), "trie"))
    return union(known + raked[:later]).select("node", "total.*")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of all beginnings of the conversations in ``turns`` (``conv_id,
    turn, role, text``), from the empty one at depth 0.

    Every distinct sequence of first turns is a node, and the conversations that
    begin with it are its members.  ``n_leaves`` counts the nodes without
    children in a subtree; ``saved_tokens`` sums over it, for each node, the
    members beyond the first times the characters of the node's last turn.

    Turns are taken by number, null first, and equal numbers by role and text; a
    null role or text is empty.  Turns without ``conv_id`` are left out.
    ``conversations`` names further members (``conv_id``) that may have no turns.
    Without any conversation there is no node.
    """
    members = turns.select(F.col("conv_id").cast("long").alias("conv_id"))
    if conversations is not None:
        members = members.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")))
    members = members.where("conv_id IS NOT NULL").distinct()
    paths = materialize(_paths(turns), "paths")
    root = members.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0") \
        .select(F.lit(0).alias("depth"), F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"), "conv_id", "n_convs", *[F.lit(0).cast("long").alias(c) for c in ("chars", "up_a", "up_b")])
    begun = paths.groupBy("depth", "a", "b").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *[F.max(c).alias(c) for c in ("chars", "up_a", "up_b")])
    nodes = materialize(begun.unionByName(root), "nodes")

    key = ["depth", "a", "b"]
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(F.count("*").alias("n_children"))
    nodes = materialize(nodes.join(children, key, "left").join(above, ["depth", "up_a", "up_b"], "left")
                        .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "chars", "a", "b"), "nodes")

    # A node is known by its smallest member and its depth.
    named = nodes.select(F.struct("conv_id", "depth").alias("node"), F.when(F.col("depth") > 0, F.struct(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"))).alias("above"),
                         F.col("n_children").alias("kids"), (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"))
    totals = _subtree_totals(named, ["n_leaves", "saved_tokens"]).select("node.*", "n_leaves", "saved_tokens")
    stopped = paths.where("last").select(F.col("conv_id").alias("member"), F.col("depth").cast("long").alias("depth"), "a", "b")
    ends = stopped.join(nodes.select("depth", "a", "b", "conv_id"), key).select("member", "conv_id", "depth")
    turnless = members.join(stopped.select(F.col("member").alias("conv_id")), "conv_id", "left_anti")
    at_root = turnless.join(F.broadcast(root.select(F.col("conv_id").alias("smallest")))).select(F.col("conv_id").alias("member"), F.col("smallest").alias("conv_id"), F.lit(0).cast("long").alias("depth"))
    return Trie(nodes.drop("chars", "a", "b").join(totals, ["conv_id", "depth"]), ends.unionByName(at_root))
