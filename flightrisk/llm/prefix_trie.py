"""Prefix trie of conversations: which beginnings they share, and what is saved by storing those once.

1. Every turn gets a 128-bit digest of its place, role and text.  The exclusive or of the
   digests up to a turn names the prefix that ends there, and so a node of the trie.
2. Conversations are cut into blocks of BLOCK_TURNS turns and grouped block by block, by the
   prefix before a block.  Where all conversations of a group have the same block, its inner
   nodes have the same members as the block, and one conversation stands for all of them.
   Only where they differ are the turns of all members looked at.
3. Sums over subtrees need no walk through the trie.  Each node belongs to its smallest
   member.  A subtree then holds, of each member, all nodes that belong to it; only those of
   the top's own member may begin above the top, and that part is subtracted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightrisk.llm.scratch import Scratch

BLOCK_TURNS = 8
WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class PrefixTrie:
    """``nodes``: one row for each distinct prefix; ``endings``: (conv_id, node) where each conversation ends."""

    nodes: DataFrame
    endings: DataFrame


def _both(make) -> Column:
    """A digest of two independent halves; ``make`` gives the half called "a" or "b"."""
    return F.struct(make("a").alias("a"), make("b").alias("b"))


def _blocks(conversations: DataFrame) -> DataFrame:
    """(conv_id, block, before, after, turns): each block with the prefixes before and after it.

    The empty beginning counts as a first turn of depth 0 without words.
    """
    content = [F.coalesce(F.col(c), F.lit("")) for c in ("role", "text")]
    turns = conversations.where("turn is not null").select(
        "conv_id", "turn", F.xxhash64(F.lit(1), *content).alias("a"), F.xxhash64(F.lit(2), *content).alias("b"),
        F.regexp_count(content[1], F.lit(WORD)).cast("long").alias("words"))
    none = F.lit(0).cast("long")
    starts = conversations.select("conv_id").distinct().select(
        "conv_id", F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"), none.alias("a"), none.alias("b"), none.alias("words"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "a", "b")
    placed = turns.union(starts).withColumn("depth", F.row_number().over(order) - 1).select(
        "conv_id", "depth", "words", *(F.xxhash64("depth", half).alias(half) for half in ("a", "b")))
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prefixes = placed.select("conv_id", "depth", "words", "a", "b", *(
        F.bit_xor(half).over(so_far).alias(f"to_{half}") for half in ("a", "b")))
    turn = F.struct("depth", _both(lambda half: F.col(f"to_{half}")).alias("node"),
                    _both(lambda half: F.col(f"to_{half}").bitwiseXOR(F.col(half))).alias("parent"), "words")
    return (prefixes.groupBy("conv_id", F.floor(F.col("depth") / BLOCK_TURNS).alias("block"))
            .agg(F.array_sort(F.collect_list(turn)).alias("turns"))
            .select("conv_id", "block", F.col("turns")[0]["parent"].alias("before"),
                    F.element_at("turns", -1)["node"].alias("after"), "turns"))


def _by_node(blocks: DataFrame, *figures: str) -> DataFrame:
    """(node, parent, depth, words, conv_id, *figures): smallest member of each node, and its members' summed figures."""
    sums = [F.sum(name).alias(name) for name in figures]
    groups = blocks.groupBy("before").agg(
        (F.min("after") != F.max("after")).alias("differ"), F.min("conv_id").alias("first"),
        *(total.alias(f"all_{name}") for total, name in zip(sums, figures)))
    seen = blocks.join(groups, "before").where(F.col("differ") | F.col("conv_id").eqNullSafe(F.col("first"))).select(
        "conv_id", F.explode("turns").alias("at"),
        *(F.when(F.col("differ"), F.col(name)).otherwise(F.col(f"all_{name}")).alias(name) for name in figures))
    return seen.groupBy("at.node").agg(
        *(F.first(f"at.{name}").alias(name) for name in ("parent", "depth", "words")), F.min("conv_id").alias("conv_id"), *sums)


def prefix_trie(conversations: DataFrame) -> PrefixTrie:
    """The trie of all beginnings of ``conversations`` (conv_id, turn, role, text).

    Turns follow each other by ``turn``; equal ones by a digest of their role and text, so
    repeated rows are turns of their own.  A null role or text counts as empty.  A row without
    ``turn`` is no turn, but makes its conversation known, so that one without turns can take
    part.  Rows without an id form one conversation.  Other columns are ignored.

    A node is a sequence of turns with which at least one conversation begins; the root, of
    depth 0, has none.  Its row tells its smallest member and its parent's (``conv_id``,
    ``parent_conv_id``), how many conversations begin with it, how many nodes follow it
    directly, and for the node and all below it the number of ends of branches and the words
    that needn't be stored again when shared turns are stored once.  Without conversations
    there are no nodes.
    """
    scratch = Scratch(conversations.sparkSession, "prefix-trie")
    blocks = scratch.keep(_blocks(conversations), "blocks")
    nodes = scratch.keep(_by_node(blocks.withColumn("n_convs", F.lit(1).cast("long")), "n_convs"), "nodes")

    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = scratch.keep(
        nodes.join(children, "node", "left").join(above, "parent", "left").select(
            "node", "depth", "conv_id", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
            F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long").alias("leaves"),
            ((F.col("n_convs") - 1) * F.col("words")).alias("saved")), "figures")

    owned = nodes.groupBy(F.col("conv_id").alias("owner")).agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    below = _by_node(blocks.join(owned, F.col("conv_id").eqNullSafe(F.col("owner")), "left").fillna(0, ["leaves", "saved"]),
                     "leaves", "saved").select("node", F.col("leaves").alias("all_leaves"), F.col("saved").alias("all_saved"))
    earlier = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    subtree = lambda name: F.col(f"all_{name}") - F.coalesce(F.sum(name).over(earlier), F.lit(0))
    result = scratch.keep(nodes.join(below, "node").select(
        "node", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", subtree("leaves").alias("n_leaves"),
        subtree("saved").alias("saved_tokens")), "trie")
    endings = scratch.keep(blocks.groupBy("conv_id").agg(F.max(F.struct("block", "after"))["after"].alias("node")), "endings")
    scratch.drop("blocks", "nodes", "figures")
    return PrefixTrie(result, endings)
