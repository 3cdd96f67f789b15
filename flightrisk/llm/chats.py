"""Reply trees formatted as conversations for training.

Messages reply to each other and so form trees; every way from a root to a leaf is a
possible conversation.  Self-joins that double their reach each time give every message
the length and score of its way from the root.  The best leaves of each tree are chosen,
their ways collected, and each is formatted as one text with a loss mask over what the
assistant says.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightrisk.llm.scratch import Scratch

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """Part every ``<|`` by a backslash, so that no control string is left; reversible."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def as_trees(conversations: DataFrame) -> DataFrame:
    """Messages of ``conversations`` (conv_id, turn, role, text), each a reply to the one before.

    Turns with the same number follow in the order of role and text.
    """
    by_turn = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return conversations.select(
        F.col("conv_id").alias("tree"), F.row_number().over(by_turn).cast("long").alias("node"), "role", "text").select(
        "tree", "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"), "role", "text",
        F.lit(0.0).alias("score"))


def best_paths(messages: DataFrame, paths: int = 1) -> DataFrame:
    """(tree, leaf, position, node) for the best ways from a root to a leaf in each tree.

    ``messages`` has (tree, node, parent, score), and node is unique in its tree.  A
    message whose parent is null or missing is a root.  Ways rank by the sum of their
    scores (null: 0), then by length, then by the smaller leaf.  Messages that reply to
    each other in a circle belong to no way.
    """
    scratch = Scratch(messages.sparkSession, "reply-trees")
    messages = messages.select(F.coalesce(F.col("tree").cast("string"), F.lit("")).alias("t"), "tree", "node", "parent",
                               F.coalesce("score", F.lit(0.0)).cast("double").alias("total"), F.lit(1).alias("depth"))
    known = messages.select("t", F.col("node").alias("parent"), F.lit(True).alias("known"))
    rise = scratch.keep(messages.join(known, ["t", "parent"], "left").select(
        "t", "tree", "node", "total", "depth", F.when(F.col("known"), F.col("parent")).alias("up")), "rise-0")
    leaves = rise.join(rise.select("t", F.col("up").alias("node")), ["t", "node"], "left_anti").select("t", "node")
    levels, rising = [rise], rise.where("up is not null").count()
    while rising:
        above = rise.select("t", F.col("node").alias("up"), F.col("total").alias("more"), F.col("depth").alias("longer"),
                            F.col("up").alias("next"))
        risen = rise.where("up is not null").join(above, ["t", "up"]).select(
            "t", "tree", "node", (F.col("total") + F.col("more")).alias("total"),
            (F.col("depth") + F.col("longer")).alias("depth"), F.col("next").alias("up"))
        rise = scratch.keep(rise.where("up is null").union(risen), f"rise-{len(levels)}")
        levels.append(rise)
        before, rising = rising, rise.where("up is not null").count()
        if rising == before:  # only circles are left
            break
    top = Window.partitionBy("t").orderBy(F.desc("total"), F.desc("depth"), "node")
    way = (leaves.join(rise.where("up is null"), ["t", "node"]).withColumn("place", F.row_number().over(top))
           .where(F.col("place") <= paths).select("t", F.col("node").alias("leaf"), "node"))
    way = scratch.keep(way, "way-0")
    for i, level in enumerate(levels[:-1]):  # the ancestors 1, 2, 4, ... steps up, of all found so far
        higher = way.join(level.where("up is not null").select("t", "node", "up"), ["t", "node"]).select(
            "t", "leaf", F.col("up").alias("node"))
        way = scratch.keep(way.union(higher), f"way-{i + 1}")
    out = scratch.keep(way.join(rise, ["t", "node"]).select("tree", "leaf", F.col("depth").alias("position"), "node"), "ways")
    scratch.drop(*(f"rise-{i}" for i in range(len(levels))), *(f"way-{i}" for i in range(len(levels))))
    return out


def format_conversations(messages: DataFrame, paths: int = 1) -> DataFrame:
    """(tree, leaf, formatted, loss): one text for each chosen way through the replies.

    ``messages`` has the columns of ``best_paths`` with ``role`` and ``text`` (null:
    empty).  ``loss`` lists the (start, stop) of every assistant text in ``formatted``, in
    code points.  Control strings inside texts are escaped.
    """
    said = messages.select("tree", "node", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    way = best_paths(messages, paths)
    head = F.concat(F.lit(START), escape(F.regexp_replace(F.regexp_replace("role", r"\\", r"\\\\"), "\n", r"\\n")), F.lit("\n"))
    tail = f"{END}\n"
    turns = (way.join(said, way["tree"].eqNullSafe(said["tree"]) & (way["node"] == said["node"]))
             .select(way["tree"], "leaf", "position", "role", head.alias("head"), escape(F.col("text")).alias("said")))
    size = F.length("head") + F.length("said") + len(tail)
    order = Window.partitionBy("tree", "leaf").orderBy("position")
    start = F.sum(size).over(order) - size + F.length("head")
    learned = F.when(F.col("role") == "assistant", F.struct(
        F.col("start").cast("long").alias("start"), (F.col("start") + F.length("said")).cast("long").alias("stop")))
    return (turns.withColumn("start", start).groupBy("tree", "leaf").agg(
        F.array_sort(F.collect_list(F.struct("position", F.concat("head", "said", F.lit(tail)).alias("turn")))).alias("turns"),
        F.array_sort(F.collect_list(learned)).alias("loss"))
        .select("tree", "leaf", F.array_join("turns.turn", "").alias("formatted"), "loss"))


def parse_conversations(formatted: DataFrame) -> DataFrame:
    """(tree, leaf, turns, learned): the roles and texts read back, and the texts under the loss."""
    def turn(whole: Column) -> Column:
        role = F.substring_index(whole, "\n", 1)
        text = F.substr(whole, F.length(role) + 2, F.length(whole) - F.length(role) - len(END) - 2)
        parts = F.split(unescape(role), r"\\\\")
        role = F.array_join(F.transform(parts, lambda p: F.regexp_replace(p, r"\\n", "\n")), "\\")
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    parts = F.split("formatted", r"<\|im_start\|>")
    whole = F.slice(parts, 2, F.size(parts))
    learned = F.transform("loss", lambda s: unescape(
        F.substr(F.col("formatted"), s["start"].cast("int") + 1, (s["stop"] - s["start"]).cast("int"))))
    return formatted.select("tree", "leaf", F.transform(whole, turn).alias("turns"), learned.alias("learned"))
