"""Turns reply trees into chat transcripts for training.

A tree's nodes are messages that point to the message they answer. Every leaf
ends one path from the root. Distances and scores to the root are found by
pointer jumping: each self-join doubles how far a node looks up, so a
conversation of n turns takes about log2(n) joins. The best paths of each tree
are then listed node by node and written in one template.

Control strings inside texts are escaped reversibly: a tilde is put after the
opening bracket, one more than there was before.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salesledger.session import work_folder

TURN, REPLY, TEXT, END = "<|turn|>", "<|reply|>", "<|text|>", "<|end|>"
#: What follows the opening bracket of a control string, here and in other common chat templates.
CONTROL = r"(\||/?s>|/?INST\]|/?SYS>>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(~*)" + CONTROL, "$1~$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])~(~*)" + CONTROL, "$1$2$3")


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back, so that later joins do not repeat its plan."""
    folder = os.path.join(work_folder(df.sparkSession, "chat"), name)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def reply_paths(nodes: DataFrame, per_tree: int) -> DataFrame:
    """(tree_id, leaf, node_id, above): the nodes of the ``per_tree`` best root-to-leaf paths of each tree.

    ``nodes`` has tree_id, node_id, parent_id and score. ``above`` counts the
    nodes between a node and its leaf. Paths rank by mean score, then by leaf.
    A node whose parent is missing is a root; nodes that only answer each other
    in a circle belong to no path, and neither do nodes without a tree id.
    """
    known = nodes.select("tree_id", F.col("node_id").alias("parent_id"), F.lit(True).alias("known"))
    links = nodes.join(known, ["tree_id", "parent_id"], "left").select(
        "tree_id", "node_id", F.when(F.col("known"), F.col("parent_id")).alias("up"),
        F.coalesce("score", F.lit(0.0)).cast("double").alias("total"), F.lit(1).alias("steps"),
    )
    jumps = [_stored(links, "links")]
    largest = nodes.groupBy("tree_id").count().agg(F.max("count")).first()[0] or 0
    while jumps[-1].where("up IS NOT NULL").limit(1).count() and 2 ** (len(jumps) - 1) <= largest:
        far = jumps[-1].select("tree_id", F.col("node_id").alias("up"), F.col("up").alias("up2"),
                               F.col("total").alias("total2"), F.col("steps").alias("steps2"))
        higher = jumps[-1].where("up IS NOT NULL").join(far, ["tree_id", "up"]).select(
            "tree_id", "node_id", F.col("up2").alias("up"), (F.col("total") + F.col("total2")).alias("total"),
            (F.col("steps") + F.col("steps2")).alias("steps"))
        jumps.append(_stored(jumps[-1].where("up IS NULL").union(higher), f"jump{len(jumps)}"))
    answered = jumps[0].where("up IS NOT NULL").select("tree_id", F.col("up").alias("node_id")).distinct()
    best = Window.partitionBy("tree_id").orderBy(F.desc(F.col("total") / F.col("steps")), "node_id")
    leaves = jumps[-1].where("up IS NULL").join(answered, ["tree_id", "node_id"], "left_anti")
    chosen = leaves.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= per_tree)
    paths = chosen.select("tree_id", F.col("node_id").alias("leaf"), "node_id", F.lit(0).alias("above"))
    for power, jump in enumerate(jumps):
        higher = paths.join(jump.where("up IS NOT NULL").select("tree_id", "node_id", "up"), ["tree_id", "node_id"])
        paths = _stored(paths.union(higher.select("tree_id", "leaf", "up", F.col("above") + 2**power)), f"path{power}")
    return paths


def format_replies(nodes: DataFrame, per_tree: int = 1) -> DataFrame:
    """One transcript per chosen path: (tree_id, leaf, formatted).

    ``nodes`` has tree_id, node_id (unique in its tree), parent_id, role, text and score. Null roles and
    texts are empty. Texts of the role ``assistant`` stand under the reply mark, which is the loss mask.
    """
    mark = F.when(F.col("role") == "assistant", REPLY).otherwise(TURN)
    role, text = (escape(F.coalesce(name, F.lit(""))) for name in ("role", "text"))
    turns = nodes.select("tree_id", "node_id", F.concat(mark, role, F.lit(TEXT), text, F.lit(END)).alias("turn"))
    ordered = F.array_sort(F.collect_list(F.struct(-F.col("above"), "turn")))
    return (
        reply_paths(nodes, per_tree).join(turns, ["tree_id", "node_id"])
        .groupBy("tree_id", "leaf").agg(ordered.alias("turns"))
        .select("tree_id", "leaf", F.array_join(F.col("turns.turn"), "").alias("formatted"))
    )


def read_turns(formatted: Column) -> Column:
    """Array of (role, text, loss) read back from a transcript."""
    turns = F.filter(F.split(formatted, END.replace("|", r"\|"), -1), lambda turn: turn != "")
    return F.transform(turns, lambda turn: F.struct(
        unescape(F.regexp_extract(turn, r"(?s)^<\|(?:turn|reply)\|>(.*?)<\|text\|>", 1)).alias("role"),
        unescape(F.regexp_extract(turn, r"(?s)<\|text\|>(.*)$", 1)).alias("text"),
        F.startswith(turn, F.lit(REPLY)).alias("loss"),
    ))


def linear_tree(turns: DataFrame) -> DataFrame:
    """Nodes of conversations in which every turn answers the one before it.

    ``turns`` has conv_id, turn, role and text. Rows with equal or null turn
    numbers are all kept, ordered by role and text, nulls first.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return turns.select("conv_id", "role", "text", F.row_number().over(order).alias("node_id")).select(
        F.col("conv_id").alias("tree_id"), "node_id",
        F.when(F.col("node_id") > 1, F.col("node_id") - 1).alias("parent_id"),
        "role", "text", F.lit(0.0).alias("score"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats every conversation and sums up what its transcript holds when it is read back."""
    rows = format_replies(linear_tree(turns)).withColumn("turns", read_turns(F.col("formatted")))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    replies = F.array_join(F.transform(F.filter("turns", lambda t: t["loss"]), lambda t: t["text"]), "")
    return rows.select(
        F.col("tree_id").alias("conv_id"),
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.char_length(replies).cast("bigint").alias("loss_chars"),
        F.sha2(replies, 256).alias("loss_sha256"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars"),
    )
