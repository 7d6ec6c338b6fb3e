"""Chat formatting of reply trees: the best branches of each tree become conversations.

A conversation is marked up as `<|start|>role<|message|>text<|end|>` per turn.
Texts and roles may hold such marks themselves: in them every `<|`, with any
number of backslashes between the two characters, gets one backslash more, so
no mark is left, and taking one away again restores the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.session import ensure_checkpoint_dir

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def branches(nodes: DataFrame) -> DataFrame:
    """(tree, leaf, node, steps) for every node on the way from each leaf up to its root, steps counted from the leaf.

    `nodes` has tree, node and parent (null: a root). The ways double in length
    with each self-join. A node whose parent is missing from its tree counts as
    a root. Leaves whose way runs into a cycle, and rows with a null tree or
    node, are left out.
    """
    known = nodes.select("tree", F.col("node").alias("parent"))
    links = nodes.join(known, ["tree", "parent"], "left_semi").select("tree", "node", F.col("parent").alias("above")).checkpoint()
    roots = nodes.select("tree", "node").join(links, ["tree", "node"], "left_anti")
    ways = (nodes.select("tree", "node").join(links.select("tree", F.col("above").alias("node")), ["tree", "node"], "left_anti")
            .select("tree", F.col("node").alias("leaf"), "node", F.lit(0).cast("bigint").alias("steps")))
    largest = nodes.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    jumps, reach = links, 1
    while reach < largest and not jumps.isEmpty():
        longer = ways.join(jumps, ["tree", "node"]).select("tree", "leaf", F.col("above").alias("node"), (F.col("steps") + reach).alias("steps"))
        ways = ways.union(longer).checkpoint()
        onward = jumps.select("tree", F.col("node").alias("above"), F.col("above").alias("top"))
        jumps = jumps.join(onward, ["tree", "above"]).select("tree", "node", F.col("top").alias("above")).checkpoint()
        reach *= 2
    return ways.join(ways.join(roots, ["tree", "node"]).select("tree", "leaf"), ["tree", "leaf"], "left_semi")


def format_trees(messages: DataFrame, best: int = 1, learned_role: str = "assistant") -> DataFrame:
    """Format the `best` highest-scored branches of every reply tree.

    `messages` has tree, node (unique within the tree), parent (null: a root),
    role, text and score. A branch's score is the mean of its nodes' scores,
    a null one counting as 0; ties go to the longer branch, then to the smaller
    leaf. Returns tree, leaf, rank (from 1), n_turns, formatted and loss: the
    (start, length) in code points, from 1, of every text of `learned_role` in
    formatted, where the training loss applies. Null role or text is empty.
    """
    ensure_checkpoint_dir(messages.sparkSession)
    ways = branches(messages)
    scored = ways.join(messages.select("tree", "node", F.coalesce("score", F.lit(0.0)).alias("score")), ["tree", "node"])
    ranks = Window.partitionBy("tree").orderBy(F.desc("score"), F.desc("n_turns"), "leaf")
    chosen = (scored.groupBy("tree", "leaf").agg(F.avg("score").alias("score"), F.count("*").alias("n_turns"))
              .withColumn("rank", F.row_number().over(ranks)).filter(F.col("rank") <= best))
    role, text = escape(F.coalesce("role", F.lit(""))), escape(F.coalesce("text", F.lit("")))
    turns = (ways.join(chosen.select("tree", "leaf"), ["tree", "leaf"])
             .join(messages.select("tree", "node", role.alias("role"), text.alias("text")), ["tree", "node"])
             .groupBy("tree", "leaf")
             .agg(F.array_sort(F.collect_list(F.struct((-F.col("steps")).alias("place"), "role", "text"))).alias("turns")))
    parts = F.transform("turns", lambda t: F.concat(F.lit(START), t["role"], F.lit(MESSAGE), t["text"], F.lit(END)))
    start = F.aggregate(
        "turns", F.struct(F.lit(1).alias("at"), F.array().cast("array<struct<start:int,length:int,role:string>>").alias("found")),
        lambda seen, t: F.struct(
            (seen["at"] + len(START + MESSAGE + END) + F.length(t["role"]) + F.length(t["text"])).alias("at"),
            F.concat(seen["found"], F.array(F.struct(
                (seen["at"] + len(START + MESSAGE) + F.length(t["role"])).alias("start"),
                F.length(t["text"]).alias("length"), t["role"].alias("role")))).alias("found")))
    loss = F.transform(F.filter(start["found"], lambda s: s["role"] == learned_role),
                       lambda s: F.struct(s["start"].alias("start"), s["length"].alias("length")))
    return (turns.select("tree", "leaf", F.concat_ws("", parts).alias("formatted"), loss.alias("loss"))
            .join(chosen.select("tree", "leaf", "rank", "n_turns"), ["tree", "leaf"]))


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted conversation."""
    parts = F.filter(F.split(formatted, r"<\|start\|>"), lambda p: p != "")
    sides = lambda p: F.split(F.regexp_replace(p, r"<\|end\|>$", ""), r"<\|message\|>")
    return F.transform(parts, lambda p: F.struct(unescape(sides(p)[0]).alias("role"), unescape(sides(p)[1]).alias("text")))


def read_loss(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask, one after another."""
    return F.concat_ws("", F.transform(loss, lambda s: unescape(F.substring(formatted, s["start"], s["length"]))))


def linear_trees(turns: DataFrame) -> DataFrame:
    """Messages of plain conversations (conv_id, turn, role, text): each turn replies to the one before it.

    Equal turn numbers are ordered by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return turns.select(F.col("conv_id").alias("tree"), F.row_number().over(order).alias("node"), "role", "text").select(
        "*", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"), F.lit(1.0).alias("score"))
