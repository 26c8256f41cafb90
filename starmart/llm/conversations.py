"""Chat training text from reply trees, with DataFrame operations only.

A reply tree holds messages that each answer another one.  Every path from the
first message to one without replies is a possible conversation; the best paths
by score are formatted as text, with the spans that a model should learn.

Each turn reads ``[INST]role[/INST]text</s>``.  Where a role or text holds such a
control string itself, a backslash goes in after its first character, and one
more where some are there already, so :func:`unescaped` restores every text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import materialize

ROLE_START, ROLE_END, TURN_END = "[INST]", "[/INST]", "</s>"
_CONTROL = r"(?=/?(?:s>|INST\]))"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[]\\*)" + _CONTROL, r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[]\\*)\\" + _CONTROL, "$1")


def turns_as_replies(turns: DataFrame) -> DataFrame:
    """Linear conversations (``conv_id``, ``turn``, ``role``, ``text``) as trees of one path.

    Rows follow each other by turn; rows of the same turn by role, then text.  Rows
    without a ``conv_id`` are one conversation.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    return turns.select("conv_id", "turn", "role", "text").withColumn("node", place).select(
        F.col("conv_id").alias("tree"), "node",
        F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"), "role", "text",
        F.lit(0.0).alias("score"))


def reply_paths(nodes: DataFrame) -> DataFrame:
    """``tree``, ``leaf``, ``node``, ``up``: every message on the path above each last message.

    Each round joins the paths found so far with links twice as long, so the number
    of rounds grows with the logarithm of the longest path.  Messages that answer
    each other in a circle are an error; they are known by a path of more replies than
    the largest tree has messages.
    """
    links = materialize(nodes.where("parent is not null").select("tree", "node", "parent")
                        .join(nodes.select("tree", F.col("node").alias("parent")), ["tree", "parent"]))
    most = nodes.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    answered = links.select("tree", F.col("parent").alias("node"))
    parts = [materialize(nodes.select("tree", "node").join(answered, ["tree", "node"], "left_anti")
                         .select("tree", F.col("node").alias("leaf"), "node", F.lit(0).alias("up")))]
    step = 1
    while not links.isEmpty():
        if step >= most:
            raise ValueError("replies form a circle")
        parts.append(materialize(reduce(DataFrame.union, parts).join(links, ["tree", "node"]).select(
            "tree", "leaf", F.col("parent").alias("node"), (F.col("up") + step).alias("up"))))
        step *= 2
        links = materialize(links.join(
            links.select("tree", F.col("node").alias("parent"), F.col("parent").alias("above")),
            ["tree", "parent"]).select("tree", "node", F.col("above").alias("parent")))
    return reduce(DataFrame.union, parts)


def format_conversations(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """One row per chosen path: ``tree``, ``leaf``, ``rank``, ``conversation`` and ``loss_spans``.

    ``messages`` has ``tree``, ``node``, ``parent`` (NULL for a first message),
    ``role``, ``text`` and ``score``.  Paths rank by the sum of their scores, ties
    by the last message; ``branches`` keeps that many per tree, all by default.
    ``loss_spans`` are the start (from 1) and length, in characters, of the
    assistant's texts.  NULL roles and texts are empty; of rows that repeat a node
    the first by parent, role and text counts; replies to an unknown message start
    a path of their own.  Messages without a ``tree`` form one; those without a ``node``
    count as one that nothing answers.  An empty table gives no rows.
    """
    # In structs, NULLs are equal and join.
    messages = messages.withColumns({"tree": F.struct("tree"), "node": F.struct("node"),
                                     "parent": F.when(F.col("parent").isNotNull(), F.struct(F.col("parent").alias("node")))})
    nodes = materialize(messages.groupBy("tree", "node").agg(
        F.min(F.struct("parent", F.coalesce("role", F.lit("")).alias("role"),
                       F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce("score", F.lit(0.0)).alias("score"))).alias("m"))
        .select("tree", "node", "m.*"))
    paths = reply_paths(nodes)
    head = F.concat(F.lit(ROLE_START), escaped(F.col("role")), F.lit(ROLE_END))
    body = escaped(F.col("text"))
    turns = paths.join(nodes, ["tree", "node"]).select(
        "tree", "leaf", "up", "score", F.concat(head, body, F.lit(TURN_END)).alias("turn"),
        F.length(head).alias("skip"), F.length(body).alias("size"),
        (F.col("role") == "assistant").alias("learnt"))
    before = Window.partitionBy("tree", "leaf").orderBy(F.desc("up")).rowsBetween(
        Window.unboundedPreceding, -1)
    placed = turns.withColumn(
        "start", F.coalesce(F.sum(F.length("turn")).over(before), F.lit(0)) + F.col("skip") + 1)
    ordered = F.array_sort(F.collect_list(F.struct(
        (-F.col("up")).alias("place"), "turn", "start", "size", "learnt")))
    formatted = placed.groupBy("tree", "leaf").agg(ordered.alias("turns"), F.sum("score").alias("score"))
    if branches is None:
        formatted = formatted.withColumn("rank", F.lit(None).cast("int"))
    else:
        best = Window.partitionBy("tree").orderBy(F.desc("score"), "leaf")
        formatted = formatted.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= branches)
    return formatted.select(
        "tree.tree", F.col("leaf.node").alias("leaf"), "rank",
        F.array_join(F.transform("turns", lambda t: t["turn"]), "").alias("conversation"),
        F.transform(F.filter("turns", lambda t: t["learnt"]),
                    lambda t: F.struct(t["start"].alias("start"), t["size"].alias("size"))).alias("loss_spans"))


def read_turns(conversation: Column) -> Column:
    """The (``role``, ``text``) turns of a formatted conversation."""
    parts = F.split(conversation, TURN_END)
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), lambda turn: F.struct(
        unescaped(F.regexp_extract(turn, r"(?s)^\[INST\](.*?)\[/INST\]", 1)).alias("role"),
        unescaped(F.regexp_replace(turn, r"(?s)^\[INST\].*?\[/INST\]", "")).alias("text")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format linear conversations and digest, per conversation, what can be read back from the text."""
    text = F.col("conversation")
    learnt = F.array_join(F.transform(
        "loss_spans", lambda s: unescaped(F.substring(text, s["start"].cast("int"), s["size"]))), "")
    back = format_conversations(turns_as_replies(turns)).select(
        F.col("tree").alias("conv_id"), text, read_turns(text).alias("turns"), learnt.alias("learnt"))
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(
            t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
        F.length(text).cast("long").alias("formatted_chars"))
