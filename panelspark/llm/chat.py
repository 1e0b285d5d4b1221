"""Format reply trees as training conversations, one per chosen branch.

Every message names the one it answers. Paths from the leaves to the root are found by
joining the replies with themselves: each round doubles the distance that a join
leaps, so a thread of a thousand replies takes ten rounds. The best branches of each
tree are written out between control strings, and a loss mask marks what the model
should learn to say. Control strings inside a text are broken up by a backslash,
which reading takes out again.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.session import stored_step

#: Marks around a turn: ``BEGIN role newline text END newline``.
BEGIN, END = "<|im_start|>", "<|im_end|>"
#: Control strings of this and other templates, after their opening bracket.
_CONTROL = r"(\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\])"
#: Role whose texts are learned.
LEARNED = "assistant"


def escape(text: Column) -> Column:
    """Put one more backslash after the bracket that opens a control string."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, r"$1$2$3")


def branches(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """The messages on the best root-to-leaf paths, with ``leaf`` and ``distance`` to it.

    ``messages`` has ``tree``, ``node`` (unique in its tree), ``parent`` (null at the root)
    and ``score``. A branch scores the sum over its messages, nulls as 0; ties go to the smaller
    leaf. Replies to a missing message, or in a circle, lie on no path from a root.
    """
    links = messages.select("tree", "node", "parent")
    leaves = links.join(links.select("tree", F.col("parent").alias("node")), ["tree", "node"], "left_anti")
    size = messages.groupBy("tree").count().agg(F.max("count")).first()[0] or 1
    paths = leaves.select("tree", F.col("node").alias("leaf"), "node", F.lit(0).alias("distance"))
    leaps = links.where("parent is not null")
    for step in range(math.ceil(math.log2(size)) if size > 1 else 0):
        further = paths.join(leaps, ["tree", "node"]).select(
            "tree", "leaf", F.col("parent").alias("node"), (F.col("distance") + (1 << step)).alias("distance")
        )
        paths = stored_step(paths.unionByName(further), "paths")
        again = leaps.select("tree", F.col("node").alias("parent"), F.col("parent").alias("_next"))
        leaps = stored_step(leaps.join(again, ["tree", "parent"]).select("tree", "node", F.col("_next").alias("parent")), "leaps")
    told = paths.join(messages.select("tree", "node", "parent", "score"), ["tree", "node"])
    scored = told.groupBy("tree", "leaf").agg(
        F.sum(F.coalesce("score", F.lit(0))).alias("_score"), F.max(F.col("parent").isNull()).alias("_rooted")
    ).where("_rooted")
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("_score"), "leaf"))
    best = scored.withColumn("_rank", rank).where(F.col("_rank") <= per_tree).select("tree", "leaf")
    return paths.join(best, ["tree", "leaf"])


def format_trees(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """One row per chosen branch: ``tree``, ``leaf``, ``formatted`` and its ``loss`` mask.

    ``messages`` also has ``role`` and ``text``; nulls count as empty. The mask lists the
    places ``begin`` to ``end`` (in characters) of the learned texts.
    """
    chosen = branches(messages, per_tree).join(messages.select("tree", "node", "role", "text"), ["tree", "node"])
    role = F.coalesce("role", F.lit(""))
    head = F.concat(F.lit(BEGIN), F.url_encode(role), F.lit("\n"))
    body = escape(F.coalesce("text", F.lit("")))
    turns = chosen.select("tree", "leaf", "distance", (role == LEARNED).alias("_learned"), head.alias("_head"), body.alias("_body"))
    before = Window.partitionBy("tree", "leaf").orderBy(F.desc("distance")).rowsBetween(Window.unboundedPreceding, -1)
    size = F.length("_head") + F.length("_body") + len(END) + 1
    placed = turns.withColumn("begin", F.coalesce(F.sum(size).over(before), F.lit(0)) + F.length("_head"))
    turn = F.struct("begin", (F.col("begin") + F.length("_body")).alias("end"), "_learned", F.concat("_head", "_body", F.lit(END + "\n")).alias("_turn"))
    return placed.groupBy("tree", "leaf").agg(F.array_sort(F.collect_list(turn)).alias("_turns")).select(
        "tree", "leaf", F.array_join(F.transform("_turns", lambda t: t["_turn"]), "").alias("formatted"),
        F.transform(F.filter("_turns", lambda t: t["_learned"]), lambda t: F.struct(t["begin"], t["end"])).alias("loss"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``role`` and ``text``."""
    parts = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda p: p != "")
    line = lambda p: F.instr(p, "\n")
    return F.transform(parts, lambda p: F.struct(
        F.url_decode(F.substring(p, F.lit(len(BEGIN) + 1), line(p) - len(BEGIN) - 1)).alias("role"),
        unescape(F.substring(p, line(p) + 1, F.length(p))).alias("text"),
    ))


def threads(conversations: DataFrame) -> DataFrame:
    """Conversations without branches as reply trees: each row answers the one before it.

    Rows are ordered by ``turn``, then ``role`` and ``text``, nulls first; repeated rows stay.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    numbered = conversations.select(F.col("conv_id").alias("tree"), place.alias("node"), "role", "text")
    return numbered.withColumns({"parent": F.when(F.col("node") > 1, F.col("node") - 1), "score": F.lit(0)})


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations and describe what can be read back from each.

    ``turns_sha256`` covers role and text of all turns, ``loss_sha256`` the text under the
    loss mask, both after undoing the escapes.
    """
    rows = format_trees(stored_step(threads(conversations), "threads")).select(
        "tree", "formatted", read_turns(F.col("formatted")).alias("_turns"),
        F.array_join(F.transform("loss", lambda s: unescape(F.substring(F.col("formatted"), s["begin"].cast("int") + 1, (s["end"] - s["begin"]).cast("int")))), "").alias("_loss"),
    )
    told = F.array_join(F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return rows.select(
        F.col("tree").alias("conv_id"), F.size("_turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length("_loss").cast("long").alias("loss_chars"), F.sha2("_loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
