"""Chat training text from reply trees, with DataFrame functions only.

Messages form trees of replies. Every leaf ends one branch. Repeated self-joins
double the distance over which a message knows its ancestors, so a branch of any
length takes a logarithmic number of rounds: on the way up they add up scores to
rank the branches, on the way down they list the messages of the chosen ones.

A turn is written as ``### role: text</turn>`` and a line feed. The characters
that could be taken for marks are escaped inside texts and roles, reversibly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kitchenledger.session import Stages

END = "</turn>\n"
#: What stands for each special character; the backslash is escaped first and restored last.
ESCAPES = {"\\": "\\b", "<": "\\l", "#": "\\h", ":": "\\c"}


def escape(text: Column) -> Column:
    for char, code in ESCAPES.items():
        text = F.replace(text, F.lit(char), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    for char, code in reversed(ESCAPES.items()):
        text = F.replace(text, F.lit(code), F.lit(char))
    return text


def from_turns(turns: DataFrame) -> DataFrame:
    """Flat conversations (``conv_id``, ``turn``, ``role``, ``text``) as trees of one branch.

    Rows follow one another by turn, a null turn last; rows with the same turn by
    role and text. A repeated row is a turn of its own.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    return (turns.select("conv_id", F.row_number().over(order).cast("long").alias("message_id"), "role", "text")
            .withColumn("parent_id", F.when(F.col("message_id") > 1, F.col("message_id") - 1))
            .withColumn("score", F.lit(0.0)))


def format_conversations(messages: DataFrame, branches: int = 1, learned_role: str = "assistant") -> DataFrame:
    """Write the ``branches`` best branches of each reply tree as one conversation each.

    ``messages`` needs ``conv_id``, ``message_id`` (unique in its conversation),
    ``parent_id`` (null for a root), ``role``, ``text`` and ``score``; other columns
    are ignored. Branches are ranked by the mean score of their messages, then by
    the smaller message_id of their leaf. The result has ``conv_id``, ``leaf_id``,
    ``branch`` (rank from 1), ``formatted``, and ``loss``: start and length, in
    characters of ``formatted``, of each text written by ``learned_role``.

    A null role, text or score counts as empty or 0. A message whose parent does
    not exist is a root. Messages that are their own ancestors belong to no branch.
    Rows with a null conv_id or message_id are left out.
    """
    with Stages(messages.sparkSession, "chat") as stages:
        nodes = stages.keep(messages.where("conv_id IS NOT NULL AND message_id IS NOT NULL").select(
            "conv_id", "message_id", "parent_id", F.coalesce("role", F.lit("")).alias("role"),
            F.coalesce("text", F.lit("")).alias("text"), F.coalesce("score", F.lit(0.0)).cast("double").alias("score")))
        ids = nodes.select("conv_id", F.col("message_id").alias("parent_id"), F.lit(True).alias("exists"))
        reach = stages.keep(nodes.join(ids, ["conv_id", "parent_id"], "left").select(
            "conv_id", "message_id", F.when(F.col("exists"), F.col("parent_id")).alias("above"),
            F.col("score").alias("total"), F.lit(1).cast("long").alias("depth")))
        leaves = nodes.select("conv_id", "message_id").join(
            nodes.select("conv_id", F.col("parent_id").alias("message_id")), ["conv_id", "message_id"], "left_anti")
        count, steps = nodes.count(), []
        while 2 ** len(steps) <= count and reach.where(F.col("above").isNotNull()).limit(1).count():
            steps.append(reach)
            further = reach.select("conv_id", F.col("message_id").alias("above"), F.col("above").alias("next"),
                                   F.col("total").alias("more"), F.col("depth").alias("longer"))
            reach = stages.keep(reach.join(further, ["conv_id", "above"], "left").select(
                "conv_id", "message_id", F.col("next").alias("above"),
                (F.col("total") + F.coalesce("more", F.lit(0.0))).alias("total"),
                (F.col("depth") + F.coalesce("longer", F.lit(0))).alias("depth")))
        best = Window.partitionBy("conv_id").orderBy(F.desc(F.col("total") / F.col("depth")), "message_id")
        chosen = (reach.where(F.col("above").isNull()).join(leaves, ["conv_id", "message_id"])
                  .withColumn("branch", F.row_number().over(best)).where(F.col("branch") <= branches)
                  .select("conv_id", F.col("message_id").alias("leaf_id"), "branch", "message_id", F.lit(0).cast("long").alias("back")))
        for k, step in reversed(list(enumerate(steps))):
            ups = step.where(F.col("above").isNotNull()).select("conv_id", "message_id", "above")
            chosen = stages.keep(chosen.unionByName(
                chosen.join(ups, ["conv_id", "message_id"]).select(
                    "conv_id", "leaf_id", "branch", F.col("above").alias("message_id"), (F.col("back") + 2 ** k).alias("back"))))
        written = (chosen.join(nodes.select("conv_id", "message_id", "role", "text"), ["conv_id", "message_id"])
                   .withColumn("head", F.concat(F.lit("### "), escape(F.col("role")), F.lit(": ")))
                   .withColumn("body", escape(F.col("text"))))
        before = (Window.partitionBy("conv_id", "leaf_id").orderBy(F.desc("back"))
                  .rowsBetween(Window.unboundedPreceding, -1))
        size = F.length("head") + F.length("body") + len(END)
        start = F.coalesce(F.sum(size).over(before), F.lit(0)) + F.length("head") + 1
        turns = written.select("conv_id", "leaf_id", "branch", F.struct(
            (-F.col("back")).alias("at"), F.concat("head", "body", F.lit(END)).alias("turn"),
            start.cast("int").alias("start"), F.length("body").alias("length"),
            (F.col("role") == learned_role).alias("learned")).alias("turn"))
        grouped = turns.groupBy("conv_id", "leaf_id", "branch").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
        return stages.result(grouped.select(
            "conv_id", "leaf_id", "branch", F.array_join("turns.turn", "").alias("formatted"),
            F.transform(F.filter("turns", lambda t: t["learned"]),
                        lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length"))).alias("loss")))


def read_turns(formatted: Column) -> Column:
    """The roles and texts of a formatted conversation, as an array of structs."""
    parts = F.split(formatted, END)

    def turn(part: Column) -> Column:
        colon = F.locate(": ", part)
        return F.struct(unescape(F.substring(part, F.lit(5), colon - 5)).alias("role"),
                        unescape(F.substring(part, colon + 2, F.length(part))).alias("text"))

    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def read_loss(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, in order, with its escapes undone."""
    return F.array_join(F.transform(loss, lambda s: unescape(F.substring(formatted, s["start"], s["length"]))), "")


__all__ = ["format_conversations", "from_turns", "read_loss", "read_turns"]
