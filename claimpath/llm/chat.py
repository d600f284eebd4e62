"""Chat formatting by prefix-target expansion.

Every assistant turn becomes a training example: all turns before it are its
context and only the reply is trained on.  Turns after the last reply form one
more example without a target, so that the output holds every turn.

A turn reads ``<s>[INST] role [/INST]text</s>``.  Control strings inside roles
and texts are escaped by a backslash after their bracket; one that already has
backslashes there gets one more, so the escaping can be undone exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CONTROL = r"(/?(?:s>|INST\]))"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[]\\*)" + _CONTROL, r"$1\\$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[]\\*)\\" + _CONTROL, "$1$2")


def training_examples(conversations: DataFrame) -> DataFrame:
    """``conv_id, example, text, loss_start, loss_chars`` of each training example.

    The loss mask covers ``loss_chars`` code points of ``text`` from the
    zero-based ``loss_start``; both are 0 without a target.  Rows are taken in
    order of turn, then role and text; a null turn comes first, null roles and
    texts are empty, and repeated rows stay.  Rows with a null ``conv_id`` are
    one conversation.
    """
    turn = F.struct(
        F.col("turn"), F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    talks = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    lines = F.transform("turns", lambda t: F.struct(
        (t.role == "assistant").alias("reply"),
        F.concat(F.lit("<s>[INST] "), escaped(t.role), F.lit(" [/INST]")).alias("head"),
        escaped(t.text).alias("text")))
    shown = talks.select("conv_id", lines.alias("lines"))
    last = F.size("lines")
    ends = F.filter(F.sequence(F.lit(1), last),
                    lambda i: F.element_at("lines", i).reply | (i == last))
    return (shown.select("conv_id", "lines", F.explode(ends).alias("end"))
            .select("conv_id", F.col("end").alias("example"),
                    F.element_at("lines", F.col("end")).alias("final"),
                    F.array_join(F.transform(F.slice("lines", 1, F.col("end") - 1), lambda t: F.concat(
                        t.head, t.text, F.lit("</s>"))), "").alias("context"))
            .select("conv_id", "example",
                    F.concat("context", "final.head", "final.text", F.lit("</s>")).alias("text"),
                    F.when(F.col("final.reply"), F.length("context") + F.length("final.head"))
                    .otherwise(0).alias("loss_start"),
                    F.when(F.col("final.reply"), F.length("final.text"))
                    .otherwise(0).alias("loss_chars")))


def parsed_turns(text: Column) -> Column:
    """The turns ``(role, text)`` of a formatted example, read back from its text alone."""
    parts = F.slice(F.split(text, "</s>"), 1, F.size(F.split(text, "</s>")) - 1)
    return F.transform(parts, lambda p: F.struct(
        unescaped(F.regexp_extract(p, r"(?s)^<s>\[INST\] (.*?) \[/INST\]", 1)).alias("role"),
        unescaped(F.regexp_replace(p, r"(?s)^<s>\[INST\] .*? \[/INST\]", "")).alias("text")))


def read_back(examples: DataFrame) -> DataFrame:
    """One row per conversation with its turns and trained text, recovered from the examples."""
    lost = F.expr("substring(text, loss_start + 1, loss_chars)")
    return (examples.withColumn("loss", F.when(F.col("loss_chars") > 0, unescaped(lost)).otherwise(""))
            .groupBy("conv_id")
            .agg(F.max_by("text", "example").alias("whole"),
                 F.sort_array(F.collect_list(F.struct("example", "loss"))).alias("losses"),
                 F.sum(F.length("text")).alias("formatted_chars"))
            .select("conv_id", parsed_turns(F.col("whole")).alias("turns"),
                    F.array_join("losses.loss", "").alias("loss"), "formatted_chars"))
