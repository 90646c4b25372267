"""Prefix-target expansion of conversations.

Every assistant turn becomes a training example of its own: all turns before it are the
context, and only the reply counts for the loss.  Turns that no reply follows close the
conversation in one more example without a trainable part, so that nothing is lost.

A turn is written as ``<|im_start|>role``, a line break, its text, ``<|im_end|>`` and a line
break.  Wherever a role or text has ``<`` and ``|`` with nothing but backslashes between, one
more backslash is put there, so that no text can close its turn and reading an example back
gives the same text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """Put one more backslash between ``<`` and ``|``, whatever number stands there."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def expand(turns: DataFrame) -> DataFrame:
    """One row per example: conv_id, n_turns, text, loss_start, loss_end.

    ``turns`` has conv_id, turn, role, text.  ``n_turns`` counts the example's turns.  ``loss_start`` and ``loss_end`` bound the
    trainable reply in code points, end exclusive; both are the text's length where there
    is none.  Turns are ordered by ``turn`` (NULL last), then role and text, so that
    repeated turns keep a fixed order and all count.  A NULL role or text is written as
    empty.  Extra columns are ignored.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "_role", "_text")
    rows = turns.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("_role"),
        F.coalesce("text", F.lit("")).alias("_text"),
    )
    head = F.concat(F.lit(START), escape(F.col("_role")), F.lit("\n"))
    written = rows.select(
        "conv_id",
        F.col("_role").alias("role"),
        head.alias("head"),
        escape(F.col("_text")).alias("body"),
        F.row_number().over(order).alias("n"),
        F.lead(F.lit(1)).over(order).isNull().alias("last"),
    )
    so_far = Window.partitionBy("conv_id").orderBy("n").rowsBetween(Window.unboundedPreceding, -1)
    turn = F.concat("head", "body", F.lit(END + "\n"))
    context = written.select(
        "*", F.collect_list(turn).over(so_far).alias("before")
    ).filter((F.col("role") == "assistant") | F.col("last"))
    reply = F.col("role") == "assistant"
    begin = F.length("prefix") + F.length("head")
    text = F.concat("prefix", turn)
    return context.withColumn("prefix", F.array_join("before", "")).select(
        "conv_id",
        F.col("n").alias("n_turns"),
        text.alias("text"),
        F.when(reply, begin).otherwise(F.length(text)).alias("loss_start"),
        F.when(reply, begin + F.length("body")).otherwise(F.length(text)).alias("loss_end"),
    )


def read_turns(text: Column) -> Column:
    """The turns of a written example: array<struct<role, text>>, unescaped."""
    parts = F.split(text, r"<\|im_end\|>\n", -1)

    def turn(p: Column) -> Column:
        role_and_text = F.substr(p, F.lit(len(START) + 1))
        cut = F.instr(role_and_text, "\n")
        return F.struct(
            unescape(F.substr(role_and_text, F.lit(1), cut - 1)).alias("role"),
            unescape(F.substr(role_and_text, cut + 1)).alias("text"),
        )

    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def digest(examples: DataFrame) -> DataFrame:
    """Per conversation what its examples hold, read back from their texts.

    The longest example holds all turns; each example's trainable span gives one reply.
    """
    loss = unescape(F.substr("text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))
    parts = examples.select(
        "conv_id", "n_turns", "text", F.length("text").alias("chars"), F.struct("n_turns", loss.alias("loss")).alias("part")
    )
    per = parts.groupBy("conv_id").agg(
        F.max_by("text", "n_turns").alias("whole"),
        F.array_join(F.transform(F.array_sort(F.collect_list("part")), lambda p: p["loss"]), "").alias("loss"),
        F.sum("chars").cast("long").alias("formatted_chars"),
    )
    turns = per.withColumn("turns", read_turns(F.col("whole")))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
