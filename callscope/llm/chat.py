"""Chat formatting: conversations as training text with a loss mask, in Spark expressions only.

A message is ``<|im_start|>role``, a line break, its text and ``<|im_end|>`` with a
line break.  Turns in a row with the same role form one message, divided by
``<|im_sep|>``.

Control strings inside roles and texts are made harmless: each ``<|`` gets a
backslash between its characters, and where there are backslashes already, one
more.  So formatted text holds control strings only where the template put
them, and ``read_turns`` gives back every turn exactly.

Turns are ordered by number; equal numbers by role, then text.  A null role or
text is empty, and turns without a number come first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, NEXT, BREAK = "<|im_start|>", "<|im_end|>\n", "<|im_sep|>", "<|br|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _segments(turns: Column) -> Column:
    """Template parts and texts in order, each with whether the loss counts there."""

    def of_turn(turn: Column, i: Column) -> Column:
        head = F.concat(F.lit(START), F.replace(escape(turn.role), F.lit("\n"), F.lit(BREAK)), F.lit("\n"))
        before = F.when(i == 0, head).when(F.get(turns, i - 1).role == turn.role, F.lit(NEXT)).otherwise(F.concat(F.lit(END), head))
        return F.array(
            F.struct(before.alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(turn.text).alias("text"), (turn.role == "assistant").alias("loss")),
        )

    end = F.array(F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))
    return F.concat(F.flatten(F.transform(turns, of_turn)), end)


def format_conversations(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, text rows to one row for each conversation.

    ``segments`` is the training text in parts, each marked whether the loss
    counts there: all assistant texts and nothing else.  ``formatted`` is the
    text as a whole.
    """
    said = F.struct(F.col("turn"), F.coalesce(F.col("role"), F.lit("")).alias("role"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))
    parts = grouped.select("conv_id", _segments(F.col("turns")).alias("segments"))
    return parts.withColumn("formatted", F.array_join("segments.text", ""))


def read_turns(formatted: Column) -> Column:
    """The turns, as role and text, that formatted text holds."""
    messages = F.slice(F.split(formatted, r"<\|im_start\|>", -1), 2, 1 << 30)

    def of_message(message: Column) -> Column:
        role = F.substring_index(message, "\n", 1)
        body = F.substr(message, F.length(role) + 2, F.length(message) - F.length(role) - 1 - len(END))
        role = unescape(F.replace(role, F.lit(BREAK), F.lit("\n")))
        return F.transform(F.split(body, r"<\|im_sep\|>", -1), lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(messages, of_message))


def loss_text(segments: Column) -> Column:
    """All text that the loss counts for, unescaped, with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s.loss), lambda s: unescape(s.text)), "")


def format_report(turns: DataFrame) -> DataFrame:
    """Digests of each conversation's turns and loss text, read back from its formatted text."""
    done = format_conversations(turns).withColumn("turns", read_turns(F.col("formatted"))).withColumn("loss", loss_text(F.col("segments")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return done.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
