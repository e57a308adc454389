"""Training examples from conversations by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are context, and
only that reply is trained on.

A turn is written as ``<s>role<|text|>text</s>``.  Where a role or text holds one of these
marks itself, or an instruction mark that other templates use, a backslash goes in after
the mark's first character.  Existing backslashes there gain one more, so nothing is
ambiguous and ``read_turns`` gives back exactly what was said.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BEGIN, TEXT, END = "<s>", "<|text|>", "</s>"
# What follows the first character of a mark: <s>, </s>, <|text|>, [INST] and [/INST].
_REST = r"(/?s>|\|text\|>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*){_REST}", r"$1$2\\$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)\\{_REST}", "$1$2$3")


def expand_replies(conversations: DataFrame) -> DataFrame:
    """One row per example from ``conversations`` (conv_id, turn, role, text).

    Columns: conv_id, example (1, 2, ...), text (the context and the reply, with marks), loss_start and
    loss_chars (the part to train on, in code points from 0: the reply's text without its marks).

    Turns are ordered by turn, then role and text.  Null roles and texts count as empty.  Turns after the last
    reply, or all turns of a conversation without one, make a last example with nothing to train on, so that no
    turn is lost.  Repeated rows are turns of their own; rows without a conv_id form one conversation.  Other
    columns are ignored.
    """
    blank = lambda name: F.coalesce(F.col(name), F.lit(""))
    turn = F.struct("turn", blank("role").alias("role"), blank("text").alias("text"))
    whole = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    ends = F.expr("filter(sequence(1, size(turns)), k -> turns[k - 1].role = 'assistant' or k = size(turns))")
    said = whole.select("conv_id", F.transform("turns", lambda t: F.concat(
        F.lit(BEGIN), escape(t["role"]), F.lit(TEXT), escape(t["text"]), F.lit(END))).alias("written"),
        "turns", F.posexplode(ends).alias("example", "last"))
    reply = F.element_at("turns", F.col("last"))
    said = said.select("conv_id", (F.col("example") + 1).alias("example"),
                       F.array_join(F.slice("written", F.lit(1), F.col("last")), "").alias("text"),
                       F.when(reply["role"] == "assistant", F.char_length(escape(reply["text"]))).otherwise(0).alias("loss_chars"))
    return said.select("conv_id", "example", "text",
                       (F.char_length("text") - len(END) - F.col("loss_chars")).alias("loss_start"), "loss_chars")


def read_turns(text: Column) -> Column:
    """The turns of an example as an array of (role, text)."""
    parts = F.filter(F.split(text, END, -1), lambda part: part != "")
    return F.transform(parts, lambda part: F.struct(
        unescape(F.substring_index(F.substring(part, len(BEGIN) + 1, 2 ** 31 - 1), TEXT, 1)).alias("role"),
        unescape(F.substring_index(part, TEXT, -1)).alias("text")))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What each conversation's examples hold, read back from their text.

    Columns: conv_id, n_turns, turns_sha256 (role, newline, text, newline for every turn), loss_chars and
    loss_sha256 (all text to train on, in order, unescaped), formatted_chars (of all examples).
    """
    trained = unescape(F.expr("substring(text, loss_start + 1, loss_chars)"))
    whole = examples.withColumn("trained", trained).groupBy("conv_id").agg(
        read_turns(F.max_by("text", "example")).alias("turns"), F.sum(F.char_length("text")).alias("formatted_chars"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "trained"))), lambda t: t["trained"]), "").alias("loss"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return whole.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                        F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                        F.col("formatted_chars").cast("long").alias("formatted_chars"))
