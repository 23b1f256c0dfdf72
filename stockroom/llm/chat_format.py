"""Conversations as training text, with Spark expressions only.

The turns of a conversation are collected as structs and sorted, adjacent turns of one
role are merged into one block, and the blocks are concatenated::

    <|im_start|>role<|im_sep|>text<|im_sep|>further text of the same role<|im_end|>

Strings that steer a model (:data:`CONTROL`) may also occur inside a text. There they get
a backslash after their first character, or one more if backslashes stand there already,
so the marks of the template stay the only ones and every text can be read back exactly.

A formatted conversation is a list of segments: its whole text is their concatenation, and
``loss`` marks those that a model is trained to write, the texts of one role.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, BREAK, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Strings that no text may hold unescaped: the template's own and those of other templates.
CONTROL = (START, BREAK, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
_REST = "(?=" + "|".join(sorted({re.escape(c[1:]) for c in CONTROL})) + ")"


def escape(text: Column) -> Column:
    """``text`` without any string of :data:`CONTROL`."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _REST, r"$1\\$2")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _REST, r"$1$2")


def _differs(turns: Column, i: Column, j: Column) -> Column:
    """Whether turn ``j`` has another role than turn ``i``, or is none."""
    return F.coalesce(F.get(turns, i)["role"] != F.get(turns, j)["role"], F.lit(True))


def format_chats(conversations: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """``conv_id`` and ``segments`` (list of ``text`` and ``loss``) of every conversation.

    ``conversations`` has a row for each turn: ``conv_id``, ``turn``, ``role`` and ``text``.
    Turns follow their number, those without one first, equal numbers by role and text;
    repeated rows are repeated turns. A null role or text counts as empty, and rows without
    a ``conv_id`` form one conversation. An empty table gives an empty one.
    """
    row = F.struct("turn", *[escape(F.coalesce(c, F.lit(""))).alias(c) for c in ("role", "text")])
    chats = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    turns = F.col("turns")
    places = F.sequence(F.lit(0), F.size(turns) - 1)
    firsts = F.filter(places, lambda i: _differs(turns, i, i - 1))
    lasts = F.filter(places, lambda i: _differs(turns, i, i + 1))
    blocks = F.transform(F.arrays_zip(firsts.alias("first"), lasts.alias("last")), lambda b: F.slice(turns, b["first"] + 1, b["last"] - b["first"] + 1))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def pieces(block: Column) -> Column:
        role = F.get(block, 0)["role"]
        mark = segment(F.lit(BREAK), F.lit(False))
        texts = F.flatten(F.transform(block, lambda t: F.array(mark, segment(t["text"], role == trained_role))))
        return F.concat(F.array(segment(F.concat(F.lit(START), role), F.lit(False))), texts, F.array(segment(F.lit(END), F.lit(False))))

    return chats.select("conv_id", blocks.alias("blocks")).select("conv_id", F.flatten(F.transform("blocks", pieces)).alias("segments"))


def whole_text(segments: Column | str = "segments") -> Column:
    """The formatted conversation as one text."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def trained_text(segments: Column | str = "segments") -> Column:
    """The original texts under the loss mask, one after the other."""
    trained = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(trained, lambda s: unescape(s["text"])), "")


def read_turns(text: Column) -> Column:
    """The turns (``role``, ``text``) of a formatted conversation, merged ones apart again."""

    def turns(block: Column) -> Column:
        parts = F.split(F.substring(block, F.lit(1), F.char_length(block) - len(END)), re.escape(BREAK), -1)
        role = unescape(F.get(parts, 0))
        return F.transform(F.slice(parts, F.lit(2), F.size(parts) - 1), lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    blocks = F.split(text, re.escape(START), -1)
    return F.flatten(F.transform(F.slice(blocks, F.lit(2), F.size(blocks) - 1), turns))


def describe_chats(formatted: DataFrame) -> DataFrame:
    """Sizes and digests of formatted conversations, all taken from what can be read back.

    ``turns_sha256`` covers role, line feed, text and line feed of every turn, ``loss_chars``
    and ``loss_sha256`` the text under the loss mask.
    """
    read = formatted.select("conv_id", whole_text().alias("whole"), trained_text().alias("trained"))
    read = read.withColumn("turns", read_turns(F.col("whole")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("trained").cast("bigint").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.char_length("whole").cast("bigint").alias("formatted_chars"),
    )
