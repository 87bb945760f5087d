"""Conversations in reply order, from messages that quote what they answer.

Mail-style replies repeat earlier messages behind ``>`` marks, nested one mark
per level.  Each quoted passage is looked up among the messages' own lines by
a hash of its normalised text, which tells what a message replies to.  The
quotes are then dropped.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import stored

_MARKS = r"^\s*((?:>\s?)+)"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), r"\r?\n")


def quote_level(line: Column) -> Column:
    """Number of quote marks at the start of a line."""
    return F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 1), r"\s", ""))


def normalised(line: Column) -> Column:
    """A line without quote marks, case and extra spaces, as mail programs may change those."""
    return F.trim(F.regexp_replace(F.lower(F.regexp_replace(line, _MARKS, "")), r"\s+", " "))


def own_text(text: Column) -> Column:
    """A message without quoted lines and the "... wrote:" lines that introduce them."""
    plain = F.regexp_replace(text, r"(?m)^[^>\n][^\n]*:[ \t]*\r?\n(?=\s*>)", "")
    return F.trim(F.array_join(F.filter(_lines(plain), lambda line: ~line.rlike(_MARKS)), "\n"))


def reply_ordered(messages: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn",
                  role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Messages without quotes, linked to what they reply to.

    Returns ``conv_id``, ``thread`` (turn of the message that opened the
    thread), ``depth`` (replies between the two), ``turn``, ``reply_to``
    (null for an opening message), ``role`` and ``text``.  Ordered by
    conversation, thread and turn, every message follows the one it answers.

    A message replies to the earlier message that first wrote most of the
    text it quotes at the lowest level found.  Messages without quotes, and
    those that quote nothing known, open a thread.  Quotes are looked up
    within the conversation.  Repeated rows are one message; rows without
    conversation or turn are kept and never linked; a null text is empty.
    """
    messages = messages.select(F.col(conversation_col).alias("conv_id"), F.col(turn_col).alias("turn"),
                               F.col(role_col).alias("role"), F.col(text_col).alias("text")).distinct()
    line = F.col("line")
    lines = (messages.where("conv_id is not null and turn is not null")
             .select("conv_id", "turn", F.explode(_lines(F.col("text"))).alias("line"))
             .select("conv_id", "turn", quote_level(line).alias("level"), normalised(line).alias("passage"))
             .where("passage <> ''")
             .select("conv_id", "turn", "level", F.length("passage").alias("size"),
                     F.md5(F.col("passage").cast("binary")).alias("digest")))
    written = lines.where("level = 0").groupBy("conv_id", "digest").agg(F.min("turn").alias("origin"))
    quoted = lines.where("level > 0").join(written, ["conv_id", "digest"]).where("origin < turn")
    replies = (quoted.groupBy("conv_id", "turn", "level", "origin").agg(F.sum("size").alias("size"))
               .groupBy("conv_id", "turn").agg(F.max(F.struct(-F.col("level"), "size", "origin")).alias("best"))
               .select("conv_id", "turn", F.col("best.origin").alias("reply_to")))
    placed = _threads(stored(replies))
    return messages.join(placed, ["conv_id", "turn"], "left").select(
        "conv_id", F.coalesce("thread", "turn").alias("thread"), F.coalesce("depth", F.lit(0)).alias("depth"), "turn",
        "reply_to", "role", F.coalesce(own_text(F.col("text")), F.lit("")).alias("text"))


def _threads(replies: DataFrame) -> DataFrame:
    """``replies`` with ``thread`` and ``depth``; each step doubles the distance looked back."""
    state = replies.select("conv_id", "turn", "reply_to", F.col("reply_to").alias("thread"), F.lit(1).alias("depth"))
    while True:
        above = state.select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("higher"),
                             F.col("depth").alias("more"))
        moved = stored(state.join(above, ["conv_id", "thread"], "left"))
        state = moved.select("conv_id", "turn", "reply_to", F.coalesce("higher", "thread").alias("thread"),
                             (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"))
        if moved.where("higher is not null").isEmpty():
            return state
