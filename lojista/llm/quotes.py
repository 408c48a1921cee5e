"""Conversations rebuilt from messages that quote each other.

A reply carries what it answers in lines that start with ``>``, deeper quotes with
more of them. Every quoted passage is normalised, hashed and joined to the message
that first wrote it. The latest message quoted at the lowest level that has a known one
is answered, so a reply to a lost message stays in the conversation by its deeper
quotes. Following these links to the top gives the conversation. The result
lists its messages in reply order, each without its quotes.

A passage is one line, lower-cased, with white space reduced to single blanks. Lines
without letters or digits link nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lojista.llm.storage import stage

MARKS = r"^[ \t]*(?:>[ \t]*)+"


def _lines(text: Column) -> Column:
    """Lines of a text as ``level, line``."""
    return F.transform(F.split(text, r"\r?\n"), lambda line: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 0), "[^>]", "")).alias("level"),
        F.regexp_replace(line, MARKS, "").alias("line")))


def parse_quotes(messages: DataFrame) -> DataFrame:
    """``message_id, level, passage``: the hash of every line and how deep it is quoted (0: written here)."""
    plain = F.trim(F.regexp_replace(F.lower("of.line"), r"\s+", " "))
    return (messages.select("message_id", F.explode(_lines(F.col("text"))).alias("of"))
            .filter(F.col("of.line").rlike(r"[\p{L}\p{N}]"))
            .select("message_id", F.col("of.level").alias("level"), F.xxhash64(plain).alias("passage")))


def without_quotes(text: Column) -> Column:
    """The lines that a message adds itself."""
    own = F.filter(_lines(text), lambda x: x["level"] == 0)
    return F.trim(F.array_join(F.transform(own, lambda x: x["line"]), "\n"))


def link_conversations(messages: DataFrame) -> DataFrame:
    """``conversation_id, message_id, reply_to, depth, text`` for each of ``messages(message_id, text)``.

    Ids ascend with time, so replies have larger ids than what they answer and
    ``depth``, then ``message_id``, is the reply order. ``conversation_id`` is the
    id of the first message. When several messages wrote a passage, the first one
    counts. A message that quotes nothing known starts a conversation. Null texts
    stay null; rows without an id are left out, repeated ids merged.
    """
    messages = messages.filter("message_id is not null").groupBy("message_id").agg(F.max("text").alias("text"))
    lines = stage(parse_quotes(messages), "lines")
    written = lines.filter("level = 0").groupBy("passage").agg(F.min("message_id").alias("origin"))
    answered = (lines.filter("level > 0").groupBy("message_id", "passage").agg(F.min("level").alias("level")).join(written, "passage")
                .filter(F.col("origin") < F.col("message_id"))
                .groupBy("message_id").agg(F.max(F.struct(-F.col("level"), "origin"))["origin"].alias("reply_to")))
    # Each round doubles the distance that every message looks up towards its first one.
    links = stage(messages.select("message_id").join(answered, "message_id", "left").select(
        "message_id", "reply_to", F.coalesce("reply_to", "message_id").alias("top"),
        F.when(F.col("reply_to").isNull(), 0).otherwise(1).cast("long").alias("depth")), "replies")
    while True:
        above = links.filter("depth > 0").select(F.col("message_id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"))
        further = stage(links.join(above, "top", "left").select(
            "message_id", "reply_to", F.coalesce("next", "top").alias("top"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("next").isNotNull().alias("moved")), "replies")
        links = further.drop("moved")
        if further.filter("moved").isEmpty():
            break
    return (links.join(messages, "message_id")
            .select(F.col("top").alias("conversation_id"), "message_id", "reply_to", "depth", without_quotes(F.col("text")).alias("text")))
