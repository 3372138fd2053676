"""Conversations from messages that quote one another.

A reply repeats parts of earlier messages as lines that begin with ``>``, once more for each
level of nesting.  Each quoted line is a passage: it is normalised, hashed and linked to the
latest earlier message that wrote the same line itself.  The lines of the lowest level name the
message that a reply answers.  All steps are SQL expressions, joins and window functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnkit.llm.storage import stored

LEVEL = r"^\s*(?:>\s?)+"


def _normal(line):
    """A line without quotation marks, case and outer white space; runs of white space are one space."""
    return F.trim(F.regexp_replace(F.lower(F.regexp_replace(line, LEVEL, "")), r"\s+", " "))


def quoted_lines(messages: DataFrame, keys: list[str]) -> DataFrame:
    """One row per line with text: the message's keys, number, line, level (0: its own), normal and hash."""
    text = F.regexp_replace(F.coalesce("text", F.lit("")), "\r\n?", "\n")
    lines = messages.select(*keys, F.posexplode(F.split(text, "\n")).alias("number", "line"))
    marks = F.regexp_extract("line", LEVEL, 0)
    lines = lines.withColumn("level", F.length(F.regexp_replace(marks, "[^>]", "")))
    return lines.withColumn("normal", _normal(F.col("line"))).where("normal <> ''").withColumn("hash", F.xxhash64("normal"))


def own_text(text):
    """The text without its quoted lines."""
    lines = F.filter(F.split(F.regexp_replace(F.coalesce(text, F.lit("")), "\r\n?", "\n"), "\n"), lambda line: ~line.rlike(LEVEL))
    return F.btrim(F.array_join(lines, "\n"), F.lit(" \t\n"))


def latest_writers(lines: DataFrame, span: int = 1000) -> DataFrame:
    """For quoted lines (level over 0): writer, the latest message before in the thread that wrote the line itself.

    ``lines`` has thread, sent, hash, level and size.  A line may fill a third of a busy thread, so
    its messages are cut into spans of ``span`` places: one window runs inside each span, and
    another over the last writer of each.
    """
    wrote = F.when(F.col("level") == 0, F.col("sent"))
    lines = lines.withColumn("span", F.floor(F.col("sent") / span))
    inside = Window.partitionBy("thread", "hash", "span").orderBy("sent").rangeBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy("thread", "hash").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = lines.groupBy("thread", "hash", "span").agg(F.max(wrote).alias("last"))
    spans = spans.select("thread", "hash", "span", F.max("last").over(across).alias("earlier"))
    return (lines.withColumn("recent", F.max(wrote).over(inside)).where("level > 0").join(spans, ["thread", "hash", "span"])
            .select("thread", "sent", "hash", "level", "size", F.coalesce("recent", "earlier").alias("writer")))


def linked_replies(messages: DataFrame) -> DataFrame:
    """The message that each message answers: thread, sent, parent (null if it quotes none that is known).

    ``messages`` has thread (where quotes are looked up, such as a mailing list or channel),
    sent (a whole number that orders its messages) and text.  The parent is the message that
    most text quoted at the lowest level leads to, and the latest of equals: a long line tells
    more than a common short one.
    """
    lines = quoted_lines(messages, ["thread", "sent"]).select("thread", "sent", "hash", "level", F.length("normal").alias("size")).distinct()
    found = latest_writers(stored(lines, "quoted-lines")).where("writer IS NOT NULL")
    votes = found.groupBy("thread", "sent", "level", "writer").agg(F.sum("size").alias("votes"))
    best = votes.groupBy("thread", "sent").agg(F.max(F.struct(-F.col("level"), "votes", "writer")).alias("best"))
    parents = best.select("thread", "sent", F.col("best.writer").alias("parent"))
    return messages.select("thread", "sent").distinct().join(parents, ["thread", "sent"], "left")


def reply_chains(links: DataFrame) -> DataFrame:
    """The first message and the number of replies up to each message: thread, sent, first, depth.

    ``links`` is the result of ``linked_replies``.  Chains are followed by doubling: each pass
    replaces a message's ancestor by that one's own, so n replies take log2(n) passes.
    """
    up = stored(links.select("thread", "sent", F.coalesce("parent", "sent").alias("first"),
                             F.when(F.col("parent").isNull(), 0).otherwise(1).cast("long").alias("depth")), "reply-chains")
    while True:
        above = up.where("depth > 0").select("thread", F.col("sent").alias("first"), F.col("first").alias("higher"), F.col("depth").alias("more"))
        if not up.join(above, ["thread", "first"], "left_semi").limit(1).count():
            return up
        up = stored(up.join(above, ["thread", "first"], "left")
                    .select("thread", "sent", F.coalesce("higher", "first").alias("first"),
                            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")), "reply-chains")


def unquoted_conversations(messages: DataFrame) -> DataFrame:
    """Messages (thread, sent, role, text) as conversations in reply order, without their quotes.

    A conversation is named by thread and first; its messages are in order by depth, then sent.
    Repeated rows stay apart, and a reply that is all quotes has an empty text.  A message whose
    quotes lead nowhere keeps them: nothing else has that text, and it may be code.  A null
    thread or place can't be linked: its message is a conversation of its own.
    """
    chains = reply_chains(linked_replies(messages))
    depth = F.coalesce("depth", F.lit(0))
    text = F.when(depth > 0, own_text(F.col("text"))).otherwise(F.coalesce("text", F.lit("")))
    return (messages.select("thread", "sent", "role", "text").join(chains, ["thread", "sent"], "left")
            .select("thread", F.coalesce("first", "sent").alias("first"), depth.alias("depth"), "sent", "role", text.alias("text")))
