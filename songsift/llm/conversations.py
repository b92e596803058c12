"""Conversations rebuilt from messages that quote each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songsift.session import checkpoint_dir

QUOTE_MARKS = r"^(?:[ \t]?>)+"


def _parsed_lines(text: Column) -> Column:
    """Quote level and content of each line of a message."""
    return F.transform(F.split(text, r"\r?\n"), lambda line: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(line, QUOTE_MARKS, 0), "[^>]", "")).alias("level"),
        F.regexp_replace(line, QUOTE_MARKS + r"[ \t]?", "").alias("content")))


def _passages(lines: Column) -> Column:
    """Level and hash of each passage: neighbouring lines of one level, up to a blank line."""
    def begins(i: Column) -> Column:
        before, here = F.get(lines, i - 1), F.get(lines, i)
        return (i == 0) | (before["level"] != here["level"]) | (F.trim(before["content"]) == "")

    starts = F.filter(F.sequence(F.lit(0), F.size(lines) - 1), begins)
    ends = F.concat(F.slice(starts, 2, F.greatest(F.size(starts) - 1, F.lit(0))), F.array(F.size(lines)))
    texts = F.zip_with(starts, ends, lambda start, end: F.struct(
        F.get(lines, start)["level"].alias("level"),
        F.lower(F.trim(F.regexp_replace(F.array_join(F.transform(F.slice(lines, start + 1, end - start), lambda line: line["content"]), " "),
                                        r"\s+", " "))).alias("text")))
    return F.transform(F.filter(texts, lambda p: p["text"] != ""),
                       lambda p: F.struct(p["level"].alias("level"), F.md5(p["text"]).alias("hash")))


def _threads(replies: DataFrame) -> DataFrame:
    """First message of each reply's thread and the number of replies up to it.

    ``replies`` holds the nearest known message before each one in ``source``,
    ``level`` replies back.
    Every round doubles the distance looked back, so a thread of n messages
    takes about log2(n) rounds.  Replies whose thread is found leave the rounds.
    """
    found = None
    going = replies.select("conv", "turn", F.col("source").alias("thread"), F.col("level").cast("long").alias("depth"),
                           F.lit(False).alias("ended")).checkpoint()
    while True:
        known = going if found is None else going.unionAll(found)
        back = known.select("conv", F.col("turn").alias("thread"), F.col("thread").alias("further"),
                            F.col("depth").alias("more"), F.col("ended").alias("last"))
        looked = (going.join(back, ["conv", "thread"], "left")
                  .select("conv", "turn", F.coalesce("further", "thread").alias("thread"),
                          (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
                          F.coalesce("last", F.lit(True)).alias("ended")).checkpoint())
        ended, going = looked.where("ended"), looked.where("NOT ended")
        found = ended if found is None else found.unionAll(ended)
        if going.isEmpty():
            return found.drop("ended")


def link_quotes(messages: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                text_col: str = "text") -> DataFrame:
    """Find out which message each one answers, from what it quotes, and take the quotes out.

    Lines that start with ``>`` are quoted, once for each mark.  A quoted passage
    belongs to the earliest message of the conversation that wrote it itself; case
    and white space don't matter.  A message replies to the latest earlier message
    that it quotes at the first level.  If none is known, because the answered
    message is missing or has no text, it joins the thread of the latest earlier
    message at its next quote level that has one.

    Returns one row per message, ordered by conversation, thread, depth and turn:
    the conversation, turn and role, ``reply_to`` (a turn, or null if it answers
    nothing that is known), ``thread`` (the turn that its chain of replies starts
    from, its own if it quotes no earlier message), ``depth`` (replies up to there,
    missing ones included), ``quotes`` (quoted passages), and the text without
    quotes.  Null texts stay null.  Messages without a
    conversation or turn reply to nothing.  Rows that share a conversation and
    turn count as one message when replies are looked up, and all stay.
    """
    checkpoint_dir(messages.sparkSession)
    rows = messages.select(F.col(conv_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"),
                           F.col(role_col).alias("role"), _parsed_lines(F.col(text_col).cast("string")).alias("lines"))
    passages = rows.select("conv", "turn", F.explode(_passages(F.col("lines"))).alias("passage")).select("conv", "turn", "passage.*")
    written = passages.where("level = 0").groupBy("conv", "hash").agg(F.min("turn").alias("source"))
    nearest = F.min(F.struct("level", (-F.col("source")).alias("back")))
    replies = (passages.where("level > 0").join(written, ["conv", "hash"]).where("source < turn")
               .groupBy("conv", "turn").agg(nearest.alias("nearest"))
               .select("conv", "turn", "nearest.level", (-F.col("nearest.back")).alias("source")).checkpoint())
    placed = (replies.select("conv", "turn", F.when(F.col("level") == 1, F.col("source")).alias("reply_to"))
              .join(_threads(replies), ["conv", "turn"]))
    own = F.array_join(F.transform(F.filter("lines", lambda line: line["level"] == 0), lambda line: line["content"]), "\n")
    quoted = F.size(F.filter(_passages(F.col("lines")), lambda p: p["level"] > 0))
    return (rows.join(placed, ["conv", "turn"], "left")
            .select(F.col("conv").alias(conv_col), F.col("turn").alias(turn_col), F.col("role").alias(role_col), "reply_to",
                    F.coalesce("thread", "turn").alias("thread"), F.coalesce("depth", F.lit(0)).alias("depth"),
                    F.when(F.col("lines").isNull(), 0).otherwise(quoted).alias("quotes"),
                    F.regexp_replace(own, r"^\s+|\s+$", "").alias(text_col))
            .orderBy(conv_col, "thread", "depth", turn_col))
