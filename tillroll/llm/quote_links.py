"""Conversations rebuilt from the quotations in messages.

Lines that begin with ``>`` are quoted, once per mark. All that a message quotes,
deeper levels too, is looked up as a whole among earlier messages. If none has
it, single lines decide, and those that few messages have count most. Chains of
replies are then followed to their first message by doubling steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.sources.store import ensure_checkpoint_dir

MARKS = r"^\s*((?:>\s*)*)"


def quote_lines(text: str | Column) -> Column:
    """Array of the lines of a text: ``level`` of quotation and ``line`` without its marks."""
    text = F.col(text) if isinstance(text, str) else text
    return F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: F.struct(
        F.regexp_count(F.regexp_extract(x, MARKS, 1), F.lit(">")).alias("level"),
        F.when(x.rlike(r"^\s*>"), F.regexp_replace(x, MARKS, "")).otherwise(x).alias("line"),
    ))


def _below(lines: str, marks: int) -> Column:
    """The normalised lines with at least so many marks, and their levels without these."""
    return F.filter(F.transform(F.filter(lines, lambda x: x["level"] >= marks), lambda x: F.struct(
        (x["level"] - marks).alias("level"),
        F.trim(F.regexp_replace(F.lower(x["line"]), r"[\s\p{Punct}]+", " ")).alias("line"),
    )), lambda x: x["line"] != "")


def _earlier(wrote: DataFrame, quoted: DataFrame) -> DataFrame:
    """``quoted`` passages that earlier messages have: the ``latest`` of these and their number ``n``."""
    rows = wrote.withColumn("writer", F.col("message_id")).union(quoted.withColumn("writer", F.lit(None)))
    before = (Window.partitionBy("passage").orderBy("sent", F.col("writer").isNotNull(), "message_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (rows.withColumn("latest", F.last("writer", ignorenulls=True).over(before))
            .withColumn("n", F.count("writer").over(before))
            .where("writer is null and n > 0").drop("writer"))


def reply_links(messages: DataFrame) -> DataFrame:
    """``message_id`` and ``parent_id`` of every message that quotes an earlier one of its list.

    ``messages`` has ``list_id``, ``message_id``, ``sent`` (any order) and
    ``text``. The latest message with all that is quoted counts; its deepest
    quotations may be left out. For partial quotations, messages with the rarest
    quoted line are weighed by all quoted lines, each by how few messages have it.
    A message id that comes again is as old as its earliest row, and a message
    replies only to older ones, so links never form a circle.
    """
    lines = messages.where("message_id is not null and sent is not null").select(
        "list_id", "message_id", "sent", quote_lines("text").alias("lines")).select(
        "list_id", "message_id", "sent", _below("lines", 0).alias("own"), _below("lines", 1).alias("quoted"))

    def passages(hashes: Column) -> DataFrame:
        return lines.select("message_id", "sent", F.explode(hashes).alias("passage")).distinct()

    def whole(block: Column) -> Column:
        return F.xxhash64("list_id", F.lit("all"), block)

    def single(block: str) -> Column:
        return F.transform(block, lambda x: F.xxhash64("list_id", x["level"], x["line"]))

    levels = F.array_distinct(F.transform("own", lambda x: x["level"]))
    blocks = passages(F.transform(levels, lambda k: whole(F.filter("own", lambda x: x["level"] <= k))))
    asked = passages(F.when(F.size("quoted") > 0, F.array(whole(F.col("quoted")))))
    answers = _earlier(blocks, asked).groupBy("message_id").agg(F.max_by("latest", "sent").alias("parent_id"))

    wrote = passages(single("own"))
    partial = passages(single("quoted")).join(answers, "message_id", "left_anti")
    met = _earlier(wrote, partial).withColumn("fewest", F.min("n").over(Window.partitionBy("message_id")))
    writers = wrote.select("passage", F.col("message_id").alias("writer"), F.col("sent").alias("written"))
    possible = (met.where("n = fewest").join(writers, "passage").where("written < sent")
                .select("message_id", "writer", "written").distinct())
    weighed = (possible.join(met.select("message_id", "passage", "n"), "message_id")
               .join(writers.select("passage", "writer").distinct(), ["passage", "writer"])
               .groupBy("message_id", "writer", "written").agg(F.round(F.sum(1 / F.col("n")), 9).alias("weight")))
    links = answers.union(weighed.groupBy("message_id").agg(
        F.max(F.struct("weight", "written", "writer")).getField("writer").alias("parent_id")))
    first = messages.groupBy("message_id").agg(F.min("sent").alias("first"))
    older = first.select(F.col("message_id").alias("parent_id"), F.col("first").alias("older"))
    return (links.join(first, "message_id").join(older, "parent_id").where("older < first")
            .select("message_id", "parent_id"))


def follow(links: DataFrame) -> DataFrame:
    """``message_id``, ``parent_id``, first message ``root`` and number of replies up to it."""
    ensure_checkpoint_dir(links.sparkSession)
    now = links.withColumn("root", F.col("parent_id")).withColumn("steps", F.lit(1).cast("long")).checkpoint()
    total = None
    while total != (seen := now.agg(F.sum("steps")).first()[0]):
        total = seen
        above = now.select(F.col("message_id").alias("root"), F.col("root").alias("higher"), F.col("steps").alias("more"))
        now = now.join(above, "root", "left").select(
            "message_id", "parent_id", F.coalesce("higher", "root").alias("root"),
            (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps")).checkpoint()
    return now


def conversations(messages: DataFrame) -> DataFrame:
    """One row per message: its conversation, place in it, the message replied to and its own text.

    ``conversation_id`` is the first message's id and ``position`` the number
    of replies up to it; ``own_text`` has no quoted lines. Messages that quote
    nothing known begin a conversation; repeated rows are kept and placed
    alike; a null text is empty; a message without an id has a null
    conversation.
    """
    own = F.array_join(F.transform(F.filter(quote_lines("text"), lambda x: x["level"] == 0), lambda x: x["line"]), "\n")
    chains = follow(reply_links(messages))
    return (messages.select("list_id", "message_id", "sent", F.trim(own).alias("own_text"))
            .join(chains, "message_id", "left")
            .select("list_id", F.coalesce("root", "message_id").alias("conversation_id"),
                    F.coalesce("steps", F.lit(0)).alias("position"), "message_id", "parent_id", "own_text"))
