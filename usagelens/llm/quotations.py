"""Conversations from messages that quote each other, with Spark's own functions.

Quoted lines start with ``>``, once for each level. A run of lines of one level,
up to a blank line, is a passage. Passages are compared by a hash of their words,
so other line breaks, capitals and punctuation don't matter. A quoted passage
belongs to a message that has it in its own words. Many messages may say the same,
so what they quote in turn is compared with the deeper quotations: all of these
first, then the next level alone, as deeper ones may be cut. Among equals the latest
earlier message counts. The message quoted at the lowest level is the one answered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usagelens.llm.fingerprints import rank_bucket
from usagelens.llm.graph import component_roots
from usagelens.session import fresh_dir

QUOTED = r"^\s*(?:>\s?)+"
# The line that mail programs put above a quotation.
INTRODUCTION = r"(?i)^\s*(?:on|am|le|el)\b.*\b(?:wrote|schrieb|a écrit|escribió)\s*:\s*$"


def _level(line: Column) -> Column:
    return F.length(F.regexp_replace(F.regexp_extract(line, QUOTED, 0), r"[^>]", ""))


def _words(line: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(F.regexp_replace(line, QUOTED, "")), r"[^\p{L}\p{N}]+", " "))


def own_text(text: Column) -> Column:
    """The text without quoted lines and their introductions."""
    lines = F.filter(F.split(text, "\n"), lambda line: (_level(line) == 0) & ~line.rlike(INTRODUCTION))
    return F.regexp_replace(F.array_join(lines, "\n"), r"^\s+|\s+$", "")


def _once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """The rows with a further column that Spark computes once a row, not again for each element that refers to it."""
    return rows.select("*", F.explode(F.array(value)).alias(name))


def passages(messages: DataFrame) -> DataFrame:
    """The passages of each message: ``message_id``, ``level`` (0: its own), ``n_words`` and hashes.

    ``keys`` are hashes of the passage with all deeper levels, with the next level, and alone.
    """
    lines = (messages.select("message_id", F.filter(F.split("text", "\n"), lambda line: ~line.rlike(INTRODUCTION)).alias("lines"))
             .where(F.size("lines") > 0)
             .select("message_id", F.explode(F.array(F.struct(F.transform("lines", _level).alias("levels"), F.transform("lines", _words).alias("words")))).alias("line"))
             .select("message_id", "line.*"))
    starts = F.filter(F.sequence(F.lit(1), F.size("levels")), lambda i: (i == 1)
                      | (F.get("levels", i - 1) != F.get("levels", i - 2)) | (F.get("words", i - 2) == ""))
    runs = _once(lines, "starts", starts)
    passage = F.transform("starts", lambda start, i: F.struct(
        F.get("levels", start - 1).alias("level"),
        F.trim(F.array_join(F.slice("words", start, F.coalesce(F.get("starts", i + 1), F.size("levels") + 1) - start), " ")).alias("words")))
    found = _once(_once(runs, "all", F.filter(passage, lambda p: p["words"] != "")).select("message_id", "all"),
                  "levels", F.array_sort(F.array_distinct("all.level")))
    said = F.transform("levels", lambda level: F.xxhash64(F.transform(F.filter("all", lambda p: p["level"] == level), lambda p: p["words"])))
    found = _once(found, "said", said)
    # What is said at each deeper level, counted from the passage's own.
    deeper = F.transform("levels", lambda level, i: F.xxhash64(F.transform(
        F.filter(F.arrays_zip("levels", "said"), lambda other: other["levels"] > level),
        lambda other: F.struct((other["levels"] - level).alias("down"), other["said"].alias("said")))))
    following = F.transform("levels", lambda level, i: F.when(F.get("levels", i + 1) == level + 1, F.get("said", i + 1)))
    place = F.array_position("levels", F.col("p.level")).cast("int") - 1
    return (_once(_once(found, "deeper", deeper), "following", following)
            .select("*", F.explode("all").alias("p"))
            .select("message_id", "p.level", F.size(F.split("p.words", " ")).alias("n_words"), F.xxhash64("p.words").alias("h0"),
                    F.array(F.xxhash64(F.lit(1), "p.words", F.get("deeper", place)), F.xxhash64(F.lit(2), "p.words", F.get("following", place)),
                            F.xxhash64(F.lit(3), "p.words")).alias("keys")))


def latest_originals(found: DataFrame) -> DataFrame:
    """The quoted rows of ``passages`` with ``match``, the place of a key, and ``original``, the latest earlier message with it.

    Messages are dealt to buckets by id, so a passage that many messages share is
    searched by many tasks; only one row per bucket looks further back.
    """
    key = ["match", "h0", "h1"]
    rows = found.withColumn("bucket", rank_bucket(found, "message_id")).select(
        "message_id", "level", "n_words", "h0", "bucket", F.posexplode("keys").alias("match", "h1"))
    own = F.max(F.when(F.col("level") == 0, F.col("message_id")))
    earlier = Window.partitionBy(*key, "bucket").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(*key).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (rows.groupBy(*key, "bucket").agg(own.alias("last"))
               .select(*key, "bucket", F.max("last").over(before).alias("before")))
    return (rows.withColumn("inside", own.over(earlier)).where("level > 0").join(buckets, [*key, "bucket"])
            .select("message_id", "level", "n_words", "match", F.coalesce("inside", "before").alias("original"))
            .where("original IS NOT NULL"))


def link_quotations(messages: DataFrame) -> DataFrame:
    """Per message: ``parent_id``, the message it answers, ``conversation_id`` and its own ``text``.

    ``messages`` has ``message_id`` (a whole number that rises with time) and
    ``text``; other columns stay. Rows come by conversation and id, so replies
    follow what they answer. A message that quotes nothing known has no parent
    and starts a conversation. Null texts stay null; rows with equal ids share
    their links.
    """
    path = fresh_dir(messages.sparkSession, "quotations")
    found = passages(messages)
    found.write.parquet(f"{path}/passages")
    found = messages.sparkSession.read.schema(found.schema).parquet(f"{path}/passages")
    best = F.struct("level", -F.col("n_words"), "match", -F.col("original"))
    links = latest_originals(found).groupBy("message_id").agg(F.min_by("original", best).alias("parent_id"))
    links.write.parquet(f"{path}/links")
    links = messages.sparkSession.read.schema(links.schema).parquet(f"{path}/links")
    roots = component_roots(links, f"{path}/roots").toDF("message_id", "conversation_id")
    others = [c for c in messages.columns if c not in ("message_id", "text", "parent_id", "conversation_id")]
    return (messages.select("message_id", own_text(F.col("text")).alias("text"), *others)
            .join(links, "message_id", "left").join(roots, "message_id", "left")
            .select(F.coalesce("conversation_id", "message_id").alias("conversation_id"), "message_id", "parent_id", "text", *others)
            .orderBy("conversation_id", "message_id"))
