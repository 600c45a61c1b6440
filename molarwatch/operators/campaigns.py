"""Copy-paste campaigns: one text posted by several accounts within a short time.

Everything is asked in one form: how many accounts have a stretch of time that covers a given moment.
An account that posts at time e is seen by every span that starts from e - span to e, and by every post
at most a span away from e.  Coverage is a running sum over a text's timeline, so no posts are paired with
each other.  Timelines are cut into chunks of fixed length, so a text that is posted all the time is spread
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from molarwatch.functions.text import is_blank

HOUR = 3_600_000_000  # microseconds


def covering(points: DataFrame, stretches: DataFrame, chunk: int) -> DataFrame:
    """``points`` (``text, at, submission_id``) with ``covering``: how many ``who`` of the same text have a stretch that
    covers ``at``.  ``stretches`` (``text, who, start, end``, both ends included) are all of one length."""
    number = lambda at: F.floor(at / F.lit(chunk))
    first = F.col("chunk") * chunk
    cut = stretches.distinct().withColumn("chunk", F.explode(F.sequence(number(F.col("start")), number(F.col("end"))))).select(
        "text", "who", "chunk", F.greatest("start", first).alias("start"), F.least("end", first + (chunk - 1)).alias("end"))
    # One account's stretches overlap; each ends before the next begins, so that it counts once.
    following = F.lead("start").over(Window.partitionBy("text", "who", "chunk").orderBy("start", "end"))
    apart = cut.withColumn("end", F.least("end", following - 1)).filter("end >= start")

    def marks(df: DataFrame, at: str, turn: int, step: int, post: Column) -> DataFrame:
        return df.select("text", "chunk", F.col(at).alias("at"), F.lit(turn).alias("turn"), F.lit(step).alias("step"), post.alias("submission_id"))

    nobody = F.lit(None).cast("bigint")
    line = marks(apart, "start", 0, 1, nobody).unionByName(marks(apart, "end", 2, -1, nobody)).unionByName(
        marks(points.withColumn("chunk", number(F.col("at"))), "at", 1, 0, F.col("submission_id")))
    so_far = Window.partitionBy("text", "chunk").orderBy("at", "turn").rowsBetween(Window.unboundedPreceding, 0)
    return line.withColumn("covering", F.sum("step").over(so_far)).filter("turn = 1").select("text", "at", "submission_id", "covering")


def copy_campaigns(posts: DataFrame, accounts: int = 3, hours: int = 48) -> DataFrame:
    """Every post that lies in a span of ``hours``, both ends included, in which at least ``accounts`` accounts
    posted its text, with the number of accounts that did at most ``hours`` before or after it.

    ``posts`` has ``submission_id, event_time, reviewer_name, normalised``, one row per post.  Empty texts take
    no part.  A null or blank name is no account, but its posts are reported too."""
    span = hours * HOUR
    chunk = 4 * span
    text = F.sha2("normalised", 256)
    who = F.when(~is_blank("reviewer_name"), F.col("reviewer_name"))
    rows = posts.filter("normalised != ''").select("submission_id", F.unix_micros("event_time").alias("at"), who.alias("who"), text.alias("text"))
    spread = rows.groupBy("text", "who").agg(F.lit(1).alias("_one")).groupBy("text").agg(F.count("who").alias("_n")).filter(F.col("_n") >= accounts)
    rows = rows.join(spread.select("text"), "text", "left_semi")
    points, named = rows.select("text", "at", "submission_id"), rows.filter("who is not null")

    def reach(df: DataFrame, before: int, after: int, who: Column) -> DataFrame:
        return df.select("text", who.alias("who"), (F.col("at") - before).alias("start"), (F.col("at") + after).alias("end"))

    # A span with enough accounts can be moved to start at its first post, so only posts are tried as starts.
    starts = covering(points, reach(named, span, 0, F.col("who")), chunk).filter(F.col("covering") >= accounts)
    inside = covering(points, reach(starts, 0, span, F.lit("")), chunk).filter("covering > 0").drop("covering")
    found = covering(inside, reach(named, span, span, F.col("who")), chunk).select("submission_id", F.col("covering").alias("accounts"))
    return posts.join(found, "submission_id").select("submission_id", "event_time", "reviewer_name", "normalised", "accounts")
