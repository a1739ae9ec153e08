"""Sessions: a user's events, cut where none comes for a while."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logetl.sources.logs import LOG_KEY

HOUR = 3_600_000_000


def _number_parts(starts: Column, window) -> Column:
    """The running number of parts, each of which begins where ``starts`` holds."""
    return F.sum(F.coalesce(starts, F.lit(False)).cast("int")).over(window)


def user_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits of each user: events at most ``gap_minutes`` after the one before.

    ``events`` holds ``user_id``, ``timestamp``, the log key and the two page names.
    Each hour of a user is cut on its own first and summed up per visited page, so a
    user who never stops is spread over many tasks. What is left, at most a few rows
    an hour and page, is then joined across the hours.
    """
    gap = gap_minutes * 60_000_000
    at = F.unix_micros("timestamp")
    place = ["timestamp", *LOG_KEY]
    rows = events.select("user_id", *place, "from_page_name", "to_page_name", at.alias("at"), F.floor(at / HOUR).alias("hour"))
    in_hour = Window.partitionBy("user_id", "hour").orderBy(*place)
    cut = rows.withColumn("new", F.col("at") - F.lag("at").over(in_hour) > gap)
    numbered = cut.withColumn("part", _number_parts(F.col("new"), in_hour))
    pages = numbered.groupBy("user_id", "hour", "part", "to_page_name").agg(
        F.count(F.lit(1)).alias("events"),
        F.min(F.struct(*place, "from_page_name")).alias("first"),
        F.max(F.struct(*place, "to_page_name")).alias("last"),
    )
    whole = Window.partitionBy("user_id", "hour", "part")
    start, end = F.unix_micros(F.min("first.timestamp").over(whole)), F.unix_micros(F.max("last.timestamp").over(whole))
    ordered = Window.partitionBy("user_id").orderBy("start", "first")
    before = F.max("end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    joined = pages.select("*", start.alias("start"), end.alias("end")).withColumn("new", F.col("start") - before > gap)
    sessions = joined.withColumn("session", _number_parts(F.col("new"), ordered)).groupBy("user_id", "session")
    return sessions.agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("events").alias("events"),
        F.count_distinct("to_page_name").alias("pages"),
    ).select(
        "user_id",
        F.col("first.timestamp").alias("session_start"),
        F.col("last.timestamp").alias("session_end"),
        "events",
        "pages",
        F.col("first.from_page_name").alias("entry_page"),
        F.col("last.to_page_name").alias("exit_page"),
    )
