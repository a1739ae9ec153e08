"""Reports on lessons that draw on several log stores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logetl.functions.text import utc_millis
from logetl.operators.records import QUIZ_MARKER
from logetl.operators.timeline import running_totals
from logetl.plans.classroom import classroom_rows, legacy_rows
from logetl.plans.records import learning_record_rows, lesson_quiz_latest_state
from logetl.plans.study import lesson_quiz_map_latest, robot_pad_rows, video_bypass_rows
from logetl.sources.logs import LOG_KEY
from logetl.sources.workspace import checkpointed


def lesson_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who took part in each lesson on each day: first and last sign of each user, and how many.

    The three sources are united and summed up at once, without a join, so a lesson that
    holds much of the logs is combined on the map side like any other.
    """
    keys = ["lesson_plan_id", "dt", "user_id", "user_type"]

    def part(rows: DataFrame, events: int) -> DataFrame:
        return rows.where("user_id <> 0").select(*keys, "date_time", F.lit(events).alias("event"))

    seen = (
        part(classroom_rows(spark, data_dir), 1)
        .unionByName(part(legacy_rows(spark, data_dir), 1))
        .unionByName(part(learning_record_rows(spark, data_dir), 0))
    )
    time = utc_millis(F.col("date_time"))
    return seen.groupBy(*keys).agg(
        F.min(time).alias("first_seen"),
        F.max(time).alias("last_seen"),
        F.sum("event").cast("bigint").alias("events"),
        F.sum(1 - F.col("event")).cast("bigint").alias("commands"),
    )


def lesson_quiz_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quizzes planned in a lesson's courseware, sent in class, or both, with the latest time of each.

    Keys found on one side only stay: both sides are united and summed up instead of joined.
    """
    keys = ["lesson_plan_id", "quiz_id"]

    def side(rows: DataFrame, planned: bool, time: str) -> DataFrame:
        at = lambda chosen: F.when(F.lit(chosen), F.col(time))
        lesson: Column = F.col("lesson_plan_id").try_cast("bigint")
        return rows.select(
            lesson.alias("lesson_plan_id"), "quiz_id", F.lit(planned).alias("planned"), at(planned).alias("planned_at"), at(not planned).alias("sent_at")
        ).where("lesson_plan_id IS NOT NULL AND quiz_id <> ''")

    both = side(lesson_quiz_map_latest(spark, data_dir), True, "set_at").unionByName(
        side(lesson_quiz_latest_state(spark, data_dir), False, "date_time")
    )
    return both.groupBy(*keys).agg(
        F.bool_or("planned").alias("planned"),
        F.bool_or(~F.col("planned")).alias("sent"),
        F.max("planned_at").alias("planned_at"),
        F.max("sent_at").alias("sent_at"),
    )


def lesson_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everything the logs hold about known lessons: one row per log, with its kind, time, user and action."""

    def part(rows: DataFrame, event: Column, action: Column, user: str = "user_id") -> DataFrame:
        time = utc_millis(F.col("date_time"), comma_fraction=True)
        columns = [time.alias("happened_at"), event.alias("event"), F.col(user).alias("user_id"), action.alias("action")]
        return rows.where("lesson_plan_id <> 0").select(*LOG_KEY, "lesson_plan_id", *columns)

    quiz = F.when(F.col("command").contains(QUIZ_MARKER), F.lit(QUIZ_MARKER))
    return (
        part(classroom_rows(spark, data_dir), F.col("log_type"), F.col("action"))
        .unionByName(part(legacy_rows(spark, data_dir), F.col("log_type"), F.col("action")))
        .unionByName(part(learning_record_rows(spark, data_dir), F.lit("learning_record_index"), quiz))
        .unionByName(part(robot_pad_rows(spark, data_dir), F.lit("study_robot_pad"), F.col("connect_status")))
        .unionByName(part(video_bypass_rows(spark, data_dir), F.lit("study_video_bypass"), F.lit(None).cast("string"), "student_id"))
    )


def lesson_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """What happened in each lesson, in order: classroom events, commands, tablet and video logs.

    ``position`` numbers a lesson's logs from 1 by time; logs without a readable time come
    last. Lessons are numbered minute by minute, so that one with much of the logs is
    spread over many tasks.
    """
    minute = F.floor(F.unix_millis("happened_at") / 60_000)
    delivery = F.when(F.col("happened_at").isNull(), F.col("batch_seq"))
    events = checkpointed(lesson_events(spark, data_dir).select("*", minute.alias("minute"), delivery.alias("delivery")))
    numbered = running_totals(events, ["lesson_plan_id"], ["minute", "delivery"], ["happened_at", *LOG_KEY], {"position": F.lit(1)})
    return numbered.select(*LOG_KEY, "lesson_plan_id", "position", "happened_at", "event", "user_id", "action")
