"""Classroom jobs and reports over the JSON and legacy event formats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logetl.functions.text import day_key
from logetl.operators import classroom
from logetl.operators.checked import REASON
from logetl.plans.common import store_logs
from logetl.sources.logs import LOG_KEY, dedupe_rows


def _classroom_checked(spark: SparkSession, data_dir: str) -> DataFrame:
    return classroom.check_classroom(store_logs(spark, data_dir, [classroom.STORE]))


def classroom_rows(spark: SparkSession, data_dir: str, extra: list[str] | None = None, keep: Column | None = None) -> DataFrame:
    """Accepted room and RTC events with document columns and log identity."""
    good = _classroom_checked(spark, data_dir).where(F.col(REASON).isNull())
    return dedupe_rows(
        good.select(*LOG_KEY, "arrival_time", *classroom.CLASSROOM_COLUMNS, "timestamp", "dt", *(extra or [])), keep=keep
    )


def classroom_index_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The classroom dataset's JSON event rows (batch form of the streaming job)."""
    return classroom_rows(spark, data_dir).select(*classroom.CLASSROOM_COLUMNS, "timestamp", "dt")


def classroom_room_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Room events (enter, leave and similar) from classroom JSON lines."""
    rows = classroom_rows(spark, data_dir, keep=F.col("log_type") == "roomevent")
    return rows.select(*classroom.CLASSROOM_COLUMNS)


def classroom_rtc_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Real-time audio and video channel events from classroom JSON lines."""
    rows = classroom_rows(spark, data_dir, keep=F.col("log_type") == "rtcevent")
    return rows.select(*classroom.CLASSROOM_COLUMNS)


def legacy_rows(spark: SparkSession, data_dir: str, keep: Column | None = None) -> DataFrame:
    """Accepted legacy events of all four formats, with ``dt`` and log identity."""
    checked = classroom.check_classroom_legacy(store_logs(spark, data_dir, [classroom.LEGACY_STORE]))
    good = checked.where(F.col(REASON).isNull())
    return dedupe_rows(good.select(*LOG_KEY, "arrival_time", *classroom.LEGACY_COLUMNS, "dt"), keep=keep)


def classroom_legacy_index_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy classroom events of all four formats with their day (batch form)."""
    return legacy_rows(spark, data_dir).select(*classroom.LEGACY_COLUMNS, "dt")


def _legacy_kind(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    rows = legacy_rows(spark, data_dir, F.col("log_type") == kind)
    return rows.select(*classroom.LEGACY_COLUMNS)


def legacy_rtc_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy space-separated RTC events."""
    return _legacy_kind(spark, data_dir, "rtcevent")


def legacy_room_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy room events with client agent and device."""
    return _legacy_kind(spark, data_dir, "roomevent")


def legacy_rtc_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy tab-separated RTC device lists (voice and video settings)."""
    return _legacy_kind(spark, data_dir, "rtclist")


def legacy_on_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy connection-close events."""
    return _legacy_kind(spark, data_dir, "onclose")


def classroom_lesson_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, room and RTC events and distinct participants per lesson and day."""
    columns = ["lesson_plan_id", "log_type", "user_id", "user_type", "date_time"]
    both = classroom_rows(spark, data_dir).select(*columns).unionByName(
        legacy_rows(spark, data_dir).select(*columns)
    )
    return both.groupBy("lesson_plan_id", day_key(F.col("date_time")).alias("dt")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("log_type") == "roomevent", True)).alias("room_events"),
        F.count(F.when(F.col("log_type") == "rtcevent", True)).alias("rtc_events"),
        F.count_distinct(
            F.when(F.col("user_id") != 0, F.struct("user_id", "user_type"))
        ).alias("participants"),
    )


def classroom_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose client day differs from the server log day, per pair of days."""
    rows = classroom_rows(spark, data_dir, extra=["log_time_text"])
    days = rows.select("dt", day_key(F.col("log_time_text")).alias("log_dt"))
    return days.where(F.col("dt") != F.col("log_dt")).groupBy("dt", "log_dt").agg(
        F.count(F.lit(1)).alias("events")
    )
