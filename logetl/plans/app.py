"""Click-event, learn-action and homework jobs and reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logetl.operators import app
from logetl.operators.checked import accepted
from logetl.operators.sessions import user_sessions
from logetl.plans.common import store_logs
from logetl.sources.logs import LOG_KEY, dedupe_rows

DOC = ["timestamp", "dt"]


def user_action_rows(spark: SparkSession, data_dir: str, keep: Column | None = None) -> DataFrame:
    """Accepted click events with the document columns and log identity, each log once."""
    checked = app.check_user_action(store_logs(spark, data_dir, [app.USER_ACTION_STORE]))
    return dedupe_rows(accepted(checked, [*LOG_KEY, "arrival_time", *app.USER_ACTION_COLUMNS, *DOC]), keep=keep)


def learn_action_rows(spark: SparkSession, data_dir: str, keep: Column | None = None) -> DataFrame:
    """Accepted calls of the nine teacher functions, each log once."""
    checked = app.check_learn_action(store_logs(spark, data_dir, [app.LEARN_ACTION_STORE]))
    return dedupe_rows(accepted(checked, [*LOG_KEY, "arrival_time", *app.LEARN_ACTION_COLUMNS, *DOC]), keep=keep)


def homework_quiz_rows(spark: SparkSession, data_dir: str, keep: Column | None = None) -> DataFrame:
    """Accepted homework and quiz id lines, each log once."""
    checked = app.check_homework_quiz(store_logs(spark, data_dir, [app.HOMEWORK_STORE]))
    return dedupe_rows(accepted(checked, [*LOG_KEY, "arrival_time", *app.HOMEWORK_COLUMNS, *DOC]), keep=keep)


def user_action_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, distinct non-zero users and distinct actions per day."""
    rows = user_action_rows(spark, data_dir)
    return rows.groupBy("dt").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(F.when(F.col("user_id") != 0, F.col("user_id"))).alias("active_users"),
        F.count_distinct("action").alias("actions"),
    )


def user_action_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Visits of each known user, which end after ``gap_minutes`` without an event."""
    rows = user_action_rows(spark, data_dir).where("user_id <> 0 AND timestamp IS NOT NULL")
    return user_sessions(rows, gap_minutes)


def user_action_page_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks and distinct users per day and page-to-page transition."""
    rows = user_action_rows(spark, data_dir)
    return rows.groupBy("dt", "from_page_name", "to_page_name").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count_distinct(F.when(F.col("user_id") != 0, F.col("user_id"))).alias("users"),
    )


def learn_action_function_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls, distinct users and distinct lessons per day and teacher function."""
    rows = learn_action_rows(spark, data_dir)
    return rows.groupBy("dt", "funtion").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("lesson_id").alias("lessons"),
    )


def homework_quiz_per_lesson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct quizzes, papers and homework per lesson."""
    rows = homework_quiz_rows(spark, data_dir).where(F.col("lesson_plan_id") != "-1")
    return rows.groupBy("lesson_plan_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("quiz_id").alias("quizzes"),
        F.count_distinct("paper_id").alias("papers"),
        F.count_distinct(F.when(F.col("home_work_id") != "-1", F.col("home_work_id"))).alias("homeworks"),
        F.max("date_time").alias("last_seen"),
    )


# Reference SQL (DuckDB): calls per day and teacher function. Trimming removes every
# character up to U+0020; tab pairs collapse left to right before the tab split.
FUNCTION_DAILY_COUNTS_SQL = r"""
WITH once AS (SELECT * FROM log_groups QUALIFY row_number() OVER (PARTITION BY batch_seq, group_pos) = 1),
logs AS (SELECT unnest(logs) AS log FROM once WHERE logstore = 'learn-action'),
fields AS (
    SELECT list_filter(log.contents, lambda x: x.key = 'time' AND x.value IS NOT NULL)[-1].value AS time,
           list_filter(log.contents, lambda x: x.key = 'message' AND x.value IS NOT NULL)[-1].value AS m
    FROM logs
),
named AS (
    SELECT time, m,
           regexp_replace(substr(split_part(m, chr(9), 1), 2), '^[\x{00}-\x{20}]+|[\x{00}-\x{20}]+$', '', 'g') AS name,
           regexp_replace(substr(m, 2), '^[\x{00}-\x{20}]+|[\x{00}-\x{20}]+$', '', 'g') AS body
    FROM fields WHERE m IS NOT NULL AND m <> ''
),
tokens AS (
    SELECT replace(substr(time, 1, 10), '-', '') AS dt,
           string_split(rtrim(replace(body, chr(9) || chr(9), chr(9)), chr(9)), chr(9)) AS t
    FROM named
    WHERE name IN ('getQuizsByLessonPlan', 'getCacheHomeworkByLessonPlanId', 'saveTeacherCorrections',
                   'getAuditionLessonInfo', 'saveCourseWare', 'saveHomework', 'submitTeacherCorrection',
                   'submitAudtionLessonReport', 'saveAuditionLessonInfo')
      AND time IS NOT NULL AND time <> ''
)
SELECT dt, t[1] AS funtion, count(*) AS calls, count(DISTINCT t[2]) AS users, count(DISTINCT t[7]) AS lessons
FROM tokens WHERE len(t) >= 7 GROUP BY ALL
"""


# Reference SQL (DuckDB): distinct quizzes, papers and homework per lesson. The body is
# trimmed of characters up to U+0020, so it has no trailing tabs to drop before the split.
QUIZ_PER_LESSON_SQL = r"""
WITH once AS (SELECT * FROM log_groups QUALIFY row_number() OVER (PARTITION BY batch_seq, group_pos) = 1),
logs AS (SELECT unnest(logs) AS log FROM once WHERE logstore = 'homework'),
fields AS (
    SELECT list_filter(log.contents, lambda x: x.key = 'time' AND x.value IS NOT NULL)[-1].value AS time,
           list_filter(log.contents, lambda x: x.key = 'message' AND x.value IS NOT NULL)[-1].value AS m
    FROM logs
),
tokens AS (
    SELECT time,
           string_split(regexp_replace(substr(m, 2), '^[\x{00}-\x{20}]+|[\x{00}-\x{20}]+$', '', 'g'), chr(9)) AS t
    FROM fields WHERE m IS NOT NULL AND time IS NOT NULL AND time <> ''
),
rows AS (
    SELECT time, t[4] AS paper_id, t[6] AS quiz_id,
           CASE WHEN len(t) IN (8, 10) THEN t[8] ELSE '-1' END AS lesson_plan_id,
           CASE WHEN len(t) = 10 THEN t[10] ELSE '-1' END AS home_work_id
    FROM tokens WHERE len(t) >= 6
)
SELECT lesson_plan_id, count(*) AS events, count(DISTINCT quiz_id) AS quizzes, count(DISTINCT paper_id) AS papers,
       count(DISTINCT CASE WHEN home_work_id <> '-1' THEN home_work_id END) AS homeworks, max(time) AS last_seen
FROM rows WHERE lesson_plan_id <> '-1' GROUP BY lesson_plan_id
"""


# Reference SQL (DuckDB): page-to-page clicks per day from the click-event JSON. Ids
# accept numbers or quoted numbers truncated toward zero; other kinds reject the log.
PAGE_FLOW_SQL = r"""
WITH once AS (SELECT * FROM log_groups QUALIFY row_number() OVER (PARTITION BY batch_seq, group_pos) = 1),
logs AS (SELECT unnest(logs) AS log FROM once WHERE logstore = 'user-action'),
fields AS (
    SELECT list_filter(log.contents, lambda x: x.key = 'time' AND x.value IS NOT NULL)[-1].value AS time,
           list_filter(log.contents, lambda x: x.key = 'message' AND x.value IS NOT NULL)[-1].value AS m
    FROM logs
),
events AS (
    SELECT time, regexp_replace(substr(m, 2), '^[\x{00}-\x{20}]+|[\x{00}-\x{20}]+$', '', 'g') AS body
    FROM fields WHERE m IS NOT NULL AND time IS NOT NULL AND time <> ''
),
objects AS (
    SELECT time, body, json_extract(body, '$.userId') AS uid, json_extract(body, '$.clientTime') AS ct
    FROM events WHERE json_valid(body) AND json_type(body) = 'OBJECT'
),
texts AS (
    SELECT *,
        CASE WHEN json_type(uid) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(uid AS VARCHAR)
             WHEN json_type(uid) = 'VARCHAR' THEN json_extract_string(uid, '$') END AS uid_text,
        CASE WHEN json_type(ct) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(ct AS VARCHAR)
             WHEN json_type(ct) = 'VARCHAR' THEN json_extract_string(ct, '$') END AS ct_text
    FROM objects
),
numbers AS (
    SELECT *,
        CASE WHEN regexp_full_match(uid_text, '[+-]?[0-9]+') THEN TRY_CAST(uid_text AS BIGINT)
             WHEN regexp_full_match(uid_text, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
                 THEN TRY_CAST(trunc(TRY_CAST(uid_text AS DOUBLE)) AS BIGINT) END AS uid_value,
        CASE WHEN regexp_full_match(ct_text, '[+-]?[0-9]+') THEN TRY_CAST(ct_text AS BIGINT)
             WHEN regexp_full_match(ct_text, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
                 THEN TRY_CAST(trunc(TRY_CAST(ct_text AS DOUBLE)) AS BIGINT) END AS ct_value
    FROM texts
),
accepted AS (
    SELECT replace(substr(time, 1, 10), '-', '') AS dt,
           json_extract_string(body, '$.fromPageName') AS from_page_name,
           json_extract_string(body, '$.toPageName') AS to_page_name,
           CASE WHEN uid IS NULL OR json_type(uid) = 'NULL' THEN 0 ELSE uid_value END AS user_id
    FROM numbers
    WHERE (uid IS NULL OR json_type(uid) = 'NULL' OR uid_value BETWEEN -2147483648 AND 2147483647)
      AND (ct IS NULL OR json_type(ct) = 'NULL' OR ct_value IS NOT NULL)
)
SELECT dt, from_page_name, to_page_name, count(*) AS clicks,
       count(DISTINCT CASE WHEN user_id <> 0 THEN user_id END) AS users
FROM accepted GROUP BY ALL
"""
