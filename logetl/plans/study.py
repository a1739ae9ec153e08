"""Study-service jobs: the routed origin dataset and its four parsed datasets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logetl.functions.text import PLAIN_INT
from logetl.operators import study
from logetl.operators.checked import REASON, accepted
from logetl.plans.common import store_logs
from logetl.sources.logs import LOG_KEY, dedupe_rows

ACCESS_OUT = ["date_time", *study.ACCESS_COLUMNS]
ROBOT_PAD_OUT = ["date_time", *[f.name for f in study.ROBOT_PAD_FIELDS]]
LESSON_QUIZ_OUT = ["date_time", "lesson_plan_id", "quiz_id"]
VIDEO_BYPASS_OUT = ["date_time", "abtest_version", "student_id", "lesson_plan_id"]


def origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timed study logs with their route; copies of groups still present."""
    return study.study_origin(store_logs(spark, data_dir, [study.STORE]))


def _good(checked: DataFrame, columns: list[str], key: list[str] = LOG_KEY, keep: Column | None = None) -> DataFrame:
    good = checked.where(F.col(REASON).isNull())
    return dedupe_rows(good.select(*key, "arrival_time", *columns, "dt"), key, keep)


def study_origin_rows(spark: SparkSession, data_dir: str, keep: Column | None = None) -> DataFrame:
    """The origin dataset's rows: every timed study log with its route."""
    return dedupe_rows(origin(spark, data_dir), keep=keep).select(*study.ORIGIN_COLUMNS, "timestamp", "dt")


def study_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timed study logs per day and route."""
    rows = dedupe_rows(origin(spark, data_dir).select(*LOG_KEY, "route", "dt"))
    return rows.groupBy("dt", "route").agg(F.count(F.lit(1)).alias("logs"))


def access_rows(spark: SparkSession, data_dir: str, keep: Column | None = None) -> DataFrame:
    """Accepted access lines with their identity."""
    return _good(study.check_study_access(origin(spark, data_dir)), ACCESS_OUT, keep=keep)


def robot_pad_rows(spark: SparkSession, data_dir: str, keep: Column | None = None) -> DataFrame:
    """Accepted tablet connection events with their identity."""
    return _good(study.check_study_robot_pad(origin(spark, data_dir)), ROBOT_PAD_OUT, keep=keep)


def lesson_quiz_map_rows(spark: SparkSession, data_dir: str, keep: Column | None = None) -> DataFrame:
    """Accepted courseware quiz rows (one per quiz id) with their identity."""
    return _good(
        study.check_study_lesson_quiz_map(origin(spark, data_dir)),
        LESSON_QUIZ_OUT + ["log_time"],
        [*LOG_KEY, "elem_pos"],
        keep,
    )


def video_bypass_rows(spark: SparkSession, data_dir: str, keep: Column | None = None) -> DataFrame:
    """Accepted video-bypass exposures with their identity."""
    return _good(study.check_study_video_bypass(origin(spark, data_dir)), VIDEO_BYPASS_OUT, keep=keep)


def study_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Study-service access lines split into fourteen text fields."""
    return access_rows(spark, data_dir).select(*ACCESS_OUT, "dt")


def study_robot_pad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tablet connection events parsed from study logs."""
    return robot_pad_rows(spark, data_dir).select(*ROBOT_PAD_OUT, "dt")


def study_lesson_quiz_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lesson-to-quiz assignments from courseware settings, one row per quiz."""
    return lesson_quiz_map_rows(spark, data_dir).select(*LESSON_QUIZ_OUT, "dt")


def study_video_bypass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Video-bypass A/B test exposures parsed from study logs."""
    return video_bypass_rows(spark, data_dir).select(*VIDEO_BYPASS_OUT, "dt")


def study_access_uri_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, response bytes and slow requests per day, URI and status."""
    rows = access_rows(spark, data_dir)
    size = F.when(F.col("response_size").rlike(PLAIN_INT), F.col("response_size").try_cast("bigint"))
    took = F.when(F.col("take_time").rlike(PLAIN_INT), F.col("take_time").try_cast("bigint"))
    return rows.groupBy("dt", "uri", "http_status").agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum(F.coalesce(size, F.lit(0))), F.lit(0)).cast("bigint").alias("bytes"),
        F.count(F.when(took > 1000, True)).alias("slow"),
    )


def video_bypass_abtest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposures, distinct students and distinct lessons per day and test arm."""
    rows = video_bypass_rows(spark, data_dir)
    return rows.groupBy("dt", "abtest_version").agg(
        F.count(F.lit(1)).alias("exposures"),
        F.count_distinct(F.when(F.col("student_id") != 0, F.col("student_id"))).alias("students"),
        F.count_distinct(F.when(F.col("lesson_plan_id") != 0, F.col("lesson_plan_id"))).alias("lessons"),
    )


def robot_pad_connection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tablet events, distinct devices and distinct lessons per day, status and app."""
    rows = robot_pad_rows(spark, data_dir)
    return rows.groupBy("dt", "connect_status", "app_name").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("source_id").alias("devices"),
        F.count_distinct(F.when(F.col("lesson_plan_id") != 0, F.col("lesson_plan_id"))).alias("lessons"),
    )


def lesson_quiz_map_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lesson's quizzes from its most recent courseware setting.

    The quizzes of a setting are gathered as a set, which also removes copies, and
    ``max_by`` then takes each lesson's latest setting. Both are combined on the
    map side, so a hot lesson costs one row per task.
    """
    checked = study.check_study_lesson_quiz_map(origin(spark, data_dir))
    order = ["date_time", "arrival_time", *LOG_KEY]
    rows = accepted(checked, ["lesson_plan_id", "quiz_id", *order]).where(F.col("lesson_plan_id") != "")
    settings = rows.groupBy("lesson_plan_id", *order).agg(F.collect_set("quiz_id").alias("quizzes"))
    setting = F.struct("quizzes", F.col("date_time").alias("set_at"))
    latest = settings.groupBy("lesson_plan_id").agg(F.max_by(setting, F.struct(*order)).alias("latest"))
    return latest.select("lesson_plan_id", F.explode("latest.quizzes").alias("quiz_id"), "latest.set_at")


# Reference SQL (DuckDB): timed study logs per day and first matching marker.
ROUTE_COUNTS_SQL = """
WITH once AS (SELECT * FROM log_groups QUALIFY row_number() OVER (PARTITION BY batch_seq, group_pos) = 1),
logs AS (SELECT unnest(logs) AS log FROM once WHERE logstore = 'study-app'),
fields AS (
    SELECT list_filter(log.contents, lambda x: x.key = 'time' AND x.value IS NOT NULL)[-1].value AS time,
           coalesce(list_filter(log.contents, lambda x: x.key = 'message' AND x.value IS NOT NULL)[-1].value, '') AS m
    FROM logs
)
SELECT replace(substr(time, 1, 10), '-', '') AS dt,
       CASE WHEN contains(m, 'ACCESS') THEN 'access'
            WHEN contains(m, '[user-use-tablet]') THEN 'robot_pad'
            WHEN contains(m, '设置课件题目数量>>>>') THEN 'lesson_quiz'
            WHEN contains(m, '[user-use-videoBypass]') THEN 'video_bypass'
            ELSE 'others' END AS route,
       count(*) AS logs
FROM fields WHERE time IS NOT NULL AND time <> '' GROUP BY ALL
"""


# Reference SQL (DuckDB): access lines per day, URI and status. For a one-character
# delimiter, dropping trailing empty tokens equals trimming trailing tabs first.
ACCESS_URI_COUNTS_SQL = """
WITH once AS (SELECT * FROM log_groups QUALIFY row_number() OVER (PARTITION BY batch_seq, group_pos) = 1),
logs AS (SELECT unnest(logs) AS log FROM once WHERE logstore = 'study-app'),
fields AS (
    SELECT list_filter(log.contents, lambda x: x.key = 'time' AND x.value IS NOT NULL)[-1].value AS time,
           coalesce(list_filter(log.contents, lambda x: x.key = 'message' AND x.value IS NOT NULL)[-1].value, '') AS m
    FROM logs
),
tokens AS (
    SELECT replace(substr(time, 1, 10), '-', '') AS dt, string_split(rtrim(m, chr(9)), chr(9)) AS t
    FROM fields WHERE time IS NOT NULL AND time <> '' AND contains(m, 'ACCESS')
),
access AS (SELECT dt, t[6] AS uri, t[2] AS http_status, t[12] AS size, t[13] AS took FROM tokens WHERE len(t) >= 14)
SELECT dt, uri, http_status, count(*) AS requests,
       CAST(coalesce(sum(CASE WHEN regexp_full_match(size, '[+-]?[0-9]+') THEN coalesce(TRY_CAST(size AS BIGINT), 0)
                              ELSE 0 END), 0) AS BIGINT) AS bytes,
       count(*) FILTER (WHERE regexp_full_match(took, '[+-]?[0-9]+') AND TRY_CAST(took AS BIGINT) > 1000) AS slow
FROM access GROUP BY ALL
"""


def _bypass_member_sql(key: str) -> str:
    """DuckDB: the member ``key`` if present (even when null), else ``key:``."""
    plain, colon = f"json_extract(e, '$.\"{key}\"')", f"json_extract(e, '$.\"{key}:\"')"
    return f"CASE WHEN {plain} IS NOT NULL THEN {plain} ELSE {colon} END"


def _bypass_int_sql(member: str) -> str:
    """DuckDB: (text of a numeric or string member, NULL for JSON null or absent)."""
    return (
        f"CASE WHEN json_type({member}) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST({member} AS VARCHAR) "
        f"WHEN json_type({member}) = 'VARCHAR' THEN json_extract_string({member}, '$') END"
    )


_BYPASS_MEMBERS = {"abtest_version": "abtestVersion", "student_id": "student_id", "lesson_plan_id": "lesson_plan_id"}

# Reference SQL (DuckDB) pieces: accepted video-bypass rows as ``bypass_rows``.
BYPASS_ROWS_SQL = r"""
WITH once AS (SELECT * FROM log_groups QUALIFY row_number() OVER (PARTITION BY batch_seq, group_pos) = 1),
logs AS (SELECT unnest(logs) AS log FROM once WHERE logstore = 'study-app'),
fields AS (
    SELECT list_filter(log.contents, lambda x: x.key = 'time' AND x.value IS NOT NULL)[-1].value AS time,
           coalesce(list_filter(log.contents, lambda x: x.key = 'message' AND x.value IS NOT NULL)[-1].value, '') AS m
    FROM logs
),
routed AS (
    SELECT time, regexp_replace(string_split(rtrim(m, chr(9)), chr(9))[2],
                                '^[\x{00}-\x{20}]+|[\x{00}-\x{20}]+$', '', 'g') AS e
    FROM fields
    WHERE time IS NOT NULL AND time <> '' AND NOT contains(m, 'ACCESS') AND NOT contains(m, '[user-use-tablet]')
      AND NOT contains(m, '设置课件题目数量>>>>') AND contains(m, '[user-use-videoBypass]')
),
members AS (
    SELECT time, """ + ", ".join(f"{_bypass_member_sql(k)} AS {c}_j" for c, k in _BYPASS_MEMBERS.items()) + r"""
    FROM routed WHERE json_valid(e) AND json_type(e) = 'OBJECT'
),
texts AS (
    SELECT *, """ + ", ".join(f"{_bypass_int_sql(c + '_j')} AS {c}_t" for c in _BYPASS_MEMBERS) + r"""
    FROM members
),
values AS (
    SELECT replace(substr(time, 1, 10), '-', '') AS dt, """ + ", ".join(
    f"CASE WHEN {c}_j IS NULL OR json_type({c}_j) = 'NULL' THEN 0 "
    f"WHEN regexp_full_match({c}_t, '[+-]?[0-9]+') THEN TRY_CAST({c}_t AS BIGINT) "
    f"WHEN regexp_full_match({c}_t, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') "
    f"THEN TRY_CAST(trunc(TRY_CAST({c}_t AS DOUBLE)) AS BIGINT) END AS {c}"
    for c in _BYPASS_MEMBERS
) + r"""
    FROM texts
),
bypass_rows AS (
    SELECT * FROM values
    WHERE """ + " AND ".join(f"{c} BETWEEN -2147483648 AND 2147483647" for c in _BYPASS_MEMBERS) + r"""
)
"""

# Reference SQL (DuckDB): exposures, students and lessons per day and test arm.
ABTEST_COUNTS_SQL = BYPASS_ROWS_SQL + """
SELECT dt, CAST(abtest_version AS INTEGER) AS abtest_version, count(*) AS exposures,
       count(DISTINCT CASE WHEN student_id <> 0 THEN student_id END) AS students,
       count(DISTINCT CASE WHEN lesson_plan_id <> 0 THEN lesson_plan_id END) AS lessons
FROM bypass_rows GROUP BY ALL
"""



_PAD_IDS = {"lesson_plan_id": "lessonPlanId", "user_id": "userId", "user_type": "userType"}


def _pad_int_sql(column: str, key: str) -> str:
    member = f"json_extract(e, '$.\"{key}\"')"
    text = _bypass_int_sql(member)
    return (
        f"CASE WHEN {member} IS NULL OR json_type({member}) = 'NULL' THEN 0 "
        f"WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS BIGINT) "
        f"WHEN regexp_full_match({text}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST(trunc(TRY_CAST({text} AS DOUBLE)) AS BIGINT) END AS {column}"
    )


# Reference SQL (DuckDB): tablet connection events, devices and lessons per day,
# connection status and app.
CONNECTION_COUNTS_SQL = r"""
WITH once AS (SELECT * FROM log_groups QUALIFY row_number() OVER (PARTITION BY batch_seq, group_pos) = 1),
logs AS (SELECT unnest(logs) AS log FROM once WHERE logstore = 'study-app'),
fields AS (
    SELECT list_filter(log.contents, lambda x: x.key = 'time' AND x.value IS NOT NULL)[-1].value AS time,
           coalesce(list_filter(log.contents, lambda x: x.key = 'message' AND x.value IS NOT NULL)[-1].value, '') AS m
    FROM logs
),
routed AS (
    SELECT time, regexp_replace(string_split(rtrim(m, chr(9)), chr(9))[2],
                                '^[\x{00}-\x{20}]+|[\x{00}-\x{20}]+$', '', 'g') AS e
    FROM fields
    WHERE time IS NOT NULL AND time <> '' AND NOT contains(m, 'ACCESS') AND contains(m, '[user-use-tablet]')
),
events AS (
    SELECT replace(substr(time, 1, 10), '-', '') AS dt,
           json_extract_string(e, '$.connectStatus') AS connect_status,
           json_extract_string(e, '$.appName') AS app_name,
           json_extract_string(e, '$.sourceId') AS source_id,
           """ + ", ".join(_pad_int_sql(c, k) for c, k in _PAD_IDS.items()) + r"""
    FROM routed WHERE json_valid(e) AND json_type(e) = 'OBJECT'
)
SELECT dt, connect_status, app_name, count(*) AS events, count(DISTINCT source_id) AS devices,
       count(DISTINCT CASE WHEN lesson_plan_id <> 0 THEN lesson_plan_id END) AS lessons
FROM events
WHERE """ + " AND ".join(f"{c} BETWEEN -2147483648 AND 2147483647" for c in _PAD_IDS) + r"""
GROUP BY ALL
"""
