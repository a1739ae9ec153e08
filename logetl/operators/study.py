"""Study-service logs: one origin dataset routed by marker into four parsed datasets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logetl.functions.json import Field, coerce, json_object, typed_struct
from logetl.functions.session import per_session
from logetl.functions.text import day_key, jvm_split, jvm_trim, utc_millis
from logetl.operators.checked import MESSAGE, REASON, computed_once, first_failure
from logetl.operators.routing import route_by_marker
from logetl.sources.logs import LOG_KEY, field

STORE = "study-app"

LESSON_QUIZ_MARKER = "设置课件题目数量>>>>"

# Route of a study line: the first marker it contains, tested in this order.
STUDY_ROUTES = [
    ("ACCESS", "access"),
    ("[user-use-tablet]", "robot_pad"),
    (LESSON_QUIZ_MARKER, "lesson_quiz"),
    ("[user-use-videoBypass]", "video_bypass"),
]

# Fields of an access line after its marker token, in order.
ACCESS_COLUMNS = [
    "http_status",
    "ip",
    "action",
    "method",
    "uri",
    "params",
    "referer",
    "ua",
    "uuid",
    "headers",
    "response_size",
    "take_time",
    "session_device",
]

# Tablet connection event members, in record order.
ROBOT_PAD_FIELDS = [
    Field("lesson_plan_id", "int", "lessonPlanId"),
    Field("user_id", "int", "userId"),
    Field("user_type", "int", "userType"),
    Field("device_version", "text", "deviceVersion"),
    Field("device_mode_no", "text", "deviceModeNo"),
    Field("order_version", "text", "orderVersion"),
    Field("device_sdk_version", "text", "deviceSdkVersion"),
    Field("source_id", "text", "sourceId"),
    Field("source", "text"),
    Field("connect_status", "text", "connectStatus"),
    Field("app_name", "text", "appName"),
]

# Courseware setting text after the marker: lesson id, then the quiz id list.
LESSON_QUIZ_PATTERN = r"\ALessonPlanId([0-9]+)quizIdslessonPlanQuizIds(.*)\z"

# Video-bypass members; each may also be written with a trailing colon.
VIDEO_BYPASS_KEYS = [
    ("abtest_version", "abtestVersion"),
    ("student_id", "student_id"),
    ("lesson_plan_id", "lesson_plan_id"),
]

ORIGIN_COLUMNS = ["date_time", "logmessage", "route"]


@per_session
def _origin_columns() -> list:
    time = field("time")
    message = F.coalesce(field("message"), F.lit(""))
    return [
        *LOG_KEY,
        "arrival_time",
        "log_time",
        time.alias("date_time"),
        message.alias("logmessage"),
        route_by_marker(message, STUDY_ROUTES).alias("route"),
        utc_millis(time, comma_fraction=True).alias("timestamp"),
        day_key(time).alias("dt"),
    ]


def study_origin(logs: DataFrame) -> DataFrame:
    """Every study log with a non-empty time, its message and its route."""
    time = field("time")
    timed = logs.where((F.col("logstore") == STORE) & time.isNotNull() & (time != ""))
    return timed.select(*_origin_columns())


def _routed(origin: DataFrame, route: str) -> DataFrame:
    return origin.where(F.col("route") == route)


ROUTED_KEEP = [*LOG_KEY, "arrival_time", "log_time", "date_time", "dt", "logmessage"]


@per_session
def _access_columns() -> tuple[list, list]:
    split = [jvm_split(F.col("logmessage"), "\t").alias("t")]
    t = F.col("t")
    columns = [F.get(t, i + 1).alias(name) for i, name in enumerate(ACCESS_COLUMNS)]
    final = [
        *LOG_KEY,
        "arrival_time",
        "log_time",
        "date_time",
        *columns,
        "dt",
        F.col("logmessage").alias(MESSAGE),
        first_failure((F.size(t) < 14, "tokens")).alias(REASON),
    ]
    return split, final


def check_study_access(origin: DataFrame) -> DataFrame:
    """Access lines: fourteen tab-separated fields after the marker token."""
    split, final = _access_columns()
    return computed_once(_routed(origin, "access"), ROUTED_KEEP, split).select(*final)


@per_session
def _second_token_columns() -> list:
    return [json_object(jvm_trim(F.get(jvm_split(F.col("logmessage"), "\t"), 1))).alias("e")]


def _second_token_object(origin: DataFrame, route: str) -> DataFrame:
    return computed_once(_routed(origin, route), ROUTED_KEEP, _second_token_columns())


@per_session
def _robot_pad_columns() -> tuple[list, list]:
    typed = [typed_struct("e", ROBOT_PAD_FIELDS).alias("v")]
    columns = [F.col("v")[f.name].alias(f.name) for f in ROBOT_PAD_FIELDS]
    reason = first_failure((F.col("e").isNull(), "json"), (F.col("v")["_bad"], "type"))
    final = [*LOG_KEY, "arrival_time", "log_time", "date_time", *columns, "dt", F.col("logmessage").alias(MESSAGE), reason.alias(REASON)]
    return typed, final


def check_study_robot_pad(origin: DataFrame) -> DataFrame:
    """Tablet connection events: token 1 is a JSON object."""
    typed, final = _robot_pad_columns()
    parsed = computed_once(_second_token_object(origin, "robot_pad"), [*ROUTED_KEEP, "e"], typed)
    return parsed.select(*final)


@per_session
def _lesson_quiz_columns() -> tuple[list, list, list]:
    split = [F.get(F.split(F.col("logmessage"), LESSON_QUIZ_MARKER, -1), 1).alias("after")]
    text = F.col("after")
    matched = F.coalesce(text.rlike(LESSON_QUIZ_PATTERN), F.lit(False))
    lesson = F.when(matched, F.regexp_extract(text, LESSON_QUIZ_PATTERN, 1)).otherwise(F.lit(""))
    quiz_list = F.when(matched, F.regexp_extract(text, LESSON_QUIZ_PATTERN, 2)).otherwise(F.lit(""))
    extract = ["*", lesson.alias("lesson_plan_id"), quiz_list.alias("quiz_list")]
    listed = F.col("quiz_list")
    inner = F.when(F.length(listed) >= 2, F.substr(listed, F.lit(2), F.length(listed) - 2)).otherwise(F.lit(""))
    pieces = jvm_split(inner, r",\s*")
    ids = F.when(F.size(pieces) == 0, F.array(F.lit(""))).otherwise(pieces)
    reason = first_failure((text.isNull() | (text == ""), "empty"))
    final = [
        *LOG_KEY,
        "arrival_time",
        "log_time",
        "date_time",
        "lesson_plan_id",
        "dt",
        F.col("logmessage").alias(MESSAGE),
        reason.alias(REASON),
        F.posexplode(ids).alias("elem_pos", "quiz_id"),
    ]
    return split, extract, final


def check_study_lesson_quiz_map(origin: DataFrame) -> DataFrame:
    """Lesson-to-quiz settings: one row per quiz id (with ``elem_pos``)."""
    split, extract, final = _lesson_quiz_columns()
    staged = computed_once(_routed(origin, "lesson_quiz"), ROUTED_KEEP, split)
    return staged.select(*extract).select(*final)


def _present_or_colon(obj: Column, key: str) -> Column:
    """The member ``key`` if present (even when null), else ``key:``."""
    colon = key + ":"
    return F.when(F.map_contains_key(obj, key), obj[key]).when(F.map_contains_key(obj, colon), obj[colon])


@per_session
def _video_bypass_columns() -> list:
    e = F.col("e")
    columns = []
    bad = F.lit(False)
    for name, key in VIDEO_BYPASS_KEYS:
        value, is_bad = coerce(_present_or_colon(e, key), "int")
        columns.append(value.alias(name))
        bad = bad | is_bad
    reason = first_failure((e.isNull(), "json"), (bad, "type"))
    return [*LOG_KEY, "arrival_time", "log_time", "date_time", *columns, "dt", F.col("logmessage").alias(MESSAGE), reason.alias(REASON)]


def check_study_video_bypass(origin: DataFrame) -> DataFrame:
    """Video-bypass exposures: token 1 is a JSON object with three ids."""
    return _second_token_object(origin, "video_bypass").select(*_video_bypass_columns())
