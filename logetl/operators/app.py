"""Application logs of the study service: click events, teacher function calls, homework.

Application lines start with a dash; the payload ("body") is the message
without its first character, trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logetl.functions.json import Field, json_object, typed_struct
from logetl.functions.session import per_session
from logetl.functions.text import body_of, day_key, jvm_split, jvm_trim, utc_millis
from logetl.operators.checked import REASON, computed_once, first_failure
from logetl.operators.filters import function_name
from logetl.sources.logs import LOG_KEY, field

USER_ACTION_STORE = "user-action"
LEARN_ACTION_STORE = "learn-action"
HOMEWORK_STORE = "homework"

# Click-event members, in record order, with their column names.
USER_ACTION_FIELDS = [
    Field("from_page_url", "text", "fromPageUrl"),
    Field("from_page_name", "text", "fromPageName"),
    Field("open_uni_code", "text", "openUniCode"),
    Field("remark", "text"),
    Field("http_user_agent", "text", "httpUserAgent"),
    Field("user_id", "int", "userId"),
    Field("client_time", "long", "clientTime"),
    Field("to_page_name", "text", "toPageName"),
    Field("action_id", "text", "actionId"),
    Field("action", "text"),
    Field("server_time", "text", "serverTime"),
    Field("event", "text"),
    Field("to_page_url", "text", "toPageUrl"),
]
USER_ACTION_COLUMNS = ["date_time"] + [f.name for f in USER_ACTION_FIELDS]

# The nine teacher functions whose calls the learn-action dataset keeps:
# four open a task, five save one (names spelt as the service logs them).
LEARN_ACTION_FUNCTIONS = [
    "getQuizsByLessonPlan",
    "getCacheHomeworkByLessonPlanId",
    "saveTeacherCorrections",
    "getAuditionLessonInfo",
    "saveCourseWare",
    "saveHomework",
    "submitTeacherCorrection",
    "submitAudtionLessonReport",
    "saveAuditionLessonInfo",
]
LEARN_ACTION_COLUMNS = ["date_time", "funtion", "user_id", "user_type", "name", "lesson_id_name", "lesson_id"]

HOMEWORK_COLUMNS = ["date_time", "jpjy_type", "paper_id", "quiz_id", "lesson_plan_id", "home_work_id"]


def has_time() -> Column:
    """The log has a non-empty time field."""
    time = field("time")
    return time.isNotNull() & (time != "")


@per_session
def _user_action_columns() -> tuple[list, list, list]:
    parse = [json_object(body_of(field("message"))).alias("event")]
    typed = [typed_struct("event", USER_ACTION_FIELDS).alias("v")]
    columns = [F.col("v")[f.name].alias(f.name) for f in USER_ACTION_FIELDS]
    reason = first_failure(
        (~has_time(), "time"),
        (field("message").isNull(), "message"),
        (F.col("event").isNull(), "json"),
        (F.col("v")["_bad"], "type"),
    )
    date_time = field("time")
    final = [
        *LOG_KEY,
        "arrival_time",
        "log_time",
        date_time.alias("date_time"),
        *columns,
        utc_millis(date_time).alias("timestamp"),
        day_key(date_time).alias("dt"),
        reason.alias(REASON),
    ]
    return parse, typed, final


def check_user_action(logs: DataFrame) -> DataFrame:
    """Click events: the body is a JSON object; ids coerce to numbers."""
    parse, typed, final = _user_action_columns()
    logs = logs.where(F.col("logstore") == USER_ACTION_STORE)
    parsed = computed_once(logs, [*LOG_KEY, "arrival_time", "log_time", "contents"], parse)
    parsed = computed_once(parsed, [*LOG_KEY, "arrival_time", "log_time", "contents", "event"], typed)
    return parsed.select(*final)


def learn_action_tokens(message: Column) -> Column:
    """Body tokens of a function-call line: each tab pair becomes one tab
    (a single left-to-right pass), then the body is split on tab."""
    return jvm_split(F.replace(body_of(message), F.lit("\t\t"), F.lit("\t")), "\t")


def learn_action_candidates(logs: DataFrame) -> DataFrame:
    """Learn-action logs with a non-empty message and their function name."""
    message = field("message")
    logs = logs.where(F.col("logstore") == LEARN_ACTION_STORE)
    return logs.where(message.isNotNull() & (message != "")).withColumn(
        "function_name", function_name(message)
    )


@per_session
def _learn_action_columns(extra: tuple[str, ...]) -> tuple[list, list]:
    split = [learn_action_tokens(field("message")).alias("t")]
    t = F.col("t")
    reason = first_failure((F.size(t) < 7, "tokens"), (~has_time(), "time"))
    date_time = field("time")
    final = [
        *LOG_KEY,
        "arrival_time",
        "log_time",
        *extra,
        date_time.alias("date_time"),
        F.get(t, 0).alias("funtion"),
        F.get(t, 1).alias("user_id"),
        F.get(t, 2).alias("user_type"),
        F.get(t, 3).alias("name"),
        F.get(t, 5).alias("lesson_id_name"),
        F.get(t, 6).alias("lesson_id"),
        utc_millis(date_time).alias("timestamp"),
        day_key(date_time).alias("dt"),
        reason.alias(REASON),
    ]
    return split, final


def parse_learn_action(candidates: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Split kept function-call lines into their seven text columns."""
    extra = list(extra or [])
    split, final = _learn_action_columns(tuple(extra))
    tokens = computed_once(candidates, [*LOG_KEY, "arrival_time", "log_time", "contents", *extra], split)
    return tokens.select(*final)


def check_learn_action(logs: DataFrame, functions: list[str] | None = None) -> DataFrame:
    """Function-call lines of the allowed teacher functions, split into columns."""
    allowed = functions or LEARN_ACTION_FUNCTIONS
    candidates = learn_action_candidates(logs).where(F.col("function_name").isin(allowed))
    return parse_learn_action(candidates)


@per_session
def _homework_columns() -> tuple[list, list]:
    split = [jvm_split(body_of(field("message")), "\t").alias("t")]
    t = F.col("t")
    n = F.size(t)
    reason = first_failure(
        (field("message").isNull(), "message"),
        (~has_time(), "time"),
        (n < 6, "tokens"),
    )
    lesson = F.when((n == 10) | (n == 8), F.get(t, 7)).otherwise(F.lit("-1"))
    homework = F.when(n == 10, F.get(t, 9)).otherwise(F.lit("-1"))
    date_time = field("time")
    final = [
        *LOG_KEY,
        "arrival_time",
        "log_time",
        date_time.alias("date_time"),
        jvm_trim(F.get(t, 0)).alias("jpjy_type"),
        F.get(t, 3).alias("paper_id"),
        F.get(t, 5).alias("quiz_id"),
        lesson.alias("lesson_plan_id"),
        homework.alias("home_work_id"),
        utc_millis(date_time).alias("timestamp"),
        day_key(date_time).alias("dt"),
        reason.alias(REASON),
    ]
    return split, final


def check_homework_quiz(logs: DataFrame) -> DataFrame:
    """Homework and quiz id lines split on tab."""
    split, final = _homework_columns()
    logs = logs.where(F.col("logstore") == HOMEWORK_STORE)
    tokens = computed_once(logs, [*LOG_KEY, "arrival_time", "log_time", "contents"], split)
    return tokens.select(*final)
