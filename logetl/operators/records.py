"""Classroom command records and the quiz commands among them.

A record line is ``- LESSON_USER_TYPE {command JSON}``, with a blank or a tab
before the brace. Quiz commands (``toQuiz``) also feed a keyed table of
lesson quizzes, maintained by upsert.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logetl.functions.json import coerce, json_object, written_text
from logetl.functions.session import per_session
from logetl.functions.text import body_of, day_key, first_chars, jvm_split, jvm_trim, plain_int, utc_millis
from logetl.operators.checked import MESSAGE, REASON, computed_once, first_failure, kept_message
from logetl.operators.filters import level_is
from logetl.sources.logs import LOG_KEY, field

STORE = "lesson-record"

# Where a record's prefix ends and its JSON command begins.
COMMAND_SPLIT = r"[\t ]\{"
QUIZ_MARKER = "toQuiz"

RECORD_COLUMNS = ["date_time", "lesson_plan_id", "user_id", "user_type", "index", "command"]
QUIZ_COLUMNS = ["date_time", "lesson_plan_id", "direct", "quiz_id"]


def record_pieces(message: Column) -> Column:
    """Body pieces of a record line, split where a blank or tab precedes ``{``."""
    return jvm_split(body_of(message), COMMAND_SPLIT)


def command_text(pieces: Column) -> Column:
    """The command JSON text: ``{`` plus the second piece, trimmed."""
    return F.concat(F.lit("{"), jvm_trim(F.get(pieces, 1)))


@per_session
def _record_columns() -> tuple[list, list, list]:
    split = [record_pieces(field("message")).alias("p")]
    p = F.col("p")
    ids = jvm_split(jvm_trim(F.get(p, 0)), "_")
    parse = [
        command_text(p).alias("command"),
        json_object(command_text(p)).alias("cmd"),
        plain_int(F.get(ids, 0)).alias("lesson_plan_id"),
        plain_int(F.get(ids, 1)).alias("user_id"),
        plain_int(F.get(ids, 2)).alias("user_type"),
    ]
    index, index_bad = coerce(F.col("cmd")["i"], "int")
    date_time = first_chars(field("time"), 23)
    message = field("message")
    reason = first_failure(
        (message.isNull() | (message == ""), "message"),
        (~body_of(message).rlike(COMMAND_SPLIT), "split"),
        (date_time.isNull(), "time"),
        (
            F.col("lesson_plan_id").isNull() | F.col("user_id").isNull() | F.col("user_type").isNull(),
            "user",
        ),
        (F.col("cmd").isNull(), "command"),
        (index_bad, "index"),
    )
    final = [
        *LOG_KEY,
        "arrival_time",
        "log_time",
        "source",
        date_time.alias("date_time"),
        "lesson_plan_id",
        "user_id",
        "user_type",
        index.alias("index"),
        "command",
        "cmd",
        utc_millis(date_time).alias("timestamp"),
        day_key(date_time).alias("dt"),
        kept_message(),
        reason.alias(REASON),
    ]
    return split, parse, final


def check_learning_record(logs: DataFrame) -> DataFrame:
    """INFO record lines with their ids, command and command index.

    The parsed command map is kept in ``cmd`` for the quiz extraction.
    """
    split, parse, final = _record_columns()
    logs = logs.where((F.col("logstore") == STORE) & level_is("INFO"))
    pieces = computed_once(logs, [*LOG_KEY, "arrival_time", "log_time", "source", "contents"], split)
    parsed = computed_once(pieces, [*LOG_KEY, "arrival_time", "log_time", "source", "contents", "p"], parse)
    return parsed.select(*final)


def quiz_values(cmd: Column, command: Column) -> tuple[Column, Column, Column]:
    """(direct, quiz_id, direct is bad) of a parsed quiz command and its text."""
    direct, bad = coerce(cmd["direct"], "int")
    return direct, written_text(cmd["quizId"], "quizId", command), bad


@per_session
def _quiz_columns() -> list:
    direct, quiz_id, bad = quiz_values(F.col("cmd"), F.col("command"))
    return [
        *LOG_KEY,
        "arrival_time",
        "log_time",
        "date_time",
        "lesson_plan_id",
        direct.alias("direct"),
        quiz_id.alias("quiz_id"),
        MESSAGE,
        F.when(bad, F.lit("direct")).alias(REASON),
    ]


def check_lesson_quiz(records: DataFrame) -> DataFrame:
    """Quiz commands among accepted learning records."""
    quiz = records.where(F.col(REASON).isNull() & F.col("command").contains(QUIZ_MARKER))
    return quiz.select(*_quiz_columns())


@per_session
def _host_quiz_columns() -> tuple[list, list, list]:
    split = [record_pieces(field("message")).alias("p")]
    p = F.col("p")
    parse = [json_object(command_text(p)).alias("cmd")]
    lesson = plain_int(jvm_trim(F.substring_index(F.get(p, 0), "_", 1)))
    direct, quiz_id, bad = quiz_values(F.col("cmd"), command_text(p))
    date_time = first_chars(field("time"), 23)
    reason = first_failure(
        (F.size(p) < 2, "pieces"),
        (lesson.isNull(), "ids"),
        (F.col("cmd").isNull(), "json"),
        (bad, "direct"),
        (date_time.isNull(), "time"),
    )
    final = [
        *LOG_KEY,
        "arrival_time",
        "log_time",
        date_time.alias("date_time"),
        lesson.alias("lesson_plan_id"),
        direct.alias("direct"),
        quiz_id.alias("quiz_id"),
        reason.alias(REASON),
    ]
    return split, parse, final


def check_lesson_quiz_by_host(logs: DataFrame, host: str) -> DataFrame:
    """Quiz commands sent by one host, read straight from the logs.

    Only the lesson id before the first ``_`` must be an integer and the
    command index is not read, so some records the full parser rejects pass.
    """
    split, parse, final = _host_quiz_columns()
    logs = logs.where(
        (F.col("logstore") == STORE)
        & (F.col("source") == F.lit(host))
        & level_is("INFO")
        & F.coalesce(field("message").contains(QUIZ_MARKER), F.lit(False))
    )
    pieces = computed_once(logs, [*LOG_KEY, "arrival_time", "log_time", "contents"], split)
    parsed = computed_once(pieces, [*LOG_KEY, "arrival_time", "log_time", "contents", "p"], parse)
    return parsed.select(*final)
