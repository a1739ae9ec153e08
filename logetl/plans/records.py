"""Learning-record jobs: command records, quiz commands and the keyed quiz table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logetl.operators import records
from logetl.operators.checked import accepted
from logetl.plans.common import store_logs
from logetl.sources.keyed import merge_latest
from logetl.sources.logs import LOG_KEY, dedupe_rows, read_table

QUIZ_STATE = "lesson_quiz_state"
QUIZ_KEY = ["lesson_plan_id", "quiz_id"]
ARRIVAL_ORDER = ["arrival_time", *LOG_KEY]

# The sending host of the single-host quiz job.
QUIZ_HOST = "10.40.2.17"


def learning_record_rows(spark: SparkSession, data_dir: str, keep: Column | None = None) -> DataFrame:
    """Accepted classroom command records with their identity, each log once."""
    checked = records.check_learning_record(store_logs(spark, data_dir, [records.STORE]))
    return dedupe_rows(
        accepted(checked, [*LOG_KEY, "arrival_time", *records.RECORD_COLUMNS, "timestamp", "dt"]), keep=keep
    )


def lesson_quiz_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quiz commands of accepted learning records, with their arrival order."""
    checked = records.check_learning_record(store_logs(spark, data_dir, [records.STORE]))
    quiz = records.check_lesson_quiz(checked)
    return dedupe_rows(accepted(quiz, [*ARRIVAL_ORDER, *records.QUIZ_COLUMNS]))


def lesson_quiz_from_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quiz commands of the learning records: lesson, direction and quiz id."""
    return lesson_quiz_rows(spark, data_dir).select(*records.QUIZ_COLUMNS)


def quiz_state_rows(updates: DataFrame) -> DataFrame:
    """Quiz rows in the keyed table's types, keeping their arrival order."""
    return updates.select(
        *ARRIVAL_ORDER,
        "date_time",
        F.col("lesson_plan_id").cast("bigint").alias("lesson_plan_id"),
        "direct",
        "quiz_id",
    )


def lesson_quiz_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed quiz table after upserting the learning-record quiz rows."""
    prior = read_table(spark, data_dir, QUIZ_STATE)
    updates = quiz_state_rows(lesson_quiz_rows(spark, data_dir))
    return merge_latest(prior, updates, QUIZ_KEY, ARRIVAL_ORDER).select(*records.QUIZ_COLUMNS)


def host_quiz_rows(spark: SparkSession, data_dir: str, host: str = QUIZ_HOST) -> DataFrame:
    """Quiz commands sent by one host, with their arrival order."""
    checked = records.check_lesson_quiz_by_host(store_logs(spark, data_dir, [records.STORE]), host)
    return dedupe_rows(accepted(checked, [*ARRIVAL_ORDER, *records.QUIZ_COLUMNS]))


def lesson_quiz_host_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed quiz table after upserting one host's quiz commands."""
    prior = read_table(spark, data_dir, QUIZ_STATE)
    updates = quiz_state_rows(host_quiz_rows(spark, data_dir))
    return merge_latest(prior, updates, QUIZ_KEY, ARRIVAL_ORDER).select(*records.QUIZ_COLUMNS)


def learning_record_lesson_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, distinct users, quiz commands and highest index per lesson and day."""
    rows = learning_record_rows(spark, data_dir)
    return rows.groupBy("lesson_plan_id", "dt").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("user_id", "user_type").alias("users"),
        F.count(F.when(F.col("command").contains(records.QUIZ_MARKER), True)).alias("quiz_commands"),
        F.max("index").alias("max_index"),
    )


# Reference SQL (DuckDB): records, users, quiz commands and highest index per lesson
# and day, restating the record rules (split before a brace, strict ids, JSON command,
# lenient integer index, 23-character time) from the raw log groups.
LESSON_ACTIVITY_SQL = r"""
WITH once AS (SELECT * FROM log_groups QUALIFY row_number() OVER (PARTITION BY batch_seq, group_pos) = 1),
logs AS (SELECT unnest(logs) AS log FROM once WHERE logstore = 'lesson-record'),
fields AS (
    SELECT list_filter(log.contents, lambda x: x.key = 'time' AND x.value IS NOT NULL)[-1].value AS time,
           list_filter(log.contents, lambda x: x.key = 'level' AND x.value IS NOT NULL)[-1].value AS level,
           list_filter(log.contents, lambda x: x.key = 'message' AND x.value IS NOT NULL)[-1].value AS m
    FROM logs
),
split AS (
    SELECT time, regexp_split_to_array(
               regexp_replace(substr(m, 2), '^[\x{00}-\x{20}]+|[\x{00}-\x{20}]+$', '', 'g'), '[\t ][{]') AS p
    FROM fields WHERE level = 'INFO' AND m IS NOT NULL
),
pieces AS (
    SELECT time, p,
           len(p) + 1 - coalesce(nullif(list_position(list_reverse(list_transform(p, lambda x: x <> '')), true), 0),
                                 len(p) + 1) AS kept
    FROM split
),
parts AS (
    SELECT time,
           string_split(regexp_replace(p[1], '^[\x{00}-\x{20}]+|[\x{00}-\x{20}]+$', '', 'g'), '_') AS ids,
           '{' || regexp_replace(p[2], '^[\x{00}-\x{20}]+|[\x{00}-\x{20}]+$', '', 'g') AS command
    FROM pieces WHERE kept >= 2
),
typed AS (
    SELECT time, command,
           CASE WHEN regexp_full_match(ids[1], '[+-]?[0-9]+') THEN TRY_CAST(ids[1] AS INTEGER) END AS lesson_plan_id,
           CASE WHEN regexp_full_match(ids[2], '[+-]?[0-9]+') THEN TRY_CAST(ids[2] AS INTEGER) END AS user_id,
           CASE WHEN regexp_full_match(ids[3], '[+-]?[0-9]+') THEN TRY_CAST(ids[3] AS INTEGER) END AS user_type,
           json_extract(command, '$.i') AS i
    FROM parts WHERE json_valid(command) AND json_type(command) = 'OBJECT'
),
indexed AS (
    SELECT *,
        CASE WHEN i IS NULL OR json_type(i) = 'NULL' THEN 0
             ELSE (
                 SELECT CASE WHEN regexp_full_match(v, '[+-]?[0-9]+') THEN TRY_CAST(v AS BIGINT)
                             WHEN regexp_full_match(v, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
                                 THEN TRY_CAST(trunc(TRY_CAST(v AS DOUBLE)) AS BIGINT) END
                 FROM (SELECT CASE WHEN json_type(i) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(i AS VARCHAR)
                                   WHEN json_type(i) = 'VARCHAR' THEN json_extract_string(i, '$') END AS v)
             ) END AS idx
    FROM typed
),
accepted AS (
    SELECT lesson_plan_id, user_id, user_type, command, CAST(idx AS INTEGER) AS idx,
           replace(substr(time, 1, 10), '-', '') AS dt
    FROM indexed
    WHERE lesson_plan_id IS NOT NULL AND user_id IS NOT NULL AND user_type IS NOT NULL
      AND idx BETWEEN -2147483648 AND 2147483647 AND length(time) >= 23
)
SELECT lesson_plan_id, dt, count(*) AS records, count(DISTINCT (user_id, user_type)) AS users,
       count(*) FILTER (WHERE contains(command, 'toQuiz')) AS quiz_commands, max(idx) AS max_index
FROM accepted GROUP BY ALL
"""
