"""Archive days of the daily datasets and reconcile them against a second copy."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logetl.operators import app as app_logs
from logetl.operators import matching as m
from logetl.operators import reconcile as rc
from logetl.operators import study as study_logs
from logetl.operators.app import HOMEWORK_COLUMNS, LEARN_ACTION_COLUMNS, USER_ACTION_COLUMNS
from logetl.operators.checked import REASON
from logetl.operators.classroom import CLASSROOM_COLUMNS, check_classroom, check_classroom_legacy, shared_rows
from logetl.operators.records import RECORD_COLUMNS, check_learning_record
from logetl.operators.web import NGINX_COLUMNS, check_nginx_access, nginx_access
from logetl.plans import app, classroom, matching, records, study, web
from logetl.plans.indexes import run_index_job
from logetl.plans.matching import model_a_rows, model_b_rows
from logetl.plans.study import BYPASS_ROWS_SQL, video_bypass_rows
from logetl.sources.logs import LOG_GROUPS_SCHEMA, flatten_groups, read_log_groups, read_table
from logetl.sources.sinks import read_daily_dataset, write_daily_dataset
from logetl.sources.warehouse import archive_columns, archive_dataset, archive_day, create_archive_table, index_scan, partition_scan
from logetl.sources.workspace import new_run_dir

# Days the daily checks look at.
MODEL_A_CHECK_DAY = "20260305"
MODEL_B_CHECK_DAY = "20260309"
VIDEO_CHECK_DAY = "20260305"
ARCHIVE_DAY = "20260305"
SCAN_DAY = "20260306"

SCAN_COLUMNS = ["date_time", "order_id", "teacher_id", "batch", "final_score", "version", "dt"]


# The daily datasets that have an archive table: their rows and document columns.
DATASETS: dict[str, tuple[Callable[..., DataFrame], list[str]]] = {
    "nginx_access": (web.nginx_rows, NGINX_COLUMNS),
    "user_action": (app.user_action_rows, USER_ACTION_COLUMNS),
    "learn_action": (app.learn_action_rows, LEARN_ACTION_COLUMNS),
    "homework_quiz": (app.homework_quiz_rows, HOMEWORK_COLUMNS),
    "learning_record": (records.learning_record_rows, RECORD_COLUMNS),
    "classroom": (classroom.classroom_rows, CLASSROOM_COLUMNS),
    "study_origin": (study.study_origin_rows, ["date_time", "logmessage"]),
    "study_access": (study.access_rows, study.ACCESS_OUT),
    "study_robot_pad": (study.robot_pad_rows, study.ROBOT_PAD_OUT),
    "study_lesson_quiz_map": (study.lesson_quiz_map_rows, study.LESSON_QUIZ_OUT),
    "study_video_bypass": (study.video_bypass_rows, study.VIDEO_BYPASS_OUT),
    "trial_request": (matching.trial_request_rows, m.TRIAL_REQUEST_COLUMNS),
    "trial_lesson_response": (matching.trial_lesson_response_rows, m.LESSON_RESPONSE_COLUMNS),
    "trial_batch_response": (matching.trial_batch_response_rows, m.BATCH_RESPONSE_COLUMNS),
    "recommend_model_a": (matching.model_a_rows, m.MODEL_A_COLUMNS),
    "recommend_model_b": (matching.model_b_rows, m.MODEL_B_COLUMNS),
    "assigning_model": (matching.assigning_rows, m.ASSIGNING_COLUMNS),
}


def archive_days(spark: SparkSession, data_dir: str, dataset: str, days: Sequence[str]) -> str:
    """Copy some days of a daily dataset into a new archive table; returns its name.

    Only those days are kept after parsing and written as files. Each is then read
    into the declared schema, typed for the archive and put in place of its partition.
    """
    build, names = DATASETS[dataset]
    rows = build(spark, data_dir, keep=F.col("dt").isin(list(days))).select(*names, "dt")
    path = f"{new_run_dir(spark, dataset)}/{dataset}"
    write_daily_dataset(rows, path)
    table = f"archive_{dataset}_{uuid.uuid4().hex[:10]}"
    columns = archive_columns(rows)
    create_archive_table(spark, table, columns, new_run_dir(spark, table))
    for day in days:
        one_day = read_daily_dataset(spark, path, rows.schema, day)
        archive_day(spark, index_scan(one_day, day, columns).drop("dt"), table, day, columns)
    return table


def _accepted(check: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame], DataFrame]:
    return lambda logs: check(logs).where(F.col(REASON).isNull())


def _of_study(check: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame], DataFrame]:
    return _accepted(lambda logs: check(study_logs.study_origin(logs)))


def _scored(check: Callable[[DataFrame], DataFrame], columns: list[str]) -> Callable[[DataFrame], DataFrame]:
    return lambda logs: m.explode_items(check(logs), columns)


def _both_classrooms(logs: DataFrame) -> DataFrame:
    return shared_rows(check_classroom(logs)).unionByName(shared_rows(check_classroom_legacy(logs)))


# The query whose rows each archive table takes, its name in DATASETS, and the rows that it finds in the logs of all stores.
ARCHIVES: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
    "nginx_access_index": ("nginx_access", lambda logs: nginx_access(check_nginx_access(logs))),
    "user_action_index": ("user_action", _accepted(app_logs.check_user_action)),
    "learn_action_index": ("learn_action", _accepted(app_logs.check_learn_action)),
    "homework_quiz_index": ("homework_quiz", _accepted(app_logs.check_homework_quiz)),
    "learning_record_index": ("learning_record", _accepted(check_learning_record)),
    "classroom_shared_dataset": ("classroom", _both_classrooms),
    "study_split_indexes": ("study_origin", study_logs.study_origin),
    "study_access": ("study_access", _of_study(study_logs.check_study_access)),
    "study_robot_pad": ("study_robot_pad", _of_study(study_logs.check_study_robot_pad)),
    "study_lesson_quiz_map": ("study_lesson_quiz_map", _of_study(study_logs.check_study_lesson_quiz_map)),
    "study_video_bypass": ("study_video_bypass", _of_study(study_logs.check_study_video_bypass)),
    "trial_request_index": ("trial_request", _scored(m.check_trial_request, m.TRIAL_REQUEST_COLUMNS)),
    "trial_lesson_response": ("trial_lesson_response", _accepted(m.check_trial_lesson_response)),
    "trial_batch_response": ("trial_batch_response", _scored(m.check_trial_batch_response, m.BATCH_RESPONSE_COLUMNS)),
    "recommend_model_a": (
        "recommend_model_a",
        _scored(lambda logs: m.check_scores(logs, "batch_model_a", m.MODEL_A_FIELDS, repair=True), m.MODEL_A_COLUMNS),
    ),
    "recommend_model_b": (
        "recommend_model_b", _scored(lambda logs: m.check_scores(logs, "batch_model_b", m.MODEL_B_FIELDS), m.MODEL_B_COLUMNS)
    ),
    "assigning_model_index": ("assigning_model", _scored(m.check_assigning, m.ASSIGNING_COLUMNS)),
}


def archive_all_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every day of all daily datasets and report what each archive table then holds.

    One stream reads the logs of all stores once and writes the daily datasets. Each is
    then copied into its archive table, day by day partition, and read back.
    """
    outputs = {
        name: lambda logs, rows=rows, dataset=dataset: rows(logs).select(*DATASETS[dataset][1], "dt")
        for name, (dataset, rows) in ARCHIVES.items()
    }
    stores = [r["logstore"] for r in read_log_groups(spark, data_dir).select("logstore").distinct().collect()]
    root = run_index_job(spark, data_dir, "archive_all_datasets", stores, outputs, lambda logs: logs)
    none = flatten_groups(spark.createDataFrame([], LOG_GROUPS_SCHEMA))
    run = uuid.uuid4().hex[:10]
    report = None
    for name, build in outputs.items():
        rows = read_daily_dataset(spark, f"{root}/{name}", build(none).schema)
        columns, table = archive_columns(rows), f"archive_{name}_{run}"
        location = new_run_dir(spark, table)
        create_archive_table(spark, table, columns, location)
        archive_dataset(rows, table, columns, location)
        held = spark.table(table).groupBy("dt").agg(
            F.count(F.lit(1)).alias("rows"), F.min("date_time").alias("first_time"), F.max("date_time").alias("last_time")
        )
        held = held.select(F.lit(name).alias("dataset"), F.coalesce("dt", F.lit("")).alias("dt"), "rows", "first_time", "last_time")
        report = held if report is None else report.unionByName(held)
    return report


def archive_index_day(
    spark: SparkSession, data_dir: str, day: str = ARCHIVE_DAY, dataset: str = "recommend_model_a"
) -> DataFrame:
    """Archive one day of a daily dataset into its ORC table and read it back."""
    return partition_scan(spark, archive_days(spark, data_dir, dataset, [day]), day)


def archive_study_video_bypass_day(spark: SparkSession, data_dir: str, day: str = VIDEO_CHECK_DAY) -> DataFrame:
    """Archive one day of video-bypass events, the side the daily check compares with the baseline copy."""
    columns = ["date_time", "abtest_version", "lesson_plan_id", "student_id", "dt"]
    return archive_index_day(spark, data_dir, day, "study_video_bypass").select(*columns)


def archive_partition_scan(spark: SparkSession, data_dir: str, day: str = SCAN_DAY) -> DataFrame:
    """Archive a day of model A scores with its neighbours and read that day's partition."""
    at = datetime.strptime(day, "%Y%m%d")
    days = [(at + timedelta(days=n)).strftime("%Y%m%d") for n in (-1, 0, 1)]
    return partition_scan(spark, archive_days(spark, data_dir, "recommend_model_a", days), day).select(*SCAN_COLUMNS)


def _baseline(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _orders(rows: DataFrame) -> DataFrame:
    return rows.select("dt", F.col("order_id").cast("bigint").alias("order_id"))


def reconcile_model_a_missing_orders(spark: SparkSession, data_dir: str, day: str = MODEL_A_CHECK_DAY) -> DataFrame:
    """Baseline model A orders of one day missing from the parsed scores; first ten."""
    left = _baseline(spark, data_dir, "baseline_recommend_a").where(F.col("dt") == day)
    right = _orders(model_a_rows(spark, data_dir, F.col("dt") == day))
    return rc.limit_findings(rc.reconcile_missing_keys(left, right, ["order_id"]), "order_id")


def reconcile_model_a_order_counts(spark: SparkSession, data_dir: str, day: str = MODEL_A_CHECK_DAY) -> DataFrame:
    """Model A row counts per order on both copies for one day; first ten orders."""
    left = _baseline(spark, data_dir, "baseline_recommend_a").where(F.col("dt") == day)
    right = _orders(model_a_rows(spark, data_dir, F.col("dt") == day))
    counts = rc.reconcile_counts(left, right, ["order_id"])
    return rc.limit_findings(counts, "order_id").select("order_id", "counta", "countb")


def reconcile_model_b_missing_orders(spark: SparkSession, data_dir: str, day: str = MODEL_B_CHECK_DAY) -> DataFrame:
    """Baseline model B orders of one day missing from the deprecated parse; first ten."""
    left = _baseline(spark, data_dir, "baseline_recommend_b").where(F.col("dt") == day)
    right = _orders(model_b_rows(spark, data_dir, F.col("dt") == day))
    return rc.limit_findings(rc.reconcile_missing_keys(left, right, ["order_id"]), "order_id")


def _lessons(rows: DataFrame) -> DataFrame:
    return rows.select("dt", F.col("lesson_plan_id").cast("bigint").alias("lesson_plan_id"))


def reconcile_video_bypass_counts(spark: SparkSession, data_dir: str, day: str = VIDEO_CHECK_DAY) -> DataFrame:
    """Lessons of one day whose video-bypass counts differ between copies; first ten."""
    left = _baseline(spark, data_dir, "baseline_video_bypass").where(F.col("dt") == day)
    right = _lessons(video_bypass_rows(spark, data_dir, F.col("dt") == day))
    mismatched = rc.reconcile_count_mismatch(left, right, ["lesson_plan_id"])
    return rc.limit_findings(mismatched, "lesson_plan_id").select("lesson_plan_id", "c1", "c2")


def reconcile_model_a_missing_orders_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline orders missing from the parsed model A scores, for every day."""
    left = _baseline(spark, data_dir, "baseline_recommend_a")
    right = _orders(model_a_rows(spark, data_dir))
    left_keys = rc.distinct_keys(left, ["dt", "order_id"])
    right_keys = rc.distinct_keys(right, ["dt", "order_id"])
    cond = (left_keys["dt"] == right_keys["dt"]) & (left_keys["order_id"] == right_keys["order_id"])
    return left_keys.join(right_keys, cond, "left_anti")


def reconcile_model_a_order_counts_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders of every day whose model A row counts differ between copies."""
    left = _baseline(spark, data_dir, "baseline_recommend_a")
    right = _orders(model_a_rows(spark, data_dir))
    mismatched = rc.reconcile_count_mismatch(left, right, ["dt", "order_id"], ("counta", "countb"))
    return mismatched.select("dt", "order_id", "counta", "countb")


def reconcile_video_bypass_counts_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lessons of every day whose video-bypass counts differ between copies."""
    left = _baseline(spark, data_dir, "baseline_video_bypass")
    right = _lessons(video_bypass_rows(spark, data_dir))
    mismatched = rc.reconcile_count_mismatch(left, right, ["dt", "lesson_plan_id"])
    return mismatched.select("dt", "lesson_plan_id", "c1", "c2")


# Reference SQL (DuckDB): lessons of every day whose event counts differ between the
# baseline copy and the parsed video-bypass rows.
VIDEO_COUNTS_ALL_SQL = BYPASS_ROWS_SQL + """
, ours AS (SELECT dt, lesson_plan_id, count(*) AS c2 FROM bypass_rows GROUP BY ALL),
base AS (
    SELECT dt, lesson_plan_id, count(*) AS c1 FROM baseline_video_bypass
    WHERE lesson_plan_id IS NOT NULL GROUP BY ALL
)
SELECT base.dt, base.lesson_plan_id, c1, c2
FROM base JOIN ours ON base.dt = ours.dt AND base.lesson_plan_id = ours.lesson_plan_id
WHERE c1 <> c2
"""
