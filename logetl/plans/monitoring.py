"""Monitoring of the sinks and the quarantines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logetl.operators import app, classroom, matching, records, study, web
from logetl.operators.checked import REASON
from logetl.operators.drift import daily_drift
from logetl.operators.patterns import pattern_report
from logetl.plans import app as app_plans
from logetl.plans import classroom as classroom_plans
from logetl.plans import matching as matching_plans
from logetl.plans import records as records_plans
from logetl.plans import study as study_plans
from logetl.plans.common import store_logs
from logetl.plans.logs import utc_day
from logetl.plans.web import nginx_rows
from logetl.sources.logs import LOG_KEY, dedupe_rows, field, flatten_log_groups, read_log_groups
from logetl.sources.workspace import checkpointed
from logetl.plans.allowlist import live_allowlist_rows


def _dataset_rows(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The rows of every daily dataset, by dataset name (``dt`` and identity only)."""
    return {
        "nginx_access_index": nginx_rows(spark, data_dir),
        "user_action_index": app_plans.user_action_rows(spark, data_dir),
        "learn_action_index": app_plans.learn_action_rows(spark, data_dir),
        "learn_action_live_allowlist": live_allowlist_rows(spark, data_dir),
        "homework_quiz_index": app_plans.homework_quiz_rows(spark, data_dir),
        "learning_record_index": records_plans.learning_record_rows(spark, data_dir),
        "classroom_index": classroom_plans.classroom_rows(spark, data_dir),
        "classroom_legacy_index": classroom_plans.legacy_rows(spark, data_dir),
        "study_split_indexes": dedupe_rows(study_plans.origin(spark, data_dir)),
        "study_access": study_plans.access_rows(spark, data_dir),
        "study_robot_pad": study_plans.robot_pad_rows(spark, data_dir),
        "study_lesson_quiz_map": study_plans.lesson_quiz_map_rows(spark, data_dir),
        "study_video_bypass": study_plans.video_bypass_rows(spark, data_dir),
        "trial_request_index": matching_plans.trial_request_rows(spark, data_dir),
        "trial_lesson_response": matching_plans.trial_lesson_response_rows(spark, data_dir),
        "trial_batch_response": matching_plans.trial_batch_response_rows(spark, data_dir),
        "recommend_model_a": matching_plans.model_a_rows(spark, data_dir),
        "recommend_model_b_v2": matching_plans.model_b_v2_rows(spark, data_dir),
        "assigning_model_index": matching_plans.assigning_rows(spark, data_dir),
    }


def daily_index_document_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents per daily dataset and day."""
    counts = [
        rows.groupBy("dt").agg(F.count(F.lit(1)).alias("documents")).select(
            F.lit(name).alias("dataset"), "dt", "documents"
        )
        for name, rows in _dataset_rows(spark, data_dir).items()
    ]
    out = counts[0]
    for more in counts[1:]:
        out = out.unionByName(more)
    return out


def _checked_jobs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Every log-to-table job's per-log verdicts (identity, log time, reason)."""
    def logs(store: str) -> DataFrame:
        return store_logs(spark, data_dir, [store])

    origin = study_plans.origin(spark, data_dir)
    recommend = logs(matching.RECOMMEND_STORE)
    return {
        "nginx_access": web.check_nginx_access(logs(web.STORE)),
        "user_action": app.check_user_action(logs(app.USER_ACTION_STORE)),
        "learn_action": app.check_learn_action(logs(app.LEARN_ACTION_STORE)),
        "homework_quiz": app.check_homework_quiz(logs(app.HOMEWORK_STORE)),
        "learning_record": records.check_learning_record(logs(records.STORE)),
        "lesson_quiz_host": records.check_lesson_quiz_by_host(logs(records.STORE), records_plans.QUIZ_HOST),
        "classroom": classroom.check_classroom(logs(classroom.STORE)),
        "classroom_legacy": classroom.check_classroom_legacy(logs(classroom.LEGACY_STORE)),
        "study_access": study.check_study_access(origin),
        "study_robot_pad": study.check_study_robot_pad(origin),
        "study_lesson_quiz_map": study.check_study_lesson_quiz_map(origin),
        "study_video_bypass": study.check_study_video_bypass(origin),
        "trial_request": matching.check_trial_request(logs(matching.REQUEST_STORE)),
        "trial_lesson_response": matching.check_trial_lesson_response(logs(matching.RESPONSE_STORE)),
        "trial_batch_response": matching.check_trial_batch_response(logs(matching.RESPONSE_STORE)),
        "recommend_model_a": matching.check_scores(recommend, "batch_model_a", matching.MODEL_A_FIELDS, repair=True),
        "recommend_model_b_v2": matching.check_scores(
            recommend, "batch_model_b", matching.MODEL_B_V2_FIELDS, snake=True
        ),
        "assigning_model": matching.check_assigning(logs(matching.ASSIGNING_STORE)),
    }


def parse_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected logs per job, UTC day of the log time and reason.

    Each job's quarantine is its parser's rows with a reason, so the counts
    always complement the jobs' outputs.
    """
    parts = []
    for job, checked in _checked_jobs(spark, data_dir).items():
        bad = dedupe_rows(checked.where(F.col(REASON).isNotNull()).select(*LOG_KEY, "log_time", REASON))
        day = F.translate(utc_day(F.col("log_time")), "-", "")
        parts.append(
            bad.groupBy(day.alias("dt"), F.col(REASON).alias("reason"))
            .agg(F.count(F.lit(1)).alias("rejected"))
            .select(F.lit(job).alias("job"), "dt", "reason", "rejected")
        )
    out = parts[0]
    for more in parts[1:]:
        out = out.unionByName(more)
    return out


#: Numbers of the score datasets that name something instead of measuring it.
NOT_FEATURES = {"order_id", "student_id", "teacher_id", "apply_user_id", "batch", "code"}


def model_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each input and score of the matching models has moved since the day before.

    ``distance`` is 0 if both days hold the same values in the same shares, and 1 if all
    values of one day lie below those of the other. Rows without a valid day are left out.
    """
    datasets = {
        "recommend_model_a": matching_plans.recommend_model_a(spark, data_dir),
        "recommend_model_b_v2": matching_plans.recommend_model_b_v2(spark, data_dir),
        "assigning_model_index": matching_plans.assigning_model_index_rows(spark, data_dir),
    }
    is_day = F.col("dt").rlike(r"\A[0-9]{8}\z") & F.try_to_timestamp("dt", F.lit("yyyyMMdd")).isNotNull()
    out = None
    for name, rows in datasets.items():
        features = [c for c, kind in rows.dtypes if kind in ("int", "double") and c not in NOT_FEATURES]
        drift = daily_drift(rows.where(is_day), features).select(
            F.lit(name).alias("dataset"), "feature", "dt", "previous_dt", "rows", "previous_rows", "distance"
        )
        out = drift if out is None else out.unionByName(drift)
    return out


#: Datasets that take any log of their store, or only repeat the rows of another one.
NOT_PARSED = {"nginx_access_index", "learn_action_live_allowlist", "study_split_indexes"}


def unparsed_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(log key, logstore, log_time, message) of the application logs that no parsed dataset holds a row of."""
    datasets = _dataset_rows(spark, data_dir) | {"recommend_model_b": matching_plans.model_b_rows(spark, data_dir)}
    held = None
    for name, rows in datasets.items():
        if name not in NOT_PARSED:
            keys = rows.select(*LOG_KEY)
            held = keys if held is None else held.unionByName(keys)
    # Only times and messages are shuffled.
    messages = lambda log: F.struct(log["time"].alias("time"), F.filter(log["contents"], lambda p: p["key"] == "message").alias("contents"))
    groups = read_log_groups(spark, data_dir).where(F.col("logstore") != web.STORE).withColumn("logs", F.transform("logs", messages))
    logs = flatten_log_groups(groups).select(*LOG_KEY, "logstore", "log_time", field("message").alias("message"))
    return logs.join(held, LOG_KEY, "left_anti")


def unparsed_log_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the logs say that no dataset keeps, as recurring patterns, to find formats that the jobs miss."""
    return pattern_report(checkpointed(unparsed_logs(spark, data_dir)), "logstore", "message", "log_time")
