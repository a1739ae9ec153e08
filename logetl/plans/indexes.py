"""The continuous index jobs, run over the log-group table as a stream.

Each job reads the log-group table as a stream with the declared schema,
leaves out redelivered groups, parses with the same operators the batch jobs use,
and writes its daily datasets (and rejects, or a keyed table) idempotently
per micro-batch under a fresh folder of the shared checkpoint directory. The
functions here run the stream until the available input is processed and
return the written dataset; in production the same start functions run with
a processing-time trigger.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logetl.functions.text import utc_millis
from logetl.operators import app, classroom, matching, records, study, web
from logetl.operators.checked import MESSAGE, REASON, accepted, rejected
from logetl.plans.logs import utc_day
from logetl.plans.records import ARRIVAL_ORDER, QUIZ_HOST, QUIZ_KEY, QUIZ_STATE, quiz_state_rows
from logetl.plans.study import ACCESS_OUT, LESSON_QUIZ_OUT, ROBOT_PAD_OUT, VIDEO_BYPASS_OUT
from logetl.sources.logs import LOG_GROUPS_SCHEMA, LOG_KEY, flatten_groups, read_table
from logetl.sources.sinks import read_daily_dataset
from logetl.sources.workspace import new_run_dir
from logetl.streaming.allowlist import CONTROL_SCHEMA, LIVE_COLUMNS, live_allowlisted, start_control_table, start_live_allowlist
from logetl.streaming.keyed import read_keyed_table
from logetl.streaming.runner import CheckedOutput, KeyedOutput, read_log_stream, read_table_stream, start_daily_datasets

Build = Callable[[DataFrame], DataFrame]


def quarantine(checked: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Rejected logs with their reason, filed under the UTC day of the log time."""
    day = F.translate(utc_day(F.col("log_time")), "-", "")
    return rejected(checked, extra).withColumn("dt", day)


def filed_rejects(checked: DataFrame) -> DataFrame:
    """Rejected logs with their reason and their message, ready to be read again."""
    return quarantine(checked, [MESSAGE])


def _empty_logs(spark: SparkSession) -> DataFrame:
    return flatten_groups(spark.createDataFrame([], LOG_GROUPS_SCHEMA))


@dataclass(frozen=True)
class IndexJob:
    """A streaming job: the stores it reads, what it writes, and the parse its outputs share.

    With ``host``, it reads only the groups that this host sent.
    """

    stores: Sequence[str]
    outputs: Mapping[str, Build | KeyedOutput | CheckedOutput]
    prepare: Build | None = None
    host: str | None = None


def run_index_jobs(spark: SparkSession, data_dir: str, name: str, jobs: Sequence[IndexJob], in_turn: bool = False) -> str:
    """Run streaming jobs over the available input, each with its own checkpoint; returns their output folder.

    They run side by side, or ``in_turn`` if they write to one keyed table.
    """
    run = new_run_dir(spark, name)
    running = []
    for number, job in enumerate(jobs):
        groups = read_log_stream(spark, data_dir).where(F.col("logstore").isin(list(job.stores)))
        if job.host is not None:
            groups = groups.where(F.col("source") == job.host)
        query = start_daily_datasets(groups, job.outputs, f"{run}/data", f"{run}/checkpoint-{number}", prepare=job.prepare)
        if in_turn:
            query.awaitTermination()
        running.append(query)
    for query in running:
        query.awaitTermination()
    return f"{run}/data"


def run_index_job(
    spark: SparkSession,
    data_dir: str,
    name: str,
    stores: Sequence[str],
    outputs: Mapping[str, Build | KeyedOutput | CheckedOutput],
    prepare: Build | None = None,
) -> str:
    """Run one streaming index job over the available input; returns its output folder."""
    return run_index_jobs(spark, data_dir, name, [IndexJob(stores, outputs, prepare)])


def _read_output(spark: SparkSession, root: str, dataset: str, build: Build, prepare: Build | None) -> DataFrame:
    logs = _empty_logs(spark)
    schema = build(prepare(logs) if prepare else logs).schema
    return read_daily_dataset(spark, f"{root}/{dataset}", schema)


def _single(spark, data_dir, name, stores, dataset, build, prepare, reject_extra=()) -> DataFrame:
    outputs = {dataset: build, f"{dataset}_rejects": lambda c: quarantine(c, reject_extra)}
    root = run_index_job(spark, data_dir, name, stores, outputs, prepare)
    return _read_output(spark, root, dataset, build, prepare)


def nginx_access_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web access rows written as a daily dataset, rejects set aside with a reason."""

    def build(checked: DataFrame) -> DataFrame:
        return web.nginx_access(checked).select(*web.NGINX_COLUMNS, "timestamp", "dt")

    return _single(spark, data_dir, "nginx_access_index", [web.STORE], "nginx_access", build, web.check_nginx_access, ["uri"])


def nginx_upstream_health(spark: SparkSession, data_dir: str, minutes: int = 5) -> DataFrame:
    """Requests and server errors per backend and time window, kept up by a stream.

    Each micro-batch files its own counts under its batch, and reading adds them up. A
    late request therefore still counts in its window, and a batch that is repeated
    replaces its counts.
    """

    def build(checked: DataFrame) -> DataFrame:
        return web.upstream_counts(web.nginx_access(checked), minutes)

    root = run_index_job(spark, data_dir, "nginx_upstream_health", [web.STORE], {"upstream_counts": build}, web.check_nginx_access)
    return total_upstream_counts(_read_output(spark, root, "upstream_counts", build, web.check_nginx_access))


def total_upstream_counts(parts: DataFrame) -> DataFrame:
    """The counts of all micro-batches added up per window and backend."""
    return parts.groupBy("window_start", "server").agg(*[F.sum(c).cast("bigint").alias(c) for c in ("requests", "errors", "retried")])


def user_action_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click events written as a daily dataset, rejects set aside."""
    def build(checked: DataFrame) -> DataFrame:
        return accepted(checked, [*app.USER_ACTION_COLUMNS, "timestamp", "dt"])

    return _single(spark, data_dir, "user_action_index", [app.USER_ACTION_STORE], "user_action", build, app.check_user_action)


def learn_action_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teacher function calls written as a daily dataset, rejects set aside."""
    def build(checked: DataFrame) -> DataFrame:
        return accepted(checked, [*app.LEARN_ACTION_COLUMNS, "timestamp", "dt"])

    return _single(
        spark, data_dir, "learn_action_index", [app.LEARN_ACTION_STORE], "learn_action", build, app.check_learn_action
    )


def homework_quiz_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Homework and quiz ids written as a daily dataset, rejects set aside."""
    def build(checked: DataFrame) -> DataFrame:
        return accepted(checked, [*app.HOMEWORK_COLUMNS, "timestamp", "dt"])

    return _single(spark, data_dir, "homework_quiz_index", [app.HOMEWORK_STORE], "homework_quiz", build, app.check_homework_quiz)


def _records_outputs(initial: DataFrame) -> dict[str, Build | KeyedOutput | CheckedOutput]:
    def build_records(checked: DataFrame) -> DataFrame:
        return accepted(checked, [*records.RECORD_COLUMNS, "timestamp", "dt"])

    def build_quiz(checked: DataFrame) -> DataFrame:
        quiz = records.check_lesson_quiz(checked)
        return quiz_state_rows(accepted(quiz, [*ARRIVAL_ORDER, *records.QUIZ_COLUMNS]))

    return {
        "learning_record": build_records,
        "learning_record_rejects": filed_rejects,
        "lesson_quiz": KeyedOutput(build_quiz, initial, QUIZ_KEY, ARRIVAL_ORDER),
        "lesson_quiz_rejects": lambda checked: filed_rejects(records.check_lesson_quiz(checked)),
    }


def _records_job(spark: SparkSession, data_dir: str, name: str) -> str:
    outputs = _records_outputs(read_table(spark, data_dir, QUIZ_STATE))
    return run_index_job(spark, data_dir, name, [records.STORE], outputs, records.check_learning_record)


def learning_record_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logs that the learning-record job rejects, with the first failed check."""
    root = _records_job(spark, data_dir, "learning_record_rejects")
    rows = _read_output(spark, root, "learning_record_rejects", filed_rejects, records.check_learning_record)
    return rows.select(*LOG_KEY, F.col(REASON).alias("reason"), F.coalesce(MESSAGE, F.lit("")).alias("message"))


def learning_record_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learning records as a daily dataset; one read also upserts the quiz table."""
    root = _records_job(spark, data_dir, "learning_record_index")

    def build(checked: DataFrame) -> DataFrame:
        return accepted(checked, [*records.RECORD_COLUMNS, "timestamp", "dt"])

    return _read_output(spark, root, "learning_record", build, records.check_learning_record)


def lesson_quiz_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed quiz table after the streaming learning-record job's upserts."""
    root = _records_job(spark, data_dir, "lesson_quiz_latest_state")
    initial = read_table(spark, data_dir, QUIZ_STATE)
    return _quiz_table(spark, root, initial)


def _host_job(initial: DataFrame, host: str) -> IndexJob:
    def check(logs: DataFrame) -> DataFrame:
        return records.check_lesson_quiz_by_host(logs, host)

    def build_quiz(checked: DataFrame) -> DataFrame:
        return quiz_state_rows(accepted(checked, [*ARRIVAL_ORDER, *records.QUIZ_COLUMNS]))

    outputs = {"lesson_quiz": KeyedOutput(build_quiz, initial, QUIZ_KEY, ARRIVAL_ORDER), "host_quiz_rejects": quarantine}
    return IndexJob([records.STORE], outputs, check, host)


def _quiz_table(spark: SparkSession, root: str, initial: DataFrame) -> DataFrame:
    return read_keyed_table(spark, f"{root}/lesson_quiz", initial, QUIZ_KEY).select(*records.QUIZ_COLUMNS)


def lesson_quiz_host_upsert(spark: SparkSession, data_dir: str, host: str = QUIZ_HOST) -> DataFrame:
    """The keyed quiz table after the single-host quiz job's streaming upserts."""
    initial = read_table(spark, data_dir, QUIZ_STATE)
    return _quiz_table(spark, run_index_jobs(spark, data_dir, "lesson_quiz_host_upsert", [_host_job(initial, host)]), initial)


def lesson_quiz_shared_table(spark: SparkSession, data_dir: str, host: str = QUIZ_HOST) -> DataFrame:
    """The keyed quiz table after the learning-record job and the single-host job have both written to it."""
    initial = read_table(spark, data_dir, QUIZ_STATE)
    jobs = [IndexJob([records.STORE], _records_outputs(initial), records.check_learning_record), _host_job(initial, host)]
    return _quiz_table(spark, run_index_jobs(spark, data_dir, "lesson_quiz_shared_table", jobs, in_turn=True), initial)


def _filed_legacy_rejects(checked: DataFrame) -> DataFrame:
    return quarantine(checked, ["log_type", MESSAGE])


CLASSROOM_JOB = IndexJob(
    [classroom.STORE], {"classroom": classroom.shared_rows, "classroom_rejects": quarantine}, classroom.check_classroom
)
LEGACY_CLASSROOM_JOB = IndexJob(
    [classroom.LEGACY_STORE],
    {"classroom": classroom.shared_rows, "classroom_legacy_rejects": _filed_legacy_rejects},
    classroom.check_classroom_legacy,
)


def _classroom_dataset(spark: SparkSession, data_dir: str, name: str, jobs: Sequence[IndexJob]) -> DataFrame:
    root = run_index_jobs(spark, data_dir, name, jobs)
    rows = _read_output(spark, root, "classroom", classroom.shared_rows, classroom.check_classroom_legacy)
    return rows.select(*classroom.SHARED_COLUMNS)


def classroom_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Room and RTC events, parsed in one scan, as the classroom daily dataset."""
    rows = _classroom_dataset(spark, data_dir, "classroom_index", [CLASSROOM_JOB])
    return rows.select(*classroom.CLASSROOM_COLUMNS, "timestamp", "dt")


def classroom_legacy_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy classroom events written into the classroom daily dataset.

    Their channel type is a number, which the dataset holds as text.
    """
    rows = _classroom_dataset(spark, data_dir, "classroom_legacy_index", [LEGACY_CLASSROOM_JOB])
    return rows.withColumn("channel_type", F.col("channel_type").cast("int")).select(*classroom.LEGACY_COLUMNS, "dt")


def classroom_shared_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The classroom daily dataset after both jobs have written to it, at the same time."""
    return _classroom_dataset(spark, data_dir, "classroom_shared_dataset", [CLASSROOM_JOB, LEGACY_CLASSROOM_JOB])


def classroom_legacy_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy event lines that fail the format they belong to, with the failed check."""
    root = run_index_jobs(spark, data_dir, "classroom_legacy_rejects", [LEGACY_CLASSROOM_JOB])
    rows = _read_output(spark, root, "classroom_legacy_rejects", _filed_legacy_rejects, classroom.check_classroom_legacy)
    return rows.select(*LOG_KEY, "log_type", F.col(REASON).alias("reason"), F.col(MESSAGE).alias("message"))


#: Reasons of logs that pass every check but hold no list of items, or an empty one.
NO_LIST, NO_ITEMS = "no list", "no items"


def with_rejects(dataset: str, check: Build, rows: Build) -> dict[str, CheckedOutput]:
    """The output of one routed dataset: its rows, and the logs sent to it that gave none."""

    def checked_logs(logs: DataFrame) -> DataFrame:
        checked = check(logs)
        if "items" in checked.columns:
            empty = F.when(~F.col("has_list"), F.lit(NO_LIST)).when(F.coalesce(F.size("items"), F.lit(0)) <= 0, F.lit(NO_ITEMS))
            checked = checked.withColumn(REASON, F.coalesce(F.col(REASON), empty))
        return checked.withColumn(MESSAGE, F.when(F.col(REASON).isNotNull(), F.col(MESSAGE)))

    return {dataset: CheckedOutput(checked_logs, rows, filed_rejects)}


def _columns(*names: str) -> Build:
    return lambda checked: accepted(checked, [*names, "dt"])


def _items(*names: str) -> Build:
    return lambda checked: matching.explode_items(checked, list(names)).select(*names, "dt")


def _access_documents(checked: DataFrame) -> DataFrame:
    at = utc_millis(F.col("date_time"), comma_fraction=True)
    return accepted(checked, [*ACCESS_OUT, at.alias("timestamp"), "dt"])


STUDY_OUTPUTS: dict[str, Build | CheckedOutput] = {
    "study_origin": lambda o: o.select(*study.ORIGIN_COLUMNS, "timestamp", "dt"),
    **with_rejects("study_access", study.check_study_access, _access_documents),
    **with_rejects("study_robot_pad", study.check_study_robot_pad, _columns(*ROBOT_PAD_OUT)),
    **with_rejects("study_lesson_quiz_map", study.check_study_lesson_quiz_map, _columns(*LESSON_QUIZ_OUT)),
    **with_rejects("study_video_bypass", study.check_study_video_bypass, _columns(*VIDEO_BYPASS_OUT)),
}


def study_split_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One read of study logs fanned out to five daily datasets and their rejects; returns the origin one."""
    root = run_index_job(spark, data_dir, "study_split_indexes", [study.STORE], STUDY_OUTPUTS, study.study_origin)
    return _read_output(spark, root, "study_origin", STUDY_OUTPUTS["study_origin"], study.study_origin)


def study_access_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access lines as the study job writes them: documents with a timestamp."""
    root = run_index_job(spark, data_dir, "study_access_documents", [study.STORE], STUDY_OUTPUTS, study.study_origin)
    build = lambda origin: _access_documents(study.check_study_access(origin))
    return _read_output(spark, root, "study_access", build, study.study_origin)


def trial_request_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per candidate teacher of each matching request, as a daily dataset."""
    def build(checked: DataFrame) -> DataFrame:
        return matching.explode_items(checked, matching.TRIAL_REQUEST_COLUMNS).select(
            *matching.TRIAL_REQUEST_COLUMNS, "dt"
        )

    return _single(
        spark, data_dir, "trial_request_index", [matching.REQUEST_STORE], "trial_request", build,
        matching.check_trial_request,
    )


def _route_rows(logs: DataFrame, route) -> DataFrame:
    dt = F.coalesce(F.translate(F.substring(F.col("contents")["time"], 1, 10), "-", ""), F.lit(""))
    return logs.groupBy(dt.alias("dt"), route.alias("route")).agg(F.count(F.lit(1)).alias("logs"))


def _summed_routes(spark: SparkSession, root: str, build: Build) -> DataFrame:
    # a partition named '' reads back as NULL
    rows = _read_output(spark, root, "routes", build, None).fillna("", "dt")
    return rows.groupBy("dt", "route").agg(F.sum("logs").cast("bigint").alias("logs"))


def _response_routes(logs: DataFrame) -> DataFrame:
    info = logs.where(F.col("contents")["level"] == "INFO")
    return _route_rows(info, matching.response_route(F.col("contents")["message"]))


RESPONSE_OUTPUTS: dict[str, Build | CheckedOutput] = {
    "routes": _response_routes,
    **with_rejects(
        "trial_lesson_response", matching.check_trial_lesson_response, _columns(*matching.LESSON_RESPONSE_COLUMNS)
    ),
    **with_rejects("trial_batch_response", matching.check_trial_batch_response, _items(*matching.BATCH_RESPONSE_COLUMNS)),
}

RECOMMEND_OUTPUTS: dict[str, Build | CheckedOutput] = {
    "routes": lambda logs: _route_rows(logs, matching.recommend_route(F.col("contents")["func"])),
    **with_rejects(
        "recommend_model_a",
        lambda logs: matching.check_scores(logs, "batch_model_a", matching.MODEL_A_FIELDS, repair=True),
        _items(*matching.MODEL_A_COLUMNS),
    ),
    **with_rejects(
        "recommend_model_b_v2",
        lambda logs: matching.check_scores(logs, "batch_model_b", matching.MODEL_B_V2_FIELDS, snake=True),
        _items(*matching.MODEL_B_V2_COLUMNS),
    ),
}


def routed_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log that a routing job sent to a dataset which got no row from it.

    The jobs write these logs while they write their datasets; here all four run side
    by side. ``reason`` is ``time`` for a log without a time, ``empty`` for one whose
    lists hold nothing, and ``payload`` for any other failed check.
    """
    jobs = [
        IndexJob([study.STORE], STUDY_OUTPUTS, study.study_origin),
        IndexJob([matching.RESPONSE_STORE], RESPONSE_OUTPUTS),
        IndexJob([matching.RECOMMEND_STORE], RECOMMEND_OUTPUTS),
        IndexJob([records.STORE], _records_outputs(read_table(spark, data_dir, QUIZ_STATE)), records.check_learning_record),
    ]
    root = run_index_jobs(spark, data_dir, "routed_log_rejects", jobs)
    datasets = {name: name for job in jobs for name, output in job.outputs.items() if isinstance(output, CheckedOutput)}
    datasets["lesson_quiz"] = "lesson_quiz_from_records"
    reason = F.when(F.col(REASON) == "time", "time").when(F.col(REASON) == NO_ITEMS, "empty").otherwise("payload")
    rejects = None
    for name, label in datasets.items():
        rows = _read_output(spark, root, f"{name}_rejects", filed_rejects, records.check_learning_record).select(
            *LOG_KEY, F.lit(label).alias("dataset"), reason.alias("reason"), F.coalesce(MESSAGE, F.lit("")).alias("message")
        )
        rejects = rows if rejects is None else rejects.unionByName(rows)
    return rejects


def trial_response_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One read of INFO response logs feeding the lesson and batch response datasets
    and their rejects; returns the routed log counts per day and route."""
    root = run_index_job(spark, data_dir, "trial_response_indexes", [matching.RESPONSE_STORE], RESPONSE_OUTPUTS)
    return _summed_routes(spark, root, _response_routes)


def trial_recommend_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One read of score logs feeding the model A and model B v2 datasets and their
    rejects; returns the routed log counts per day and route."""
    root = run_index_job(spark, data_dir, "trial_recommend_indexes", [matching.RECOMMEND_STORE], RECOMMEND_OUTPUTS)
    return _summed_routes(spark, root, RECOMMEND_OUTPUTS["routes"])


def assigning_model_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per teacher element of each assignment score array, as a daily dataset."""
    def build(checked: DataFrame) -> DataFrame:
        return matching.explode_items(checked, matching.ASSIGNING_COLUMNS).select(*matching.ASSIGNING_COLUMNS, "dt")

    return _single(
        spark, data_dir, "assigning_model_index", [matching.ASSIGNING_STORE], "assigning_model", build,
        matching.check_assigning,
    )


def learn_action_live_allowlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn-action logs filtered by the control version in effect at arrival.

    The control table is read as its own stream first, then the log stream
    runs; each batch records the versions it used.
    """
    run = new_run_dir(spark, "learn_action_live_allowlist")
    control = f"{run}/control"
    versions = read_table_stream(spark, data_dir, "allowlist_versions", CONTROL_SCHEMA)
    start_control_table(versions, control, f"{run}/control_checkpoint").awaitTermination()
    groups = read_log_stream(spark, data_dir).where(F.col("logstore") == app.LEARN_ACTION_STORE)
    start_live_allowlist(groups, control, f"{run}/data", f"{run}/checkpoint").awaitTermination()
    schema = live_allowlisted(_empty_logs(spark), spark.createDataFrame([], CONTROL_SCHEMA)).schema
    rows = read_daily_dataset(spark, f"{run}/data/learn_action_live_allowlist", schema)
    return rows.select(*LIVE_COLUMNS)


# Reference SQL (DuckDB) for the routed log counts the two fan-out jobs return.
_MATCHING_FIELDS_SQL = """
WITH once AS (SELECT * FROM log_groups QUALIFY row_number() OVER (PARTITION BY batch_seq, group_pos) = 1),
logs AS (SELECT logstore, unnest(logs) AS log FROM once),
fields AS (
    SELECT logstore,
        list_filter(log.contents, lambda x: x.key = 'time' AND x.value IS NOT NULL)[-1].value AS time,
        list_filter(log.contents, lambda x: x.key = 'level' AND x.value IS NOT NULL)[-1].value AS level,
        list_filter(log.contents, lambda x: x.key = 'func' AND x.value IS NOT NULL)[-1].value AS func,
        list_filter(log.contents, lambda x: x.key = 'message' AND x.value IS NOT NULL)[-1].value AS message
    FROM logs
)
"""

RECOMMEND_ROUTE_COUNTS_SQL = _MATCHING_FIELDS_SQL + """
SELECT coalesce(replace(substr(time, 1, 10), '-', ''), '') AS dt,
       CASE WHEN func IN ('batch_model_a', 'batch_model_b', 'assigning_model') THEN func ELSE 'others' END AS route,
       count(*) AS logs
FROM fields WHERE logstore = 'trial-recommend' GROUP BY ALL
"""

RESPONSE_ROUTE_COUNTS_SQL = _MATCHING_FIELDS_SQL + """
SELECT coalesce(replace(substr(time, 1, 10), '-', ''), '') AS dt,
       CASE WHEN contains(message, 'batches') THEN 'batches'
            WHEN contains(message, 'lesson_begin_time') THEN 'lesson_begin_time'
            ELSE 'others' END AS route,
       count(*) AS logs
FROM fields WHERE logstore = 'trial-response' AND level = 'INFO' GROUP BY ALL
"""
