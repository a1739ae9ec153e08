"""Teacher-matching jobs and reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logetl.functions.text import PLAIN_INT, utc_millis
from logetl.operators import matching as m
from logetl.operators.checked import REASON
from logetl.operators.ranking import ranks_at_time
from logetl.operators.timeline import first_answers
from logetl.plans.common import store_logs
from logetl.sources.logs import LOG_KEY, dedupe_rows, field
from logetl.sources.workspace import checkpointed

ITEM_KEY = [*LOG_KEY, "elem_pos"]


def _items(checked: DataFrame, columns: list[str], keep: Column | None = None) -> DataFrame:
    rows = m.explode_items(checked, columns)
    return dedupe_rows(rows, ITEM_KEY, keep)


def trial_request_rows(spark: SparkSession, data_dir: str, keep: Column | None = None) -> DataFrame:
    """Accepted request rows (one per candidate teacher) with their identity."""
    checked = m.check_trial_request(store_logs(spark, data_dir, [m.REQUEST_STORE]))
    return _items(checked, m.TRIAL_REQUEST_COLUMNS, keep)


def trial_lesson_response_rows(spark: SparkSession, data_dir: str, keep: Column | None = None) -> DataFrame:
    """Accepted lesson-time responses with their identity."""
    checked = m.check_trial_lesson_response(store_logs(spark, data_dir, [m.RESPONSE_STORE]))
    good = checked.where(F.col(REASON).isNull())
    return dedupe_rows(good.select(*LOG_KEY, "arrival_time", *m.LESSON_RESPONSE_COLUMNS, "dt"), keep=keep)


def trial_batch_response_rows(spark: SparkSession, data_dir: str, keep: Column | None = None) -> DataFrame:
    """Accepted batch-response rows (batch and teacher) with their identity."""
    checked = m.check_trial_batch_response(store_logs(spark, data_dir, [m.RESPONSE_STORE]))
    return _items(checked, m.BATCH_RESPONSE_COLUMNS, keep)


def model_a_rows(spark: SparkSession, data_dir: str, keep: Column | None = None) -> DataFrame:
    """Model A teacher scores, truncated payloads salvaged, with their identity."""
    logs = store_logs(spark, data_dir, [m.RECOMMEND_STORE])
    checked = m.check_scores(logs, "batch_model_a", m.MODEL_A_FIELDS, repair=True)
    return _items(checked, m.MODEL_A_COLUMNS, keep)


def model_b_rows(spark: SparkSession, data_dir: str, keep: Column | None = None) -> DataFrame:
    """The deprecated 65-field model B scores (exact member names), with their identity."""
    logs = store_logs(spark, data_dir, [m.RECOMMEND_STORE])
    checked = m.check_scores(logs, "batch_model_b", m.MODEL_B_FIELDS)
    return _items(checked, m.MODEL_B_COLUMNS, keep)


def model_b_v2_rows(spark: SparkSession, data_dir: str, keep: Column | None = None) -> DataFrame:
    """Live model B scores, members matched by snake_case name, with their identity."""
    logs = store_logs(spark, data_dir, [m.RECOMMEND_STORE])
    checked = m.check_scores(logs, "batch_model_b", m.MODEL_B_V2_FIELDS, snake=True)
    return _items(checked, m.MODEL_B_V2_COLUMNS, keep)


def assigning_rows(spark: SparkSession, data_dir: str, keep: Column | None = None) -> DataFrame:
    """Assignment score elements up to the first bad one, with their identity."""
    checked = m.check_assigning(store_logs(spark, data_dir, [m.ASSIGNING_STORE]))
    return _items(checked, m.ASSIGNING_COLUMNS, keep)


def trial_request_index_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trial-request dataset's rows (batch form of the streaming job)."""
    return trial_request_rows(spark, data_dir).select(*m.TRIAL_REQUEST_COLUMNS, "dt")


def trial_lesson_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lesson-time responses of the matching service: the first assigned teacher of each."""
    return trial_lesson_response_rows(spark, data_dir).select(*m.LESSON_RESPONSE_COLUMNS, "dt")


def trial_batch_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch responses of the matching service: one row per batch and offered teacher."""
    return trial_batch_response_rows(spark, data_dir).select(*m.BATCH_RESPONSE_COLUMNS, "dt")


def recommend_model_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model A teacher scores, one row per scored teacher."""
    return model_a_rows(spark, data_dir).select(*m.MODEL_A_COLUMNS, "dt")


def recommend_model_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deprecated model B parse, one row per scored teacher (order id 0 when absent)."""
    return model_b_rows(spark, data_dir).select(*m.MODEL_B_COLUMNS, "dt")


def recommend_model_b_v2(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live model B parse: 42 features and scores per scored teacher."""
    return model_b_v2_rows(spark, data_dir).select(*m.MODEL_B_V2_COLUMNS, "dt")


def assigning_model_index_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The assigning-model dataset's rows (batch form of the streaming job)."""
    return assigning_rows(spark, data_dir).select(*m.ASSIGNING_COLUMNS, "dt")


def repair_truncated_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model A score logs that needed closing after their last complete teacher."""
    return dedupe_rows(m.check_repairs(store_logs(spark, data_dir, [m.RECOMMEND_STORE])))


def _route_counts(logs: DataFrame, route) -> DataFrame:
    dt = F.coalesce(F.translate(F.substring(field("time"), 1, 10), "-", ""), F.lit(""))
    routed = dedupe_rows(logs.select(*LOG_KEY, dt.alias("dt"), route.alias("route")))
    return routed.groupBy("dt", "route").agg(F.count(F.lit(1)).alias("logs"))


def trial_response_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """INFO response logs per day and route."""
    logs = store_logs(spark, data_dir, [m.RESPONSE_STORE]).where(field("level") == "INFO")
    return _route_counts(logs, m.response_route(field("message")))


def trial_recommend_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score logs per day and route (the func field)."""
    logs = store_logs(spark, data_dir, [m.RECOMMEND_STORE])
    return _route_counts(logs, m.recommend_route(field("func")))


def trial_request_teacher_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions, distinct orders and distinct students per day and candidate teacher."""
    rows = trial_request_rows(spark, data_dir)
    return rows.groupBy("dt", "teacher_id").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct(F.when(F.col("student_id") != 0, F.col("student_id"))).alias("students"),
    )


def recommend_top_teacher_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best-scored model A teacher per order and batch (NaN lowest, ties to the
    smallest teacher id), with the number of distinct candidates."""
    rows = model_a_rows(spark, data_dir).where(F.col("order_id") != 0)
    # Spark orders NaN above every number; rank it below instead.
    score_rank = F.when(F.isnan("final_score"), F.lit(float("-inf"))).otherwise(F.col("final_score"))
    real = (~F.isnan("final_score")).cast("int")
    order = F.struct(score_rank.alias("s"), real.alias("n"), (-F.col("teacher_id").cast("bigint")).alias("t"))
    return rows.groupBy("order_id", "batch").agg(
        F.max_by(F.struct("teacher_id", "final_score"), order).alias("top"),
        F.count_distinct("teacher_id").alias("candidates"),
        F.max("date_time").alias("scored_at"),
    ).select(
        "order_id",
        "batch",
        F.col("top.teacher_id").alias("teacher_id"),
        F.col("top.final_score").alias("final_score"),
        "candidates",
        "scored_at",
    )


def assigned_teacher_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of each assigned teacher among the model A scores of its order known when it was assigned."""
    kept = [*LOG_KEY, "date_time", "order_id", "teacher_id", "code"]
    assigned = trial_lesson_response_rows(spark, data_dir).where("order_id <> 0").select(*kept)
    scores = model_a_rows(spark, data_dir).select("order_id", "teacher_id", "date_time", "final_score")
    return ranks_at_time(assigned, scores, "order_id", "teacher_id", "date_time", "final_score", kept)


def matching_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted requests for a known order, one row per log, with their time and number of candidates."""
    checked = m.check_trial_request(store_logs(spark, data_dir, [m.REQUEST_STORE])).where(F.col(REASON).isNull())
    order = F.when(F.col("o_order_id").rlike(PLAIN_INT), F.col("o_order_id").try_cast("bigint"))
    at = utc_millis(F.col("date_time"), comma_fraction=True)
    rows = checked.select(*LOG_KEY, order.alias("order_id"), F.size("items").cast("bigint").alias("candidates"), at.alias("at"))
    return dedupe_rows(rows, keep=F.col("order_id") != 0)


def matching_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses that name a teacher, one row per log, with ``answer`` as a struct that sorts by time and arrival."""
    logs = store_logs(spark, data_dir, [m.RESPONSE_STORE])
    lesson = m.check_trial_lesson_response(logs).where(F.col(REASON).isNull())
    batch = m.check_trial_batch_response(logs).where(F.col(REASON).isNull() & (F.size("items") > 0))
    at = utc_millis(F.col("date_time"), comma_fraction=True)

    def part(rows: DataFrame, order: str, code: str, kind: str) -> DataFrame:
        answer = F.struct(at.alias("at"), *LOG_KEY, F.lit(kind).alias("kind"), F.col(code).alias("code"))
        return rows.select(*LOG_KEY, F.col(order).cast("bigint").alias("order_id"), at.alias("at"), answer.alias("answer"))

    both = part(lesson, "order_id", "code", "lesson").unionByName(part(batch, "o_order_id", "o_code", "batch"))
    return dedupe_rows(both, keep=F.col("at").isNotNull())


def trial_request_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first answer to each teacher-matching request, and how long it took; nulls where none came.

    An answer is any later response of the same order. One may serve several requests.
    """
    requests, answers = matching_requests(spark, data_dir), matching_answers(spark, data_dir)
    events = checkpointed(requests.unionByName(answers, allowMissingColumns=True))
    found, answer = first_answers(events, "order_id", "at", "answer"), F.col("answer")
    return found.select(
        *LOG_KEY,
        "order_id",
        "candidates",
        F.col("at").alias("requested_at"),
        answer["at"].alias("answered_at"),
        answer["kind"].alias("answer"),
        answer["code"].alias("code"),
        (F.unix_millis(answer["at"]) - F.unix_millis("at")).alias("wait_ms"),
    )


def trial_response_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses (source logs) and rows per day, kind and result code."""
    lesson = trial_lesson_response_rows(spark, data_dir).select(
        *LOG_KEY, "dt", "code", F.lit("lesson").alias("kind")
    )
    batch = trial_batch_response_rows(spark, data_dir).select(
        *LOG_KEY, "dt", "code", F.lit("batch").alias("kind")
    )
    both = lesson.unionByName(batch)
    return both.groupBy("dt", "kind", "code").agg(
        F.count_distinct(*LOG_KEY).alias("responses"),
        F.count(F.lit(1)).alias("rows"),
    )


def trial_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: distinct teachers requested, scored and offered, and when first seen.

    The three inputs are unioned and aggregated twice (per order and teacher,
    then per order) instead of joined, so each stage shuffles partial
    aggregates only.
    """
    req = trial_request_rows(spark, data_dir)
    req_order = F.when(F.col("order_id").rlike(PLAIN_INT), F.col("order_id").try_cast("bigint"))
    tagged = (
        req.select(req_order.alias("order_id"), "teacher_id", "date_time", F.lit(1).alias("src"))
        .unionByName(
            model_a_rows(spark, data_dir).select(
                F.col("order_id").cast("bigint").alias("order_id"), "teacher_id", "date_time", F.lit(2).alias("src")
            )
        )
        .unionByName(
            trial_batch_response_rows(spark, data_dir).select(
                F.col("order_id").cast("bigint").alias("order_id"), "teacher_id", "date_time", F.lit(3).alias("src")
            )
        )
    ).where(F.col("order_id").isNotNull() & (F.col("order_id") != 0))
    per_teacher = tagged.groupBy("order_id", "teacher_id").agg(
        F.max((F.col("src") == 1).cast("int")).alias("r"),
        F.max((F.col("src") == 2).cast("int")).alias("s"),
        F.max((F.col("src") == 3).cast("int")).alias("o"),
        F.min("date_time").alias("first_seen"),
    )
    return per_teacher.groupBy("order_id").agg(
        F.sum("r").cast("bigint").alias("requested"),
        F.sum("s").cast("bigint").alias("scored"),
        F.sum("o").cast("bigint").alias("offered"),
        F.sum(F.col("r") * F.col("o")).cast("bigint").alias("both"),
        F.min("first_seen").alias("first_seen"),
    )


def recommend_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, mean and approximate median and 90th percentile of model A final scores
    per day and model version."""
    rows = model_a_rows(spark, data_dir).where(~F.isnan("final_score"))
    q = F.percentile_approx("final_score", [0.5, 0.9], 10000)
    return rows.groupBy("dt", "version").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("final_score").alias("mean_score"), q.alias("q")
    ).select("dt", "version", "rows", "mean_score", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def teacher_exposure_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model A scorings, batch offers and distinct scored orders per day and teacher."""
    scored = model_a_rows(spark, data_dir).select("dt", "teacher_id", "order_id", F.lit(True).alias("is_score"))
    offered = trial_batch_response_rows(spark, data_dir).select(
        "dt", "teacher_id", F.lit(None).cast("int").alias("order_id"), F.lit(False).alias("is_score")
    )
    both = scored.unionByName(offered)
    return both.groupBy("dt", "teacher_id").agg(
        F.count(F.when(F.col("is_score"), True)).alias("scored"),
        F.count(F.when(~F.col("is_score"), True)).alias("offered"),
        F.count_distinct(F.when(F.col("is_score") & (F.col("order_id") != 0), F.col("order_id"))).alias(
            "orders_scored"
        ),
    )


def assigning_probability_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elements, distinct orders and mean model probabilities per day."""
    rows = assigning_rows(spark, data_dir)
    return rows.groupBy("dt").agg(
        F.count(F.lit(1)).alias("elements"),
        F.count_distinct(F.when(F.col("order_id") != 0, F.col("order_id"))).alias("orders"),
        F.avg("rf_prob").alias("mean_rf"),
        F.avg("gbdt_prob").alias("mean_gbdt"),
        F.avg("xgb_prob").alias("mean_xgb"),
        F.avg("lgb_prob").alias("mean_lgb"),
        F.avg("catboost_prob").alias("mean_catboost"),
    )


def _json_long_sql(value: str) -> str:
    """DuckDB: a JSON number or quoted number as BIGINT, truncated; NULL otherwise."""
    text = (
        f"(CASE WHEN json_type({value}) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST({value} AS VARCHAR) "
        f"WHEN json_type({value}) = 'VARCHAR' THEN json_extract_string({value}, '$') END)"
    )
    return (
        f"(CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS BIGINT) "
        f"WHEN regexp_full_match({text}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST(trunc(TRY_CAST({text} AS DOUBLE)) AS BIGINT) END)"
    )


def _json_int_ok_sql(value: str) -> str:
    """DuckDB: the member is absent, null, or an integer in 32-bit range."""
    return (
        f"({value} IS NULL OR json_type({value}) = 'NULL' "
        f"OR {_json_long_sql(value)} BETWEEN -2147483648 AND 2147483647)"
    )


# Reference SQL (DuckDB): mentions, orders and students per day and candidate teacher,
# from the first figure of each INFO request; a null teacher ends the list.
REQUEST_TEACHER_COUNTS_SQL = """
WITH once AS (SELECT * FROM log_groups QUALIFY row_number() OVER (PARTITION BY batch_seq, group_pos) = 1),
logs AS (SELECT unnest(logs) AS log FROM once WHERE logstore = 'trial-request'),
fields AS (
    SELECT list_filter(log.contents, lambda x: x.key = 'time' AND x.value IS NOT NULL)[-1].value AS time,
           list_filter(log.contents, lambda x: x.key = 'level' AND x.value IS NOT NULL)[-1].value AS level,
           list_filter(log.contents, lambda x: x.key = 'message' AND x.value IS NOT NULL)[-1].value AS m
    FROM logs
),
requests AS (
    SELECT time, m, json_extract(m, '$.figures') AS figures, json_extract(m, '$.figures[0]') AS f0
    FROM fields
    WHERE level = 'INFO' AND time IS NOT NULL AND time <> '' AND m IS NOT NULL
      AND json_valid(m) AND json_type(m) = 'OBJECT'
),
firsts AS (
    SELECT time, m, f0, json_extract(f0, '$.teacher_ids') AS tj, json_extract(f0, '$.student_id') AS sj,
           json_extract(m, '$.count') AS cj
    FROM requests
    WHERE json_type(figures) = 'ARRAY' AND json_array_length(figures) > 0 AND json_type(f0) = 'OBJECT'
),
lists AS (
    SELECT time, json_extract_string(f0, '$.order_id') AS order_id,
           CASE WHEN sj IS NULL OR json_type(sj) = 'NULL' THEN 0 ELSE """ + _json_long_sql("sj") + """ END AS student_id,
           CASE WHEN tj IS NULL OR json_type(tj) = 'NULL' THEN CAST([] AS JSON[])
                WHEN json_type(tj) = 'ARRAY' THEN CAST(tj AS JSON[]) END AS elems,
           """ + _json_int_ok_sql("sj") + """ AND """ + _json_int_ok_sql("cj") + """ AS scalars_ok
    FROM firsts
),
checked AS (
    SELECT *,
           list_transform(elems, lambda x: json_type(x) = 'NULL') AS nulls,
           list_transform(elems, lambda x: """ + _json_long_sql("x") + """) AS ints,
           list_bool_or(list_transform(elems, lambda x: NOT """ + _json_int_ok_sql("x") + """)) AS any_bad
    FROM lists
),
kept AS (
    SELECT time, order_id, student_id,
           list_slice(ints, 1, coalesce(nullif(list_position(nulls, true), 0), len(ints) + 1) - 1) AS teachers
    FROM checked
    WHERE elems IS NOT NULL AND scalars_ok AND NOT coalesce(any_bad, false)
),
rows AS (SELECT replace(substr(time, 1, 10), '-', '') AS dt, order_id, student_id, unnest(teachers) AS teacher_id FROM kept)
SELECT dt, CAST(teacher_id AS INTEGER) AS teacher_id, count(*) AS mentions, count(DISTINCT order_id) AS orders,
       count(DISTINCT CASE WHEN student_id <> 0 THEN student_id END) AS students
FROM rows GROUP BY ALL
"""


# Reference SQL (DuckDB): lesson-time responses with their first assigned teacher;
# ``data`` may be an object or a string holding one.
LESSON_RESPONSE_SQL = """
WITH once AS (SELECT * FROM log_groups QUALIFY row_number() OVER (PARTITION BY batch_seq, group_pos) = 1),
logs AS (SELECT unnest(logs) AS log FROM once WHERE logstore = 'trial-response'),
fields AS (
    SELECT list_filter(log.contents, lambda x: x.key = 'time' AND x.value IS NOT NULL)[-1].value AS time,
           list_filter(log.contents, lambda x: x.key = 'level' AND x.value IS NOT NULL)[-1].value AS level,
           list_filter(log.contents, lambda x: x.key = 'message' AND x.value IS NOT NULL)[-1].value AS m
    FROM logs
),
outer_objects AS (
    SELECT time, trim(m) AS o, json_extract(trim(m), '$.data') AS data
    FROM fields
    WHERE level = 'INFO' AND contains(m, 'lesson_begin_time') AND NOT contains(m, 'batches')
      AND time IS NOT NULL AND time <> '' AND json_valid(trim(m)) AND json_type(trim(m)) = 'OBJECT'
),
payloads AS (
    SELECT time, o,
           CASE WHEN json_type(data) = 'OBJECT' THEN data
                WHEN json_type(data) = 'VARCHAR' AND json_valid(json_extract_string(data, '$'))
                     AND json_type(json_extract_string(data, '$')) = 'OBJECT' THEN json(json_extract_string(data, '$'))
           END AS d
    FROM outer_objects
),
members AS (
    SELECT time, o, d, json_extract(d, '$.teacher_id') AS tj, json_extract(o, '$.code') AS cj,
           json_extract(d, '$.order_id') AS oj, json_extract(d, '$.notice_type') AS nj
    FROM payloads WHERE d IS NOT NULL
),
teachers AS (
    SELECT *, CAST(tj AS JSON[]) AS elems FROM members
    WHERE json_type(tj) = 'ARRAY' AND json_array_length(tj) > 0 AND json_type(json_extract(tj, '$[0]')) <> 'NULL'
)
SELECT time AS date_time, json_extract_string(d, '$.lesson_begin_time') AS lesson_begin_time,
       CAST(CASE WHEN oj IS NULL OR json_type(oj) = 'NULL' THEN 0 ELSE """ + _json_long_sql("oj") + """ END AS INTEGER) AS order_id,
       CAST(""" + _json_long_sql("elems[1]") + """ AS INTEGER) AS teacher_id,
       CAST(CASE WHEN cj IS NULL OR json_type(cj) = 'NULL' THEN 0 ELSE """ + _json_long_sql("cj") + """ END AS INTEGER) AS code,
       CAST(CASE WHEN nj IS NULL OR json_type(nj) = 'NULL' THEN 0 ELSE """ + _json_long_sql("nj") + """ END AS INTEGER) AS notice_type,
       json_extract_string(o, '$.message') AS message,
       replace(substr(time, 1, 10), '-', '') AS dt
FROM teachers
WHERE """ + " AND ".join(_json_int_ok_sql(v) for v in ("oj", "cj", "nj")) + """
  AND NOT coalesce(list_bool_or(list_transform(elems, lambda x: NOT """ + _json_int_ok_sql("x") + """)), false)
"""


def _int_or_zero_sql(value: str) -> str:
    return f"CAST(CASE WHEN {value} IS NULL OR json_type({value}) = 'NULL' THEN 0 ELSE {_json_long_sql(value)} END AS INTEGER)"


# Reference SQL (DuckDB): one row per batch and offered teacher, in order; a null batch,
# a null or missing teacher list or a null teacher ends the rows of that response.
BATCH_RESPONSE_SQL = """
WITH once AS (SELECT * FROM log_groups QUALIFY row_number() OVER (PARTITION BY batch_seq, group_pos) = 1),
logs AS (SELECT unnest(logs) AS log FROM once WHERE logstore = 'trial-response'),
fields AS (
    SELECT list_filter(log.contents, lambda x: x.key = 'time' AND x.value IS NOT NULL)[-1].value AS time,
           list_filter(log.contents, lambda x: x.key = 'level' AND x.value IS NOT NULL)[-1].value AS level,
           list_filter(log.contents, lambda x: x.key = 'message' AND x.value IS NOT NULL)[-1].value AS m
    FROM logs
),
outer_objects AS (
    SELECT time, trim(m) AS o, json_extract(trim(m), '$.data') AS data
    FROM fields
    WHERE level = 'INFO' AND contains(m, 'batches') AND time IS NOT NULL AND time <> ''
      AND json_valid(trim(m)) AND json_type(trim(m)) = 'OBJECT'
),
payloads AS (
    SELECT time, o,
           CASE WHEN json_type(data) = 'OBJECT' THEN data
                WHEN json_type(data) = 'VARCHAR' AND json_valid(json_extract_string(data, '$'))
                     AND json_type(json_extract_string(data, '$')) = 'OBJECT' THEN json(json_extract_string(data, '$'))
           END AS d
    FROM outer_objects
),
members AS (
    SELECT time, o, d, json_extract(o, '$.code') AS cj, json_extract(d, '$.order_id') AS oj,
           json_extract(d, '$.notice_type') AS nj, json_extract(d, '$.batches') AS bj
    FROM payloads WHERE d IS NOT NULL
),
batches AS (
    SELECT *, CASE WHEN bj IS NULL OR json_type(bj) = 'NULL' THEN CAST([] AS JSON[])
                   WHEN json_type(bj) = 'ARRAY' THEN CAST(bj AS JSON[]) END AS bs
    FROM members
),
checked AS (
    SELECT *,
        list_bool_or(list_transform(bs, lambda b:
            json_type(b) <> 'NULL' AND (
                json_type(b) <> 'OBJECT'
                OR NOT """ + _json_int_ok_sql("json_extract(b, '$.batch')") + """
                OR NOT """ + _json_int_ok_sql("json_extract(b, '$.time_interval')") + """
                OR (json_extract(b, '$.teacher_ids') IS NOT NULL
                    AND json_type(json_extract(b, '$.teacher_ids')) NOT IN ('NULL', 'ARRAY'))
                OR (json_type(json_extract(b, '$.teacher_ids')) = 'ARRAY'
                    AND list_bool_or(list_transform(CAST(json_extract(b, '$.teacher_ids') AS JSON[]),
                                                    lambda t: NOT """ + _json_int_ok_sql("t") + """)))
            ))) AS any_bad,
        flatten(list_transform(bs, lambda b:
            CASE WHEN json_type(b) <> 'OBJECT' OR json_extract(b, '$.teacher_ids') IS NULL
                      OR json_type(json_extract(b, '$.teacher_ids')) <> 'ARRAY'
                 THEN [struct_pack(stop := true, batch := NULL::INTEGER, ti := NULL::INTEGER, teacher := NULL::INTEGER)]
                 ELSE list_transform(CAST(json_extract(b, '$.teacher_ids') AS JSON[]), lambda t: struct_pack(
                          stop := json_type(t) = 'NULL',
                          batch := """ + _int_or_zero_sql("json_extract(b, '$.batch')") + """,
                          ti := """ + _int_or_zero_sql("json_extract(b, '$.time_interval')") + """,
                          teacher := CAST(""" + _json_long_sql("t") + """ AS INTEGER)))
            END)) AS pairs
    FROM batches
    WHERE bs IS NOT NULL AND """ + " AND ".join(_json_int_ok_sql(v) for v in ("oj", "cj", "nj")) + """
),
kept AS (
    SELECT *, list_slice(pairs, 1, coalesce(nullif(list_position(list_transform(pairs, lambda p: p.stop), true), 0),
                                            len(pairs) + 1) - 1) AS items
    FROM checked WHERE NOT coalesce(any_bad, false)
),
rows AS (SELECT *, unnest(items) AS item FROM kept)
SELECT time AS date_time, """ + _int_or_zero_sql("oj") + """ AS order_id, """ + _int_or_zero_sql("cj") + """ AS code,
       item.batch AS batch, item.teacher AS teacher_id, item.ti AS time_interval,
       """ + _int_or_zero_sql("nj") + """ AS notice_type, json_extract_string(o, '$.message') AS message,
       replace(substr(time, 1, 10), '-', '') AS dt
FROM rows
"""
