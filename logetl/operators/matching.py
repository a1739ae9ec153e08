"""Teacher-matching service logs: requests, responses, model scores and assignments.

Messages are bare JSON. The ``data`` member of a response is either an object
or a string holding one; both parse the same way because a string member of a
``map<string,string>`` holds its decoded text and an object member its JSON
text.

Jobs that emit several rows per log return one row per log with an ``items``
array; ``explode_items`` turns the accepted ones into rows. Typing follows the
service's binder: numbers or quoted numbers, fractions truncated, missing
numbers 0 and missing text NULL. A value of another kind rejects the whole
log, and where the binder stopped at a null element, the rows before it are
kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logetl.functions.json import (
    Field,
    coerce,
    first_index,
    json_array,
    json_int,
    json_object,
    snake_entries,
    snake_map,
    typed_fields,
    typed_struct_sql,
    written_text,
)
from logetl.functions.session import per_session
from logetl.functions.text import day_key, jvm_trim
from logetl.operators.checked import REASON, computed_once, first_failure, kept_message
from logetl.operators.filters import level_is
from logetl.operators.routing import route_by_marker, route_by_value
from logetl.sources.logs import LOG_KEY, field

REQUEST_STORE = "trial-request"
RESPONSE_STORE = "trial-response"
RECOMMEND_STORE = "trial-recommend"
ASSIGNING_STORE = "trial-assigning"

# Response routes: the first marker the message contains.
RESPONSE_ROUTES = [("batches", "batches"), ("lesson_begin_time", "lesson_begin_time")]

# Recommendation routes: the exact value of the log's func field.
RECOMMEND_FUNCS = ["batch_model_a", "batch_model_b", "assigning_model"]

# Closing text appended to a model A payload cut off after a teacher object.
REPAIR_SUFFIX = "]}}"

KEEP = [*LOG_KEY, "arrival_time", "log_time", "contents"]

# Model A score record: one typed column per member of a scored teacher object.
MODEL_A_FIELDS = [
    Field("order_id", "int"),
    Field("student_id", "int"),
    Field("y_proba_model1", "double"),
    Field("y_proba_model2", "double"),
    Field("teacher_id", "int"),
    Field("batch", "int"),
    Field("teacher_job_type", "int"),
    Field("filled_new_rate", "int"),
    Field("filled_new_student_city_class", "int"),
    Field("filled_new_teacher_city_class", "int"),
    Field("y_proba_xgb", "double"),
    Field("y_proba_gbdt", "double"),
    Field("y_proba_rf", "double"),
    Field("score_minmax", "double"),
    Field("final_score", "double"),
    Field("three_score_minmax", "double"),
    Field("three_final_score", "double"),
    Field("trial_lesson_count", "int"),
    Field("trial_success_rate", "double"),
    Field("refined_trial_success_rate", "double"),
]

# Deprecated model B record: column, type and, where it differs, the JSON member.
MODEL_B_FIELDS = [
    Field("student_id", "int"),
    Field("student_no", "int"),
    Field("order_id", "int"),
    Field("new_student_city_class", "int", "new_student_City_Class"),
    Field("new_student_source", "int", "new_studentSource"),
    Field("cross_sex", "int"),
    Field("new_new_student_sex", "int", "new_new_studentSex"),
    Field("new_student_present_province", "int", "new_studentPresentProvince"),
    Field("subject_id", "int", "subjectId"),
    Field("grade_subject", "int"),
    Field("new_student_grade", "int", "new_studentGrade"),
    Field("new_exam_year", "int", "new_examYear"),
    Field("senior_school_info", "int", "seniorSchoolInfo"),
    Field("score_mean", "double"),
    Field("enable_trial_count", "int", "enableTrialCount"),
    Field("new_senior_class_info", "int", "new_seniorClassInfo"),
    Field("new_class_rank", "int", "new_classRank"),
    Field("new_grade_rank", "int", "new_gradeRank"),
    Field("have_after_plan", "int", "haveAfterPlan"),
    Field("new_self_evaluation", "int", "new_selfEvaluation"),
    Field("new_learning_target", "int", "new_learningTarget"),
    Field("province_byphone", "int"),
    Field("new_coil_in", "int"),
    Field("new_new_self_evaluation", "double", "new_new_selfEvaluation"),
    Field("effective_communication_count", "int", "effectiveCommunicationCount"),
    Field("first_trial_course", "int", "firstTrialCourse"),
    Field("score_min", "double"),
    Field("score_max", "double"),
    Field("filled_new_student_city_class", "int", "filled_new_student_City_Class"),
    Field("teacher_id", "int"),
    Field("teacher_sex", "int", "teacherSex"),
    Field("teacher_job_type", "int", "teacherJobType"),
    Field("new_teacher_city_class", "int", "new_teacher_City_Class"),
    Field("new_new_teached_age", "int"),
    Field("new_teacher_age", "int", "new_teacherAge"),
    Field("teached_official_student_count", "int", "teachedOfficialStudentCount"),
    Field("new_teacher_daily_audition_count", "double"),
    Field("new_college_type", "int", "new_collegeType"),
    Field("real_new_rate", "double"),
    Field("new_teacher_trial_course_count", "int", "new_teacherTrialCourseCount"),
    Field("new_teacher_plan_course_interval", "double", "new_teacherPlanCourseInterval"),
    Field("teached_trial_success_student_count", "int", "teachedTrialSuccessStudentCount"),
    Field("teacher_audition_success_rate", "double"),
    Field("new_teacher_daily_audition_success_count", "double"),
    Field("lm_informal_teached_lesson_count", "int"),
    Field("taught_total_time", "int"),
    Field("first_tkod_tifl_count", "double"),
    Field("teached_trial_course_count", "int", "teachedTrialCourseCount"),
    Field("filled_new_rate", "int"),
    Field("filled_new_teacher_city_class", "int", "filled_new_teacher_City_Class"),
    Field("trial_success_count", "int"),
    Field("refined_trial_success_rate", "double"),
    Field("filled_province_byphone", "int"),
    Field("filled_new_student_source", "int", "filled_new_studentSource"),
    Field("filled_senior_school_info", "int", "filled_seniorSchoolInfo"),
    Field("filled_new_class_rank", "int", "filled_new_classRank"),
    Field("filled_new_new_rate", "int"),
    Field("filled_new_coil_in", "int"),
    Field("y_proba_rf", "double"),
    Field("y_proba_xgb", "double"),
    Field("y_proba_gbdt", "double"),
    Field("y_proba_catboost", "double"),
    Field("final_score", "double"),
    Field("minmax_score", "double"),
    Field("batch", "int"),
]

# Live model B record; members are matched by their snake_case form.
MODEL_B_V2_FIELDS = [
    Field("teacher_id", "int"),
    Field("student_grade", "int"),
    Field("know_origin_discretize", "int"),
    Field("coil_in_discretize", "int"),
    Field("know_origin", "int"),
    Field("apply_user_id", "int"),
    Field("student_province_byphone", "int"),
    Field("subject_type", "int"),
    Field("is_teacher_college", "double"),
    Field("his_success_rate", "double"),
    Field("history_rate_bystudent", "double"),
    Field("history_rate_bycontract", "double"),
    Field("l3m_sucess_rate", "double"),
    Field("before_20181201_sale_trial_suc_count", "int"),
    Field("sucess_rate", "double"),
    Field("score_mean", "double"),
    Field("sale_trial_total_count", "int"),
    Field("score_min", "double"),
    Field("lm_sale_success_rate", "double"),
    Field("history_trail_suc_cnt_bycontract", "int"),
    Field("student_city_class_detail", "int"),
    Field("sale_success_rate", "double"),
    Field("day", "int"),
    Field("teacher_work_year", "double"),
    Field("exam_scores", "double"),
    Field("l3m_taught_trial_student_cnt", "int"),
    Field("l3m_teacher_submit_hw_cnt", "int"),
    Field("l3m_teacher_hw_cnt", "int"),
    Field("l3m_teacher_correct_hw_cnt", "int"),
    Field("l3m_hw_submit_rate", "double"),
    Field("l3m_hw_correct_rate", "double"),
    Field("l3m_student_relative", "double"),
    Field("l3m_taught_official_student_cnt", "int"),
    Field("teacher_job_type", "int"),
    Field("y_proba_rf", "double"),
    Field("y_proba_xgb", "double"),
    Field("y_proba_gbdt", "double"),
    Field("y_proba_lgb", "double"),
    Field("y_proba_catboost", "double"),
    Field("final_score", "double"),
    Field("minmax_score", "double"),
    Field("batch", "int"),
]

# Assignment score element; members are matched by their snake_case form.
ASSIGNING_FIELDS = [
    Field("student_id", "int"),
    Field("order_id", "int"),
    Field("teacher_id", "int"),
    Field("province_byphone", "int"),
    Field("new_student_source", "int"),
    Field("first_trial_course", "int"),
    Field("senior_school_info", "int"),
    Field("new_student_grade", "int"),
    Field("grade_subject", "int"),
    Field("new_class_rank", "int"),
    Field("new_new_student_sex", "int"),
    Field("teacher_sex", "double"),
    Field("new_student_city_class", "int"),
    Field("new_teacher_plan_course_interval", "int"),
    Field("teached_trial_course_count", "int"),
    Field("effective_communication_count", "int"),
    Field("score_mean", "double"),
    Field("score_min", "double"),
    Field("new_learning_target", "int"),
    Field("teacher_audition_success_rate", "int"),
    Field("new_new_teached_age", "double"),
    Field("new_teacher_daily_audition_count", "double"),
    Field("new_teacher_daily_audition_success_count", "int"),
    Field("new_new_self_evaluation", "double"),
    Field("new_new_rate", "double"),
    Field("new_coil_in", "int"),
    Field("lm_informal_teached_lesson_count", "int"),
    Field("taught_total_time", "int"),
    Field("first_tkod_tifl_count", "int"),
    Field("teached_trial_success_student_count", "int"),
    Field("rf_prob", "double"),
    Field("gbdt_prob", "double"),
    Field("xgb_prob", "double"),
    Field("lgb_prob", "double"),
    Field("catboost_prob", "double"),
]

# Members of the score payload's outer object that override each teacher's own.
OUTER_FIELDS = [Field("version", "text"), Field("code", "int"), Field("message", "text")]

# Output columns of the matching jobs, in record order.
TRIAL_REQUEST_COLUMNS = [
    "date_time",
    "order_id",
    "student_id",
    "teacher_id",
    "count",
    "earliest_lesson_begin_time",
    "earliest_lesson_end_time",
]
LESSON_RESPONSE_COLUMNS = [
    "date_time",
    "lesson_begin_time",
    "order_id",
    "teacher_id",
    "code",
    "notice_type",
    "message",
]
BATCH_RESPONSE_COLUMNS = [
    "date_time",
    "order_id",
    "code",
    "batch",
    "teacher_id",
    "time_interval",
    "notice_type",
    "message",
]


def _fields_of(fields: list[Field]) -> list[str]:
    return [f.name for f in fields]


MODEL_A_COLUMNS = ["date_time", *_fields_of(MODEL_A_FIELDS), "version", "code", "message"]
MODEL_B_COLUMNS = ["date_time", *_fields_of(MODEL_B_FIELDS), "version", "code", "message"]
MODEL_B_V2_COLUMNS = ["date_time", *_fields_of(MODEL_B_V2_FIELDS), "version", "code", "message"]
ASSIGNING_COLUMNS = ["date_time", *_fields_of(ASSIGNING_FIELDS)]


def has_time() -> Column:
    """The log has a non-empty time field."""
    time = field("time")
    return time.isNotNull() & (time != "")


def _any(array: Column, predicate) -> Column:
    return F.coalesce(F.exists(array, predicate), F.lit(False))


def _bad_ints(items: Column) -> Column:
    """Some non-null element of a JSON array is not an integer."""
    return _any(items, lambda x: x.isNotNull() & json_int(x).isNull())


def _present_not_array(text: Column, parsed: Column) -> Column:
    return text.isNotNull() & parsed.isNull()


def _until_null(items: Column) -> Column:
    """The elements before the first NULL element."""
    return F.slice(items, 1, first_index(F.transform(items, lambda x: x.isNull())))


def _date_select(columns: list[Column], reason: Column) -> list:
    time = field("time")
    return [
        *LOG_KEY,
        "arrival_time",
        "log_time",
        time.alias("date_time"),
        *columns,
        day_key(time).alias("dt"),
        kept_message(),
        reason.alias(REASON),
    ]


def explode_items(checked: DataFrame, columns: list[str]) -> DataFrame:
    """Accepted logs' items as rows, with ``elem_pos`` for their identity."""
    good = checked.where(F.col(REASON).isNull())
    exploded = good.select(
        *LOG_KEY,
        "arrival_time",
        "log_time",
        "date_time",
        "dt",
        *[c for c in good.columns if c.startswith("o_")],
        F.posexplode("items").alias("elem_pos", "item"),
    )
    rest = [c for c in columns if c != "date_time"]
    select = []
    for name in rest:
        if f"o_{name}" in exploded.columns:
            select.append(F.col(f"o_{name}").alias(name))
        else:
            select.append(F.col("item")[name].alias(name))
    return exploded.select(*LOG_KEY, "elem_pos", "arrival_time", "log_time", "date_time", *select, "dt")


@per_session
def _request_columns() -> tuple[list, list, list, list, list]:
    outer = [json_object(field("message")).alias("o")]
    figures = [json_array(F.col("o")["figures"]).alias("figures")]
    first = [json_object(F.get(F.col("figures"), 0)).alias("f0")]
    f0 = F.col("f0")
    teachers = [json_array(f0["teacher_ids"]).alias("tids")]
    tids = F.col("tids")
    student, student_bad = coerce(f0["student_id"], "int")
    count, count_bad = coerce(F.col("o")["count"], "int")
    reason = first_failure(
        (~has_time(), "time"),
        (F.col("o").isNull(), "json"),
        (F.col("figures").isNull() | (F.size(F.col("figures")) == 0) | f0.isNull(), "figures"),
        (
            student_bad
            | count_bad
            | _present_not_array(f0["teacher_ids"], tids)
            | _bad_ints(tids),
            "type",
        ),
    )
    items = F.transform(
        _until_null(F.coalesce(tids, F.array().cast("array<string>"))),
        lambda t: F.struct(json_int(t).alias("teacher_id")),
    )
    text = lambda name: written_text(f0[name], name, field("message"))
    final = _date_select(
        [
            text("order_id").alias("o_order_id"),
            student.alias("o_student_id"),
            count.alias("o_count"),
            text("earliest_lesson_begin_time").alias("o_earliest_lesson_begin_time"),
            text("earliest_lesson_end_time").alias("o_earliest_lesson_end_time"),
            items.alias("items"),
        ],
        reason,
    )
    return outer, figures, first, teachers, final


def check_trial_request(logs: DataFrame) -> DataFrame:
    """Matching requests: one item per candidate teacher of the first figure."""
    outer, figures, first, teachers, final = _request_columns()
    logs = logs.where((F.col("logstore") == REQUEST_STORE) & level_is("INFO"))
    staged = computed_once(logs, KEEP, outer)
    staged = computed_once(staged, [*KEEP, "o"], figures)
    staged = computed_once(staged, [*KEEP, "o", "figures"], first)
    staged = computed_once(staged, [*KEEP, "o", "figures", "f0"], teachers)
    return staged.select(*final)


def response_route(message: Column) -> Column:
    """Route of a response: ``batches``, ``lesson_begin_time`` or ``others``."""
    return route_by_marker(message, RESPONSE_ROUTES)


@per_session
def _payload_columns() -> tuple[list, list]:
    return (
        [json_object(jvm_trim(field("message"))).alias("o")],
        [json_object(F.col("o")["data"]).alias("d")],
    )


def _response_payload(logs: DataFrame) -> DataFrame:
    outer, data = _payload_columns()
    return computed_once(computed_once(logs, KEEP, outer), [*KEEP, "o"], data)


@per_session
def _lesson_response_columns() -> tuple[Column, list, list]:
    message = field("message")
    keep = (F.col("logstore") == RESPONSE_STORE) & level_is("INFO") & (response_route(message) == "lesson_begin_time")
    o, d = F.col("o"), F.col("d")
    teachers = [json_array(d["teacher_id"]).alias("tids")]
    tids = F.col("tids")
    order, order_bad = coerce(d["order_id"], "int")
    notice, notice_bad = coerce(d["notice_type"], "int")
    code, code_bad = coerce(o["code"], "int")
    teacher = json_int(F.get(tids, 0))
    reason = first_failure(
        (~has_time(), "time"),
        (o.isNull() | d.isNull(), "json"),
        (tids.isNull() | (F.size(tids) == 0) | F.get(tids, 0).isNull(), "teacher"),
        (order_bad | notice_bad | code_bad | _bad_ints(tids), "type"),
    )
    final = _date_select(
        [
            d["lesson_begin_time"].alias("lesson_begin_time"),
            order.alias("order_id"),
            teacher.alias("teacher_id"),
            code.alias("code"),
            notice.alias("notice_type"),
            o["message"].alias("message"),
        ],
        reason,
    )
    return keep, teachers, final


def check_trial_lesson_response(logs: DataFrame) -> DataFrame:
    """Lesson-time responses: the first assigned teacher of each."""
    keep, teachers, final = _lesson_response_columns()
    payload = _response_payload(logs.where(keep))
    return computed_once(payload, [*KEEP, "o", "d"], teachers).select(*final)


@per_session
def _batch_response_columns() -> tuple[Column, list, list, list]:
    keep = (
        (F.col("logstore") == RESPONSE_STORE)
        & level_is("INFO")
        & F.coalesce(field("message").contains("batches"), F.lit(False))
    )
    o, d = F.col("o"), F.col("d")
    batches = [json_array(d["batches"]).alias("batches")]
    parsed_batches = [
        F.transform(
            F.coalesce(F.col("batches"), F.array().cast("array<string>")),
            lambda b: F.struct(
                b.isNotNull().alias("present"),
                json_object(b, trailing=True).alias("obj"),
                json_array(json_object(b, trailing=True)["teacher_ids"]).alias("tids"),
            ),
        ).alias("bs")
    ]
    bs = F.col("bs")

    def batch_bad(b: Column) -> Column:
        obj = b["obj"]
        return (b["present"] & obj.isNull()) | (
            obj.isNotNull()
            & (
                coerce(obj["batch"], "int")[1]
                | coerce(obj["time_interval"], "int")[1]
                | _present_not_array(obj["teacher_ids"], b["tids"])
                | _bad_ints(b["tids"])
            )
        )

    def pairs(b: Column) -> Column:
        obj = b["obj"]
        stop = F.array(
            F.struct(
                F.lit(True).alias("stop"),
                F.lit(None).cast("int").alias("batch"),
                F.lit(None).cast("int").alias("time_interval"),
                F.lit(None).cast("int").alias("teacher_id"),
            )
        )
        return F.when(obj.isNull() | b["tids"].isNull(), stop).otherwise(
            F.transform(
                b["tids"],
                lambda t: F.struct(
                    t.isNull().alias("stop"),
                    coerce(obj["batch"], "int")[0].alias("batch"),
                    coerce(obj["time_interval"], "int")[0].alias("time_interval"),
                    json_int(t).alias("teacher_id"),
                ),
            )
        )

    order, order_bad = coerce(d["order_id"], "int")
    notice, notice_bad = coerce(d["notice_type"], "int")
    code, code_bad = coerce(o["code"], "int")
    reason = first_failure(
        (~has_time(), "time"),
        (o.isNull() | d.isNull(), "json"),
        (
            order_bad
            | notice_bad
            | code_bad
            | _present_not_array(d["batches"], F.col("batches"))
            | _any(bs, batch_bad),
            "type",
        ),
    )
    flat = F.flatten(F.transform(bs, pairs))
    items = F.slice(flat, 1, first_index(F.transform(flat, lambda p: p["stop"])))
    final = _date_select(
        [
            order.alias("o_order_id"),
            code.alias("o_code"),
            notice.alias("o_notice_type"),
            o["message"].alias("o_message"),
            F.col("batches").isNotNull().alias("has_list"),
            items.alias("items"),
        ],
        reason,
    )
    return keep, batches, parsed_batches, final


def check_trial_batch_response(logs: DataFrame) -> DataFrame:
    """Batch responses: one item per batch and offered teacher, in order."""
    keep, batches, parsed_batches, final = _batch_response_columns()
    payload = _response_payload(logs.where(keep))
    staged = computed_once(payload, [*KEEP, "o", "d"], batches)
    staged = computed_once(staged, [*KEEP, "o", "d", "batches"], parsed_batches)
    return staged.select(*final)


def recommend_route(func: Column) -> Column:
    """Route of a score log: its func when it is a known model, else ``others``."""
    return route_by_value(func, RECOMMEND_FUNCS)


def repair_payload(message: Column) -> tuple[Column, Column, Column]:
    """(trimmed text, repaired flag, text to parse) of a model A score log.

    A payload that does not end in ``}]}}`` is kept through its last ``}``
    and closed with ``]}}``, so complete teacher objects survive.
    """
    text = jvm_trim(message)
    repaired = ~text.endswith("}]}}")
    keep = F.length(text) - F.length(F.substring_index(text, "}", -1))
    fixed = F.when(repaired, F.concat(F.substr(text, F.lit(1), keep), F.lit(REPAIR_SUFFIX))).otherwise(text)
    return text, repaired, fixed


def _score_candidates(logs: DataFrame, func: str) -> DataFrame:
    return logs.where((F.col("logstore") == RECOMMEND_STORE) & (field("func") == F.lit(func)))


@per_session
def _score_columns(fields: tuple[Field, ...], snake: bool, repair: bool) -> tuple[list, ...]:
    source = repair_payload(field("message"))[2] if repair else jvm_trim(field("message"))
    outer = [json_object(source, trailing=True).alias("o")]
    data = [json_object(F.col("o")["data"]).alias("d")]
    d = F.col("d")
    elements = [json_array(d["teacher_ids"]).alias("elems")]
    objects = [
        F.transform(
            F.coalesce(F.col("elems"), F.array().cast("array<string>")),
            lambda x: F.struct(
                x.isNotNull().alias("present"),
                (snake_entries(json_object(x, trailing=True)) if snake else json_object(x, trailing=True)).alias("obj"),
            ),
        ).alias("objs")
    ]
    renamed = [
        F.transform(
            F.col("objs"), lambda x: F.struct(x["present"].alias("present"), snake_map(x["obj"]).alias("obj"))
        ).alias("objs")
    ]
    element = typed_struct_sql("x.obj", list(fields), extra=(("present", "x.present"), ("is_obj", "x.obj IS NOT NULL")))
    typed = [F.expr(f"transform(objs, x -> {element})").alias("typed")]
    o = F.col("o")
    outer_columns, outer_bad = typed_fields(o, OUTER_FIELDS)
    reason = first_failure(
        (~has_time(), "time"),
        (o.isNull() | d.isNull(), "json"),
        (
            outer_bad
            | _present_not_array(d["teacher_ids"], F.col("elems"))
            | _any(F.col("typed"), lambda x: (x["present"] & ~x["is_obj"]) | (x["is_obj"] & x["_bad"])),
            "type",
        ),
    )
    typed_items = F.col("typed")
    kept = F.slice(typed_items, 1, first_index(F.transform(typed_items, lambda x: ~x["present"])))
    final = _date_select(
        [*[c.alias("o_" + n) for c, n in zip(outer_columns, ["version", "code", "message"])], F.col("elems").isNotNull().alias("has_list"), kept.alias("items")],
        reason,
    )
    return outer, data, elements, objects, renamed, typed, final


def check_scores(logs: DataFrame, func: str, fields: list[Field], snake: bool = False, repair: bool = False) -> DataFrame:
    """Model score logs: one item per scored teacher object in ``data.teacher_ids``."""
    outer, data, elements, objects, renamed, typed, final = _score_columns(tuple(fields), snake, repair)
    staged = computed_once(_score_candidates(logs, func), KEEP, outer)
    staged = computed_once(staged, [*KEEP, "o"], data)
    staged = computed_once(staged, [*KEEP, "o", "d"], elements)
    staged = computed_once(staged, [*KEEP, "o", "d", "elems"], objects)
    if snake:
        staged = computed_once(staged, [*KEEP, "o", "d", "elems"], renamed)
    staged = computed_once(staged, [*KEEP, "o", "d", "elems"], typed)
    return staged.select(*final)


@per_session
def _repair_columns() -> tuple[list, list]:
    text, repaired, fixed = repair_payload(field("message"))
    staged = [text.alias("text"), repaired.alias("repaired"), fixed.alias("fixed")]
    final = [
        *LOG_KEY,
        F.length("text").cast("int").alias("original_length"),
        F.length("fixed").cast("int").alias("repaired_length"),
        json_object(F.col("fixed"), trailing=True).isNotNull().alias("parses"),
    ]
    return staged, final


def check_repairs(logs: DataFrame) -> DataFrame:
    """Model A score logs whose payload was closed after its last complete teacher."""
    staged, final = _repair_columns()
    logs = _score_candidates(logs, "batch_model_a").where(field("message").isNotNull())
    return computed_once(logs, KEEP, staged).where(F.col("repaired")).select(*final)


@per_session
def _assigning_columns() -> tuple[list, ...]:
    arrays = [json_array(field("message")).alias("elems")]
    named = [
        F.transform(
            F.coalesce(F.col("elems"), F.array().cast("array<string>")),
            lambda x: snake_entries(json_object(x, trailing=True)),
        ).alias("named")
    ]
    objects = [F.transform(F.col("named"), lambda n: snake_map(n)).alias("objs")]
    element = typed_struct_sql("o", ASSIGNING_FIELDS, extra=(("is_obj", "o IS NOT NULL"),))
    typed = [F.expr(f"transform(objs, o -> {element})").alias("typed")]
    typed_items = F.col("typed")
    kept = F.slice(typed_items, 1, first_index(F.transform(typed_items, lambda x: ~x["is_obj"] | x["_bad"])))
    reason = first_failure((~has_time(), "time"), (F.col("elems").isNull(), "json"))
    return arrays, named, objects, typed, _date_select([kept.alias("items")], reason)


def check_assigning(logs: DataFrame) -> DataFrame:
    """Assignment score arrays: one item per element until the first bad one."""
    arrays, named, objects, typed, final = _assigning_columns()
    staged = computed_once(logs.where(F.col("logstore") == ASSIGNING_STORE), KEEP, arrays)
    staged = computed_once(staged, [*KEEP, "elems"], named)
    staged = computed_once(staged, [*KEEP, "elems"], objects)
    staged = computed_once(staged, [*KEEP, "elems"], typed)
    return staged.select(*final)
