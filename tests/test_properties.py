"""Property tests: random log lines built from the formats' own fragments never fail a
parser, one-to-one parsers keep every candidate log as a row or a reject, and routing
gives every timed study log exactly one route. All generated text is made up."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import app_log, groups
from logetl.operators import app, classroom, matching, records, study
from logetl.operators.checked import REASON
from logetl.sources.logs import flatten_groups

FRAGMENTS = [
    "- ", "-", " ", "\t", "\t\t", "{", "}", "[", "]", '"', ":", ",", "_", "7", "55", "-3", "1.5", "x", "null",
    '"i"', '"direct"', '"quizId"', '"userId"', '"clientTime"', '"lessonPlanId"', '"clientId"', '"55_7_1"',
    '"currentTimeStamp"', '"2024-01-05 10:00:00.100"', "toQuiz", "[RoomEvent]", "[RtcEvent]", "[RtcList]",
    ">>>onClose!", "ACCESS", "[user-use-tablet]", "设置课件题目数量>>>>", "LessonPlanId55quizIdslessonPlanQuizIds",
    "[user-use-videoBypass]", "saveHomework", "😊", "\n",
]
messages = st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join)
times = st.sampled_from(["2024-01-05 10:00:00.123456", "2024-01-05 10:00:00,123", "2024-01-05", "", None])
lines = st.lists(st.tuples(messages, times), min_size=1, max_size=12)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def logs(spark, store, items):
    return flatten_groups(groups(spark, store, [app_log(m, time=t) for m, t in items]))


@SETTINGS
@given(lines)
def test_one_to_one_parsers_account_for_every_log(spark, items):
    for store, check in (
        (app.USER_ACTION_STORE, app.check_user_action),
        (app.HOMEWORK_STORE, app.check_homework_quiz),
        (records.STORE, records.check_learning_record),
    ):
        checked = check(logs(spark, store, items))
        assert checked.count() == len(items)
        good = checked.where(F.col(REASON).isNull())
        assert good.where(F.col("dt").isNull()).count() == 0


@SETTINGS
@given(lines)
def test_classroom_parsers_never_fail(spark, items):
    json_events = classroom.check_classroom(logs(spark, classroom.STORE, items))
    legacy = classroom.check_classroom_legacy(logs(spark, classroom.LEGACY_STORE, items))
    markers = [m for m, _ in items if any(k in m for k in ("RtcEvent", "RoomEvent", "RtcList", ">>>onClose"))]
    assert legacy.count() == len(markers)
    assert json_events.count() <= len(items)
    for df in (json_events, legacy):
        bad_ids = df.where(F.col(REASON).isNull() & F.col("lesson_plan_id").isNull())
        assert bad_ids.count() == 0


@SETTINGS
@given(lines)
def test_study_routes_are_exclusive_and_parsers_never_fail(spark, items):
    origin = study.study_origin(logs(spark, study.STORE, items))
    timed = [m for m, t in items if t]
    routes = [r[0] for r in origin.select("route").collect()]
    assert len(routes) == len(timed)
    assert set(routes) <= {"access", "robot_pad", "lesson_quiz", "video_bypass", "others"}
    routed = sum(
        df.select("batch_seq").distinct().count()
        for df in (
            study.check_study_access(origin),
            study.check_study_robot_pad(origin),
            study.check_study_lesson_quiz_map(origin),
            study.check_study_video_bypass(origin),
        )
    )
    assert routed == sum(1 for r in routes if r != "others")


@SETTINGS
@given(lines)
def test_matching_parsers_never_fail(spark, items):
    for store, check in (
        (matching.REQUEST_STORE, matching.check_trial_request),
        (matching.RESPONSE_STORE, matching.check_trial_batch_response),
        (matching.ASSIGNING_STORE, matching.check_assigning),
    ):
        checked = check(logs(spark, store, items))
        matching.explode_items(checked, ["date_time"]).count()
