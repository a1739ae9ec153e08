"""Worked examples for every log parser. All log lines here are made up for the tests."""

from pyspark.sql import functions as F

from conftest import app_log, groups, log
from logetl.operators import app, classroom, matching, records, study, web
from logetl.operators.checked import REASON, accepted
from logetl.sources.logs import flatten_groups

T = "\t"


def logs_of(spark, store, entries, **kw):
    return flatten_groups(groups(spark, store, entries, **kw))


def rows(df, columns):
    return [tuple(r) for r in df.select(*columns).collect()]


def test_nginx_access_checks_and_filters(spark):
    base = [("time_iso8601", "2024-01-05T10:00:00+08:00"), ("status", "200"), ("body_bytes_sent", "12"), ("request_time", "0.25")]
    entries = [
        log(base + [("uri", "/a")]),
        log(base + [("uri", "/in/x")]),
        log(base + [("uri", "/index")]),
        log([("time_iso8601", "2024-01-05T10:00:00+08:00"), ("status", "-"), ("body_bytes_sent", "12"), ("request_time", "0.25"), ("uri", "/b")]),
        log(base[:3] + [("request_time", "NaN"), ("uri", "/nan")]),
        log(base[:3] + [("request_time", "inf"), ("uri", "/inf")]),
        log([("time_iso8601", "2024-01-05T10:00"), ("status", "200"), ("body_bytes_sent", "12"), ("request_time", "1"), ("uri", "/short")]),
    ]
    checked = web.check_nginx_access(logs_of(spark, web.STORE, entries))
    kept = web.nginx_access(checked)
    got = sorted(rows(kept, ["uri", "date_time", "status", "body_bytes_sent", "http_cookie", "dt"]))
    assert got == [
        ("/a", "2024-01-05 10:00:00", 200, 12, "", "20240105"),
        ("/index", "2024-01-05 10:00:00", 200, 12, "", "20240105"),
        ("/nan", "2024-01-05 10:00:00", 200, 12, "", "20240105"),
    ]
    reasons = sorted(rows(checked.where(F.col(REASON).isNotNull()), ["uri", REASON]))
    assert reasons == [("/b", "status"), ("/inf", "request_time"), ("/short", "time")]


def test_user_action_json_and_coercion(spark):
    entries = [
        app_log('- {"userId":7,"action":"open","clientTime":1704448800123}', time="2024-01-05 10:00:00.123"),
        app_log('- {"userId":7'),
        app_log('- {"userId":"8","clientTime":1.9,"serverTime":"2020-01-01"}', time="2024-01-06 00:00:01.000"),
        app_log('- {"userId":"x"}'),
        app_log('- {"action":"a"}', time=""),
    ]
    checked = app.check_user_action(logs_of(spark, app.USER_ACTION_STORE, entries))
    good = accepted(checked, ["date_time", "user_id", "client_time", "action", "dt"])
    assert sorted(rows(good, good.columns)) == [
        ("2024-01-05 10:00:00.123", 7, 1704448800123, "open", "20240105"),
        ("2024-01-06 00:00:01.000", 8, 1, None, "20240106"),
    ]
    assert sorted(r[0] for r in rows(checked.where(F.col(REASON).isNotNull()), [REASON])) == ["json", "time", "type"]


def test_learn_action_allowlist_and_tab_pairs(spark):
    entries = [
        app_log("- saveHomework" + T * 2 + "7\t1\tKim\tx\tlessonPlanId\t55"),
        app_log("- saveHomework" + T * 3 + "7\t1\tKim\tx\tlessonPlanId\t55"),
        app_log("- login\t7\t1\tKim\tx\tlessonPlanId\t55"),
        app_log("- saveHomework\t7"),
    ]
    checked = app.check_learn_action(logs_of(spark, app.LEARN_ACTION_STORE, entries))
    good = accepted(checked, app.LEARN_ACTION_COLUMNS[1:])
    assert sorted(rows(good, good.columns)) == [
        ("saveHomework", "", "7", "1", "x", "lessonPlanId"),
        ("saveHomework", "7", "1", "Kim", "lessonPlanId", "55"),
    ]
    assert checked.where(F.col(REASON).isNotNull()).count() == 1


def test_homework_token_counts(spark):
    entries = [
        app_log("- hw\ta\tpaper\t11\tquiz\t22\tlesson\t55\twork\t66"),
        app_log("- hw\ta\tpaper\t11\tquiz\t22\tlesson\t55"),
        app_log("- hw\ta\tpaper\t11\tquiz\t22\tlesson\t55\twork\t"),
        app_log("- hw\ta\tpaper"),
    ]
    checked = app.check_homework_quiz(logs_of(spark, app.HOMEWORK_STORE, entries))
    good = accepted(checked, ["jpjy_type", "paper_id", "quiz_id", "lesson_plan_id", "home_work_id"])
    assert sorted(rows(good, good.columns)) == [
        ("hw", "11", "22", "-1", "-1"),
        ("hw", "11", "22", "55", "-1"),
        ("hw", "11", "22", "55", "66"),
    ]


def test_learning_record_and_quiz(spark):
    entries = [
        app_log('- 55_7_1 {"i":3,"c":"toQuiz","direct":1,"quizId":"q9"}'),
        app_log('- 55_7_1\t{"c":"toQuiz"}'),
        app_log('- 55_7_1 {"i":3,"p": {"x":1}}'),
        app_log('- 55_7_1 {"i":3}', time="2024-01-05 10:00:00"),
        app_log('- 55_guest {"c":"toQuiz","quizId":"q9"}'),
    ]
    checked = records.check_learning_record(logs_of(spark, records.STORE, entries))
    good = accepted(checked, ["date_time", "lesson_plan_id", "user_id", "user_type", "index"])
    assert sorted(rows(good, good.columns)) == [
        ("2024-01-05 10:00:00.123", 55, 7, 1, 0),
        ("2024-01-05 10:00:00.123", 55, 7, 1, 3),
    ]
    quiz = accepted(records.check_lesson_quiz(checked), ["lesson_plan_id", "direct", "quiz_id"])
    assert sorted(rows(quiz, quiz.columns), key=str) == sorted([(55, 0, None), (55, 1, "q9")], key=str)
    by_host = records.check_lesson_quiz_by_host(logs_of(spark, records.STORE, entries), "10.0.0.1")
    host_rows = accepted(by_host, ["lesson_plan_id", "direct", "quiz_id"])
    assert sorted(rows(host_rows, host_rows.columns), key=str) == sorted([(55, 0, None), (55, 0, "q9"), (55, 1, "q9")], key=str)
    assert records.check_lesson_quiz_by_host(logs_of(spark, records.STORE, entries), "10.9.9.9").count() == 0


def test_classroom_json_events(spark):
    room = (
        '- [RoomEvent] {"lessonPlanId":"55","currentTimeStamp":"2024-01-04 23:59:59.900","clientId":"55_7_1",'
        '"lessonState":"live","lessonPlanName":"Maths","eventName":"enter","osName":"mac","clientName":"app","clientVersion":"3"}'
    )
    rtc = (
        '- [RtcEvent]\t{"lessonPlanId":"55","currentTimeStamp":"2024-01-05 10:00:00.100","userId":"7","userName":"Kim",'
        '"userType":"1","desc":"switch","source":"rtcA","status":"1","label":"audio"}'
    )
    inner_only = '- [Other] {"event":"RtcEvent","currentTimeStamp":"2024-01-05 10:00:00.100"}'
    checked = classroom.check_classroom(logs_of(spark, classroom.STORE, [app_log(room), app_log(rtc), app_log(inner_only)]))
    got = sorted(rows(checked, ["log_type", "lesson_plan_id", "user_id", "user_type", "action", "current_rtc", "channel", "channel_type", "user_agent", "dt", REASON]))
    assert got == [
        ("roomevent", 55, 7, 1, "enter", "", "", "", "mac|app|3", "20240104", None),
        ("rtcevent", 55, 7, 1, "switch", "rtcA", "audio", "1", "", "20240105", None),
    ]


def test_classroom_legacy_formats(spark):
    entries = [
        app_log("- [RtcEvent] 55 7 1 Kim switch rtcA audio x 2"),
        app_log("- [RoomEvent] 55 55_7_1 live Maths enter x Windows10 Edge app 3 x x N"),
        app_log("- [RoomEvent] 55 55_7_1 live Maths enter x mac Safari app 3 x x d1"),
        app_log("- [RtcList]\t55\t7\t1\tKim\ta\tv"),
        app_log("- [RtcList]\t55\t7\t1\tKim\ta\t"),
        app_log("- >>>onClose! room 55 55_7_1 d1"),
        app_log("- >>>onClose! room 55 null"),
        app_log("- [RtcEvent] 55 7"),
    ]
    checked = classroom.check_classroom_legacy(logs_of(spark, classroom.LEGACY_STORE, entries))
    good = accepted(checked, ["log_type", "date_time", "lesson_plan_id", "user_id", "user_type", "channel", "channel_type", "voice_set_str", "video_set_str", "user_agent", "device_id"])
    assert sorted(rows(good, good.columns)) == [
        ("onclose", "2024-01-05 10:00:00", 55, 0, -1, "", -1, "", "", "", ""),
        ("onclose", "2024-01-05 10:00:00", 55, 7, 1, "", -1, "", "", "", "d1"),
        ("roomevent", "2024-01-05 10:00:00", 55, 7, 1, "", -1, "", "", "Windows10|Edge", ""),
        ("roomevent", "2024-01-05 10:00:00", 55, 7, 1, "", -1, "", "", "mac|app|3", "d1"),
        ("rtcevent", "2024-01-05 10:00:00", 55, 7, 1, "audio", 2, "", "", "", ""),
        ("rtclist", "2024-01-05 10:00:00", 55, 7, 1, "", -1, "", "a", "", ""),
        ("rtclist", "2024-01-05 10:00:00", 55, 7, 1, "", -1, "a", "v", "", ""),
    ]
    assert checked.where(F.col(REASON).isNotNull()).count() == 1


def test_study_routes_and_parsers(spark):
    entries = [
        app_log("- hello", time="2024-01-05 10:00:00,123"),
        app_log("- hello", time=None),
        app_log("- ACCESS\t200\t192.0.2.1\tact\tGET\t/a\tp\tr\tua\tu1\th\t12\t5\tpc"),
        app_log("- ACCESS\t200\t192.0.2.1\tact\tGET\t/a\tp\tr\tua\tu1\th\t12\t5"),
        app_log('- [user-use-tablet]\t{"lessonPlanId":55,"userId":7,"appName":"pad"}'),
        app_log('- [user-use-tablet]\t{"appName":"ACCESS"}'),
        app_log("- 设置课件题目数量>>>>LessonPlanId55quizIdslessonPlanQuizIds[1, 2,3]"),
        app_log("- 设置课件题目数量>>>>LessonPlanId56quizIdslessonPlanQuizIds[]"),
        app_log("- 设置课件题目数量>>>>junk"),
        app_log("- 设置课件题目数量>>>>"),
        app_log('- [user-use-videoBypass]\t{"abtestVersion:":2,"student_id":null,"student_id:":9}'),
    ]
    origin = study.study_origin(logs_of(spark, study.STORE, entries))
    routes = sorted(r[0] for r in origin.select("route").collect())
    assert routes == ["access", "access", "access", "lesson_quiz", "lesson_quiz", "lesson_quiz", "lesson_quiz", "others", "robot_pad", "video_bypass"]
    hello = origin.where(F.col("logmessage") == "- hello").select("timestamp", "dt").first()
    assert str(hello[0]) == "2024-01-05 10:00:00.123000" or hello[0].microsecond == 123000
    access = accepted(study.check_study_access(origin), ["http_status", "session_device"])
    assert rows(access, access.columns) == [("200", "pc")]
    pads = accepted(study.check_study_robot_pad(origin), ["lesson_plan_id", "user_id", "app_name"])
    assert rows(pads, pads.columns) == [(55, 7, "pad")]
    quiz = accepted(study.check_study_lesson_quiz_map(origin), ["lesson_plan_id", "quiz_id"])
    assert sorted(rows(quiz, quiz.columns)) == [("", ""), ("55", "1"), ("55", "2"), ("55", "3"), ("56", "")]
    video = accepted(study.check_study_video_bypass(origin), ["abtest_version", "student_id", "lesson_plan_id"])
    assert rows(video, video.columns) == [(2, 0, 0)]


def _items(checked, columns):
    return matching.explode_items(checked, columns)


def test_trial_request_first_figure(spark):
    msg = '{"count":2,"figures":[{"order_id":"o1","student_id":7,"teacher_ids":[1,2]},{"teacher_ids":[3]}]}'
    stop = '{"count":1,"figures":[{"order_id":9,"teacher_ids":[4,null,5]}]}'
    bad = '{"count":"x","figures":[{"teacher_ids":[1]}]}'
    entries = [app_log(m, time="2024-01-05 10:00:00.123") for m in (msg, stop, bad, '{"figures":[]}')]
    checked = matching.check_trial_request(logs_of(spark, matching.REQUEST_STORE, entries))
    got = _items(checked, matching.TRIAL_REQUEST_COLUMNS)
    assert sorted(rows(got, ["order_id", "student_id", "teacher_id", "count"])) == [
        ("9", 0, 4, 1), ("o1", 7, 1, 2), ("o1", 7, 2, 2)
    ]
    assert checked.where(F.col(REASON).isNotNull()).count() == 2


def test_trial_responses(spark):
    lesson = '{"code":0,"message":"ok","data":{"lesson_begin_time":"2024-01-06 09:00","order_id":9,"notice_type":1,"teacher_id":[4,5]}}'
    encoded = '{"code":0,"message":"ok","data":"{\\"lesson_begin_time\\":\\"t\\",\\"order_id\\":8,\\"teacher_id\\":[7]}"}'
    empty = '{"code":0,"message":"ok","data":{"lesson_begin_time":"x","teacher_id":[]}}'
    batches = (
        '{"code":0,"message":"ok","data":{"order_id":9,"notice_type":1,"batches":['
        '{"batch":1,"time_interval":30,"teacher_ids":[4,5]},{"batch":2,"time_interval":60,"teacher_ids":[6]}]}}'
    )
    cut = '{"code":0,"data":{"order_id":9,"batches":[{"batch":1,"teacher_ids":[4]},{"batch":2,"teacher_ids":null},{"batch":3,"teacher_ids":[6]}]}}'
    logs = logs_of(spark, matching.RESPONSE_STORE, [app_log(m) for m in (lesson, encoded, empty, batches, cut)])
    lessons = accepted(matching.check_trial_lesson_response(logs), ["order_id", "teacher_id", "code", "notice_type", "message"])
    assert sorted(rows(lessons, lessons.columns)) == [(8, 7, 0, 0, "ok"), (9, 4, 0, 1, "ok")]
    offered = _items(matching.check_trial_batch_response(logs), matching.BATCH_RESPONSE_COLUMNS)
    assert sorted(rows(offered, ["order_id", "batch", "teacher_id", "time_interval"])) == [
        (9, 1, 4, 0), (9, 1, 4, 30), (9, 1, 5, 30), (9, 2, 6, 60)
    ]


def test_model_scores_repair_and_snake_keys(spark):
    full = '{"version":"v1","code":0,"message":"ok","data":{"teacher_ids":[{"teacher_id":4,"final_score":0.5,"version":"old"}]}}'
    truncated = '{"version":"v1","code":0,"message":"ok","data":{"teacher_ids":[{"teacher_id":4},{"teacher_id":5},{"teach'
    snake = '{"version":"v2","code":0,"message":"ok","data":{"teacher_ids":[{"teacherId":8,"teacher_id":1,"teacherJobType":"3"}]}}'
    a = [app_log(m, func="batch_model_a") for m in (full, truncated)]
    b = [app_log(m, func="batch_model_b") for m in (truncated, snake)]
    logs = logs_of(spark, matching.RECOMMEND_STORE, a + b)
    model_a = _items(matching.check_scores(logs, "batch_model_a", matching.MODEL_A_FIELDS, repair=True), matching.MODEL_A_COLUMNS)
    assert sorted(rows(model_a, ["teacher_id", "final_score", "version"])) == [(4, 0.0, "v1"), (4, 0.5, "v1"), (5, 0.0, "v1")]
    checked_b = matching.check_scores(logs, "batch_model_b", matching.MODEL_B_V2_FIELDS, snake=True)
    model_b = _items(checked_b, matching.MODEL_B_V2_COLUMNS)
    assert rows(model_b, ["teacher_id", "teacher_job_type", "version"]) == [(8, 3, "v2")]
    assert checked_b.where(F.col(REASON).isNotNull()).count() == 1
    repairs = matching.check_repairs(logs)
    assert rows(repairs, ["parses"]) == [(True,)]


def test_assigning_stops_at_first_bad_element(spark):
    msg = '[{"teacher_id":4,"rf_prob":0.25},{"teacher_id":"x"},{"teacher_id":6}]'
    entries = [app_log(m) for m in (msg, '{"teacher_id":1}', "[]")]
    checked = matching.check_assigning(logs_of(spark, matching.ASSIGNING_STORE, entries))
    got = _items(checked, matching.ASSIGNING_COLUMNS)
    assert rows(got, ["teacher_id", "rf_prob"]) == [(4, 0.25)]
    assert checked.where(F.col(REASON).isNotNull()).count() == 1
