"""Aggregate reports against brute-force recomputation in Python from their row-level inputs."""

import math
from collections import defaultdict

from logetl.plans import app, classroom, matching, records, study


def rows(df):
    return [r.asDict() for r in df.collect()]


def table(df, key):
    return {tuple(r[k] for k in key): r for r in rows(df)}


def test_trial_order_summary(spark, small_dir):
    req = rows(matching.trial_request_rows(spark, small_dir))
    scored = rows(matching.model_a_rows(spark, small_dir))
    offered = rows(matching.trial_batch_response_rows(spark, small_dir))
    teachers = defaultdict(lambda: [set(), set(), set()])
    first = {}

    def add(order, teacher, when, side):
        if order is None or order == 0:
            return
        teachers[order][side].add(teacher)
        first[order] = min(first.get(order, when), when)

    for r in req:
        text = r["order_id"]
        if text is not None and text.lstrip("+-").isdigit() and text[:1] in "+-0123456789":
            add(int(text), r["teacher_id"], r["date_time"], 0)
    for r in scored:
        add(r["order_id"], r["teacher_id"], r["date_time"], 1)
    for r in offered:
        add(r["order_id"], r["teacher_id"], r["date_time"], 2)
    got = table(matching.trial_order_summary(spark, small_dir), ["order_id"])
    assert set(got) == {(o,) for o in teachers}
    for order, (a, b, c) in teachers.items():
        r = got[(order,)]
        assert (r["requested"], r["scored"], r["offered"], r["both"], r["first_seen"]) == (
            len(a), len(b), len(c), len(a & c), first[order]
        )


def test_teacher_exposure_daily(spark, small_dir):
    expected = defaultdict(lambda: [0, 0, set()])
    for r in rows(matching.model_a_rows(spark, small_dir)):
        e = expected[(r["dt"], r["teacher_id"])]
        e[0] += 1
        if r["order_id"] != 0:
            e[2].add(r["order_id"])
    for r in rows(matching.trial_batch_response_rows(spark, small_dir)):
        expected[(r["dt"], r["teacher_id"])][1] += 1
    got = table(matching.teacher_exposure_daily(spark, small_dir), ["dt", "teacher_id"])
    assert set(got) == set(expected)
    for key, (s, o, orders) in expected.items():
        assert (got[key]["scored"], got[key]["offered"], got[key]["orders_scored"]) == (s, o, len(orders))


def test_top_teacher_per_order(spark, small_dir):
    groups = defaultdict(list)
    for r in rows(matching.model_a_rows(spark, small_dir)):
        if r["order_id"] != 0:
            groups[(r["order_id"], r["batch"])].append(r)
    got = table(matching.recommend_top_teacher_per_order(spark, small_dir), ["order_id", "batch"])
    assert set(got) == set(groups)
    for key, members in groups.items():
        best = max(
            members,
            key=lambda r: (
                -math.inf if math.isnan(r["final_score"]) else r["final_score"],
                not math.isnan(r["final_score"]),
                -r["teacher_id"],
            ),
        )
        r = got[key]
        assert r["teacher_id"] == best["teacher_id"]
        assert r["candidates"] == len({m["teacher_id"] for m in members})
        assert r["scored_at"] == max(m["date_time"] for m in members)


def test_classroom_lesson_daily_activity(spark, small_dir):
    expected = defaultdict(lambda: [0, 0, 0, set()])
    both = rows(classroom.classroom_rows(spark, small_dir)) + rows(classroom.legacy_rows(spark, small_dir))
    for r in both:
        e = expected[(r["lesson_plan_id"], r["date_time"][:10].replace("-", ""))]
        e[0] += 1
        e[1] += r["log_type"] == "roomevent"
        e[2] += r["log_type"] == "rtcevent"
        if r["user_id"] != 0:
            e[3].add((r["user_id"], r["user_type"]))
    got = table(classroom.classroom_lesson_daily_activity(spark, small_dir), ["lesson_plan_id", "dt"])
    assert set(got) == set(expected)
    for key, (n, room, rtc, people) in expected.items():
        r = got[key]
        assert (r["events"], r["room_events"], r["rtc_events"], r["participants"]) == (n, room, rtc, len(people))


def test_learning_record_lesson_activity(spark, small_dir):
    expected = defaultdict(lambda: [0, set(), 0, None])
    for r in rows(records.learning_record_rows(spark, small_dir)):
        e = expected[(r["lesson_plan_id"], r["dt"])]
        e[0] += 1
        e[1].add((r["user_id"], r["user_type"]))
        e[2] += "toQuiz" in r["command"]
        e[3] = r["index"] if e[3] is None else max(e[3], r["index"])
    got = table(records.learning_record_lesson_activity(spark, small_dir), ["lesson_plan_id", "dt"])
    assert set(got) == set(expected)
    for key, (n, users, quiz, top) in expected.items():
        r = got[key]
        assert (r["records"], r["users"], r["quiz_commands"], r["max_index"]) == (n, len(users), quiz, top)


def test_homework_quiz_per_lesson(spark, small_dir):
    expected = defaultdict(lambda: [0, set(), set(), set(), ""])
    for r in rows(app.homework_quiz_rows(spark, small_dir)):
        if r["lesson_plan_id"] == "-1":
            continue
        e = expected[r["lesson_plan_id"]]
        e[0] += 1
        e[1].add(r["quiz_id"])
        e[2].add(r["paper_id"])
        if r["home_work_id"] != "-1":
            e[3].add(r["home_work_id"])
        e[4] = max(e[4], r["date_time"])
    got = table(app.homework_quiz_per_lesson(spark, small_dir), ["lesson_plan_id"])
    assert set(got) == {(k,) for k in expected}
    for lesson, (n, quizzes, papers, homeworks, last) in expected.items():
        r = got[(lesson,)]
        assert (r["events"], r["quizzes"], r["papers"], r["homeworks"], r["last_seen"]) == (
            n, len(quizzes - {None}), len(papers - {None}), len(homeworks - {None}), last
        )


def test_lesson_quiz_map_latest(spark, small_dir):
    latest = {}
    quiz_rows = [r for r in rows(study.lesson_quiz_map_rows(spark, small_dir)) if r["lesson_plan_id"] != ""]
    for r in quiz_rows:
        order = (r["date_time"], r["arrival_time"], r["batch_seq"], r["group_pos"], r["log_pos"])
        if r["lesson_plan_id"] not in latest or order > latest[r["lesson_plan_id"]]:
            latest[r["lesson_plan_id"]] = order
    expected = {
        (r["lesson_plan_id"], r["quiz_id"], r["date_time"])
        for r in quiz_rows
        if (r["date_time"], r["arrival_time"], r["batch_seq"], r["group_pos"], r["log_pos"]) == latest[r["lesson_plan_id"]]
    }
    got = {tuple(r) for r in study.lesson_quiz_map_latest(spark, small_dir).collect()}
    assert got == expected


def test_user_action_page_flow_sums_to_events(spark, small_dir):
    events = rows(app.user_action_rows(spark, small_dir))
    expected = defaultdict(lambda: [0, set()])
    for r in events:
        e = expected[(r["dt"], r["from_page_name"], r["to_page_name"])]
        e[0] += 1
        if r["user_id"] != 0:
            e[1].add(r["user_id"])
    got = table(app.user_action_page_flow(spark, small_dir), ["dt", "from_page_name", "to_page_name"])
    assert set(got) == set(expected)
    for key, (clicks, users) in expected.items():
        assert (got[key]["clicks"], got[key]["users"]) == (clicks, len(users))


def _java_split(text, sep):
    if text == "":
        return [""]
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def _jvm_trim(text):
    start, end = 0, len(text)
    while start < end and ord(text[start]) <= 0x20:
        start += 1
    while end > start and ord(text[end - 1]) <= 0x20:
        end -= 1
    return text[start:end]


def test_live_allowlist(spark, small_dir):
    from logetl.plans.allowlist import live_allowlist_rows
    from logetl.plans.common import store_logs
    from logetl.sources.logs import dedupe_rows, read_table

    versions = sorted(
        (r["published_at"], r["version"], r["functions"]) for r in read_table(spark, small_dir, "allowlist_versions").collect()
    )
    logs = dedupe_rows(store_logs(spark, small_dir, ["learn-action"])).collect()
    expected = []
    for log in logs:
        message, time = log["contents"].get("message"), log["contents"].get("time")
        if not message:
            continue
        in_effect = [v for v in versions if v[0] <= log["arrival_time"]]
        if not in_effect:
            continue
        _, version, functions = in_effect[-1]
        name = _jvm_trim(message.split("\t", 1)[0][1:])
        if name == "" or name not in {f for f in functions if f is not None}:
            continue
        tokens = _java_split(_jvm_trim(message[1:]).replace("\t\t", "\t"), "\t")
        if len(tokens) < 7 or not time:
            continue
        expected.append((time, tokens[0], tokens[1], tokens[2], tokens[3], tokens[5], tokens[6], version))
    got = live_allowlist_rows(spark, small_dir).select(
        "date_time", "funtion", "user_id", "user_type", "name", "lesson_id_name", "lesson_id", "version"
    )
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def _check_grouped(input_rows, result, key, aggregates, where=lambda r: True):
    """Compare a grouped report with Python aggregation of its input rows."""
    groups = defaultdict(list)
    for r in input_rows:
        if where(r):
            groups[tuple(r[k] if not callable(k) else k(r) for k in key.values())].append(r)
    got = table(result, list(key))
    assert set(got) == set(groups)
    for k, members in groups.items():
        for column, fn in aggregates.items():
            expected, actual = fn(members), got[k][column]
            if isinstance(expected, float):
                assert math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12), (column, k)
            else:
                assert actual == expected, (column, k, actual, expected)


def _distinct(column, skip=(None,)):
    return lambda rs: len({r[column] for r in rs if r[column] not in skip})


def _plain_int(text):
    body = text[1:] if text[:1] in "+-" else text
    return int(text) if body.isdigit() and body.isascii() else None


def test_simple_daily_reports(spark, small_dir):
    _check_grouped(
        rows(app.user_action_rows(spark, small_dir)),
        app.user_action_daily_active_users(spark, small_dir),
        {"dt": "dt"},
        {"events": len, "active_users": _distinct("user_id", (None, 0)), "actions": _distinct("action")},
    )
    _check_grouped(
        rows(app.learn_action_rows(spark, small_dir)),
        app.learn_action_function_daily_counts(spark, small_dir),
        {"dt": "dt", "funtion": "funtion"},
        {"calls": len, "users": _distinct("user_id"), "lessons": _distinct("lesson_id")},
    )
    _check_grouped(
        rows(study.video_bypass_rows(spark, small_dir)),
        study.video_bypass_abtest_counts(spark, small_dir),
        {"dt": "dt", "abtest_version": "abtest_version"},
        {"exposures": len, "students": _distinct("student_id", (None, 0)), "lessons": _distinct("lesson_plan_id", (None, 0))},
    )
    _check_grouped(
        rows(study.robot_pad_rows(spark, small_dir)),
        study.robot_pad_connection_counts(spark, small_dir),
        {"dt": "dt", "connect_status": "connect_status", "app_name": "app_name"},
        {"events": len, "devices": _distinct("source_id"), "lessons": _distinct("lesson_plan_id", (None, 0))},
    )


def test_study_access_uri_counts(spark, small_dir):
    def size(rs):
        return sum((_plain_int(r["response_size"]) or 0) for r in rs)

    def slow(rs):
        return sum(1 for r in rs if (_plain_int(r["take_time"]) or 0) > 1000)

    _check_grouped(
        rows(study.access_rows(spark, small_dir)),
        study.study_access_uri_counts(spark, small_dir),
        {"dt": "dt", "uri": "uri", "http_status": "http_status"},
        {"requests": len, "bytes": size, "slow": slow},
    )


def test_matching_daily_reports(spark, small_dir):
    _check_grouped(
        rows(matching.trial_request_rows(spark, small_dir)),
        matching.trial_request_teacher_counts(spark, small_dir),
        {"dt": "dt", "teacher_id": "teacher_id"},
        {"mentions": len, "orders": _distinct("order_id"), "students": _distinct("student_id", (None, 0))},
    )
    probabilities = ["rf", "gbdt", "xgb", "lgb", "catboost"]
    _check_grouped(
        rows(matching.assigning_rows(spark, small_dir)),
        matching.assigning_probability_summary(spark, small_dir),
        {"dt": "dt"},
        {
            "elements": len,
            "orders": _distinct("order_id", (None, 0)),
            **{f"mean_{p}": (lambda rs, p=p: sum(r[f"{p}_prob"] for r in rs) / len(rs)) for p in probabilities},
        },
    )
    tagged = [dict(r, kind="lesson") for r in rows(matching.trial_lesson_response_rows(spark, small_dir))]
    tagged += [dict(r, kind="batch") for r in rows(matching.trial_batch_response_rows(spark, small_dir))]
    _check_grouped(
        tagged,
        matching.trial_response_code_counts(spark, small_dir),
        {"dt": "dt", "kind": "kind", "code": "code"},
        {"responses": lambda rs: len({(r["batch_seq"], r["group_pos"], r["log_pos"]) for r in rs}), "rows": len},
    )
    _check_grouped(
        rows(matching.model_a_rows(spark, small_dir)),
        matching.recommend_score_quantiles(spark, small_dir).select("dt", "version", "rows", "mean_score"),
        {"dt": "dt", "version": "version"},
        {"rows": len, "mean_score": lambda rs: sum(r["final_score"] for r in rs) / len(rs)},
        where=lambda r: not math.isnan(r["final_score"]),
    )


def test_classroom_late_events(spark, small_dir):
    events = rows(classroom.classroom_rows(spark, small_dir, extra=["log_time_text"]))
    late = defaultdict(int)
    for r in events:
        log_dt = None if r["log_time_text"] is None else r["log_time_text"][:10].replace("-", "")
        if log_dt is not None and r["dt"] != log_dt:
            late[(r["dt"], log_dt)] += 1
    got = {(r["dt"], r["log_dt"]): r["events"] for r in classroom.classroom_late_events(spark, small_dir).collect()}
    assert got == dict(late)


def test_reconciliation_over_every_day(spark, small_dir):
    from logetl.plans import warehouse
    from logetl.sources.logs import read_table

    base = rows(read_table(spark, small_dir, "baseline_recommend_a"))
    ours = rows(matching.model_a_rows(spark, small_dir))
    left = {(r["dt"], r["order_id"]) for r in base}
    right = {(r["dt"], r["order_id"]) for r in ours}
    missing = {k for k in left if k[1] is None or k not in right}
    got = {tuple(r) for r in warehouse.reconcile_model_a_missing_orders_all(spark, small_dir).collect()}
    assert got == missing
    counta, countb = defaultdict(int), defaultdict(int)
    for r in base:
        if r["order_id"] is not None:
            counta[(r["dt"], r["order_id"])] += 1
    for r in ours:
        countb[(r["dt"], r["order_id"])] += 1
    differing = {(k[0], k[1], counta[k], countb[k]) for k in counta if k in countb and counta[k] != countb[k]}
    got = {tuple(r) for r in warehouse.reconcile_model_a_order_counts_all(spark, small_dir).collect()}
    assert got == differing
