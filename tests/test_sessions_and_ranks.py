"""Sessions, ranks at a moment, backend health and lesson reports against plain Python. All logs are made up."""

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from conftest import groups, log
from logetl.operators import web
from logetl.operators.sessions import user_sessions
from logetl.plans import app, indexes, lessons, matching
from logetl.plans.classroom import classroom_rows, legacy_rows
from logetl.plans.records import learning_record_rows, lesson_quiz_latest_state
from logetl.plans.study import lesson_quiz_map_latest
from logetl.plans.web import UPSTREAM_HEALTH_SQL
from logetl.sources.logs import LOG_KEY, flatten_groups
from logetl.sources.sinks import read_daily_dataset
from logetl.streaming.runner import read_log_stream, start_daily_datasets
from test_reports import duck, same_rows


def visits(events, minutes):
    """Sessions of (user, time, batch, group, log, from page, to page) events."""
    by_user = defaultdict(list)
    for event in sorted(events, key=lambda e: e[:5]):
        runs = by_user[event[0]]
        if not runs or event[1] - runs[-1][-1][1] > timedelta(minutes=minutes):
            runs.append([])
        runs[-1].append(event)
    return sorted(
        (user, run[0][1], run[-1][1], len(run), len({e[6] for e in run if e[6] is not None}), run[0][5], run[-1][6])
        for user, runs in by_user.items()
        for run in runs
    )


@pytest.mark.parametrize("minutes", [30, 90])
def test_sessions_cross_hours_and_midnight(spark, minutes):
    rng = random.Random(minutes)
    start = datetime(2026, 3, 5, 22, 0)
    events = []
    for user in range(1, 6):  # user 1 hardly ever stops
        at = start
        for i in range(300 if user == 1 else 60):
            at += timedelta(minutes=rng.choice([0, 1, 5, 29, 30]) if user == 1 else rng.choice([0, 10, 30, 31, 59, 90, 91, 400]), milliseconds=rng.choice([0, 0, 1]))
            events.append((user, at, rng.randint(1, 9), i, 0, rng.choice(["a", "", None]), rng.choice(["a", "b", "c", None])))
    rng.shuffle(events)
    rows = spark.createDataFrame(events, "user_id int, timestamp timestamp, batch_seq long, group_pos int, log_pos int, from_page_name string, to_page_name string")
    found = user_sessions(rows, minutes)
    assert sorted(tuple(r) for r in found.collect()) == visits(events, minutes)


def test_user_action_sessions_hold_every_event(spark, small_dir):
    rows = app.user_action_rows(spark, small_dir).where("user_id <> 0 AND timestamp IS NOT NULL")
    events = [tuple(r) for r in rows.select("user_id", "timestamp", *LOG_KEY, "from_page_name", "to_page_name").collect()]
    assert sorted(map(tuple, app.user_action_sessions(spark, small_dir).collect()), key=lambda r: r[:2]) == visits(events, 30)


def expected_ranks(questions, scores):
    low = lambda s: (not math.isnan(s), 0 if math.isnan(s) else s)
    out = {}
    for key, group, member, at in questions:
        known = {}
        for g, m, t, s in scores:
            if g == group and t <= at:
                known[m] = max(known.get(m, (False, -math.inf)), low(s))
        own = known.get(member)
        rank = None if own is None else 1 + sum(s > own for s in known.values())
        out[key] = (len(known), rank, None if own is None else own[1] if own[0] else "NaN")
    return out


def test_assigned_teacher_rank(spark, small_dir):
    responses = [r for r in matching.trial_lesson_response_rows(spark, small_dir).collect() if r["order_id"] != 0]
    scores = [tuple(r) for r in matching.model_a_rows(spark, small_dir).select("order_id", "teacher_id", "date_time", "final_score").collect()]
    identity = lambda r: tuple(r[k] for k in LOG_KEY)
    expected = expected_ranks([(identity(r), r["order_id"], r["teacher_id"], r["date_time"]) for r in responses], scores)
    found = matching.assigned_teacher_rank(spark, small_dir).collect()
    assert {identity(r): (r["candidates"], r["rank"], r["score"]) for r in found} == expected and len(found) == len(responses)


def request(time, upstream, status="200"):
    return log([("time_iso8601", time), ("status", status), ("body_bytes_sent", "1"), ("request_time", "0.1"), ("uri", "/a"), ("upstream_addr", upstream)])


def test_late_and_repeated_requests_count_in_their_window(spark, tmp_path):
    source = tmp_path / "in" / "log_groups.parquet"
    first = groups(spark, web.STORE, [
        request("2026-03-05T10:04:59", "10.0.0.1:80"), request("2026-03-05T10:05:00", "10.0.0.1:80, 10.0.0.2:80", "502"),
        request("2026-03-05T10:05:00", "-"), request("2026-03-05T10:05:00", "")])
    later = groups(spark, web.STORE, [request("2026-03-09T00:00:00", "10.0.0.1:80"), request("2026-03-05T10:00:00", "10.0.0.1:80", "500")], batch_seq=9)

    def build(checked):
        return web.upstream_counts(web.nginx_access(checked))

    def run():
        stream = read_log_stream(spark, str(tmp_path / "in"), max_files_per_trigger=1)
        start_daily_datasets(stream, {"health": build}, str(tmp_path / "out"), str(tmp_path / "ckpt"), prepare=web.check_nginx_access).awaitTermination()
        schema = build(web.check_nginx_access(flatten_groups(first))).schema
        rows = indexes.total_upstream_counts(read_daily_dataset(spark, f"{tmp_path}/out/health", schema)).collect()
        return sorted((str(r["window_start"])[8:16], *r[1:]) for r in rows)

    first.coalesce(1).write.parquet(str(source))
    assert run() == [("05 10:00", "10.0.0.1:80", 1, 0, 0), ("05 10:05", "10.0.0.2:80", 1, 1, 1)]
    later.unionByName(first).coalesce(1).write.mode("append").parquet(str(source))
    assert run() == [("05 10:00", "10.0.0.1:80", 2, 1, 0), ("05 10:05", "10.0.0.2:80", 1, 1, 1), ("09 00:00", "10.0.0.1:80", 1, 0, 0)]


def test_upstream_health_equals_reference_sql(spark, small_dir):
    expected, got = same_rows(indexes.nginx_upstream_health(spark, small_dir), duck(small_dir), UPSTREAM_HEALTH_SQL)
    assert got == expected and got


def test_lesson_attendance(spark, small_dir):
    expected = defaultdict(lambda: [None, None, 0, 0])
    for place, rows in ((2, classroom_rows(spark, small_dir)), (2, legacy_rows(spark, small_dir)), (3, learning_record_rows(spark, small_dir))):
        for r in rows.where("user_id <> 0").collect():
            entry = expected[r["lesson_plan_id"], r["dt"], r["user_id"], r["user_type"]]
            entry[place] += 1
            try:
                at = datetime.fromisoformat(r["date_time"])
            except ValueError:
                continue
            at = at.replace(microsecond=at.microsecond // 1000 * 1000)
            entry[:2] = min(entry[0] or at, at), max(entry[1] or at, at)
    found = lessons.lesson_attendance(spark, small_dir).collect()
    assert {tuple(r[:4]): list(r[4:]) for r in found} == expected and len(found) == len(expected)


def test_lesson_quiz_coverage(spark, small_dir):
    planned, sent = {}, {}
    for side, rows, time in ((planned, lesson_quiz_map_latest(spark, small_dir), "set_at"), (sent, lesson_quiz_latest_state(spark, small_dir), "date_time")):
        for r in rows.collect():
            if r["quiz_id"] and int(r["lesson_plan_id"]) < 2**63:
                key = (int(r["lesson_plan_id"]), r["quiz_id"])
                side[key] = max(side.get(key, ""), r[time])
    found = lessons.lesson_quiz_coverage(spark, small_dir).collect()
    assert {tuple(r[:2]): tuple(r[2:]) for r in found} == {k: (k in planned, k in sent, planned.get(k), sent.get(k)) for k in planned | sent}
    assert len(found) == len(planned | sent)
