"""Lesson timelines, answers to requests and drift of features against plain Python. All rows are made up or read from the tables."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

from logetl.operators.drift import daily_drift
from logetl.plans import lessons, matching
from logetl.sources.logs import LOG_KEY

LATEST = datetime(9999, 1, 1)


def test_lesson_timeline_numbers_every_log(spark, small_dir):
    by_lesson = defaultdict(list)
    for r in lessons.lesson_events(spark, small_dir).collect():
        by_lesson[r["lesson_plan_id"]].append(r)
    key = lambda r: (r["happened_at"] or LATEST, *[r[k] for k in LOG_KEY])
    expected = {tuple(r[k] for k in LOG_KEY): n for rows in by_lesson.values() for n, r in enumerate(sorted(rows, key=key), 1)}
    found = lessons.lesson_timeline(spark, small_dir).collect()
    assert {tuple(r[k] for k in LOG_KEY): r["position"] for r in found} == expected and len(found) == len(expected) > 0


def test_trial_request_answers(spark, small_dir):
    answers = defaultdict(list)
    for r in matching.matching_answers(spark, small_dir).collect():
        answers[r["order_id"]].append(tuple(r["answer"]))
    expected = {}
    for r in matching.matching_requests(spark, small_dir).collect():
        later = [a for a in answers[r["order_id"]] if r["at"] is not None and a[0] >= r["at"]]
        best = min(later, default=None)
        wait = best and (best[0] - r["at"]) // timedelta(milliseconds=1)
        expected[tuple(r[k] for k in LOG_KEY)] = (r["order_id"], r["candidates"], r["at"], *((best[0], *best[-2:], wait) if best else (None,) * 4))
    found = matching.trial_request_answers(spark, small_dir).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == expected and len(found) == len(expected) > 0


def test_drift_equals_all_thresholds(spark):
    rng = random.Random(8)
    nan = float("nan")
    days = {"20260301": 90, "20260302": 40, "20260304": 130}
    rows = [(d, rng.choice([0.0, -0.0, nan, 1.5, rng.random(), rng.random()]), rng.randint(0, 4) + n // 100) for d, n in days.items() for _ in range(n)]
    found = daily_drift(spark.createDataFrame(rows, "dt string, x double, k int"), ["x", "k"]).collect()
    order = lambda v: (v != v, 0 if v != v else v)
    share = lambda values, top: sum(order(v) <= order(top) for v in values) / len(values)
    expected = {}
    for at, feature in ((1, "x"), (2, "k")):
        for before, day in (("20260301", "20260302"), ("20260302", "20260304")):
            old, new = [r[at] for r in rows if r[0] == before], [r[at] for r in rows if r[0] == day]
            expected[feature, day, before, len(new), len(old)] = max(abs(share(new, v) - share(old, v)) for v in old + new)
    assert {tuple(r[:5]): r["distance"] for r in found} == expected


def test_drift_of_equal_and_of_separate_days(spark):
    rows = [("1", 1), ("1", 2), ("2", 1), ("2", 2), ("2", 1), ("2", 2), ("3", 5)]
    found = daily_drift(spark.createDataFrame(rows, "dt string, k int"), ["k"]).collect()
    assert {r["dt"]: r["distance"] for r in found} == {"2": 0.0, "3": 1.0}
    assert daily_drift(spark.createDataFrame([], "dt string, k int"), ["k"]).count() == 0
