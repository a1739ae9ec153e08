"""Runs of repeating words against trying every period at every place."""

import random

import numpy as np

from logetl.llm import periodic_runs


def all_runs(words, least=24):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(least, 3 * period):
                found.setdefault((start, end + period), period)
            start = max(end, start + 1)
    return sorted((start, end - start, period) for (start, end), period in found.items())


def repetitive(rng):
    words = []
    while len(words) < rng.randint(0, 700):
        unit = [rng.randint(0, rng.choice([1, 2, 30])) for _ in range(rng.randint(1, 100))]
        repeated = unit * rng.choice([1, 1, 2, 3, 4, 9])
        words += repeated[: len(repeated) - rng.randint(0, len(unit) - 1)]
    return words


def test_runs_equal_those_of_all_periods():
    rng = random.Random(3)
    total = 0
    for _ in range(300):
        words = repetitive(rng)
        expected = all_runs(words)
        assert periodic_runs.periodic_runs(np.array(words, np.int64)) == expected
        total += len(expected)
    assert total > 100


def test_long_run_of_any_period():
    rng = np.random.default_rng(5)
    for period in (1, 15, 16, 23, 24, 1000, 7777):
        words = np.concatenate([rng.integers(10, 10**6, 50), np.resize(rng.permutation(period) + 10**7, 3 * period + 24), rng.integers(10, 10**6, 50)])
        assert periodic_runs.periodic_runs(words) == [(50, 3 * period + 24, period)]


def test_texts_of_a_table(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "SLICE", 300)
    rng = random.Random(4)
    texts = [None, "", " \n", "one two three", "x " * 30, "a b\tc " * 20]
    texts += ["  ".join(f"w{w}" for w in repetitive(rng)) for _ in range(40)]
    rows = [(i % 30, text, i) for i, text in enumerate(texts)]
    found = periodic_runs.find_runs(spark.createDataFrame(rows, "id int, text string, Runs int"))
    assert found.columns == ["id", "text", "runs", "collapsed"]
    for row in found.collect():
        words = (row.text or "").encode().split()
        runs = all_runs(words)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(r) for r in row.runs] == runs
        assert row.collapsed == b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()
    assert found.where("id < 0").count() == 0 and found.count() == len(rows)
    assert periodic_runs.find_runs(spark.createDataFrame([], "text string")).count() == 0
