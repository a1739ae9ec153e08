"""Patterns of unparsed logs against plain Python."""

import random
import re
from collections import Counter, defaultdict

from logetl.operators.patterns import pattern_report
from logetl.plans import monitoring
from logetl.sources.logs import LOG_KEY


def expected_patterns(logs):
    """{(group, pattern): (logs, first, last)} of (group, time, text) rows."""
    split = [(g, t, [w for w in re.split("[\x00-\x20]+", text or "") if w]) for g, t, text in logs]
    texts, held = Counter(g for g, _, _ in split), Counter((g, i, w) for g, _, words in split for i, w in enumerate(words))
    seen = defaultdict(list)
    for g, t, words in split:
        marked = [w if held[g, i, w] >= max(10, texts[g] / 1000) else "*" for i, w in enumerate(words)]
        seen[g, " ".join(w for i, w in enumerate(marked) if w != "*" or i == 0 or marked[i - 1] != "*")].append(t)
    return {key: (len(times), min(times), max(times)) for key, times in seen.items()}


def test_patterns_of_made_up_logs(spark):
    rng = random.Random(2)
    word = lambda: rng.choice(["user", "user", "*", "错误", str(rng.randint(0, 99))])
    texts = [rng.choice([" ", "\t\n", "  "]).join(word() for _ in range(rng.randint(0, 6))) for _ in range(300)] + [None, "", " \t ", " user "]
    rows = [(i, 0, 0, rng.choice("aab"), rng.randint(1, 99), t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "batch_seq long, group_pos int, log_pos int, logstore string, log_time int, message string")
    found = pattern_report(df, "logstore", "message", "log_time").collect()
    assert {(r[0], r[1]): tuple(r[2:]) for r in found} == expected_patterns([r[3:] for r in rows])


def test_unparsed_logs_are_all_reported(spark, small_dir):
    logs = monitoring.unparsed_logs(spark, small_dir).collect()
    assert logs and len({tuple(r[k] for k in LOG_KEY) for r in logs}) == len(logs)
    found = monitoring.unparsed_log_patterns(spark, small_dir).collect()
    assert {(r[0], r[1]): tuple(r[2:]) for r in found} == expected_patterns([(r["logstore"], r["log_time"], r["message"]) for r in logs])
