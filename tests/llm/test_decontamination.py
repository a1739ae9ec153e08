"""Benchmark words in documents against a plain search of all windows."""

import random
import re

from logetl.llm import decontamination
from logetl.llm.decontamination import find_passages


def lower_words(text):
    text = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def plain(text, items, window):
    words, hit, ids = lower_words(text), set(), set()
    for item, content in items:
        own = lower_words(content)
        for at in range(max(1, len(own) - window + 1) if own else 0):
            part = own[at : at + window]
            for i in range(len(words) - len(part) + 1):
                if words[i : i + len(part)] == part:
                    hit |= set(range(i, i + len(part)))
                    ids |= {str(item)} if item is not None else set()
    return len(words), hit, sorted(ids)


def test_equals_a_plain_search(spark):
    rng = random.Random(9)
    words = ["One", "two", "été", "4", "x5", "B"]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", ", ", "\n", "-", " 🔑 ", "\x7f"]) for _ in range(n))
    items = [(i, text(rng.choice([1, 3, 4, 9]))) for i in range(4, 14)] + [(None, text(5)), (2, None), (3, " - "), (4, text(6))]
    texts = [text(rng.randint(0, 40)) for _ in range(120)] + [None, "", "-", "two " * 30_000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "id int, text string, Hits int")
    rows = find_passages(docs, spark.createDataFrame(items, "item int, text string"), "item", window=4).collect()
    assert len(rows) == len(texts)
    for r in rows[:-1]:
        n, hit, ids = plain(texts[r.id], items, 4)
        assert (r.n_words, r.n_hit, r["items"]) == (n, len(hit), ids)
        inside = [w for h in r.hits for w in lower_words(texts[r.id][h.start : h.end])]
        assert inside == [w for i, w in enumerate(lower_words(texts[r.id])) if i in hit]


def test_a_benchmark_in_parts_finds_the_same(spark, monkeypatch):
    rng = random.Random(10)
    text = lambda n: " ".join(rng.choice(["One", "two,", "été", "4"]) for _ in range(n))
    items = spark.createDataFrame([(i, text(n)) for i, n in enumerate([5, 9, 2, 40, 7])], "item int, text string")
    docs = spark.createDataFrame([(i, text(rng.randint(0, 30))) for i in range(60)] + [(60, None)], "id int, text string").coalesce(2)
    whole = find_passages(docs, items, "item", window=5).orderBy("id").collect()
    monkeypatch.setattr(decontamination, "MAX_PART", 60)
    assert len(list(decontamination._parts(items, 5))) > 3
    assert find_passages(docs, items, "item", window=5).orderBy("id").collect() == whole
    assert any(len(r.hits) > 1 for r in whole)


def test_no_benchmark_and_no_rows(spark):
    none = spark.createDataFrame([], "item int, text string")
    docs = spark.createDataFrame([("some words",)], "text string")
    (row,) = find_passages(docs, none, "item").collect()
    assert (row.n_words, row.n_hit, row["items"], row.hits) == (2, 0, [], [])
    assert find_passages(docs.limit(0), docs.selectExpr("1 as item", "text"), "item").count() == 0
