"""Recurring lines go, whatever their variable fields; everything else stays."""

import random

from logetl.llm import line_templates
from logetl.llm.line_templates import drop_recurring_lines

WORDS = "amber birch cedar delta ember fjord grove heath inlet jetty knoll ledge marsh north ocean plain quay ridge shore tide".split()


def prose(rng, n):
    return " ".join(rng.choices(WORDS, k=n))


def run(spark, texts, **options):
    df = spark.createDataFrame([(i, t, 9) for i, t in enumerate(texts)], "id int, text string, Dropped_Lines int")
    rows = drop_recurring_lines(df, **options).collect()
    assert rows == [] or list(rows[0].asDict()) == ["id", "text", "dropped_lines"]
    return {r.id: (r.text, r.dropped_lines) for r in rows}


def test_templates_with_variable_fields_are_dropped(spark):
    rng = random.Random(4)
    passage = prose(rng, 60)
    bodies = [[prose(rng, 40), "short one", prose(rng, 50), prose(rng, 45)] for _ in range(12)]
    texts = []
    for i, body in enumerate(bodies):
        lines = list(body)
        if i < 8:
            lines.insert(i % 4, f"Posted by {rng.choice(WORDS)} on 2024-03-{i + 10} in the public forum of this site")
        if i >= 4:
            lines.insert(1, passage)
        texts.append("\n".join(lines))
    got = run(spark, texts)
    for i, body in enumerate(bodies):
        assert got[i] == ("\n".join(body), (i < 8) + (i >= 4))


def test_copies_stay_whole(spark):
    rng = random.Random(5)
    text = "\n".join(prose(rng, 30) for _ in range(6))
    near = [text + "\n" + prose(rng, 20) for _ in range(8)]
    got = run(spark, [text] * 9 + near)
    assert got == {i: (t, 0) for i, t in enumerate([text] * 9 + near)}


def test_short_texts_lose_boilerplate_and_edited_copies_keep_their_lines(spark):
    rng = random.Random(7)
    passage = prose(rng, 55)
    own = [prose(rng, 45) for _ in range(6)]
    lines = [prose(rng, 40) for _ in range(12)]
    edited = ["\n".join(line if (at + i) % 4 else line.replace(" ", " new ", 1) for at, line in enumerate(lines)) for i in range(8)]
    edited = [text + "\n" + prose(rng, 20) for text in edited]
    got = run(spark, [f"{passage}\n{text}" for text in own] + edited)
    assert got == {i: (t, i < 6) for i, t in enumerate(own + edited)}


def test_long_lines_recur_from_two_documents_on(spark):
    rng = random.Random(8)
    long, short = prose(rng, 55), prose(rng, 12)
    own = [prose(rng, 70) for _ in range(4)]
    got = run(spark, [f"{text}\n{short}\n{long}" if i < 2 else f"{text}\n{short}" for i, text in enumerate(own)])
    assert got == {i: (f"{text}\n{short}", i < 2) for i, text in enumerate(own)}


def test_common_words_make_no_template(spark):
    rng = random.Random(9)
    lines = ["It is " + prose(rng, 5) for _ in range(300)]
    texts = [f"{prose(rng, 40)}\n{line}" for line in lines]
    assert run(spark, texts) == {i: (t, 0) for i, t in enumerate(texts)}


def test_null_empty_long_and_no_rows(spark):
    rng = random.Random(6)
    texts = [None, None, "", "", "\n\n", " " * 50] * 2 + ["word " * 50_000, "\n".join(prose(rng, 9) for _ in range(3000))]
    assert run(spark, texts) == {i: (t, 0) for i, t in enumerate(texts)}
    assert drop_recurring_lines(spark.createDataFrame([], "text string")).count() == 0


def test_texts_are_shuffled_only_if_many_lose_lines(spark, monkeypatch):
    rng = random.Random(10)
    passage = prose(rng, 30)
    own = [prose(rng, 40) for _ in range(12)]
    df = spark.createDataFrame([(i, f"{t}\n{passage}" if i < 7 else t) for i, t in enumerate(own)], "id int, text string")
    for most, shuffled in ((line_templates.SENT, False), (0, True)):
        monkeypatch.setattr(line_templates, "SENT", most)
        result = drop_recurring_lines(df)
        assert ("Exchange hashpartitioning" in result._jdf.queryExecution().executedPlan().toString()) == shuffled
        assert {r.id: (r.text, r.dropped_lines) for r in result.collect()} == {i: (t, i < 7) for i, t in enumerate(own)}
