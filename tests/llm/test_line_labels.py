"""Counts against a plain search, and the field's training and decoding against enumeration."""

import itertools
import random

import numpy as np

from logetl.llm import line_labels as labels


def repeated(words, window=5):
    runs = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
    hit = {j for i, r in enumerate(runs) if runs.count(r) > 1 for j in range(i, i + window)}
    return len(hit)


def test_repeated_words_equal_a_plain_search():
    rng = random.Random(3)
    for _ in range(300):
        words = rng.choices([b"a", b"b", b"c"], k=rng.randint(0, 40))
        assert labels.repeated_words(words) == repeated(words)


def test_viterbi_finds_the_best_of_all_labellings():
    rng = np.random.default_rng(2)
    for _ in range(50):
        field = labels.Field(rng.normal(size=9), rng.normal(size=(2, 2)))
        features = rng.normal(size=(rng.integers(1, 8), 9))

        def score(y):
            return sum(features[i] @ field.features for i in range(len(y)) if y[i]) + sum(field.steps[a][b] for a, b in zip(y, y[1:]))

        best = max(itertools.product((0, 1), repeat=len(features)), key=score)
        assert labels.viterbi(features, field).tolist() == list(best)


def line(rng, bad):
    words = rng.choices("amber birch cedar delta ember fjord grove heath".split(), k=12)
    return " | ".join(words) if bad else " ".join(words).capitalize() + "."


def test_held_out_texts_and_odd_ones(spark):
    rng = random.Random(4)
    texts = [("\n".join(line(rng, i % 3 == 0) for _ in range(rng.randint(2, 9))), int(i % 3 != 0)) for i in range(240)]
    train = spark.createDataFrame([(i, t, g) for i, (t, g) in enumerate(texts[:180])] + [(None, None, None), (1, None, 1)], "id int, text string, good int")
    field = labels.train(train)
    rows = [(i, t, g) for i, (t, g) in enumerate(texts[180:])]
    odd = [(100, None, 0), (101, "", 0), (102, "too short", 0), (103, "same words all over again and again \n" * 9, 0), (104, "x" * 200_000, 0)]
    df = spark.createDataFrame([(*r, "mine") for r in rows + odd], "id int, text string, good int, Kept string")
    got = {r.id: r for r in labels.apply_rules(df, field).collect()}
    assert all(got[i].kept == bool(good) for i, _, good in rows + odd)
    assert (got[100].n_words, got[100].word_chars, got[100].content_share) == (0, 0, 0.0)
    assert got[103].n_dup_lines == 8 and got[103].base_failed
    assert labels.apply_rules(df.limit(0), labels.fit([])).count() == 0


def test_boilerplate_amid_content_is_told_apart(spark):
    rng = random.Random(8)
    texts = [(i, "\n".join(line(rng, i % 3 == 0) for _ in range(rng.randint(2, 9))), int(i % 3 != 0)) for i in range(240)]
    field = labels.train(spark.createDataFrame(texts, "id int, text string, good int"))
    rows = []
    for i in range(60):
        good, bad, cut = rng.randint(2, 9), rng.randint(1, 6), rng.randint(0, 2)
        lines = [line(rng, False) for _ in range(good)]
        lines[cut:cut] = [line(rng, True) for _ in range(bad)]
        size = lambda kind: sum(len(x.split()) for x in lines if ("|" in x) == kind)
        rows.append((i, "\n".join(lines), size(False) / (size(False) + size(True))))
    got = labels.apply_rules(spark.createDataFrame(rows, "id int, text string, share double"), field).collect()
    assert sum(abs(r.content_share - r.share) < 1e-9 for r in got) >= 57
    assert all(0 < r.content_share < 1 for r in got)


def test_counts(spark):
    text = "One #two\n\n  \nOne #two\n<é> $5 \x0b end\nOne #two "
    (row,) = labels.apply_rules(spark.createDataFrame([(text,)], "text string"), labels.fit([])).collect()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (9, 29, 6, 1, 0)
