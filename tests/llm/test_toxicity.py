"""Held-out accuracy on invented insults and their unseen forms (all made up for the test)."""

import math
import random
from collections import Counter, defaultdict

import pytest

from logetl.llm import toxicity

PLAIN = "amber birch cedar delta ember fjord grove heath inlet jetty knoll ledge marsh north ocean plain quay ridge shore tide".split()
STEMS, ENDS = ["zorgul", "quivvit", "snarpo"], ["", "s", "er", "ish", "ling", "ed", "ness"]


def document(rng, toxic, ends):
    words = [rng.choice(PLAIN) + rng.choice(["", "s", "side", "wood"]) for _ in range(rng.randint(20, 120))]
    if toxic:
        for _ in range(2):
            words.insert(rng.randrange(len(words)), rng.choice(STEMS) + rng.choice(ends))
    return " ".join(words)


def test_held_out_documents_with_unseen_forms(spark):
    rng = random.Random(11)
    rows = [(document(rng, i % 8 == 0, ENDS[:4]), int(i % 8 == 0)) for i in range(800)] + [(None, 0), ("", 1), ("x", None)]
    labelled = spark.createDataFrame(rows, "text string, toxic int")
    model = toxicity.calibrate(toxicity.train(labelled.limit(500)), labelled)
    tests = [(i, document(rng, i % 2, ENDS[4:]), 5) for i in range(200)] + [(200, None, 5), (201, "", 5), (202, "amber " * 50_000, 5)]
    df = spark.createDataFrame(tests, "id int, text string, Toxicity int")
    got = {r.id: r.toxicity for r in toxicity.score_toxicity(df, model).collect()}
    assert sum((got[i] >= 0.5) == bool(i % 2) for i in range(200)) >= 194
    assert got[200] == got[201] < 0.5 and got[202] < 0.5


def grams(word):
    marked = "\x02" + word + "\x03"
    return [(marked[max(0, i - 5) : i], marked[i]) for i in range(1, len(marked))]


def ratio(counts, context, character):
    """The log ratio of a character after a context, from (toxic, ordinary) counts of all (context, character)."""
    ends = Counter((c[-2:], n) for c, n in counts)
    end = {n: k for (e, n), k in ends.items() if e == context[-2:]}
    alone = sum(k for (_, n), k in ends.items() if n == character) / sum(ends.values())
    known = {n: k for (c, n), k in counts.items() if c == context}
    if not known:
        return 0.0
    odds = []
    for kind in (0, 1):
        total, kinds = sum(k[kind] for k in known.values()), sum(k[kind] > 0 for k in known.values())
        left = 0.75 * kinds / total if total else 1.0
        if character not in known:
            odds.append(left)  # both classes share the backoff model
        else:
            shared = (max(end[character] - 0.75, 0) + 0.75 * len(end) * alone) / sum(end.values())
            odds.append(max(known[character][kind] - 0.75, 0) / max(total, 1) + left * shared)
    return math.log(odds[0] / odds[1])


@pytest.mark.parametrize("most", [4_000_000, 40])
def test_evidence_equals_plain_counts(spark, monkeypatch, most):
    monkeypatch.setattr(toxicity, "MAX_PART", most)
    rng = random.Random(2)
    rows = [(document(rng, i % 3 == 0, ENDS), int(i % 3 == 0)) for i in range(12)]
    counts = defaultdict(lambda: [0, 0])
    for text, toxic in rows:
        for word in text.split():
            for gram in grams(word):
                counts[gram][1 - toxic] += 1
    model = toxicity.train(spark.createDataFrame(rows, "text string, toxic int"))
    assert model.ratios.count() == len(counts) + len({context for context, _ in counts})
    texts = ["zorgul", "Zorguling birch", "birch, birch-tide 12 x", "\U0001d400b \xe9t\xe9", "", None]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    for row in toxicity.evidence(df, model, "text", "evidence").collect():
        words = toxicity.WORD.findall((row.text or "").lower())
        each = [sum(ratio(counts, *gram) for gram in grams(word)) / (len(word) + 1) for word in words]
        assert abs(row.evidence - max(each, default=0.0)) < 1e-6


def test_no_labels_and_no_rows(spark):
    none = spark.createDataFrame([], "text string, toxic int")
    model = toxicity.calibrate(toxicity.train(none), none)
    assert toxicity.score_toxicity(none, model).count() == 0
