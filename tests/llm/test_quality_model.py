"""The label model recovers planted accuracies; the scorer separates texts no label named."""

import random

from logetl.llm import quality_model as quality

WORDS = "amber birch cedar delta ember fjord grove heath inlet jetty knoll ledge marsh north ocean plain quay ridge shore tide".split()


def text(rng, kind):
    words = [rng.choice(WORDS) + rng.choice(WORDS) for _ in range(rng.randint(40, 200))]
    return {
        "good": " ".join(words) + ".",
        "list": " | ".join(words),
        "shout": " ".join(w.upper() + "!!" for w in words),
        "echo": " ".join(w + " " + w + " " + w for w in words),
    }[kind]


def test_label_model_trusts_votes_by_their_accuracy():
    size = len(quality.LABELLERS)
    none, first, both = "-" * size, "b" + "-" * (size - 1), "bb" + "-" * (size - 2)
    last = "-" * (size - 1) + "b"
    good = quality.label_model({none: 9000, first: 300, both: 300, last: 5})
    assert good[none] > 0.95 and good[first] < 0.2 and good[both] < 0.01 and good[last] > good[first]
    assert quality.label_model({}) == {}


def test_unlabelled_corpus_and_odd_texts(spark):
    rng = random.Random(7)
    kinds = ["good"] * 17 + ["list", "shout", "echo"]
    rows = [(i, text(rng, kinds[i % 20])) for i in range(600)] + [(600, None), (601, ""), (602, "word " * 50_000)]
    df = spark.createDataFrame([(*r, 1) for r in rows], "id int, text string, Good int")
    scored = {r.id: r for r in quality.score_quality(df, quality.train(df)).collect()}
    assert len(scored) == 603
    right = sum(scored[i].good == (kinds[i % 20] == "good") for i in range(600))
    assert right >= 590
    assert not scored[600].good and not scored[601].good and not scored[602].good
    none = df.limit(0)
    assert quality.score_quality(none, quality.train(none)).count() == 0
