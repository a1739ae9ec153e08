"""Every stage of the pipeline on made-up documents with null, empty and repeated texts, and on none."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = "which of these twelve rivers crosses the old border before it reaches the sea"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("pipeline"))
    spark.createDataFrame([(1, PASSAGE), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    rng = random.Random(4)
    part = ["am", "bir", "ce", "del", "em", "fjo", "gro", "hea", "in", "jet", "kno", "led"]
    text = lambda: " ".join("".join(rng.choices(part, k=3)) for _ in range(120)) + "."
    boilerplate = "Sign up for our weekly letter and never miss a story from this site again"
    texts = [text() for _ in range(60)]
    texts = [f"{t}\n{boilerplate}" if i < 20 else t for i, t in enumerate(texts)]
    texts += [texts[30], f"{text()} {PASSAGE} {text()}", None, "", None]
    rows = [(i, t, "en", None, None if t is None else len(t)) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    return path


def test_stages_decide_and_keep_the_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    good, lines, single, clean, coded = [stage for _, stage in corpus_pipeline.STAGES]
    rows = lambda df: {r["doc_id"]: r["text"] for r in df.collect()}
    assert good(spark, docs, folder).columns == docs.columns and rows(good(spark, docs, folder)) == {i: texts[i] for i in range(62)}
    without = lines(spark, docs, folder)
    assert without.columns == docs.columns
    assert rows(without) == {i: t.split("\n")[0] if i < 20 else t for i, t in texts.items()}
    assert all(r["n_chars"] == (None if r["text"] is None else len(r["text"])) for r in without.collect())
    assert set(rows(single(spark, docs, folder))) == set(range(60)) | {61, 62}  # texts without words are one group
    assert set(rows(clean(spark, docs, folder))) == set(texts) - {61}
    assert {r["doc_id"]: r["n_tokens"] > 0 for r in coded(spark, docs, folder).collect()} == {i: bool(t) for i, t in texts.items()}
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, folder).collect()} == set(range(60))


def test_no_documents(spark, folder):
    none = spark.createDataFrame([], SCHEMA)
    assert [stage(spark, none, folder).count() for _, stage in corpus_pipeline.STAGES] == [0] * 5
