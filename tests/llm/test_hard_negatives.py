"""Hard negatives against scoring every pair of anchor and row."""

import numpy as np
import pytest

from logetl.llm import hard_negatives

SCHEMA = "id long, label int, vector array<double>, code int"


def mined(keys, labels, vectors, names, positives=5, negatives=5, share=80):
    whole = np.floor(256 * vectors).astype(np.int64)
    found = set()
    for i in np.flatnonzero(np.isin(keys, names)):
        scores = whole @ whole[i]
        order = [j for j in np.lexsort((keys, -scores)) if j != i]
        for p in [j for j in order if labels[j] == labels[i]][:positives]:
            fits = [j for j in order if labels[j] != labels[i] and share * scores[p] <= 100 * scores[j] <= 100 * scores[p]]
            found |= {(keys[i], keys[p], n, keys[j], scores[p], scores[j]) for n, j in enumerate(fits[:negatives], 1)}
    return found


@pytest.mark.parametrize("dim, copies", [(64, False), (5, False), (64, True)])
def test_results_equal_all_pairs(spark, dim, copies):
    rng = np.random.default_rng(dim)
    vectors = rng.standard_normal((3000, dim)) / dim**0.5
    if copies:  # many equal rows tie, and others lie close to them
        vectors[:900] = vectors[0]
        vectors[900:1500] = vectors[0] + vectors[900:1500] / 50
    keys, labels = rng.permutation(3000), rng.integers(0, 7, 3000)
    rows = spark.createDataFrame([(int(k), int(c), v.tolist(), 0) for k, c, v in zip(keys, labels, vectors)], SCHEMA)
    codes = hard_negatives.encode(rows, "id", "label", "vector")
    found = hard_negatives.mine_hard_negatives(codes, codes.where("key % 60 = 0"))
    result = [tuple(r) for r in found.collect()]
    expected = mined(keys, labels, vectors, np.arange(0, 3000, 60))
    assert len(result) == len(expected) and set(result) == expected and len(expected) > 200


def test_intervals_hold_all_scores():
    rng = np.random.default_rng(9)
    vectors = np.floor(256 * rng.standard_normal((400, 20)))
    vectors[0] = 0
    turned = hard_negatives.rotation(20)
    signs = vectors @ turned.T >= 0
    towards = np.where(signs, 1.0, -1.0) @ turned
    norm = np.linalg.norm(towards, axis=1)
    along = (vectors * towards).sum(1) / norm
    rest = np.linalg.norm(vectors - (along / norm)[:, None] * towards, axis=1)
    code = np.ascontiguousarray(np.packbits(signs, axis=1, bitorder="little").view(np.uint64).T)
    low, high = hard_negatives._Anchors(vectors).intervals(slice(None), code, along, rest, norm)
    scores = vectors @ vectors.T
    assert (low <= scores).all() and (scores <= high).all()
    assert (high - low).mean() < 0.8 * (2 * np.outer(np.linalg.norm(vectors, axis=1), np.linalg.norm(vectors, axis=1))).mean()


def test_odd_rows(spark):
    nan = float("nan")
    rows = [(1, 0, [1.0, 0.0]), (2, 0, [0.9, 0.1]), (3, 1, [0.8, 0.0]), (3, 1, [0.8, 0.0]), (4, None, [0.8, 0.0]), (None, 1, [0.8, 0.0])]
    rows += [(5, 1, None), (6, 1, [nan, 0.0]), (7, 1, [None, 0.0]), (8, 1, []), (9, 1, [0.8]), (10, 2, [-1.0, 0.0]), (11, 2, [1.0, 0.0])]
    codes = hard_negatives.encode(spark.createDataFrame([(*r, 0) for r in rows], SCHEMA), "id", "label", "vector")
    assert codes.count() == 7
    found = sorted(tuple(r) for r in hard_negatives.mine_hard_negatives(codes, codes).collect())
    assert found == [(1, 2, 1, 3, 256 * 230, 256 * 204), (1, 2, 2, 3, 256 * 230, 256 * 204), (2, 1, 1, 11, 256 * 230, 256 * 230)]
    assert hard_negatives.mine_hard_negatives(codes.where("key < 0"), codes.where("key < 0")).count() == 0
