"""Nearest neighbours against comparing each query with all rows."""

import numpy as np
import pytest

from logetl.llm import neighbours

SCHEMA = "id long, vector array<float>, key int"


def nearest(keys, vectors, name, vector, count):
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scores = units @ (vector / np.linalg.norm(vector))
    order = np.lexsort((keys, -np.round(scores, 12)))
    order = order[keys[order] != name][:count]
    return keys[order].tolist(), scores[order]


@pytest.mark.parametrize("clustered", [False, True])
def test_most_neighbours_are_found(spark, clustered):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((6000, 32)).astype(np.float32)
    if clustered:  # a third lies close together, and many small groups far from each other
        vectors[:2000] = vectors[0] + 0.05 * vectors[:2000]
        vectors[2000:] = np.repeat(vectors[2000:2400], 10, axis=0) + 0.01 * vectors[2000:]
    keys = rng.permutation(6000)
    rows = spark.createDataFrame([(int(k), v.tolist(), 0) for k, v in zip(keys, vectors)], SCHEMA)
    index = neighbours.build_index(rows, "id", "vector")
    assert index.count() > 1
    found = neighbours.search_index(index, rows.where("id % 50 = 0"), "id", "vector", 5).collect()
    assert len(found) == 600
    hits = 0
    for name in range(0, 6000, 50):
        own = sorted((r["rank"], r["key"], r["score"]) for r in found if r["query"] == name)
        assert [r[0] for r in own] == [1, 2, 3, 4, 5]
        expected, scores = nearest(keys, vectors.astype(float), name, vectors[keys == name][0].astype(float), 5)
        hits += len(set(expected) & {r[1] for r in own})
        assert own[0][2] <= scores[0] + 1e-9
    assert hits / 600 >= 0.9


def test_every_row_is_reachable():
    rng = np.random.default_rng(1)
    units = rng.standard_normal((700, 8)).astype(np.float32)
    units[100:400] = units[7]
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    for links in neighbours.build_graph(units):
        reached, todo = {0}, [0]
        while todo:
            new = set(links[todo.pop()].tolist()) - reached - {-1}
            reached |= new
            todo += new
        assert len(reached) == len(links)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0], 1), (2, [2.0, 0.0], 1), (3, [3.0, 0.0], 1), (3, [0.0, 1.0], 1), (4, [-1e30, 0.0], 1), (9, [1e-30, 1e-30], 1)]
    rows += [(5, None, 1), (6, [], 1), (7, [0.0, 0.0], 1), (8, [nan, 1.0], 1), (8, [inf, 1.0], 1), (8, [None, 1.0], 1), (None, [1.0, 0.0], 1), (10, [1.0], 1)]
    df = spark.createDataFrame(rows, SCHEMA)
    index = neighbours.build_index(df, "id", "vector")
    found = {}
    for r in neighbours.search_index(index, df, "id", "vector", 3).collect():
        found.setdefault(r["query"], []).append((r["rank"], r["key"], round(r["score"], 9)))
    half = round(0.5**0.5, 9)
    assert sorted(found) == [1, 2, 3, 4, 9]
    assert sorted(found[1]) == [(1, 2, 1.0), (2, 3, 1.0), (3, 9, half)]
    assert sorted(found[3]) == [(1, 9, half), (2, 1, 0.0), (3, 2, 0.0)]
    assert sorted(found[4])[0] == (1, 3, 0.0)
    nothing = neighbours.build_index(df.where("id = 7"), "id", "vector")
    assert nothing.count() == 0 and neighbours.search_index(nothing, df, "id", "vector", 3).count() == 0
    assert neighbours.search_index(index, df.where("id = 7"), "id", "vector", 3).count() == 0
