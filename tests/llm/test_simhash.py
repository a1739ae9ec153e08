"""Near-duplicate groups against comparing all pairs."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from logetl.llm import simhash
from logetl.llm.components import connected_components


def roots(n, linked):
    """Least reachable member for each of n members; ``linked(i)`` lists neighbours."""
    root = list(range(n))
    for start in range(n):
        if root[start] != start:
            continue
        todo = [start]
        while todo:
            for j in linked(todo.pop()):
                if root[j] > start:
                    root[j] = start
                    todo.append(int(j))
    return root


def test_fingerprint_equals_bit_votes(spark):
    text = "One two\tthree  FOUR five É"
    words = ["one", "two", "three", "four", "five", "É"]
    shingles = [" ".join(words[i : i + 3]) for i in range(4)]
    hashes = [r.h % 2**64 for r in spark.createDataFrame([(s,) for s in shingles], "s string").select(F.xxhash64("s").alias("h")).collect()]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 2)
    assert simhash.fingerprint(text, 3) % 2**64 == expected
    assert simhash.fingerprint(None, 3) == simhash.fingerprint(" \n", 3) == 0
    short = spark.range(1).select(F.xxhash64(F.lit("one two")).alias("h")).first().h
    assert simhash.fingerprint("ONE  two", 3) == short
    long = "a b c d " * 30_000
    assert simhash.fingerprint(long, 3) == simhash.fingerprint(long + " ", 3) != 0


def test_thresholds_have_the_least_cost():
    inf = float("inf")
    assert simhash.allocate([[0, 5, 12]] * 4, 0) == [0, 0, 0, 0]
    assert simhash.allocate([[0, 500, 900], [0, 5, 20], [0, 5, 8], [0, 5, 20]], 0) == [-1, 0, 1, 0]
    assert sum(simhash.allocate([[0, 1, inf], [0, 2, 3], [0, 3, 9], [0, 90, 99]], 0)) == 0


@pytest.mark.parametrize("largest", [4096, 20])
def test_links_reach_all_that_all_pairs_reach(spark, monkeypatch, largest):
    monkeypatch.setattr(simhash, "MAX_GROUP", largest)
    rng = random.Random(8)
    prints = [rng.getrandbits(64) for _ in range(300)] + [0, 2**64 - 1]
    for base in prints[:12]:
        for _ in range(25):
            flipped = base
            for bit in rng.sample(range(64), rng.randint(1, 5)):
                flipped ^= 1 << bit
            prints.append(flipped)
    prints = sorted({p - 2**64 if p >> 63 else p for p in prints})
    values = np.array(prints).view(np.uint64)
    expected = roots(len(prints), lambda i: np.flatnonzero(np.bitwise_count(values ^ values[i]) <= 3))
    df = spark.createDataFrame([(p,) for p in prints], "fp long")
    found = {r.node: r.root for r in connected_components(simhash.link_fingerprints(df, 3)).collect()}
    assert [found.get(p, p) for p in prints] == [prints[r] for r in expected]


def test_chain_components(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 99), (99, 100), (7, 7)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(61)}, 99: 99, 100: 99}


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(5, text), (3, text + " end"), (4, text), (None, text), (9, None), (8, ""), (8, ""), (7, "quite another text"), (7, "quite another text")]
    df = spark.createDataFrame([(k, t, 1) for k, t in rows], "id long, text string, component int")
    groups = simhash.near_duplicate_groups(df, "id").collect()
    assert len(groups) == 9 and {(r.key, r.component_key) for r in groups} == {(5, 3), (3, 3), (4, 3), (None, 3), (9, 8), (8, 8), (7, 7)}
    kept = simhash.drop_near_duplicates(df, "id")
    assert kept.columns == df.columns and sorted(r.id for r in kept.collect()) == [3, 7, 8]
    assert simhash.drop_near_duplicates(df.where("id = 0"), "id").count() == 0


def test_rounds_write_no_files_to_the_shared_folder(spark, tmp_path):
    before = spark.sparkContext.getCheckpointDir()
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    try:
        found = connected_components(spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")))
        assert {(r.node, r.root) for r in found.collect()} == {(i, 0) for i in range(41)}
        assert not list(tmp_path.rglob("part-*"))
    finally:
        if before:
            spark.sparkContext.setCheckpointDir(before)
