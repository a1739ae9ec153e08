"""Shards: a permutation of all rows, even and reproducible."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from logetl.llm.sharding import permuted, shard_rows


@pytest.mark.parametrize("n", [1, 2, 3, 7, 100, 101, 1000, 4099])
def test_permutation(spark, n):
    places = spark.range(n).select(permuted(F.col("id"), F.lit(n).cast("long"), 7).alias("p")).collect()
    assert sorted(r.p for r in places) == list(range(n))
    if n > 100:
        assert sum(i == r.p for i, r in enumerate(places)) < n / 10


def test_even_gapless_and_reproducible(spark):
    df = spark.range(1003).select(F.col("id").alias("k"), F.lit("x").alias("Shard"))
    rows = shard_rows(df, "k", 40).collect()
    assert rows[0].asDict().keys() == {"k", "shard", "slot"}
    sizes = Counter(r.shard for r in rows)
    assert len(sizes) == 40 and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(size))
    again = shard_rows(df.repartition(7), "k", 40).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))
    assert sorted(map(tuple, rows)) != sorted(map(tuple, shard_rows(df, "k", 40, seed=1).collect()))


def test_null_and_repeated_keys_and_empty(spark):
    df = spark.createDataFrame([(None, "a"), (None, "a"), (1, None), (1, None), (1, "b")], "k long, v string")
    rows = shard_rows(df, "k", 2).collect()
    assert sorted((r.shard, r.slot) for r in rows) == [(0, 0), (0, 1), (0, 2), (1, 0), (1, 1)]
    assert shard_rows(df.limit(0), "k", 2).count() == 0
