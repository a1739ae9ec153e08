"""Reproducible shuffle into shards with a computable place for every row.

Rows are numbered 0 to N-1 in an order that depends only on their content. A
Feistel network permutes the numbers: the number is split into two digits
(``left`` below ``a``, ``right`` below ``b``, with ``a * b >= N``), and each
round adds a keyed hash of one digit to the other, which can always be undone.
``a * b`` exceeds N by less than ``a``; a result of N or more is permuted again
until it falls below N (cycle walking), so the whole is a permutation of 0 to
N-1. Row ``p`` of the shuffled order lies in shard ``p % shards``, slot
``p // shards``: shard sizes differ by one at most, and slots have no gaps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logetl.llm.columns import WORK, quoted, without

ROUNDS = 6
#: Fewer than ``a`` values lie outside the range, so that a walk of this length
#: is certain to end for N below 256, and fails with odds below 16**-16 above.
LONGEST_WALK = 16


def shard_rows(df: DataFrame, key: str, shards: int, seed: int = 0, buckets: int = 4096) -> DataFrame:
    """``df`` with ``shard`` (int) and ``slot`` (long) for every row.

    Rows are numbered by hash bucket of ``key`` and, within a bucket, by ``key``
    and a hash of all columns. Each of the ``buckets`` is sorted by itself, so no
    task sorts everything; only one count per bucket is broadcast. Null keys
    share a bucket. Rows equal in every column are interchangeable. An empty
    table gives an empty result.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    bucket, offset, total, number = (WORK + n for n in ("bucket", "offset", "total", "number"))
    rows = without(df, "shard", "slot").withColumn(bucket, F.pmod(F.xxhash64(quoted(key)), F.lit(buckets)))
    counts = rows.groupBy(bucket).agg(F.count("*").alias(total))
    before = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = counts.select(
        bucket,
        F.coalesce(F.sum(total).over(before), F.lit(0)).alias(offset),
        F.sum(total).over(everything).alias(total),
    )
    content = F.xxhash64(*[quoted(c) for c in df.columns if c in rows.columns and _hashable(df, c)])
    within = Window.partitionBy(bucket).orderBy(quoted(key), content)
    numbered = rows.withColumn(number, F.row_number().over(within) - 1).join(F.broadcast(offsets), bucket)
    place = permuted(F.col(number) + F.col(offset), F.col(total), seed)
    placed = numbered.withColumn(number, place)
    return placed.select(
        *[quoted(c) for c in rows.columns if c != bucket],
        (F.col(number) % shards).cast("int").alias("shard"),
        F.floor(F.col(number) / shards).cast("long").alias("slot"),
    )


def permuted(number: Column, total: Column, seed: int) -> Column:
    """The place of row ``number`` of ``total`` in the shuffled order."""
    a = F.ceil(F.sqrt(total)).cast("long")
    # b = ceil(total / a) in whole numbers, so that a * b is never below total
    b = ((total + a - 1) - F.pmod(total + a - 1, a)) / a
    size = F.struct(a.alias("a"), b.cast("long").alias("b"), total.alias("n"))

    def once(value: Column, size: Column) -> Column:
        right = F.pmod(value, size["b"])
        start = F.struct((((value - right) / size["b"]).cast("long")).alias("left"), right.alias("right"))

        def turn(digits: Column, turn: Column) -> Column:
            left, right = digits["left"], digits["right"]
            odd = turn % 2 == 1
            mixed = F.xxhash64(F.when(odd, right).otherwise(left), turn, F.lit(seed))
            return F.struct(
                F.when(odd, F.pmod(left + F.pmod(mixed, size["a"]), size["a"])).otherwise(left).alias("left"),
                F.when(odd, right).otherwise(F.pmod(right + F.pmod(mixed, size["b"]), size["b"])).alias("right"),
            )

        turns = F.array(*[F.lit(i) for i in range(1, ROUNDS + 1)])
        return F.aggregate(turns, start, turn, lambda d: d["left"] * size["b"] + d["right"])

    walked = F.aggregate(
        F.array_repeat(F.lit(0), LONGEST_WALK),
        once(number, size),
        lambda value, _: F.when(value < total, value).otherwise(once(value, size)),
    )
    return F.when(walked < total, walked).otherwise(F.raise_error(F.lit("the cycle walk did not end")).cast("long"))


def _hashable(df: DataFrame, name: str) -> bool:
    return "map<" not in dict(df.dtypes)[name] and "variant" not in dict(df.dtypes)[name]
