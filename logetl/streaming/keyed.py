"""Continuous upsert of parsed rows into a keyed table kept as bucketed file versions.

Without a transactional table format, the table is split into hash buckets of
its key, as many as its size asks for when it is created. A micro-batch reads,
for each bucket its rows touch, the newest committed version (or the initial
table), merges its rows into it and writes ``data/bucket=<b>/v=<n>``, where
``n`` follows the newest version of the whole table; then it appends ``(bucket,
n)`` to a small commit log. The cost of a batch follows the buckets it touches,
not the table. As the commit log numbers the versions, jobs with checkpoints of
their own can take turns on one table. Merging the same rows again changes
nothing, so a replayed batch leaves the table as it is, and a batch interrupted
before its commit is simply redone on restart.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logetl.sources.keyed import merge_latest
from logetl.sources.workspace import is_folder

COMMITS = "_commits"
DATA = "data"
LAYOUT = "_layout"
#: Rows of the initial table for each bucket.
BUCKET_ROWS = 200_000
LAYOUT_SCHEMA = T.StructType([T.StructField("buckets", T.IntegerType())])
COMMIT_SCHEMA = T.StructType([T.StructField("bucket", T.IntegerType()), T.StructField("version", T.LongType())])


def bucket_of(keys: Sequence[str], buckets: int) -> F.Column:
    """The hash bucket of a row's key (NULL key parts hash like any value)."""
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def stored_buckets(spark: SparkSession, root: str) -> int | None:
    """The table's number of buckets; None before its first batch."""
    if is_folder(spark, f"{root}/{LAYOUT}") is None:
        return None
    # a write that was cut off leaves no row, and no data was written after it
    row = spark.read.schema(LAYOUT_SCHEMA).parquet(f"{root}/{LAYOUT}").first()
    return row and row["buckets"]


def choose_buckets(spark: SparkSession, root: str, initial: DataFrame) -> int:
    """The table's number of buckets, chosen by the initial table's size and kept from then on."""
    buckets = stored_buckets(spark, root)
    if buckets is None:
        buckets = max(1, math.ceil(initial.count() / BUCKET_ROWS))
        spark.createDataFrame([(buckets,)], LAYOUT_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{root}/{LAYOUT}")
    return buckets


def committed_versions(spark: SparkSession, root: str) -> dict[int, int]:
    """The newest committed version of each bucket.

    One row per bucket comes back to the driver, so the result is bounded
    by the bucket count.
    """
    if is_folder(spark, f"{root}/{COMMITS}") is None:
        return {}
    log = spark.read.schema(COMMIT_SCHEMA).parquet(f"{root}/{COMMITS}")
    return {r["bucket"]: r["v"] for r in log.groupBy("bucket").agg(F.max("version").alias("v")).collect()}


def _read_buckets(
    spark: SparkSession,
    root: str,
    initial: DataFrame,
    keys: Sequence[str],
    buckets: int,
    versions: dict[int, int],
    wanted: Sequence[int] | None,
) -> DataFrame:
    columns = list(initial.columns)
    chosen = range(buckets) if wanted is None else wanted
    paths = [f"{root}/{DATA}/bucket={b}/v={versions[b]}" for b in chosen if b in versions]
    fresh = [b for b in chosen if b not in versions]
    parts = []
    if fresh:
        parts.append(initial.where(bucket_of(keys, buckets).isin(fresh)).select(*columns))
    if paths:
        parts.append(spark.read.schema(initial.schema).parquet(*paths).select(*columns))
    if not parts:
        return initial.limit(0)
    out = parts[0]
    for more in parts[1:]:
        out = out.unionByName(more)
    return out


def read_keyed_table(spark: SparkSession, root: str, initial: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The keyed table as of its newest commits; buckets never written come from ``initial``."""
    buckets = stored_buckets(spark, root)
    if buckets is None:
        return initial
    return _read_buckets(spark, root, initial, keys, buckets, committed_versions(spark, root), None)


def upsert_batch(
    batch_updates: DataFrame,
    initial: DataFrame,
    root: str,
    keys: Sequence[str],
    order: Sequence[str],
) -> None:
    """Merge one micro-batch's rows into the buckets they touch and commit them."""
    spark = batch_updates.sparkSession
    buckets = choose_buckets(spark, root, initial)
    updates = batch_updates.withColumn("_bucket", bucket_of(keys, buckets)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _upsert(spark, updates, initial, root, keys, order, buckets)
    finally:
        updates.unpersist()


def _upsert(spark, updates, initial, root, keys, order, buckets) -> None:
    touched = sorted(r[0] for r in updates.select("_bucket").distinct().collect())
    if not touched:
        return
    versions = committed_versions(spark, root)
    version = 1 + max(versions.values(), default=0)
    # The files keep what orders the updates, so an older row that comes later does not win.
    kinds = {f.name: f.dataType for f in updates.schema}
    extended = initial.select("*", *[F.lit(None).cast(kinds[c]).alias(c) for c in order if c not in initial.columns])
    current = _read_buckets(spark, root, extended, keys, buckets, versions, touched)
    upserted = F.col(order[0]).isNotNull()
    known = current.where(upserted).unionByName(updates.drop("_bucket"))
    merged = merge_latest(current.where(~upserted), known, keys, order)
    (
        merged.withColumn("bucket", bucket_of(keys, buckets))
        .withColumn("v", F.lit(version).cast("bigint"))
        .hint("rebalance", F.col("bucket"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket", "v")
        .parquet(f"{root}/{DATA}")
    )
    commits = spark.createDataFrame([(b, version) for b in touched], COMMIT_SCHEMA)
    commits.write.mode("append").parquet(f"{root}/{COMMITS}")
