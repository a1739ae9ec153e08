"""The delivered log-group table: reading it in batch or as a stream, and flattening it.

A hosted log service delivers batches (envelopes) of log groups; each group
carries its sending host and a list of logs, and each log is an ordered list
of key/value pairs. One row of the table is one delivered group. The same
group is sometimes delivered twice, as identical rows with the same
``(batch_seq, group_pos)``; every job counts such a group once.

Duplicates are removed by row identity *after* a job has parsed and pruned
its rows (``dedupe_rows``), so the shuffle that removes them carries only the
columns the job needs, and map-side partial aggregation collapses the copies
of even a very hot group before they cross the network.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logetl.functions.session import per_session

LOG_GROUPS = "log_groups"

CONTENT_PAIR = T.StructType(
    [T.StructField("key", T.StringType()), T.StructField("value", T.StringType())]
)
LOG_ELEMENT = T.StructType(
    [
        T.StructField("time", T.LongType()),
        T.StructField("contents", T.ArrayType(CONTENT_PAIR)),
    ]
)

# Declared schema of the log-group table, used for batch and streaming reads.
LOG_GROUPS_SCHEMA = T.StructType(
    [
        T.StructField("batch_seq", T.LongType()),
        T.StructField("group_pos", T.IntegerType()),
        T.StructField("arrival_time", T.TimestampType()),
        T.StructField("project", T.StringType()),
        T.StructField("logstore", T.StringType()),
        T.StructField("shard", T.IntegerType()),
        T.StructField("source", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("logs", T.ArrayType(LOG_ELEMENT)),
    ]
)

GROUP_KEY = ["batch_seq", "group_pos"]
LOG_KEY = ["batch_seq", "group_pos", "log_pos"]

FLAT_COLUMNS = [
    "batch_seq",
    "group_pos",
    "log_pos",
    "arrival_time",
    "project",
    "logstore",
    "shard",
    "source",
    "topic",
    "log_time",
    "contents",
]


def table_path(data_dir: str, name: str) -> str:
    """Location of a named parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A named parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_log_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log-group table as a batch DataFrame with the declared schema."""
    return spark.read.schema(LOG_GROUPS_SCHEMA).parquet(table_path(data_dir, LOG_GROUPS))


def contents_map(pairs: Column) -> Column:
    """A log's key/value pairs as a map.

    Pairs with a NULL key or value are dropped; a key that repeats keeps its
    last value. Keys and values are kept byte for byte.
    """
    kept = F.filter(pairs, lambda p: p["key"].isNotNull() & p["value"].isNotNull())
    unique = F.size(F.array_distinct(F.transform(kept, lambda p: p["key"]))) == F.size(kept)
    keys_from_end = F.reverse(F.transform(kept, lambda p: p["key"]))
    last = F.filter(
        kept, lambda p, i: F.size(kept) - F.array_position(keys_from_end, p["key"]) == i
    )
    # Repeated keys are rare; logs without them take the single-pass branch.
    return F.when(unique, F.map_from_entries(kept)).otherwise(F.map_from_entries(last))


@per_session
def _exploded_logs() -> Column:
    # The map is built inside the generator's input, so predicates that later
    # jobs put on ``contents`` are evaluated against the built map and never
    # copy its construction into a pushed-down filter.
    return F.inline(
        F.transform(
            "logs",
            lambda log, pos: F.struct(
                pos.cast("int").alias("log_pos"),
                log["time"].alias("log_time"),
                contents_map(log["contents"]).alias("contents"),
            ),
        )
    )


def flatten_groups(groups: DataFrame, stores: Iterable[str] | None = None) -> DataFrame:
    """One row per log, with its group's columns, position and contents map.

    ``stores`` restricts the logs to some log stores; the filter sits on the
    scan, so a table partitioned or sorted by ``logstore`` reads only those.
    Copies of a redelivered group are *not* removed here (see ``dedupe_rows``).
    """
    if stores is not None:
        groups = groups.where(F.col("logstore").isin(list(stores)))
    logs = _exploded_logs()
    return groups.select(
        "batch_seq",
        "group_pos",
        "arrival_time",
        "project",
        "logstore",
        "shard",
        "source",
        "topic",
        logs,
    ).select(*FLAT_COLUMNS)


def dedupe_rows(rows: DataFrame, keys: list[str] | None = None, keep: Column | None = None) -> DataFrame:
    """Keep one row per identity (by default the log key).

    Copies of a group are identical, so any copy may be kept. ``keep`` filters the
    rows first: Spark does not move a later filter below the removal, so without it
    a job that wants one day would shuffle every day.
    """
    if keep is not None:
        rows = rows.where(keep)
    return rows.dropDuplicates(keys or LOG_KEY)


def distinct_groups(groups: DataFrame) -> DataFrame:
    """``groups`` with one copy of each redelivered group.

    Groups are dealt out by their key first. Otherwise Spark looks for copies in every
    part of the input before the shuffle as well, and sorts that whole part in memory for it.
    """
    return groups.repartition(*GROUP_KEY).dropDuplicates(GROUP_KEY)


def flatten_log_groups(groups: DataFrame, stores: Iterable[str] | None = None) -> DataFrame:
    """Flattened logs with each redelivered group counted once.

    Copies are removed before the logs are taken apart, so whole groups are shuffled
    and not each log with its map.
    """
    if stores is not None:
        groups = groups.where(F.col("logstore").isin(list(stores)))
    return flatten_groups(distinct_groups(groups))


def field(name: str) -> Column:
    """Field ``name`` of a flattened log; NULL when the log lacks it."""
    return F.col("contents")[name]
