"""A store-partitioned layout of the log-group table.

Every job reads one or a few log stores. Written as delivered, the table
mixes all stores in every file, so each job decodes every store's logs and a
dozen jobs make a dozen full passes. Routing the deliveries once into a table
partitioned by ``logstore`` and UTC arrival day turns each job's store filter
into a partition filter: one pass to route, then every job reads only its
own directories. The readers need no change, since they already filter on
``logstore`` and read with the declared schema.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logetl.sources.logs import GROUP_KEY, LOG_GROUPS, read_log_groups, table_path

PARTITIONS = ["logstore", "arrival_day"]


def arrival_day(arrival_time: Column) -> Column:
    """``yyyy-MM-dd`` of an arrival instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(arrival_time) / 86400).cast("int")).cast("string")


def with_route_columns(groups: DataFrame) -> DataFrame:
    """Add ``arrival_day``, the routing partition next to ``logstore``."""
    return groups.withColumn("arrival_day", arrival_day(F.col("arrival_time")))


def route_log_groups(spark: SparkSession, data_dir: str, target_dir: str, mode: str = "append") -> str:
    """Rewrite the log-group table of ``data_dir`` partitioned by store and arrival day.

    Rows are distributed by a hash of the group key alone, so even a store or
    day holding a third of all rows is written by every task, and copies of
    a redelivered group stay in one file. Sorting each task's rows by store
    and day lets it write one file per directory at a time. Returns the
    routed table's location.
    """
    target = table_path(target_dir, LOG_GROUPS)
    groups = with_route_columns(read_log_groups(spark, data_dir))
    (
        groups.repartition(F.xxhash64(*GROUP_KEY))
        .sortWithinPartitions(*PARTITIONS)
        .write.mode(mode)
        .partitionBy(*PARTITIONS)
        .parquet(target)
    )
    return target


def start_log_router(
    groups: DataFrame, target: str, checkpoint: str, trigger: Mapping[str, object] | None = None
) -> StreamingQuery:
    """Route the log-group stream into the partitioned table, exactly once.

    Uses the file sink, whose commit log makes a restarted or replayed batch
    add no files.
    """
    return (
        with_route_columns(groups)
        .writeStream.format("parquet")
        .partitionBy(*PARTITIONS)
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .trigger(**(dict(trigger) if trigger else {"availableNow": True}))
        .start()
    )
