"""Jobs on the log-group table itself: flattening, stream position, delivery reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logetl.sources.logs import GROUP_KEY, LOG_GROUPS_SCHEMA, flatten_groups, flatten_log_groups as flatten, read_log_groups
from logetl.sources.sinks import write_daily_batch
from logetl.sources.workspace import is_folder, new_run_dir
from logetl.streaming.runner import _start, read_log_stream

# Position the stream replay starts from: 2026-03-04 00:00:00 UTC, and its store.
REPLAY_START = 1772582400
REPLAY_STORE = "lesson-record"

STREAM_COLUMNS = ["batch_seq", "group_pos", "log_pos", "arrival_time", "source", "log_time", "contents"]


def utc_day(seconds: Column) -> Column:
    """``yyyy-MM-dd`` of an epoch second in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(seconds / 86400).cast("int")).cast("string")


def flatten_log_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per delivered log, each redelivered group counted once."""
    return flatten(read_log_groups(spark, data_dir))


def log_stream_from_position(spark: SparkSession, data_dir: str, store: str = REPLAY_STORE, start: int = REPLAY_START) -> DataFrame:
    """Replay one store's logs as a stream from an arrival time, checkpointed."""
    run = new_run_dir(spark, "log_stream_from_position")
    groups = read_log_stream(spark, data_dir, start=start).where(F.col("logstore") == store)

    def handle(batch: DataFrame, batch_id: int) -> None:
        logs = flatten_groups(batch).select(*STREAM_COLUMNS)
        write_daily_batch(logs, f"{run}/logs", batch_id, partitions=())

    _start(groups, handle, f"{run}/checkpoint", None, None).awaitTermination()
    schema = flatten_groups(spark.createDataFrame([], LOG_GROUPS_SCHEMA)).select(*STREAM_COLUMNS).schema
    if is_folder(spark, f"{run}/logs") is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{run}/logs").select(*STREAM_COLUMNS)


def _distinct_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per delivered group key with its number of copies."""
    groups = read_log_groups(spark, data_dir)
    return groups.groupBy(*GROUP_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("logstore").alias("logstore"),
        F.first("source").alias("source"),
        F.first("arrival_time").alias("arrival_time"),
        F.first(F.size("logs")).alias("logs"),
    )


def log_volume_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct groups, their logs and redelivered copies per store, host and UTC arrival day."""
    groups = _distinct_groups(spark, data_dir)
    day = utc_day(F.unix_seconds("arrival_time"))
    return groups.groupBy("logstore", "source", day.alias("arrival_day")).agg(
        F.count(F.lit(1)).alias("groups"),
        F.sum(F.greatest(F.col("logs"), F.lit(0))).cast("bigint").alias("logs"),
        F.sum(F.col("copies") - 1).cast("bigint").alias("redelivered"),
    )


def late_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logs, late logs (over an hour), the longest lag and next-day arrivals per
    store and UTC log day."""
    groups = read_log_groups(spark, data_dir).select(
        *GROUP_KEY, "logstore", "arrival_time", F.transform("logs", lambda log: log["time"]).alias("times")
    )
    # Copies are dropped on the narrow (key, store, arrival, times) rows.
    unique = groups.dropDuplicates(GROUP_KEY)
    logs = unique.select("logstore", "arrival_time", F.explode("times").alias("log_time"))
    arrival = F.unix_seconds("arrival_time")
    lag = arrival - F.col("log_time")
    log_day = utc_day(F.col("log_time"))
    return logs.groupBy("logstore", log_day.alias("log_day")).agg(
        F.count(F.lit(1)).alias("logs"),
        F.count(F.when(lag > 3600, True)).alias("late_logs"),
        F.max(lag).alias("max_lag"),
        F.count(F.when(utc_day(arrival) > log_day, True)).alias("next_day"),
    )


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups delivered more than once, their copies and whether all copies are equal.

    Copies are compared by two independent hashes of their JSON text, nulls
    included, so the check aggregates on the map side instead of shuffling groups.
    """
    groups = read_log_groups(spark, data_dir)
    whole = F.to_json(F.struct(*groups.columns), {"ignoreNullFields": "false"})
    h1, h2 = F.xxhash64(whole), F.hash(whole)
    per_key = groups.groupBy(*GROUP_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("logstore").alias("logstore"),
        F.first(F.size("logs")).alias("logs"),
        ((F.min(h1) == F.max(h1)) & (F.min(h2) == F.max(h2))).alias("identical"),
    )
    return per_key.where(F.col("copies") > 1).select(
        *GROUP_KEY, "logstore", "copies", F.greatest(F.col("logs"), F.lit(0)).cast("bigint").alias("logs"), "identical"
    )


# Reference SQL (DuckDB) for the delivery reports, over the raw log_groups table.
VOLUME_BY_SOURCE_SQL = """
WITH per_group AS (
    SELECT batch_seq, group_pos, any_value(logstore) AS logstore, any_value(source) AS source,
           any_value(arrival_time) AS arrival_time, any_value(len(logs)) AS n_logs, count(*) AS copies
    FROM log_groups GROUP BY batch_seq, group_pos
)
SELECT logstore, source, strftime(timezone('UTC', arrival_time), '%Y-%m-%d') AS arrival_day,
       count(*) AS groups, CAST(sum(n_logs) AS BIGINT) AS logs, CAST(sum(copies - 1) AS BIGINT) AS redelivered
FROM per_group GROUP BY ALL
"""

DUPLICATE_DELIVERIES_SQL = """
SELECT batch_seq, group_pos, any_value(logstore) AS logstore, count(*) AS copies,
       CAST(any_value(len(logs)) AS BIGINT) AS logs,
       count(DISTINCT to_json(struct_pack(arrival_time, project, logstore, shard, source, topic, logs))) = 1
           AS identical
FROM log_groups GROUP BY batch_seq, group_pos HAVING count(*) > 1
"""

LATE_LOGS_SQL = """
WITH once AS (SELECT * FROM log_groups QUALIFY row_number() OVER (PARTITION BY batch_seq, group_pos) = 1),
logs AS (
    SELECT logstore, CAST(floor(epoch(arrival_time)) AS BIGINT) AS arrival_s,
           unnest(list_transform(logs, lambda l: l.time)) AS log_time
    FROM once
)
SELECT logstore, strftime(make_timestamp(log_time * 1000000), '%Y-%m-%d') AS log_day,
       count(*) AS logs,
       count(*) FILTER (WHERE arrival_s - log_time > 3600) AS late_logs,
       max(arrival_s - log_time) AS max_lag,
       count(*) FILTER (WHERE CAST(make_timestamp(arrival_s * 1000000) AS DATE)
                              > CAST(make_timestamp(log_time * 1000000) AS DATE)) AS next_day
FROM logs GROUP BY ALL
"""
