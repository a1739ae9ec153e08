"""Web access jobs and reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logetl.operators.checked import REASON
from logetl.operators.web import NGINX_COLUMNS, STORE, check_nginx_access, nginx_access
from logetl.plans.common import store_logs
from logetl.sources.logs import LOG_KEY, dedupe_rows


def nginx_rows(spark: SparkSession, data_dir: str, keep: Column | None = None) -> DataFrame:
    """Accepted external requests, one row per log, with the log identity."""
    return dedupe_rows(nginx_access(check_nginx_access(store_logs(spark, data_dir, [STORE]))), keep=keep)


def nginx_access_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nginx dataset's rows (batch form of the streaming job)."""
    return nginx_rows(spark, data_dir).select(*NGINX_COLUMNS, "timestamp", "dt")


def nginx_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web access logs the nginx job rejects, with the first failed check."""
    checked = check_nginx_access(store_logs(spark, data_dir, [STORE]))
    bad = checked.where(F.col(REASON).isNotNull()).select(*LOG_KEY, F.col(REASON).alias("reason"), "uri")
    return dedupe_rows(bad)


def nginx_uri_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid external requests per URI over the whole input."""
    rows = nginx_rows(spark, data_dir).select("uri")
    return rows.groupBy("uri").agg(F.count(F.lit(1)).alias("requests"))


def nginx_daily_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per day and status, with the day's share of 5xx responses."""
    per_status = nginx_rows(spark, data_dir).groupBy("dt", "status").agg(F.count(F.lit(1)).alias("requests"))
    day = Window.partitionBy("dt")
    # One row per (day, status) remains, so the per-day window sees a few
    # hundred rows at most, whatever the volume of requests.
    errors = F.sum(F.when(F.col("status") >= 500, F.col("requests")).otherwise(0)).over(day)
    return per_status.select(
        "dt", "status", "requests", (errors / F.sum("requests").over(day)).alias("error_share")
    )


def nginx_slowest_requests(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` slowest requests of each day (NaN times excluded)."""
    rows = nginx_rows(spark, data_dir).where(~F.isnan("request_time"))
    order = Window.partitionBy("dt").orderBy(F.col("request_time").desc(), *[F.col(c).asc() for c in LOG_KEY])
    # A row_number filter is planned with a partial per-partition limit before
    # the shuffle, so each day ships at most k rows per task.
    ranked = rows.select(
        "dt", "request_time", "uri", "remote_addr", "status", "date_time", *LOG_KEY,
        F.row_number().over(order).alias("rank"),
    ).where(F.col("rank") <= k)
    return ranked.select(
        "dt", F.col("rank").cast("int").alias("rank"), "request_time", "uri", "remote_addr", "status",
        "date_time", *LOG_KEY,
    )


def nginx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p95 and p99 of request time per day and URI."""
    rows = nginx_rows(spark, data_dir).where(~F.isnan("request_time"))
    q = F.percentile_approx("request_time", [0.5, 0.95, 0.99], 10000)
    return rows.groupBy("dt", "uri").agg(F.count(F.lit(1)).alias("requests"), q.alias("q")).select(
        "dt", "uri", "requests", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99")
    )


def nginx_distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and approximate distinct client addresses per day."""
    return nginx_rows(spark, data_dir).groupBy("dt").agg(
        F.count(F.lit(1)).alias("requests"),
        F.approx_count_distinct("remote_addr", 0.01).alias("clients"),
    )


# Reference SQL (DuckDB) over the raw log_groups table: the nginx checks are
# restated from the contents pairs (last non-NULL value of each key).
_NGINX_FIELDS_SQL = """
WITH once AS (SELECT * FROM log_groups QUALIFY row_number() OVER (PARTITION BY batch_seq, group_pos) = 1),
logs AS (
    SELECT batch_seq, group_pos, unnest(generate_series(0, len(logs) - 1)) AS log_pos, unnest(logs) AS log
    FROM once WHERE logstore = 'web-access'
),
fields AS (
    SELECT batch_seq, group_pos, CAST(log_pos AS INTEGER) AS log_pos,
        coalesce(list_filter(log.contents, lambda x: x.key = 'status' AND x.value IS NOT NULL)[-1].value, '') AS status,
        coalesce(list_filter(log.contents, lambda x: x.key = 'body_bytes_sent' AND x.value IS NOT NULL)[-1].value, '') AS size,
        coalesce(list_filter(log.contents, lambda x: x.key = 'request_time' AND x.value IS NOT NULL)[-1].value, '') AS rtime,
        coalesce(list_filter(log.contents, lambda x: x.key = 'time_iso8601' AND x.value IS NOT NULL)[-1].value, '') AS iso,
        coalesce(list_filter(log.contents, lambda x: x.key = 'uri' AND x.value IS NOT NULL)[-1].value, '') AS uri,
        coalesce(list_filter(log.contents, lambda x: x.key = 'upstream_addr' AND x.value IS NOT NULL)[-1].value, '') AS upstream_addr
    FROM logs
),
checked AS (
    SELECT *, CASE
        WHEN NOT (regexp_full_match(status, '[+-]?[0-9]+') AND TRY_CAST(status AS INTEGER) IS NOT NULL) THEN 'status'
        WHEN NOT (regexp_full_match(size, '[+-]?[0-9]+') AND TRY_CAST(size AS INTEGER) IS NOT NULL) THEN 'body_bytes_sent'
        WHEN NOT (regexp_full_match(rtime, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') OR rtime = 'NaN')
            THEN 'request_time'
        WHEN length(iso) < 19 THEN 'time'
    END AS reason
    FROM fields
),
kept AS (
    SELECT *, replace(replace(substr(iso, 1, 10), 'T', ' '), '-', '') AS dt, CAST(status AS INTEGER) AS status_int
    FROM checked
    WHERE reason IS NULL AND NOT starts_with(uri, '/in/') AND NOT starts_with(uri, '/learning/in/')
)
"""

URI_REQUEST_COUNTS_SQL = _NGINX_FIELDS_SQL + "SELECT uri, count(*) AS requests FROM kept GROUP BY uri"

DAILY_STATUS_COUNTS_SQL = _NGINX_FIELDS_SQL + """
SELECT dt, status_int AS status, count(*) AS requests,
       CAST(sum(count(*) FILTER (WHERE status_int >= 500)) OVER (PARTITION BY dt) AS DOUBLE)
           / CAST(sum(count(*)) OVER (PARTITION BY dt) AS DOUBLE) AS error_share
FROM kept GROUP BY dt, status_int
"""

REJECTS_SQL = _NGINX_FIELDS_SQL + "SELECT batch_seq, group_pos, log_pos, reason, uri FROM checked WHERE reason IS NOT NULL"

# Reference SQL (DuckDB): requests, errors and retries per answering backend and five minutes.
UPSTREAM_HEALTH_SQL = _NGINX_FIELDS_SQL + """
, answered AS (
    SELECT *, trim(split_part(upstream_addr, ',', -1)) AS server, TRY_CAST(replace(substr(iso, 1, 19), 'T', ' ') AS TIMESTAMP) AS moment FROM kept
)
SELECT time_bucket(INTERVAL 5 MINUTE, moment, TIMESTAMP '1970-01-01') AS window_start, server, count(*) AS requests,
       count(*) FILTER (WHERE status_int >= 500) AS errors, count(*) FILTER (WHERE contains(upstream_addr, ',')) AS retried
FROM answered WHERE moment IS NOT NULL AND server NOT IN ('', '-') GROUP BY ALL
"""
