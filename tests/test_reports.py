"""Report queries against their DuckDB reference SQL, and laws between queries."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from logetl.plans import app, indexes, logs, matching, records, study, warehouse, web


def duck(data_dir):
    con = duckdb.connect()
    for name in os.listdir(data_dir):
        if name.endswith(".parquet"):
            con.sql(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{name}')")
    return con


def normalise(row):
    return tuple(round(v, 9) if isinstance(v, float) else v for v in row)


def same_rows(spark_df, con, sql):
    rel = con.sql(sql)
    expected = sorted((normalise(r) for r in rel.fetchall()), key=repr)
    got = sorted((normalise(tuple(r[c] for c in rel.columns)) for r in spark_df.collect()), key=repr)
    return expected, got


CASES = [
    (logs.log_volume_by_source, logs.VOLUME_BY_SOURCE_SQL),
    (logs.duplicate_deliveries, logs.DUPLICATE_DELIVERIES_SQL),
    (logs.late_log_report, logs.LATE_LOGS_SQL),
    (web.nginx_uri_request_counts, web.URI_REQUEST_COUNTS_SQL),
    (web.nginx_daily_status_counts, web.DAILY_STATUS_COUNTS_SQL),
    (web.nginx_rejects, web.REJECTS_SQL),
    (study.study_route_counts, study.ROUTE_COUNTS_SQL),
    (study.study_access_uri_counts, study.ACCESS_URI_COUNTS_SQL),
    (app.learn_action_function_daily_counts, app.FUNCTION_DAILY_COUNTS_SQL),
    (app.homework_quiz_per_lesson, app.QUIZ_PER_LESSON_SQL),
    (app.user_action_page_flow, app.PAGE_FLOW_SQL),
    (records.learning_record_lesson_activity, records.LESSON_ACTIVITY_SQL),
    (study.video_bypass_abtest_counts, study.ABTEST_COUNTS_SQL),
    (study.robot_pad_connection_counts, study.CONNECTION_COUNTS_SQL),
    (matching.trial_request_teacher_counts, matching.REQUEST_TEACHER_COUNTS_SQL),
    (matching.trial_lesson_response, matching.LESSON_RESPONSE_SQL),
    (matching.trial_batch_response, matching.BATCH_RESPONSE_SQL),
    (warehouse.reconcile_video_bypass_counts_all, warehouse.VIDEO_COUNTS_ALL_SQL),
    (matching.trial_recommend_route_counts, indexes.RECOMMEND_ROUTE_COUNTS_SQL),
    (matching.trial_response_route_counts, indexes.RESPONSE_ROUTE_COUNTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, small_dir, query, sql):
    expected, got = same_rows(query(spark, small_dir), duck(small_dir), sql)
    assert got == expected


@pytest.mark.parametrize("folder", ["odd"])
def test_nginx_reference_on_odd_rows(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    expected, got = same_rows(web.nginx_uri_request_counts(spark, data_dir), duck(data_dir), web.URI_REQUEST_COUNTS_SQL)
    assert got == expected


def test_uri_counts_sum_to_dataset_rows(spark, small_dir):
    total = web.nginx_uri_request_counts(spark, small_dir).agg(F.sum("requests")).first()[0]
    assert total == web.nginx_access_rows(spark, small_dir).count()


def test_route_counts_cover_every_timed_log(spark, small_dir):
    total = study.study_route_counts(spark, small_dir).agg(F.sum("logs")).first()[0]
    assert total == study.study_origin_rows(spark, small_dir).count()


def test_slowest_requests_rank_within_day(spark, small_dir):
    top = web.nginx_slowest_requests(spark, small_dir).collect()
    by_day = {}
    for r in top:
        by_day.setdefault(r["dt"], []).append(r)
    for day_rows in by_day.values():
        day_rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in day_rows] == list(range(1, len(day_rows) + 1))
        times = [r["request_time"] for r in day_rows]
        assert times == sorted(times, reverse=True)
        assert len(day_rows) <= 10


def test_quantiles_are_observed_values_near_exact_rank(spark, small_dir):
    rows = web.nginx_rows(spark, small_dir).where(~F.isnan("request_time")).select("dt", "uri", "request_time").collect()
    values = {}
    for r in rows:
        values.setdefault((r["dt"], r["uri"]), []).append(r["request_time"])
    import math

    for r in web.nginx_latency_quantiles(spark, small_dir).collect():
        observed = sorted(values[(r["dt"], r["uri"])])
        n = len(observed)
        assert r["requests"] == n
        for q, got in ((0.5, r["p50"]), (0.95, r["p95"]), (0.99, r["p99"])):
            exact = math.ceil(q * n)
            tolerance = max(1, int(0.01 * n))
            ranks = [i + 1 for i, v in enumerate(observed) if v == got]
            assert ranks and min(abs(k - exact) for k in ranks) <= tolerance


def test_distinct_clients_within_tolerance(spark, small_dir):
    rows = web.nginx_rows(spark, small_dir)
    exact = {r["dt"]: r["n"] for r in rows.groupBy("dt").agg(F.count_distinct("remote_addr").alias("n")).collect()}
    for r in web.nginx_distinct_clients(spark, small_dir).collect():
        assert abs(r["clients"] - exact[r["dt"]]) <= 0.05 * exact[r["dt"]]
