"""Plan shape: filters reach the scan, no Python evaluation, one parse per payload,
small control lists broadcast."""

import pytest

from logetl.plans import allowlist, app, classroom, logs, matching, study, warehouse, web


def executed(df):
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_store_filter_reaches_the_scan(spark, small_dir):
    plan = executed(web.nginx_uri_request_counts(spark, small_dir))
    assert "PushedFilters: [IsNotNull(logstore), EqualTo(logstore,web-access)" in plan


def test_no_python_evaluation(spark, small_dir):
    for df in (
        web.nginx_uri_request_counts(spark, small_dir),
        app.user_action_rows(spark, small_dir),
        matching.model_a_rows(spark, small_dir),
        matching.assigning_rows(spark, small_dir),
    ):
        plan = executed(df)
        assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_each_payload_parsed_once(spark, small_dir):
    plan = optimized(app.user_action_rows(spark, small_dir))
    assert plan.count("from_json") == 1


def test_contents_map_built_once_per_log(spark, small_dir):
    plan = optimized(web.nginx_rows(spark, small_dir))
    assert plan.count("map_from_entries") == 2


def test_allowlist_is_broadcast(spark, small_dir):
    plan = executed(allowlist.learn_action_allowlisted(spark, small_dir))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


@pytest.mark.parametrize(
    ("report", "value"),
    [
        (warehouse.reconcile_model_a_missing_orders, "20260305"),
        (warehouse.reconcile_model_b_missing_orders, "20260309"),
        (warehouse.reconcile_video_bypass_counts, "20260305"),
        (classroom.classroom_room_event, "roomevent"),
        (classroom.legacy_on_close, "onclose"),
    ],
)
def test_rows_are_filtered_before_copies_are_removed(spark, small_dir, report, value):
    lines = optimized(report(spark, small_dir)).splitlines()
    removal = max(i for i, line in enumerate(lines) if "Aggregate [batch_seq" in line)
    assert any("Filter" in line and f"= {value})" in line for line in lines[removal:])


def test_copies_of_groups_are_removed_before_logs_are_taken_apart(spark, small_dir):
    lines = optimized(logs.flatten_log_groups(spark, small_dir)).splitlines()
    removal = next(i for i, line in enumerate(lines) if "Aggregate [batch_seq" in line)
    assert any("Generate inline" in line for line in lines[:removal])
    assert not any("Generate inline" in line for line in lines[removal:])


def test_groups_are_dealt_out_before_copies_are_looked_for(spark, small_dir):
    lines = executed(logs.flatten_log_groups(spark, small_dir)).splitlines()
    shuffle = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(batch_seq" in line)
    assert not any("Sort" in line or "Aggregate" in line for line in lines[shuffle:])


def test_latest_settings_take_one_scan(spark, small_dir):
    plan = optimized(study.lesson_quiz_map_latest(spark, small_dir))
    assert plan.count("Relation [") == 1 and "Join" not in plan
