"""Sinks, scans, filters and routing helpers. Log content is made up for the tests."""

from pyspark.sql import functions as F

from conftest import app_log, groups
from logetl.operators import app
from logetl.operators.checked import split_rejects
from logetl.operators.filters import (
    exclude_uri_prefixes,
    filter_allowlist,
    filter_contains_any,
    filter_level,
    filter_source_host,
    project_contents,
)
from logetl.operators.routing import route_by_marker, route_by_value, select_routes
from logetl.sources.logs import flatten_groups
from logetl.sources.sinks import index_name, to_documents, write_daily_dataset
from logetl.sources.warehouse import index_scan


def test_documents_get_snake_case_names_and_utc_timestamp(spark):
    df = spark.createDataFrame(
        [("2024-01-05 10:00:00.123456", "r1", 3)], "dateTime string, arg_roomId string, new_student_City_Class int"
    )
    docs = to_documents(df)
    assert docs.columns == ["date_time", "arg_room_id", "new_student_city_class", "timestamp"]
    ts = docs.select(F.unix_micros("timestamp")).first()[0]
    assert ts == 1704448800123000
    assert docs.select(index_name("learn_action", F.lit("20240105"))).first()[0] == "learn_action_20240105"


def test_batch_dataset_write_replaces_only_present_days(spark, tmp_path):
    path = str(tmp_path / "ds")
    first = spark.createDataFrame([("a", "20240104"), ("b", "20240105")], "v string, dt string")
    write_daily_dataset(first, path)
    write_daily_dataset(spark.createDataFrame([("c", "20240105")], "v string, dt string"), path)
    got = sorted((r["v"], str(r["dt"])) for r in spark.read.parquet(path).collect())
    assert got == [("a", "20240104"), ("c", "20240105")]


def test_index_scan_reads_one_day_in_archive_types(spark):
    rows = spark.createDataFrame(
        [("2024-01-04 1", 1, 0.5, "", "20240104"), ("2024-01-05 1", 2, 0.25, "x", "20240105")],
        "date_time string, order_id int, score double, note string, dt string",
    )
    out = index_scan(rows, "20240104", [("date_time", "string"), ("order_id", "bigint"), ("score", "float"), ("note", "string")])
    assert out.dtypes == [("date_time", "string"), ("order_id", "bigint"), ("score", "float"), ("note", "string"), ("dt", "string")]
    assert [tuple(r) for r in out.collect()] == [("2024-01-04 1", 1, 0.5, None, "20240104")]


def test_filters(spark):
    entries = [
        app_log("- saveHomework\t1", level="INFO"),
        app_log("- login\t1", level="info"),
        app_log("", level="INFO"),
        app_log("- saveHomework\t2", level=None),
    ]
    logs = flatten_groups(groups(spark, "learn-action", entries))
    assert filter_level(logs).count() == 2
    assert filter_source_host(logs, "10.0.0.1").count() == 4
    assert filter_source_host(logs, "10.0.0.2").count() == 0
    assert filter_contains_any(logs, ["login", "nothing"]).count() == 1
    assert filter_allowlist(logs, app.LEARN_ACTION_FUNCTIONS).count() == 2
    projected = project_contents(logs, ["level"], default="")
    assert sorted(r["level"] for r in projected.collect()) == ["", "INFO", "INFO", "info"]
    uris = spark.createDataFrame([("/in/a",), ("/learning/in/b",), ("/index",), (None,)], "uri string")
    assert [r[0] for r in exclude_uri_prefixes(uris, ["/in/", "/learning/in/"]).collect()] == ["/index", None]


def test_routing_and_split_rejects(spark):
    df = spark.createDataFrame([("a toQuiz b",), ("plain",), (None,)], "m string")
    routed = df.withColumn("route", route_by_marker(F.col("m"), [("toQuiz", "quiz")]))
    assert [r["route"] for r in routed.collect()] == ["quiz", "others", "others"]
    both = select_routes(routed, ["quiz", "others"])
    assert both.count() == 3
    funcs = spark.createDataFrame([("batch_model_a",), ("Batch_model_a",), (None,)], "f string")
    assert [r[0] for r in funcs.select(route_by_value(F.col("f"), ["batch_model_a"])).collect()] == [
        "batch_model_a", "others", "others"
    ]
    checked = app.check_homework_quiz(
        flatten_groups(groups(spark, app.HOMEWORK_STORE, [app_log("- a\tb\tc\td\te\tf"), app_log("- a")]))
    )
    good, bad = split_rejects(checked, ["quiz_id"])
    assert [r[0] for r in good.collect()] == ["f"]
    assert [r["reject_reason"] for r in bad.collect()] == ["tokens"]
