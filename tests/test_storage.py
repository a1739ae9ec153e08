"""Warehouse archive and reconciliation checks."""

import pytest
from pyspark.sql import functions as F

from logetl.operators import reconcile as rc
from logetl.plans import warehouse
from logetl.plans.classroom import legacy_rows
from logetl.sources.warehouse import archive_columns, archive_dataset, archive_day, create_archive_table, partition_scan


def test_archive_replaces_one_partition(spark, tmp_path):
    rows = spark.createDataFrame(
        [("2024-01-04 10:00:00", 1, 0.1, "x", "20240104"), ("2024-01-05 10:00:00", 2, 0.2, "", "20240105")],
        "date_time string, order_id int, score double, note string, dt string",
    )
    columns = archive_columns(rows)
    assert columns == [("date_time", "string"), ("order_id", "bigint"), ("score", "float"), ("note", "string")]
    table = "archive_test_orders"
    create_archive_table(spark, table, columns, str(tmp_path / "archive"))
    for day in ("20240104", "20240105"):
        archive_day(spark, rows.where(F.col("dt") == day), table, day, columns)
    day5 = partition_scan(spark, table, "20240105").collect()
    assert [(r["order_id"], r["note"]) for r in day5] == [(2, None)]
    archive_day(spark, rows.where(F.col("dt") == "20240105"), table, "20240105", columns)
    assert partition_scan(spark, table, "20240105").count() == 1
    archive_day(spark, rows.where(F.lit(False)), table, "20240105", columns)
    assert partition_scan(spark, table, "20240105").count() == 0
    assert partition_scan(spark, table, "20240104").count() == 1
    plan = partition_scan(spark, table, "20240104")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dt" in plan


def test_reconciliation_examples(spark):
    left = spark.createDataFrame([(1,), (1,), (2,), (3,), (None,)], "k bigint")
    right = spark.createDataFrame([(1,), (2,), (4,), (None,)], "k bigint")
    missing = sorted((r[0] for r in rc.reconcile_missing_keys(left, right, ["k"]).collect()), key=lambda v: (v is None, v))
    assert missing == [3, None]
    counts = sorted(tuple(r) for r in rc.reconcile_counts(left, right, ["k"]).collect())
    assert counts == [(1, 2, 1), (2, 1, 1)]
    mismatch = [tuple(r) for r in rc.reconcile_count_mismatch(left, right, ["k"]).collect()]
    assert mismatch == [(1, 2, 1)]
    top = [r[0] for r in rc.limit_findings(left, "k", 2).collect()]
    assert top == [1, 1]


@pytest.mark.parametrize("dataset", sorted(warehouse.DATASETS))
def test_every_daily_dataset_has_its_day_archived(spark, small_dir, dataset):
    build, names = warehouse.DATASETS[dataset]
    rows = build(spark, small_dir).select(*names, "dt")
    day, count = rows.groupBy("dt").count().orderBy(F.desc("count"), "dt").first()
    back = warehouse.archive_index_day(spark, small_dir, day, dataset)
    assert back.count() == count
    assert back.columns == [*names, "dt"]
    wide = {"int": "bigint", "double": "float"}
    assert back.dtypes == [(name, wide.get(kind, kind)) for name, kind in rows.dtypes]


def test_archived_video_events_match_the_daily_check(spark, small_dir):
    archived = warehouse.archive_study_video_bypass_day(spark, small_dir)
    assert archived.dtypes[1:4] == [(c, "bigint") for c in ("abtest_version", "lesson_plan_id", "student_id")]
    counts = {r["lesson_plan_id"]: r["count"] for r in archived.groupBy("lesson_plan_id").count().collect()}
    for row in warehouse.reconcile_video_bypass_counts(spark, small_dir).collect():
        assert counts[row["lesson_plan_id"]] == row["c2"]


def test_archiving_a_day_without_rows_gives_an_empty_partition(spark, small_dir):
    assert warehouse.archive_study_video_bypass_day(spark, small_dir, "20200101").count() == 0


def test_all_datasets_are_archived_as_a_whole(spark, small_dir):
    report = {(r["dataset"], r["dt"]): tuple(r[2:]) for r in warehouse.archive_all_datasets(spark, small_dir).collect()}
    expected = {}
    for name, (dataset, _) in warehouse.ARCHIVES.items():
        rows = warehouse.DATASETS[dataset][0](spark, small_dir).select("date_time", "dt")
        if dataset == "classroom":
            rows = rows.unionByName(legacy_rows(spark, small_dir).select("date_time", "dt"))
        for r in rows.groupBy("dt").agg(F.count("*"), F.min("date_time"), F.max("date_time")).collect():
            expected[name, r["dt"]] = tuple(r[1:])
    assert len(warehouse.ARCHIVES) == 17 and report == expected


def test_archiving_a_dataset_again_replaces_only_its_days(spark, tmp_path):
    rows = spark.createDataFrame([("a", 1, "20240104"), ("b", 2, "20240105"), ("c", 3, "20240105")], "date_time string, n int, dt string")
    columns = archive_columns(rows)
    create_archive_table(spark, "archive_test_days", columns, str(tmp_path / "archive"))
    held = lambda: sorted((r["n"], r["dt"]) for r in spark.table("archive_test_days").collect())
    archive_dataset(rows, "archive_test_days", columns, str(tmp_path / "archive"))
    archive_dataset(rows, "archive_test_days", columns, str(tmp_path / "archive"))
    assert held() == [(1, "20240104"), (2, "20240105"), (3, "20240105")]
    archive_dataset(rows.where("n = 2"), "archive_test_days", columns, str(tmp_path / "archive"))
    assert held() == [(1, "20240104"), (2, "20240105")]
