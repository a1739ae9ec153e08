"""Streaming jobs: batch equality, restart from a checkpoint, replayed batches,
keyed upserts and the live allowlist. All log content is made up for the tests."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from conftest import app_log, groups, log
from logetl.operators import web
from logetl.plans.records import ARRIVAL_ORDER, QUIZ_KEY
from logetl.sources.keyed import merge_latest
from logetl.sources.logs import LOG_GROUPS_SCHEMA
from logetl.sources.sinks import read_daily_dataset, write_daily_batch
from logetl.streaming import keyed
from logetl.streaming.allowlist import CONTROL_SCHEMA, start_control_table, start_live_allowlist
from logetl.streaming.keyed import read_keyed_table, upsert_batch
from logetl.streaming.runner import read_log_stream, start_daily_datasets


def nginx_log(uri, day="05"):
    return log([
        ("time_iso8601", f"2024-01-{day}T10:00:00+08:00"), ("status", "200"), ("body_bytes_sent", "1"),
        ("request_time", "0.1"), ("uri", uri),
    ])


def write_input(spark, folder, df):
    """Add one file to a table folder, as an upstream writer would."""
    df.coalesce(1).write.mode("append").parquet(str(folder))


def nginx_outputs():
    def build(checked):
        return web.nginx_access(checked).select(*web.NGINX_COLUMNS, "timestamp", "dt")

    return {"nginx_access": build}, web.check_nginx_access, build


def run(spark, source, out, checkpoint):
    outputs, prepare, _ = nginx_outputs()
    stream = read_log_stream(spark, source, table="log_groups", max_files_per_trigger=1)
    start_daily_datasets(stream, outputs, out, checkpoint, prepare=prepare).awaitTermination()


def test_restart_resumes_and_redelivery_counts_once(spark, tmp_path):
    source = tmp_path / "in" / "log_groups.parquet"
    first = groups(spark, web.STORE, [nginx_log("/a"), nginx_log("/b", "06")], batch_seq=1)
    write_input(spark, source, first)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    run(spark, str(tmp_path / "in"), out, ckpt)
    _, prepare, build = nginx_outputs()
    schema = build(prepare(spark.createDataFrame([], LOG_GROUPS_SCHEMA).transform(_flat))).schema
    assert read_daily_dataset(spark, f"{out}/nginx_access", schema).count() == 2
    # A second file arrives: one new group and a redelivered copy of group 1.
    # A second file arrives: one new group, a late request from an earlier
    # day, and a redelivered copy of group 1.
    second = groups(spark, web.STORE, [nginx_log("/c"), nginx_log("/late", "01")], batch_seq=3).unionByName(
        first.where(F.col("batch_seq") == 1)
    )
    write_input(spark, source, second)
    run(spark, str(tmp_path / "in"), out, ckpt)
    written = read_daily_dataset(spark, f"{out}/nginx_access", schema)
    got = sorted((r["uri"], r["dt"]) for r in written.collect())
    assert got == [("/a", "20240105"), ("/b", "20240106"), ("/c", "20240105"), ("/late", "20240101")]
    # Restarting with nothing new adds nothing.
    run(spark, str(tmp_path / "in"), out, ckpt)
    assert read_daily_dataset(spark, f"{out}/nginx_access", schema).count() == 4


def _flat(df):
    from logetl.sources.logs import flatten_groups

    return flatten_groups(df)


def test_replayed_batch_adds_no_rows(spark, tmp_path):
    rows = spark.createDataFrame([("a", "20240105"), ("b", "20240106")], "v string, dt string")
    path = str(tmp_path / "ds")
    write_daily_batch(rows, path, 7)
    write_daily_batch(rows, path, 7)
    write_daily_batch(rows.limit(1), path, 8)
    assert spark.read.parquet(path).count() == 3


@pytest.mark.parametrize("bucket_rows", [1, keyed.BUCKET_ROWS])
def test_keyed_upsert_latest_wins_and_replay_is_harmless(spark, tmp_path, monkeypatch, bucket_rows):
    monkeypatch.setattr(keyed, "BUCKET_ROWS", bucket_rows)
    prior = spark.createDataFrame(
        [("2020-01-01 00:00:00.000", 1, 0, "q1"), ("2020-01-01 00:00:00.000", 1, 0, "q1"), ("2020-01-01 00:00:00.000", 2, 0, None)],
        "date_time string, lesson_plan_id bigint, direct int, quiz_id string",
    )
    t0 = datetime(2024, 1, 5, tzinfo=timezone.utc)
    t1 = datetime(2024, 1, 6, tzinfo=timezone.utc)
    updates = spark.createDataFrame(
        [(t0, 1, 0, 0, "a", 2, 1, None), (t1, 2, 0, 0, "b", 2, 2, None), (t0, 3, 0, 0, "c", 3, 1, "q3")],
        "arrival_time timestamp, batch_seq bigint, group_pos int, log_pos int, date_time string, lesson_plan_id bigint, direct int, quiz_id string",
    )
    root = str(tmp_path / "keyed")
    upsert_batch(updates, prior, root, QUIZ_KEY, ARRIVAL_ORDER)
    upsert_batch(updates, prior, root, QUIZ_KEY, ARRIVAL_ORDER)
    assert keyed.stored_buckets(spark, root) == (3 if bucket_rows == 1 else 1)
    table = sorted((tuple(r) for r in read_keyed_table(spark, root, prior, QUIZ_KEY).collect()), key=str)
    expected = [
        ("2020-01-01 00:00:00.000", 1, 0, "q1"), ("2020-01-01 00:00:00.000", 1, 0, "q1"),
        ("b", 2, 2, None), ("c", 3, 1, "q3"),
    ]
    assert table == sorted(expected, key=str)
    # Applying the rows in two runs gives the same table as one run.
    root2 = str(tmp_path / "keyed2")
    upsert_batch(updates.where(F.col("batch_seq") == 1), prior, root2, QUIZ_KEY, ARRIVAL_ORDER)
    upsert_batch(updates.where(F.col("batch_seq") != 1), prior, root2, QUIZ_KEY, ARRIVAL_ORDER)
    assert sorted(map(tuple, read_keyed_table(spark, root2, prior, QUIZ_KEY).collect()), key=str) == sorted(table, key=str)
    merged = merge_latest(prior, updates, QUIZ_KEY, ARRIVAL_ORDER)
    assert sorted(map(tuple, merged.collect()), key=str) == sorted(table, key=str)


def test_live_allowlist_applies_versions_to_later_data(spark, tmp_path):
    def at(hour):
        return datetime(2024, 1, 5, hour, tzinfo=timezone.utc)

    source = tmp_path / "in"
    calls = [app_log("- A\tu\t1\tn\tx\tl\t1"), app_log("- B\tu\t1\tn\tx\tl\t2")]
    batches = [groups(spark, "learn-action", calls, batch_seq=10 * h, arrival=at(h)) for h in (1, 3, 5)]
    data = batches[0].unionByName(batches[1]).unionByName(batches[2])
    write_input(spark, source / "log_groups.parquet", data)
    control = spark.createDataFrame([(1, at(2), ["A", "A", None]), (2, at(4), ["B"])], CONTROL_SCHEMA)
    write_input(spark, source / "allowlist_versions.parquet", control)
    from logetl.streaming.runner import read_table_stream

    versions = read_table_stream(spark, str(source), "allowlist_versions", CONTROL_SCHEMA)
    start_control_table(versions, str(tmp_path / "control"), str(tmp_path / "cc")).awaitTermination()
    stream = read_log_stream(spark, str(source))
    start_live_allowlist(stream, str(tmp_path / "control"), str(tmp_path / "out"), str(tmp_path / "ck")).awaitTermination()
    got = sorted((r["funtion"], r["version"]) for r in spark.read.parquet(str(tmp_path / "out" / "learn_action_live_allowlist")).collect())
    assert got == [("A", 1), ("B", 2)]
    usage = spark.read.parquet(str(tmp_path / "out" / "_control_usage")).collect()
    assert sorted(r["version"] for r in usage) == [1, 2]


def arrived(day):
    return datetime(2024, 1, day, 2, tzinfo=timezone.utc)


def test_late_groups_are_written_and_copies_are_not(spark, tmp_path):
    source, out, ckpt = tmp_path / "in" / "log_groups.parquet", str(tmp_path / "out"), str(tmp_path / "ckpt")
    for seq, day in ((1, 20), (2, 25), (3, 10), (1, 20)):
        write_input(spark, source, groups(spark, web.STORE, [nginx_log(f"/{seq}")], batch_seq=seq, arrival=arrived(day)))
        run(spark, str(tmp_path / "in"), out, ckpt)
    _, prepare, build = nginx_outputs()
    schema = build(prepare(_flat(spark.createDataFrame([], LOG_GROUPS_SCHEMA)))).schema
    written = read_daily_dataset(spark, f"{out}/nginx_access", schema)
    assert sorted(r.uri for r in written.collect()) == ["/1", "/2", "/3"]
    # Another job writes the same dataset from its own checkpoint: both keep their rows.
    run(spark, str(tmp_path / "in"), out, str(tmp_path / "other"))
    assert read_daily_dataset(spark, f"{out}/nginx_access", schema).count() == 6
    assert read_daily_dataset(spark, f"{out}/never_written", schema).count() == 0


def test_older_updates_that_come_later_do_not_win(spark, tmp_path):
    prior = spark.createDataFrame([("2020", 1, 0, "q0")], "date_time string, lesson_plan_id bigint, direct int, quiz_id string")
    kinds = "arrival_time timestamp, batch_seq bigint, group_pos int, log_pos int, date_time string, lesson_plan_id bigint, direct int, quiz_id string"
    newer = spark.createDataFrame([(arrived(6), 2, 0, 0, "new", 1, 1, "q0")], kinds)
    older = spark.createDataFrame([(arrived(5), 1, 0, 0, "old", 1, 0, "q0")], kinds)
    root = str(tmp_path / "keyed")
    for updates in (newer, older, newer):
        upsert_batch(updates, prior, root, QUIZ_KEY, ARRIVAL_ORDER)
        assert [r.date_time for r in read_keyed_table(spark, root, prior, QUIZ_KEY).collect()] == ["new"]


def test_a_batch_writes_few_files_per_day(spark, tmp_path):
    days = F.concat(F.lit("2024010"), (F.col("id") % 3 + 1).cast("string"))
    rows = spark.range(0, 300, 1, 12).select("id", days.alias("dt"))
    write_daily_batch(rows, str(tmp_path / "ds"), 0)
    assert len(list((tmp_path / "ds").rglob("*.parquet"))) == 3
    assert spark.read.parquet(str(tmp_path / "ds")).count() == 300
