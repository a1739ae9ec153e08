"""Jobs that share a dataset or a table, are started anew, or keep what they reject. All logs are made up."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import ARRIVAL, app_log, groups
from logetl.operators import app, classroom, matching, records, study
from logetl.plans import indexes
from logetl.plans.classroom import classroom_index_rows, legacy_rows
from logetl.plans.records import ARRIVAL_ORDER, QUIZ_KEY, QUIZ_STATE, host_quiz_rows, learning_record_rows, lesson_quiz_rows, quiz_state_rows
from logetl.plans.study import study_access
from logetl.sources.keyed import merge_latest
from logetl.sources.logs import LOG_KEY, flatten_log_groups, read_log_groups, read_table
from logetl.sources.sinks import read_daily_dataset
from logetl.streaming.allowlist import start_live_allowlist
from logetl.streaming.keyed import read_keyed_table, upsert_batch
from logetl.streaming.runner import read_log_stream, start_daily_datasets


def bag(df, columns=None):
    return Counter(map(tuple, df.select(*(columns or df.columns)).collect()))


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_both_classroom_jobs_write_one_dataset(spark, small_dir, tmp_path, order):
    jobs = [indexes.CLASSROOM_JOB, indexes.LEGACY_CLASSROOM_JOB]
    for number in order:
        job = jobs[number]
        stream = read_log_stream(spark, small_dir).where(F.col("logstore").isin(job.stores))
        start_daily_datasets(stream, job.outputs, str(tmp_path / "out"), str(tmp_path / f"c{number}"), prepare=job.prepare).awaitTermination()
    schema = classroom.shared_rows(classroom.check_classroom(flatten_log_groups(read_log_groups(spark, small_dir)))).schema
    both = read_daily_dataset(spark, str(tmp_path / "out" / "classroom"), schema)
    json_rows = both.where("origin_date_time IS NULL")
    assert bag(json_rows, [*classroom.CLASSROOM_COLUMNS, "timestamp", "dt"]) == bag(classroom_index_rows(spark, small_dir))
    legacy = legacy_rows(spark, small_dir).withColumn("channel_type", F.col("channel_type").cast("string"))
    columns = [*classroom.LEGACY_COLUMNS, "dt"]
    assert bag(both.where("origin_date_time IS NOT NULL"), columns) == bag(legacy, columns)
    assert json_rows.where("message_size IS NOT NULL OR device_id IS NOT NULL").count() == 0


def test_shared_dataset_query_holds_both(spark, small_dir):
    both = indexes.classroom_shared_dataset(spark, small_dir)
    assert both.columns == classroom.SHARED_COLUMNS
    assert both.count() == classroom_index_rows(spark, small_dir).count() + legacy_rows(spark, small_dir).count()


def test_record_rejects_complement_the_rows(spark, small_dir):
    rejects = indexes.learning_record_rejects(spark, small_dir)
    rejected = {tuple(r[:3]): r for r in rejects.collect()}
    kept = {tuple(r) for r in learning_record_rows(spark, small_dir).select(*LOG_KEY).collect()}
    sent = flatten_log_groups(read_log_groups(spark, small_dir), [records.STORE]).where("contents['level'] = 'INFO'").collect()
    messages = {tuple(r[k] for k in LOG_KEY): r["contents"].get("message") or "" for r in sent}
    assert not kept & set(rejected) and kept | set(rejected) == set(messages)
    assert all(r["message"] == messages[key] for key, r in rejected.items())


def test_reasons_of_rejected_records(spark):
    good, time = '{"i":1}', "2024-01-05 10:00:00.123456"
    cases = [
        ("", time, "message"), (None, "x", "message"), ("- 1_2_3", time, "split"), ("- 1_2_3{}", "x", "split"), (f"- 1_2_x {good}", "x", "time"),
        (f"- 1_2 {good}", time, "user"), (f"- 1_2_9999999999 {good}", time, "user"), ('- 1_2_3 {"i":1', time, "command"), ("- 1_2_3 {", time, "command"),
        ('- 1_2_3 {"a": {"b":1}}', time, "command"), ('- 1_2_3 {"i":"x"}', time, "index"), (f"- 1_2_3_4 {good}", time, None),
    ]
    logs = groups(spark, records.STORE, [app_log(message, time=at) for message, at, _ in cases])
    checked = records.check_learning_record(flatten_log_groups(logs))
    assert [r["reject_reason"] for r in checked.orderBy("batch_seq").collect()] == [reason for *_, reason in cases]


def test_reasons_of_rejected_legacy_events(spark):
    room = "- [RoomEvent] 1 1_2_{} on name in 0 x a b c d e dev"
    cases = [
        ("- [RtcEvent] 1 2 3 n a s c d 4", "2024", "time"), ("- [RtcEvent] 1 2 3 n a s c d", None, "missing"), ("- [RtcEvent] 1 2 x n a s c d 4", None, "number"),
        ("- [RtcEvent] 1 2 3 n a s c d 4", None, None), (room.format("3"), None, None), (room.format("x"), None, "number"),
        (room.format("3").replace("1_2_3", "1_2_"), None, "missing"), ("- >>>onClose 1 2", None, "missing"), ("- >>>onClose! x 1 null", None, None), ("- >>>onClose! 1 x null", None, "number"),
        ("- >>>onClose! 7 x", None, "missing"), ("- >>>onClose! 1 x 1_2 d", None, "missing"),
    ]
    logs = groups(spark, classroom.LEGACY_STORE, [app_log(message, **({"time": at} if at else {})) for message, at, _ in cases])
    found = classroom.check_classroom_legacy(flatten_log_groups(logs)).orderBy("batch_seq").collect()
    assert [(r["log_message"], r["reject_reason"]) for r in found] == [(message, reason) for message, _, reason in cases]


def test_routed_rejects(spark, small_dir):
    found = indexes.routed_log_rejects(spark, small_dir)
    assert found.columns == [*LOG_KEY, "dataset", "reason", "message"]
    rows = found.collect()
    assert len({tuple(r[:4]) for r in rows}) == len(rows)
    assert {r["reason"] for r in rows} <= {"time", "payload", "empty"}


def test_reasons_of_routed_logs(spark):
    wrap = lambda data: '{"code":1,"message":"ok","data":' + data + "}"
    cases = [
        (wrap('{"order_id":1,"batches":[]}'), indexes.NO_ITEMS), (wrap('{"order_id":1,"x":"batches"}'), indexes.NO_LIST), ("batches", "json"),
        (wrap('{"order_id":1,"batches":[{"batch":1,"time_interval":2,"teacher_ids":[]}]}'), indexes.NO_ITEMS),
        (wrap('{"order_id":1,"batches":[{"batch":1,"time_interval":2,"teacher_ids":[5]}]}'), None),
    ]
    logs = groups(spark, matching.RESPONSE_STORE, [app_log(message) for message, _ in cases])
    output = indexes.RESPONSE_OUTPUTS["trial_batch_response"]
    checked = output.check(flatten_log_groups(logs))
    assert [(r["log_message"], r["reject_reason"]) for r in checked.orderBy("batch_seq").collect()] == [(m if reason else None, reason) for m, reason in cases]
    assert output.rows(checked).count() == 1 and output.rejects(checked).count() == 4


def test_both_quiz_jobs_write_one_table(spark, small_dir):
    prior = read_table(spark, small_dir, QUIZ_STATE)
    updates = quiz_state_rows(lesson_quiz_rows(spark, small_dir)).unionByName(quiz_state_rows(host_quiz_rows(spark, small_dir)))
    expected = merge_latest(prior, updates, QUIZ_KEY, ARRIVAL_ORDER).select(*records.QUIZ_COLUMNS)
    assert bag(indexes.lesson_quiz_shared_table(spark, small_dir)) == bag(expected)


def test_a_job_started_anew_adds_to_the_keyed_table(spark, tmp_path):
    kinds = "arrival_time timestamp, batch_seq long, group_pos int, log_pos int, date_time string, lesson_plan_id long, direct int, quiz_id string"
    for n in (1, 2, 3):
        spark.createDataFrame([(ARRIVAL, n, 0, 0, f"t{n}", n, 1, "q")], kinds).write.parquet(f"{tmp_path}/in{n}")
    prior = spark.createDataFrame([], "date_time string, lesson_plan_id long, direct int, quiz_id string")
    for n in (1, 2, 3):  # every job has a checkpoint of its own, and so counts its batches from 0

        def write(batch, _):
            upsert_batch(batch, prior, str(tmp_path / "table"), QUIZ_KEY, ARRIVAL_ORDER)

        source = spark.readStream.schema(kinds).parquet(f"{tmp_path}/in{n}")
        source.writeStream.foreachBatch(write).option("checkpointLocation", f"{tmp_path}/c{n}").trigger(availableNow=True).start().awaitTermination()
    table = read_keyed_table(spark, str(tmp_path / "table"), prior, QUIZ_KEY)
    assert sorted(r["date_time"] for r in table.collect()) == ["t1", "t2", "t3"]


def test_two_live_allowlist_jobs_keep_their_rows(spark, tmp_path):
    spark.sql("SELECT 1L AS version, timestamp'2020-01-01' AS published_at, array('A') AS functions").write.parquet(str(tmp_path / "control"))
    for n in (1, 2):
        call = groups(spark, app.LEARN_ACTION_STORE, [app_log(f"- A\tu{n}\t1\tn\tx\tl\t1")], batch_seq=n)
        call.write.parquet(f"{tmp_path}/in{n}/log_groups.parquet")
        start_live_allowlist(read_log_stream(spark, f"{tmp_path}/in{n}"), str(tmp_path / "control"), str(tmp_path / "out"), f"{tmp_path}/c{n}").awaitTermination()
    rows = spark.read.parquet(str(tmp_path / "out" / "learn_action_live_allowlist")).collect()
    assert sorted(r["user_id"] for r in rows) == ["u1", "u2"]


def test_access_documents_have_a_timestamp(spark, small_dir):
    found = indexes.study_access_documents(spark, small_dir)
    assert bag(found.drop("timestamp")) == bag(study_access(spark, small_dir))
    for r in found.limit(50).collect():
        assert str(r["timestamp"])[:23] == r["date_time"].replace(",", ".")[:23]


def test_fraction_signs(spark):
    line = "- ACCESS\t" + "\t".join("abcdefghijklm")
    times = ["2026-03-05 10:00:00,123", "2026-03-05 10:00:00.123987", "2026-03-05 10:00:00", "2026-13-05 10:00:00", "x"]
    logs = flatten_log_groups(groups(spark, study.STORE, [app_log(line, time=t) for t in times]))
    rows = indexes.STUDY_OUTPUTS["study_access"].rows(study.check_study_access(study.study_origin(logs))).orderBy("date_time").collect()
    assert {r["date_time"]: r["timestamp"] and str(r["timestamp"])[11:] for r in rows} == dict(zip(times, ["10:00:00.123000", "10:00:00.123000", "10:00:00", None, None]))
