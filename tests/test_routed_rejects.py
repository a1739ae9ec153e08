"""Jobs that route logs to several datasets keep every log that gave a dataset no row."""

import pytest

from logetl.operators import matching as m
from logetl.operators import study as s
from logetl.plans import indexes, matching, study
from logetl.plans.common import store_logs
from logetl.sources.logs import LOG_KEY
from logetl.sources.sinks import read_daily_dataset

JOBS = [
    (
        s.STORE,
        indexes.STUDY_OUTPUTS,
        s.study_origin,
        {
            "study_access": (s.check_study_access, study.access_rows),
            "study_robot_pad": (s.check_study_robot_pad, study.robot_pad_rows),
            "study_lesson_quiz_map": (s.check_study_lesson_quiz_map, study.lesson_quiz_map_rows),
            "study_video_bypass": (s.check_study_video_bypass, study.video_bypass_rows),
        },
    ),
    (
        m.RESPONSE_STORE,
        indexes.RESPONSE_OUTPUTS,
        None,
        {
            "trial_lesson_response": (m.check_trial_lesson_response, matching.trial_lesson_response_rows),
            "trial_batch_response": (m.check_trial_batch_response, matching.trial_batch_response_rows),
        },
    ),
    (
        m.RECOMMEND_STORE,
        indexes.RECOMMEND_OUTPUTS,
        None,
        {
            "recommend_model_a": (
                lambda logs: m.check_scores(logs, "batch_model_a", m.MODEL_A_FIELDS, repair=True),
                matching.model_a_rows,
            ),
            "recommend_model_b_v2": (
                lambda logs: m.check_scores(logs, "batch_model_b", m.MODEL_B_V2_FIELDS, snake=True),
                matching.model_b_v2_rows,
            ),
        },
    ),
]


def keys(df):
    return {tuple(row) for row in df.select(*LOG_KEY).distinct().collect()}


@pytest.mark.parametrize(("store", "outputs", "prepare", "datasets"), JOBS, ids=[job[0] for job in JOBS])
def test_rows_and_rejects_cover_every_routed_log(spark, small_dir, store, outputs, prepare, datasets):
    root = indexes.run_index_job(spark, small_dir, "rejects_test", [store], outputs, prepare)
    logs = store_logs(spark, small_dir, [store])
    for name, (check, rows) in datasets.items():
        schema = outputs[name].rejects(outputs[name].check(prepare(logs) if prepare else logs)).schema
        written = read_daily_dataset(spark, f"{root}/{name}_rejects", schema)
        rejected, kept = keys(written), keys(rows(spark, small_dir))
        assert written.count() == len(rejected), name
        assert not rejected & kept, name
        assert rejected | kept == keys(check(prepare(logs) if prepare else logs)), name
