"""Each streaming job writes exactly the rows its batch form computes."""

import math

import pytest

from logetl.plans import allowlist, app, classroom, indexes, matching, records, study, web


def _comparable(value):
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def as_bag(df, columns):
    return sorted((tuple(_comparable(v) for v in r) for r in df.select(*columns).collect()), key=repr)


CASES = [
    (indexes.nginx_access_index, web.nginx_access_rows),
    (indexes.user_action_index, app.user_action_rows),
    (indexes.learn_action_index, app.learn_action_rows),
    (indexes.homework_quiz_index, app.homework_quiz_rows),
    (indexes.learning_record_index, records.learning_record_rows),
    (indexes.lesson_quiz_latest_state, records.lesson_quiz_latest_state),
    (indexes.lesson_quiz_host_upsert, records.lesson_quiz_host_upsert),
    (indexes.classroom_index, classroom.classroom_index_rows),
    (indexes.classroom_legacy_index, classroom.classroom_legacy_index_rows),
    (indexes.study_split_indexes, study.study_origin_rows),
    (indexes.trial_request_index, matching.trial_request_index_rows),
    (indexes.trial_response_indexes, matching.trial_response_route_counts),
    (indexes.trial_recommend_indexes, matching.trial_recommend_route_counts),
    (indexes.assigning_model_index, matching.assigning_model_index_rows),
    (indexes.learn_action_live_allowlist, allowlist.live_allowlist_rows),
]


@pytest.mark.parametrize("streamed,batch", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_equals_batch(spark, small_dir, streamed, batch):
    got = streamed(spark, small_dir)
    expected = batch(spark, small_dir)
    assert as_bag(got, got.columns) == as_bag(expected, got.columns)
