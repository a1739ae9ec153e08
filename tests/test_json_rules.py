"""The JSON coercion rules: the column form and the SQL form agree, and follow the binder."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import app_log, groups
from logetl.functions.json import coerce, coerce_sql, json_array, json_object
from logetl.operators import matching, records
from logetl.sources.logs import flatten_groups

TOKENS = ["1", "2", "9", "0", ".", "-", "+", "e", "E", "NaN", "Infinity", '"', " ", "x", "2147483647", "99999999999"]
values = st.one_of(st.none(), st.lists(st.sampled_from(TOKENS), max_size=6).map("".join))


def both_forms(spark, texts, kind):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    value, bad = coerce(F.col("s"), kind)
    value_sql, bad_sql = coerce_sql("s", kind)
    out = df.orderBy("i").select(value, bad, F.expr(value_sql), F.expr(bad_sql)).collect()
    return [tuple(r) for r in out]


def same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


@settings(max_examples=15, deadline=None)
@given(st.lists(values, min_size=1, max_size=30))
def test_column_and_sql_forms_agree(spark, texts):
    for kind in ("int", "long", "double"):
        for value, bad, value_sql, bad_sql in both_forms(spark, texts, kind):
            assert same(value, value_sql) and bad == bad_sql


def test_binder_rules(spark):
    texts = ["12", "1.9", "-1.9", "1e3", '"NaN"', "abc", "", None, "2147483648", "+7", " 5"]
    ints = [(v, b) for v, b, _, _ in both_forms(spark, texts, "int")]
    assert ints == [
        (12, False), (1, False), (-1, False), (1000, False), (None, True), (None, True), (None, True),
        (0, False), (None, True), (7, False), (None, True),
    ]
    longs = [v for v, _, _, _ in both_forms(spark, ["2147483648", "1.5e10"], "long")]
    assert longs == [2147483648, 15000000000]
    doubles = [v for v, _, _, _ in both_forms(spark, ["0.25", '"NaN"', "Infinity", "x"], "double")]
    assert doubles[0] == 0.25 and math.isnan(doubles[1]) and doubles[2] == math.inf and doubles[3] is None


def test_quoted_and_fractional_numbers_through_json(spark):
    df = spark.createDataFrame([('{"a":"12","b":1.9,"c":true,"d":{"x":1},"e":null}',)], "s string")
    obj = json_object(F.col("s"))
    row = df.select(*[coerce(obj[k], "int")[0].alias(k) for k in "abcde"], *[coerce(obj[k], "int")[1].alias(k + "_bad") for k in "abcde"]).first()
    assert (row["a"], row["b"], row["c"], row["d"], row["e"]) == (12, 1, None, None, 0)
    assert (row["a_bad"], row["b_bad"], row["c_bad"], row["d_bad"], row["e_bad"]) == (False, False, True, True, False)


def test_text_behind_a_value_is_rejected_unless_allowed(spark):
    texts = ['{"a":7}', ' {"a":{"b":[1]}} ', '{"a":7} junk', "{'a':7}", "[1]", "", None, '{"a":7}}', '{"a":7', '{"a":7},"b":{}']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    rows = df.orderBy("i").select(json_object(F.col("s")).alias("o"), json_object(F.col("s"), trailing=True).alias("t")).collect()
    assert [r.o for r in rows][:3] == [{"a": "7"}, {"a": '{"b":[1]}'}, None]
    assert all(r.o is None for r in rows[2:9]) and rows[2].t == {"a": "7"}
    arrays = df.limit(1).select(json_array(F.lit('[1,{"x":2}]')).alias("a"), json_array(F.lit("[1] x")).alias("b")).first()
    assert (arrays.a, arrays.b) == (["1", '{"x":2}'], None)


def test_a_second_value_is_no_part_of_a_payload(spark):
    texts = ['{"userId":7},"x":1', '{"a":1},"v":{"userId":9}', '{"a":1},"~end":1', '{"userId":7}']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    assert [r[0] for r in df.orderBy("i").select(json_object(F.col("s"))).collect()] == [None, None, None, {"userId": "7"}]


def test_numbers_in_text_members_keep_their_spelling(spark):
    """The payloads are made up."""
    spellings = ["12345678.0", "1.50", "1e3", "7", "-0.10", '"1.50"', '"abc"', "123456789012345678901", "true"]
    request = '{"count":1,"figures":[{"order_id": %s,"student_id":3,"teacher_ids":[1]}]}'
    requests = groups(spark, matching.REQUEST_STORE, [app_log(request % s) for s in spellings])
    rows = matching.check_trial_request(flatten_groups(requests)).orderBy("batch_seq").collect()
    assert [r["o_order_id"] for r in rows] == [s.strip('"') for s in spellings]
    command = '- 5_6_7 {"i":1,"cmd":"toQuiz","direct":1,"quizId":%s}'
    logs = flatten_groups(groups(spark, records.STORE, [app_log(command % s) for s in spellings], source="h"))
    for checked in (records.check_lesson_quiz(records.check_learning_record(logs)), records.check_lesson_quiz_by_host(logs, "h")):
        assert [r["quiz_id"] for r in checked.orderBy("batch_seq").collect()] == [s.strip('"') for s in spellings]
