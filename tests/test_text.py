import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logetl.functions.text import jvm_split, jvm_trim, plain_int, snake_case, snake_case_col


def java_split(text, pattern):
    """String.split(regex) semantics: trailing empty tokens dropped, "" gives [""]."""
    if text == "":
        return [""]
    parts = re.split(pattern, text)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def java_trim(text):
    start, end = 0, len(text)
    while start < end and ord(text[start]) <= 0x20:
        start += 1
    while end > start and ord(text[end - 1]) <= 0x20:
        end -= 1
    return text[start:end]


def evaluate(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("s"))).collect()]


def test_split_drops_trailing_empty_tokens(spark):
    values = ["a\tb\t\t", "", "\t", "\tx", "a", "a\t\tb"]
    got = evaluate(spark, values, lambda s: jvm_split(s, "\t"))
    assert got == [["a", "b"], [""], [], ["", "x"], ["a"], ["a", "", "b"]]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="ab\t {", max_size=12), min_size=1, max_size=25))
def test_split_matches_java_semantics(spark, values):
    got = evaluate(spark, values, lambda s: jvm_split(s, "[\t ]"))
    assert got == [java_split(v, "[\t ]") for v in values]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.text(alphabet="a \t\n\x01\x1f!", max_size=10), min_size=1, max_size=25))
def test_trim_removes_control_characters(spark, values):
    got = evaluate(spark, values, jvm_trim)
    assert got == [java_trim(v) for v in values]


def test_plain_int_is_strict(spark):
    values = ["12", "+12", "-7", " 12", "12 ", "1.0", "2147483648", "", "x", "007"]
    got = evaluate(spark, values, plain_int)
    assert got == [12, 12, -7, None, None, None, None, None, None, 7]


def test_snake_case_names():
    assert snake_case("dateTime") == "date_time"
    assert snake_case("arg_roomId") == "arg_room_id"
    assert snake_case("new_student_City_Class") == "new_student_city_class"
    assert snake_case("Teacher") == "Teacher"


def test_snake_case_column_matches_python(spark):
    names = ["dateTime", "arg_roomId", "new_student_City_Class", "teacherSex", "x", "aB__C"]
    got = evaluate(spark, names, snake_case_col)
    assert got == [snake_case(n) for n in names]
