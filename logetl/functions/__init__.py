"""Column expressions shared by all log parsers."""

from logetl.functions.text import (
    DECIMAL,
    JVM_BLANKS,
    PLAIN_INT,
    body_of,
    day_key,
    first_chars,
    jvm_split,
    jvm_trim,
    plain_int,
    snake_case,
    snake_case_col,
    utc_millis,
)
from logetl.functions.json import (
    Field,
    json_array,
    json_double,
    json_int,
    json_long,
    json_object,
    typed_fields,
)

__all__ = [
    "DECIMAL",
    "JVM_BLANKS",
    "PLAIN_INT",
    "Field",
    "body_of",
    "day_key",
    "first_chars",
    "json_array",
    "json_double",
    "json_int",
    "json_long",
    "json_object",
    "jvm_split",
    "jvm_trim",
    "plain_int",
    "snake_case",
    "snake_case_col",
    "typed_fields",
    "utc_millis",
]
