"""Text, number and time rules of the log producers, as Spark column expressions.

The services that write these logs run on the JVM, and the meaning of a log
line depends on JVM string semantics that differ from Spark's look-alike
functions:

* ``String.trim`` strips every character up to U+0020 (Spark's ``trim`` only
  strips blanks);
* ``String.split`` drops trailing empty tokens and turns ``""`` into one empty
  token (Spark's ``split`` keeps trailing empties);
* integers are plain sign-and-digits text (Spark's casts also accept blanks).

Everything here is a built-in expression, so it stays inside the JVM and runs
unchanged on batch and streaming DataFrames.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by a JVM String.trim(): U+0000 through U+0020.
JVM_BLANKS = "".join(chr(code) for code in range(0x21))

# Optional sign and ASCII digits only, nothing around them.
PLAIN_INT = r"\A[+-]?[0-9]+\z"

# A decimal number with optional fraction and exponent, nothing around it.
DECIMAL = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def jvm_trim(text: Column) -> Column:
    """Strip characters up to U+0020 at both ends, like ``String.trim``."""
    return F.trim(text, F.lit(JVM_BLANKS))


def body_of(message: Column) -> Column:
    """The payload of an application log line: drop the leading dash, then trim."""
    return jvm_trim(F.substr(message, F.lit(2)))


def jvm_split(text: Column, pattern: str) -> Column:
    """Split on a Java regex the way ``String.split`` does.

    Trailing empty tokens are dropped; an empty string gives one empty token
    and a string made only of delimiters gives no tokens.
    """
    parts = F.split(text, pattern, -1)
    last_filled_from_end = F.array_position(F.reverse(F.transform(parts, lambda t: t != "")), True)
    keep = F.when(last_filled_from_end == 0, F.lit(0)).otherwise(
        F.size(parts) - last_filled_from_end + 1
    )
    return F.when(text == "", F.array(F.lit(""))).otherwise(F.slice(parts, 1, keep))


def plain_int(text: Column) -> Column:
    """The 32-bit integer spelt by ``text``, or NULL unless it is plain sign and digits."""
    return F.when(text.rlike(PLAIN_INT), text.try_cast("int"))


def first_chars(text: Column, n: int) -> Column:
    """The first ``n`` characters, or NULL when the text is shorter."""
    return F.when(F.length(text) >= n, F.substring(text, 1, n))


def day_key(date_time: Column) -> Column:
    """``yyyyMMdd`` from the first ten characters of a wall-clock text."""
    return F.translate(F.substring(date_time, 1, 10), "-", "")


def utc_millis(date_time: Column, comma_fraction: bool = False) -> Column:
    """Read wall-clock text as UTC, cut to milliseconds; NULL when unreadable.

    A ``Z`` is appended so the session time zone has no effect. With
    ``comma_fraction`` a comma before the fraction (``10:00:00,123``) is read
    as a decimal point.
    """
    text = date_time
    if comma_fraction:
        text = F.regexp_replace(text, r",([0-9]+)\z", ".$1")
    return F.date_trunc("millisecond", F.try_to_timestamp(F.concat(text, F.lit("Z"))))


def snake_case(name: str) -> str:
    """Document field naming: a capital after the first character becomes ``_`` plus
    its lower case, then each ``__`` becomes ``_`` in one pass."""
    if not name:
        return name
    converted = name[0] + re.sub(r"[A-Z]", lambda m: "_" + m.group(0).lower(), name[1:])
    return converted.replace("__", "_")


def snake_case_col(name: Column) -> Column:
    """``snake_case`` as a column expression over ASCII key names."""
    rest = F.regexp_replace(F.substr(name, F.lit(2)), "([A-Z])", "_$1")
    lowered = F.translate(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.replace(F.concat(F.substr(name, F.lit(1), F.lit(1)), lowered), F.lit("__"), F.lit("_"))
