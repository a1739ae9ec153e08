"""Row filters shared by the log jobs: level, host, markers, allowlists, URI prefixes."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logetl.functions.text import jvm_trim
from logetl.sources.logs import field


def project_contents(logs: DataFrame, keys: Sequence[str], default: str | None = "") -> DataFrame:
    """Turn log fields into columns; a missing field gives ``default``."""
    cols = [
        (F.coalesce(field(k), F.lit(default)) if default is not None else field(k)).alias(k)
        for k in keys
    ]
    return logs.select("*", *cols)


def level_is(level: str = "INFO") -> Column:
    """The log's level equals ``level`` exactly; a missing level fails."""
    return F.coalesce(field("level") == F.lit(level), F.lit(False))


def filter_level(logs: DataFrame, level: str = "INFO") -> DataFrame:
    """Keep logs whose level is exactly ``level``."""
    return logs.where(level_is(level))


def filter_source_host(logs: DataFrame, host: str) -> DataFrame:
    """Keep the logs of groups sent by one host."""
    return logs.where(F.col("source") == F.lit(host))


def contains_any(text: Column, markers: Iterable[str]) -> Column:
    """Case-sensitive: the text holds at least one of the literal markers."""
    out = F.lit(False)
    for marker in markers:
        out = out | F.coalesce(text.contains(marker), F.lit(False))
    return out


def filter_contains_any(logs: DataFrame, markers: Iterable[str], key: str = "message") -> DataFrame:
    """Keep logs whose field ``key`` holds any of the markers."""
    return logs.where(contains_any(field(key), markers))


def function_name(message: Column) -> Column:
    """The called function of a learn-action line: the text before the first tab,
    without its first character, trimmed."""
    return jvm_trim(F.substr(F.substring_index(message, "\t", 1), F.lit(2)))


def filter_allowlist(logs: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop empty messages, then keep lines whose function name is allowed."""
    message = field("message")
    return logs.where(
        message.isNotNull() & (message != "") & function_name(message).isin(list(names))
    )


def starts_with_any(text: Column, prefixes: Iterable[str]) -> Column:
    """The text starts with any of the prefixes."""
    out = F.lit(False)
    for prefix in prefixes:
        out = out | text.startswith(prefix)
    return out


def exclude_uri_prefixes(df: DataFrame, prefixes: Iterable[str], column: str = "uri") -> DataFrame:
    """Drop rows whose URI starts with any of the prefixes (case-sensitive)."""
    return df.where(~F.coalesce(starts_with_any(F.col(column), prefixes), F.lit(False)))
