"""Allowlists of teacher functions: a fixed list, the newest control version, or
the version in effect when each log arrived.

The control table holds few, small versions, but its size is still counted
before it is broadcast; beyond the bound the names are joined by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Largest control table (rows) that is broadcast to every task.
MAX_BROADCAST_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> tuple[DataFrame, bool]:
    """``(df, True)`` marked for broadcast when it has at most ``max_rows`` rows."""
    small = df.limit(max_rows + 1).count() <= max_rows
    return (F.broadcast(df) if small else df), small


def allowed_pairs(versions: DataFrame) -> DataFrame:
    """``(version, function_name)`` for every non-NULL name of every version;
    a name listed twice appears once."""
    return (
        versions.select("version", F.explode("functions").alias("function_name"))
        .where(F.col("function_name").isNotNull())
        .distinct()
    )


def newest_version(versions: DataFrame) -> DataFrame:
    """The control row with the highest version number, whatever its time."""
    return versions.orderBy(F.col("version").desc()).limit(1)


def keep_allowed(candidates: DataFrame, names: DataFrame) -> DataFrame:
    """Semi-join candidates on their non-empty function name; repeats in the
    list never repeat a log."""
    names, _ = bounded_broadcast(names.select("function_name").distinct())
    kept = candidates.where(F.col("function_name") != "")
    return kept.join(names, "function_name", "left_semi")


def version_intervals(versions: DataFrame) -> DataFrame:
    """When each control version is in effect: from its publication to the next.

    On equal publication times the higher version wins, so the lower one's
    interval is empty.
    """
    order = Window.orderBy("published_at", "version")
    return versions.select(
        "version",
        F.col("published_at").alias("valid_from"),
        F.lead("published_at").over(order).alias("valid_until"),
    )


def assign_version(logs: DataFrame, versions: DataFrame, time_column: str = "arrival_time") -> DataFrame:
    """Each log with the control version in effect at its arrival; logs that
    arrived before the first version are dropped.

    Only the days on which logs arrived are compared with the versions; each log
    then meets the few versions in effect on its day.
    """
    t = F.col(time_column)
    inside = (t >= F.col("valid_from")) & (F.col("valid_until").isNull() | (t < F.col("valid_until")))
    dated = logs.withColumn("_day", F.to_date(t))
    ends = F.col("valid_until").isNull() | (F.to_date("valid_until") >= F.col("_day"))
    days = dated.select("_day").distinct()
    in_effect = days.join(version_intervals(versions), (F.to_date("valid_from") <= F.col("_day")) & ends)
    return dated.join(in_effect, "_day").where(inside).drop("_day", "valid_from", "valid_until")


def keep_allowed_by_version(candidates: DataFrame, versions: DataFrame) -> DataFrame:
    """Candidates whose function name is allowed by the version in effect when
    they arrived, with that ``version``."""
    named = candidates.where(F.col("function_name") != "")
    with_version = assign_version(named, versions)
    pairs, _ = bounded_broadcast(allowed_pairs(versions))
    return with_version.join(pairs, ["version", "function_name"], "left_semi")
