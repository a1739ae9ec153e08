"""Rows with a reject reason: how every parser keeps bad logs aside.

A parser returns one row per candidate log (or per output element) with its
output columns, the log identity, and ``reject_reason``: NULL when the row is
good, otherwise the first check it failed. ``accepted`` and ``rejected`` split
the two, so a job's quarantine is always the complement of its output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logetl.sources.logs import LOG_KEY, field

REASON = "reject_reason"
#: The log's message as it was sent, for the quarantine.
MESSAGE = "log_message"


def kept_message() -> Column:
    """The message of a log, ``''`` if it has none."""
    return F.coalesce(field("message"), F.lit("")).alias(MESSAGE)


def first_failure(*checks: tuple[Column, str]) -> Column:
    """The label of the first failing check, or NULL when every check passes.

    Each check is ``(failed, label)``; a NULL ``failed`` counts as passing.
    """
    out = None
    for failed, label in checks:
        out = F.when(failed, F.lit(label)) if out is None else out.when(failed, F.lit(label))
    return out if out is not None else F.lit(None).cast("string")


def computed_once(df: DataFrame, keep: Sequence[str | Column], columns: Sequence[Column]) -> DataFrame:
    """Add ``columns`` behind a generator so each is evaluated exactly once.

    Catalyst pushes filters below projections by copying the projected
    expressions into the filter; for a JSON parse that would mean parsing the
    same payload twice. Predicates on a generator's output cannot be pushed
    below it, so wrapping the new columns in ``inline(array(struct(...)))``
    keeps one evaluation per row.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*columns))))


def accepted(checked: DataFrame, columns: Sequence[str | Column]) -> DataFrame:
    """The good rows, projected to a job's output columns."""
    return checked.where(F.col(REASON).isNull()).select(*columns)


def rejected(checked: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """The rejected rows with their identity and reason."""
    return checked.where(F.col(REASON).isNotNull()).select(*LOG_KEY, "arrival_time", "log_time", REASON, *extra)


def split_rejects(checked: DataFrame, columns: Sequence[str | Column], extra: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """``(accepted rows, rejected rows)`` of a parser's output."""
    return accepted(checked, columns), rejected(checked, extra)
