"""Reconciliation of two copies of the same data: missing keys and count mismatches.

Each side is aggregated to one row per key before the join, so the join
shuffles keys and counts rather than raw rows, and a hot key costs one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct key values (NULL included)."""
    return df.select(*keys).distinct()


def count_by_key(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per key value."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def reconcile_missing_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct left keys with no equal right key; a NULL key never matches, so a
    NULL on the left is always reported."""
    left_keys = distinct_keys(left, keys)
    right_keys = distinct_keys(right, keys)
    cond = None
    for k in keys:
        c = left_keys[k] == right_keys[k]
        cond = c if cond is None else cond & c
    return left_keys.join(right_keys, cond, "left_anti")


def reconcile_counts(
    left: DataFrame, right: DataFrame, keys: Sequence[str], names: tuple[str, str] = ("counta", "countb")
) -> DataFrame:
    """Row counts per key on both sides, for keys present on both with no NULL part."""
    not_null = [F.col(k).isNotNull() for k in keys]
    left_ok = left.where(_all(not_null))
    right_ok = right.where(_all(not_null))
    return count_by_key(left_ok, keys, names[0]).join(count_by_key(right_ok, keys, names[1]), list(keys), "inner")


def _all(conditions: list) -> F.Column:
    out = F.lit(True)
    for c in conditions:
        out = out & c
    return out


def reconcile_count_mismatch(
    left: DataFrame, right: DataFrame, keys: Sequence[str], names: tuple[str, str] = ("c1", "c2")
) -> DataFrame:
    """As ``reconcile_counts``, keeping keys whose counts differ."""
    counts = reconcile_counts(left, right, keys, names)
    return counts.where(F.col(names[0]) != F.col(names[1]))


def limit_findings(df: DataFrame, key: str, n: int = 10) -> DataFrame:
    """The first ``n`` findings by key, NULL last: a short, repeatable report."""
    return df.orderBy(F.asc_nulls_last(key)).limit(n)
