"""Keyed tables maintained by upsert: the latest row per key wins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(updates: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the update greatest by ``order``.

    ``max_by`` is a plain aggregate, so it combines partially on the map side
    and a key with millions of updates costs one row per task in the shuffle.
    NULL is a key value like any other.
    """
    values = [c for c in updates.columns if c not in keys]
    best = F.max_by(F.struct(*values), F.struct(*order)).alias("best")
    return updates.groupBy(*keys).agg(best).select(*keys, "best.*")


def merge_latest(prior: DataFrame, updates: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Upsert ``updates`` into ``prior``: keys with updates hold their latest row;
    other prior rows stay as they are, repeats included.

    Applying the updates in one run or in several gives the same table, and
    applying the same updates again changes nothing.
    """
    latest = latest_per_key(updates, keys, order)
    touched = latest.select(*[F.col(k).alias(f"_k_{k}") for k in keys])
    match = None
    for k in keys:
        cond = F.col(k).eqNullSafe(F.col(f"_k_{k}"))
        match = cond if match is None else match & cond
    untouched = prior.join(touched, match, "left_anti")
    columns = list(prior.columns)
    return untouched.select(*columns).unionByName(latest.select(*columns))
