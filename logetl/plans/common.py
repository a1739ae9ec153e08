"""Shared inputs of the named jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from logetl.sources.logs import flatten_groups, read_log_groups


def store_logs(spark: SparkSession, data_dir: str, stores: Iterable[str]) -> DataFrame:
    """Flattened logs of some stores, copies of redelivered groups still present.

    Jobs parse these and remove copies by row identity at the end, once
    their rows are narrow.
    """
    return flatten_groups(read_log_groups(spark, data_dir), stores)
