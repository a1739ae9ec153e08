"""Routing: each log gets exactly one label, so one read can feed several outputs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OTHERS = "others"


def route_by_marker(text: Column, rules: Sequence[tuple[str, str]], default: str = OTHERS) -> Column:
    """The label of the first ``(marker, label)`` rule whose marker the text contains."""
    out = None
    for marker, label in rules:
        hit = F.coalesce(text.contains(marker), F.lit(False))
        out = F.when(hit, F.lit(label)) if out is None else out.when(hit, F.lit(label))
    return out.otherwise(F.lit(default)) if out is not None else F.lit(default)


def route_by_value(value: Column, labels: Iterable[str], default: str = OTHERS) -> Column:
    """The value itself when it is one of ``labels`` (exact case), else ``default``."""
    labels = list(labels)
    return F.when(F.coalesce(value.isin(labels), F.lit(False)), value).otherwise(F.lit(default))


def select_routes(routed: DataFrame, labels: Iterable[str], column: str = "route") -> DataFrame:
    """The rows of several routes at once: a bag union of branches from one scan."""
    return routed.where(F.col(column).isin(list(labels)))
