"""Reuse of column expressions within one Spark application.

The parsers' expressions are constants: they refer to columns by name and
are resolved against each plan they join. Building a wide expression costs
thousands of calls from Python to the JVM, so builders decorated here run
once per SparkContext and later plans reuse the same objects.
"""

from __future__ import annotations

import functools
from collections.abc import Callable
from typing import TypeVar

from pyspark import SparkContext

T = TypeVar("T")


def per_session(builder: Callable[..., T]) -> Callable[..., T]:
    """Memoize ``builder(*args)`` (hashable args) for the active SparkContext."""
    cache: dict = {}

    @functools.wraps(builder)
    def wrapper(*args):
        context = SparkContext._active_spark_context
        hit = cache.get(args)
        if hit is not None and hit[0] is context:
            return hit[1]
        value = builder(*args)
        cache[args] = (context, value)
        return value

    return wrapper
