"""Embedding columns as numpy blocks, for operators that compare some rows with all rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logetl.llm.columns import quoted

#: Queries that are sent to the workers at a time.
QUERY_BLOCK = 1 << 16


def usable(df: DataFrame, key: str, vector: str, *others: Column) -> DataFrame:
    """(key, vector, *others) of the rows with a key and a vector of finite numbers."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return df.select(quoted(key).cast("long").alias("key"), quoted(vector).alias("vector"), *others).where(
        F.col("key").isNotNull() & (F.size("vector") > 0) & finite
    )


def query_blocks(queries: DataFrame, size: int = QUERY_BLOCK) -> Iterator[pa.Table]:
    """``queries`` (with a column key) in tables of about ``size`` rows, each of one vector length."""
    counts = queries.groupBy(F.size("vector").alias("dim")).count().collect()
    for dim, n in sorted((r["dim"], r["count"]) for r in counts):
        blocks = -(-n // size)
        for at in range(blocks):
            yield queries.where((F.size("vector") == dim) & (F.pmod(F.xxhash64("key"), F.lit(blocks)) == at)).toArrow()


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of lists of equal length as one row each."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def lists(rows: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as a column of lists."""
    return pa.ListArray.from_arrays(np.arange(0, rows.size + 1, max(1, rows.shape[1]), np.int32), rows.ravel())


def best(target: np.ndarray, score: np.ndarray, key: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores of each target, in order; ties go to the lesser key."""
    order = np.lexsort((key, -score, target))
    ranked = target[order]
    first = np.searchsorted(ranked, ranked)
    return order[np.arange(len(order)) - first < count]
