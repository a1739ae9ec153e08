"""Hard negatives by inner product, with one-bit codes that rule out most rows.

Vectors become integers, ``floor(scale * x)``. Each is rotated into ``SPREAD`` times
as many dimensions, where the signs of its numbers are its code. The code stands for
a direction u of the original space, and stored beside it are the vector's alignment
with u and the length of the rest, which is perpendicular to u. For an anchor q,

    q . x  =  (q . u) (x . u)  +  rest,   |rest| <= |x - (x . u) u| |q - (q . u) u|

by the Cauchy-Schwarz inequality. Popcounts of the code against the bit planes of the
rotated anchor estimate q . u within a known error, so every row gets an interval that
surely holds its score. Only rows whose interval reaches what is still wanted are scored,
in integers; the results are exact.

Anchors are compared with all rows in blocks of bounded size. The first pass finds each
anchor's positives, the second the negatives below each of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logetl.llm.columns import quoted
from logetl.llm.vectors import best, lists, matrix, query_blocks, usable
from logetl.sources.workspace import checkpointed

#: Code bits for each dimension, rounded up to whole 64-bit words.
SPREAD = 4
#: Bits of an anchor's rotated numbers.
PLANES = 6
#: Rows and anchors compared at a time.
ROWS, ANCHORS = 4096, 64
SEED = 7
#: Widens the intervals by more than the rounding of doubles.
ROUNDING = 1e-9

CODES = "key long, label int, vector array<bigint>, code array<bigint>, along double, rest double, norm double"


def rotation(dim: int) -> np.ndarray:
    """A fixed random matrix (bits x dim) whose columns are perpendicular unit vectors."""
    bits = -(-SPREAD * dim // 64) * 64
    return np.linalg.qr(np.random.default_rng(SEED).standard_normal((bits, dim)))[0]


def encode(df: DataFrame, key: str, label: str, vector: str, scale: int = 256) -> DataFrame:
    """(key, label, vector, code, along, rest, norm) of the rows that take part, stored once.

    Rows with a null key or label, or a vector that is null, empty or holds null or
    non-finite numbers, take no part. ``along`` is the vector's alignment with its code's
    direction, ``norm`` the length of the code in the original space.
    """

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.diff(batch["vector"].offsets.to_numpy())
            for dim in np.unique(lengths):
                part = batch.filter(pa.array(lengths == dim))
                whole = np.floor(scale * matrix(part["vector"]).astype(np.float64))
                turned = rotation(int(dim))
                signs = whole @ turned.T >= 0
                towards = np.where(signs, 1.0, -1.0) @ turned
                norm = np.linalg.norm(towards, axis=1)
                along = np.einsum("ij,ij->i", whole, towards) / norm
                rest = np.linalg.norm(whole - (along / norm)[:, None] * towards, axis=1)
                words = np.packbits(signs, axis=1, bitorder="little").view(np.int64)
                listed = [lists(a) for a in (whole.astype(np.int64), words)]
                yield pa.RecordBatch.from_arrays(
                    [part["key"], part["label"], *listed, *map(pa.array, (along, rest, norm))],
                    ["key", "label", "vector", "code", "along", "rest", "norm"],
                )

    rows = usable(df, key, vector, quoted(label).cast("int").alias("label")).where("label is not null")
    return checkpointed(rows.mapInArrow(codes, CODES))


class _Anchors:
    """A block of anchors with the bit planes of their rotated vectors."""

    def __init__(self, vectors: np.ndarray):
        turned = vectors @ rotation(vectors.shape[1]).T
        self.low = turned.min(1)
        self.step = np.maximum((turned.max(1) - self.low) / (2**PLANES - 1), 1e-300)
        levels = np.rint((turned - self.low[:, None]) / self.step[:, None]).astype(np.uint8)
        self.planes = [np.packbits(levels >> p & 1, axis=1, bitorder="little").view(np.uint64) for p in range(PLANES)]
        rounded = self.low[:, None] + self.step[:, None] * levels
        self.total = rounded.sum(1)
        self.error = np.abs(turned - rounded).sum(1)
        self.length = np.linalg.norm(vectors, axis=1)

    def intervals(self, part: slice, code: np.ndarray, along: np.ndarray, rest: np.ndarray, norm: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest possible score of each anchor of ``part`` (rows) with each coded vector (columns)."""
        ones = np.bitwise_count(code).sum(0, dtype=np.int32)
        common = np.zeros((len(self.low[part]), code.shape[1]), np.int32)
        for p, plane in enumerate(self.planes):
            for word in range(len(code)):
                common += np.bitwise_count(plane[part, word, None] & code[word]).astype(np.int32) << p
        low, step, total, error, length = (a[part, None] for a in (self.low, self.step, self.total, self.error, self.length))
        middle = (2 * (low * ones + step * common) - total) / norm
        error = error / norm
        away = np.sqrt(np.maximum(length**2 - np.maximum(np.abs(middle) - error, 0) ** 2, 0))
        width = (error * np.abs(along) + rest * away) * (1 + ROUNDING) + ROUNDING * length * (np.abs(along) + rest)
        middle *= along
        return middle - width, middle + width


def _compare(codes: DataFrame, anchors: np.ndarray, search: Callable, schema: str) -> DataFrame:
    """``search(block, state, part, rows, low, high)`` for all anchors and rows; it updates and returns the state."""
    held = codes.sparkSession.sparkContext.broadcast(anchors)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = _Anchors(held.value.astype(np.float64))
        state: dict[int, np.ndarray] = {}
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                some = batch.slice(at, ROWS)
                rows = {name: some[name].to_numpy() for name in ("key", "label")} | {"vector": matrix(some["vector"])}
                code = np.ascontiguousarray(matrix(some["code"]).T).view(np.uint64)
                shape = [some[name].to_numpy() for name in ("along", "rest", "norm")]
                for first in range(0, len(held.value), ANCHORS):
                    part = slice(first, first + ANCHORS)
                    state[first] = search(held.value, state.get(first), part, rows, *block.intervals(part, code, *shape))
        for found in state.values():
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["target", "key", "score"])

    return codes.where(F.size("vector") == anchors.shape[1]).mapInArrow(compare, schema)


def _merge(state: np.ndarray | None, target: np.ndarray, key: np.ndarray, score: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` best (target, key, score) of each target, as rows of an array."""
    new = np.stack([target, key, score])
    held = new if state is None else np.hstack([state, new])
    return held[:, best(held[0], held[2], held[1], count)]


def _worst(state: np.ndarray | None, targets: np.ndarray, count: int) -> np.ndarray:
    """The least score that still counts for each target: that of its ``count``-th row so far."""
    least = np.full(len(targets), -np.inf)
    if state is not None and len(targets):
        last = np.searchsorted(state[0], targets, "right") - 1
        full = last - np.searchsorted(state[0], targets) == count - 1
        least[full] = state[2, last[full]]
    return least


def _scores(anchors: np.ndarray, vectors: np.ndarray, of: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Integer inner products of pairs of anchors and rows."""
    pieces = [np.einsum("ij,ij->i", anchors[of[i : i + ROWS]], vectors[row[i : i + ROWS]]) for i in range(0, len(of), ROWS)]
    return np.concatenate(pieces) if pieces else np.zeros(0, np.int64)


def _positives(names: np.ndarray, labels: np.ndarray, count: int) -> Callable:
    """Search for the best other rows of each anchor's label."""

    def search(anchors, state, part, rows, low, high):
        targets = np.arange(len(anchors))[part]
        same = (labels[part, None] == rows["label"]) & (names[part, None] != rows["key"])
        sure = np.where(same, low, -np.inf)
        sure = np.partition(sure, -count, axis=1)[:, -count] if sure.shape[1] >= count else -np.inf
        of, row = np.nonzero(same & (high >= np.maximum(_worst(state, targets, count), sure)[:, None]))
        return _merge(state, targets[of], rows["key"][row], _scores(anchors, rows["vector"], targets[of], row), count)

    return search


def _negatives(labels: np.ndarray, limits: np.ndarray, share: int, count: int) -> Callable:
    """Search for the best rows of other labels below each anchor's positives.

    ``limits`` (anchors x positives) holds the positives' scores, -1 where there is none.
    Target number ``anchor * positives + positive`` stands for a pair.
    """
    width = limits.shape[1]

    def search(anchors, state, part, rows, low, high):
        here = np.arange(len(anchors))[part]
        targets = here[:, None] * width + np.arange(width)
        least = np.maximum(_worst(state, targets.ravel(), count).reshape(targets.shape), limits[part] * (share / 100) - 0.5)
        wanted = np.zeros(low.shape, bool)
        for p in range(width):
            wanted |= (limits[part, p, None] >= 0) & (high >= least[:, p, None]) & (low <= limits[part, p, None])
        of, row = np.nonzero(wanted & (labels[part, None] != rows["label"]))
        score = _scores(anchors, rows["vector"], here[of], row)
        for p in range(width):
            limit = limits[part, p][of]
            fits = np.flatnonzero((limit >= 0) & (share * limit <= 100 * score) & (score <= limit) & (score >= least[of, p]))
            state = _merge(state, targets[of[fits], p], rows["key"][row[fits]], score[fits], count)
        return state

    return search


def _best_of_all(found: DataFrame, count: int) -> DataFrame:
    """The ``count`` best rows of each target over all tasks, with their rank."""
    order = Window.partitionBy("target").orderBy(F.desc("score"), "key")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(codes: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, share: int = 80) -> DataFrame:
    """(anchor, positive, rank, negative, positive_score, negative_score) from stored codes.

    ``anchors`` are rows of ``codes``. An anchor's positives are the ``positives`` other
    rows of its label that score highest with it. For each, the result lists the
    ``negatives`` best rows of other labels that score at least ``share`` percent of the
    positive's score and no more than it. Ties go to the lesser key. Fewer are listed
    where there are no more, and none for a positive with a negative score. Rows of
    another vector length are not compared. Of anchors that share a key, one counts.
    """
    result = "anchor long, positive long, rank int, negative long, positive_score long, negative_score long"
    found = anchors.sparkSession.createDataFrame([], result)
    own = anchors.groupBy("key").agg(F.min(F.struct("vector", "label")).alias("own")).select("key", "own.vector", "own.label")
    for block in query_blocks(own):
        names, labels, vectors = block["key"].to_numpy(), block["label"].to_numpy(), matrix(block["vector"])
        near = _best_of_all(_compare(codes, vectors, _positives(names, labels, positives), "target long, key long, score long"), positives).toArrow()
        target, rank, score = (near[name].to_numpy() for name in ("target", "rank", "score"))
        limits = np.full((len(names), positives), -1)
        limits[target, rank - 1] = score
        pairs = anchors.sparkSession.createDataFrame(
            pa.table({"target": target * positives + rank - 1, "anchor": names[target], "positive": near["key"], "positive_score": score})
        )
        below = _best_of_all(_compare(codes, vectors, _negatives(labels, limits, share, negatives), "target long, key long, score long"), negatives)
        found = found.union(
            below.join(F.broadcast(pairs), "target").select(
                "anchor", "positive", "rank", F.col("key").alias("negative"), "positive_score", F.col("score").alias("negative_score")
            )
        )
    return found
