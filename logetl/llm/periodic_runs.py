"""Runs of words that repeat with a fixed period, found by minimizers of several scales.

A run is a stretch of words with smallest period p (words p apart are equal) that no
neighbouring word extends. The texts of a batch are searched as one sequence of word
numbers, with a number of its own between texts.

Inside a run the least hash among neighbouring word groups lies at the same place of
every period. Scale P covers periods from P up to, not including, 3P/2: hashes of
3P/2 words, the least of P/2 + 1 neighbours. A run of three periods holds two such
minima one period apart, and since a group is no shorter than the period, equal minima
lie closer together nowhere in it. Each pair of neighbouring equal minima whose distance
fits the scale is a seed, extended word by word in both directions. Periods too short
for this are found by comparing all words with those that many places before.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logetl.llm.columns import WORK, quoted, spread

#: Periods below this are found by direct comparison.
FIRST_SCALE = 16
#: Words searched as one sequence; a longer text is a sequence of its own.
SLICE = 1 << 16

RESULT = "struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"


def _stretches(equal: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches of true values."""
    turns = np.flatnonzero(np.diff(np.concatenate([[False], equal, [False]]).view(np.int8)))
    return turns[::2], turns[1::2]


class _Hashes:
    """Hashes of all groups of neighbouring words, for group lengths that never shrink.

    A group's hash joins those of the two halves that cover it, each as long as the
    greatest power of two that fits.
    """

    def __init__(self, words: np.ndarray):
        self.half, self.reach = self._join(words.view(np.uint64), words.view(np.uint64)), 1

    @staticmethod
    def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        joined = left * np.uint64(0x9E3779B97F4A7C15)
        joined ^= joined >> np.uint64(29)
        joined += right
        joined *= np.uint64(0xBF58476D1CE4E5B9)
        joined ^= joined >> np.uint64(32)
        return joined

    def of(self, length: int) -> np.ndarray:
        """The hash of the ``length`` words from each place on."""
        while self.reach * 2 <= length:
            self.half = self._join(self.half[: -self.reach], self.half[self.reach :])
            self.reach *= 2
        rest = length - self.reach
        return self._join(self.half[: len(self.half) - rest], self.half[rest:])


def _slide(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over each ``width`` neighbouring values."""
    reach = 1
    while reach * 2 <= width:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return pick(values[:-rest], values[rest:]) if rest else values


def _seeds(hashes: _Hashes, scale: int, last: int) -> tuple[np.ndarray, np.ndarray]:
    """(place, distance) of neighbouring equal minima that lie ``scale`` to ``last`` words apart."""
    values = hashes.of(last)
    width = 2 * scale - last + 1
    if len(values) < width:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    least = _slide(np.minimum, values, width)
    edge = np.zeros(width - 1, np.uint64)
    # A value is the least of some window if it equals the greatest among the leasts of its windows.
    places = np.flatnonzero(_slide(np.maximum, np.concatenate([edge, least, edge]), width) == values)
    order = np.lexsort((places, values[places]))
    places = places[order]
    distance = np.diff(places)
    near = (values[places[1:]] == values[places[:-1]]) & (distance >= scale) & (distance <= last)
    return places[:-1][near], distance[near]


def _extend(words: np.ndarray, place: int, period: int) -> tuple[int, int]:
    """Start and end of the stretch around ``place`` in which words ``period`` apart are equal."""
    end, step = place, 64
    while True:
        more = words[end : end + step][: max(0, len(words) - period - end)] == words[end + period : end + period + step]
        if not more.all():
            end += int(more.argmin())
            break
        end += len(more)
        if len(more) < step:
            break
        step *= 2
    start, step = place, 64
    while start:
        low = max(0, start - step)
        same = words[low:start] == words[low + period : start + period]
        if not same.all():
            start -= int(same[::-1].argmin())
            break
        start, step = low, step * 2
    return start, end + period


def periodic_runs(words: np.ndarray, longest: int | None = None, least_length: int = 24, repeats: int = 3) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs of ``least_length`` words and ``repeats`` periods or more (3 at least).

    No run is expected to be longer than ``longest`` words.
    """
    longest = len(words) if longest is None else longest
    found: dict[tuple[int, int], int] = {}
    for period in range(1, min(FIRST_SCALE, longest // repeats + 1)):
        starts, ends = _stretches(words[period:] == words[:-period])
        long = ends - starts >= max(least_length, repeats * period) - period
        for start, end in zip(starts[long].tolist(), ends[long].tolist()):
            found.setdefault((start, end + period), period)
    scale = FIRST_SCALE
    hashes = _Hashes(words) if longest >= repeats * scale else None
    while longest >= repeats * scale:
        last = scale + scale // 2 - 1
        reached: dict[int, int] = {}
        places, distances = _seeds(hashes, scale, last)
        order = np.argsort(places, kind="stable")
        for place, period in zip(places[order].tolist(), distances[order].tolist()):
            if place < reached.get(period, -1):
                continue
            start, end = _extend(words, place, period)
            reached[period] = end - period
            if end - start >= max(least_length, repeats * period):
                found[start, end] = min(period, found.get((start, end), period))
        scale = last + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def collapse(texts: list[bytes]) -> Iterator[tuple[list[tuple[int, int, int]], bytes]]:
    """The runs of every text, and its words joined by blanks without the repeats in its runs."""
    split = [text.split() for text in texts]
    numbers = {word: i for i, word in enumerate(dict.fromkeys(chain.from_iterable(split)))}
    starts = np.concatenate([[0], np.cumsum([len(words) + 1 for words in split])])
    between = np.zeros(starts[-1], bool)
    between[starts[1:] - 1] = True
    sequence = np.empty(len(between), np.int64)
    sequence[between] = len(numbers) + np.arange(len(texts))
    sequence[~between] = np.fromiter(map(numbers.__getitem__, chain.from_iterable(split)), np.int64)
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, length, period in periodic_runs(sequence, max(map(len, split))):
        at = int(np.searchsorted(starts, start, "right")) - 1
        runs[at].append((start - int(starts[at]), length, period))
    for words, own in zip(split, runs):
        if own:
            repeated = np.zeros(len(words) + 1, np.int64)
            for start, length, period in own:
                repeated[start + period] += 1
                repeated[start + length] -= 1
            words = [words[i] for i in np.flatnonzero(np.cumsum(repeated)[:-1] == 0)]
        yield own, b" ".join(words)


def _slices(texts: pa.Array) -> Iterator[list[bytes]]:
    """The texts as bytes, in lists of about ``SLICE`` words."""
    held, size = [], 0
    for text in texts:
        held.append((text.as_py() or "").encode("utf-8", "replace"))
        size += len(held[-1]) // 6
        if size >= SLICE:
            yield held
            held, size = [], 0
    if held:
        yield held


def find_runs(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with ``runs`` and ``collapsed``.

    Words lie between ASCII white space and are numbered from 0. ``runs`` lists those of
    at least 24 words and three periods, by start, then period. ``collapsed`` is the text's
    words, joined by blanks, without those that a run holds after its first period. Null
    and empty texts have no words, so no runs, and an empty ``collapsed``.
    """
    names = ("start", "length", "period")
    kind = pa.list_(pa.struct([(name, pa.int64()) for name in names]))

    @F.arrow_udf(RESULT)
    def runs(texts: pa.Array) -> pa.Array:
        rows = [row for part in _slices(texts) for row in collapse(part)]
        listed = pa.array([[dict(zip(names, r)) for r in own] for own, _ in rows], kind)
        return pa.StructArray.from_arrays([listed, pa.array([rest for _, rest in rows], pa.string())], ["runs", "collapsed"])

    found = WORK + "found"
    return spread(df.withColumn(found, runs.asNondeterministic()(quoted(text))), found, ["runs", "collapsed"])
