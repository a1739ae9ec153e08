"""Near-duplicates by SimHash fingerprints, found by a generalised pigeonhole search.

Fingerprints that differ in at most ``radius`` bits are linked. The 64 bits are
split into partitions, correlated bits together. If every partition i gets a
threshold t_i and these sum to ``radius - partitions + 1``, any linked pair
differs by at most t_i in at least one partition (a threshold of -1 leaves a
partition out). Dynamic programming picks the thresholds with the fewest
candidate pairs, estimated from the partitions' value counts.

A threshold of t turns into bit masks: the partition without any t of its bits.
A pair within the threshold agrees on all bits of one mask at least, so each
mask's groups of equal masked fingerprints hold all candidates, which are then
verified. A group too large for one task is regrouped by longer masks, applying
the same principle to its remaining bits; since fingerprints are distinct, their
groups shrink below any bound. A group yields a spanning forest of its links, not
all its pairs, and so never more links than fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logetl.llm.columns import WORK, quoted, without
from logetl.llm.components import connected_components
from logetl.sources.workspace import held_twice

BITS = 64
#: Partitions of the fingerprint; 16 bits each, so that all value counts fit the driver.
PARTITIONS = 4
#: Larger thresholds take hundreds of masks, which never pay.
MAX_THRESHOLD = 1
#: Fingerprints that one task compares with each other.
MAX_GROUP = 4096
SEED = 42
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the text's word shingles as a signed 64-bit number; 0 without words.

    A-Z is lower-cased and words lie between ASCII white space. A text of fewer
    words than a shingle counts as one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, n: end + n + 1))
    starts = [0, *(e + 1 for e in ends)]
    ends = ends[shingle - 1 :] or ends[-1:]
    digest, ones = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for at in range(0, len(ends), CHUNK):
        part = [digest(joined[s:e], SEED) for s, e in zip(starts[at : at + CHUNK], ends[at : at + CHUNK])]
        ones += np.unpackbits(np.array(part, ">u8").view(np.uint8)).reshape(-1, BITS).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends)).view(">i8")[0])


def fingerprints(df: DataFrame, text: str = "text", shingle: int = 3, name: str = "fingerprint") -> DataFrame:
    """``df`` with the text's fingerprint (long)."""

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle) for t in texts], pa.int64())

    return without(df.withColumn(WORK + "text", quoted(text)), name).withColumn(name, simhash(WORK + "text")).drop(WORK + "text")


def _correlated_groups(prints: DataFrame, groups: int) -> list[list[int]]:
    """Bits in groups of equal size, each filled with the bits that correlate most with its own."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((BITS + 1, BITS + 1), np.int64)
        for batch in batches:
            values = batch.column(0).to_numpy().astype(">i8")
            for at in range(0, len(values), CHUNK):
                bits = np.unpackbits(values[at : at + CHUNK].view(np.uint8)).reshape(-1, BITS)
                ones = np.hstack([bits, np.ones((len(bits), 1), np.uint8)]).astype(np.float32)
                both += (ones.T @ ones).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"at": np.arange(both.size), "n": both.ravel()})

    rows = prints.select("fp").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect()
    both = np.zeros((BITS + 1) ** 2)
    for r in rows:
        both[r["at"]] = r["n"]
    both = both.reshape(BITS + 1, BITS + 1) / max(1.0, both[-1])
    mean = both[-1, :-1]
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-9))
    related = np.abs((both[:-1, :-1] - np.outer(mean, mean)) / np.outer(spread, spread))
    free, found = set(range(BITS)), []
    for _ in range(groups):
        own = [max(free, key=lambda b: related[b, list(free)].sum())]
        free -= set(own)
        while len(own) < BITS // groups:
            best = max(free, key=lambda b: related[b, own].sum())
            own.append(best)
            free.remove(best)
        found.append(sorted(own))
    return found


def _mask(bits: list[int]) -> int:
    """Signed mask with these bits set; bit 0 is the highest."""
    value = sum(1 << (BITS - 1 - b) for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def allocate(costs: list[list[float]], total: int) -> list[int]:
    """Thresholds of least summed cost whose sum is ``total``; ``costs[i][t + 1]`` is that of t in partition i."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for row in costs:
        then: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for t, more in enumerate(row, -1):
                if used + t not in then or cost + more < then[used + t][0]:
                    then[used + t] = (cost + more, [*chosen, t])
        best = then
    return best[total][1]


def plan_masks(prints: DataFrame, radius: int) -> list[int]:
    """The masks whose groups hold every pair of ``prints`` (column fp) within ``radius`` bits."""
    groups = _correlated_groups(prints, PARTITIONS)
    width = BITS // PARTITIONS
    number = lambda bits: sum((F.shiftrightunsigned("fp", BITS - 1 - b).bitwiseAND(1) * (1 << i) for i, b in enumerate(bits)), F.lit(0))
    values = F.posexplode(F.array(*[number(g).cast("int") for g in groups])).alias("part", "value")
    counts = prints.select(values).groupBy("part", "value").count().toArrow()
    part, value, n = (counts.column(i).to_numpy() for i in range(3))
    costs = []
    for i in range(PARTITIONS):
        of = np.zeros(1 << width)
        of[value[part == i]] = n[part == i]
        row = [0.0]
        for t in range(MAX_THRESHOLD + 1):
            merged = [of.reshape([2] * width).sum(tuple(width - 1 - b for b in out)) for out in combinations(range(width), t)]
            row.append(sum(of.sum() + (m * (m - 1) / 2).sum() for m in merged))
        costs.append(row)
    chosen = allocate(costs, radius - PARTITIONS + 1)
    return [_mask([b for b in g if b not in out]) for g, t in zip(groups, chosen) if t >= 0 for out in combinations(g, t)]


def _longer(mask: int, radius: int) -> list[int]:
    """``mask`` with one of ``radius + 1`` parts of its other bits added: a linked pair agrees on one part."""
    other = [b for b in range(BITS) if not mask >> (BITS - 1 - b) & 1]
    return [mask | _mask(other[i :: radius + 1]) for i in range(radius + 1) if other[i :: radius + 1]]


def _forest(group: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links within ``radius`` bits that connect all that is connected in the group."""
    rest, reached = group[1:], [group[0]]
    while len(rest):
        if not reached:
            reached, rest = [rest[0]], rest[1:]
            continue
        at = reached.pop()
        near = np.bitwise_count(rest ^ at) <= radius
        if near.any():
            found = rest[near]
            yield at, found
            reached.extend(found)
            rest = rest[~near]


def _verify(grouped: DataFrame, radius: int) -> DataFrame:
    """(a, b) links within the groups of equal (mask, key)."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            rows = np.column_stack([batch.column(i).to_numpy() for i in range(3)])
            rows = np.vstack([*held, rows]) if held else rows
            breaks = np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(1)) + 1
            last = breaks[-1] if len(breaks) else 0
            held = [rows[last:]]
            yield from links(rows[:last], breaks)
        if held:
            yield from links(held[0], np.array([len(held[0])]))

    def links(rows: np.ndarray, breaks: np.ndarray) -> Iterator[pa.RecordBatch]:
        a, b = [], []
        prints = np.ascontiguousarray(rows[:, 2]).view(np.uint64)
        edges = np.concatenate([[0], breaks])
        for start, end in zip(edges[:-1][np.diff(edges) > 1], edges[1:][np.diff(edges) > 1]):
            for at, found in _forest(prints[start:end], radius):
                a.append(np.full(len(found), at))
                b.append(found)
        if a:
            yield pa.RecordBatch.from_pydict({"a": np.concatenate(a).view(np.int64), "b": np.concatenate(b).view(np.int64)})

    dealt = grouped.select("mask", "key", "fp").repartition("mask", "key").sortWithinPartitions("mask", "key")
    return dealt.mapInArrow(search, "a long, b long")


def link_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """(a, b): links that connect all distinct fingerprints (column fp) within ``radius`` bits of each other."""
    masks = plan_masks(prints, radius)
    rows = prints.select("fp", F.explode(F.array(*map(F.lit, masks)).cast("array<bigint>")).alias("mask"))
    found = None
    while True:
        rows = rows.withColumn("key", F.col("fp").bitwiseAND(F.col("mask")))
        large = held_twice(rows.groupBy("mask", "key").count().where(F.col("count") > MAX_GROUP).drop("count"))
        hot = [r["mask"] for r in large.select("mask").distinct().collect()]
        ready = rows.join(large, ["mask", "key"], "left_anti") if hot else rows
        links = _verify(ready, radius)
        found = links if found is None else found.union(links)
        if not hot:
            return found
        longer = F.create_map(*[x for m in hot for x in (F.lit(m).cast("long"), F.array(*map(F.lit, _longer(m, radius))).cast("array<bigint>"))])
        rows = rows.join(large, ["mask", "key"], "left_semi").select("fp", F.explode(longer[F.col("mask")]).alias("mask")).distinct()


def near_duplicate_groups(df: DataFrame, key: str, text: str = "text", shingle: int = 3, radius: int = 3) -> DataFrame:
    """(key, text_hash, fingerprint, component, component_key) for every row of ``df``.

    ``component`` is the same for all rows that a chain of links joins, and
    ``component_key`` their least ``key``, null if all keys are null. Rows
    without words, null texts included, have fingerprint 0 and are linked like
    any others.
    """
    narrow = df.select(quoted(key).alias("key"), F.xxhash64(quoted(text)).alias("text_hash"), quoted(text).alias("text"))
    rows = held_twice(fingerprints(narrow, "text", shingle, "fp").drop("text"))
    prints = held_twice(rows.groupBy("fp").agg(F.min("key").alias("least")))
    roots = connected_components(link_fingerprints(prints, radius))
    rooted = prints.join(roots, F.col("fp") == F.col("node"), "left").select("fp", "least", F.coalesce("root", "fp").alias("component"))
    keys = rooted.groupBy("component").agg(F.min("least").alias("component_key"))
    named = rooted.select("fp", "component").join(keys, "component")
    return rows.join(named, "fp").select("key", "text_hash", F.col("fp").alias("fingerprint"), "component", "component_key")


def drop_near_duplicates(df: DataFrame, key: str, text: str = "text", shingle: int = 3, radius: int = 3) -> DataFrame:
    """One row of ``df`` for each group of near-duplicates: one with the least key.

    Only keys and hashes are shuffled to find the groups; the texts are shuffled
    once, by key and hash, which spreads exact copies over all tasks.
    """
    groups = near_duplicate_groups(df, key, text, shingle, radius)
    own, hashed = WORK + "key", WORK + "hash"
    ordered = F.struct(F.col("key").isNull().alias("none"), "key", "text_hash")
    first = groups.groupBy("component").agg(F.min(ordered).alias("first")).select(F.col("first.key").alias(own), F.col("first.text_hash").alias(hashed))
    here = df.withColumn(hashed, F.xxhash64(quoted(text)))
    kept = here.join(first.withColumnRenamed(hashed, hashed + "1"), quoted(key).eqNullSafe(F.col(own)) & (F.col(hashed) == F.col(hashed + "1")), "left_semi")
    return kept.dropDuplicates([key, hashed]).drop(hashed)
