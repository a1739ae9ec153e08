"""URL rules held in Bloom filter cascades: exact answers without joins.

A cascade answers "is this key listed?" for every key of a known universe. Its
first filter holds the listed keys; the universe's other keys that pass it by
mistake go into a second filter, the listed keys that pass that one by mistake
into a third, and so on until no mistakes are left. A lookup stops at the first
filter that a key does not pass, so it is exact for all keys of the universe.

Rules name a host and a path, such as ``example.com/en/``. A rule fits its host
and all subdomains, if the URL's path starts with the rule's.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logetl.llm.columns import WORK, quoted, without
from logetl.sources.workspace import checkpointed

#: Listed keys a cascade may hold: about 8 MB of filters, which travel with the plan.
MAX_LISTED = 4_000_000
WORD = 64


@dataclass(frozen=True)
class Level:
    """One Bloom filter: its bits in words of 64, hashes per key, and a seed of its own."""

    words: tuple[int, ...]
    hashes: int
    seed: int

    def passes(self, key: Column) -> Column:
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<bigint>")
        tests = None
        for bit in _bits(key, self.hashes, self.seed, len(self.words) * WORD):
            word = F.element_at(words, (F.floor(bit / WORD) + 1).cast("int"))
            test = F.getbit(word, F.pmod(bit, F.lit(WORD)).cast("int")) == 1
            tests = test if tests is None else tests & test
        return tests


def _bits(key: Column, hashes: int, seed: int, size: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(seed), F.lit(i)), F.lit(size)) for i in range(hashes)]


def _filter(keys: DataFrame, count: int, error: float, seed: int) -> Level:
    """A filter of ``keys`` (column key) that other keys pass with odds ``error``."""
    size = max(1, math.ceil(count * -math.log(error) / math.log(2) ** 2 / WORD))
    hashes = max(1, round(-math.log2(error)))
    bit = F.explode(F.array(*_bits(F.col("key"), hashes, seed, size * WORD)))
    words = (
        keys.select(bit.alias("bit"))
        .groupBy(F.floor(F.col("bit") / WORD).cast("int").alias("at"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("word"))
        .collect()
    )
    filled = {r["at"]: r["word"] for r in words}
    return Level(tuple(filled.get(i, 0) for i in range(size)), hashes, seed)


@dataclass(frozen=True)
class Cascade:
    levels: tuple[Level, ...]

    def listed(self, key: Column) -> Column:
        """True for listed keys, false for the universe's others and for null."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for i in reversed(range(len(self.levels))):
            answer = F.when(self.levels[i].passes(key), answer).otherwise(F.lit(i % 2 == 1))
        return key.isNotNull() & answer


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """The cascade of ``listed`` for all keys of ``universe`` (both: a column ``key``).

    Nulls and repeated keys don't matter. Each filter's bits are gathered by an
    aggregate; what reaches the driver is bounded by ``MAX_LISTED``, beyond which
    the call fails: split a longer list by a hash of the key.
    """
    listed = checkpointed(listed.select("key").where("key is not null").distinct())
    count = listed.count()
    if count > MAX_LISTED:
        raise ValueError(f"{count} listed keys; a cascade holds up to {MAX_LISTED}")
    if not count:
        return Cascade(())
    others = checkpointed(universe.select("key").where("key is not null").distinct().join(listed, "key", "left_anti"))
    held, tested, levels, n = listed, others, [], count
    error = min(0.5, max(2.0**-20, count / (math.sqrt(2) * max(1, others.count()))))
    while n:
        level = _filter(held, n, error, seed=len(levels))
        levels.append(level)
        held, tested = checkpointed(tested.where(level.passes(F.col("key")))), held
        n, error = held.count(), 0.5
    return Cascade(tuple(levels))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without ``://`` or for null."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, parts, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(url, parts, 2)


def judge_urls(df: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """``df`` with ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    ``rules`` has ``rule`` (host and path) and ``block`` (boolean). The longest
    fitting rule decides; blocking wins if the same rule is listed both ways. A
    URL that no rule fits has a null ``rule`` and is allowed, as no list holds it.

    Every rule has a shape: its number of host labels and the length of its path.
    Cutting a URL to each shape gives the only keys that a rule could equal, and
    these keys over all URLs are the cascades' universe.
    """
    host, path = host_and_path(quoted(url))
    parts = rules.where("rule is not null and block is not null").select(
        "rule", "block", F.substring_index("rule", "/", 1).alias("host")
    )
    shapes = [
        (r["labels"], r["length"])
        for r in parts.select(F.size(F.split("host", r"\.")).alias("labels"), (F.char_length("rule") - F.char_length("host")).alias("length"))
        .distinct()
        .collect()
    ]
    keys = [F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, length)) for labels, length in shapes]
    keys = F.array_distinct(F.array(*keys)) if keys else F.array().cast("array<string>")
    judged = without(df.withColumn(WORK + "url", quoted(url)), "host", "path", "rule", "verdict")
    host, path = host_and_path(F.col(WORK + "url"))
    judged = judged.withColumn("host", host).withColumn("path", path).drop(WORK + "url")
    universe = judged.select(F.explode(keys).alias("key"))
    cascades = {block: build_cascade(parts.where(F.col("block") == block).select(F.col("rule").alias("key")), universe) for block in (True, False)}

    def longest(block: bool) -> Column:
        fitting = F.filter(keys, lambda k: cascades[block].listed(k))
        return F.reduce(fitting, F.lit(""), lambda a, b: F.when(F.char_length(b) > F.char_length(a), b).otherwise(a))

    blocked, allowed = F.col(WORK + "blocked"), F.col(WORK + "allowed")
    found = judged.withColumn(WORK + "blocked", longest(True)).withColumn(WORK + "allowed", longest(False))
    block = (F.char_length(blocked) >= F.char_length(allowed)) & (blocked != "")
    rule = F.when(block, blocked).when(allowed != "", allowed)
    return found.withColumn("rule", rule).withColumn("verdict", F.when(block, "block").otherwise("allow")).drop(WORK + "blocked", WORK + "allowed")
