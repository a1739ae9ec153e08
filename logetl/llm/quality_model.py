"""Text quality without labels: rules that vote, a label model, and a linear scorer.

Simple labellers each look at one sign of bad text and vote bad or abstain. None
finds all of it. Expectation-maximisation over the counts of all vote patterns
estimates how often each labeller votes what on bad and on good texts, and from that
the odds that a text with given votes is good. These posterior labels train a linear
scorer on hashed character trigrams and signs, which also judges the texts that
labellers abstain on.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logetl.llm.columns import WORK, quoted, spread


class Labeller(NamedTuple):
    """Votes bad from ``bad`` on, and abstains below."""

    sign: str
    bad: float


#: Signs are shares from 0 to 1; short texts count as longer ones, so that a few characters don't condemn them.
LABELLERS = (
    Labeller("symbols", 0.02),  # #*$%&|<> among all bytes
    Labeller("marks", 0.03),  # exclamation and question marks among all bytes
    Labeller("capitals", 0.3),  # A-Z among all bytes
    Labeller("repeats", 0.15),  # words equal to one of the two before
    Labeller("sameness", 0.8),  # repeated words among the first and each later 100
    Labeller("digits", 0.5),  # 0-9 among all bytes
)
BUCKETS = 2048
LEVELS = 8
WIDTH = BUCKETS + LEVELS * len(LABELLERS)
CHUNK = 1 << 20


class Scorer(NamedTuple):
    weights: np.ndarray
    bias: float


def _share(data: bytes, drop: bytes) -> float:
    return (len(data) - len(data.translate(None, drop))) / max(100, len(data))


def signs(data: bytes) -> list[float]:
    words = data.split()
    again = sum(a == b or a == c for a, b, c in zip(words[2:], words[1:], words)) / max(20, len(words))
    blocks = [words[i : i + 100] for i in range(0, len(words), 100)]
    same = 1 - sum(len(set(b)) for b in blocks) / len(words) if words else 0.0
    return [_share(data, b"#*$%&|<>"), _share(data, b"!?"), _share(data, bytes(range(65, 91))), again, same, _share(data, b"0123456789")]


def hashed(data: bytes, found: list[float]) -> np.ndarray:
    """Square roots of the trigrams' shares by bucket, and a 1 for each sign's level."""
    counts = np.zeros(WIDTH)
    for at in range(0, max(0, len(data) - 2), CHUNK):
        b = np.frombuffer(data[at : at + CHUNK + 2], np.uint8).astype(np.uint32)
        code = ((b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761)) >> np.uint32(21)
        counts[:BUCKETS] += np.bincount(code, minlength=BUCKETS)
    counts = np.sqrt(counts / max(1, len(data) - 2))
    for i, (own, rule) in enumerate(zip(found, LABELLERS)):
        counts[BUCKETS + i * LEVELS + min(LEVELS - 1, int(own / rule.bad * LEVELS / 2))] = 1
    return counts


def votes(found: Column) -> Column:
    """One character a labeller: b for bad, - for abstaining."""
    each = [F.when(found[i] >= r.bad, "b").otherwise("-") for i, r in enumerate(LABELLERS)]
    return F.concat(*each)


def label_model(patterns: dict[str, int], rounds: int = 100) -> dict[str, float]:
    """The odds that a text is good for every pattern of votes, by expectation-maximisation.

    Labellers are made to spare good texts: the belief that one votes on 1 good
    text in 1000 weighs ten times as much as all texts, whatever their number. How
    many bad texts each finds is left to the counts, apart from a belief in 3 of 10
    that weighs a twentieth of them.
    """
    if not patterns:
        return {}
    n = np.array(list(patterns.values()), float)
    voted = np.array([[v == "b" for v in p] for p in patterns], float)
    believed, weight = np.array([0.3, 0.001]), n.sum() * np.array([0.05, 10.0])
    good = np.where(voted.any(1), 0.01, 0.99)
    for _ in range(rounds):
        of = np.stack([n * (1 - good), n * good])
        rates = (of @ voted + (weight * believed)[:, None]) / (of.sum(1) + weight)[:, None]
        prior = (of.sum(1) + 0.01 * n.sum() * np.array([0.1, 0.9])) / (1.01 * n.sum())
        bad, fine = np.log(prior)[:, None] + np.log(rates) @ voted.T + np.log(1 - rates) @ (1 - voted).T
        good = 1 / (1 + np.exp(np.clip(bad - fine, -50, 50)))
    return dict(zip(patterns, good.tolist()))


def fit(inputs: np.ndarray, labels: np.ndarray, rounds: int = 200, rate: float = 0.05, pull: float = 1e-4) -> Scorer:
    """Logistic regression on labels from 0 to 1; without inputs every text scores 1."""
    weights, bias = np.zeros(WIDTH), 0.0
    if not len(inputs):
        return Scorer(weights, 50.0)
    mean, square = np.zeros(WIDTH + 1), np.zeros(WIDTH + 1)
    for turn in range(1, rounds + 1):
        wrong = (1 / (1 + np.exp(-(inputs @ weights + bias))) - labels) / len(labels)
        slope = np.append(inputs.T @ wrong + pull * weights, wrong.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        step = rate * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-8)
        weights, bias = weights - step[:-1], bias - step[-1]
    return Scorer(weights, float(bias))


def train(df: DataFrame, text: str = "text", max_texts: int = 3000) -> Scorer:
    """The scorer for the texts of ``df``.

    The label model counts the votes on all texts. The scorer is fitted on at
    most ``max_texts`` of them, those with the least hashes.
    """

    @F.arrow_udf("array<double>")
    def look(texts: pa.Array) -> pa.Array:
        return pa.array([signs((t.as_py() or "").encode("utf-8", "replace")) for t in texts], pa.list_(pa.float64()))

    texts = df.select(quoted(text).alias("text"))
    voted = texts.select(look.asNondeterministic()("text").alias("signs")).groupBy(votes(F.col("signs")).alias("votes")).count()
    posterior = label_model({r["votes"]: r["count"] for r in voted.collect()})
    order = F.xxhash64("text", F.lit(1))
    sample = texts.select(order.alias("order")).distinct().orderBy("order").limit(max_texts)
    last = sample.agg(F.max("order")).first()[0]
    chosen = texts.where(order <= F.lit(last)).dropDuplicates(["text"])

    @F.arrow_udf("array<float>")
    def features(texts: pa.Array) -> pa.Array:
        rows = []
        for t in texts:
            data = (t.as_py() or "").encode("utf-8", "replace")
            rows.append(hashed(data, signs(data)).astype(np.float32))
        return pa.array(rows, pa.list_(pa.float32()))

    rows = chosen.select(look.asNondeterministic()("text").alias("signs"), features.asNondeterministic()("text").alias("features"))
    table = rows.select(votes(F.col("signs")).alias("votes"), "features").toArrow()
    flat = table.column("features").combine_chunks().flatten().to_numpy()
    return fit(flat.reshape(-1, WIDTH), np.array([posterior[v] for v in table.column("votes").to_pylist()]))


def score_quality(df: DataFrame, scorer: Scorer, text: str = "text", least: float = 0.5) -> DataFrame:
    """``df`` with ``quality`` from 0 to 1 and ``good`` (quality of ``least`` or more).

    Null and empty texts have quality 0.
    """
    held = df.sparkSession.sparkContext.broadcast(tuple(scorer))

    @F.arrow_udf("struct<quality:double>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights, bias = held.value
        for texts in batches:
            found = []
            for t in texts:
                data = (t.as_py() or "").encode("utf-8", "replace")
                value = hashed(data, signs(data)) @ weights + bias
                found.append(1 / (1 + np.exp(-np.clip(value, -50, 50))) if data.strip() else 0.0)
            yield pa.StructArray.from_arrays([pa.array(found, pa.float64())], ["quality"])

    scored = spread(df.withColumn(WORK + "score", score.asNondeterministic()(quoted(text))), WORK + "score", ["quality"])
    kept = scored.select(*[quoted(c) for c in scored.columns if c.lower() != "good"])
    return kept.withColumn("good", F.col("quality") >= least)
