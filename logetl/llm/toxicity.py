"""Toxicity by class-conditional Kneser-Ney models of word spelling.

Two models, of toxic and of ordinary labelled documents, give the odds of each
character of a word after the ``ORDER`` characters before it. Both discount their
own counts and hand what is left to the same backoff model, which counts in how
many different contexts a character continues the last two, over both classes
together. A rare or unseen form of an expression is thus judged by the stem it
shares with known ones, and words that neither class explains better score near 0.

A word's evidence is the difference of its log-likelihoods divided by its length.
A document is as toxic as its most toxic word; a logistic curve fitted on labelled
documents that the models have not seen turns that into a score from 0 to 1.

The models are one written table of any size. It is sent to the workers in parts of
bounded size, each with all that is known of its contexts, and a text's words gather
their evidence part by part; nothing but the table itself is shuffled.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logetl.llm.columns import WORK, quoted, without
from logetl.sources.workspace import checkpointed

WORD = re.compile(r"[^\W\d_]+")
START, END = "\x02", "\x03"
ORDER = 5
DISCOUNT = 0.75
#: Steps per unit in which evidence is counted for the logistic curve.
STEPS = 20
#: Entries of the model that are sent to the workers at a time.
MAX_PART = 4_000_000
#: Texts whose words are looked up together.
TOGETHER = 500
#: Bits of a character's number.
CHARACTER = 21


class Model(NamedTuple):
    """Log ratios, toxic to ordinary, of known characters after a context (key: both) and of all others (key: the context)."""

    ratios: DataFrame  # context, key, ratio
    slope: float = 1.0
    centre: float = 0.0


class Spelling(NamedTuple):
    """Every character of some words and each word's end, with what stands before it."""

    word: np.ndarray  # place of its word in the list
    context: np.ndarray  # hash of the ORDER characters before it
    gram: np.ndarray  # hash of these and the character
    tail: np.ndarray  # the last two of these and the character, as one number


def _mixed(hashed: np.ndarray, more: np.ndarray) -> np.ndarray:
    hashed = (hashed ^ more) * np.uint64(0x9E3779B97F4A7C15)
    return hashed ^ (hashed >> np.uint64(29))


def spell(words: list[str]) -> Spelling:
    codes = np.frombuffer("".join(f"{START}{word}{END}" for word in words).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    word = np.repeat(np.arange(len(words)), lengths)
    place = np.arange(len(codes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    before = [np.where(place >= back, np.roll(codes, back), np.uint64(0)) for back in range(1, ORDER + 1)]
    context = np.full(len(codes), ORDER, np.uint64)
    for character in reversed(before):
        context = _mixed(context, character)
    tail = before[1] << np.uint64(2 * CHARACTER) | before[0] << np.uint64(CHARACTER) | codes
    inside = place > 0
    return Spelling(word[inside], *(a[inside].view(np.int64) for a in (context, _mixed(context, codes + np.uint64(1)), tail)))


def count_spellings(df: DataFrame) -> DataFrame:
    """(gram, context, tail, toxic, ordinary) counts over all rows of ``df`` (columns text, toxic)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words: dict[int, Counter] = {0: Counter(), 1: Counter()}
            for text, toxic in zip(batch.column(0), batch.column(1)):
                words[toxic.as_py()].update(WORD.findall((text.as_py() or "").lower()))
            for toxic, own in words.items():
                spelled = spell(list(own))
                gram, first, at = np.unique(spelled.gram, return_index=True, return_inverse=True)
                n = np.bincount(at, np.fromiter(own.values(), np.int64, len(own))[spelled.word], len(gram)).astype(np.int64)
                counts = (n, 0 * n) if toxic else (0 * n, n)
                columns = [gram, spelled.context[first], spelled.tail[first], *counts]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["gram", "context", "tail", "toxic", "ordinary"])

    rows = df.select("text", F.col("toxic").cast("int").alias("toxic"))
    counts = rows.mapInArrow(count, "gram long, context long, tail long, toxic long, ordinary long")
    return counts.groupBy("gram", "context", "tail").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def train(labelled: DataFrame) -> Model:
    """The models of labelled documents (columns text, toxic 0 or 1; null labels are left out)."""
    end, last = F.shiftright("tail", CHARACTER).alias("end"), F.col("tail").bitwiseAND((1 << CHARACTER) - 1).alias("next")
    grams = checkpointed(count_spellings(labelled.where("toxic in (0, 1)")).select("*", end, last))
    contexts = grams.groupBy("context").agg(
        *[F.sum(c).alias(f"{c}_all") for c in ("toxic", "ordinary")],
        *[F.count(F.when(F.col(c) > 0, 1)).alias(f"{c}_kinds") for c in ("toxic", "ordinary")],
    )
    ends = grams.groupBy("end", "next").agg(F.count("*").alias("n"))
    sums = ends.groupBy("end").agg(F.sum("n").alias("of"), F.count("*").alias("kinds"))
    single = ends.groupBy("next").agg(F.sum("n").alias("single"))
    everything = single.agg(F.sum("single").alias("everything"))
    alone = single.join(F.broadcast(everything)).select("next", (F.col("single") / F.col("everything")).alias("alone"))
    shared = (F.greatest(F.col("n") - DISCOUNT, F.lit(0.0)) + DISCOUNT * F.col("kinds") * F.col("alone")) / F.col("of")
    backoff = ends.join(sums, "end").join(alone, "next").select("end", "next", shared.alias("shared"))

    def left(kind: str):
        """The share of a class's odds that goes to the backoff model."""
        return F.when(F.col(f"{kind}_all") > 0, DISCOUNT * F.col(f"{kind}_kinds") / F.col(f"{kind}_all")).otherwise(1.0)

    def odds(kind: str):
        own = F.greatest(F.col(kind) - DISCOUNT, F.lit(0.0)) / F.greatest(F.col(f"{kind}_all"), F.lit(1))
        return own + left(kind) * F.col("shared")

    joined = grams.join(backoff, ["end", "next"]).join(contexts, "context")
    known = joined.select("context", F.col("gram").alias("key"), F.log(odds("toxic") / odds("ordinary")).alias("ratio"))
    unseen = contexts.select("context", F.col("context").alias("key"), F.log(left("toxic") / left("ordinary")).alias("ratio"))
    return Model(checkpointed(known.union(unseen)))


class Part(NamedTuple):
    """Some contexts' entries of the model, by key."""

    keys: np.ndarray
    ratios: np.ndarray

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """The keys' ratios, NaN where unknown."""
        if not len(self.keys):
            return np.full(len(keys), np.nan)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ratios[at], np.nan)

    def evidence(self, words: list[str]) -> np.ndarray:
        """What the part says of each word: the sum over its characters, divided by their number."""
        spelled = spell(words)
        ratios = self.look_up(spelled.gram)
        new = np.isnan(ratios)
        ratios[new] = np.nan_to_num(self.look_up(spelled.context[new]))
        return np.bincount(spelled.word, ratios, len(words)) / np.fromiter((len(word) + 1 for word in words), np.int64, len(words))


def _parts(model: Model) -> Iterator[Part]:
    """The model in parts of about ``MAX_PART`` entries; a context stays whole."""
    count = max(1, -(-model.ratios.count() // MAX_PART))
    for at in range(count):
        part = model.ratios.where(F.pmod(F.xxhash64("context"), F.lit(count)) == at).select("key", "ratio").toArrow()
        keys, ratios = (part.column(i).to_numpy() for i in (0, 1))
        order = np.argsort(keys)
        yield Part(keys[order], ratios[order].astype(np.float32))


def word_evidence(texts: list[str | None], part: Part) -> list[np.ndarray]:
    """The part's evidence on the different words of each text, in the order in which they first come."""
    split = [list(dict.fromkeys(WORD.findall((text or "").lower()))) for text in texts]
    numbers = {word: i for i, word in enumerate(dict.fromkeys(chain.from_iterable(split)))}
    found = part.evidence(list(numbers))
    return [found[np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))] for words in split]


def _gathered(rows: DataFrame, part: Part, text: str, sums: str) -> DataFrame:
    """``rows`` with the part's evidence added to the ``sums`` of the text's words."""
    held = rows.sparkSession.sparkContext.broadcast(part)

    @F.arrow_udf("array<double>")
    def gather(texts: pa.Array, before: pa.Array) -> pa.Array:
        found = []
        for at in range(0, len(texts), TOGETHER):
            found += word_evidence(texts[at : at + TOGETHER].to_pylist(), held.value)
        if not before.null_count:
            found = [new + old.values.to_numpy() for new, old in zip(found, before)]
        return pa.array(found, pa.list_(pa.float64()))

    return rows.withColumn(sums, gather.asNondeterministic()(quoted(text), sums))


def evidence(df: DataFrame, model: Model, text: str, name: str) -> DataFrame:
    """``df`` with the evidence of the text's most toxic word; 0 without words.

    With more than one part of the model, the rows are written after each but the last.
    """
    sums = WORK + "sums"
    rows = df.withColumn(sums, F.lit(None).cast("array<double>"))
    for number, part in enumerate(_parts(model)):
        rows = _gathered(checkpointed(rows) if number else rows, part, text, sums)
    return rows.withColumn(name, F.coalesce(F.array_max(sums), F.lit(0.0))).drop(sums)


def calibrate(model: Model, labelled: DataFrame) -> Model:
    """``model`` with the logistic curve that fits labelled documents it was not trained on."""
    step = F.round(F.col("evidence") * STEPS).cast("int")
    counts = evidence(labelled.where("toxic in (0, 1)"), model, "text", "evidence").groupBy(step.alias("step"), "toxic").count().collect()
    if len({r["toxic"] for r in counts}) < 2:
        return model
    x, y, n = (np.array(v, float) for v in zip(*((r["step"] / STEPS, r["toxic"], r["count"]) for r in counts)))
    inputs, weights = np.column_stack([x, np.ones_like(x)]), np.zeros(2)
    for _ in range(50):  # Newton's method, with a light pull towards 0 that keeps separable labels finite
        p = 1 / (1 + np.exp(-inputs @ weights))
        slope = inputs.T @ (n * (p - y)) + 0.1 * weights
        curve = (inputs * (n * p * (1 - p))[:, None]).T @ inputs + 0.1 * np.eye(2)
        weights -= np.linalg.solve(curve, slope)
    return model._replace(slope=float(max(weights[0], 1e-3)), centre=float(-weights[1] / max(weights[0], 1e-3)))


def score_toxicity(df: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``df`` with ``toxicity`` from 0 to 1; texts without words, null and empty ones score as no evidence does."""
    own = WORK + "evidence"
    scored = evidence(without(df.withColumn(WORK + "text", quoted(text)), "toxicity"), model, WORK + "text", own)
    score = 1 / (1 + F.exp((F.lit(model.centre) - F.col(own)) * model.slope))
    return scored.withColumn("toxicity", score).drop(own, WORK + "text")
