"""Secrets in text: known formats, and random strings found by character models.

Three patterns find credentials whose format is known. Any other letter and
digit run of ``MIN_RUN`` characters is scored by two character Markov models,
one of random strings and one of ordinary identifiers: the sum of the logarithms
of their transition probabilities' ratio says which of the two explains the run
better. Both models are trained from labelled samples; ``labelled_runs`` takes
them from the corpus itself, labelling the runs inside known secrets as random
and all others as ordinary.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logetl.llm.columns import WORK, quoted, without


class Known(NamedTuple):
    """A known format: what to match, the group that holds the secret, its least length."""

    kind: str
    pattern: str
    group: int
    least: int


#: In the order in which spans with the same start are listed.
KNOWN = (
    Known("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    Known("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    Known("hex", r"[0-9a-f]{32,}", 0, 32),
)
RANDOM = "random"
MIN_RUN = 16
RUN = r"(?<![A-Za-z0-9])(?=[0-9]*[A-Za-z])[A-Za-z0-9]{%d,}" % MIN_RUN
ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
#: A run counts as random from this mean log-likelihood ratio per transition.
MIN_RATIO = 0.5


def spans(text: Column, pattern: str, group: int, least: int, kind: str, rank: int) -> Column:
    """Matches of ``pattern`` as an array of (start, rank, end, kind, value).

    Offsets count code points, the end is exclusive. A match whose ``group`` is
    shorter than ``least`` is dropped; the search goes on behind it. The offsets
    are sums of the lengths of the matches and of the pieces between them.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    pieces = F.split(text, pattern, -1)
    parts = F.arrays_zip(matches.alias("match"), values.alias("value"), F.slice(pieces, 1, F.size(matches)).alias("piece"))
    item = "struct<start:int,rank:int,end:int,kind:string,value:string>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{item}>").alias("found"))

    def add(state: Column, part: Column) -> Column:
        begin = state["at"] + F.char_length(part["piece"])
        end = begin + F.char_length(part["match"])
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), part["value"].alias("value"))
        found = F.when(F.char_length(part["value"]) >= least, F.array_append(state["found"], span)).otherwise(state["found"])
        return F.struct(end.alias("at"), found.cast(f"array<{item}>").alias("found"))

    found = F.aggregate(parts, start, add, lambda s: s["found"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(f"array<{item}>"))


def known_spans(text: Column) -> Column:
    """All spans of the known formats, by start and then in the order of ``KNOWN``."""
    each = [spans(text, k.pattern, k.group, k.least, k.kind, i) for i, k in enumerate(KNOWN)]
    return F.array_sort(F.concat(*each))


def _free(run: Column, known: Column) -> Column:
    return ~F.exists(known, lambda k: (k["start"] < run["end"]) & (run["start"] < k["end"]))


def _with_runs(df: DataFrame, text: str) -> DataFrame:
    """``df`` with the known spans and the runs; the generator keeps either from being computed twice."""
    whole = F.coalesce(quoted(text), F.lit(""))
    both = F.struct(
        known_spans(whole).alias(WORK + "known"),
        spans(whole, RUN, 0, MIN_RUN, RANDOM, len(KNOWN)).alias(WORK + "runs"),
    )
    return df.select("*", F.inline(F.array(both)))


def labelled_runs(df: DataFrame, text: str = "text") -> DataFrame:
    """Every run of the corpus as (value, random): random if it lies in a known secret."""
    known, run = F.col(WORK + "known"), F.col("run")
    return (
        _with_runs(df.select(quoted(text).alias("text")), "text")
        .select(known, F.explode(WORK + "runs").alias("run"))
        .select(run["value"].alias("value"), (~_free(run, known)).alias("random"))
    )


def train(samples: DataFrame) -> list[float]:
    """Log ratios of the transition probabilities, one for each pair of characters.

    ``samples`` has ``value`` (string) and ``random`` (boolean); rows with a null
    are left out. Only the pair counts, at most 2 * 62**2, reach the driver. The
    model of random strings is mixed with a uniform one, since secrets come in
    more alphabets than any sample holds; the ordinary one is smoothed lightly.
    Without samples all ratios are zero.
    """
    codes = _codes(F.col("value"))
    pair = F.explode(F.zip_with(F.slice(codes, 1, F.size(codes) - 1), F.slice(codes, 2, F.size(codes) - 1), lambda a, b: a * len(ALPHABET) + b))
    clean = samples.where(F.col("random").isNotNull() & (F.length("value") > 1))
    counts = {(r["random"], r["pair"]): r["count"] for r in clean.select("random", pair.alias("pair")).where("pair >= 0").groupBy("random", "pair").count().collect()}
    n, ratios = len(ALPHABET), []
    for a in range(n):
        row = {kind: [counts.get((kind, a * n + b), 0) for b in range(n)] for kind in (True, False)}
        sums = {kind: sum(row[kind]) for kind in row}
        for b in range(n):
            random = 0.5 / n + 0.5 * (row[True][b] + 1 / n) / (sums[True] + 1)
            ordinary = (row[False][b] + 0.1) / (sums[False] + 0.1 * n)
            ratios.append(math.log(random / ordinary) if counts else 0.0)
    return ratios


def _codes(value: Column) -> Column:
    """Places of the characters in ``ALPHABET``, -1 for others."""
    return F.transform(F.split(value, ""), lambda c: F.position(c, F.lit(ALPHABET)) - 1)


def mean_ratio(value: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio per transition of a letter and digit run."""
    table = F.split(F.lit(",".join(f"{r:.6g}" for r in ratios)), ",").cast("array<double>")
    start = F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum"))

    def step(state: Column, code: Column) -> Column:
        ratio = F.when(state["last"] < 0, F.lit(0.0)).otherwise(F.element_at(table, state["last"] * len(ALPHABET) + code + 1))
        return F.struct(code.alias("last"), (state["sum"] + ratio).alias("sum"))

    total = F.aggregate(_codes(value), start, step, lambda s: s["sum"])
    return total / F.greatest(F.char_length(value) - 1, F.lit(1))


def find_secrets(df: DataFrame, ratios: list[float], text: str = "text") -> DataFrame:
    """``df`` with ``secrets``: an array of (start, end, kind, value) by start.

    Known secrets are always listed. A run that overlaps none of them is listed
    with kind ``random`` if the models call it random. A text without secrets, an
    empty one and a null one give an empty array.
    """
    known, runs = F.col(WORK + "known"), F.col(WORK + "runs")
    random = F.filter(runs, lambda r: _free(r, known) & (mean_ratio(r["value"], ratios) >= MIN_RATIO))
    listed = F.transform(
        F.array_sort(F.concat(known, random)),
        lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"), s["value"].alias("value")),
    )
    return _with_runs(without(df, "secrets"), text).withColumn("secrets", listed).drop(WORK + "known", WORK + "runs")
