"""Recurring patterns of free text: frequent words stay, all others become ``*``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logetl.functions.text import jvm_trim
from logetl.sources.logs import LOG_KEY

FIELD = "*"


def with_patterns(logs: DataFrame, group: str, text: str, least: int = 10, per: int = 1000) -> DataFrame:
    """``logs`` (their key, ``group``, ``text`` and further columns) with ``pattern`` in place of ``text``.

    Words lie between characters up to U+0020. A word is frequent if at least ``least``
    texts of its group, and at least one in ``per``, have it at the same place. Each run
    of other words becomes one ``*``. A null text counts as empty, and an empty one has
    an empty pattern.

    Frequent words are broadcast: a group has at most ``per`` of them for each word of
    its average text, however many texts it holds.
    """
    words = F.filter(F.split(jvm_trim(F.coalesce(text, F.lit(""))), r"[\x00-\x20]+"), lambda w: w != "")
    kept = [c for c in logs.columns if c != text]
    placed = logs.select(*kept, words.alias("words")).select(*kept, F.size("words").alias("n"), F.posexplode_outer("words").alias("at", "word"))
    texts = logs.groupBy(group).agg(F.count(F.lit(1)).alias("texts"))
    counts = placed.where(F.col("word") != FIELD).groupBy(group, "at", "word").agg(F.count(F.lit(1)).alias("held"))
    frequent = counts.where(F.col("held") >= least).join(F.broadcast(texts), group).where(F.col("held") * per >= F.col("texts"))
    marked = placed.join(F.broadcast(frequent.select(group, "at", "word", "held")), [group, "at", "word"], "left")
    # All words of a log lie in one task, so that only one row a log is shuffled.
    fixed = F.sort_array(F.collect_list(F.when(F.col("held").isNotNull(), F.struct("at", "word"))))
    found = marked.groupBy(*kept, "n").agg(fixed.alias("fixed"))
    before = lambda i: F.when(i == 0, -1).otherwise(F.get("fixed", i - 1)["at"])
    pieces = F.transform("fixed", lambda w, i: F.concat(F.when(w["at"] > before(i) + 1, FIELD + " ").otherwise(""), w["word"]))
    last = F.coalesce(F.get("fixed", F.size("fixed") - 1)["at"], F.lit(-1))
    rest = F.when(last < F.col("n") - 1, F.array(F.lit(FIELD))).otherwise(F.array().cast("array<string>"))
    return found.select(*kept, F.array_join(F.concat(pieces, rest), " ").alias("pattern"))


def pattern_report(logs: DataFrame, group: str, text: str, time: str) -> DataFrame:
    """Logs of each pattern, with the first and the last time it was seen."""
    found = with_patterns(logs.select(*LOG_KEY, group, text, time), group, text)
    return found.groupBy(group, "pattern").agg(
        F.count(F.lit(1)).alias("logs"), F.min(time).cast("bigint").alias("first_seen"), F.max(time).cast("bigint").alias("last_seen")
    )
