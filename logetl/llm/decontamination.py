"""Benchmark passages in documents, found by one Aho-Corasick automaton.

Texts are normalised to lower-case words joined by blanks. The automaton holds
every window of consecutive words of every benchmark item, so one scan of a
document finds all of them, however many items there are. Positions found in the
normalised text lead back to words and from there to the original text.

A benchmark too large for one automaton is cut into parts. The documents are
scanned for one part after the other, and what the parts find is united.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logetl.llm.columns import WORK, quoted, spread
from logetl.sources.workspace import checkpointed

#: Benchmark text one automaton holds, in bytes. Each word starts a window, and
#: a worker's automaton takes some hundred times the size of the text.
MAX_PART = 5_000_000
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Bytes of a UTF-8 text: A-Z to lower case, other ASCII characters that are no word characters to blanks.
NORMAL = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)
RESULT = "n_words long, n_hit long, items array<string>, hits array<struct<start:int,end:int>>"


def normal_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(NORMAL).split()


def _joined(words: list[bytes]) -> str:
    """Words between blanks, one character a byte."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def build_automaton(items: list[tuple[str | None, str | None]], window: int) -> ahocorasick.Automaton:
    """The automaton of all windows of (id, text) items; a shorter item is one window."""
    owners: dict[str, set[str]] = {}
    for item, text in items:
        words = normal_words(text)
        for at in range(max(1, len(words) - window + 1) if words else 0):
            owners.setdefault(_joined(words[at : at + window]), set()).update([] if item is None else [item])
    automaton = ahocorasick.Automaton()
    for key, ids in owners.items():
        automaton.add_word(key, (len(key), ids))
    if owners:
        automaton.make_automaton()
    return automaton


def scan(text: str | None, automaton: ahocorasick.Automaton, before: dict | None = None) -> dict:
    """Counts, items and original spans (code points) of the benchmark words in a text.

    ``before`` is what an earlier scan of the same text found; both are united.
    """
    words = normal_words(text)
    result = before or {"n_words": len(words), "n_hit": 0, "items": [], "hits": []}
    if not words or not len(automaton):
        return result
    joined = _joined(words)
    found = [(end - length + 1, end, ids) for end, (length, ids) in automaton.iter(joined)]
    if not found:
        return result
    blanks = np.flatnonzero(np.frombuffer(joined.encode("latin-1"), np.uint8) == 32)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, np.searchsorted(blanks, [f[0] for f in found]), 1)
    np.add.at(edges, np.searchsorted(blanks, [f[1] for f in found]), -1)
    places = [m.span() for m in WORD.finditer(text)]
    if result["hits"]:
        starts, ends = zip(*places)
        np.add.at(edges, np.searchsorted(starts, [h["start"] for h in result["hits"]]), 1)
        np.add.at(edges, np.searchsorted(ends, [h["end"] for h in result["hits"]]) + 1, -1)
    hit = np.cumsum(edges)[:-1] > 0
    turns = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]])))
    return {
        "n_words": len(words),
        "n_hit": int(hit.sum()),
        "items": sorted(set(result["items"]).union(*(f[2] for f in found))),
        "hits": [{"start": places[a][0], "end": places[b - 1][1]} for a, b in zip(turns[::2], turns[1::2])],
    }


def _parts(items: DataFrame, window: int) -> Iterator[list[tuple[str | None, str]]]:
    """(id, text) items in lists of up to ``MAX_PART`` bytes; a longer item is cut where its windows begin."""
    part, size = [], 0
    for item, text in items.toLocalIterator():
        for piece in _pieces(text, window):
            more = len(piece.encode("utf-8", "replace"))
            if part and size + more > MAX_PART:
                yield part
                part, size = [], 0
            part.append((item, piece))
            size += more
    yield part


def _pieces(text: str, window: int) -> Iterator[str]:
    """``text``, or pieces of it that together hold the same windows."""
    if len(text.encode("utf-8", "replace")) <= MAX_PART:
        yield text
        return
    words = [m.span() for m in WORD.finditer(text)]
    first, last = 0, max(1, len(words) - window + 1) if words else 0
    while first < last:
        end = first + 1
        size = len(text[words[first][0] : words[min(first + window, len(words)) - 1][1]].encode("utf-8", "replace"))
        while end < last and size < MAX_PART:
            size += len(text[words[end + window - 2][1] : words[end + window - 1][1]].encode("utf-8", "replace"))
            end += 1
        yield text[words[first][0] : words[min(end + window - 1, len(words)) - 1][1]]
        first = end


def find_passages(df: DataFrame, benchmark: DataFrame, item: str, text: str = "text", window: int = 10) -> DataFrame:
    """``df`` with ``n_words``, ``n_hit``, ``items`` and ``hits``.

    A word is hit if it lies in a passage of ``window`` words that a benchmark
    item (columns ``item`` and ``text``) holds too; ``hits`` are the spans of hit
    words in the original text, ``items`` the ids of the items found, sorted as
    strings. Null and empty texts have no words. Items without words find
    nothing; an item without an id marks words but is not listed; items that
    share an id count as one.

    The driver reads the benchmark in parts of up to ``MAX_PART`` bytes and sends
    each to the workers, which hold the automaton of one part at a time. With more
    than one part, the documents are written after each scan but the last.
    """
    items = benchmark.select(quoted(item).cast("string").alias("item"), quoted("text").alias("text")).where("text is not null")
    kind = pa.struct([
        ("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
        ("hits", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
    ])
    result = f"struct<{RESULT.replace(' long', ':long').replace(' array', ':array')}>"
    found = WORK + "found"

    def scanned(rows: DataFrame, part: list[tuple[str | None, str]]) -> DataFrame:
        held = df.sparkSession.sparkContext.broadcast(part)

        @F.arrow_udf(result)
        def passages(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
            automaton = build_automaton(held.value, window)
            for texts, before in batches:
                yield pa.array([scan(t.as_py(), automaton, b.as_py()) for t, b in zip(texts, before)], kind)

        before = quoted(found) if found in rows.columns else F.lit(None).cast(result)
        return rows.withColumn(found, passages.asNondeterministic()(quoted(text), before))

    rows = None
    for part in _parts(items, window):
        rows = scanned(df if rows is None else checkpointed(rows), part)
    return spread(rows, found, ["n_words", "n_hit", "items", "hits"])
