"""Content and boilerplate lines, labelled by a linear-chain conditional random field.

Each line has a few features of its form. The field weighs them, and how likely a
label follows another, so that a plain line amid boilerplate is read as part of it.
Viterbi decoding finds the best labels of a whole text; the share of words in
content lines decides whether the text is kept, after fixed rules have dropped the
clear cases.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logetl.llm.columns import WORK, quoted, spread

SYMBOLS = b"#*$%&|<>"
SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
CAPITALS = bytes(range(65, 91))
FEATURES = ("one", "symbols", "capitals", "digits", "marks", "repeated words", "short", "sentence end", "seen before")
#: Lines of a training sequence; longer texts give several.
SEQUENCE = 16
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED = 20  # percent of words
RESULT = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "content_share", "base_failed", "kept"]


class Field(NamedTuple):
    """Weights for content over boilerplate: of the features, and of steps [from][to]."""

    features: np.ndarray
    steps: np.ndarray


def _less(data: bytes, drop: bytes) -> int:
    return len(data) - len(data.translate(None, drop))


def line_features(line: bytes, words: list[bytes], seen: bool) -> list[float]:
    size = len(line)
    return [
        1.0,
        min(1.0, 10 * _less(line, SYMBOLS) / size),
        _less(line, CAPITALS) / size,
        _less(line, b"0123456789") / size,
        min(1.0, 10 * _less(line, b"!?=_{}[]~^@") / size),
        1 - len(set(words)) / len(words),
        float(len(words) < 4),
        float(words[-1][-1:] in b".!?:\"')"),
        float(seen),
    ]


def text_lines(data: bytes) -> tuple[list[list[float]], list[int]]:
    """Features and word count of every line that has words."""
    features, sizes, seen = [], [], set()
    for line in data.split(b"\n"):
        if words := line.split():
            features.append(line_features(line, words, line in seen))
            sizes.append(len(words))
            seen.add(line)
    return features, sizes


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a window of consecutive words which the text holds twice or more."""
    runs = list(zip(*(words[i:] for i in range(window))))
    if len(set(runs)) == len(runs):
        return 0
    counts = Counter(runs)
    end = total = 0  # words before ``end`` are counted
    for at, run in enumerate(runs):
        if counts[run] > 1:
            total += at + window - max(at, end)
            end = at + window
    return total


def viterbi(features: np.ndarray, field: Field) -> np.ndarray:
    """The best labels of a sequence: 1 content, 0 boilerplate."""
    content = features @ field.features
    (bb, bc), (cb, cc) = field.steps.tolist()
    back, b, c = [], 0.0, 0.0
    for i, own in enumerate(content.tolist()):
        if i:
            from_b, from_c = b + bb >= c + cb, b + bc > c + cc
            b, c = max(b + bb, c + cb), max(b + bc, c + cc)
            back.append((0 if from_b else 1, 0 if from_c else 1))
        c += own
    labels = [int(c >= b)]
    for before in reversed(back):
        labels.append(before[labels[-1]])
    return np.array(labels[::-1])


def fit(sequences: list[tuple[np.ndarray, np.ndarray]], rounds: int = 100, rate: float = 0.2, pull: float = 1e-3) -> Field:
    """The field of greatest likelihood for (features, labels) sequences; neutral without any.

    Sequences are padded to one length and go through the forward-backward
    recursion together; Adam follows the gradient.
    """
    weights = np.zeros(len(FEATURES) + 4)
    if not sequences:
        return Field(np.eye(1, len(FEATURES))[0], np.zeros((2, 2)))
    longest = max(len(f) for f, _ in sequences)
    x = np.zeros((len(sequences), longest, len(FEATURES)))
    y = np.zeros((len(sequences), longest), int)
    there = np.zeros((len(sequences), longest), bool)
    for i, (features, labels) in enumerate(sequences):
        x[i, : len(features)], y[i, : len(features)], there[i, : len(features)] = features, labels, True
    stepped = there[:, 1:]
    seen = np.concatenate([
        (x * (y * there)[..., None]).sum((0, 1)),
        [(stepped & (y[:, :-1] == a) & (y[:, 1:] == b)).sum() for a in (0, 1) for b in (0, 1)],
    ])
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for turn in range(1, rounds + 1):
        steps = weights[-4:].reshape(2, 2)
        own = np.stack([np.zeros(there.shape), x @ weights[:-4]], -1) * there[..., None]
        ahead, behind = np.zeros_like(own), np.zeros_like(own)
        ahead[:, 0] = own[:, 0]
        for t in range(1, longest):
            moved = np.logaddexp(ahead[:, t - 1, :1] + steps[0], ahead[:, t - 1, 1:] + steps[1]) + own[:, t]
            ahead[:, t] = np.where(there[:, t, None], moved, ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            after = own[:, t + 1] + behind[:, t + 1]
            moved = np.logaddexp(steps[:, 0] + after[:, :1], steps[:, 1] + after[:, 1:])
            behind[:, t] = np.where(there[:, t + 1, None], moved, 0.0)
        total = np.logaddexp(ahead[:, -1, 0], ahead[:, -1, 1])[:, None]
        likely = np.exp(ahead[..., 1] + behind[..., 1] - total) * there
        pairs = [
            (np.exp(ahead[:, :-1, a] + steps[a, b] + own[:, 1:, b] + behind[:, 1:, b] - total) * stepped).sum() for a in (0, 1) for b in (0, 1)
        ]
        slope = (seen - np.concatenate([(x * likely[..., None]).sum((0, 1)), pairs])) / there.sum() - pull * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights += rate * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-8)
    return Field(weights[:-4], weights[-4:].reshape(2, 2))


def mixed(good: list[np.ndarray], bad: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sequences in which the lines of a bad text stand somewhere amid those of a good one.

    Labelled texts are good or bad as a whole. These sequences show the field what a
    change from content to boilerplate looks like, and that one may occur anywhere.
    """
    for turn, outer in enumerate(good if bad else []):
        inner, cut = bad[turn % len(bad)][: SEQUENCE // 2], turn % (len(outer) + 1)
        labels = np.ones(len(outer) + len(inner), int)
        labels[cut : cut + len(inner)] = 0
        yield np.concatenate([outer[:cut], inner, outer[cut:]]), labels


def train(labelled: DataFrame, max_texts: int = 2000) -> Field:
    """The field learned from labelled texts (columns id, text, good 0 or 1).

    A text's label stands for all of its lines; further sequences mix the lines of good
    and bad texts. At most ``max_texts`` texts are
    used, those whose ids have the least hashes.
    """

    @F.arrow_udf("array<array<float>>")
    def lines(texts: pa.Array) -> pa.Array:
        return pa.array([text_lines((t.as_py() or "").encode("utf-8", "replace"))[0] for t in texts], pa.list_(pa.list_(pa.float32())))

    sample = labelled.where("good in (0, 1)").orderBy(F.xxhash64("id"), "id").limit(max_texts)
    sequences = []
    for r in sample.select("good", lines("text").alias("lines")).collect():
        for at in range(0, len(r["lines"]), SEQUENCE):
            part = np.array(r["lines"][at : at + SEQUENCE], float)
            sequences.append((part, np.full(len(part), r["good"])))
    good, bad = ([lines for lines, labels in sequences if labels[0] == label] for label in (1, 0))
    return fit([*sequences, *mixed(good, bad)])


def judge(text: str | None, field: Field, min_content: float) -> dict:
    text = text or ""
    data = text.encode("utf-8", "replace")
    words = data.split()
    features, sizes = text_lines(data)
    repeated = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeated > MAX_REPEATED * len(words)
    share = float(viterbi(np.array(features), field) @ np.array(sizes)) / len(words) if words else 0.0
    return {
        "n_words": len(words),
        "word_chars": len(text) - _less(data, SPACE),
        "n_symbols": _less(data, SYMBOLS),
        "n_dup_lines": int(sum(f[-1] for f in features)),
        "n_repeat_words": repeated,
        "content_share": share,
        "base_failed": failed,
        "kept": not failed and share >= min_content,
    }


def apply_rules(df: DataFrame, field: Field, text: str = "text", min_content: float = 0.5) -> DataFrame:
    """``df`` with counts, ``content_share``, ``base_failed`` and ``kept``.

    Null and empty texts have no words and fail the fixed rules.
    """
    kinds = {"content_share": "double", "base_failed": "boolean", "kept": "boolean"}
    fields = [(n, {"double": pa.float64(), "boolean": pa.bool_()}.get(kinds.get(n, ""), pa.int64())) for n in RESULT]
    weights = (field.features.tolist(), field.steps.tolist())

    @F.arrow_udf("struct<" + ",".join(f"{n}:{kinds.get(n, 'long')}" for n in RESULT) + ">")
    def rules(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = Field(*map(np.array, weights))
        for texts in batches:
            yield pa.array([judge(t.as_py(), own, min_content) for t in texts], pa.struct(fields))

    return spread(df.withColumn(WORK + "rules", rules.asNondeterministic()(quoted(text))), WORK + "rules", RESULT)
