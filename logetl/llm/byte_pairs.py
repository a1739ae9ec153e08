"""Byte-level BPE in SQL: a recursive query merges tokens until none are left to merge.

Each task runs the queries in a DuckDB of its own, over the words and texts of one
batch. A word starts as one token a byte. Every turn lines up the positions of its
tokens, joins neighbours with the merge table and contracts the word's leftmost
pair of least rank; words without such a pair are done. Decoding joins the ids with
the vocabulary and puts their bytes together in order.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from itertools import chain

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logetl.llm.columns import WORK, quoted, without

#: How the byte-level vocabularies split a text; each match is encoded by itself.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Encoded pieces a worker remembers.
MAX_MEMO = 100_000
#: New pieces of text from which on a query encodes their words.
NEW_PIECES = 50_000
#: Bytes of text that a worker splits into words at a time, and tokens that it decodes.
TEXT_SLICE = 2_000_000
TOKEN_SLICE = 100_000

#: Bytes of a word from which several places merge in one turn.
LONG = 256

#: The least pair of a word is the least merged * PLACE + position.
PLACE = 65536
#: A pair is first * PAIR + second; every id is below PAIR.
PAIR = 1 << 32
MERGE_SQL = f"""
WITH RECURSIVE parts AS (
    SELECT word, tokens FROM words
    UNION ALL
    SELECT parts.word, tokens[:least % {PLACE} - 1] || [(least // {PLACE})::INT] || tokens[least % {PLACE} + 2:]
    FROM parts
    JOIN (
        SELECT word, min(merged::BIGINT * {PLACE} + pos) AS least
        FROM (
            SELECT word, unnest(tokens[:-2])::BIGINT * {PAIR} + unnest(tokens[2:]) AS pair,
                   generate_subscripts(tokens[2:], 1) AS pos
            FROM parts
        )
        JOIN merges USING (pair)
        GROUP BY word
    ) AS next ON parts.word = next.word
)
SELECT word, arg_min(tokens, len(tokens)) AS tokens FROM parts GROUP BY word
"""

#: The same for long words, with a row a token. All places of the least pair merge
#: in one turn, of overlapping ones every second, which gives the same tokens if no
#: pair with the new token ranks lower; for the ``careful`` tokens only the leftmost.
MERGE_LONG_SQL = """
WITH RECURSIVE parts AS (
    SELECT word, pos, token, pair, min(pair) OVER (PARTITION BY word) AS least
    FROM (
        SELECT word, pos, token, m.merged AS pair
        FROM (
            SELECT word, pos, token, lead(token) OVER (PARTITION BY word ORDER BY pos) AS next
            FROM (SELECT word, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS pos FROM words)
        )
        LEFT JOIN merges m ON m.first = token AND m.second = next
    )
    UNION ALL
    SELECT word, pos, token, pair, min(pair) OVER (PARTITION BY word) AS least
    FROM (
        SELECT word, pos, token, m.merged AS pair
        FROM (
            SELECT word, pos, token, lead(token) OVER (PARTITION BY word ORDER BY pos) AS next
            FROM (
                SELECT word, pos, CASE WHEN merges THEN least ELSE token END AS token,
                       coalesce(lag(merges) OVER (PARTITION BY word ORDER BY pos), false) AS gone
                FROM (
                    SELECT word, pos, token, least,
                           coalesce(pair = least, false) AND (place - start) % 2 = 0
                           AND (place = leftmost OR least NOT IN (SELECT token FROM careful)) AS merges
                    FROM (
                        SELECT *, max(CASE WHEN opens THEN place END) OVER (PARTITION BY word ORDER BY pos) AS start,
                               min(CASE WHEN opens THEN place END) OVER (PARTITION BY word) AS leftmost
                        FROM (
                            SELECT *, row_number() OVER (PARTITION BY word ORDER BY pos) AS place,
                                   pair = least AND lag(pair) OVER (PARTITION BY word ORDER BY pos) IS DISTINCT FROM least AS opens
                            FROM parts WHERE least IS NOT NULL
                        )
                    )
                )
            )
            WHERE NOT gone
        )
        LEFT JOIN merges m ON m.first = token AND m.second = next
    )
)
SELECT word, list(token ORDER BY pos) AS tokens FROM parts WHERE least IS NULL GROUP BY word
"""

#: One thread feeds the aggregate in the order of its input.
DECODE_SQL = """
SELECT text, string_agg(bytes, '') AS bytes
FROM (
    SELECT text, bytes
    FROM (SELECT text, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS pos FROM texts)
    JOIN vocabulary USING (token)
    ORDER BY text, pos
)
GROUP BY text
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Rank of every token in a vocabulary file of ``base64 rank`` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def slices(sizes: pa.Array, most: int) -> Iterator[tuple[int, int]]:
    """(start, length) of runs of items whose sizes sum to about ``most``; at least one run."""
    parts = np.cumsum(sizes.fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64) // most
    cuts = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(parts)]
    return ((a, b - a) for a, b in zip(cuts, cuts[1:]))


def joined(tokens: pa.ListArray, places: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    """The lists at ``places``, put together between the ``ends``."""
    taken = tokens.take(pa.array(places))
    return pa.ListArray.from_arrays(taken.offsets.take(pa.array(ends)), taken.flatten())


def _database(**tables: pa.Table) -> duckdb.DuckDBPyConnection:
    db = duckdb.connect(config={"threads": 1})
    for name, table in tables.items():
        db.register("given", table)
        db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
    return db


class Encoder:
    """A DuckDB with the merge table of one rank file, and the tokens of the words and pieces met so far.

    A piece reaches from one blank to the next. As a single blank between other
    characters always begins a new word, each different piece is split only once.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.single = np.array([ranks[bytes([i])] for i in range(256)], np.int32)
        self.split = regex.compile(PATTERN).findall
        self.forget()
        merges = np.array([
            (ranks[t[:i]], ranks[t[i:]], rank)
            for t, rank in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks
        ], np.int32).reshape(-1, 3)
        first, second, merged = merges.T
        careful = np.unique(np.concatenate([first[merged < first], second[merged < second]]))
        pairs = {"first": first, "second": second, "pair": first.astype(np.int64) * PAIR + second, "merged": merged}
        self.db = _database(merges=pa.table(pairs), careful=pa.table({"token": careful}))

    def forget(self) -> None:
        self.words: dict[str, int] = {}  # the place of a word's tokens
        self.pieces: dict[str, int] = {}
        self.word_tokens = self.piece_tokens = pa.array([], pa.list_(pa.int32()))

    def pieces_of(self, text: str) -> list[str]:
        """The text's pieces, or its words if it has blanks in a row or the character that marks the cuts."""
        if "  " in text or "\0" in text:
            return self.split(text)
        return text.replace(" ", "\0 ").split("\0")

    def learn_pieces(self, pieces: list[str]) -> None:
        """Encode new pieces, in the order of their places."""
        split = [self.split(piece) for piece in pieces]
        new = list(set(chain.from_iterable(split)).difference(self.words))
        self.words.update(zip(new, range(len(self.words), len(self.words) + len(new))))
        self.learn(new)
        ends = np.cumsum([0, *map(len, split)])
        places = np.fromiter(map(self.words.__getitem__, chain.from_iterable(split)), np.int32, ends[-1])
        self.piece_tokens = pa.concat_arrays([self.piece_tokens, joined(self.word_tokens, places, ends)])

    def learn(self, words: list[str]) -> None:
        """Encode new words, in the order of their places; one that is a token itself needs no merging."""
        data = [word.encode("utf-8", "replace") for word in words]
        whole, short, long = [], [], []
        for at, own in enumerate(data):
            (whole if own in self.ranks else short if len(own) < LONG else long).append(at)
        parts, order = [pa.array([[self.ranks[data[at]]] for at in whole], pa.list_(pa.int32()))], [np.array(whole, np.int64)]
        for sql, places in ((MERGE_SQL, short), (MERGE_LONG_SQL, long)):
            if places:
                ends = np.cumsum([0, *(len(data[at]) for at in places)]).astype(np.int32)
                tokens = self.single[np.frombuffer(b"".join(data[at] for at in places), np.uint8)]
                self.db.register("words", pa.table({"word": np.array(places, np.int32), "tokens": pa.ListArray.from_arrays(ends, tokens)}))
                done = self.db.sql(sql).to_arrow_table().combine_chunks()
                order.append(done.column("word").to_numpy())
                parts.append(done.column("tokens").combine_chunks().cast(pa.list_(pa.int32())))
        self.word_tokens = pa.concat_arrays([self.word_tokens, pa.concat_arrays(parts).take(pa.array(np.argsort(np.concatenate(order))))])

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """The tokens of each text. New pieces are gathered over many texts, as every query has a cost of its own."""
        done, coded, new = [], [], []
        for part in slices(pc.binary_length(texts), TEXT_SLICE):
            if len(self.pieces) > MAX_MEMO:
                self.learn_pieces(new)
                done += [joined(self.piece_tokens, *own) for own in coded]
                coded, new = [], []
                self.forget()
            split = [self.pieces_of(text or "") for text in texts.slice(*part).to_pylist()]
            for piece in set(chain.from_iterable(split)).difference(self.pieces):
                self.pieces[piece] = len(self.pieces)
                new.append(piece)
            ends = np.cumsum([0, *map(len, split)])
            coded.append((np.fromiter(map(self.pieces.__getitem__, chain.from_iterable(split)), np.int32, ends[-1]), ends))
            if len(new) >= NEW_PIECES:
                self.learn_pieces(new)
                new = []
        self.learn_pieces(new)
        return pa.concat_arrays([*done, *(joined(self.piece_tokens, *own) for own in coded)])


class Decoder:
    """A DuckDB with the vocabulary of one rank file."""

    def __init__(self, ranks: dict[bytes, int]):
        # no byte is written as character 0, which text in SQL may not hold
        text = [t.decode("latin-1").replace("\0", "\u0100") for t in ranks]
        self.db = _database(vocabulary=pa.table({"token": pa.array(ranks.values(), pa.int32()), "bytes": text}))

    def decode(self, tokens: pa.ListArray) -> list[bytes]:
        self.db.register("texts", pa.table({"text": np.arange(len(tokens), dtype=np.int32), "tokens": tokens}))
        done = self.db.sql(DECODE_SQL).to_arrow_table()
        found = dict(zip(done.column("text").to_pylist(), done.column("bytes").to_pylist()))
        return [found.get(i, "").replace("\u0100", "\0").encode("latin-1") for i in range(len(tokens))]


def encode(df: DataFrame, ranks: str, text: str = "text") -> DataFrame:
    """``df`` with ``tokens``, the ids of its text by the rank file at path ``ranks``.

    Null and empty texts have no tokens. No special tokens are read or added.
    """
    held = df.sparkSession.sparkContext.broadcast(read_ranks(ranks))

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = Encoder(held.value)
        yield from map(coder.encode, batches)

    own = WORK + "text"
    return without(df.withColumn(own, quoted(text)), "tokens").withColumn("tokens", ids.asNondeterministic()(own)).drop(own)


def decode(df: DataFrame, ranks: str, tokens: str = "tokens") -> DataFrame:
    """``df`` with ``decoded``, the bytes that its ids stand for; none for null or no ids."""
    held = df.sparkSession.sparkContext.broadcast(read_ranks(ranks))

    @F.arrow_udf("binary")
    def data(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = Decoder(held.value)
        for ids in batches:
            yield pa.concat_arrays([pa.array(coder.decode(ids.slice(*part)), pa.binary()) for part in slices(pc.list_value_length(ids), TOKEN_SLICE)])

    own = WORK + "tokens"
    return without(df.withColumn(own, quoted(tokens)), "decoded").withColumn("decoded", data.asNondeterministic()(own)).drop(own)
