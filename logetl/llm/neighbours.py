"""Approximate nearest neighbours by cosine, from one small-world graph per shard.

Rows are dealt into shards by a hash of their keys, so copies of one vector spread
over all shards. Each shard's graph has layers: as the rows stand in random order,
a layer is a prefix of the shard, ``FANOUT`` times smaller than the one below. Rows
are inserted in that order, in blocks: each is linked to near rows before it, chosen
so that no two of them lie closer to each other than to the row, and these link back
as far as they have room. Some places are kept for the rows whose nearest free
predecessor a row is, which makes every row reachable from the first.

A graph is stored as flat arrays: the links of row i in a layer are the places
``i * WIDTH`` to ``(i + 1) * WIDTH - 1`` of that layer's array, -1 where none.
A search walks down the layers with a beam of the best rows seen, in every shard,
and the shards' results are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logetl.llm.columns import quoted
from logetl.llm.vectors import best, matrix, query_blocks, usable
from logetl.sources.workspace import checkpointed

#: Links of a row in one layer: those chosen on insertion, and back links with ``CHILDREN`` of them reserved.
WIDTH, CHOSEN, CHILDREN = 32, 16, 8
FANOUT = 16
#: Near rows among which links are chosen.
CANDIDATES = 48
#: Rows of the largest shard.
MAX_SHARD = 1 << 17
#: Rows that a search keeps in view in the lowest layer; more find more.
BEAM = 200
#: Rows of the beam that one step expands, and queries that walk together.
STEP, TOGETHER = 8, 256


def scaled(vectors: np.ndarray) -> np.ndarray:
    """``vectors`` as doubles, each times a power of two that keeps its products in range."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(1, initial=0))[1][:, None])


def _unit(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _diverse(units: np.ndarray, near: np.ndarray, sims: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` of each row's ``near`` rows (nearest first, -1 for none), -1 after the last.

    A near row is chosen unless it is closer to one chosen before it; places left go to the nearest of the others.
    """
    held = units[near]
    between = held @ held.transpose(0, 2, 1)
    closest = np.full(near.shape, -np.inf, np.float32)
    chosen = np.zeros(near.shape, bool)
    for c in range(near.shape[1]):
        take = (near[:, c] >= 0) & (sims[:, c] > closest[:, c])
        chosen[:, c] = take
        closest[take] = np.maximum(closest[take], between[take, c])
    order = np.argsort(np.where(near < 0, 2, ~chosen), axis=1, kind="stable")[:, :count]
    return np.take_along_axis(near, order, 1)


def _layer(units: np.ndarray, block: int = 512) -> np.ndarray:
    """Links (rows x WIDTH) of a layer that holds ``units`` in order of insertion."""
    n = len(units)
    links = np.full((n, WIDTH), -1, np.int32)
    parents = np.zeros(n, np.int64)
    children = np.zeros(n, np.int64)
    for start in range(0, n, block):
        end = min(start + block, n)
        sims = units[start:end] @ units[:end].T
        sims[np.arange(end)[None, :] >= np.arange(start, end)[:, None]] = -np.inf
        count = min(CANDIDATES, end)
        near = np.argpartition(-sims, count - 1, axis=1)[:, :count] if count < end else np.tile(np.arange(end), (end - start, 1))
        found = np.take_along_axis(sims, near, 1)
        order = np.argsort(-found, axis=1, kind="stable")
        near, found = np.take_along_axis(near, order, 1), np.take_along_axis(found, order, 1)
        near = np.where(np.isfinite(found), near, -1)
        kept = _diverse(units, near, found, CHOSEN)
        links[start:end, : kept.shape[1]] = kept
        for i, row in enumerate(near.tolist(), start):
            if i:
                parents[i] = next((p for p in row if p >= 0 and children[p] < CHILDREN), i - 1)
                children[parents[i]] += 1
    return _link_back(units, links, parents)


def _link_back(units: np.ndarray, links: np.ndarray, parents: np.ndarray) -> np.ndarray:
    """``links`` with links back from the rows that others chose, those to children first."""
    n = len(links)
    source = np.concatenate([np.arange(1, n), np.repeat(np.arange(n), CHOSEN)])
    target = np.concatenate([parents[1:], links[:, :CHOSEN].ravel()])
    child = np.arange(len(source)) < n - 1
    source, target, child = source[target >= 0], target[target >= 0], child[target >= 0]
    sims = np.einsum("ij,ij->i", units[source], units[target])
    order = np.lexsort((-sims, ~child, target))
    source, target = source[order], target[order]
    twice = np.zeros(len(source), bool)
    pairs = target * n + source
    twice[np.setdiff1d(np.arange(len(pairs)), np.unique(pairs, return_index=True)[1])] = True
    source, target = source[~twice], target[~twice]
    place = np.arange(len(target)) - np.searchsorted(target, target)
    free = WIDTH - CHOSEN
    links[target[place < free], CHOSEN + place[place < free]] = source[place < free]
    return links


def build_graph(units: np.ndarray) -> list[np.ndarray]:
    """Links of every layer, the lowest first, for unit vectors in random order."""
    sizes = [len(units)]
    while sizes[-1] > FANOUT * 2:
        sizes.append(-(-sizes[-1] // FANOUT))
    return [_layer(units[:size]) for size in sizes]


def _walk(units: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The best ``width`` rows that each query reaches from its entries, as (rows, similarities); -1 for none."""
    n, many = len(links), len(queries)
    seen = np.full(many * n, -1, np.int32)
    rows = np.full((many, width), -1)
    sims = np.full((many, width), -np.inf, np.float32)
    fresh = np.zeros((many, width), bool)
    of, reached = np.nonzero(entries >= 0)
    reached = entries[of, reached]
    while True:
        keys = of * n + reached
        new = np.flatnonzero(seen[keys] < 0)
        seen[keys[new]] = new
        new = new[seen[keys[new]] == new]
        of, reached = of[new], reached[new]
        if len(new):
            place = np.arange(len(of)) - np.searchsorted(of, of)
            more = np.full((many, place.max() + 1), -np.inf, np.float32)
            more[of, place] = np.einsum("ij,ij->i", units[reached], queries[of])
            ids = np.full(more.shape, -1)
            ids[of, place] = reached
            sims, rows = np.hstack([sims, more]), np.hstack([rows, ids])
            fresh = np.hstack([fresh, ids >= 0])
            top = np.argpartition(-sims, width - 1, axis=1)[:, :width]
            sims, rows, fresh = (np.take_along_axis(a, top, 1) for a in (sims, rows, fresh))
        if not fresh.any():
            return rows, sims
        step = min(STEP, width)
        pick = np.argpartition(np.where(fresh, -sims, np.inf), step - 1, axis=1)[:, :step]
        of, place = np.nonzero(np.take_along_axis(fresh, pick, 1))
        place = pick[of, place]
        fresh[of, place] = False
        next_rows = links[rows[of, place]]
        of, reached = np.repeat(of, next_rows.shape[1]), next_rows.ravel()
        of, reached = of[reached >= 0], reached[reached >= 0]


def search_graph(units: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, width: int) -> np.ndarray:
    """Rows near each query (queries x width), -1 for none."""
    found = np.zeros((len(queries), 1), np.int64)
    for links in reversed(layers[1:]):
        found, _ = _walk(units, links, queries, found, STEP)
    return _walk(units, layers[0], queries, found, width)[0]


def _nearest(
    keys: np.ndarray, vectors: np.ndarray, layers: list[np.ndarray], names: np.ndarray, queries: np.ndarray, count: int, beam: int
) -> Iterator[pa.RecordBatch]:
    """(query, key, score) of the ``count`` best rows that the walks through one shard find."""
    vectors, queries = scaled(vectors), scaled(queries)
    units, norms = _unit(vectors), np.linalg.norm(vectors, axis=1)
    for at in range(0, len(queries), TOGETHER):
        asked = queries[at : at + TOGETHER]
        rows = search_graph(units, layers, _unit(asked), beam)
        of, place = np.nonzero(rows >= 0)
        rows = rows[of, place]
        other = keys[rows] != names[at + of]
        of, rows = of[other], rows[other]
        scores = np.einsum("ij,ij->i", vectors[rows], asked[of]) / (norms[rows] * np.linalg.norm(asked, axis=1)[of])
        top = best(of, scores, keys[rows], count)
        yield pa.RecordBatch.from_pydict({"query": names[at + of[top]], "key": keys[rows[top]], "score": scores[top]})


def build_index(df: DataFrame, key: str, vector: str) -> DataFrame:
    """(dim, shard, keys, vectors, layers): a stored graph for each shard of ``df``.

    Rows whose key is null, or whose vector is null, empty, zero or holds a null or
    non-finite number, are left out. Shards grow with the square root of the rows,
    which balances building (rows times shard size) and searching (one walk a shard).
    """
    rows = usable(df, key, vector).where(F.exists("vector", lambda x: x != 0))
    count = rows.count()
    shards = F.lit(max(1, -(-count // min(MAX_SHARD, 64 * int(count**0.5) or 1))))
    number = rows.schema["vector"].dataType
    schema = T.StructType(
        [T.StructField("dim", T.IntegerType()), T.StructField("shard", T.LongType()), T.StructField("keys", T.ArrayType(T.LongType()))]
        + [T.StructField("vectors", number), T.StructField("layers", T.ArrayType(T.ArrayType(T.IntegerType())))]
    )

    def graph(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("at", "ascending"), ("key", "ascending")])
        layers = build_graph(_unit(scaled(matrix(rows["vector"]))))
        return pa.table(
            {
                "dim": rows["dim"][:1],
                "shard": rows["shard"][:1],
                "keys": [rows["key"].to_numpy()],
                "vectors": pa.array([rows["vector"].combine_chunks().flatten()], pa.list_(rows["vector"].type.value_type)),
                "layers": pa.array([[links.ravel() for links in layers]], pa.list_(pa.list_(pa.int32()))),
            }
        )

    dealt = rows.select("key", "vector", F.size("vector").alias("dim"), F.pmod(F.xxhash64("key"), shards).alias("shard"), F.hash("key").alias("at"))
    return checkpointed(dealt.groupBy("dim", "shard").applyInArrow(graph, schema))


def search_index(index: DataFrame, queries: DataFrame, key: str, vector: str, count: int, beam: int = BEAM) -> DataFrame:
    """(query, rank, key, score): the ``count`` rows found nearest to each query, nearest first.

    ``score`` is the cosine in double precision; ties go to the lesser key. A row with
    the query's own key is no result. Of queries that share a key the least vector
    counts, and those without a usable vector find nothing, like those whose length no
    row has. Queries are sent to the shards in blocks of bounded size.
    """
    asked = usable(queries, key, vector).where(F.exists("vector", lambda x: x != 0)).groupBy("key").agg(F.min("vector").alias("vector"))
    found = None
    for block in query_blocks(asked):
        vectors = matrix(block["vector"])
        held = index.sparkSession.sparkContext.broadcast((block["key"].to_numpy(), vectors))

        def search(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            names, vectors = held.value
            for batch in batches:
                for keys, stored, layers in zip(*(batch[name] for name in ("keys", "vectors", "layers"))):
                    stored = stored.values.to_numpy(zero_copy_only=False).reshape(len(keys.values), -1)
                    links = [links.values.to_numpy().reshape(-1, WIDTH) for links in layers.values]
                    yield from _nearest(keys.values.to_numpy(), stored, links, names, vectors, count, beam)

        dim = vectors.shape[1]
        part = index.where(F.col("dim") == dim).select("keys", "vectors", "layers").mapInArrow(search, "query long, key long, score double")
        found = part if found is None else found.union(part)
    if found is None:
        found = index.sparkSession.createDataFrame([], "query long, key long, score double")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "key")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query", "rank", "key", "score")
