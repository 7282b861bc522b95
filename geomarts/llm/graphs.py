"""Approximate nearest neighbours with one hierarchical navigable small-world graph per shard.

Vectors are dealt over shards by their id. Each shard's graph is stored as one flat array of
neighbour numbers for all nodes and levels. A search runs on every shard and merges what they
find. Nearness is the inner product; an added coordinate gives all vectors of a shard the same
length, which makes its order that of distances.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geomarts.llm.storage import stored
from geomarts.llm.texts import mixed

#: Vectors of a shard, at most about, and the fewest shards that a table is dealt over.
SHARD_ROWS = 250_000
SHARDS = 12
#: Partitions that the shards are dealt over, at least.
PARTITIONS = 200
#: Links of a node on upper levels (twice as many on the lowest), and list sizes when building and searching.
LINKS = 12
BUILD = 48
SEARCH = 96


class Graph:
    """Nodes 0..n-1 on levels; ``links[level]`` has a row of neighbour numbers per node, -1 for none."""

    def __init__(self, vectors: np.ndarray, links: list[np.ndarray], entry: int):
        self.vectors, self.links, self.entry = vectors, links, entry
        self.seen = np.zeros(len(vectors), np.int64)
        self.turn = 0

    def nearest(self, query: np.ndarray, starts: list[tuple[float, int]], level: int, size: int) -> list[tuple[float, int]]:
        """The ``size`` nearest nodes found from ``starts`` on a level, as (similarity, node), nearest first."""
        self.turn += 1
        seen, links, vectors = self.seen, self.links[level], self.vectors
        seen[[node for _, node in starts]] = self.turn
        waiting = [(-s, node) for s, node in starts]
        found = list(starts)
        heapq.heapify(waiting)
        heapq.heapify(found)
        while waiting:
            s, node = heapq.heappop(waiting)
            if len(found) >= size and -s < found[0][0]:
                break
            near = links[node]
            near = near[near >= 0]
            near = near[seen[near] != self.turn]
            if not len(near):
                continue
            seen[near] = self.turn
            for s, other in zip((vectors[near] @ query).tolist(), near.tolist(), strict=True):
                if len(found) < size:
                    heapq.heappush(found, (s, other))
                elif s > found[0][0]:
                    heapq.heapreplace(found, (s, other))
                else:
                    continue
                heapq.heappush(waiting, (-s, other))
        return sorted(found, reverse=True)

    def search(self, query: np.ndarray, size: int) -> list[tuple[float, int]]:
        at = [(float(self.vectors[self.entry] @ query), self.entry)]
        for level in range(len(self.links) - 1, 0, -1):
            at = self.nearest(query, at, level, 1)
        return self.nearest(query, at, 0, size)


def _spread(graph: Graph, found: list[tuple[float, int]], most: int) -> list[int]:
    """Up to ``most`` of the nodes found, first those nearer to the new node than to each other."""
    nodes = [node for _, node in found]
    if len(nodes) <= most:
        return nodes
    own = graph.vectors[nodes]
    between = own @ own.T
    kept: list[int] = []
    for i, (s, _) in enumerate(found):
        if len(kept) == most:
            break
        if not kept or s > between[i, kept].max():
            kept.append(i)
    rest = [i for i in range(len(nodes)) if i not in set(kept)]
    return [nodes[i] for i in (kept + rest)[:most]]


def build(vectors: np.ndarray, ids: np.ndarray, links: int = LINKS, size: int = BUILD) -> Graph:
    """Insert distinct vectors of equal length one by one; a node's top level follows from its id."""
    chance = (mixed(ids.astype(np.uint64) + np.uint64(7)) >> np.uint64(11)).astype(np.float64) / 2**53
    tops = np.minimum(-np.log(np.maximum(chance, 1e-12)) / math.log(links), 12).astype(int)
    levels = [np.full((len(vectors), links * (2 if level == 0 else 1)), -1, np.int32) for level in range(tops.max() + 1)]
    graph = Graph(vectors, levels, 0)
    for node in range(1, len(vectors)):
        query = vectors[node]
        at = [(float(vectors[graph.entry] @ query), graph.entry)]
        for level in range(tops[graph.entry], -1, -1):
            if level > tops[node]:
                at = graph.nearest(query, at, level, 1)
                continue
            at = graph.nearest(query, at, level, size)
            table = levels[level]
            for other in (chosen := _spread(graph, at, links)):
                row = table[other]
                free = np.flatnonzero(row < 0)
                if len(free):
                    row[free[0]] = node
                else:
                    near = np.append(row, node)
                    around = sorted(zip((vectors[near] @ vectors[other]).tolist(), near.tolist(), strict=True), reverse=True)
                    row[:] = _spread(graph, around, len(row))
            table[node, : len(chosen)] = chosen
        if tops[node] > tops[graph.entry]:
            graph.entry = node
    return graph


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _indexed(links: int, size: int):
    def run(shard: pa.Table) -> pa.Table:
        ids, vectors = shard.column("vec_id").to_numpy(), _matrix(shard.column("vector"))
        order = np.lexsort((ids,))
        distinct, node = np.unique(vectors[order], axis=0, return_inverse=True)
        by_node = np.argsort(node, kind="stable")
        lengths = np.einsum("ij,ij->i", distinct, distinct)
        level = np.sqrt(np.maximum(lengths.max() - lengths, 0))
        shuffled = np.argsort(mixed(np.arange(len(distinct), dtype=np.uint64)))
        graph = build(np.column_stack([distinct, level])[shuffled], shuffled, links, size)
        place = np.empty(len(distinct), np.int64)
        place[shuffled] = np.arange(len(distinct))
        by_node = order[np.lexsort((ids[order], place[node]))]
        return pa.table(
            {
                "dims": shard.column("dims")[:1],
                "shard": shard.column("shard")[:1],
                "entry": pa.array([graph.entry], pa.int32()),
                "ids": pa.array([ids[by_node]], pa.list_(pa.int64())),
                "counts": pa.array([np.bincount(place[node], minlength=len(distinct))], pa.list_(pa.int64())),
                "vectors": pa.array([graph.vectors.ravel()], pa.list_(pa.float64())),
                "neighbours": pa.array([np.concatenate([t.ravel() for t in graph.links])], pa.list_(pa.int32())),
            }
        )

    return run


_INDEX = "dims int, shard int, entry int, ids array<long>, counts array<long>, vectors array<double>, neighbours array<int>"
_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def _searched(k: int, links: int, size: int):
    def run(index: pa.Table, queries: pa.Table) -> pa.Table:
        if not index.num_rows or not queries.num_rows:
            return _FOUND.empty_table()
        flat = {c: index.column(c)[0].values.to_numpy() for c in ("ids", "counts", "vectors", "neighbours")}
        n = len(flat["counts"])
        low = n * links * 2
        upper = flat["neighbours"][low:].reshape(-1, n, links)
        graph = Graph(flat["vectors"].reshape(n, -1), [flat["neighbours"][:low].reshape(n, -1), *upper], index.column("entry")[0].as_py())
        starts = np.append(0, np.cumsum(flat["counts"]))
        out: list[tuple[int, int, float]] = []
        for query, vector in zip(queries.column("vec_id").to_pylist(), _matrix(queries.column("vector")), strict=True):
            held = []
            for _, node in graph.search(np.append(vector, 0.0), max(size, k + 1)):
                score = float(np.dot(graph.vectors[node, :-1], vector))
                # Copies of a vector are one node; no more than k + 1 of them can be in a result.
                held += [(-score, other) for other in flat["ids"][starts[node] : min(starts[node + 1], starts[node] + k + 1)].tolist() if other != query]
            out += [(query, other, -s) for s, other in sorted(held)[:k]]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out, strict=True), _FOUND.types, strict=True)], schema=_FOUND) if out else _FOUND.empty_table()

    return run


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 20, shards: int | None = None, links: int = LINKS, build_size: int = BUILD, search_size: int = SEARCH
) -> DataFrame:
    """The ``k`` nearest vectors found for each query: query_id, rank, vec_id, score.

    Both tables have vec_id and embedding. A query's own row is no candidate. The score is the
    inner product in double precision; ties go to the smaller vec_id. Vectors that are null,
    empty, all zero or hold null or non-finite numbers take no part, nor do rows without a
    vec_id; vectors of different lengths are never compared. With fewer candidates than ``k``
    all are returned. Repeated rows are candidates one by one.

    Every shard is built and searched in one task, which holds its vectors and links in memory.
    The number of ``shards`` therefore grows with the table, one for each ``SHARD_ROWS`` vectors.
    """
    shards = shards or max(SHARDS, -(-vectors.count() // SHARD_ROWS))
    wide = F.transform("embedding", lambda x: x.cast("double"))
    size = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)

    def usable(df: DataFrame) -> DataFrame:
        kept = df.where("vec_id is not null and embedding is not null").select(F.col("vec_id").cast("long"), wide.alias("vector"))
        whole = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return kept.where(whole).where(size > 0).withColumn("dims", F.size("vector"))

    dealt = usable(vectors).withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    # So many more partitions than shards that two shards seldom share a task.
    apart = lambda df: df.repartition(max(2 * shards, PARTITIONS), "dims", "shard")
    index = stored(apart(dealt).groupBy("dims", "shard").applyInArrow(_indexed(links, build_size), _INDEX), "vector-index")
    asked = usable(queries).dropDuplicates(["vec_id"]).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    found = (
        apart(index)
        .groupBy("dims", "shard")
        .cogroup(apart(asked).groupBy("dims", "shard"))
        .applyInArrow(_searched(k, links, search_size), "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
