"""Approximate nearest neighbours by robust-pruned directed graphs.

Vectors are dealt into shards of bounded size. In each shard, greedy searches
from a central vector propose neighbours for every vector, and pruning drops a
proposal when a kept neighbour is clearly closer to it, which leaves few edges
in many directions. Within a large group of similar vectors all of those stay
inside, so every vector also keeps a few random edges that lead out. Queries run a beam search over every shard's graph, and
the best of all shards win. Equal vectors share one place in the graph.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationflow.llm.vectors import matrix, one_per_id, usable
from stationflow.session import stored

SHARD_VECTORS = 5000
BLOCK_QUERIES = 1024
"""Queries that search a graph at the same time."""
LANE_QUERIES = 16384
"""A shard's graph is copied once for so many queries, which take more room than it does."""
DEGREE = 24
RANDOM_EDGES = 8
"""Edges of each vector to random others, which pruning never removes."""
BUILD_BEAM = 48
MERGES = 2
"""How often each pass over a shard offers new edges to the vectors they lead to."""
SEARCH_BEAM = 96
RELAX = 1.44
"""Square of the factor by which a kept neighbour must be closer to drop a proposal."""


def _distances(points: np.ndarray, norms: np.ndarray, ids: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Squared distance from each query to its row of points, less the query's own norm."""
    return norms[ids] - 2 * np.matmul(points[ids], queries[:, :, None])[:, :, 0]


def beam_search(points: np.ndarray, norms: np.ndarray, edges: np.ndarray, start: int, queries: np.ndarray,
                beam: int, expand: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """Per query, the ``beam`` nearest points met (-1: none), by following edges from ``start``."""
    n, every = len(queries), np.arange(len(queries))[:, None]
    ids, far = np.full((n, beam), -1), np.full((n, beam), np.inf, np.float32)
    ids[:, 0] = start
    far[:, 0] = _distances(points, norms, ids[:, :1], queries)[:, 0]
    done, seen = ids < 0, np.zeros((n, len(points) + 1), bool)
    seen[:, start] = seen[:, -1] = True
    live = np.arange(n)
    while len(live):
        rank = np.where(done[live], np.inf, far[live])
        pick = np.argpartition(rank, min(expand, beam) - 1, axis=1)[:, :expand]
        fresh = np.isfinite(np.take_along_axis(rank, pick, 1))
        some = fresh.any(axis=1)
        live, pick, fresh = live[some], pick[some], fresh[some]
        if not len(live):
            break
        at = live[:, None]
        near = np.where(fresh[:, :, None], edges[ids[at, pick]], -1).reshape(len(live), -1)
        done[at, pick] = True
        near.sort(axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[seen[at, near]] = -1
        seen[at, near] = True
        new = _distances(points, norms, near, queries[live])
        new[near < 0] = np.inf
        all_far = np.concatenate([far[live], new], axis=1)
        best = np.argpartition(all_far, beam - 1, axis=1)[:, :beam]
        far[live] = np.take_along_axis(all_far, best, 1)
        ids[live] = np.take_along_axis(np.concatenate([ids[live], near], axis=1), best, 1)
        done[live] = np.take_along_axis(np.concatenate([done[live], near < 0], axis=1), best, 1)
    order = np.argsort(far, axis=1)
    return np.take_along_axis(ids, order, 1), np.take_along_axis(far, order, 1)


def _prune(points: np.ndarray, norms: np.ndarray, own: np.ndarray, offered: np.ndarray, degree: int) -> np.ndarray:
    """Up to ``degree`` diverse neighbours for each point of ``own`` among those offered."""
    offered = np.sort(np.where(offered == own[:, None], -1, offered), axis=1)
    offered[:, 1:][offered[:, 1:] == offered[:, :-1]] = -1
    chosen = np.full((len(own), degree), -1)
    for i in range(0, len(own), 256):
        ids, every = offered[i:i + 256], np.arange(len(own[i:i + 256]))
        near, sizes = points[ids], norms[ids]
        between = sizes[:, :, None] + sizes[:, None] - 2 * np.matmul(near, near.transpose(0, 2, 1))
        far = sizes + norms[own[i:i + 256], None] - 2 * np.matmul(near, points[own[i:i + 256], :, None])[:, :, 0]
        far[ids < 0] = np.inf
        left = far.copy()
        for j in range(degree):
            best = left.argmin(axis=1)
            some = np.isfinite(left[every, best])
            if not some.any():
                break
            chosen[i + every[some], j] = ids[every, best][some]
            left[RELAX * between[every, best] <= far] = np.inf
            left[every, best] = np.inf
    return chosen


def build_graph(points: np.ndarray, degree: int = DEGREE, beam: int = BUILD_BEAM,
                seed: int = 0) -> tuple[np.ndarray, int]:
    """Neighbours of every point (-1: none) and the point where searches start."""
    n, rng = len(points), np.random.default_rng(seed)
    norms = (points * points).sum(axis=1)
    start = int(((points - points.mean(axis=0)) ** 2).sum(axis=1).argmin())
    edges = rng.integers(0, n, (n, degree + RANDOM_EDGES)) if n > 1 else np.full((n, degree + RANDOM_EDGES), -1)
    pruned = edges[:, :degree]
    for _ in range(2):
        for part in np.array_split(rng.permutation(n), MERGES):
            for own in (part[i:i + 512] for i in range(0, len(part), 512)):
                met = beam_search(points, norms, edges, start, points[own], beam)[0]
                pruned[own] = _prune(points, norms, own, np.concatenate([met, pruned[own]], axis=1), degree)
            source, target = np.repeat(part, degree), pruned[part].ravel()
            source, target = source[target >= 0], target[target >= 0]
            by = np.argsort(target, kind="stable")
            target, source = target[by], source[by]
            nodes, first, counts = np.unique(target, return_index=True, return_counts=True)
            back = np.full((len(nodes), min(int(counts.max(initial=0)), 2 * degree)), -1)
            nth = np.arange(len(target)) - np.repeat(first, counts)
            fits = nth < back.shape[1]
            back[np.repeat(np.arange(len(nodes)), counts)[fits], nth[fits]] = source[fits]
            if len(nodes):
                pruned[nodes] = _prune(points, norms, nodes, np.concatenate([pruned[nodes], back], axis=1), degree)
    return edges, start


def _level(vectors: np.ndarray) -> np.ndarray:
    """One more component that makes all vectors equally long: nearest then means largest product."""
    squares = (vectors * vectors).sum(axis=1)
    return np.column_stack([vectors, np.sqrt(np.maximum(squares.max() - squares, 0))]).astype(np.float32)


def _build(shard: pa.Table) -> pa.Table:
    """One row per shard: its distinct vectors, their ids, and the graph."""
    vectors, ids = matrix(shard.column("vector"), shard.num_rows), np.asarray(shard.column("vec_id"))
    distinct, place = np.unique(vectors, axis=0, return_inverse=True)
    order = np.lexsort((ids, place.ravel()))
    edges, start = build_graph(_level(distinct))
    return pa.table({"dims": [vectors.shape[1]], "shard": shard.column("shard")[:1], "vectors": [distinct.tobytes()],
                     "ids": [ids[order].tobytes()], "counts": [np.bincount(place.ravel()).tobytes()],
                     "edges": [edges.astype(np.int32).tobytes()], "start": [start]}).cast(_INDEX)


_INDEX = pa.schema([("dims", pa.int32()), ("shard", pa.int32()), ("vectors", pa.binary()), ("ids", pa.binary()),
                    ("counts", pa.binary()), ("edges", pa.binary()), ("start", pa.int32())])


class _Graph:
    """A shard's vectors and edges, unpacked from its row once and then searched by every query."""

    def __init__(self, row: dict):
        self.dims, self.shard, self.start = row["dims"], row["shard"], row["start"]
        self.vectors = np.frombuffer(row["vectors"], np.float64).reshape(-1, self.dims)
        self.ids, self.counts = (np.frombuffer(row[c], np.int64) for c in ("ids", "counts"))
        self.first = np.cumsum(self.counts) - self.counts
        self.edges = np.frombuffer(row["edges"], np.int32).reshape(len(self.vectors), -1)
        self.points = _level(self.vectors)
        self.norms = (self.points * self.points).sum(axis=1)

    def nearest(self, asked: np.ndarray, queries: np.ndarray, k: int, beam: int) -> pa.RecordBatch:
        flat = np.column_stack([queries, np.zeros(len(queries))]).astype(np.float32)
        out = []
        for q, near in enumerate(beam_search(self.points, self.norms, self.edges, self.start, flat, beam)[0]):
            near = near[near >= 0]
            scores = (self.vectors[near] * queries[q]).sum(axis=1)
            copies = np.minimum(self.counts[near], k + 1)  # of equal vectors only the smallest ids can win
            nth = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
            found, scores = self.ids[np.repeat(self.first[near], copies) + nth], np.repeat(scores, copies)
            other = found != asked[q]
            found, scores = found[other], scores[other]
            best = np.lexsort((found, -scores))[:k]
            out.append((np.full(len(best), asked[q]), found[best], scores[best]))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)],
                                          names=["query_id", "vec_id", "score"])


def _search(k: int, beam: int):
    """Search rows in order: each graph comes before the queries sent to it, which stream past it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph = None
        for batch in batches:
            is_graph = batch.column("edges").is_valid().to_pylist()
            cuts = [i for i in range(batch.num_rows) if i == 0 or is_graph[i]]
            for a, b in zip(cuts, [*cuts[1:], batch.num_rows]):
                if is_graph[a]:
                    graph = _Graph(batch.slice(a, 1).to_pylist()[0])
                    a += 1
                if graph is None or a == b:
                    continue
                rows = batch.slice(a, b - a)
                own = pa.compute.and_(pa.compute.equal(rows.column("dims"), graph.dims),
                                      pa.compute.equal(rows.column("shard"), graph.shard))
                rows = rows.filter(own)  # others have no vectors to meet in their shard
                for part in (rows.slice(i, BLOCK_QUERIES) for i in range(0, rows.num_rows, BLOCK_QUERIES)):
                    yield graph.nearest(np.asarray(part.column("vec_id")), matrix(part.column("vector"), part.num_rows), k, beam)

    return run


def nearest(queries: DataFrame, vectors: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "embedding",
            beam: int = SEARCH_BEAM) -> DataFrame:
    """(query_id, rank, vec_id, score): about the ``k`` largest inner products of each query.

    Every vector is indexed. A query's own id is no candidate; ties go to
    smaller ids. Rows without an id, and vectors that are null, empty, all zero
    or hold null or non-finite components take no part; vectors only meet
    those of their own length. Ids are whole numbers. A repeated query id is searched once. Scores are exact.
    """
    queries, vectors = (usable(x, id_col, vector_col, nonzero=True).withColumn("vec_id", F.col("vec_id").cast("long"))
                        for x in (queries, vectors))
    queries = one_per_id(queries)
    shards, lanes = -(-vectors.count() // SHARD_VECTORS) or 1, -(-queries.count() // LANE_QUERIES) or 1
    spread = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    index = stored(vectors.withColumn("shard", spread(shards)).repartition(shards, "dims", "shard").groupBy("dims", "shard").applyInArrow(
        _build, "dims int, shard int, vectors binary, ids binary, counts binary, edges binary, start int"), "vector_graphs")
    sent = queries.withColumn("lane", spread(lanes)).withColumn("shard", every(shards))
    found = (index.withColumn("lane", every(lanes)).unionByName(sent, allowMissingColumns=True)
             .repartition(shards * lanes, "dims", "shard", "lane")
             .sortWithinPartitions("dims", "shard", "lane", F.col("edges").isNull())
             .mapInArrow(_search(k, beam), "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest found for every twentieth vector among all vectors.

    Finds related documents at a small part of an exact search's cost.
    """
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest(vectors.where("vec_id % 20 = 0"), vectors, 20)
