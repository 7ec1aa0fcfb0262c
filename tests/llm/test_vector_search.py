import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationflow.llm import exact_search, vector_graph
from stationflow.llm.exact_search import exact_top_k
from stationflow.llm.vector_graph import nearest, similar_vectors


@pytest.fixture()
def vectors():
    rng = np.random.default_rng(1)
    rows = [(i, [float(np.float32(x)) for x in rng.normal(0, 0.3, 6)]) for i in range(300)]
    rows += [(300 + i, rows[5][1]) for i in range(40)]
    return rows + [(400, None), (401, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (402, [math.nan] * 6), (403, [math.inf] * 6), (None, rows[0][1])]


def expected(rows, asked, k, value):
    whole = [(i, v) for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q, x in whole:
        if q % asked == 0:
            best = sorted((-sum(value(a) * value(b) for a, b in zip(x, y)), i) for i, y in whole if i != q)[:k]
            out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    return sorted(out)


def test_exact_search_matches_all_pairs(spark, vectors, monkeypatch):
    monkeypatch.setattr(exact_search, "CELL_CANDIDATES", 70)
    monkeypatch.setattr(exact_search, "CELL_QUERIES", 20)
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<float>").withColumn("row", F.lit("x"))
    for k in (10, 500):
        found = exact_top_k(table.where("vec_id % 5 = 0"), table, k)
        assert sorted(map(tuple, found.collect())) == expected(vectors, 5, k, lambda x: math.floor(1024 * x))
    assert exact_top_k(table.limit(0), table, 3).count() == exact_top_k(table, table.limit(0), 3).count() == 0


def test_graph_search_on_few_vectors(spark, vectors):
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<float>").withColumn("shard", F.lit("x"))
    found = {tuple(r)[:3] for r in nearest(table.where("vec_id % 5 = 0"), table, 10).collect()}
    truth = {r[:3] for r in expected(vectors, 5, 10, float)}
    assert len(found) == len(truth) and len(found & truth) > 0.95 * len(truth)
    assert nearest(table.limit(0), table, 3).count() == nearest(table, table.limit(0), 3).count() == 0


def test_queries_stream_past_the_graphs_of_several_shards(spark, vectors, monkeypatch):
    monkeypatch.setattr(vector_graph, "SHARD_VECTORS", 60)
    monkeypatch.setattr(vector_graph, "BLOCK_QUERIES", 7)
    monkeypatch.setattr(vector_graph, "LANE_QUERIES", 25)
    table = spark.createDataFrame(vectors + [(500, [1.0, 2.0]), (505, [2.0, 1.0])], "vec_id int, embedding array<float>")
    found = {tuple(r)[:3] for r in nearest(table.where("vec_id % 5 = 0"), table, 10).collect()}
    truth = {r[:3] for r in expected(vectors, 5, 10, float)} | {(500, 1, 505), (505, 1, 500)}
    assert len(found) == len(truth) and len(found & truth) > 0.95 * len(truth)


def test_exact_search_with_large_components(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.uniform(-200_000, 200_000, 6)]) for i in range(60)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = exact_top_k(table.where("vec_id % 5 = 0"), table, 10)
    assert sorted(map(tuple, found.collect())) == expected(rows, 5, 10, lambda x: math.floor(1024 * x))


def test_repeated_query_rows_are_searched_once(spark, vectors):
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    asked = table.where("vec_id % 50 = 0")
    for search in (exact_top_k, nearest):
        once, twice = (sorted(map(tuple, search(q, table, 10).collect())) for q in (asked, asked.union(asked)))
        assert once == twice


def test_recall_over_several_shards(spark, data_dir, monkeypatch):
    folder = os.path.join(data_dir, "sf0.1")
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()
    ids, points = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    monkeypatch.setattr(vector_graph, "SHARD_VECTORS", max(100, len(ids) // 3))
    found = {}
    for r in similar_vectors(spark, folder).collect():
        found.setdefault(r["query_id"], set()).add(r["vec_id"])
    scores = points[ids % 20 == 0] @ points.T
    hits = 0
    for q, row in zip(ids[ids % 20 == 0], scores):
        row[ids == q] = -np.inf
        hits += len(found[q] & set(ids[np.argsort(-row)[:20]]))
    print("recall", hits / (20 * len(scores)))
    assert hits > 0.93 * 20 * len(scores)


def test_recall_on_grouped_vectors_in_a_full_shard(spark):
    rng = np.random.default_rng(3)
    n = vector_graph.SHARD_VECTORS
    topics = rng.normal(size=(20, 64))
    points = topics[rng.integers(0, 20, n)] + 0.1 * rng.normal(size=(n, 64))
    points[:n // 3] = rng.normal(size=64) + 0.001 * rng.normal(size=(n // 3, 64))  # a third are near copies
    points = (points / np.linalg.norm(points, axis=1, keepdims=True)).astype(np.float32).astype(float)
    table = spark.createDataFrame([(i, x) for i, x in enumerate(points.tolist())], "vec_id long, embedding array<float>")
    found = {}
    for r in nearest(table.where(f"vec_id >= {n // 3} AND vec_id % 20 = 0"), table, 20).collect():
        found.setdefault(r["query_id"], set()).add(r["vec_id"])
    asked = [i for i in range(n // 3, n) if i % 20 == 0]
    scores = points[asked] @ points.T
    scores[np.arange(len(asked)), asked] = -np.inf
    hits = sum(len(found[q] & set(np.argsort(-row)[:20].tolist())) for q, row in zip(asked, scores))
    assert hits > 0.98 * 20 * len(asked)
