import hashlib
import math
import random

import numpy as np
import pytest

from stationflow.llm import centroids
from stationflow.llm.centroids import cluster_vectors


def lloyd(rows, k, dims, rounds):
    """One vector at a time, in Python integers."""
    whole = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
             if i is not None and v and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    centres = [v for _, v in sorted(whole, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))[:k]]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centres))
    for _ in range(rounds):
        groups = [[v for _, v in group] for group in ([r for r in labelled if r[0] == n] for labelled in [[(near(v)[1], v) for _, v in whole]]
                                                       for n in range(len(centres)))]
        centres = [[sum(x) // len(group) for x in zip(*group)] if group else c for group, c in zip(groups, centres)]
    return sorted((i, near(v)[1], near(v)[0]) for i, v in whole), centres


@pytest.mark.parametrize("size", [0.5, 1e5])
def test_clusters_match_one_vector_at_a_time(spark, monkeypatch, size):
    monkeypatch.setattr(centroids, "CELL_VECTORS", 30)
    monkeypatch.setattr(centroids, "BLOCK_COLUMNS", 4)
    rng = random.Random(4)
    rows = [(i, [rng.gauss(i % 3, size) for _ in range(10)]) for i in range(300)]
    rows += [(900, rows[0][1])] * 50 + [(901 + i, rows[0][1]) for i in range(50)]
    rows += [(1000, None), (1001, []), (1002, [1.0] * 9), (1003, [1.0] * 9 + [None]), (1004, [math.nan] * 10), (1005, [math.inf] * 10), (None, [0.0] * 10)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "vec_id AS cluster", "'x' AS part").repartition(4)
    found, centres = cluster_vectors(table, k=5, dims=10, rounds=6)
    truth, expected = lloyd(rows, 5, 10, 6)
    assert np.array_equal(centres, expected)
    assert sorted(map(tuple, found.collect())) == truth


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(i, [0.5, float(i // 2)]) for i in range(4)], "vec_id int, embedding array<float>")
    found, centres = cluster_vectors(table, k=8, dims=2)
    assert len(centres) == 4 and [r["distance"] for r in found.collect()] == [0] * 4
    found, centres = cluster_vectors(table, k=8, dims=3)
    assert found.count() == len(centres) == 0
