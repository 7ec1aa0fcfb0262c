"""Exact k-means whose vectors are cut into blocks of columns.

A cell holds some columns of some vectors. Each round a task per cell computes
exact partial distances to its slice of the centroids; adding the cells of the
same vectors gives their nearest centroids; these labels go back to the cells,
which only add up their own columns, and each column block divides its own sums.
The driver holds nothing but the centroids, so that a lost executor costs the
recomputation of its cells from the written table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm.vectors import matrix, usable
from stationflow.session import stored

SCALE = 1024
BLOCK_COLUMNS = 16
CELL_VECTORS = 4096


def _cells(vectors: DataFrame) -> DataFrame:
    """(part, block, ids, scaled): integer columns of up to CELL_VECTORS vectors; the first block holds their ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        for batch in batches:
            for low in range(0, batch.num_rows, CELL_VECTORS):
                rows = batch.slice(low, CELL_VECTORS)
                scaled = np.floor(SCALE * matrix(rows.column("vector"), rows.num_rows)).astype("<i8")
                for block, column in enumerate(range(0, scaled.shape[1], BLOCK_COLUMNS)):
                    ids = None if block else np.asarray(rows.column("vec_id")).astype("<i8").tobytes()
                    yield pa.RecordBatch.from_pylist([{
                        "part": part, "block": block, "ids": ids,
                        "scaled": scaled[:, column:column + BLOCK_COLUMNS].tobytes()}],
                        pa.schema([("part", pa.int64()), ("block", pa.int32()), ("ids", pa.binary()), ("scaled", pa.binary())]))
                part += 1

    return vectors.select("vec_id", "vector").mapInArrow(run, "part long, block int, ids binary, scaled binary")


def _nearest(cells: RDD, centroids: np.ndarray, partitions: int) -> RDD:
    """(part, (labels, distances)): partial squared distances added over the blocks; ties go to smaller numbers."""
    slices = [centroids[:, low:low + BLOCK_COLUMNS] for low in range(0, centroids.shape[1], BLOCK_COLUMNS)]

    def partial(cell):
        (block, part), values = cell
        return part, np.stack([np.square(values - centroid).sum(axis=1) for centroid in slices[block]], axis=1)

    return cells.map(partial).reduceByKey(np.add, partitions).mapValues(lambda found: (found.argmin(axis=1), found.min(axis=1)))


def _moved(cells: RDD, nearest: RDD, centroids: np.ndarray, partitions: int) -> np.ndarray:
    """Centroids at the floor of their vectors' means; those without vectors stay."""
    k, columns = centroids.shape
    blocks = range(-(-columns // BLOCK_COLUMNS))
    small = np.min_scalar_type(k)

    def sums(joined):
        (block, _), (values, labels) = joined
        member = [labels == i for i in range(k)]
        return block, (np.stack([values[m].sum(axis=0) for m in member]), np.array([m.sum() for m in member]))

    def mean(block, total, count):
        old = centroids[:, block * BLOCK_COLUMNS:(block + 1) * BLOCK_COLUMNS]
        return np.where(count[:, None] > 0, total // np.maximum(count, 1)[:, None], old)

    labels = nearest.flatMap(lambda x: [((block, x[0]), x[1][0].astype(small)) for block in blocks])
    added = cells.join(labels, partitions).map(sums).reduceByKey(lambda a, b: (a[0] + b[0], a[1] + b[1]), partitions)
    found = added.map(lambda x: (x[0], mean(x[0], *x[1]))).collectAsMap()  # as small as the centroids
    return np.concatenate([found[block] for block in blocks], axis=1)


def cluster_vectors(vectors: DataFrame, k: int, dims: int, rounds: int = 10, seed: int = 3, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """(vec_id, cluster, distance) of every vector, and the centroids, after ``rounds`` of Lloyd's method.

    Components count as floor(1024 * x) and all arithmetic is exact; distances
    are squared. The first centroids are the ``k`` vectors whose ids have the
    smallest SHA-256 with ``seed``; fewer vectors make fewer clusters. Rows
    without an id, and vectors that are null, not ``dims`` long or hold null or
    non-finite components take no part; repeated rows count as often as they
    occur. Other columns are dropped.
    """
    spark, empty = vectors.sparkSession, "vec_id long, cluster int, distance long"
    vectors = usable(vectors, id_col, vector_col).where(F.col("dims") == dims)
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<double>"))
    first = vectors.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256), "vector").limit(k).collect()
    if not first:
        return spark.createDataFrame([], empty), np.zeros((0, dims), np.int64)
    n, largest = vectors.agg(F.count("*"), F.max(F.array_max(F.transform("vector", F.abs)))).first()
    reach = int(largest * SCALE) + 1
    if max(dims * (2 * reach) ** 2, n * reach) >= 1 << 63:
        raise ValueError("components are too large for sums of 64 bits")
    centroids = np.floor(SCALE * np.array([row["vector"] for row in first])).astype(np.int64)

    table = stored(_cells(vectors), "vector_cells")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cells = (table.select("block", "part", "scaled").rdd
             .map(lambda row: ((row[0], row[1]), np.frombuffer(row[2], "<i8").reshape(-1, min(BLOCK_COLUMNS, dims - row[0] * BLOCK_COLUMNS))))
             .partitionBy(partitions).persist(StorageLevel.DISK_ONLY))  # labels come to the cells, which stay where they are
    partitions = cells.getNumPartitions()
    for _ in range(rounds):
        centroids = _moved(cells, _nearest(cells, centroids, partitions), centroids, partitions)
    nearest = _nearest(cells, centroids, partitions).map(
        lambda x: (x[0], x[1][0].astype("<i8").tobytes(), x[1][1].astype("<i8").tobytes()))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, labels, distances = (np.frombuffer(row[name], "<i8") for name in ("ids", "labels", "distances"))
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(labels.astype(np.int32)), pa.array(distances)],
                                                 names=["vec_id", "cluster", "distance"])

    found = spark.createDataFrame(nearest, "part long, labels binary, distances binary", verifySchema=False)
    found = found.join(table.where("block = 0").select("part", "ids"), "part").mapInArrow(rows, empty)
    found = stored(found, "clusters")
    cells.unpersist()
    return found, centroids


def clustered_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight clusters of the embeddings with their inertia, for balancing a corpus by topic.

    The digest of each centroid shows whether two runs ended in the same place.
    """
    found, centroids = cluster_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), k=8, dims=64)
    inertia = {row["cluster"]: row["inertia"] for row in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    clusters = spark.createDataFrame(
        [(i, inertia.get(i, 0), sum(inertia.values()), hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest())
         for i, centroid in enumerate(centroids)], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
