"""Exact top-k inner products by distributed histogram selection.

Queries and candidates meet in cells of bounded size. Each pass scores every
cell, sums one histogram of scores per query over all cells and narrows the
range that holds the query's k-th highest score, until that range is a single
value. A last pass keeps the scores from there up; ties go to smaller ids.
Only histograms and the final rows are shuffled, never all scores.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationflow.llm.vectors import matrix, one_per_id, usable
from stationflow.session import stored

SCALE = 1024
CELL_CANDIDATES = 8192
CELL_QUERIES = 1024
BIN_BITS = 10


def _scores(queries: pa.Table, candidates: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Exact integer scores of a cell, and which pairs count."""
    scaled = [np.floor(SCALE * matrix(t.column("vector"), t.num_rows)) for t in (queries, candidates)]
    own = np.asarray(queries.column("vec_id"))[:, None] != np.asarray(candidates.column("vec_id"))[None]
    if np.abs(scaled[0]).max() * np.abs(scaled[1]).max() * scaled[0].shape[1] >= 1 << 52:  # too large for sums of doubles
        scaled = [x.astype(np.int64) for x in scaled]
    return (scaled[0] @ scaled[1].T).astype(np.int64), own


def _histogram(k: int):
    def run(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        ids, bins, counts = [], [], []
        if queries.num_rows and candidates.num_rows:
            scores, counted = _scores(queries, candidates)
            low, shift = np.asarray(queries.column("low"))[:, None], int(queries.column("shift")[0].as_py())
            at = (scores - low) >> shift
            counted &= (at >= 0) & (at < 1 << BIN_BITS)
            rows = np.nonzero(counted)[0]
            found = np.bincount((rows << BIN_BITS) + at[counted], minlength=len(scores) << BIN_BITS)
            found = found.reshape(len(scores), -1)
            above = np.cumsum(found[:, ::-1], axis=1)[:, ::-1] - found
            rows, bins = np.nonzero((found > 0) & (above < k))  # lower bins cannot hold the k-th score
            ids, counts = np.asarray(queries.column("vec_id"))[rows], found[rows, bins]
        return pa.table({"query_id": pa.array(ids, pa.int64()), "bin": pa.array(bins, pa.int64()),
                         "n": pa.array(counts, pa.int64())})

    return run


def _at_least(k: int):
    def run(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        out = [[np.zeros(0, np.int64)] for _ in range(3)]
        if queries.num_rows and candidates.num_rows:
            order = np.argsort(np.asarray(candidates.column("vec_id")), kind="stable")
            candidates = candidates.take(pa.array(order))
            scores, counted = _scores(queries, candidates)
            ids, low = np.asarray(candidates.column("vec_id")), np.asarray(queries.column("low"))
            tied = counted & (scores == low[:, None])
            keep = counted & (scores > low[:, None]) | tied & (np.cumsum(tied, axis=1) <= k)
            rows, at = np.nonzero(keep)
            out = [[np.asarray(queries.column("vec_id"))[rows]], [ids[at]], [scores[rows, at]]]
        return pa.table({n: pa.array(np.concatenate(x), pa.int64()) for n, x in zip(("query_id", "vec_id", "score"), out)})

    return run


def exact_top_k(queries: DataFrame, vectors: DataFrame, k: int, id_col: str = "vec_id",
                vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` highest scores among ``vectors``.

    Components count as floor(1024 * x); a score is the inner product of those
    integers. A query's own id is no candidate; with fewer than ``k``
    candidates all are returned. Rows without an id, and vectors that are null,
    empty or hold null or non-finite components take no part; vectors only
    meet those of their own length. Repeated rows are separate candidates; a
    repeated query id is searched once.
    """
    queries, vectors = one_per_id(usable(queries, id_col, vector_col)), usable(vectors, id_col, vector_col)
    (n_queries, largest_asked, _), (n, largest, dims) = (x.select(
        F.count("*"), F.max(F.array_max(F.transform("vector", lambda x: F.abs(x.cast("double"))))), F.max("dims")).first()
        for x in (queries, vectors))
    bound = int(((largest_asked or 0) * SCALE + 1) * ((largest or 0) * SCALE + 1) * (dims or 1)) + 1
    if bound >= 1 << 62:
        raise ValueError("components are too large for scores of 64 bits")
    passes = -(-(2 * bound).bit_length() // BIN_BITS)
    columns, rows = -(-n // CELL_CANDIDATES) or 1, -(-n_queries // CELL_QUERIES) or 1
    spread = lambda parts: F.pmod(F.xxhash64("vec_id", "vector"), F.lit(parts))
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    candidates = vectors.withColumn("column", spread(columns).cast("int")).withColumn("row", every(rows))
    cell = ["dims", "row", "column"]

    def in_cells(function, state: DataFrame, schema: str) -> DataFrame:
        asked = (queries.join(state, F.col("vec_id") == F.col("query_id")).drop("query_id")
                 .withColumn("row", spread(rows).cast("int")).withColumn("column", every(columns)))
        return asked.groupBy(*cell).cogroup(candidates.groupBy(*cell)).applyInArrow(function, schema)

    state = queries.select(F.col("vec_id").alias("query_id"), F.lit(-bound).cast("long").alias("low"),
                           F.lit(k).cast("long").alias("missing"), F.lit(0).alias("shift")).distinct()
    downward = Window.partitionBy("query_id").orderBy(F.desc("bin"))
    for step in reversed(range(passes)):
        state = state.withColumn("shift", F.lit(step * BIN_BITS))
        bins = in_cells(_histogram(k), state, "query_id long, bin long, n long").groupBy("query_id", "bin").agg(F.sum("n").alias("n"))
        found = (bins.join(state, "query_id").withColumn("total", F.sum("n").over(downward))
                 .where("total - n < missing")  # down to the bin of the k-th score, or the lowest one there is
                 .groupBy("query_id").agg(F.min_by(F.struct("bin", (F.col("total") - F.col("n")).alias("above")), "bin").alias("at"),
                                          F.first("low").alias("low"), F.first("missing").alias("missing")))
        state = stored(found.select(
            "query_id", (F.col("low") + F.col("at.bin") * (1 << step * BIN_BITS)).alias("low"),
            (F.col("missing") - F.col("at.above")).alias("missing")), "score_ranges")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (in_cells(_at_least(k), state.withColumn("shift", F.lit(0)), "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def highest_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 best matches of every hundredth vector among all vectors, exactly.

    Serves as ground truth for approximate indexes and for mining hard negatives.
    """
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return exact_top_k(vectors.where("vec_id % 100 = 0"), vectors, 10)
