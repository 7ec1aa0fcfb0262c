"""Vectors as rows: which take part in a search, and how lists become matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame, id_col: str, vector_col: str, nonzero: bool = False) -> DataFrame:
    """(vec_id, vector, dims) of the rows whose vector is whole: not null, all components finite.

    With ``nonzero``, vectors of zeros only are left out too. Other columns are dropped.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & (F.size("vector") > 0)).where(finite)
    if nonzero:
        rows = rows.where(F.exists("vector", lambda x: x != 0))
    return rows.withColumn("dims", F.size("vector"))


def one_per_id(queries: DataFrame) -> DataFrame:
    """One row for each id of usable vectors: results name a query by its id. The smallest vector stays if they differ."""
    return queries.groupBy("vec_id").agg(F.min("vector").alias("vector")).withColumn("dims", F.size("vector"))


def matrix(column: pa.ChunkedArray | pa.Array, rows: int) -> np.ndarray:
    """A column of equally long lists as a matrix of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten()
    return np.asarray(flat, dtype=np.float64).reshape(rows, -1)
