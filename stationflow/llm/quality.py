"""Text quality by logistic regression over hashed word n-grams.

Words and word pairs, as written and as shapes (``Aa.``, ``A!!``), are hashed
into a fixed number of buckets; a text's score is the logistic function of the
sparse dot product of its bucket counts with learned weights. Weights come
from follow-the-regularised-leader updates, one document at a time, over a
bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationflow.llm.words import Words, chunks, mixed, words_of

BUCKET_BITS = 18
TRAINING_DOCS = 6000
"""About how many labelled documents the weights are learned from."""
TRAINING_BUCKETS = 8192
"""Texts that fill more buckets are not learned from, which bounds what the driver holds."""

_SHAPE = np.full(256, 4, np.uint8)  # lower case, upper case, digit, other ASCII, beyond ASCII
_SHAPE[97:123], _SHAPE[65:91], _SHAPE[48:58] = 0, 1, 2
_SHAPE[:128][_SHAPE[:128] == 4] = 3


def _shapes(words: Words) -> np.ndarray:
    """Per word, which kinds of characters it has and roughly how many of each."""
    total = np.zeros(len(words.starts), np.uint64)
    kinds = _SHAPE[words.data]
    for kind in range(5):
        seen = np.concatenate([[0], np.cumsum(kinds == kind)])
        count = np.minimum(seen[words.ends] - seen[words.starts], 2 if kind else 1)
        total = total * np.uint64(3) + count.astype(np.uint64)
    return mixed(total + np.uint64(1))


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and bucket of every word, word pair, shape and shape pair."""
    words = words_of(texts)
    shapes = _shapes(words)
    row = np.repeat(np.arange(len(texts)), np.diff(words.first))
    pair = np.flatnonzero(row[1:] == row[:-1])
    hashes = [words.hashes, words.sequences(pair, pair + 2), shapes,
              mixed(shapes[pair] * np.uint64(3) + shapes[pair + 1] if len(pair) else shapes[:0])]
    return np.concatenate([row, row[pair], row, row[pair]]), np.concatenate(hashes) >> np.uint64(64 - BUCKET_BITS)


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        rows, buckets = _features(batch.column("text"))
        keys, counts = np.unique(rows.astype(np.int64) << BUCKET_BITS | buckets.astype(np.int64), return_counts=True)
        cuts = np.searchsorted(keys, np.arange(batch.num_rows + 1) << BUCKET_BITS)
        mask = (1 << BUCKET_BITS) - 1
        short = np.flatnonzero(np.diff(cuts) <= TRAINING_BUCKETS)
        yield pa.RecordBatch.from_arrays(
            [batch.column("label").take(pa.array(short)),
             *(pa.array([x[cuts[i]:cuts[i + 1]].astype(np.int32).tobytes() for i in short], pa.binary())
               for x in (keys & mask, counts))],
            names=["label", "buckets", "counts"])


def fit_weights(examples: list[tuple[int, np.ndarray, np.ndarray]], epochs: int = 3, rate: float = 0.3,
                smooth: float = 1.0, sparse: float = 0.02, ridge: float = 0.1) -> np.ndarray:
    """Bucket weights after per-coordinate follow-the-regularised-leader updates.

    The last weight is the bias; it is not regularised.
    """
    size = (1 << BUCKET_BITS) + 1
    z, n, weights = np.zeros(size), np.zeros(size), np.zeros(size)
    for epoch in range(epochs):
        for i in np.random.default_rng(epoch).permutation(len(examples)):
            label, buckets, counts = examples[i]
            at = np.append(buckets, size - 1)
            x = np.append(counts / max(1.0, np.sqrt((counts * counts).sum())), 1.0)
            slope = (1 / (1 + np.exp(-np.clip(weights[at] @ x, -30, 30))) - label) * x
            z[at] += slope - (np.sqrt(n[at] + slope ** 2) - np.sqrt(n[at])) / rate * weights[at]
            n[at] += slope ** 2
            shrink = np.where(at == size - 1, 0, sparse)
            weights[at] = -np.sign(z[at]) * np.maximum(np.abs(z[at]) - shrink, 0) / ((smooth + np.sqrt(n[at])) / rate + ridge * (shrink > 0))
    return weights


def train(labelled: DataFrame, text_col: str = "text", label_col: str = "quality", id_col: str = "doc_id",
          training_docs: int = TRAINING_DOCS) -> np.ndarray:
    """Weights learned from about ``training_docs`` labelled rows, chosen by a hash of their id.

    Rows with a null label and texts of more than ``TRAINING_BUCKETS`` different
    features are left out; without any labelled row all weights are 0.
    """
    labelled = labelled.where(F.col(label_col).isNotNull())
    share = min(1.0, training_docs / max(1, labelled.count()))
    rows = (labelled.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < int(1_000_000 * share))
            .select(F.col(label_col).cast("int").alias("label"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(_examples, "label int, buckets binary, counts binary").collect())
    rows.sort()
    return fit_weights([(r[0], np.frombuffer(r[1], np.int32), np.frombuffer(r[2], np.int32).astype(float)) for r in rows])


def score(docs: DataFrame, weights: np.ndarray, text_col: str = "text") -> DataFrame:
    """``docs`` with ``quality_score`` from 0 to 1; null and empty texts get the bias alone.

    A column of that name is replaced.
    """
    docs = docs.drop("quality_score")
    schema = T.StructType([*docs.schema.fields, T.StructField("quality_score", T.DoubleType())])
    packed = weights.astype(np.float32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            rows, buckets = _features(batch.column("text"))
            keys, counts = np.unique(rows.astype(np.int64) << BUCKET_BITS | buckets.astype(np.int64), return_counts=True)
            rows, buckets = keys >> BUCKET_BITS, keys & ((1 << BUCKET_BITS) - 1)
            length = np.sqrt(np.bincount(rows, counts.astype(float) ** 2, batch.num_rows))
            total = np.bincount(rows, packed[buckets] * counts, batch.num_rows) / np.maximum(length, 1) + packed[-1]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))],
                                             names=schema.names)

    names = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns)]
    return docs.select(*names, F.col(f"`{text_col}`").cast("string").alias("text")).mapInArrow(run, schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, with a fifth of them never learned from.

    Low scores mark text that would teach a model little; ``held_out`` rows
    measure how well the score agrees with the labels.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "quality")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0, F.lit(False))
    weights = train(docs.join(labels.where(~held_out), "doc_id"))
    return score(docs, weights).select("doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"),
                                       (F.col("quality_score") >= 0.3).cast("int").alias("predicted"))
