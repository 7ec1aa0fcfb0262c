"""Number of tokens per document under a piece vocabulary.

The distinct pre-tokens of a batch form a trie. It is walked in sorted order,
so forward scores of a shared prefix are computed once, and the piece count at
each terminal is kept; documents then only add up counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationflow.llm.pieces import SPACE, Forward, Pieces, load_pieces, pretokens, shared_start
from stationflow.llm.words import chunks

KEPT_TOKENS = 500_000
"""Terminal counts a task keeps between batches; beyond it starts afresh."""


def terminal_counts(tokens: Iterable[str], pieces: Pieces) -> dict[str, int]:
    """Piece count of each pre-token's best segmentation."""
    found, trie, last = {}, Forward(pieces), ""
    for token in sorted(tokens):
        word = SPACE + token
        trie.read(word, shared_start(word, last))
        found[token], last = trie.counts[len(word)], word
    return found


def count_tokens(docs: DataFrame, pieces: Pieces, text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with ``n_tokens``; null and empty texts have none. A column of that name is replaced."""
    text = F.col(f"`{text_col}`").cast("string").alias("text")
    rows, docs = docs, docs.drop("n_tokens", *([] if keep_text else [text_col]))
    schema = T.StructType([*docs.schema.fields, T.StructField("n_tokens", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        for batch in chunks(batches, chunk_bytes=1 << 22):
            texts = [pretokens(t) if t else [] for t in batch.column("text").to_pylist()]
            if len(known) > KEPT_TOKENS:
                known = {}
            known |= terminal_counts(set().union(*texts).difference(known), pieces)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([sum(map(known.__getitem__, t)) for t in texts], pa.int64())], names=schema.names)

    names = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns)]
    return rows.select(*names, text).mapInArrow(run, schema)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, the unit in which training budgets are planned."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source", "text")
    return count_tokens(docs, load_pieces(), keep_text=False)
