"""Remove passages that occur more than once in a corpus.

The words of a corpus form a De Bruijn graph whose edges are its windows of
``window`` consecutive words. Consecutive edges that share their smallest
inner word sequence (the anchor) are compacted into one path, so that a text
is a few paths instead of one row per word. Spark then joins paths by anchor:

* all occurrences of an anchor carry the same path: the path does not branch,
  and every edge on it repeats;
* an anchor has several paths: the graph branches here. One source occurrence
  of each such path is read again from its document, and its edges are
  counted one by one.

Every edge with a second occurrence anywhere is found, and no other. Counting
works on hashes of two kinds (anchor and window), 128 bits together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationflow.llm.words import chunks, words_of
from stationflow.session import stored

WINDOW = 35
ANCHOR_WORDS = 8
MASK_BITS = 62
"""A path has at most window - anchor words + 1 edges; which of them repeat fits a bit mask."""


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` consecutive values, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _paths(window: int, anchor_words: int):
    """Record batches of (text_key, id, text) to compacted paths of the window graph."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            words = words_of(batch.column("text"))
            if len(words.hashes) < window:
                continue
            edges = np.maximum(np.diff(words.first) - window + 1, 0)
            if not edges.any():
                continue
            starts = np.arange(edges.sum()) + np.repeat(words.first[:-1] - np.cumsum(edges) + edges, edges)
            every = np.arange(len(words.hashes) - anchor_words + 1)
            inner = words.sequences(every, every + anchor_words)
            anchors = _sliding_min(inner, window - anchor_words + 1)[starts]
            row = np.repeat(np.arange(len(edges)), edges)
            new = np.ones(len(starts), bool)  # another anchor, another place of it, or another text
            new[1:] = ((anchors[1:] != anchors[:-1]) | (anchors[:-1] == inner[starts[:-1]])
                       | (row[1:] != row[:-1]))
            heads = np.flatnonzero(new)
            sizes = np.diff([*heads, len(starts)])
            at = row[heads]
            yield pa.RecordBatch.from_arrays([
                batch.column("id").take(pa.array(at)), batch.column("text_key").take(pa.array(at)),
                pa.array((starts[heads] - words.first[at]).astype(np.int32)), pa.array(sizes.astype(np.int32)),
                pa.array(anchors[heads].view(np.int64)),
                pa.array(words.sequences(starts[heads], starts[heads] + sizes + window - 1).view(np.int64)),
            ], names=["id", "text_key", "start", "edges", "anchor", "path"])

    return run


def _edges(window: int):
    """Read the named paths of each text again and list their edges."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, chunk_bytes=1 << 18):
            words = words_of(batch.column("text"))
            wanted = batch.column("paths")
            row = np.repeat(np.arange(batch.num_rows), pa.compute.list_value_length(wanted))
            paths = wanted.flatten()
            size = np.asarray(paths.field("edges"))
            path = np.repeat(np.arange(len(size)), size)
            nth = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            starts = words.first[row][path] + np.asarray(paths.field("start"))[path] + nth
            yield pa.RecordBatch.from_arrays([
                paths.field("anchor").take(pa.array(path)), paths.field("path").take(pa.array(path)),
                paths.field("seen").take(pa.array(path)), pa.array(nth.astype(np.int32)),
                pa.array(words.sequences(starts, starts + window).view(np.int64)),
            ], names=["anchor", "path", "seen", "nth", "edge"])

    return run


def _without(window: int):
    """Drop the words under repeated edges; count and keep the rest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            kept, counts, removed = [], [], []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                words = (text.as_py() or "").encode().split()
                counts.append(len(words))
                spans = spans.as_py()
                if spans:
                    change = np.zeros(len(words) + 1, np.int64)
                    for span in spans:
                        mask, start = span["repeated"], span["start"]
                        while mask:
                            low = (mask & -mask).bit_length() - 1
                            run_of = ((mask >> low) + 1 & ~(mask >> low)).bit_length() - 1
                            change[start + low] += 1
                            change[start + low + run_of - 1 + window] -= 1
                            mask &= ~(((1 << run_of) - 1) << low)
                    words = [w for w, c in zip(words, np.cumsum(change[:-1]).tolist()) if not c]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.string())], names=["id", "n_words", "n_removed", "kept"])

    return run


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = WINDOW) -> DataFrame:
    """Every row of ``docs`` with the words of repeated windows taken out.

    Returns (id, n_words, n_removed, kept), one row per input row; ``kept``
    joins the remaining words by one space. A window counts as repeated when
    its word sequence starts anywhere else, in the same text too, and all its
    occurrences go. Null and empty texts have no words. Repeated rows are
    copies of each other; null ids are ordinary values. Other columns are
    ignored.
    """
    source = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"),
                         F.col(text_col).cast("string").alias("text"))
    id_type = source.schema["id"].dataType
    place = [T.StructField("id", id_type), T.StructField("text_key", T.LongType())]
    spot = [T.StructField("start", T.IntegerType()), T.StructField("edges", T.IntegerType())]
    names = [T.StructField("anchor", T.LongType()), T.StructField("path", T.LongType())]
    paths = source.mapInArrow(_paths(window, max(min(ANCHOR_WORDS, window), window - MASK_BITS + 1)), T.StructType(place + spot + names))

    repeated = (paths.groupBy("anchor")
                .agg(F.count("*").alias("n"), F.min("path").alias("low"), F.max("path").alias("high"))
                .where("n > 1").select("anchor", (F.col("low") != F.col("high")).alias("branches")))
    # Written first, so that the join reads two plain shuffles and can split a very common anchor.
    shared = stored(paths.join(stored(repeated, "repeated_anchors"), "anchor"), "repeated_paths")

    branching = shared.where("branches")
    to_read = (branching.groupBy("anchor", "path")
               .agg(F.count("*").alias("seen"), F.min(F.struct("text_key", "start", "edges", "id")).alias("at"))
               .groupBy(F.col("at.id").alias("at_id"), F.col("at.text_key").alias("at_key"))
               .agg(F.collect_list(F.struct("anchor", "path", "seen", "at.start", "at.edges")).alias("paths")))
    same = F.col("id").eqNullSafe(F.col("at_id")) & (F.col("text_key") == F.col("at_key"))
    edges = source.join(to_read, same).select("text", "paths").mapInArrow(_edges(window), T.StructType(names + [
        T.StructField("seen", T.LongType()), T.StructField("nth", T.IntegerType()), T.StructField("edge", T.LongType())]))
    edges = stored(edges, "branching_edges")
    again = edges.groupBy("anchor", "edge").agg(F.sum("seen").alias("n")).where("n > 1").drop("n")
    masks = (edges.join(again, ["anchor", "edge"]).groupBy("anchor", "path")
             .agg(F.expr("bit_or(shiftleft(1L, nth))").alias("repeated")))
    masks = stored(masks, "branching_masks")

    spans = (shared.where("NOT branches").withColumn("repeated", F.expr("shiftleft(1L, edges) - 1"))
             .select("id", "text_key", "start", "repeated")
             .unionByName(branching.join(masks, ["anchor", "path"]).select("id", "text_key", "start", "repeated"))
             .groupBy(F.col("id").alias("at_id"), F.col("text_key").alias("at_key"))
             .agg(F.collect_list(F.struct("start", "repeated")).alias("spans")))
    return source.join(spans, same, "left").select("id", "text", "spans").mapInArrow(_without(window), T.StructType([
        T.StructField("id", id_type), T.StructField("n_words", T.LongType()),
        T.StructField("n_removed", T.LongType()), T.StructField("kept", T.StringType())]))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's word counts and a digest of the words that repeat nowhere.

    Passages copied between documents teach a model to recite them; this report
    tells how much of each document is such text, window by window of 35 words.
    """
    kept = remove_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return kept.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
