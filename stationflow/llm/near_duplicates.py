"""Groups of documents whose sets of word shingles are nearly the same.

An exact set join in two filters and a check:

1. *Screen.* In any fixed order of shingles, two sets with enough in common
   share several of their first ones. Each set shows an extended prefix in
   hash order; a set stays only if enough of that prefix occurs in other sets.
2. *Index.* The remaining sets order their shingles from rare to frequent and
   extend their prefixes again. Rare shingles are indexed one by one, frequent
   ones as pairs of neighbours in that order, which are far more telling.
3. *Check.* Sets under one index key are compared with the most typical set
   there, which joins almost every large group through few comparisons. Only
   sets still in different groups are then compared with each other, and only
   where sketches of both leave room for a link.

A pair that shares a rare shingle meets under that one, so a pair that meets
under frequent ones need only be looked at if their frequent shingles alone
could make them alike. That bounds the size of a set's partners. Texts filled
in from one template mostly allow only partners smaller than themselves, hence
never two of them each other, and are not paired at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationflow.llm.components import connected_components
from stationflow.llm.words import chunks, mixed, words_of
from stationflow.session import stored

SHINGLE_WORDS = 5
PERCENT = 80
SCREEN_SHARE = 0.04
"""Share of a set by which its screening prefix is extended."""
SKETCH_BITS = 1024
SKETCH = [f"bits_{i}" for i in range(SKETCH_BITS // 64)]
RARE = 16
"""Shingles in at most this many of the remaining sets are indexed alone."""


def _shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, ascending, with the row of each.

    A text of fewer than ``size`` words has one shingle, its whole sequence.
    """
    words = words_of(texts, fold_case=True)
    starts, hashes = words.grams(size)
    counts = np.diff(words.first)
    short = np.flatnonzero((counts > 0) & (counts < size))
    rows = np.concatenate([np.searchsorted(words.first, starts, "right") - 1, short])
    hashes = np.concatenate([hashes, words.sequences(words.first[short], words.first[short + 1])])
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    return rows[new], hashes[new]


def _nodes(rows: np.ndarray, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Size of each text's set and a hash that equal sets share."""
    sizes = np.bincount(rows, minlength=n)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(hashes ^ np.uint64(0x5851F42D4C957F2D)))])
    ends = np.cumsum(sizes)
    return sizes, mixed(total[ends] - total[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            sizes, nodes = _nodes(*_shingles(batch.column("text"), size), batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text_key"), pa.array(sizes, pa.int64()), pa.array(nodes)],
                names=["id", "text_key", "n", "node"])

    return run


def _tokens(size: int, percent: int, extend: float | None):
    """(node, n, token) for each set's prefix in hash order, or for all of it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            rows, hashes = _shingles(batch.column("text"), size)
            sizes, nodes = _nodes(rows, hashes, batch.num_rows)
            shown = sizes if extend is None else sizes - -(-sizes * percent // 100) + 1 + (extend * sizes).astype(int)
            shown = np.where(sizes * (100 - percent) >= percent, shown, 0)  # smaller sets are alike only if equal
            keep = np.arange(len(rows)) - (np.cumsum(sizes) - sizes)[rows] < shown[rows]
            rows = rows[keep]
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes[rows]), pa.array(sizes[rows], pa.int64()), pa.array(hashes[keep].view(np.int64))],
                names=["node", "n", "token"])

    return run


def _sketches(size: int):
    """Per text, the parity of its shingle count in each of 1,024 hash buckets.

    Every shingle that only one of two sets holds flips one bit, so two
    sketches differ in at most as many bits as their sets do in shingles.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            for batch in (chunk.slice(i, 1000) for i in range(0, chunk.num_rows, 1000)):
                rows, hashes = _shingles(batch.column("text"), size)
                bits = np.bincount(rows * SKETCH_BITS + (hashes % np.uint64(SKETCH_BITS)).astype(np.int64),
                                   minlength=batch.num_rows * SKETCH_BITS) & 1
                parts = np.packbits(bits.astype(np.uint8)).view(np.int64).reshape(batch.num_rows, -1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("node"), *(pa.array(np.ascontiguousarray(x)) for x in parts.T)],
                    names=["node", *SKETCH])

    return run


def _alike(size: int, percent: int):
    """Keep the pairs of texts whose shingle sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: tuple = (None, None)
        for batch in batches:
            kept = []
            for i, (a, b) in enumerate(zip(batch.column("a").to_pylist(), batch.column("b").to_pylist())):
                if last[0] != b:
                    last = (b, _shingles(batch.column("text_b").slice(i, 1), size)[1])
                own, other = _shingles(batch.column("text_a").slice(i, 1), size)[1], last[1]
                common = len(np.intersect1d(own, other, assume_unique=True))
                if 100 * common >= percent * (len(own) + len(other) - common):
                    kept.append((a, b))
            yield pa.RecordBatch.from_pylist([{"a": a, "b": b} for a, b in kept],
                                             schema=pa.schema([("a", pa.int64()), ("b", pa.int64())]))

    return run


def _may_link(percent: int) -> Column:
    """Sizes and the shingles that may be shared under this key leave room for enough in common."""
    smaller, larger = F.least("n_a", "n_b"), F.greatest("n_a", "n_b")
    most = F.least("shared_a", "shared_b")
    return (100 * smaller >= percent * larger) & ((100 + percent) * most >= percent * (F.col("n_a") + F.col("n_b")))


def _close(percent: int) -> Column:
    """The sketches leave room for a link: they never rule out a pair that has one."""
    apart = sum((F.bit_count(F.col(f"{x}_a").bitwiseXOR(F.col(f"{x}_b"))) for x in SKETCH), F.lit(0))
    return (100 + percent) * apart <= (100 - percent) * (F.col("n_a") + F.col("n_b"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """(id, n_shingles, component_id), one row per row of ``docs``.

    Texts link when their sets of lower-cased word shingles have a Jaccard
    similarity of at least ``percent`` hundredths; ``component_id`` is the
    smallest id reachable by links. Null, empty and blank texts have no
    shingles and link with nothing; a null id counts as an id above all others.
    Other columns are ignored. Sets are compared by 64-bit shingle hashes.
    """
    if not 70 <= percent <= 100:
        raise ValueError("the index finds every link only from 70 percent on")
    source = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"),
                         F.col(text_col).cast("string").alias("text"))
    long = T.LongType()
    node_n = [T.StructField("node", long), T.StructField("n", long)]
    token_row = T.StructType([*node_n, T.StructField("token", long)])
    sets = stored(source.mapInArrow(_sets(shingle_words), T.StructType(
        [source.schema["id"], source.schema["text_key"], *reversed(node_n)])), "shingle_sets")
    classes = sets.where("n > 0").groupBy("node", "n").agg(
        F.count("*").alias("copies"), F.min("id").alias("least_id"), F.min(F.struct("text_key", "id")).alias("at"))

    shown = source.mapInArrow(_tokens(shingle_words, percent, SCREEN_SHARE), token_row)
    common = (shown.groupBy("token").agg(F.min("node").alias("low"), F.max("node").alias("high"))
              .where("low != high").select("token"))
    # A partner holds at least this much of the extension, also if it is the smaller set.
    enough = F.floor(F.col("n") * (SCREEN_SHARE * percent / 100)) - 1
    screened = (shown.join(stored(common, "common_shingles"), "token").groupBy("node", "n").agg(F.count("*").alias("hits"))
                .join(classes, ["node", "n"]).where(F.col("hits") >= F.greatest(F.lit(1), enough) * F.col("copies")))
    same = F.col("id").eqNullSafe(F.col("at.id")) & (F.col("source.text_key") == F.col("at.text_key"))
    texts = stored(source.alias("source").join(screened.select("node", "n", "at"), same)
                   .select("node", "n", "text").dropDuplicates(["node"]), "similar_texts")
    sketches = stored(texts.select("node", "text").mapInArrow(
        _sketches(shingle_words), T.StructType([node_n[0], *(T.StructField(x, long) for x in SKETCH)])), "sketches")

    # Hashed again for each use: the list of all shingles is larger than the texts.
    tokens = texts.select("text").mapInArrow(_tokens(shingle_words, percent, None), token_row)
    counts = tokens.groupBy("token").agg(F.count("*").alias("sets")).where("sets > 1")
    ordered = (tokens.join(stored(counts, "shingle_counts"), "token").groupBy("node", "n")
               .agg(F.array_sort(F.collect_list(F.struct("sets", "token"))).alias("known"))
               .withColumn("alone", F.col("n") - F.size("known"))
               .withColumn("frequent", F.size(F.filter("known", lambda x: x["sets"] > RARE))))
    # Long enough that two linked sets share a rare shingle, or two neighbours among the frequent ones.
    missing = F.col("n") - F.ceil(F.col("n") * percent / 100)
    between = F.ceil(F.col("n") * (100 - percent) * 100 / percent / 100) + missing
    prefix = F.when(missing >= F.col("alone"), missing + between + 2 - F.col("alone")).otherwise(0)
    prefix = F.greatest(F.lit(0), prefix).cast("int")
    ordered = ordered.withColumn("known", F.slice("known", F.lit(1), prefix))
    frequent = F.filter("known", lambda x: x["sets"] > RARE)["token"]
    entry = lambda key, shared: F.struct(key.alias("key"), F.col(shared).cast("long").alias("shared"))
    keys = F.concat(F.transform(F.filter("known", lambda x: x["sets"] <= RARE), lambda x: entry(x["token"], "known_size")),
                    F.zip_with(frequent, F.slice(frequent, F.lit(2), F.greatest(F.size(frequent), F.lit(1))),
                               lambda x, y: entry(F.when(y.isNotNull(), F.xxhash64(x, y)), "frequent")))
    index = stored(ordered.withColumn("known_size", F.col("n") - F.col("alone")).select("node", "n", F.inline(keys))
                   .where(F.col("key").isNotNull() & (100 * F.col("shared") >= percent * F.col("n"))), "shingle_index")

    def linked(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) whose texts are similar."""
        text_a = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
        text_b = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
        return stored(stored(pairs, "candidates").join(text_a, "a").join(text_b, "b").select("a", "b", "text_a", "text_b")
                      .mapInArrow(_alike(shingle_words, percent), "a long, b long"), "similar_pairs")

    typical = (index.groupBy("key").agg(F.count("*").alias("members"), F.min(F.struct(F.col("n") - F.col("shared"), "node", "n", "shared")).alias("b"))
               .where("members > 1").select("key", F.col("b.node").alias("b"), F.col("b.n").alias("n_b"),
                                            F.col("b.shared").alias("shared_b")))
    mine = index.select("key", F.col("node").alias("a"), F.col("n").alias("n_a"), F.col("shared").alias("shared_a"))
    links = linked(mine.join(stored(typical, "typical_sets"), "key").where("a != b").where(_may_link(percent))
                   .select("a", "b").distinct())

    groups = stored(connected_components(links), "first_groups")
    grouped = index.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed_keys = grouped.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    open_rows = stored(grouped.join(mixed_keys.where("low != high").select("key"), "key").join(sketches, "node"), "open_index")

    def side(x: str) -> DataFrame:
        return open_rows.select("key", *[F.col(c).alias(f"{c}_{x}") for c in open_rows.columns if c != "key"])

    # The smaller set of a pair, or the first of two equally large ones, comes first.
    first = side("a").where((100 + percent) * F.col("shared_a") >= 2 * percent * F.col("n_a"))
    rest = (first.join(side("b"), "key").where("component_a != component_b AND (n_a < n_b OR n_a = n_b AND node_a < node_b)")
            .where(_may_link(percent)).where(_close(percent))
            .select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct())
    groups = connected_components(links.unionByName(linked(rest)))

    members = classes.select("node", "n", "least_id").join(groups, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    least = members.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = stored(members.join(least, "component").select("node", "n", "component_id"), "named_sets")
    return sets.join(named, ["node", "n"], "left").select(
        "id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document: four-word shingles, 85 percent alike.

    Training on many copies of a text wastes compute and invites memorising it;
    keeping one document of each component removes them.
    """
    groups = near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"), shingle_words=4, percent=85)
    return groups.withColumnRenamed("id", "doc_id")
