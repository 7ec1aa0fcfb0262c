"""How far the sources of each language differ in their words, in exact integers.

Terms are found by pointers: every term start of a batch of texts points into
the Arrow buffer, and the pointers are put in order by a multikey sort, eight
bytes at a time, that only goes on where terms are still equal. Equal runs then
give a term's occurrences and documents in each group of a language and source.
Spark adds these up, keeps the terms of enough documents and compares groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationflow.llm.words import chunks
from stationflow.session import stored

LEAST_DOCUMENTS = 3
SCALE = 1_000_000_000
LISTED_TERMS = 200

_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def term_pointers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes with A-Z lower-cased, and each term's start, end and text number."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    letter = _LETTERS[data]
    begins, stops = letter.copy(), letter.copy()
    begins[1:] &= ~letter[:-1]
    stops[:-1] &= ~letter[1:]
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    begins[inner], stops[inner - 1] = letter[inner], letter[inner - 1]
    starts = np.flatnonzero(begins)
    return _LOWER[data], starts, np.flatnonzero(stops) + 1, np.searchsorted(bounds, starts, side="right") - 1


def sorted_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pointers ordered by group and then term, and where each run of equal terms of one group begins.

    All slices still open are sorted by their next eight bytes in one call. A
    slice closes when it holds a single pointer or its terms end. Equal terms
    keep the order of the texts.
    """
    ahead = np.lib.stride_tricks.sliding_window_view(np.append(data, np.zeros(8, np.uint8)), 8)
    order = np.argsort(group, kind="stable")
    first = np.diff(group[order], prepend=-1) != 0
    still, depth = np.arange(len(order)), 0
    while len(still):
        at = order[still]
        left = np.clip(ends[at] - starts[at] - depth, 0, 8)
        bits = (8 * (8 - left)).astype(np.uint64)
        key = ahead[np.minimum(starts[at] + depth, len(data))].view(">u8").ravel().astype(np.uint64)
        key = np.where(left > 0, key >> (bits & np.uint64(63)) << (bits & np.uint64(63)), np.uint64(0))
        slices = np.cumsum(first[still])
        by = np.lexsort((key, slices))
        order[still], key, left = at[by], key[by], left[by]
        first[still[1:]] |= key[1:] != key[:-1]
        begins = first[still]
        alone = begins & np.append(begins[1:], True)
        still, depth = still[(left == 8) & ~alone], depth + 8
    return order, np.flatnonzero(first)


def _strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The byte ranges as strings."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    values = data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)]
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(values))


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, documents, n) of ``docs`` (text, lang, source), none of them null."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, chunk_bytes=1 << 23):
            lang, source = (batch.column(name).dictionary_encode() for name in ("lang", "source"))
            group = np.asarray(lang.indices).astype(np.int64) * len(source.dictionary) + np.asarray(source.indices)
            data, starts, ends, text = term_pointers(batch.column("text"))
            if not len(starts):
                continue
            order, runs = sorted_runs(data, starts, ends, group[text])
            other = np.diff(text[order], prepend=-1) != 0
            other[runs] = True
            one = order[runs]
            yield pa.RecordBatch.from_arrays(
                [lang.dictionary.take(lang.indices.take(pa.array(text[one]))), source.dictionary.take(source.indices.take(pa.array(text[one]))),
                 _strings(data, starts[one], ends[one]), pa.array(np.add.reduceat(other.astype(np.int64), runs)),
                 pa.array(np.diff(runs, append=len(order)))], names=["lang", "source", "term", "documents", "n"])

    found = docs.select("text", "lang", "source").mapInArrow(run, "lang string, source string, term string, documents long, n long")
    return found.groupBy("lang", "source", "term").agg(F.sum("documents").alias("documents"), F.sum("n").alias("n"))


def _shares(counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """1 + floor(SCALE * (count + 1) / size) by long division, so that no step leaves 64 bits."""
    whole, rest = np.divmod(counts + 1, sizes)
    for _ in range(3):  # SCALE is 1000 ** 3
        digit, rest = np.divmod(rest * 1000, sizes)
        whole = whole * 1000 + digit
    return whole + 1


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, listed: int = LISTED_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank): how each source's words differ from the others of its language.

    Terms are runs of letters and non-ASCII characters, with A-Z lower-cased;
    a language keeps those in at least ``least_documents`` of its documents. A
    term's share in a group is smoothed and scaled to a billionth. Part ``pair``
    compares a source with every other one of the language (``item``) by the sum
    of (p - q)^2 / q, rounded down for each term; part ``term`` lists the
    ``listed`` terms most typical of a source against its whole language. Null
    text, lang and source count as empty; repeated rows are documents of their
    own; other columns are ignored. The groups of languages and sources are held
    in memory, as the result has a row for every pair of them.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    kept = stored(
        term_counts(docs).groupBy("lang", "term")
        .agg(F.sum("documents").alias("documents"), F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("counts"))
        .where(F.col("documents") >= least_documents), "kept_terms")
    each = kept.select("lang", "term", F.col("n").alias("lang_n"), F.inline("counts"))
    langs = kept.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count("*").alias("terms"))
    groups = stored(
        docs.groupBy("lang", "source").agg(F.lit(0).alias("none")).drop("none")
        .join(each.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left").join(langs, "lang", "left")
        .fillna(0), "source_groups")

    sources: dict[str, dict[str, int]] = {}
    for row in groups.where("terms > 0").orderBy("lang", "source").collect():
        sources.setdefault(row["lang"], {})[row["source"]] = row["total"] + row["terms"]

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("counts")
            rows = np.repeat(np.arange(len(lists)), np.asarray(pa.compute.list_value_length(lists)))
            names, n = lists.flatten().field("source").to_pylist(), np.asarray(lists.flatten().field("n"))
            langs = np.asarray(batch.column("lang").to_pylist(), dtype=object)
            for lang in set(langs):
                place = {name: i for i, name in enumerate(sources[lang])}
                own = np.flatnonzero(langs[rows] == lang)
                counts = np.zeros((len(lists), len(place)), np.int64)
                counts[rows[own], [place[names[i]] for i in own]] = n[own]
                counts = counts[langs == lang]
                p = _shares(counts, np.array(list(sources[lang].values()), np.int64))
                for name, i in place.items():
                    gap = p[:, i:i + 1] - p
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(place)), pa.array([name] * len(place)), pa.array(list(place)),
                         pa.array((gap * gap // p).sum(axis=0))], names=["lang", "source", "item", "value"])

    sums = (kept.select("lang", "counts").mapInArrow(compared, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    pairs = pairs.join(sums, ["lang", "source", "item"], "left").fillna(0, ["value"])

    share = f"1 + ({SCALE} * CAST({{n}} + 1 AS DECIMAL(20, 0))) DIV CAST({{total}} + terms AS DECIMAL(20, 0))"
    terms = (each.join(groups, ["lang", "source"])
             .withColumn("p", F.expr(share.format(n="n", total="total"))).withColumn("q", F.expr(share.format(n="lang_n", total="lang_total")))
             .where("p > q").select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) DIV q").alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = (part.withColumn("rank", F.row_number().over(order)) for part in (pairs, terms))
    pairs, terms = next(ranked), next(ranked).where(F.col("rank") <= listed)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(columns).union(terms.withColumn("part", F.lit("term")).select(columns))


SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents),
words AS (SELECT doc, lang, source, unnest(regexp_extract_all(text, '[a-z\x{80}-\x{10FFFF}]+')) AS term FROM docs),
kept AS (SELECT lang, term, count(*) AS lang_n FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 3),
langs AS (SELECT lang, sum(lang_n) + count(*) AS lang_size FROM kept GROUP BY ALL),
counts AS (SELECT lang, source, term, count(*) AS n FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL),
grid AS (
    SELECT lang, source, term, coalesce(n, 0) AS n, lang_n
    FROM (SELECT DISTINCT lang, source FROM docs) JOIN kept USING (lang) LEFT JOIN counts USING (lang, source, term)),
shares AS (
    SELECT lang, source, term, n, 1 + 1000000000::HUGEINT * (n + 1) // (sum(n + 1) OVER (PARTITION BY lang, source))::HUGEINT AS p,
           1 + 1000000000::HUGEINT * (lang_n + 1) // lang_size::HUGEINT AS q
    FROM grid JOIN langs USING (lang)),
pairs AS (
    SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
    FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL),
every_pair AS (
    SELECT a.lang, a.source, b.source AS item, coalesce(value, 0) AS value
    FROM (SELECT DISTINCT lang, source FROM docs) a
    JOIN (SELECT DISTINCT lang, source FROM docs) b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN pairs p ON p.lang = a.lang AND p.source = a.source AND p.item = b.source),
parts AS (
    SELECT lang, source, 'pair' AS part, item, value FROM every_pair
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 200
"""


def document_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which sources of each language write alike, and the words that mark each source: an audit before mixing them."""
    return source_divergence(spark.read.parquet(f"{tables_dir}/documents.parquet"))
