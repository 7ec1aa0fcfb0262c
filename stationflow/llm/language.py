"""Language identification by a small convolutional network over bytes.

Filters of several widths slide over fixed windows of a text, each keeps its
strongest response, and a softmax turns those into language probabilities.
A text's probabilities are the mean over all its windows, by length. The
network learns from a bounded sample of labelled windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationflow.llm.words import chunks

WINDOW_BYTES = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
TRAINING_DOCS = 4096
"""About how many labelled documents the network learns from, two windows of each."""
UNKNOWN = "und"

_FOLD = np.arange(256, dtype=np.uint8)  # A-Z, and the second byte of most accented Latin capitals
_FOLD[65:91] += 32
_FOLD[0x80:0x9F] += 32


def _windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts cut into zero-padded windows, with each window's row and length in bytes."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    sizes = np.diff(offsets)
    counts = -(-sizes // WINDOW_BYTES)
    flat = np.zeros(int(counts.sum()) * WINDOW_BYTES, np.uint8)
    if sizes.any():
        data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
        shift = (np.cumsum(counts) - counts) * WINDOW_BYTES - (offsets[:-1] - offsets[0])
        flat[np.arange(len(data)) + np.repeat(shift, sizes)] = _FOLD[data]
    rows = np.repeat(np.arange(len(sizes)), counts)
    nth = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
    return flat.reshape(-1, WINDOW_BYTES), rows, np.minimum(sizes[rows] - nth * WINDOW_BYTES, WINDOW_BYTES)


class ByteNetwork:
    """Filters as one weight per (offset, byte, filter), max pooling, then a softmax layer."""

    def __init__(self, languages: list[str], seed: int = 0):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.filters = {w: rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS}
        self.dense = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS + 1, len(languages))).astype(np.float32)

    def _responses(self, windows: np.ndarray, width: int) -> np.ndarray:
        filters, n = self.filters[width], WINDOW_BYTES - width + 1
        total = filters[0][windows[:, :n]]
        for j in range(1, width):
            total += filters[j][windows[:, j:n + j]]
        return total

    def _output(self, pooled: np.ndarray) -> np.ndarray:
        scores = np.maximum(pooled, 0) @ self.dense[:-1] + self.dense[-1]
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def fit(self, windows: np.ndarray, labels: np.ndarray, epochs: int = 8, batch: int = 128, seed: int = 0) -> None:
        """Minimise the cross-entropy by Adam; only each filter's strongest place gets a gradient."""
        rng, step = np.random.default_rng(seed), 0
        weights = [*self.filters.values(), self.dense]
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
        every = np.arange(FILTERS)
        for _ in range(epochs):
            order = rng.permutation(len(windows))
            for at in (order[i:i + batch] for i in range(0, len(order), batch)):
                x, step = windows[at], step + 1
                places, pooled = [], []
                for width in WIDTHS:
                    response = self._responses(x, width)
                    places.append(response.argmax(axis=1))
                    pooled.append(np.take_along_axis(response, places[-1][:, None], 1)[:, 0])
                pooled = np.concatenate(pooled, axis=1)
                error = self._output(pooled)
                error[np.arange(len(at)), labels[at]] -= 1
                error /= len(at)
                hidden = np.maximum(pooled, 0)
                slopes = [np.zeros_like(w) for w in weights]
                slopes[-1][:-1], slopes[-1][-1] = hidden.T @ error, error.sum(axis=0)
                back = (error @ self.dense[:-1].T) * (pooled > 0)
                for k, width in enumerate(WIDTHS):
                    for j in range(width):
                        np.add.at(slopes[k][j], (np.take_along_axis(x, places[k] + j, 1), every),
                                  back[:, k * FILTERS:(k + 1) * FILTERS])
                for w, g, (m, v) in zip(weights, slopes, moments):
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    w -= 0.02 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-7)

    def pair_tables(self) -> dict[int, list[np.ndarray]]:
        """Per width, filter weights of two neighbouring bytes summed, to halve the lookups."""
        return {w: [(f[j][:, None] + f[j + 1][None]).reshape(-1, FILTERS) if j + 1 < w else f[j]
                    for j in range(0, w, 2)] for w, f in self.filters.items()}

    def probabilities(self, windows: np.ndarray, tables: dict[int, list[np.ndarray]]) -> np.ndarray:
        """Language probabilities of each window."""
        out = np.zeros((len(windows), len(self.languages)), np.float32)
        for i in range(0, len(windows), 256):
            x = windows[i:i + 256]
            pairs = x[:, :-1].astype(np.intp) * 256 + x[:, 1:]
            pooled = []
            for width in WIDTHS:
                n, total = WINDOW_BYTES - width + 1, None
                for j, table in zip(range(0, width, 2), tables[width]):
                    part = table.take((pairs if j + 1 < width else x)[:, j:n + j], axis=0)
                    total = part if total is None else np.add(total, part, out=total)
                pooled.append(total.max(axis=1))
            out[i:i + 256] = self._output(np.concatenate(pooled, axis=1))
        return out


def _sampled_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Two windows of each text, from places that only its own ``draw`` decides."""
    for batch in chunks(batches):
        windows, rows, sizes = _windows(batch.column("text"))
        counts = np.bincount(rows, minlength=batch.num_rows)
        has = np.flatnonzero(counts)
        first = (np.cumsum(counts) - counts)[has]
        draws = np.asarray(batch.column("draw")).view(np.uint64)[has]
        shares = ((draws >> np.uint64(shift) & np.uint64(0xFFFFFFFF)) / 2 ** 32 for shift in (0, 32))
        at = np.unique(np.concatenate([first + (share * counts[has]).astype(int) for share in shares]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("lang").take(pa.array(rows[at])), pa.array([w.tobytes() for w in windows[at]], pa.binary())],
            names=["lang", "window"])


def train(docs: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text",
          lang_col: str = "lang", training_docs: int = TRAINING_DOCS) -> ByteNetwork | None:
    """A network that tells apart the languages named in ``lang_col``; None without labelled text.

    Learns from about ``training_docs`` of the rows for which ``learn_from``
    holds and language and text are present, chosen by a hash of their id.
    """
    labelled = docs.where(learn_from & F.col(lang_col).isNotNull() & (F.length(text_col) > 0))
    share = min(1.0, training_docs / max(1, labelled.count()))
    chosen = labelled.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < int(1_000_000 * share))
    rows = (chosen.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text"),
                           F.xxhash64(F.lit("window"), id_col, text_col).alias("draw"))
            .mapInArrow(_sampled_windows, "lang string, window binary").collect())
    if not rows:
        return None
    rows.sort()
    languages = sorted({r["lang"] for r in rows})
    network = ByteNetwork(languages)
    network.fit(np.frombuffer(b"".join(r["window"] for r in rows), np.uint8).reshape(-1, WINDOW_BYTES),
                np.array([languages.index(r["lang"]) for r in rows]))
    return network


def identify(docs: DataFrame, network: ByteNetwork | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score`` (0 to 1), judged on whole texts alone.

    A null text or one without any letter is ``und`` with score 0, and so is
    every text when there is no network. Columns of those names are replaced.
    """
    docs = docs.drop("lang_pred", "lang_score")
    schema = T.StructType([*docs.schema.fields, T.StructField("lang_pred", T.StringType()),
                           T.StructField("lang_score", T.DoubleType())])
    names = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns)]
    text = F.col(f"`{text_col}`").cast("string")
    rows = docs.select(*names, text.alias("text"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = network.pair_tables() if network else None
        for batch in chunks(batches):
            known = np.asarray(batch.column("has_letter").to_numpy(zero_copy_only=False), bool)
            if network:
                windows, rows_of, sizes = _windows(batch.column("text"))
                found = np.zeros((batch.num_rows, len(network.languages)))
                np.add.at(found, rows_of, network.probabilities(windows, tables) * sizes[:, None])
                found /= np.maximum(found.sum(axis=1, keepdims=True), 1e-9)
                best, languages = found.argmax(axis=1), network.languages
            else:
                known[:], found, best, languages = False, np.zeros((batch.num_rows, 1)), np.zeros(batch.num_rows, int), [UNKNOWN]
            names_of = [languages[b] if k else UNKNOWN for b, k in zip(best, known)]
            scores = np.where(known, found[np.arange(len(best)), best], 0.0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-2], pa.array(names_of, pa.string()), pa.array(np.clip(scores, 0, 1))], names=schema.names)

    return rows.mapInArrow(run, schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, with a quarter of them never learned from.

    Held-out documents (``held_out``) show how far the prediction can be trusted.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    network = train(docs, ~F.coalesce(held_out, F.lit(False)))
    return identify(docs.select("doc_id", "text"), network).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
