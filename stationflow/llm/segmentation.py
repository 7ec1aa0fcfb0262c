"""Encode texts into the n best piece sequences, and decode them.

Each pre-token is a lattice of pieces. A forward pass gives the best score of
every prefix; these are exact heuristics for an A* search that runs backward
from the end and so finds segmentations from best to worst. The n best of a
text combine those of its pre-tokens.
"""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationflow.llm.pieces import BYTE_COST, SPACE, Forward, Pieces, load_pieces, pretokens, shared_start
from stationflow.llm.words import chunks

BEST = 3
KEPT_TOKENS = 200_000
"""Segmentations a task keeps between batches; beyond it starts afresh."""

DECODED_ROWS = 500


def _ending_at(word: str, end: int, pieces: Pieces) -> Iterator[tuple[int, float, int]]:
    """(start, score, id) of the lattice's pieces that end at ``end``; id -1 for bytes."""
    for start in range(end - 1, -1, -1):
        found = pieces.endings.get(word[start:end], 0)
        if found:
            yield start, *found
        elif found == 0:
            break
    if word[end - 1] not in pieces.scores:
        yield end - 1, BYTE_COST * len(pieces.fallback(word[end - 1])), -1


def segmentations(token: str, pieces: Pieces, n: int) -> list[tuple[float, list[int]]]:
    """(score, piece ids) of the ``n`` best segmentations of ``▁`` and a pre-token, best first.

    Only the ``n`` best ways from a place to the end can be part of them, so no
    place is expanded more often and the agenda grows with the length alone.
    """
    word = SPACE + token
    ahead = Forward(pieces)
    ahead.read(word)
    best = ahead.best
    agenda, found, order = [(-best[len(word)], 0, len(word), 0.0, None)], [], 0
    visits, behinds = [0] * (len(word) + 1), [[] for _ in range(len(word) + 1)]
    while agenda and len(found) < n:
        total, _, at, behind, rest = heapq.heappop(agenda)
        if not at:
            ids = []
            while rest:
                piece, start, rest = rest
                ids += [pieces.byte_ids[b] for b in pieces.fallback(word[start])] if piece < 0 else [piece]
            found.append((-total, ids))
            continue
        if visits[at] == n:
            continue
        visits[at] += 1
        for start, score, piece in _ending_at(word, at, pieces):
            highest = behinds[start]
            if len(highest) < n:
                heapq.heappush(highest, score + behind)
            elif score + behind > highest[0]:
                heapq.heapreplace(highest, score + behind)
            else:
                continue
            order += 1
            heapq.heappush(agenda, (-(best[start] + score + behind), order, start, score + behind, (piece, start, rest)))
    return found


def best_of_text(choices: list[list[tuple[float, object]]], gaps: np.ndarray, n: int) -> list[tuple[float, dict[int, int]]]:
    """The ``n`` best combinations: score below the best one, and {position: choice} where they differ from it.

    Only the positions with the n - 1 smallest gaps between best and second
    choice can differ.
    """
    near = np.argpartition(gaps, n - 2)[:n - 1] if len(gaps) > n - 1 > 0 else np.arange(len(gaps) if n > 1 else 0)
    found: list[tuple[float, dict[int, int]]] = [(0.0, {})]
    for at in sorted(near.tolist()):
        options = choices[at]
        found = heapq.nsmallest(n, ((gap + options[0][0] - option[0], changed | ({at: i} if i else {}))
                                    for gap, changed in found for i, option in enumerate(options)), key=lambda x: x[0])
    return found


_CHANGE = T.StructType([T.StructField("position", T.IntegerType()), T.StructField("ids", T.ArrayType(T.IntegerType()))])
_OTHER = T.StructType([T.StructField("score", T.DoubleType()), T.StructField("changes", T.ArrayType(_CHANGE))])


def encode(docs: DataFrame, pieces: Pieces, text_col: str = "text", n: int = BEST) -> DataFrame:
    """``docs`` with ``ids`` (the best piece sequence), its ``score``, and ``others``.

    ``others`` holds the next best sequences, up to ``n`` in all: their scores
    and, where they differ, the pre-token's position and its pieces there. Null
    texts have null ids, empty ones none. Columns of those names are replaced.
    """
    docs = docs.drop("ids", "score", "others")
    schema = T.StructType([*docs.schema.fields, T.StructField("ids", T.ArrayType(T.IntegerType())),
                           T.StructField("score", T.DoubleType()), T.StructField("others", T.ArrayType(_OTHER))])
    other = pa.list_(pa.struct([("score", pa.float64()), ("changes", pa.list_(pa.struct(
        [("position", pa.int32()), ("ids", pa.list_(pa.int32()))])))]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places: dict[str, int] = {}
        search = lru_cache(20_000)(lambda token: segmentations(token, pieces, n))
        known = tuple(map(array, "iqdd"))  # pieces one after another, where each pre-token's end, scores and gaps
        for batch in chunks(batches, chunk_bytes=1 << 21):
            texts = [pretokens(t) if t else [] for t in batch.column("text").to_pylist()]
            if len(places) > KEPT_TOKENS:
                places, known = {}, tuple(map(array, "iqdd"))
            pieces_of, ends, scores, gaps = known
            ahead, last = Forward(pieces), ""
            for token in sorted(set().union(*texts).difference(places)):
                word = SPACE + token
                ahead.read(word, shared_start(word, last))
                last, places[token] = word, len(ends)
                pieces_of.extend(ahead.ids(word))
                ends.append(len(pieces_of))
                scores.append(ahead.best[len(word)])
                gaps.append(ahead.best[len(word)] - ahead.second[len(word)])
            # All texts of the batch at once: the place of each pre-token, then its pieces, scores and gaps.
            sizes = np.fromiter(map(len, texts), np.int64, len(texts))
            at = np.fromiter(map(places.__getitem__, chain.from_iterable(texts)), np.int64, sizes.sum())
            bounds = np.append(0, np.array(ends))
            spans = np.diff(bounds)[at]
            pieces_before = np.concatenate([[0], np.cumsum(spans)])
            ids = np.array(pieces_of)[np.arange(pieces_before[-1]) + np.repeat(bounds[at] - pieces_before[:-1], spans)]
            texts_before = np.concatenate([[0], np.cumsum(sizes)])
            totals = np.bincount(np.repeat(np.arange(len(texts)), sizes), np.array(scores)[at], len(texts))
            others, all_gaps = [], np.array(gaps)[at]
            for words, low, high, total in zip(texts, texts_before[:-1], texts_before[1:], totals.tolist()):
                gap = all_gaps[low:high]
                near = np.argpartition(gap, n - 2)[:n - 1] if len(gap) > n - 1 > 0 else np.arange(len(gap) if n > 1 else 0)
                few = [search(words[i]) for i in near]
                best = best_of_text(few, gap[near], n)[1:] if len(few) else []
                others.append([{"score": total - below, "changes": [
                    {"position": int(near[i]), "ids": few[i][choice][1]} for i, choice in changed.items()]}
                    for below, changed in best])
            offsets, values = pieces_before[texts_before].astype(np.int32), pa.array(ids)
            null = np.asarray(batch.column("text").is_null())
            ids = pa.ListArray.from_arrays(pa.array(offsets, mask=np.append(null, False)), values)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], ids, pa.array(totals, pa.float64()), pa.array(others, other)],
                                             names=schema.names)

    names = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns)]
    return docs.select(*names, F.col(f"`{text_col}`").cast("string").alias("text")).mapInArrow(run, schema)


def decode(encoded: DataFrame, pieces: Pieces, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with ``decoded``, the text its pieces spell. A column of that name is replaced."""
    encoded = encoded.drop("decoded")
    schema = T.StructType([*encoded.schema.fields, T.StructField("decoded", T.StringType())])
    spelled = pieces.spelled

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, whole.num_rows, DECODED_ROWS):
                batch, texts = whole.slice(low, DECODED_ROWS), []
                for ids in batch.column(batch.schema.names.index(ids_col)):
                    texts.append(None if not ids.is_valid else b"".join(map(
                        spelled.__getitem__, np.asarray(ids.values).tolist()))[1:].decode())
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=schema.names)

    return encoded.mapInArrow(run, schema)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as piece ids with its runner-up segmentations, decoded again as a check.

    Sampling among the best segmentations makes a model robust to how words are split.
    """
    pieces = load_pieces()
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = decode(encode(docs, pieces), pieces)
    return found.select("doc_id", "ids", F.size("ids").alias("n_pieces"), "score", "others",
                        F.col("decoded").eqNullSafe(F.col("text")).alias("round_trip"))
