"""Texts as flat files of token ids that a trainer maps into memory.

A folder holds, for every part, the ids of its documents one after another
(``.ids``, little-endian unsigned integers of 16 bits if the vocabulary allows,
else 32), where each document begins (``.offsets``, unsigned 64-bit integers,
with one more for the end of the last document) and the documents' keys
(``.keys``, Arrow). ``index.json`` lists the parts in order with their bases:
a document begins in the whole collection at its part's base plus its offset.

Tasks write parts on their own. Bases are prefix sums over the parts' lengths,
taken when all tasks are done; parts of lost or repeated tasks are not listed.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage

from stationflow.llm.words import chunks
from stationflow.session import scratch_path

FORMAT = "token_files"
KEPT_WORDS = 500_000
"""Words whose ids a task keeps between batches; beyond it starts afresh."""
WORDS_AT_ONCE = 256
LETTER_THEN_MARK = r"(\pL)([!-&(-/:-@\[-`{-~])"
"""Where a word may be cut; not before an apostrophe, which may begin an ending of its own."""


def _opened(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI; files of a mounted one are mapped into memory."""
    if folder.startswith("file:"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    return (fs.LocalFileSystem(use_mmap=True), folder) if folder.startswith("/") else fs.FileSystem.from_uri(folder)


class _Written(WriterCommitMessage):
    def __init__(self, at: int, name: str, documents: int, tokens: int):
        self.at, self.name, self.documents, self.tokens = at, name, documents, tokens


class _Writer(DataSourceArrowWriter):
    def __init__(self, folder: str, width: int):
        self.folder, self.width = folder, width

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Written:
        """One part: rows are (key, ids as bytes of the files' width)."""
        at = TaskContext.get().partitionId()
        store, folder = _opened(self.folder)
        name, documents, end, keys = f"part-{at:06d}-{uuid.uuid4().hex}", 0, 0, None
        with (store.open_output_stream(f"{folder}/{name}.ids") as ids, store.open_output_stream(f"{folder}/{name}.offsets") as offsets,
              store.open_output_stream(f"{folder}/{name}.keys") as key_file):
            offsets.write(np.zeros(1, "<u8").tobytes())
            for batch in iterator:
                keys = keys or pa.ipc.new_file(key_file, pa.schema([batch.schema.field(0)]))
                keys.write_batch(batch.select([0]))
                sizes = np.asarray(pa.compute.binary_length(batch.column(1))).astype(np.int64) // self.width
                offsets.write((end + np.cumsum(sizes)).astype("<u8").tobytes())
                for row in batch.column(1):
                    ids.write(row.as_buffer())
                documents, end = documents + batch.num_rows, end + int(sizes.sum())
            if keys:
                keys.close()
        return _Written(at, name, documents, end)

    def commit(self, messages: list[_Written | None]) -> None:
        """List the parts; one small entry for each task."""
        parts = sorted((m for m in messages if m and m.documents), key=lambda m: m.at)
        bases = accumulate((m.tokens for m in parts), initial=0)
        store, folder = _opened(self.folder)
        with store.open_output_stream(f"{folder}/index.json") as out:
            out.write(json.dumps({"width": self.width, "parts": [
                {"name": m.name, "base": base, "documents": m.documents, "tokens": m.tokens}
                for m, base in zip(parts, bases)]}).encode())


class _Reader(DataSourceReader):
    def __init__(self, folder: str, names: list[str]):
        self.folder, self.names = folder, names

    def partitions(self) -> list[InputPartition]:
        store, folder = _opened(self.folder)
        with store.open_input_file(f"{folder}/index.json") as file:
            index = json.loads(file.read())
        return [InputPartition((index["width"], part)) for part in index["parts"]] or [InputPartition(None)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        if partition.value is None:
            return
        width, part = partition.value
        store, folder = _opened(self.folder)
        name = f"{folder}/{part['name']}"
        with (store.open_input_file(f"{name}.ids") as ids, store.open_input_file(f"{name}.offsets") as offsets,
              store.open_input_file(f"{name}.keys") as key_file):
            keys = pa.ipc.open_file(key_file)
            for i in range(keys.num_record_batches):
                batch = keys.get_batch(i)
                bounds = np.frombuffer(offsets.read_buffer(8 * (batch.num_rows + 1)), "<u8").astype(np.int64)
                offsets.seek(offsets.tell() - 8)  # the end of this batch begins the next one
                for low in range(0, batch.num_rows, 1000):
                    cut = bounds[low:low + 1001]
                    values = np.frombuffer(ids.read_buffer(int(cut[-1] - cut[0]) * width), f"<u{width}").astype("<u4")
                    tokens = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(cut) - 1, [
                        None, pa.py_buffer((4 * (cut - cut[0])).tobytes()), pa.py_buffer(values.tobytes())])
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).slice(low, len(cut) - 1), pa.array(part["base"] + cut[:-1], pa.int64()),
                        pa.array(np.diff(cut), pa.int64()), tokens.cast(pa.binary())], names=self.names)


class WordEncoder:
    """Ids of texts, as bytes, for tokenizers that lower-case, drop spaces and part letters from punctuation.

    Each distinct word is encoded once. Words of letters only are encoded many
    at a time, as the tokenizer numbers them itself.
    """

    def __init__(self, tokenizer, kind: np.dtype):
        self.tokenizer, self.kind, self.known = tokenizer, kind, {}
        self.special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]

    def _alone(self, texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, self.kind).tobytes() for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: set[str]) -> None:
        plain = [word for word in words if word.isalpha()]
        groups = [plain[i:i + WORDS_AT_ONCE] for i in range(0, len(plain), WORDS_AT_ONCE)]
        rest = [word for word in words if not word.isalpha()]
        for group, found in zip(groups, self.tokenizer.encode_batch([" ".join(g) for g in groups], add_special_tokens=False)):
            ids = np.array(found.ids, self.kind).tobytes()
            cuts = [0, *((np.flatnonzero(np.diff(found.word_ids)) + 1) * self.kind.itemsize).tolist(), len(ids)]
            if len(cuts) == len(group) + 1:
                self.known.update(zip(group, map(ids.__getitem__, map(slice, cuts[:-1], cuts[1:]))))
            else:  # letters that the tokenizer does not know as such
                rest += group
        self.known.update(zip(rest, self._alone(rest)))

    def encode(self, column: pa.Array) -> list[bytes]:
        """Ids of every text of a string array without nulls."""
        apart = pa.compute.replace_substring_regex(pa.compute.ascii_lower(column), LETTER_THEN_MARK, r"\1 \2")
        texts = [text.replace("\n", " ").split(" ") for text in apart.to_pylist()]
        if len(self.known) > KEPT_WORDS:
            self.known = {}
        self._learn(set().union(*texts).difference(self.known))
        ids = [b"".join(map(self.known.__getitem__, words)) for words in texts]
        for i, text in enumerate(column.to_pylist()):
            if any(token in text for token in self.special):
                ids[i], = self._alone([text])
        return ids


class TokenFiles(DataSource):
    """Spark reads and writes the folder given as ``path`` with ``format("token_files")``."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        raise ValueError("read_token_files knows the key's type")

    def reader(self, schema: T.StructType) -> _Reader:
        return _Reader(self.options["path"], schema.names)

    def writer(self, schema: T.StructType, overwrite: bool) -> _Writer:
        if not overwrite:
            raise ValueError("token files are written whole; use mode('overwrite')")
        return _Writer(self.options["path"], int(self.options["width"]))


def default_tokenizer() -> str:
    """``word_bpe_49k.json`` in the folder that the environment variable TOKENIZER_DIR names."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError("name a tokenizer file, or set TOKENIZER_DIR to the folder that holds word_bpe_49k.json")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str | None = None, id_col: str = "doc_id",
                      text_col: str = "text", end_id: int = 1, words_apart: bool = False) -> None:
    """Encode every text, append ``end_id`` and write the ids in ascending order of ``id_col``, null ids first.

    Null and empty texts hold only ``end_id``. Rows with the same id follow one
    another; other columns are not written. ``words_apart`` is faster, for
    tokenizers that WordEncoder suits. ``folder`` must be open to every
    executor: a mounted path, or a URI that Arrow reads.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file or default_tokenizer())
    width = 2 if max(end_id, *tokenizer.get_vocab().values()) < 1 << 16 else 4
    kind, end = np.dtype(f"<u{width}"), np.array([end_id], f"<u{width}").tobytes()
    schema = T.StructType([T.StructField("key", docs.schema[id_col].dataType), T.StructField("ids", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        words = WordEncoder(tokenizer, kind)
        for batch in chunks(batches, chunk_bytes=1 << 22):
            texts = batch.column("text").fill_null("")
            if words_apart:
                ids = words.encode(texts)
            else:
                ids = [np.array(x.ids, kind).tobytes() for x in tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array([x + end for x in ids], pa.binary())], names=["key", "ids"])

    # A repeated id may hold many rows: they part by text, and copies by their place in the input.
    order = ["key", "text_key", "place"]
    rows = docs.select(F.col(f"`{id_col}`").alias("key"), F.col(f"`{text_col}`").cast("string").alias("text"))
    rows = rows.withColumn("text_key", F.xxhash64("text")).withColumn("place", F.monotonically_increasing_id())
    store, path = _opened(folder)
    store.create_dir(path)
    docs.sparkSession.dataSource.register(TokenFiles)
    (rows.repartitionByRange(*order).sortWithinPartitions(*order).select("key", "text").mapInArrow(run, schema)
     .write.format(FORMAT).mode("overwrite").option("width", width).save(folder))


def read_token_files(spark: SparkSession, folder: str, id_type: T.DataType | str = "long", id_col: str = "doc_id") -> DataFrame:
    """(``id_col``, start, n_tokens, ids) of every document in the order written.

    ``start`` is the number of ids before the document; ``ids`` are its own as
    little-endian unsigned 32-bit integers, whatever the files' width.
    """
    spark.dataSource.register(TokenFiles)
    kind = id_type if isinstance(id_type, str) else id_type.simpleString()
    return spark.read.format(FORMAT).schema(f"`{id_col}` {kind}, start long, n_tokens long, ids binary").load(folder)


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's tokens for training, and list from the files where each begins, its length and checksum."""
    docs, folder = spark.read.parquet(f"{tables_dir}/documents.parquet"), scratch_path(spark, "token_files")
    write_token_files(docs, folder, words_apart=True)
    return read_token_files(spark, folder, docs.schema["doc_id"].dataType).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
