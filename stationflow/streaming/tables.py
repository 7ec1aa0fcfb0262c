"""Result tables maintained by streaming queries.

``UpsertTable`` is a log-structured keyed table on plain files: every
micro-batch writes its changed rows (and deletions) to its own
``log/_batch=<id>`` folder, replacing that folder if the batch is replayed
after a failure, so a micro-batch is applied exactly once. The current table
is the last row per key by batch id, without deleted keys. Every few batches
the current table is written as a snapshot; reads start from the latest
snapshot and add the batches after it. Nothing is ever deleted.

``append_new_rows`` appends rows to a Parquet table unless a row with the same
key is already there, reading back only the key range the new rows cover.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

_BATCH = "_batch"
_DELETED = "_deleted"
_BUCKET = "_bucket"
_KNOWN = "_known"
_STRETCH = "_stretch"
STRETCH = 1 << 14
"""Offsets that one task takes together when rows are appended."""
WRITERS = 4
"""Tasks that may share a bucket of one batch, so that a busy key does not fill one task."""


def read_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
    except AnalysisException:
        return None


@dataclass
class UpsertTable:
    spark: SparkSession
    path: str
    keys: Sequence[str]
    compact_every: int = 50
    bucket_by: str | None = None
    buckets: int = 32

    @property
    def _log(self) -> str:
        return f"{self.path}/log"

    @property
    def _snapshots(self) -> str:
        return f"{self.path}/snapshots"

    @property
    def _columns(self) -> str:
        return f"{self.path}/columns"

    def _write(self, rows: DataFrame, path: str) -> None:
        if self.bucket_by is None:
            rows.write.mode("overwrite").parquet(path)
        else:
            rows.limit(0).write.mode("ignore").parquet(self._columns)  # a batch without rows leaves no files
            rows = rows.withColumn(_BUCKET, self._bucket())
            shared = rows.repartition(F.col(_BUCKET), F.pmod(F.xxhash64(*self.keys), F.lit(WRITERS)))
            shared.write.mode("overwrite").partitionBy(_BUCKET).parquet(path)

    def _bucket(self):
        return F.pmod(F.hash(self.bucket_by), F.lit(self.buckets))

    def apply(self, changes: DataFrame, batch_id: int, deletes: DataFrame | None = None) -> None:
        """Record this batch's upserted rows and deleted keys (idempotent per batch id).

        ``deletes`` also needs the column that rows are bucketed by.

        Every ``compact_every`` batches the current table is also written as a
        snapshot, so later reads combine one snapshot with the few batches
        after it instead of the whole log.
        """
        rows = changes.withColumn(_DELETED, F.lit(False))
        if deletes is not None:
            known = list(dict.fromkeys([*self.keys, *([self.bucket_by] if self.bucket_by else [])]))
            gone = deletes.select(*known)
            for name, dtype in ((f.name, f.dataType) for f in changes.schema.fields if f.name not in known):
                gone = gone.withColumn(name, F.lit(None).cast(dtype))
            rows = rows.unionByName(gone.withColumn(_DELETED, F.lit(True)))
        self._write(rows, f"{self._log}/{_BATCH}={batch_id}")
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            self._snapshot(batch_id)

    def _batches(self, folder: str, after: int = -1, before: int | None = None) -> list[int]:
        """Ids of the completely written batches in a folder between two ids; others are not looked into."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        fs = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return []
        ids = (int(s.getPath().getName().split("=")[1]) for s in fs.listStatus(path) if s.isDirectory())
        wanted = sorted(i for i in ids if i > after and (before is None or i < before))
        files = lambda i: [(s.isDirectory(), s.getPath().getName()) for s in fs.listStatus(
            self.spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{_BATCH}={i}"))]
        return [i for i in wanted if (False, "_SUCCESS") in (found := files(i)) and (self.bucket_by is None or any(d for d, _ in found))]

    def _snapshot(self, batch_id: int) -> None:
        current = self.current()
        if current is not None:
            self._write(current.withColumn(_DELETED, F.lit(False)), f"{self._snapshots}/{_BATCH}={batch_id}")

    def rows_of(self, touched: DataFrame, before: int | None = None) -> DataFrame | None:
        """The current rows whose ``bucket_by`` value occurs in ``touched``, read from their buckets alone."""
        numbers = [row[0] for row in touched.select(self._bucket()).distinct().collect()]  # at most ``buckets``
        found = self.current(before, numbers)
        return None if found is None else found.join(touched.select(self.bucket_by).distinct(), self.bucket_by, "left_semi")

    def current(self, before: int | None = None, buckets: Sequence[int] | None = None) -> DataFrame | None:
        """The table now: last row per key by batch, deleted keys left out.

        With ``before``, as it was before that batch. A batch that also writes
        this table must read it so: when it runs again after a failure, its
        own first attempt then does not count. Only the last snapshot and the
        batches after it are read, and with ``buckets`` only their files.
        """
        since = max(self._batches(self._snapshots, before=before), default=None)
        batches = self._batches(self._log, -1 if since is None else since, before)
        log = None
        if batches:
            log = self.spark.read.option("basePath", self._log).parquet(*(f"{self._log}/{_BATCH}={b}" for b in batches))
        if since is not None:
            snap = self.spark.read.parquet(f"{self._snapshots}/{_BATCH}={since}").withColumn(_BATCH, F.lit(since))
            log = snap if log is None else snap.unionByName(log, allowMissingColumns=True)
        if log is None:
            empty = None if self.bucket_by is None else read_if_exists(self.spark, self._columns)
            return None if empty is None else empty.drop(_DELETED)
        if self.bucket_by is not None:
            log = (log if buckets is None else log.where(F.col(_BUCKET).isin(list(buckets)))).drop(_BUCKET)
        values = [c for c in log.columns if c not in list(self.keys) + [_BATCH]]
        latest = log.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.col(_BATCH)).alias("_row"))
        return latest.select(*self.keys, "_row.*").where(~F.col(_DELETED)).drop(_DELETED)


def append_new_rows(spark: SparkSession, rows: DataFrame, path: str, keys: Sequence[str],
                    range_column: str = "offset") -> None:
    """Append rows whose key is not yet in the Parquet table at ``path``; of rows with one key, one is kept.

    Keys are record ids such as (partition, offset): the table is partitioned by
    those other than ``range_column``. Existing keys are read back only for the
    partitions and offset ranges the new rows cover, so replays and overlapping
    deliveries cost a bounded re-read. Rows are dealt out once, by stretches of
    ``range_column``: equal keys meet there, known ones are left out, and several
    tasks share a topic partition. ``rows`` is read twice.
    """
    keys = list(keys)
    partition_by = [k for k in keys if k != range_column]
    values = [c for c in rows.columns if c not in keys]
    existing = read_if_exists(spark, path)
    dealt = rows.withColumn(_KNOWN, F.lit(False))
    if existing is not None:
        bounds = rows.groupBy(*partition_by).agg(F.min(range_column).alias("lo"), F.max(range_column).alias("hi")) \
            .where(F.col("lo").isNotNull()).collect()
        if not bounds:
            return
        cover = F.lit(False)
        for b in bounds:
            inside = F.col(range_column).between(b["lo"], b["hi"])
            for name in partition_by:
                inside = inside & (F.col(name) == F.lit(b[name]))
            cover = cover | inside
        known = existing.where(cover).select(*keys, F.lit(True).alias(_KNOWN))
        dealt = dealt.unionByName(known, allowMissingColumns=True)
    stretches = [*partition_by, _STRETCH]
    fresh = (dealt.withColumn(_STRETCH, F.floor(F.col(range_column) / STRETCH)).repartition(*stretches)
             .groupBy(*stretches, range_column)
             .agg(F.first(F.struct(*values)).alias("_row"), F.max(_KNOWN).alias(_KNOWN)).where(~F.col(_KNOWN)))
    fresh.select(*keys, "_row.*").select(*rows.columns).write.mode("append").partitionBy(*partition_by).parquet(path)
