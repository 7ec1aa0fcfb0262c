"""Topic records: the key/value envelope, batch dumps, file streams and topic writes.

A topic record is identified by (topic, partition, offset). Dumps of a topic
may repeat a record verbatim; resends by a producer get new offsets and are
distinct records. Every reader here takes an explicit schema, never inferring.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENVELOPE_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

RECORD_ID = ["topic", "partition", "offset"]

READINGS_TOPIC = "station-readings"
ALERTS_TOPIC = "station-alerts"


def table_path(tables_dir: str, name: str) -> str:
    """Where a named table lives in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """A named Parquet table of a tables folder, optionally with an explicit schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_topic_dump(spark: SparkSession, path: str) -> DataFrame:
    """A dump of a topic (Parquet files of the envelope), read with the fixed envelope schema."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path)


def _text_records(raw: DataFrame) -> DataFrame:
    """Broker records with key and value as strings."""
    return raw.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
                      "topic", "partition", "offset", "timestamp")


def broker_range(servers: str, topics: Sequence[str], start: dict[str, dict[int, int]] | None = None,
                 end: dict[str, dict[int, int]] | None = None, tasks: int | None = None) -> dict[str, str]:
    """Options of a batch scan of topics on a broker; ranges name every partition of their topics.

    ``start`` and ``end`` give {topic: {partition: offset}}, the end not
    included; without them whole topics are read. With ``tasks`` large
    partitions are split into offset ranges, so that a busy one fills no
    single task.
    """
    offsets = lambda bounds, otherwise: otherwise if bounds is None else json.dumps(
        {topic: {str(p): o for p, o in sorted(partitions.items())} for topic, partitions in sorted(bounds.items())})
    options = {"kafka.bootstrap.servers": servers, "subscribe": ",".join(topics),
               "startingOffsets": offsets(start, "earliest"), "endingOffsets": offsets(end, "latest")}
    return options | ({"minPartitions": str(tasks)} if tasks else {})


def read_topics(spark: SparkSession, servers: str, topics: Sequence[str], **bounds) -> DataFrame:
    """Records that topics on a broker hold now, as ``read_topic_dump`` gives those of a dump (see ``broker_range``)."""
    return _text_records(spark.read.format("kafka").options(**broker_range(servers, topics, **bounds)).load())


def read_topic_stream(spark: SparkSession, path: str, fmt: str = "parquet",
                      max_files_per_trigger: int | None = None, **options) -> DataFrame:
    """The same envelope as a stream.

    ``fmt="kafka"`` subscribes to a broker (options such as
    ``kafka.bootstrap.servers`` and ``subscribe`` pass through) and casts the
    binary key and value to strings; any file format reads a folder of dumps.
    """
    if fmt == "kafka":
        return _text_records(spark.readStream.format("kafka").options(**options).load())
    reader = spark.readStream.schema(ENVELOPE_SCHEMA).format(fmt).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def distinct_records(envelope: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): repeated dump rows are copies, keep one.

    Few rows repeat, so they are dealt out before they are sorted and compared, not also once before.
    """
    return envelope.repartition(*RECORD_ID).dropDuplicates(RECORD_ID)


def replay_topics(*envelopes: DataFrame) -> DataFrame:
    """Whole topics from their first offset, each record once, byte for byte.

    ``envelopes`` are dumps (``read_topic_dump``) or broker topics (``read_topics``).
    The batch form of a console consumer started from the beginning: nothing is
    parsed or filtered, so null keys, null values and junk payloads are kept.
    """
    union = envelopes[0]
    for other in envelopes[1:]:
        union = union.unionByName(other)
    return distinct_records(union).select(*RECORD_ID, "key", "value", "timestamp")


def write_topic_records(records: DataFrame, path: str, fmt: str = "parquet",
                        mode: str = "append", **options) -> None:
    """Write keyed records (``topic, key, value`` and optional ``timestamp``).

    ``fmt="kafka"`` publishes to the ``topic`` column of each row; a file
    format writes one folder per topic, the layout the file readers expect.
    """
    if fmt == "kafka":
        cols = [c for c in ("topic", "key", "value", "partition", "headers") if c in records.columns]
        records.select(*cols).write.format("kafka").options(**options).save()
        return
    records.write.mode(mode).format(fmt).options(**options).partitionBy("topic").save(path)


def trace_lines(records: DataFrame, query_id: int, int_width: int | None = None) -> DataFrame:
    """One readable text line per outgoing record, tagged with its query number.

    ``int_width`` (4 or 8) reads a binary value as a big-endian signed integer;
    other binary values are read as UTF-8 text.
    """
    value = F.col("value")
    if isinstance(records.schema["value"].dataType, T.BinaryType):
        if int_width:
            unsigned = F.conv(F.hex(value), 16, 10).cast("decimal(20,0)")
            wrap = F.lit(str(2 ** (8 * int_width))).cast("decimal(20,0)")
            half = F.lit(str(2 ** (8 * int_width - 1))).cast("decimal(20,0)")
            value = F.when(unsigned >= half, unsigned - wrap).otherwise(unsigned).cast("bigint")
        else:
            value = F.decode(value, "UTF-8")
    return records.select(F.format_string("-%d- Outgoing record - key %s value %s", F.lit(query_id),
                                          F.coalesce(F.col("key"), F.lit("null")),
                                          F.coalesce(value.cast("string"), F.lit("null"))).alias("value"))


def counted(records: DataFrame, name: str) -> DataFrame:
    """Pass records through unchanged while counting them as the observed metric ``name``."""
    return records.observe(name, F.count(F.lit(1)).alias("records"))
