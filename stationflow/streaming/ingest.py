"""Continuous ingestion of a topic into a typed landing table and a quarantine.

The topic (a broker subscription, or a folder of envelope dumps) is read as a
stream with the fixed envelope schema. Each micro-batch is parsed once; valid
records are appended to the landing table and invalid ones, with their reason,
to the quarantine. Both writes skip record ids already present, and the
stream's checkpoint tracks which input was consumed, so a restart or a
repeated delivery neither loses nor duplicates a record.

Downstream continuous queries read the landing tables as streams: every record
arrives there exactly once and already typed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stationflow.plans.parsing import judged_alerts, judged_readings
from stationflow.plans.snapshots import judged_cities
from stationflow.streaming.tables import append_new_rows

READING_SCHEMA = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("temp_c", T.IntegerType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
])

ALERT_SCHEMA = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("alert_type", T.StringType()),
    T.StructField("color", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
])

CITY_SCHEMA = T.StructType([
    T.StructField("offset", T.LongType()),
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
])

_REJECTED = ["partition", "offset", "station AS key", "value", "reason"]
_PARSERS = {
    "readings": (judged_readings, READING_SCHEMA, _REJECTED),
    "alerts": (judged_alerts, ALERT_SCHEMA, _REJECTED),
    "locations": (judged_cities, CITY_SCHEMA, [*CITY_SCHEMA.names, "reason"]),
}


TIME_FORMAT = ("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
"""Times land in eight bytes and with footer statistics, by which later scans skip files; Spark's default has neither."""


def start_ingest(envelopes: DataFrame, kind: str, landing: str, quarantine: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Start ingesting ``kind`` ('readings', 'alerts' or 'locations') from a streaming DataFrame of its records."""
    judge, schema, rejected = _PARSERS[kind]
    record_id = [c for c in ("partition", "offset") if c in schema.names]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        spark.conf.set(*TIME_FORMAT)  # in the streaming query's own session
        judged = judge(batch).persist()  # every payload is parsed once
        try:
            append_new_rows(spark, judged.where(F.col("reason").isNull()).select(*schema.names), landing, record_id)
            append_new_rows(spark, judged.where(F.col("reason").isNotNull()).selectExpr(*rejected), quarantine, record_id)
        finally:
            judged.unpersist()

    writer = envelopes.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def landing_stream(spark: SparkSession, landing: str, kind: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A landing table as a stream of typed records, each record once."""
    schema = _PARSERS[kind][1]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


def landing_schema(kind: str) -> T.StructType:
    """The typed schema of a landing table ('readings', 'alerts' or 'locations')."""
    return _PARSERS[kind][1]
