"""Typed readings and alerts from the topic envelopes, and their quarantines.

Every station query starts here. Payloads are split once into typed columns;
repeated dump rows of one (topic, partition, offset) collapse to one record;
records whose payload cannot be parsed go to a quarantine with a reason
instead of stopping the job.

Parsing is a per-row projection of cheap string functions (no regular
expressions); the only shuffle is the de-duplication on the record id, which
hashes on (topic, partition, offset) and so spreads a hot station evenly over
all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.functions.records import (
    alert_color,
    alert_reject_reason,
    first_field,
    parse_temperature,
    reading_reject_reason,
    second_field,
    temperature_of,
)
from stationflow.session import stored
from stationflow.sources.topics import RECORD_ID, distinct_records, read_topic_dump, table_path

READING_COLUMNS = ["station", "location", "temp_c", "ts", "partition", "offset"]
ALERT_COLUMNS = ["station", "location", "alert_type", "color", "ts", "partition", "offset"]
REJECT_COLUMNS = ["partition", "offset", "key", "value", "reason"]


def _once(df: DataFrame, deduplicate: bool) -> DataFrame:
    return distinct_records(df) if deduplicate else df


def parse_readings(envelope: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Valid readings, one row per record: station, location, temp_c, ts, partition, offset.

    ``deduplicate=False`` is for envelopes that hold each record once already.
    """
    value = F.col("value")
    typed = envelope.select(
        F.col("key").alias("station"),
        first_field(value).alias("location"),
        parse_temperature(value).alias("temp_c"),
        F.col("timestamp").alias("ts"),
        *RECORD_ID,
    ).where(F.col("temp_c").isNotNull())
    return _once(typed, deduplicate).select(*READING_COLUMNS)


def reading_rejects(envelope: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Reading records whose payload does not parse, with the first reason that applies."""
    flagged = envelope.select(*RECORD_ID, "key", "value",
                              reading_reject_reason(F.col("value")).alias("reason"))
    return _once(flagged.where(F.col("reason").isNotNull()), deduplicate).select(*REJECT_COLUMNS)


def parse_alerts(envelope: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Valid alerts, one row per record, with colour 'green' only for exactly 'clear'."""
    value = F.col("value")
    typed = envelope.select(
        F.col("key").alias("station"),
        first_field(value).alias("location"),
        second_field(value).alias("alert_type"),
        F.col("timestamp").alias("ts"),
        *RECORD_ID,
    ).where(F.col("alert_type").isNotNull() & (F.col("alert_type") != ""))
    typed = typed.withColumn("color", alert_color(F.col("alert_type")))
    return _once(typed, deduplicate).select(*ALERT_COLUMNS)


def alert_rejects(envelope: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Alert records with a null value or without a non-empty second field."""
    flagged = envelope.select(*RECORD_ID, "key", "value",
                              alert_reject_reason(F.col("value")).alias("reason"))
    return _once(flagged.where(F.col("reason").isNotNull()), deduplicate).select(*REJECT_COLUMNS)


def _judged(envelope: DataFrame, name: str, typed, reason) -> DataFrame:
    """Every record with its typed columns and ``reason``, which is null where it is valid; others keep their value."""
    value = F.col("value")
    split = envelope.select(F.col("key").alias("station"), first_field(value).alias("location"), second_field(value).alias("_second"),
                            F.col("timestamp").alias("ts"), "partition", "offset", "value")
    read = split.withColumn(name, typed(F.col("_second")))
    read = read.withColumn("reason", F.when(F.col(name).isNull(), reason(value)))
    return read.drop("_second").withColumn("value", F.when(F.col(name).isNull(), value))


def judged_readings(envelope: DataFrame) -> DataFrame:
    """Readings and their rejects from one parse: ``parse_readings`` and ``reading_rejects`` in one table, copies kept."""
    return _judged(envelope, "temp_c", temperature_of, reading_reject_reason)


def judged_alerts(envelope: DataFrame) -> DataFrame:
    """Alerts and their rejects from one parse: ``parse_alerts`` and ``alert_rejects`` in one table, copies kept."""
    judged = _judged(envelope, "alert_type", lambda text: F.when(text != "", text), alert_reject_reason)
    return judged.withColumn("color", alert_color(F.col("alert_type")))


def read_dump(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A topic dump of the tables folder; records are parsed first and de-duplicated on the pruned columns."""
    return read_topic_dump(spark, table_path(tables_dir, name))


def load_readings(spark: SparkSession, tables_dir: str, deduplicate: bool = True) -> DataFrame:
    """Valid readings of the tables folder's readings dump, each record once."""
    return parse_readings(read_dump(spark, tables_dir, "reading_msgs"), deduplicate)


def load_alerts(spark: SparkSession, tables_dir: str, deduplicate: bool = True) -> DataFrame:
    """Valid alerts of the tables folder's alerts dump, each record once."""
    return parse_alerts(read_dump(spark, tables_dir, "alert_msgs"), deduplicate)


def station_readings(spark: SparkSession, tables_dir: str, deduplicate: bool = True) -> DataFrame:
    """Valid readings whose station is known (non-null)."""
    return load_readings(spark, tables_dir, deduplicate).where(F.col("station").isNotNull())


def station_alerts(spark: SparkSession, tables_dir: str, deduplicate: bool = True) -> DataFrame:
    """Valid alerts whose station is known (non-null)."""
    return load_alerts(spark, tables_dir, deduplicate).where(F.col("station").isNotNull())


def quarantined_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of the tables folder that do not parse, with the reason."""
    return reading_rejects(read_dump(spark, tables_dir, "reading_msgs"))


def quarantined_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts of the tables folder that do not parse, with the reason."""
    return alert_rejects(read_dump(spark, tables_dir, "alert_msgs"))


def readings_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the typed readings every reading query starts from, and quarantine the other records.

    Both tables go to the shared folder; the landed readings are returned.
    """
    reading_rejects_query(spark, tables_dir)
    return stored(load_readings(spark, tables_dir), "landing-readings")


def reading_rejects_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the readings quarantine: unparseable records with their reason."""
    return stored(quarantined_readings(spark, tables_dir), "quarantine-readings")


def alerts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the typed alerts, with colour, every alert query starts from, and quarantine the other records."""
    alert_rejects_query(spark, tables_dir)
    return stored(load_alerts(spark, tables_dir), "landing-alerts")


def alert_rejects_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the alerts quarantine: unparseable records with their reason."""
    return stored(quarantined_alerts(spark, tables_dir), "quarantine-alerts")


# Reference SQL (DuckDB) for the parsed inputs, shared by the per-query SQL of
# the plans: `readings` and `alerts` as views over the raw topic dumps.
PARSED_INPUTS_SQL = """
WITH reading_records AS (
    SELECT DISTINCT topic, "partition", "offset", "key", "value", "timestamp" FROM reading_msgs
), alert_records AS (
    SELECT DISTINCT topic, "partition", "offset", "key", "value", "timestamp" FROM alert_msgs
), readings AS (
    SELECT "key" AS station,
           string_split("value", ':')[1] AS location,
           TRY_CAST(string_split("value", ':')[2] AS INTEGER) AS temp_c,
           "timestamp" AS ts, "partition", "offset"
    FROM reading_records
    WHERE "value" IS NOT NULL
      AND len(string_split("value", ':')) >= 2
      AND regexp_full_match(string_split("value", ':')[2], '[+-]?[0-9]+')
      AND TRY_CAST(string_split("value", ':')[2] AS INTEGER) IS NOT NULL
), alerts AS (
    SELECT "key" AS station,
           string_split("value", ':')[1] AS location,
           string_split("value", ':')[2] AS alert_type,
           CASE WHEN string_split("value", ':')[2] = 'clear' THEN 'green' ELSE 'red' END AS color,
           "timestamp" AS ts, "partition", "offset"
    FROM alert_records
    WHERE "value" IS NOT NULL
      AND len(string_split("value", ':')) >= 2
      AND string_split("value", ':')[2] <> ''
), station_readings AS (
    SELECT * FROM readings WHERE station IS NOT NULL
), station_alerts AS (
    SELECT * FROM alerts WHERE station IS NOT NULL
)
"""

PARSED_READINGS_SQL = PARSED_INPUTS_SQL + """
SELECT station, location, temp_c, ts, "partition", "offset" FROM readings
"""

PARSED_ALERTS_SQL = PARSED_INPUTS_SQL + """
SELECT station, location, alert_type, color, ts, "partition", "offset" FROM alerts
"""

READING_REJECTS_SQL = """
WITH reading_records AS (
    SELECT DISTINCT topic, "partition", "offset", "key", "value" FROM reading_msgs
), flagged AS (
    SELECT "partition", "offset", "key", "value",
           CASE
             WHEN "value" IS NULL THEN 'null_value'
             WHEN len(string_split("value", ':')) < 2 OR string_split("value", ':')[2] = ''
               THEN 'missing_field'
             WHEN NOT regexp_full_match(string_split("value", ':')[2], '[+-]?[0-9]+')
               THEN 'not_integer'
             WHEN TRY_CAST(string_split("value", ':')[2] AS INTEGER) IS NULL THEN 'out_of_range'
           END AS reason
    FROM reading_records
)
SELECT * FROM flagged WHERE reason IS NOT NULL
"""

ALERT_REJECTS_SQL = """
WITH alert_records AS (
    SELECT DISTINCT topic, "partition", "offset", "key", "value" FROM alert_msgs
), flagged AS (
    SELECT "partition", "offset", "key", "value",
           CASE
             WHEN "value" IS NULL THEN 'null_value'
             WHEN len(string_split("value", ':')) < 2 OR string_split("value", ':')[2] = ''
               THEN 'missing_field'
           END AS reason
    FROM alert_records
)
SELECT * FROM flagged WHERE reason IS NOT NULL
"""
