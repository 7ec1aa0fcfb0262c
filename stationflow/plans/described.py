"""Station queries as their stated questions describe them.

The station job's own results answer several of its questions more narrowly
(a 1.9 conversion factor, no red filter, values frozen at the first alert).
These are the answers the questions ask for: true Fahrenheit, counts per alert type,
and minima, maxima and means restricted to red stations, alert locations and
red zones.

Every semi join here runs between two pre-aggregated tables, never between raw
readings and alerts: the readings are first reduced per (key, hour) or per
(station, location), which keeps the join inputs small and a hot key cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.functions.records import FAHRENHEIT_FACTOR, double_average, hour_start, is_red
from stationflow.operators.keyed import last_per_key
from stationflow.plans.parsing import PARSED_INPUTS_SQL, load_alerts, load_readings, station_alerts, station_readings
from stationflow.plans.stations import temp_range_by_location_scaled


def alerts_by_type(alerts: DataFrame) -> DataFrame:
    """Number of alerts per verbatim alert type, unknown types included."""
    return alerts.groupBy("alert_type").agg(F.count(F.lit(1)).alias("n_alerts"))


def min_temp_of_red_stations_of(readings: DataFrame, alerts: DataFrame) -> DataFrame:
    """All-time minimum of every station that has any red alert and any reading."""
    minima = readings.where(F.col("station").isNotNull()).groupBy("station").agg(F.min("temp_c").alias("min_c"))
    red = (alerts.where(F.col("station").isNotNull() & is_red(F.col("alert_type")))
           .groupBy("station").agg(F.count(F.lit(1)).alias("_n")))
    return minima.join(red, "station", "left_semi")


def hourly_max_temp_of_alert_locations_of(readings: DataFrame, alerts: DataFrame) -> DataFrame:
    """Hourly maximum per location, for the (location, hour) pairs that had an alert."""
    maxima = (readings.withColumn("window_start", hour_start(F.col("ts")))
              .groupBy("location", "window_start").agg(F.max("temp_c").alias("max_c")))
    alerted = (alerts.withColumn("window_start", hour_start(F.col("ts")))
               .groupBy("location", "window_start").agg(F.count(F.lit(1)).alias("_n")))
    return maxima.join(alerted, ["location", "window_start"], "left_semi")


def zone_status_of(alerts: DataFrame) -> DataFrame:
    """Every location's latest alert in event order: type, colour, time and station."""
    return last_per_key(alerts, ["location"], ["alert_type", "color", "ts", "station"])


def min_temp_in_red_zones_of(readings: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per station, the minimum over its readings at locations whose latest alert is red."""
    red_zones = zone_status_of(alerts).where(F.col("color") == "red").select("location")
    per_pair = (readings.where(F.col("station").isNotNull())
                .groupBy("station", "location").agg(F.min("temp_c").alias("min_c")))
    return (per_pair.join(red_zones, "location", "left_semi")
            .groupBy("station").agg(F.min("min_c").alias("min_c")))


def hourly_avg_temp_of_red_stations_of(readings: DataFrame, alerts: DataFrame) -> DataFrame:
    """Hourly mean per station, for the (station, hour) pairs with a red alert."""
    hourly = (readings.where(F.col("station").isNotNull())
              .withColumn("window_start", hour_start(F.col("ts")))
              .groupBy("station", "window_start")
              .agg(F.sum(F.col("temp_c").cast("bigint")).alias("_sum"), F.count(F.lit(1)).alias("_n")))
    red = (alerts.where(F.col("station").isNotNull() & is_red(F.col("alert_type")))
           .withColumn("window_start", hour_start(F.col("ts")))
           .groupBy("station", "window_start").agg(F.count(F.lit(1)).alias("_r")))
    return (hourly.join(red, ["station", "window_start"], "left_semi")
            .select("station", "window_start", double_average(F.col("_sum"), F.col("_n")).alias("avg_c")))


def temp_range_per_location_fahrenheit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-location minimum and maximum in true degrees Fahrenheit (x 1.8 + 32)."""
    return temp_range_by_location_scaled(load_readings(spark, tables_dir), FAHRENHEIT_FACTOR)


def alerts_per_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts per verbatim type, null stations included."""
    return alerts_by_type(load_alerts(spark, tables_dir))


def min_temp_of_red_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time minimum of every station with a red alert and a reading."""
    return min_temp_of_red_stations_of(station_readings(spark, tables_dir), station_alerts(spark, tables_dir))


def hourly_max_temp_of_alert_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly maximum per location, for hours in which the location had an alert."""
    return hourly_max_temp_of_alert_locations_of(load_readings(spark, tables_dir), load_alerts(spark, tables_dir))


def zone_status_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every location's latest alert: type, colour, time and station."""
    return zone_status_of(load_alerts(spark, tables_dir))


def min_temp_in_red_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station, the minimum over readings at locations whose latest alert is red."""
    return min_temp_in_red_zones_of(load_readings(spark, tables_dir), load_alerts(spark, tables_dir))


def hourly_avg_temp_of_red_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly mean per station, for hours in which the station had a red alert."""
    return hourly_avg_temp_of_red_stations_of(station_readings(spark, tables_dir),
                                              station_alerts(spark, tables_dir))


_HOUR = "to_timestamp(floor(epoch(ts) / 3600) * 3600)"

TEMP_RANGE_PER_LOCATION_FAHRENHEIT_SQL = PARSED_INPUTS_SQL + """
SELECT location, min(temp_c)::DOUBLE * 1.8::DOUBLE + 32.0 AS min_f,
       max(temp_c)::DOUBLE * 1.8::DOUBLE + 32.0 AS max_f
FROM readings GROUP BY location
"""

ALERTS_PER_TYPE_SQL = PARSED_INPUTS_SQL + """
SELECT alert_type, count(*)::BIGINT AS n_alerts FROM alerts GROUP BY alert_type
"""

MIN_TEMP_OF_RED_STATIONS_SQL = PARSED_INPUTS_SQL + """
SELECT station, min(temp_c) AS min_c FROM station_readings
WHERE station IN (SELECT station FROM station_alerts WHERE alert_type <> 'clear')
GROUP BY station
"""

HOURLY_MAX_TEMP_OF_ALERT_LOCATIONS_SQL = PARSED_INPUTS_SQL + f"""
SELECT location, {_HOUR} AS window_start, max(temp_c) AS max_c FROM readings
WHERE (location, {_HOUR}) IN (SELECT (location, {_HOUR}) FROM alerts)
GROUP BY location, window_start
"""

ZONE_STATUS_PER_LOCATION_SQL = PARSED_INPUTS_SQL + """
SELECT location,
       arg_max(alert_type, (ts, "partition", "offset")) AS alert_type,
       arg_max(color, (ts, "partition", "offset")) AS color,
       max(ts) AS ts,
       arg_max_null(station, (ts, "partition", "offset")) AS station
FROM alerts GROUP BY location
"""

MIN_TEMP_IN_RED_ZONES_SQL = PARSED_INPUTS_SQL + """
, zones AS (
    SELECT location, arg_max(alert_type, (ts, "partition", "offset")) AS last_type
    FROM alerts GROUP BY location
)
SELECT station, min(temp_c) AS min_c FROM station_readings
WHERE location IN (SELECT location FROM zones WHERE last_type <> 'clear')
GROUP BY station
"""

HOURLY_AVG_TEMP_OF_RED_STATIONS_SQL = PARSED_INPUTS_SQL + f"""
SELECT station, {_HOUR} AS window_start, sum(temp_c::BIGINT)::DOUBLE / count(*) AS avg_c
FROM station_readings
WHERE (station, {_HOUR}) IN (SELECT (station, {_HOUR}) FROM station_alerts WHERE alert_type <> 'clear')
GROUP BY station, window_start
"""
