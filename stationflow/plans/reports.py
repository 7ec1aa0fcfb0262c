"""Overview and operational reports over the station topics.

Summaries per station, location and hour; the alerts the as-of join drops;
duplicate deliveries in the topic dumps; readings at unknown locations; late
arrivals under windows without grace; the changelog of a station's
aggregates; approximate distinct counts and medians.

Summaries combine per-side aggregates with one join on the grouping key; both
sides arrive hash-partitioned on that key, so the join adds no exchange of its
own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.functions.records import (
    FAHRENHEIT_FACTOR,
    double_average,
    hour_start,
    is_red,
    scale_temperature,
)
from stationflow.operators.asof import running_aggregates_at_events
from stationflow.operators.keyed import first_by, first_per_key, last_by, last_per_key
from stationflow.operators.lateness import delay_seconds, mark_late
from stationflow.operators.running import segmented_running, time_segment
from stationflow.plans.parsing import (
    PARSED_INPUTS_SQL,
    load_alerts,
    load_readings,
    station_alerts,
    station_readings,
)
from stationflow.sources.topics import read_table, read_topic_dump, table_path


def _n():
    return F.count(F.lit(1))


def _sum_long(column: str):
    return F.sum(F.col(column).cast("bigint"))


def station_summary_of(readings: DataFrame, alerts: DataFrame) -> DataFrame:
    """One row per station: reading statistics, alert counts by colour, latest values."""
    r = (readings.where(F.col("station").isNotNull()).groupBy("station").agg(
        _n().alias("n_readings"), F.min("temp_c").alias("min_c"), F.max("temp_c").alias("max_c"),
        double_average(_sum_long("temp_c"), _n()).alias("avg_c"),
        last_by(F.col("temp_c")).alias("last_temp_c")))
    red = is_red(F.col("alert_type"))
    a = (alerts.where(F.col("station").isNotNull()).groupBy("station").agg(
        _n().alias("n_alerts"), F.count_if(~red).alias("n_green"), F.count_if(red).alias("n_red"),
        last_by(F.col("alert_type")).alias("last_alert_type")))
    zero = F.lit(0).cast("bigint")
    return r.join(a, "station", "full_outer").select(
        "station",
        F.coalesce("n_readings", zero).alias("n_readings"), "min_c", "max_c", "avg_c", "last_temp_c",
        F.coalesce("n_alerts", zero).alias("n_alerts"),
        F.coalesce("n_green", zero).alias("n_green"),
        F.coalesce("n_red", zero).alias("n_red"),
        "last_alert_type",
    )


def location_summary_of(readings: DataFrame, alerts: DataFrame) -> DataFrame:
    """One row per location: readings, range in both scales, alerts, reporting stations."""
    r = readings.groupBy("location").agg(
        _n().alias("n_readings"), F.min("temp_c").alias("min_c"), F.max("temp_c").alias("max_c"),
        F.count_distinct("station").alias("n_stations"))
    a = alerts.groupBy("location").agg(_n().alias("n_alerts"), F.count_if(is_red(F.col("alert_type"))).alias("n_red"))
    zero = F.lit(0).cast("bigint")
    return r.join(a, "location", "full_outer").select(
        "location",
        F.coalesce("n_readings", zero).alias("n_readings"), "min_c", "max_c",
        scale_temperature(F.col("min_c"), FAHRENHEIT_FACTOR).alias("min_f"),
        scale_temperature(F.col("max_c"), FAHRENHEIT_FACTOR).alias("max_f"),
        F.coalesce("n_alerts", zero).alias("n_alerts"),
        F.coalesce("n_red", zero).alias("n_red"),
        F.coalesce("n_stations", zero).alias("n_stations"),
    )


def hourly_station_stats_of(readings: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per station and hour with readings: reading statistics and that hour's alert counts."""
    keys = ["station", "window_start"]
    r = (readings.where(F.col("station").isNotNull())
         .withColumn("window_start", hour_start(F.col("ts"))).groupBy(*keys).agg(
             _n().alias("n_readings"), F.min("temp_c").alias("min_c"), F.max("temp_c").alias("max_c"),
             double_average(_sum_long("temp_c"), _n()).alias("avg_c")))
    a = (alerts.where(F.col("station").isNotNull())
         .withColumn("window_start", hour_start(F.col("ts"))).groupBy(*keys).agg(
             _n().alias("n_alerts"), F.count_if(is_red(F.col("alert_type"))).alias("n_red")))
    zero = F.lit(0).cast("bigint")
    return r.join(a, keys, "left").select(
        *keys, "n_readings", "min_c", "max_c", "avg_c",
        F.coalesce("n_alerts", zero).alias("n_alerts"), F.coalesce("n_red", zero).alias("n_red"))


def hourly_location_stats_of(readings: DataFrame) -> DataFrame:
    """Per location and hour: reading statistics and distinct reporting stations."""
    return (readings.withColumn("window_start", hour_start(F.col("ts")))
            .groupBy("location", "window_start").agg(
                _n().alias("n_readings"), F.min("temp_c").alias("min_c"), F.max("temp_c").alias("max_c"),
                double_average(_sum_long("temp_c"), _n()).alias("avg_c"),
                F.count_distinct("station").alias("n_stations")))


def hourly_alert_counts_by_type_of(alerts: DataFrame) -> DataFrame:
    """Alerts and distinct stations per hour and verbatim type."""
    return (alerts.withColumn("window_start", hour_start(F.col("ts")))
            .groupBy("window_start", "alert_type")
            .agg(_n().alias("n_alerts"), F.count_distinct("station").alias("n_stations")))


def alerts_without_prior_reading_of(readings: DataFrame, alerts: DataFrame) -> DataFrame:
    """Alerts with no reading of their station at or before their ts, which the as-of join drops."""
    readings = readings.where(F.col("station").isNotNull())
    at_alerts = running_aggregates_at_events(readings, alerts.where(F.col("station").isNotNull()))
    dropped = at_alerts.where(F.col("n_readings") == 0)
    reporting = readings.select("station", F.lit(True).alias("reports")).distinct()
    return (dropped.join(reporting, "station", "left")
            .select("partition", "offset", "station", "ts", "alert_type",
                    F.col("reports").isNotNull().alias("has_later_reading")))


def duplicate_delivery_report_of(*envelopes: DataFrame) -> DataFrame:
    """Per (topic, partition): dump rows, distinct records, repeats and producer resends.

    A resend repeats key, value and timestamp at a higher offset. Records are
    compared by 16 bytes of a SHA-256 over all three, so that the shuffles carry
    neither payloads of many KB nor keys.
    """
    raw = envelopes[0]
    for other in envelopes[1:]:
        raw = raw.unionByName(other)
    sized = lambda c: F.concat_ws(":", F.coalesce(F.octet_length(c), F.lit(-1)), F.coalesce(c, F.lit("")))
    content = F.concat_ws(":", F.unix_micros("timestamp"), sized(F.col("key")), sized(F.col("value")))
    digest = F.unhex(F.substring(F.sha2(content, 256), 1, 32))
    per_record = (raw.select("topic", "partition", "offset", digest.alias("content"))
                  .groupBy("topic", "partition", "offset").agg(_n().alias("copies"), F.first("content").alias("content")))
    per_content = (per_record.groupBy("topic", "partition", "content")
                   .agg(F.sum("copies").alias("rows"), _n().alias("records"),
                        F.min("offset").alias("lo"), F.max("offset").alias("hi")))
    report = per_content.groupBy("topic", "partition").agg(
        F.sum("rows").cast("bigint").alias("n_rows"),
        F.sum("records").cast("bigint").alias("n_records"),
        F.sum(F.col("records") - 1).cast("bigint").alias("n_resends"),
        F.min("lo").alias("min_offset"), F.max("hi").alias("max_offset"))
    return report.select("topic", "partition", "n_rows", "n_records",
                         (F.col("n_rows") - F.col("n_records")).alias("n_repeats"),
                         "n_resends", "min_offset", "max_offset")


def unknown_reading_locations_of(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Reading locations that are not exactly a city of the locations table.

    Readings are reduced per location first, so the anti join compares one row
    per location with the city list instead of every reading.
    """
    per_location = readings.groupBy("location").agg(
        _n().alias("n_readings"), F.count_distinct("station").alias("n_stations"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    cities = locations.select(F.col("city").alias("location")).distinct()
    return per_location.join(cities, "location", "left_anti")


def drop_late_readings_of(readings: DataFrame, window_seconds: int = 3600) -> DataFrame:
    """Readings of known stations marked late under hourly windows without grace."""
    marked = mark_late(readings.where(F.col("station").isNotNull()), window_seconds=window_seconds)
    return marked.select("partition", "offset", "station", "ts", "window_start", "late",
                         "stream_time", "temp_c")


def late_reading_counts_of(marked: DataFrame) -> DataFrame:
    """Per topic partition and hour: readings, late readings and the largest delay."""
    delay = F.when(F.col("late"), delay_seconds())
    return marked.groupBy("partition", "window_start").agg(
        _n().alias("n_readings"), F.count_if(F.col("late")).alias("n_late"),
        F.coalesce(F.max(delay), F.lit(0).cast("bigint")).alias("max_delay_s"))


def hourly_station_max_on_time_of(marked: DataFrame) -> DataFrame:
    """Hourly maximum and count per station over readings that were on time."""
    return (marked.where(~F.col("late")).groupBy("station", "window_start")
            .agg(F.max("temp_c").alias("max_c"), _n().alias("n_readings")))


def running_station_stats_of(readings: DataFrame, segment_seconds: int = 3600) -> DataFrame:
    """The changelog of every station's aggregates: the values after each reading."""
    running = segmented_running(
        readings.where(F.col("station").isNotNull()),
        keys=["station"],
        segment=time_segment(F.col("ts"), segment_seconds),
        order=["ts", "partition", "offset"],
        aggregates={
            "n_readings": ("count", F.col("temp_c")),
            "min_c": ("min", F.col("temp_c")),
            "max_c": ("max", F.col("temp_c")),
            "sum_c": ("sum", F.col("temp_c").cast("bigint")),
        },
    )
    return running.select("partition", "offset", "station", "ts", "temp_c", "n_readings",
                          "min_c", "max_c", "sum_c",
                          double_average(F.col("sum_c"), F.col("n_readings")).alias("avg_c"))


def hourly_first_last_of(readings: DataFrame) -> DataFrame:
    """First and last temperature and the count per station and hour, in event order."""
    return (readings.where(F.col("station").isNotNull())
            .withColumn("window_start", hour_start(F.col("ts")))
            .groupBy("station", "window_start").agg(
                first_by(F.col("temp_c")).alias("first_temp_c"),
                last_by(F.col("temp_c")).alias("last_temp_c"), _n().alias("n_readings")))


def approx_distinct_stations_of(readings: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct stations per location (mergeable, fixed-size state)."""
    return (readings.where(F.col("station").isNotNull()).groupBy("location").agg(
        _n().alias("n_readings"),
        F.approx_count_distinct("station", rsd=relative_error).cast("bigint").alias("est_stations")))


def approx_temp_median_of(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median temperature per station from a mergeable quantile sketch (rank error 1/accuracy)."""
    return (readings.where(F.col("station").isNotNull()).groupBy("station").agg(
        _n().alias("n_readings"),
        F.percentile_approx("temp_c", 0.5, accuracy).cast("int").alias("median_c")))


def stored_temp_stats_of(station_temps: DataFrame) -> DataFrame:
    """Count, range and mean of stored temperatures per station."""
    return station_temps.groupBy("weather_station").agg(
        _n().alias("n_rows"), F.min("temperature").alias("min_temp"),
        F.max("temperature").alias("max_temp"), F.avg("temperature").alias("avg_temp"))


# -- (spark, tables_dir) forms ----------------------------------------------------------

def station_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One overview row per station of the tables folder."""
    return station_summary_of(station_readings(spark, tables_dir), station_alerts(spark, tables_dir))


def location_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One overview row per location of the tables folder."""
    return location_summary_of(load_readings(spark, tables_dir), load_alerts(spark, tables_dir))


def hourly_station_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly reading statistics and alert counts per station."""
    return hourly_station_stats_of(station_readings(spark, tables_dir), station_alerts(spark, tables_dir))


def hourly_location_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly reading statistics per location."""
    return hourly_location_stats_of(load_readings(spark, tables_dir))


def hourly_alert_counts_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts per hour and type."""
    return hourly_alert_counts_by_type_of(load_alerts(spark, tables_dir))


def alerts_without_prior_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts the as-of join drops, and whether their station reports later."""
    return alerts_without_prior_reading_of(
        station_readings(spark, tables_dir, deduplicate=False), station_alerts(spark, tables_dir, deduplicate=False))


def duplicate_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated dump rows and producer resends per topic partition."""
    return duplicate_delivery_report_of(read_topic_dump(spark, table_path(tables_dir, "reading_msgs")),
                                        read_topic_dump(spark, table_path(tables_dir, "alert_msgs")))


def unknown_reading_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading locations missing from the locations table."""
    return unknown_reading_locations_of(load_readings(spark, tables_dir),
                                        read_table(spark, tables_dir, "locations"))


def drop_late_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading of a known station with its window and late flag."""
    return drop_late_readings_of(station_readings(spark, tables_dir, deduplicate=False)).select(
        "partition", "offset", "station", "ts", "window_start", "late")


def late_reading_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late-reading counts and delays per topic partition and hour."""
    return late_reading_counts_of(drop_late_readings_of(station_readings(spark, tables_dir, deduplicate=False)))


def hourly_station_max_on_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly maximum per station over on-time readings."""
    return hourly_station_max_on_time_of(drop_late_readings_of(station_readings(spark, tables_dir, deduplicate=False)))


def running_station_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The changelog of every station's aggregates, one row per reading."""
    return running_station_stats_of(station_readings(spark, tables_dir, deduplicate=False))


def first_reading_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's first reading in event order."""
    return first_per_key(station_readings(spark, tables_dir), ["station"], ["ts", "location", "temp_c"])


def latest_reading_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's latest reading in event order."""
    return last_per_key(station_readings(spark, tables_dir), ["station"], ["ts", "location", "temp_c"])


def hourly_first_last_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last temperature per station and hour."""
    return hourly_first_last_of(station_readings(spark, tables_dir))


def approx_distinct_stations_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct stations per location (HyperLogLog++)."""
    return approx_distinct_stations_of(station_readings(spark, tables_dir))


def approx_temp_median_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median temperature per station (quantile sketch)."""
    return approx_temp_median_of(station_readings(spark, tables_dir))


def stored_temp_stats_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of the stored station temperatures table."""
    return stored_temp_stats_of(read_table(spark, tables_dir, "station_temps"))


# -- reference SQL (DuckDB, over views of the raw tables) --------------------------

_HOUR = "to_timestamp(floor(epoch(ts) / 3600) * 3600)"

STATION_SUMMARY_SQL = PARSED_INPUTS_SQL + """
, r AS (
    SELECT station, count(*)::BIGINT AS n_readings, min(temp_c) AS min_c, max(temp_c) AS max_c,
           sum(temp_c::BIGINT)::DOUBLE / count(*) AS avg_c,
           arg_max(temp_c, (ts, "partition", "offset")) AS last_temp_c
    FROM station_readings GROUP BY station
), a AS (
    SELECT station, count(*)::BIGINT AS n_alerts,
           count_if(alert_type = 'clear')::BIGINT AS n_green,
           count_if(alert_type <> 'clear')::BIGINT AS n_red,
           arg_max(alert_type, (ts, "partition", "offset")) AS last_alert_type
    FROM station_alerts GROUP BY station
)
SELECT coalesce(r.station, a.station) AS station, coalesce(n_readings, 0)::BIGINT AS n_readings,
       min_c, max_c, avg_c, last_temp_c, coalesce(n_alerts, 0)::BIGINT AS n_alerts,
       coalesce(n_green, 0)::BIGINT AS n_green, coalesce(n_red, 0)::BIGINT AS n_red, last_alert_type
FROM r FULL OUTER JOIN a ON r.station = a.station
"""

LOCATION_SUMMARY_SQL = PARSED_INPUTS_SQL + """
, r AS (
    SELECT location, count(*)::BIGINT AS n_readings, min(temp_c) AS min_c, max(temp_c) AS max_c,
           count(DISTINCT station)::BIGINT AS n_stations
    FROM readings GROUP BY location
), a AS (
    SELECT location, count(*)::BIGINT AS n_alerts, count_if(alert_type <> 'clear')::BIGINT AS n_red
    FROM alerts GROUP BY location
)
SELECT coalesce(r.location, a.location) AS location, coalesce(n_readings, 0)::BIGINT AS n_readings,
       min_c, max_c, min_c::DOUBLE * 1.8::DOUBLE + 32.0 AS min_f, max_c::DOUBLE * 1.8::DOUBLE + 32.0 AS max_f,
       coalesce(n_alerts, 0)::BIGINT AS n_alerts, coalesce(n_red, 0)::BIGINT AS n_red,
       coalesce(n_stations, 0)::BIGINT AS n_stations
FROM r FULL OUTER JOIN a ON r.location = a.location
"""

HOURLY_STATION_STATS_SQL = PARSED_INPUTS_SQL + f"""
, r AS (
    SELECT station, {_HOUR} AS window_start, count(*)::BIGINT AS n_readings, min(temp_c) AS min_c,
           max(temp_c) AS max_c, sum(temp_c::BIGINT)::DOUBLE / count(*) AS avg_c
    FROM station_readings GROUP BY station, window_start
), a AS (
    SELECT station, {_HOUR} AS window_start, count(*)::BIGINT AS n_alerts,
           count_if(alert_type <> 'clear')::BIGINT AS n_red
    FROM station_alerts GROUP BY station, window_start
)
SELECT r.station, r.window_start, n_readings, min_c, max_c, avg_c,
       coalesce(n_alerts, 0)::BIGINT AS n_alerts, coalesce(n_red, 0)::BIGINT AS n_red
FROM r LEFT JOIN a ON r.station = a.station AND r.window_start = a.window_start
"""

HOURLY_LOCATION_STATS_SQL = PARSED_INPUTS_SQL + f"""
SELECT location, {_HOUR} AS window_start, count(*)::BIGINT AS n_readings, min(temp_c) AS min_c,
       max(temp_c) AS max_c, sum(temp_c::BIGINT)::DOUBLE / count(*) AS avg_c,
       count(DISTINCT station)::BIGINT AS n_stations
FROM readings GROUP BY location, window_start
"""

HOURLY_ALERT_COUNTS_BY_TYPE_SQL = PARSED_INPUTS_SQL + f"""
SELECT {_HOUR} AS window_start, alert_type, count(*)::BIGINT AS n_alerts,
       count(DISTINCT station)::BIGINT AS n_stations
FROM alerts GROUP BY window_start, alert_type
"""

ALERTS_WITHOUT_PRIOR_READING_SQL = PARSED_INPUTS_SQL + """
SELECT a."partition", a."offset", a.station, a.ts, a.alert_type,
       EXISTS (SELECT 1 FROM station_readings r WHERE r.station = a.station) AS has_later_reading
FROM station_alerts a
WHERE NOT EXISTS (SELECT 1 FROM station_readings r WHERE r.station = a.station AND r.ts <= a.ts)
"""

DUPLICATE_DELIVERY_REPORT_SQL = """
WITH raw AS (
    SELECT topic, "partition", "offset", "key", "value", "timestamp" FROM reading_msgs
    UNION ALL
    SELECT topic, "partition", "offset", "key", "value", "timestamp" FROM alert_msgs
), rows_per AS (
    SELECT topic, "partition", count(*)::BIGINT AS n_rows,
           count(DISTINCT "offset")::BIGINT AS n_records,
           min("offset") AS min_offset, max("offset") AS max_offset
    FROM raw GROUP BY topic, "partition"
), records AS (
    SELECT DISTINCT topic, "partition", "offset", "key", "value", "timestamp" FROM raw
), resent AS (
    SELECT topic, "partition", count(*)::BIGINT AS n_resends FROM records r
    WHERE EXISTS (SELECT 1 FROM records o
                  WHERE o.topic = r.topic AND o."partition" = r."partition" AND o."offset" < r."offset"
                    AND o."key" IS NOT DISTINCT FROM r."key" AND o."value" IS NOT DISTINCT FROM r."value"
                    AND o."timestamp" IS NOT DISTINCT FROM r."timestamp")
    GROUP BY topic, "partition"
)
SELECT p.topic, p."partition", n_rows, n_records, n_rows - n_records AS n_repeats,
       coalesce(n_resends, 0)::BIGINT AS n_resends, min_offset, max_offset
FROM rows_per p LEFT JOIN resent s ON p.topic = s.topic AND p."partition" = s."partition"
"""

UNKNOWN_READING_LOCATIONS_SQL = PARSED_INPUTS_SQL + """
SELECT location, count(*)::BIGINT AS n_readings, count(DISTINCT station)::BIGINT AS n_stations,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM readings WHERE location NOT IN (SELECT city FROM locations)
GROUP BY location
"""

_LATE_MARKS_SQL = """
, marked AS (
    SELECT "partition", "offset", station, ts, temp_c,
           to_timestamp(floor(epoch(ts) / 3600) * 3600) AS window_start,
           max(ts) OVER (PARTITION BY "partition" ORDER BY "offset"
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time
    FROM station_readings
), flagged AS (
    SELECT *, coalesce(window_start + INTERVAL 1 HOUR <= stream_time, false) AS late FROM marked
)
"""

DROP_LATE_READINGS_SQL = PARSED_INPUTS_SQL + _LATE_MARKS_SQL + """
SELECT "partition", "offset", station, ts, window_start, late FROM flagged
"""

LATE_READING_COUNTS_SQL = PARSED_INPUTS_SQL + _LATE_MARKS_SQL + """
SELECT "partition", window_start, count(*)::BIGINT AS n_readings, count_if(late)::BIGINT AS n_late,
       coalesce(max(CASE WHEN late THEN floor((epoch_us(stream_time) - epoch_us(ts)) / 1000000) END), 0)::BIGINT
         AS max_delay_s
FROM flagged GROUP BY "partition", window_start
"""

HOURLY_STATION_MAX_ON_TIME_SQL = PARSED_INPUTS_SQL + _LATE_MARKS_SQL + """
SELECT station, window_start, max(temp_c) AS max_c, count(*)::BIGINT AS n_readings
FROM flagged WHERE NOT late GROUP BY station, window_start
"""

RUNNING_STATION_STATS_SQL = PARSED_INPUTS_SQL + """
SELECT "partition", "offset", station, ts, temp_c,
       count(*) OVER w AS n_readings, min(temp_c) OVER w AS min_c, max(temp_c) OVER w AS max_c,
       sum(temp_c::BIGINT) OVER w AS sum_c,
       (sum(temp_c::BIGINT) OVER w)::DOUBLE / count(*) OVER w AS avg_c
FROM station_readings
WINDOW w AS (PARTITION BY station ORDER BY ts, "partition", "offset"
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

FIRST_READING_PER_STATION_SQL = PARSED_INPUTS_SQL + """
SELECT station, min(ts) AS ts, arg_min(location, (ts, "partition", "offset")) AS location,
       arg_min(temp_c, (ts, "partition", "offset")) AS temp_c
FROM station_readings GROUP BY station
"""

LATEST_READING_PER_STATION_SQL = PARSED_INPUTS_SQL + """
SELECT station, max(ts) AS ts, arg_max(location, (ts, "partition", "offset")) AS location,
       arg_max(temp_c, (ts, "partition", "offset")) AS temp_c
FROM station_readings GROUP BY station
"""

HOURLY_FIRST_LAST_PER_STATION_SQL = PARSED_INPUTS_SQL + f"""
SELECT station, {_HOUR} AS window_start,
       arg_min(temp_c, (ts, "partition", "offset")) AS first_temp_c,
       arg_max(temp_c, (ts, "partition", "offset")) AS last_temp_c,
       count(*)::BIGINT AS n_readings
FROM station_readings GROUP BY station, window_start
"""

STORED_TEMP_STATS_PER_STATION_SQL = """
SELECT weather_station, count(*)::BIGINT AS n_rows, min(temperature) AS min_temp,
       max(temperature) AS max_temp, avg(temperature) AS avg_temp
FROM station_temps GROUP BY weather_station
"""
