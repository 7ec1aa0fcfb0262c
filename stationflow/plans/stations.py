"""The eleven station queries of the continuous station job, as the job computes them.

Each query is a function of typed readings and/or alerts (see ``plans.parsing``)
plus a ``(spark, tables_dir)`` form that reads the topic dumps. Stations and
locations are compared verbatim. Aggregates use map-side partial aggregation,
so a hot station is reduced on every task before the shuffle.

The three queries over the alert-time join (min at first alert, hourly max at
first alert, hourly float mean at last alert) share ``alerts_with_running_stats``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.functions.records import (
    CODED_FACTOR,
    double_average,
    event_order,
    float_average,
    hour_start,
    is_red,
    scale_temperature,
)
from stationflow.operators.asof import DAY, join_stream_table_asof
from stationflow.operators.keyed import first_by, last_by, last_per_key
from stationflow.plans.parsing import (
    PARSED_INPUTS_SQL,
    load_alerts,
    load_readings,
    station_alerts,
    station_readings,
)


# -- single-stream aggregates ---------------------------------------------------------

def count_readings_per_station(readings: DataFrame) -> DataFrame:
    """Readings per verbatim station; null stations left out."""
    return (readings.where(F.col("station").isNotNull())
            .groupBy("station").agg(F.count(F.lit(1)).alias("n_readings")))


def count_readings_per_location(readings: DataFrame) -> DataFrame:
    """Readings per verbatim location, null stations included."""
    return readings.groupBy("location").agg(F.count(F.lit(1)).alias("n_readings"))


def temp_range_by_station(readings: DataFrame) -> DataFrame:
    """Minimum and maximum temperature per station."""
    return (readings.where(F.col("station").isNotNull())
            .groupBy("station").agg(F.min("temp_c").alias("min_c"), F.max("temp_c").alias("max_c")))


def temp_range_by_location_scaled(readings: DataFrame, factor: float) -> DataFrame:
    """Per-location extremes converted as ``c * factor + 32`` in double precision."""
    ranged = readings.groupBy("location").agg(F.min("temp_c").alias("lo"), F.max("temp_c").alias("hi"))
    return ranged.select(
        "location",
        scale_temperature(F.col("lo"), factor).alias("min_f"),
        scale_temperature(F.col("hi"), factor).alias("max_f"),
    )


def count_alerts_per_station(alerts: DataFrame) -> DataFrame:
    """Alerts per verbatim station, every type included."""
    return (alerts.where(F.col("station").isNotNull())
            .groupBy("station").agg(F.count(F.lit(1)).alias("n_alerts")))


def alert_colors_by_station(alerts: DataFrame) -> DataFrame:
    """Green (exactly 'clear') and red alert counts per station."""
    red = is_red(F.col("alert_type"))
    return (alerts.where(F.col("station").isNotNull())
            .groupBy("station")
            .agg(F.count_if(~red).alias("n_green"), F.count_if(red).alias("n_red")))


def avg_temp_by_station(readings: DataFrame) -> DataFrame:
    """Mean temperature per station as a double; sums do not wrap."""
    return (readings.where(F.col("station").isNotNull())
            .groupBy("station")
            .agg(double_average(F.sum(F.col("temp_c").cast("bigint")), F.count(F.lit(1))).alias("avg_c")))


# -- queries over the alert-time join -----------------------------------------------

def alerts_with_running_stats_of(readings: DataFrame, alerts: DataFrame,
                                 segment_seconds: int = DAY) -> DataFrame:
    """Each alert with a prior reading, with its station's running stats at the alert's ts."""
    alerts = alerts.select("partition", "offset", "station", "ts", "alert_type")
    joined = join_stream_table_asof(readings.where(F.col("station").isNotNull()),
                                    alerts.where(F.col("station").isNotNull()),
                                    segment_seconds=segment_seconds)
    return joined.select(
        "partition", "offset", "station", "ts", "alert_type",
        "n_readings", "min_c", "max_c",
        double_average(F.col("sum_c"), F.col("n_readings")).alias("avg_c"),
        "sum_c",
    )


def min_temp_at_first_alert_of(joined: DataFrame) -> DataFrame:
    """Running minimum at each station's first joined alert; later readings never revise it."""
    return joined.groupBy("station").agg(first_by(F.col("min_c")).alias("min_c"))


def max_temp_at_first_hourly_alert_of(joined: DataFrame) -> DataFrame:
    """All-time running maximum at each station's first joined alert of every hour."""
    return (joined.withColumn("window_start", hour_start(F.col("ts")))
            .groupBy("station", "window_start")
            .agg(first_by(F.col("max_c")).alias("max_c")))


def avg_temp_at_last_hourly_alert_of(joined: DataFrame) -> DataFrame:
    """Single-precision running mean at each station's last joined alert of every hour."""
    mean = float_average(F.col("sum_c"), F.col("n_readings"))
    return (joined.withColumn("window_start", hour_start(F.col("ts")))
            .withColumn("avg_f", mean)
            .groupBy("station", "window_start")
            .agg(last_by(F.col("avg_f")).alias("avg_c")))


def latest_temp_and_alert_of(readings: DataFrame, alerts: DataFrame) -> DataFrame:
    """Table-table inner join of each station's latest temperature and latest alert type."""
    temps = last_per_key(readings.where(F.col("station").isNotNull()), ["station"], ["temp_c"])
    types = last_per_key(alerts.where(F.col("station").isNotNull()), ["station"], ["alert_type"])
    return temps.join(types, "station", "inner").select("station", "temp_c", "alert_type")


# -- (spark, tables_dir) forms ----------------------------------------------------------

def readings_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per station of the tables folder."""
    return count_readings_per_station(station_readings(spark, tables_dir))


def readings_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per location of the tables folder."""
    return count_readings_per_location(load_readings(spark, tables_dir))


def temp_range_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimum and maximum per station of the tables folder."""
    return temp_range_by_station(station_readings(spark, tables_dir))


def temp_range_per_location_scaled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-location range converted with the coded factor 1.9 (x 1.9 + 32)."""
    return temp_range_by_location_scaled(load_readings(spark, tables_dir), CODED_FACTOR)


def alerts_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts per station of the tables folder."""
    return count_alerts_per_station(station_alerts(spark, tables_dir))


def alert_colors_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Green and red alert counts per station of the tables folder."""
    return alert_colors_by_station(station_alerts(spark, tables_dir))


def avg_temp_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean temperature per station of the tables folder."""
    return avg_temp_by_station(station_readings(spark, tables_dir))


def joined_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert-time join of the tables folder; it leaves out repeated records itself."""
    return alerts_with_running_stats_of(station_readings(spark, tables_dir, deduplicate=False),
                                        station_alerts(spark, tables_dir, deduplicate=False))


def alerts_with_running_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each alert with its station's running statistics at the alert's time."""
    return joined_alerts(spark, tables_dir).drop("sum_c")


def min_temp_at_first_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's running minimum at its first joined alert."""
    return min_temp_at_first_alert_of(joined_alerts(spark, tables_dir))


def max_temp_at_first_hourly_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's running maximum at its first joined alert of every hour."""
    return max_temp_at_first_hourly_alert_of(joined_alerts(spark, tables_dir))


def avg_temp_at_last_hourly_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's single-precision running mean at its last joined alert of every hour."""
    return avg_temp_at_last_hourly_alert_of(joined_alerts(spark, tables_dir))


def latest_temp_and_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest temperature and latest alert type of stations having both."""
    return latest_temp_and_alert_of(station_readings(spark, tables_dir), station_alerts(spark, tables_dir))


# -- reference SQL (DuckDB, over views of the raw tables) --------------------------

_HOUR = "to_timestamp(floor(epoch(ts) / 3600) * 3600)"

READINGS_PER_STATION_SQL = PARSED_INPUTS_SQL + """
SELECT station, count(*)::BIGINT AS n_readings FROM station_readings GROUP BY station
"""

READINGS_PER_LOCATION_SQL = PARSED_INPUTS_SQL + """
SELECT location, count(*)::BIGINT AS n_readings FROM readings GROUP BY location
"""

TEMP_RANGE_PER_STATION_SQL = PARSED_INPUTS_SQL + """
SELECT station, min(temp_c) AS min_c, max(temp_c) AS max_c FROM station_readings GROUP BY station
"""

TEMP_RANGE_PER_LOCATION_SCALED_SQL = PARSED_INPUTS_SQL + """
SELECT location, min(temp_c)::DOUBLE * 1.9::DOUBLE + 32.0 AS min_f,
       max(temp_c)::DOUBLE * 1.9::DOUBLE + 32.0 AS max_f
FROM readings GROUP BY location
"""

ALERTS_PER_STATION_SQL = PARSED_INPUTS_SQL + """
SELECT station, count(*)::BIGINT AS n_alerts FROM station_alerts GROUP BY station
"""

ALERT_COLORS_PER_STATION_SQL = PARSED_INPUTS_SQL + """
SELECT station, count_if(alert_type = 'clear')::BIGINT AS n_green,
       count_if(alert_type <> 'clear')::BIGINT AS n_red
FROM station_alerts GROUP BY station
"""

AVG_TEMP_PER_STATION_SQL = PARSED_INPUTS_SQL + """
SELECT station, sum(temp_c::BIGINT)::DOUBLE / count(*) AS avg_c FROM station_readings GROUP BY station
"""

# The alert-time join: each alert with its station's stats over readings at or before its ts.
JOINED_ALERTS_SQL = """
, tagged AS (
    SELECT station, ts, 0 AS kind, "partition", "offset", temp_c, NULL::VARCHAR AS alert_type
    FROM station_readings
    UNION ALL
    SELECT station, ts, 1 AS kind, "partition", "offset", NULL::INTEGER, alert_type
    FROM station_alerts
), running AS (
    SELECT *,
           count(temp_c) OVER w AS n_readings,
           min(temp_c) OVER w AS min_c,
           max(temp_c) OVER w AS max_c,
           sum(temp_c::BIGINT) OVER w AS sum_c
    FROM tagged
    WINDOW w AS (PARTITION BY station ORDER BY ts, kind, "partition", "offset"
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), joined AS (
    SELECT "partition", "offset", station, ts, alert_type, n_readings::BIGINT AS n_readings,
           min_c, max_c, sum_c, sum_c::DOUBLE / n_readings AS avg_c
    FROM running WHERE kind = 1 AND n_readings > 0
)
"""

ALERTS_WITH_RUNNING_STATS_SQL = PARSED_INPUTS_SQL + JOINED_ALERTS_SQL + """
SELECT "partition", "offset", station, ts, alert_type, n_readings, min_c, max_c, avg_c FROM joined
"""

MIN_TEMP_AT_FIRST_ALERT_SQL = PARSED_INPUTS_SQL + JOINED_ALERTS_SQL + """
SELECT station, arg_min(min_c, (ts, "partition", "offset")) AS min_c FROM joined GROUP BY station
"""

MAX_TEMP_AT_FIRST_HOURLY_ALERT_SQL = PARSED_INPUTS_SQL + JOINED_ALERTS_SQL + f"""
SELECT station, {_HOUR} AS window_start, arg_min(max_c, (ts, "partition", "offset")) AS max_c
FROM joined GROUP BY station, window_start
"""

AVG_TEMP_AT_LAST_HOURLY_ALERT_SQL = PARSED_INPUTS_SQL + JOINED_ALERTS_SQL + f"""
SELECT station, {_HOUR} AS window_start,
       arg_max((sum_c::FLOAT / n_readings::FLOAT)::FLOAT, (ts, "partition", "offset")) AS avg_c
FROM joined GROUP BY station, window_start
"""

LATEST_TEMP_AND_ALERT_SQL = PARSED_INPUTS_SQL + """
, last_temp AS (
    SELECT station, arg_max(temp_c, (ts, "partition", "offset")) AS temp_c
    FROM station_readings GROUP BY station
), last_type AS (
    SELECT station, arg_max(alert_type, (ts, "partition", "offset")) AS alert_type
    FROM station_alerts GROUP BY station
)
SELECT t.station, t.temp_c, a.alert_type FROM last_temp t JOIN last_type a USING (station)
"""
