"""Periods under red alert per location, with the temperatures measured meanwhile.

Alerts and readings of a location are put in one event order. The number of
clear alerts so far names the run a row belongs to, so an episode is a group
and needs no join of readings to time ranges. Running values are computed in
time segments, which spreads a location that holds most rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.functions.records import is_red
from stationflow.operators.running import offset_segment, segmented_running, time_segment
from stationflow.plans.parsing import PARSED_INPUTS_SQL, load_alerts, load_readings
from stationflow.session import stored

RUN_BLOCK = 65536


def red_alert_episodes_of(readings: DataFrame, alerts: DataFrame) -> DataFrame:
    """One row per unbroken run of red alerts at a location, numbered from 1.

    An episode lasts from its first alert to the clear alert after it. A reading
    comes before an alert of the same time, so one at the very start is not
    part of the episode and one at the very end is.
    """
    place = ["location", "ts", "partition", "offset"]
    events = (
        readings.select(*place, F.lit(0).alias("kind"), F.lit(None).cast("boolean").alias("red"), "temp_c")
        .unionByName(alerts.select(*place, F.lit(1).alias("kind"), is_red(F.col("alert_type")).alias("red"),
                                   F.lit(None).cast("int").alias("temp_c"))))
    red, clear = F.col("red"), ~F.col("red")
    running = segmented_running(
        events, keys=["location"], segment=time_segment(F.col("ts"), 3600), order=["ts", "kind", "partition", "offset"],
        aggregates={
            "n_clear": ("count", F.when(clear, F.lit(1))),
            "latest": ("max", F.when(red.isNotNull(), F.struct("ts", "partition", "offset", "red"))),
        })
    run = F.when(clear, F.col("n_clear") - 1).otherwise(F.col("n_clear"))  # a clear alert ends the run before it
    measured = F.when(F.col("latest.red"), F.col("temp_c"))
    episodes = running.groupBy("location", run.alias("run")).agg(
        F.min(F.when(red, F.col("ts"))).alias("started_at"), F.min(F.when(clear, F.col("ts"))).alias("ended_at"),
        F.count_if(red).alias("n_alerts"), F.count(measured).alias("n_readings"),
        F.min(measured).alias("min_c"), F.max(measured).alias("max_c"), F.avg(measured).alias("avg_c"),
    ).where(F.col("n_alerts") > 0)
    numbered = segmented_running(stored(episodes, "red-alert-episodes"), keys=["location"],
                                 segment=offset_segment(F.col("run"), RUN_BLOCK), order=["run"],
                                 aggregates={"episode": ("count", F.lit(1))})
    return numbered.select("location", "episode", "started_at", "ended_at", "n_alerts", "n_readings",
                           "min_c", "max_c", "avg_c")


def red_alert_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each location was under red alert each time, and how cold or warm it was."""
    return red_alert_episodes_of(load_readings(spark, tables_dir, deduplicate=False),
                                 load_alerts(spark, tables_dir, deduplicate=False))


RED_ALERT_EPISODES_SQL = PARSED_INPUTS_SQL + """
, marked AS (
    SELECT *, count(*) FILTER (WHERE color = 'green') OVER (
               PARTITION BY location ORDER BY ts, "partition", "offset" ROWS UNBOUNDED PRECEDING)
              - (color = 'green')::INTEGER AS run
    FROM alerts
), runs AS (
    SELECT location, run, min(ts) FILTER (WHERE color = 'red') AS started_at,
           min(ts) FILTER (WHERE color = 'green') AS ended_at, count(*) FILTER (WHERE color = 'red') AS n_alerts
    FROM marked GROUP BY location, run
), episodes AS (
    SELECT *, row_number() OVER (PARTITION BY location ORDER BY run) AS episode FROM runs WHERE n_alerts > 0
)
SELECT e.location, e.episode, e.started_at, e.ended_at, e.n_alerts, count(r.temp_c) AS n_readings,
       min(r.temp_c) AS min_c, max(r.temp_c) AS max_c, avg(r.temp_c) AS avg_c
FROM episodes e LEFT JOIN readings r
  ON r.location = e.location AND r.ts > e.started_at AND (e.ended_at IS NULL OR r.ts <= e.ended_at)
GROUP BY ALL
"""
