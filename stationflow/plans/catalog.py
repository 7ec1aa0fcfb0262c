"""Reference data kept over time: versions of stored temperatures, and one list of city names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationflow.functions.records import WHITE_SPACE
from stationflow.operators.fold import ship_by_value
from stationflow.plans.database import rejected_changes, usable_changes
from stationflow.plans.parsing import load_alerts, load_readings
from stationflow.session import stored


def temperature_history_of(temps: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of each stored temperature: the table's row, then its changes by offset.

    ``valid_to`` is the next version's change time, null for the current one.
    """
    columns = ["id", "weather_station", "temperature", "updated_at"]
    first = temps.select(*columns, F.lit(None).cast("long").alias("offset"))
    later = usable_changes(changes.dropDuplicates(["offset"])).select(*columns, "offset")
    by_id = Window.partitionBy("id").orderBy(F.col("offset").asc_nulls_first())
    return first.unionByName(later).select(
        "id", F.row_number().over(by_id).cast("long").alias("version"), "weather_station", "temperature",
        F.col("updated_at").alias("valid_from"), F.lead("updated_at").over(by_id).alias("valid_to"))


def station_temps_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the history of stored temperatures, and a quarantine of changes that lack a required value."""
    changes = spark.read.parquet(f"{tables_dir}/temp_updates.parquet")
    stored(rejected_changes(changes), "quarantine-temp-updates")
    temps = spark.read.parquet(f"{tables_dir}/station_temps.parquet")
    return stored(temperature_history_of(temps, changes), "station-temps-history")


def city_key(name: str) -> str:
    """A city name without accents, case and outer white space."""
    plain = "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c) != "Mn")
    return plain.lower().strip(WHITE_SPACE)


def _city_keys(names: pd.Series) -> pd.Series:
    return names.map(city_key)


def unified_cities_of(locations: DataFrame, listed: DataFrame, readings: DataFrame, alerts: DataFrame) -> DataFrame:
    """One row per city key, with where its names occur and the lowest id in ``locations``.

    Inputs are first counted per verbatim name, so only distinct names reach Python.
    """
    inputs = {"n_db_rows": (locations, "city"), "n_list_records": (listed, "city"),
              "n_readings": (readings, "location"), "n_alerts": (alerts, "location")}
    names = None
    for count, (rows, column) in inputs.items():
        least = F.min("id") if count == "n_db_rows" else F.lit(None)
        part = (rows.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("name"))
                .agg(F.count("*").alias("n"), least.cast("long").alias("location_id"))
                .select("name", "location_id", *[(F.col("n") if c == count else F.lit(0)).cast("long").alias(c) for c in inputs]))
        names = part if names is None else names.unionByName(part)
    sums = [F.sum(c).alias(c) for c in inputs]
    ship_by_value(city_key)
    keys = F.pandas_udf(_city_keys, "string")
    return (names.groupBy("name").agg(F.min("location_id").alias("location_id"), *sums)
            .withColumn("city_key", keys("name")).groupBy("city_key")
            .agg(F.min("location_id").alias("location_id"), F.count("*").alias("n_names"), *sums))


def unify_city_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One list of the cities in the database, the published lists, readings and alerts."""
    table = lambda name: spark.read.parquet(f"{tables_dir}/{name}.parquet")
    return unified_cities_of(table("locations"), table("location_msgs"), load_readings(spark, tables_dir),
                             load_alerts(spark, tables_dir))


STATION_TEMPS_HISTORY_SQL = """
WITH versions AS (
    SELECT id, weather_station, temperature, updated_at, -1 AS "offset" FROM station_temps
    UNION ALL
    SELECT DISTINCT id, weather_station, temperature, updated_at, "offset" FROM temp_updates
    WHERE weather_station IS NOT NULL AND temperature IS NOT NULL
)
SELECT id, row_number() OVER w AS version, weather_station, temperature, updated_at AS valid_from,
       lead(updated_at) OVER w AS valid_to
FROM versions WINDOW w AS (PARTITION BY id ORDER BY "offset")
"""
