"""Temperature trend per station: an ordered fold over each station's readings.

The fold counts readings and how often the temperature rose or fell from one
reading to the next in event order. Its ``combine`` joins two consecutive
stretches of readings, so the fold runs segment by segment in parallel
(``operators.fold``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationflow.operators.fold import State, fold_by_key
from stationflow.plans.parsing import station_readings

TREND_SCHEMA = T.StructType([
    T.StructField("n_readings", T.LongType()),
    T.StructField("first_c", T.IntegerType()),
    T.StructField("last_c", T.IntegerType()),
    T.StructField("n_rises", T.LongType()),
    T.StructField("n_falls", T.LongType()),
])

TREND_INIT = {"n_readings": 0, "first_c": None, "last_c": None, "n_rises": 0, "n_falls": 0}


def trend_step(acc: State, row: dict) -> State:
    """Count the readings and how often the temperature rose or fell from the previous one."""
    temp = int(row["temp_c"])
    prev = acc["last_c"]
    return {
        "n_readings": acc["n_readings"] + 1,
        "first_c": acc["first_c"] if acc["first_c"] is not None else temp,
        "last_c": temp,
        "n_rises": acc["n_rises"] + (1 if prev is not None and temp > prev else 0),
        "n_falls": acc["n_falls"] + (1 if prev is not None and temp < prev else 0),
    }


def trend_combine(a: State, b: State) -> State:
    """Join two consecutive stretches: the step between them counts once."""
    if not b["n_readings"]:
        return a
    if not a["n_readings"]:
        return dict(b)
    between = b["first_c"] - a["last_c"]
    return {
        "n_readings": a["n_readings"] + b["n_readings"],
        "first_c": a["first_c"],
        "last_c": b["last_c"],
        "n_rises": a["n_rises"] + b["n_rises"] + (1 if between > 0 else 0),
        "n_falls": a["n_falls"] + b["n_falls"] + (1 if between < 0 else 0),
    }


def temperature_trend(readings: DataFrame) -> DataFrame:
    """Per station: readings, first and last temperature, and rises and falls between readings."""
    return fold_by_key(
        readings.where(F.col("station").isNotNull()).select("station", "temp_c", "ts", "partition", "offset"),
        key="station", order=["ts", "partition", "offset"], init=TREND_INIT,
        step=trend_step, combine=trend_combine, state_schema=TREND_SCHEMA)


def fold_temperature_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The temperature trend fold over the tables folder's readings."""
    return temperature_trend(station_readings(spark, tables_dir))
