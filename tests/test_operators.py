"""Operators against brute-force versions on small inputs built here."""

import datetime as dt
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from stationflow.functions.records import int32_bytes, int64_bytes, map_values, time_window
from stationflow.sources.topics import broker_range, trace_lines
from stationflow.plans.parsing import alert_rejects, parse_alerts, parse_readings, reading_rejects
from stationflow.plans.reports import approx_distinct_stations_of, approx_temp_median_of
from stationflow.plans.trends import TREND_INIT, temperature_trend, trend_step
from stationflow.sources.topics import ENVELOPE_SCHEMA

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _readings(spark, n=3000, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        # One station holds most rows; timestamps tie often, offsets are unique.
        station = "HOT" if rng.random() < 0.6 else f"S{rng.randint(1, 20)}"
        ts = BASE + dt.timedelta(seconds=rng.randint(0, 6 * 3600) // 7 * 7)
        rows.append((station, f"L{rng.randint(1, 5)}", rng.randint(-40, 39), ts, rng.randint(0, 2), i))
    return spark.createDataFrame(rows, "station string, location string, temp_c int, ts timestamp, "
                                       "partition int, offset long")


def test_fold_by_runs_equals_sequential_fold(spark):
    df = _readings(spark, n=1500, seed=11).repartition(3)
    got = {r.station: r.asDict() for r in temperature_trend(df).collect()}
    pdf = df.toPandas().sort_values(["ts", "partition", "offset"], kind="mergesort")
    for station, grp in pdf.groupby("station"):
        acc = dict(TREND_INIT)
        for row in grp.to_dict("records"):
            acc = trend_step(acc, row)
        assert {k: got[station][k] for k in acc} == acc


def test_parse_edge_cases(spark):
    # Payloads made up for the test, one per rule.
    values = {
        1: None, 2: "Coimbra", 3: "Coimbra:", 4: "Coimbra:1.5", 5: "Coimbra: 12", 6: "Coimbra:2147483648",
        7: "Coimbra:+12", 8: "Coimbra:12:x", 9: ":12", 10: "Coimbra:-2147483648", 11: "Coimbra:１２",
        12: "Coimbra:abc", 13: "Coimbra:-", 15: "Coimbra:12\n", 16: "Coimbra:99999999999999999999",
        17: "Coimbra:+-1", 18: "Coimbra:\t12",
    }
    rows = [("WS1", v, "station-readings", 0, k, BASE) for k, v in values.items()]
    rows.append((None, "Coimbra:5", "station-readings", 0, 14, BASE))
    rows.append(("WS1", "Coimbra:+12", "station-readings", 0, 7, BASE))  # a repeated dump row
    env = spark.createDataFrame(rows, ENVELOPE_SCHEMA)
    good = {r.offset: (r.station, r.location, r.temp_c) for r in parse_readings(env).collect()}
    assert good == {7: ("WS1", "Coimbra", 12), 8: ("WS1", "Coimbra", 12), 9: ("WS1", "", 12),
                    10: ("WS1", "Coimbra", -2147483648), 14: (None, "Coimbra", 5)}
    bad = {r.offset: r.reason for r in reading_rejects(env).collect()}
    assert bad == {1: "null_value", 2: "missing_field", 3: "missing_field", 4: "not_integer",
                   5: "not_integer", 6: "out_of_range", 11: "not_integer", 12: "not_integer", 13: "not_integer",
                   15: "not_integer", 16: "out_of_range", 17: "not_integer", 18: "not_integer"}


def test_alert_colours_are_case_and_space_sensitive(spark):
    values = {1: "A:clear", 2: "A:Clear", 3: "A:clear ", 4: "A:fog", 5: "A:", 6: "A", 7: None,
              8: "A:hurricane:level=2"}
    env = spark.createDataFrame([("WS1", v, "station-alerts", 0, k, BASE) for k, v in values.items()],
                                ENVELOPE_SCHEMA)
    colours = {r.offset: (r.alert_type, r.color) for r in parse_alerts(env).collect()}
    assert colours == {1: ("clear", "green"), 2: ("Clear", "red"), 3: ("clear ", "red"), 4: ("fog", "red"),
                       8: ("hurricane", "red")}
    assert {r.offset: r.reason for r in alert_rejects(env).collect()} == {
        5: "missing_field", 6: "missing_field", 7: "null_value"}


def test_approximations_stay_within_stated_error(spark):
    df = _readings(spark, n=4000, seed=5)
    exact = df.groupBy("location").agg(F.count_distinct("station").alias("exact"))
    est = approx_distinct_stations_of(df).join(exact, "location").collect()
    assert all(abs(r.est_stations - r.exact) <= 0.05 * r.exact for r in est)
    med = approx_temp_median_of(df).collect()
    pdf = df.toPandas()
    for r in med:
        vals = sorted(pdf[pdf.station == r.station].temp_c)
        n = len(vals)
        target = -(-n // 2)
        positions = [i + 1 for i, v in enumerate(vals) if v == r.median_c]
        slack = max(1, 0.01 * n)
        assert positions and min(abs(p - target) for p in positions) <= slack


def test_wire_values_windows_and_trace(spark):
    df = spark.createDataFrame([("WS1", -5, 3, BASE.replace(hour=10, minute=59))],
                               "key string, v int, n long, ts timestamp")
    row = df.select(int32_bytes(F.col("v")).alias("i32"), int64_bytes(F.col("n")).alias("i64"),
                    time_window(F.col("ts"), "60 minutes", "30 minutes").alias("w")).collect()[0]
    assert bytes(row.i32) == (-5).to_bytes(4, "big", signed=True)
    assert bytes(row.i64) == (3).to_bytes(8, "big", signed=True)
    assert row.w.end - row.w.start == dt.timedelta(hours=1)
    doubled = map_values(df, "v", lambda c: c * 2, "v2").collect()[0]
    assert doubled.v2 == -10
    lines = trace_lines(df.select("key", F.col("v").cast("string").alias("value")), 3).collect()
    assert lines[0].value == "-3- Outgoing record - key WS1 value -5"
    wire = trace_lines(df.select("key", int32_bytes(F.col("v")).alias("value")), 7, int_width=4).collect()
    assert wire[0].value == "-7- Outgoing record - key WS1 value -5"
    text = trace_lines(df.select("key", F.lit("Min 1/Max 2").cast("binary").alias("value")), 3).collect()
    assert text[0].value == "-3- Outgoing record - key WS1 value Min 1/Max 2"


def test_broker_scans_name_their_offset_ranges():
    assert broker_range("host:9092", ["a", "b"]) == {
        "kafka.bootstrap.servers": "host:9092", "subscribe": "a,b", "startingOffsets": "earliest", "endingOffsets": "latest"}
    ranged = broker_range("host:9092", ["a"], start={"a": {1: 5, 0: 7}}, end={"a": {0: 9, 1: 6}}, tasks=40)
    assert ranged["startingOffsets"] == '{"a": {"0": 7, "1": 5}}' and ranged["endingOffsets"] == '{"a": {"0": 9, "1": 6}}'
    assert ranged["minPartitions"] == "40"
