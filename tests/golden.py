"""A small made-up trace of station records with known answers, shared by the tests.

Times are UTC on 2024-01-01. Readings and alerts sit on two topics, one
partition each; the sequence number is the offset.
"""

import datetime as dt

from pyspark.sql import functions as F

from stationflow.sources.topics import ENVELOPE_SCHEMA

# (offset, hh:mm, stream, key, value); made up for the tests.
TRACE = [
    (1, "09:55", "alert", "WS1", "Coimbra:blizzard"),
    (2, "10:00", "reading", "WS1", "Coimbra:10"),
    (3, "10:05", "reading", "WS2", "Guarda:-5"),
    (4, "10:10", "alert", "WS1", "Coimbra:clear"),
    (5, "10:20", "reading", "WS1", "Viseu:-20"),
    (6, "10:25", "reading", "WS1", "Coimbra:33"),
    (7, "10:30", "alert", "WS1", "Viseu:hurricane"),
    (8, "10:40", "alert", "WS3", "Lousa:drought"),
    (9, "10:50", "reading", "WS4", "Miranda:39"),
    (10, "11:00", "alert", "WS1", "Coimbra:thunderstorm"),
    (11, "11:10", "reading", "WS1", "Coimbra:-40"),
    (12, "11:15", "reading", "WS2", "Guarda:0"),
    (13, "11:20", "alert", "WS2", "Guarda:clear"),
]


def at(hhmm):
    h, m = map(int, hhmm.split(":"))
    return dt.datetime(2024, 1, 1, h, m, tzinfo=dt.timezone.utc)


def hour(h):
    return dt.datetime(2024, 1, 1, h, 0)


def envelopes(spark, stream, extra=()):
    topic = "station-readings" if stream == "reading" else "station-alerts"
    rows = [(k, v, topic, 0, off, at(t)) for off, t, s, k, v in TRACE if s == stream]
    rows += [r for r in extra]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def to_set(df, round_to=9):
    out = set()
    for row in df.collect():
        vals = []
        for v in row:
            if isinstance(v, float):
                v = round(v, round_to)
            if isinstance(v, dt.datetime) and v.tzinfo is not None:
                v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
            vals.append(v)
        out.add(tuple(vals))
    return out
