"""Continuous queries over file streams: stop, restart and re-delivery give the batch answers."""

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stationflow.plans import parsing
from stationflow.plans.parsing import parse_alerts, parse_readings
from stationflow.plans.reports import drop_late_readings_of, hourly_station_max_on_time_of, station_summary_of
from stationflow.sources.topics import ENVELOPE_SCHEMA
from stationflow.plans.trends import TREND_INIT, TREND_SCHEMA, trend_step
from stationflow.streaming import ingest, queries
from stationflow.streaming.stateful import fold_in_event_order
from stationflow.streaming.tables import UpsertTable, append_new_rows
from tests.golden import at, envelopes

# A late reading (older ts, higher offset) and a junk payload, made up for the test.
EXTRA_READINGS = [("WS1", "Coimbra:-50", "station-readings", 0, 14, at("10:05")),
                  ("WS2", "junk", "station-readings", 0, 15, at("11:30"))]


def _on_time_maxima(readings):
    return hourly_station_max_on_time_of(drop_late_readings_of(readings.where("station is not null")))


def _deliver(spark, folder, stream, offsets):
    rows = [r for r in envelopes(spark, stream, EXTRA_READINGS if stream == "reading" else ()).collect()
            if r.offset in offsets]
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_a_batch_reads_only_the_buckets_of_its_stations(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["station"], compact_every=2, bucket_by="station")
    for batch in range(4):
        table.apply(spark.createDataFrame([(f"WS{i}", batch) for i in range(100) if i % (batch + 1) == 0], "station string, n int"), batch)
    table.apply(table.current().limit(0), 4, deletes=spark.createDataFrame([("WS6",)], "station string"))
    one = spark.createDataFrame([("WS12",)], "station string")
    assert [tuple(r) for r in table.rows_of(one).collect()] == [("WS12", 3)]
    plan = table.rows_of(one)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(_bucket" in plan or "PartitionFilters: [(_bucket" in plan
    assert {r.station: r.n for r in table.current().collect()} == {
        f"WS{i}": max(b for b in range(4) if i % (b + 1) == 0) for i in range(100) if i != 6}
    assert table.rows_of(one.limit(0)).count() == 0


def test_only_touched_zones_and_stations_are_derived_anew(spark, tmp_path):
    root = str(tmp_path)
    at_ = lambda minute: at(f"10:{minute:02d}")
    polls = [([("WS1", "Faro", 5), ("WS2", "Beja", 7), ("WS3", "Faro", 9)], [("Faro", "hurricane")]),
             ([("WS2", "Beja", 3)], [("Beja", "drought")]), ([], [("Faro", "clear")]), ([("WS4", "Beja", 1)], [])]
    tables = [UpsertTable(spark, f"{root}/{name}", keys, bucket_by=bucket) for name, keys, bucket in
              (("pairs", ["station", "location"], "station"), ("zones", ["location"], None), ("result", ["station"], "station"))]
    results, written = [], []
    for i, (readings, alerts) in enumerate(polls):
        r_schema, a_schema = ingest.landing_schema("readings"), ingest.landing_schema("alerts")
        r = [{"station": s, "location": l, "temp_c": c, "ts": at_(i), "partition": 0, "offset": 10 * i + n} for n, (s, l, c) in enumerate(readings)]
        a = [{"station": "WS9", "location": l, "alert_type": t, "ts": at_(i), "partition": 0, "offset": 10 * i + n} for n, (l, t) in enumerate(alerts)]
        spark.createDataFrame([tuple(x.get(c) for c in r_schema.names) for x in r], r_schema).write.mode("append").parquet(f"{root}/r")
        spark.createDataFrame([tuple(x.get(c) for c in a_schema.names) for x in a], a_schema).write.mode("append").parquet(f"{root}/a")
        queries.red_zone_minimum(ingest.landing_stream(spark, f"{root}/r", "readings"), ingest.landing_stream(spark, f"{root}/a", "alerts"),
                                 *tables, f"{root}/ckpt").awaitTermination()
        results.append({row.station: row.min_c for row in tables[2].current().collect()})
        written.append({row.station for row in spark.read.parquet(f"{root}/result/log/_batch={i}").collect()})
    assert results == [{"WS1": 5, "WS3": 9}, {"WS1": 5, "WS3": 9, "WS2": 3}, {"WS2": 3}, {"WS2": 3, "WS4": 1}]
    assert written == [{"WS1", "WS3"}, {"WS2"}, {"WS1", "WS3"}, {"WS4"}]


def _without_last_commit(checkpoint):
    """A copy of a checkpoint as a crash leaves it: the last micro-batch ran, but was not committed."""
    last = max(int(n) for n in os.listdir(f"{checkpoint}/commits") if n.isdigit())
    copy = f"{checkpoint}-crashed"
    shutil.copytree(checkpoint, copy, ignore=lambda folder, names: [
        n for n in names if folder.endswith("/commits") and n in (str(last), f".{last}.crc")])
    return copy


# City lists made up for the test: the second poll spans two deliveries, the third is shorter.
CITY_POLLS = [[(1, 1, "Faro"), (2, 1, " Braga"), (3, 1, None), (4, 2, "Faro")],
              [(4, 2, "Faro"), (5, 2, "Porto\u3000"), (6, 2, ""), (7, 2, "Faro")],
              [(8, 3, "Lisboa"), (9, 3, "Beja")]]


def test_city_lists_are_landed_and_replace_each_other(spark, tmp_path):
    schema, root = ingest.landing_schema("locations"), str(tmp_path)
    table = UpsertTable(spark, f"{root}/list", ["position"])
    lists = []
    for rows in CITY_POLLS:
        spark.createDataFrame([(*row, at("10:00")) for row in rows], schema).coalesce(1).write.mode("append").parquet(f"{root}/topic")
        stream = spark.readStream.schema(schema).parquet(f"{root}/topic")
        ingest.start_ingest(stream, "locations", f"{root}/landing", f"{root}/quarantine", f"{root}/ckpt/ingest").awaitTermination()
        queries.location_snapshot(stream, table, f"{root}/ckpt/list").awaitTermination()
        lists.append([r.city for r in table.current().orderBy("position").collect()])
    assert lists == [["Faro"], ["Faro", "Porto\u3000", "", "Faro"], ["Lisboa", "Beja"]]
    landed = spark.read.schema(schema).parquet(f"{root}/landing").orderBy("offset").collect()
    assert [(r.offset, r.city) for r in landed] == [(1, "Faro"), (4, "Faro"), (6, ""), (7, "Faro"), (8, "Lisboa"), (9, "Beja")]
    rejects = spark.read.parquet(f"{root}/quarantine").orderBy("offset").collect()
    assert [(r.offset, r.city, r.reason) for r in rejects] == [
        (2, " Braga", "padded"), (3, None, "null_value"), (5, "Porto\u3000", "padded")]


def test_late_records_are_folded_in_event_order(spark, tmp_path):
    root, schema = str(tmp_path), ingest.landing_schema("readings")
    # (minute, temperature) made up for the test; 10:05 comes late, the last record only moves the watermark.
    deliveries = [[(0, 5), (10, 9)], [(5, 20), (12, 1)], [(59, 3)]]
    table, offset = UpsertTable(spark, f"{root}/trend", ["station"]), 0
    for rows in deliveries:
        records = []
        for minute, temp in rows:
            offset += 1
            record = {"station": "WS1", "location": "Faro", "temp_c": temp, "ts": at(f"10:{minute:02d}"), "partition": 0, "offset": offset}
            records.append(tuple(record.get(c) for c in schema.names))
        spark.createDataFrame(records, schema).coalesce(1).write.mode("append").parquet(f"{root}/readings")
        stream = fold_in_event_order(spark.readStream.schema(schema).parquet(f"{root}/readings"), "station", "ts", "20 minutes",
                                     ["ts", "partition", "offset"], TREND_INIT, trend_step, TREND_SCHEMA)
        queries.start_upserts(stream, table, f"{root}/ckpt").awaitTermination()
    assert [tuple(r) for r in table.current().collect()] == [("WS1", 4, 5, 1, 1, 2)]  # 5, 20, 9, 1


def test_arriving_records_are_dealt_out_once(spark, tmp_path):
    """Landing a delivery shuffles its rows once, also where it overlaps with what is there."""
    tracker, path = spark.sparkContext.statusTracker(), str(tmp_path / "landed")
    rows = lambda low, high: spark.range(low, high).selectExpr("cast(id % 2 as int) partition", "id offset", "repeat('x', 50) text")
    append_new_rows(spark, rows(0, 100).union(rows(0, 10)), path, ["partition", "offset"])
    spark.sparkContext.setJobGroup("overlap", "a delivery that repeats half of the last one")
    append_new_rows(spark, rows(50, 150), path, ["partition", "offset"])
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    stages = {s for job in tracker.getJobIdsForGroup("overlap") for s in tracker.getJobInfo(job).stageIds}
    assert sorted(r.offset for r in spark.read.parquet(path).collect()) == list(range(150))
    assert len(stages) <= 8  # of which one deals out rows: bounds, sample, shuffle, write


def test_appending_to_a_new_table_computes_each_row_once(spark, tmp_path):
    seen = spark.sparkContext.accumulator(0)

    def count(offset):
        seen.add(1)
        return offset

    rows = spark.range(1000).selectExpr("CAST(id % 3 AS INT) AS partition", "id AS offset")
    rows = rows.withColumn("value", F.udf(count, "long")("offset"))
    append_new_rows(spark, rows, str(tmp_path / "t"), ["partition", "offset"])
    assert seen.value == 1000
    assert spark.read.parquet(str(tmp_path / "t")).count() == 1000


def test_one_parse_tells_readings_and_alerts_from_rejects(spark):
    # Made-up payloads, valid and not.
    values = ["oslo:5", "oslo:+07", "oslo:-3:x", "oslo", "oslo:", ":", None, "oslo:1.5", "oslo: 5", "oslo:99999999999", "oslo:red", "", ":clear"]
    dump = spark.createDataFrame([("s", v, "t", 0, i, at("10:05")) for i, v in enumerate(values)], ENVELOPE_SCHEMA)
    for judge, parse, rejects in ((parsing.judged_readings, parsing.parse_readings, parsing.reading_rejects),
                                  (parsing.judged_alerts, parsing.parse_alerts, parsing.alert_rejects)):
        judged, valid, bad = judge(dump), parse(dump), rejects(dump)
        assert set(judged.where("reason IS NULL").select(*valid.columns).collect()) == set(valid.collect())
        assert set(judged.where("reason IS NOT NULL").withColumnRenamed("station", "key").select(*bad.columns).collect()) == set(bad.collect())
