"""Physical plans of the batch queries: JVM-side operators only, no pair-generating joins, pruned scans."""

import os

import pytest
from stationflow.plans import described, parsing, reports, snapshots, stations

BATCH_QUERIES = [
    parsing.load_readings, parsing.load_alerts, parsing.quarantined_readings, parsing.quarantined_alerts,
    stations.readings_per_station, stations.readings_per_location, stations.temp_range_per_station,
    stations.temp_range_per_location_scaled, stations.alerts_per_station, stations.alert_colors_per_station,
    stations.avg_temp_per_station, stations.alerts_with_running_stats, stations.min_temp_at_first_alert,
    stations.max_temp_at_first_hourly_alert, stations.avg_temp_at_last_hourly_alert,
    stations.latest_temp_and_alert, described.min_temp_of_red_stations,
    described.hourly_max_temp_of_alert_locations, described.min_temp_in_red_zones,
    described.hourly_avg_temp_of_red_stations, reports.station_summary, reports.location_summary,
    reports.hourly_station_stats, reports.alerts_without_prior_reading, reports.duplicate_delivery_report,
    reports.unknown_reading_locations, reports.late_reading_counts, reports.running_station_stats,
    reports.approx_distinct_stations_per_location, reports.approx_temp_median_per_station,
    snapshots.location_snapshot_changes,
]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "BroadcastNestedLoopJoin",
             "CartesianProduct"]


def _plan(df, capsys):
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=[q.__name__ for q in BATCH_QUERIES])
def test_plan_stays_in_the_jvm_without_pair_joins(spark, data_dir, query, capsys):
    plan = _plan(query(spark, os.path.join(data_dir, "sf0.001")), capsys)
    for operator in FORBIDDEN:
        assert operator not in plan


def test_narrow_query_prunes_the_scan(spark, data_dir, capsys):
    plan = _plan(stations.readings_per_station(spark, os.path.join(data_dir, "sf0.001")), capsys)
    read_schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read_schemas and all("timestamp" not in line for line in read_schemas)


def test_records_are_dealt_out_before_they_are_sorted(spark, data_dir, capsys):
    plan = _plan(parsing.load_readings(spark, os.path.join(data_dir, "sf0.001")), capsys).split("(1) Scan")[0]
    assert plan.count("Exchange") == 1
    assert "Sort" in plan.split("Exchange")[0] and "Sort" not in plan.split("Exchange")[1]
