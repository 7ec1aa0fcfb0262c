"""The station queries on a small trace whose answers are worked out by hand."""

import pytest

from stationflow.plans import described, reports, stations
from stationflow.plans.parsing import parse_alerts, parse_readings
from tests.golden import envelopes, hour, to_set


@pytest.fixture(scope="module")
def inputs(spark):
    return parse_readings(envelopes(spark, "reading")), parse_alerts(envelopes(spark, "alert"))


def test_counts_and_ranges(inputs):
    r, a = inputs
    assert to_set(stations.count_readings_per_station(r)) == {("WS1", 4), ("WS2", 2), ("WS4", 1)}
    assert to_set(stations.count_readings_per_location(r)) == {
        ("Coimbra", 3), ("Guarda", 2), ("Miranda", 1), ("Viseu", 1)}
    assert to_set(stations.temp_range_by_station(r)) == {("WS1", -40, 33), ("WS2", -5, 0), ("WS4", 39, 39)}
    assert to_set(stations.count_alerts_per_station(a)) == {("WS1", 4), ("WS2", 1), ("WS3", 1)}
    assert to_set(stations.alert_colors_by_station(a)) == {("WS1", 1, 3), ("WS2", 1, 0), ("WS3", 0, 1)}
    assert to_set(stations.avg_temp_by_station(r)) == {("WS1", -4.25), ("WS2", -2.5), ("WS4", 39.0)}


def test_scaled_ranges_keep_double_arithmetic(inputs):
    r, _ = inputs
    coded = {row[0]: row[1:] for row in stations.temp_range_by_location_scaled(r, 1.9).collect()}
    assert coded["Coimbra"] == (-44.0, 94.69999999999999)
    assert coded["Guarda"] == (22.5, 32.0)
    assert coded["Miranda"] == (106.1, 106.1)
    assert coded["Viseu"] == (-6.0, -6.0)
    true_f = to_set(stations.temp_range_by_location_scaled(r, 1.8))
    assert true_f == {("Coimbra", -40.0, 91.4), ("Guarda", 23.0, 32.0), ("Miranda", 102.2, 102.2),
                      ("Viseu", -4.0, -4.0)}


def test_alert_time_join(inputs):
    r, a = inputs
    joined = stations.alerts_with_running_stats_of(r, a)
    # The 09:55 alert precedes every reading and is dropped; 11:10's reading is after every WS1 alert.
    assert {row.offset for row in joined.collect()} == {4, 7, 10, 13}
    assert to_set(stations.min_temp_at_first_alert_of(joined)) == {("WS1", 10), ("WS2", -5)}
    assert to_set(stations.max_temp_at_first_hourly_alert_of(joined)) == {
        ("WS1", hour(10), 10), ("WS1", hour(11), 33), ("WS2", hour(11), 0)}
    avg = {(row.station, row.window_start): row.avg_c
           for row in stations.avg_temp_at_last_hourly_alert_of(joined).collect()}
    assert avg == pytest.approx({("WS1", hour(10)): 7.6666665, ("WS1", hour(11)): 7.6666665,
                                 ("WS2", hour(11)): -2.5}, rel=1e-7)
    assert stations.avg_temp_at_last_hourly_alert_of(joined).schema["avg_c"].dataType.typeName() == "float"


def test_latest_pair_is_an_inner_join(inputs):
    r, a = inputs
    assert to_set(stations.latest_temp_and_alert_of(r, a)) == {("WS1", -40, "thunderstorm"), ("WS2", 0, "clear")}


def test_described_queries(inputs):
    r, a = inputs
    assert to_set(described.alerts_by_type(a)) == {
        ("blizzard", 1), ("clear", 2), ("drought", 1), ("hurricane", 1), ("thunderstorm", 1)}
    assert to_set(described.min_temp_of_red_stations_of(r, a)) == {("WS1", -40)}
    assert to_set(described.hourly_max_temp_of_alert_locations_of(r, a)) == {
        ("Coimbra", hour(10), 33), ("Coimbra", hour(11), -40), ("Guarda", hour(11), 0), ("Viseu", hour(10), -20)}
    assert to_set(described.min_temp_in_red_zones_of(r, a)) == {("WS1", -40)}
    assert to_set(described.hourly_avg_temp_of_red_stations_of(r, a)) == {
        ("WS1", hour(10), 7.666666667), ("WS1", hour(11), -40.0)}


def test_alerts_without_prior_reading(inputs):
    r, a = inputs
    rows = reports.alerts_without_prior_reading_of(r, a).collect()
    assert {(x.offset, x.station, x.has_later_reading) for x in rows} == {(1, "WS1", True), (8, "WS3", False)}


def test_station_summary(inputs):
    r, a = inputs
    rows = {row.station: row for row in reports.station_summary_of(r, a).collect()}
    assert set(rows) == {"WS1", "WS2", "WS3", "WS4"}
    assert rows["WS3"].n_readings == 0 and rows["WS3"].min_c is None and rows["WS3"].n_red == 1
    assert rows["WS1"].last_temp_c == -40 and rows["WS1"].last_alert_type == "thunderstorm"
    assert rows["WS4"].n_alerts == 0 and rows["WS4"].last_alert_type is None


def test_running_changelog_ends_at_totals(inputs):
    r, _ = inputs
    rows = reports.running_station_stats_of(r).collect()
    last = {x.station: x for x in rows if x.offset in (11, 12, 9)}
    assert (last["WS1"].n_readings, last["WS1"].min_c, last["WS1"].max_c, last["WS1"].sum_c) == (4, -40, 33, -17)
    assert last["WS2"].avg_c == -2.5
