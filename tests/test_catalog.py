"""Version history against DuckDB, and city names against plain Python."""

import os
from collections import Counter

import duckdb
import pytest

from stationflow.plans import catalog
from stationflow.plans.parsing import load_alerts, load_readings


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip("no such tables here")
    return path


def test_history_matches_sql(spark, folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("station_temps", "temp_updates"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    plain = lambda rows: sorted((tuple(str(x).removesuffix("+00:00") for x in r) for r in rows))
    assert plain(catalog.station_temps_history(spark, folder).collect()) == plain(
        con.execute(catalog.STATION_TEMPS_HISTORY_SQL).fetchall())


def test_cities_join_all_spellings(spark, folder):
    assert {catalog.city_key(x) for x in ("Évora", "evora　", " EVORA", "Évora")} == {"evora"}
    rows = {r["city_key"]: r for r in catalog.unify_city_names(spark, folder).collect()}
    readings = Counter(catalog.city_key(r[0]) for r in load_readings(spark, folder).select("location").collect())
    alerts = Counter(catalog.city_key(r[0]) for r in load_alerts(spark, folder).select("location").collect())
    assert {k: r["n_readings"] for k, r in rows.items() if r["n_readings"]} == readings
    assert {k: r["n_alerts"] for k, r in rows.items() if r["n_alerts"]} == alerts
    cities = spark.read.parquet(f"{folder}/locations.parquet").collect()
    assert sum(r["n_db_rows"] for r in rows.values()) == len(cities)
    assert all(rows[catalog.city_key(c["city"])]["location_id"] <= c["id"] for c in cities)
