"""Jobs that write tables or topics: what they return is what was written."""

import os

from stationflow import session
from stationflow.plans import parsing


def _written(spark, name):
    """Latest run's folder of a job."""
    folder = f"{session.checkpoint_root(spark).removeprefix('file:')}/stationflow/{name}"
    return max((f"{folder}/{run}" for run in os.listdir(folder)), key=os.path.getmtime)


def test_readings_are_landed_and_the_rest_quarantined(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    landed = parsing.readings_query(spark, tables)
    rejected = spark.read.parquet(_written(spark, "quarantine-readings"))
    records = parsing.read_dump(spark, tables, "reading_msgs").select("partition", "offset").distinct()
    assert spark.read.parquet(_written(spark, "landing-readings")).count() == landed.count()
    assert landed.count() + rejected.count() == records.count() and rejected.count() > 0
