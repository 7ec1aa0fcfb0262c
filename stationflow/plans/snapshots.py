"""The published city list: current snapshot and snapshot-to-snapshot changes.

Each non-empty poll of the city-list topic is one snapshot (``snapshot_id``)
that replaces the whole list; empty polls publish nothing and so keep it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationflow.functions.records import city_reject_reason
from stationflow.sources.topics import read_table


def judged_cities(location_msgs: DataFrame) -> DataFrame:
    """The city-list records, unchanged, with the reason why a name is unusable, or null."""
    return location_msgs.withColumn("reason", city_reject_reason(F.col("city")))


def latest_snapshot_of(location_msgs: DataFrame) -> DataFrame:
    """The records of the highest snapshot_id with their position by offset, from 1; cities verbatim."""
    latest = location_msgs.agg(F.max("snapshot_id").alias("snapshot_id"))
    current = location_msgs.join(latest, "snapshot_id", "left_semi")
    by_offset = Window.partitionBy("snapshot_id").orderBy("offset")
    return current.select(F.row_number().over(by_offset).cast("int").alias("position"), "city", "snapshot_id", "offset")


def current_snapshot_of(location_msgs: DataFrame) -> DataFrame:
    """The current city list: position and name."""
    return latest_snapshot_of(location_msgs).select("position", "city")


def snapshot_changes_of(location_msgs: DataFrame) -> DataFrame:
    """Per snapshot: record count, distinct cities, and cities added and removed since the previous one.

    The previous snapshot is found on the (small) list of snapshot ids; the
    city sets are compared with one full outer join of (snapshot, city) pairs
    against the pairs of each snapshot's predecessor shifted onto it.
    """
    per_snapshot = location_msgs.groupBy("snapshot_id").agg(
        F.count(F.lit(1)).alias("n_records"), F.max("published_at").alias("published_at"))
    order = Window.orderBy("snapshot_id")
    succession = per_snapshot.select(
        "snapshot_id", F.lead("snapshot_id").over(order).alias("next_id"))
    cities = location_msgs.where(F.col("city").isNotNull()).select("snapshot_id", "city").distinct()
    carried = (cities.join(succession.where(F.col("next_id").isNotNull()), "snapshot_id")
               .select(F.col("next_id").alias("snapshot_id"), "city", F.lit(True).alias("before")))
    now = cities.withColumn("after", F.lit(True))
    diff = now.join(carried, ["snapshot_id", "city"], "full_outer")
    counts = diff.groupBy("snapshot_id").agg(
        F.count_if(F.col("after")).alias("n_cities"),
        F.count_if(F.col("after") & F.col("before").isNull()).alias("n_added"),
        F.count_if(F.col("before") & F.col("after").isNull()).alias("n_removed"))
    zero = F.lit(0).cast("bigint")
    return per_snapshot.join(counts, "snapshot_id", "left").select(
        "snapshot_id", "n_records",
        F.coalesce("n_cities", zero).alias("n_cities"),
        F.coalesce("n_added", zero).alias("n_added"),
        F.coalesce("n_removed", zero).alias("n_removed"),
        "published_at")


def consume_location_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current city list: the highest snapshot, numbered by offset."""
    return current_snapshot_of(read_table(spark, tables_dir, "location_msgs"))


def location_snapshot_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities added and removed from one snapshot to the next."""
    return snapshot_changes_of(read_table(spark, tables_dir, "location_msgs"))


CONSUME_LOCATION_SNAPSHOT_SQL = """
SELECT row_number() OVER (ORDER BY "offset")::INTEGER AS position, city
FROM location_msgs WHERE snapshot_id = (SELECT max(snapshot_id) FROM location_msgs)
"""

LOCATION_SNAPSHOT_CHANGES_SQL = """
WITH snaps AS (
    SELECT snapshot_id, count(*)::BIGINT AS n_records, max(published_at) AS published_at,
           lag(snapshot_id) OVER (ORDER BY snapshot_id) AS prev_id
    FROM location_msgs GROUP BY snapshot_id
), sets AS (
    SELECT DISTINCT snapshot_id, city FROM location_msgs WHERE city IS NOT NULL
)
SELECT s.snapshot_id, s.n_records,
       (SELECT count(*) FROM sets c WHERE c.snapshot_id = s.snapshot_id)::BIGINT AS n_cities,
       (SELECT count(*) FROM sets c WHERE c.snapshot_id = s.snapshot_id
          AND c.city NOT IN (SELECT p.city FROM sets p WHERE p.snapshot_id IS NOT DISTINCT FROM s.prev_id))::BIGINT
          AS n_added,
       (SELECT count(*) FROM sets p WHERE p.snapshot_id = s.prev_id
          AND p.city NOT IN (SELECT c.city FROM sets c WHERE c.snapshot_id = s.snapshot_id))::BIGINT AS n_removed,
       s.published_at
FROM snaps s
"""
