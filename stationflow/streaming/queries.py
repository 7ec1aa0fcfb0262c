"""Continuous station queries over the typed landing streams.

Each function starts one streaming query with its own checkpoint and returns
the ``StreamingQuery``. Stateful aggregations run in ``update`` mode, so a
key's new value is emitted as soon as it changes, and their keyed state lives
in the checkpoint and survives a restart. Results go to an ``UpsertTable``
(exactly once per micro-batch) or to a result topic.

Joins of two keyed tables cannot be two streaming aggregates joined together,
so both inputs are tagged, unioned and aggregated once per key; a key is
emitted when both sides are present. Queries whose answer can retract (a zone
turning green) or whose join is point-in-time keep their tables explicitly and
recompute only the keys a micro-batch touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stationflow.functions.records import double_average, event_order, hour_start, is_red
from stationflow.plans.snapshots import latest_snapshot_of
from stationflow.streaming.tables import UpsertTable, read_if_exists

READING, ALERT = 0, 1


def start_batches(df: DataFrame, handler, checkpoint: str, trigger: dict | None,
                  mode: str = "update") -> StreamingQuery:
    """Run ``handler(batch, batch_id)`` on every micro-batch, with progress kept in ``checkpoint``.

    The default trigger processes everything available, then stops.
    """
    writer = df.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_upserts(rows: DataFrame, table: UpsertTable, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Upsert an update-mode stream of keyed rows into ``table``, once per micro-batch."""
    return start_batches(rows, lambda batch, batch_id: table.apply(batch, batch_id), checkpoint, trigger)


def tagged_union(readings: DataFrame, alerts: DataFrame) -> DataFrame:
    """Readings and alerts as one stream with a ``kind`` tag and both value columns."""
    r = readings.select("station", "location", "ts", "partition", "offset", "temp_c",
                        F.lit(None).cast("string").alias("alert_type"), F.lit(READING).alias("kind"))
    a = alerts.select("station", "location", "ts", "partition", "offset",
                      F.lit(None).cast("int").alias("temp_c"), "alert_type", F.lit(ALERT).alias("kind"))
    return r.unionByName(a)


def station_stats(readings: DataFrame, table: UpsertTable, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Per-station count, min, max and mean, upserted on every change."""
    stats = (readings.where(F.col("station").isNotNull()).groupBy("station").agg(
        F.count(F.lit(1)).alias("n_readings"), F.min("temp_c").alias("min_c"), F.max("temp_c").alias("max_c"),
        F.sum(F.col("temp_c").cast("bigint")).alias("sum_c")))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.apply(batch.select("station", "n_readings", "min_c", "max_c",
                                 double_average(F.col("sum_c"), F.col("n_readings")).alias("avg_c")), batch_id)

    return start_batches(stats, upsert, checkpoint, trigger)


def station_changelog(readings: DataFrame, topic_path: str, checkpoint: str, topic: str = "station-changelog",
                      trigger: dict | None = None) -> StreamingQuery:
    """Every change of a station's count, range and mean, as keyed text records on a result topic."""
    stats = (readings.where(F.col("station").isNotNull()).groupBy("station").agg(
        F.count(F.lit(1)).alias("n"), F.min("temp_c").alias("lo"), F.max("temp_c").alias("hi"),
        F.sum(F.col("temp_c").cast("bigint")).alias("total")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        value = F.format_string("count=%d min=%d max=%d mean=%s", "n", "lo", "hi",
                                double_average(F.col("total"), F.col("n")).cast("string"))
        (batch.select(F.col("station").alias("key"), value.alias("value"))
         .write.mode("overwrite").parquet(f"{topic_path}/topic={topic}/batch={batch_id}"))

    return start_batches(stats, publish, checkpoint, trigger)


def latest_temp_and_alert(readings: DataFrame, alerts: DataFrame, table: UpsertTable, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Table-table join of latest temperature and latest alert type, re-emitted on either change."""
    both = tagged_union(readings, alerts).where(F.col("station").isNotNull())
    order = event_order()
    latest = both.groupBy("station").agg(
        F.max_by("temp_c", F.when(F.col("kind") == READING, order)).alias("temp_c"),
        F.max_by("alert_type", F.when(F.col("kind") == ALERT, order)).alias("alert_type"),
        F.count_if(F.col("kind") == READING).alias("n_r"), F.count_if(F.col("kind") == ALERT).alias("n_a"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.apply(batch.where((F.col("n_r") > 0) & (F.col("n_a") > 0))
                    .select("station", "temp_c", "alert_type"), batch_id)

    return start_batches(latest, upsert, checkpoint, trigger)


def min_temp_of_red_stations(readings: DataFrame, alerts: DataFrame, table: UpsertTable, checkpoint: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """All-time minimum of stations with a red alert, emitted from the first red alert on."""
    both = tagged_union(readings, alerts).where(F.col("station").isNotNull())
    agg = both.groupBy("station").agg(
        F.min("temp_c").alias("min_c"),
        F.count_if(F.col("kind") == READING).alias("n_r"),
        F.count_if((F.col("kind") == ALERT) & is_red(F.col("alert_type"))).alias("n_red"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.apply(batch.where((F.col("n_r") > 0) & (F.col("n_red") > 0)).select("station", "min_c"), batch_id)

    return start_batches(agg, upsert, checkpoint, trigger)


def _hourly(both: DataFrame, max_lateness: str | None) -> tuple[DataFrame, object]:
    """Watermark (when a lateness bound is accepted) and the hour window to group by.

    Grouping by the event-time window lets Spark drop a window's state once
    the watermark passes its end; without ``max_lateness`` nothing is dropped
    and state is kept for every hour.
    """
    if max_lateness:
        both = both.withWatermark("ts", max_lateness)
    return both, F.window("ts", "1 hour").alias("hour")


def hourly_max_of_alert_locations(readings: DataFrame, alerts: DataFrame, table: UpsertTable, checkpoint: str,
                                  trigger: dict | None = None, max_lateness: str | None = None) -> StreamingQuery:
    """Hourly maximum per location with an alert in that hour; by default no record is dropped as late."""
    both, hour = _hourly(tagged_union(readings, alerts), max_lateness)
    agg = both.groupBy("location", hour).agg(
        F.max("temp_c").alias("max_c"),
        F.count_if(F.col("kind") == READING).alias("n_r"), F.count_if(F.col("kind") == ALERT).alias("n_a"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.apply(batch.where((F.col("n_r") > 0) & (F.col("n_a") > 0))
                    .select("location", F.col("hour.start").alias("window_start"), "max_c"), batch_id)

    return start_batches(agg, upsert, checkpoint, trigger)


def hourly_avg_of_red_stations(readings: DataFrame, alerts: DataFrame, table: UpsertTable, checkpoint: str,
                               trigger: dict | None = None, max_lateness: str | None = None) -> StreamingQuery:
    """Hourly mean per station with a red alert in that hour; by default no record is dropped as late."""
    both, hour = _hourly(tagged_union(readings, alerts).where(F.col("station").isNotNull()), max_lateness)
    agg = both.groupBy("station", hour).agg(
        F.sum(F.col("temp_c").cast("bigint")).alias("sum_c"),
        F.count_if(F.col("kind") == READING).alias("n_r"),
        F.count_if((F.col("kind") == ALERT) & is_red(F.col("alert_type"))).alias("n_red"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.apply(batch.where((F.col("n_r") > 0) & (F.col("n_red") > 0)).select(
            "station", F.col("hour.start").alias("window_start"),
            double_average(F.col("sum_c"), F.col("n_r")).alias("avg_c")), batch_id)

    return start_batches(agg, upsert, checkpoint, trigger)


def hourly_max_with_watermark(readings: DataFrame, output: str, checkpoint: str, delay: str = "0 seconds",
                              trigger: dict | None = None) -> StreamingQuery:
    """Hourly maximum per station over on-time readings: windows close at the watermark.

    Spark's watermark is global and trails the latest event time by ``delay``;
    records behind it are dropped and each window is written once, when it closes.
    """
    windowed = (readings.where(F.col("station").isNotNull()).withWatermark("ts", delay)
                .groupBy(F.window("ts", "1 hour"), "station")
                .agg(F.max("temp_c").alias("max_c"), F.count(F.lit(1)).alias("n_readings"))
                .select("station", F.col("window.start").alias("window_start"), "max_c", "n_readings"))
    writer = (windowed.writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", checkpoint).option("path", output))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _combine_stats(a: DataFrame, b: DataFrame, keys) -> DataFrame:
    """Merge two tables of (n_readings, min_c, max_c, sum_c) per key."""
    both = a.unionByName(b)
    return both.groupBy(*keys).agg(
        F.sum("n_readings").alias("n_readings"), F.min("min_c").alias("min_c"),
        F.max("max_c").alias("max_c"), F.sum("sum_c").alias("sum_c"))


def station_hours(table: UpsertTable) -> UpsertTable:
    """The table of hourly station stats that belongs to an as-of table."""
    return UpsertTable(table.spark, f"{table.path}-hours", ["station", "hour"], bucket_by="station")


def red_zone_minimum(readings: DataFrame, alerts: DataFrame, pairs: UpsertTable, zones: UpsertTable,
                     table: UpsertTable, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Minimum per station over readings in red zones, with retraction.

    Keeps three tables: the minimum per (station, location), each location's
    latest alert, and an index from a location to its stations. A micro-batch
    lowers pair minima and moves zone status forward in event order. Only the
    stations it has readings of, and those that the index names for locations
    whose status changed, are derived anew: changed rows are upserted, and
    stations without a red-zone reading any more deleted. With ``pairs`` and
    ``table`` bucketed by station, only these stations' buckets are read.
    """
    places = UpsertTable(pairs.spark, f"{pairs.path}-places", ["location", "station"], bucket_by="location")
    rows_of = lambda kept, keys, before=None: kept.rows_of(keys, before) if kept.bucket_by else kept.current(before)
    both = tagged_union(readings, alerts)

    def update(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            new_pairs = (batch.where((F.col("kind") == READING) & F.col("station").isNotNull())
                         .groupBy("station", "location").agg(F.min("temp_c").alias("min_c"))).persist()
            old_pairs = rows_of(pairs, new_pairs, batch_id)
            if old_pairs is not None:
                merged = (new_pairs.join(old_pairs.withColumnRenamed("min_c", "old"), ["station", "location"], "left")
                          .select("station", "location", F.least("min_c", "old").alias("min_c")))
            else:
                merged = new_pairs
            pairs.apply(merged, batch_id)
            places.apply(new_pairs.select("location", "station"), batch_id)

            new_zones = (batch.where(F.col("kind") == ALERT).groupBy("location").agg(
                F.max_by(F.struct("alert_type", "ts", "partition", "offset"), event_order()).alias("z"))
                .select("location", "z.*"))
            old_zones = zones.current(before=batch_id)
            if old_zones is not None:
                cand = new_zones.unionByName(old_zones.join(new_zones.select("location"), "location", "left_semi"))
                new_zones = cand.groupBy("location").agg(
                    F.max_by(F.struct("alert_type", "ts", "partition", "offset"), event_order()).alias("z")
                ).select("location", "z.*")
            zones.apply(new_zones, batch_id)

            is_now = zones.current().where(is_red(F.col("alert_type"))).select("location")
            changed_zones = is_now
            if old_zones is not None:
                was = old_zones.where(is_red(F.col("alert_type"))).select("location")
                changed_zones = is_now.join(was, "location", "left_anti").union(was.join(is_now, "location", "left_anti"))
            touched = (new_pairs.select("station").union(places.rows_of(changed_zones).select("station"))
                       .distinct().persist())
            mins = (rows_of(pairs, touched).join(touched, "station", "left_semi").join(is_now, "location", "left_semi")
                    .groupBy("station").agg(F.min("min_c").alias("min_c"))).persist()
            before = rows_of(table, touched, batch_id)
            if before is None:
                table.apply(mins, batch_id)
            else:
                changed = mins.join(before, ["station", "min_c"], "left_anti")
                gone = before.join(touched, "station", "left_semi").select("station").join(mins, "station", "left_anti")
                table.apply(changed, batch_id, deletes=gone)
            for kept in (new_pairs, touched, mins):
                kept.unpersist()
        finally:
            batch.unpersist()

    return start_batches(both, update, checkpoint, trigger, mode="append")


def location_snapshot(location_msgs: DataFrame, table: UpsertTable, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Overwrite the stored city list, keyed by position, with each newer snapshot.

    A poll's records may arrive over several micro-batches: those of the stored
    snapshot join the list, older ones change nothing, and positions that a
    shorter list no longer has are deleted. Empty polls publish no records.
    """
    def replace(batch: DataFrame, batch_id: int) -> None:
        columns = ["snapshot_id", "offset", "city"]
        before, rows = table.current(before=batch_id), batch.select(*columns)
        if before is not None:
            rows = rows.unionByName(before.select(*columns))
        latest = latest_snapshot_of(rows.dropDuplicates(["snapshot_id", "offset"]))
        gone = None if before is None else before.join(latest, "position", "left_anti")
        table.apply(latest, batch_id, deletes=gone)

    return start_batches(location_msgs, replace, checkpoint, trigger, mode="append")
