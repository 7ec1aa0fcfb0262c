"""Run the continuous station job: ingest both topics, run the eleven queries, publish results.

    python -m stationflow.streaming.app --readings <src> --alerts <src> --root <shared folder>
        [--format parquet|kafka] [--bootstrap host:port] [--trigger "10 seconds" | --once]

Sources are folders of envelope dumps, or topic names with ``--format kafka``;
results then also go to their topics on the same broker.
Everything the job keeps (landing tables, quarantines, result topics,
checkpoints) lives below ``--root``, a folder every executor can reach; a
restart with the same root resumes where the job stopped.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from stationflow.session import BASE_CONF
from stationflow.sources.topics import read_topic_stream, write_topic_records
from stationflow.streaming import ingest
from stationflow.streaming.job import start_station_queries


def _source(spark: SparkSession, where: str, fmt: str, bootstrap: str | None):
    if fmt == "kafka":
        return read_topic_stream(spark, where, fmt="kafka", **{
            "kafka.bootstrap.servers": bootstrap, "subscribe": where, "startingOffsets": "earliest"})
    return read_topic_stream(spark, where, fmt=fmt)


def run(spark: SparkSession, readings: str, alerts: str, root: str, fmt: str = "parquet",
        bootstrap: str | None = None, trigger: dict | None = None, trace: bool = False) -> list:
    """Start ingestion and the eleven queries; returns the started streaming queries."""
    root = root.rstrip("/")
    started = []
    for kind, where in (("readings", readings), ("alerts", alerts)):
        started.append(ingest.start_ingest(
            _source(spark, where, fmt, bootstrap), kind, f"{root}/landing/{kind}", f"{root}/quarantine/{kind}",
            f"{root}/checkpoints/ingest-{kind}", trigger))
    if trigger and trigger.get("availableNow"):
        for q in started:
            q.awaitTermination()
    send = None
    if fmt == "kafka":
        def send(records: DataFrame) -> None:
            write_topic_records(records, "", "kafka", **{"kafka.bootstrap.servers": bootstrap})
    started += start_station_queries(
        ingest.landing_stream(spark, f"{root}/landing/readings", "readings"),
        ingest.landing_stream(spark, f"{root}/landing/alerts", "alerts"),
        f"{root}/landing/readings", f"{root}/landing/alerts", f"{root}/results", f"{root}/checkpoints/job",
        trigger, trace=f"{root}/trace" if trace else None, send=send)
    return started


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--readings", required=True)
    parser.add_argument("--alerts", required=True)
    parser.add_argument("--root", required=True)
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--bootstrap")
    parser.add_argument("--trigger", default="10 seconds")
    parser.add_argument("--once", action="store_true", help="process what is available, then stop")
    parser.add_argument("--trace", action="store_true", help="also write every published record as text")
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName("stationflow-job")
    for key, value in BASE_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    trigger = {"availableNow": True} if args.once else {"processingTime": args.trigger}
    queries = run(spark, args.readings, args.alerts, args.root, args.format, args.bootstrap, trigger, args.trace)
    for q in queries:
        q.awaitTermination()


if __name__ == "__main__":
    main()
