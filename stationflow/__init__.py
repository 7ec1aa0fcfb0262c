"""stationflow: keyed weather-station event analytics on Apache Spark.

Readings and alerts arrive as keyed text records on two topics. The library
parses them once into typed DataFrames and answers per-station, per-location
and hourly questions in batch and in Structured Streaming, including the
point-in-time join of each alert to its station's running aggregates, and
moves data between topics, files and relational databases.

Layout:
    functions/  column expressions: payload parsing, colours, scaling, wire values
    sources/    topic dumps and streams, JDBC tables, city-list snapshots
    operators/  reusable DataFrame operators: first/last, running aggregates,
                as-of joins, late-record marking, ordered folds
    plans/      the named queries, each a DataFrame function of the input tables
    streaming/  continuous versions: ingestion, keyed state, joins, the job
"""

__version__ = "0.1.0"
