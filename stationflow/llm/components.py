"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.session import stored


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Hang each node's neighbours ``b`` (only those above it, or all) on the smallest node around."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    joined = links.join(stored(least, "least_neighbours"), "a")
    if larger_only:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            joined.select("a", F.col("least").alias("b")))
    return stored(moved.where("a != b").distinct(), "links")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is its smallest node.

    Alternates two steps until nothing changes: larger neighbours move to the
    smallest node around each node, then smaller ones do. The number of rounds
    grows with the logarithm of the graph; no step gathers a component.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _to_smallest(_to_smallest(both, True), False)
        now = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.sum(F.expr("xxhash64(b, a) >> 20"))).first()
        if now == seen:
            break
        seen = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
