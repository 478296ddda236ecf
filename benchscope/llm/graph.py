"""Connected components of a link table, and joins that broadcast only what is known to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benchscope.session import materialise

BROADCAST_ROWS = 2_000_000


def small_or_not(table: DataFrame, most_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``table`` marked for broadcast if it holds at most ``most_rows`` narrow rows, else as it is.

    ``table`` is counted, so it should be stored.
    """
    return F.broadcast(table) if table.limit(most_rows + 1).count() <= most_rows else table


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``links(a, b)``.

    Alternates two rewrites until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest.  The minimum per node
    combines before the shuffle, so a node with very many links is no burden.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    edges, seen = materialise(edges), None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        joined = larger.join(least, "a")
        edges = materialise(joined.select("a", F.col("m").alias("b"))
                            .union(joined.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))).distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(edges.select("b", "b")).distinct())
