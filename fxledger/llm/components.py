"""Connected components of a graph that is kept as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxledger.llm import tables


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest id reachable from each id that has an edge.

    `edges` has columns a and b; rows with a null or with a = b say nothing.
    Returns id and component, without ids that are their component's smallest.
    Alternates large-star and small-star steps: each links the neighbours of an id
    to the smallest one, which needs one grouped minimum and one join and keeps at
    most as many edges as before.  Every step is written to the shared checkpoint
    folder."""
    edges = tables.stored(
        edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges"
    )
    state = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").unionAll(least.select("a", F.col("m").alias("b")))
        edges = tables.stored(small.distinct(), "edges")
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
