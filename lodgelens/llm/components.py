"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.llm.storage import stored


def _fingerprint(edges: DataFrame) -> tuple:
    """One row that tells two edge sets apart, whatever their order."""
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"),
                           F.expr("sum(cast(xxhash64(b, a) AS decimal(20, 0)))")).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, component) for every node of ``links`` (columns a and b, bigint).

    The component is the smallest node reachable. Each round hangs every node's larger
    neighbours, and then its smaller ones, under the smallest node it knows, until the
    links are stars around the answer; long chains shorten by a factor every round.
    Every step is an aggregate or a join, so a node that holds a large share of all
    links is never gathered in one task. Self links and repeated links are ignored, and
    rows with a NULL end are too; without links the result is empty.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), "links")
    before = _fingerprint(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        edges = stored(both.where("b > a").join(lowest, "a")
                           .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct(), "links")
        lowest = edges.groupBy("a").agg(F.min("b").alias("m"))
        hung = edges.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        edges = stored(hung.unionByName(lowest.select("a", F.col("m").alias("b"))).distinct(), "links")
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
