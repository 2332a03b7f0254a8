"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from client_marts.session import checkpointed


def _stars(edges: DataFrame) -> DataFrame:
    """Point the larger neighbours of every node at the smallest node around it.

    Works on ``edges`` (high, low).  The smallest neighbour is a pre-aggregated minimum, and it
    is joined back, so a node with very many links is never gathered in one place.
    """
    both = edges.unionAll(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    smallest = both.groupBy("high").agg(F.min("low").alias("least"))
    smallest = smallest.select("high", F.least("high", "least").alias("least"))
    return (both.join(smallest, "high").where(F.col("low") > F.col("high"))
            .select(F.col("low").alias("high"), F.col("least").alias("low")))


def _small_stars(edges: DataFrame) -> DataFrame:
    """Point every node and its smaller neighbours at the smallest of them."""
    smallest = edges.groupBy("high").agg(F.min("low").alias("least"))
    return (edges.join(smallest, "high").where(F.col("low") > F.col("least"))
            .select(F.col("low").alias("high"), F.col("least").alias("low"))
            .unionAll(smallest.select("high", F.col("least").alias("low"))))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    Rounds repeat until the edges no longer change; each is checkpointed to the shared folder, so
    neither the plan nor a recomputation grows with the number of rounds.  Links with a null end
    and links of a node to itself are ignored.
    """
    edges = checkpointed(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                         .where("high > low").distinct())
    state = None
    while True:
        edges = checkpointed(_small_stars(_stars(edges)).distinct())
        found = edges.agg(F.count("*").alias("n"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)")).alias("h"))
        previous, state = state, tuple(found.first())
        if state == previous:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionAll(
                edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
