"""Connected components of a link table, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import Steps


def _towards_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to its smallest neighbour instead of to the node."""
    if larger_only:
        ends = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        ends = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = ends.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    moved = ends.join(lowest, "a")
    if larger_only:
        moved = moved.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).unionAll(lowest.select("a", F.col("low").alias("b")))
    return moved.filter("a <> b").distinct()


def components(links: DataFrame, steps: Steps) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b), where component is the smallest node reachable.

    Each step, written with ``steps``, keeps at most as many links as before; it ends when a step changes nothing, after a number of steps
    that grows with the logarithm of the longest chain. Smallest neighbours are
    found with partial aggregates, so a node with very many links is no problem.
    """
    links = steps.saved(links.select(F.col("a").cast("long"), F.col("b").cast("long")).filter("a <> b").distinct(), "links")
    state = None
    while True:
        links = steps.saved(_towards_smallest(_towards_smallest(links, True), False), "links")
        total = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if total == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(links.select("b", "b").distinct())
        state = total
