"""Connected components of a graph given as a table of links.

Alternating large-star and small-star steps: every node hands its neighbours
the smallest node it knows of, until each node points at the smallest of its
component.  The number of steps grows with the logarithm of the graph's size.
Each step's links go to the shared checkpoint folder, which keeps plans short
and lets a lost executor's work be read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwords.sources.storage import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links (a, b)``; root is the component's smallest node."""
    ensure_checkpoint_dir(links.sparkSession)
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").checkpoint()
    state = None
    while (now := _signature(links)) != state:
        state = now
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _star(both, F.col("b") > F.col("a"))
        links = _star(links, F.lit(True)).checkpoint()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _star(links: DataFrame, moved: F.Column) -> DataFrame:
    """Link each node ``a``, and its neighbours ``b`` where ``moved`` holds, to the smallest of them."""
    smallest = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    neighbours = links.where(moved).join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    own = smallest.select("a", F.col("m").alias("b"))
    return neighbours.union(own).where("a != b").distinct()


def _signature(links: DataFrame) -> tuple:
    """Count and hash of all links, equal when a step changed nothing."""
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.expr("sum(xxhash64(b, a) % 1000003)")).first())
